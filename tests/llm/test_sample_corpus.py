"""Integration tests for the built-in queries and the pipeline on the sample corpus."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from raincheck.llm import queries
from tests.llm.corpus import collect_by_doc_id
from tests.support import settings


def read_sample_table(sample, table_name):
    return pq.read_table(f"{sample}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def docs(sample):
    return {row["doc_id"]: row for row in read_sample_table(sample, "documents")}


@pytest.fixture(scope="module")
def leaked(sample, docs):
    benchmark_items = [row["text"] for row in read_sample_table(sample, "benchmark")]
    return {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc["text"] for item in benchmark_items)
    }


def test_compression_bands_keep_good_documents_and_reject_bad_ones(spark, sample):
    quality_by_id = collect_by_doc_id(queries.compression_quality(spark, sample))
    high_quality_rows = [
        quality_by_id[row["doc_id"]]
        for row in read_sample_table(sample, "labels")
        if row["quality"]
    ]
    assert high_quality_rows and all(
        row["kept"] for row in high_quality_rows if not row["base_failed"]
    )
    low_quality_rows = [
        quality_by_id[row["doc_id"]]
        for row in read_sample_table(sample, "labels")
        if not row["quality"]
    ]
    kept_flags = [row["kept"] for row in low_quality_rows if not row["base_failed"]]
    assert kept_flags.count(False) > len(kept_flags) / 3


def test_curriculum_mix_meets_per_source_targets(spark, sample, docs):
    mix_rows = collect_by_doc_id(queries.curriculum_mix(spark, sample)).values()
    sources = sorted({doc["source"] for doc in docs.values()})
    size_per_weight = sum(row["size"] for row in mix_rows) / sum(
        rank % 3 + 1 for rank in range(len(sources))
    )
    for rank, source in enumerate(sources):
        source_rows = [row for row in mix_rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(
            (rank % 3 + 1) * size_per_weight
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )


def test_detects_benchmark_contamination(spark, sample, leaked):
    flagged_ids = set(
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample).filter("contaminated")
        )
    )
    assert leaked and leaked <= flagged_ids and len(flagged_ids) <= 1.1 * len(leaked)


def test_exact_duplicates_share_component_and_have_repeats_removed(spark, sample, docs):
    groups_by_id = collect_by_doc_id(queries.simhash_groups(spark, sample))
    deduped_by_id = collect_by_doc_id(queries.repeated_text_removal(spark, sample))
    first_id_by_text = {}
    for doc_id, doc in sorted(docs.items()):
        first_id = first_id_by_text.setdefault(doc["text"], doc_id)
        assert (
            groups_by_id[doc_id]["component_id"]
            == groups_by_id[first_id]["component_id"]
            <= first_id
        )
        assert len(groups_by_id[doc_id]["fingerprint"]) == 16
        assert (
            deduped_by_id[doc_id]["has_repeats"]
            or first_id == doc_id
            or len(doc["text"].split()) < 100
        )
    assert sum(row["has_repeats"] for row in deduped_by_id.values()) < len(docs) / 4


def test_identifies_languages_of_held_out_documents(spark, sample, docs):
    held_out = collect_by_doc_id(
        queries.document_languages(spark, sample).filter("held_out")
    )
    assert set(held_out) == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == docs[doc_id]["lang"] for doc_id, row in held_out.items()
    ) >= 0.98 * len(held_out)


def test_pii_report_includes_spans_counts_and_digest(spark, sample, docs):
    for doc_id, row in collect_by_doc_id(
        queries.personal_data_spans(spark, sample)
    ).items():
        base_spans = [
            span
            for span in row["spans"].split(",")
            if span.partition(":")[0] in queries.BASE_PII_KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in queries.BASE_PII_KINDS) == len(
            base_spans
        )
        assert row["n_email"] == docs[doc_id]["text"].count("@")


def test_adding_shard_moves_rows_only_to_new_shard(spark, sample, docs):
    for doc_id, row in collect_by_doc_id(
        queries.rendezvous_shards(spark, sample)
    ).items():
        text_bytes = docs[doc_id]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row["shard"] in range(40) and row["grown_shard"] in (row["shard"], 40)


@pytest.mark.parametrize("query", [queries.curriculum_mix, queries.rendezvous_shards])
def test_mixing_and_sharding_plans_avoid_python_udfs_and_broadcasts(
    spark, sample, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Broadcast", "Cartesian", "SinglePartition")
    )


def test_pipeline_applies_all_stages(spark, sample, docs, leaked):
    output_rows = corpus_pipeline.run(spark, sample).toArrow().to_pylist()
    assert all(docs[row["doc_id"]].items() <= row.items() for row in output_rows)
    doc_id_counts = Counter(row["doc_id"] for row in output_rows)
    assert (
        len({docs[doc_id]["text"] for doc_id in doc_id_counts})
        == len(doc_id_counts)
        > 0.6 * len(docs)
    )
    assert not leaked & set(doc_id_counts) and max(doc_id_counts.values()) in (2, 3)
    shard_sizes = Counter(row["shard"] for row in output_rows)
    shard_slots = sorted((row["shard"], row["slot"]) for row in output_rows)
    assert shard_slots == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]

    decaying_sources = sorted({doc["source"] for doc in docs.values()})[::3]
    in_first_half_counts = Counter(
        row["slot"] < shard_sizes[row["shard"]] / 2
        for row in output_rows
        if row["source"] in decaying_sources
    )
    assert in_first_half_counts[True] > 1.4 * in_first_half_counts[False]
