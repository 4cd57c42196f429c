import math
import struct
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from raincheck.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    shuffled_order,
    stored_order,
    write_shards,
)
from tests.llm.corpus import create_documents_df, create_documents_from_texts
from tests.support import collect_rows, collect_sorted_rows, settings


def collect_shard_assignments(spark, weights, n_keys=20_000):
    assignments_df = spark.range(n_keys).select(
        rendezvous_shard(F.col("id"), weights).alias("shard")
    )
    return [shard for (shard,) in collect_rows(assignments_df)]


def compute_reference_shard(key, weights):
    def compute_score(shard):
        hash_value = 42
        for part in (str(key).encode(), struct.pack("<i", 0), struct.pack("<i", shard)):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        return weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=compute_score)


def test_assigns_key_to_highest_scoring_shard(spark):
    weights = [1, 2.5, 0, 4]
    assert collect_shard_assignments(spark, weights, 500) == [
        compute_reference_shard(key, weights) for key in range(500)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(collect_shard_assignments(spark, [1, 3, 0, 6]))
    assert [shard_sizes[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [0.1, 0.3, 0, 0.6], abs=0.012
    )


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    original_assignments = collect_shard_assignments(spark, [1] * 9)
    reassignments = [
        new
        for old, new in zip(
            original_assignments, collect_shard_assignments(spark, [1] * 10)
        )
        if new != old
    ]
    assert set(reassignments) == {9} and len(reassignments) == pytest.approx(
        2000, rel=0.08
    )
    assert {
        old
        for old, new in zip(
            original_assignments, collect_shard_assignments(spark, [1, 0, *[1] * 7])
        )
        if new != old
    } == {1}


def test_slots_are_contiguous_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark,
        [
            *((doc_id, "x") for doc_id in range(300)),
            *[(7, "x"), (7, "y"), (None, None)] * 40,
        ],
    )
    results = []
    for n_partitions in (1, 13):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            sharded_df = assign_shards(docs.repartition(n_partitions), [1, 2, 3])
            results.append(
                collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
            )
    assert results[0] == results[1]
    shard_sizes = Counter(shard for shard, *_ in results[0])
    assert [row[:2] for row in results[0]] == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert (
        len({(shard, doc_id) for shard, _, doc_id, _ in results[0]}) == 301
        and shard_sizes.total() == 420
    )


def test_supports_custom_shard_key(spark):
    texts = [f"page {i}" for i in range(200)]
    sharded_df = assign_shards(
        create_documents_df(spark, [(None, text) for text in texts]),
        [1, 2, 3],
        key="text",
    )
    assert collect_sorted_rows(sharded_df, "text", "shard") == sorted(
        (text, compute_reference_shard(text, [1, 2, 3])) for text in texts
    )


def test_slot_numbering_spreads_skewed_key_across_bands(spark):
    docs = create_documents_from_texts(spark, ["copy"] * 600)
    band_sizes = Counter(
        collect_rows(docs.select(shuffled_order(docs, key="text").band.alias("band")))
    )
    assert max(band_sizes.values()) < 20
    shard = compute_reference_shard("copy", [1, 1])
    assert collect_sorted_rows(
        assign_shards(docs, [1, 1], key="text"), "shard", "slot"
    ) == [(shard, slot) for slot in range(600)]


def test_written_shards_preserve_stored_order(spark, tmp_path):
    assert stored_order(create_documents_from_texts(spark, ["x"])) is None
    range_partitioned_df = create_documents_from_texts(
        spark, ["x"] * 200
    ).repartitionByRange(5, F.desc("doc_id"))
    range_partitioned_df.sortWithinPartitions(F.desc("doc_id")).write.parquet(
        str(tmp_path / "ordered")
    )
    docs = spark.read.parquet(str(tmp_path / "ordered"))
    write_shards(
        assign_shards(docs, [1, 1], stored_order(docs)), str(tmp_path / "shards")
    )
    for shard in (0, 1):
        part_files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        ids = [
            doc_id
            for part_file in part_files
            for doc_id in pq.read_table(part_file)["doc_id"].to_pylist()
        ]
        assert ids == [
            key
            for key in reversed(range(200))
            if compute_reference_shard(key, [1, 1]) == shard
        ]


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)
