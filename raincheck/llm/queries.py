"""Predefined report queries. Each applies one operator to a full input table, as it runs in production.

The input directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text)
and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck.llm.batches import rows_of
from raincheck.llm.chat_format import format_conversations
from raincheck.llm.chat_templates import parse_tagged, unescape
from raincheck.llm.columns import text_or_empty, word_count
from raincheck.llm.compression_bands import assess_quality
from raincheck.llm.curriculum import assign_schedules_round_robin, schedule_documents
from raincheck.llm.decontamination import flag_contaminated
from raincheck.llm.fitted_bands import fit_min_ratios, tighten_bands
from raincheck.llm.language_mixture import (
    count_ngrams,
    identify_languages,
    build_language_model,
)
from raincheck.llm.line_dedup import drop_common_lines
from raincheck.llm.personal_data import find_personal_data
from raincheck.llm.sharding import assign_shards, rendezvous_shard
from raincheck.llm.simhash import find_near_duplicate_groups
from raincheck.llm.substring_dedup import deduplicate_substrings
from raincheck.session import configure
from raincheck.sources.scratch import materialize

# Source weights at the start, middle and end of training, with means of 1, 2 and 3. The first
# schedule decays, the second peaks halfway, and the third ramps up to dominate at the end.
SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))
SHARD_WEIGHTS = (1.0,) * 40
BASE_PII_KINDS = ("email", "ip", "card", "phone")
_REPORTS_PER_BATCH = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, line and symbol counts and whether it passes the compression ratio filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metric_cols = (
        "compression_ratio",
        "lowest_ratio",
        "n_chunks",
        "n_repetitive_chunks",
        "n_incompressible_chunks",
    )
    quality_df = materialize(
        assess_quality(read_corpus_table(spark, data_dir)).drop("text")
    )
    reassessed_df = tighten_bands(quality_df, materialize(fit_min_ratios(quality_df)))
    return reassessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *metric_cols
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines removed from each document and the SHA-256 of the remaining text."""
    cleaned_df = drop_common_lines(read_corpus_table(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT doc_id, position, line,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split)),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT keyed.*, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions in the training mix, ordered by first position."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    scheduled_df = schedule_documents(
        sizes, assign_schedules_round_robin(sizes, SCHEDULES)
    )
    report = scheduled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, with its highest-coverage benchmark item and matching spans."""
    flagged_df = flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "coverage", "item_id", "tiles"
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning digests of each conversation's turns and loss span text."""
    spark_schema = StructType.fromDDL(
        """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long, rewrites_history boolean"""
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reports = (
            (conv_id, *_summarize_round_trip(samples))
            for conv_id, samples in groupby(rows_of(batches), itemgetter(0))
        )
        while report_batch := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*report_batch)), schema=arrow_schema)

    # Digests are computed incrementally, so each conversation's samples must arrive in order.
    # Only the few conversations with multiple samples need an extra shuffle for this.
    samples = format_conversations(conversations)
    split_samples = samples.where(~F.col("is_whole")).repartition("conv_id")
    sorted_samples = split_samples.sortWithinPartitions(
        "conv_id", F.col("section").asc_nulls_last(), "piece"
    )
    all_samples = samples.where("is_whole").union(sorted_samples)
    return all_samples.select(
        "conv_id", "text", "loss_spans", "rewrites_history"
    ).mapInArrow(summarize_partition, spark_schema)


def _summarize_round_trip(samples: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    history_rewritten = False
    for _, text, loss_spans, rewrites_history in samples:
        parsed_turns = parse_tagged(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
        history_rewritten |= rewrites_history
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        history_rewritten,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted languages, holding out a quarter of the documents to evaluate accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    model = build_language_model(count_ngrams(docs.where(~F.col("held_out"))))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text with previously seen lines and passages removed, plus the removed spans."""
    cleaned_df = deduplicate_substrings(read_corpus_table(spark, data_dir))
    has_repeats = (F.col("removed_chars") > 0).alias("has_repeats")
    return cleaned_df.select(
        "doc_id", has_repeats, "removed_chars", "removed_spans", "text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard assignment if one more shard were added."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "text",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0)).alias(
        "grown_shard"
    )
    sharded_df = assign_shards(records, SHARD_WEIGHTS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
    )
