"""Sharding by weighted rendezvous hashing. No Python runs on the executors.

Each key is scored against every shard and assigned to the highest-scoring one. For a given seed, the
hash depends only on the key and the shard index. Adding a shard therefore moves records only into
that shard, retiring one (weight 0) moves only its own records, and a shard's expected share of the
keys is proportional to its weight.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm.columns import text_or_empty, hash_to_uniform
from raincheck.operators.projection import unused_column_name
from raincheck.operators.running_totals import uniform_bucket, with_preceding_sum


class SortOrder(NamedTuple):
    """A two-level row ordering: by ``band``, a bucket of bounded size, and then by ``within``."""

    band: Column
    within: Column


def shuffled_order(docs: DataFrame, seed: int = 0, key: str = "doc_id") -> SortOrder:
    """Return a deterministic pseudorandom order based on the seed, key and id, with ties broken by text hash.

    The id is included in the hash so that the rows of a hot key are spread across all buckets.
    """
    key_cols = (F.col(name).cast("string") for name in dict.fromkeys((key, "doc_id")))
    uniform_hash = hash_to_uniform(*key_cols, F.lit(f"order {seed}"))
    return SortOrder(
        uniform_bucket(docs.sparkSession, uniform_hash),
        F.struct(uniform_hash, "doc_id", F.xxhash64(text_or_empty())),
    )


def stored_order(docs: DataFrame) -> SortOrder | None:
    """Return the row order of the source Parquet files, or ``None`` if file metadata is unavailable."""
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        return None
    # Sort by path length first, because file numbers can exceed their zero padding.
    return SortOrder(
        F.struct(F.length(metadata["file_path"]), metadata["file_path"]),
        metadata["row_index"],
    )


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard index for a key. Keys are cast to string, so their type does not matter."""
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError(
            "shard weights cannot be negative, and one at least must be above 0"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        score = weight / -F.log(hash_to_uniform(key.cast("string"), F.lit(seed), shard))
        return F.struct(score.alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float],
    order: SortOrder | None = None,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``shard``, derived from the ``key`` column, and ``slot``, a contiguous zero-based index within the shard.

    If ids are missing or unstable between builds, use a URL or the text itself as the key.
    Slots follow ``order``, which defaults to ``shuffled_order``. Rows with the same key, including
    null, go to the same shard and get distinct slots; identical rows are interchangeable. No task
    has to hold or sort a whole shard.
    """
    order = order or shuffled_order(docs, seed, key)
    band_col = unused_column_name(docs, "band")
    within_col = unused_column_name(docs, "within")
    shard = rendezvous_shard(F.col(key), weights, seed)
    sharded_df = docs.withColumns(
        {"shard": shard, band_col: order.band, within_col: order.within}
    )
    indexed_df = with_preceding_sum(
        sharded_df,
        "slot",
        F.lit(1),
        group=F.col("shard"),
        band=F.col(band_col),
        order=[F.col(within_col)],
    )
    return indexed_df.drop(band_col, within_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
