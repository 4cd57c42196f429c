"""Exact ranks within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets are about 0.1% wide, so even 30-digit values need fewer than 70,000 buckets per sign.
_BUCKETS_PER_LOG_UNIT = 1000


def with_rank_and_group_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the descending SQL ``rank`` of a non-null numeric column within each group, plus group statistics.

    The statistics are ``group_size``, ``group_total`` and ``group_best``. A plain window would sort
    each group in one task. Instead, ties are aggregated into one row with a count, and the distinct
    values are split into narrow log-scale buckets. The rank is derived from the number of rows in
    higher buckets plus the number of higher rows in the same bucket. ``df`` is read more than once.
    """
    value = F.col(value_col).cast("double")
    count = F.col("_rows")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    bucket_stats = (
        df.groupBy(*keys, bucket.alias("_band"))
        .agg(
            F.count("*").alias("_rows"),
            F.sum(value_col).alias("_total"),
            F.max(value_col).alias("_best"),
        )
        .select(
            *keys,
            "_band",
            (F.sum(count).over(group_window.orderBy(F.desc("_band"))) - count).alias(
                "_above"
            ),
            F.sum(count).over(group_window).alias("group_size"),
            F.sum("_total").over(group_window).alias("group_total"),
            F.max("_best").over(group_window).alias("group_best"),
        )
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(F.desc(value_col))
    rank = F.col("_above") + F.sum(count).over(bucket_window) - count + 1
    ranks = (
        value_counts.join(bucket_stats, [*keys, "_band"])
        .withColumn("rank", rank)
        .drop("_band", "_rows", "_above")
    )
    return df.join(ranks, [*keys, value_col])
