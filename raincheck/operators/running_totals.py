"""Running totals over groups of any size, without a window over a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincheck.operators.projection import unused_column_name

# Buckets are hash-partitioned, so many are needed per partition to keep partition sizes balanced.
_BUCKETS_PER_PARTITION = 16


def uniform_bucket(spark: SparkSession, fraction: Column) -> Column:
    """Bucket a value uniformly distributed from 0 to 1, so even a single group spans all shuffle partitions."""
    return F.floor(
        fraction
        * _BUCKETS_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    group: Column,
    band: Column,
    order: Sequence[Column]
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``band``, then ``order``.

    ``band`` assigns each row to a bucket, and rows are sorted only within their bucket. The total of
    the preceding buckets comes from an aggregate with one row per bucket, so even a heavily skewed
    group is spread over many tasks. A null ``group`` is treated as a regular group.
    """
    key_col = unused_column_name(df, "cell")
    offset_col = unused_column_name(df, "before")
    bucketed = df.withColumn(
        key_col, F.struct(group.alias("group"), band.alias("band"))
    )
    frame = (Window.unboundedPreceding, -1)
    prior_buckets = (
        Window.partitionBy(F.col(key_col)["group"])
        .orderBy(F.col(key_col)["band"])
        .rowsBetween(*frame)
    )
    prior_rows = Window.partitionBy(key_col).orderBy(*order).rowsBetween(*frame)
    offsets = (
        bucketed.groupBy(key_col)
        .agg(F.sum(value).alias(offset_col))
        .withColumn(offset_col, F.sum(offset_col).over(prior_buckets))
    )
    total = F.coalesce(offset_col, F.lit(0)) + F.coalesce(
        F.sum(value).over(prior_rows), F.lit(0)
    )
    return (
        bucketed.join(offsets, key_col)
        .withColumn(name, total)
        .drop(key_col, offset_col)
    )
