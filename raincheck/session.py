"""Spark session settings that the library depends on."""

from pyspark.sql import SparkSession

# Applied only to settings that the deployment has not set explicitly.
DEFAULT_SPARK_CONF = {
    # Unlike the INT96 default, this encoding has the statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A receipt line takes about 8 bytes in Parquet but over 100 in a task's hash table, and grouping by receipt or
    # product barely reduces the row count. Task memory therefore scales with input and shuffle partition size.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # One store or city can dominate a join, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce and split the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rows can contain long strings, so also cap the byte size of Arrow batches sent to Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC for all day and hour boundaries, and apply defaults to unset settings."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def build_session(app_name: str) -> SparkSession:
    """Get or create a configured session. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return configure(builder.getOrCreate())
