"""Scale the shuffle partition count with input size, so more data produces more tasks instead of larger ones."""

import math
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame

from raincheck.sources import files

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Measured as Parquet size on disk. The data expands about 30x in a task's hash table.
BYTES_PER_PARTITION = 4 * 2**20
# Capped because Spark tracks every shuffle partition of every task. Larger clusters can configure a higher count.
MAX_PARTITIONS = 20_000


def tune_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Raise the session's initial shuffle partition count to fit the input file size and return ``df`` unchanged.

    AQE coalesces small partitions but never splits those of an aggregation, so with a fixed partition
    count, task memory grows with the input. The count is never lowered: DataFrames that have not been
    evaluated yet may need it, and AQE coalesces the excess partitions of small shuffles.
    """
    conf = df.sparkSession.conf
    target_partitions = min(
        math.ceil(_input_bytes(df) / BYTES_PER_PARTITION), MAX_PARTITIONS
    )
    if all(
        target_partitions > int(conf.get(key) or 0)
        for key in (INITIAL_PARTITIONS, "spark.sql.shuffle.partitions")
    ):
        conf.set(INITIAL_PARTITIONS, target_partitions)
    return df


def _input_bytes(df: DataFrame) -> int:
    """Estimate the input size. Where files share a directory, use its total size to avoid a request per file."""
    paths_by_dir = defaultdict(list)
    for path in map(unquote, df.inputFiles()):
        paths_by_dir[path.rpartition("/")[0]].append(path)
    paths_to_measure = (
        directory if len(paths) > 1 else paths[0]
        for directory, paths in paths_by_dir.items()
    )
    return sum(
        files.size_in_bytes(df.sparkSession, input_path)
        for input_path in paths_to_measure
    )
