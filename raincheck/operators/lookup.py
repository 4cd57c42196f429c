"""Lookup joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from the
    join's shuffle. An aggregate on the join keys would reuse its existing partitioning, leaving a hot
    key, such as a large city, in a single task. Rebalancing the aggregate prevents this. It also
    exposes the aggregate's actual size, which Spark uses to decide whether to broadcast it instead.
    """
    return rows.join(table.hint("rebalance"), list(keys), how)
