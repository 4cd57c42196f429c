"""Counts over a trailing time window, without a self-join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.dates import bucket_start


def trailing_counts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    distinct: str | None = None,
) -> DataFrame:
    """For each key and event time, count the key's events in the trailing ``lookback`` window.

    Both bounds are inclusive. Returns the keys, ``time_col``, ``event_count`` and, if ``distinct``
    names a column, ``distinct_count``: the number of its distinct non-null values in the window.

    Each event increments a running total when it occurs and decrements it when it leaves the window.
    Totals are computed per period of the window's length and seeded with the previous period's
    events, so a hot key is partitioned by time and the window function sees one row per timestamp.
    """
    width = lookback // timedelta(microseconds=1) + 1
    bucketed = events.withColumn("_at", F.unix_micros(time_col)).withColumn(
        "_period", bucket_start(F.col("_at"), width)
    )

    deltas = _event_count_deltas(bucketed, keys, width)
    count_cols = ["event_count"]
    if distinct is not None:
        deltas = deltas.unionByName(
            _distinct_count_deltas(bucketed, keys, width, distinct),
            allowMissingColumns=True,
        )
        count_cols.append("distinct_count")

    running_window = Window.partitionBy(*keys, "_period").orderBy("_at")
    return (
        deltas.groupBy(*keys, "_period", "_at")
        .agg(
            F.bool_or("_happened").alias("_happened"),
            *(F.sum(name).alias(name) for name in count_cols)
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
                for name in count_cols
            }
        )
        .filter("_happened")
        .select(*keys, F.timestamp_micros("_at").alias(time_col), *count_cols)
    )


def _delta_struct(period: Column, ts: Column, **fields: Column) -> Column:
    return F.struct(
        period.alias("_period"),
        ts.alias("_at"),
        *(v.alias(name) for name, v in fields.items())
    )


def _event_count_deltas(
    events: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Emit deltas that add each event to its own period, carry it into the next and expire it there."""
    period = F.col("_period")
    ts = F.col("_at")
    count = F.col("count")
    deltas = F.array(
        _delta_struct(period, ts, event_count=count, _happened=F.lit(True)),
        _delta_struct(
            period + width, period + width, event_count=count, _happened=F.lit(False)
        ),
        _delta_struct(
            period + width, ts + width, event_count=-count, _happened=F.lit(False)
        ),
    )
    return (
        events.groupBy(*keys, "_period", "_at").count().select(*keys, F.inline(deltas))
    )


def _distinct_count_deltas(
    events: DataFrame, keys: Sequence[str], width: int, value_col: str
) -> DataFrame:
    """Emit deltas for the distinct count of ``value_col``.

    Within a period, a value is counted until its last event from the previous period expires, and
    from its first event in the current period onward.
    """
    period = F.col("_period")
    ts = F.col("_at")
    null_ts = F.lit(None).cast("bigint")
    event_bounds = F.array(
        _delta_struct(period, ts, _enters=ts, _expires=null_ts),
        _delta_struct(period + width, ts, _enters=null_ts, _expires=ts + width),
    )
    value_bounds = (
        events.filter(F.col(value_col).isNotNull())
        .select(*keys, value_col, F.inline(event_bounds))
        .groupBy(*keys, value_col, "_period")
        .agg(F.min("_enters").alias("_enters"), F.max("_expires").alias("_expires"))
    )
    entry_ts = F.col("_enters")
    expiry_ts = F.col("_expires")
    deltas = F.array(
        _delta_struct(
            period, F.when(expiry_ts.isNotNull(), period), distinct_count=F.lit(1)
        ),
        _delta_struct(period, expiry_ts, distinct_count=F.lit(-1)),
        _delta_struct(
            period,
            F.when(entry_ts.isNotNull(), F.greatest(entry_ts, expiry_ts)),
            distinct_count=F.lit(1),
        ),
    )
    return value_bounds.select(*keys, F.inline(deltas)).filter(ts.isNotNull())
