"""A backward as-of join with a tolerance."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.dates import bucket_start


def asof_join(
    events: DataFrame,
    states: DataFrame,
    *,
    key: str,
    event_time: str,
    state_time: str,
    tolerance: timedelta,
    num_buckets: int = 6,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, within ``tolerance``.

    ``states`` must be unique by key and time. Unmatched events get nulls.

    Each state is converted to a validity interval and exploded into every time bucket it overlaps.
    The tolerance is split into ``num_buckets`` buckets, each ideally about as long as a typical interval.
    Events are read once and joined on key and bucket, which spreads hot keys across time buckets.
    Likewise, the window that finds the next state spans only twice the tolerance, not a key's full history.
    """
    max_validity_us = tolerance // timedelta(microseconds=1) + 1
    bucket_width_us = -(-max_validity_us // num_buckets)
    period_us = bucket_width_us * num_buckets
    state_us = F.unix_micros(state_time)
    period_start = bucket_start(F.unix_micros(state_time), period_us)

    next_state_us = F.lead(state_us).over(
        Window.partitionBy(key, "_period").orderBy(state_time)
    )
    valid_from = F.greatest(state_us, "_period")
    valid_until = F.least(
        next_state_us, state_us + max_validity_us, F.col("_period") + period_us
    )
    intervals = (
        states.withColumn(
            "_period", F.explode(F.array(period_start, period_start + period_us))
        )
        .withColumns({"_first": valid_from, "_last": valid_until - 1})
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_slot",
            F.explode(
                F.sequence(
                    bucket_start(F.col("_first"), bucket_width_us),
                    "_last",
                    F.lit(bucket_width_us),
                )
            ),
        )
        .withColumnRenamed(key, "_key")
    )
    event_us = F.unix_micros(event_time)
    same_key_and_bucket = (F.col(key) == F.col("_key")) & (
        bucket_start(event_us, bucket_width_us) == F.col("_slot")
    )
    joined = events.join(
        intervals,
        same_key_and_bucket & event_us.between(F.col("_first"), F.col("_last")),
        "left",
    )
    return joined.drop("_key", "_period", "_first", "_last", "_slot")
