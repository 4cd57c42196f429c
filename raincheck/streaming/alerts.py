"""Streaming alerts for task failures and ingestion gaps, based on audit log events."""

import operator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck import schemas
from raincheck.functions.dates import as_utc, timestamp_literal, on_days
from raincheck.plans import health
from raincheck.sources.scratch import cached
from raincheck.sources.warehouse import Warehouse
from raincheck.streaming.runner import StreamRunner, merge_partial_aggregates


def start_failure_alerts(runner: StreamRunner, log_folder: str) -> StreamingQuery:
    """Start a stream that upserts an alert for each DAG and five-minute sliding window with a task failure."""
    merge_funcs = {"failure_count": operator.add, "last_failure_at": F.greatest}

    def process_batch(df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            runner.warehouse.failure_alerts,
            health.failure_windows(df),
            batch_id,
            merge_funcs,
        )

    return runner.each_batch(
        "failure_alerts",
        health.filter_failures(runner.arrivals(log_folder, schemas.ETL_LOG)),
        process_batch,
    )


def start_silence_watch(runner: StreamRunner, log_folder: str) -> StreamingQuery:
    """Start a stream that tracks ingestion gaps per DAG. A late event can shorten, split or remove a gap.

    State holds only the first and last event time per DAG and day, and a batch rewrites only the
    partitions it changes. Batches run only when events arrive, so a scheduler should also call
    ``refresh_ingestion_gaps`` in case all DAGs go idle.
    """
    warehouse = runner.warehouse
    spans_table = runner.warehouse.activity_spans

    def process_batch(df: DataFrame, batch_id: int) -> None:
        now = runner.now()
        with cached(spans_table.conform(health.merge_spans(df, now))) as new_spans_df:
            if days := spans_table.days_of(new_spans_df):
                spans_table.rewrite(
                    lambda existing_df: health.merge_spans(
                        existing_df.union(new_spans_df), now
                    ),
                    days,
                )
            refresh_ingestion_gaps(warehouse, now, new_spans_df)

    return runner.each_batch(
        "silences",
        health.get_activity_spans(runner.arrivals(log_folder, schemas.ETL_LOG)),
        process_batch,
    )


def refresh_ingestion_gaps(
    warehouse: Warehouse, now: datetime, new_spans_df: DataFrame | None = None
) -> None:
    """Update open and closed ingestion gaps as of ``now``, which must not decrease between calls.

    Only DAGs in ``new_spans_df``, or affected by the time elapsed since the last call, are recomputed.
    """
    spans_table = warehouse.activity_spans
    gaps_table = warehouse.silences
    last_refresh_table = warehouse.silence_clock
    due_spans_df = _spans_due(warehouse, now)
    dags_df = (
        (due_spans_df if new_spans_df is None else due_spans_df.union(new_spans_df))
        .select("dag_id")
        .distinct()
    )
    with cached(
        gaps_table.conform(
            health.silences(
                spans_table.read().join(dags_df, "dag_id", "left_semi"), now
            )
        )
    ) as gaps_df:
        existing_df = gaps_table.read().join(dags_df, "dag_id", "left_semi")
        if days := gaps_table.days_of(
            gaps_df.union(existing_df)
            .groupBy(*gaps_df.columns)
            .count()
            .filter("count = 1")
        ):
            updated_df = gaps_df.filter(on_days("day", days))
            gaps_table.rewrite(
                lambda df: df.join(dags_df, "dag_id", "left_anti").union(updated_df),
                days,
                shrinks=True,
            )
    last_refresh_table.replace_all(last_refresh_table.rows_of([(as_utc(now),)]))


def _spans_due(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return the activity spans that started or reached the idle alert threshold since the last refresh."""
    (last_refresh_epoch,) = (
        warehouse.silence_clock.read().agg(F.unix_seconds(F.max("checked_at"))).first()
    )
    if last_refresh_epoch is None:
        return warehouse.activity_spans.read()
    since = datetime.fromtimestamp(last_refresh_epoch, UTC)
    timeout = health.MAX_IDLE_TIME + health.IDLE_ALERT_HOLD
    has_started = F.col("first_at").between(
        timestamp_literal(since), timestamp_literal(now)
    )
    has_timed_out = F.col("last_at").between(
        timestamp_literal(since - timeout), timestamp_literal(now - timeout)
    )
    return warehouse.activity_spans.read_since((since - timeout).date()).filter(
        has_started | has_timed_out
    )
