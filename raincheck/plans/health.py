"""Pipeline health metrics derived from the audit log and stored check results."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.dates import timestamp_literal
from raincheck.operators.constraints import Rules, max_length, not_null, one_of
from raincheck.operators.trailing import trailing_counts

# Allowed task event statuses.
STARTED, SUCCESS, FAILED, WARNING = STATUSES = (
    "STARTED",
    "SUCCESS",
    "FAILED",
    "WARNING",
)

# Alert thresholds: failure lookback windows, evaluation interval, maximum run duration, how long a
# DAG may process no rows, and how much longer it must stay idle before the alert fires.
TASK_FAILURE_WINDOW = timedelta(minutes=5)
CHECK_FAILURE_WINDOW = timedelta(minutes=10)
EVALUATION_STEP = timedelta(seconds=30)
MAX_RUN_TIME = timedelta(hours=1)
MAX_IDLE_TIME = timedelta(hours=24)
IDLE_ALERT_HOLD = timedelta(hours=1)


def event_rules() -> Rules:
    """Return the validation rules for audit log events."""
    required = not_null("dag_id", "task_id", "execution_date", "status")
    return required | one_of("status", STATUSES) | max_length(dag_id=100, task_id=100)


def filter_failures(audit_log: DataFrame) -> DataFrame:
    """Return the task failure events."""
    return audit_log.filter(F.col("status") == FAILED)


def recent_task_failures(
    audit_log: DataFrame, lookback: timedelta = TASK_FAILURE_WINDOW
) -> DataFrame:
    """For each failure, count its task's failures and its DAG's failures and failed runs within ``lookback``."""
    failures = filter_failures(audit_log)
    dag_key = ["dag_id"]
    task_key = ["dag_id", "task_id"]
    task_counts = trailing_counts(
        failures, task_key, "log_timestamp", lookback
    ).withColumnRenamed("event_count", "task_failures")
    dag_counts = trailing_counts(
        failures, dag_key, "log_timestamp", lookback, distinct="execution_date"
    )
    return (
        failures.join(task_counts, [*task_key, "log_timestamp"])
        .join(dag_counts, [*dag_key, "log_timestamp"])
        .withColumnsRenamed(
            {"event_count": "flow_failures", "distinct_count": "failed_runs"}
        )
        .select(
            "log_id",
            *task_key,
            "log_timestamp",
            "task_failures",
            "flow_failures",
            "failed_runs",
        )
    )


def recent_check_failures(
    check_results: DataFrame, lookback: timedelta = CHECK_FAILURE_WINDOW
) -> DataFrame:
    """For each failed check, count its DAG's check failures and distinct failed checks within ``lookback``."""
    failures = check_results.filter(F.col("verdict") == "failed")
    counts = trailing_counts(
        failures, ["dag_id"], "measured_at", lookback, distinct="check_name"
    )
    return (
        failures.join(counts, ["dag_id", "measured_at"])
        .withColumnsRenamed(
            {"event_count": "recent_failures", "distinct_count": "distinct_checks"}
        )
        .select(
            "measurement_id",
            "dag_id",
            "check_name",
            "measured_at",
            "recent_failures",
            "distinct_checks",
        )
    )


def slow_runs(
    audit_log: DataFrame, max_run_time: timedelta = MAX_RUN_TIME
) -> DataFrame:
    """Return the runs, finished or not, whose first and last events are more than ``max_run_time`` apart."""
    duration_seconds = (
        F.unix_micros(F.max("log_timestamp")) - F.unix_micros(F.min("log_timestamp"))
    ) / 1e6
    return (
        audit_log.groupBy("dag_id", "execution_date")
        .agg(
            F.min("log_timestamp").alias("started_at"),
            F.max("log_timestamp").alias("ended_at"),
            duration_seconds.alias("duration_seconds"),
            F.count_distinct("task_id").alias("task_count"),
        )
        .filter(F.col("duration_seconds") > max_run_time.total_seconds())
    )


def stale_sources(
    audit_log: DataFrame, now: datetime, max_idle_time: timedelta = MAX_IDLE_TIME
) -> DataFrame:
    """Return the DAGs that have processed no rows within ``max_idle_time`` before ``now``."""
    event_time = F.col("log_timestamp")
    cutoff = timestamp_literal(now - max_idle_time)
    return (
        audit_log.filter(event_time <= timestamp_literal(now))
        .groupBy("dag_id")
        .agg(
            F.count_if(event_time > cutoff).alias("recent_events"),
            F.max(event_time).alias("last_event_at"),
            F.max(F.when(_moved_rows(), event_time)).alias("last_data_at"),
        )
        .filter(F.col("last_data_at").isNull() | (F.col("last_data_at") <= cutoff))
    )


def tasks_to_restart(audit_log: DataFrame) -> DataFrame:
    """Return the tasks whose latest attempt failed or never finished."""
    status = F.col("status")
    sort_key = F.struct("log_timestamp", "log_id")
    return (
        audit_log.filter(status.isin(STARTED, SUCCESS, FAILED))
        .groupBy("dag_id", "execution_date", "task_id")
        .agg(
            F.max_by(status, sort_key).alias("last_status"),
            F.max("log_timestamp").alias("last_event_at"),
            F.count_distinct(F.when(status == STARTED, F.col("log_timestamp"))).alias(
                "attempts"
            ),
            F.max_by("error_message", F.when(status == FAILED, sort_key)).alias(
                "last_error"
            ),
        )
        .filter(F.col("last_status") != SUCCESS)
    )


def failure_windows(audit_log: DataFrame) -> DataFrame:
    """Count failures per DAG in sliding windows.

    Failures are pre-aggregated per slide interval, so only those counts fan out into the windows.
    """
    duration, slide = (
        f"{length.total_seconds():.0f} seconds"
        for length in (TASK_FAILURE_WINDOW, EVALUATION_STEP)
    )
    return (
        filter_failures(audit_log)
        .groupBy("dag_id", F.window("log_timestamp", slide))
        .agg(
            F.count("*").alias("failure_count"),
            F.max("log_timestamp").alias("last_failure_at"),
        )
        .drop("window")
        .groupBy("dag_id", F.window("last_failure_at", duration, slide))
        .agg(
            F.sum("failure_count").alias("failure_count"),
            F.max("last_failure_at").alias("last_failure_at"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(
            "dag_id", "window_start", "window_end", "failure_count", "last_failure_at"
        )
    )


def get_activity_spans(audit_log: DataFrame) -> DataFrame:
    """Return each event that processed rows as a zero-length span, with ``first_at`` equal to ``last_at``."""
    event_time = F.col("log_timestamp")
    return audit_log.filter(_moved_rows()).select(
        "dag_id", event_time.alias("first_at"), event_time.alias("last_at")
    )


def merge_spans(spans: DataFrame, now: datetime) -> DataFrame:
    """Merge activity spans into one per DAG and day; a gap within a day is too short to trigger an alert.

    Spans that start after ``now`` stay separate until ``now`` reaches them.
    """
    future_start = F.when(F.col("first_at") > timestamp_literal(now), F.col("first_at"))
    return (
        spans.groupBy("dag_id", F.to_date("first_at"), future_start)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .select("dag_id", "first_at", "last_at")
    )


def silences(spans: DataFrame, now: datetime) -> DataFrame:
    """Find gaps between merged spans longer than ``MAX_IDLE_TIME + IDLE_ALERT_HOLD``; the last may be ongoing."""
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("dag_id").orderBy("first_at")
    )
    return (
        spans.filter(F.col("first_at") <= timestamp_literal(now))
        .select(
            "dag_id",
            F.col("last_at").alias("silent_since"),
            (F.col("last_at") + F.lit(MAX_IDLE_TIME + IDLE_ALERT_HOLD)).alias(
                "alert_at"
            ),
            resumed_at.alias("resumed_at"),
        )
        .filter(F.coalesce("resumed_at", timestamp_literal(now)) > F.col("alert_at"))
    )


def _moved_rows() -> Column:
    return F.col("rows_affected") > 0
