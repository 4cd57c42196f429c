"""Operational queries for the audit log, pipeline health and weather API usage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import timestamp_literal
from raincheck.jobs.audit import append_events
from raincheck.operators.projection import conform
from raincheck.plans import health, service_log
from raincheck.queries.period import NOW
from raincheck.queries.quality import check_verdicts
from raincheck.sources.feeds import read_input
from raincheck.sources.warehouse import Warehouse

SECOND_LOG_WEEK = datetime(2026, 4, 15, tzinfo=UTC)


def audit_log_append(
    spark: SparkSession, data_dir: str, *, split: datetime = SECOND_LOG_WEEK
) -> DataFrame:
    """Return the audit log after appending two batches: the events before ``split``, then the rest."""
    warehouse = Warehouse.scratch(spark)
    events = read_input(spark, data_dir, "etl_log")
    in_first_batch = F.col("log_timestamp") < timestamp_literal(split)
    append_events(warehouse, events.filter(in_first_batch))
    append_events(warehouse, events.filter(~in_first_batch))
    return conform(warehouse.audit_log.read(), schemas.ETL_LOG)


def recent_task_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task failure with failure counts for its task, pipeline and runs over the preceding five minutes."""
    return health.recent_task_failures(read_input(spark, data_dir, "etl_log"))


def recent_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed check with its pipeline's check failures over the preceding ten minutes."""
    return health.recent_check_failures(check_verdicts(spark, data_dir))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took longer than an hour."""
    return health.slow_runs(read_input(spark, data_dir, "etl_log"))


def stale_sources(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Find pipelines that processed no rows in the last 24 hours."""
    return health.stale_sources(read_input(spark, data_dir, "etl_log"), now)


def tasks_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that failed permanently or never finished."""
    return health.tasks_to_restart(read_input(spark, data_dir, "etl_log"))


def weather_service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily weather API usage with the quota."""
    return service_log.service_usage(read_input(spark, data_dir, "weather_calls"))
