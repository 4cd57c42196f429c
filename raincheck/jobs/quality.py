"""Data quality jobs. All checks are evaluated and their results stored before any failure is raised."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import timestamp_literal
from raincheck.jobs.audit import FlowRun
from raincheck.operators.checks import (
    ChecksFailed,
    SqlCheck,
    get_failed_check_names,
    run_sql_checks,
)
from raincheck.plans.quality import audit_load, run_standard_checks
from raincheck.sources.feeds import Feeds
from raincheck.sources.warehouse import Warehouse


def run_standard_suite(
    warehouse: Warehouse,
    cleaned_lines: DataFrame,
    feeds: Feeds,
    day: date,
    now: datetime,
    *,
    fail_on_error: bool = True,
) -> DataFrame:
    """Run the eight standard checks on a day's cleaned lines. Failures raise ``ChecksFailed`` if ``fail_on_error``."""
    run = FlowRun(warehouse, "quality_suite", now, day)
    return _enforce_checks(
        run.record_checks(
            run_standard_checks(cleaned_lines, feeds.stores, feeds.products, day, now)
        ),
        fail_on_error,
    )


def audit_loads(
    warehouse: Warehouse,
    feeds: Feeds,
    first_day: date,
    last_day: date,
    now: datetime,
    flow: str = "load_audit",
    *,
    fail_on_error: bool = True,
) -> DataFrame:
    """Audit the cleaned sales table for each day in a range, without modifying it.

    A missing table is treated as empty. Failures raise ``ChecksFailed`` if ``fail_on_error`` is set.
    """
    if last_day < first_day:
        raise ValueError("the range of days must not end before it begins")
    results = audit_load(
        warehouse.sales.read(), feeds, first_day, last_day, now
    ).withColumnRenamed("sale_date", "day")
    stored_results = FlowRun(warehouse, flow, now, first_day).record_checks(results)
    return _enforce_checks(
        stored_results.withColumnRenamed("day", "sale_date"), fail_on_error
    )


def run_sql_suite(
    warehouse: Warehouse,
    checks: Sequence[SqlCheck],
    now: datetime,
    flow: str = "sql_checks",
) -> DataFrame:
    """Run SQL checks against the session's tables and views.

    Raises ``ChecksFailed`` for the failed checks that have ``fail_on_error`` set.
    """
    table = warehouse.sql_check_results
    load_id = FlowRun(warehouse, flow, now).run_id
    run_metadata = {"checked_at": timestamp_literal(now), "load_id": F.lit(load_id)}
    table.replace_partitions(
        run_sql_checks(warehouse.spark, checks).withColumns(run_metadata)
    )
    results = table.read().filter(F.col("load_id") == load_id)
    if blocking_failures := get_failed_check_names(
        results.filter("fail_on_error"), "task_id"
    ):
        raise ChecksFailed(blocking_failures)
    return results


def _enforce_checks(results: DataFrame, fail_on_error: bool) -> DataFrame:
    if fail_on_error and (failed_checks := get_failed_check_names(results)):
        raise ChecksFailed(failed_checks)
    return results
