"""Historical backfill that publishes to the mart only the days that pass quality checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.amounts import sum_amounts
from raincheck.functions.dates import as_utc, between_days, timestamp_literal, on_days
from raincheck.jobs.mart_refresh import publish_days, delete_stale_mart_rows
from raincheck.jobs.sales_load import load_sales
from raincheck.jobs.sales_staging import quarantine_lines
from raincheck.jobs.weather_rollup import upsert_weather_days
from raincheck.operators.constraints import not_null, with_rejection_reason
from raincheck.operators.merge import take
from raincheck.plans.quality import day_verdicts
from raincheck.sources.feeds import Feeds
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.table import Days, distinct_days
from raincheck.sources.warehouse import Warehouse

_CHECK_RESULT_COLUMNS = (
    "line_count",
    "null_store_ids",
    "future_transactions",
    "published",
)


def backfill(
    warehouse: Warehouse,
    feeds: Feeds,
    now: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    *,
    reload: bool = False,
    days_per_step: int = 92,
    stop_after_steps: int | None = None,
) -> DataFrame:
    """Load every day that has sales, optionally within a range, and return the state of each checked day.

    All check results are recorded first. Sales and weather are then loaded in a single pass over each
    feed, regardless of history length. Days are then published and checkpointed in batches of
    ``days_per_step``. A day that fails its checks is cleaned and stored, but excluded or removed from
    the mart. A restart resumes after the last completed batch. A later ``now`` also retries the failed
    days and, with ``reload``, reprocesses the published ones too.
    """
    quarantine_lines(
        warehouse,
        with_rejection_reason(feeds.lines, not_null("transaction_date")),
        "undated",
    )
    period = (first_day or date.min, last_day or date.max)
    checkpoints = warehouse.backfilled_days
    is_completed = (F.col("checked_at") == timestamp_literal(now)) | (
        F.col("published") & F.lit(not reload)
    )
    completed_days = distinct_days(
        checkpoints.read().filter(is_completed), "report_date"
    )
    pending_lines = feeds.lines.filter(
        between_days("sale_date", *period) & ~on_days("sale_date", completed_days)
    )
    publishable = _record_check_results(warehouse, pending_lines, now)

    observed_days = distinct_days(
        feeds.weather_raw.filter(between_days("extraction_date", *period)),
        "extraction_date",
    )
    weather_only_days = observed_days - completed_days - set(publishable)
    days = sorted(publishable)
    batches = [
        days[start : start + days_per_step]
        for start in range(0, len(days), days_per_step)
    ][:stop_after_steps]
    days_to_load = {day for batch in batches for day in batch}
    if days_to_load:
        load_sales(
            warehouse,
            tune_shuffle_partitions(feeds.on_days(days_to_load).lines),
            f"backfill_{as_utc(now):%Y%m%dT%H%M%S}",
            now,
        )
    if weather_days := days_to_load | weather_only_days:
        _roll_up(warehouse, feeds, now, weather_days)

    for batch in batches:
        passed_days = [day for day in batch if publishable[day]]
        warehouse.mart.empty_days(set(batch) - set(passed_days))
        cleaned_lines = warehouse.sales.read(passed_days)
        delete_stale_mart_rows(warehouse, cleaned_lines, passed_days)
        publish_days(warehouse, cleaned_lines, feeds, now, passed_days)
        checkpoints.append(
            checkpoints.rows_of([(day, publishable[day], as_utc(now)) for day in batch])
        )
    return get_backfill_state(warehouse)


def get_backfill_state(warehouse: Warehouse) -> DataFrame:
    """Return each checked day's result with its row count and total sales in the mart."""
    mart_totals = (
        warehouse.mart.read()
        .groupBy("report_date")
        .agg(
            F.count("*").alias("mart_rows"),
            sum_amounts("total_sales").alias("total_sales"),
        )
    )
    return (
        warehouse.day_verdicts.read()
        .join(mart_totals, "report_date", "left")
        .fillna({"mart_rows": 0, "total_sales": 0})
        .select("report_date", *_CHECK_RESULT_COLUMNS, "mart_rows", "total_sales")
    )


def _roll_up(warehouse: Warehouse, feeds: Feeds, now: datetime, days: Days) -> None:
    upsert_weather_days(
        warehouse,
        tune_shuffle_partitions(feeds.on_days(days).weather_raw),
        feeds.city_aliases,
        now,
        days,
    )


def _record_check_results(
    warehouse: Warehouse, lines: DataFrame, now: datetime
) -> dict[date, bool]:
    """Upsert a check result for each day in ``lines`` and return whether each day is publishable."""
    results = day_verdicts(lines, now).collect()
    table = warehouse.day_verdicts
    table.upsert(
        table.rows_of([(*result, as_utc(now)) for result in results]),
        take(*_CHECK_RESULT_COLUMNS, "checked_at"),
    )
    return {result.report_date: result.published for result in results}
