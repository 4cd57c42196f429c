"""Queries that build, refresh and export the sales and weather mart."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import as_utc, timestamp_literal, start_of_day
from raincheck.jobs import analytics, mart_refresh, reports, rollback
from raincheck.jobs.backfill import backfill
from raincheck.jobs.daily_run import DailyRun
from raincheck.plans import mart, weather
from raincheck.queries.period import (
    BAD_IMPORT_DAY,
    FIRST_DAY,
    LAST_DAY,
    LAST_NIGHT,
    NOW,
    WEEK_AGO,
)
from raincheck.queries.weather import weather_daily
from raincheck.sources.csv_files import read_reports
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import materialize
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.warehouse import Warehouse


def daily_sales_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    since: date | None = None
) -> DataFrame:
    """Return each active store's daily sales, top category and weather, optionally filtered by ``day`` or ``since``."""
    feeds = Feeds.from_folder(spark, data_dir).on_days(day and [day])
    if since:
        feeds = feeds.since(since)
    weather_days = weather.weather_daily(
        tune_shuffle_partitions(feeds.weather_raw), feeds.city_aliases
    )
    return mart.daily_sales_weather(
        tune_shuffle_partitions(feeds.lines), feeds.stores, feeds.products, weather_days
    )


def mart_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: datetime = WEEK_AGO,
    now: datetime = NOW
) -> DataFrame:
    """Return the stored mart after a full build at ``first_run`` and an incremental refresh at ``now``."""
    return _build_and_refresh_mart(spark, data_dir, first_run, now).mart.read()


def mart_refresh_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: datetime = WEEK_AGO,
    now: datetime = NOW
) -> DataFrame:
    """Return the inserted and updated row counts for a full mart build and a later refresh."""
    return (
        _build_and_refresh_mart(spark, data_dir, first_run, now)
        .mart_refreshes.read()
        .drop("load_id")
    )


def mart_sales_only_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh sales from the lines imported before their nightly cutoff, then from all lines.

    ``existed`` flags the rows created by the first refresh.
    """
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    cutoff = F.col("sale_date").cast("timestamp") + F.lit(
        LAST_NIGHT - start_of_day(LAST_DAY)
    )
    mart_refresh.refresh_sales_only(
        warehouse, feeds.lines.filter(F.col("imported_at") < cutoff), feeds, LAST_NIGHT
    )
    mart_refresh.refresh_sales_only(warehouse, feeds.lines, feeds, NOW)
    existed = F.col("etl_created_at") == timestamp_literal(LAST_NIGHT)
    return warehouse.mart.read().select(*schemas.MART_SALES, existed.alias("existed"))


def mart_weather_patch(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Write a sales-only mart, then update its weather columns. ``patched`` flags rows that received weather data."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    mart_refresh.upsert_mart(
        warehouse,
        mart.aggregate_store_revenue(
            tune_shuffle_partitions(feeds.lines), feeds.stores
        ),
        now,
    )
    mart_refresh.update_mart_weather(warehouse, weather_daily(spark, data_dir))
    # Precipitation is non-null in every daily weather row, even one with no readings.
    patched = F.col("precipitation_mm").isNotNull().alias("patched")
    return warehouse.mart.read().select(
        *mart.STORE_DAY_KEY, "city_name", "total_sales", *schemas.MART_WEATHER, patched
    )


def daily_report(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY
) -> DataFrame:
    """Compute one day's report on demand, in display order, without exporting it."""
    return mart.daily_report(daily_sales_weather(spark, data_dir, day=day), day)


def daily_report_job(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY, now: datetime = NOW
) -> DataFrame:
    """Export one day of the stored mart as a dated report and return the exported rows."""
    warehouse = Warehouse.scratch(spark)
    mart_refresh.upsert_mart(
        warehouse, daily_sales_weather(spark, data_dir, day=day), now, [day]
    )
    reports.export_daily_report(warehouse, day, warehouse.exports)
    return read_reports(spark, warehouse.exports, day).select(*schemas.DAILY_REPORT)


def report_export_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY
) -> DataFrame:
    """Export the report for each day in the date range and return one status record per day."""
    report_rows = materialize(
        daily_sales_weather(spark, data_dir).select(*schemas.DAILY_REPORT)
    )
    return reports.export_all_reports(
        report_rows, Warehouse.scratch(spark).exports, first_day, last_day
    )


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY, now: datetime = NOW
) -> DataFrame:
    """Run the daily pipeline end to end, with a restart halfway, and return each step's output totals."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    DailyRun(warehouse, feeds, day, now).execute(stop_after="ods_sales")
    resumed_run = DailyRun(warehouse, feeds, day, now)
    resumed_run.execute()
    return resumed_run.summary()


def warehouse_gated_backfill(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Backfill the full history, with a restart after the first step, and return each day's status."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    backfill(warehouse, feeds, now, stop_after_steps=1)
    return backfill(warehouse, feeds, now)


def mart_analytics_job(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: datetime = WEEK_AGO,
    now: datetime = NOW
) -> DataFrame:
    """Publish the correlation and ranking reports after each of two refreshes and return control totals per city."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    for available_feeds, run_time in (
        (feeds.arrived_before(first_run), first_run),
        (feeds, now),
    ):
        mart_refresh.refresh_mart(warehouse, available_feeds, run_time)
        analytics.publish_analytics(
            warehouse, as_utc(run_time).date(), warehouse.exports
        )
    return analytics.compute_control_totals(spark, warehouse.exports)


def _build_and_refresh_mart(
    spark: SparkSession, data_dir: str, first_run: datetime, now: datetime
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    mart_refresh.refresh_mart(warehouse, feeds.arrived_before(first_run), first_run)
    mart_refresh.refresh_mart(warehouse, feeds, now)
    return warehouse
