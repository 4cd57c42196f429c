"""CLI job commands. Each takes a job context and options, and may return metrics to report."""

import json
import os
import pkgutil
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import previous_day, timestamp_literal
from raincheck.jobs import backfill as backfill_job
from raincheck.jobs import (
    analytics,
    audit,
    dimensions,
    mart_refresh,
    quality,
    reports,
    rollback,
    sales_database,
    sales_load,
    sales_staging,
    weather_ingestion,
    weather_retry,
    weather_rollup,
)
from raincheck.jobs.daily_run import DailyRun
from raincheck.models import product_demand, stock_plan
from raincheck.operators.checks import SqlCheck
from raincheck.plans.forecasts import parse_forecast_slots
from raincheck.plans.orders import order_quantities
from raincheck.plans.weather import parse_coordinate_responses
from raincheck.sources import csv_files, lake
from raincheck.sources.database import MART_TABLE, Database
from raincheck.sources.feeds import Feeds, read_table
from raincheck.sources.literals import create_local_dataframe
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse
from raincheck.sources.weather_service import (
    HttpService,
    RecordedService,
    WeatherService,
)
from raincheck.streaming import alerts
from raincheck.streaming import sales as sales_streams
from raincheck.streaming import weather as weather_streams
from raincheck.streaming.runner import StreamRunner, await_queries

COMMANDS: list[Callable] = []


class RunFailed(RuntimeError):
    """Raised to mark a run as failed, even if the job completed some of its work."""


class Context(NamedTuple):
    """The warehouse, input feeds and reference time for a job run."""

    warehouse: Warehouse
    feeds: Feeds
    now: datetime

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def yesterday(self) -> date:
        """The last complete UTC day."""
        return previous_day(self.now)

    def recent_days(self, count: int) -> list[date]:
        """Return the last ``count`` dates, including today, in descending order."""
        return [self.now.date() - timedelta(days=offset) for offset in range(count)]


class ServiceOptions(NamedTuple):
    """Options shared by all jobs that call the weather service."""

    service_url: str | None = None
    recorded_calls: str | None = None
    max_in_flight: int = 8
    units: str = "metric"
    language: str = "ru"

    def client(self) -> WeatherService:
        """Create either a live HTTP client or a client that replays recorded calls."""
        if bool(self.service_url) == bool(self.recorded_calls):
            raise RunFailed("give either --service-url or --recorded-calls")
        if self.recorded_calls:
            return RecordedService()
        return HttpService(self.service_url, units=self.units, language=self.language)

    def recording(self, spark: SparkSession) -> DataFrame | None:
        """Read the recorded calls, or return ``None`` if no recording is configured."""
        return (
            read_table(spark, self.recorded_calls, schemas.WEATHER_CALLS)
            if self.recorded_calls
            else None
        )


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def seed_dimensions(run: Context) -> None:
    """Copy new stores, products and city aliases from the input into the warehouse."""
    dimensions.seed_dimensions(run.warehouse, run.feeds)


@command
def update_stores(run: Context, source: str) -> None:
    """Upsert stores from a Parquet update feed."""
    dimensions.upsert_stores(
        run.warehouse, _read_feed(run.spark, source, schemas.STORE_UPDATES)
    )


@command
def update_products(run: Context, source: str) -> None:
    """Upsert products from a Parquet update feed."""
    dimensions.upsert_products(
        run.warehouse, _read_feed(run.spark, source, schemas.PRODUCT_UPDATES)
    )


@command
def import_sales(run: Context, source: str) -> None:
    """Import a directory of point-of-sale CSV exports into staging."""
    sales_staging.import_till_records(
        run.warehouse, csv_files.read_text_lines(run.spark, source, run.now)
    )


@command
def copy_sales(run: Context, table: str, only_day: date | None = None) -> None:
    """Stage receipt lines from a database table, either in full (e.g. for a migration) or for one day."""
    lines_df = sales_database.extract_lines(_get_database(run), only_day, table)
    sales_staging.stage_sales(run.warehouse, lines_df, table, run.now)


@command
def transform_database(
    run: Context,
    day: date | None = None,
    table: str = sales_database.STAGING_TABLE,
    cleaned_table: str = sales_database.CLEANED_TABLE,
) -> dict:
    """Clean one day of lines from the database's staging table and load them into its cleaned table."""
    day = day or run.yesterday
    batch_id = f"run_{run.now:%Y%m%dT%H%M%S}"
    rows_affected = sales_database.transform_database_day(
        _get_database(run), day, run.now, batch_id, table, cleaned_table
    )
    return {"rows_affected": rows_affected}


@command
def roll_back_sales(run: Context, batch_ids: list[str]) -> dict:
    """Roll back import batches from staging, the cleaned table and the mart."""
    batches_df = create_local_dataframe(
        run.spark, {"batch_id": "string"}, [(batch_id,) for batch_id in batch_ids]
    )
    return rollback.roll_back_batches(
        run.warehouse, batches_df, run.feeds.products, run.now
    )


@command
def export_sales(run: Context, output: str) -> None:
    """Export all staged lines as CSV to a new directory."""
    csv_files.export_sales(run.feeds.lines, output)


@command
def validate_sales(run: Context, day: date | None = None, strict: bool = False) -> None:
    """Split one day of staged lines into valid and rejected rows."""
    day = day or run.yesterday
    sales_staging.validate_sales(
        run.warehouse,
        run.feeds.on_days([day]).lines,
        f"valid_{day:%Y%m%d}",
        strict=strict,
    )


@command
def transform_sales(run: Context, day: date | None = None) -> None:
    """Clean and load one day of sales, refresh them in the mart, and run quality checks (nightly)."""
    if failed_checks := sales_load.transform_day(
        run.warehouse, run.feeds, day or run.yesterday, run.now
    ):
        raise RunFailed("quality checks failed: " + ", ".join(failed_checks))


@command
def reload_sales(
    run: Context, first_day: date, last_day: date, whole_table: bool = False
) -> None:
    """Reload a date range in the cleaned sales table."""
    lines_df = run.feeds.lines.filter(F.col("sale_date").between(first_day, last_day))
    sales_load.load_sales(
        run.warehouse,
        lines_df,
        f"reload_{run.now:%Y%m%dT%H%M%S}",
        run.now,
        whole_table=whole_table,
    )


@command
def merge_sales(run: Context, since: datetime) -> None:
    """Merge newly imported batches into the cleaned sales table on its primary key."""
    lines_df = run.feeds.lines.filter(F.col("imported_at") >= timestamp_literal(since))
    sales_load.merge_sales(run.warehouse, lines_df, f"merge_{since:%Y%m%dT%H%M%S}")


@command
def ingest_weather(run: Context, service: ServiceOptions) -> None:
    """Fetch, archive and stage the current weather for every store city (hourly)."""
    client = service.client()
    requests_df = _build_requests(run, "city", service)
    result = weather_ingestion.ingest_weather(
        run.warehouse, requests_df, client, service.max_in_flight, run.now
    )
    if result.problems:
        raise RunFailed(", ".join(result.problems))


@command
def ingest_forecasts(run: Context, service: ServiceOptions) -> dict:
    """Fetch and store the forecast for every store city."""
    client = service.client()
    requests_df = _build_requests(run, "forecast", service)
    responses_df = weather_ingestion.fetch_and_store(
        run.warehouse, requests_df, client, service.max_in_flight
    )
    return (
        responses_df.agg(
            F.count("*").alias("requests"), F.count("body_text").alias("answered")
        )
        .first()
        .asDict()
    )


@command
def fetch_points(
    run: Context, source: str, output: str, service: ServiceOptions
) -> None:
    """Fetch the current weather for each lat/lon pair in a Parquet table and write it to a new directory."""
    if not service.service_url:
        raise RunFailed("give --service-url, since no log has replies for new points")
    points_df = read_table(
        run.spark, source, schemas.select_fields(schemas.WEATHER_REQUEST, "lat", "lon")
    )
    requests_df = weather_ingestion.build_point_requests(points_df, run.now)
    responses_df = weather_ingestion.fetch_and_store(
        run.warehouse, requests_df, service.client(), service.max_in_flight
    )
    parse_coordinate_responses(responses_df).write.parquet(output)


@command
def retry_weather(run: Context, service: ServiceOptions, days: int = 2) -> dict:
    """Retry recent requests that have not yet succeeded and stage the responses."""
    client = service.client()
    recent_days = run.recent_days(days)
    recorded_calls_df = service.recording(run.spark)
    backlog = weather_retry.retry_requests(
        run.warehouse,
        client,
        service.max_in_flight,
        run.now,
        recent_days,
        recorded_calls_df,
    )
    if backlog.open or backlog.abandoned:
        raise RunFailed(f"{backlog.open} requests open, {backlog.abandoned} abandoned")
    return {"recovered": backlog.recovered}


@command
def stage_weather(run: Context, source: str) -> None:
    """Archive and stage a Parquet feed of weather payloads."""
    payloads_df = read_table(run.spark, source, schemas.WEATHER_RAW)
    lake.archive(payloads_df, run.warehouse.lake)
    weather_ingestion.stage_payloads(run.warehouse, payloads_df)


@command
def replay_lake(
    run: Context, source: str | None = None, one_per_file: bool = False
) -> None:
    """Restore weather staging from archived documents, read from the warehouse's data lake by default."""
    documents_df = lake.read_documents(
        run.spark, source or run.warehouse.lake, one_per_file=one_per_file
    )
    weather_ingestion.replay_documents(run.warehouse, documents_df, run.now)


@command
def roll_up_weather(
    run: Context, keep_days: int = weather_rollup.RETENTION_DAYS
) -> dict:
    """Roll up yesterday's staged observations, then purge expired observations (daily)."""
    purged_days = weather_rollup.roll_up_yesterday(
        run.warehouse, run.feeds.city_aliases, run.now, keep_days
    )
    return {"purged_days": len(purged_days)}


@command
def fill_precipitation(run: Context, days: int = 7) -> None:
    """Fill in precipitation for recent days from the stored forecasts."""
    weather_rollup.fill_precipitation(
        run.warehouse, _read_forecast_slots(run, days), run.recent_days(days)
    )


@command
def refresh_mart(run: Context) -> dict:
    """Recompute the mart for dates affected by new or late-arriving rows."""
    return mart_refresh.refresh_mart(run.warehouse, run.feeds, run.now)._asdict()


@command
def patch_weather(run: Context, day: date | None = None) -> None:
    """Update one day of the mart with the stored daily weather."""
    days = [day or run.yesterday]
    mart_refresh.update_mart_weather(
        run.warehouse, run.warehouse.weather_daily.read(days), days
    )


@command
def daily_run(run: Context, day: date | None = None) -> dict:
    """Run the daily pipeline: load the feeds, run checks, update the mart and export the report."""
    job = DailyRun(run.warehouse, run.feeds, day or run.yesterday, run.now)
    job.execute()
    return dict(job.summary().select("step", "row_count").collect())


@command
def backfill(
    run: Context,
    first_day: date | None = None,
    last_day: date | None = None,
    reload: bool = False,
) -> dict:
    """Backfill historical data, publishing only the days that pass the quality checks."""
    state_df = backfill_job.backfill(
        run.warehouse, run.feeds, run.now, first_day, last_day, reload=reload
    )
    return {
        "blocked_days": sorted(
            row.report_date for row in state_df.filter("NOT published").collect()
        )
    }


@command
def report(run: Context, day: date | None = None, output: str | None = None) -> dict:
    """Export one day of the mart as a dated report (every morning)."""
    return reports.export_daily_report(
        run.warehouse, day or run.yesterday, output or run.warehouse.exports
    )._asdict()


@command
def publish(run: Context, day: date | None = None, table: str = MART_TABLE) -> None:
    """Publish one day of the mart to a relational database."""
    day = day or run.yesterday
    _get_database(run).publish_mart(run.warehouse.mart.read([day]), day, table)


@command
def publish_analytics(
    run: Context, as_of: date | None = None, output: str | None = None
) -> None:
    """Publish the correlation and ranking reports from the stored mart."""
    analytics.publish_analytics(
        run.warehouse, as_of or run.now.date(), output or run.warehouse.exports
    )


@command
def check(run: Context, day: date | None = None) -> None:
    """Run the eight standard quality checks on one day of the cleaned sales table."""
    quality.run_standard_suite(
        run.warehouse,
        run.warehouse.sales.read(),
        run.feeds,
        day or run.yesterday,
        run.now,
    )


@command
def audit_loads(run: Context, first_day: date, last_day: date) -> None:
    """Audit the cleaned sales table for each day in a range, including for staged lines that were not loaded."""
    quality.audit_loads(run.warehouse, run.feeds, first_day, last_day, run.now)


@command
def check_sql(run: Context, checks: str, day: date | None = None) -> dict:
    """Run SQL checks on the views staged_sales, sales, stores, products, weather_daily and mart."""
    warehouse, feeds = run.warehouse, run.feeds
    views = {
        "staged_sales": feeds.lines,
        "sales": warehouse.sales.read(),
        "stores": feeds.stores,
        "products": feeds.products,
        "weather_daily": warehouse.weather_daily.read(),
        "mart": warehouse.mart.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    default_params = {"day": day or run.yesterday, "now": run.now}
    check_configs = json.loads(Path(checks).read_text(encoding="utf-8"))
    suite = [
        SqlCheck(
            **config | {"parameters": default_params | config.get("parameters", {})}
        )
        for config in check_configs
    ]
    return dict(
        quality.run_sql_suite(warehouse, suite, run.now)
        .select("task_id", "check_passed")
        .collect()
    )


@command
def append_events(run: Context, source: str) -> None:
    """Append a Parquet feed of task events to the audit log."""
    audit.append_events(run.warehouse, read_table(run.spark, source, schemas.ETL_LOG))


@command
def plan_stock(run: Context, output: str) -> None:
    """Refit the demand models and write order recommendations based on stored forecasts to a new directory."""
    stock_plan.fit_demand_models(
        run.warehouse, run.feeds, run.warehouse.weather_daily.read(), run.now.date()
    )
    stock_plan.build_stock_plan(
        run.warehouse, run.feeds, _read_forecast_slots(run, 1), run.now
    ).write.parquet(output)


@command
def plan_orders(run: Context, source: str, output: str) -> None:
    """Forecast five-day demand per product and write order quantities in packs, given Parquet stock counts."""
    warehouse = run.warehouse
    feeds = run.feeds
    as_of_dates = [run.now.date()]
    daily_sales_df = materialize(product_demand.aggregate_daily_product_sales(feeds))
    product_demand.fit(
        warehouse, daily_sales_df, warehouse.weather_daily.read(), as_of_dates
    )
    demand_df = product_demand.predict(
        warehouse, feeds.stores, _read_forecast_slots(run, 1), as_of_dates
    )
    stock_counts_df = read_table(run.spark, source, schemas.STOCK_COUNTS)
    order_quantities(demand_df, stock_counts_df, feeds.products, run.now).write.parquet(
        output
    )


@command
def stream_weather_staging(
    run: Context, source: str, interval: str | None = None
) -> None:
    """Stream weather payloads from a directory into staging."""
    await_queries(
        weather_streams.start_staging(StreamRunner(run.warehouse, interval), source)
    )


@command
def stream_weather_daily(
    run: Context, source: str, interval: str | None = None
) -> None:
    """Stream weather payloads from a directory and update the daily weather rollup."""
    await_queries(
        weather_streams.start_daily_rollup(
            StreamRunner(run.warehouse, interval), source, run.feeds
        )
    )


@command
def stream_sales_cleaning(
    run: Context, source: str, interval: str | None = None
) -> None:
    """Stream receipt lines from a directory and clean or quarantine them."""
    await_queries(
        *sales_streams.start_cleaning(StreamRunner(run.warehouse, interval), source)
    )


@command
def stream_mart(run: Context, source: str, interval: str | None = None) -> None:
    """Stream receipt lines from a directory and update the mart."""
    await_queries(
        sales_streams.start_mart(
            StreamRunner(run.warehouse, interval), source, run.feeds
        )
    )


@command
def stream_hourly(
    run: Context, source: str, weather_source: str, interval: str | None = None
) -> None:
    """Stream the sales and weather feeds and update hourly sales and temperature per city."""
    await_queries(
        sales_streams.start_hourly(
            StreamRunner(run.warehouse, interval), source, weather_source, run.feeds
        )
    )


@command
def stream_alerts(run: Context, source: str, interval: str | None = None) -> None:
    """Stream task events from a directory and update failure alerts and ingestion gaps."""
    runner = StreamRunner(
        run.warehouse, interval, fixed_time=None if interval else run.now
    )
    await_queries(
        alerts.start_failure_alerts(runner, source),
        alerts.start_silence_watch(runner, source),
    )
    alerts.refresh_ingestion_gaps(run.warehouse, runner.now())


@command
def query(run: Context, name: str, source: str, output: str | None = None) -> None:
    """Run a predefined query on a directory of input tables and show the result or write it as Parquet."""
    try:
        query_fn = pkgutil.resolve_name("raincheck.queries." + name.replace(".", ":"))
    except (ImportError, AttributeError, ValueError):
        raise RunFailed(
            f"there is no query {name}; name it as <area>.<query>"
        ) from None
    result_df = query_fn(run.spark, source)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _get_database(run: Context) -> Database:
    if not (url := os.environ.get("DATABASE_URL")):
        raise RunFailed("set $DATABASE_URL to the database's JDBC address")
    driver_class = os.environ.get("DATABASE_JDBC_CLASS")
    return Database(run.spark, url, {"driver": driver_class} if driver_class else {})


def _read_feed(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read only the schema columns present in the files, so missing columns get their defaults downstream."""
    df = spark.read.parquet(path)
    return df.select(*(name for name in schema if name in df.columns))


def _build_requests(run: Context, endpoint: str, service: ServiceOptions) -> DataFrame:
    if (recorded_calls_df := service.recording(run.spark)) is not None:
        return recorded_calls_df.filter(F.col("endpoint") == endpoint)
    return weather_ingestion.build_city_requests(run.feeds.stores, endpoint, run.now)


def _read_forecast_slots(run: Context, days: int) -> DataFrame:
    """Read the slots of all stored forecasts whose horizon may overlap the last ``days`` days."""
    responses_df = run.warehouse.weather_answers.read(
        run.recent_days(days + stock_plan.HORIZON_DAYS)
    )
    return parse_forecast_slots(responses_df, "requested_at")
