"""Queries that fetch, archive, parse and aggregate weather data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import timestamp_literal
from raincheck.jobs import weather_ingestion, weather_retry, weather_rollup
from raincheck.operators.constraints import filter_rejected
from raincheck.operators.projection import conform, union_by_name
from raincheck.plans import coverage, forecasts, service_log, weather
from raincheck.queries.period import NOW, TODAY, WEEK_AGO
from raincheck.session import core_count
from raincheck.sources import lake
from raincheck.sources.feeds import Feeds, read_input
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse
from raincheck.sources.weather_service import RecordedService


def weather_ingestion_job(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the hourly weather job against the recorded service and return each request's outcome."""
    warehouse = Warehouse.scratch(spark)
    requests = _read_calls(spark, data_dir, "city")
    return weather_ingestion.ingest_weather(
        warehouse, requests, RecordedService(), core_count(spark), now
    ).outcomes


def weather_retry_job(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Send all requests to the recorded service, retry failures up to three times and return each request's state."""
    warehouse = Warehouse.scratch(spark)
    calls = read_input(spark, data_dir, "weather_calls")
    service = RecordedService()
    parallelism = core_count(spark)
    responses = weather_ingestion.fetch_and_store(
        warehouse, calls, service, parallelism
    )
    weather_ingestion.archive_and_stage_responses(
        warehouse, responses.filter(F.col("endpoint") == "city"), now
    )
    for _ in range(weather_retry.MAX_RUNS - 1):
        weather_retry.retry_requests(
            warehouse, service, parallelism, now, recording=calls
        )
    staged_df = (
        warehouse.staged_weather.read()
        .select("ingestion_id", F.lit(True))
        .toDF("request_id", "staged")
    )
    return (
        weather_retry.get_request_states(warehouse)
        .withColumnRenamed("replied_at", "answered_at")
        .join(staged_df, "request_id", "left")
        .fillna({"staged": False})
        .select(
            "request_id",
            "endpoint",
            "runs",
            "attempts",
            "outcome",
            "answered_at",
            "body_text",
            "staged",
        )
    )


def fetch_weather_by_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the current weather for each requested coordinate pair from the recorded service."""
    return weather.parse_coordinate_responses(
        _fetch_responses(spark, data_dir, "coords")
    )


def fetch_forecast_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested forecasts from the recorded service and return one row per three-hour slot."""
    return forecasts.parse_forecast_slots(_fetch_responses(spark, data_dir, "forecast"))


def logged_forecast_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse forecast slots directly from the call log, for analyses that do not need to fetch or store responses."""
    return forecasts.parse_forecast_slots(
        service_log.with_logged_responses(_read_calls(spark, data_dir, "forecast"))
    )


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every payload into typed readings. Rejected payloads are also written to quarantine."""
    parsed_df = materialize(
        weather.parse_payloads(read_input(spark, data_dir, "weather_raw"))
        .withColumn("rejected", F.col("reason").isNotNull())
        .withColumn("raw_json", F.when(F.col("rejected"), F.col("raw_json")))
    )
    Warehouse.scratch(spark).rejected_weather.append(filter_rejected(parsed_df))
    return parsed_df.select(
        "ingestion_id",
        "city_name",
        "extraction_timestamp",
        *schemas.READINGS,
        "rejected"
    )


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by city and day, using the store dimension's city names."""
    feeds = Feeds.from_folder(spark, data_dir)
    return weather.weather_daily(feeds.weather_raw, feeds.city_aliases)


def weather_rollup_job(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the daily weather job on a table last built one day earlier and return the updated table."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    weather_ingestion.stage_payloads(warehouse, feeds.weather_raw)
    previous_run_at = now - timedelta(days=1)
    previous_payloads = warehouse.feeds().arrived_before(previous_run_at).weather_raw
    weather_rollup.upsert_weather_days(
        warehouse, previous_payloads, feeds.city_aliases, previous_run_at
    )
    weather_rollup.roll_up_yesterday(warehouse, feeds.city_aliases, now)
    return conform(
        warehouse.weather_daily.read(),
        schemas.WEATHER_DAILY | {"etl_created_at": "timestamp"},
    )


def forecast_precipitation_fill(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the daily weather table with precipitation filled from the latest forecasts."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    weather_rollup.upsert_weather_days(
        warehouse, feeds.weather_raw, feeds.city_aliases, now
    )
    weather_rollup.fill_precipitation(warehouse, logged_forecast_slots(spark, data_dir))
    unchanged_columns = ("avg_temperature", "dominant_weather", "measurements_count")
    return warehouse.weather_daily.read().select(
        "date", "city_name", "total_precipitation", "forecast_slots", *unchanged_columns
    )


def raw_lake_archive(
    spark: SparkSession, data_dir: str, *, first_run: datetime = WEEK_AGO
) -> DataFrame:
    """Archive payloads in two batches split at ``first_run`` and summarize each hourly partition."""
    lake_root = Warehouse.scratch(spark).lake
    payloads = read_input(spark, data_dir, "weather_raw")
    in_first_batch = F.col("ingested_at") < timestamp_literal(first_run)
    lake.archive(payloads.filter(in_first_batch), lake_root)
    lake.archive(payloads.filter(~in_first_batch), lake_root)
    return (
        lake.read_archive(spark, lake_root)
        .groupBy("lake_folder")
        .agg(
            F.count("*").alias("payload_count"),
            F.count_distinct("city_name").alias("city_count"),
            F.sum(F.length("raw_json")).alias("payload_chars"),
        )
    )


def raw_lake_replay(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Rebuild staging from the raw JSON documents alone, with one row per city and extraction timestamp."""
    warehouse = Warehouse.scratch(spark)
    lake.write_documents(read_input(spark, data_dir, "weather_raw"), warehouse.lake)
    replayed_df = weather_ingestion.replay_documents(
        warehouse, lake.read_documents(spark, warehouse.lake), now
    )
    return replayed_df.select(
        "city_name",
        "extraction_timestamp",
        "city_requested",
        *schemas.READINGS,
        "copies"
    )


def raw_weather_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = TODAY
) -> DataFrame:
    """Stage all payloads, purge the expired ones and return daily row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    payloads = Feeds.from_folder(spark, data_dir).weather_raw
    staging = warehouse.staged_weather
    staging.append(payloads)
    weather_rollup.purge_expired(warehouse, as_of)
    retained_flag = F.col("kept")
    return (
        union_by_name(payloads, staging.read().withColumn("kept", F.lit(True)))
        .groupBy("extraction_date")
        .agg(
            F.count_if(retained_flag.isNull()).alias("rows_before"),
            F.count(retained_flag).alias("rows_after"),
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature forecast error by city and lead time."""
    feeds = Feeds.from_folder(spark, data_dir)
    return forecasts.forecast_accuracy(
        logged_forecast_slots(spark, data_dir), feeds.weather_raw, feeds.city_aliases
    )


def weather_daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily temperature series for each store city."""
    return coverage.fill_temperature_gaps(
        weather_daily(spark, data_dir), read_input(spark, data_dir, "stores")
    )


def _read_calls(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_calls").filter(
        F.col("endpoint") == endpoint
    )


def _fetch_responses(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    requests = _read_calls(spark, data_dir, endpoint)
    return weather_ingestion.fetch_and_store(
        warehouse, requests, RecordedService(), core_count(spark)
    )
