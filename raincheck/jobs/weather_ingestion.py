"""Weather ingestion into the lake and staging, from the weather service, a feed or a lake replay."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import timestamp_literal, on_days
from raincheck.jobs.audit import FlowRun
from raincheck.operators.constraints import filter_valid, all_not_null, filter_rejected
from raincheck.operators.projection import conform
from raincheck.plans import weather
from raincheck.sources import lake
from raincheck.sources.scratch import cached, materialize
from raincheck.sources.warehouse import Warehouse
from raincheck.sources.weather_service import MAX_SLOTS, WeatherService, fetch


class IngestionResult(NamedTuple):
    """One outcome row per request, and the errors that failed the run, if any."""

    outcomes: DataFrame
    problems: list[str]


def build_city_requests(stores: DataFrame, endpoint: str, now: datetime) -> DataFrame:
    """Build one ``city`` or ``forecast`` request per store city."""
    return _build_hourly_requests(
        stores.select(F.col("city_name").alias("city_requested")), endpoint, now
    )


def build_point_requests(points: DataFrame, now: datetime) -> DataFrame:
    """Build one request per distinct ``lat`` and ``lon`` pair."""
    return _build_hourly_requests(
        points.select("lat", "lon").filter(all_not_null("lat", "lon")), "coords", now
    )


def fetch_and_store(
    warehouse: Warehouse,
    requests: DataFrame,
    service: WeatherService,
    max_in_flight: int,
) -> DataFrame:
    """Send the requests that have no stored response yet, and return one stored row per request.

    Failed attempts are stored too. Passing the same requests again retries only the failed ones.
    """
    table = warehouse.weather_answers
    days = table.days_of(requests) if table.has_files() else None
    stored_responses = table.read(days).filter(F.col("body_text").isNotNull())
    table.append(
        fetch(
            requests.join(stored_responses, "request_id", "left_anti"),
            service,
            max_in_flight,
        )
    )
    return _select_best_attempts(
        table.read(days).join(requests, "request_id", "left_semi")
    )


def ingest_weather(
    warehouse: Warehouse,
    requests: DataFrame,
    service: WeatherService,
    max_in_flight: int,
    now: datetime,
) -> IngestionResult:
    """Fetch each city's weather, archive every response and stage the valid ones. Runs hourly.

    Each write is idempotent, so a restart neither loses nor duplicates a payload.
    Failed and rejected requests do not block the others, but the run is logged as failed.
    """
    payloads = archive_and_stage_responses(
        warehouse, fetch_and_store(warehouse, requests, service, max_in_flight), now
    )
    counts = dict(payloads.groupBy("outcome").count().collect())
    errors = [
        f"{counts[outcome]} requests {outcome}"
        for outcome in ("failed", "rejected")
        if outcome in counts
    ]
    FlowRun(warehouse, "weather_ingestion", now).conclude(
        "ingest", counts.get("staged", 0), errors
    )
    outcomes = payloads.select(
        "request_id",
        "city_requested",
        "logical_date",
        "attempts",
        "outcome",
        "city_name",
        "extraction_timestamp",
        lake.lake_folder("extraction_timestamp").alias("lake_folder"),
    )
    return IngestionResult(outcomes, errors)


def archive_and_stage_responses(
    warehouse: Warehouse, responses: DataFrame, now: datetime
) -> DataFrame:
    """Idempotently archive the responses to city requests and stage the valid ones. Returns the parsed payloads."""
    timestamped = responses.withColumn("ingested_at", timestamp_literal(now))
    payloads = materialize(weather.parse_city_responses(timestamped).drop("body_text"))
    lake.archive(payloads.filter(all_not_null("extraction_timestamp")), warehouse.lake)
    warehouse.staged_weather.append_new(payloads.filter("outcome = 'staged'"))
    warehouse.rejected_weather.append_new(payloads.filter("outcome = 'rejected'"))
    return payloads


def stage_payloads(
    warehouse: Warehouse, payloads: DataFrame, keys: Sequence[str] | None = None
) -> None:
    """Parse payloads once, stage the valid ones with their readings, and quarantine the rest.

    Payloads whose ``keys`` (by default ID, city and timestamp) are already stored are skipped.
    """
    with cached(weather.parse_payloads(payloads)) as parsed:
        warehouse.staged_weather.append_new(filter_valid(parsed), keys)
        warehouse.rejected_weather.append_new(filter_rejected(parsed), keys)


def replay_documents(
    warehouse: Warehouse, documents: DataFrame, now: datetime
) -> DataFrame:
    """Restore staging from archived documents alone, and return them deduplicated by city and timestamp.

    Observations already in staging are left unchanged, so a replay is idempotent. The restored
    days are no longer marked as purged, so their daily weather can be recomputed.
    """
    ingestion_metadata = {"ingested_at": timestamp_literal(now)}
    with cached(weather.parse_documents(documents)) as parsed:
        rejected = (
            filter_rejected(parsed)
            .distinct()
            .withColumn("ingestion_id", F.xxhash64("raw_json"))
        )
        warehouse.rejected_weather.append_new(rejected.withColumns(ingestion_metadata))
        observations = materialize(weather.deduplicate_documents(filter_valid(parsed)))
    warehouse.staged_weather.append_new(
        observations.withColumns(ingestion_metadata),
        keys=["city_name", "extraction_timestamp"],
    )
    if warehouse.purged_days.has_files():
        restored_days = warehouse.staged_weather.days_of(observations)
        warehouse.purged_days.rewrite(
            lambda target: target.filter(~on_days("date", restored_days))
        )
    return observations


def _build_hourly_requests(
    locations: DataFrame, endpoint: str, now: datetime
) -> DataFrame:
    """Build one request per location. IDs are stable within an hour, so a restart can detect requests already sent."""
    common_columns = {
        "endpoint": F.lit(endpoint),
        "requested_at": F.date_trunc("hour", timestamp_literal(now)),
    }
    slot_count = F.lit(MAX_SLOTS if endpoint == "forecast" else None)
    requests = locations.distinct().withColumns(common_columns | {"cnt": slot_count})
    return conform(
        requests.withColumn(
            "request_id", F.xxhash64(*locations.columns, *common_columns)
        ),
        schemas.WEATHER_REQUEST,
    )


def _select_best_attempts(attempts: DataFrame) -> DataFrame:
    success_first_window = Window.partitionBy("request_id").orderBy(
        F.col("body_text").isNull()
    )
    return (
        attempts.withColumn("_try", F.row_number().over(success_first_window))
        .filter("_try = 1")
        .drop("_try")
    )
