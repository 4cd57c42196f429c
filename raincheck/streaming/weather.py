"""Structured Streaming queries for weather payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from raincheck import schemas
from raincheck.jobs.weather_ingestion import stage_payloads
from raincheck.jobs.weather_rollup import upsert_weather_days
from raincheck.plans.weather import get_valid_observations
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import cached
from raincheck.streaming.runner import StreamRunner

# Rows that match on these columns are the same payload, redelivered under a new ID.
PAYLOAD_DEDUP_KEY = ["city_name", "extraction_timestamp", "raw_json"]
_DIGEST_DEDUP_KEY = ["city_name", "extraction_timestamp", "payload_digest"]


def start_staging(runner: StreamRunner, payload_folder: str) -> StreamingQuery:
    """Start a stream that stages incoming payloads and quarantines invalid ones.

    Replayed payloads are deduplicated regardless of how late they arrive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stage_payloads(
            runner.warehouse,
            batch_df.dropDuplicates(PAYLOAD_DEDUP_KEY),
            _DIGEST_DEDUP_KEY,
        )

    return runner.each_batch(
        "weather_staging",
        runner.arrivals(payload_folder, schemas.WEATHER_RAW),
        process_batch,
    )


def start_daily_rollup(
    runner: StreamRunner, payload_folder: str, feeds: Feeds
) -> StreamingQuery:
    """Start a stream that upserts the daily weather rollup for each day with incoming observations.

    Staging is purged after a month, so the stream maintains its own observation history, which
    stores the readings and a digest instead of the raw payload.
    """
    warehouse = runner.warehouse
    seen_observations = runner.warehouse.seen_observations

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            seen_observations.conform(get_valid_observations(batch_df)).distinct()
        ) as observations_df:
            affected_days = seen_observations.days_of(observations_df)
            seen_observations.append_new(observations_df)
        upsert_weather_days(
            warehouse,
            seen_observations.read(affected_days),
            feeds.city_aliases,
            runner.now(),
            affected_days,
            keep_purged=False,
        )

    return runner.each_batch(
        "weather_daily",
        runner.arrivals(payload_folder, schemas.WEATHER_RAW),
        process_batch,
    )
