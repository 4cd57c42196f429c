"""Retries for weather service requests that failed in earlier runs."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.jobs.audit import FlowRun
from raincheck.jobs.weather_ingestion import archive_and_stage_responses
from raincheck.sources.scratch import materialize
from raincheck.sources.table import Days
from raincheck.sources.warehouse import Warehouse
from raincheck.sources.weather_service import WeatherService, fetch

# A request is abandoned after its initial run and three retries.
MAX_RUNS = 4


class RetryBacklog(NamedTuple):
    """Counts of requests that were recovered by a retry, are still retryable, or were abandoned."""

    recovered: int
    open: int
    abandoned: int


def get_request_states(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Return each stored request with its total ``runs`` and ``attempts``, its response and its ``outcome``.

    The outcome is ``answered`` (in the first run), ``recovered`` (in a later run), ``open`` or ``abandoned``.
    """
    run_count = F.col("runs")
    has_response = F.col("body_text").isNotNull()
    outcome = (
        F.when(has_response & (run_count == 1), "answered")
        .when(has_response, "recovered")
        .when(run_count < MAX_RUNS, "open")
        .otherwise("abandoned")
    )
    # Only a request's successful attempt has a response timestamp and body, so max() selects its values.
    response_columns = (F.max(name).alias(name) for name in ("replied_at", "body_text"))
    return (
        warehouse.weather_answers.read(days)
        .groupBy(*schemas.WEATHER_REQUEST)
        .agg(
            F.count("*").cast("int").alias("runs"),
            F.sum("attempts").cast("int").alias("attempts"),
            *response_columns,
        )
        .withColumn("outcome", outcome)
    )


def retry_requests(
    warehouse: Warehouse,
    service: WeatherService,
    max_in_flight: int,
    now: datetime,
    days: Days = None,
    recording: DataFrame | None = None,
) -> RetryBacklog:
    """Retry the open requests for ``days``, then archive and stage the recovered city responses.

    If the service replays a response log, pass that log as ``recording``. Responses that an interrupted
    retry stored but did not stage are ingested too. The run is logged as failed if any request for
    these days still has no response.
    """
    pending = get_request_states(warehouse, days).filter("outcome = 'open'")
    requests = pending.select(
        *schemas.WEATHER_REQUEST, F.col("attempts").alias("earlier_attempts")
    )
    if recording is not None:
        requests = requests.join(
            recording.select("request_id", "replies"), "request_id", "left"
        )
    warehouse.weather_answers.append(fetch(requests, service, max_in_flight))

    retried = materialize(
        get_request_states(warehouse, days).filter("outcome != 'answered'")
    )
    archive_and_stage_responses(
        warehouse, retried.filter("outcome = 'recovered' AND endpoint = 'city'"), now
    )
    backlog = RetryBacklog(
        *retried.agg(
            *(F.count_if(F.col("outcome") == name) for name in RetryBacklog._fields)
        ).first()
    )
    errors = [
        f"{count} requests {name}"
        for name in ("open", "abandoned")
        if (count := getattr(backlog, name))
    ]
    FlowRun(warehouse, "weather_retry", now).conclude(
        "retry", backlog.recovered, errors
    )
    return backlog
