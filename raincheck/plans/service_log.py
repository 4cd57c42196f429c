"""Analyze weather service call logs, where the nth element of ``replies`` is the response to attempt n."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.json_text import is_json_object
from raincheck.operators.projection import with_column_once
from raincheck.sources.weather_service import (
    BACKOFF_SECONDS,
    DAILY_QUOTA,
    MAX_ATTEMPTS,
    THROTTLE_SECONDS,
)

_ATTEMPTS = range(1, MAX_ATTEMPTS + 1)


def with_logged_responses(calls: DataFrame) -> DataFrame:
    """Add the number of ``attempts`` and the timestamp and body of the first successful response, if any."""
    successful_attempts = (
        F.when(
            F.when(
                _get_reply(n)["http_status"] == HTTPStatus.OK.value,
                is_json_object(_get_reply(n)["body_text"]),
            ),
            n,
        )
        for n in _ATTEMPTS
    )
    first_success = F.col("_answered_by")
    return (
        with_column_once(calls, "_answered_by", F.coalesce(*successful_attempts))
        .withColumns(
            {
                "attempts": F.coalesce(first_success, F.lit(MAX_ATTEMPTS)),
                "replied_at": _get_reply(first_success)["replied_at"],
                "body_text": _get_reply(first_success)["body_text"],
            }
        )
        .drop("_answered_by")
    )


def service_usage(calls: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Aggregate requests, attempts, failures, throttling and wait time per day, and flag days over quota."""
    attempts = F.col("attempts")

    def is_throttled(attempt: int) -> Column:
        return _get_reply(attempt)["http_status"] == HTTPStatus.TOO_MANY_REQUESTS.value

    def get_retry_delay(attempt: int) -> Column:
        retry_after = F.coalesce(
            _get_reply(attempt)["retry_after_s"], F.lit(THROTTLE_SECONDS)
        )
        return (
            F.when(is_throttled(attempt), retry_after)
            .otherwise(BACKOFF_SECONDS[attempt - 1])
            .cast("bigint")
        )

    throttled_attempts = sum(
        F.when((attempts >= n) & is_throttled(n), 1).otherwise(0) for n in _ATTEMPTS
    )
    wait_seconds = sum(
        F.when(attempts > n, get_retry_delay(n)).otherwise(0) for n in _ATTEMPTS[:-1]
    )
    return (
        with_logged_responses(calls)
        .groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.sum(attempts).alias("attempts"),
            F.count_if(F.col("body_text").isNull()).alias("failed_requests"),
            F.sum(throttled_attempts).alias("throttled_attempts"),
            F.sum(wait_seconds).alias("wait_seconds"),
        )
        .withColumn("over_quota", attempts > quota)
    )


def _get_reply(attempt: int | Column) -> Column:
    return F.get("replies", attempt - 1)
