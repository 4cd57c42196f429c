"""Call a weather API from the executors for each row of a requests DataFrame."""

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from raincheck import schemas

# API limits: timeout per attempt, backoff after the first and second failures, delay when
# rate limited without a Retry-After header, and daily request quota.
TIMEOUT_SECONDS = 10
BACKOFF_SECONDS = (1, 2)
THROTTLE_SECONDS = 60
DAILY_QUOTA = 1000
MAX_ATTEMPTS = len(BACKOFF_SECONDS) + 1
# Default and maximum number of three-hour slots in a forecast.
DEFAULT_SLOTS, MAX_SLOTS = 5, 40

Request = Mapping[str, object]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Reply(NamedTuple):
    """The response to one attempt. ``http_status`` is ``None`` after a timeout or connection error."""

    replied_at: datetime | None = None
    http_status: int | None = None
    retry_after_s: int | None = None
    body_text: str | None = None


class WeatherService(Protocol):
    """Interface for weather API clients. Instances are pickled and sent to the executors."""

    def ask(self, request: Request, attempt: int, timeout: float) -> Reply:
        """Send the request once, timing out after ``timeout`` seconds. ``attempt`` is 1-based."""

    def wait(self, seconds: float) -> None:
        """Pause before the next attempt."""


class RecordedService:
    """Replays the ``replies`` recorded with each request, without network calls or delays."""

    def ask(self, request: Request, attempt: int, timeout: float) -> Reply:
        """Return the recorded reply for this attempt, or simulate a timeout if there is none."""
        recorded = (request["replies"] or [])[attempt - 1 : attempt]
        return Reply(**recorded[0]) if any(recorded) else Reply()

    def wait(self, seconds: float) -> None:
        """Do nothing, since recorded replies need no backoff."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live weather API at ``base_url``.

    The API key is read on each executor from the environment variable named by ``key_variable``, so it
    never appears in a query plan, serialised task, table or error message.
    """

    base_url: str
    key_variable: str = "WEATHER_API_KEY"
    units: str = "metric"
    language: str = "ru"

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("http://", "https://")):
            raise ValueError(f"{self.base_url!r} is not an HTTP address")

    def ask(self, request: Request, attempt: int, timeout: float) -> Reply:
        """Send one request. Transport errors are suppressed because they could leak the API key in the URL."""
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"the executors have no weather service key in ${self.key_variable}"
            )
        try:
            status, retry_after, body = self._get(
                self.address(request, api_key), timeout
            )
        except (OSError, HTTPException):
            return Reply()
        retry_after_seconds = int(retry_after) if retry_after.isdecimal() else None
        return Reply(
            datetime.now(UTC),
            status,
            retry_after_seconds,
            body.replace(api_key, "<key>"),
        )

    def wait(self, seconds: float) -> None:
        """Sleep in the task, which also blocks it from sending other requests."""
        time.sleep(seconds)

    def address(self, request: Request, api_key: str) -> str:
        """Build the URL for a request to the ``city``, ``coords`` or ``forecast`` endpoint."""
        slot_count = min(
            DEFAULT_SLOTS if request["cnt"] is None else request["cnt"], MAX_SLOTS
        )
        resource, query = {
            "city": (
                "weather",
                {"q": request["city_requested"], "lang": self.language},
            ),
            "coords": ("weather", {"lat": request["lat"], "lon": request["lon"]}),
            "forecast": (
                "forecast",
                {"q": request["city_requested"], "cnt": slot_count},
            ),
        }[request["endpoint"]]
        params = {name: value for name, value in query.items() if value is not None}
        return f"{self.base_url}/{resource}?" + urllib.parse.urlencode(
            params | {"units": self.units, "appid": api_key}
        )

    def _get(self, url: str, timeout: float) -> tuple[int, str, str]:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", "replace")
            return response.status, response.headers.get("Retry-After", ""), body


def is_successful_reply(reply: Reply) -> bool:
    """Return whether the reply has status 200 and its body is a valid JSON object."""
    if reply.http_status != HTTPStatus.OK or reply.body_text is None:
        return False
    try:
        # ``int`` rejects NaN and Infinity, which Python's parser accepts but are not valid JSON.
        return isinstance(json.loads(reply.body_text, parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False


def request_with_retries(
    service: WeatherService, request: Request
) -> tuple[int, Reply]:
    """Send a request with retries. Return the attempt count and the reply, which is empty if all attempts fail.

    Attempt numbers passed to the service are offset by the request's ``earlier_attempts``, if present.
    """
    for attempt in range(1, MAX_ATTEMPTS + 1):
        reply = service.ask(
            request, request.get("earlier_attempts", 0) + attempt, TIMEOUT_SECONDS
        )
        if is_successful_reply(reply):
            return attempt, reply
        if attempt < MAX_ATTEMPTS:
            service.wait(_retry_delay_seconds(reply, attempt))
    return MAX_ATTEMPTS, Reply()


def _retry_delay_seconds(reply: Reply, attempt: int) -> int:
    if reply.http_status != HTTPStatus.TOO_MANY_REQUESTS:
        return BACKOFF_SECONDS[attempt - 1]
    return THROTTLE_SECONDS if reply.retry_after_s is None else reply.retry_after_s


def fetch(
    requests_df: DataFrame, service: WeatherService, max_in_flight: int
) -> DataFrame:
    """Send each request and add ``attempts``, ``replied_at`` and ``body_text``, the last two null on failure.

    Each of the ``max_in_flight`` tasks sends one request at a time. Every action on the result calls
    the service again, so write it to storage before using it.
    """
    request_columns = list(schemas.WEATHER_REQUEST)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                request_with_retries(service, request) for request in batch.to_pylist()
            ]
            yield (
                batch.select(request_columns)
                .append_column(
                    "attempts",
                    pa.array([attempts for attempts, _ in results], pa.int32()),
                )
                .append_column(
                    "replied_at",
                    pa.array(
                        [r.replied_at for _, r in results], pa.timestamp("us", "UTC")
                    ),
                )
                .append_column(
                    "body_text",
                    pa.array([r.body_text for _, r in results], pa.string()),
                )
            )

    repartitioned_df = requests_df.repartition(max_in_flight, "request_id")
    return repartitioned_df.mapInArrow(
        fetch_partition, schemas.to_ddl(schemas.WEATHER_RESPONSES)
    )
