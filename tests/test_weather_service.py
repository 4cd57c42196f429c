import io
import pickle
import urllib.error
import urllib.request
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from raincheck import schemas
from raincheck.plans.service_log import with_logged_responses
from raincheck.sources.weather_service import (
    HttpService,
    RecordedService,
    Reply,
    request_with_retries,
    fetch,
)
from tests.awkward_rows import CALLS
from tests.support import (
    make_api_call,
    create_df,
    make_api_response,
    collect_sorted_rows,
)

# Dummy API key and URL, used only in tests.
KEY = "made-up-key"
URL = "https://weather.invalid/v1"
REQUEST = {
    "endpoint": "city",
    "city_requested": "Нортхэм",
    "lat": 1.5,
    "lon": -2.0,
    "cnt": None,
}


class SpyWeatherService(RecordedService):
    def __init__(self):
        self.waits, self.timeouts = [], set()

    def ask(self, request, attempt, timeout):
        self.timeouts.add(timeout)
        return super().ask(request, attempt, timeout)

    def wait(self, seconds):
        self.waits.append(seconds)


@pytest.mark.parametrize(
    ("replies", "attempts", "body", "waits"),
    [
        ([make_api_response("{}")], 1, "{}", []),
        (
            [
                make_api_response(status=None),
                make_api_response("{"),
                make_api_response("{}"),
            ],
            3,
            "{}",
            [1, 2],
        ),
        (
            [
                make_api_response(status=429, retry_after_s=7),
                make_api_response(status=429),
                make_api_response(status=429),
                make_api_response("{}"),
            ],
            3,
            None,
            [7, 60],
        ),
        (
            [
                make_api_response("[]"),
                make_api_response('{"a": NaN}'),
                make_api_response("{}", 404),
            ],
            3,
            None,
            [1, 2],
        ),
        (None, 3, None, [1, 2]),
    ],
)
def test_retry_attempts_and_backoff(replies, attempts, body, waits):
    service = SpyWeatherService()
    actual_attempts, response = request_with_retries(service, {"replies": replies})
    assert (actual_attempts, response.body_text, service.waits, service.timeouts) == (
        attempts,
        body,
        waits,
        {10},
    )


def test_fetch_matches_logged_responses(spark):
    calls_df = create_df(
        spark,
        schemas.WEATHER_CALLS,
        [
            *CALLS,
            make_api_call(
                1, [make_api_response('{"a": NaN}'), make_api_response('{"a": 1,}')]
            ),
        ],
    )
    assert collect_sorted_rows(
        fetch(calls_df, RecordedService(), 3)
    ) == collect_sorted_rows(
        with_logged_responses(calls_df), *schemas.WEATHER_RESPONSES
    )


def test_fetch_limits_concurrent_requests(spark):
    responses_df = fetch(
        create_df(spark, schemas.WEATHER_CALLS, CALLS), RecordedService(), 2
    )
    assert responses_df.selectExpr("spark_partition_id()").distinct().count() == 2


@pytest.mark.parametrize(
    ("changes", "path", "query"),
    [
        ({}, "/v1/weather", {"q": ["Нортхэм"], "lang": ["ru"]}),
        ({"endpoint": "coords"}, "/v1/weather", {"lat": ["1.5"], "lon": ["-2.0"]}),
        ({"endpoint": "forecast"}, "/v1/forecast", {"q": ["Нортхэм"], "cnt": ["5"]}),
        (
            {"endpoint": "forecast", "cnt": 56},
            "/v1/forecast",
            {"q": ["Нортхэм"], "cnt": ["40"]},
        ),
    ],
)
def test_builds_request_url_for_each_endpoint(changes, path, query):
    parsed_url = urlsplit(HttpService(URL).address(REQUEST | changes, KEY))
    assert (parsed_url.path, parse_qs(parsed_url.query)) == (
        path,
        query | {"units": ["metric"], "appid": [KEY]},
    )


def test_http_responses_and_errors_map_to_replies_without_leaking_api_key(monkeypatch):
    outcomes = iter(
        [
            addinfourl(io.BytesIO('{"name": "я"}'.encode()), {}, URL, 200),
            urllib.error.HTTPError(
                URL,
                429,
                "",
                {"Retry-After": "7"},
                io.BytesIO(f"slow down, {KEY}".encode()),
            ),
            TimeoutError(KEY),
        ]
    )

    def fake_urlopen(url, timeout):
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("WEATHER_API_KEY", KEY)
    service = HttpService(URL)
    ok_response, throttled_response, timeout_response = (
        service.ask(REQUEST, attempt, 10) for attempt in (1, 2, 3)
    )
    assert ok_response[1:] == (200, None, '{"name": "я"}')
    assert throttled_response[1:] == (429, 7, "slow down, <key>")
    assert timeout_response == Reply()
    assert KEY.encode() not in pickle.dumps(service)


def test_missing_api_key_raises_error(monkeypatch):
    monkeypatch.delenv("WEATHER_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="WEATHER_API_KEY"):
        HttpService(URL).ask(REQUEST, 1, 10)
