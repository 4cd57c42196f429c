import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from raincheck import schemas
from raincheck.jobs import weather_ingestion as ingestion
from raincheck.jobs import weather_retry
from raincheck.jobs import weather_rollup as rollup
from raincheck.plans import forecasts, weather
from raincheck.plans.service_log import with_logged_responses
from raincheck.sources import lake
from raincheck.sources.weather_service import RecordedService
from tests.awkward_rows import NINE_AM_EPOCH, forecast_json
from tests.support import (
    DAY,
    NOW,
    parse_timestamp,
    make_api_call,
    get_data_file_mtimes,
    make_weather_json,
    create_df,
    make_weather_payload,
    make_api_response,
    collect_sorted_rows,
    make_store,
    values,
)


def create_payloads_df(spark, *payloads):
    return create_df(spark, schemas.WEATHER_RAW, payloads)


def create_empty_aliases_df(spark):
    return create_df(spark, schemas.CITY_ALIASES, [])


def ingest(spark, warehouse, *calls):
    return ingestion.ingest_weather(
        warehouse,
        create_df(spark, schemas.WEATHER_CALLS, calls),
        RecordedService(),
        2,
        NOW,
    )


def test_parse_payloads_returns_readings_and_rejection_reasons(spark):
    # All but the first two payloads are intentionally invalid.
    json_strings = [
        '{"main": {"temp": 20.5, "humidity": 65}, "weather": [{"main": "Clear", "description": "clear sky"}]}',
        '{"main": {"temp": "-1.005"}, "weather": [], "wind": 3}',
        make_weather_json(temp=1000, humidity=65.0),
        '{"main": {"temp": NaN}}',
        '{"main":{"temp":1}},{"_end":true}',
        '{"main":{"temp":1}},"_end":true}',
        '{}],"_values":[{"main":{"temp":1}}',
    ]
    parsed_df = weather.parse_payloads(
        create_payloads_df(
            spark,
            *(
                make_weather_payload(n, raw_json=text)
                for n, text in enumerate(json_strings)
            ),
        )
    )
    assert collect_sorted_rows(
        parsed_df, "ingestion_id", *schemas.READINGS, "reason"
    ) == [
        (0, Decimal("20.50"), 65, None, "Clear", "clear sky", None, None),
        (1, Decimal("-1.01"), *[None] * 6),
        (
            2,
            *[None] * 6,
            "unreadable_extracted_temperature,unreadable_extracted_humidity",
        ),
        *((n, *[None] * 6, "invalid_json") for n in range(3, 7)),
    ]


def test_forecast_values_are_rounded_once(spark):
    body = '{"list": [{"dt": 0, "main": {"temp": 1.0049999999999999}, "rain": {"3h": 1.0049999999999999}}]}'
    calls_df = create_df(
        spark,
        schemas.WEATHER_CALLS,
        [make_api_call(1, [make_api_response(body)], "forecast")],
    )
    slots_df = forecasts.parse_forecast_slots(with_logged_responses(calls_df))
    assert collect_sorted_rows(slots_df, "temperature", "precipitation_mm") == [
        (Decimal("1.00"), Decimal("1.00"))
    ]


def test_rollup_rounds_half_up_and_breaks_ties_alphabetically(spark):
    conditions = ["Rain", "Rain", "Clear", "Clear", None, None, None, None]
    payloads = [
        make_weather_payload(
            n, raw_json=make_weather_json(sky=condition, humidity=64 + n % 2)
        )
        for n, condition in enumerate(conditions)
    ]
    daily_df = weather.weather_daily(
        create_payloads_df(spark, *payloads), create_empty_aliases_df(spark)
    )
    assert collect_sorted_rows(
        daily_df, "avg_humidity", "dominant_weather", "measurements_count"
    ) == [(65, "Clear", 8)]


def test_ingestion_persists_all_payloads_and_rerun_fetches_only_failed_requests(
    spark, warehouse
):
    valid_responses = [make_api_response(make_weather_json())]
    null_city_responses = [make_api_response(make_weather_json(name=None))]
    first_run = ingest(
        spark,
        warehouse,
        make_api_call(1, valid_responses),
        make_api_call(2, null_city_responses),
        make_api_call(3, []),
    )
    assert collect_sorted_rows(first_run.outcomes, "request_id", "outcome") == [
        (1, "staged"),
        (2, "rejected"),
        (3, "failed"),
    ]
    assert collect_sorted_rows(
        warehouse.audit_log.read(), "status", "rows_affected"
    ) == [("FAILED", 1)]
    assert values(
        weather_retry.get_request_states(warehouse).filter("outcome = 'open'"),
        "request_id",
    ) == [3]

    updated_responses = [make_api_response(make_weather_json(temp=30))]
    second_run = ingest(
        spark,
        warehouse,
        make_api_call(1, updated_responses),
        make_api_call(2, updated_responses),
        make_api_call(3, updated_responses),
    )
    assert second_run.problems == ["1 requests rejected"]
    assert collect_sorted_rows(
        warehouse.staged_weather.read(), "ingestion_id", "extracted_temperature"
    ) == [(1, 5), (3, 30)]
    assert collect_sorted_rows(
        warehouse.rejected_weather.read(), "ingestion_id", "reason"
    ) == [(2, "null_city_name")]
    assert (
        weather_retry.get_request_states(warehouse).filter("outcome = 'open'").isEmpty()
    )

    archived_rows = collect_sorted_rows(
        lake.read_archive(spark, warehouse.lake),
        "ingestion_id",
        "city_name",
        "raw_json",
    )
    assert [row[:2] for row in archived_rows] == [
        (1, "Northam"),
        (2, "unknown"),
        (3, "Northam"),
    ]
    metadata = {
        "extraction_timestamp": "2026-04-20T09:00:00.000000+00:00",
        "logical_date": "2026-04-20",
        "city_requested": "Northam",
    }
    assert json.loads(archived_rows[0][2]) == json.loads(make_weather_json()) | {
        "_metadata": metadata
    }


def test_failed_requests_are_retried_until_recovered_or_abandoned(spark, warehouse):
    ok_response = make_api_response(make_weather_json())
    error_response = make_api_response(status=502)
    calls = [
        make_api_call(1, [ok_response, error_response]),
        make_api_call(2, [error_response] * 6 + [ok_response]),
        make_api_call(3, [error_response] * 12 + [ok_response]),
    ]
    ingest(spark, warehouse, *calls)
    recorded_calls_df = create_df(spark, schemas.WEATHER_CALLS, calls)
    backlogs = [
        weather_retry.retry_requests(
            warehouse, RecordedService(), 2, NOW, [DAY], recorded_calls_df
        )
        for _ in range(4)
    ]
    assert backlogs == [(0, 2, 0), (1, 1, 0), (1, 0, 1), (1, 0, 1)]
    assert collect_sorted_rows(
        weather_retry.get_request_states(warehouse),
        "request_id",
        "runs",
        "attempts",
        "outcome",
    ) == [
        (1, 1, 1, "answered"),
        (2, 3, 7, "recovered"),
        (3, 4, 12, "abandoned"),
    ]
    assert values(warehouse.staged_weather.read(), "ingestion_id") == [1, 2]
    assert values(lake.read_archive(spark, warehouse.lake), "ingestion_id") == [1, 2]
    assert set(values(warehouse.audit_log.read(), "status")) == {"FAILED"}


def test_request_ids_are_stable_within_the_same_hour(spark):
    stores_df = create_df(
        spark,
        schemas.STORES,
        [make_store(1), make_store(2), make_store(3, city_name="Southam")],
    )
    initial_ids, same_hour_ids, next_hour_ids = (
        set(
            values(
                ingestion.build_city_requests(
                    stores_df, "city", NOW + timedelta(minutes=minute)
                ),
                "request_id",
            )
        )
        for minute in (0, 59, 60)
    )
    assert (
        len(initial_ids) == 2
        and initial_ids == same_hour_ids
        and not initial_ids & next_hour_ids
    )


def test_point_requests_drop_duplicate_and_null_coordinates(spark):
    points_df = create_df(
        spark, {"lat": "double", "lon": "double"}, [(1.5, 2.5), (1.5, 2.5), (1.5, None)]
    )
    assert collect_sorted_rows(
        ingestion.build_point_requests(points_df, NOW), "endpoint", "lat", "lon"
    ) == [("coords", 1.5, 2.5)]


def test_replay_is_idempotent(spark, warehouse):
    metadata = {"extraction_timestamp": "2026-04-20T12:00:00+03:00"}
    json_strings = [
        make_weather_json(temp=2, _metadata=metadata),
        make_weather_json(temp=1, _metadata=metadata),
        make_weather_json(),
        "{",
        "{",
    ]
    for _ in range(2):
        ingestion.replay_documents(
            warehouse,
            create_df(
                spark, {"raw_json": "string"}, [(text,) for text in json_strings]
            ),
            NOW,
        )
    assert collect_sorted_rows(
        warehouse.staged_weather.read(), "extraction_timestamp", "raw_json"
    ) == [(parse_timestamp("2026-04-20 09:00"), json_strings[1])]
    assert values(warehouse.rejected_weather.read(), "raw_json") == [
        "{",
        make_weather_json(),
    ]


def test_purge_deletes_only_expired_partitions_from_disk(spark, warehouse):
    staging = warehouse.staged_weather
    staging.append(
        create_payloads_df(
            spark,
            make_weather_payload(1, "2026-03-21 23:59:59.999999"),
            make_weather_payload(2, "2026-03-22 00:00"),
        )
    )
    retained_mtimes = get_data_file_mtimes(f"{staging.path}/extraction_date=2026-03-22")

    assert rollup.purge_expired(warehouse, NOW.date()) == {date(2026, 3, 21)}
    assert pq.read_table(staging.path)["ingestion_id"].to_pylist() == [2]
    assert values(staging.read(), "ingestion_id") == [2]
    assert (
        get_data_file_mtimes(f"{staging.path}/extraction_date=2026-03-22")
        == retained_mtimes
    )

    mtimes_after_purge = get_data_file_mtimes(staging.path)
    assert rollup.purge_expired(warehouse, NOW.date()) == set()
    assert get_data_file_mtimes(staging.path) == mtimes_after_purge


def test_rollup_rerun_preserves_filled_precipitation(spark, warehouse):
    ingestion.stage_payloads(
        warehouse,
        create_payloads_df(
            spark, make_weather_payload(1, raw_json=make_weather_json(temp=1))
        ),
    )
    rollup.roll_up_yesterday(warehouse, create_empty_aliases_df(spark), NOW)
    slots = [
        {"dt": NINE_AM_EPOCH, "rain": {"3h": 1.5}},
        {"dt": NINE_AM_EPOCH + 86400, "rain": {"3h": 9}},
    ]
    calls_df = create_df(
        spark,
        schemas.WEATHER_CALLS,
        [
            make_api_call(n, [make_api_response(forecast_json(*slots))], "forecast")
            for n in (1, 2)
        ],
    )
    rollup.fill_precipitation(
        warehouse, forecasts.parse_forecast_slots(with_logged_responses(calls_df))
    )

    ingestion.stage_payloads(
        warehouse,
        create_payloads_df(
            spark, make_weather_payload(2, raw_json=make_weather_json(temp=3))
        ),
    )
    for _ in range(2):
        rollup.roll_up_yesterday(warehouse, create_empty_aliases_df(spark), NOW)
    assert collect_sorted_rows(
        warehouse.weather_daily.read(), "date", "avg_temperature", "total_precipitation"
    ) == [(DAY, 2, 1.5)]
