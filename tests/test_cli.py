import json

import pytest
from raincheck.cli import main
from raincheck.jobs import weather_retry
from raincheck.sources.csv_files import read_sales
from raincheck.sources.feeds import read_input
from tests.awkward_rows import NINE_AM_EPOCH, forecast_json
from tests.support import (
    DAY,
    make_api_call,
    make_weather_json,
    make_log_event,
    make_receipt_line,
    make_weather_payload,
    make_product,
    make_api_response,
    collect_sorted_rows,
    make_store,
    values,
    write_inputs,
)


@pytest.fixture
def run(warehouse, capsys):
    """Run a job at a fixed time and return its JSON report, or its exit code and error message on failure."""

    def run_job(job, *options):
        exit_code = main(
            [
                job,
                "--warehouse",
                warehouse.root,
                "--now",
                "2026-04-21T15:00+03:00",
                *map(str, options),
            ]
        )
        output = capsys.readouterr()
        return (
            (exit_code, output.err.splitlines()[-1])
            if exit_code
            else json.loads(output.out.splitlines()[-1])
        )

    return run_job


@pytest.fixture
def data(spark, tmp_path):
    return write_inputs(
        tmp_path / "input",
        stores=[make_store(1)],
        products=[make_product(1)],
        receipt_lines=[
            make_receipt_line(),
            make_receipt_line(store_id=None, transaction_date="2026-04-19 10:00"),
        ],
        weather_raw=[make_weather_payload(1)],
        weather_calls=[
            make_api_call(1, [make_api_response(make_weather_json())]),
            make_api_call(
                2,
                [
                    make_api_response(
                        forecast_json({"dt": NINE_AM_EPOCH, "rain": {"3h": 2}})
                    )
                ],
                "forecast",
            ),
        ],
        store_updates=[
            make_store(1, store_name="Renamed")
            | {"update_id": 1, "received_at": "2026-04-20 00:00"}
        ],
        etl_log=[make_log_event(1, "2026-04-19 00:00", rows_affected=1)],
    )


def test_failed_jobs_exit_with_code_one_and_error_message(run, data):
    invalid_day_args = ("--input", data, "--day", "2026-04-19")
    assert run("transform-sales", *invalid_day_args) == (
        1,
        "quality checks failed: no_null_store_ids",
    )
    assert run("check", *invalid_day_args) == (
        1,
        "quality checks failed: null_store_ids, orphaned_store_records",
    )
    assert run("validate-sales", "--strict", *invalid_day_args) == (
        1,
        "broken rules: null_store_id (1 rows)",
    )
    assert run("ingest-weather") == (1, "give either --service-url or --recorded-calls")
    assert run("query", "--name", "a.b", "--source", data) == (
        1,
        "there is no query a.b; name it as <area>.<query>",
    )


def test_backfill_and_sql_checks_from_file(run, data, tmp_path):
    assert run("backfill", "--input", data)["blocked_days"] == ["2026-04-19"]
    sql = "SELECT sum(total_sales) FROM mart WHERE report_date = :day"
    (tmp_path / "checks.json").write_text(
        json.dumps(
            [
                {
                    "task_id": "sales",
                    "sql": sql,
                    "expected": [5, 15],
                    "operator": "between",
                }
            ]
        )
    )
    assert run("check-sql", "--checks", tmp_path / "checks.json") == {
        "status": "success",
        "sales": True,
    }


def test_checks_run_against_loaded_data(warehouse, run, data):
    assert run("check", "--input", data) == (
        1,
        "quality checks failed: has_data_for_yesterday",
    )
    audit_args = ("audit-loads", "--input", data, "--first-day", DAY, "--last-day", DAY)
    assert run(*audit_args) == (
        1,
        "quality checks failed: has_data_for_yesterday, unloaded_lines",
    )
    assert run("daily-run", "--input", data)["report"] == 1
    assert run("check", "--input", data) == run(*audit_args) == {"status": "success"}


def test_units_and_language_are_passed_to_weather_service(run, monkeypatch):
    service_settings = []

    def fake_retry_requests(warehouse, service, *_):
        service_settings.append((service.units, service.language))
        return weather_retry.RetryBacklog(0, 2, 1)

    monkeypatch.setattr(weather_retry, "retry_requests", fake_retry_requests)
    for options in ([], ["--units", "imperial", "--language", "en"]):
        result = run(
            "retry-weather", "--service-url", "https://weather.invalid", *options
        )
        assert result == (1, "2 requests open, 1 abandoned")
    assert service_settings == [("metric", "ru"), ("imperial", "en")]


def test_stream_alerts_and_query_commands(spark, warehouse, run, data, tmp_path):
    spark.read.parquet(f"{data}/etl_log.parquet").write.parquet(str(tmp_path / "log"))
    run("stream-alerts", "--source", tmp_path / "log")
    assert (
        warehouse.failure_alerts.read().count(),
        warehouse.silences.read().count(),
    ) == (10, 1)
    run(
        "query",
        "--name",
        "analytics.sales_summary",
        "--source",
        data,
        "--output",
        tmp_path / "summary",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "summary"))) == [
        (1, 2, 20, 20)
    ]


def test_maintenance_jobs(spark, warehouse, run, data, tmp_path):
    run("merge-sales", "--input", data, "--since", DAY)
    assert values(warehouse.sales.read(), "etl_source") == ["sales_merge"]
    run("reload-sales", "--input", data, "--first-day", DAY, "--last-day", DAY)
    run("merge-sales", "--input", data, "--since", DAY)
    assert values(warehouse.sales.read(), "etl_source") == [
        "sales_transform"
    ], "an older import undid the reload"

    run("stage-weather", "--source", f"{data}/weather_raw.parquet")
    run("replay-lake")
    assert values(warehouse.staged_weather.read(), "ingestion_id") == [1]

    run("update-products", "--source", f"{data}/product_updates.parquet")
    run("append-events", "--source", f"{data}/etl_log.parquet")
    run("export-sales", "--input", data, "--output", tmp_path / "csv")
    assert (
        warehouse.audit_log.read().count(),
        read_sales(spark, str(tmp_path / "csv")).count(),
    ) == (1, 2)

    assert run("refresh-mart", "--input", data)["rows_affected"] == 1
    run("plan-stock", "--input", data, "--output", tmp_path / "plan")
    assert values(spark.read.parquet(str(tmp_path / "plan")), "advice") == [
        "no_forecast"
    ]


def test_streaming_jobs_populate_warehouse(spark, warehouse, run, data, tmp_path):
    lines_path = tmp_path / "lines"
    payloads_path = tmp_path / "payloads"
    read_input(spark, data, "receipt_lines").write.parquet(str(lines_path))
    read_input(spark, data, "weather_raw").write.parquet(str(payloads_path))
    run("stream-weather-staging", "--source", payloads_path)
    run("stream-weather-daily", "--input", data, "--source", payloads_path)
    run("stream-sales-cleaning", "--source", lines_path)
    run("stream-mart", "--input", data, "--source", lines_path)
    run(
        "stream-hourly",
        "--input",
        data,
        "--source",
        lines_path,
        "--weather-source",
        payloads_path,
    )

    assert (
        warehouse.staged_weather.read().count(),
        warehouse.live_sales.read().count(),
    ) == (1, 1)
    assert collect_sorted_rows(
        warehouse.mart.read(), "total_sales", "avg_temperature_c"
    ) == [(10, 5)]
    assert collect_sorted_rows(
        warehouse.hourly_sales_weather.read(), "line_count", "max_temperature"
    ) == [(0, 5), (1, None)]
