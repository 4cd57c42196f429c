from collections import Counter
from datetime import date, timedelta

import pytest

from raincheck import schemas
from raincheck.jobs import (
    backfill,
    mart_refresh,
    reports,
    weather_ingestion,
    weather_rollup,
)
from raincheck.jobs.analytics import compute_control_totals, publish_analytics
from raincheck.jobs.daily_run import STEPS, DailyRun
from raincheck.operators.checks import ChecksFailed
from raincheck.plans.weather import weather_daily
from raincheck.queries import analytics
from raincheck.queries.mart import daily_sales_weather
from raincheck.sources.csv_files import read_reports
from raincheck.sources.feeds import Feeds
from tests.support import (
    DAY,
    NOW,
    parse_timestamp,
    get_data_file_mtimes,
    make_weather_json,
    create_feeds,
    create_df,
    collect_rows,
    make_receipt_line,
    make_weather_payload,
    collect_sorted_rows,
    make_store,
    values,
)

LATER = NOW + timedelta(days=1)


def make_sale_on_day(day, **overrides):
    return make_receipt_line(transaction_date=f"2026-04-{day} 10:00", **overrides)


def interrupt(*_):
    raise KeyboardInterrupt


def test_single_day_queries_match_full_query(spark, mixed_data):
    all_rows = collect_sorted_rows(daily_sales_weather(spark, mixed_data))
    for day in (date(2026, 1, 1), date(2026, 4, 19), DAY):
        assert collect_sorted_rows(daily_sales_weather(spark, mixed_data, day=day)) == [
            row for row in all_rows if row[0] == day
        ]


def test_report_rows_are_sorted(spark, mixed_data):
    ranking = collect_rows(
        analytics.store_performance_ranking(spark, mixed_data),
        "month",
        "city_name",
        "monthly_sales_rub",
    )
    assert ranking == sorted(
        ranking, key=lambda row: (-row[0].toordinal(), row[1], -row[2])
    )
    correlations = collect_rows(
        analytics.sales_weather_correlation(spark, mixed_data),
        "city_name",
        "store_name",
        "temp_sales_correlation",
    )
    assert correlations == sorted(
        correlations, key=lambda row: (*row[:2], -2 if row[2] is None else -abs(row[2]))
    )


def test_refresh_updates_only_changed_partitions_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    initial_sales = [make_sale_on_day(18), make_sale_on_day(19), make_sale_on_day(20)]
    assert (
        mart_refresh.refresh_mart(
            warehouse, create_feeds(spark, receipt_lines=initial_sales), NOW
        ).rows_affected
        == 3
    )
    original_mtimes = get_data_file_mtimes(
        f"{warehouse.mart.path}/report_date=2026-04-18"
    )

    feeds = create_feeds(
        spark,
        receipt_lines=[*initial_sales, make_sale_on_day(19, imported_at=NOW)],
        weather_raw=[make_weather_payload(1, ingested_at=NOW)],
        stores=[make_store(1, store_name="Renamed")],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(mart_refresh, "publish_days", interrupt)
        mart_refresh.refresh_mart(warehouse, feeds, NOW + timedelta(hours=1))
    assert mart_refresh.refresh_mart(warehouse, feeds, LATER) == (
        "mart.daily_sales_weather",
        2,
    )

    assert collect_sorted_rows(
        warehouse.mart.read(),
        "report_date",
        "store_name",
        "total_sales",
        "avg_temperature_c",
        *schemas.ROW_HISTORY,
    ) == [
        (date(2026, 4, 18), "Store 1", 10, None, NOW, NOW),
        (date(2026, 4, 19), "Store 1", 20, None, NOW, LATER),
        (DAY, "Store 1", 10, 5, NOW, LATER),
    ]
    assert (
        get_data_file_mtimes(f"{warehouse.mart.path}/report_date=2026-04-18")
        == original_mtimes
    )
    assert values(warehouse.mart_refreshes.read(), "rows_affected") == [2, 3]


def test_refresh_includes_late_rows_timestamped_before_previous_refresh(
    spark, warehouse
):
    initial_sales = [make_sale_on_day(18), make_sale_on_day(19), make_sale_on_day(20)]
    mart_refresh.refresh_mart(
        warehouse, create_feeds(spark, receipt_lines=initial_sales), NOW
    )
    ingestion_time = NOW - timedelta(minutes=1)
    feeds = create_feeds(
        spark,
        receipt_lines=[
            *initial_sales,
            make_sale_on_day(19, transaction_id="T2", imported_at=ingestion_time),
        ],
        weather_raw=[make_weather_payload(1, ingested_at=ingestion_time)],
    )
    assert mart_refresh.refresh_mart(warehouse, feeds, LATER).rows_affected == 2
    actual = collect_sorted_rows(
        warehouse.mart.read(), "report_date", "total_transactions", "avg_temperature_c"
    )
    assert [row[1:] for row in actual] == [(1, None), (2, None), (1, 5)]


def test_refresh_recomputes_day_after_bad_reading_is_removed(spark, warehouse):
    readings = [
        make_weather_payload(1, raw_json=make_weather_json(temp=10)),
        make_weather_payload(2, raw_json=make_weather_json(temp=900)),
    ]
    for now, payloads, expected_mean in (
        (NOW, readings, 455),
        (LATER, readings[:1], 10),
    ):
        mart_refresh.refresh_mart(
            warehouse,
            create_feeds(
                spark, receipt_lines=[make_receipt_line()], weather_raw=payloads
            ),
            now,
        )
        assert values(warehouse.mart.read(), "avg_temperature_c") == [expected_mean]


def test_late_payloads_do_not_overwrite_weather_rollup_until_purged_day_is_restored(
    spark, warehouse
):
    def stage_and_roll_up(*payloads):
        weather_ingestion.stage_payloads(
            warehouse, create_df(spark, schemas.WEATHER_RAW, payloads)
        )
        feeds = warehouse.feeds()
        weather_rollup.upsert_weather_days(
            warehouse, feeds.weather_raw, feeds.city_aliases, NOW
        )
        return collect_sorted_rows(
            warehouse.weather_daily.read(), "avg_temperature", "measurements_count"
        )

    original_json = make_weather_json(
        _metadata={"extraction_timestamp": "2026-04-20T09:00:00Z"}
    )
    assert stage_and_roll_up(make_weather_payload(1, raw_json=original_json)) == [
        (5, 1)
    ]
    weather_rollup.purge_expired(warehouse, DAY + timedelta(days=31))
    assert stage_and_roll_up(
        *(
            make_weather_payload(n, "2026-04-20 12:00", make_weather_json(temp=20))
            for n in (2, 3)
        )
    ) == [(5, 1)]
    weather_ingestion.replay_documents(
        warehouse, create_df(spark, {"raw_json": "string"}, [(original_json,)]), NOW
    )
    assert stage_and_roll_up() == [(15, 3)]


def test_each_refresh_type_updates_only_its_own_columns(spark, warehouse):
    initial_feeds = create_feeds(
        spark,
        receipt_lines=[make_receipt_line()],
        weather_raw=[make_weather_payload(1)],
    )
    mart_refresh.refresh_sales_only(warehouse, initial_feeds.lines, initial_feeds, NOW)
    for _ in range(2):
        mart_refresh.update_mart_weather(
            warehouse,
            weather_daily(initial_feeds.weather_raw, initial_feeds.city_aliases),
        )

    updated_feeds = create_feeds(
        spark,
        receipt_lines=[
            make_receipt_line(),
            make_receipt_line(transaction_id="T2", unit_price=30),
        ],
    )
    columns = (
        "total_sales",
        "total_transactions",
        "avg_receipt",
        "weather_condition",
        "etl_updated_at",
    )
    assert collect_sorted_rows(warehouse.mart.read(), *columns) == [
        (10, 1, 10, "Clear", NOW)
    ]
    for _ in range(2):
        mart_refresh.refresh_sales_only(
            warehouse, updated_feeds.lines, updated_feeds, LATER
        )
    assert collect_sorted_rows(warehouse.mart.read(), *columns) == [
        (40, 2, 10, "Clear", LATER)
    ]

    mart_refresh.upsert_mart(
        warehouse,
        create_df(spark, schemas.MART, [{"report_date": DAY, "store_id": 1}]),
        LATER,
    )
    assert collect_sorted_rows(warehouse.mart.read(), "store_name", *columns) == [
        ("Store 1", None, None, None, None, LATER)
    ]


def test_restarted_daily_run_executes_each_step_once(spark, warehouse):
    feeds = create_feeds(
        spark,
        receipt_lines=[make_receipt_line(), make_receipt_line(store_id=None)],
        weather_raw=[make_weather_payload(1), make_weather_payload(2, raw_json="{")],
    )
    DailyRun(warehouse, feeds, DAY, NOW).execute(stop_after="ods_sales")
    assert warehouse.mart.read().isEmpty()
    DailyRun(warehouse, feeds, DAY, NOW).execute()

    rows_affected = dict(zip(STEPS, (2, 1, 1, 1, 0, 1, 1), strict=True))
    expected = [
        event
        for step in sorted(STEPS)
        for event in ((step, "STARTED", None), (step, "SUCCESS", rows_affected[step]))
    ]
    assert (
        collect_sorted_rows(
            warehouse.audit_log.read(), "task_id", "status", "rows_affected"
        )
        == expected
    )
    assert values(warehouse.rejected_sales.read(), "reason") == ["null_store_id"]
    assert values(warehouse.rejected_weather.read(), "reason") == ["invalid_json"]
    assert collect_sorted_rows(
        warehouse.mart.read(), "total_sales", "weather_condition"
    ) == [(10, "Clear")]


def test_failed_quality_check_blocks_mart_load(spark, warehouse):
    with pytest.raises(ChecksFailed, match="no_future_transactions"):
        DailyRun(
            warehouse,
            create_feeds(spark, receipt_lines=[make_receipt_line()]),
            DAY,
            parse_timestamp("2026-04-20 08:59"),
        ).execute()
    assert warehouse.mart.read().isEmpty()
    assert values(
        warehouse.audit_log.read().filter("status = 'FAILED'"), "task_id"
    ) == ["checks"]


def test_restarted_backfill_preserves_completed_partitions(
    spark, warehouse, monkeypatch
):
    data = [
        *(make_sale_on_day(day) for day in (17, 18, 19, 20)),
        make_sale_on_day(18, store_id=None),
        make_receipt_line(transaction_date=None),
    ]
    feeds = create_feeds(spark, receipt_lines=data)
    backfill.backfill(warehouse, feeds, NOW, last_day=date(2026, 4, 18))
    original_mtimes = get_data_file_mtimes(
        f"{warehouse.root}/ods"
    ), get_data_file_mtimes(warehouse.mart.path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "publish_days", interrupt)
        backfill.backfill(warehouse, feeds, NOW)
    assert (warehouse.day_verdicts.read().count(), warehouse.mart.read().count()) == (
        4,
        1,
    )

    state_df = backfill.backfill(warehouse, feeds, NOW, days_per_step=1)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            state_df, "report_date", "published", "mart_rows"
        )
    ] == [(True, 1), (False, 0), (True, 1), (True, 1)]
    assert (
        original_mtimes[0].items()
        < get_data_file_mtimes(f"{warehouse.root}/ods").items()
    )
    assert (
        original_mtimes[1].items() < get_data_file_mtimes(warehouse.mart.path).items()
    )
    assert warehouse.sales.read().count() == 5
    assert values(warehouse.rejected_sales.read(), "reason") == [
        "null_transaction_date"
    ]


def test_backfill_does_not_reread_feeds_for_each_step(spark, warehouse):
    weather = [make_weather_payload(1), make_weather_payload(2, "2026-04-01 09:00")]
    feeds = create_feeds(
        spark,
        receipt_lines=[make_sale_on_day(19), make_sale_on_day(20)],
        weather_raw=weather,
    )
    read_counts = Counter()

    def open_table(name):
        read_counts[name] += 1
        return feeds.open_table(name)

    backfill.backfill(warehouse, Feeds(open_table), NOW, days_per_step=1)
    assert values(warehouse.mart.read(), "avg_temperature_c") == [None, 5]
    assert (read_counts["receipt_lines"], read_counts["weather_raw"]) == (3, 2)


def test_backfill_writes_only_executed_steps_including_duplicate_and_incomplete_lines(
    spark, warehouse
):
    incomplete_line = make_sale_on_day(19, transaction_id=None, product_id=None)
    data = [
        incomplete_line,
        incomplete_line,
        make_sale_on_day(20, store_id=None),
        *[make_receipt_line(transaction_date=None)] * 2,
    ]
    feeds = create_feeds(
        spark,
        receipt_lines=data,
        weather_raw=[
            make_weather_payload(1),
            make_weather_payload(2, "2026-04-01 09:00"),
        ],
    )
    for expected_line_count, expected_weather_days in (
        (2, [date(2026, 4, 1)]),
        (3, [date(2026, 4, 1), DAY]),
    ):
        state_df = backfill.backfill(
            warehouse, feeds, NOW, days_per_step=1, stop_after_steps=1
        )
        assert collect_sorted_rows(
            state_df, "line_count", "published", "total_sales"
        ) == [(1, False, 0), (2, True, 20)]
        assert (
            warehouse.sales.read().count(),
            warehouse.rejected_sales.read().count(),
        ) == (expected_line_count, 2)
        assert values(warehouse.weather_daily.read(), "date") == expected_weather_days


def test_backfill_rerun_retries_blocked_days_and_reloads_published_days_only_on_request(
    spark, warehouse
):
    weather = [make_weather_payload(1, "2026-04-01 09:00")]
    invalid_feeds = create_feeds(
        spark,
        receipt_lines=[make_sale_on_day(19), make_sale_on_day(20, store_id=None)],
        weather_raw=weather,
    )
    backfill.backfill(warehouse, invalid_feeds, NOW)
    assert values(warehouse.weather_daily.read(), "date") == [date(2026, 4, 1)]

    corrected_feeds = create_feeds(
        spark, receipt_lines=[make_sale_on_day(19, quantity=2), make_sale_on_day(20)]
    )
    assert values(
        backfill.backfill(warehouse, corrected_feeds, LATER), "total_sales"
    ) == [10, 10]
    assert values(
        backfill.backfill(warehouse, corrected_feeds, LATER, reload=True), "total_sales"
    ) == [10, 20]


def test_reload_removes_newly_blocked_day_from_mart(spark, warehouse):
    backfill.backfill(
        warehouse, create_feeds(spark, receipt_lines=[make_receipt_line()]), NOW
    )
    invalid_feeds = create_feeds(
        spark, receipt_lines=[make_receipt_line(), make_receipt_line(store_id=None)]
    )
    state_df = backfill.backfill(warehouse, invalid_feeds, LATER, reload=True)
    assert collect_sorted_rows(state_df, "published", "mart_rows", "total_sales") == [
        (False, 0, 0)
    ]


def test_backfill_aggregates_weather_for_range_without_sales(spark, warehouse):
    backfill.backfill(
        warehouse, create_feeds(spark, weather_raw=[make_weather_payload(1)]), NOW
    )
    assert collect_sorted_rows(
        warehouse.weather_daily.read(), "date", "avg_temperature"
    ) == [(DAY, 5)]


@pytest.mark.parametrize("job", ["daily_run", "backfill"])
def test_reload_does_not_double_count_sale_moved_to_another_store(
    spark, warehouse, job
):
    for now, store_id in ((NOW, 1), (LATER, 2)):
        feeds = create_feeds(
            spark,
            stores=[make_store(1), make_store(2)],
            receipt_lines=[make_receipt_line(store_id=store_id)],
        )
        if job == "daily_run":
            DailyRun(warehouse, feeds, DAY, now).execute(stop_after="mart")
        else:
            backfill.backfill(warehouse, feeds, now, reload=True)
    assert collect_sorted_rows(warehouse.mart.read(), "store_id", "total_sales") == [
        (2, 10)
    ]


def test_export_removes_stale_report_rows_when_mart_partition_is_empty(
    spark, warehouse
):
    days = [date(2026, 4, 19), DAY]
    mart_rows = [{"report_date": day, "store_id": 1, "total_sales": 10} for day in days]
    warehouse.mart.append(create_df(spark, schemas.MART, mart_rows))
    for day in days:
        reports.export_daily_report(warehouse, day, warehouse.exports)
    warehouse.mart.empty_days([DAY])
    assert reports.export_daily_report(warehouse, DAY, warehouse.exports) == (
        "no_data",
        None,
        0,
        DAY,
    )
    assert collect_sorted_rows(
        read_reports(spark, warehouse.exports), "report_date", "total_sales"
    ) == [(days[0], 10)]


def test_daily_rerun_removes_stale_rejects_and_sales_lines(spark, warehouse):
    for hours, store_id, expected_counts in (
        (0, None, (1, 0)),
        (1, 1, (0, 1)),
        (2, None, (1, 0)),
    ):
        feeds = create_feeds(
            spark, receipt_lines=[make_receipt_line(store_id=store_id)]
        )
        DailyRun(warehouse, feeds, DAY, NOW + timedelta(hours=hours)).execute(
            stop_after="ods_sales"
        )
        assert (
            warehouse.rejected_sales.read().count(),
            warehouse.sales.read().count(),
        ) == expected_counts
