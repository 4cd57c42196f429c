"""Verify that streaming results match batch results regardless of arrival order or micro-batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from raincheck import schemas
from raincheck.jobs.weather_rollup import upsert_weather_days
from raincheck.operators.projection import conform
from raincheck.sources.feeds import Feeds
from raincheck.streaming import alerts, sales, weather
from raincheck.streaming.runner import StreamRunner, await_queries
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.support import (
    DAY,
    NOW,
    assert_matches_reference_sql,
    parse_timestamp,
    with_read_counter,
    make_log_event,
    create_feeds,
    create_df,
    make_receipt_line,
    make_weather_payload,
    make_product,
    collect_sorted_rows,
    make_store,
    write_inputs,
)


class CrashingRunner(StreamRunner):
    """Runner that processes a micro-batch, then fails before Spark commits it to the checkpoint."""

    def each_batch(self, name, stream, process_batch):
        def process_and_crash(batch_df, batch):
            process_batch(batch_df, batch)
            raise RuntimeError("crash on purpose")

        return super().each_batch(name, stream, process_and_crash)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture
def replay(data, warehouse, tmp_path):
    """Return a function that streams tables in three random splits, crashing and restarting on the second."""

    def run(start_query, table_names, *static_args):
        input_dirs = [tmp_path / name for name in table_names]
        for part in range(3):
            for name, input_dir in zip(table_names, input_dirs):
                table = pq.read_table(Path(data) / f"{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(len(table)), len(table)
                )
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
                )
            if part == 1:
                with pytest.raises(StreamingQueryException, match="crash on purpose"):
                    await_queries(
                        start_query(
                            CrashingRunner(warehouse, fixed_time=NOW),
                            *map(str, input_dirs),
                            *static_args,
                        )
                    )
            await_queries(
                start_query(
                    StreamRunner(warehouse, fixed_time=NOW),
                    *map(str, input_dirs),
                    *static_args,
                )
            )

    return run


def test_weather_staging(data, warehouse, replay):
    replay(weather.start_staging, ["weather_raw"])
    staged_df = warehouse.staged_weather.read().select(
        *weather.PAYLOAD_DEDUP_KEY, *schemas.READINGS
    )
    assert_matches_reference_sql(staged_df, "stream_weather_staging", data)
    distinct_payloads = {
        tuple(row[name] for name in weather.PAYLOAD_DEDUP_KEY)
        for row in EDGE_CASE_TABLES["weather_raw"]
    }
    assert staged_df.count() + warehouse.rejected_weather.read().count() == len(
        distinct_payloads
    )


def test_weather_daily(spark, data, warehouse, replay):
    replay(weather.start_daily_rollup, ["weather_raw"], Feeds.from_folder(spark, data))
    assert_matches_reference_sql(
        conform(warehouse.weather_daily.read(), schemas.WEATHER_DAILY),
        "stream_weather_daily",
        data,
    )


def test_late_arriving_line_updates_only_its_store_and_date(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "lines")
    late_arrival_time = parse_timestamp("2026-04-22 00:00")
    feeds = create_feeds(
        spark,
        stores=[make_store(1), make_store(2)],
        products=[make_product(1), make_product(2, "Fish")],
    )
    for now, batch_rows in (
        (NOW, [make_receipt_line(), make_receipt_line(store_id=2)]),
        (late_arrival_time, [make_receipt_line(product_id=2, unit_price=25)]),
    ):
        create_df(spark, schemas.RECEIPT_LINES, batch_rows).write.mode(
            "append"
        ).parquet(input_dir)
        await_queries(
            sales.start_mart(StreamRunner(warehouse, fixed_time=now), input_dir, feeds)
        )
    metric_columns = (
        "total_sales",
        "total_transactions",
        "avg_receipt",
        "unique_products_sold",
        "top_category",
    )
    assert collect_sorted_rows(
        warehouse.mart.read(), "store_id", *metric_columns, "etl_updated_at"
    ) == [
        (1, 35, 1, 17.5, 2, "Fish", late_arrival_time),
        (2, 10, 1, 10, 1, "Bread", NOW),
    ]


def test_batch_is_read_once_for_amounts_and_once_for_keys(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "lines")
    rows_read = spark.sparkContext.accumulator(0)

    class CountingRunner(StreamRunner):
        def each_batch(self, name, stream, process_batch):
            return super().each_batch(
                name,
                stream,
                lambda batch_df, batch: process_batch(
                    with_read_counter(batch_df, rows_read), batch
                ),
            )

    for rows_written in (2, 4):
        create_df(
            spark, schemas.RECEIPT_LINES, [make_receipt_line(), make_receipt_line()]
        ).write.mode("append").parquet(input_dir)
        await_queries(
            sales.start_mart(
                CountingRunner(warehouse, fixed_time=NOW),
                input_dir,
                create_feeds(spark),
            )
        )
        assert rows_read.value == 2 * rows_written
    assert collect_sorted_rows(
        warehouse.mart.read(), "total_sales", "total_transactions"
    ) == [(40, 1)]


def test_mart_handles_null_stores_timestamps_keys_and_prices(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "lines")
    null_line = make_receipt_line(transaction_id=None, product_id=None, unit_price=None)
    for batch_rows in (
        [make_receipt_line(store_id=None), make_receipt_line(transaction_date=None)],
        [null_line, null_line],
    ):
        create_df(spark, schemas.RECEIPT_LINES, batch_rows).write.mode(
            "append"
        ).parquet(input_dir)
        await_queries(
            sales.start_mart(
                StreamRunner(warehouse, fixed_time=NOW), input_dir, create_feeds(spark)
            )
        )
    metric_columns = (
        "total_sales",
        "total_transactions",
        "avg_receipt",
        "unique_products_sold",
    )
    assert collect_sorted_rows(
        warehouse.mart.read(), "report_date", *metric_columns
    ) == [(DAY, 0, 0, None, 0)]


def test_hourly_sales_weather(spark, data, warehouse, replay):
    replay(
        sales.start_hourly,
        ["receipt_lines", "weather_raw"],
        Feeds.from_folder(spark, data),
    )
    assert_matches_reference_sql(
        sales.hours_with_sales(warehouse), "stream_hourly_sales_weather", data
    )


def test_failure_alerts(data, warehouse, replay):
    replay(alerts.start_failure_alerts, ["etl_log"])
    assert_matches_reference_sql(
        warehouse.failure_alerts.read().drop("batch", "day"),
        "stream_failure_alerts",
        data,
    )


def test_ingestion_gaps(data, warehouse, replay):
    replay(alerts.start_silence_watch, ["etl_log"])
    assert_matches_reference_sql(
        warehouse.silences.read().drop("day"), "stream_ingestion_silences", data
    )


def test_ingestion_gaps_update_on_late_events_and_elapsed_time(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "log")

    def ingest_events(*timestamps):
        events = [
            make_log_event(0, timestamp, "SUCCESS", rows_affected=1)
            for timestamp in timestamps
        ]
        create_df(spark, schemas.ETL_LOG, events).write.mode("append").parquet(
            input_dir
        )
        await_queries(
            alerts.start_silence_watch(
                StreamRunner(warehouse, fixed_time=NOW), input_dir
            )
        )

    def read_gaps():
        return collect_sorted_rows(
            warehouse.silences.read(), "silent_since", "resumed_at"
        )

    ingest_events("2026-04-19 12:00", "2026-04-21 13:00", "2026-04-21 14:00")
    assert read_gaps() == [(parse_timestamp("2026-04-19 12:00"), None)]
    ingest_events("2026-04-20 12:00")
    assert read_gaps() == []
    alerts.refresh_ingestion_gaps(warehouse, parse_timestamp("2026-04-23 00:00"))
    assert read_gaps() == [(parse_timestamp("2026-04-21 14:00"), None)]


def test_cleaning_routes_each_line_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "lines")
    runner = StreamRunner(warehouse, max_files_per_batch=1, fixed_time=NOW)
    for batch_rows in (
        [make_receipt_line(quantity=-1), make_receipt_line(store_id=None)],
        [],
        [make_receipt_line(quantity=-1)],
    ):
        create_df(spark, schemas.RECEIPT_LINES, batch_rows).write.mode(
            "append"
        ).parquet(input_dir)
        await_queries(*sales.start_cleaning(runner, input_dir))
    cleaned_rows = collect_sorted_rows(
        warehouse.live_sales.read(),
        "sale_date",
        "total_amount",
        "etl_created_at",
        "etl_source",
    )
    assert cleaned_rows == [(DAY, 0, NOW, "sales_stream")] * 2
    assert collect_sorted_rows(warehouse.live_rejected_sales.read(), "reason") == [
        ("null_store_id",)
    ]


def test_continuous_rollup_preserves_existing_precipitation(
    spark, data, warehouse, tmp_path
):
    input_dir = str(tmp_path / "payloads")
    existing_row = {"date": DAY, "city_name": "Northam", "total_precipitation": 3}
    warehouse.weather_daily.append(
        create_df(spark, schemas.WEATHER_DAILY, [existing_row])
    )
    query = weather.start_daily_rollup(
        StreamRunner(warehouse, "1 second"), input_dir, Feeds.from_folder(spark, data)
    )
    try:
        create_df(spark, schemas.WEATHER_RAW, [make_weather_payload(1)]).write.mode(
            "append"
        ).parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.weather_daily.read(), "avg_temperature", "total_precipitation"
    ) == [(5, 3)]
