"""Streaming jobs that clean and aggregate receipt lines."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck import schemas
from raincheck.functions.dates import format_batch_name, timestamp_literal
from raincheck.jobs.mart_refresh import upsert_mart
from raincheck.operators.constraints import (
    filter_valid,
    filter_rejected,
    with_rejection_reason,
)
from raincheck.operators.projection import union_by_name
from raincheck.plans import mart, running_sales, sales
from raincheck.plans.weather_effects import hourly_sales_weather
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import cached
from raincheck.sources.table import Days
from raincheck.sources.warehouse import Warehouse
from raincheck.streaming.runner import StreamRunner, merge_partial_aggregates


def start_cleaning(
    runner: StreamRunner, line_folder: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two stateless streams that route cleaned lines to the live table and rejected lines to quarantine."""
    warehouse = runner.warehouse
    checked_df = with_rejection_reason(
        runner.arrivals(line_folder, schemas.RECEIPT_LINES), sales.completeness_rules()
    )
    batch_time = (
        timestamp_literal(runner.fixed_time)
        if runner.fixed_time
        else F.current_timestamp()
    )
    cleaned_df = sales.with_clean_amounts(filter_valid(checked_df)).withColumns(
        {
            "etl_created_at": batch_time,
            "etl_source": F.lit("sales_stream"),
            "etl_batch_id": format_batch_name(batch_time),
        }
    )
    rebalanced_df = sales.with_sale_date(cleaned_df).hint("rebalance", "sale_date")
    return (
        runner.append_to("clean_sales", rebalanced_df, warehouse.live_sales),
        runner.append_to(
            "rejected_sales", filter_rejected(checked_df), warehouse.live_rejected_sales
        ),
    )


def start_mart(runner: StreamRunner, line_folder: str, feeds: Feeds) -> StreamingQuery:
    """Start a stream that upserts a mart row per store and day with new sales, joined to the stored daily weather.

    Receipt lines are not retained. Each batch adds to the running totals per store and day. Distinct
    counts are also additive, because a receipt or product is counted only in the first batch it appears in.
    Counted keys are kept in a state table, and each batch is deduplicated against it.
    """
    warehouse = runner.warehouse
    totals_table = runner.warehouse.running_sales

    def process_batch(df: DataFrame, batch_id: int) -> None:
        sales_df = mart.prepare_sales_lines(df)
        products_df = feeds.products
        # Cache the category totals: they give the batch's dates and store range, and ``aggregate_batch`` reuses them.
        with cached(
            running_sales.aggregate_category_sales(sales_df, products_df)
        ) as category_df:
            days, *store_range = category_df.agg(
                F.collect_set("report_date"), F.min("store_id"), F.max("store_id")
            ).first()
            if not days:
                return
            # Rebalance by date once so that the new keys can be counted and written without reshuffling them.
            new_keys_df = _find_new_keys(
                warehouse, sales_df, days, store_range, batch_id
            ).hint("rebalance", "report_date")
            with cached(new_keys_df) as keys_df:
                partials_df = running_sales.aggregate_batch(
                    sales_df, keys_df, products_df
                )
                merge_partial_aggregates(
                    totals_table,
                    partials_df,
                    batch_id,
                    running_sales.MERGE_FUNCTIONS,
                    days,
                )
                warehouse.counted_keys.append(
                    keys_df.withColumn("batch", F.lit(batch_id)), gathered=True
                )
        updated_totals_df = totals_table.read(days).filter(F.col("batch") == batch_id)
        store_sales_df = running_sales.build_store_sales(
            updated_totals_df, mart.filter_active_stores(feeds.stores)
        )
        upsert_mart(
            warehouse,
            mart.with_weather(store_sales_df, warehouse.weather_daily.read(days)),
            runner.now(),
            days,
        )

    return runner.each_batch(
        "sales_mart", runner.arrivals(line_folder, schemas.SALE), process_batch
    )


def start_hourly(
    runner: StreamRunner, line_folder: str, payload_folder: str, feeds: Feeds
) -> StreamingQuery:
    """Start a stream that aggregates sales and temperature per city and hour, regardless of arrival order.

    Sums, minimums and maximums merge incrementally, so neither input waits for the other as in a stream-stream join.
    """
    merge_funcs = {
        "line_count": operator.add,
        "total_sales": operator.add,
        "min_temperature": F.least,
        "max_temperature": F.greatest,
    }

    def process_batch(df: DataFrame, batch_id: int) -> None:
        is_weather = F.col("raw_json").isNotNull()
        hourly_df = hourly_sales_weather(
            df.filter(~is_weather),
            feeds.stores,
            df.filter(is_weather),
            feeds.city_aliases,
        )
        merge_partial_aggregates(
            runner.warehouse.hourly_sales_weather, hourly_df, batch_id, merge_funcs
        )

    combined_df = union_by_name(
        runner.arrivals(line_folder, schemas.SALE),
        runner.arrivals(payload_folder, schemas.WEATHER_RAW),
    )
    return runner.each_batch("hourly_sales_weather", combined_df, process_batch)


def hours_with_sales(warehouse: Warehouse) -> DataFrame:
    """Read the hourly aggregates, excluding hours that have weather data but no sales yet."""
    return (
        warehouse.hourly_sales_weather.read()
        .filter("line_count > 0")
        .drop("batch", "day")
    )


def _find_new_keys(
    warehouse: Warehouse,
    sales_df: DataFrame,
    days: Days,
    store_range: Sequence[int],
    batch_id: int,
) -> DataFrame:
    """Return the batch's keys not seen in any earlier batch, so a replayed batch yields the same keys.

    The stored keys are sorted by store and filtered down to the batch's keys instead of being joined
    in full, which avoids shuffling them for a small batch.
    """
    keys_df = running_sales.get_distinct_keys(sales_df)
    in_store_range = F.col("store_id").between(*store_range)
    previous_df = warehouse.counted_keys.read(days).filter(
        in_store_range & (F.col("batch") < batch_id)
    )
    join_key = F.struct(*keys_df.columns).alias("key")
    counted_df = (
        previous_df.select(join_key)
        .join(keys_df.select(join_key), "key", "left_semi")
        .toDF("counted")
    )
    # Use a left join and null filter: Spark would push a small anti join below the keys' shuffle and rescan the batch.
    joined_df = keys_df.select(join_key).join(
        counted_df, F.col("key") == F.col("counted"), "left"
    )
    return joined_df.filter(F.col("counted").isNull()).select("key.*")
