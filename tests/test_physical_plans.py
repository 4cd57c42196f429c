"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.operators.lookup import lookup
from raincheck.plans import baskets, running_sales, store_performance
from raincheck.plans.mart import prepare_sales_lines
from raincheck.queries import analytics, mart, operations, quality, sales, weather
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import materialize
from tests.support import DAY, create_df, make_receipt_line, settings, values

LAZY_QUERIES = [
    mart.daily_sales_weather,
    analytics.sales_weather_correlation,
    analytics.store_performance_ranking,
    analytics.receipt_weather_asof,
    analytics.sales_subtotals,
    analytics.top_products_by_weather,
    analytics.category_weather_lift,
    analytics.precipitation_sales_effect,
    operations.recent_task_failures,
    operations.weather_service_usage,
    quality.daily_quality_metrics,
    quality.store_silent_days,
    weather.forecast_accuracy,
    weather.weather_daily_gap_fill,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, mixed_data, plan_of, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(query(spark, mixed_data))
    assert not re.findall(
        r"Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition|BroadcastExchange",
        plan,
    )


def test_single_day_mart_pushes_down_filters_and_prunes_columns(
    spark, mixed_data, plan_of
):
    plan = plan_of(mart.daily_sales_weather(spark, mixed_data, day=DAY))
    assert plan.count("GreaterThanOrEqual(transaction_date,2026-04-20") == plan.count(
        "receipt_lines.parquet"
    )
    assert "GreaterThanOrEqual(extraction_timestamp,2026-04-20" in plan
    assert "source_file" not in plan


@pytest.mark.parametrize(
    ("query", "first_day"),
    [
        (analytics.sales_weather_correlation, "2026-01-21"),
        (analytics.store_performance_ranking, "2026-01-01"),
    ],
)
def test_reports_push_down_date_filters_to_both_feeds(
    spark, mixed_data, plan_of, monkeypatch, query, first_day
):
    monkeypatch.setattr(store_performance, "materialize", lambda df: df)
    plan = plan_of(query(spark, mixed_data))
    for table, column in (
        ("receipt_lines", "transaction_date"),
        ("weather_raw", "extraction_timestamp"),
    ):
        assert (
            plan.count(f"GreaterThanOrEqual({column},{first_day}")
            == plan.count(f"{table}.parquet")
            > 0
        )


@pytest.mark.parametrize(
    "query",
    [
        analytics.receipt_weather_asof,
        quality.daily_quality_metrics,
        quality.orphan_keys,
    ],
)
def test_receipt_lines_are_scanned_once(spark, mixed_data, plan_of, query):
    assert plan_of(query(spark, mixed_data)).count("receipt_lines.parquet") == 1


def test_batch_is_scanned_once_for_keys_and_aggregated_without_product_shuffle(
    spark, mixed_data, plan_of
):
    feeds = Feeds.from_folder(spark, mixed_data)
    batch_df = prepare_sales_lines(feeds.lines)
    keys_df = running_sales.get_distinct_keys(batch_df)
    assert plan_of(keys_df).count("receipt_lines.parquet") == 1
    totals_df = running_sales.aggregate_batch(
        batch_df, materialize(keys_df), feeds.products
    )
    assert not re.findall(r"hashpartitioning\(.*product_id", plan_of(totals_df))


def test_large_basket_is_materialized_once(spark, monkeypatch):
    id_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        array_sizes = [
            F.size(name)
            for name, dtype in materialized_df.dtypes
            if dtype.startswith("array")
        ]
        id_counts.append(materialized_df.agg(F.sum(sum(array_sizes))).first()[0] or 0)
        return materialized_df

    monkeypatch.setattr(baskets, "materialize", materialize_and_count)
    single_item_lines = [
        make_receipt_line(transaction_id=f"alone {n}", product_id=n)
        for n in range(2000)
    ]
    multi_item_lines = [
        make_receipt_line(transaction_id=f"of {size}", product_id=n)
        for size in (2000, 3)
        for n in range(size)
    ]
    itemsets_df = baskets.frequent_baskets(
        create_df(spark, schemas.RECEIPT_LINES, single_item_lines + multi_item_lines),
        min_receipts=2,
    )
    assert values(itemsets_df, "product_ids") == ["0,1", "0,1,2", "0,2", "1,2"]
    assert sum(id_counts) < 4100


def test_staged_sales_date_filter_prunes_partitions(spark, warehouse, plan_of):
    warehouse.staged_sales.append(
        create_df(spark, schemas.RECEIPT_LINES, [make_receipt_line()])
    )
    assert re.search(
        r"PartitionFilters: .*sale_date.*2026-04-20",
        plan_of(warehouse.feeds().on_days([DAY]).lines),
    )


def test_mart_prunes_unused_joins_and_columns(spark, mixed_data, plan_of):
    plan = plan_of(
        mart.daily_sales_weather(spark, mixed_data).select("store_id", "total_sales")
    )
    assert not re.findall(r"products\.parquet|weather_raw|transaction_id", plan)


def test_regular_payload_is_parsed_once(spark, mixed_data, plan_of):
    assert (
        plan_of(weather.weather_daily(spark, mixed_data)).count(
            "from_json(StructField(_values"
        )
        == 1
    )


def test_top_products_limit_is_applied_before_shuffle(spark, mixed_data, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(analytics.top_products_by_weather(spark, mixed_data)),
    )


def test_lookup_splits_skewed_partition(spark, plan_of):
    facts_df = spark.range(200_000).selectExpr(
        "if(id < 150000, 0, id) AS key", "md5(string(id)) AS load"
    )
    totals_df = spark.range(200_000).groupBy(F.expr("id + 0").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(facts_df, totals_df, ["key"], "left")
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined_df)
