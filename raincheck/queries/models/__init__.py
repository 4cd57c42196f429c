"""Queries that fit the demand models and return their predictions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.models import (
    adjusted_sales,
    category_mix,
    product_demand,
    sales_forecast,
    segments,
    stock_plan,
)
from raincheck.plans import forecasts, orders, service_log
from raincheck.queries.mart import daily_sales_weather
from raincheck.queries.period import FIRST_SCORED_DAY, LAST_DAY, NOW, TODAY
from raincheck.queries.weather import weather_daily
from raincheck.sources.feeds import Feeds, read_input
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse


def weather_adjusted_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's baseline daily sales, controlling for weekday, season and weather."""
    return adjusted_sales.fit_adjusted_store_sales(
        Warehouse.scratch(spark), daily_sales_weather(spark, data_dir)
    )


def sales_forecast_with_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_SCORED_DAY,
    last_day: date = LAST_DAY
) -> DataFrame:
    """Compare predicted and actual store sales over the holdout period."""
    return sales_forecast.backtest(
        Warehouse.scratch(spark),
        daily_sales_weather(spark, data_dir),
        first_day,
        last_day,
    )


def category_mix_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_SCORED_DAY,
    last_day: date = LAST_DAY
) -> DataFrame:
    """Compare predicted and actual category shares per city over the holdout period."""
    feeds = Feeds.from_folder(spark, data_dir)
    counts = category_mix.count_category_lines(
        feeds.lines, feeds.stores, feeds.products, weather_daily(spark, data_dir)
    )
    return category_mix.backtest(
        Warehouse.scratch(spark), counts, feeds.products, first_day, last_day
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by sales mix."""
    feeds = Feeds.from_folder(spark, data_dir)
    profiles = segments.build_store_profiles(feeds.lines, feeds.stores, feeds.products)
    return segments.segment_stores(Warehouse.scratch(spark), profiles)


def weather_driven_stock_plan(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Recommend order adjustments per store and product for the next five days."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    stock_plan.fit_demand_models(
        warehouse, feeds, materialize(weather_daily(spark, data_dir)), now.date()
    )
    return stock_plan.build_stock_plan(
        warehouse,
        feeds,
        _read_planning_slots(spark, data_dir, now.date(), now.date()),
        now,
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, backtest_weeks: int = 3
) -> DataFrame:
    """Forecast five-day demand per store and product from ``today``, with backtests for the preceding weeks."""
    warehouse = Warehouse.scratch(spark)
    plan_dates = [today - timedelta(weeks=n) for n in range(backtest_weeks + 1)]
    daily_sales, predictions = _predict_demand(warehouse, data_dir, plan_dates)
    return product_demand.backtest(warehouse, daily_sales, predictions, plan_dates)


def store_order_quantities(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Compute each store's order quantities, in whole packs, from predicted demand and stock counts."""
    _, demand = _predict_demand(Warehouse.scratch(spark), data_dir, [now.date()])
    stock_counts, products = (
        read_input(spark, data_dir, name) for name in ("stock_counts", "products")
    )
    return orders.order_quantities(demand, stock_counts, products, now)


def _predict_demand(
    warehouse: Warehouse, data_dir: str, plan_dates: list[date]
) -> tuple[DataFrame, DataFrame]:
    spark = warehouse.spark
    feeds = Feeds.from_folder(spark, data_dir)
    daily_sales = materialize(product_demand.aggregate_daily_product_sales(feeds))
    product_demand.fit(
        warehouse, daily_sales, weather_daily(spark, data_dir), plan_dates
    )
    slots = _read_planning_slots(spark, data_dir, min(plan_dates), max(plan_dates))
    return daily_sales, product_demand.predict(
        warehouse, feeds.stores, slots, plan_dates
    )


def _read_planning_slots(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Read slots, with ``requested_at``, from both call logs for forecasts whose horizon can overlap the date range."""
    calls = read_input(spark, data_dir, "weather_calls").union(
        read_input(spark, data_dir, "forecast_calls")
    )
    in_range = F.to_date("requested_at").between(
        first_day - timedelta(days=stock_plan.HORIZON_DAYS + 1), last_day
    )
    return materialize(
        forecasts.parse_forecast_slots(
            service_log.with_logged_responses(calls.filter(in_range)), "requested_at"
        )
    )
