"""Analytics queries for store performance, baskets and weather effects."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from raincheck.functions.dates import month_start
from raincheck.plans import (
    baskets,
    distinct_sketches,
    forecasts,
    mart,
    sales_reports,
    store_performance,
    weather_effects,
)
from raincheck.queries.mart import daily_sales_weather
from raincheck.queries.period import TODAY
from raincheck.queries.weather import logged_forecast_slots, weather_daily
from raincheck.sources.feeds import Feeds, read_input
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.warehouse import Warehouse


def sales_weather_correlation(
    spark: SparkSession, data_dir: str, *, as_of: date = TODAY
) -> DataFrame:
    """Return the 90-day correlation of sales with temperature per store and condition, with a recommendation."""
    first_day = as_of - timedelta(days=weather_effects.CORRELATION_DAYS)
    return weather_effects.sales_weather_correlation(
        daily_sales_weather(spark, data_dir, since=first_day), as_of
    )


def store_performance_ranking(
    spark: SparkSession, data_dir: str, *, as_of: date = TODAY
) -> DataFrame:
    """Rank stores by monthly sales, with each store's trend and relative performance within its city."""
    first_day = month_start(as_of, store_performance.RANKING_MONTHS)
    return store_performance.store_ranking(
        daily_sales_weather(spark, data_dir, since=first_day), as_of
    )


def monthly_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and weather metrics per store."""
    return store_performance.monthly_store_metrics(daily_sales_weather(spark, data_dir))


def rolling_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's rolling seven-day sales and week-over-week change."""
    return store_performance.rolling_sales(_daily_store_revenue(spark, data_dir))


def store_sales_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's next-day sales by exponential smoothing, without weather features."""
    return store_performance.smoothed_sales(_daily_store_revenue(spark, data_dir))


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's outlier sales days with their weather."""
    return store_performance.find_outlier_days(daily_sales_weather(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt count, line count, revenue and mean receipt value of all staged sales."""
    return sales_reports.sales_summary(read_input(spark, data_dir, "receipt_lines"))


def category_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue, rank and share per store and day."""
    feeds = Feeds.from_folder(spark, data_dir)
    return sales_reports.category_ranking(feeds.lines, feeds.products)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by city and store type, with subtotals."""
    feeds = Feeds.from_folder(spark, data_dir)
    return sales_reports.sales_subtotals(feeds.lines, feeds.stores)


def hourly_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's hourly traffic and basket size, split into weekdays and weekends."""
    return sales_reports.hourly_basket_profile(
        read_input(spark, data_dir, "receipt_lines")
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets: products that customers often buy together."""
    return baskets.frequent_baskets(read_input(spark, data_dir, "receipt_lines"))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct receipt and product counts using only the stored daily sketches."""
    table = Warehouse.scratch(spark).city_day_sketches
    feeds = Feeds.from_folder(spark, data_dir)
    table.replace_partitions(
        distinct_sketches.city_day_sketches(feeds.lines, feeds.stores)
    )
    return distinct_sketches.monthly_distincts(table.read())


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of receipt value per store."""
    return sales_reports.receipt_quantiles(read_input(spark, data_dir, "receipt_lines"))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least one percent of a city's receipt lines."""
    feeds = Feeds.from_folder(spark, data_dir)
    return sales_reports.best_sellers(feeds.lines, feeds.stores)


def receipt_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each receipt to the latest weather observation in its city."""
    feeds = Feeds.from_folder(spark, data_dir)
    return weather_effects.weather_at_purchase(
        feeds.lines, feeds.stores, feeds.weather_raw, feeds.city_aliases
    )


def category_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue share lift per city and weather condition."""
    feeds = Feeds.from_folder(spark, data_dir)
    return weather_effects.category_lift(
        feeds.lines, feeds.stores, feeds.products, weather_daily(spark, data_dir)
    )


def top_products_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per city and weather condition."""
    feeds = Feeds.from_folder(spark, data_dir)
    return weather_effects.top_products(
        feeds.lines, feeds.stores, feeds.products, weather_daily(spark, data_dir)
    )


def temperature_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store-day sales by weather condition and five-degree band, adjusting for store size."""
    return weather_effects.temperature_band_sales(daily_sales_weather(spark, data_dir))


def precipitation_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's sales on wet and dry days, using forecast precipitation for days with observations."""
    daily_forecast = forecasts.aggregate_daily_forecast(
        logged_forecast_slots(spark, data_dir)
    )
    matched_forecast = daily_forecast.join(
        weather_daily(spark, data_dir), ["date", "city_name"], "left_semi"
    )
    return weather_effects.precipitation_effect(
        _daily_store_revenue(spark, data_dir), matched_forecast
    )


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's change in revenue per degree, at temperature lags of zero to three days."""
    return weather_effects.temperature_response(
        _daily_store_revenue(spark, data_dir), weather_daily(spark, data_dir)
    )


def _daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds.from_folder(spark, data_dir)
    return mart.aggregate_store_revenue(
        tune_shuffle_partitions(feeds.lines), mart.filter_active_stores(feeds.stores)
    )
