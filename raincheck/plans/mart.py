"""The sales mart: daily sales per store, with the top category and the weather in the store's city.

Lines are aggregated per store and day before joining stores or weather, so a high-volume store does
not skew those joins. Distinct counts also shuffle on the counted value, which spreads that store
across the cluster. Assortment and weather are left-joined on unique keys, so Catalyst eliminates
either join when a query reads none of its columns.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import line_amount, sum_amounts
from raincheck.functions.labels import UNDEFINED_CATEGORY
from raincheck.functions.statistics import top_label_by_weight, rounded_mean
from raincheck.operators.constraints import all_not_null
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import conform
from raincheck.plans.sales import with_sale_date

STORE_DAY_KEY = ["report_date", "store_id"]
CITY_DAY_KEY = ["report_date", "city_name"]


def filter_active_stores(stores: DataFrame) -> DataFrame:
    """Return the active stores. Stores with a null ``is_active`` are excluded."""
    return stores.filter("is_active")


def prepare_sales_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a store or transaction date, and add ``report_date`` and the cleaned ``amount``."""
    return (
        with_sale_date(lines)
        .filter(all_not_null("store_id", "transaction_date"))
        .withColumns({"report_date": F.col("sale_date"), "amount": line_amount()})
    )


def daily_takings(lines: DataFrame) -> DataFrame:
    """Compute total sales, distinct receipts and the mean line amount per store and day."""
    return (
        prepare_sales_lines(lines)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            sum_amounts("amount").alias("total_sales"),
            F.count_distinct("transaction_id").alias("total_transactions"),
            rounded_mean("amount", 2).alias("avg_receipt"),
        )
    )


def daily_assortment(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the distinct product count and the best-selling category per store and day.

    Products missing from the product dimension count as sold but have no category.
    """
    return (
        prepare_sales_lines(lines)
        .groupBy(*STORE_DAY_KEY, "product_id")
        .agg(F.sum("amount").alias("amount"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(*STORE_DAY_KEY, "category")
        .agg(
            sum_amounts("amount").alias("amount"),
            F.count("product_id").alias("products"),
        )
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.sum("products").alias("unique_products_sold"),
            F.coalesce(
                top_label_by_weight("category", "amount"), F.lit(UNDEFINED_CATEGORY)
            ).alias("top_category"),
        )
    )


def aggregate_store_revenue(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the daily revenue of the given stores, with their names and cities."""
    return daily_takings(lines).join(_select_store_attributes(stores), "store_id")


def daily_store_sales(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the mart's sales columns for all the given stores."""
    sales = daily_takings(lines).join(
        daily_assortment(lines, products), STORE_DAY_KEY, "left"
    )
    return conform(
        sales.join(_select_store_attributes(stores), "store_id"), schemas.MART_SALES
    )


def select_mart_weather(daily_weather: DataFrame) -> DataFrame:
    """Select the daily weather columns and rename them to match the mart schema."""
    return daily_weather.select(
        F.col("date").alias("report_date"),
        "city_name",
        F.col("avg_temperature").alias("avg_temperature_c"),
        F.col("min_temperature").alias("min_temperature_c"),
        F.col("max_temperature").alias("max_temperature_c"),
        "avg_humidity",
        F.col("total_precipitation")
        .try_cast(schemas.MART["precipitation_mm"])
        .alias("precipitation_mm"),
        F.col("dominant_weather").alias("weather_condition"),
    )


def daily_sales_weather(
    lines: DataFrame, stores: DataFrame, products: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Build the mart for all days in ``lines``: one row per active store and day, with or without weather."""
    return with_weather(
        daily_store_sales(lines, filter_active_stores(stores), products), daily_weather
    )


def with_weather(store_sales: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Left-join daily weather to store sales on city and day, and return the mart columns."""
    return lookup(
        store_sales, select_mart_weather(daily_weather), CITY_DAY_KEY, "left"
    ).select(*schemas.MART)


def daily_report(mart: DataFrame, day: date) -> DataFrame:
    """Return the eight report columns for ``day``, sorted by city and store name."""
    report = mart.filter(F.col("report_date") == day).select(*schemas.DAILY_REPORT)
    return report.orderBy("city_name", "store_name")


def _select_store_attributes(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "city_id", "city_name")
