"""Analyses of the effect of weather on sales."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions import labels
from raincheck.functions.amounts import clip_negative, sum_amounts
from raincheck.functions.dates import in_trailing_days, bucket_start
from raincheck.functions.statistics import (
    correlation,
    safe_divide,
    rounded_mean,
    sum_or_zero,
    has_distinct_values,
)
from raincheck.operators.asof import asof_join
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import union_by_name
from raincheck.plans.mart import (
    CITY_DAY_KEY,
    STORE_DAY_KEY,
    filter_active_stores,
    prepare_sales_lines,
    select_mart_weather,
)
from raincheck.plans.sales import RECEIPT_KEY, aggregate_receipts
from raincheck.plans.sales_reports import daily_category_sales
from raincheck.plans.weather import get_valid_observations, resolve_city_aliases

# Lookback window of the correlation report, in days.
CORRELATION_DAYS = 90


def sales_weather_correlation(
    mart: DataFrame,
    as_of: date,
    lookback_days: int = CORRELATION_DAYS,
    min_days: int = 5,
) -> DataFrame:
    """Correlate sales with temperature per store name and condition, adding a strength label and recommendation.

    Labels and sort order use the unrounded correlation. Null correlations sort first.
    """
    r = F.col("r")
    return (
        mart.filter(in_trailing_days("report_date", as_of, lookback_days))
        .groupBy("city_name", "store_name", "weather_condition")
        .agg(
            rounded_mean("total_sales", 2)
            .cast(schemas.MONEY)
            .alias("avg_daily_sales_rub"),
            F.avg("total_transactions").alias("avg_transactions"),
            rounded_mean("avg_temperature_c", 1)
            .cast("decimal(5,1)")
            .alias("avg_temperature_c"),
            F.count("*").alias("days_count"),
            correlation(F.col("total_sales"), F.col("avg_temperature_c")).alias("r"),
        )
        .filter(F.col("days_count") >= min_days)
        .withColumns(
            {
                "temp_sales_correlation": F.round(r, 3),
                "correlation_strength": labels.label_correlation_strength(r),
                "recommendation": labels.label_stock_recommendation(
                    r, F.col("weather_condition")
                ),
            }
        )
        .orderBy(
            "city_name", "store_name", F.abs(r).desc_nulls_first(), "weather_condition"
        )
        .drop("r")
    )


def temperature_band_sales(mart: DataFrame, band_width: int = 5) -> DataFrame:
    """Aggregate store-day sales by weather condition and temperature band.

    ``sales_index`` normalizes sales by the same stores' average daily sales, so that a band
    is not inflated just because it contains large stores.
    """
    temperature = F.col("avg_temperature_c")
    sales = F.col("total_sales")
    return (
        mart.filter(temperature.isNotNull())
        .withColumn(
            "store_mean",
            F.avg(sales.cast("double")).over(Window.partitionBy("store_id")),
        )
        .groupBy(
            "weather_condition",
            bucket_start(temperature, band_width).cast("int").alias("band_start"),
        )
        .agg(
            F.count("*").alias("store_days"),
            F.count_distinct("store_id").alias("store_count"),
            rounded_mean(sales, 2).cast(schemas.MONEY).alias("avg_sales"),
            safe_divide(F.sum(sales), F.sum("store_mean")).alias("sales_index"),
        )
    )


def precipitation_effect(
    store_days: DataFrame, weather_days: DataFrame, min_wet_mm: int = 1
) -> DataFrame:
    """Compare each store's mean sales on wet and dry days, using only days with forecast coverage."""
    forecast_days = weather_days.filter(F.col("forecast_slots") > 0).select(
        F.col("date").alias("report_date"),
        "city_name",
        (F.col("total_precipitation") >= min_wet_mm).alias("wet"),
    )
    wet_sales = F.when(F.col("wet"), F.col("total_sales"))
    dry_sales = F.when(~F.col("wet"), F.col("total_sales"))
    return (
        lookup(store_days, forecast_days, CITY_DAY_KEY)
        .groupBy("store_id")
        .agg(
            F.count(wet_sales).alias("wet_days"),
            F.count(dry_sales).alias("dry_days"),
            rounded_mean(wet_sales, 2).cast(schemas.MONEY).alias("avg_wet_sales"),
            rounded_mean(dry_sales, 2).cast(schemas.MONEY).alias("avg_dry_sales"),
            safe_divide(
                F.avg(wet_sales.cast("double")), F.avg(dry_sales.cast("double"))
            ).alias("wet_to_dry"),
        )
    )


def temperature_response(
    store_days: DataFrame, weather_days: DataFrame, max_lag: int = 3, min_pairs: int = 5
) -> DataFrame:
    """Fit a least-squares regression of each store's sales on temperature, at lags of 0 to ``max_lag`` days."""
    temperature = F.col("avg_temperature")
    sales = F.col("total_sales")
    lagged = (
        weather_days.filter(temperature.isNotNull())
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .select(
            F.date_add("date", "lag_days").alias("report_date"),
            "city_name",
            "lag_days",
            temperature,
        )
    )
    slope = F.when(
        has_distinct_values(sales), F.regr_slope(sales, temperature)
    ).otherwise(0.0)
    return (
        store_days.join(lagged, CITY_DAY_KEY)
        .groupBy("store_id", "lag_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(has_distinct_values(temperature), slope).alias("sales_per_degree"),
            F.when(
                has_distinct_values(temperature), F.regr_intercept(sales, temperature)
            ).alias("sales_at_zero"),
            correlation(sales, temperature).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def category_lift(
    lines: DataFrame, stores: DataFrame, products: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Compute lift: a category's share of city revenue under one weather condition divided by its overall share."""
    sales = F.col("category_sales")

    def sum_city_sales(*partition_cols: str) -> Column:
        return F.sum(sales).over(Window.partitionBy("city_name", *partition_cols))

    share = safe_divide(sales, sum_city_sales("weather_condition"))
    return (
        _join_weather_conditions(
            daily_category_sales(lines, products), stores, weather_days
        )
        .groupBy("city_name", "weather_condition", "category")
        .agg(sum_amounts(sales).alias("category_sales"))
        .repartition("city_name")
        .withColumns(
            {
                "sales_share": share,
                "lift": safe_divide(
                    share, safe_divide(sum_city_sales("category"), sum_city_sales())
                ),
            }
        )
    )


def top_products(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    weather_days: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the top products by revenue per city and weather condition, breaking ties by lowest product id."""
    daily_product_sales = (
        prepare_sales_lines(lines)
        .groupBy(*STORE_DAY_KEY, "product_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(clip_negative("quantity")).alias("units"),
        )
    )
    group_cols = ["city_name", "weather_condition"]
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("product_sales"), "product_id")
    )
    return (
        _join_weather_conditions(daily_product_sales, stores, weather_days)
        .groupBy(*group_cols, "product_id")
        .agg(
            sum_amounts("amount").alias("product_sales"),
            sum_or_zero("units").alias("units"),
        )
        .join(products.select("product_id", "product_name"), "product_id")
        .withColumn("product_rank", rank)
        .filter(F.col("product_rank") <= top_n)
        .select(
            *group_cols,
            "product_rank",
            "product_id",
            "product_name",
            "product_sales",
            "units"
        )
    )


def weather_at_purchase(
    lines: DataFrame,
    stores: DataFrame,
    payloads: DataFrame,
    aliases: DataFrame,
    max_age: timedelta = timedelta(hours=6),
) -> DataFrame:
    """As-of join each receipt from a known store to its city's latest observation within ``max_age``, if any."""
    reading = F.struct(
        F.col("extracted_temperature").alias("temperature"), "weather_main"
    )
    observations = (
        resolve_city_aliases(get_valid_observations(payloads), aliases)
        .groupBy("city_name", F.col("extraction_timestamp").alias("observed_at"))
        .agg(F.max_by(reading, "ingestion_id").alias("reading"))
        .select("city_name", "observed_at", "reading.*")
    )
    receipts = aggregate_receipts(lines).join(
        stores.select("store_id", "city_name"), "store_id"
    )
    joined = asof_join(
        receipts,
        observations,
        key="city_name",
        event_time="transaction_date",
        state_time="observed_at",
        tolerance=max_age,
    )
    return joined.select(
        *RECEIPT_KEY, "receipt_total", "observed_at", "temperature", "weather_main"
    )


def hourly_sales_weather(
    lines: DataFrame, stores: DataFrame, payloads: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate active stores' sales and the temperature range for each city and hour with sales or weather data."""
    hourly_sales = (
        prepare_sales_lines(lines)
        .groupBy(
            "store_id", F.date_trunc("hour", "transaction_date").alias("hour_start")
        )
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .join(filter_active_stores(stores).select("store_id", "city_name"), "store_id")
    )
    hourly_temperatures = (
        get_valid_observations(payloads)
        .groupBy(
            "city_name",
            F.date_trunc("hour", "extraction_timestamp").alias("hour_start"),
        )
        .agg(
            F.min("extracted_temperature").alias("low"),
            F.max("extracted_temperature").alias("high"),
        )
    )
    return (
        union_by_name(hourly_sales, resolve_city_aliases(hourly_temperatures, aliases))
        .groupBy("city_name", "hour_start")
        .agg(
            sum_or_zero("lines").alias("line_count"),
            sum_amounts("amount").alias("total_sales"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
        )
    )


def _join_weather_conditions(
    store_day_rows: DataFrame, stores: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Add the city and weather condition, keeping only active stores and days with a known condition."""
    conditions = (
        select_mart_weather(weather_days)
        .select(*CITY_DAY_KEY, "weather_condition")
        .dropna()
    )
    with_city = store_day_rows.join(
        filter_active_stores(stores).select("store_id", "city_name"), "store_id"
    )
    return lookup(with_city, conditions, CITY_DAY_KEY)
