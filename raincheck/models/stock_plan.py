"""Order recommendations based on the weather forecast.

The sales model estimates the weather's effect on a city's traffic, and the category mix model
estimates how that traffic splits across categories. Multiplying the two gives relative demand. The
ratio of its forecast value to its historical mean scales each store's baseline demand per product.
"""

import math
from datetime import date, datetime, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import as_utc, timestamp_literal, on_days
from raincheck.models import category_mix, sales_forecast
from raincheck.models.features import WEEKDAYS, multiplicative_effect, weather_features
from raincheck.operators.lookup import lookup
from raincheck.plans.forecasts import aggregate_daily_forecast
from raincheck.plans.mart import (
    filter_active_stores,
    daily_sales_weather,
    prepare_sales_lines,
)
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse

HORIZON_DAYS = 5
# Changes below this threshold are within model error and do not justify adjusting an order.
MIN_CHANGE_PERCENT = 5


def fit_demand_models(
    warehouse: Warehouse, feeds: Feeds, daily_weather: DataFrame, today: date
) -> None:
    """Fit and save the sales and category mix models on complete days before ``today``."""
    lines = feeds.lines.filter(F.col("sale_date") < today)
    stores = feeds.stores
    products = feeds.products
    mart = daily_sales_weather(lines, stores, products, daily_weather)
    sales_forecast.fit(
        warehouse, materialize(mart.select(*sales_forecast.INPUT_COLUMNS))
    )
    counts = materialize(
        category_mix.count_category_lines(lines, stores, products, daily_weather)
    )
    category_mix.fit(warehouse, counts, products)
    historical_demand = _predict_weather_demand(
        warehouse, category_mix.aggregate_city_days(counts)
    )
    warehouse.usual_demand.replace_all(
        historical_demand.groupBy("city_name", "category").agg(
            F.avg("demand").alias("usual_demand")
        )
    )


def build_stock_plan(
    warehouse: Warehouse, feeds: Feeds, forecast_slots: DataFrame, now: datetime
) -> DataFrame:
    """Build order recommendations for each active store and product it sells, for five days starting today.

    ``usual_units`` is the demand for those weekdays in the city's typical weather, and ``expected_units``
    is the demand under the forecasts issued up to ``now``. ``change_units`` is the order adjustment in
    whole units. It is 0 unless ``advice`` is ``order_more`` or ``order_less``, which never applies to
    inactive products. Days without a forecast use baseline demand; ``forecast_days`` counts those with one.
    """
    today = as_utc(now).date()
    horizon = [today + timedelta(days=offset) for offset in range(HORIZON_DAYS)]
    weights = sales_forecast.load_weights(warehouse)
    weekday_effects = [math.exp(weights[name]) for name in WEEKDAYS]
    weekday_factors = [effect / fmean(weekday_effects) for effect in weekday_effects]

    daily_forecast = (
        aggregate_daily_forecast(
            forecast_slots.filter(F.col("issued_at") <= timestamp_literal(now))
        )
        .filter(on_days("date", horizon) & F.col("avg_temperature").isNotNull())
        .select("date", "city_name", "avg_temperature", "dominant_weather")
        .toDF(*category_mix.DAY_COLUMNS)
    )
    daily_uplift = F.get(F.lit(weekday_factors), F.weekday("report_date")) * (
        F.try_divide("demand", "usual_demand") - 1
    )
    demand_adjustments = (
        _predict_weather_demand(warehouse, daily_forecast)
        .join(warehouse.usual_demand.read(), ["city_name", "category"])
        .groupBy("city_name", "category")
        .agg(
            F.count(daily_uplift).alias("forecast_days"),
            F.sum(daily_uplift).alias("extra_days"),
        )
    )

    weighted_days = sum(weekday_factors[day.weekday()] for day in horizon)
    daily_units = F.col("daily_units")
    change_percent = F.round(100 * F.col("extra_days") / weighted_days, 1)
    change_units = F.round(daily_units * F.col("extra_days")).cast("bigint")
    advice = (
        F.when(~F.coalesce("is_active", F.lit(False)), "inactive_product")
        .when(F.col("forecast_days") == 0, "no_forecast")
        .when((change_percent >= MIN_CHANGE_PERCENT) & (change_units > 0), "order_more")
        .when(
            (change_percent <= -MIN_CHANGE_PERCENT) & (change_units < 0), "order_less"
        )
        .otherwise("keep")
    )
    return (
        _mean_daily_units(feeds.lines.filter(F.col("sale_date") < today))
        .join(
            filter_active_stores(feeds.stores).select("store_id", "city_name"),
            "store_id",
        )
        .join(
            feeds.products.select(
                "product_id", "product_name", "category", "is_active"
            ),
            "product_id",
        )
        .transform(lookup, demand_adjustments, ["city_name", "category"], "left")
        .fillna({"forecast_days": 0, "extra_days": 0.0})
        .select(
            "store_id",
            "city_name",
            "product_id",
            "product_name",
            "category",
            F.lit(horizon[0]).alias("first_day"),
            F.lit(horizon[-1]).alias("last_day"),
            F.col("forecast_days").cast("int"),
            F.round(daily_units * weighted_days, 3).alias("usual_units"),
            F.round(daily_units * (weighted_days + F.col("extra_days")), 3).alias(
                "expected_units"
            ),
            F.when(advice.startswith("order"), change_units)
            .otherwise(0)
            .alias("change_units"),
            change_percent.alias("change_percent"),
            advice.alias("advice"),
        )
    )


def _predict_weather_demand(warehouse: Warehouse, city_days: DataFrame) -> DataFrame:
    """Predict relative ``demand`` per category from the weather of each city-day."""
    traffic_effect = multiplicative_effect(
        weather_features(), sales_forecast.load_weights(warehouse)
    )
    return category_mix.predict(warehouse, city_days).withColumn(
        "demand", traffic_effect * F.col("predicted_share")
    )


def _mean_daily_units(lines: DataFrame) -> DataFrame:
    """Estimate mean units per trading day for each store and product.

    Large quantities are not excluded. Since a bulk purchase says little about an individual store,
    the store's line count is multiplied by the product's chain-wide mean units per line.
    """
    sales_lines = prepare_sales_lines(lines)
    trading_days = sales_lines.groupBy("store_id").agg(
        F.count_distinct("report_date").alias("days")
    )
    totals = materialize(
        sales_lines.filter(F.col("quantity") > 0)
        .groupBy("store_id", "product_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    units_per_line = totals.groupBy("product_id").agg(
        (F.sum("units") / F.sum("lines")).alias("per_line")
    )
    daily_units = (F.col("lines") * F.col("per_line") / F.col("days")).alias(
        "daily_units"
    )
    store_product_stats = lookup(totals, units_per_line, ["product_id"]).join(
        trading_days, "store_id"
    )
    return store_product_stats.select("store_id", "product_id", daily_units)
