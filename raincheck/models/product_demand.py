"""Forecast five-day demand per store and product from the weather forecast.

Most products sell only a few times a month per store, which is too sparse to model directly.
Demand is therefore decomposed into factors that are each estimated from many sales lines: the
store's base level in the category, chain-wide weekday and weather effects on that category, the
product's share of the category, and units per line. Multiple plan dates are fitted in one batch,
each using only the data before that date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.statistics import sum_or_zero
from raincheck.models.features import day_features, record_scores
from raincheck.models.stock_plan import HORIZON_DAYS
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import union_by_name
from raincheck.plans.forecasts import aggregate_daily_forecast
from raincheck.plans.mart import (
    CITY_DAY_KEY,
    STORE_DAY_KEY,
    filter_active_stores,
    prepare_sales_lines,
    select_mart_weather,
)
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse

# Number of trailing days of sales that the baseline extrapolates from.
BASELINE_DAYS = 28

# Prior strength: at this many lines in a category, store and chain-wide product shares get equal weight.
_SHARE_PRIOR_LINES = 3000
# Bulk purchases are unlikely at low volume. At this many lines, half of their mean contribution is applied.
_BULK_LINES = 30
_RIDGE_PENALTY = 10.0
_STORE_KEY = ["plan_date", "store_id"]
_CATEGORY_KEY = ["plan_date", "category"]
_STORE_CATEGORY_KEY = [*_STORE_KEY, "category"]
_STORE_PRODUCT_KEY = [*_STORE_KEY, "product_id"]


def aggregate_daily_product_sales(feeds: Feeds) -> DataFrame:
    """Aggregate ``lines`` and ``units`` by active store, day and known product."""
    units = F.greatest("quantity", F.lit(0))
    return (
        prepare_sales_lines(feeds.lines)
        .groupBy(*STORE_DAY_KEY, "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(units).alias("units"),
            F.sum(F.log1p(units)).alias("log_units"),
        )
        .join(
            filter_active_stores(feeds.stores).select("store_id", "city_name"),
            "store_id",
        )
        .join(feeds.products.select("product_id", "category"), "product_id")
    )


def fit(
    warehouse: Warehouse,
    daily_sales: DataFrame,
    daily_weather: DataFrame,
    plan_dates: Sequence[date],
    lookback_days: int = 91,
) -> None:
    """Fit and save a model for each plan date.

    ``daily_sales`` is the output of ``aggregate_daily_product_sales`` and is read several times.
    Product shares and units per line use all earlier days. Levels and effects use the last ``lookback_days``.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "units", "log_units")]
    # Shuffle before exploding by plan date. Group size is bounded by the number of products and days.
    history = materialize(
        _history_before_plan_dates(
            daily_sales.repartition("store_id", "category"), plan_dates
        )
        .groupBy(*_STORE_CATEGORY_KEY, "product_id")
        .agg(*sum_exprs)
        .withColumn(
            "in_store", F.sum("lines").over(Window.partitionBy(*_STORE_CATEGORY_KEY))
        )
    )
    warehouse.product_shares.replace_partitions(
        _compute_product_shares(history), gathered=True
    )

    examples = _build_training_examples(
        daily_sales, daily_weather, plan_dates, lookback_days
    )
    warehouse.demand_weights.replace_partitions(_fit_effects(examples))

    units_per_line = history.groupBy(*_CATEGORY_KEY).agg(
        (F.sum("units") / F.sum("lines")).alias("mean_units"),
        F.round(F.expm1(F.sum("log_units") / F.sum("lines")), 6).alias("typical_units"),
    )
    levels = (
        examples.join(warehouse.demand_weights.read(plan_dates), _CATEGORY_KEY)
        .groupBy(*_STORE_CATEGORY_KEY)
        .agg(
            F.round(
                F.sum("lines") / F.sum(_multiplicative_effect(F.col("features"))), 6
            ).alias("level")
        )
    )
    warehouse.demand_levels.replace_partitions(
        lookup(levels, units_per_line, _CATEGORY_KEY)
    )


def predict(
    warehouse: Warehouse,
    stores: DataFrame,
    forecast_slots: DataFrame,
    plan_dates: Sequence[date],
) -> DataFrame:
    """Return ``predicted_units`` from the saved models for every product a store sold before each plan date.

    Each plan date uses only the ``forecast_slots`` with ``requested_at`` on or before that date. Days
    without a forecast are treated like historical days without a weather observation.
    """
    plan_forecasts = (
        aggregate_daily_forecast(
            forecast_slots.where(F.to_date("requested_at") <= plan_date)
        ).withColumn("plan_date", F.lit(plan_date))
        for plan_date in plan_dates
    )
    daily_forecast = (
        union_by_name(*plan_forecasts)
        .select("plan_date", "date", "city_name", "avg_temperature", "dominant_weather")
        .toDF("plan_date", *CITY_DAY_KEY, "avg_temperature_c", "weather_condition")
    )
    expected_lines = F.sum(F.col("level") * _multiplicative_effect(_build_features()))
    typical_units = F.col("typical_units")
    units_per_line = typical_units + (
        F.col("mean_units") - typical_units
    ) * expected_lines / (expected_lines + _BULK_LINES)
    category_units = (
        warehouse.demand_levels.read(plan_dates)
        .join(stores.select("store_id", "city_name"), "store_id")
        .withColumn(
            "report_date",
            F.explode(
                F.sequence("plan_date", F.date_add("plan_date", HORIZON_DAYS - 1))
            ),
        )
        .transform(lookup, daily_forecast, ["plan_date", *CITY_DAY_KEY], "left")
        .join(warehouse.demand_weights.read(plan_dates), _CATEGORY_KEY)
        .groupBy(*_STORE_CATEGORY_KEY, "typical_units", "mean_units")
        .agg((expected_lines * units_per_line).alias("units"))
    )
    predicted_units = F.round(F.col("share") * F.coalesce("units", F.lit(0.0)), 6)
    shares = warehouse.product_shares.read(plan_dates).join(
        category_units, _STORE_CATEGORY_KEY, "left"
    )
    return shares.select(
        *_STORE_PRODUCT_KEY, "category", predicted_units.alias("predicted_units")
    )


def backtest(
    warehouse: Warehouse,
    daily_sales: DataFrame,
    predictions: DataFrame,
    plan_dates: Sequence[date],
) -> DataFrame:
    """Add baseline and actual units (null for the last plan date), and record model and baseline errors."""
    days_ahead, units = _days_ahead(), F.col("units")
    observed_sales = (
        _explode_plan_dates(
            _filter_plan_window(daily_sales, plan_dates, BASELINE_DAYS).repartition(
                "store_id", "category"
            ),
            plan_dates,
        )
        .where(days_ahead.between(-BASELINE_DAYS, HORIZON_DAYS - 1))
        .groupBy(*_STORE_CATEGORY_KEY, "product_id")
        .agg(
            sum_or_zero(F.when(days_ahead < 0, units)).alias("past"),
            sum_or_zero(F.when(days_ahead >= 0, units)).alias("next"),
        )
    )
    # Predictions are already partitioned by store and category. Matching products within each group avoids reshuffling them.
    product_pairs = F.map_zip_with(
        "predicted",
        "known",
        lambda _, predicted, observed: F.struct(
            predicted.alias("units"), observed.alias("sold")
        ),
    )
    scored = materialize(
        _aggregate_product_map(predictions, "predicted", F.col("predicted_units"))
        .join(
            _aggregate_product_map(observed_sales, "known", F.struct("past", "next")),
            _STORE_CATEGORY_KEY,
            "left",
        )
        .withColumn("known", F.coalesce("known", F.create_map()))
        .select(
            *_STORE_CATEGORY_KEY, F.explode(product_pairs).alias("product_id", "pair")
        )
        .select(
            *_STORE_PRODUCT_KEY,
            "category",
            F.col("pair.units").alias("predicted_units"),
            "pair.sold.*",
        )
        .where(F.col("predicted_units").isNotNull())
        .fillna({"past": 0, "next": 0})
        .withColumn(
            "actual_units", F.when(F.col("plan_date") < max(plan_dates), F.col("next"))
        )
        .withColumn("baseline_units", F.col("past") * HORIZON_DAYS / BASELINE_DAYS)
        .drop("past", "next")
    )
    unit_columns = ("actual_units", "baseline_units", "predicted_units")
    by_category = scored.groupBy(*_STORE_CATEGORY_KEY).agg(
        *(F.sum(name).alias(name) for name in unit_columns)
    )
    record_scores(
        warehouse,
        "product_demand",
        _compute_error_metrics(scored, "error")
        | _compute_error_metrics(by_category, "category_error"),
    )
    return scored.select(*_STORE_PRODUCT_KEY, *unit_columns)


def _compute_error_metrics(scored: DataFrame, metric: str) -> dict[str, float | None]:
    def sum_squared_log_error(prediction_column: str) -> Column:
        return F.sum((F.log1p(prediction_column) - F.log1p("actual_units")) ** 2)

    model_error, baseline_error = scored.agg(
        sum_squared_log_error("predicted_units"),
        sum_squared_log_error("baseline_units"),
    ).first()
    return {f"model_{metric}": model_error, f"baseline_{metric}": baseline_error}


def _aggregate_product_map(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Build a product-to-value map per plan date, store and category. Map size is bounded by the product catalogue."""
    entries = F.collect_list(F.struct("product_id", value))
    return df.groupBy(*_STORE_CATEGORY_KEY).agg(F.map_from_entries(entries).alias(name))


def _filter_plan_window(
    days: DataFrame, plan_dates: Sequence[date], lookback_days: int
) -> DataFrame:
    """Keep rows from ``lookback_days`` before the first plan date through the last plan date's horizon."""
    start_date = min(plan_dates) - timedelta(days=lookback_days)
    end_date = max(plan_dates) + timedelta(days=HORIZON_DAYS - 1)
    return days.where(F.col("report_date").between(start_date, end_date))


def _explode_plan_dates(days: DataFrame, plan_dates: Sequence[date]) -> DataFrame:
    return days.withColumn("plan_date", F.explode(F.lit(sorted(set(plan_dates)))))


def _history_before_plan_dates(
    days: DataFrame, plan_dates: Sequence[date]
) -> DataFrame:
    return _explode_plan_dates(days, plan_dates).where(_days_ahead() < 0)


def _days_ahead() -> Column:
    return F.date_diff("report_date", "plan_date")


def _compute_product_shares(history: DataFrame) -> DataFrame:
    """Compute each product's share of a store's category lines, shrunk towards its chain-wide share."""
    product_key = [*_CATEGORY_KEY, "product_id"]
    product_totals = history.groupBy(*product_key).agg(
        F.sum("lines").alias("of_product")
    )
    # Materializing gives Spark the actual size of the totals, so it can broadcast them before shuffling the history.
    chain_totals = materialize(
        product_totals.withColumn(
            "of_category", F.sum("of_product").over(Window.partitionBy(*_CATEGORY_KEY))
        )
    )
    prior = _SHARE_PRIOR_LINES * F.col("of_product") / F.col("of_category")
    share = (F.col("lines") + prior) / (F.col("in_store") + _SHARE_PRIOR_LINES)
    return lookup(history, chain_totals, product_key).withColumn("share", share)


def _build_training_examples(
    daily_sales: DataFrame,
    daily_weather: DataFrame,
    plan_dates: Sequence[date],
    lookback_days: int,
) -> DataFrame:
    """Build one row per plan date, store, recent trading day and category the store sold in the lookback window.

    Only one row per store-day is materialized and shuffled. Expansion by plan date and category happens last.
    """
    is_recent = _days_ahead().between(-lookback_days, -1)
    category_entries = F.collect_list(
        F.when(F.col("category").isNotNull(), F.struct("category", "lines"))
    )
    trading_days = materialize(
        _filter_plan_window(daily_sales, plan_dates, lookback_days)
        .repartition(*STORE_DAY_KEY)
        .groupBy(*STORE_DAY_KEY, "city_name", "category")
        .agg(F.sum("lines").alias("lines"))
        .groupBy(*STORE_DAY_KEY, "city_name")
        .agg(F.map_from_entries(category_entries).alias("category_lines"))
        .transform(lookup, select_mart_weather(daily_weather), CITY_DAY_KEY, "left")
        .select(*STORE_DAY_KEY, _build_features().alias("features"), "category_lines")
    ).repartition("store_id")
    recent_days = _explode_plan_dates(trading_days, plan_dates).where(is_recent)
    counts = materialize(
        recent_days.select(
            *_STORE_KEY, F.explode("category_lines").alias("category", "lines")
        )
        .groupBy(*_STORE_CATEGORY_KEY)
        .agg(F.sum("lines").alias("all_lines"))
        .join(
            recent_days.groupBy(*_STORE_KEY).agg(F.count("*").alias("days")), _STORE_KEY
        )
    )
    lines = F.try_element_at("category_lines", "category").alias("lines")
    examples = trading_days.join(counts, "store_id").where(is_recent)
    return examples.select(*_STORE_CATEGORY_KEY, "features", lines, "all_lines", "days")


def _build_features() -> Column:
    """Build the daily feature array. Rounding temperatures to whole degrees limits its cardinality to a few thousand."""
    return F.array(*(F.round(feature, 1) for feature in day_features().values()))


def _multiplicative_effect(features: Column) -> Column:
    terms = F.zip_with(features, "weights", lambda feature, weight: feature * weight)
    return F.exp(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))


def _fit_effects(examples: DataFrame) -> DataFrame:
    """Fit a ridge Poisson regression per plan date and category, on examples aggregated by feature combination."""

    def fit_poisson_regression(pdf: pd.DataFrame) -> pd.DataFrame:
        features = np.stack(pdf["features"])
        lines = pdf["lines"].to_numpy()
        exposure = pdf["usual"].to_numpy()
        weights = np.zeros(features.shape[1])
        step = np.inf
        while np.abs(step).max() > 1e-8:
            expected = exposure * np.exp(features @ weights)
            hessian = features.T @ (
                features * expected[:, None]
            ) + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, features.T @ (lines - expected) - _RIDGE_PENALTY * weights
            )
            # Damp the Newton step to avoid overshooting: expected counts change by at most a factor of e per iteration.
            weights += step / max(1.0, np.abs(features @ step).max())
        return pdf[_CATEGORY_KEY].head(1).assign(weights=[weights.round(6)])

    aggregated_examples = examples.groupBy(*_CATEGORY_KEY, "features").agg(
        sum_or_zero("lines").alias("lines"),
        F.sum(F.col("all_lines") / F.col("days")).alias("usual"),
    )
    return aggregated_examples.groupBy(*_CATEGORY_KEY).applyInPandas(
        fit_poisson_regression, "plan_date date, category string, weights array<double>"
    )
