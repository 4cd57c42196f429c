"""Forecast daily store sales from calendar and weather features.

Sales are modelled as the product of the store's base level, chain-wide weekday and weather effects,
and a store-specific temperature effect. Levels are medians and effects are fitted to clipped log
ratios for robustness to outliers: a single mistyped line can exceed a store's annual revenue.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.statistics import safe_divide
from raincheck.models.features import (
    as_vector,
    day_features,
    multiplicative_effect,
    record_scores,
    scaled_temperature,
)
from raincheck.operators.constraints import all_not_null
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse

INPUT_COLUMNS = (
    "store_id",
    "report_date",
    "total_sales",
    "avg_temperature_c",
    "weather_condition",
)

# Sum of squared deviations in scaled temperature at which a store's fitted slope is shrunk by half.
_SLOPE_SHRINKAGE = 10.0


def fit(warehouse: Warehouse, history: DataFrame, max_log_ratio: float = 2.0) -> None:
    """Fit and save the model. The mart rows in ``history`` are read several times.

    Outlier days are clipped to within a factor of ``exp(max_log_ratio)`` of expected sales, not dropped.
    """
    features = day_features()
    store_window = Window.partitionBy("store_id")
    sales = F.col("total_sales").cast("double")

    label = _clipped_log_ratio(sales, F.median(sales).over(store_window), max_log_ratio)
    examples = history.select(
        as_vector(features).alias("features"), label.alias("label")
    ).filter(all_not_null("label"))
    weights = dict.fromkeys(features, 0.0)
    if not examples.isEmpty():
        model = LinearRegression(solver="normal", regParam=1e-3).fit(examples)
        # Partial sums merge in nondeterministic order; rounding keeps floating-point noise out of the saved model.
        weights = {
            name: round(float(weight), 6)
            for name, weight in zip(features, model.coefficients)
        }
    table = warehouse.sales_weights
    table.replace_all(table.rows_of(weights.items()))

    residual = _clipped_log_ratio(F.col("neutral_sales"), F.col("level"), max_log_ratio)
    slope = F.regr_sxy(residual, scaled_temperature()) / (
        F.regr_sxx(residual, scaled_temperature()) + _SLOPE_SHRINKAGE
    )
    warehouse.store_levels.replace_all(
        history.withColumn(
            "neutral_sales", sales / multiplicative_effect(features, weights)
        )
        .withColumn("level", F.median("neutral_sales").over(store_window))
        .groupBy("store_id", "level")
        .agg(
            safe_divide(F.sum("total_sales"), F.count("*")).alias("baseline_sales"),
            F.round(F.avg(scaled_temperature()), 6).alias("usual_warmth"),
            F.round(slope, 6).alias("warmth_slope"),
        )
    )


def load_weights(warehouse: Warehouse) -> dict[str, float]:
    """Load the chain-wide weight of each feature."""
    return dict(warehouse.sales_weights.read().collect())


def predict(warehouse: Warehouse, store_days: DataFrame) -> DataFrame:
    """Add ``predicted_sales`` using the saved model. Stores not seen in training are dropped."""
    store_temperature_effect = F.exp(
        F.coalesce(
            F.col("warmth_slope") * (scaled_temperature() - F.col("usual_warmth")),
            F.lit(0.0),
        )
    )
    predicted_sales = (
        F.col("level")
        * multiplicative_effect(day_features(), load_weights(warehouse))
        * store_temperature_effect
    )
    days_with_levels = store_days.join(warehouse.store_levels.read(), "store_id")
    return days_with_levels.withColumn("predicted_sales", F.round(predicted_sales, 2))


def backtest(
    warehouse: Warehouse, mart: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Fit on the days before ``start_date`` and predict from ``start_date`` through ``end_date``.

    Records the mean absolute error of the model and of the baseline (each store's historical mean).
    """
    report_date = F.col("report_date")
    store_days = materialize(
        mart.filter(report_date <= end_date).select(*INPUT_COLUMNS)
    )
    fit(warehouse, store_days.filter(report_date < start_date))
    scored = predict(warehouse, store_days.filter(report_date >= start_date)).select(
        "store_id",
        report_date,
        F.col("total_sales").alias("actual_sales"),
        "baseline_sales",
        "predicted_sales",
    )
    errors = scored.agg(
        F.avg(F.abs(F.col("predicted_sales") - F.col("actual_sales"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("baseline_sales") - F.col("actual_sales"))).alias(
            "baseline_error"
        ),
    )
    record_scores(warehouse, "sales_forecast", errors.first().asDict())
    return scored


def _clipped_log_ratio(actual: Column, expected: Column, limit: float) -> Column:
    """Return ``log(actual / expected)`` clipped to ``[-limit, limit]``, or null unless the ratio is positive."""
    log_ratio = F.log(F.try_divide(actual, expected))
    return F.signum(log_ratio) * F.least(F.abs(log_ratio), F.lit(limit))
