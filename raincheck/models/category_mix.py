"""Predict each product category's share of a city's receipt lines from calendar and weather features.

A multinomial logistic regression learns the chain-wide effects. Predictions are then adjusted by a
preference multiplier per city and category (``taste``): the smoothed ratio of observed to expected lines.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.statistics import sum_or_zero
from raincheck.models.features import (
    as_vector,
    day_features,
    multiplicative_effect,
    record_scores,
)
from raincheck.operators.constraints import all_not_null
from raincheck.operators.projection import union_by_name
from raincheck.plans.mart import CITY_DAY_KEY, select_mart_weather
from raincheck.plans.sales_reports import daily_category_sales
from raincheck.sources.scratch import materialize
from raincheck.sources.warehouse import Warehouse

DAY_COLUMNS = [*CITY_DAY_KEY, "avg_temperature_c", "weather_condition"]
# Smoothing pseudocount: a city needs about this many lines in a category to outweigh the chain-wide prior.
_PREFERENCE_PRIOR_LINES = 25


def count_category_lines(
    lines: DataFrame, stores: DataFrame, products: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Count ``lines`` per city, day and category and join the weather, dropping days without a temperature."""
    weather_df = (
        select_mart_weather(weather_days)
        .select(*DAY_COLUMNS)
        .filter(all_not_null("avg_temperature_c"))
    )
    return (
        daily_category_sales(lines, products)
        .join(stores.select("store_id", "city_name"), "store_id")
        .groupBy(*CITY_DAY_KEY, "category")
        .agg(F.sum("line_count").alias("lines"))
        .join(weather_df, CITY_DAY_KEY)
    )


def aggregate_city_days(counts_df: DataFrame) -> DataFrame:
    """Aggregate category counts to one row per city and day, with its weather and total ``day_lines``."""
    return counts_df.groupBy(*DAY_COLUMNS).agg(F.sum("lines").alias("day_lines"))


def fit(warehouse: Warehouse, train_df: DataFrame, products: DataFrame) -> None:
    """Fit the model to category counts and store it. ``train_df`` is scanned several times.

    Categories with no sales get a share of zero. If there are no sales at all, shares are uniform.
    """
    counts_df = products.select("category", F.lit(0).alias("lines")).unionByName(
        train_df.select("category", "lines")
    )
    lines_by_category = dict(counts_df.groupBy("category").sum("lines").collect())
    total_lines = sum(lines_by_category.values())
    classes = sorted(
        category
        for category, lines in lines_by_category.items()
        if lines or not total_lines
    )

    if total_lines and len(classes) > 1:
        parameters = _fit_regression(train_df, classes)
    else:
        parameters = dict.fromkeys(classes, (0.0, [0.0] * len(day_features())))
    rows = [
        (name, lines / max(total_lines, 1), *parameters.get(name, (None, None)))
        for name, lines in lines_by_category.items()
    ]
    table = warehouse.category_weights
    table.replace_all(table.rows_of(rows))
    warehouse.city_tastes.replace_all(_compute_city_preferences(warehouse, train_df))


def predict(warehouse: Warehouse, city_days: DataFrame) -> DataFrame:
    """Return one row per city, day and category, with the stored model's ``predicted_share``."""
    return (
        _with_class_scores(warehouse, city_days)
        .join(warehouse.city_tastes.read(), ["city_name", "category"], "left")
        .withColumn(
            "predicted_share",
            _normalize_scores(F.col("appeal") * F.coalesce("taste", F.lit(1.0))),
        )
        .drop("appeal", "taste")
    )


def backtest(
    warehouse: Warehouse,
    counts_df: DataFrame,
    products: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Fit on the days before ``first_day`` and predict from ``first_day`` through ``last_day``.

    Records the total absolute error in line counts for the model and for a baseline that uses the
    historical chain-wide shares.
    """
    report_date = F.col("report_date")
    counts_df = materialize(counts_df.filter(report_date <= last_day))
    fit(warehouse, counts_df.filter(report_date < first_day), products)

    test_df = counts_df.filter(report_date >= first_day)
    join_keys = ["city_name", "report_date", "category"]
    predictions_df = (
        predict(warehouse, aggregate_city_days(test_df))
        .join(
            test_df.select(*join_keys, F.col("lines").alias("actual_lines")),
            join_keys,
            "left",
        )
        .fillna({"actual_lines": 0})
        .select(
            *join_keys, "actual_lines", "day_lines", "baseline_share", "predicted_share"
        )
    )

    def sum_absolute_error(share_col: str) -> Column:
        return F.sum(
            F.abs(F.col(share_col) * F.col("day_lines") - F.col("actual_lines"))
        )

    errors_df = predictions_df.agg(
        sum_absolute_error("predicted_share").alias("model_error"),
        sum_absolute_error("baseline_share").alias("baseline_error"),
    )
    record_scores(warehouse, "category_mix", errors_df.first().asDict())
    return predictions_df


def _fit_regression(
    train_df: DataFrame, classes: list[str]
) -> dict[str, tuple[float, list[float]]]:
    """Fit the multinomial logistic regression and return each class's intercept and weights.

    Rows are pre-aggregated by category, weekday, condition and rounded temperature, so the optimiser
    iterates over a table whose size is independent of the size of the chain.
    """
    label = F.array_position(F.lit(classes), F.col("category")) - 1
    features = day_features()
    aggregated_df = (
        train_df.withColumn("avg_temperature_c", F.round("avg_temperature_c"))
        .groupBy(
            label.alias("label"),
            *(value.alias(name) for name, value in features.items())
        )
        .agg(F.sum("lines").alias("lines"))
    )
    examples_df = materialize(aggregated_df).withColumn(
        "features", as_vector({name: F.col(name) for name in features})
    )
    model = LogisticRegression(
        family="multinomial", weightCol="lines", regParam=1e-3, tol=1e-5
    ).fit(examples_df)
    parameters = zip(
        model.interceptVector.toArray().tolist(),
        model.coefficientMatrix.toArray().tolist(),
    )
    return dict(zip(classes, parameters, strict=True))


def _compute_city_preferences(warehouse: Warehouse, train_df: DataFrame) -> DataFrame:
    """Return the smoothed ratio of observed lines to the chain-wide model's prediction, per city and category."""
    expected_df = _with_class_scores(warehouse, aggregate_city_days(train_df)).select(
        "city_name",
        "category",
        (F.col("day_lines") * _normalize_scores(F.col("appeal"))).alias("expected"),
    )
    smoothed_observed, smoothed_expected = (
        sum_or_zero(name) + _PREFERENCE_PRIOR_LINES for name in ("lines", "expected")
    )
    return (
        union_by_name(expected_df, train_df)
        .groupBy("city_name", "category")
        .agg((smoothed_observed / smoothed_expected).alias("taste"))
    )


def _with_class_scores(warehouse: Warehouse, city_days: DataFrame) -> DataFrame:
    """Explode each city day into one row per class, with its unnormalised probability in ``appeal``."""
    features = day_features()
    class_parameters = (
        warehouse.category_weights.read().agg(F.collect_list(F.struct("*"))).scalar()
    )
    weights = {
        name: F.get("model.weights", position) for position, name in enumerate(features)
    }
    score = F.coalesce(
        F.exp("model.intercept") * multiplicative_effect(features, weights), F.lit(0.0)
    )
    return (
        city_days.withColumn("model", class_parameters)
        .withColumn("model", F.explode("model"))
        .select(
            *city_days.columns,
            "model.category",
            "model.baseline_share",
            score.alias("appeal")
        )
    )


def _normalize_scores(score: Column) -> Column:
    return score / F.sum(score).over(Window.partitionBy(*CITY_DAY_KEY))
