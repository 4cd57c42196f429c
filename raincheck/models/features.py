"""Calendar and weather features, and metric logging for the models that use them.

Features are derived from ``report_date``, ``avg_temperature_c`` and ``weather_condition``. All are
bounded and non-null, so predictions stay finite even with missing or invalid weather data.
"""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from raincheck.sources.warehouse import Warehouse

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
# Conditions with their own indicator. Clouds and rare conditions form the reference category.
CONDITIONS = ("clear", "mist", "drizzle", "rain", "snow", "thunderstorm")


def scaled_temperature(max_abs_celsius: float = 45.0) -> Column:
    """Return the daily mean temperature in tens of degrees Celsius, or null if unknown.

    Values beyond +/- ``max_abs_celsius`` are treated as faulty readings and clipped to that limit.
    """
    celsius = F.col("avg_temperature_c").cast("double")
    return F.signum(celsius) * F.least(F.abs(celsius), F.lit(max_abs_celsius)) / 10


def calendar_features() -> dict[str, Column]:
    """Return a one-hot encoding of the day of the week."""
    return {
        name: _indicator(F.weekday("report_date") == index)
        for index, name in enumerate(WEEKDAYS)
    }


def weather_features() -> dict[str, Column]:
    """Return the scaled temperature, a missing-temperature indicator and an indicator for each condition."""
    condition = F.lower("weather_condition")
    return {
        "warmth": F.coalesce(scaled_temperature(), F.lit(0.0)),
        "no_temperature": _indicator(F.col("avg_temperature_c").isNull()),
        **{name: _indicator(condition == name) for name in CONDITIONS},
    }


def day_features() -> dict[str, Column]:
    """Return all features, in the same order as the model weights."""
    return calendar_features() | weather_features()


def as_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the features into a vector column for MLlib estimators."""
    return array_to_vector(F.array(*features.values()))


def multiplicative_effect(
    features: Mapping[str, Column], weights: Mapping[str, float | Column]
) -> Column:
    """Return the features' multiplier in a log-linear model: the exponential of their weighted sum."""
    return F.exp(sum(value * weights[name] for name, value in features.items()))


def record_scores(
    warehouse: Warehouse, model: str, scores: Mapping[str, float | None]
) -> None:
    """Overwrite a model's stored metrics with those of its latest fit."""
    table = warehouse.model_scores
    rows = [
        (metric, None if value is None else float(value), model)
        for metric, value in scores.items()
    ]
    table.replace_partitions(table.rows_of(rows))


def _indicator(predicate: Column) -> Column:
    return F.when(predicate, 1.0).otherwise(0.0)
