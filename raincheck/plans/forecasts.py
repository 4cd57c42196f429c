"""Weather forecasts: parsing of three-hour slots, daily aggregates and accuracy metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import from_unix_time
from raincheck.functions.json_text import has_double_rounding_risk, quote_long_numbers
from raincheck.functions.statistics import safe_divide
from raincheck.operators.constraints import all_not_null
from raincheck.operators.json_fields import JsonPath, with_json_fields
from raincheck.operators.lookup import lookup
from raincheck.plans.weather import get_valid_observations, resolve_city_aliases
from raincheck.sources.weather_service import DEFAULT_SLOTS, MAX_SLOTS

# Schema of one element of a forecast's ``list``, and the JSON paths of the fields to extract.
SLOT_SCHEMA = """
    dt string,
    main struct<temp string, humidity string, pressure string>,
    weather array<struct<main string>>,
    wind struct<speed string>,
    rain struct<`3h` string>,
    snow struct<`3h` string>
"""
SLOT_PATHS: dict[str, JsonPath] = {
    "dt": ("dt",),
    "temperature": ("main", "temp"),
    "humidity": ("main", "humidity"),
    "pressure": ("main", "pressure"),
    "weather_main": ("weather", 0, "main"),
    "wind_speed": ("wind", "speed"),
    "rain": ("rain", "3h"),
    "snow": ("snow", "3h"),
}
_PRECIPITATION_TYPE = "decimal(10,2)"


def parse_forecast_slots(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse forecast responses into one typed row per returned slot, up to the requested count.

    ``passthrough_cols`` are copied from the response. Unparseable values become null.
    """
    slot_limit = F.least(F.coalesce("cnt", F.lit(DEFAULT_SLOTS)), F.lit(MAX_SLOTS))
    body = F.col("body_text")
    lossless_body = F.when(
        has_double_rounding_risk(body), quote_long_numbers(body)
    ).otherwise(body)
    raw_slots = F.from_json(lossless_body, "list array<string>")["list"]
    slots = responses.filter(
        (F.col("endpoint") == "forecast") & (slot_limit > 0)
    ).select(
        "request_id",
        "city_requested",
        "replied_at",
        *passthrough_cols,
        F.posexplode(F.slice(raw_slots, 1, slot_limit)).alias("position", "slot"),
    )
    rain, snow = (
        F.coalesce(F.col(name).try_cast(_PRECIPITATION_TYPE), F.lit(0))
        for name in ("rain", "snow")
    )
    return with_json_fields(slots, "slot", SLOT_SCHEMA, SLOT_PATHS).select(
        "request_id",
        (F.col("position") + 1).alias("slot_no"),
        F.col("city_requested").alias("city_name"),
        F.col("replied_at").alias("issued_at"),
        from_unix_time(F.col("dt")).alias("slot_time"),
        F.col("temperature").try_cast(schemas.READING),
        F.col("humidity").try_cast("int"),
        F.col("pressure").try_cast("int"),
        "weather_main",
        F.col("wind_speed").try_cast(schemas.READING),
        (rain + snow).try_cast(_PRECIPITATION_TYPE).alias("precipitation_mm"),
        *passthrough_cols,
    )


def get_latest_slots(slots: DataFrame) -> DataFrame:
    """Return the most recently issued forecast for each city and slot time."""
    sort_key = F.struct("issued_at", "request_id", "slot_no")
    return (
        slots.filter(all_not_null("city_name", "slot_time"))
        .groupBy("city_name", "slot_time")
        .agg(
            F.max_by(
                F.struct("temperature", "weather_main", "precipitation_mm"), sort_key
            ).alias("latest")
        )
        .select("city_name", "slot_time", "latest.*")
    )


def aggregate_daily_forecast(slots: DataFrame) -> DataFrame:
    """Aggregate the latest forecasts per city and day, deduplicating slots from overlapping forecasts."""
    return (
        get_latest_slots(slots)
        .groupBy(F.to_date("slot_time").alias("date"), "city_name")
        .agg(
            F.sum("precipitation_mm").alias("total_precipitation"),
            F.count("*").alias("forecast_slots"),
            F.avg("temperature").alias("avg_temperature"),
            F.mode("weather_main", deterministic=True).alias("dominant_weather"),
        )
    )


def forecast_accuracy(
    slots: DataFrame, payloads: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute the temperature error (forecast minus observed) per city and lead time in whole days."""
    hourly_totals = (
        get_valid_observations(payloads)
        .filter(F.col("extracted_temperature").isNotNull())
        .groupBy(
            "city_name", F.date_trunc("hour", "extraction_timestamp").alias("hour")
        )
        .agg(
            F.sum("extracted_temperature").alias("total"),
            F.count("*").alias("readings"),
        )
    )
    observed = (
        resolve_city_aliases(hourly_totals, aliases)
        .groupBy("city_name", "hour")
        .agg(safe_divide(F.sum("total"), F.sum("readings")).alias("observed"))
    )
    predicted = slots.filter(
        F.col("temperature").isNotNull() & (F.col("slot_time") >= F.col("issued_at"))
    ).select(
        "city_name",
        "temperature",
        F.date_trunc("hour", "slot_time").alias("hour"),
        F.timestamp_diff("day", "issued_at", "slot_time")
        .cast("int")
        .alias("lead_days"),
    )
    error = F.col("temperature") - F.col("observed")
    return (
        lookup(predicted, observed, ["city_name", "hour"])
        .groupBy("city_name", "lead_days")
        .agg(
            F.count("*").alias("slot_count"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )
