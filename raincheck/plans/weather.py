"""Parse raw weather payloads into typed observations and aggregate them by city and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import from_iso_time, to_iso_time
from raincheck.functions.json_text import append_json_field
from raincheck.functions.statistics import top_label_by_weight, rounded_ratio
from raincheck.operators.constraints import (
    Rules,
    filter_valid,
    max_length,
    not_null,
    with_rejection_reason,
)
from raincheck.operators.json_fields import JsonPath, with_json_fields
from raincheck.operators.projection import conform, with_column_once

# Schemas of a current-weather payload and the JSON paths of its six readings.
READINGS_SCHEMA = """
    main struct<temp string, humidity string, pressure string>,
    weather array<struct<main string, description string>>,
    wind struct<speed string>
"""
DOCUMENT_SCHEMA = f"""
    name string,
    {READINGS_SCHEMA},
    _metadata struct<extraction_timestamp string, city_requested string>
"""
READING_PATHS: dict[str, JsonPath] = {
    "extracted_temperature": ("main", "temp"),
    "extracted_humidity": ("main", "humidity"),
    "extracted_pressure": ("main", "pressure"),
    "weather_main": ("weather", 0, "main"),
    "weather_description": ("weather", 0, "description"),
    "wind_speed": ("wind", "speed"),
}
# Maximum string lengths allowed in staging, in characters.
MAX_CITY_NAME = 50
MAX_CONDITION = 50
MAX_DESCRIPTION = 100

# Readings averaged per day, mapped to the decimal places of each mean.
_MEAN_DECIMAL_PLACES = {"temperature": 2, "humidity": 0, "pressure": 0}


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Parse the six typed readings from ``raw_json`` and add a rejection ``reason`` to invalid rows.

    Missing readings are null. Malformed JSON, a failed numeric cast or a string over the staging
    length limit rejects the payload and sets all of its readings to null.
    """
    return _cast_and_validate_readings(
        with_json_fields(raw, "raw_json", READINGS_SCHEMA, READING_PATHS), {}
    )


def parse_coordinate_responses(responses: DataFrame) -> DataFrame:
    """Parse API responses to coordinate requests, setting ``outcome`` to failed, rejected or fetched."""
    paths = READING_PATHS | {"place_name": ("name",)}
    parsed = _cast_and_validate_readings(
        with_json_fields(responses, "body_text", DOCUMENT_SCHEMA, paths), {}
    )
    return parsed.select(
        "request_id",
        "lat",
        "lon",
        "attempts",
        _outcome("fetched").alias("outcome"),
        "place_name",
        *schemas.READINGS,
    )


def parse_city_responses(responses: DataFrame) -> DataFrame:
    """Parse API responses to city requests into payloads with ingestion metadata.

    ``raw_json`` is the response body plus ``_metadata``, so archived documents are self-contained.
    ``outcome`` is failed, rejected or staged.
    """
    logical_date = F.to_date("requested_at")
    metadata = F.struct(
        to_iso_time("replied_at").alias("extraction_timestamp"),
        logical_date.alias("logical_date"),
        "city_requested",
    )
    with_metadata = responses.withColumns(
        {
            "ingestion_id": F.col("request_id"),
            "logical_date": logical_date,
            "extraction_timestamp": F.col("replied_at"),
            "raw_json": append_json_field(F.col("body_text"), "_metadata", metadata),
        }
    )
    fields = with_json_fields(
        with_metadata,
        "body_text",
        DOCUMENT_SCHEMA,
        READING_PATHS | {"city_name": ("name",)},
    )
    return _cast_and_validate_readings(fields, _key_rules()).withColumn(
        "outcome", _outcome("staged")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse archived ``raw_json``, extracting the city and timestamp from the document itself."""
    paths = READING_PATHS | {
        "city_name": ("name",),
        "extraction_timestamp": ("_metadata", "extraction_timestamp"),
        "city_requested": ("_metadata", "city_requested"),
    }
    fields = with_json_fields(
        documents.select("raw_json"), "raw_json", DOCUMENT_SCHEMA, paths
    )
    with_timestamp = fields.withColumn(
        "extraction_timestamp", from_iso_time(F.col("extraction_timestamp"))
    )
    return _cast_and_validate_readings(with_timestamp, _key_rules())


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by city and timestamp, keeping the ``raw_json`` that sorts first and counting ``copies``."""
    dedup_key = ["city_name", "extraction_timestamp"]
    min_document = F.min(F.struct("raw_json", "city_requested", *schemas.READINGS))
    return (
        documents.groupBy(*dedup_key)
        .agg(min_document.alias("kept"), F.count("*").alias("copies"))
        .select(
            F.xxhash64(*dedup_key).alias("ingestion_id"), *dedup_key, "kept.*", "copies"
        )
    )


def get_valid_observations(payloads: DataFrame) -> DataFrame:
    """Return valid payloads with their readings. Staged payloads are already parsed and pass through unchanged."""
    already_parsed = set(schemas.READINGS) <= set(payloads.columns)
    return payloads if already_parsed else filter_valid(parse_payloads(payloads))


def resolve_city_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``city_name`` with the canonical store city name where an alias matches exactly."""
    alias_lookup = aliases.select(
        F.col("alias_name").alias("city_name"), F.col("city_name").alias("store_city")
    )
    return (
        df.join(alias_lookup, "city_name", "left")
        .withColumn("city_name", F.coalesce("store_city", "city_name"))
        .drop("store_city")
    )


def weather_daily(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate payloads to one row per canonical city name and day.

    Precipitation is 0 because current-weather payloads omit it; forecasts fill it in later.
    Observations are pre-aggregated by condition, which reduces the rows for frequently polled cities
    before the alias join and provides the counts used to select the dominant condition.
    """
    partial_aggs = [F.count("*").alias("measurements_count")]
    merge_aggs = [F.sum("measurements_count").alias("measurements_count")]
    for extreme_fn, name in ((F.min, "min_temperature"), (F.max, "max_temperature")):
        partial_aggs.append(extreme_fn("extracted_temperature").alias(name))
        merge_aggs.append(extreme_fn(name).alias(name))
    for reading in _MEAN_DECIMAL_PLACES:
        for agg_fn, name in ((F.sum, f"{reading}_sum"), (F.count, f"{reading}_count")):
            partial_aggs.append(agg_fn(f"extracted_{reading}").alias(name))
            merge_aggs.append(F.sum(name).alias(name))
    means = {
        f"avg_{reading}": rounded_ratio(
            F.col(f"{reading}_sum"), F.col(f"{reading}_count"), decimal_places
        )
        for reading, decimal_places in _MEAN_DECIMAL_PLACES.items()
    }

    pre_aggregated = (
        get_valid_observations(payloads)
        .groupBy(
            F.to_date("extraction_timestamp").alias("date"), "city_name", "weather_main"
        )
        .agg(*partial_aggs)
    )
    city_days = (
        resolve_city_aliases(pre_aggregated, aliases)
        .groupBy("date", "city_name", "weather_main")
        .agg(*merge_aggs)
        .groupBy("date", "city_name")
        .agg(
            top_label_by_weight("weather_main", "measurements_count").alias(
                "dominant_weather"
            ),
            *merge_aggs,
        )
    )
    return conform(
        city_days.withColumns(means),
        schemas.WEATHER_DAILY,
        {"total_precipitation": "0"},
    )


def _cast_and_validate_readings(fields: DataFrame, extra_rules: Rules) -> DataFrame:
    """Cast the readings from strings, rejecting rows that break a rule or have a non-null value that fails to cast."""
    casts = F.struct(
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in schemas.READINGS.items()
        )
    )
    typed_cols = {name: F.col("_typed")[name] for name in schemas.READINGS}
    numeric_cols = [
        name for name, dtype in schemas.READINGS.items() if dtype != "string"
    ]
    rules = {
        "invalid_json": ~F.col("valid_json"),
        **{
            f"unreadable_{name}": F.col(name).isNotNull() & typed_cols[name].isNull()
            for name in numeric_cols
        },
        **max_length(weather_main=MAX_CONDITION, weather_description=MAX_DESCRIPTION),
        **extra_rules,
    }
    is_valid = F.col("reason").isNull()
    return (
        with_rejection_reason(with_column_once(fields, "_typed", casts), rules)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in typed_cols.items()}
        )
        .drop("_typed", "valid_json")
    )


def _key_rules() -> Rules:
    return not_null("city_name", "extraction_timestamp") | max_length(
        city_name=MAX_CITY_NAME
    )


def _outcome(success_label: str) -> Column:
    return (
        F.when(F.col("body_text").isNull(), "failed")
        .when(F.col("reason").isNotNull(), "rejected")
        .otherwise(success_label)
    )
