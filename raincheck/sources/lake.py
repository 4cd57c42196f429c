"""Raw data lake storage for weather payloads, partitioned by extraction hour.

Records are written as JSON Lines rather than one file per payload, which keeps the file count low.
Each payload is stored as a string field, so even malformed JSON is read back unchanged.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import (
    HOUR_PARTITION_FORMATS,
    day_partition_path,
    date_partition_columns,
    build_partition_path,
)
from raincheck.sources import files
from raincheck.sources.feeds import read_table
from raincheck.sources.table import distinct_days

WEATHER_FOLDER = "weather"
# Placeholder for payloads with a null city name.
UNKNOWN_CITY = "unknown"

_RECORD_SCHEMA = schemas.select_fields(
    schemas.WEATHER_RAW, "ingestion_id", "city_name", "extraction_timestamp", "raw_json"
)
_PARTITIONED_RECORD_SCHEMA = _RECORD_SCHEMA | dict.fromkeys(
    HOUR_PARTITION_FORMATS, "string"
)
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def lake_folder(extraction_timestamp: Column | str) -> Column:
    """Return the partition path for an extraction timestamp, relative to the lake root."""
    return build_partition_path(
        WEATHER_FOLDER,
        date_partition_columns(extraction_timestamp, HOUR_PARTITION_FORMATS),
    )


def archive(payloads: DataFrame, lake_root: str) -> None:
    """Append payloads that are not yet archived. Late arrivals become new files in their hourly partition."""
    spark = payloads.sparkSession
    records = payloads.select(*_RECORD_SCHEMA).fillna({"city_name": UNKNOWN_CITY})
    if files.exists(spark, f"{lake_root}/{WEATHER_FOLDER}"):
        days = distinct_days(
            records.select(F.to_date("extraction_timestamp").alias("day")), "day"
        )
        join_keys = ["ingestion_id", "city_name", "extraction_timestamp"]
        records = records.join(
            read_archive(spark, lake_root, days), join_keys, "left_anti"
        )
    output_df = records.withColumns(
        date_partition_columns("extraction_timestamp", HOUR_PARTITION_FORMATS)
    )
    writer = (
        output_df.hint("rebalance", *HOUR_PARTITION_FORMATS)
        .write.mode("append")
        .options(**_JSON_OPTIONS)
    )
    writer.partitionBy(*HOUR_PARTITION_FORMATS).json(f"{lake_root}/{WEATHER_FOLDER}")


def read_archive(
    spark: SparkSession, lake_root: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read archived records for the given days (default: all), adding the partition path as ``lake_folder``."""
    base_path = f"{lake_root}/{WEATHER_FOLDER}"
    requested_paths = (
        [base_path]
        if days is None
        else [f"{base_path}/{day_partition_path(day)}" for day in days]
    )
    existing_paths = [path for path in requested_paths if files.exists(spark, path)]
    records = read_table(
        spark,
        existing_paths,
        _PARTITIONED_RECORD_SCHEMA,
        "json",
        basePath=base_path,
        mode="FAILFAST",
        **_JSON_OPTIONS,
    )
    partition_path = build_partition_path(
        WEATHER_FOLDER, {name: F.col(name) for name in HOUR_PARTITION_FORMATS}
    )
    return records.select(*_RECORD_SCHEMA, partition_path.alias("lake_folder"))


def write_documents(payloads: DataFrame, output_dir: str) -> None:
    """Write only the ``raw_json`` column to a new directory as JSON Lines."""
    payloads.select("raw_json").write.json(output_dir)


def read_documents(
    spark: SparkSession, input_dir: str, *, one_per_file: bool = False
) -> DataFrame:
    """Read ``raw_json`` from all lake records under a directory, recursively.

    With ``one_per_file``, read each whole file as one document, which is the layout other archivers use.
    """
    file_format, options = (
        ("text", {"wholetext": True})
        if one_per_file
        else ("json", {"mode": "FAILFAST"})
    )
    return read_table(
        spark,
        input_dir,
        {"raw_json": "string"},
        file_format,
        recursiveFileLookup=True,
        **options,
    )
