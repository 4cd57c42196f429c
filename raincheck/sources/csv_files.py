"""CSV ingestion of point-of-sale files and lossless CSV exports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import (
    DAY_PARTITION_FORMATS,
    day_partition_path,
    date_partition_columns,
    build_partition_path,
    timestamp_literal,
)
from raincheck.sources import files
from raincheck.sources.feeds import read_table
from raincheck.sources.scratch import materialize

REPORTS_FOLDER = "daily_reports"

# RFC 4180 quoting, UTF-8 and a header. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit file size: values may contain line breaks, so the files are not splittable on read.
_WRITE_OPTIONS = _CSV_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 2_000_000,
}
# Spark also reads "" as null unless nullValue is set to something else. This sentinel is wrapped in
# a Unicode noncharacter, which should never appear in real data.
_READ_OPTIONS = _CSV_OPTIONS | {
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\uffffnull\uffff",
}


def read_text_lines(
    spark: SparkSession, input_dir: str, received_at: datetime
) -> DataFrame:
    """Read the text files under a directory recursively, numbering each file's lines from 1.

    Large files are split into blocks that separate tasks read. Lines are numbered within each block,
    then offset by the number of lines in the preceding blocks.
    """
    block_keys = ["source_file", "block_start"]
    lines = materialize(
        read_table(
            spark, input_dir, {"line_text": "string"}, "text", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            "line_text",
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(*block_keys, (cumulative_line_count - F.col("last")).alias("shift"))
    )
    return (
        lines.join(block_offsets, block_keys)
        .withColumns(
            {
                "line_no": F.col("position") + F.col("shift"),
                "received_at": timestamp_literal(received_at),
            }
        )
        .select(*schemas.SALES_CSV_LINES)
    )


def export_sales(lines: DataFrame, export_dir: str) -> None:
    """Write the six business columns of receipt lines to a new directory as CSV, without a shuffle."""
    lines.select(*schemas.SALE).write.options(**_WRITE_OPTIONS).csv(export_dir)


def read_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported receipt lines, failing on any record that does not match the schema."""
    return read_table(spark, export_dir, schemas.SALE, "csv", **_READ_OPTIONS)


def report_url(output_dir: str, day: date) -> str:
    """Return the path of the report partition for the given day."""
    return f"{output_dir}/{REPORTS_FOLDER}/{day_partition_path(day)}"


def write_reports(mart: DataFrame, output_dir: str) -> None:
    """Write daily reports, overwriting only the partitions for days present in ``mart``.

    Range partitioning splits a large day across files. Read in file name order, rows are sorted by city and store.
    """
    report_df = mart.select(*schemas.DAILY_REPORT).withColumns(
        date_partition_columns("report_date", DAY_PARTITION_FORMATS)
    )
    writer = report_df.orderBy(
        *DAY_PARTITION_FORMATS, "city_name", "store_name"
    ).write.options(**_WRITE_OPTIONS)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*DAY_PARTITION_FORMATS).csv(f"{output_dir}/{REPORTS_FOLDER}")


def truncate_report(spark: SparkSession, output_dir: str, day: date) -> None:
    """Overwrite a day's report, if it exists, with a header-only file."""
    report_dir = report_url(output_dir, day)
    if files.exists(spark, f"{report_dir}/part-*.csv"):
        read_table(spark, [], schemas.DAILY_REPORT).write.options(
            **_WRITE_OPTIONS
        ).mode("overwrite").csv(report_dir)


def read_reports(
    spark: SparkSession, output_dir: str, day: date | None = None
) -> DataFrame:
    """Read one or all exported reports, adding each row's partition path as ``report_folder``."""
    base_path = f"{output_dir}/{REPORTS_FOLDER}"
    report_dir = base_path if day is None else report_url(output_dir, day)
    schema = schemas.DAILY_REPORT | dict.fromkeys(DAY_PARTITION_FORMATS, "string")
    report_df = read_table(
        spark,
        files.glob_paths(spark, report_dir),
        schema,
        "csv",
        basePath=base_path,
        **_READ_OPTIONS,
    )
    partition_path = build_partition_path(
        REPORTS_FOLDER, {name: F.col(name) for name in DAY_PARTITION_FORMATS}
    )
    return report_df.select(
        *schemas.DAILY_REPORT, partition_path.alias("report_folder")
    )
