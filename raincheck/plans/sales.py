"""Clean and validate receipt lines, and aggregate them into receipts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import (
    clip_negative,
    line_amount,
    sum_amounts,
    raw_line_amount,
)
from raincheck.functions.dates import format_batch_name, timestamp_literal
from raincheck.operators.constraints import (
    Rules,
    all_not_null,
    max_length,
    not_negative,
    not_null,
)
from raincheck.operators.merge import collapse_changes
from raincheck.operators.projection import with_date

LINE_KEY = ("transaction_id", "store_id", "product_id")
LINE_VALUE_COLUMNS = ("quantity", "unit_price", "transaction_date")
# Tills reuse receipt ids, so the receipt key also includes the store and timestamp.
RECEIPT_KEY = ("store_id", "transaction_id", "transaction_date")

# Cleaned table limits on receipt id length and the absolute value of a line total.
MAX_TRANSACTION_ID_LENGTH = 50
AMOUNT_LIMIT = 10**10


def with_sale_date(lines: DataFrame) -> DataFrame:
    """Add ``sale_date``, the UTC date of the sale."""
    return with_date(lines, "sale_date", "transaction_date")


def with_import_columns(lines: DataFrame, source_file: str, now: datetime) -> DataFrame:
    """Add staging metadata: import time, source file and batch id."""
    return lines.withColumns(
        {
            "imported_at": timestamp_literal(now),
            "source_file": F.lit(source_file),
            "batch_id": format_batch_name(timestamp_literal(now)),
        }
    )


def with_audit_columns(
    df: DataFrame, source: str, batch_id: str, now: datetime
) -> DataFrame:
    """Add ETL audit columns: creation time, source job and batch id."""
    return df.withColumns(
        {
            "etl_created_at": timestamp_literal(now),
            "etl_source": F.lit(source),
            "etl_batch_id": F.lit(batch_id),
        }
    )


def with_clean_amounts(lines: DataFrame) -> DataFrame:
    """Clip negative quantities and prices to 0 and add their product as ``total_amount``."""
    clipped = {name: clip_negative(name) for name in ("quantity", "unit_price")}
    return lines.withColumns(clipped | {"total_amount": line_amount()})


def clean_sales(
    lines: DataFrame, source: str, batch_id: str, now: datetime
) -> DataFrame:
    """Transform staged lines for the cleaned layer. This is a projection only, so no rows are dropped."""
    return with_audit_columns(with_clean_amounts(lines), source, batch_id, now).select(
        *schemas.CLEAN_SALES
    )


def completeness_rules() -> Rules:
    """Return the rules for violations that cleaning cannot fix."""
    return not_null(*schemas.SALE) | max_length(
        transaction_id=MAX_TRANSACTION_ID_LENGTH
    )


def table_rules() -> Rules:
    """Return all constraints of the cleaned table as rules for raw lines."""
    return {
        **completeness_rules(),
        **not_negative("quantity", "unit_price"),
        "negative_total_amount": raw_line_amount() < 0,
        "total_amount_overflow": F.abs(raw_line_amount()) >= AMOUNT_LIMIT,
    }


def aggregate_receipts(lines: DataFrame) -> DataFrame:
    """Return one row per receipt, with its ``line_count`` and ``receipt_total``."""
    return (
        lines.filter(all_not_null(*RECEIPT_KEY))
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            sum_amounts(line_amount()).alias("receipt_total"),
        )
    )


def with_key_counts(lines: DataFrame) -> DataFrame:
    """Add row counts per line key: ``copies`` within the same import and ``key_lines`` across all imports.

    Both counts share one shuffle and one sort. Partitioning by receipt improves shuffle compression.
    """
    return (
        lines.repartition("store_id", "transaction_id")
        .withColumn(
            "copies", F.count("*").over(Window.partitionBy(*LINE_KEY, "imported_at"))
        )
        .withColumn("key_lines", F.count("copies").over(Window.partitionBy(*LINE_KEY)))
    )


def clean_unique_lines(lines: DataFrame) -> DataFrame:
    """Clean lines whose keys are already unique. Equivalent to ``get_latest_versions``, but avoids its shuffle."""
    return with_clean_amounts(
        _with_row_history(lines).select(
            *LINE_KEY, *LINE_VALUE_COLUMNS, *schemas.ROW_HISTORY
        )
    )


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest import of each key, cleaned, with audit timestamps from its first and last import."""
    timestamped = _with_row_history(lines)
    deduplicated = collapse_changes(
        timestamped,
        LINE_KEY,
        ["imported_at"],
        first=["etl_created_at"],
        last=[*LINE_VALUE_COLUMNS, "etl_updated_at"],
    )
    return with_clean_amounts(deduplicated)


def apply_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming``, which must have one line per key, into ``existing``.

    Each incoming line replaces all existing lines with its key, unless one of them is newer.
    """
    join_keys = list(LINE_KEY)
    history = (
        existing.join(incoming, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.min("etl_created_at").alias("first_stored"),
            F.max("etl_updated_at").alias("last_stored"),
        )
    )
    upserts = (
        incoming.join(history, join_keys, "left")
        .filter(
            F.col("last_stored").isNull()
            | (F.col("etl_updated_at") >= F.col("last_stored"))
        )
        .withColumn("etl_created_at", F.coalesce("first_stored", "etl_created_at"))
    )
    return existing.join(upserts, join_keys, "left_anti").unionByName(
        upserts.select(*existing.columns)
    )


def _with_row_history(lines: DataFrame) -> DataFrame:
    return lines.withColumns(dict.fromkeys(schemas.ROW_HISTORY, F.col("imported_at")))
