"""Strict parsing of the CSV records that tills export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import format_batch_name
from raincheck.operators.constraints import with_rejection_reason
from raincheck.operators.projection import with_column_once
from raincheck.plans.sales import MAX_TRANSACTION_ID_LENGTH

# Required format of each field. The subsequent cast rejects out-of-range values and invalid dates.
_INTEGER_PATTERN = r"-?[0-9]+"
FIELD_PATTERNS = {
    "transaction_id": rf"(?s).{{1,{MAX_TRANSACTION_ID_LENGTH}}}",
    "store_id": _INTEGER_PATTERN,
    "product_id": _INTEGER_PATTERN,
    "quantity": _INTEGER_PATTERN,
    "unit_price": r"-?[0-9]{1,8}(\.[0-9]{1,2})?",
    "transaction_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Spark's CSV parser accepts stray quotes and extra fields, so validate the record structure first.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(FIELD_PATTERNS) - 1}}}\z"
)


def parse_till_records(text_lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed fields and add import columns, skipping headers and empty lines.

    A malformed line gets a rejection ``reason`` and null in all six fields. Whitespace is not
    trimmed and business rules are not checked, so negative numbers and unknown ids pass.
    """
    text = F.col("line_text")
    records = text_lines.filter((F.col("line_no") != 1) & (text != ""))

    string_schema = schemas.to_ddl(dict.fromkeys(schemas.SALE, "string"))
    csv_struct = F.when(
        text.rlike(_CSV_RECORD_PATTERN),
        F.from_csv(text, string_schema, {"escape": '"'}),
    )
    raw_fields = F.col("_fields")
    typed_fields = F.col("_typed")
    casts = [
        F.when(
            raw_fields[name].rlike(rf"\A{FIELD_PATTERNS[name]}\z"),
            raw_fields[name].try_cast(data_type),
        ).alias(name)
        for name, data_type in schemas.SALE.items()
    ]
    parsed = with_column_once(
        with_column_once(records, "_fields", csv_struct), "_typed", F.struct(*casts)
    )

    field_rules = {
        f"unreadable_{name}": raw_fields.isNotNull() & typed_fields[name].isNull()
        for name in schemas.SALE
    }
    return (
        with_rejection_reason(
            parsed, {"malformed_record": raw_fields.isNull()} | field_rules
        )
        .withColumns(
            {
                name: F.when(F.col("reason").isNull(), typed_fields[name])
                for name in schemas.SALE
            }
        )
        .drop("_fields", "_typed")
        .transform(with_arrival_batch)
    )


def with_arrival_batch(records: DataFrame) -> DataFrame:
    """Add ``imported_at`` and ``batch_id``, derived from the file's arrival time so they are stable across restarts."""
    return records.withColumns(
        {
            "imported_at": F.col("received_at"),
            "batch_id": format_batch_name(F.col("received_at")),
        }
    )
