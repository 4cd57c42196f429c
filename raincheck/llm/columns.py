"""Column expressions and helpers for joining results back to documents. Everything runs in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.operators.projection import unused_column_name

WHITESPACE = " \t\n\x0b\x0c\r"
# Composite key for a document. The text hash distinguishes rows with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def hash_to_uniform(*key_cols: Column) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / float(2**52)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns, ``text`` and ``extra_cols``."""
    return docs.select(
        *_document_key_columns(), text_or_empty().alias("text"), *extra_cols
    )


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` onto ``docs``. ``results`` must have at most one row per ``DOCUMENT_KEY``."""
    join_key = unused_column_name(docs, "document")
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_results = results.select(
        F.struct(*DOCUMENT_KEY).alias(join_key), *result_cols
    )
    return (
        docs.withColumn(join_key, F.struct(*_document_key_columns()))
        .drop(*result_cols)
        .join(keyed_results, join_key, "left")
        .drop(join_key)
    )


def _document_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")
