"""Line-level deduplication: remove long boilerplate lines shared by many documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.columns import (
    DOCUMENT_KEY,
    WHITESPACE,
    ascii_lower,
    join_on_document_key,
    select_keyed_texts,
    text_or_empty,
)
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import unused_column_name
from raincheck.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines from ``text`` that appear in at least ``min_documents`` documents.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and are ignored if fewer than ``min_length`` code points remain. The document with the
    largest id keeps all its occurrences of a common line. Adds ``n_lines`` (before removal),
    ``n_dropped`` and ``dropped_lines`` (zero-based positions).

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Rows with the same id count as one document. Rows with a null id do not count towards the
    threshold, but still have common lines removed.

    Lines are shuffled only as 128-bit digests. Each text is shuffled at most once, to join it with
    the positions to drop.
    """
    lines = materialize(_hash_lines(docs, min_length))
    line_stats = lines.groupBy("digest").agg(
        F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")
    )
    dropped_positions = (
        lookup(lines, line_stats.filter(F.col("n") >= min_documents), ["digest"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("dropped_lines"))
    )
    return _rebuild_text(join_on_document_key(docs, dropped_positions))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        select_keyed_texts(docs)
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            *DOCUMENT_KEY,
            "position",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("digest")
        )
    )


def _rebuild_text(docs: DataFrame) -> DataFrame:
    lines_col = unused_column_name(docs, "lines")
    dropped_positions = F.coalesce("dropped_lines", F.array().cast("array<int>"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
    )
    output_cols = {
        "text": F.array_join(
            F.transform(
                retained_positions, lambda position: F.get(lines_col, position)
            ),
            "\n",
        ),
        "dropped_lines": dropped_positions,
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_positions).cast("long"),
    }
    return (
        docs.withColumn(lines_col, F.split(text_or_empty(), "\n"))
        .withColumns(output_cols)
        .drop(lines_col)
    )
