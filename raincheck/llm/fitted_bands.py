"""Fit the lower bounds of compression ratio bands to a corpus.

Fixed bands must be wide enough for every language, so they let menus and symbol-heavy text through.
These texts are outliers among documents of the same language and length because they compress much
better. Upper bounds are not fitted, since text that compresses worse than its peers is usually just
multilingual or has a large vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.operators.lookup import lookup
from raincheck.operators.projection import unused_column_name

_CLASSES_PER_DOUBLING = 2
_NEIGHBOURS = 2
_RATIO_PLACES = 3


def fit_min_ratios(
    quality_df: DataFrame,
    group_col: str = "lang",
    iqr_multiplier: float = 3.0,
    min_documents: int = 20,
) -> DataFrame:
    """Fit a ``lowest_ratio`` per ``group`` and ``length_class`` from the rows that passed ``assess_quality``.

    Each value of ``group_col``, including null, is a group. Every length class with at least
    ``min_documents`` rows yields a candidate threshold ``iqr_multiplier`` interquartile ranges below
    its first quartile. The final threshold is the rolling median over that class and two classes on
    each side, with missing candidates treated as unbounded. Duplicates have similar lengths, so they
    cannot dominate the median however many there are.

    Quartiles are computed from a histogram, so no task sees more than the histogram bins.
    """
    if iqr_multiplier < 0 or min_documents < 1:
        raise ValueError(
            "the fence cannot be negative, and a class needs one document at least"
        )
    ratio = F.round("compression_ratio", _RATIO_PLACES).alias("ratio")
    histogram = (
        quality_df.filter("kept")
        .select(_peers(group_col).alias("peers"), ratio)
        .groupBy("peers", "ratio")
        .count()
    )
    q1, q3 = (
        F.percentile("ratio", quantile, F.col("count")) for quantile in (0.25, 0.75)
    )
    lower_bound = q1 - iqr_multiplier * (q3 - q1)
    class_stats = histogram.groupBy("peers").agg(
        F.sum("count").alias("n"), lower_bound.alias("limit")
    )

    length_class = F.col("peers.length_class")
    window_classes = F.explode(
        F.sequence(length_class - _NEIGHBOURS, length_class + _NEIGHBOURS)
    ).alias("length_class")
    candidates = class_stats.filter(F.col("n") >= min_documents).select(
        "peers.group", window_classes, "limit"
    )
    median = F.get(F.sort_array(F.collect_list("limit"), asc=False), _NEIGHBOURS).alias(
        "lowest_ratio"
    )
    return (
        candidates.groupBy("group", "length_class")
        .agg(median)
        .filter(F.col("lowest_ratio").isNotNull())
    )


def tighten_bands(
    quality_df: DataFrame, min_ratios: DataFrame, group_col: str = "lang"
) -> DataFrame:
    """Raise ``lowest_ratio`` to the fitted threshold and reject previously kept rows below it as ``repetitive``.

    Thresholds may be fitted on the same rows or on an earlier corpus. Rows with no fitted threshold
    or no ratio keep their existing result, and rows exactly at the threshold pass.
    """
    key_col = unused_column_name(quality_df, "peers")
    threshold_col = unused_column_name(quality_df, "fitted")
    thresholds = min_ratios.select(
        F.struct("group", "length_class").alias(key_col),
        F.col("lowest_ratio").alias(threshold_col),
    )
    reason = F.coalesce(
        "reason",
        F.when(F.col("compression_ratio") < F.col(threshold_col), "repetitive"),
    )
    updated_cols = {
        "lowest_ratio": F.greatest("lowest_ratio", threshold_col),
        "kept": reason.isNull(),
        "reason": reason,
    }
    joined_df = lookup(
        quality_df.withColumn(key_col, _peers(group_col)), thresholds, [key_col], "left"
    )
    return joined_df.withColumns(updated_cols).drop(key_col, threshold_col)


def _peers(group_col: str) -> Column:
    length_class = F.floor(F.log2("n_bytes") * _CLASSES_PER_DOUBLING)
    return F.struct(F.col(group_col).alias("group"), length_class.alias("length_class"))
