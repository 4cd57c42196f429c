"""Declarative column-level data quality expectations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.statistics import sum_or_zero
from raincheck.operators.constraints import all_not_null


@dataclass(frozen=True)
class Expectation:
    """A column expectation defined by two aggregates: the checked and unexpected row counts.

    If ``per_value`` is set, the aggregates run over the column's distinct values and their ``count``.
    """

    kind: str
    column: str
    checked: Column
    unexpected: Column
    per_value: bool = False


def expect_not_null(column: str) -> Expectation:
    """Expect the column to contain no nulls."""
    return Expectation(
        "not_null", column, F.count("*"), F.count_if(F.col(column).isNull())
    )


def expect_between(column: str, low: object = None, high: object = None) -> Expectation:
    """Expect non-null values to be within inclusive bounds. Either bound may be omitted."""
    out_of_range = (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high))
    return Expectation("between", column, F.count(column), F.count_if(out_of_range))


def expect_unique(column: str) -> Expectation:
    """Expect non-null values to be unique. Every row with a duplicated value counts as unexpected."""
    duplicate_count = F.when(F.col("count") > 1, F.col("count"))
    return Expectation(
        "unique",
        column,
        sum_or_zero("count"),
        sum_or_zero(duplicate_count),
        per_value=True,
    )


def evaluate(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one result row per expectation, even for empty input. Row-level expectations share a single scan."""
    results = [
        _aggregate_expectations(
            df.filter(all_not_null(expectation.column))
            .groupBy(expectation.column)
            .count(),
            [expectation],
        )
        for expectation in expectations
        if expectation.per_value
    ]
    if row_level := [
        expectation for expectation in expectations if not expectation.per_value
    ]:
        results.insert(0, _aggregate_expectations(df, row_level))
    return reduce(DataFrame.unionByName, results).withColumn(
        "success", F.col("unexpected_rows") == 0
    )


def _aggregate_expectations(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(expectation.kind).alias("expectation"),
            F.lit(expectation.column).alias("column_name"),
            expectation.checked.alias("checked_rows"),
            expectation.unexpected.alias("unexpected_rows"),
        )
        for expectation in expectations
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
