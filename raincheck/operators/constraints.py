"""Row-level constraints. A rule set maps each rule name to its violation condition."""

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


class ConstraintViolation(ValueError):
    """Raised when rows violate constraints in a load that does not allow rejected rows."""


def not_null(*columns: str) -> dict[str, Column]:
    """Build ``null_<column>`` rules that reject nulls in required columns."""
    return {f"null_{column}": F.col(column).isNull() for column in columns}


def max_length(**limits: int) -> dict[str, Column]:
    """Build ``long_<column>`` rules that reject strings longer than their limit, in code points."""
    return {
        f"long_{column}": F.length(column) > limit for column, limit in limits.items()
    }


def not_negative(*columns: str) -> dict[str, Column]:
    """Build ``negative_<column>`` rules that reject negative values."""
    return {f"negative_{column}": F.col(column) < 0 for column in columns}


def one_of(column: str, allowed: Collection[str]) -> dict[str, Column]:
    """Build an ``unknown_<column>`` rule that rejects values not in ``allowed``."""
    return {f"unknown_{column}": ~F.col(column).isin(*allowed)}


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def with_rejection_reason(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``reason``: the comma-separated names of all violated rules, or null for a valid row.

    As with a SQL ``CHECK`` constraint, a condition that evaluates to null is not a violation.
    """
    violated_rules = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.withColumn("reason", F.nullif(violated_rules, F.lit("")))


def filter_valid(checked_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return checked_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return checked_df.filter(F.col("reason").isNotNull())


def count_violations_by_rule(checked_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each violated ``rule``. A row counts once for each rule it violates."""
    violations = filter_rejected(checked_df).select(
        F.explode(F.split("reason", ",")).alias("rule")
    )
    return violations.groupBy("rule").agg(F.count("*").alias("row_count"))


def require_valid(checked_df: DataFrame) -> None:
    """Raise ``ConstraintViolation`` with per-rule violation counts if any row is rejected."""
    if counts := sorted(count_violations_by_rule(checked_df).collect()):
        raise ConstraintViolation(
            "broken rules: " + ", ".join(f"{rule} ({n} rows)" for rule, n in counts)
        )
