"""Comparison operators for data quality checks."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

_INEQUALITIES = {
    "lt": operator.lt,
    "gt": operator.gt,
    "lte": operator.le,
    "gte": operator.ge,
}
OPERATORS = ("eq", *_INEQUALITIES, "between")


def evaluate_comparison(
    operator_name: str,
    actual: Column,
    expected: Column,
    upper: Column | None = None,
    tolerance: Column | None = None,
) -> Column:
    """Check whether ``actual`` satisfies a comparison. Null inputs yield false, never null.

    ``between`` tests the inclusive range from ``expected`` to ``upper``. ``tolerance`` is absolute
    and inclusive, and applies only to ``eq``.
    """
    if operator_name == "between":
        condition = actual.between(expected, upper)
    elif operator_name == "eq":
        condition = (
            actual == expected
            if tolerance is None
            else F.abs(actual - expected) <= tolerance
        )
    else:
        condition = _INEQUALITIES[operator_name](actual, expected)
    return F.coalesce(condition, F.lit(False))
