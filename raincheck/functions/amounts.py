"""Expressions for line amounts and totals. Monetary values always use decimal types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from raincheck.schemas import LINE_MONEY, MONEY


def clip_negative(col_name: str) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = F.col(col_name)
    tinyint_zero = F.lit(0).cast("tinyint")
    return F.when(value < 0, tinyint_zero).otherwise(value)


def raw_line_amount() -> Column:
    """Multiply the raw quantity by the raw unit price. The result may be negative."""
    return F.col("quantity") * F.col("unit_price")


def line_amount() -> Column:
    """Multiply quantity by unit price, clipping negative inputs to 0. Return null if either is null."""
    return (clip_negative("quantity") * clip_negative("unit_price")).cast(LINE_MONEY)


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
