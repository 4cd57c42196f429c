"""Alternatives to built-in aggregates that round twice, return null on empty input or fail on constant input."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded once (half away from zero), or null if the denominator is 0.

    Decimal division rounds implicitly, so 0.004999... can become 0.005 and then 0.01. Subtracting
    the remainder first truncates the quotient to ``scale + 1`` decimal places, which makes the
    division exact and avoids double rounding.
    """
    remainder = F.try_mod(numerator, denominator * F.lit(Decimal(1).scaleb(-scale - 1)))
    return F.round(F.try_divide(numerator - remainder, denominator), scale)


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Compute the exact mean of a group's non-null values, rounded once."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def has_distinct_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Floating-point variance is unreliable for this."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r over a group's non-null pairs, returning null if either column is constant."""
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    r = F.try_divide(
        F.covar_pop(x, y), F.sqrt(F.var_pop(paired_x) * F.var_pop(paired_y))
    )
    return F.when(has_distinct_values(paired_x) & has_distinct_values(paired_y), r)


def top_label_by_weight(label_col: str, weight_col: str) -> Column:
    """Return a group's non-null label with the highest weight, breaking ties by ascending code point order."""
    sort_key = F.struct((-F.col(weight_col)).alias("lightness"), F.col(label_col))
    return F.min(F.when(F.col(label_col).isNotNull(), sort_key))[label_col]


def array_median(values: Column) -> Column:
    """Compute the exact median of a non-empty array of decimals."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) * F.lit(Decimal("0.5"))
