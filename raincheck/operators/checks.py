"""Table-level data quality checks, defined as aggregate expressions or SQL queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from raincheck.functions.comparisons import OPERATORS, evaluate_comparison
from raincheck.functions.dates import timestamp_literal
from raincheck.operators.constraints import all_not_null

# The Python types that each family of SQL types can be compared with.
_COMPARABLE_TYPES = (
    (NumericType, (int, float, Decimal)),
    (StringType, str),
    ((DateType, TimestampType, TimestampNTZType), date),
)


class ChecksFailed(ValueError):
    """Raised when data quality checks fail, after the results have been saved."""

    def __init__(self, names: Sequence[str]):
        super().__init__("quality checks failed: " + ", ".join(names))
        self.names = list(names)


@dataclass(frozen=True)
class CountCheck:
    """A check that an aggregate equals an expected integer, by default that a violation count is 0."""

    name: str
    actual: Column
    expected: int = 0


def run_count_checks(
    df: DataFrame, checks: Sequence[CountCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per check and group from a single aggregation. Ungrouped checks also report on empty input."""
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            check.actual.cast("bigint").alias("actual_value"),
            F.lit(check.expected).cast("bigint").alias("expected_value"),
            evaluate_comparison("eq", check.actual, F.lit(check.expected)).alias(
                "check_passed"
            ),
        )
        for check in checks
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*results).alias("verdicts"))
        .select(*by, F.inline("verdicts"))
    )


def get_failed_check_names(
    results: DataFrame, name_column: str = "check_name"
) -> list[str]:
    """Return the sorted, distinct names of the failed checks."""
    return sorted(
        row[name_column]
        for row in results.filter(~F.col("check_passed"))
        .select(name_column)
        .distinct()
        .collect()
    )


@dataclass(frozen=True)
class SqlCheck:
    """A check that compares the first row of a query with an expected value.

    ``sql`` references ``parameters`` as ``:name``; they are bound, never interpolated into the query.
    A multi-column row is compared lexicographically with a tuple. For ``between``,
    ``expected`` is the pair of inclusive bounds.
    """

    task_id: str
    sql: str
    expected: object
    operator: str = "eq"
    tolerance: float | Decimal | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)
    fail_on_error: bool = True

    def __post_init__(self) -> None:
        if self.comparison not in OPERATORS:
            raise ValueError(
                f"{self.task_id}: operator {self.operator!r} is not one of {OPERATORS}"
            )
        if self.comparison == "between" and (
            len(self.bounds) != 2 or (None,) in self.bounds
        ):
            raise ValueError(
                f"{self.task_id}: between needs a lower and an upper bound"
            )

    @property
    def comparison(self) -> str:
        """The lowercase operator name."""
        return self.operator.lower()

    @property
    def bounds(self) -> list[tuple]:
        """The expected rows to compare against: two for ``between``, otherwise one."""
        values = (
            _as_tuple(self.expected)
            if self.comparison == "between"
            else [self.expected]
        )
        return [_as_tuple(value) for value in values]


def run_sql_checks(spark: SparkSession, checks: Sequence[SqlCheck]) -> DataFrame:
    """Return one result per check, unioned into a single plan so the queries run in parallel.

    A check fails if its query returns no rows, a null, or a type not comparable with the expected value.
    """
    return reduce(
        DataFrame.unionByName, (_evaluate_sql_check(spark, check) for check in checks)
    )


def _evaluate_sql_check(spark: SparkSession, check: SqlCheck) -> DataFrame:
    result = spark.sql(
        check.sql,
        args={name: _exact_literal(value) for name, value in check.parameters.items()},
    )
    data_types = [column.dataType for column in result.schema]
    names = [f"value_{position}" for position in range(len(data_types))]
    first_row = (
        result.toDF(*names).limit(1).agg(*(F.first(name).alias(name) for name in names))
    )

    def get_numeric_value(position: int) -> Column:
        is_numeric = position < len(data_types) and isinstance(
            data_types[position], NumericType
        )
        return (F.col(names[position]) if is_numeric else F.lit(None)).cast("double")

    return first_row.select(
        F.lit(check.task_id).alias("task_id"),
        F.lit(check.comparison).alias("comparison_operator"),
        get_numeric_value(0).alias("actual_value"),
        get_numeric_value(1).alias("second_value"),
        _build_pass_condition(check, names, data_types).alias("check_passed"),
        F.array_join(
            F.array(*(F.col(name).cast("string") for name in names)), ", ", "null"
        ).alias("actual_text"),
        F.lit(str(check.expected)).alias("expected_text"),
        F.lit(check.tolerance).cast("double").alias("tolerance"),
        F.lit(check.sql).alias("sql"),
        F.lit(check.fail_on_error).alias("fail_on_error"),
    )


def _build_pass_condition(
    check: SqlCheck, names: list[str], data_types: list[DataType]
) -> Column:
    if not all(
        len(bound) == len(data_types) and all(map(_is_comparable, data_types, bound))
        for bound in check.bounds
    ):
        return F.lit(False)
    if len(names) == 1:
        use_tolerance = check.tolerance is not None and isinstance(
            data_types[0], NumericType
        )
        bounds = (_exact_literal(value) for (value,) in check.bounds)
        tolerance = _exact_literal(check.tolerance) if use_tolerance else None
        return evaluate_comparison(
            check.comparison, F.col(names[0]), *bounds, tolerance=tolerance
        )

    # Wrapping the row and its bounds in an array coerces their fields to common types.
    bounds = [
        F.struct(*(_exact_literal(v).alias(name) for name, v in zip(names, bound)))
        for bound in check.bounds
    ]
    operands = F.array(F.struct(*names), *bounds)
    return all_not_null(*names) & evaluate_comparison(
        check.comparison, *(operands[position] for position in range(len(bounds) + 1))
    )


def _is_comparable(kind: DataType, value: object) -> bool:
    if isinstance(value, bool):
        return isinstance(kind, BooleanType)
    return any(
        isinstance(kind, sql_type) and isinstance(value, python_type)
        for sql_type, python_type in _COMPARABLE_TYPES
    )


def _exact_literal(value: object) -> Column:
    """Build a literal, converting floats such as 0.1 to decimals so comparisons with decimal results are exact."""
    if isinstance(value, float) and 1e-12 < abs(value) < 1e20:
        return F.lit(Decimal(f"{Decimal(repr(value)):f}"))
    return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)


def _as_tuple(value: object) -> tuple:
    return tuple(value) if isinstance(value, (list, tuple)) else (value,)
