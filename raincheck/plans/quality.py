"""Data quality checks and violation reports for receipt lines."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.amounts import line_amount, sum_amounts, raw_line_amount
from raincheck.functions.comparisons import OPERATORS, evaluate_comparison
from raincheck.functions.dates import as_utc, between_days, timestamp_literal
from raincheck.functions.statistics import sum_or_zero
from raincheck.operators.checks import CountCheck, run_count_checks
from raincheck.operators.constraints import all_not_null
from raincheck.operators.expectations import (
    evaluate,
    expect_between,
    expect_not_null,
    expect_unique,
)
from raincheck.operators.lookup import lookup
from raincheck.operators.orphans import aggregate_by_foreign_key
from raincheck.operators.projection import union_by_name, with_column_once
from raincheck.plans.sales import LINE_KEY, LINE_VALUE_COLUMNS, with_sale_date
from raincheck.sources.feeds import Feeds
from raincheck.sources.literals import date_range

# Lines above either threshold are counted as suspicious.
MAX_QUANTITY, MAX_LINE_AMOUNT = 1000, 50_000
# How far a till's clock may run ahead before its lines block a load.
CLOCK_SKEW_TOLERANCE = timedelta(hours=1)

VIOLATION_METRICS = (
    "negative_amounts_count",
    "null_store_ids",
    "future_transactions",
    "orphaned_store_records",
    "orphaned_product_records",
    "suspicious_quantities",
    "suspicious_receipts",
)


def run_load_checks(cleaned: DataFrame, now: datetime) -> DataFrame:
    """Run the three blocking checks for a load of cleaned lines."""
    checks = [
        CountCheck("no_negative_amounts", F.count_if(F.col("total_amount") < 0)),
        CountCheck("no_null_store_ids", _count_null_store_ids()),
        CountCheck(
            "no_future_transactions", _count_lines_after(now + CLOCK_SKEW_TOLERANCE)
        ),
    ]
    return run_count_checks(cleaned, checks)


def day_verdicts(lines: DataFrame, now: datetime) -> DataFrame:
    """Report whether each day would pass the load checks, along with the underlying counts."""
    return (
        with_sale_date(lines)
        .filter(F.col("sale_date").isNotNull())
        .groupBy(F.col("sale_date").alias("report_date"))
        .agg(
            F.count("*").alias("line_count"),
            _count_null_store_ids().alias("null_store_ids"),
            _count_lines_after(now + CLOCK_SKEW_TOLERANCE).alias("future_transactions"),
        )
        .withColumn(
            "published",
            (F.col("null_store_ids") == 0) & (F.col("future_transactions") == 0),
        )
    )


def run_standard_checks(
    cleaned: DataFrame, stores: DataFrame, products: DataFrame, day: date, now: datetime
) -> DataFrame:
    """Run the eight standard checks on one day's cleaned lines. Future-dated lines are counted across all days."""
    cleaned = with_sale_date(cleaned)
    daily_counts = _count_daily_violations(
        cleaned.filter(F.col("sale_date") == day),
        stores,
        products,
        F.col("total_amount"),
        now,
    )
    counts = union_by_name(
        daily_counts.drop("future_transactions"), _count_future_lines(cleaned, now)
    )
    return run_count_checks(counts, _standard_count_checks())


def audit_load(
    cleaned: DataFrame, feeds: Feeds, first_day: date, last_day: date, now: datetime
) -> DataFrame:
    """Run the standard checks and reconcile staged and loaded row counts for each ``sale_date`` in a range."""
    in_range = between_days("sale_date", first_day, last_day)
    loaded_counts = _count_daily_violations(
        cleaned.filter(in_range),
        feeds.stores,
        feeds.products,
        F.col("total_amount"),
        now,
    )
    staged_counts = (
        feeds.lines.filter(in_range)
        .groupBy("sale_date")
        .agg(F.count("*").alias("staged_lines"))
    )
    all_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    counts = union_by_name(
        loaded_counts.drop("future_transactions"),
        staged_counts,
        _count_future_lines(cleaned, now).withColumn("sale_date", all_dates),
    )
    unloaded_check = CountCheck(
        "unloaded_lines", sum_or_zero("staged_lines") - sum_or_zero("line_count")
    )
    return run_count_checks(
        counts, [*_standard_count_checks(), unloaded_check], by=["sale_date"]
    )


def daily_quality_metrics(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    first_day: date,
    last_day: date,
    now: datetime,
) -> DataFrame:
    """Count violations in raw lines per day. Days from ``first_day`` to ``last_day`` appear even if empty."""
    counts = _count_daily_violations(
        with_sale_date(lines), stores, products, raw_line_amount(), now
    )
    return (
        union_by_name(
            counts, date_range(lines.sparkSession, first_day, last_day, "sale_date")
        )
        .groupBy("sale_date")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("line_count", *VIOLATION_METRICS)
            )
        )
        .withColumn("has_data", F.col("line_count") > 0)
    )


def line_expectations(lines: DataFrame, now: datetime) -> DataFrame:
    """Count the raw lines that violate each not-null, range and uniqueness expectation."""
    expectations = [
        *map(expect_not_null, LINE_KEY),
        expect_between("quantity", 0, MAX_QUANTITY),
        expect_between("unit_price", low=0),
        expect_between("transaction_date", high=as_utc(now)),
        expect_unique("transaction_id"),
    ]
    return evaluate(lines, expectations)


def find_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Find duplicate primary keys. A ``version_count`` above 1 means that the lines have conflicting values.

    Duplicates are rare, so they are found first and the expensive distinct counts run only on their lines.
    """
    keyed_lines = lines.filter(all_not_null(*LINE_KEY))
    duplicate_keys = keyed_lines.groupBy(*LINE_KEY).count().filter("count > 1")
    return (
        lookup(keyed_lines, duplicate_keys, LINE_KEY, "left_semi")
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(F.struct(*LINE_VALUE_COLUMNS)).alias("version_count"),
            F.count_distinct("imported_at").alias("import_count"),
            F.min("imported_at").alias("first_imported_at"),
            F.max("imported_at").alias("last_imported_at"),
        )
    )


def find_orphan_keys(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find store and product ids missing from the dimensions, with the affected line count and amount."""
    foreign_key_stats = aggregate_by_foreign_key(
        lines,
        {"store": stores, "product": products},
        F.count("*").alias("line_count"),
        sum_amounts(line_amount()).alias("total_amount"),
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
    )
    return (
        foreign_key_stats.filter("is_orphan")
        .drop("is_orphan")
        .withColumnRenamed("id", "missing_id")
    )


def evaluate_measurements(measurements: DataFrame) -> DataFrame:
    """Evaluate each measurement against the rule stored with it.

    An invalid rule is marked ``error`` and always stops the run. A missing value is marked
    ``failed``, which stops the run unless ``fail_on_error`` is false.
    """
    normalized = with_column_once(
        measurements,
        "operator",
        F.lower(F.coalesce("comparison_operator", F.lit("eq"))),
    )
    operator = F.col("operator")
    actual = F.col("actual_value")
    expected = F.col("expected_value")
    upper = F.col("expected_upper")
    tolerance = F.coalesce("tolerance", F.lit(0))
    passed = F.coalesce(
        *(
            F.when(
                operator == op,
                evaluate_comparison(op, actual, expected, upper, tolerance),
            )
            for op in OPERATORS
        )
    )
    missing_bound = (operator == "between") & (expected.isNull() | upper.isNull())
    verdict = (
        F.when(actual.isNull(), "failed")
        .when(~operator.isin(*OPERATORS) | missing_bound, "error")
        .when(passed, "passed")
        .otherwise("failed")
    )
    fail_on_error = F.coalesce("fail_on_error", F.lit(True))
    stops_run = (F.col("verdict") == "error") | (
        (F.col("verdict") == "failed") & fail_on_error
    )
    return normalized.withColumn("verdict", verdict).select(
        "measurement_id",
        "dag_id",
        "check_name",
        "measured_at",
        "verdict",
        stops_run.alias("stops_run"),
    )


def _count_null_store_ids() -> Column:
    return F.count_if(F.col("store_id").isNull())


def _count_lines_after(cutoff: datetime) -> Column:
    return F.count_if(F.col("transaction_date") > timestamp_literal(cutoff))


def _count_daily_violations(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    amount: Column,
    now: datetime,
) -> DataFrame:
    """Compute ``line_count`` and the ``VIOLATION_METRICS`` for each ``sale_date``."""
    line_metrics = {
        "line_count": F.count("*"),
        "negative_amounts_count": F.count_if(amount < 0),
        "null_store_ids": _count_null_store_ids(),
        "future_transactions": _count_lines_after(now),
        "suspicious_quantities": F.count_if(F.col("quantity") > MAX_QUANTITY),
        "suspicious_receipts": F.count_if(amount > MAX_LINE_AMOUNT),
    }
    dimensions = {"store": stores, "product": products}
    dimension = F.col("dimension")
    aggregates = (count.alias(name) for name, count in line_metrics.items())
    orphan_count = F.when(F.col("is_orphan"), F.col("line_count"))
    # Each line is counted once per dimension, so sum the line metrics over stores only to avoid double counting.
    return (
        aggregate_by_foreign_key(lines, dimensions, *aggregates, by=["sale_date"])
        .groupBy("sale_date")
        .agg(
            *(
                sum_or_zero(F.when(dimension == "store", F.col(name))).alias(name)
                for name in line_metrics
            ),
            *(
                sum_or_zero(F.when(dimension == name, orphan_count)).alias(
                    f"orphaned_{name}_records"
                )
                for name in dimensions
            ),
        )
    )


def _standard_count_checks() -> list[CountCheck]:
    has_data = CountCheck(
        "has_data_for_yesterday",
        (sum_or_zero("line_count") > 0).cast("int"),
        expected=1,
    )
    return [
        *(CountCheck(name, sum_or_zero(name)) for name in VIOLATION_METRICS),
        has_data,
    ]


def _count_future_lines(cleaned: DataFrame, now: datetime) -> DataFrame:
    candidate_lines = cleaned.filter(F.col("sale_date") >= as_utc(now).date())
    return candidate_lines.agg(_count_lines_after(now).alias("future_transactions"))
