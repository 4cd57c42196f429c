"""Data quality queries: checks, constraints, and reports on missing or excluded data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import raw_line_amount
from raincheck.functions.dates import date_range, start_of_day
from raincheck.jobs.quality import audit_loads, run_sql_suite, run_standard_suite
from raincheck.operators.checks import SqlCheck
from raincheck.operators.constraints import (
    count_violations_by_rule,
    with_rejection_reason,
)
from raincheck.operators.projection import union_by_name
from raincheck.plans import (
    coverage,
    dimensions,
    health,
    quality,
    sales,
    till_records,
    weather,
)
from raincheck.queries.period import FIRST_DAY, LAST_DAY, NOW
from raincheck.sources.feeds import Feeds, read_input
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.warehouse import Warehouse


def quality_suite_job(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY, now: datetime = NOW
) -> DataFrame:
    """Run the eight standard checks for a day and return the stored results."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds.from_folder(spark, data_dir)
    return run_standard_suite(
        warehouse,
        sales.with_clean_amounts(feeds.lines),
        feeds,
        day,
        now,
        fail_on_error=False,
    )


def sales_load_checks(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the three blocking load checks on the cleaned receipt lines for all days combined."""
    return quality.run_load_checks(
        sales.with_clean_amounts(read_input(spark, data_dir, "receipt_lines")), now
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per feed and rule, so that upstream producers can prioritize fixes."""
    validators = {
        "receipt_lines": lambda lines: with_rejection_reason(
            lines, sales.table_rules()
        ),
        "store_updates": dimensions.STORES.validate,
        "product_updates": dimensions.PRODUCTS.validate,
        "etl_log": lambda events: with_rejection_reason(events, health.event_rules()),
        "sales_csv_lines": till_records.parse_till_records,
        "weather_raw": weather.parse_payloads,
    }
    counts = (
        count_violations_by_rule(validate(read_input(spark, data_dir, feed))).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, validate in validators.items()
    )
    return union_by_name(*counts)


def daily_quality_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    now: datetime = NOW
) -> DataFrame:
    """Return the standard daily violation counts for raw sales, including days with no sales."""
    feeds = Feeds.from_folder(spark, data_dir)
    return quality.daily_quality_metrics(
        feeds.lines, feeds.stores, feeds.products, first_day, last_day, now
    )


def staging_checks(day: date) -> list[SqlCheck]:
    """Build the non-blocking SQL checks for the ``staged_sales`` view."""

    def check(
        task_id: str,
        query: str,
        operator: str,
        expected: object,
        tolerance: float | None = None,
    ) -> SqlCheck:
        return SqlCheck(
            task_id,
            query,
            expected,
            operator,
            tolerance,
            {"day": day},
            fail_on_error=False,
        )

    return [
        check(
            "day_lines",
            "SELECT count(*) FROM staged_sales WHERE sale_date = :day",
            "gt",
            0,
        ),
        check(
            "day_stores",
            "SELECT count(DISTINCT store_id) FROM staged_sales WHERE sale_date = :day",
            "between",
            (1, 5000),
        ),
        check("max_quantity", "SELECT max(quantity) FROM staged_sales", "lte", 1000),
        check("min_price", "SELECT min(unit_price) FROM staged_sales", "gte", 0),
        check(
            "mean_quantity",
            "SELECT avg(quantity) FROM staged_sales",
            "eq",
            1.5,
            tolerance=0.25,
        ),
        check(
            "quantity_range",
            "SELECT min(quantity), max(quantity) FROM staged_sales",
            "eq",
            (0, 1000),
        ),
        check(
            "null_products",
            "SELECT count(*) FROM staged_sales WHERE product_id IS NULL",
            "lt",
            100,
        ),
        check("no_row", "SELECT quantity FROM staged_sales WHERE false", "eq", 0),
    ]


def sql_check_runner(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY, now: datetime = NOW
) -> DataFrame:
    """Run the non-blocking SQL checks and return the stored results."""
    Feeds.from_folder(spark, data_dir).lines.createOrReplaceTempView("staged_sales")
    results = run_sql_suite(Warehouse.scratch(spark), staging_checks(day), now)
    return results.select(
        "task_id", "comparison_operator", "actual_value", "second_value", "check_passed"
    )


def check_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored measurement against its rule."""
    return quality.evaluate_measurements(
        read_input(spark, data_dir, "check_measurements")
    )


def column_expectations(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Count the raw receipt lines that violate each not-null, range and uniqueness expectation."""
    return quality.line_expectations(read_input(spark, data_dir, "receipt_lines"), now)


def duplicate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in staging, distinguishing resent lines from conflicting ones."""
    return quality.find_duplicate_keys(
        tune_shuffle_partitions(read_input(spark, data_dir, "receipt_lines"))
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product ids that appear in sales but are missing from the dimension tables."""
    feeds = Feeds.from_folder(spark, data_dir)
    return quality.find_orphan_keys(feeds.lines, feeds.stores, feeds.products)


def city_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map reported city names to store cities and identify store cities with no weather data."""
    feeds = Feeds.from_folder(spark, data_dir)
    return coverage.city_name_coverage(
        feeds.weather_raw, feeds.city_aliases, feeds.stores
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily line counts and revenue from staging through to the mart."""
    feeds = Feeds.from_folder(spark, data_dir)
    return coverage.layer_reconciliation(feeds.lines, feeds.stores)


def store_silent_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY
) -> DataFrame:
    """Find date ranges in which an active store sent no sales data."""
    feeds = Feeds.from_folder(spark, data_dir)
    return coverage.store_sales_gaps(feeds.lines, feeds.stores, first_day, last_day)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of six hours or more in each city's weather time series."""
    feeds = Feeds.from_folder(spark, data_dir)
    return coverage.weather_coverage_gaps(feeds.weather_raw, feeds.city_aliases)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of sales and weather data, in days."""
    feeds = Feeds.from_folder(spark, data_dir)
    return coverage.late_arrivals(feeds.lines, feeds.weather_raw)
