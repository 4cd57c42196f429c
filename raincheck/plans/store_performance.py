"""Store performance trends and rankings. All inputs have one row per store and day.

Per-store windows and collected lists are bounded by the number of days. Per-city and per-month
ones are avoided because they grow with the number of stores.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions import labels
from raincheck.functions.amounts import sum_amounts
from raincheck.functions.dates import in_trailing_months
from raincheck.functions.statistics import (
    array_median,
    safe_divide,
    rounded_mean,
    rounded_ratio,
)
from raincheck.operators.projection import with_column_once
from raincheck.operators.ranking import with_rank_and_group_stats
from raincheck.sources.scratch import materialize

# Number of months included in the ranking.
RANKING_MONTHS = 3


def monthly_store_metrics(mart: DataFrame) -> DataFrame:
    """Aggregate sales and weather per store and month. Means are over days, not weighted by sales."""
    return mart.groupBy("store_id", _month()).agg(
        F.count("*").alias("days_count"),
        sum_amounts("total_sales").alias("monthly_sales"),
        F.sum("total_transactions").alias("monthly_transactions"),
        rounded_mean("avg_receipt", 2)
        .cast(schemas.LINE_MONEY)
        .alias("avg_monthly_receipt"),
        rounded_mean("unique_products_sold", 2)
        .cast("decimal(20,2)")
        .alias("avg_unique_products"),
        rounded_mean("avg_temperature_c", 2)
        .cast(schemas.READING)
        .alias("avg_monthly_temp"),
        F.sum("precipitation_mm").cast("decimal(20,2)").alias("total_precipitation"),
        F.count_distinct("weather_condition").alias("weather_variety_days"),
    )


def store_ranking(
    mart: DataFrame, as_of: date, months: int = RANKING_MONTHS
) -> DataFrame:
    """Rank stores by monthly sales, in their city and overall, for ``months`` months up to ``as_of``.

    One earlier month is read as well, so that the oldest month shown has a trend.
    """
    sales = F.col("monthly_sales_rub")
    previous_sales = F.lag(sales).over(Window.partitionBy("store_id").orderBy("month"))
    monthly = materialize(
        mart.filter(in_trailing_months("report_date", as_of, months))
        .groupBy(_month(), "store_id", "city_name", "store_name")
        .agg(
            sum_amounts("total_sales").alias("monthly_sales_rub"),
            F.sum("total_transactions").alias("monthly_transactions"),
            rounded_mean("avg_receipt", 2)
            .cast(schemas.LINE_MONEY)
            .alias("avg_receipt_rub"),
            rounded_mean("avg_temperature_c", 1)
            .cast("decimal(5,1)")
            .alias("avg_temp_c"),
        )
        .withColumn("sales_change_mom", (sales - previous_sales).cast(schemas.MONEY))
        .filter(in_trailing_months("month", as_of, months - 1))
    )

    # Explode each store into two ranking groups, its city and the whole chain, to compute both ranks in one pass.
    is_city_group = F.col("field") != "chain"
    rank_groups = F.array(F.lit("chain"), F.concat_ws(" ", F.lit("city"), "city_name"))
    ranked = with_rank_and_group_stats(
        monthly.withColumn("field", F.explode(rank_groups)),
        ["month", "field"],
        "monthly_sales_rub",
    )
    pct_of_leader = rounded_ratio(sales * 100, F.col("leader"), 1).cast("decimal(4,1)")
    return (
        ranked.groupBy(*monthly.columns)
        .agg(
            F.max(F.when(~is_city_group, F.col("rank"))).alias("overall_rank"),
            F.max(F.when(is_city_group, F.col("rank"))).alias("city_rank"),
            F.max(F.when(is_city_group, F.col("group_size"))).alias("city_stores"),
            F.max(F.when(is_city_group, F.col("group_total")))
            .cast(schemas.MONEY)
            .alias("city_sales"),
            F.max(F.when(is_city_group, F.col("group_best"))).alias("leader"),
        )
        .select(
            "month",
            "store_id",
            "city_name",
            "store_name",
            sales,
            "monthly_transactions",
            "avg_receipt_rub",
            F.col("city_rank").cast("int"),
            F.col("overall_rank").cast("int"),
            "sales_change_mom",
            labels.label_trend(F.col("sales_change_mom")).alias("trend"),
            labels.label_vs_average(
                sales, F.col("city_sales"), F.col("city_stores")
            ).alias("vs_city_avg"),
            F.concat(pct_of_leader.cast("string"), F.lit("%")).alias("pct_of_leader"),
            "avg_temp_c",
        )
        .orderBy(F.desc("month"), "city_name", sales.desc(), "store_id")
    )


def rolling_sales(daily_sales: DataFrame) -> DataFrame:
    """Compute rolling sales over seven calendar days and the change from the same weekday a week earlier."""
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("report_date"))
    rolling_window = store_window.rangeBetween(-6, 0)
    week_ago_window = store_window.rangeBetween(-7, -7)
    sales = F.col("total_sales")
    return daily_sales.select(
        "store_id",
        "report_date",
        sales,
        F.sum(sales).over(rolling_window).cast(schemas.MONEY).alias("sales_7d"),
        F.count("*").over(rolling_window).cast("int").alias("days_7d"),
        (sales - F.max(sales).over(week_ago_window))
        .cast(schemas.MONEY)
        .alias("change_vs_last_week"),
    )


def smoothed_sales(daily_sales: DataFrame, weight: float = 0.3) -> DataFrame:
    """Apply exponential smoothing to each store's sales, with ``weight`` as the smoothing factor.

    Missing days are skipped. ``expected_sales`` is the smoothed level after the previous observation.
    """

    def append_level(acc: Column, sales: Column) -> Column:
        level = weight * sales + (1 - weight) * F.try_element_at(acc, F.lit(-1))
        return F.concat(acc, F.array(F.coalesce(level, sales)))

    levels = F.aggregate(
        F.col("days.total_sales").cast("array<double>"),
        F.array().cast("array<double>"),
        append_level,
    )
    expected = F.array_prepend(
        F.slice("smoothed_sales", 1, F.size("days") - 1), F.lit(None).cast("double")
    )
    return (
        daily_sales.groupBy("store_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("report_date", "total_sales"))).alias(
                "days"
            )
        )
        .withColumn("smoothed_sales", levels)
        .withColumn("expected_sales", expected)
        .select(
            "store_id",
            F.inline(F.arrays_zip("days", "expected_sales", "smoothed_sales")),
        )
        .select("store_id", "days.*", "expected_sales", "smoothed_sales")
    )


def find_outlier_days(
    mart: DataFrame, min_days: int = 14, threshold: int = 5
) -> DataFrame:
    """Find days more than ``threshold`` median absolute deviations (MAD) from a store's median sales.

    Medians stay decimal, so a day exactly at the threshold is never flagged due to a rounding error.
    """
    median, mad = F.col("median"), F.col("spread")
    daily_record = F.struct(
        "report_date", "total_sales", "avg_temperature_c", "weather_condition"
    )
    store_stats = (
        mart.groupBy("store_id")
        .agg(F.collect_list(daily_record).alias("days"))
        .filter(F.size("days") >= min_days)
    )
    store_stats = with_column_once(
        store_stats, "median", array_median(F.col("days.total_sales"))
    )
    abs_deviations = F.transform(
        "days.total_sales", lambda sales: F.abs(sales - median)
    )
    store_stats = with_column_once(store_stats, "spread", array_median(abs_deviations))

    diff_from_median = F.col("total_sales") - median
    return (
        store_stats.filter(mad > 0)
        .select("store_id", median, mad, F.inline("days"))
        .filter(F.abs(diff_from_median) > mad * threshold)
        .select(
            "store_id",
            "report_date",
            "total_sales",
            median.cast("double").alias("median_sales"),
            safe_divide(diff_from_median, mad).alias("deviation"),
            "avg_temperature_c",
            "weather_condition",
        )
    )


def _month() -> Column:
    return F.trunc("report_date", "month").alias("month")
