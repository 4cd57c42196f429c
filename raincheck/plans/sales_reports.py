"""Sales reports computed directly from receipt lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import sum_amounts, raw_line_amount
from raincheck.functions.dates import is_weekend
from raincheck.functions.statistics import (
    safe_divide,
    rounded_mean,
    rounded_ratio,
    sum_or_zero,
)
from raincheck.plans.mart import (
    STORE_DAY_KEY,
    filter_active_stores,
    prepare_sales_lines,
)
from raincheck.plans.sales import aggregate_receipts

# Amounts below this round-trip through a double exactly, to two decimal places.
_MAX_EXACT_DOUBLE = 10**13


def sales_summary(lines: DataFrame) -> DataFrame:
    """Summarize all raw staged lines in one row. ``average_basket`` is the mean per receipt, not per line."""
    receipt_amount = F.when(F.col("transaction_id").isNotNull(), F.col("amount"))
    return (
        lines.groupBy("transaction_id")
        .agg(
            F.count("*").alias("lines"), sum_amounts(raw_line_amount()).alias("amount")
        )
        .agg(
            F.count("transaction_id").alias("receipt_count"),
            sum_or_zero("lines").alias("line_count"),
            sum_amounts("amount").alias("total_revenue"),
            rounded_mean(receipt_amount, 2).cast(schemas.MONEY).alias("average_basket"),
        )
    )


def daily_category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue and line counts per day, store and category. Unknown products are excluded."""
    return (
        prepare_sales_lines(lines)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy(*STORE_DAY_KEY, "category")
        .agg(
            sum_amounts("amount").alias("category_sales"),
            F.count("*").alias("line_count"),
        )
    )


def category_ranking(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's sales rank and share per store and day. Ties are broken by category name."""
    store_day_window = Window.partitionBy(*STORE_DAY_KEY)
    sales = F.col("category_sales")
    return daily_category_sales(lines, products).select(
        *STORE_DAY_KEY,
        "category",
        sales,
        F.row_number()
        .over(store_day_window.orderBy(sales.desc(), "category"))
        .alias("category_rank"),
        safe_divide(sales, F.sum(sales).over(store_day_window)).alias("sales_share"),
    )


def sales_subtotals(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up active stores' sales by month, city and store type, with subtotals and a grand total.

    A receipt belongs to one store, so distinct counts are additive across stores, but not across months.
    Lines are therefore pre-aggregated per store, both monthly and all-time, and the subtotals are
    sums of those aggregates.
    """
    per_store = (
        prepare_sales_lines(lines)
        .withColumn("month", F.trunc("report_date", "month"))
        .groupingSets([["store_id", "month"], ["store_id"]], "store_id", "month")
        .agg(
            F.sum("amount").alias("amount"),
            F.count_distinct("transaction_id").alias("receipts"),
        )
        .join(
            filter_active_stores(stores).select("store_id", "city_name", "store_type"),
            "store_id",
        )
    )
    levels = ["month", "city_name", "store_type"]
    is_all_time = F.col("month").isNull()
    grain = (
        F.when(F.grouping("store_type") == 0, "store_type")
        .when(F.grouping("city_name") == 0, "city")
        .when(is_all_time, "all")
        .otherwise("month")
    )
    return (
        per_store.groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            sum_amounts("amount").alias("total_sales"),
            F.sum("receipts").alias("total_transactions"),
            F.count("*").alias("store_count"),
        )
        .filter(~is_all_time | (F.col("grain") == "all"))
        .select("grain", *levels, "total_sales", "total_transactions", "store_count")
    )


def hourly_basket_profile(lines: DataFrame) -> DataFrame:
    """Compute traffic and basket size per store and hour of day, split by weekday and weekend."""
    receipt_count = F.col("receipt_count")
    return (
        aggregate_receipts(lines)
        .groupBy(
            "store_id",
            is_weekend("transaction_date").alias("is_weekend"),
            F.hour("transaction_date").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("receipt_count"),
            F.sum("line_count").alias("line_count"),
            sum_amounts("receipt_total").alias("total_sales"),
        )
        .withColumns(
            {
                "lines_per_receipt": rounded_ratio(
                    F.col("line_count"), receipt_count, 2
                ).cast("decimal(20,2)"),
                "average_basket": rounded_ratio(
                    F.col("total_sales"), receipt_count, 2
                ).cast(schemas.MONEY),
            }
        )
    )


def receipt_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate the p50, p90 and p99 receipt totals per store using mergeable sketches.

    Each result is an actual receipt total, with a relative rank error of at most ``1 / accuracy``. The
    sketch stores doubles, so the rare totals that exceed double precision are recovered with a join.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    totals = aggregate_receipts(lines).withColumn(
        "rough", F.col("receipt_total").cast("double")
    )
    approx_quantiles = F.percentile_approx("rough", list(quantiles.values()), accuracy)
    large_totals = (
        totals.filter(F.col("receipt_total") >= _MAX_EXACT_DOUBLE)
        .groupBy("store_id", "rough")
        .agg(F.min("receipt_total").alias("exact"))
    )
    exact_total = F.coalesce("exact", F.col("rough").cast(schemas.MONEY))
    return (
        totals.groupBy("store_id")
        .agg(F.count("*").alias("receipt_count"), approx_quantiles.alias("found"))
        .select(
            "store_id",
            "receipt_count",
            F.posexplode("found").alias("position", "rough"),
        )
        .join(large_totals, ["store_id", "rough"], "left")
        .groupBy("store_id", "receipt_count")
        .agg(
            *(
                F.max(F.when(F.col("position") == i, exact_total)).alias(name)
                for i, name in enumerate(quantiles)
            )
        )
    )


def best_sellers(
    lines: DataFrame, stores: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the products that account for at least ``min_percent`` of a city's lines.

    Counts are exact because they benefit from map-side aggregation just as a sketch would.
    """
    store_product_counts = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .count()
        .join(stores.select("store_id", "city_name"), "store_id")
    )
    product_counts = store_product_counts.groupBy("city_name", "product_id").agg(
        F.sum("count").alias("approx_lines")
    )
    city_counts = store_product_counts.groupBy("city_name").agg(
        F.sum("count").alias("city_lines")
    )
    return (
        product_counts.join(city_counts, "city_name")
        .filter(F.col("approx_lines") * 100 >= F.col("city_lines") * min_percent)
        .select("city_name", "product_id", "city_lines", "approx_lines")
    )
