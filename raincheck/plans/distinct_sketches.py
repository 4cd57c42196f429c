"""Approximate distinct receipt and product counts from HyperLogLog sketches, mergeable across days and cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.plans.mart import (
    CITY_DAY_KEY,
    STORE_DAY_KEY,
    filter_active_stores,
    prepare_sales_lines,
)

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
LOG_REGISTERS = 14


def city_day_sketches(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate the sales lines of active stores into one row of bounded-size sketches per city and day."""
    return (
        prepare_sales_lines(lines)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count("*").alias("line_count"),
            _hll_sketch("transaction_id").alias("transactions"),
            _hll_sketch("product_id").alias("products"),
        )
        .join(filter_active_stores(stores).select("store_id", "city_name"), "store_id")
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("transactions").alias("transactions"),
            F.hll_union_agg("products").alias("products"),
        )
    )


def monthly_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct counts per city and chain-wide. Chain-wide rows have a null city."""
    return (
        sketches.withColumn("month", F.trunc("report_date", "month"))
        .groupingSets([["month", "city_name"], ["month"]], "month", "city_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("transactions")).alias(
                "approx_transactions"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
    )


def _hll_sketch(name: str) -> Column:
    """Build an HLL sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), LOG_REGISTERS
    )
