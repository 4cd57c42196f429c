"""Additive sales aggregates for updating the mart incrementally, batch by batch."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import sum_amounts
from raincheck.functions.labels import UNDEFINED_CATEGORY
from raincheck.functions.statistics import rounded_ratio, sum_or_zero
from raincheck.operators.projection import conform, union_by_name
from raincheck.plans.mart import STORE_DAY_KEY

_DISTINCT_COLUMNS = ("transaction_id", "product_id")
_COUNT_COLUMNS = ("priced_lines", "total_transactions", "unique_products_sold")


def _merge_category_sales(old: Column, new: Column) -> Column:
    return F.map_zip_with(
        old,
        new,
        lambda _, left, right: F.coalesce(left + right, left, right).cast(
            schemas.MONEY
        ),
    )


# Per-column functions that merge two batches' aggregates for the same store and day.
MERGE_FUNCTIONS = dict.fromkeys(("total_sales", *_COUNT_COLUMNS), operator.add) | {
    "category_sales": _merge_category_sales
}


def get_distinct_keys(lines: DataFrame) -> DataFrame:
    """Return the distinct transaction and product ids per store and day. Each row has one id; the other is null."""
    return (
        lines.select(
            *STORE_DAY_KEY,
            F.expr("stack(2, transaction_id, NULL, NULL, product_id)").alias(
                *_DISTINCT_COLUMNS
            ),
        )
        .dropna(how="all", subset=_DISTINCT_COLUMNS)
        .distinct()
    )


def aggregate_category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum sales and count priced lines per store, day and category. Unknown products have a null category."""
    return (
        lines.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(*STORE_DAY_KEY, "category")
        .agg(
            sum_amounts("amount").alias("amount"),
            F.count("amount").alias("priced_lines"),
        )
    )


def aggregate_batch(
    lines: DataFrame, new_keys: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate a batch of dated lines into increments per store and day.

    ``new_keys`` holds the batch's ``get_distinct_keys`` rows that have not been seen before.
    """
    category_sales = aggregate_category_sales(lines, products)
    new_key_counts = new_keys.groupBy(*STORE_DAY_KEY).agg(
        F.count("transaction_id").alias("total_transactions"),
        F.count("product_id").alias("unique_products_sold"),
    )
    category_entries = F.collect_list(
        F.when(F.col("category").isNotNull(), F.struct("category", "amount"))
    )
    # Sales already have one row per store, day and category, so partial aggregation before the shuffle would save nothing.
    return (
        union_by_name(category_sales, new_key_counts)
        .repartition(*STORE_DAY_KEY)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            sum_amounts("amount").alias("total_sales"),
            *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS),
            F.map_from_entries(category_entries).alias("category_sales"),
        )
    )


def build_store_sales(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the mart's sales columns for the given stores from the totals of all batches."""

    def sort_key(entry: Column) -> Column:
        return F.struct(
            (-entry["value"]).alias("lightness"), entry["key"].alias("category")
        )

    top_category = F.array_min(F.transform(F.map_entries("category_sales"), sort_key))[
        "category"
    ]
    derived_columns = {
        "avg_receipt": rounded_ratio(F.col("total_sales"), F.col("priced_lines"), 2),
        "top_category": F.coalesce(top_category, F.lit(UNDEFINED_CATEGORY)),
    }
    return conform(
        totals.withColumns(derived_columns).join(stores, "store_id"), schemas.MART_SALES
    )
