"""SCD Type 2 history of product categories and list prices, which the dimension itself overwrites.

Updates and sales lines can be heavily skewed towards one product. To avoid per-product windows and
a range join of lines to versions, both are numbered on a single timeline, partitioned by day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import clip_negative, line_amount, sum_amounts
from raincheck.functions.statistics import sum_or_zero
from raincheck.operators.constraints import filter_valid, all_not_null
from raincheck.operators.merge import collapse_changes
from raincheck.operators.projection import union_by_name
from raincheck.operators.running_totals import with_preceding_sum
from raincheck.plans.dimensions import PRODUCTS
from raincheck.sources.scratch import materialize

_TRACKED_COLUMNS = ("category", "base_price")
_VERSION_KEY = ["product_id", "version_no"]


def product_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per product and ``version_no``, valid from ``valid_from`` to ``valid_to`` (exclusive).

    The stored row is the first version and has a null ``valid_from``. A valid update creates a new
    version if it changes a tracked column. Timestamp ties go to the highest ``update_id``.
    """
    deduplicated_updates = collapse_changes(
        filter_valid(PRODUCTS.validate(updates)),
        ["product_id", "received_at"],
        ["update_id"],
        first=[],
        last=_TRACKED_COLUMNS,
    )
    states = _assign_version_numbers(
        union_by_name(
            products.select("product_id", *_TRACKED_COLUMNS), deduplicated_updates
        )
    )
    tracked = F.struct(*_TRACKED_COLUMNS)
    previous = states.select(
        "product_id",
        (F.col("version_no") + 1).alias("version_no"),
        tracked.alias("previous"),
    )
    versions = _assign_version_numbers(
        states.join(previous, _VERSION_KEY, "left").filter(
            ~tracked.eqNullSafe(F.col("previous"))
        )
    )
    version_ends = versions.select(
        "product_id", F.col("version_no") - 1, "received_at"
    ).toDF(*_VERSION_KEY, "valid_to")
    valid_from = F.col("received_at").alias("valid_from")
    return versions.join(version_ends, _VERSION_KEY, "left").select(
        *_VERSION_KEY, valid_from, "valid_to", *_TRACKED_COLUMNS
    )


def with_sales(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the line count, units, revenue and sales at list price for each version's validity period."""
    sales_by_timestamp = (
        lines.filter(all_not_null("product_id", "transaction_date"))
        .groupBy("product_id", F.col("transaction_date").alias("at"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(clip_negative("quantity")).alias("units"),
            sum_amounts(line_amount()).alias("total_sales"),
        )
    )
    version_starts = versions.select(
        "product_id", F.col("valid_from").alias("at"), F.lit(1).alias("starts")
    )
    timeline = materialize(union_by_name(sales_by_timestamp, version_starts))
    sales_by_version = (
        _with_version_offset(
            timeline, F.col("starts"), "at", F.col("starts").asc_nulls_last()
        )
        .groupBy(*_VERSION_KEY)
        .agg(
            sum_or_zero("line_count").alias("line_count"),
            sum_or_zero("units").alias("units"),
            sum_amounts("total_sales").alias("total_sales"),
        )
    )
    return (
        versions.join(sales_by_version, _VERSION_KEY, "left")
        .fillna({"line_count": 0, "units": 0, "total_sales": 0})
        .withColumn(
            "list_sales", (F.col("units") * F.col("base_price")).cast(schemas.MONEY)
        )
    )


def _assign_version_numbers(states: DataFrame) -> DataFrame:
    with_offsets = _with_version_offset(
        states.select("product_id", "received_at", *_TRACKED_COLUMNS),
        F.lit(1),
        "received_at",
    )
    return materialize(
        with_offsets.withColumn("version_no", (F.col("version_no") + 1).cast("int"))
    )


def _with_version_offset(
    df: DataFrame, increment: Column, time_column: str, *tiebreakers: Column
) -> DataFrame:
    """Add ``version_no``, the sum of ``increment`` over a product's preceding rows. Null timestamps sort first."""
    product = F.col("product_id")
    day = F.to_date(time_column)
    return with_preceding_sum(
        df,
        "version_no",
        increment,
        group=product,
        band=day,
        order=[F.col(time_column), *tiebreakers],
    )
