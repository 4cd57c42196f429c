"""Calculate store order quantities from predicted demand and stock counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.dates import timestamp_literal

_STOCK_KEY = ["store_id", "product_id"]


def get_latest_stock(stock_counts: DataFrame, now: datetime) -> DataFrame:
    """Return the latest valid stock level and pack size per store and product as of ``now``.

    Timestamp ties go to the highest ``count_id``. The two values may come from different stock
    counts, since either can be invalid or missing in a given count.
    """
    recency = F.struct("counted_at", "count_id")
    stock_recency = F.when(F.col("on_hand") >= 0, recency)
    pack_recency = F.when(F.col("pack_size") > 0, recency)
    return (
        stock_counts.filter(F.col("counted_at") <= timestamp_literal(now))
        .groupBy(*_STOCK_KEY)
        .agg(
            F.max_by("on_hand", stock_recency).alias("on_hand"),
            F.max(stock_recency)["counted_at"].alias("counted_at"),
            F.max_by("pack_size", pack_recency).alias("pack_size"),
        )
    )


def order_quantities(
    demand: DataFrame,
    stock_counts: DataFrame,
    products: DataFrame,
    now: datetime,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Calculate the whole packs needed to reach ``target_units`` for each store and active product.

    The target is ``predicted_units`` plus ``safety_factor`` standard deviations of Poisson demand,
    rounded. Without a valid stock count, stock is treated as zero and ``on_hand`` stays null.
    A missing pack size defaults to 1.
    """
    predicted = F.col("predicted_units")
    shortfall = F.greatest(
        F.col("target_units") - F.coalesce("on_hand", F.lit(0)), F.lit(0)
    )
    return (
        demand.join(products.filter("is_active"), "product_id", "left_semi")
        .join(get_latest_stock(stock_counts, now), _STOCK_KEY, "left")
        .fillna({"pack_size": 1})
        .withColumn(
            "target_units",
            F.round(predicted + safety_factor * F.sqrt(predicted)).cast("bigint"),
        )
        .withColumn("order_packs", F.ceil(shortfall / F.col("pack_size")))
        .select(
            *_STOCK_KEY,
            predicted,
            "target_units",
            "on_hand",
            "counted_at",
            "pack_size",
            "order_packs"
        )
        .withColumn("order_units", F.col("order_packs") * F.col("pack_size"))
    )
