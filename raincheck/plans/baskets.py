"""Frequent itemset mining: products that are often bought together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.operators.constraints import all_not_null
from raincheck.operators.projection import union_by_name, with_column_once
from raincheck.plans.sales import RECEIPT_KEY
from raincheck.sources.scratch import materialize


def frequent_baskets(
    lines: DataFrame, min_support: float = 0.0005, min_receipts: int = 5
) -> DataFrame:
    """Return every itemset of two or more products that meets both thresholds, with its exact count.

    The lines are scanned once and grouped into baskets. Each pass over the baskets then extends the
    frequent itemsets by one product. Candidates are aggregated as they are generated, so only the
    baskets and frequent itemsets are materialized. The number of frequent products is at most the
    mean basket size divided by ``min_support``, which bounds both the list collected to the driver
    and the work per basket. FP-growth is not used because each of its trees must fit in one task.
    """
    valid_lines = lines.filter(all_not_null(*RECEIPT_KEY, "product_id"))
    baskets = materialize(
        valid_lines.groupBy(*RECEIPT_KEY)
        .agg(F.collect_set("product_id").alias("rest"))
        .select("rest")
    )
    basket_count = baskets.count()
    min_count = max(min_receipts, math.ceil(Fraction(str(min_support)) * basket_count))

    product_counts = (
        baskets.select(F.explode("rest").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    frequent_ids = [
        product_id
        for product_id, _ in product_counts.filter(
            F.col("count") >= min_count
        ).collect()
    ]
    frequent_items = F.expr(
        f"filter(rest, product -> product IN ({', '.join(map(str, frequent_ids)) or 'NULL'}))"
    )
    candidates = with_column_once(baskets, "rest", F.sort_array(frequent_items))
    candidates = candidates.withColumn("chosen", F.array().cast("array<bigint>"))

    levels = []
    while True:
        candidates = _extend_itemsets(candidates)
        levels.append(materialize(_frequent_extensions(candidates, min_count)))
        if levels[-1].isEmpty():
            break
        candidates = _prune_infrequent(candidates, levels[-1])

    itemset = F.array_append("chosen", F.col("product_id"))
    return union_by_name(*levels).select(
        F.array_join(itemset.cast("array<string>"), ",").alias("product_ids"),
        F.size(itemset).alias("set_size"),
        F.col("count").alias("receipt_count"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each candidate itemset by one product, emitting one row per extension.

    A candidate holds an itemset (``chosen``) and the higher product ids remaining in one basket
    (``rest``). The last id is skipped because it would leave nothing to extend the itemset with.
    """
    return (
        candidates.filter(F.size("rest") > 1)
        .select(
            "*",
            F.posexplode(F.slice("rest", 1, F.size("rest") - 1)).alias(
                "position", "product_id"
            ),
        )
        .select(
            F.array_append("chosen", F.col("product_id")).alias("chosen"),
            F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        )
    )


def _frequent_extensions(candidates: DataFrame, min_count: int) -> DataFrame:
    extensions = candidates.select("chosen", F.explode("rest").alias("product_id"))
    return (
        extensions.groupBy("chosen", "product_id")
        .count()
        .filter(F.col("count") >= min_count)
    )


def _prune_infrequent(candidates: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune infrequent extensions, since no superset of an infrequent itemset can be frequent.

    The extension lists are materialized first, so Spark knows their size when planning the join and
    does not have to shuffle the candidates to find it out.
    """
    allowed = extensions.groupBy("chosen").agg(
        F.collect_list("product_id").alias("allowed")
    )
    joined = candidates.join(
        materialize(allowed.filter(F.size("allowed") > 1)), "chosen"
    )
    return with_column_once(
        joined, "rest", F.sort_array(F.array_intersect("allowed", "rest"))
    ).drop("allowed")
