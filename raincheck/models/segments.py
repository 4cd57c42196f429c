"""Segment stores by category sales mix using k-means clustering."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.plans.mart import filter_active_stores
from raincheck.sources.scratch import cached, materialize
from raincheck.sources.warehouse import Warehouse

# Convergence threshold: k-means stops when no centroid moves farther than this.
_TOLERANCE = 1e-6


def build_store_profiles(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each active store's lines of known products, in total (``line_count``) and by category (``lines``)."""
    return (
        lines.join(products.select("product_id", "category"), "product_id")
        .groupBy("store_id", "category")
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                "lines"
            ),
        )
        .join(filter_active_stores(stores), "store_id", "left_semi")
    )


def segment_stores(
    warehouse: Warehouse, profiles: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Fit and save the centroids, then return each store's segment and distance to its centroid."""
    profiles = materialize(profiles)
    categories = sorted(
        name
        for (name,) in profiles.select(F.explode(F.map_keys("lines")))
        .distinct()
        .collect()
    )
    centroids = _fit_centroids(profiles, categories, num_segments) if categories else []
    rows = [
        (segment, *pair)
        for segment, centroid in enumerate(centroids)
        for pair in zip(categories, centroid)
    ]
    table = warehouse.segment_centres
    table.replace_all(table.rows_of(rows))
    return assign(warehouse, profiles)


def assign(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Assign each store, including new stores, to the segment with the nearest saved centroid."""
    centroids = (
        warehouse.segment_centres.read()
        .groupBy("segment")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("category", "share")))
            ).alias("shares")
        )
        .agg(F.collect_list(F.struct("segment", "shares")))
    )

    def compute_squared_diff(category: Column, share: Column, lines: Column) -> Column:
        return (F.coalesce(share, F.lit(0.0)) - _line_share(lines)) ** 2

    def compute_distance(centroid: Column) -> Column:
        squared_diffs = F.map_values(
            F.map_zip_with(centroid["shares"], "lines", compute_squared_diff)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(
            distance.alias("distance"), centroid["segment"].alias("segment")
        )

    return (
        profiles.withColumn("centres", centroids.scalar())
        .withColumn("nearest", F.array_min(F.transform("centres", compute_distance)))
        .select("store_id", "line_count", "nearest.segment", "nearest.distance")
    )


def _fit_centroids(
    profiles: DataFrame, categories: list[str], num_segments: int
) -> list[list[float]]:
    """Fit centroids with Lloyd's algorithm. The result does not depend on input partitioning.

    Centroids are initialized from distinct profiles in a deterministic order, giving ``num_segments``
    clusters, or fewer if there are not enough distinct profiles. An empty cluster is reinitialized
    at the point farthest from its nearest centroid.
    """
    shares = F.array(
        *(_line_share(F.try_element_at("lines", F.lit(name))) for name in categories)
    )
    with cached(profiles.select(shares.alias("point"))) as points:
        centroids = [
            point
            for (point,) in points.distinct()
            .orderBy(F.xxhash64("point"), "point")
            .take(num_segments)
        ]
        while True:
            assignments = points.withColumn("nearest", _nearest_centroid(centroids))
            means = _compute_segment_means(assignments, len(categories))
            if len(means) < len(centroids):
                means.append(
                    assignments.orderBy(F.desc("nearest.gap"), "point").first().point
                )
                means += means[-1:] * (len(centroids) - len(means))
            elif max(map(math.dist, centroids, means)) <= _TOLERANCE:
                return sorted(means)
            centroids = means


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def compute_squared_distance(centroid: Column, segment: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) ** 2)
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("gap"), segment.alias("segment"))

    return F.array_min(F.transform(F.lit(centroids), compute_squared_distance))


def _compute_segment_means(
    assignments: DataFrame, num_dimensions: int
) -> list[list[float]]:
    """Compute each segment's mean vector. Sums use decimals because floating-point sums depend on row order."""
    sums = F.array(
        *(
            F.sum(F.get("point", axis).cast("decimal(19,18)"))
            for axis in range(num_dimensions)
        )
    )
    totals = sorted(
        assignments.groupBy("nearest.segment").agg(F.count("*"), sums).collect()
    )
    return [
        [float(total / store_count) for total in segment_sums]
        for _, store_count, segment_sums in totals
    ]


def _line_share(lines: Column) -> Column:
    return F.coalesce(lines, F.lit(0)) / F.col("line_count")
