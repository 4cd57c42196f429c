"""Mix data sources using weights that change during training. No Python runs on the executors.

A source's *schedule* lists its weights at evenly spaced points from the start of training (0) to
the end (1), with linear interpolation in between. The area under the schedule determines how much
of the source is sampled. The area up to a point is the cumulative demand, and a document's
*position* is the point at which that demand reaches the document's offset within its source.
Sorting all documents by position interleaves the sources as scheduled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm.columns import hash_to_uniform
from raincheck.operators.projection import unused_column_name
from raincheck.operators.running_totals import uniform_bucket, with_preceding_sum
from raincheck.sources.scratch import materialize


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, with sources ordered by code point and nulls last."""
    source_order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    partitioned_sources = materialize(
        sources.withColumn("range", F.spark_partition_id())
    )
    ranked_sources = with_preceding_sum(
        partitioned_sources,
        "rank",
        F.lit(1),
        group=F.lit(0),
        band=F.col("range"),
        order=[source_order],
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked_sources.select(
        "source",
        F.get(schedule_array, (F.col("rank") % len(schedules)).cast("int")).alias(
            "schedule"
        ),
    )


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and at which positions in training.

    ``docs`` has ``doc_id``, ``source`` and ``size``, in tokens of any kind. ``schedules`` has
    ``source`` and ``schedule``; a single weight is a constant schedule. The token budget is
    ``budget_share`` of the total size, allocated to sources in proportion to the area under their
    schedules. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed
    to the other sources.

    Each source is read in a deterministic order based on ``seed`` and the ids, repeating as needed.
    Documents are never split, so a source misses its target by at most half a document. Adds
    ``source_size``, the source's ``target``, ``positions`` (one per occurrence) and ``taken`` (size
    times the number of occurrences).

    A null source is treated like any other. Documents with a null, zero or negative size and sources
    without a schedule are not sampled. Duplicate rows and rows with a null id count as separate
    documents; rows with the same id, source and size are interchangeable. Raises ``ValueError`` if a
    source has conflicting schedules, or a schedule with a null or negative weight.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    source_targets = _compute_source_targets(
        docs.select("source", size.alias("size")), schedules, budget_share, max_epochs
    )

    join_key, plan_col, offset_col = (
        unused_column_name(docs, name) for name in ("source", "plan", "read_before")
    )
    # Hash rows with a null id by size. Otherwise they would all be sorted in one task, shortest first.
    random_key = hash_to_uniform(
        F.coalesce(F.col("doc_id").cast("string"), size.cast("string")), F.lit(seed)
    )
    sort_keys = [random_key, F.col("doc_id"), size]
    docs_with_offsets = with_preceding_sum(
        docs,
        offset_col,
        size,
        group=F.col("source"),
        band=uniform_bucket(docs.sparkSession, random_key),
        order=sort_keys,
    )
    source_plans = source_targets.select(
        F.struct("source").alias(join_key),
        F.struct(*source_targets.columns).alias(plan_col),
    )
    source_size = F.col(plan_col)["source_size"]
    target = F.col(plan_col)["target"]

    midpoint = F.col(offset_col) + size / 2
    epoch_offsets = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * source_size + midpoint,
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (size > 0) & (offset < target)
    )
    positions = F.transform(
        sampled_offsets,
        lambda offset: _schedule_inverse_cdf(
            offset / target, F.col(plan_col)["schedule"], F.col(plan_col)["areas"]
        ),
    )
    return (
        docs_with_offsets.withColumn(join_key, F.struct("source"))
        .join(source_plans, join_key)
        .withColumns(
            {"source_size": source_size, "target": target, "positions": positions}
        )
        .withColumn("taken", size * F.size("positions"))
        .drop(join_key, plan_col, offset_col)
    )


def build_training_order(scheduled_docs: DataFrame) -> DataFrame:
    """Explode documents to one row per occurrence, with ``epoch`` and ``position``, globally sorted by position."""
    occurrences = scheduled_docs.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    return occurrences.drop("positions").orderBy("position", "source", "doc_id")


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's total size, schedule, cumulative schedule areas and target size."""
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and one epoch at least must be allowed"
        )
    input_schedule = F.col("schedule").cast("array<double>")
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .unionByName(
            schedules.select("source", input_schedule.alias("schedule")).distinct(),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.max("schedule").alias("schedule"),
            F.count("schedule").alias("n"),
        )
        .filter(F.col("source_size").isNotNull())
    )
    constant_schedule = F.array_repeat(
        F.when(F.size("schedule") > 0, F.get("schedule", 0)).otherwise(0.0), 2
    )
    weighted_sources = materialize(
        sources.withColumn(
            "schedule",
            F.when(F.size("schedule") > 1, F.col("schedule")).otherwise(
                constant_schedule
            ),
        )
        .withColumn("areas", _cumulative_areas(F.col("schedule")))
        .withColumn("weight", F.element_at("areas", -1) / (F.size("schedule") - 1))
    )
    capacity = (F.col("source_size") * max_epochs).cast("double")
    target = F.least(
        capacity,
        F.col("weight")
        * _solve_size_per_weight(weighted_sources, capacity, budget_share),
    )
    return weighted_sources.select(
        "source", "source_size", "schedule", "areas", target.alias("target")
    )


def _solve_size_per_weight(
    sources: DataFrame, capacity: Column, budget_share: float
) -> float:
    """Solve for the target size per unit of weight by water-filling.

    The budget is reallocated by weight until no additional source exceeds its capacity. Only
    aggregates are collected to the driver.
    """
    is_invalid = (F.col("n") > 1) | F.exists(
        "schedule", lambda weight: weight.isNull() | F.isnan(weight) | (weight < 0)
    )
    size_per_weight, n_exhausted = 0.0, -1
    while True:
        is_exhausted = F.col("weight") * size_per_weight > capacity
        totals = sources.agg(
            F.count_if(is_invalid).alias("n_faulty"),
            F.count_if(is_exhausted).alias("n_exhausted"),
            F.sum(
                F.col("source_size") * budget_share
                - F.when(is_exhausted, capacity).otherwise(0)
            ).alias("open_budget"),
            F.sum(F.when(~is_exhausted, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_faulty:
            raise ValueError(
                "a source needs a single schedule, with weights of 0 or more"
            )
        if totals.n_exhausted <= n_exhausted or not totals.open_weight:
            return size_per_weight
        size_per_weight = totals.open_budget / totals.open_weight
        n_exhausted = totals.n_exhausted


def _cumulative_areas(schedule: Column) -> Column:
    """Compute the cumulative area at each schedule point, using the trapezoidal rule with unit spacing."""

    def add_trapezoid(areas: Column, index: Column) -> Column:
        return F.array_append(
            areas,
            F.element_at(areas, -1)
            + (F.get(schedule, index - 1) + F.get(schedule, index)) / 2,
        )

    indices = F.sequence(F.lit(1), F.size(schedule) - 1)
    return F.aggregate(
        indices, F.array(F.lit(0.0)).cast("array<double>"), add_trapezoid
    )


def _schedule_inverse_cdf(fraction: Column, schedule: Column, areas: Column) -> Column:
    """Return the training position at which a schedule's cumulative area reaches ``fraction`` of its total."""
    n_segments = F.size(schedule) - 1
    target_area = fraction * F.element_at(areas, -1)
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), n_segments)
        - 1
    )
    remaining_area = target_area - F.get(areas, segment)
    weight = F.get(schedule, segment)
    slope = F.get(schedule, segment + 1) - weight
    # Solve weight * x + slope * x**2 / 2 = remaining_area, in a form that also holds when the slope is zero.
    segment_offset = F.try_divide(
        2 * remaining_area,
        weight
        + F.sqrt(F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))),
    )
    return (segment + F.coalesce(segment_offset, F.lit(0.0))) / n_segments
