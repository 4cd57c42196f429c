"""Referential integrity checks between a fact table and its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.operators.projection import union_by_name


def aggregate_by_foreign_key(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *measures: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` for each ``dimension`` and each ``id`` in the facts' ``<dimension>_id``.

    ``is_orphan`` flags ids that are null or missing from their dimension. The facts are scanned once
    and aggregated before the join, so a heavily repeated invalid id does not skew it.
    """

    def key_columns(name: str) -> tuple[Column, Column]:
        return F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("id")

    dimension_keys = union_by_name(
        *(table.select(*key_columns(name)) for name, table in dimensions.items())
    )
    return (
        facts.select(
            "*",
            F.inline(F.array(*(F.struct(*key_columns(name)) for name in dimensions))),
        )
        .groupBy("dimension", "id", *by)
        .agg(*measures)
        .join(
            dimension_keys.withColumn("is_orphan", F.lit(False)),
            ["dimension", "id"],
            "left",
        )
        .fillna({"is_orphan": True})
    )
