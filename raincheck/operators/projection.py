"""Projection and union operators that require no shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.schemas import Schema


def conform(
    df: DataFrame, schema: Schema, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select a schema's columns by name and cast them to its types.

    A column missing from ``df`` is filled with its SQL expression in ``defaults``, or with null if
    it has none. Existing nulls are not replaced by defaults.
    """
    source_exprs = {**(defaults or {}), **{name: f"`{name}`" for name in df.columns}}
    return df.selectExpr(
        *(
            f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines an ordinary column's expression into every filter that references it, so a parse
    would be repeated for each predicate on its result. Generator output is never inlined, and
    filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def with_date(df: DataFrame, name: str, timestamp_col: str) -> DataFrame:
    """Derive a date column from a timestamp, keeping an existing one to preserve partition pruning."""
    return df if name in df.columns else df.withColumn(name, F.to_date(timestamp_col))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
