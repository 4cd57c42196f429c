"""Keyed merges: the DataFrame logic behind every upsert and update."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Takes the target and source rows as structs and returns the new values of the columns to update.
OnMatch = Callable[[Column, Column], Mapping[str, Column]]


def take(*names: str) -> OnMatch:
    """Return an ``OnMatch`` that overwrites the named columns with source values, including nulls."""
    return lambda old, new: {name: new[name] for name in names}


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same rows, in a plan that fails if a key occurs twice.

    The test shares its shuffle with a following join on the keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    message = F.concat(
        F.lit("key occurs twice in one batch: "), F.to_json(F.struct(*keys))
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("_copies"),
            *(F.first(name).alias(name) for name in value_cols),
        )
        .filter(F.assert_true(F.col("_copies") == 1, message).isNull())
        .select(*df.columns)
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], on_match: OnMatch
) -> DataFrame:
    """Insert unmatched source rows and update matched rows using ``on_match``.

    ``source`` must have the columns of ``target`` and no duplicate keys; see ``require_unique``.
    """
    old, new = F.col("_old"), F.col("_new")
    values = {
        name: F.when(old.isNull(), new[name]).otherwise(value)
        for name, value in _build_update_columns(target, keys, on_match).items()
    }
    return (
        _join_on_keys(target, source, keys, "full")
        .withColumns(values)
        .select(*target.columns)
    )


def update(
    target: DataFrame, source: DataFrame, keys: Sequence[str], on_match: OnMatch
) -> DataFrame:
    """Update matched rows using ``on_match``, without inserting or deleting rows."""
    values = _build_update_columns(target, keys, on_match)
    return (
        _join_on_keys(target, require_unique(source, keys), keys, "left")
        .withColumns(values)
        .select(*target.columns)
    )


def collapse_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    first: Sequence[str],
    last: Sequence[str],
) -> DataFrame:
    """Collapse a sequence of upserts into one equivalent row per key.

    The ``first`` columns are insert-only and come from a key's earliest change; the ``last`` columns
    are updatable and come from its latest. Using an aggregation lets Spark combine the changes of a
    hot key before the shuffle.
    """
    # Spark can use hash rather than sort aggregation when the buffers contain no struct.
    sort_key = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    return changes.groupBy(*keys).agg(
        *(F.min_by(name, sort_key).alias(name) for name in first),
        *(F.max_by(name, sort_key).alias(name) for name in last),
    )


def _join_on_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    old = target.select(*keys, F.struct(*target.drop(*keys).columns).alias("_old"))
    new = source.select(*keys, F.struct(*source.drop(*keys).columns).alias("_new"))
    return old.join(new, list(keys), how)


def _build_update_columns(
    target: DataFrame, keys: Sequence[str], on_match: OnMatch
) -> dict[str, Column]:
    old, new = F.col("_old"), F.col("_new")
    current = {name: old[name] for name in target.columns if name not in keys}
    updates = on_match(old, new)
    return current | {
        name: F.when(new.isNull(), current[name]).otherwise(value)
        for name, value in updates.items()
    }
