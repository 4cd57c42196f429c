"""Rollback of bad import batches across all affected layers."""

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import timestamp_literal, on_days
from raincheck.jobs.audit import FlowRun
from raincheck.jobs.sales_load import MERGE_FLOW, versions_to_merge
from raincheck.operators.constraints import all_not_null
from raincheck.operators.lookup import lookup
from raincheck.operators.merge import take, update
from raincheck.plans.mart import (
    STORE_DAY_KEY,
    daily_assortment,
    daily_takings,
    prepare_sales_lines,
)
from raincheck.plans.sales import LINE_KEY, with_clean_amounts, with_key_counts
from raincheck.sources.scratch import materialize
from raincheck.sources.sizing import tune_shuffle_partitions
from raincheck.sources.table import Days, distinct_days
from raincheck.sources.warehouse import Warehouse

SALES_METRIC_COLUMNS = (
    "total_sales",
    "total_transactions",
    "avg_receipt",
    "unique_products_sold",
    "top_category",
)


def roll_back_batches(
    warehouse: Warehouse, batches: DataFrame, products: DataFrame, now: datetime
) -> dict[str, int]:
    """Move the staged lines of each ``batch_id`` to quarantine and revert their effects on downstream layers.

    Returns and logs the affected row count per layer. Only the affected date partitions are rewritten.
    Each layer is reconciled with the lines remaining in staging, rather than adjusted by a delta,
    so a rollback is idempotent and can be restarted after an interruption.
    """
    run = FlowRun(warehouse, "sales_rollback", now)
    staging = warehouse.staged_sales
    quarantine = warehouse.withdrawn_sales
    batches = materialize(batches.select("batch_id").distinct())
    staged_lines = tune_shuffle_partitions(staging.read())

    def filter_to_batches(lines: DataFrame) -> DataFrame:
        return lines.join(batches, "batch_id", "left_semi")

    @cache
    def get_batch_lines() -> DataFrame:
        # Unlike the join, the ID range filter is pushed down to Parquet, which skips the files of other batches.
        id_range = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
        return materialize(
            filter_to_batches(staged_lines.filter(F.col("batch_id").between(*id_range)))
        )

    def quarantine_batch_lines() -> int:
        lines = get_batch_lines().exceptAll(filter_to_batches(quarantine.read()))
        append_metrics = Observation()
        quarantine.append(lines.observe(append_metrics, F.count("*").alias("lines")))
        return append_metrics.get["lines"]

    rows_affected = {"quarantine": run.step("quarantine", quarantine_batch_lines)}
    quarantined = materialize(filter_to_batches(quarantine.read()))
    days = distinct_days(quarantined, "sale_date")
    non_null_days = days - {None}

    def delete_from_staging() -> int:
        if count := get_batch_lines().count():
            staging.rewrite(
                lambda lines: lines.join(batches, "batch_id", "left_anti"),
                days,
                shrinks=True,
            )
        return count

    @cache
    def get_remaining_lines() -> DataFrame:
        return materialize(
            _filter_affected_store_days(
                staging.read(non_null_days), quarantined
            ).select(*schemas.SALE, "sale_date")
        )

    for table in (staging, warehouse.sales, warehouse.mart):
        table.recover()
    rows_affected["staging"] = run.step("staging", delete_from_staging)
    rows_affected["ods_sales"] = run.step(
        "ods_sales",
        lambda: _delete_cleaned_lines(
            warehouse, quarantined, get_remaining_lines(), non_null_days, run.run_id
        ),
    )
    rows_affected["mart"] = run.step(
        "mart",
        lambda: _recompute_mart_rows(
            warehouse, quarantined, get_remaining_lines(), products, non_null_days, now
        ),
    )
    return rows_affected


def _filter_affected_store_days(lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return the lines that match a quarantined line on store and day. The join on ``store_id`` is null-safe."""
    affected_keys = quarantined.select("sale_date", "store_id").distinct()
    same_store = lines["store_id"].eqNullSafe(affected_keys["store_id"])
    return lines.join(
        affected_keys,
        (lines["sale_date"] == affected_keys["sale_date"]) & same_store,
        "left_semi",
    )


def _delete_cleaned_lines(
    warehouse: Warehouse,
    quarantined: DataFrame,
    remaining: DataFrame,
    days: Days,
    load_id: str,
) -> int:
    """Delete the quarantined lines from the cleaned sales table and return the number deleted.

    Cleaned lines have no batch ID, so they are matched by value, keeping as many duplicates as remain in staging.
    Merged lines are matched by key and import time, and reverted to their previous version.
    """
    table = warehouse.sales
    line_struct = F.struct(*schemas.SALE).alias("line")
    to_delete = with_clean_amounts(quarantined).select(line_struct)
    staged_duplicates = (
        with_clean_amounts(remaining)
        .select(line_struct)
        .join(to_delete, "line", "left_semi")
    )
    allowed_counts = materialize(
        staged_duplicates.groupBy("line").agg(F.count("*").alias("allowed"))
    )
    day_has_duplicates = on_days(
        "sale_date", table.days_of(allowed_counts.select("line.*"))
    )

    quarantined_versions = quarantined.select(
        *LINE_KEY, F.col("imported_at").alias("etl_updated_at")
    )
    merged = table.read(days).filter(F.col("etl_source") == MERGE_FLOW)
    reverted_versions = materialize(
        merged.select(*quarantined_versions.columns).join(
            quarantined_versions, quarantined_versions.columns, "left_semi"
        )
    )
    restored_versions = _find_versions_to_restore(warehouse, reverted_versions, load_id)
    days = {*days, *table.days_of(restored_versions)}
    retained_metrics = Observation()

    def apply_rollback(target: DataFrame) -> DataFrame:
        lines = target.join(
            reverted_versions, reverted_versions.columns, "left_anti"
        ).select("*", line_struct)
        duplicate_rank = F.row_number().over(
            Window.partitionBy("line").orderBy("etl_created_at")
        )
        retained_duplicates = (
            lookup(lines.filter(day_has_duplicates), allowed_counts, ["line"])
            .withColumn("copy", duplicate_rank)
            .filter("copy <= allowed")
        )
        retained = lines.join(to_delete, "line", "left_anti").unionByName(
            retained_duplicates.select(*lines.columns)
        )
        return (
            retained.drop("line")
            .observe(retained_metrics, F.count("*").alias("lines"))
            .unionByName(restored_versions)
        )

    count_before = table.read(days).count()
    table.rewrite(apply_rollback, days, shrinks=True)
    return count_before - retained_metrics.get["lines"]


def _find_versions_to_restore(
    warehouse: Warehouse, reverted_versions: DataFrame, load_id: str
) -> DataFrame:
    """Return the latest staged version of each reverted key, unless a reload has already restored it."""
    table, join_keys = warehouse.sales, list(LINE_KEY)
    if reverted_versions.isEmpty():
        return table.rows_of([])
    staged_versions = (
        warehouse.staged_sales.read()
        .filter(all_not_null(*schemas.SALE))
        .join(reverted_versions, join_keys, "left_semi")
    )
    latest_versions = table.conform(
        versions_to_merge(materialize(with_key_counts(staged_versions)), load_id)
    )
    retained = table.read(table.days_of(latest_versions)).join(
        reverted_versions, reverted_versions.columns, "left_anti"
    )
    return materialize(latest_versions.join(retained, join_keys, "left_anti"))


def _recompute_mart_rows(
    warehouse: Warehouse,
    quarantined: DataFrame,
    remaining: DataFrame,
    products: DataFrame,
    days: Days,
    now: datetime,
) -> int:
    """Recompute the mart rows affected by quarantined lines, deleting those with no lines left. Never inserts."""
    affected_keys = prepare_sales_lines(quarantined).select(*STORE_DAY_KEY).distinct()
    metrics = daily_takings(remaining).join(
        daily_assortment(remaining, products), STORE_DAY_KEY
    )
    recomputed = materialize(
        warehouse.mart.conform(metrics).select(*STORE_DAY_KEY, *SALES_METRIC_COLUMNS)
    )
    published = (
        warehouse.mart.read(days)
        .join(affected_keys, STORE_DAY_KEY, "left_semi")
        .select(*recomputed.columns)
    )
    stale_keys = materialize(published.subtract(recomputed).select(*STORE_DAY_KEY))

    def apply_rollback(target: DataFrame) -> DataFrame:
        retained = target.join(
            stale_keys.join(recomputed, STORE_DAY_KEY, "left_anti"),
            STORE_DAY_KEY,
            "left_anti",
        )
        updates = recomputed.join(stale_keys, STORE_DAY_KEY, "left_semi").withColumn(
            "etl_updated_at", timestamp_literal(now)
        )
        return update(
            retained,
            updates,
            STORE_DAY_KEY,
            take(*SALES_METRIC_COLUMNS, "etl_updated_at"),
        )

    if count := stale_keys.count():
        warehouse.mart.rewrite(
            apply_rollback, distinct_days(stale_keys, "report_date"), shrinks=True
        )
    return count
