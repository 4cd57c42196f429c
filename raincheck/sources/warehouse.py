"""Warehouse table definitions, organised in layers under one root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from raincheck import schemas
from raincheck.schemas import MONEY, READING, select_fields
from raincheck.session import configure
from raincheck.sources.feeds import Feeds
from raincheck.sources.scratch import new_scratch_path
from raincheck.sources.table import Days, TableLayout, Table

_REASON_FIELD = {"reason": "string"}
_LOAD_ID_FIELD = {"load_id": "string"}
_PLAN_DATE_FIELD = {"plan_date": "date"}
_SALE_DATE_DEFAULT = {"sale_date": "to_date(transaction_date)"}
# Identify payloads by digest so that replays can be detected without reading the stored JSON.
_DIGEST_FIELD = {"payload_digest": "string"}
_DIGEST_DEFAULT = {"payload_digest": "sha2(raw_json, 256)"}


class _TableDescriptor(TableLayout):
    """A table layout that resolves to a ``Table`` when accessed on a ``Warehouse`` instance."""

    def __get__(self, warehouse: Warehouse | None, owner: type) -> Table | TableLayout:
        return (
            self if warehouse is None else Table(warehouse.spark, warehouse.root, self)
        )


class Warehouse:
    """The tables under ``root``, a path on any file system accessible to the whole cluster."""

    # Staging: raw data as ingested.
    staged_sales = _TableDescriptor(
        "staging/sales",
        schemas.RECEIPT_LINES | {"line_no": "bigint", "sale_date": "date"},
        partition_by=("sale_date",),
        sort_by=("store_id",),
        defaults=_SALE_DATE_DEFAULT,
    )
    extracted_sales = _TableDescriptor(
        "staging/sales_extract",
        schemas.RECEIPT_LINES | {"sale_date": "date"},
        partition_by=("sale_date",),
        defaults=_SALE_DATE_DEFAULT,
    )
    validated_sales = _TableDescriptor(
        "staging/sales_valid", schemas.RECEIPT_LINES | _LOAD_ID_FIELD, ("load_id",)
    )
    weather_answers = _TableDescriptor(
        "staging/weather_answers",
        schemas.WEATHER_RESPONSES | {"request_date": "date"},
        partition_by=("request_date",),
        defaults={"request_date": "to_date(requested_at)"},
    )
    staged_weather = _TableDescriptor(
        "staging/weather_raw",
        schemas.WEATHER_RAW
        | schemas.READINGS
        | _DIGEST_FIELD
        | {"extraction_date": "date"},
        partition_by=("extraction_date",),
        keys=("ingestion_id", "city_name", "extraction_timestamp"),
        sort_by=("city_name", "extraction_timestamp"),
        defaults=_DIGEST_DEFAULT | {"extraction_date": "to_date(extraction_timestamp)"},
    )

    # Operational data store: cleaned fact and dimension tables.
    sales = _TableDescriptor(
        "ods/sales",
        schemas.CLEAN_SALES | {"etl_updated_at": "timestamp", "sale_date": "date"},
        partition_by=("sale_date",),
        keys=("transaction_id", "store_id", "product_id"),
        sort_by=("store_id",),
        defaults=_SALE_DATE_DEFAULT | {"etl_updated_at": "etl_created_at"},
    )
    line_days = _TableDescriptor(
        "index/line_days",
        {"key_hash": "bigint", "sale_date": "date", "bucket": "int"},
        partition_by=("bucket",),
        sort_by=("key_hash",),
    )
    indexed_days = _TableDescriptor(
        "index/indexed_days", {"sale_date": "date", "version": "string"}
    )
    stores = _TableDescriptor("ods/stores", schemas.STORES, keys=("store_id",))
    products = _TableDescriptor("ods/products", schemas.PRODUCTS, keys=("product_id",))
    city_aliases = _TableDescriptor(
        "ods/city_aliases", schemas.CITY_ALIASES, keys=("alias_name",)
    )
    weather_daily = _TableDescriptor(
        "ods/weather_daily",
        schemas.WEATHER_DAILY
        | {
            "total_precipitation": "decimal(20,2)",
            "forecast_slots": "bigint",
            "etl_created_at": "timestamp",
        },
        partition_by=("date",),
        keys=("date", "city_name"),
        sort_by=("city_name",),
        defaults={"total_precipitation": "0", "forecast_slots": "0"},
    )

    # Data mart: tables for reports and dashboards.
    mart = _TableDescriptor(
        "mart/daily_sales_weather",
        schemas.MART | schemas.ROW_HISTORY,
        partition_by=("report_date",),
        keys=("report_date", "store_id"),
        sort_by=("store_id",),
    )
    city_day_sketches = _TableDescriptor(
        "mart/city_day_sketches",
        {
            "city_name": "string",
            "line_count": "bigint",
            "transactions": "binary",
            "products": "binary",
            "report_date": "date",
        },
        partition_by=("report_date",),
    )

    # Quarantine: rejected rows and the validation rules they failed.
    rejected_sales = _TableDescriptor(
        "quarantine/sales",
        schemas.RECEIPT_LINES | _REASON_FIELD | _LOAD_ID_FIELD,
        ("load_id",),
    )
    withdrawn_sales = _TableDescriptor(
        "quarantine/withdrawn_sales",
        schemas.RECEIPT_LINES | {"line_no": "bigint", "sale_date": "date"},
    )
    rejected_records = _TableDescriptor(
        "quarantine/till_records",
        schemas.SALES_CSV_LINES | _REASON_FIELD,
        keys=("source_file", "line_no"),
    )
    rejected_weather = _TableDescriptor(
        "quarantine/weather_raw",
        schemas.WEATHER_RAW
        | _REASON_FIELD
        | _DIGEST_FIELD
        | {"extraction_month": "date"},
        partition_by=("extraction_month",),
        keys=("ingestion_id", "extraction_timestamp", "payload_digest"),
        defaults=_DIGEST_DEFAULT
        | {"extraction_month": "trunc(extraction_timestamp, 'month')"},
    )
    rejected_stores = _TableDescriptor(
        "quarantine/store_updates",
        schemas.STORE_UPDATES | _REASON_FIELD,
        keys=("update_id",),
    )
    rejected_products = _TableDescriptor(
        "quarantine/product_updates",
        schemas.PRODUCT_UPDATES | _REASON_FIELD,
        keys=("update_id",),
    )
    rejected_events = _TableDescriptor(
        "quarantine/etl_log", schemas.ETL_LOG | _REASON_FIELD, keys=("log_id",)
    )

    # Audit: run history and data quality results. Rerunning a load overwrites its records.
    audit_log = _TableDescriptor(
        "audit/etl_execution_log",
        schemas.ETL_LOG
        | {"rows_affected": "bigint", "run_id": "string", "log_date": "date"},
        partition_by=("log_date",),
        keys=("log_id",),
        defaults={"log_date": "to_date(log_timestamp)"},
    )
    check_results = _TableDescriptor(
        "audit/check_results",
        schemas.CHECK_RESULT
        | {"dag_id": "string", "day": "date", "checked_at": "timestamp"}
        | _LOAD_ID_FIELD,
        partition_by=("load_id",),
    )
    sql_check_results = _TableDescriptor(
        "audit/sql_check_results",
        {
            "task_id": "string",
            "comparison_operator": "string",
            "actual_value": "double",
            "second_value": "double",
            "check_passed": "boolean",
            "actual_text": "string",
            "expected_text": "string",
            "tolerance": "double",
            "sql": "string",
            "fail_on_error": "boolean",
            "checked_at": "timestamp",
        }
        | _LOAD_ID_FIELD,
        partition_by=("load_id",),
    )
    mart_refreshes = _TableDescriptor(
        "audit/mart_refreshes",
        {"table_name": "string", "rows_affected": "bigint", "refreshed_at": "timestamp"}
        | _LOAD_ID_FIELD,
        partition_by=("load_id",),
    )
    refresh_tallies = _TableDescriptor(
        "audit/refresh_tallies",
        {"feed": "string", "day": "date", "row_count": "bigint", "arrivals": "bigint"}
        | _LOAD_ID_FIELD,
        partition_by=("load_id",),
    )
    purged_days = _TableDescriptor(
        "audit/purged_days", {"date": "date"}, keys=("date",)
    )
    day_verdicts = _TableDescriptor(
        "audit/day_verdicts",
        {
            "report_date": "date",
            "line_count": "bigint",
            "null_store_ids": "bigint",
            "future_transactions": "bigint",
            "published": "boolean",
            "checked_at": "timestamp",
        },
        keys=("report_date",),
    )
    backfilled_days = _TableDescriptor(
        "audit/backfilled_days",
        {"report_date": "date", "published": "boolean", "checked_at": "timestamp"},
    )

    # Streaming outputs. ``batch`` is the ID of the micro-batch that wrote the row.
    live_sales = _TableDescriptor(
        "live/sales",
        schemas.CLEAN_SALES | {"sale_date": "date"},
        ("sale_date",),
        defaults=_SALE_DATE_DEFAULT,
    )
    live_rejected_sales = _TableDescriptor(
        "live/rejected_sales", schemas.RECEIPT_LINES | _REASON_FIELD
    )
    hourly_sales_weather = _TableDescriptor(
        "live/hourly_sales_weather",
        {
            "city_name": "string",
            "hour_start": "timestamp",
            "line_count": "bigint",
            "total_sales": MONEY,
            "min_temperature": READING,
            "max_temperature": READING,
            "batch": "bigint",
            "day": "date",
        },
        partition_by=("day",),
        keys=("city_name", "hour_start"),
        defaults={"day": "to_date(hour_start)"},
    )
    failure_alerts = _TableDescriptor(
        "live/failure_alerts",
        {
            "dag_id": "string",
            "window_start": "timestamp",
            "window_end": "timestamp",
            "failure_count": "bigint",
            "last_failure_at": "timestamp",
            "batch": "bigint",
            "day": "date",
        },
        partition_by=("day",),
        keys=("dag_id", "window_start"),
        defaults={"day": "to_date(window_start)"},
    )
    silences = _TableDescriptor(
        "live/silences",
        {"dag_id": "string"}
        | dict.fromkeys(("silent_since", "alert_at", "resumed_at"), "timestamp")
        | {"day": "date"},
        partition_by=("day",),
        defaults={"day": "to_date(silent_since)"},
    )

    # Streaming state. Late data is never dropped, so state is partitioned by date on disk, not held in memory.
    seen_observations = _TableDescriptor(
        "state/observations",
        select_fields(schemas.WEATHER_RAW, "city_name", "extraction_timestamp")
        | schemas.READINGS
        | _DIGEST_FIELD
        | {"extraction_date": "date"},
        partition_by=("extraction_date",),
        keys=("city_name", "extraction_timestamp", "payload_digest"),
        defaults=_DIGEST_DEFAULT | {"extraction_date": "to_date(extraction_timestamp)"},
    )
    counted_keys = _TableDescriptor(
        "state/counted_keys",
        select_fields(schemas.SALE, "store_id", "transaction_id", "product_id")
        | {"batch": "bigint", "report_date": "date"},
        partition_by=("report_date",),
        sort_by=("store_id",),
    )
    running_sales = _TableDescriptor(
        "state/running_sales",
        {
            "store_id": "bigint",
            "total_sales": MONEY,
            "priced_lines": "bigint",
            "total_transactions": "bigint",
            "unique_products_sold": "bigint",
            "category_sales": f"map<string, {MONEY}>",
            "batch": "bigint",
            "report_date": "date",
        },
        partition_by=("report_date",),
        keys=("report_date", "store_id"),
    )
    activity_spans = _TableDescriptor(
        "state/activity_spans",
        {
            "dag_id": "string",
            "first_at": "timestamp",
            "last_at": "timestamp",
            "day": "date",
        },
        partition_by=("day",),
        defaults={"day": "to_date(first_at)"},
    )
    silence_clock = _TableDescriptor("state/silence_clock", {"checked_at": "timestamp"})

    # Fitted models and their scores.
    model_scores = _TableDescriptor(
        "models/scores",
        {"metric": "string", "value": "double", "model": "string"},
        ("model",),
    )
    sales_factors = _TableDescriptor(
        "models/sales_factors",
        {"kind": "string", "value": "string", "factor": "double"},
    )
    sales_weights = _TableDescriptor(
        "models/sales_weights", {"feature": "string", "weight": "double"}
    )
    store_levels = _TableDescriptor(
        "models/store_levels",
        {
            "store_id": "bigint",
            "baseline_sales": "double",
            "level": "double",
            "usual_warmth": "double",
            "warmth_slope": "double",
        },
    )
    category_weights = _TableDescriptor(
        "models/category_weights",
        {
            "category": "string",
            "baseline_share": "double",
            "intercept": "double",
            "weights": "array<double>",
        },
    )
    city_tastes = _TableDescriptor(
        "models/city_tastes",
        {"city_name": "string", "category": "string", "taste": "double"},
    )
    usual_demand = _TableDescriptor(
        "models/usual_demand",
        {"city_name": "string", "category": "string", "usual_demand": "double"},
    )
    demand_weights = _TableDescriptor(
        "models/demand_weights",
        {"category": "string", "weights": "array<double>"} | _PLAN_DATE_FIELD,
        ("plan_date",),
    )
    demand_levels = _TableDescriptor(
        "models/demand_levels",
        {"store_id": "bigint", "category": "string"}
        | dict.fromkeys(("level", "typical_units", "mean_units"), "double")
        | _PLAN_DATE_FIELD,
        partition_by=("plan_date",),
    )
    product_shares = _TableDescriptor(
        "models/product_shares",
        {
            "store_id": "bigint",
            "product_id": "bigint",
            "category": "string",
            "share": "double",
        }
        | _PLAN_DATE_FIELD,
        partition_by=("plan_date",),
    )
    segment_centres = _TableDescriptor(
        "models/segment_centres",
        {"segment": "int", "category": "string", "share": "double"},
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.lake = f"{self.root}/lake"
        self.exports = f"{self.root}/exports"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory, for dry runs and replays."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept under the root so that it moves with the output tables."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def feeds(self, days: Days = None) -> Feeds:
        """Expose the dimension and staging tables as job inputs, optionally limiting staging data to ``days``."""
        readers = {
            "receipt_lines": lambda: self.staged_sales.read(days),
            "weather_raw": lambda: self.staged_weather.read(days),
            "stores": self.stores.read,
            "products": self.products.read,
            "city_aliases": self.city_aliases.read,
        }
        return Feeds(lambda name: readers[name](), self.feeds if days is None else None)
