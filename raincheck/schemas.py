"""Explicit schemas, defined as ordered mappings from column name to SQL type. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY = "decimal(30,2)"
LINE_MONEY = "decimal(20,2)"
READING = "decimal(5,2)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema containing only the named fields, in the order given."""
    return {name: schema[name] for name in names}


ROW_HISTORY = {"etl_created_at": "timestamp", "etl_updated_at": "timestamp"}

SALE = {
    "transaction_id": "string",
    "store_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "transaction_date": "timestamp",
}
RECEIPT_LINES = SALE | {
    "imported_at": "timestamp",
    "source_file": "string",
    "batch_id": "string",
}
CLEAN_SALES = SALE | {
    "total_amount": LINE_MONEY,
    "etl_created_at": "timestamp",
    "etl_source": "string",
    "etl_batch_id": "string",
}
SALES_CSV_LINES = {
    "source_file": "string",
    "line_no": "bigint",
    "line_text": "string",
    "received_at": "timestamp",
}

STORE = {
    "store_id": "bigint",
    "store_name": "string",
    "city_id": "bigint",
    "city_name": "string",
    "store_type": "string",
    "opening_date": "date",
    "is_active": "boolean",
}
PRODUCT = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "base_price": "decimal(10,2)",
    "is_active": "boolean",
}
STORES = STORE | ROW_HISTORY
PRODUCTS = PRODUCT | ROW_HISTORY
STORE_UPDATES = {"update_id": "bigint"} | STORE | {"received_at": "timestamp"}
PRODUCT_UPDATES = {"update_id": "bigint"} | PRODUCT | {"received_at": "timestamp"}
CITY_ALIASES = {"alias_name": "string", "city_name": "string"}
STOCK_COUNTS = {
    "count_id": "bigint",
    "store_id": "bigint",
    "product_id": "bigint",
    "on_hand": "int",
    "pack_size": "int",
    "counted_at": "timestamp",
}

WEATHER_RAW = {
    "ingestion_id": "bigint",
    "city_name": "string",
    "raw_json": "string",
    "extraction_timestamp": "timestamp",
    "ingested_at": "timestamp",
}
READINGS = {
    "extracted_temperature": READING,
    "extracted_humidity": "int",
    "extracted_pressure": "int",
    "weather_main": "string",
    "weather_description": "string",
    "wind_speed": READING,
}
WEATHER_DAILY = {
    "date": "date",
    "city_name": "string",
    "avg_temperature": READING,
    "min_temperature": READING,
    "max_temperature": READING,
    "avg_humidity": "int",
    "avg_pressure": "int",
    "total_precipitation": "decimal(6,2)",
    "dominant_weather": "string",
    "measurements_count": "bigint",
}

WEATHER_REQUEST = {
    "request_id": "bigint",
    "endpoint": "string",
    "city_requested": "string",
    "lat": "double",
    "lon": "double",
    "cnt": "int",
    "requested_at": "timestamp",
}
REPLY = {
    "replied_at": "timestamp",
    "http_status": "int",
    "retry_after_s": "int",
    "body_text": "string",
}
WEATHER_CALLS = WEATHER_REQUEST | {"replies": f"array<struct<{to_ddl(REPLY)}>>"}
WEATHER_RESPONSES = WEATHER_REQUEST | {
    "attempts": "int",
    "replied_at": "timestamp",
    "body_text": "string",
}

MART_SALES = {
    "report_date": "date",
    "city_id": "bigint",
    "city_name": "string",
    "store_id": "bigint",
    "store_name": "string",
    "total_sales": MONEY,
    "total_transactions": "bigint",
    "avg_receipt": LINE_MONEY,
    "unique_products_sold": "bigint",
    "top_category": "string",
}
MART_WEATHER = {
    "avg_temperature_c": READING,
    "min_temperature_c": READING,
    "max_temperature_c": READING,
    "avg_humidity": "int",
    "precipitation_mm": "decimal(6,2)",
    "weather_condition": "string",
}
MART = MART_SALES | MART_WEATHER
DAILY_REPORT = select_fields(
    MART,
    "report_date",
    "city_name",
    "store_name",
    "total_sales",
    "total_transactions",
    "avg_receipt",
    "avg_temperature_c",
    "weather_condition",
)
CORRELATION_REPORT = select_fields(
    MART, "city_name", "store_name", "weather_condition"
) | {
    "avg_daily_sales_rub": MONEY,
    "avg_transactions": "double",
    "avg_temperature_c": "decimal(5,1)",
    "days_count": "bigint",
    "temp_sales_correlation": "double",
    "correlation_strength": "string",
    "recommendation": "string",
}
RANKING_REPORT = {
    "month": "date",
    **select_fields(MART, "store_id", "city_name", "store_name"),
    "monthly_sales_rub": MONEY,
    "monthly_transactions": "bigint",
    "avg_receipt_rub": LINE_MONEY,
    "city_rank": "int",
    "overall_rank": "int",
    "sales_change_mom": MONEY,
    "trend": "string",
    "vs_city_avg": "string",
    "pct_of_leader": "string",
    "avg_temp_c": "decimal(5,1)",
}

ETL_LOG = {
    "log_id": "bigint",
    "dag_id": "string",
    "task_id": "string",
    "execution_date": "timestamp",
    "status": "string",
    "rows_affected": "int",
    "error_message": "string",
    "log_timestamp": "timestamp",
}
CHECK_MEASUREMENTS = {
    "measurement_id": "bigint",
    "dag_id": "string",
    "check_name": "string",
    "measured_at": "timestamp",
    "actual_value": "decimal(18,2)",
    "comparison_operator": "string",
    "expected_value": "decimal(18,2)",
    "expected_upper": "decimal(18,2)",
    "tolerance": "decimal(18,2)",
    "fail_on_error": "boolean",
}
CHECK_RESULT = {
    "check_name": "string",
    "actual_value": "bigint",
    "expected_value": "bigint",
    "check_passed": "boolean",
}
