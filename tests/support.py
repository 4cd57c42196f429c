"""Test data builders and helpers for comparing results against reference SQL."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck import schemas
from raincheck.queries.definitions import build_sql_definition
from raincheck.sources.feeds import INPUT_SCHEMAS, Feeds
from raincheck.sources.literals import create_local_dataframe

DAY = date(2026, 4, 20)
NOW = datetime(2026, 4, 21, 12)

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _coerce_value(dtype: str, value: object) -> object:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp"):
        return (
            parse_timestamp(value)
            if dtype == "timestamp"
            else date.fromisoformat(value)
        )
    return value


def _build_records(
    schema: schemas.Schema, rows: Iterable[Mapping | Sequence]
) -> list[dict]:
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    )
    return [
        {name: _coerce_value(dtype, row.get(name)) for name, dtype in schema.items()}
        for row in row_dicts
    ]


def create_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing values become null; dates and decimals may be strings."""
    return create_local_dataframe(
        spark,
        schema,
        [tuple(record.values()) for record in _build_records(schema, rows)],
    )


def create_feeds(spark: SparkSession, **tables: list) -> Feeds:
    """Create Feeds from the given rows. The stores and products tables default to store 1 and product 1."""
    tables = {"stores": [make_store(1)], "products": [make_product(1)]} | tables
    return Feeds(
        lambda name: create_df(spark, INPUT_SCHEMAS[name], tables.get(name, []))
    )


def write_inputs(data_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        spark_schema = StructType.fromDDL(
            schemas.to_ddl(schema).replace("` timestamp", "` timestamp_ntz")
        )
        table = pa.Table.from_pylist(
            _build_records(schema, tables.get(name, [])), to_arrow_schema(spark_schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_receipt_line(**overrides: object) -> dict:
    defaults = {
        "transaction_id": "T1",
        "store_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": 10,
        "transaction_date": "2026-04-20 10:00",
        "imported_at": "2026-04-20 23:00",
    }
    return defaults | overrides


def make_store(store_id: int, **overrides: object) -> dict:
    defaults = {
        "store_name": f"Store {store_id}",
        "city_id": 1,
        "city_name": "Northam",
        "is_active": True,
    }
    return {"store_id": store_id} | defaults | overrides


def make_product(product_id: int, category: str = "Bread", **overrides: object) -> dict:
    defaults = {
        "product_name": f"Product {product_id}",
        "category": category,
        "base_price": 10,
        "is_active": True,
    }
    return {"product_id": product_id} | defaults | overrides


def make_weather_json(
    temp: object = 5,
    sky: str | None = "Clear",
    humidity: object = 60,
    **overrides: object,
) -> str:
    defaults = {
        "name": "Northam",
        "weather": [{"main": sky, "description": "ясно"}],
        "main": {"temp": temp, "humidity": humidity, "pressure": 1000},
        "wind": {"speed": 2.5},
    }
    return json.dumps(defaults | overrides, ensure_ascii=False)


def make_weather_payload(
    ingestion_id: int,
    when: str = "2026-04-20 09:00",
    raw_json: str | None = None,
    **overrides: object,
) -> dict:
    defaults = {
        "city_name": "Northam",
        "extraction_timestamp": when,
        "ingested_at": when,
    }
    return (
        {
            "ingestion_id": ingestion_id,
            "raw_json": make_weather_json() if raw_json is None else raw_json,
        }
        | defaults
        | overrides
    )


def make_api_response(
    body: str | None = None,
    status: int | None = 200,
    when: str | None = "2026-04-20 09:00",
    **overrides,
) -> dict:
    return {
        "replied_at": when and parse_timestamp(when),
        "http_status": status,
        "retry_after_s": None,
        "body_text": body,
    } | overrides


def make_api_call(
    request_id: int, responses: list | None, endpoint: str = "city", **overrides: object
) -> dict:
    defaults = {
        "endpoint": endpoint,
        "city_requested": "Northam",
        "requested_at": "2026-04-20 08:59",
        "replies": responses,
    }
    return {"request_id": request_id} | defaults | overrides


def make_log_event(
    log_id: int, when: str | datetime, status: str = "FAILED", **overrides: object
) -> dict:
    defaults = {
        "dag_id": "flow",
        "task_id": "task",
        "execution_date": "2026-04-20 00:00",
        "status": status,
    }
    return {"log_id": log_id, "log_timestamp": when} | defaults | overrides


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Return a nulls-first sort key that ignores float values, so rounding errors cannot reorder rows."""
    return tuple(
        (value is not None, 0 if isinstance(value, float) or value is None else value)
        for value in row
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, converting timestamps to naive UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return [
        tuple(map(_to_naive_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(df, *columns), key=_row_sort_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def with_read_counter(lines_df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the receipt lines unchanged, incrementing ``read_counter`` each time a row is read."""

    def count_read(_):
        read_counter.add(1)
        return True

    return lines_df.where(F.udf(count_read, "boolean")("quantity"))


def get_data_file_mtimes(data_dir: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under ``data_dir`` to its modification time in nanoseconds."""
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns
        for path in Path(data_dir).rglob("part-*")
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the reference SQL query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_sql_definition(query_name))
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_rows(result_df), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
