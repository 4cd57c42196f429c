"""Readers for the input tables, using explicit schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import timestamp_literal, on_days
from raincheck.operators.projection import with_date
from raincheck.session import configure
from raincheck.sources.literals import create_local_dataframe

INPUT_SCHEMAS = {
    "receipt_lines": schemas.RECEIPT_LINES,
    "sales_csv_lines": schemas.SALES_CSV_LINES,
    "stores": schemas.STORES,
    "products": schemas.PRODUCTS,
    "store_updates": schemas.STORE_UPDATES,
    "product_updates": schemas.PRODUCT_UPDATES,
    "city_aliases": schemas.CITY_ALIASES,
    "weather_raw": schemas.WEATHER_RAW,
    "weather_calls": schemas.WEATHER_CALLS,
    "forecast_calls": schemas.WEATHER_CALLS,
    "stock_counts": schemas.STOCK_COUNTS,
    "etl_log": schemas.ETL_LOG,
    "check_measurements": schemas.CHECK_MEASUREMENTS,
}


def read_table(
    spark: SparkSession,
    paths: str | list[str],
    schema: schemas.Schema,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read files with an explicit schema, or return an empty DataFrame if there are no paths.

    Timestamps without a time zone are read as UTC.
    """
    if not paths:
        return create_local_dataframe(spark, schema)
    return (
        spark.read.schema(schemas.to_ddl(schema))
        .format(file_format)
        .options(**options)
        .load(paths)
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_table(
        configure(spark), f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name]
    )


@dataclass(frozen=True)
class Feeds:
    """Lazy access to the mart's five source tables, independent of where they are stored.

    Date-partitioned feeds provide ``open_days``, which avoids listing the files in other partitions.
    """

    open_table: Callable[[str], DataFrame]
    open_days: Callable[[Collection[date] | None], Feeds] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Feeds:
        """Create feeds from a directory of input tables."""
        return cls(lambda name: read_input(spark, data_dir, name))

    @property
    def lines(self) -> DataFrame:
        """Staged receipt lines, with their ``sale_date``."""
        return with_date(
            self.open_table("receipt_lines"), "sale_date", "transaction_date"
        )

    @property
    def weather_raw(self) -> DataFrame:
        """Weather payloads, with their ``extraction_date``."""
        return with_date(
            self.open_table("weather_raw"), "extraction_date", "extraction_timestamp"
        )

    @property
    def stores(self) -> DataFrame:
        """The store dimension."""
        return self.open_table("stores")

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.open_table("products")

    @property
    def city_aliases(self) -> DataFrame:
        """The lookup table that maps weather service city names to store city names."""
        return self.open_table("city_aliases")

    def on_days(self, days: Collection[date] | None) -> Feeds:
        """Filter sales and weather to the given days. ``None`` applies no filter."""
        feeds = self.open_days(days) if self.open_days else self
        return feeds._where(
            on_days("sale_date", days), on_days("extraction_date", days)
        )

    def since(self, start_date: date) -> Feeds:
        """Filter sales and weather to dates on or after ``start_date``."""
        return self._where(
            F.col("sale_date") >= start_date, F.col("extraction_date") >= start_date
        )

    def arrived_before(self, cutoff: datetime) -> Feeds:
        """Filter sales and weather to rows ingested before ``cutoff``, as a job run at that time saw them."""
        return self._where(
            F.col("imported_at") < timestamp_literal(cutoff),
            F.col("ingested_at") < timestamp_literal(cutoff),
        )

    def _where(self, sales_predicate: Column, weather_predicate: Column) -> Feeds:
        def open_table(name: str) -> DataFrame:
            if name == "receipt_lines":
                return self.lines.filter(sales_predicate)
            if name == "weather_raw":
                return self.weather_raw.filter(weather_predicate)
            return self.open_table(name)

        return Feeds(open_table)
