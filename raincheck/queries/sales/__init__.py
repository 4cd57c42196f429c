"""Staging, cleaning and loading of receipt lines and their dimensions."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.amounts import sum_amounts
from raincheck.functions.dates import timestamp_literal
from raincheck.jobs import dimensions
from raincheck.operators.projection import union_by_name
from raincheck.plans import coverage, price_history, sales, till_records
from raincheck.queries.period import LAST_DAY, LAST_NIGHT, NOW, WEEK_AGO
from raincheck.sources import csv_files
from raincheck.sources.feeds import Feeds, read_input
from raincheck.sources.scratch import new_scratch_path
from raincheck.sources.warehouse import Warehouse


def sales_day_extract(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY
) -> DataFrame:
    """Extract the business columns of one day's staged receipt lines, as the nightly job does."""
    return Feeds.from_folder(spark, data_dir).on_days([day]).lines.select(*schemas.SALE)


def sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all receipt lines to CSV and read them back."""
    export_dir = new_scratch_path(spark, "sales-csv")
    csv_files.export_sales(read_input(spark, data_dir, "receipt_lines"), export_dir)
    return csv_files.read_sales(spark, export_dir)


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid updates into the store dimension and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.stores.append(read_input(spark, data_dir, "stores"))
    dimensions.upsert_stores(warehouse, read_input(spark, data_dir, "store_updates"))
    return warehouse.stores.read()


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid updates into the product dimension and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.products.append(read_input(spark, data_dir, "products"))
    dimensions.upsert_products(
        warehouse, read_input(spark, data_dir, "product_updates")
    )
    return warehouse.products.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a product's category and list price, with actual revenue and revenue at list price."""
    feeds = Feeds.from_folder(spark, data_dir)
    versions = price_history.product_versions(
        feeds.products, read_input(spark, data_dir, "product_updates")
    )
    return price_history.with_sales(versions, feeds.lines)
