"""Seeding and upserts for the store, product and city alias dimensions."""

from pyspark.sql import DataFrame

from raincheck.operators.constraints import filter_valid, filter_rejected
from raincheck.operators.merge import take
from raincheck.plans.dimensions import PRODUCTS, STORES, Dimension
from raincheck.sources.feeds import Feeds
from raincheck.sources.table import Table
from raincheck.sources.warehouse import Warehouse


def seed_dimensions(warehouse: Warehouse, feeds: Feeds) -> None:
    """Insert the stores, products and city aliases that are not yet in the warehouse."""
    warehouse.stores.append_new(feeds.stores)
    warehouse.products.append_new(feeds.products)
    warehouse.city_aliases.append_new(feeds.city_aliases)


def upsert_stores(warehouse: Warehouse, updates: DataFrame) -> None:
    """Insert new stores and update only the name, city name and type of existing ones."""
    _apply(STORES, updates, warehouse.stores, warehouse.rejected_stores)


def upsert_products(warehouse: Warehouse, updates: DataFrame) -> None:
    """Insert new products and update only the name, category and price of existing ones."""
    _apply(PRODUCTS, updates, warehouse.products, warehouse.rejected_products)


def _apply(
    dimension: Dimension, updates: DataFrame, table: Table, quarantine: Table
) -> None:
    validated = dimension.validate(updates)
    quarantine.append_new(filter_rejected(validated))
    table.upsert(
        dimension.net_changes(filter_valid(validated)),
        take(*dimension.updatable),
        grouped=True,
    )
