"""Validation and upsert rules for the store and product dimension change feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.operators.constraints import (
    Rules,
    max_length,
    not_null,
    one_of,
    with_rejection_reason,
)
from raincheck.operators.merge import collapse_changes
from raincheck.operators.projection import conform

# Allowed values of ``store_type``.
STORE_TYPES = ("supermarket", "hypermarket", "convenience", "discount")


@dataclass(frozen=True)
class Dimension:
    """A dimension's key, change feed schema, validation rules and updatable columns."""

    key: str
    feed_schema: schemas.Schema
    rules: Callable[[], Rules]
    updatable: tuple[str, ...]

    def validate(self, updates: DataFrame) -> DataFrame:
        """Conform updates to the feed schema and add a rejection ``reason`` to invalid rows.

        ``is_active`` defaults to true if the column is missing.
        """
        return with_rejection_reason(
            conform(updates, self.feed_schema, {"is_active": "true"}), self.rules()
        )

    def net_changes(self, updates: DataFrame) -> DataFrame:
        """Collapse updates into one upsert per key, equivalent to applying them in arrival order."""
        timestamped = updates.withColumns(
            dict.fromkeys(schemas.ROW_HISTORY, F.col("received_at"))
        )
        order_by = ("received_at", "update_id")
        insert_only_cols = [
            name
            for name in timestamped.columns
            if name not in (self.key, *order_by, *self.updatable)
        ]
        return collapse_changes(
            timestamped,
            [self.key],
            order_by,
            first=insert_only_cols,
            last=self.updatable,
        )


def _store_rules() -> Rules:
    required = not_null("store_id", "store_name", "city_id", "city_name")
    return (
        required
        | max_length(store_name=100, city_name=50)
        | one_of("store_type", STORE_TYPES)
    )


def _product_rules() -> Rules:
    required = not_null("product_id", "product_name", "category")
    return required | max_length(product_name=200, category=100, subcategory=100)


STORES = Dimension(
    key="store_id",
    feed_schema=schemas.STORE_UPDATES,
    rules=_store_rules,
    updatable=("store_name", "city_name", "store_type", "etl_updated_at"),
)
PRODUCTS = Dimension(
    key="product_id",
    feed_schema=schemas.PRODUCT_UPDATES,
    rules=_product_rules,
    updatable=("product_name", "category", "base_price", "etl_updated_at"),
)
