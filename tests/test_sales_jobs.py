from dataclasses import replace

import pytest

from raincheck import schemas
from raincheck.jobs import dimensions
from raincheck.jobs.audit import append_events
from raincheck.operators.constraints import ConstraintViolation
from raincheck.plans import price_history
from raincheck.sources.scratch import materialize
from raincheck.sources.table import Table
from tests.support import (
    NOW,
    parse_timestamp,
    get_data_file_mtimes,
    make_log_event,
    create_feeds,
    create_df,
    make_receipt_line,
    make_product,
    collect_sorted_rows,
    make_store,
    values,
)

EARLIER = "2026-04-19 10:00"


def lines(spark, *rows):
    return create_df(spark, schemas.RECEIPT_LINES, rows)


def test_sales_are_attributed_to_effective_price_version(spark):
    changes = enumerate(
        [
            ("18 00:00", 10),
            ("19 10:00", 9),
            ("19 10:00", 12),
            ("20 11:00", None),
            ("21 00:00", None),
        ]
    )
    updates = [
        make_product(1, base_price=price, update_id=n, received_at=f"2026-04-{time}")
        for n, (time, price) in changes
    ]
    sales_lines = [
        make_receipt_line(transaction_date="2026-04-19 09:59:59.999999"),
        make_receipt_line(transaction_date=EARLIER),
        make_receipt_line(quantity=2),
    ]
    feeds = create_feeds(
        spark, receipt_lines=[*sales_lines, make_receipt_line(product_id=7)]
    )
    versions_df = price_history.product_versions(
        feeds.products, create_df(spark, schemas.PRODUCT_UPDATES, updates)
    )
    assert collect_sorted_rows(
        price_history.with_sales(versions_df, feeds.lines),
        "version_no",
        "valid_to",
        "units",
        "list_sales",
    ) == [
        (1, parse_timestamp(EARLIER), 1, 10),
        (2, parse_timestamp("2026-04-20 11:00"), 3, 36),
        (3, None, 0, None),
    ]


def test_store_upsert_defaults_is_active_to_true_and_is_idempotent(spark, warehouse):
    changes = [
        make_store(1, city_id=5),
        make_store(1, city_id=6, store_name="Renamed"),
        make_store(2, store_type="kiosk", city_id=None),
    ]
    updates = [
        change | {"update_id": n, "received_at": NOW}
        for n, change in enumerate(changes)
    ]
    for _ in range(2):
        dimensions.upsert_stores(
            warehouse,
            create_df(spark, schemas.STORE_UPDATES, updates).drop("is_active"),
        )
    assert collect_sorted_rows(
        warehouse.stores.read(), "store_id", "store_name", "city_id", "is_active"
    ) == [(1, "Renamed", 5, True)]
    assert values(warehouse.rejected_stores.read(), "reason") == [
        "null_city_id,unknown_store_type"
    ]


def test_seeding_does_not_overwrite_updates(spark, warehouse):
    dimensions.seed_dimensions(warehouse, create_feeds(spark))
    update = make_product(1, "Cakes", base_price=None, is_active=False) | {
        "update_id": 1,
        "received_at": NOW,
    }
    dimensions.upsert_products(
        warehouse, create_df(spark, schemas.PRODUCT_UPDATES, [update])
    )
    dimensions.seed_dimensions(warehouse, create_feeds(spark))
    assert collect_sorted_rows(
        warehouse.products.read(), "category", "base_price", "is_active"
    ) == [("Cakes", None, True)]


def test_audit_log_is_append_only(spark, warehouse):
    events = [
        make_log_event(1, NOW),
        make_log_event(2, NOW),
        make_log_event(3, NOW, "failed"),
    ]
    append_events(warehouse, create_df(spark, schemas.ETL_LOG, events[:1]))
    mtimes_before = get_data_file_mtimes(warehouse.audit_log.path)
    append_events(warehouse, create_df(spark, schemas.ETL_LOG, events))
    assert (
        mtimes_before.items() < get_data_file_mtimes(warehouse.audit_log.path).items()
    )
    assert values(warehouse.audit_log.read(), "log_id") == [1, 2]
    assert collect_sorted_rows(
        warehouse.rejected_events.read(), "log_id", "reason"
    ) == [(3, "unknown_status")]
