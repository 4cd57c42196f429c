import pytest

from raincheck.jobs.quality import run_sql_suite, run_standard_suite
from raincheck.operators.checks import ChecksFailed, SqlCheck, run_sql_checks
from raincheck.queries.quality import rejection_reasons
from raincheck.plans.sales import with_clean_amounts
from tests.support import (
    DAY,
    NOW,
    make_log_event,
    create_feeds,
    make_receipt_line,
    make_weather_payload,
    make_product,
    collect_sorted_rows,
    make_store,
    write_inputs,
)

# Query, expected value, operator, tolerance, and whether the check passes.
CASES = [
    ("SELECT 5", 5, "EQ", None, True),
    ("SELECT 5", 5, "lt", None, False),
    ("SELECT 5", 5, "lte", None, True),
    ("SELECT 5", 5, "gt", 1, False),
    ("SELECT 5", 4.5, "gte", None, True),
    ("SELECT 5", [5, 5], "between", None, True),
    ("SELECT 6", (1, 5), "between", None, False),
    ("SELECT 1.1", 1, "eq", 0.1, True),
    ("SELECT 1.11", 1, "eq", 0.1, False),
    ("SELECT 'a'", "a", "eq", 1, True),
    ("SELECT true", True, "eq", None, True),
    ("SELECT TIMESTAMP'2026-04-20 10:00:00'", (DAY, NOW), "between", None, True),
    ("SELECT 0, 1000", (0, 1000), "eq", None, True),
    ("SELECT 0, 1001", (0, 1000), "eq", None, False),
    ("SELECT 1L, 'b'", (1.0, "c"), "lt", None, True),
    ("SELECT 0, CAST(NULL AS INT)", (0, 1), "lt", None, False),
    ("SELECT 0, 1", 0, "eq", None, False),
    ("SELECT '5'", 5, "eq", None, False),
    ("SELECT 5", "many", "lt", None, False),
    ("SELECT array(1)", 1, "gte", None, False),
    ("SELECT 5", None, "eq", None, False),
    ("SELECT NULL", 0, "eq", None, False),
    ("SELECT 0 WHERE false", 0, "eq", None, False),
    ("SELECT id FROM range(9) ORDER BY id DESC", 8, "eq", None, True),
]


def test_sql_checks_pass_or_fail_as_expected(spark):
    checks = [SqlCheck(repr(case[:4]), *case[:4]) for case in CASES]
    check_results = dict(
        collect_sorted_rows(run_sql_checks(spark, checks), "task_id", "check_passed")
    )
    assert check_results == {repr(case[:4]): case[4] for case in CASES}


def test_parameter_binding_prevents_sql_injection(spark):
    injection_payload = "x' OR '1' = '1"
    check = SqlCheck(
        "bound",
        "SELECT length(:text)",
        len(injection_payload),
        parameters={"text": injection_payload},
    )
    assert collect_sorted_rows(run_sql_checks(spark, [check]), "check_passed") == [
        (True,)
    ]


@pytest.mark.parametrize(
    ("expected", "operator"),
    [(1, "ne"), (1, "between"), ((1, 2, 3), "between"), ((1, None), "between")],
)
def test_rejects_malformed_checks(expected, operator):
    with pytest.raises(ValueError, match="bad"):
        SqlCheck("bad", "SELECT 1", expected, operator)


def test_sql_suite_persists_all_results_and_raises_only_for_fatal_checks(warehouse):
    checks = [
        SqlCheck("fatal", "SELECT 1", 0, tolerance=0.5),
        SqlCheck("advisory", "SELECT 2", 0, fail_on_error=False),
    ]
    with pytest.raises(ChecksFailed) as exc_info:
        run_sql_suite(warehouse, checks, NOW)
    assert exc_info.value.names == ["fatal"]
    assert collect_sorted_rows(
        warehouse.sql_check_results.read(),
        "task_id",
        "sql",
        "actual_text",
        "expected_text",
        "tolerance",
    ) == [
        ("advisory", "SELECT 2", "2", "0", None),
        ("fatal", "SELECT 1", "1", "0", 0.5),
    ]


def test_standard_suite_persists_all_results_before_raising(spark, warehouse):
    lines = [
        make_receipt_line(quantity=1000, unit_price=50),
        make_receipt_line(product_id=9),
        make_receipt_line(transaction_date="2027-01-01 00:00"),
    ]
    feeds = create_feeds(spark, receipt_lines=lines)
    for _ in range(2):
        with pytest.raises(
            ChecksFailed, match="failed: future_transactions, orphaned_product_records$"
        ):
            run_standard_suite(
                warehouse, with_clean_amounts(feeds.lines), feeds, DAY, NOW
            )
    assert (
        collect_sorted_rows(warehouse.check_results.read(), "day", "checked_at")
        == [(DAY, NOW)] * 8
    )


def test_rejection_reasons_are_counted_by_feed_and_rule(spark, tmp_path):
    update_metadata = {"update_id": 1, "received_at": NOW}
    data_dir = write_inputs(
        tmp_path,
        receipt_lines=[
            make_receipt_line(),
            make_receipt_line(store_id=None),
            make_receipt_line(store_id=None, quantity=None),
        ],
        store_updates=[make_store(1, store_type="kiosk") | update_metadata],
        product_updates=[make_product(1) | update_metadata],
        etl_log=[make_log_event(1, NOW), make_log_event(2, NOW, "DONE")],
        sales_csv_lines=[
            ("till.csv", line_number, text, NOW)
            for line_number, text in enumerate(["header", "a;b", None], start=1)
        ],
        weather_raw=[make_weather_payload(1), make_weather_payload(2, raw_json="{")],
    )
    assert collect_sorted_rows(rejection_reasons(spark, data_dir)) == [
        ("etl_log", "unknown_status", 1),
        ("receipt_lines", "null_quantity", 1),
        ("receipt_lines", "null_store_id", 2),
        ("sales_csv_lines", "malformed_record", 1),
        ("store_updates", "unknown_store_type", 1),
        ("weather_raw", "invalid_json", 1),
    ]
