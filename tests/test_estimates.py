"""Test approximate and iterative queries against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from raincheck import schemas
from raincheck.plans.baskets import frequent_baskets
from raincheck.queries import analytics
from raincheck.queries.definitions import build_sql_definition
from tests.support import (
    connect_duckdb,
    create_df,
    make_receipt_line,
    collect_sorted_rows,
)


@pytest.fixture(params=["mixed_data", "empty_data", "sample"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact_counts = connect_duckdb(data).sql("""
        SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, city_name,
               count(*), count(DISTINCT transaction_id), count(DISTINCT product_id)
        FROM receipt_lines JOIN stores USING (store_id)
        WHERE is_active AND transaction_date IS NOT NULL
        GROUP BY GROUPING SETS ((month, city_name), (month))
        ORDER BY 1, 2 NULLS FIRST
    """)
    for actual, expected in zip(
        collect_sorted_rows(analytics.approx_distinct_rollup(spark, data)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_approx_quantiles_are_receipt_totals_within_rank_tolerance(spark, data):
    totals_sql = f"SELECT store_id, list(receipt_total ORDER BY receipt_total) FROM ({build_sql_definition('receipt_totals')})"
    totals_by_store = dict(
        connect_duckdb(data).sql(totals_sql + " GROUP BY store_id").fetchall()
    )
    actual = collect_sorted_rows(analytics.approx_receipt_quantiles(spark, data))
    assert [row[:2] for row in actual] == sorted(
        (store_id, len(totals)) for store_id, totals in totals_by_store.items()
    )
    for store_id, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(totals_by_store[store_id], estimate) + 1,
                bisect_right(totals_by_store[store_id], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_frequent_itemsets_match_brute_force_with_oversized_receipt(spark):
    rng = random.Random(1)
    baskets = [rng.choices(range(8, 18), k=rng.randint(1, 9)) for _ in range(150)] + [
        [1, 2, 3, 4, 5, 6]
    ] * 8
    data = [
        make_receipt_line(transaction_id=f"T{n}", product_id=item)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    data += [
        make_receipt_line(transaction_id="giant", product_id=item)
        for item in range(1, 3000)
    ]
    data += [
        make_receipt_line(transaction_id="empty", product_id=None),
        make_receipt_line(transaction_id=None),
    ]
    baskets.append([*range(1, 7), *range(8, 18)])

    itemset_groups = (
        combinations(sorted(set(basket)), size)
        for basket in baskets
        for size in range(2, 8)
    )
    counts = Counter(itemset for group in itemset_groups for itemset in group)
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= math.ceil(0.05 * len(baskets))
    ]
    assert collect_sorted_rows(
        frequent_baskets(create_df(spark, schemas.SALE, data), min_support=0.05)
    ) == sorted(expected)
