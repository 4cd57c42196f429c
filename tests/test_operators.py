"""Compare operators with brute-force implementations on random data with many ties and boundary cases."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from raincheck.operators import constraints, expectations, merge
from raincheck.operators.asof import asof_join
from raincheck.operators.projection import conform
from raincheck.operators.ranking import with_rank_and_group_stats
from raincheck.operators.running_totals import with_preceding_sum
from raincheck.operators.trailing import trailing_counts
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    create_df,
    collect_sorted_rows,
)

ROW_SCHEMA = {"key": "int", "changing": "string", "fixed": "string"}


def generate_timestamps(rng, count, start="1969-12-31 23:30"):
    """Return random whole-minute timestamps, around the epoch by default, with some offset by one microsecond."""
    return [
        parse_timestamp(start)
        + timedelta(minutes=rng.randrange(60), microseconds=rng.choice([-1, 0, 0, 1]))
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_rank(spark, seed):
    rng = random.Random(seed)
    rows = [
        (
            n,
            rng.choice("aab"),
            Decimal(rng.choice([0, 10**7, -(10**4)]) + rng.randrange(40)) / 100,
        )
        for n in range(400)
    ]
    df = create_df(
        spark, {"id": "int", "group": "string", "value": "decimal(30,2)"}, rows
    )
    expected = []
    for n, group, value in rows:
        group_values = [v for _, g, v in rows if g == group]
        expected.append(
            (
                n,
                1 + sum(v > value for v in group_values),
                len(group_values),
                sum(group_values),
                max(group_values),
            )
        )
    ranked_df = with_rank_and_group_stats(df, ["group"], "value")
    assert (
        collect_sorted_rows(
            ranked_df, "id", "rank", "group_size", "group_total", "group_best"
        )
        == expected
    )


def test_running_total(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["a", "a", None]), rng.choice([None, 1, 5])) for n in range(300)
    ]
    df = create_df(spark, {"id": "int", "group": "string", "value": "int"}, rows)
    position = F.col("id")
    totals_df = with_preceding_sum(
        df,
        "total",
        F.col("value"),
        group=F.col("group"),
        band=F.floor(position / 7),
        order=[position],
    )
    expected = [
        (n, sum(v or 0 for _, g, v in rows[:n] if g == group)) for n, group, _ in rows
    ]
    assert collect_sorted_rows(totals_df, "id", "total") == expected


@pytest.mark.parametrize("seed", range(3))
def test_trailing_counts(spark, seed):
    rng = random.Random(seed)
    window_duration = timedelta(minutes=5)
    events = [
        (rng.choice("aab"), time, rng.choice([None, *range(8)]))
        for time in generate_timestamps(rng, 250)
    ]
    expected = []
    for key, time in {(key, time) for key, time, _ in events}:
        window_values = [
            value
            for k, t, value in events
            if k == key and time - window_duration <= t <= time
        ]
        expected.append(
            (key, time, len(window_values), len(set(window_values) - {None}))
        )
    df = create_df(
        spark, {"key": "string", "time": "timestamp", "value": "int"}, events
    )
    assert_same_rows(
        collect_sorted_rows(
            trailing_counts(df, ["key"], "time", window_duration, distinct="value")
        ),
        expected,
    )


@pytest.mark.parametrize("seed", range(3))
def test_asof_join(spark, seed):
    rng = random.Random(seed)
    tolerance = timedelta(minutes=4)
    events = [
        (n, rng.choice(["a", "b", "c", None]), time)
        for n, time in enumerate([None, *generate_timestamps(rng, 400)])
    ]
    states = {
        (rng.choice("ab"), time): rng.choice([None, 1, 2])
        for time in generate_timestamps(rng, 25)
    }
    expected = []
    for n, key, time in events:
        candidates = [
            t for k, t in states if time and k == key and time - tolerance <= t <= time
        ]
        expected.append(
            (n, max(candidates), states[key, max(candidates)])
            if candidates
            else (n, None, None)
        )
    joined_df = asof_join(
        create_df(spark, {"id": "int", "key": "string", "time": "timestamp"}, events),
        create_df(
            spark,
            {"key": "string", "since": "timestamp", "value": "int"},
            [(*k, v) for k, v in states.items()],
        ),
        key="key",
        event_time="time",
        state_time="since",
        tolerance=tolerance,
    )
    assert collect_sorted_rows(joined_df, "id", "since", "value") == expected


def test_upsert_updates_only_listed_columns_and_allows_null_overwrite(spark):
    target_df = create_df(
        spark, ROW_SCHEMA, [(1, "old", "old"), (2, "old", "old"), (4, None, None)]
    )
    source_df = create_df(
        spark, ROW_SCHEMA, [(2, None, "new"), (3, "new", "new"), (4, "new", "new")]
    )
    updated_rows = [(1, "old", "old"), (2, None, "old"), (4, "new", None)]
    assert (
        collect_sorted_rows(
            merge.update(target_df, source_df, ["key"], merge.take("changing"))
        )
        == updated_rows
    )
    upserted_df = merge.upsert(target_df, source_df, ["key"], merge.take("changing"))
    assert collect_sorted_rows(upserted_df) == sorted(
        [*updated_rows, (3, "new", "new")]
    )


def test_conform_fills_missing_columns_but_not_explicit_nulls(spark):
    df = create_df(
        spark, {"surplus": "int", "b": "boolean", "a": "string"}, [(0, None, "7")]
    )
    schema = {"a": "bigint", "b": "boolean", "c": "boolean", "d": "date"}
    assert collect_sorted_rows(conform(df, schema, {"b": "true", "c": "true"})) == [
        (7, None, True, None)
    ]


def test_constraints_report_all_violations_and_allow_nulls(spark):
    rules = (
        constraints.not_negative("key")
        | constraints.max_length(changing=1)
        | constraints.one_of("fixed", ["a"])
    )
    checked_df = constraints.with_rejection_reason(
        create_df(
            spark, ROW_SCHEMA, [(None, None, None), (-1, "ab", "A"), (0, "🌧", "a")]
        ),
        rules,
    )
    assert collect_sorted_rows(checked_df, "key", "reason") == [
        (None, None),
        (-1, "negative_key,long_changing,unknown_fixed"),
        (0, None),
    ]
    with pytest.raises(
        constraints.ConstraintViolation, match=r"negative_key \(1 rows\)"
    ):
        constraints.require_valid(checked_df)


def test_expectations(spark):
    df = create_df(
        spark, ROW_SCHEMA, [(0, "a"), (5, "a"), (6, "a "), (None, None), (-1, None)]
    )
    checks = [
        expectations.expect_not_null("key"),
        expectations.expect_between("key", 0, 5),
        expectations.expect_unique("changing"),
        expectations.expect_unique("key"),
    ]
    assert collect_sorted_rows(expectations.evaluate(df, checks)) == [
        ("between", "key", 4, 2, False),
        ("not_null", "key", 5, 1, False),
        ("unique", "changing", 3, 2, False),
        ("unique", "key", 4, 0, True),
    ]
