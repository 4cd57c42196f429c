import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from raincheck.functions import dates, labels, statistics
from raincheck.functions.amounts import clip_negative, line_amount
from raincheck.functions.json_text import is_json, is_json_object, append_json_field
from raincheck.schemas import SALE, select_fields
from tests.support import parse_timestamp, create_df, collect_rows


def evaluate_expression(spark, schema, inputs, expression):
    return [
        value
        for (value,) in collect_rows(
            create_df(spark, schema, inputs).select(expression.alias("value"))
        )
    ]


def test_clip_negative_preserves_nulls(spark):
    inputs = [(5,), (-2,), (10,), (-1,), (None,)]
    assert evaluate_expression(
        spark, {"quantity": "int"}, inputs, clip_negative("quantity")
    ) == [5, 0, 10, 0, None]


def test_line_amounts(spark):
    inputs = [
        (2, 45),
        (3, 120),
        (-1, 89),
        (-3, -120),
        (10000, 100000),
        (None, -5),
        (-5, None),
    ]
    amounts = evaluate_expression(
        spark, select_fields(SALE, "quantity", "unit_price"), inputs, line_amount()
    )
    assert amounts == [90, 360, 0, 0, 10**9, None, None]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = [
        (
            Decimal(rng.randint(-(10**12), 10**12)) / 100,
            rng.choice([1, 2, 8, 999, 10**9]),
        )
        for _ in range(300)
    ]
    pairs += [
        (Decimal(sign * 10**13) / 100, 2 * 10**13 + offset)
        for sign in (1, -1)
        for offset in (0, 1)
    ]
    with localcontext(prec=60):
        expected = [
            (total / count).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
            for total, count in pairs
        ]
    ratio = statistics.rounded_ratio(F.col("total"), F.col("count"), places)
    actual = evaluate_expression(
        spark, {"total": "decimal(38,2)", "count": "bigint"}, [*pairs, (1, 0)], ratio
    )
    assert actual == [*expected, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (9, None), (None, 0)], 1.0),
        ([(n, 0.1) for n in range(50)] + [(None, 7)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_uses_complete_pairs_and_is_null_for_constants(
    spark, pairs, expected
):
    correlation = statistics.correlation(F.col("x"), F.col("y"))
    assert evaluate_expression(
        spark, dict.fromkeys("xy", "decimal(5,2)"), pairs, correlation
    ) == [pytest.approx(expected)]


def test_correlation_label_thresholds_are_exclusive(spark):
    expected = {
        0.501: "Сильная положительная корреляция",
        0.5: "Умеренная положительная корреляция",
        0.2: "Слабая корреляция",
        None: "Слабая корреляция",
        -0.2: "Слабая корреляция",
        -0.5: "Умеренная отрицательная корреляция",
        -0.501: "Сильная отрицательная корреляция",
    }
    actual = evaluate_expression(
        spark,
        {"r": "double"},
        [(r,) for r in expected],
        labels.label_correlation_strength(F.col("r")),
    )
    assert actual == list(expected.values())


def test_stock_recommendation_uses_first_matching_rule(spark):
    expected = {
        (0.9, "Clear"): labels.STOCK_UP_WHEN_SUNNY,
        (0.3, "Clear"): labels.NO_CLEAR_CORRELATION,
        (-0.9, "Rain"): labels.ORDER_FEWER_PERISHABLES,
        (-0.3, "Rain"): labels.NO_CLEAR_CORRELATION,
        (-0.71, "Clear"): labels.FORECAST_WITH_WEATHER,
        (0.71, None): labels.FORECAST_WITH_WEATHER,
        (0.7, "Snow"): labels.NO_CLEAR_CORRELATION,
        (None, "Clear"): labels.NO_CLEAR_CORRELATION,
    }
    recommendation = labels.label_stock_recommendation(F.col("r"), F.col("sky"))
    assert evaluate_expression(
        spark, {"r": "double", "sky": "string"}, expected, recommendation
    ) == list(expected.values())


def test_near_average_label_includes_twenty_percent_boundaries(spark):
    label = labels.label_vs_average(F.col("sales"), F.lit(Decimal("100.00")), F.lit(4))
    actual = evaluate_expression(
        spark, {"sales": "decimal(30,2)"}, [("30.01",), (30,), (20,), ("19.99",)], label
    )
    assert actual == [
        labels.ABOVE_AVERAGE,
        labels.NEAR_AVERAGE,
        labels.NEAR_AVERAGE,
        labels.BELOW_AVERAGE,
    ]


def test_json_validation_is_strict(spark):
    valid = ["{}", ' {"a": 1, "a": 2}\n', "[1]", "5", '"x"', "null"]
    # Intentionally malformed, mostly in ways that Spark's built-in parsers accept.
    malformed = [
        "",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        '{},"b":1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "{",
        None,
    ]
    inputs = [(text,) for text in valid + malformed]
    schema = {"text": "string"}
    assert evaluate_expression(spark, schema, inputs, is_json(F.col("text"))) == [
        True
    ] * len(valid) + [False] * len(malformed)
    assert evaluate_expression(
        spark, schema, inputs[:4], is_json_object(F.col("text"))
    ) == [True, True, False, False]


def test_append_json_field_preserves_existing_fields_verbatim(spark):
    extended_json = append_json_field(
        F.col("text"),
        "extra",
        F.struct(F.lit("я").alias("a"), F.lit(None).cast("int").alias("b")),
    )
    empty_result, nested_result = evaluate_expression(
        spark,
        {"text": "string"},
        [(" { } \n",), ('{"x": 1.50, "y": {}}',)],
        extended_json,
    )
    assert json.loads(empty_result) == {"extra": {"a": "я", "b": None}}
    assert nested_result == '{"x": 1.50, "y": {}, "extra": {"a":"я","b":null}}'


def test_parses_iso_timestamps(spark):
    nine_am_utc = [
        "2026-04-20T09:00:00",
        "2026-04-20T09:00Z",
        "2026-04-20T12:00:00+03:00",
        "2026-04-20T07:30:00.000-0130",
    ]
    invalid = ["2026-02-30T09:00:00", "2026", "now", "20.04.2026 09:00", "", None]
    actual = evaluate_expression(
        spark,
        {"text": "string"},
        [(text,) for text in nine_am_utc + invalid],
        dates.from_iso_time(F.col("text")),
    )
    assert actual == [parse_timestamp("2026-04-20 09:00")] * len(nine_am_utc) + [
        None
    ] * len(invalid)


def test_trailing_periods_have_no_upper_bound(spark):
    days = [
        ("2025-12-31",),
        ("2026-01-01",),
        ("2026-01-20",),
        ("2026-01-21",),
        ("2027-01-01",),
    ]
    today = date(2026, 4, 21)
    assert (
        evaluate_expression(
            spark, {"d": "date"}, days, dates.in_trailing_days("d", today, 90)
        )
        == [False] * 3 + [True] * 2
    )
    assert (
        evaluate_expression(
            spark, {"d": "date"}, days, dates.in_trailing_months("d", today, 3)
        )
        == [False] + [True] * 4
    )
