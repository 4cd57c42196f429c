"""Test field extraction against Python's JSON parser using intentionally corrupted documents."""

import json
import random

from raincheck.operators.json_fields import with_json_fields
from raincheck.plans.weather import READING_PATHS, READINGS_SCHEMA
from tests.support import make_weather_json, create_df, collect_sorted_rows

FRAGMENTS = [
    *'{}[],:"\\ \n0-.e',
    "null",
    "true",
    "{}",
    "[]",
    '""',
    '"x":',
    '"main":',
    "NaN",
    "'",
    "\t",
    "//",
]
OTHER_VALUES = [
    None,
    5,
    "",
    "text",
    True,
    [],
    {},
    [5],
    [[]],
    [None, {"main": "Rain"}],
    {"temp": {"main": 1}},
]


def generate_corrupted_json(rng):
    text = make_weather_json(temp=-1.25, extra={"note": ["a\\b", 1e3]})
    for _ in range(rng.randint(1, 2)):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(["", *FRAGMENTS])
            + text[start + rng.choice([0, 1, 1, 8, 30]) :]
        )
    return text


def mutate_json_structure(rng, node):
    if rng.random() < 0.15:
        return rng.choice(OTHER_VALUES)
    if isinstance(node, dict):
        return {
            key: mutate_json_structure(rng, node[key])
            for key in rng.sample(list(node), len(node))
        }
    return (
        [mutate_json_structure(rng, node[0]) for _ in range(rng.randint(1, 2))]
        if isinstance(node, list)
        else node
    )


def get_value_at_path(node, path):
    for segment in path:
        if isinstance(segment, int):
            node = (
                node[segment]
                if isinstance(node, list) and len(node) > segment
                else None
            )
        else:
            node = node.get(segment) if isinstance(node, dict) else None
    return node


def parse_field_value(expected, field_text):
    """Parse a field's text for comparison. Numbers that overflow a double are extracted as a quoted "Infinity"."""
    if field_text is None or expected is None or isinstance(expected, str):
        return field_text
    return (
        float(json.loads(field_text))
        if isinstance(expected, float)
        else json.loads(field_text)
    )


def test_validity_and_fields_match_strict_parser(spark):
    rng = random.Random(0)
    texts = {generate_corrupted_json(rng) for _ in range(20_000)}
    texts |= {
        json.dumps(mutate_json_structure(rng, json.loads(make_weather_json())))
        for _ in range(5_000)
    }
    documents_df = create_df(spark, {"text": "string"}, [(text,) for text in texts])
    extracted_df = with_json_fields(
        documents_df, "text", READINGS_SCHEMA, READING_PATHS
    )

    for text, actual_valid, *fields in collect_sorted_rows(
        extracted_df, "text", "valid_json", *READING_PATHS
    ):
        try:
            parsed, expected_valid = json.loads(text, parse_constant=int), True
        except ValueError:
            parsed, expected_valid = None, False
        assert actual_valid == expected_valid, text
        for field_text, path in zip(fields, READING_PATHS.values()):
            expected = get_value_at_path(parsed, path)
            assert parse_field_value(expected, field_text) == expected, text


def test_extraction_preserves_numeric_precision(spark):
    note = 'not a number: \\" 1.00000000000000000001'
    text = (
        make_weather_json(temp="T", sky="S")
        .replace('"T"', "-1.0049999999999999")
        .replace("S", note)
    )
    extracted_df = with_json_fields(
        create_df(spark, {"text": "string"}, [(text,)]),
        "text",
        READINGS_SCHEMA,
        READING_PATHS,
    )
    expected = ("-1.0049999999999999", "60", json.loads(f'"{note}"'))
    assert collect_sorted_rows(
        extracted_df, "extracted_temperature", "extracted_humidity", "weather_main"
    ) == [expected]
