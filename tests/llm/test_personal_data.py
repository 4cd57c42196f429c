"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest

from raincheck.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    scan_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_from_texts,
    generate_text,
)


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_pii_matches(text):
    (spans,) = scan_texts([text])
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_anchor_scan_matches_full_text_regex_search():
    rng = random.Random(7)
    fragments = [
        *"@@...++-  ()aZ_É😀٣",
        "0",
        "1.",
        "25",
        "255.",
        "256",
        "0007",
        "4111",
        "1111",
        "4111111111111111",
        "b.c",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(20_000)
    ]
    detected_kinds = set()
    for text, spans in zip(texts, scan_texts(texts)):
        valid_spans, invalid_spans = [], []
        for kind, (pattern, is_valid) in BASE_RULES.items():
            for match in re.finditer(pattern, text):
                (
                    valid_spans
                    if is_valid(match[0], re.findall("[0-9]", match[0]))
                    else invalid_spans
                ).append((kind, *match.span()))
        assert spans[: len(valid_spans)] == valid_spans
        for embedded_kind, start, end in spans[len(valid_spans) :]:
            (kind,) = (
                kind
                for kind, outer_start, outer_end in invalid_spans
                if embedded_kind == f"embedded_{kind}"
                and outer_start <= start < end <= outer_end
            )
            assert BASE_RULES[kind][1](
                text[start:end], re.findall("[0-9]", text[start:end])
            )
        detected_kinds.update(kind for kind, _, _ in spans)
    assert detected_kinds == {*BASE_RULES, "embedded_card", "embedded_phone"}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay 4111 1111 1111 1111 12/27", [("embedded_card", "4111 1111 1111 1111")]),
        (
            "+1 (555) 010-0000 10.20.30.40",
            [("ip", "10.20.30.40"), ("embedded_phone", "+1 (555) 010-0000")],
        ),
        (
            "+15550100000 4111111111111111",
            [("embedded_card", "4111111111111111"), ("embedded_phone", "+15550100000")],
        ),
        ("4111 1111 1111 1112 12/27, in 1998 1999 2000 2001 2002 2003", []),
    ],
)
def test_detects_pii_adjacent_to_other_numbers(text, expected):
    assert find_pii_matches(text) == expected


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "Write to kim [at] example [dot] org today",
            "masked_email",
            "kim [at] example [dot] org",
        ),
        ("<a href='TEL:555-0100'>", "contact_link", "555-0100"),
        ("see https://kim:hunter2@host/path", "url_credentials", "kim:hunter2"),
        ("at 12 Old Mill Road, north", "street_address", "12 Old Mill Road"),
        ("in der Musterstraße 7b wohnt", "street_address", "Musterstraße 7b"),
        ("au 4, rue de la Pluie", "street_address", "4, rue de la Pluie"),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("Account no. 0012-3456 is", "account", "0012-3456"),
        ("my SSN is 123-45-6789", "social_security", "123-45-6789"),
        ('auth_token = "00aa11bb22cc"', "secret", "00aa11bb22cc"),
    ],
)
def test_detects_additional_pii_kinds_from_keywords_and_uri_schemes(text, kind, value):
    assert find_pii_matches(text) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "meet @ noon, version 1.2.3, +5 degrees",
        "1.2.3.256 and 4111 1111 1111 1112",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "the account of 1999, a broad street, https://example.org:8080/a",
        "SSN 000-12-3456, password: ********, hotel: 5550100",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_matches(text) == []


@pytest.mark.parametrize(
    "piece", ["1", "1.", "a@", "+1 ", "a", "0.", "[at]", "token=", "http://a"]
)
def test_scans_repeated_anchors_in_linear_time(piece):
    assert len(find_pii_matches(piece * 100_000)) <= 25_000


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        "😀 a@10.0.0.1, +1 (555) 010-0000.",
        *EDGE_CASE_TEXTS,
        generate_text(1, 100),
    ]
    redacted_df = redact_personal_data(create_documents_from_texts(spark, texts))
    assert column(redacted_df, "text") == [
        "😀 [email], [phone].",
        *(text or "" for text in texts[1:]),
    ]
    first_doc_spans, *other_doc_spans = column(
        find_personal_data(create_documents_from_texts(spark, texts)), "spans"
    )
    assert [tuple(span.values()) for span in first_doc_spans] == [
        ("email", 2, 12),
        ("ip", 4, 12),
        ("phone", 14, 31),
    ]
    assert not any(other_doc_spans)
