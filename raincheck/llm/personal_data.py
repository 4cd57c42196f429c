"""Detect and redact personal data (PII) by expanding anchor matches.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and keywords.
A small parser for each kind of PII then inspects only the context around an anchor, finds the
value's boundaries and validates it. Text without anchors is never parsed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from raincheck.llm.batches import with_computed_columns
from raincheck.llm.columns import text_or_empty

# Takes the text, the anchor's start and end offsets, and the minimum start offset for a match.
SpanExpander = Callable[[str, int, int, int], tuple[int, int] | None]

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"
_CONTEXT_CHARS = 100


class Parser(NamedTuple):
    """Detection rule for one kind of PII. Anchors must be lowercase and match A-Z case-insensitively.

    A match can include adjacent text, such as an expiry date after a card number, and then fail
    validation. ``embedded`` is a stricter pattern for finding the value inside such a match.
    """

    kind: str
    anchors: Sequence[str]
    expand: SpanExpander
    is_valid: Callable[[str], bool] = bool
    embedded: re.Pattern | None = None


def match_from_anchor(pattern: str, prefix_chars: str = "") -> SpanExpander:
    """Build an expander that scans left from the anchor over ``prefix_chars`` and matches ``pattern`` there."""
    regex = re.compile(pattern)

    def expand(
        text: str, start: int, end: int, min_start: int
    ) -> tuple[int, int] | None:
        while start > min_start and text[start - 1] in prefix_chars:
            start -= 1
        return match.span() if (match := regex.match(text, start)) else None

    return expand


def match_after_keyword(pattern: str) -> SpanExpander:
    """Build an expander that matches ``pattern`` directly after an anchor at the start of a word.

    The first capture group is the value.
    """
    regex = re.compile(pattern)

    def expand(
        text: str, start: int, end: int, min_start: int
    ) -> tuple[int, int] | None:
        if start and text[start - 1].isalpha():
            return None
        return match.span(1) if (match := regex.match(text, end)) else None

    return expand


def match_around_anchor(pattern: str) -> SpanExpander:
    """Build an expander that searches the surrounding context for a match containing the anchor."""
    regex = re.compile(pattern)

    def expand(
        text: str, start: int, end: int, min_start: int
    ) -> tuple[int, int] | None:
        matches = regex.finditer(
            text, max(min_start, start - _CONTEXT_CHARS), end + _CONTEXT_CHARS
        )
        return next(
            (
                match.span()
                for match in matches
                if match.start() <= start and end <= match.end()
            ),
            None,
        )

    return expand


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    """Return whether the value looks like a credential rather than a word or a placeholder such as ``********``."""
    return any(map(str.isdigit, value)) and len(set(value)) >= 5


_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_KEYWORD_SEPARATOR_PATTERN = r"(?i: ?(?:number|nummer|no|nr)\b)?(?: is)?[ .:#=]{1,4}"
_PROPER_NAME_PATTERN = r"[A-ZÀ-ÖØ-Þ][\w'-]*(?: [A-ZÀ-ÖØ-Þ][\w'-]*){0,2}"
# English, German, French and Spanish street address formats.
_STREET_ADDRESS_PATTERN = (
    rf"\b[0-9]{{1,5}} {_PROPER_NAME_PATTERN} (?:Street|Avenue|Road|Boulevard|Lane)\b"
    r"|\b[A-ZÄÖÜ][\w-]*(?:s| S|S)tra(?:ß|ss)e [0-9]{1,4}[a-z]?\b"
    rf"|\b[0-9]{{1,4}},? (?:rue|avenue|boulevard) (?:de la |de l'|des |du |de )?{_PROPER_NAME_PATTERN}"
    rf"|\b(?:Calle|Avenida) (?:de la |del |de )?{_PROPER_NAME_PATTERN},? [0-9]{{1,4}}\b"
)
# Card numbers from the major networks, either without separators or grouped as 4-4-4-4 or 4-6-5 digits.
_FORMATTED_CARD_PATTERN = re.compile(
    r"(?<![0-9])[3-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)
_PHONE_BEFORE_SPACE_PATTERN = re.compile(r"\+[0-9](?:[ ().-]*+[0-9]){8,14}(?= )")

PARSERS = (
    Parser(
        "email",
        ["@"],
        match_from_anchor(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
            _EMAIL_LOCAL_PART_CHARS,
        ),
    ),
    Parser(
        "ip",
        [f"{digit}." for digit in string.digits],
        match_from_anchor(r"[0-9]+(?:\.[0-9]+){3}", string.digits),
        _is_ip_address,
    ),
    Parser(
        "card",
        list(string.digits),
        match_from_anchor(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
        _FORMATTED_CARD_PATTERN,
    ),
    Parser(
        "phone",
        [f"+{digit}" for digit in string.digits],
        match_from_anchor(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
        _PHONE_BEFORE_SPACE_PATTERN,
    ),
    Parser(
        "masked_email",
        ["[at]", "(at)"],
        match_around_anchor(
            r"(?i)\b[a-z0-9._%+-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+"
        ),
    ),
    Parser(
        "contact_link",
        ["tel:", "sms:", "callto:"],
        match_after_keyword(r" ?(\+?[0-9][0-9().-]{5,18}[0-9])\b"),
    ),
    Parser(
        "url_credentials",
        [
            f"{scheme}://"
            for scheme in (
                "http",
                "https",
                "ftp",
                "sftp",
                "ssh",
                "postgresql",
                "mysql",
                "mongodb",
            )
        ],
        match_after_keyword(r"([^\s/:@]{1,256}:[^\s/@]{1,256})@"),
    ),
    Parser(
        "street_address",
        [
            "street",
            "avenue",
            "road",
            "boulevard",
            "lane",
            "straße",
            "strasse",
            " rue ",
            "calle ",
            "avenida ",
        ],
        match_around_anchor(_STREET_ADDRESS_PATTERN),
    ),
    Parser(
        "iban",
        ["iban"],
        match_after_keyword(
            _KEYWORD_SEPARATOR_PATTERN
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        _is_iban,
    ),
    Parser(
        "account",
        ["account", "acct", "konto", "compte", "cuenta"],
        match_after_keyword(
            _KEYWORD_SEPARATOR_PATTERN + r"([0-9](?:[ -]?[0-9]){5,19})\b"
        ),
    ),
    Parser(
        "social_security",
        ["ssn", "social security"],
        match_after_keyword(
            _KEYWORD_SEPARATOR_PATTERN + r"([0-9]{3}-[0-9]{2}-[0-9]{4})\b"
        ),
        _is_social_security_number,
    ),
    Parser(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        match_after_keyword(r"""["']? ?[:=] ?["']?([^\s"',;]{8,})"""),
        _is_secret,
    ),
)


def find_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match.

    Spans are sorted by parser order, then by start offset. Matches of the same kind are found left
    to right and never overlap; matches of different kinds may. A match that fails validation is
    skipped entirely, but valid values inside it are reported as ``embedded_<kind>`` and sorted last.
    Null and empty texts have no spans.

    Rows are processed independently, so duplicate rows and null ids do not affect the result and no
    shuffle is required.
    """

    def find_spans(texts: list[str]) -> Iterator[tuple]:
        return ((spans,) for spans in scan_texts(texts, parsers))

    return with_computed_columns(docs, _SPANS_SCHEMA, find_spans, text_or_empty())


def redact_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Like ``find_personal_data``, but also replace each match in ``text`` with a placeholder such as ``[email]``.

    Overlapping matches are merged into one placeholder. Span offsets refer to the original text.
    """

    def redact(texts: list[str]) -> Iterator[tuple]:
        return (
            (_redact_spans(text, spans), spans)
            for text, spans in zip(texts, scan_texts(texts, parsers))
        )

    return with_computed_columns(
        docs, f"text string, {_SPANS_SCHEMA}", redact, text_or_empty()
    )


def scan_texts(
    texts: Sequence[str], parsers: Sequence[Parser] = PARSERS
) -> Iterator[list[tuple[str, int, int]]]:
    """Yield a list of ``(kind, start, end)`` PII spans for each text."""
    automaton = _build_anchor_automaton(parsers)
    kinds = [
        f"{prefix}{parser.kind}" for prefix in ("", "embedded_") for parser in parsers
    ]
    for text in texts:
        min_starts, spans = [0] * len(parsers), []
        for last_pos, (length, parser_indices) in automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_pos + 1 - length
            for index in parser_indices:
                parser = parsers[index]
                if start >= min_starts[index] and (
                    span := parser.expand(text, start, last_pos + 1, min_starts[index])
                ):
                    min_starts[index] = span[1]
                    if parser.is_valid(text[span[0] : span[1]]):
                        spans.append((index, *span))
                    elif parser.embedded:
                        matches = parser.embedded.finditer(text, *span)
                        spans += [
                            (len(parsers) + index, *match.span())
                            for match in matches
                            if parser.is_valid(match[0])
                        ]
        yield [(kinds[index], start, end) for index, start, end in sorted(spans)]


def _build_anchor_automaton(parsers: Sequence[Parser]) -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for index, parser in enumerate(parsers):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
