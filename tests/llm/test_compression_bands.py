import base64
import random
import re

import pytest

from raincheck.llm.compression_bands import CompressionBand, assess_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    create_documents_from_texts,
    generate_text,
)


def generate_high_entropy_text(n_bytes):
    return " ".join(
        re.findall(
            ".{1,20}", base64.b85encode(random.Random(1).randbytes(n_bytes)).decode()
        )
    )


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(
            bool(line.strip(" \t\r\v\f")) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "É",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)),
    ]
    for doc_id, row in collect_by_doc_id(
        assess_quality(create_documents_from_texts(spark, texts))
    ).items():
        assert compute_reference_counts(texts[doc_id] or "").items() <= row.items()


def test_each_rule_reports_its_rejection_reason(spark):
    repetitive_text = " ".join(
        f"identical_padding_of_every_entry_{i}" for i in range(150)
    )
    reason_by_text = {
        generate_text(1, 300): None,
        generate_text(2, 30_000): None,
        generate_text(3, 49): "too_short",
        "again and " * 60: "repeated_words",
        repetitive_text: "repetitive",
        generate_high_entropy_text(4000): "incompressible",
        f"{repetitive_text} {generate_high_entropy_text(4000)}": "odd_chunks",
    }
    quality_df = assess_quality(create_documents_from_texts(spark, reason_by_text))
    assert column(quality_df, "reason") == list(reason_by_text.values())
    assert column(quality_df, "kept") == [
        reason is None for reason in reason_by_text.values()
    ]


def test_thresholds_depend_on_text_length(spark):
    bands = [CompressionBand(0, 0.0, 2.0), CompressionBand(1000, 0.9, 2.0)]
    text = generate_text(1, 300)
    assert column(
        assess_quality(
            create_documents_from_texts(spark, [text[:999], text[:1000]]), bands
        ),
        "kept",
    ) == [True, False]


def test_thresholds_are_inclusive(spark):
    repeated_text = generate_text(1, 13)
    (row,) = collect_by_doc_id(
        assess_quality(
            create_documents_from_texts(
                spark, [f"{repeated_text} {generate_text(2, 26)} {repeated_text}"]
            ),
            min_words=52,
        )
    ).values()
    assert (row["n_words"], row["n_repeat_words"], row["base_failed"]) == (
        52,
        26,
        False,
    )


def test_null_and_empty_texts_are_too_short(spark):
    for row in collect_by_doc_id(
        assess_quality(create_documents_from_texts(spark, [None, ""]))
    ).values():
        assert (
            row["compression_ratio"],
            row["n_chunks"],
            row["kept"],
            row["reason"],
        ) == (None, 0, False, "too_short")


def test_bands_must_cover_all_lengths(spark):
    with pytest.raises(ValueError, match="start at 0"):
        assess_quality(
            create_documents_from_texts(spark, []), [CompressionBand(10, 0, 1)]
        )
