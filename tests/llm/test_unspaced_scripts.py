"""Tests for writing systems without spaces between words. All texts are synthetic."""

import random

from raincheck.llm.decontamination import flag_contaminated
from raincheck.llm.substring_dedup import deduplicate_substrings
from raincheck.llm.tokens import Words
from raincheck.sources.literals import create_local_dataframe
from tests.llm.corpus import BENCHMARK_SCHEMA, column, create_documents_from_texts


def generate_han_text(seed, length):
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=length))
    )


def test_tokenizes_unspaced_scripts_by_character():
    texts = ["GPU版2.0です。", "", "ไทย 한국어 tiếng", "𠀀x𠀁"]
    words = Words.of(texts)
    joined_text = "\n".join(["", *texts])
    tokens = [joined_text[start:end] for start, end in zip(words.starts, words.ends)]
    assert tokens == [
        "GPU",
        "版",
        "2",
        "0",
        "で",
        "す",
        "ไ",
        "ท",
        "ย",
        "한국어",
        "tiếng",
        "𠀀",
        "x",
        "𠀁",
    ]
    assert words.owners.tolist() == [0] * 6 + [2] * 5 + [3] * 3


def test_detects_embedded_and_reordered_benchmark_items(spark):
    item = generate_han_text("item", 30)
    texts = [
        generate_han_text(1, 40) + item + generate_han_text(2, 40),
        item[15:] + generate_han_text(3, 9) + item[:15],
        generate_han_text(4, 200),
        generate_han_text(5, 50) + item[:9],
    ]
    flagged_df = flag_contaminated(
        create_documents_from_texts(spark, texts),
        create_local_dataframe(spark, BENCHMARK_SCHEMA, [(1, item)]),
    )
    assert column(flagged_df, "coverage") == [1.0, 1.0, 0.0, 0.0]


def test_removes_duplicate_lines_and_passages(spark):
    line = generate_han_text("line", 25)
    passage = generate_han_text("passage", 90)
    prefix = generate_han_text(1, 30)
    suffix = generate_han_text(2, 30)
    texts = [
        f"{line}。\n{passage}",
        f"{generate_han_text(3, 40)}\n{line}！",
        prefix + passage + suffix,
    ]
    first, second, third = column(
        deduplicate_substrings(create_documents_from_texts(spark, texts)), "text"
    )
    assert (first, second) == (texts[0], f"{generate_han_text(3, 40)}\n")
    assert (
        third.startswith(prefix)
        and third.endswith(suffix)
        and len(third) <= len(prefix + suffix) + 2 * 15
    )
