import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm.decontamination import LeakRule, find_leaks, flag_contaminated
from raincheck.llm.string_tiling import find_greedy_tiles
from raincheck.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


def compute_reference_tiles(pattern, text, min_match):
    """Compute greedy string tiling by brute force, checking every pair of positions for each tile."""
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        matches = [(0, 0, 0)]
        for p, t in (
            (p, t)
            for p in range(len(pattern))
            for t in range(len(text))
            if pattern[p] == text[t]
        ):
            pairs = [*zip(pattern[p:], text[t:]), (None, None)]
            matches.append(
                (
                    -next(i for i, (a, b) in enumerate(pairs) if a is None or a != b),
                    p,
                    t,
                )
            )
        neg_length, p, t = min(matches)
        if -neg_length < min_match:
            return tiles
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        tiles.append((p, t, -neg_length))


def create_benchmark_df(spark, texts):
    return create_local_dataframe(spark, BENCHMARK_SCHEMA, enumerate(texts))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.sampled_from([-1, -1, 0, 0, 1, 1, None]), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == compute_reference_tiles(
        pattern, text, min_match
    )


def test_detects_copied_reordered_and_reformatted_items(spark):
    parts = [generate_text(seed, 10) for seed in "abcd"]
    item = " ".join(parts)
    texts = [
        f"😀 {generate_text(1, 50)} {item} {generate_text(2, 50)}",
        f" {generate_text(3, 20)} ".join(reversed(parts)),
        item.upper().replace(" ", ",\n"),
        f"{parts[3]} {parts[1]}",
        f"{parts[0]} " * 5,
        " ".join(reversed(item.split())),
        generate_text(4, 500),
    ]
    rows_by_doc_id = collect_by_doc_id(
        flag_contaminated(
            create_documents_from_texts(spark, texts),
            create_benchmark_df(spark, [generate_text("other", 40), item]),
        )
    )
    actual = [
        (row["contaminated"], row["item_id"], row["coverage"])
        for _, row in sorted(rows_by_doc_id.items())
    ]
    assert actual == [(True, 1, 1.0)] * 3 + [(True, 1, 0.5)] + [(False, None, 0.0)] * 3
    assert [
        texts[0][tile["start"] : tile["end"]] for tile in rows_by_doc_id[0]["tiles"]
    ] == [item]
    assert [tile["item_word"] for tile in rows_by_doc_id[1]["tiles"]] == [30, 20, 10, 0]


@pytest.mark.parametrize("filter_bytes", [8, 2**16])
def test_leaks_match_brute_force_for_items_with_shared_phrases(spark, filter_bytes):
    rng = random.Random(4)
    rule = LeakRule(min_match=3, min_coverage=0.6, min_words=5)
    phrases = [" ".join(rng.choices("abcdef", k=rng.randint(2, 6))) for _ in range(12)]
    items = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(phrases, k=rng.randint(1, 5))) for _ in range(25)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices([*phrases, "x"], k=rng.randint(1, 9)))
            for _ in range(40)
        ),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            pattern = re.findall(r"\w+", item or "")
            matched_words = sum(
                length
                for _, _, length in compute_reference_tiles(
                    pattern, re.findall(r"\w+", text or ""), 3
                )
            )
            if matched_words and matched_words >= rule.words_needed(len(pattern)):
                expected.append((doc_id, item_id, matched_words))
    leaks_df = find_leaks(
        create_documents_from_texts(spark, texts),
        create_benchmark_df(spark, items),
        rule,
        filter_bytes,
    )
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "matched_words") == expected
    )
    assert 50 < len(expected) < 600


def test_duplicates_count_once_and_ties_break_by_lowest_item_id(spark):
    item = generate_text(1, 20)
    benchmark_df = create_local_dataframe(
        spark, BENCHMARK_SCHEMA, [(7, item), (7, item), (3, item)]
    )
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(1, item), (1, item), (1, "other"), (None, item)]),
        benchmark_df,
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items", "item_id") == [
        (None, 2, 3),
        (1, 0, None),
        (1, 2, 3),
        (1, 2, 3),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert column(
        flag_contaminated(
            create_documents_from_texts(spark, [generate_text(1, 20)]),
            create_benchmark_df(spark, []),
        ),
        "contaminated",
    ) == [False]
