import random
import re

from pyspark.sql import functions as F

from raincheck.llm.substring_dedup import SegmentationConfig, deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

LINE_UNITS = SegmentationConfig(min_words=2, passage_words=None)


def test_removes_later_duplicate_lines_and_records_offsets(spark):
    texts = [
        "one two\nshort\nthree four\nONE, two!",
        "😀 x\n  One two.\nthree four\nshort\none two three",
    ]
    deduped_by_id = collect_by_doc_id(
        deduplicate_substrings(create_documents_from_texts(spark, texts), LINE_UNITS)
    )
    assert (deduped_by_id[0]["text"], deduped_by_id[0]["removed_spans"]) == (
        "one two\nshort\nthree four\n",
        [{"start": 25, "end": 34}],
    )
    assert (deduped_by_id[1]["text"], deduped_by_id[1]["removed_spans"]) == (
        "😀 x\nshort\none two three",
        [{"start": 4, "end": 26}],
    )
    assert deduped_by_id[1]["removed_chars"] == 22


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    texts = ["a b\nc d\n\ne f", "a b\n \na\nb c d\n\ne f\ng"]
    deduped_df = deduplicate_substrings(
        create_documents_from_texts(spark, texts), LINE_UNITS._replace(paragraphs=True)
    )
    assert column(deduped_df, "text") == [texts[0], "a b\n \n\ne f\ng"]


def test_removes_all_text_from_duplicate_documents_with_short_lines(spark):
    originals = [
        "\n".join(
            f"- {generate_text((n_lines, line_index), 5)}."
            for line_index in range(n_lines)
        )
        for n_lines in (3, 4, 30)
    ]
    texts = [*originals, *(text.upper() for text in originals)]
    assert column(
        deduplicate_substrings(create_documents_from_texts(spark, texts)), "text"
    ) == [*originals, originals[0].upper(), "", ""]


def test_keeps_first_occurrence_by_rank_then_id_with_nulls_last(spark):
    sources = {1: None, 4: "x", 3: "x", None: "x"}
    docs = create_documents_df(
        spark, [(doc_id, "a b", None, source) for doc_id, source in sources.items()]
    )
    assert collect_sorted_rows(
        deduplicate_substrings(docs, LINE_UNITS, rank="source").filter(
            F.length("text") > 0
        ),
        "doc_id",
    ) == [(3,)]
    assert collect_sorted_rows(
        deduplicate_substrings(docs, LINE_UNITS).filter(F.length("text") > 0), "doc_id"
    ) == [(1,)]


def test_identical_rows_tie_for_first_occurrence(spark):
    deduped_df = deduplicate_substrings(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (2, "a b"), (2, "a b")]),
        LINE_UNITS,
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (2, ""),
        (2, ""),
    ]


def test_removes_duplicate_passages_within_lines_and_preserves_unique_text(spark):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "again " * 300]
    passages = [generate_text(length, length) for length in (10, 34, 49, 50, 51, 120)]
    for seed in range(40):
        passage = rng.choice(passages).replace(" ", rng.choice([" ", ", ", "\n"]))
        texts.append(
            f"{generate_text(('before', seed), 1 + seed)} {passage} {generate_text(('after', seed), 40 - seed)}"
        )
    seen_windows, n_docs_with_repeats = set(), 0
    for doc_id, row in sorted(
        collect_by_doc_id(
            deduplicate_substrings(
                create_documents_from_texts(spark, texts),
                SegmentationConfig(min_words=35),
            )
        ).items()
    ):
        text, spans = texts[doc_id] or "", [
            range(span["start"], span["end"]) for span in row["removed_spans"]
        ]
        assert row["text"] == "".join(
            char
            for offset, char in enumerate(text)
            if not any(offset in span for span in spans)
        )
        words = list(re.finditer(r"\w+", text))
        actual_removals = {
            index
            for index, word in enumerate(words)
            if any(word.start() in span for span in spans)
        }
        allowed_removals, required_removals = set(), set()
        for length, word_indices, margin in (
            (35, allowed_removals, 0),
            (50, required_removals, 15),
        ):
            for start in range(len(words) - length + 1):
                window = tuple(word[0] for word in words[start : start + length])
                if window in seen_windows:
                    word_indices.update(range(start + margin, start + length - margin))
                seen_windows.add(window)
        assert required_removals <= actual_removals <= allowed_removals
        n_docs_with_repeats += bool(required_removals)
    assert n_docs_with_repeats > 10
