import random

import duckdb

from raincheck.llm import queries
from raincheck.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

FOOTER = "All rights reserved by the Owner of this page."


def test_keeps_common_line_only_in_highest_doc_id(spark):
    texts = [
        f"a\n{FOOTER}\nb",
        f"\t{FOOTER.upper()} \r",
        f"{FOOTER}\n\n{FOOTER}\n",
        FOOTER,
        f"{FOOTER}\n{FOOTER}",
    ]
    cleaned_df = drop_common_lines(create_documents_from_texts(spark, texts))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "dropped_lines"
    ) == [
        (0, "a\nb", 3, [1]),
        (1, "", 1, [0]),
        (2, "\n", 4, [0, 2]),
        (3, "", 1, [0]),
        (4, texts[4], 2, []),
    ]


def test_length_counts_code_points_and_case_folding_is_ascii_only(spark):
    texts = [f"{'😀' * 39}\n{'😀' * 40}\n{letter * 40}" for letter in "ÉÉÉéé"]
    assert column(
        drop_common_lines(create_documents_from_texts(spark, texts)), "dropped_lines"
    ) == [[1], [1], [1], [1], []]


def test_document_frequency_counts_distinct_ids(spark):
    docs_df = create_documents_df(
        spark,
        [(1, FOOTER), (1, FOOTER), (1, f"x\n{FOOTER}"), (2, FOOTER), (None, FOOTER)],
    )
    assert (
        collect_sorted_rows(
            drop_common_lines(docs_df, min_documents=3).filter("n_dropped > 0")
        )
        == []
    )
    cleaned_df = drop_common_lines(docs_df, min_documents=2)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, ""),
        (1, ""),
        (1, ""),
        (1, "x"),
        (2, FOOTER),
    ]


def test_handles_document_with_many_lines(spark):
    row = collect_by_doc_id(
        drop_common_lines(
            create_documents_from_texts(spark, [f"{FOOTER}\nx\n" * 60_000, FOOTER]),
            min_documents=2,
        )
    )[0]
    assert (row["n_lines"], row["n_dropped"], row["text"]) == (
        120_001,
        60_000,
        "x\n" * 60_000,
    )


def test_report_matches_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        generate_text(seed, rng.randrange(12)) + rng.choice(["", "É"])
        for seed in range(60)
    ]
    formatters = [str, str.upper, " {}\r".format, " {}".format]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(lines)) for _ in range(6))
        for _ in range(80)
    ]
    docs_df = create_documents_from_texts(spark, [*EDGE_CASE_TEXTS, *texts])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(queries.COMMON_LINE_REMOVAL_SQL).fetchall())
    assert (
        collect_sorted_rows(queries.common_line_removal(spark, str(tmp_path)))
        == expected
    )
    assert 0 < sum(n_dropped for _, _, n_dropped, _ in expected) < 400
