"""Edge-case tests for every operator and pipeline stage: nulls, long texts, duplicates and column name conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from raincheck.llm.columns import text_or_empty, word_count
from raincheck.llm.compression_bands import assess_quality
from raincheck.llm.curriculum import assign_schedules_round_robin, schedule_documents
from raincheck.llm.decontamination import flag_contaminated
from raincheck.llm.language_mixture import (
    count_ngrams,
    identify_languages,
    build_language_model,
)
from raincheck.llm.line_dedup import drop_common_lines
from raincheck.llm.personal_data import redact_personal_data
from raincheck.llm.sharding import assign_shards
from raincheck.llm.substring_dedup import deduplicate_substrings
from raincheck.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import values

BENCHMARK_ITEM_TEXT = generate_text("item", 30)
DOCUMENT_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text("long", 250_000), "north", "web"),
    (21, generate_text("twice", 80), "north", "web"),
    (21, generate_text("twice", 80), "north", "web"),
    (21, generate_text("same id", 80), "north", "web"),
    (22, BENCHMARK_ITEM_TEXT, "north", "web"),
    (None, generate_text("no id", 80), None, None),
    (None, None, None, None),
]
DOC_IDS = [None, None, *range(8), 20, 21, 21, 21, 22]
# Temporary column names that the operators use internally but do not return.
INTERNAL_COLUMNS = """_result _document _cell _before _lines _spans _band _within _source _plan _read_before _leaked
    _group _n_copies __cell text_hash document digest fingerprint root first seed item n count rank keeper""".split()
RESULT_COLUMNS = """n_words kept reason n_lines dropped_lines size target taken positions position epoch coverage
    item_id contaminated score lang_pred removed_spans spans SHARD slot""".split()


def schedule(spark, docs):
    sized_df = docs.withColumn("size", word_count(text_or_empty()))
    return schedule_documents(
        sized_df, assign_schedules_round_robin(sized_df, [[1], [1, 3]])
    )


OPERATORS = {
    "quality": (lambda spark, docs: assess_quality(docs), "kept", "boolean"),
    "lines": (lambda spark, docs: drop_common_lines(docs), "n_lines", "bigint"),
    "mix": (schedule, "taken", "bigint"),
    "leaks": (
        lambda spark, docs: flag_contaminated(
            docs,
            create_local_dataframe(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM_TEXT)]),
        ),
        "coverage",
        "double",
    ),
    "languages": (
        lambda spark, docs: identify_languages(
            docs, build_language_model(count_ngrams(docs))
        ),
        "score",
        "double",
    ),
    "repeats": (
        lambda spark, docs: deduplicate_substrings(docs),
        "removed_spans",
        "array<struct<start:int,end:int>>",
    ),
    "personal": (
        lambda spark, docs: redact_personal_data(docs),
        "spans",
        "array<struct<kind:string,start:int,end:int>>",
    ),
    "shards": (lambda spark, docs: assign_shards(docs, [1, 2]), "shard", "int"),
}
RETAINED_IDS_BY_STAGE = {
    "language_id": [None, 6, 7, 20, 21, 21, 21, 22],
    "simhash_near_dedup": [None, 0, 4, 5, 6, 20, 21, 21, 22],
    "benchmark_decontamination": DOC_IDS[:-1],
    "sharding": DOC_IDS,
}


def add_conflicting_columns(docs):
    return docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMNS + RESULT_COLUMNS, F.lit("mine"))
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    add_conflicting_columns(create_documents_df(spark, DOCUMENT_ROWS)).write.parquet(
        str(path / "documents.parquet")
    )
    create_local_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM_TEXT), (2, None), (None, "")]
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture
def odd_docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(spark, odd_docs, name):
    operator, result_column, result_type = OPERATORS[name]
    result_df = operator(spark, odd_docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert dict(result_df.dtypes)[result_column] == result_type
    result_table = result_df.toArrow()
    assert result_table["doc_id"].sort(null_placement="at_start").to_pylist() == DOC_IDS
    assert {
        value
        for column in INTERNAL_COLUMNS
        for value in result_table[column].to_pylist()
    } == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    operator, result_column, result_type = OPERATORS[name]
    result_df = operator(spark, create_documents_df(spark, []))
    assert (
        result_df.collect() == []
        and dict(result_df.dtypes)[result_column] == result_type
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, odd_docs, folder, name, stage):
    result_df = stage(spark, odd_docs, folder)
    assert result_df.dtypes == odd_docs.dtypes or name == "sharding"
    result_table = result_df.toArrow()
    assert {
        value
        for column in [*INTERNAL_COLUMNS, "size", "score"]
        for value in result_table[column].to_pylist()
    } == {"mine"}
    ids = result_table["doc_id"].sort(null_placement="at_start").to_pylist()
    if name == "source_mixing":
        # The null source is so small that it is upsampled to three epochs. Texts without words are dropped.
        assert [doc_id for doc_id in ids if (doc_id or 0) < 20] == [None] * 3 + sorted(
            [4, 5, 6, 7] * 3
        )
        assert ids.count(20) == 1
    else:
        assert ids == RETAINED_IDS_BY_STAGE[name]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert values(stage(spark, create_documents_df(spark, []), folder), "doc_id") == []
