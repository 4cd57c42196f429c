"""Five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.
See the operators in ``raincheck.llm`` for how nulls, ties and duplicate rows are handled. Empty
input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.columns import text_or_empty, word_count
from raincheck.llm.curriculum import (
    assign_schedules_round_robin,
    schedule_documents,
    build_training_order,
)
from raincheck.llm.decontamination import drop_contaminated
from raincheck.llm.language_mixture import (
    count_ngrams,
    identify_languages,
    build_language_model,
)
from raincheck.llm.queries import SCHEDULES, SHARD_WEIGHTS, read_corpus_table
from raincheck.llm.sharding import assign_shards, stored_order
from raincheck.llm.simhash import drop_near_duplicates
from raincheck.session import configure
from raincheck.sources.scratch import materialize

# Low enough to keep a document with long quotations in two other languages.
MIN_LANGUAGE_SHARE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where a labelled language accounts for at least ``MIN_LANGUAGE_SHARE`` of the words.

    Texts that are null, empty or contain no letters are dropped. Documents without a ``lang`` are
    scored normally. If none has a ``lang``, the model is empty and only texts without letters are dropped.
    """
    configure(spark)
    model = build_language_model(count_ngrams(docs))
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    scored_df = identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SHARE).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each appearing up to three times according to the curriculum.

    Documents without words are excluded. A null source is treated as a separate source.
    """
    configure(spark)
    sized_df = docs.select(
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
        F.struct("*").alias("document"),
    )
    return build_training_order(
        schedule_documents(sized_df, assign_schedules_round_robin(sized_df, SCHEDULES))
    ).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Slots preserve the stored row order, so each shard follows the curriculum. Rows that are not
    read from files are assigned in shuffled order.
    """
    configure(spark)
    return assign_shards(docs, SHARD_WEIGHTS, stored_order(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
