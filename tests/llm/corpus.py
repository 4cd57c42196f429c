"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from raincheck.sources.literals import create_local_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}
BENCHMARK_SCHEMA = {"item_id": "long", "text": "string"}
SYLLABLES = {
    "north": "ka ki ko ta ti to ra ri ro na ni sa".split(),
    "south": "bel mul vel lum pem dul bem vu me le".split(),
    "coast": "zhy wyx gzh fyw qy xw é ç hy jy".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "x",
    "İß😀 ǅ\x00 é́ \x1c",
    "tie",
    "tie",
]


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return create_local_dataframe(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).coalesce(3)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for _, row in sorted(collect_by_doc_id(df).items())]
