"""Near-duplicate detection by SimHash: similar texts get fingerprints with a small Hamming distance."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.batches import with_computed_columns
from raincheck.llm.byte_index import find_near_duplicate_edges
from raincheck.llm.columns import DOCUMENT_KEY, join_on_document_key, select_keyed_texts
from raincheck.llm.components import connected_components
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import unused_column_name
from raincheck.sources.scratch import materialize

_HASH_SEED = 42


def compute_simhash(text: str, shingle_words: int = 4) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list_length: int = 2048,
) -> DataFrame:
    """Return only ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each input row.

    Two documents are connected if their fingerprints are within Hamming distance ``max_distance``,
    and ``component_id`` is the smallest ``doc_id`` in the connected component. The search is exact.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are included, and a component of only such rows has a null id.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    roots_df = materialize(
        _with_component_roots(fingerprints_df, max_distance, max_list_length)
    )
    components_df = lookup(
        roots_df,
        roots_df.groupBy("root").agg(F.min("first.doc_id").alias("component_id")),
        ["root"],
    )
    return lookup(fingerprints_df, components_df, ["fingerprint"]).select(
        *DOCUMENT_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list_length: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group in ``find_near_duplicate_groups``.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    group_col = unused_column_name(docs, "group")
    representatives_df = (
        _with_component_roots(fingerprints_df, max_distance, max_list_length)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    retained_keys_df = representatives_df.select(
        "first.doc_id", "first.text_hash", F.col("root").alias(group_col)
    )
    deduplicated_df = join_on_document_key(docs, retained_keys_df).filter(
        F.col(group_col).isNotNull()
    )
    # Avoid shuffling the texts again unless the input has duplicate document keys.
    if (
        fingerprints_df.groupBy(*DOCUMENT_KEY)
        .count()
        .filter(F.col("count") > 1)
        .count()
    ):
        deduplicated_df = deduplicated_df.dropDuplicates([group_col])
    return deduplicated_df.drop(group_col)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs one word at least")

    def hash_batch(texts: list[str]) -> Iterator[tuple]:
        return ((compute_simhash(text, shingle_words),) for text in texts)

    return materialize(
        with_computed_columns(
            select_keyed_texts(docs), "fingerprint long", hash_batch, F.col("text")
        ).drop("text")
    )


def _with_component_roots(
    fingerprints_df: DataFrame, max_distance: int, max_list_length: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document key (``first``) and its component ``root``."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_list_length)
    ).toDF("fingerprint", "root")
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
