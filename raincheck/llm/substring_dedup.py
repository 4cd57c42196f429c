"""Substring deduplication: split texts into hashed units and keep the first occurrence of each.

Units are lines or paragraphs, normalised to case-insensitive words. A word is a run of letters and
digits, or a single character in a script written without spaces.

Text quoted in the middle of a line changes that line's digest, so line hashing alone would miss it.
*Anchored* units cover this case. They are fixed-length word windows with content-defined starts,
selected by the minimum of several neighbouring hashes (winnowing). Two copies of a passage therefore
produce the same units regardless of surrounding text or line wrapping. Each whole text is also a
unit, so that duplicate texts are removed entirely.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.batches import with_computed_columns, flat_map_texts
from raincheck.llm.columns import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    text_or_empty,
)
from raincheck.llm.tokens import KarpRabin, Words, mix64
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import unused_column_name

_LINE_FEED = ord("\n")


class SegmentationConfig(NamedTuple):
    """Settings for splitting texts into deduplication units.

    Whole texts and lines need at least ``min_words`` words, since shorter ones repeat by chance.
    If ``paragraphs`` is set, blocks separated by lines with no words are used instead of lines.
    Copies of a passage of at least ``passage_words`` words share anchored units of ``anchored_words``
    words, leaving at most ``passage_words - anchored_words`` words uncovered at each end. Set
    ``passage_words`` to ``None`` to disable anchored units.
    """

    paragraphs: bool = False
    min_words: int = 20
    passage_words: int | None = 50
    anchored_words: int = 35


def deduplicate_substrings(
    docs: DataFrame,
    units: SegmentationConfig = SegmentationConfig(),
    rank: str | None = None,
) -> DataFrame:
    """Remove from ``text`` every unit that occurs earlier in the same document or in an earlier document.

    Documents are ordered by the ``rank`` column, if given, and then by id, with nulls last. Adds
    ``removed_spans`` (``start`` and ``end`` offsets into the original text) and ``removed_chars``.
    A line is removed with its line break, and an anchored unit with any trailing characters up to
    the next word or the end of the line.

    Null text becomes an empty string. Rows tied on rank and id are not deduplicated against each
    other. Units are compared by 64-bit digest: with 10**12 units, about one in 40 million collides
    with an earlier one.

    Digests are partially aggregated to their earliest document before the shuffle, so very frequent
    units do not cause skew. Each text is shuffled at most once, to join it to its spans.
    """
    if units.min_words < 1 or not 0 < units.anchored_words <= (
        units.passage_words or units.anchored_words
    ):
        raise ValueError(
            "units need one word at least, and an anchored unit must fit into a passage"
        )
    rank_cols = [F.col(rank).alias("rank")] if rank else []
    doc_id = F.col("doc_id")
    sort_key = (
        F.struct(F.col("rank").isNull(), "rank", doc_id.isNull(), doc_id)
        if rank
        else doc_id
    )

    occurrence_schema = "digest long, start int, end int, is_own_repeat boolean"
    occurrences_df = flat_map_texts(
        select_keyed_texts(docs, *rank_cols),
        occurrence_schema,
        partial(_find_unit_occurrences, units),
    )
    digest_stats_df = occurrences_df.groupBy("digest").agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("n")
    )
    spans_col = unused_column_name(docs, "spans")
    duplicate_spans_df = (
        lookup(occurrences_df, digest_stats_df.filter(F.col("n") > 1), ["digest"])
        .filter(F.col("is_own_repeat") | ~sort_key.eqNullSafe(F.col("earliest")))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(
                F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
            ).alias(spans_col)
        )
    )
    result_schema = "text string, removed_spans array<struct<start: int, end: int>>, removed_chars long"
    return with_computed_columns(
        join_on_document_key(docs, duplicate_spans_df),
        result_schema,
        partial(map, _remove_spans),
        text_or_empty(),
        F.col(spans_col),
    ).drop(spans_col)


def _remove_spans(text: str, packed_spans: list[int] | None) -> tuple:
    """Merge and remove spans from the text. Each span is packed into one integer as ``(start << 32) + end``."""
    spans = []
    for start, end in (divmod(packed, 2**32) for packed in sorted(packed_spans or ())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text, spans, len(text) - len(remaining_text)


def _find_unit_occurrences(units: SegmentationConfig, texts: list[str]) -> tuple:
    """Return arrays of each unit's text index, digest, start, end and whether it occurs earlier in the same text."""
    words = Words.of(texts)
    hasher = KarpRabin(words.hashes)
    line_breaks = np.flatnonzero(words.characters.codes == _LINE_FEED)
    unit_arrays = [
        _hash_whole_texts(words, hasher, units),
        _hash_blocks(words, hasher, line_breaks, units),
    ]
    if units.passage_words and len(words.hashes) >= units.passage_words:
        unit_arrays.append(_select_min_hash_windows(words, hasher, line_breaks, units))
    text_indices, digests, starts, ends = map(np.concatenate, zip(*unit_arrays))

    order = np.lexsort((starts, digests))
    is_repeat_in_text = np.zeros(len(order), bool)
    is_repeat_in_text[order[1:]] = (np.diff(digests[order]) == 0) & (
        np.diff(text_indices[order]) == 0
    )
    text_starts = words.characters.text_starts[text_indices]
    text_ends = words.characters.text_ends[text_indices]
    return (
        text_indices,
        digests.view(np.int64),
        starts - text_starts,
        np.minimum(ends, text_ends) - text_starts,
        is_repeat_in_text,
    )


def _segment_bounds(
    is_start: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split at each flagged word and return the start and end indices of segments with at least ``min_words`` words."""
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    is_long_enough = np.diff(bounds) >= min_words
    return bounds[:-1][is_long_enough], bounds[1:][is_long_enough]


def _hash_whole_texts(
    words: Words, hasher: KarpRabin, units: SegmentationConfig
) -> tuple:
    """Hash whole texts. Digests are mixed again so that a single-line text does not collide with its line."""
    word_starts, word_ends = _segment_bounds(
        np.diff(words.owners, prepend=-1) > 0, units.min_words
    )
    text_indices = words.owners[word_starts]
    characters = words.characters
    return (
        text_indices,
        mix64(hasher.stretches(word_starts, word_ends)),
        characters.text_starts[text_indices],
        characters.text_ends[text_indices],
    )


def _hash_blocks(
    words: Words, hasher: KarpRabin, line_breaks: np.ndarray, units: SegmentationConfig
) -> tuple:
    """Hash lines or paragraphs. Digests are inverted so that a block does not collide with an anchored unit in it."""
    line_indices = np.repeat(
        np.arange(len(line_breaks) - 1),
        np.diff(np.searchsorted(words.starts, line_breaks)),
    )
    is_start = (np.diff(line_indices, prepend=-2) > int(units.paragraphs)) | (
        np.diff(words.owners, prepend=-1) > 0
    )
    word_starts, word_ends = _segment_bounds(is_start, units.min_words)
    char_starts = line_breaks[line_indices[word_starts]] + 1
    char_ends = line_breaks[line_indices[word_ends - 1] + 1] + 1
    return (
        words.owners[word_starts],
        ~hasher.stretches(word_starts, word_ends),
        char_starts,
        char_ends,
    )


def _select_min_hash_windows(
    words: Words, hasher: KarpRabin, line_breaks: np.ndarray, units: SegmentationConfig
) -> tuple:
    """Select the window with the smallest hash in each passage (winnowing)."""
    hashes = hasher.windows(units.anchored_words)
    passage_starts = words.window_starts(units.passage_words)
    min_hash_offsets = sliding_window_view(
        hashes, units.passage_words - units.anchored_words + 1
    ).argmin(axis=1)
    selected_starts = passage_starts + min_hash_offsets[passage_starts]
    word_starts = selected_starts[np.diff(selected_starts, prepend=-1) > 0]
    word_ends = word_starts + units.anchored_words
    next_word_offsets = np.append(words.starts, line_breaks[-1])[word_ends]
    line_ends = line_breaks[np.searchsorted(line_breaks, words.ends[word_ends - 1])]
    return (
        words.owners[word_starts],
        hashes[word_starts],
        words.starts[word_starts],
        np.minimum(next_word_offsets, line_ends),
    )
