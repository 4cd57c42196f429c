"""Document quality filters based on compression ratio.

Prose has a predictable compression ratio. Text that compresses far better is repetitive, and text
that barely compresses is encoded data or noise. Because the ratio falls as a text gets longer,
each length range has its own band of acceptable ratios. Fixed-size chunks are also checked, since
repetitive and random parts can average out to a normal ratio over the whole document.
``fitted_bands`` narrows the bands to the ratios typical of a corpus.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.batches import with_computed_columns
from raincheck.llm.columns import WHITESPACE, text_or_empty


class CompressionBand(NamedTuple):
    """Bounds on the compressed-to-uncompressed size ratio, for lengths from ``from_bytes`` up to the next band."""

    from_bytes: int
    lowest: float
    highest: float


# Calibrated for zstandard level 3. The bands are wide enough for prose in scripts with one to three
# bytes per character. Frame overhead dominates for the shortest texts, so their band is unbounded.
PROSE_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(256, 0.36, 0.98),
    CompressionBand(512, 0.32, 0.88),
    CompressionBand(1024, 0.28, 0.78),
    CompressionBand(2048, 0.25, 0.72),
    CompressionBand(8192, 0.20, 0.66),
    CompressionBand(65536, 0.15, 0.60),
)
SYMBOLS = b"#*$%&|<>"
_COMPRESSION_LEVEL = 3
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_bytes long, compression_ratio double, lowest_ratio double, highest_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


def assess_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 2048,
    max_outlier_chunk_fraction: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text counts, compression metrics and the filter result to each document, without a shuffle.

    * ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    * ``n_symbols``: characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    * ``compression_ratio``, with the ``lowest_ratio`` and ``highest_ratio`` allowed for ``n_bytes``.
    * ``n_chunks``, ``n_repetitive_chunks`` and ``n_incompressible_chunks``. The last chunk overlaps the
      previous one if needed to be full length. Texts of at most ``chunk_bytes`` have no chunks.
    * ``base_failed``: whether the text has too few words or too many repeated words.
    * ``reason``: the first rule that failed. ``kept`` is true if all rules passed.

    Values exactly at a threshold pass. Null and empty texts have zero counts and a null ratio, and
    fail as too short. Rows are evaluated independently, so duplicates and null ids have no effect.
    """
    bands = sorted(bands)
    if not bands or bands[0].from_bytes != 0 or chunk_bytes < 1:
        raise ValueError(
            "the bands must start at 0 bytes, and chunks must have a length"
        )

    def compute_metrics(texts: list[str]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, write_content_size=False
        )
        for text in texts:
            data = text.encode()
            yield *_compute_text_counts(data, len(text)), *_compute_compression_stats(
                data, compressor, bands, chunk_bytes
            )

    is_too_short = F.col("n_words") < min_words
    exceeds_repeat_limit = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(is_too_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(F.col("compression_ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("compression_ratio") > F.col("highest_ratio"), "incompressible")
        .when(
            n_outlier_chunks > max_outlier_chunk_fraction * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    result_cols = {
        "base_failed": is_too_short | exceeds_repeat_limit,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_computed_columns(
        docs, _METRICS_SCHEMA, compute_metrics, text_or_empty()
    ).withColumns(result_cols)


def _compute_text_counts(
    data: bytes, n_characters: int
) -> tuple[int, int, int, int, int]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_spaces = len(data) - len(data.translate(None, WHITESPACE.encode()))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        len(words),
        n_characters - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return 3 + int(np.minimum(np.diff(repeat_starts), 3).sum())


def _compute_compression_stats(
    data: bytes,
    compressor: zstandard.ZstdCompressor,
    bands: Sequence[CompressionBand],
    chunk_bytes: int,
) -> tuple:
    def compute_ratio(payload: bytes) -> float | None:
        return len(compressor.compress(payload)) / len(payload) if payload else None

    def find_band(n_bytes: int) -> CompressionBand:
        return bands[bisect_right(bands, n_bytes, key=lambda band: band.from_bytes) - 1]

    last_start = len(data) - chunk_bytes
    chunk_starts = (
        [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
    )
    chunk_ratios = [
        compute_ratio(data[start : start + chunk_bytes]) for start in chunk_starts
    ]
    doc_band = find_band(len(data))
    chunk_band = find_band(chunk_bytes)
    return (
        len(data),
        compute_ratio(data),
        doc_band.lowest,
        doc_band.highest,
        len(chunk_ratios),
        sum(ratio < chunk_band.lowest for ratio in chunk_ratios),
        sum(ratio > chunk_band.highest for ratio in chunk_ratios),
    )
