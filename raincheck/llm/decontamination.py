"""Detect benchmark contamination in documents, including reordered or fragmented benchmark items.

Words are case-insensitive runs of letters and digits, or single characters in scripts written
without spaces. A *seed* is an n-gram of ``min_match`` words. Documents and items are joined on
their seeds, and pairs that share enough seeds are aligned with greedy string tiling. An item has
leaked if the tiles cover enough of it.

Tiles consist only of shared seeds, so the corpus is scanned once and only words in seeds that pass
a fixed-size Bloom filter of the benchmark are kept for the joins. The benchmark itself is never
collected to the driver and can be arbitrarily large.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.batches import with_computed_columns, flat_map_texts
from raincheck.llm.columns import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    text_or_empty,
)
from raincheck.llm.string_tiling import find_greedy_tiles
from raincheck.llm.tokens import KarpRabin, Words
from raincheck.operators.lookup import lookup
from raincheck.operators.projection import unused_column_name
from raincheck.sources.scratch import materialize

# Each seed sets three bits in one 64-bit Bloom filter block, selected by these shifts of its hash.
_BIT_SHIFTS = (0, 6, 12)
_BLOCK_SHIFT = 18
_TILES_SCHEMA = "tiles array<struct<start: long, end: long, item_word: int, n_words: int>>, matched_words long"


class LeakRule(NamedTuple):
    """Thresholds for deciding that a benchmark item has leaked into a document.

    Tiles of at least ``min_match`` words must cover ``min_coverage`` of the item's words. To keep
    common phrases from matching short items, they must also cover ``min_words`` words or the whole item.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    min_words: int = 8

    def words_needed(self, n_words: int) -> int:
        return min(
            n_words,
            max(math.ceil(round(self.min_coverage * n_words, 9)), self.min_words, 1),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    filter_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` must have ``item_id`` and ``text``.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``coverage`` and
    ``tiles``. Each tile holds its ``start`` and ``end`` offsets in the document, the index of its
    first word in the item, and its length in words.

    Texts with fewer than ``min_match`` words, including null and empty texts, never match. Duplicate
    rows in either table count once, and null ids are treated as regular ids. ``filter_bytes`` does
    not affect the result; two bytes per benchmark word are enough to keep the joins small.
    """
    if rule.min_match < 1 or filter_bytes < 8:
        raise ValueError("a seed needs one word at least, and the filter eight bytes")
    items = materialize(_prepare_benchmark_items(benchmark, rule))
    bloom_filter = _build_bloom_filter(
        items.select(F.explode("seeds").alias("seed")), filter_bytes // 8
    )
    excerpts = materialize(
        _extract_candidate_excerpts(docs, bloom_filter, rule.min_match)
    )

    doc_seeds = excerpts.select(
        "document", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    candidates = (
        doc_seeds.join(materialize(_select_probe_seeds(items, rule)), "seed")
        .groupBy("document", "item")
        .agg((F.sum("reach") - F.max("missing")).alias("surplus"))
        .filter(F.col("surplus") >= 0)
    )
    patterns = items.drop("seeds").dropDuplicates(["item"])
    pairs = lookup(candidates, patterns, ["item"]).join(
        excerpts.drop("seeds").dropDuplicates(["document"]), "document"
    )
    leaks = _with_tiles(pairs, rule.min_match).filter(
        F.col("matched_words") >= F.col("needed")
    )
    coverage = F.col("matched_words") / F.size("pattern")
    return leaks.select(
        "document.*",
        "item.item_id",
        "matched_words",
        coverage.alias("coverage"),
        "tiles",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated`` and ``n_items`` columns to every document (see ``find_leaks``).

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. For clean documents they are null, 0 and null respectively.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n"), best_match.alias("best"))
    )
    leak_summary = leaks.select(
        *DOCUMENT_KEY,
        F.col("n").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )
    defaults = {
        "n_items": F.coalesce("n_items", F.lit(0)),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
    }
    return (
        join_on_document_key(docs, leak_summary)
        .withColumns(defaults)
        .withColumn("contaminated", F.col("n_items") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a leaked item (see ``find_leaks``), leaving other rows unchanged."""
    leaked_col = unused_column_name(docs, "leaked")
    contaminated_keys = (
        find_leaks(docs, benchmark, rule)
        .select(*DOCUMENT_KEY, F.lit(True).alias(leaked_col))
        .distinct()
    )
    return (
        join_on_document_key(docs, materialize(contaminated_keys))
        .filter(F.col(leaked_col).isNull())
        .drop(leaked_col)
    )


def _group_by_owner(
    text_indices: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into one list per distinct text index. ``text_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(np.diff(text_indices, prepend=-1)), len(text_indices)),
        values,
    )


def _seed_coverage_mask(
    n_words: int, seed_starts: np.ndarray, min_match: int
) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for offset in range(min_match):
        covered[seed_starts + offset] = True
    return covered


def _prepare_benchmark_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Tokenize and hash the benchmark items, skipping those too short to have a seed.

    Each ``item`` has its word hashes (``pattern``), its ordered ``seeds``, and the number of matched
    words required for a leak (``needed``).
    """

    def hash_items(texts: list[str]) -> tuple:
        words = Words.of(texts)
        starts = words.window_starts(rule.min_match)
        seeds = KarpRabin(words.hashes).windows(rule.min_match)[starts].view(np.int64)
        covered = _seed_coverage_mask(len(words.hashes), starts, rule.min_match)
        text_indices, lengths = np.unique(words.owners[covered], return_counts=True)
        patterns = _group_by_owner(
            words.owners[covered], words.hashes[covered].view(np.int64)
        )
        return (
            text_indices,
            patterns,
            _group_by_owner(words.owners[starts], seeds),
            list(map(rule.words_needed, lengths.tolist())),
        )

    item_key = F.struct("item_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    texts = benchmark.select(item_key.alias("item"), text_or_empty().alias("text"))
    return flat_map_texts(
        texts, "pattern array<long>, seeds array<long>, needed long", hash_items
    )


def _build_bloom_filter(seeds: DataFrame, n_blocks: int) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds, collecting at most one row per block to the driver."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    block_index = F.shiftrightunsigned("seed", _BLOCK_SHIFT) % n_blocks
    block_masks = (
        seeds.groupBy(block_index.alias("block"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _might_contain(blocks: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bitmasks = np.bitwise_or.reduce(
        [np.uint64(1) << ((seeds >> shift) & 63) for shift in _BIT_SHIFTS]
    )
    return blocks[(seeds >> _BLOCK_SHIFT) % len(blocks)] & bitmasks == bitmasks


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Extract the ``seeds`` of each ``document`` that pass the Bloom filter, skipping documents with none.

    Also returns the ``words`` in those seeds, with their ``starts`` and ``ends``. Gaps between
    excerpts are marked with a null word so that no tile can span them.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(texts: list[str]) -> tuple:
        words = Words.of(texts)
        starts = words.window_starts(min_match)
        seeds = KarpRabin(words.hashes).windows(min_match)[starts]
        is_candidate = _might_contain(broadcast_filter.value, seeds)
        starts = starts[is_candidate]
        seeds = seeds[is_candidate]

        covered = _seed_coverage_mask(len(words.hashes), starts, min_match)
        prev_covered = np.roll(covered, 1) & (np.diff(words.owners, prepend=-1) == 0)
        word_indices = np.flatnonzero(covered | prev_covered)
        text_indices = words.owners[word_indices]
        text_offsets = words.characters.text_starts[text_indices]
        return (
            np.unique(text_indices),
            _group_by_owner(words.owners[starts], seeds.view(np.int64)),
            _group_by_owner(
                text_indices,
                pa.array(
                    words.hashes[word_indices].view(np.int64),
                    mask=~covered[word_indices],
                ),
            ),
            _group_by_owner(text_indices, words.starts[word_indices] - text_offsets),
            _group_by_owner(text_indices, words.ends[word_indices] - text_offsets),
        )

    texts = select_keyed_texts(docs).select(
        F.struct(*DOCUMENT_KEY).alias("document"), "text"
    )
    return flat_map_texts(
        texts,
        "seeds array<long>, words array<long>, starts array<long>, ends array<long>",
        extract_excerpts,
    )


def _select_probe_seeds(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Select the seeds to use as join keys, with one row per ``item`` and ``seed``.

    Seeds shared by many items, as in a question template, would pair all of those items with every
    document containing the seed. To limit this fan-out, such seeds are assumed to match and pruned,
    most frequent first, as long as they cannot reach the leak threshold on their own. Every leak
    therefore still matches at least one remaining seed.

    ``reach`` is the number of words a seed covers beyond the assumed matches, and ``missing`` is the
    number of words the item still needs to reach the threshold.
    """
    occurrences = items.select(
        "item", "needed", F.posexplode("seeds").alias("start", "seed")
    )
    seed_positions = occurrences.groupBy("item", "needed", "seed").agg(
        F.collect_set("start").alias("starts")
    )
    seed_stats = lookup(
        seed_positions,
        seed_positions.groupBy("seed").agg(F.count("*").alias("n_items")),
        ["seed"],
    )
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("n_items", "seed", "starts")), asc=False
    )

    def select_probes(seeds: list[dict], words_needed: int) -> tuple:
        assumed_matches, probes = set(), []
        for seed in seeds:
            covered = {
                start + offset
                for start in seed["starts"]
                for offset in range(rule.min_match)
            }
            if (
                seed["n_items"] > 1
                and len(assumed_matches) + len(covered - assumed_matches) < words_needed
            ):
                assumed_matches |= covered
            else:
                probes.append((seed["seed"], covered))
        return [
            (seed, len(covered - assumed_matches))
            for seed, covered in probes
            if covered - assumed_matches
        ], words_needed - len(assumed_matches)

    item_seeds = seed_stats.groupBy("item", "needed").agg(
        seeds_by_frequency.alias("seeds")
    )
    schema = "probes array<struct<seed: long, reach: long>>, missing long"
    item_probes = with_computed_columns(
        item_seeds, schema, partial(map, select_probes), F.col("seeds"), F.col("needed")
    )
    return item_probes.select("item", "missing", F.inline("probes"))


def _with_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    def compute_tiles(
        words: list[int | None], starts: list[int], ends: list[int], pattern: list[int]
    ) -> tuple:
        tiles = find_greedy_tiles(pattern, words, min_match)
        spans = sorted(
            (starts[text_pos], ends[text_pos + length - 1], item_pos, length)
            for item_pos, text_pos, length in tiles
        )
        return spans, sum(length for _, _, length in tiles)

    return with_computed_columns(
        pairs,
        _TILES_SCHEMA,
        partial(map, compute_tiles),
        *map(F.col, ("words", "starts", "ends", "pattern")),
    )
