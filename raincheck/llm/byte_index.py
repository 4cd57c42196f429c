"""Near-duplicate search over 64-bit fingerprints, using an inverted index of their bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. The index
has one posting list per position and byte value. Within a list, pairs with at least ``8 - d``
matching bytes become candidates, and their Hamming distance is then verified. Only the first
``d + 1`` positions are indexed, since a near-duplicate pair cannot differ in all of them.

A posting list that is too long for one task is never truncated. It is split recursively on one more
position, and each near-duplicate pair stays together in at least one sublist. A list is therefore
keyed by a *mask* of the bits its members share and by the *value* of those bits.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.components import find_local_roots
from raincheck.sources.literals import create_local_dataframe
from raincheck.sources.scratch import materialize

_FINGERPRINT_BYTES = 8
_POSTING_LIST_KEY = ["mask", "value"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_list_length: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` that cluster the distinct values of ``fingerprint`` into near-duplicates.

    The connected components are the same as for all pairs within ``max_distance`` bits. Each task
    returns a spanning forest of the pairs it verifies, so the edge count stays linear even in dense
    clusters. ``max_list_length`` bounds the work per task and does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_list_length < 2**max_distance:
        raise ValueError(
            "the distance must be from 0 to 7 bits, and a list must have room for 2**distance members"
        )
    postings = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    masks = [0]
    edge_dfs = []
    while masks:
        postings = _split_posting_lists(postings, masks, max_distance)
        oversized_lists = materialize(
            postings.groupBy(*_POSTING_LIST_KEY)
            .count()
            .filter(F.col("count") > max_list_length)
        )
        edge_dfs.append(
            _find_posting_list_edges(
                postings.join(oversized_lists, _POSTING_LIST_KEY, "left_anti"),
                max_distance,
            )
        )
        # Safe to collect: the mask count is bounded by the combinations of positions, regardless of the data.
        if masks := [
            row.mask for row in oversized_lists.select("mask").distinct().collect()
        ]:
            postings = materialize(
                postings.join(oversized_lists, _POSTING_LIST_KEY, "left_semi")
            )
    return reduce(DataFrame.union, edge_dfs)


def expand_mask(mask: int, max_distance: int) -> list[int]:
    """Return the child masks used to split a posting list.

    A near-duplicate pair that matches on ``mask`` also matches on at least one child mask. Each child
    adds one of ``max_distance + 1`` disjoint bit blocks. Blocks are bytes while enough remain, then
    nibbles, and so on. Bytes are only added in ascending order, since a pair is always found through
    its lowest matching bytes.
    """
    for width in (8, 4, 2, 1):
        blocks = [
            block
            for shift in range(0, 64, width)
            if not mask & (block := (2**width - 1) << shift)
        ]
        if len(blocks) > max_distance:
            return [
                mask | block
                for block in blocks[: max_distance + 1]
                if width < 8 or block > mask
            ]
    raise ValueError("all members of such a list are close to each other")


def _split_posting_lists(
    postings: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    mask_pairs = [
        (mask, _to_signed_int64(child_mask))
        for mask in masks
        for child_mask in expand_mask(mask % 2**64, max_distance)
    ]
    mask_lookup = F.broadcast(
        create_local_dataframe(
            postings.sparkSession, {"mask": "long", "wider": "long"}, mask_pairs
        )
    )
    split_postings = postings.join(mask_lookup, "mask").select(
        F.col("wider").alias("mask"), "fingerprint"
    )
    if len({child_mask for _, child_mask in mask_pairs}) < len(mask_pairs):
        split_postings = split_postings.distinct()
    return split_postings.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _find_posting_list_edges(postings: DataFrame, max_distance: int) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_build_spanning_forest(batch["members"], max_distance)),
                names=["a", "b"],
            )

    posting_lists = postings.groupBy(*_POSTING_LIST_KEY).agg(
        F.collect_list("fingerprint").alias("members")
    )
    # The spanning forest depends on which lists share a batch, so sort to make task retries deterministic.
    sorted_lists = posting_lists.filter(F.size("members") > 1).sortWithinPartitions(
        *_POSTING_LIST_KEY
    )
    return sorted_lists.select("members").mapInArrow(
        find_partition_edges, "a long, b long"
    )


def _build_spanning_forest(
    posting_lists: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of the near-duplicate pairs in each list, as a 2 x N array of fingerprints.

    Pairs already known to be connected are skipped, so memory stays linear in dense clusters.
    """
    longest_first = posting_lists.take(
        np.argsort(-posting_lists.value_lengths().to_numpy())
    )
    members = roots = longest_first.flatten().to_numpy()
    pending_pairs, n_pending = [], 0
    for pair_indices in _iter_close_pairs(
        members, longest_first.value_lengths().to_numpy(), max_distance
    ):
        root_pairs = roots[pair_indices]
        pending_pairs.append(
            root_pairs.compress(root_pairs[0] != root_pairs[1], axis=1)
        )
        if (n_pending := n_pending + pending_pairs[-1].shape[1]) > len(members):
            roots = _union_roots(roots, np.hstack(pending_pairs))
            pending_pairs = []
            n_pending = 0
    if n_pending:
        roots = _union_roots(roots, np.hstack(pending_pairs))
    return np.unique(
        np.stack([members, roots]).compress(members != roots, axis=1), axis=1
    )


def _iter_close_pairs(
    members: np.ndarray, lengths: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of near-duplicate pairs in flattened posting lists, which must be sorted longest first.

    Each member is compared with the one at lag 1, 2, ..., vectorized across all lists that are long enough.
    """
    list_ends = np.cumsum(lengths)
    list_end_by_member = np.repeat(list_ends, lengths)
    lags = np.arange(1, lengths.max(initial=0))
    for lag, stop in zip(
        lags.tolist(), list_ends[np.searchsorted(-lengths, -lags) - 1].tolist()
    ):
        diff_bits = (members[: stop - lag] ^ members[lag:stop]).view(np.uint64)
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(
            n_matching_bytes >= _FINGERPRINT_BYTES - max_distance
        )
        if len(candidates):
            is_match = (candidates + lag < list_end_by_member[candidates]) & (
                np.bitwise_count(diff_bits[candidates]) <= max_distance
            )
            yield np.add.outer([0, lag], candidates[is_match])


def _union_roots(roots: np.ndarray, root_pairs: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``root_pairs`` and return the updated roots."""
    old_roots, new_roots = find_local_roots(*root_pairs)
    sort_order = np.argsort(old_roots)
    match_indices = sort_order[
        np.searchsorted(old_roots, roots, sorter=sort_order).clip(
            max=len(old_roots) - 1
        )
    ]
    return np.where(old_roots[match_indices] == roots, new_roots[match_indices], roots)
