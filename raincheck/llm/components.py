"""Connected components by iterative contraction, for graphs too large for a single machine."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.tokens import mix64
from raincheck.operators.lookup import lookup
from raincheck.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_batch: int = 2**20) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its ``root``, the node that represents its component.

    In each iteration, tasks compute local components over bounded batches of edges. If a node is
    assigned conflicting roots, edges between those roots become the input to the next iteration.
    Roots are chosen pseudorandomly, so the graph shrinks by a constant factor regardless of its
    topology, and a high-degree node can be spread across any number of tasks.
    """
    root_mappings = []
    for iteration in itertools.count():
        local_roots = materialize(_contract_edges(edges, iteration, edges_per_batch))
        root_bounds = local_roots.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("rival")
        )
        root_mappings.append(root_bounds.drop("rival"))
        conflicts = root_bounds.filter(F.col("root") != F.col("rival"))
        if conflicts.isEmpty():
            break
        root_pairs = lookup(
            local_roots.toDF("node", "other"), conflicts, ["node"]
        ).filter(F.col("other") != F.col("root"))
        edges = root_pairs.select(F.col("root").alias("a"), F.col("other").alias("b"))
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = lookup(mapping, roots.toDF("root", "final"), ["root"], "left")
        roots = resolved.select("node", F.coalesce("final", "root").alias("root"))
    return roots


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges and return ``(nodes, roots)``. ``seed`` determines the choice of roots."""
    endpoints = np.concatenate([src, dst])
    priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, ranks = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    left, right = ranks[: len(src)], ranks[len(src) :]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return nodes, nodes[parents]


def _contract_edges(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    def assign_local_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batch in _rebatch(batches, edges_per_batch):
            nodes, roots = find_local_roots(
                edge_batch["a"].to_numpy(), edge_batch["b"].to_numpy(), seed
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    symmetric_edges = edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))
    return symmetric_edges.hint("rebalance", "a").mapInArrow(
        assign_local_roots, "node long, root long"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
