"""Map-side combiner for connected components: run union-find on each chunk of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def local_leaders(
    batches: Iterator[pa.RecordBatch], chunk_links: int
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within each chunk of edges (`a`, `b`, `a_rank`, `b_rank`).

    Yields each `node` with its `leader`, the lowest-ranked node in its component.
    """
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_links:
            yield _leaders(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _leaders(pa.Table.from_batches(chunk))


def _leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([edges["a_rank"], edges["b_rank"]])[first_indices]
    )
    nodes = nodes[rank_order]
    left, right = np.split(np.argsort(rank_order)[inverse_indices], 2)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})
