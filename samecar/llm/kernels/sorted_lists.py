"""Top-k inner product search using only sorted access (the NRA algorithm of Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samecar.llm.kernels.arrays import expand_counts

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
BOUNDS_PER_STEP = 1 << 19


class TopKResult(NamedTuple):
    """The top-k candidates for one query, and the scan `depth` in the sorted lists at which its search ended."""

    query_id: int
    vec_ids: np.ndarray
    scores: np.ndarray
    depth: int


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int
) -> pa.Table:
    """Return the top `k` candidates in a block for each query. Both tables have `vec_id` and `embedding`."""
    if not queries.num_rows or not candidates.num_rows:
        return MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    embeddings = [
        table["embedding"].combine_chunks().cast(pa.list_(pa.float64()))
        for table in (queries, candidates)
    ]
    query_vectors, candidate_vectors = np.split(
        _quantize(pa.concat_arrays(embeddings), scale), [queries.num_rows]
    )
    results = list(
        find_best_matches(
            queries["vec_id"].to_numpy(),
            query_vectors,
            candidates["vec_id"].to_numpy(),
            candidate_vectors,
            k,
        )
    )
    query_ids, vec_ids, scores, _ = zip(*results)
    clipped_scores = np.clip(np.concatenate(scores), -(2**63), 2**63 - 1).astype(
        np.int64
    )
    return pa.table(
        [
            np.repeat(query_ids, list(map(len, vec_ids))),
            np.concatenate(vec_ids),
            clipped_scores,
        ],
        MATCH_SCHEMA,
    )


def find_best_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[TopKResult]:
    """Yield each query's top `k` as soon as no other candidate can displace them. Earlier rows win ties.

    Candidates are sorted by descending magnitude in each dimension. This order works for query values of either
    sign, so all queries share one scan. Each round reads half of the remaining entries. The next entry in a list
    bounds the magnitude of all its unread entries, which gives a lower and an upper bound on every score. Bounds
    only tighten, so a candidate ruled out for a whole batch of queries is pruned. Full vectors are looked up only
    for the final candidates.
    """
    num_candidates, num_dims = vectors.shape
    sorted_indices = np.argsort(-np.abs(vectors), axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)
    seen_values = np.zeros_like(vectors)
    unseen_mask = np.ones_like(vectors)
    query_batches = np.array_split(
        np.arange(len(queries)), len(queries) * num_candidates // BOUNDS_PER_STEP + 1
    )
    pending = [(query_idx, np.arange(num_candidates)) for query_idx in query_batches]
    depth = 0
    while pending:
        stop = num_candidates - (num_candidates - depth) // 2
        scan_idx = sorted_indices[depth:stop], np.arange(num_dims)
        seen_values[scan_idx], unseen_mask[scan_idx], depth = (
            sorted_values[depth:stop],
            0,
            stop,
        )
        frontier = np.abs(sorted_values[depth]) if depth < num_candidates else 0
        next_pending = []
        for query_idx, candidate_idx in pending:
            partial_scores = queries[query_idx] @ seen_values[candidate_idx].T
            slack = (np.abs(queries[query_idx]) * frontier) @ unseen_mask[
                candidate_idx
            ].T
            is_viable = _flag_viable_candidates(
                partial_scores - slack,
                partial_scores + slack,
                query_ids[query_idx, None] != vec_ids[candidate_idx],
                k,
            )
            is_resolved = (is_viable.sum(axis=1) <= k) | ~(is_viable & (slack > 0)).any(
                axis=1
            )
            for query, candidate_mask in zip(
                query_idx[is_resolved], is_viable[is_resolved]
            ):
                scores = vectors[candidate_idx[candidate_mask]] @ queries[query]
                top_k = np.argsort(-scores, kind="stable")[:k]
                yield TopKResult(
                    query_ids[query],
                    vec_ids[candidate_idx[candidate_mask][top_k]],
                    scores[top_k],
                    depth,
                )
            if not is_resolved.all():
                next_pending.append(
                    (
                        query_idx[~is_resolved],
                        candidate_idx[is_viable[~is_resolved].any(axis=0)],
                    )
                )
        pending = next_pending


def _flag_viable_candidates(
    lower: np.ndarray, upper: np.ndarray, is_eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the eligible candidates whose upper bound is at least the k-th largest lower bound."""
    kth = max(lower.shape[1] - k, 0)
    threshold = np.partition(
        np.where(is_eligible, lower, lower.min(initial=0)), kth, axis=1
    )[:, kth, None]
    return is_eligible & (upper >= threshold)


def _quantize(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Return a zero-padded matrix of floor(scale * x), using the fastest dtype that keeps all score bounds exact."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[expand_counts(lengths)] = np.floor(scale * embeddings.flatten().to_numpy())
    max_bound = int(np.abs(matrix).max(initial=0)) ** 2 * matrix.shape[1]
    if max_bound < 2**53:
        return matrix
    return (
        matrix.astype(np.int64)
        if max_bound < 2**63
        else np.frompyfunc(int, 1, 1)(matrix)
    )
