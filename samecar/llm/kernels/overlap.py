"""Count the shingles of each node that also occur in another component.

Each tile of nodes sends one query per distinct shingle to that shingle's hash bucket and gets back the common
ones. This limits skew: even a shingle that occurs in every node produces only one query per tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import counts_to_offsets
from samecar.llm.kernels.minhash import shingle_sets
from samecar.llm.kernels.parcels import pack_records, unpack_records
from samecar.llm.kernels.text import slice_batches

SHINGLE_QUERY_DTYPE = np.dtype(
    [("shingle", "<u8"), ("component", "<i8"), ("is_common", "?"), ("tile", "<i8")]
)
OVERLAP_SCHEMA = pa.schema({"node": pa.int64(), "common": pa.int64()})


def make_overlap_stages(
    width: int, num_buckets: int
) -> tuple[Callable, Callable, Callable]:
    """Return the query, resolve and count stages for `width`-word shingles hashed into `num_buckets` buckets."""

    def build_queries(nodes: pa.Table) -> pa.Table:
        """Build deduplicated shingle queries for one tile (`tile`, `component`, `text`), packed by bucket."""
        shingles, sizes = _extract_shingles(nodes, width)
        raw_queries = np.zeros(len(shingles), SHINGLE_QUERY_DTYPE)
        raw_queries["shingle"], raw_queries["tile"] = shingles, nodes["tile"][0].as_py()
        raw_queries["component"] = np.repeat(nodes["component"].to_numpy(), sizes)
        queries, _ = _merge_queries(raw_queries)
        return pa.table(pack_records(queries, queries["shingle"] % num_buckets))

    def resolve_queries(packed_queries: pa.Table) -> pa.Table:
        """Resolve one bucket's queries into a packed row of common shingles for each tile that has any."""
        queries = unpack_records(
            packed_queries["records"].combine_chunks(), SHINGLE_QUERY_DTYPE
        )
        merged, inverse = _merge_queries(queries)
        common = queries[merged["is_common"][inverse]]
        return pa.table(pack_records(common["shingle"], common["tile"]))

    def count_common_shingles(nodes: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the number of `common` shingles for each `node` in one tile."""
        shingles, sizes = _extract_shingles(nodes, width)
        is_common = np.isin(
            shingles,
            unpack_records(responses["records"].combine_chunks(), shingles.dtype),
        )
        return pa.table(
            [
                nodes["node"],
                np.diff(counts_to_offsets(is_common)[counts_to_offsets(sizes)]),
            ],
            OVERLAP_SCHEMA,
        )

    return build_queries, resolve_queries, count_common_shingles


def _extract_shingles(nodes: pa.Table, width: int) -> tuple[np.ndarray, list[int]]:
    sets = [
        shingles
        for batch in slice_batches(nodes.to_batches())
        for shingles in shingle_sets(batch["text"], width)
    ]
    return np.concatenate(sets), list(map(len, sets))


def _merge_queries(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate queries by shingle, marking those from multiple components as common. Also return the inverse index."""
    _, first_idx, inverse = np.unique(
        queries["shingle"], return_index=True, return_inverse=True
    )
    merged = queries[first_idx]
    is_common = queries["is_common"] | (
        queries["component"] != merged["component"][inverse]
    )
    merged["is_common"][inverse[is_common]] = True
    return merged, inverse
