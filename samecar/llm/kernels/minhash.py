"""Shingling, circulant MinHash signatures, and exact Jaccard matching within a bounded cell of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from samecar.llm.kernels.arrays import mix64, counts_to_offsets, sorted_unique
from samecar.llm.kernels.text import (
    slice_batches,
    tokenize,
    to_utf8_buffer,
    window_hashes,
)

SKETCH_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
UNIVERSE_SIZE = 1 << 21
SHINGLES_PER_STEP = 1024
LINKS_PER_BATCH = 10_000


class CirculantMinHash:
    """Computes a full MinHash signature from two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation maps shingles to positions in the universe. Coordinate k is the minimum over those
    positions of the second permutation, circularly shifted by k. A shingle's values for all shifts are contiguous
    in memory, so they take a single lookup.
    """

    def __init__(self, coordinates: int, seed: int, universe: int = UNIVERSE_SIZE):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(universe).astype(np.int32)
        self.ranks = rng.permutation(universe).astype(np.int32)
        self.shifted = sliding_window_view(
            np.resize(self.ranks, universe + coordinates - 1), coordinates
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a set of shingle hashes."""
        positions = self.scatter[shingles % len(self.scatter)]
        minima = np.full(self.shifted.shape[1], len(self.ranks), np.int32)
        for start in range(0, len(positions), SHINGLES_PER_STEP):
            np.minimum(
                minima,
                self.shifted[positions[start : start + SHINGLES_PER_STEP]].min(axis=0),
                out=minima,
            )
        return minima


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles. Short texts are padded to one shingle."""
    data, offsets = to_utf8_buffer(texts)
    words = tokenize(data.lower(), offsets)
    counts = words.counts()
    padding = np.maximum(width - counts, 0)
    shingles = window_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), width
    )
    spans = zip(counts, pairwise(counts_to_offsets(counts + padding)))
    return [
        sorted_unique(shingles[start : end - width + 1 if count else start])
        for count, (start, end) in spans
    ]


def sketch(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, band_size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute the `size`, `digest` and LSH band hashes of each document's shingle set."""
    hasher = CirculantMinHash(bands * band_size, seed)
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], width)
        signatures = np.array(
            [hasher.signature(shingles) for shingles in sets], np.uint64
        )
        buckets = mix64(np.arange(bands, dtype=np.uint64))
        for coordinates in signatures.reshape(len(sets), bands, band_size).transpose(
            2, 0, 1
        ):
            buckets = mix64(buckets + coordinates)
        band_lists = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * bands, buckets.ravel().view(np.int64)
        )
        digests = [hashlib.sha256(shingles).digest() for shingles in sets]
        yield pa.record_batch(
            [batch["key"], batch["doc_id"], list(map(len, sets)), digests, band_lists],
            SKETCH_SCHEMA,
        )


def link_cells(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield links spanning each cell's similar components. Rows (`cell`, `component`, `text`) must be sorted by cell."""
    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(
            batch["cell"].to_pylist(),
            batch["component"].to_pylist(),
            shingle_sets(batch["text"], width),
        )
    )
    cells = (list(zip(*cell)) for _, cell in groupby(rows, itemgetter(0)))
    links = (
        link
        for _, components, sets in cells
        for link in find_spanning_links(components, sets, percent)
    )
    while link_batch := list(islice(links, LINKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*link_batch))), LINK_SCHEMA)


def find_spanning_links(
    components: list[int], sets: list[np.ndarray], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of components linked by a pair of sets with Jaccard similarity of at least `percent`.

    Each probe compares one set with all others. The first probe is the most representative set of the largest
    component. Sets in or merged into that component are skipped, so a near-duplicate cluster takes a single probe.
    """
    labels = np.array(components)
    index = SetIndex(sets)
    _, inverse, component_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    probe_order = np.lexsort([index.quirk_counts, -component_sizes[inverse]]).tolist()
    for probe in probe_order:
        if probe == probe_order[0] or labels[probe] != labels[probe_order[0]]:
            intersections = index.intersection_sizes(probe)
            is_similar = 100 * intersections >= percent * (
                index.sizes + index.sizes[probe] - intersections
            )
            if matched_labels := sorted_unique(
                labels[is_similar & (labels != labels[probe])]
            ).tolist():
                yield from ((int(labels[probe]), label) for label in matched_labels)
                labels[np.isin(labels, matched_labels)] = labels[probe]


class SetIndex:
    """Inverted index for exact one-to-many intersection sizes. Query cost scales with set differences, not set size.

    Each set is indexed by its delta: its symmetric difference from the shingles found in a majority of the sets.
    Two sets have the same symmetric difference as their deltas. `quirk_counts` holds the size of each delta.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        is_majority = 2 * doc_freqs > len(sets)
        is_majority_entry = is_majority[shingle_ids]
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        is_missing[
            set_ids[is_majority_entry],
            counts_to_offsets(is_majority)[shingle_ids[is_majority_entry]],
        ] = False
        missing_set_ids, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~is_majority_entry], missing_set_ids])
        deltas = np.concatenate(
            [shingle_ids[~is_majority_entry], np.flatnonzero(is_majority)[missing_cols]]
        )
        self.quirk_counts = np.bincount(set_ids, minlength=len(sets))
        self._quirks = _group_values_by_key(set_ids, deltas, len(sets))
        self._owners = _group_values_by_key(deltas, set_ids, len(doc_freqs))

    def intersection_sizes(self, probe: int) -> np.ndarray:
        """Return the number of shingles each set shares with the set at index `probe`."""
        postings = self._owners.take(self._quirks[probe].values).flatten().to_numpy()
        diff_sizes = (
            self.quirk_counts
            + self.quirk_counts[probe]
            - 2 * np.bincount(postings, minlength=len(self.sizes))
        )
        return (self.sizes + self.sizes[probe] - diff_sizes) // 2


def _group_values_by_key(
    keys: np.ndarray, values: np.ndarray, num_keys: int
) -> pa.LargeListArray:
    """Group `values` into one list per key, for keys 0 to `num_keys` - 1."""
    return pa.LargeListArray.from_arrays(
        counts_to_offsets(np.bincount(keys, minlength=num_keys)),
        values[np.argsort(keys)],
    )
