"""Link each duplicate window of words to an earlier occurrence with the same fingerprint."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import expand_counts, mix64, run_starts
from samecar.llm.kernels.parcels import pack_records, unpack_records
from samecar.llm.kernels.text import (
    slice_batches,
    tokenize,
    to_utf8_buffer,
    window_hashes,
)

SIGHTING = np.dtype([("fingerprint", "<u8"), ("key", "<i8"), ("start", "<i4")])
LINKS = pa.schema(
    {
        "key": pa.int64(),
        "start": pa.int32(),
        "source": pa.int64(),
        "source_start": pa.int32(),
    }
)
SLICE_BYTES = 4 << 20
SIGHTINGS_PER_MERGE = 1 << 20


def sight_windows(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint every sliding window of the documents (`key`, `text`) and pack the occurrences by bucket.

    To avoid hot keys, only the first occurrence of a window in each slice goes to that window's bucket. Windows
    that repeat within a slice are linked to each other in a bucket chosen per slice.
    """
    for batch in slice_batches(batches, SLICE_BYTES):
        keys = batch["key"].to_numpy()
        words = tokenize(*to_utf8_buffer(batch["text"]))
        hashes = words.hashes()
        doc_idx, starts = expand_counts(np.maximum(words.counts() - width + 1, 0))
        window_idx = words.bounds[doc_idx] + starts
        occurrences = np.rec.fromarrays(
            [window_hashes(hashes, width)[window_idx], keys[doc_idx], starts],
            dtype=SIGHTING,
        )
        first_idx, duplicate_idx, source_idx = _match_first_occurrences(occurrences)
        # Bucket by an independent hash, so fingerprints only need to be unique within a bucket.
        yield pack_records(
            occurrences.take(first_idx),
            window_hashes(mix64(hashes), width)[window_idx[first_idx]] % buckets,
        )
        repeated_idx = np.union1d(duplicate_idx, source_idx)
        yield pack_records(
            occurrences.take(repeated_idx),
            (mix64(keys[:1].view(np.uint64)) % buckets).repeat(len(repeated_idx)),
        )


def link_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the duplicate windows in one bucket, keeping only each fingerprint's earliest occurrence so far in memory."""
    earliest = np.empty(0, SIGHTING)
    for chunks in _iter_batch_groups(batches):
        occurrences = np.concatenate([earliest, *chunks])
        first_idx, duplicate_idx, source_idx = _match_first_occurrences(occurrences)
        earliest = occurrences.take(first_idx)
        keys = occurrences["key"]
        starts = occurrences["start"]
        yield pa.record_batch(
            [
                keys[duplicate_idx],
                starts[duplicate_idx],
                keys[source_idx],
                starts[source_idx],
            ],
            LINKS,
        )


def _match_first_occurrences(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each fingerprint's first occurrence, the duplicates, and each duplicate's first occurrence."""
    order = np.argsort(occurrences["fingerprint"])
    group_sizes = np.diff(
        run_starts(occurrences["fingerprint"][order]), append=len(order)
    )
    repeated_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    group_idx, rank = expand_counts(group_sizes[group_sizes > 1])
    keys = occurrences["key"]
    starts = occurrences["start"]
    repeated_idx = repeated_idx[
        np.lexsort([starts[repeated_idx], keys[repeated_idx], group_idx])
    ]
    duplicate_idx = repeated_idx[rank > 0]
    source_idx = repeated_idx[rank == 0][group_idx[rank > 0]]
    is_first = np.ones(len(occurrences), bool)
    is_first[duplicate_idx] = False
    is_distinct = (keys[duplicate_idx] != keys[source_idx]) | (
        starts[duplicate_idx] != starts[source_idx]
    )
    return np.flatnonzero(is_first), duplicate_idx[is_distinct], source_idx[is_distinct]


def _iter_batch_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    buffer = []
    for batch in batches:
        buffer.append(unpack_records(batch["records"], SIGHTING))
        if sum(map(len, buffer)) >= SIGHTINGS_PER_MERGE:
            yield buffer
            buffer = []
    yield buffer
