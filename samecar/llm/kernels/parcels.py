"""Pack many small records into one binary payload per shuffle key (`address`) to avoid shuffling a row per record."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samecar.llm.kernels.arrays import expand_counts, counts_to_offsets, run_starts
from samecar.llm.kernels.text import to_string_array, to_utf8_buffer

PACKED_RECORDS_SCHEMA = pa.schema({"address": pa.int64(), "records": pa.binary()})


def pack_records(records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Pack records into one payload per key, transposed into byte planes so that high-order bytes compress well."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = run_starts(keys[order])
    counts = np.diff(starts, append=len(order))
    count_order = np.argsort(counts)
    starts = starts[count_order]
    counts = counts[count_order]
    payload_idx, positions = expand_counts(counts)
    planes = _transpose_bytes(
        records.take(order[starts[payload_idx] + positions]).tobytes(),
        counts,
        records.itemsize,
        back=False,
    )
    payloads = to_string_array(
        planes, records.itemsize * counts_to_offsets(counts)
    ).view(pa.large_binary())
    return pa.record_batch(
        [keys[order[starts]].astype(np.int64), payloads], PACKED_RECORDS_SCHEMA
    )


def unpack_records(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack the records from all `payloads`, in no particular order."""
    planes, offsets = to_utf8_buffer(
        payloads.take(pc.sort_indices(pc.binary_length(payloads)))
    )
    return np.frombuffer(
        _transpose_bytes(
            planes, np.diff(offsets) // dtype.itemsize, dtype.itemsize, back=True
        ),
        dtype,
    )


def _transpose_bytes(data: bytes, counts: np.ndarray, width: int, back: bool) -> bytes:
    """Transpose payloads, sorted by ascending `counts`, into byte planes, or into records if `back` is set.

    Payloads of equal size are transposed together, because a large corpus produces many tiny ones.
    """
    group_starts = run_starts(counts)
    size_groups = np.split(
        np.frombuffer(data, np.uint8),
        width * counts_to_offsets(counts)[group_starts[1:]],
    )
    shapes = (
        (-1, width, count) if back else (-1, count, width)
        for count in counts[group_starts]
    )
    return b"".join(
        payloads.reshape(shape).swapaxes(1, 2).tobytes()
        for payloads, shape in zip(size_groups, shapes)
    )
