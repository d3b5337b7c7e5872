"""Vectorized tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samecar.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    mix64,
    counts_to_offsets,
    split_by_size,
)

WHITESPACE = b" \t\n\v\f\r"
# Byte class table that makes `tokenize` split words on ASCII whitespace.
WORDS = bytes(byte not in WHITESPACE for byte in range(256))
# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20


class Tokens(NamedTuple):
    """Tokens as byte spans of `data`. Text i starts at byte `offsets[i]` and at token `bounds[i]`."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return span_hashes(self.data, self.starts, self.ends)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow string array over `data`. `offsets` must fall on character boundaries."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def tokenize(data: bytes, offsets: np.ndarray, class_table: bytes = WORDS) -> Tokens:
    """Split each text into maximal runs of bytes of the same class. Runs of class 0 are dropped as delimiters."""
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    return Tokens(
        data,
        offsets,
        starts,
        boundaries[token_runs + 1],
        np.searchsorted(starts, offsets),
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset of `data` as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte blocks."""
    block_counts = np.maximum(ends - starts + 7, 8) >> 3
    span_idx, block_idx = expand_counts(block_counts)
    block_starts = starts[span_idx] + 8 * block_idx
    excess_bits = 8 * np.maximum(block_starts + 8 - ends[span_idx], 0)
    block_hashes = mix64(
        (sliding_uint64(data)[block_starts] << excess_bits.view(np.uint64))
        + block_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    return mix64(
        np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])
        + (ends - starts).view(np.uint64)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes
