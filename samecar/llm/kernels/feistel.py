"""A keyed permutation of 0 .. size - 1 that needs no lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import mix64

ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, seed: int, inverse: bool = False
) -> np.ndarray:
    """Map indices in [0, size) through the permutation determined by `seed`, or its inverse if `inverse` is set.

    A Feistel network permutes the integers below the next power of four. Results outside [0, size) are fed back
    through the network (cycle walking), which takes fewer than four passes on average.
    """
    values = np.array(indices, np.int64).view(np.uint64)
    if (values >= size).any():
        raise ValueError(f"Only the numbers from 0 to {size - 1} can be permuted")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    keys = mix64(
        mix64(np.full(ROUNDS, seed % 2**64, np.uint64))
        + np.arange(ROUNDS, dtype=np.uint64)
    )
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _apply_feistel_rounds(
            values[pending], half_bits, keys[::-1] if inverse else keys
        )
        pending = pending[values[pending] >= size]
    return values.view(np.int64)


def permutation(size: int, seed: int):
    """Return a function that applies `permute` to an Arrow array."""

    def permute_array(indices: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), size, seed))

    return permute_array


def _apply_feistel_rounds(
    values: np.ndarray, half_bits: int, keys: np.ndarray
) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for key in keys:
        left, right = right, left ^ (mix64(right ^ key) & mask)
    return (right << half_bits) | left
