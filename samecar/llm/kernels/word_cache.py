"""Cache token ids by word, so that a task does not re-encode repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samecar.llm.kernels.text import span_hashes, to_utf8_buffer

MOST_CACHED_BYTES = 24 << 20


class WordCache:
    """Array-backed cache of token ids by word. Hash matches are verified by string comparison. Cleared when full."""

    def __init__(self):
        self._clear()

    def ids_of(
        self,
        words: pa.Array,
        bounds: np.ndarray,
        encode: Callable[[pa.Array], pa.LargeListArray],
    ) -> pa.LargeListArray:
        """Return the token ids of each text, whose `words` are delimited by `bounds`. Call `encode` on cache misses."""
        if self._words.nbytes + self._ids.nbytes > MOST_CACHED_BYTES:
            self._clear()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(
            dict_encoded.dictionary.cast(pa.large_string()), encode
        )
        ids_by_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.to_numpy()[bounds], ids_by_word.values
        )

    def _places(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.LargeListArray]
    ) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and inserting any that are missing."""
        data, offsets = to_utf8_buffer(words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        slots = np.searchsorted(self._hashes, hashes)
        entry_indices = self._place_by_hash[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entry_indices), words).fill_null(True)
        )
        if len(misses):
            entry_indices[misses] = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._place_by_hash = np.insert(
                self._place_by_hash, slots[misses], entry_indices[misses]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, encode(self._words[-len(misses) :])]
            )
        cache_indices = np.empty_like(entry_indices)
        cache_indices[order] = entry_indices
        return cache_indices

    def _clear(self) -> None:
        """Reset the cache to a null sentinel with the maximum hash, which keeps every lookup in bounds."""
        self._words, self._ids = pa.array([None], pa.large_string()), pa.array(
            [[]], pa.large_list(pa.int32())
        )
        self._hashes, self._place_by_hash = np.array(
            [2**64 - 1], np.uint64
        ), np.zeros(1, np.int32)
