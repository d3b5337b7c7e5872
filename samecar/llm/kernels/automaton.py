"""A deterministic finite automaton (DFA) that accepts exactly the token sequences a list of BPE merges can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA" (2024). It
starts from one state with a self-loop for every base symbol and applies a gadget for each merge (u, v) in turn:

- add an arc labelled uv parallel to every path u v;
- redirect the arcs labelled u to a copy of their target with no arc for v, since u and v would have merged.

All arcs with the same label share a target state, so a state is identified by the set of labels it rejects. A
state that rejects v also rejects tokens formed by later merges that extend v to the right. Labels are numbered
so that these form a contiguous range. Each gadget then rejects one range, and the transition table is a sorted
array of range boundaries instead of a states x labels matrix.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from samecar.llm.kernels.arrays import counts_to_offsets

Merge = tuple[int, int, int]
# Below this number of remaining words, a vectorized step is slower than a scalar loop.
MIN_WORDS_PER_STEP = 16


class TokenAutomaton:
    """A BPE DFA compiled from base symbol ids and `merges` (left, right, merged) in descending priority order."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        # The word separator is the largest token id plus one. It leads to the start state, which allows every label.
        self.gap = max([*symbols, *(merged for _, _, merged in merges)]) + 1
        token_symbols = self._apply_gadgets(symbols, merges)
        self._index_spellings(token_symbols)

    def has_arc(self, prev_tokens: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether the state reached by each of `prev_tokens` has an arc for the corresponding label."""
        return (
            np.searchsorted(
                self.limits, self.row[prev_tokens] + self.column[labels], side="right"
            )
            % 2
            == 0
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated, non-empty words of base symbols, returning token ids and per-word offsets.

        Every prefix of a word corresponds to exactly one path. All words advance in lockstep, one symbol at a time.
        Among the tokens ending at each position, the path takes the one allowed by the state at that token's start.
        """
        offsets = counts_to_offsets(lengths)
        separator_positions = offsets + np.arange(len(offsets))
        labels = self._longest_labels(
            np.insert(symbols.astype(np.int64), offsets, self.gap)
        )
        positions = separator_positions[:-1] + 1
        while len(positions) >= MIN_WORDS_PER_STEP:
            pending = positions
            while len(pending):
                tokens = labels[pending]
                is_rejected = ~self.has_arc(
                    labels[pending - self.length[tokens]], tokens
                )
                pending = pending[is_rejected]
                labels[pending] = self.shorter[tokens[is_rejected]]
            positions = positions[labels[positions + 1] != self.gap] + 1
        self._finish_singly(labels, positions)
        is_token_end = np.zeros(len(labels), bool)
        positions = separator_positions[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.length[labels[positions]]
            positions = positions[labels[positions] != self.gap]
        token_ends = np.flatnonzero(is_token_end)
        return labels[token_ends], np.searchsorted(token_ends, separator_positions)

    def _finish_singly(self, labels: np.ndarray, positions: np.ndarray) -> None:
        """Finish encoding the longest words from `positions`, using the same transitions in a scalar loop."""
        tables = labels, self.limits, self.row, self.column, self.length, self.shorter
        label, limits, row, column, length, shorter = map(memoryview, tables)
        for pos in positions.tolist():
            while (token := label[pos]) != self.gap:
                while (
                    bisect_right(
                        limits, row[label[pos - length[token]]] + column[token]
                    )
                    % 2
                ):
                    token = shorter[token]
                label[pos] = token
                pos += 1

    def _apply_gadgets(
        self, symbols: Sequence[int], merges: Sequence[Merge]
    ) -> dict[int, tuple[int, ...]]:
        """Build the transition table and return a mapping from each reachable token to its base symbols."""
        subtree_size = [1] * self.gap
        for left, _, merged in reversed(merges):
            subtree_size[left] += subtree_size[merged]
        # A token's range covers its own column and those of the tokens that later merges derive from it.
        start, stop = [0] * (self.gap + 1), [0] * self.gap
        for symbol, offset in zip(
            symbols,
            counts_to_offsets([subtree_size[symbol] for symbol in symbols]).tolist(),
        ):
            start[symbol], stop[symbol] = offset, offset + subtree_size[symbol]
        target = [array("i")] * (self.gap + 1)
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if (
                left in token_symbols
                and right in token_symbols
                and bisect_right(target[left], start[right]) % 2 == 0
            ):
                target[merged], target[left] = target[right], _add_range(
                    target[left], start[right], stop[right]
                )
                start[merged], stop[merged] = (
                    stop[left] - subtree_size[merged],
                    stop[left],
                )
                stop[left] = start[merged]
                token_symbols[merged] = token_symbols[left] + token_symbols[right]

        states: dict[bytes, int] = {}
        width = self.gap + 1
        self.row = width * np.array(
            [states.setdefault(limits.tobytes(), len(states)) for limits in target]
        )
        self.column = np.array(start)
        rows = (
            width * state + np.frombuffer(limits, np.intc).astype(np.int64)
            for limits, state in states.items()
        )
        self.limits = np.concatenate(list(rows))
        return token_symbols

    def _index_spellings(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a trie of reversed symbol sequences to look up the tokens ending at a position, longest first."""
        self.length = np.zeros(self.gap + 1, np.int64)
        self.shorter = np.full(self.gap + 1, self.gap)
        children, longest = {}, [self.gap]
        for token, symbols in sorted(
            token_symbols.items(), key=lambda entry: len(entry[1])
        ):
            node = 0
            for symbol in reversed(symbols):
                parent = node
                node = children.setdefault(node * (self.gap + 1) + symbol, len(longest))
                if node == len(longest):
                    longest.append(longest[parent])
            self.length[token], self.shorter[token], longest[node] = (
                len(symbols),
                longest[node],
                token,
            )
        self.branches, self.children = np.array(
            [*sorted(children.items()), (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self.longest = np.array(longest)

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(symbols), np.int64)
        positions, depth = np.arange(len(symbols)), 0
        while len(positions):
            branch_keys = nodes[positions] * (self.gap + 1) + symbols[positions - depth]
            indices = np.searchsorted(self.branches, branch_keys)
            has_child = self.branches[indices] == branch_keys
            positions, depth = positions[has_child], depth + 1
            nodes[positions] = self.children[indices[has_child]]
        return self.longest[nodes]


def _add_range(limits: array, start: int, stop: int) -> array:
    """Return the sorted boundaries of the disjoint ranges in `limits` after merging in [start, stop)."""
    lo = bisect_left(limits, start)
    hi = bisect_right(limits, stop)
    return (
        limits[:lo]
        + array("i", [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0))
        + limits[hi:]
    )
