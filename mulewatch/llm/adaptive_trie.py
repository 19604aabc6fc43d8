"""Code lengths under adaptive byte-context tries, which are reset for each text and updated after each coded byte.

The trie state at each symbol depends only on the preceding text, so the tries for a whole batch are built one level at
a time by sorting, with no per-byte loop.
"""

from __future__ import annotations

import numpy as np

from mulewatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
    row_sums,
    find_run_starts,
)

# 256 byte values plus an end-of-text symbol.
ALPHABET_SIZE = 257

_EXCLUSION_BATCH_SIZE = 1 << 20


class _TrieLevel:
    """Statistics for one trie level at each position, just before that position's symbol is coded.

    The context has occurred ``total`` times with ``distinct`` different symbols, and ``count`` times with the current
    symbol. ``novel`` holds the positions where ``count`` is 0, sorted by context and then by position.
    """

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        positions = np.arange(len(symbols))
        _, self.nodes, node_counts = np.unique(
            contexts * ALPHABET_SIZE + symbols, return_inverse=True, return_counts=True
        )
        self._visits = np.sort(self.nodes * len(positions) + positions)
        self._visit_offsets = lengths_to_offsets(node_counts)
        self.count, self.total, self.distinct = np.empty((3, len(positions)), np.int32)
        self.count[self._visits % len(positions)] = concat_ranges(0, node_counts)

        context_order = np.argsort(contexts, kind="stable")
        starts = find_run_starts(contexts[context_order])
        lengths = np.diff(starts, append=len(positions))
        is_novel = self.count[context_order] == 0
        novel_before = np.cumsum(is_novel) - is_novel
        self.total[context_order] = concat_ranges(0, lengths)
        self.distinct[context_order] = novel_before - np.repeat(
            novel_before[starts], lengths
        )
        self.novel = context_order[is_novel]

    def excluded_by(self, next_level: _TrieLevel) -> np.ndarray:
        """For each novel position in ``next_level``, sum this level's counts of the symbols its context excludes."""
        sizes = next_level.distinct[next_level.novel]
        counts = []
        for batch in iter_row_slices(lengths_to_offsets(sizes), _EXCLUSION_BATCH_SIZE):
            nodes = self.nodes[
                next_level.novel[
                    concat_ranges(
                        np.arange(batch.start, batch.stop) - sizes[batch], sizes[batch]
                    )
                ]
            ]
            visit_keys = nodes * len(self.nodes) + np.repeat(
                next_level.novel[batch], sizes[batch]
            )
            prior_visits = (
                np.searchsorted(self._visits, visit_keys) - self._visit_offsets[nodes]
            )
            counts.append(row_sums(prior_visits, lengths_to_offsets(sizes[batch])))
        return np.concatenate(counts)


def code_bits(
    data: np.ndarray,
    offsets: np.ndarray,
    order: int,
    discount: float,
    escape_weight: float,
) -> np.ndarray:
    """Return the code length of each text in bits, including its end-of-text symbol.

    Each distinct symbol in a context has its count reduced by ``discount`` and adds ``escape_weight`` to the escape.
    """
    symbols = np.insert(data.astype(np.int16), offsets[1:], ALPHABET_SIZE - 1)
    offsets = offsets + np.arange(len(offsets))
    current_level = _TrieLevel(offsets_to_row_indices(offsets), symbols)
    bits = np.where(
        current_level.count == 0, np.log2(ALPHABET_SIZE - current_level.distinct), 0.0
    )

    def accumulate_bits(
        level: _TrieLevel, positions: np.ndarray, excluded_weight: np.ndarray | float
    ) -> None:
        count = level.count[positions]
        total = level.total[positions]
        distinct = level.distinct[positions]
        weight = np.where(count > 0, count - discount, escape_weight * distinct)
        total_weight = total + (escape_weight - discount) * distinct - excluded_weight
        context_seen = total > 0
        bits[positions[context_seen]] += np.log2(
            total_weight[context_seen] / weight[context_seen]
        )

    for _ in range(order):
        # Each text's end-of-text symbol occurs once, so a context that crosses a text boundary is always unseen.
        next_level = _TrieLevel(np.roll(current_level.nodes, 1), symbols)
        accumulate_bits(
            current_level,
            next_level.novel,
            current_level.excluded_by(next_level)
            - discount * next_level.distinct[next_level.novel],
        )
        current_level = next_level
    accumulate_bits(current_level, np.arange(len(symbols)), 0.0)
    return row_sums(bits, offsets)
