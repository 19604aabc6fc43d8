"""A lattice of all tokenizations of a batch of segments into vocabulary pieces, with forward-backward inference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from mulewatch.llm.arrays import lengths_to_offsets, concat_ranges


class PieceTrie:
    """A trie of reversed pieces, for looking up the pieces that end at a given byte.

    The vocabulary must include every single-byte piece so that any text can be tokenized.
    """

    def __init__(self, pieces: list[bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._piece_at = np.full(len(edges) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def pieces_ending_at(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Find the pieces of up to ``max_lengths`` bytes that end at each position.

        Returns three rows (index into ``positions``, piece length, piece ID), with columns sorted by the first row.
        """
        active = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        matches, length = [np.zeros((3, 0), np.int64)], 0
        while len(active):
            nodes = (
                self._edges.get_indexer(nodes << 8 | data[positions[active] - length])
                + 1
            )
            length += 1
            piece_ids = self._piece_at[nodes]
            hits = np.flatnonzero(piece_ids >= 0)
            matches.append(
                np.array([active[hits], np.full(len(hits), length), piece_ids[hits]])
            )
            can_extend = (nodes > 0) & (max_lengths[active] > length)
            active = active[can_extend]
            nodes = nodes[can_extend]
        arcs = np.concatenate(matches, axis=1)
        return arcs.take(np.argsort(arcs[0], kind="stable"), axis=1)


class Lattice:
    """A lattice with a node after every byte and an arc for every piece match. All segments start at node 0.

    Nodes are processed in order of depth within their segment, so each step is vectorized across all segments.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> None:
        depths = concat_ranges(0, np.diff(offsets))
        positions = np.argsort(depths, kind="stable")
        position_indices, lengths, self._pieces = trie.pieces_ending_at(
            data, positions, depths[positions] + 1
        )
        self._nodes = positions + 1
        self._last_nodes = offsets[1:]
        self._targets = self._nodes[position_indices]
        self._sources = np.where(
            lengths > depths[self._targets - 1], 0, self._targets - lengths
        )
        self._first_arcs = lengths_to_offsets(np.bincount(position_indices))
        self._steps = lengths_to_offsets(np.bincount(depths))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((len(self._nodes) + 1, *log_probabilities.shape[1:]))
        for start, stop in pairwise(self._steps):
            arcs = slice(self._first_arcs[start], self._first_arcs[stop])
            arc_scores = (
                log_alpha[self._sources[arcs]] + log_probabilities[self._pieces[arcs]]
            )
            log_alpha[self._nodes[start:stop]] = np.logaddexp.reduceat(
                arc_scores, self._first_arcs[start:stop] - arcs.start
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each segment's log-likelihood over all tokenizations, per model column (forward algorithm)."""
        return self._forward(log_probabilities)[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighting segments by ``frequencies``."""
        log_alpha = self._forward(log_probabilities)
        arc_counts = np.exp(
            log_alpha[self._sources]
            + log_probabilities[self._pieces]
            - log_alpha[self._targets]
        )
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._last_nodes] = frequencies
        for stop, start in pairwise(self._steps[::-1]):
            arcs = slice(self._first_arcs[start], self._first_arcs[stop])
            arc_counts[arcs] *= node_counts[self._targets[arcs]]
            node_counts[self._sources[arcs]] += arc_counts[arcs]
        return np.bincount(self._pieces, arc_counts, len(log_probabilities))
