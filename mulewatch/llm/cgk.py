"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016; Zhang and Zhang, 2017).

The CGK embedding is a random walk that emits the symbol at its pointer, then advances or stays based on a random bit
derived from the step and that symbol. After an edit, the walks over two sequences diverge until they resynchronize, so
a small edit distance maps to a small Hamming distance. Each hash table samples a few steps of one walk, and using many
tables over many walks makes a collision likely. Symbols are 64-bit hashes, and sequences are padded with ``PAD``.

After a contiguous run of insertions or deletions the walks may never resynchronize. Sequences are therefore embedded
from both ends, and tables sample prefixes of different lengths, so that some end before any given run.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

PAD = 0
TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 3
MIN_PREFIX_FRACTION = 0.35
MAX_WALKS = 512
NUM_TRIALS = 1_000

_WALK_BATCH_SIZE = 2


def _random_odd_uint64(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


class WalkHashes(NamedTuple):
    """Hash parameters per walk: a multiplier for each step's random bit, and each table's sampled steps and multipliers."""

    coins: np.ndarray
    sampled_steps: np.ndarray
    multipliers: np.ndarray

    @staticmethod
    def draw(rng: np.random.Generator, length: int, num_walks: int) -> WalkHashes:
        # A walk takes two steps per symbol on average. Stopping slightly earlier keeps padding out of most samples.
        # Each sample comes from a separate segment of the table's prefix, so samples rarely hit the same symbol.
        max_segment_length = max(1, 7 * length // (4 * SAMPLES_PER_TABLE))
        segment_lengths = np.ceil(
            max_segment_length * np.linspace(MIN_PREFIX_FRACTION, 1, TABLES_PER_WALK)
        ).astype(int)[:, None]
        shape = (num_walks, TABLES_PER_WALK, SAMPLES_PER_TABLE)
        sampled_steps = rng.integers(
            0, segment_lengths, shape
        ) + segment_lengths * np.arange(SAMPLES_PER_TABLE)
        step_multipliers = _random_odd_uint64(
            rng, num_walks, max_segment_length * SAMPLES_PER_TABLE
        )
        return WalkHashes(
            step_multipliers, sampled_steps, _random_odd_uint64(rng, *shape)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of the windows as an array of shape (steps, walks, windows)."""
        num_windows, length = windows.shape
        num_walks, num_steps = self.coins.shape
        padded = np.pad(
            windows, [(0, 0), (0, max(num_steps - length, 0))], constant_values=PAD
        )
        pointers = np.tile(np.arange(num_windows) * padded.shape[1], (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, num_windows), np.uint64)
        for step in range(num_steps):
            embeddings[step] = padded.take(pointers)
            pointers += (embeddings[step] * self.coins[:, step, None] >> 63).view(
                np.int64
            )
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the bucket key of each window in each hash table, with one row per table."""
        sampled = self.embed(windows)[
            self.sampled_steps, np.arange(len(self.coins))[:, None, None]
        ]
        buckets = ((sampled + np.uint64(1)) * self.multipliers[..., None]).sum(axis=2)
        return buckets.reshape(-1, len(windows))


def _simulate_edits(
    rng: np.random.Generator,
    items: np.ndarray,
    num_edits: int,
    run_length: int,
    edit_types: tuple[int, ...],
) -> np.ndarray:
    """Return forward and reversed copies of the items with runs of deletions (-1), substitutions (0) or insertions (1)."""
    num_items, length = items.shape
    copies = np.pad(items, [(0, 0), (0, num_edits)])
    lengths = np.full((num_items, 1), length)
    positions = np.arange(length + num_edits)
    for num_applied in range(0, num_edits, run_length):
        size = min(run_length, num_edits - num_applied)
        edit_type = rng.choice(edit_types, (num_items, 1))
        run_start = rng.integers(0, lengths - size * (edit_type < 1) + 1)
        shifted = np.take_along_axis(
            copies,
            np.clip(
                positions - size * edit_type * (positions >= run_start),
                0,
                positions[-1],
            ),
            axis=1,
        )
        is_new = (
            (positions >= run_start) & (positions < run_start + size) & (edit_type >= 0)
        )
        copies = np.where(is_new, _random_odd_uint64(rng, *copies.shape), shifted)
        lengths = lengths + size * edit_type
    reversed_copies = np.take_along_axis(
        copies, np.maximum(lengths - 1 - positions, 0), axis=1
    )
    return np.where(positions < lengths, [copies, reversed_copies], np.uint64(PAD))


def build_hashes_for_recall(
    window_length: int, item_length: int, max_edits: int, recall: float, seed: int
) -> WalkHashes:
    """Add walks until the hashes reach the target ``recall`` on simulated copies with ``max_edits`` edits.

    A collision from either end counts as a hit. The target must be met for each edit type and for a mix of types,
    with the edits either scattered or grouped into three, two or one contiguous runs.
    """
    rng = np.random.default_rng([seed, window_length])
    hash_batches = [WalkHashes.draw(rng, window_length, 1)]
    for num_runs, edit_types in product(
        (max_edits, 3, 2, 1) if max_edits else (), ((-1, 0, 1), (-1,), (0,), (1,))
    ):
        items = _random_odd_uint64(rng, NUM_TRIALS, item_length)
        copies = _simulate_edits(
            rng, items, max_edits, -(-max_edits // num_runs), edit_types
        )
        missed = np.array(
            [
                [items[:, :window_length], items[:, ::-1][:, :window_length]],
                copies[..., :window_length],
            ]
        )
        for hashes in hash_batches:
            item_keys, copy_keys = (
                hashes.keys(side.reshape(-1, window_length)).reshape(
                    -1, missed.shape[2]
                )
                for side in missed
            )
            missed = missed[:, :, (item_keys != copy_keys).all(axis=0)]
            if missed.shape[2] <= (1 - recall) * NUM_TRIALS:
                break
            if len(hash_batches) * _WALK_BATCH_SIZE > MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks miss a recall of {recall} at {max_edits} edits in {item_length}"
                )
            if hashes is hash_batches[-1]:
                hash_batches.append(
                    WalkHashes.draw(rng, window_length, _WALK_BATCH_SIZE)
                )
    return WalkHashes(*map(np.concatenate, zip(*hash_batches)))


def find_closest_spans(
    items: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Find the span of each text with the smallest exact Levenshtein distance to its item, as rows (edits, start, end).

    Each dynamic programming cell stores ``edits * edit_cost + start``, so taking the minimum also propagates the start.
    """
    edit_cost = texts.shape[1] + 1
    dtype = np.int32 if edit_cost * (edit_cost + items.shape[1]) < 2**31 else np.int64
    positions = np.arange(edit_cost, dtype=dtype)
    row = np.tile(positions, (len(items), 1))
    last_rows = row.copy()
    for i in range(lengths.max(initial=0)):
        next_row = row + edit_cost
        np.minimum(
            next_row[:, 1:],
            row[:, :-1] + dtype(edit_cost) * (texts != items[:, i, None]),
            out=next_row[:, 1:],
        )
        row = (
            np.minimum.accumulate(next_row - edit_cost * positions, axis=1)
            + edit_cost * positions
        )
        last_rows[lengths == i + 1] = row[lengths == i + 1]
    return np.array(
        [*np.divmod(last_rows.min(axis=1), edit_cost), last_rows.argmin(axis=1)]
    )
