"""Vectorized intersection of many pairs of sorted lists using galloping search (Bentley and Yao, 1976).

The shorter list of each pair is the probe list. Each of its values is looked up in the longer list, starting from the
previous result, by exponential search followed by binary search, so the cost is logarithmic in the distance advanced.
Because each search depends on the previous one, probe lists are split into lanes, and all lanes of a batch advance in
lockstep.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mulewatch.llm.arrays import lengths_to_offsets, concat_ranges

VALUES_PER_LANE = 48


def galloping_search(
    values: np.ndarray, targets: np.ndarray, low: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each target, return the first index at or after ``low`` whose value is >= the target.

    Requires ``values[last] >= targets``.
    """
    low, high, step = low.copy(), low.copy(), 1
    unbracketed = np.flatnonzero(values.take(high) < targets)
    while len(unbracketed):
        low[unbracketed] = high[unbracketed] + 1
        high[unbracketed] = np.minimum(high[unbracketed] + step, last[unbracketed])
        unbracketed = unbracketed[values.take(high[unbracketed]) < targets[unbracketed]]
        step = 2 * step
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) >> 1
        is_below = values.take(middle) < targets[unresolved]
        low[unresolved[is_below]], high[unresolved[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return high


class IntersectionMatches(NamedTuple):
    """The index of each probe value (``own``) and of its lower bound in the other list (``rank``).

    Indices refer to the concatenation of all first lists followed by all second lists.
    """

    own: np.ndarray
    rank: np.ndarray
    is_common: np.ndarray
    offsets: np.ndarray
    other_starts: np.ndarray

    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices, in the first and in the second list, of the values present in both."""
        probe_indices = self.own[self.is_common]
        other_indices = self.rank[self.is_common]
        return np.minimum(probe_indices, other_indices), np.maximum(
            probe_indices, other_indices
        )

    def overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of overlapping intervals, where each value ends an interval starting at the previous.

        An interval overlaps those in the other list from the rank of its start to the rank of its end.
        """
        start_ranks = np.roll(self.rank + self.is_common, 1)
        is_nonempty = np.diff(self.offsets) > 0
        start_ranks[self.offsets[:-1][is_nonempty]] = self.other_starts[is_nonempty]
        counts = self.rank - start_ranks + 1
        probe_indices = self.own.repeat(counts)
        other_indices = concat_ranges(start_ranks, counts)
        return np.minimum(probe_indices, other_indices), np.maximum(
            probe_indices, other_indices
        )


def intersect(
    first: np.ndarray,
    first_offsets: np.ndarray,
    second: np.ndarray,
    second_offsets: np.ndarray,
) -> IntersectionMatches:
    """Intersect two ragged arrays row by row. Both lists of a row must end in the same value, or both be empty."""
    values = np.concatenate([first, second])
    side_offsets = np.array([first_offsets, second_offsets + len(first)])
    probe_side = np.diff(side_offsets).argmin(axis=0)
    rows = np.arange(side_offsets.shape[1] - 1)
    starts = side_offsets[probe_side, rows]
    stops = side_offsets[probe_side, rows + 1]
    other_starts = side_offsets[1 - probe_side, rows]
    other_stops = side_offsets[1 - probe_side, rows + 1]

    lane_counts = -(-(stops - starts) // VALUES_PER_LANE)
    cursor = starts.repeat(lane_counts) + VALUES_PER_LANE * concat_ranges(
        0, lane_counts
    )
    stop = stops.repeat(lane_counts)
    low = other_starts.repeat(lane_counts)
    last = other_stops.repeat(lane_counts) - 1
    ranks = np.empty(len(values), np.int64)
    for _ in range(VALUES_PER_LANE):
        targets = values.take(cursor)
        ranks[cursor] = low = galloping_search(values, targets, low, last)
        low = low + (values.take(low) == targets)
        cursor = cursor + 1
        is_active = cursor < stop
        cursor = cursor[is_active]
        stop = stop[is_active]
        low = low[is_active]
        last = last[is_active]
    probe_indices = concat_ranges(starts, stops - starts)
    return IntersectionMatches(
        probe_indices,
        ranks[probe_indices],
        values[probe_indices] == values[ranks[probe_indices]],
        lengths_to_offsets(stops - starts),
        other_starts,
    )
