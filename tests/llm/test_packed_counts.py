"""Tests for packed vectors and sorted runs of per-key counts."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mulewatch.llm.packed_counts import (
    merge_runs,
    numbered,
    packed,
    serialize_run,
    sum_by_key,
    unpacked,
)

KEYS = st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)).map(
    lambda keys: np.array(keys, np.uint64)
)


@settings(deadline=None)
@given(KEYS)
def test_packing_and_dictionary_encoding_round_trip(keys):
    assert unpacked(packed(keys)).tolist() == keys.tolist()
    unique_keys, indices = numbered(keys)
    assert (
        unique_keys.tolist() == sorted(set(keys.tolist()))
        and unique_keys[indices].tolist() == keys.tolist()
    )


@settings(deadline=None)
@given(KEYS, KEYS)
def test_merge_runs_sums_counts_by_key(left_keys, right_keys):
    def build_run(keys):
        indices, counts = sum_by_key(keys, np.ones((1, len(keys)), np.uint64))
        return serialize_run(keys[indices], counts)

    keys, (counts,) = merge_runs([build_run(left_keys), build_run(right_keys)])
    expected = np.unique_counts(np.append(left_keys, right_keys))
    assert list(zip(keys, counts)) == sorted(zip(*expected))
