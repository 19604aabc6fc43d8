"""Tests for the scatter sum that aggregates edge messages and gradients by account."""

import numpy as np
import pytest

from mulewatch.models.network.arithmetic import scatter_sum
from tests.samples import counting_additions


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("width, steps", [(64, 32), (2, 1), (5, 5)])
def test_scatter_sum_adds_adjacent_columns_in_one_step_and_is_bit_exact(
    dtype, width, steps
):
    rng = np.random.default_rng(0)
    row_indices = rng.integers(0, 40, 5_000)
    values = rng.normal(size=(width, 5_000)).astype(dtype).T
    expected = np.zeros((41, width), dtype)
    np.add.at(expected, row_indices, values)
    with counting_additions() as additions:
        actual = scatter_sum(41, row_indices, values)
    assert actual.dtype == dtype and np.array_equal(actual, expected)
    assert sum(additions) == len(row_indices) * steps
