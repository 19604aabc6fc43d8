"""Tests for unpacking binary-encoded vectors into matrices."""

import numpy as np
import pyarrow as pa

from mulewatch.functions import matrices


def test_unpacks_vectors_into_target_rows_in_small_batches(monkeypatch):
    vectors = np.arange(90_000.0).reshape(-1, 3)
    column = pa.chunked_array(
        [
            matrices.pack(vectors[:7]),
            pa.nulls(5_000, pa.binary()),
            matrices.pack(vectors[7:]),
        ]
    )
    order = np.random.default_rng(0).permutation(len(vectors))[:20_000]
    target_rows = np.full(len(column), -1)
    target_rows[order + 5_000 * (order >= 7)] = np.arange(len(order))

    batch_sizes, unpack = [], matrices.unpack
    monkeypatch.setattr(
        matrices,
        "unpack",
        lambda *args: batch_sizes.append(len(args[0])) or unpack(*args),
    )
    matrix = np.empty((len(order), 3))
    matrices.unpack_vectors_into(matrix, target_rows, column)
    assert np.array_equal(matrix, vectors[order])
    assert max(batch_sizes) < len(order) / 8
