"""Conversions between Arrow columns and NumPy matrices, for use inside tasks.

Vectors that are only passed between Python tasks are *packed* as bytes, because Spark converts array columns element
by element but copies binary values in bulk.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

NamedArrays = dict[str, np.ndarray]

_UNPACK_BATCH_SIZE = 2048


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, with one row per non-null list of ``width`` elements."""
    return (
        pc.list_flatten(column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column) - column.null_count, width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array, with one list per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a binary value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack(column: pa.ChunkedArray, width: int, dtype: np.dtype) -> np.ndarray:
    """Unpack a binary column into a matrix, with one row per non-null vector of ``width`` elements."""
    row_bytes = width * np.dtype(dtype).itemsize
    vectors = column.drop_null().cast(pa.binary(row_bytes)).combine_chunks()
    values = np.frombuffer(
        vectors.buffers()[1], dtype, len(vectors) * width, vectors.offset * row_bytes
    )
    return values.reshape(len(vectors), width)


def unpack_vectors_into(
    matrix: np.ndarray, rows: np.ndarray, column: pa.ChunkedArray
) -> None:
    """Unpack vectors into the given matrix rows, skipping row index -1. Works in batches to avoid a full copy."""
    for start in range(0, len(column), _UNPACK_BATCH_SIZE):
        batch_rows = rows[start : start + _UNPACK_BATCH_SIZE]
        vectors = column.slice(start, _UNPACK_BATCH_SIZE).filter(batch_rows >= 0)
        matrix[batch_rows[batch_rows >= 0]] = unpack(
            vectors, matrix.shape[1], matrix.dtype
        )


def pack_vector_column(column: str, dtype: np.dtype) -> Column:
    """Pack an array column of equal-length vectors into a binary column."""

    @F.arrow_udf("binary")
    def pack_vectors(vectors: pa.Array) -> pa.Array:
        return pack(to_matrix(vectors, len(vectors[0])).astype(dtype))

    return pack_vectors(column)


def positions(
    keys: pa.Array | pa.ChunkedArray, unique_keys: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each key in ``unique_keys``, which must contain all of them."""
    return (
        pc.index_in(keys, value_set=unique_keys)
        .to_numpy(zero_copy_only=False)
        .astype(np.intp)
    )


def serialize_arrays(arrays: NamedArrays) -> bytes:
    """Serialize named arrays in NumPy's ``.npz`` format, which unlike pickle is safe to load."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def arrays_from_bytes(data: bytes) -> NamedArrays:
    with np.load(io.BytesIO(data)) as archive:
        return dict(archive)


def add_key_prefix(prefix: str, arrays: NamedArrays) -> NamedArrays:
    return {f"{prefix}/{name}": array for name, array in arrays.items()}


def extract_by_prefix(prefix: str, arrays: NamedArrays) -> NamedArrays:
    """Select the arrays under ``prefix`` and strip it from their keys. The inverse of ``add_key_prefix``."""
    return {
        name.removeprefix(f"{prefix}/"): array
        for name, array in arrays.items()
        if name.startswith(f"{prefix}/")
    }
