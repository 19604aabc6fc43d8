"""Text segmentation and caching, so that each distinct segment of a corpus is processed once.

Subword pieces never cross certain boundaries in a text, such as the end of a word. The segments between these
boundaries can be encoded or scored independently without changing the result, and most of them are duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mulewatch.llm.arrays import to_binary_array, binary_to_numpy
from mulewatch.llm.words import hash_spans

MEMO_BYTES = 192 << 20

_COMPUTE_BATCH_SIZE = 16_384


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class PieceBoundaryFinder:
    """Finds character boundaries where the adjacent byte pair does not occur in any vocabulary piece."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        byte_pairs = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        self._apart.flat[
            np.frombuffer(b"".join(byte_pairs), ">u2").astype(np.int64)
        ] = False

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a segment."""
        start_mask = np.ones(len(data), bool)
        start_mask[1:] = self._apart.take(_encode_byte_pairs(data))
        return start_mask


def split_segments(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return the flattened segments with per-text offsets into them."""
    start_mask = np.append(start_mask, True)
    start_mask[offsets] = True
    segment_offsets = np.flatnonzero(start_mask)
    return to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, offsets
    )


class _BinaryBuffer:
    """An appendable binary column backed by fixed-size buffers. Index 0 holds an empty value."""

    def __init__(self, max_values: int, max_bytes: int) -> None:
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.zeros(max_values + 2, np.int32)
        self.size = 1

    def has_room(self, values: pa.Array) -> bool:
        required_bytes = int(self._offsets[self.size]) + len(binary_to_numpy(values)[0])
        return self.size + len(values) < len(self._offsets) and required_bytes <= len(
            self._data
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), used_bytes = binary_to_numpy(values), self._offsets[self.size]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.size : self.size + len(offsets)] = used_bytes + offsets
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(indices)


class SegmentCache:
    """Caches the numeric result of ``compute`` for each segment as bytes. The cache is cleared when full.

    The cache is direct-mapped: each segment hashes to one slot, and a lookup hits only if the stored bytes match.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        dtype: type,
        size: int | None = None,
    ) -> None:
        self._compute = compute
        self._dtype = np.dtype(dtype)
        # Budget 64 bytes per entry: three slots and two offsets at four bytes each, plus the segment and its result.
        capacity = (size or MEMO_BYTES) // 64
        self._slots = np.zeros(3 * capacity, np.int32)
        self._segments = _BinaryBuffer(capacity, 14 * capacity)
        self._results = _BinaryBuffer(capacity, 30 * capacity)

    def _remember(
        self, slots: np.ndarray, segments: pa.Array, results: pa.Array
    ) -> None:
        if self._segments.has_room(segments) and self._results.has_room(results):
            self._slots[slots] = self._segments.size + np.arange(len(slots))
            self._segments.extend(segments)
            self._results.extend(results)
        else:
            self._slots[:], self._segments.size, self._results.size = 0, 1, 1

    def __call__(
        self, segments: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results of all segments and per-text offsets into them."""
        encoded = segments.dictionary_encode()
        distinct, (data, byte_offsets) = encoded.dictionary, binary_to_numpy(
            encoded.dictionary
        )
        slots = (
            hash_spans(data, byte_offsets[:-1], byte_offsets[1:])
            % np.uint64(len(self._slots))
        ).view(np.int64)
        entries = self._slots[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._segments.take(entries), distinct)
        )
        uncached = distinct.take(miss_indices)
        batches = batched(uncached.to_numpy(zero_copy_only=False), _COMPUTE_BATCH_SIZE)
        computed = pa.array(
            [result for batch in batches for result in self._compute(list(batch))],
            pa.binary(),
        )
        results = pa.concat_arrays([self._results.take(entries), computed])
        result_indices = np.arange(len(distinct))
        result_indices[miss_indices] = len(distinct) + np.arange(len(miss_indices))
        self._remember(slots[miss_indices], uncached, computed)
        data, byte_offsets = binary_to_numpy(
            results.take(result_indices).take(encoded.indices)
        )
        return data.view(self._dtype), byte_offsets[offsets] // self._dtype.itemsize
