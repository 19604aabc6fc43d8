"""Pack counts for many 64-bit keys into one row, which is much smaller and faster than storing one row per key.

A row's ``parts`` are compressed vectors. Keys are hashes, range-partitioned across shards. A *run* is a sorted,
delta-encoded sequence of keys from one shard, with any number of counts per key.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from mulewatch.llm.arrays import find_run_starts

_HEADER_FORMAT = "<qB"
_CODEC = "zstd"


def packed(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Small values compress best byte-shuffled, and full-width hashes unshuffled."""
    data = np.ascontiguousarray(values, "<u8").view(np.uint8)
    byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    if byte_width < 8:
        data = np.concatenate([data[byte_index::8] for byte_index in range(byte_width)])
    return struct.pack(_HEADER_FORMAT, len(values), byte_width) + pa.compress(
        data, _CODEC, asbytes=True
    )


def unpacked(part: bytes) -> np.ndarray:
    size, byte_width = struct.unpack_from(_HEADER_FORMAT, part)
    data = np.frombuffer(
        pa.decompress(
            memoryview(part)[struct.calcsize(_HEADER_FORMAT) :],
            size * byte_width,
            _CODEC,
        ),
        np.uint8,
    )
    if byte_width < 8:
        byte_planes = data.reshape(byte_width, size)
        data = np.zeros(8 * size, np.uint8)
        for byte_index, plane in enumerate(byte_planes):
            data[byte_index::8] = plane
    return data.view("<u8")


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys >> 32) * np.uint64(num_shards) >> 32


def iter_shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Iterate over ``(shard_id, slice of keys)`` for each non-empty shard. ``keys`` must be sorted ascending."""
    shard_ids = assign_shards(keys, num_shards)
    starts = find_run_starts(shard_ids).tolist()
    return zip(shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` in ascending order, and the sorted keys.

    ``np.sort`` is several times faster than ``np.argsort``, so each key's index is packed into its low bits. In the
    rare case that keys differ only in those bits, a second sort corrects the order.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        return order[exact_order], keys[exact_order]
    return order, keys


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices, like ``np.unique(keys, return_inverse=True)``."""
    order, keys = _sort_with_indices(keys)
    is_first = np.append(True, keys[1:] != keys[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return keys.compress(is_first[: len(keys)]), inverse


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct key, in ascending key order, and per-key sums of each row of ``counts``."""
    order, keys = _sort_with_indices(keys)
    starts = find_run_starts(keys)
    return order[starts], np.add.reduceat(counts.take(order, axis=1), starts, axis=1)


def serialize_run(keys: np.ndarray, counts: Iterable[np.ndarray] = ()) -> list[bytes]:
    return [packed(vector) for vector in (keys[:1], np.diff(keys), *counts)]


def read_run(parts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    first_key, deltas, *counts = map(unpacked, parts)
    return np.concatenate([first_key, deltas]).cumsum(), np.array(counts)


def merge_runs(runs: Iterable[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more runs, returning the distinct keys and their summed counts."""
    keys, counts = map(np.hstack, zip(*map(read_run, runs)))
    indices, sums = sum_by_key(keys, counts)
    return keys[indices], sums
