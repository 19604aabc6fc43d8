"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of ``kgram_size`` code points, and the minimum of every ``window_size``
consecutive hashes is selected, taking the rightmost on ties. Two texts with a common substring of
``kgram_size + window_size - 1`` code points are guaranteed to share a selected hash, whose positions locate the match.
Common substrings shorter than ``kgram_size`` never match.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.llm.arrays import (
    binary_to_numpy,
    make_list_array,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    make_struct_array,
)
from mulewatch.llm.batches import make_text_udf, sanitize_text

KGRAM_SIZE = 20
WINDOW_SIZE = 31
FINGERPRINT_SCHEMA = "hashes array<long>, positions array<int>"

_HASH_BASE = 0x9E3779B97F4A7C15
_PADDING_CODE_POINT = 0x110000
_TILE_SIZE = 1 << 15


def _prefix_mask(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a flat mask that selects the first ``counts`` elements of rows with the given lengths."""
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )


class Winnower:
    """Fingerprints a batch of texts, in tiles that fit the CPU cache."""

    def __init__(
        self, kgram_size: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
    ) -> None:
        if kgram_size < 1 or not 1 <= window_size < 2**15:
            raise ValueError(
                "gram and window must be positive, and the window below 32,768"
            )
        self._gram, self._window = kgram_size, window_size
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_TILE_SIZE + kgram_size + window_size, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def gram_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Compute the 63-bit polynomial hash of each k-gram from the difference of two prefix sums."""
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(self._powers[: len(code_points)] * code_points, out=prefix_sums[1:])
        kgram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return mix64(kgram_sums * self._inverse_powers[: len(kgram_sums)]) >> 1

    def _rightmost_minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each window's rightmost minimum, found by repeatedly doubling the window span."""
        min_offsets = np.zeros(len(hashes), np.int16)
        span = 1
        while span < self._window:
            step = min(span, self._window - span)
            left, right = hashes[:-step], hashes[step:]
            min_offsets = min_offsets[:-step] + (right <= left) * (
                min_offsets[step:] + step - min_offsets[:-step]
            )
            hashes = np.minimum(left, right)
            span = span + step
        return np.arange(len(min_offsets), dtype=np.int32) + min_offsets

    def __call__(self, texts: pa.Array) -> pa.Array:
        window_span = self._gram + self._window - 1
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            binary_to_numpy(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        # Pad short texts to one full window. Only the text's own k-grams can be selected from it.
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, window_span), 0)
        code_points = np.insert(
            code_points,
            np.repeat(np.cumsum(lengths), padded_lengths - lengths),
            _PADDING_CODE_POINT,
        )
        is_kgram_start = _prefix_mask(
            np.clip(lengths - self._gram + 1, 1, padded_lengths), padded_lengths
        )
        is_window_start = _prefix_mask(
            np.maximum(padded_lengths - window_span + 1, 0), padded_lengths
        )
        batch_positions = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(code_points) - window_span + 1, _TILE_SIZE):
            tile_hashes = self.gram_hashes(
                code_points[start : start + _TILE_SIZE + window_span - 1]
            )
            tile_hashes[~is_kgram_start[start : start + len(tile_hashes)]] = 2**63
            selected = self._rightmost_minima(tile_hashes)
            selected = selected[is_window_start[start : start + len(selected)]]
            selected = selected[find_run_starts(selected)].astype(np.int64)
            batch_positions.append(start + selected)
            hashes.append(tile_hashes[selected])
        batch_positions = np.concatenate(batch_positions)
        hashes = np.concatenate(hashes).view(np.int64)
        run_starts = find_run_starts(batch_positions)
        text_offsets = lengths_to_offsets(padded_lengths)
        offsets = np.searchsorted(batch_positions[run_starts], text_offsets)
        positions = (
            batch_positions[run_starts] - np.repeat(text_offsets[:-1], np.diff(offsets))
        ).astype(np.int32)
        return make_struct_array(
            hashes=make_list_array(hashes[run_starts], offsets),
            positions=make_list_array(positions, offsets),
        )


def fingerprint_documents(
    docs: DataFrame,
    columns: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
    kgram_size: int = KGRAM_SIZE,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return the ``keep`` columns and, for each text column, its selected ``hashes`` and code-point ``positions``.

    Null or empty text has no hashes, and text shorter than ``kgram_size`` has a single hash of the whole text. Long text
    is not truncated. Rows are processed independently without a shuffle, so duplicate rows and null ids are preserved.
    Empty input gives an empty result.
    """
    winnow_udf = make_text_udf(
        docs.sparkSession, lambda: Winnower(kgram_size, window_size), FINGERPRINT_SCHEMA
    )
    return docs.select(
        *keep, *(winnow_udf(sanitize_text(name)).alias(name) for name in columns)
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    hashes = first["hashes"], second["hashes"]
    intersection_size = F.size(F.array_intersect(*hashes))
    union_size = F.size(F.array_union(*hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(first: Column, second: Column) -> Column:
    """For each hash two fingerprints share, return its earliest position in the ``first`` and ``second`` text."""

    def find_position(fingerprint: Column, shared_hash: Column) -> Column:
        return F.element_at(
            fingerprint["positions"],
            F.array_position(fingerprint["hashes"], shared_hash).cast("int"),
        )

    return F.transform(
        F.array_intersect(first["hashes"], second["hashes"]),
        lambda shared_hash: F.struct(
            find_position(first, shared_hash).alias("first"),
            find_position(second, shared_hash).alias("second"),
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint's hashes as comma-separated decimals, in text order."""
    return F.array_join(fingerprint["hashes"].cast("array<string>"), ",")
