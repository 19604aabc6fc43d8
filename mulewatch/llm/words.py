"""Vectorized tokenization of text batches, with each token represented by a 64-bit hash of its bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mulewatch.llm.arrays import (
    to_binary_array,
    binary_to_numpy,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedBatch(NamedTuple):
    """The tokens of a batch. ``starts``, ``ends`` and ``text_offsets`` are byte offsets into ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray

    def code_point(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code-point offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.text_offsets[rows]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans of any length in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(chunk_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[chunk_starts]
            & _BYTE_PREFIX_MASKS[np.minimum(span_ends - chunk_starts, 8)]
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, ends) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, extra_chunks)
    chunk_hashes = hash_chunks(
        np.repeat(starts[long_spans], extra_chunks) + 8 * chunk_indices,
        np.repeat(ends[long_spans], extra_chunks),
    )
    hashes[long_spans] += row_sums(
        mix64(chunk_hashes + chunk_indices.view(np.uint64)),
        lengths_to_offsets(extra_chunks),
    )
    return mix64(hashes)


def _find_token_bounds(
    token_mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs in ``token_mask``, also splitting before each of ``boundaries``."""
    is_start = token_mask.copy()
    is_end = token_mask.copy()
    is_start[1:] &= ~token_mask[:-1]
    boundaries = boundaries[boundaries < len(token_mask)]
    is_start[boundaries] = token_mask[boundaries]
    is_end[:-1] &= is_start[1:] | ~token_mask[1:]
    return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1


def _tokenize_by_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    token_mask: np.ndarray,
    boundaries: np.ndarray,
) -> TokenizedBatch:
    starts, ends = _find_token_bounds(token_mask, boundaries)
    return TokenizedBatch(
        hash_spans(data, starts, ends),
        np.searchsorted(starts, offsets),
        starts,
        ends,
        data,
        offsets,
    )


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def tokenize_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Split on ASCII whitespace: space and the control characters from tab to carriage return."""
    data, offsets = binary_to_numpy(texts)
    return _tokenize_by_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )


def tokenize_alphanumeric(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased runs of digits, letters and non-ASCII characters, and each text's token offset."""
    data, offsets = binary_to_numpy(pc.ascii_lower(texts))
    token_mask = (
        is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    )
    starts, ends = _find_token_bounds(token_mask, offsets)
    return to_binary_array(
        data[token_mask], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def tokenize_normalized(texts: pa.Array) -> TokenizedBatch:
    """Lowercase and tokenize without punctuation. Each kana or ideograph is a token, as those scripts lack spaces."""
    data, offsets = binary_to_numpy(pc.utf8_lower(texts))
    token_mask = (
        is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    # In UTF-8, Latin-1 symbols start with C2, general punctuation and symbols with E2, and CJK punctuation with
    # E3 80. Kana and ideographs start with E3 to E9.
    for is_symbol, num_bytes in (
        (lead_byte == 0xC2, 2),
        ((lead_byte == 0xE2) | (lead_byte == 0xE3) & (second_byte == 0x80), 3),
    ):
        token_mask[lead_offsets[is_symbol, None] + np.arange(num_bytes)] = False
    cjk_offsets = lead_offsets[(lead_byte >= 0xE3) & (lead_byte <= 0xE9)]
    return _tokenize_by_mask(
        data,
        offsets,
        token_mask,
        np.concatenate([offsets, cjk_offsets, cjk_offsets + 3]),
    )
