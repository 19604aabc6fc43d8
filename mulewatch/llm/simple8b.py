"""Simple-8b (Anh and Moffat, 2010): unsigned integers packed into 64-bit words.

The top four bits of a word select how many equal-width values the other 60 bits hold. An encoded sequence is laid out as

    value count, word count, escape count | word offset of each block | packed words | escaped values

where every word except the packed words holds a single value. Words never span two blocks of ``BLOCK_SIZE`` values, so
packing is vectorised across blocks and any range can be decoded without reading earlier blocks. A value of ``ESCAPE``
or more is replaced by ``ESCAPE`` plus its index among the escaped values, which are appended as two 32-bit halves each.
The top byte of a word therefore never exceeds 0xF0, leaving higher bytes free to delimit sequences in a file.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mulewatch.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 1024
ESCAPE = 1 << 55

# Values per word and bits per value, by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SINGLE_VALUE_SELECTOR = 15
_OVERFLOW_WIDTH = 255


def encode_single_values(values: np.ndarray | list[int]) -> np.ndarray:
    """Encode each value in its own word. Values must be below ``ESCAPE``."""
    return np.asarray(values, np.uint64) | np.uint64(_SINGLE_VALUE_SELECTOR << 60)


def decode_single_values(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(2**60 - 1)).astype(np.int64)


def _find_densest_selectors(widths: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values starting there."""
    selectors = np.full(len(widths), _SINGLE_VALUE_SELECTOR, np.uint8)
    max_widths, window_size = widths, 1
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        step = SELECTOR_COUNTS[selector] - window_size
        max_widths = np.maximum(max_widths[:-step], max_widths[step:])
        window_size = SELECTOR_COUNTS[selector]
        fits = max_widths <= int(SELECTOR_BIT_WIDTHS[selector])
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _plan_word_layout(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's first value index and selector, chosen greedily across all blocks at once."""
    widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    block_ends = np.minimum(
        np.arange(BLOCK_SIZE, len(values) + BLOCK_SIZE, BLOCK_SIZE), len(values)
    )
    widths = np.insert(widths, block_ends, _OVERFLOW_WIDTH)
    selectors = _find_densest_selectors(widths)
    start_mask = np.zeros(len(widths), bool)
    cursors = np.arange(len(block_ends)) * (BLOCK_SIZE + 1)
    while len(cursors):
        start_mask[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[widths[cursors] != _OVERFLOW_WIDTH]
    positions = np.flatnonzero(start_mask)
    return positions - positions // (BLOCK_SIZE + 1), selectors[positions]


def _slots(selector: int) -> enumerate:
    """Enumerate the ``(slot index, bit offset)`` of each value in a word with this selector."""
    return enumerate(
        (np.arange(SELECTOR_COUNTS[selector]) * SELECTOR_BIT_WIDTHS[selector]).astype(
            np.uint64
        )
    )


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values as a sequence of 64-bit words. Negative values are stored in two's complement."""
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escaped_halves = values[escape_indices].astype("<u8").view("<u4")
    values[escape_indices] = ESCAPE + np.arange(len(escape_indices))
    value_offsets, selectors = _plan_word_layout(values)
    words = np.empty(len(value_offsets), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        starts = value_offsets[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot, shift in _slots(selector):
            packed |= values[slot:][starts] << shift
        words[word_indices] = packed
    header = encode_single_values([len(values), len(words), len(escape_indices)])
    block_offsets = encode_single_values(
        np.searchsorted(value_offsets, np.arange(0, len(values), BLOCK_SIZE))
    )
    return np.concatenate(
        [header, block_offsets, words, encode_single_values(escaped_halves)]
    )


class EncodedSequence(NamedTuple):
    size: int
    block_offsets: np.ndarray
    words: np.ndarray
    escaped: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
        stop = self.size if stop is None else stop
        first_block = start // BLOCK_SIZE
        words = self.words[
            self.block_offsets[first_block] : self.block_offsets[-(-stop // BLOCK_SIZE)]
        ]
        selectors = (words >> 60).astype(np.uint8)
        value_offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
        values = np.empty(value_offsets[-1], np.uint64)
        for selector in np.flatnonzero(np.bincount(selectors)).tolist():
            word_indices = np.flatnonzero(selectors == selector)
            starts = value_offsets[word_indices]
            packed = words[word_indices]
            mask = np.uint64(2 ** int(SELECTOR_BIT_WIDTHS[selector]) - 1)
            for slot, shift in _slots(selector):
                values[slot:][starts] = packed >> shift & mask
        escape_indices = np.flatnonzero(values >= ESCAPE)
        values[escape_indices] = self.escaped[
            values[escape_indices] - np.uint64(ESCAPE)
        ]
        return values[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]


def parse_sequences(words: np.ndarray) -> list[EncodedSequence]:
    """Parse consecutive encoded sequences from an array of words."""
    sequences = []
    while len(words):
        size, word_count, escape_count = decode_single_values(words[:3]).tolist()
        _, block_offsets, packed, escaped_halves, words = np.split(
            words, np.cumsum([3, -(-size // BLOCK_SIZE), word_count, 2 * escape_count])
        )
        escaped = decode_single_values(escaped_halves).astype("<u4").view("<u8")
        sequences.append(
            EncodedSequence(
                size,
                np.append(decode_single_values(block_offsets), word_count),
                packed,
                escaped,
            )
        )
    return sequences
