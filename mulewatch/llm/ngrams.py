"""N-gram tries and back-off models, stored as DataFrames so they can scale beyond a single machine.

Each n-gram is packed into a 64-bit key with its last symbol in the lowest bits. Its context (its parent in the trie) is
the key shifted right by one symbol, and its back-off suffix is the key without its first symbol.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns, union_all
from mulewatch.functions.numeric import double
from mulewatch.llm.batches import KeyExtractor, count_keys
from mulewatch.llm.bounded import make_narrow_materializer
from mulewatch.llm.weight_sums import NO_KEY, sum_weights

BEGIN, END, FIRST_SYMBOL = 1, 2, 3


@dataclass(frozen=True)
class NgramEncoder:
    """Packs n-grams of up to ``length`` symbols into integer keys, using ``bits`` bits per symbol."""

    length: int
    bits: int

    def __post_init__(self) -> None:
        if not 0 < self.length * self.bits < 64:
            raise ValueError(
                f"a key holds 1 to {63 // self.bits} symbols, not {self.length}"
            )

    def mask(self, num_symbols: int) -> int:
        return (1 << self.bits * num_symbols) - 1

    def keys(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Wrap each text in ``BEGIN``/``END`` and return the longest n-gram ending at each symbol, plus new offsets."""
        num_texts = len(offsets) - 1
        delimited = np.insert(
            symbols, np.repeat(offsets, 2)[1:-1], np.tile([BEGIN, END], num_texts)
        )
        offsets = offsets + 2 * np.arange(num_texts + 1)
        padded = np.concatenate([np.zeros(self.length - 1, delimited.dtype), delimited])
        keys = padded[: len(delimited)].astype(np.int64)
        for position in range(1, self.length):
            keys <<= self.bits
            keys |= padded[position : position + len(delimited)]
        for prefix_len in range(1, self.length):
            keys[
                offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
            ] &= self.mask(prefix_len)
        return keys, offsets

    def suffixes(self, keys: np.ndarray) -> np.ndarray:
        """Return the suffixes of each key, one row per suffix length, with ``NO_KEY`` where the key is too short."""
        sizes = range(1, self.length + 1)
        return np.array(
            [
                np.where(keys > self.mask(size - 1), keys & self.mask(size), NO_KEY)
                for size in sizes
            ]
        )


def build_ngram_trie(
    docs: DataFrame, encoder: NgramEncoder, key_extractor: KeyExtractor
) -> DataFrame:
    """Return one row per n-gram, with ``key``, ``size``, ``context``, ``suffix``, ``count`` and ``variety``.

    ``variety`` is the continuation count: the number of distinct symbols that directly precede the n-gram. It falls
    back to the raw count for n-grams whose preceding symbols are not tracked.
    """
    materialize = make_narrow_materializer(docs)
    counts = materialize(count_keys(docs, key_extractor))
    levels: list[DataFrame] = []
    for size in range(encoder.length, 0, -1):
        level = with_sql_columns(
            counts.filter(
                f"key > {encoder.mask(size - 1)} AND key <= {encoder.mask(size)}"
            ),
            variety="count",
        )
        if levels:
            suffixes = with_sql_columns(levels[-1], key=f"key & {encoder.mask(size)}L")
            level = level.unionByName(
                aggregate(suffixes, ["key"], count="sum(count)", variety="count(*)")
            )
        levels.append(with_sql_columns(level, size=str(size)))
    return with_sql_columns(
        materialize(union_all(levels).filter(f"key != {BEGIN}")),
        context=f"shiftright(key, {encoder.bits})",
        suffix=f"key & (shiftleft(1L, {encoder.bits} * (size - 1)) - 1)",
    )


def compute_additive_weights(nodes: DataFrame) -> DataFrame:
    """Convert a back-off model to ``(key, count, weight)`` rows, so a text is scored by summing its n-gram weights.

    Each node must have its ``probability``, its suffix's probability as ``lower``, and its context's ``backoff``
    factor. An n-gram's weight is its log10 gain over backing off, plus the log10 back-off factor it applies as the
    context of the next symbol. Scoring then needs only joins and a sum, with no longest-match lookup. The back-off
    factor of the empty context is stored under ``NO_KEY``.
    """
    contributions = nodes.selectExpr(f"""stack(2,
            key, count, log10(probability / lower / backoff), NULL,
            context, IF(context = {BEGIN}, count, 0L), NULL, log10(backoff)
        ) AS (key, count, gain, factor)""")
    return aggregate(
        contributions,
        ["key"],
        count="sum(count)",
        weight="coalesce(max(gain), 0) + coalesce(max(factor), 0)",
    )


def get_unknown_weight(weights: DataFrame, alphabet_size: int) -> float:
    """Return the log10 probability of an unseen symbol, the baseline for ``compute_additive_weights``."""
    root = weights.filter(f"key = {NO_KEY}").first()
    return (root.weight if root else 0.0) - math.log10(alphabet_size)


def log_probabilities(
    docs: DataFrame,
    weights: DataFrame,
    encoder: NgramEncoder,
    key_extractor: KeyExtractor,
    alphabet_size: int,
) -> DataFrame:
    """Return ``(doc_id, n_symbols, log10_probability)``, using a uniform distribution as the final back-off."""
    unknown_weight = get_unknown_weight(weights, alphabet_size)
    return sum_weights(
        docs,
        weights.filter(f"key != {NO_KEY}"),
        ["weight"],
        key_extractor,
        encoder.suffixes,
    ).selectExpr(
        "doc_id",
        "n_keys - 1 AS n_symbols",
        f"weight + (n_keys - 1) * {double(unknown_weight)} AS log10_probability",
    )
