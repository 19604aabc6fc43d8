"""Benchmark decontamination: find benchmark items in documents, allowing word substitutions, insertions and deletions.

Texts are compared as lower-cased words without punctuation. For each item size class, one sliding window starts and
another ends at every word of a document. Windows are embedded by CGK random walks from that word and looked up in the
items' hash tables. Each collision is verified with the exact edit distance to the whole item, so there are no false
positives. A verbatim copy always collides. The number of walks is tuned to reach the target ``recall`` on simulated
copies with the maximum allowed edits, for each of several edit patterns; this is an empirical estimate, not a guarantee.

Long items are indexed as multiple passages. In any copy, at least one passage is within the allowed edit rate, so
passage matches identify every position where the whole item needs to be verified.

A window is pruned only if it provably cannot match, because too few of its bigrams occur in any item of its size class.
The benchmark is broadcast in blocks of bounded size, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, union_all
from mulewatch.llm import cgk
from mulewatch.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
    find_run_starts,
    make_struct_array,
)
from mulewatch.llm.batches import KEYED_SLICE_BYTES, make_text_udf, sanitize_text
from mulewatch.llm.words import TokenizedBatch, tokenize_normalized
from mulewatch.sources.scratch import materialize

MAX_PASSAGE_WORDS = 64
LEAKS_SCHEMA = (
    "array<struct<item_id: long, item_words: int, edits: int, start: int, end: int>>"
)

BenchmarkItem = tuple[int | None, list[int]]

_SIZE_CLASS_RATIO = 1.2
_WINDOW_BATCH_SIZE = 512
_COLLISION_BATCH_SIZE = 1 << 20
_VERIFY_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. A leak is a span that matches an item with at most ``edit_rate`` edits per item word.

    Every item with at least one word is searched. A leak marks its document as contaminated only if the item has at
    least ``min_words`` words; raise this if very short items match by chance. Each pass over the documents covers about
    ``block_passages`` passages.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 1
    block_passages: int = 20_000
    seed: int = 0

    def allowed_edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.floor(self.edit_rate * lengths + 1e-9).astype(int)


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        return make_list_array(words.hashes.view(np.int64), words.offsets)

    hash_words_udf = make_text_udf(
        benchmark.sparkSession, lambda: hash_words, "array<long>"
    )
    return benchmark.select(
        F.col("item_id").cast("long"), hash_words_udf(sanitize_text())
    )


def _count_passages(words: Sized) -> int:
    return -(-len(words) // MAX_PASSAGE_WORDS)


def _iter_item_blocks(
    items: Iterable[BenchmarkItem], block_passages: int
) -> Iterator[list[BenchmarkItem]]:
    """Group non-empty items into blocks, yielding each block once it reaches ``block_passages`` passages."""
    block, num_passages = [], 0
    for item in filter(lambda item: item[1], items):
        block.append(item)
        num_passages += _count_passages(item[1])
        if num_passages >= block_passages:
            yield block
            block, num_passages = [], 0
    if block:
        yield block


def _hash_ngrams(symbols: np.ndarray, ngram_size: int, num_bits: int) -> np.ndarray:
    """Hash every unigram or bigram along the last axis to ``num_bits`` bits."""
    ngrams = (
        symbols
        if ngram_size == 1
        else symbols[..., :-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[..., 1:]
    )
    return (ngrams >> (64 - num_bits)).view(np.int64)


def _extract_spans(
    words: TokenizedBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    length: int,
    step: int = 1,
) -> np.ndarray:
    """Extract ``length`` word hashes from each start, forwards or backwards, padding positions outside the text."""
    positions = starts[:, None] + step * np.arange(length)
    in_bounds = (positions >= words.offsets[rows, None]) & (
        positions < words.offsets[rows + 1, None]
    )
    return np.where(
        in_bounds, words.hashes.take(positions, mode="clip"), np.uint64(cgk.PAD)
    )


class _SizeClassIndex:
    """LSH index of similar-length passages, hashed from both ends. Windows are as long as the shortest passage."""

    def __init__(
        self,
        numbers: np.ndarray,
        passages: np.ndarray,
        lengths: np.ndarray,
        config: LeakSearchConfig,
    ) -> None:
        self._numbers = numbers
        self._passages = passages
        self._lengths = lengths
        self._allowed = config.allowed_edits(lengths)
        self._window, self._longest, self._slack = (
            int(lengths.min()),
            int(lengths.max()),
            int(self._allowed.max()),
        )
        self.gram = min(2, self._window)
        self._hashes = cgk.build_hashes_for_recall(
            self._window, self._longest, self._slack, config.recall, config.seed
        )
        reversed_suffixes = np.take_along_axis(
            passages, lengths[:, None] - 1 - np.arange(self._window), axis=1
        )
        windows = np.vstack([passages[:, : self._window], reversed_suffixes])
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        keys = np.hstack([self._hashes.keys(batch) for batch in batches]).ravel()
        order = np.argsort(keys)
        bucket_starts = find_run_starts(keys[order])
        self._buckets = pd.Index(keys[order[bucket_starts]])
        self._bucket_offsets = np.append(bucket_starts, len(keys))
        self._members = (order % len(passages)).astype(np.int32)

    def possible_starts(self, is_known_ngram: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that contain enough known n-grams to match.

        An edit changes at most two of a window's bigrams, and all the others occur in the item. Windows may extend past
        either end of the batch. Single-word windows are filtered on unigrams instead.
        """
        num_ngrams = self._window - self.gram + 1
        prefix_sums = np.cumsum(
            np.pad(is_known_ngram, (self._window, self._window - 1)), dtype=np.int32
        )
        return (
            np.flatnonzero(
                prefix_sums[num_ngrams:] - prefix_sums[:-num_ngrams]
                >= num_ngrams - 2 * self._slack
            )
            - self._window
            + 1
        )

    def _collisions(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (window, passage) index pairs that share a bucket, in batches of bounded size."""
        keys = self._hashes.keys(windows).T
        buckets = self._buckets.get_indexer(keys.ravel()).reshape(keys.shape)
        bucket_starts = self._bucket_offsets[buckets]
        bucket_sizes = np.where(
            buckets < 0, 0, self._bucket_offsets[buckets + 1] - bucket_starts
        )
        collision_counts = bucket_sizes.sum(axis=1)
        for batch in iter_row_slices(
            lengths_to_offsets(collision_counts), _COLLISION_BATCH_SIZE
        ):
            members = self._members[
                concat_ranges(bucket_starts[batch].ravel(), bucket_sizes[batch].ravel())
            ]
            pairs = np.unique(
                np.repeat(np.arange(batch.start, batch.stop), collision_counts[batch])
                * len(self._numbers)
                + members
            )
            for start in range(0, len(pairs), _VERIFY_BATCH_SIZE):
                yield np.divmod(
                    pairs[start : start + _VERIFY_BATCH_SIZE], len(self._numbers)
                )

    def matches(
        self, words: TokenizedBatch, candidate_starts: np.ndarray, step: int
    ) -> Iterator[np.ndarray]:
        """Yield verified matches for one scan direction, as rows (text, passage, edits, start word, exclusive end word)."""
        is_reversed = step < 0
        anchors = candidate_starts + is_reversed * (self._window - 1)
        anchors = anchors[(anchors >= 0) & (anchors < len(words.hashes))]
        for batch_start in range(0, len(anchors), _WINDOW_BATCH_SIZE):
            batch_anchors = anchors[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            text_indices = np.searchsorted(words.offsets, batch_anchors, "right") - 1
            for windows, members in self._collisions(
                _extract_spans(words, text_indices, batch_anchors, self._window, step)
            ):
                # Adjacent windows usually collide with the same passage, so verify them together in one span of the text.
                rows = text_indices[windows]
                stride = 2 * self._slack + 1
                context_starts = (
                    batch_anchors[windows]
                    - (batch_anchors[windows] - words.offsets[rows]) % stride
                    - 2 * self._slack
                )
                rows, context_starts, members = np.unique(
                    [rows, context_starts - is_reversed * (self._longest - 1), members],
                    axis=1,
                )
                contexts = _extract_spans(
                    words, rows, context_starts, self._longest + 6 * self._slack
                )
                edits, *span = cgk.find_closest_spans(
                    self._passages[members], self._lengths[members], contexts
                )
                span = np.clip(
                    context_starts + span, words.offsets[rows], words.offsets[rows + 1]
                )
                yield np.array([rows, self._numbers[members], edits, *span])[
                    :, edits <= self._allowed[members]
                ]


class LeakFinder:
    """Index over one block of ``(item_id, words)`` that finds each text's closest span for every matching item."""

    def __init__(
        self, block: Iterable[BenchmarkItem], config: LeakSearchConfig
    ) -> None:
        item_ids, words = zip(*block)
        encoded_ids = pa.array(item_ids, pa.int64()).dictionary_encode(
            null_encoding="encode"
        )
        self._search = config
        self._ids = encoded_ids.dictionary
        self._id_of = encoded_ids.indices.to_numpy()
        self._items = [
            np.array(item_words, np.int64).view(np.uint64) for item_words in words
        ]
        self._sizes = np.array(list(map(len, words)))
        passage_counts = list(map(_count_passages, words))
        chunks = [
            chunk
            for item, count in zip(self._items, passage_counts)
            for chunk in np.array_split(item, count)
        ]
        self._item_of = offsets_to_row_indices(lengths_to_offsets(passage_counts))
        lengths = np.array(list(map(len, chunks)))
        self._words_before = (
            lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(self._sizes)[self._item_of]
        )
        passages = np.array(
            [np.pad(chunk, (0, MAX_PASSAGE_WORDS - len(chunk))) for chunk in chunks]
        )
        # Each n-gram hash slot holds one bit per size class. Allocate at least 16 slots per n-gram.
        self._slot_bits = max(20, int(16 * lengths.sum()).bit_length())
        self._gram_classes = np.zeros(2**self._slot_bits, np.uint32)
        self._classes: list[_SizeClassIndex] = []
        length_bins = np.floor(np.log(lengths) / np.log(_SIZE_CLASS_RATIO))
        for bit, length_bin in enumerate(np.unique(length_bins)):
            members = np.flatnonzero(length_bins == length_bin)
            class_passages = passages[members]
            self._classes.append(
                _SizeClassIndex(members, class_passages, lengths[members], config)
            )
            ngram_size = self._classes[-1].gram
            self._gram_classes[
                _hash_ngrams(class_passages, ngram_size, self._slot_bits)[
                    class_passages[:, ngram_size - 1 :] != cgk.PAD
                ]
            ] |= (1 << bit)

    def _passage_matches(self, words: TokenizedBatch) -> np.ndarray:
        ngram_sizes = {size_class.gram for size_class in self._classes}
        class_masks = {
            size: self._gram_classes[_hash_ngrams(words.hashes, size, self._slot_bits)]
            for size in ngram_sizes
        }
        results = [np.zeros((5, 0), np.int64)]
        for bit, size_class in enumerate(self._classes if len(words.hashes) else []):
            starts = size_class.possible_starts(
                class_masks[size_class.gram] & (1 << bit) > 0
            )
            results += [
                *size_class.matches(words, starts, 1),
                *size_class.matches(words, starts, -1),
            ]
        return np.hstack(results)

    def _verified_whole(
        self,
        words: TokenizedBatch,
        text_index: int,
        item_index: int,
        candidate_starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield verified matches of a long item near the sorted start positions implied by its passage matches."""
        size = self._sizes[item_index]
        max_edits = self._search.allowed_edits(self._sizes[item_index])
        for group in np.split(
            candidate_starts,
            find_run_starts((candidate_starts - candidate_starts[0]) // size)[1:],
        ):
            low, high = np.clip(
                [group[0] - 2 * max_edits, group[-1] + size + 2 * max_edits],
                *words.offsets[text_index : text_index + 2],
            )
            context = words.hashes[None, low:high]
            edits, start, end = cgk.find_closest_spans(
                self._items[item_index][None], size[None], context
            )[:, 0]
            if edits <= max_edits:
                yield np.array(
                    [[text_index, item_index, edits, low + start, low + end]]
                ).T

    def _item_matches(self, words: TokenizedBatch) -> np.ndarray:
        """Return whole-item matches in the same layout as ``_passage_matches``."""
        matches = self._passage_matches(words)
        item_starts, matches[1] = (
            matches[3] - self._words_before[matches[1]],
            self._item_of[matches[1]],
        )
        is_partial = self._sizes[matches[1]] > MAX_PASSAGE_WORDS
        text_indices, item_indices, item_starts = np.unique(
            np.vstack([matches[:2], item_starts])[:, is_partial], axis=1
        )
        results = [matches[:, ~is_partial]]
        group_offsets = find_run_starts(text_indices, item_indices)
        for offset, candidate_starts in zip(
            group_offsets, np.split(item_starts, group_offsets[1:])
        ):
            results += self._verified_whole(
                words, text_indices[offset], item_indices[offset], candidate_starts
            )
        return np.hstack(results)

    def _closest(self, matches: np.ndarray) -> np.ndarray:
        """Keep the match with the fewest edits for each text and item ID, breaking ties by earliest start."""
        text_indices, item_indices, edits, starts, ends = matches
        matches = matches[
            :,
            np.lexsort((-ends, starts, edits, self._id_of[item_indices], text_indices)),
        ]
        return matches[:, find_run_starts(matches[0], self._id_of[matches[1]])]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        rows, item_indices, edits, starts, ends = self._closest(
            self._item_matches(words)
        )
        leaks = make_struct_array(
            item_id=self._ids.take(self._id_of[item_indices]),
            item_words=self._sizes[item_indices].astype(np.int32),
            edits=edits.astype(np.int32),
            start=words.code_point(rows, words.starts[starts]).astype(np.int32),
            end=words.code_point(rows, words.ends[ends - 1]).astype(np.int32),
        )
        return make_list_array(leaks, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _iter_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark block, listing the leaks found in a document's text."""
    if not 0 <= config.edit_rate < 0.5:
        raise ValueError("edit_rate must be at least 0 and below 0.5")
    for block in _iter_item_blocks(
        _tokenize_items(benchmark).toLocalIterator(), config.block_passages
    ):
        finder = LeakFinder(block, config)
        yield make_text_udf(
            benchmark.sparkSession,
            lambda bound_finder=finder: bound_finder,
            LEAKS_SCHEMA,
            KEYED_SLICE_BYTES,
        )(sanitize_text())


def _is_contaminated(leaks: Column, config: LeakSearchConfig) -> Column:
    return F.exists(leaks, lambda leak: leak["item_words"] >= config.min_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Search documents for a benchmark of ``(item_id, text)`` and return ``(doc_id, contaminated, n_items, leaks)``.

    ``leaks`` lists each matched item with its word count and its closest span, as zero-based code point offsets. Ties
    go to the earliest span. Null and empty texts are clean, null and empty items match nothing, and long texts and items
    are never truncated. The result has one row per ``doc_id``, including null, combining the leaks of all rows with that
    ID, so duplicate rows have no effect. An empty benchmark marks all documents as clean, an empty ``docs`` gives an
    empty result, and extra columns are ignored.
    """
    leak_dfs: list[DataFrame] = []
    for leaks in _iter_leak_columns(benchmark, config):
        # Materialize the previous block's results so that a task holds only one block in memory at a time.
        leak_dfs[-1:] = [
            *map(materialize, leak_dfs[-1:]),
            docs.select("doc_id", F.explode_outer(leaks).alias("leak")),
        ]
    combined_df = union_all(
        leak_dfs
        or [
            docs.select(
                "doc_id", F.explode_outer(F.array().cast(LEAKS_SCHEMA)).alias("leak")
            )
        ]
    )
    return aggregate(
        combined_df, ["doc_id"], leaks="sort_array(collect_set(leak))"
    ).select(
        "doc_id",
        _is_contaminated(F.col("leaks"), config).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).alias("n_items"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose own text is contaminated, leaving the remaining rows and all their columns unchanged."""
    for block_index, leaks in enumerate(_iter_leak_columns(benchmark, config)):
        docs = (materialize(docs) if block_index else docs).where(
            ~_is_contaminated(leaks, config)
        )
    return docs
