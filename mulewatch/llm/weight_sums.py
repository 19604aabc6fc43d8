"""Per-document sums of weights, looked up by 64-bit text keys in a table of any size.

A bounded number of the table's most frequent keys are broadcast and summed map-side, so they are never shuffled. The
long tail stays partitioned by key and is joined, with a bounded-size Bloom filter dropping most absent keys before the
join. Both are optimizations only: the sums do not depend on the table size or the broadcast limit. If a tail key turns
out to be frequent in the documents, adaptive query execution handles the skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate
from mulewatch.llm.arrays import mix64, row_sums
from mulewatch.llm.batches import (
    KEYED_SLICE_BYTES,
    KeyExtractor,
    WorkerSingleton,
    select_id_and_text,
    iter_text_slices,
)
from mulewatch.llm.bounded import top_count_condition, get_narrow_partition_count

MAX_IN_MEMORY_KEYS_SETTING = "spark.mulewatch.residentKeys"
DEFAULT_MAX_IN_MEMORY_KEYS = 1 << 20
MAX_BLOOM_WORDS = 1 << 21
NO_KEY = 0


def _bloom_positions(keys: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and a mask of up to four bits within that word."""
    hashes = mix64(keys)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12, 18)]
    )
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks.view(
        np.int64
    )


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    num_words = min(table.count() // 3 + 1, MAX_BLOOM_WORDS)

    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bloom_positions(batch["key"].to_numpy(), num_words)),
                ["word", "bits"],
            )

    masks = table.select("key").mapInArrow(compute_masks, "word long, bits long")
    merged = (
        aggregate(masks, ["word"], bits="bit_or(bits)")
        .coalesce(get_narrow_partition_count(table))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word_indices, masks = _bloom_positions(keys, len(bloom))
    return (bloom[word_indices] & masks == masks) & (keys != NO_KEY)


def sum_weights(
    docs: DataFrame,
    weight_table: DataFrame,
    columns: Sequence[str],
    extract_keys: KeyExtractor,
    expand_keys: Callable[[np.ndarray], np.ndarray] = np.atleast_2d,
) -> DataFrame:
    """Return ``doc_id``, ``n_keys`` and the sums of ``columns`` from a materialized table with ``key`` and ``count``.

    ``expand_keys`` can map each key to a column of subkeys, all of which are looked up. The result has one row per
    ``doc_id``, including null. Rows with the same id are averaged, so duplicate rows do not affect the result.
    """
    spark = docs.sparkSession
    is_frequent = top_count_condition(
        weight_table,
        int(
            spark.conf.get(MAX_IN_MEMORY_KEYS_SETTING, str(DEFAULT_MAX_IN_MEMORY_KEYS))
        ),
    )
    head, tail = (
        weight_table.where(condition).select("key", *columns)
        for condition in (is_frequent, ~is_frequent)
    )
    head_table = head.toArrow()
    bloom = _build_bloom_filter(tail)
    broadcast_lookup = WorkerSingleton(
        spark,
        lambda: (
            pd.Index(head_table["key"].to_numpy()),
            [np.append(head_table[name], 0.0) for name in columns],
            bloom,
        ),
    )
    output_columns = ["doc_id", "key", "n_keys", *(f"local_{name}" for name in columns)]

    def emit_head_sums_and_tail_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, limit=KEYED_SLICE_BYTES):
            head_index, weights, tail_bloom = broadcast_lookup.get()
            keys, offsets = extract_keys(batch["text"])
            encoded = pa.array(keys).dictionary_encode()
            key_codes, subkeys = encoded.indices.to_numpy(), expand_keys(
                encoded.dictionary.to_numpy()
            )
            head_positions = head_index.get_indexer(subkeys.ravel()).reshape(
                subkeys.shape
            )
            head_sums = [
                row_sums(weight[head_positions].sum(axis=0).take(key_codes), offsets)
                for weight in weights
            ]
            # Each document's partial-sum row also goes through the join; using its id as the join key avoids skew.
            yield pa.record_batch(
                [batch["doc_id"], batch["doc_id"], np.diff(offsets), *head_sums],
                output_columns,
            )

            needs_join = head_positions < 0
            needs_join[needs_join] = _might_contain(tail_bloom, subkeys[needs_join])
            key_positions = np.flatnonzero(needs_join.any(axis=0).take(key_codes))
            candidate_indices, subkey_indices = np.nonzero(
                needs_join.T[key_codes[key_positions]]
            )
            key_positions = key_positions[candidate_indices]
            doc_ids = batch["doc_id"].take(
                np.searchsorted(offsets, key_positions, "right") - 1
            )
            null_columns = [
                pa.nulls(len(key_positions), pa.int64()),
                *(pa.nulls(len(key_positions), pa.float64()) for _ in head_sums),
            ]
            yield pa.record_batch(
                [
                    doc_ids,
                    subkeys[subkey_indices, key_codes[key_positions]],
                    *null_columns,
                ],
                output_columns,
            )

    schema = "doc_id long, key long, n_keys long, " + ", ".join(
        f"{name} double" for name in output_columns[3:]
    )
    joined = (
        select_id_and_text(docs)
        .mapInArrow(emit_head_sums_and_tail_keys, schema)
        .join(tail, "key", "left")
    )
    sum_exprs = {
        name: f"sum(coalesce(local_{name}, {name})) / count(n_keys)" for name in columns
    }
    return aggregate(
        joined, ["doc_id"], n_keys="sum(n_keys) DIV count(n_keys)", **sum_exprs
    )
