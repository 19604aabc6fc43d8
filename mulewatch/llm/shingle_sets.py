"""Build word shingle sets from documents and prune them for a similarity join.

Shingles and whole sets are represented by 64-bit hashes. Duplicate texts map to a single set up front, so they add no
cost to later stages. A shingle that occurs in only one set cannot be part of an intersection, so it is counted and then
dropped, as is any set with too few shared shingles to reach the threshold. On a typical corpus this prunes about 90% of
the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.llm import arrays
from mulewatch.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    select_id_and_text,
    iter_text_slices,
)
from mulewatch.llm.bounded import get_narrow_partition_count
from mulewatch.llm.words import tokenize_whitespace
from mulewatch.operators.skew import slice_rows

SUBSET_SIZE = 2
SKETCH_COLUMNS = [f"sketch{word}" for word in range(8)]

# Shuffling one subset costs about as much as scanning this many posting list entries.
SUBSET_COST = 40

SHINGLES_PER_SHARD = 2_000_000
MIN_SHARDS = 64
MAX_HOT_SHINGLES = 1 << 18

_LOCAL_FREQUENCY_THRESHOLD = 4
_MAX_SEEN_SETS = 1_000_000
_ENTRY_DTYPE = np.dtype([("count", "<i4"), ("shingle", "<i8")])
_PROFILE_SCHEMA = "set_id long, size long, n_shared long, prefix int, scan_cost long, centrality double, shared array<long>"


class ShingleSets(NamedTuple):
    ids: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    def unseen(self, seen_ids: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shingles and set ids for sets not in ``seen_ids``, and add those ids to it."""
        is_new = np.zeros(len(self.ids), bool)
        for row, set_id in enumerate(self.ids.tolist()):
            is_new[row] = set_id not in seen_ids
            seen_ids.add(set_id)
        sizes = np.diff(self.offsets)
        return self.shingles[np.repeat(is_new, sizes)], np.repeat(
            self.ids[is_new], sizes[is_new]
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles, ASCII-lowercased. Shorter texts with any words yield one."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padding = width - 1
    padded_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    ngram_hashes = padded_hashes[: len(padded_hashes) - padding].copy()
    for i in range(1, width):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += padded_hashes[i : i + len(ngram_hashes)]
    counts = np.clip(lengths - padding, 1, lengths)
    starts = words.offsets[:-1] + padding * np.arange(len(texts))
    shingles, offsets = arrays.unique_per_row(
        arrays.mix64(ngram_hashes[arrays.concat_ranges(starts, counts)]),
        arrays.lengths_to_offsets(counts),
    )
    set_ids = arrays.mix64(arrays.row_sums(shingles, offsets))
    return ShingleSets(set_ids.view(np.int64), shingles.view(np.int64), offsets)


def _find_frequent_values(
    values: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur at least ``min_count`` times, and their counts."""
    values = np.sort(values)
    starts = arrays.find_run_starts(values)
    counts = np.diff(starts, append=len(values))
    return values[starts[counts >= min_count]], counts[counts >= min_count]


def summarize_documents(docs: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, text_hash, set_id, n_shingles)`` for each row. ``set_id`` is null for an empty set.

    On the last row of each batch, the ``frequent`` column lists the shingles that occur in several sets of that batch.
    """

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sets = build_shingle_sets(batch["text"], width)
            sizes = np.diff(sets.offsets)
            shingles, counts = _find_frequent_values(
                sets.unseen(set())[0], _LOCAL_FREQUENCY_THRESHOLD
            )
            offsets = np.append(np.zeros(len(batch), int), len(counts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "set_id": pa.array(sets.ids, mask=sizes == 0),
                    "n_shingles": sizes,
                    "frequent": arrays.make_list_array(
                        arrays.make_struct_array(shingle=shingles, count=counts),
                        offsets,
                    ),
                }
            )

    frequent_type = "array<struct<shingle: long, count: long>>"
    schema = f"doc_id long, text_hash long, set_id long, n_shingles long, frequent {frequent_type}"
    return with_sql_columns(
        select_id_and_text(docs), text_hash="xxhash64(text)"
    ).mapInArrow(summarize_batches, schema)


def _find_hot_shingles(summary_df: DataFrame) -> WorkerSingleton:
    """Return a capped lookup of shingles that occur in too many sets for one task, with lower-bound set counts."""
    counts_df = aggregate(
        summary_df.selectExpr("inline(frequent)"), ["shingle"], count="sum(count)"
    )
    hot_df = counts_df.where(f"count >= {slice_rows(summary_df.sparkSession)}")
    table = (
        hot_df.coalesce(get_narrow_partition_count(summary_df))
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = table["shingle"].to_numpy()
    counts = np.minimum(table["count"].to_numpy(), 2**31 - 1)
    return WorkerSingleton(
        summary_df.sparkSession, lambda: (pd.Index(shingles), np.append(counts, 0))
    )


def _find_shared_shingles(
    docs: DataFrame, width: int, num_shards: int, hot_shingles: WorkerSingleton
) -> DataFrame:
    """Return, per set and shard, the shingles that also occur in other sets and the number of sets containing each.

    Shingles are counted in shards of bounded size. Hot shingles already have counts, so they are partitioned by set id.
    """

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids: set[int] = set()
        for batch in iter_text_slices(batches):
            seen_ids = seen_ids if len(seen_ids) < _MAX_SEEN_SETS else set()
            shingles, set_ids = build_shingle_sets(batch["text"], width).unseen(
                seen_ids
            )
            shard_keys = np.where(
                hot_shingles.get()[0].get_indexer(shingles) < 0, shingles, set_ids
            ).view(np.uint64)
            shard_ids = ((shard_keys >> 32) * np.uint64(num_shards) >> 32).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            shard_ids = shard_ids[order]
            set_ids = set_ids[order]
            starts = arrays.find_run_starts(shard_ids, set_ids)
            packed = arrays.to_binary_array(
                shingles[order], np.append(starts, len(order))
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts].astype(np.int32),
                    "set_id": set_ids[starts],
                    "shingles": packed,
                }
            )

    def count_shingles(shard: pa.Table) -> pa.Table:
        set_ids, first_indices = np.unique(
            shard["set_id"].to_numpy(), return_index=True
        )
        data, byte_offsets = arrays.binary_to_numpy(
            shard["shingles"].take(first_indices).combine_chunks()
        )
        shingles, (hot_index, hot_counts) = data.view(np.int64), hot_shingles.get()
        repeated, counts = _find_frequent_values(shingles, 2)
        counts = np.append(counts, 1)[pd.Index(repeated).get_indexer(shingles)]
        precomputed_counts = hot_counts[hot_index.get_indexer(shingles)]
        counts = np.where(precomputed_counts > 0, precomputed_counts, counts)
        shared_indices = np.flatnonzero(counts > 1)
        offsets = np.searchsorted(shared_indices, byte_offsets // shingles.itemsize)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        entries = np.rec.fromarrays(
            [counts[shared_indices], shingles[shared_indices]], _ENTRY_DTYPE
        ).view(np.uint8)
        packed = arrays.to_binary_array(
            entries,
            np.append(offsets[nonempty_rows], len(shared_indices))
            * _ENTRY_DTYPE.itemsize,
        )
        return pa.table({"set_id": set_ids[nonempty_rows], "entries": packed})

    postings_df = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(build_postings, "shard int, set_id long, shingles binary")
    )
    return postings_df.groupBy("shard").applyInArrow(
        count_shingles, "set_id long, entries binary"
    )


def _profiles(batch: pa.RecordBatch) -> pa.RecordBatch:
    entries = arrays.binary_to_numpy(batch["pieces"].flatten())[0].view(_ENTRY_DTYPE)
    sizes, n_shared, min_overlap = (
        batch[name].to_numpy() for name in ("size", "n_shared", "needed")
    )
    offsets = arrays.lengths_to_offsets(n_shared)
    rows = arrays.offsets_to_row_indices(offsets)
    order = np.lexsort((entries["shingle"], rows << 32 | entries["count"]))
    shingles = entries["shingle"][order]
    counts = entries["count"][order].astype(np.int64)
    prefix_lengths = np.minimum(n_shared - min_overlap + SUBSET_SIZE, n_shared)
    sketches = np.zeros((len(SKETCH_COLUMNS), len(batch)), np.int64)
    np.bitwise_xor.at(
        sketches.ravel(),
        (shingles >> 6) % len(sketches) * len(batch) + rows,
        1 << (shingles & 63),
    )
    return pa.record_batch(
        {
            "set_id": batch["set_id"],
            "size": sizes,
            "n_shared": n_shared,
            "prefix": prefix_lengths.astype(np.int32),
            "scan_cost": arrays.row_sums(
                counts[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
                arrays.lengths_to_offsets(prefix_lengths),
            ),
            "centrality": arrays.row_sums(np.log(counts), offsets) / sizes,
            "shared": arrays.make_list_array(shingles, offsets),
            **dict(zip(SKETCH_COLUMNS, sketches)),
        }
    )


def build_set_profiles(
    docs: DataFrame,
    summary_df: DataFrame,
    sets_df: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build a profile for each ``(set_id, size)`` row of ``sets_df`` that could reach the similarity threshold.

    ``shared`` lists the ``n_shared`` shingles that also occur in other sets, rarest first. Two similar sets have at
    least ``SUBSET_SIZE`` shingles in common among their first ``prefix``, whose posting lists total at most
    ``scan_cost`` entries. Within a group, ``centrality`` is highest for the set the others derive from. Each shared
    shingle flips one sketch bit, so the Hamming distance of two sketches is a lower bound on the size of the sets'
    symmetric difference.
    """
    total_shingles = sets_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    shared_df = _find_shared_shingles(
        docs,
        width,
        max(MIN_SHARDS, -(-total_shingles // SHINGLES_PER_SHARD)),
        _find_hot_shingles(summary_df),
    )
    grouped_df = aggregate(
        shared_df.repartition("set_id"),
        ["set_id"],
        pieces="collect_list(entries)",
        n_shared=f"sum(length(entries)) DIV {_ENTRY_DTYPE.itemsize}",
    )
    min_overlap_expr = f"({threshold.numerator} * size + {threshold.denominator - 1}) DIV {threshold.denominator} AS needed"
    candidates_df = grouped_df.join(
        sets_df.selectExpr("set_id", "size", min_overlap_expr), "set_id"
    ).where("n_shared >= needed")

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = arrays.lengths_to_offsets(batch["n_shared"].to_numpy())
            for row_slice in arrays.iter_row_slices(
                offsets, SLICE_BYTES // _ENTRY_DTYPE.itemsize
            ):
                yield _profiles(batch[row_slice])

    return candidates_df.mapInArrow(
        profile_batches,
        ", ".join([_PROFILE_SCHEMA, *(f"{name} long" for name in SKETCH_COLUMNS)]),
    )
