"""Count the word n-grams of a corpus, and look up those counts at every position of other texts.

Words and n-grams are represented only by 64-bit hashes, so the vocabulary is unbounded and never collected. Tasks
pre-aggregate their counts and deduplicate their lookup keys, so frequent n-grams do not skew their shards.

Both jobs shuffle several times the input size, so they run in multiple passes (waves), each of which releases its
shuffle files before the next starts. The counts do not depend on the number of passes or shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mulewatch.functions.frames import (
    aggregate,
    with_sql_columns,
    choose_num_partitions,
    union_all,
)
from mulewatch.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from mulewatch.llm.batches import (
    KEYED_SLICE_BYTES,
    select_id_and_text,
    iter_text_slices,
    sanitize_text,
)
from mulewatch.llm.bounded import make_narrow_materializer, short_lived_shuffles
from mulewatch.llm.ngrams import BEGIN, END
from mulewatch.llm.packed_counts import (
    merge_runs,
    numbered,
    packed,
    read_run,
    serialize_run,
    iter_shard_slices,
    assign_shards,
    sum_by_key,
    unpacked,
)
from mulewatch.llm.weight_sums import NO_KEY
from mulewatch.llm.words import tokenize_whitespace
from mulewatch.sources.scratch import materialize_in_buckets

# Target bytes of input text per pass, per shard of counts, and per lookup task, respectively.
WAVE_BYTES = 32 << 20
SHARD_BYTES = (1 << 20, 16 << 20)
ANSWERED_BYTES = 8 << 20

# Every pass scans the full input, so these caps keep the total work linear in the input size.
MAX_COUNT_PASSES = 8
MAX_LOOKUP_PASSES = 16

# Continuation counts at or above this value share the last histogram bucket.
COMMON = 5

# An n-gram's key is the XOR of its word hashes, each rotated by this many bits for every word that follows it.
_HASH_ROTATION_BITS = 7

_PREFILTER_BITS = 24

# Row kinds: partial counts being shuffled to their shard (``*_SHARES``), and the aggregated counts that are stored.
_NGRAM_SHARES, _CONTEXT_SHARES, _NGRAMS, _CONTEXTS = range(4)

_PARTS_FIELD = {"parts": pa.list_(pa.binary())}
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "kind", "size"), pa.int32()) | _PARTS_FIELD
)

# Each text slice sends its keys to the shards. One extra message, the only one with ``doc_ids``, holds their positions.
_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "copy"), pa.int32())
    | {"slice": pa.string(), "doc_ids": pa.list_(pa.int64())}
    | _PARTS_FIELD
)


class NgramLookupResult(NamedTuple):
    """N-gram counts for a slice of texts, whose tokens start at ``offsets``.

    Row ``n`` of ``ngrams`` holds the index of the n-gram of size ``n + 1`` ending at each token. At that index,
    ``variety`` is the continuation count (the number of distinct preceding tokens), or the raw count where preceding
    tokens are not tracked. ``followers`` holds the total continuation count of the n-grams that extend it, followed by
    how many of them have a continuation count of 1, of 2, and of 3 or more.
    """

    doc_ids: pa.Array
    offsets: np.ndarray
    ngrams: np.ndarray
    variety: np.ndarray
    followers: np.ndarray


def _build_histories(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``BEGIN`` and ``END``. Row ``n`` holds the token ``n`` positions earlier, or ``NO_KEY``."""
    hashes, offsets, *_ = tokenize_whitespace(texts)
    tokens = np.insert(
        hashes, np.repeat(offsets, 2)[1:-1], np.tile([BEGIN, END], len(texts))
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    histories = np.zeros((order, len(tokens)), tokens.dtype)
    for lag, row in enumerate(histories):
        row[lag:] = tokens[: len(row[lag:])]
        row[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = NO_KEY
    return histories, offsets


def _hash_ngrams(histories: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams of every size that are suffixes of each history."""
    keys = histories.copy()
    for lag, row in enumerate(histories[1:], start=1):
        keys[lag] = (
            keys[lag - 1]
            ^ (row << _HASH_ROTATION_BITS * lag | row >> 64 - _HASH_ROTATION_BITS * lag)
        ) * (row != NO_KEY)
    return keys


def _partial_ngram_counts(histories: np.ndarray, num_shards: int) -> Iterator[dict]:
    """Yield per-shard partial counts for n-grams of one size, counting each input occurrence once."""
    keys = _hash_ngrams(histories)[-1]
    unique_indices, counts = sum_by_key(keys, np.ones((1, len(keys)), np.uint64))
    vectors = np.vstack([histories.take(unique_indices, axis=1), counts])
    for shard, shard_slice in iter_shard_slices(keys[unique_indices], num_shards):
        yield dict(
            shard=shard,
            kind=_NGRAM_SHARES,
            size=len(histories),
            parts=list(map(packed, vectors[:, shard_slice])),
        )


def _partial_context_counts(
    contexts: np.ndarray, variety: np.ndarray, num_shards: int
) -> Iterator[dict]:
    keys = _hash_ngrams(contexts)[-1]
    unique_indices, followers = sum_by_key(
        keys, np.array([variety, variety == 1, variety == 2, variety > 2])
    )
    for shard, shard_slice in iter_shard_slices(keys[unique_indices], num_shards):
        parts = serialize_run(
            keys[unique_indices[shard_slice]], followers[:, shard_slice]
        )
        yield dict(shard=shard, kind=_CONTEXT_SHARES, size=len(contexts), parts=parts)


def _count_highest_order_ngrams(
    order: int,
    num_shards: int,
    pass_index: int,
    num_passes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for one pass.

    N-grams are assigned to passes by their second-to-last token, which they share with their context and with all their
    left extensions.
    """

    def select_pass_histories(batch: pa.RecordBatch) -> np.ndarray:
        histories, _ = _build_histories(batch["text"], order)
        return histories.compress(
            (assign_shards(histories[:2][-1], num_passes) == pass_index)
            & (histories[0] != BEGIN),
            axis=1,
        )

    for chunks in batched(
        map(select_pass_histories, iter_text_slices(batches, limit=KEYED_SLICE_BYTES)),
        2 * num_passes,
    ):
        histories = np.hstack(chunks)
        sizes = np.count_nonzero(histories, axis=0)
        for size in range(1, order + 1):
            partial_counts = _partial_ngram_counts(
                histories[:size].compress(sizes == size, axis=1), num_shards
            )
            yield from pa.Table.from_pylist(
                list(partial_counts), _COUNTS_SCHEMA
            ).to_batches()


def _aggregate_order(size: int, num_shards: int, shard_rows: pa.Table) -> pa.Table:
    """Sum a shard's partial counts of one size and emit those of the next smaller size. Other rows pass through."""
    rows = []
    partial_counts = {_NGRAM_SHARES: [], _CONTEXT_SHARES: []}
    for row in shard_rows.to_pylist():
        (partial_counts[row["kind"]] if row["size"] == size else rows).append(row)
    common_fields = {"shard": shard_rows["shard"][0].as_py(), "size": size}
    if partial_counts[_NGRAM_SHARES]:
        vectors = np.hstack(
            [
                np.array(list(map(unpacked, row["parts"])))
                for row in partial_counts[_NGRAM_SHARES]
            ]
        )
        keys = _hash_ngrams(vectors[:size])[-1]
        unique_indices, variety = sum_by_key(keys, vectors[size:])
        rows.append(
            common_fields
            | {"kind": _NGRAMS, "parts": serialize_run(keys[unique_indices], variety)}
        )
        if size > 1:
            histories = vectors[:size].take(unique_indices, axis=1)
            rows += [
                *_partial_ngram_counts(histories[:-1], num_shards),
                *_partial_context_counts(histories[1:], variety[0], num_shards),
            ]
    if partial_counts[_CONTEXT_SHARES]:
        keys, followers = merge_runs(
            row["parts"] for row in partial_counts[_CONTEXT_SHARES]
        )
        # Most n-grams are continued exactly once. Lookups assume this for any known n-gram, so it need not be stored.
        is_stored = (followers[0] > 1) | (keys == BEGIN)
        rows.append(
            common_fields
            | {
                "kind": _CONTEXTS,
                "parts": serialize_run(keys[is_stored], followers[:, is_stored]),
            }
        )
    return pa.Table.from_pylist(rows, _COUNTS_SCHEMA)


def _merge_runs(runs: pa.Table) -> pa.Table:
    """Build a histogram of continuation counts. Only unigram runs need merging, as every pass contributes to them."""
    size = runs["size"][0].as_py()
    parts = runs["parts"].to_pylist()
    histograms = np.zeros((2, COMMON), np.int64)
    for _, counts in [merge_runs(parts)] if size == 1 else map(read_run, parts):
        variety = counts[0].view(np.int64)
        for histogram, increment in zip(histograms, (1, variety)):
            np.add.at(histogram, np.minimum(variety, COMMON) - 1, increment)
    return pa.table(
        [[size] * COMMON, np.arange(1, COMMON + 1), *histograms],
        ["size", "variety", "ngrams", "total"],
    )


def _build_lookup_requests(
    order: int, num_shards: int, copies: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slice_index, batch in enumerate(
        iter_text_slices(batches, limit=KEYED_SLICE_BYTES)
    ):
        histories, offsets = _build_histories(batch["text"], order)
        keys, ngrams = numbered(_hash_ngrams(histories).ravel())
        # The checksum stops a retried task that slices its input differently from getting another slice's responses.
        checksum = zlib.crc32(keys)
        replica, positions_shard = divmod(
            (checksum + slice_index) % (copies * num_shards), num_shards
        )
        common_fields = {
            "copy": replica,
            "slice": f"{TaskContext.get().partitionId()} {slice_index} {checksum}",
            "doc_ids": [],
        }
        requests = [
            {"shard": shard, "parts": serialize_run(keys[shard_slice])}
            for shard, shard_slice in iter_shard_slices(keys, num_shards)
        ]
        positions_message = {
            "shard": positions_shard,
            "doc_ids": batch["doc_id"].to_pylist(),
            "parts": [packed(offsets), packed(ngrams)],
        }
        yield pa.RecordBatch.from_pylist(
            [common_fields | message for message in (*requests, positions_message)],
            _MESSAGE_SCHEMA,
        )


def _lookup_stored_counts(
    runs: pa.Table, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up continuation and follower counts for sorted, distinct keys.

    A bitmap prefilter skips the binary search for most stored keys.
    """
    shift = max(int(query_keys[-1] - query_keys[0]).bit_length() - _PREFILTER_BITS, 0)

    def get_prefilter_slots(keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) >> shift & 2**_PREFILTER_BITS - 1

    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[get_prefilter_slots(query_keys)] = True
    sums = {
        _NGRAMS: np.zeros((1, len(query_keys)), np.uint64),
        _CONTEXTS: np.zeros((4, len(query_keys)), np.uint64),
    }
    for kind, parts in zip(runs["kind"].to_pylist(), runs["parts"]):
        keys, counts = read_run(parts.as_py())
        candidates = np.flatnonzero(prefilter.take(get_prefilter_slots(keys)))
        query_indices = np.searchsorted(query_keys[:-1], keys[candidates])
        hits = np.flatnonzero(query_keys[query_indices] == keys[candidates])
        candidates = candidates[hits]
        query_indices = query_indices[hits]
        for total, run_counts in zip(sums[kind], counts):
            total[query_indices] += run_counts[candidates]
    return sums[_NGRAMS][0], sums[_CONTEXTS]


def _build_lookup_responses(runs: pa.Table, shard_messages: pa.Table) -> pa.Table:
    """Replace the keys in a shard's request messages with their counts."""
    messages = shard_messages.to_pylist()
    if requests := [message for message in messages if not message["doc_ids"]]:
        keys = [read_run(request["parts"])[0] for request in requests]
        query_keys, inverse_indices = numbered(np.concatenate(keys))
        variety, followers = _lookup_stored_counts(runs, query_keys)
        is_stored = followers[0] > 0
        for request, key_indices in zip(
            requests,
            np.split(inverse_indices, lengths_to_offsets(list(map(len, keys)))[1:-1]),
        ):
            stored_mask = is_stored[key_indices]
            request["parts"] = [
                packed(vector)
                for vector in (
                    variety[key_indices],
                    stored_mask,
                    *followers.take(key_indices[stored_mask], axis=1),
                )
            ]
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _found(slice_messages: pa.Table) -> NgramLookupResult:
    *responses, positions_message = sorted(
        slice_messages.to_pylist(),
        key=lambda message: (len(message["doc_ids"]), message["shard"]),
    )
    offsets, ngrams = (
        unpacked(part).view(np.int64) for part in positions_message["parts"]
    )
    shard_vectors = zip(*(map(unpacked, response["parts"]) for response in responses))
    variety, is_stored, *counts = (
        np.concatenate(vectors).view(np.int64) for vectors in shard_vectors
    )
    followers = np.zeros((len(counts), len(variety)))
    followers[:2] = variety > 0
    followers[:, np.flatnonzero(is_stored)] = counts
    return NgramLookupResult(
        pa.array(positions_message["doc_ids"], pa.int64()),
        offsets,
        ngrams.reshape(-1, offsets[-1]),
        variety,
        followers,
    )


def _estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate the total text size, always at least 1. ``BEGIN`` and ``END`` count as two average-length words."""
    return texts.selectExpr("coalesce(sum(octet_length(text) + 12L), 1)").first()[0]


@dataclass(frozen=True)
class NgramCounts:
    """Sorted ``runs`` of counts for all n-grams up to ``order``, bucketed by shard to avoid reshuffling on lookup."""

    runs: DataFrame
    shards: int
    order: int

    @classmethod
    def of(cls, docs: DataFrame, order: int) -> NgramCounts:
        spark = docs.sparkSession
        texts = docs.select(sanitize_text().alias("text"))
        schema = from_arrow_schema(_COUNTS_SCHEMA)
        total_bytes = _estimate_text_bytes(texts)
        num_shards = max(choose_num_partitions(spark, total_bytes, *SHARD_BYTES), 2)
        num_passes = min(-(-total_bytes // WAVE_BYTES), MAX_COUNT_PASSES)

        def aggregate_by_shard(counts: DataFrame, size: int) -> DataFrame:
            groups = counts.repartitionById(num_shards, "shard").groupBy("shard")
            return groups.applyInArrow(
                lambda shard_rows: _aggregate_order(size, num_shards, shard_rows),
                schema,
            )

        def build_count_pass(pass_index: int) -> DataFrame:
            partial_counts = texts.mapInArrow(
                partial(
                    _count_highest_order_ngrams,
                    order,
                    num_shards,
                    pass_index,
                    num_passes,
                ),
                schema,
            )
            return reduce(aggregate_by_shard, range(order, 0, -1), partial_counts)

        with short_lived_shuffles(spark):
            return cls(
                materialize_in_buckets(
                    list(map(build_count_pass, range(num_passes))), "shard", num_shards
                ),
                num_shards,
                order,
            )

    def tallies(self) -> np.ndarray:
        """Return the number of n-grams and their summed continuation counts, by size and count (1 to ``COMMON``)."""
        groups = self.runs.where(f"kind = {_NGRAMS}").groupBy("shard", "size")
        shard_histograms = groups.applyInArrow(
            _merge_runs, "size long, variety long, ngrams long, total long"
        )
        histograms = np.zeros((2, self.order, COMMON), np.int64)
        for row in aggregate(
            shard_histograms,
            ["size", "variety"],
            ngrams="sum(ngrams)",
            total="sum(total)",
        ).collect():
            histograms[:, row["size"] - 1, row.variety - 1] = row.ngrams, row.total
        return histograms

    def fetch(
        self,
        docs: DataFrame,
        transform: Callable[[NgramLookupResult], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up the counts for each slice of the documents, apply ``transform``, and materialize the result."""
        texts = select_id_and_text(docs)
        materialize = make_narrow_materializer(docs)
        message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
        total_bytes = _estimate_text_bytes(texts)
        num_passes = min(-(-total_bytes // WAVE_BYTES), MAX_LOOKUP_PASSES)
        copies = -(-total_bytes // (num_passes * self.shards * ANSWERED_BYTES))

        def run_lookup_pass(pass_index: int) -> DataFrame:
            pass_texts = texts.where(
                f"pmod(xxhash64(doc_id), {num_passes}) = {pass_index}"
            )
            sides = [
                self.runs,
                pass_texts.mapInArrow(
                    partial(_build_lookup_requests, self.order, self.shards, copies),
                    message_schema,
                ),
            ]
            group_keys = ["shard"]
            if copies > 1:
                # There are too few shards for this much text, so replicate each one across several tasks.
                sides[0], group_keys = with_sql_columns(
                    self.runs, copy=f"explode(sequence(0, {copies - 1}))"
                ), ["shard", "copy"]
                sides = [
                    side.repartition(copies * self.shards, *group_keys)
                    for side in sides
                ]
            responses = (
                sides[0]
                .groupBy(*group_keys)
                .cogroup(sides[1].groupBy(*group_keys))
                .applyInArrow(_build_lookup_responses, message_schema)
            )
            return materialize(
                responses.groupBy("slice").applyInArrow(
                    lambda slice_messages: transform(_found(slice_messages)), schema
                )
            )

        with short_lived_shuffles(docs.sparkSession):
            return union_all(map(run_lookup_pass, range(num_passes)))
