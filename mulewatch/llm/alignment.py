"""Align the tokens that two tokenizers produce for the same text, for cross-tokenizer distillation.

Side A is a byte-level BPE vocabulary and side B is a SentencePiece vocabulary. B prepends a space to every text, so one
is added for A too and both decode to the same bytes. Shared token boundaries split the sequences into *groups*, the
shortest spans that decode identically. *Links* pair individual tokens: either those that end at the same offset, or all
that overlap. Link counts over a corpus give the best-matching A token for each B token.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.llm import bounded
from mulewatch.llm.arrays import (
    to_binary_array,
    binary_to_numpy,
    make_list_array,
    list_to_numpy,
    lengths_to_offsets,
    row_sums,
    make_struct_array,
)
from mulewatch.llm.batches import (
    Kernel,
    select_id_and_text,
    make_text_udf,
    iter_text_slices,
)
from mulewatch.llm.galloping import intersect
from mulewatch.llm.sentence_pieces import (
    SENTINEL_CHAR,
    WORD_BOUNDARY_MARKER,
    PieceCodec,
)
from mulewatch.llm.token_files import TextEncoder
from mulewatch.operators.skew import salted_join
from mulewatch.sources.scratch import materialize, new_scratch_path

# Available output columns. ``a_cuts`` and ``b_cuts`` are cumulative token counts at the end of each group. ``groups``
# serializes the groups, e.g. ``1,2|7;3|8,9``; if it is empty, so is its checksum. A link stores the A id in its upper
# 32 bits and the B id in its lower 32 bits. ``packed_links`` holds links as bytes, which Spark transfers much faster.
OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_cuts": "array<int>",
    "b_cuts": "array<int>",
    "groups": "string",
    "groups_sha256": "string",
    "links": "array<long>",
    "packed_links": "binary",
}

# Computing an alignment takes about 100 times as much memory as the input text.
_SLICE_BYTES = 1 << 18
_CACHE_BYTES = 40 << 20
_LINK_BUFFER_BYTES = 8 << 20
_SEGMENTS_PER_CALL = 64
_SEPARATORS = (",", "|", ";", "")
_LINK_AGGREGATES = {
    "n_links": "sum(times)",
    "n_best": "sum(IF(is_best, times, 0))",
    "count_sum": "sum(times * count)",
}


def get_byte_level_token_bytes(tokenizer_json: str) -> pa.Array:
    """Return the bytes of each token id.

    Byte-level vocabularies store printable Latin-1 bytes as is and map the rest to code points from U+0100 upward.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
    )


def get_piece_token_bytes(model: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    return pa.array(map(id_to_bytes, range(processor.get_piece_size())))


def _concat_entries(
    lookup: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look up each row's indices and concatenate the resulting bytes."""
    data, byte_offsets = binary_to_numpy(lookup.take(indices))
    return to_binary_array(data, byte_offsets[offsets])


class TokenBatch(NamedTuple):
    """One side's token ``ids`` for a batch, with each token's end byte offset, cumulative across all texts."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def within_texts(self, indices: np.ndarray) -> pa.Array:
        """Convert sorted batch-wide token indices to one list of 1-based positions per text."""
        row_offsets = np.searchsorted(indices, self.offsets)
        return make_list_array(
            (indices + 1 - self.offsets[:-1].repeat(np.diff(row_offsets))).astype(
                np.int32
            ),
            row_offsets,
        )


class Alignment:
    """Token alignment for a batch of texts, with one method per column in ``OUTPUT_TYPES``."""

    def __init__(
        self, a: TokenBatch, b: TokenBatch, overlap: bool, id_strings: pa.Array
    ) -> None:
        self._a = a
        self._b = b
        self._overlap = overlap
        self._numerals = id_strings
        self._matches = intersect(a.ends, a.offsets, b.ends, b.offsets)
        self._last_a, last_b = self._matches.common()
        self._last_b = last_b - len(a.ids)

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._last_a, self._a.offsets))

    def a_ids(self) -> pa.Array:
        return make_list_array(self._a.ids, self._a.offsets)

    def b_ids(self) -> pa.Array:
        return make_list_array(self._b.ids, self._b.offsets)

    def a_cuts(self) -> pa.Array:
        return self._a.within_texts(self._last_a)

    def b_cuts(self) -> pa.Array:
        return self._b.within_texts(self._last_b)

    def groups(self) -> pa.Array:
        """Serialize each text's groups by looking up every id together with its trailing separator."""
        num_separators = len(_SEPARATORS)
        num_groups = len(self._last_a)
        offsets = self._a.offsets + self._b.offsets
        sizes = np.diff([self._last_a, self._last_b], prepend=-1).T.ravel()
        from_a = np.tile([True, False], num_groups).repeat(sizes)
        indices = np.empty(offsets[-1], np.int32)
        indices[from_a], indices[~from_a] = (
            num_separators * self._a.ids,
            num_separators * self._b.ids,
        )
        indices[sizes.cumsum() - 1] += np.tile(
            [_SEPARATORS.index("|"), _SEPARATORS.index(";")], num_groups
        )
        indices[offsets[1:][np.diff(offsets) > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        return _concat_entries(self._numerals, indices, offsets).view(pa.string())

    def groups_sha256(self) -> pa.Array:
        return pa.array(
            [
                serialized and sha256(serialized.encode()).hexdigest()
                for serialized in self.groups().to_pylist()
            ],
            pa.string(),
        )

    def links(self) -> pa.Array:
        a, b = self._matches.overlapping() if self._overlap else self._matches.common()
        pairs = (
            self._a.ids[a].astype(np.int64) << 32 | self._b.ids[b - len(self._a.ids)]
        )
        return make_list_array(pairs, np.searchsorted(a, self._a.offsets))

    def packed_links(self) -> pa.Array:
        return to_binary_array(*list_to_numpy(self.links()))


class _SentencePieceSegmentEncoder(PieceCodec):
    """Codec that delegates merging of uncached segments to the SentencePiece library, which is several times faster."""

    def __init__(self, model: bytes, memo_bytes: int) -> None:
        super().__init__(model, memo_bytes)
        self._piece_bytes = np.diff(binary_to_numpy(get_piece_token_bytes(model))[1])

    def _merged(self, segments: list[bytes]) -> list[bytes]:
        """Encode segments in sentinel-delimited batches, then split the ids per segment by byte length."""
        sentinel, encoded = SENTINEL_CHAR.encode(), []
        for batch in batched(segments, _SEGMENTS_PER_CALL):
            ids = np.array(
                self._library.encode(sentinel.join([b"", *batch, b""])), np.int32
            )
            # Measure offsets from the end to skip any prefix that SentencePiece adds to the text.
            token_offsets = lengths_to_offsets(self._piece_bytes[ids])
            lengths = np.fromiter(map(len, batch), int)
            segment_offsets = lengths_to_offsets(lengths + len(sentinel))
            starts, stops = np.searchsorted(
                token_offsets - token_offsets[-1],
                [segment_offsets[:-1], segment_offsets[:-1] + lengths]
                - segment_offsets[-1],
            ).tolist()
            encoded += [ids[start:stop].tobytes() for start, stop in zip(starts, stops)]
        return encoded


class Aligner:
    """Encode and align batches of texts with both vocabularies. Special-token strings are treated as plain text."""

    def __init__(
        self, tokenizer_json: str, model: bytes, overlap: bool = False
    ) -> None:
        self._encode_a = TextEncoder(
            tokenizer_json, specials_as_text=True, memo_bytes=_CACHE_BYTES
        )
        self._encode_b = _SentencePieceSegmentEncoder(model, _CACHE_BYTES).encode
        self._spellings = (
            get_byte_level_token_bytes(tokenizer_json),
            get_piece_token_bytes(model),
        )
        self._overlap = overlap
        ids = range(max(map(len, self._spellings)))
        self._numerals = pa.array(
            f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS
        )

    def __call__(self, texts: pa.Array) -> Alignment:
        prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
        sides = list(
            zip(self._spellings, (self._encode_a(prefixed), self._encode_b(texts)))
        )
        is_lossless = np.logical_and(
            *(
                pc.equal(_concat_entries(token_bytes, *encoded), prefixed)
                for token_bytes, encoded in sides
            )
        )

        def build_token_batch(
            token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
        ) -> TokenBatch:
            valid_ids = ids[is_lossless.repeat(np.diff(offsets))].astype(np.int32)
            ends = np.diff(binary_to_numpy(token_bytes)[1]).take(valid_ids).cumsum()
            return TokenBatch(
                valid_ids, ends, lengths_to_offsets(np.diff(offsets) * is_lossless)
            )

        return Alignment(
            *(
                build_token_batch(token_bytes, *encoded)
                for token_bytes, encoded in sides
            ),
            self._overlap,
            self._numerals,
        )


def align_documents(
    docs: DataFrame,
    tokenizer_file: str,
    model_file: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
    overlap: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the requested ``OUTPUT_TYPES`` columns for every row, without a shuffle.

    Tokens are linked if they end at the same offset or, with ``overlap``, if they share any byte. A text yields no
    tokens (zero counts and empty values) if it is null, empty, or does not round-trip through both vocabularies, e.g.
    because it contains a literal U+2581. Long texts are not truncated. Rows are processed independently, so duplicates
    and null ids are preserved. Empty input gives an empty result, and extra columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    model = Path(model_file).read_bytes()
    return_type = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)

    def build_kernel() -> Kernel:
        aligner = Aligner(tokenizer_json, model, overlap)

        def align(texts: pa.Array) -> pa.Array:
            alignment = aligner(texts)
            return make_struct_array(
                **{name: getattr(alignment, name)() for name in outputs}
            )

        return align

    aligned_col = make_text_udf(
        docs.sparkSession, build_kernel, return_type, _SLICE_BYTES
    )(F.col("text"))
    return (
        select_id_and_text(docs)
        .select("doc_id", aligned_col.alias("aligned"))
        .select("doc_id", "aligned.*")
    )


def _unpack_links(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_to_numpy(packed)
    return data.view(np.int64), offsets // 8


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Aggregate ``packed_links`` into ``(link, a_id, b_id, count, is_best)``.

    ``is_best`` marks the most frequent link for each B id, including ties. Tasks pre-aggregate their links and each
    B id has at most one row per A id, so there are no hot keys.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "packed_links", _LINK_BUFFER_BYTES):
            yield pa.RecordBatch.from_struct_array(
                pa.array(_unpack_links(batch["packed_links"])[0]).value_counts()
            )

    partial_counts_df = (
        aligned_df.select("packed_links")
        .mapInArrow(count_partition, "values long, counts long")
        .toDF("link", "count")
    )
    counts_df = aggregate(partial_counts_df, ["link"], count="sum(count)")
    decoded_df = counts_df.selectExpr(
        "link",
        "int(shiftright(link, 32)) AS a_id",
        f"int(link & {2**32 - 1}L) AS b_id",
        "count",
    )
    return with_sql_columns(
        decoded_df, is_best="count = max(count) OVER (PARTITION BY b_id)"
    )


def _add_link_stats_broadcast(staged_df: DataFrame, counts: pa.Table) -> DataFrame:
    """Add the ``_LINK_AGGREGATES`` columns without a shuffle, using counts small enough to broadcast."""

    def build_kernel() -> Kernel:
        link_index = pd.Index(counts["link"].to_numpy())
        metrics = np.array([counts["is_best"], counts["count"]], np.int64)

        def sum_link_stats(packed: pa.Array) -> pa.Array:
            links, offsets = _unpack_links(packed)
            positions = link_index.get_indexer(links)
            sums = np.diff(offsets), *(
                row_sums(metric.take(positions), offsets) for metric in metrics
            )
            return make_struct_array(**dict(zip(_LINK_AGGREGATES, sums)))

        return sum_link_stats

    stats_udf = make_text_udf(
        staged_df.sparkSession,
        build_kernel,
        ", ".join(f"{name} long" for name in _LINK_AGGREGATES),
    )
    return staged_df.select(
        "row", stats_udf(F.col("packed_links")).alias("sums")
    ).select("row", "sums.*")


def _add_link_stats_salted(staged_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add the ``_LINK_AGGREGATES`` columns using a salted join, which supports counts of any size."""
    unpack_udf = make_text_udf(
        staged_df.sparkSession,
        lambda: lambda packed: make_list_array(*_unpack_links(packed)),
        "array<long>",
    )
    exploded_df = staged_df.select(
        "serial", F.explode(unpack_udf(F.col("packed_links"))).alias("link")
    )
    joined_df = salted_join(
        materialize(aggregate(exploded_df, ["serial", "link"], times="count(*)")),
        counts_df,
        "link",
        "serial",
    )
    return staged_df.select("row", "serial").join(
        aggregate(joined_df, ["serial"], **_LINK_AGGREGATES), "serial", "left"
    )


def compute_link_agreement(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's ``packed_links`` with corpus-wide link frequency statistics, evaluating the input only once.

    ``n_links`` is the row's number of links, ``n_best`` is how many ``count_links`` marks as best, and ``count_sum``
    is the sum of their corpus counts. Rows without links get zeros, and duplicate rows are counted separately.
    """
    spark = aligned_df.sparkSession
    staging_path = new_scratch_path(aligned_df.sparkSession, "links")
    passthrough_struct = F.struct(
        *(name for name in aligned_df.columns if name != "packed_links")
    ).alias("row")
    indexed_df = aligned_df.select(
        passthrough_struct,
        "packed_links",
        F.monotonically_increasing_id().alias("serial"),
    )
    # Use small row groups to bound the batch size when writing and reading these large values.
    indexed_df.write.option("parquet.block.size", _LINK_BUFFER_BYTES).parquet(
        staging_path
    )
    staged_df = spark.read.schema(indexed_df.schema).parquet(staging_path)
    counts_df = bounded.make_narrow_materializer(staged_df)(
        count_links(staged_df).select("link", "count", "is_best")
    )
    can_broadcast = counts_df.count() <= bounded.MAX_BROADCAST_KEYS
    stats_df = (
        _add_link_stats_broadcast(staged_df, counts_df.toArrow())
        if can_broadcast
        else _add_link_stats_salted(staged_df, counts_df)
    )
    return stats_df.selectExpr(
        "row.*", *(f"coalesce({name}, 0) AS {name}" for name in _LINK_AGGREGATES)
    )
