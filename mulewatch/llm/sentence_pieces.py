"""Encode and decode text with a SentencePiece BPE vocabulary.

A text starts as one symbol per character. Adjacent pairs that form a piece go into a priority queue, highest score
first with ties broken leftmost, and are merged until the queue is empty. Remaining out-of-vocabulary symbols use byte
fallback. The ``sentencepiece`` library normalises the texts, decodes the ids and validates the merges in every batch.
"""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mulewatch.llm.arrays import (
    binary_to_numpy,
    make_list_array,
    list_to_numpy,
    make_struct_array,
)
from mulewatch.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    select_id_and_text,
    make_text_udf,
)
from mulewatch.llm.segments import (
    MEMO_BYTES,
    PieceBoundaryFinder,
    SegmentCache,
    split_segments,
)

WORD_BOUNDARY_MARKER = "▁"

# This private-use character never merges, so it can delimit multiple segments in a single library call.
SENTINEL_CHAR = "\U0010fffd"
_VALIDATION_BATCH_SIZE = 32

# A round trip keeps several copies of each text in memory: normalised, segmented, encoded and decoded.
_ROUND_TRIP_SLICE_BYTES = SLICE_BYTES // 4
_ROUND_TRIP_CACHE_BYTES = MEMO_BYTES // 2


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map each regular text piece to its id, replacing the word boundary marker with a space."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = (
        i
        for i in range(processor.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return {processor.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " "): i for i in ids}


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to the characters of a text, lowest cost first. A piece's cost is its negated score."""
    size, get_cost = len(text), costs.get
    # The symbol starting at index ``i`` ends at ``ends[i]``, which is -1 once it is merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (cost, i, i + 1, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(text[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], start, end))
        if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
            heappush(heap, (cost, start, end, ends[end]))
    return [text[start : ends[start]] for start in range(size) if ends[start] > 0]


def _decode_batch(
    processor: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    texts = [
        processor.decode(row_ids.tolist()) if len(row_ids) else ""
        for row_ids in np.split(ids, offsets[1:])[:-1]
    ]
    return pa.array(texts, pa.string())


class PieceCodec:
    """Encodes batches of texts, raising an error if the ids differ from those of the ``sentencepiece`` library.

    Each segment is validated against the library when it is first merged, as is the first full text of every batch.
    Unigram vocabularies and vocabularies with user-defined pieces fail this validation.
    """

    def __init__(self, model: bytes, memo_bytes: int | None = None) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = get_text_piece_ids(processor)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("the vocabulary has no byte fallback")
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in piece_ids.items()
        }
        self._packed = {
            piece: array("i", [piece_id]).tobytes()
            for piece, piece_id in piece_ids.items()
        }
        self._borders = PieceBoundaryFinder(piece.encode() for piece in piece_ids)
        self._memo = SegmentCache(self._merged, np.int32, memo_bytes)

    def _fallback(self, symbol: str) -> bytes:
        return array("i", [self._byte_ids[byte] for byte in symbol.encode()]).tobytes()

    def _check(self, text: str, ids: bytes) -> None:
        if array("i", self._library.encode(text)).tobytes() != ids:
            raise ValueError(
                f"merging disagrees with the sentencepiece library within {text[:200]!r}"
            )

    def _merged(self, segments: list[bytes]) -> list[bytes]:
        texts = list(map(bytes.decode, segments))
        get_packed_id = self._packed.get
        encoded = [
            b"".join(
                [
                    get_packed_id(symbol) or self._fallback(symbol)
                    for symbol in merge_symbols(text, self._costs)
                ]
            )
            for text in texts
        ]
        prefix = array("i", self._library.encode(SENTINEL_CHAR)).tobytes()
        separator = self._fallback(SENTINEL_CHAR)
        for start in range(0, len(texts), _VALIDATION_BATCH_SIZE):
            batch = slice(start, start + _VALIDATION_BATCH_SIZE)
            self._check(
                SENTINEL_CHAR.join(["", *texts[batch], ""]),
                prefix + separator.join([*encoded[batch], b""]),
            )
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = [
            self._library.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = binary_to_numpy(pa.array(normalized, pa.string()))
        ids, offsets = self._memo(*split_segments(data, offsets, self._borders(data)))
        self._check(texts[0].as_py(), ids[: offsets[1]].tobytes())
        return ids, offsets

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encode(texts)
        return make_struct_array(
            ids=make_list_array(ids, offsets),
            decoded=_decode_batch(self._library, ids, offsets),
        )


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``(doc_id, ids, decoded)`` for each row, without BOS or EOS ids. Does not shuffle.

    A null or empty text yields no ids and decodes to an empty string; very long texts are merged in O(n log n). Rows
    are processed independently, so duplicates and null ``doc_id`` values are preserved. Empty input gives empty output.
    """
    model = Path(model_file).read_bytes()
    round_trip_udf = make_text_udf(
        docs.sparkSession,
        lambda: PieceCodec(model, _ROUND_TRIP_CACHE_BYTES).round_trip,
        "ids array<int>, decoded string",
        _ROUND_TRIP_SLICE_BYTES,
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", round_trip_udf(F.col("text")).alias("coded"))
        .select("doc_id", "coded.*")
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``. Null token ids are skipped; a null list gives empty text."""
    model = Path(model_file).read_bytes()
    processor = WorkerSingleton(
        encoded_df.sparkSession, lambda: SentencePieceProcessor(model_proto=model)
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(processor.get(), *list_to_numpy(ids))

    return encoded_df.select(
        "doc_id", decode(F.coalesce(F.array_compact("ids"), F.array())).alias("text")
    )
