"""Read and write a corpus as a single stream of token ids in Simple-8b files, sorted by ascending ``doc_id``.

Each file is one shard of the stream and contains frames of whole documents. A frame is little-endian 64-bit words:

    MAGIC, shard, token offset within the shard, token count, null ``doc_id`` count
    three encoded sequences: document ids, document lengths, token ids
    CRC-32 of the above, followed by FRAME_SEPARATOR

The separator cannot occur inside a frame, because any eight consecutive bytes include the top byte of a word (see
``simple8b``). Frames can therefore use Spark's built-in text writer and reader: files are committed atomically on any
file system, and large files can be split across tasks.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mulewatch.llm import simple8b
from mulewatch.llm.arrays import (
    to_binary_array,
    binary_to_numpy,
    make_list_array,
    lengths_to_offsets,
)
from mulewatch.llm.batches import WorkerSingleton, select_id_and_text, iter_text_slices
from mulewatch.llm.segments import SegmentCache, split_segments
from mulewatch.llm.words import is_ascii_letter

MAGIC = int.from_bytes(b"S8B/01", "little")
FRAME_SEPARATOR = bytes(range(0xF1, 0xF9))
DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)

_HEADER_WORDS = 5
_TEXT_FORMAT_OPTIONS = {
    "encoding": "ISO-8859-1",
    "lineSep": FRAME_SEPARATOR.decode("latin-1"),
}
_WORD_ENDINGS = b".,\n"
_WORDS_PER_CALL = 64


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, which splits text into words and encodes each independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"].encode()) & set(b" " + _WORD_ENDINGS)
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Produces the same ids as the ``tokenizers`` library does for full texts, caching per word where that is safe."""

    def __init__(
        self,
        tokenizer_json: str,
        specials_as_text: bool = False,
        memo_bytes: int | None = None,
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._memo = SegmentCache(
            self._encode_words if self._by_word else self._encode, np.uint32, memo_bytes
        )
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(int)

    def _encode(self, segments: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(bytes.decode, segments)), add_special_tokens=False
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_words(self, segments: list[bytes]) -> list[bytes]:
        """Concatenate space-prefixed words to amortise per-call overhead, then split their ids by byte length."""
        batchable_mask = [
            segment[0] == 0x20 and 0x20 < segment[-1] < 0x7F for segment in segments
        ]
        words = list(compress(segments, batchable_mask))
        ids = np.frombuffer(
            b"".join(
                self._encode(list(map(b"".join, batched(words, _WORDS_PER_CALL))))
            ),
            np.uint32,
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(np.fromiter(map(len, words), int)),
        )
        batched_ids = iter(
            to_binary_array(ids, word_offsets).to_numpy(zero_copy_only=False)
        )
        unbatched_ids = iter(
            self._encode(
                [
                    segment
                    for segment, is_batchable in zip(segments, batchable_mask)
                    if not is_batchable
                ]
            )
        )
        return [
            next(batched_ids if is_batchable else unbatched_ids)
            for is_batchable in batchable_mask
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = binary_to_numpy(texts)
        start_mask = np.zeros(len(data), bool)
        if self._by_word:
            # Visible ASCII characters and two-byte characters from U+00C0 upward are never whitespace.
            is_non_space = (data > 0x20) & (data < 0x7F)
            is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_terminator = np.logical_or.reduce(
                [data[1:] == byte for byte in _WORD_ENDINGS]
            )
            start_mask[1:] = (
                is_non_space[:-1] & (data[1:] == 0x20)
                | is_ascii_letter(data[:-1]) & is_terminator
            )
        return self._memo(*split_segments(data, offsets, start_mask))


def _encode_frame(
    shard: int, start: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    header = simple8b.encode_single_values(
        [MAGIC, shard, start, len(ids), doc_ids.null_count]
    )
    sequences = map(simple8b.encode, (doc_ids.fill_null(0).to_numpy(), lengths, ids))
    body = np.concatenate([header, *sequences]).astype("<u8").tobytes()
    return (
        body + simple8b.encode_single_values([zlib.crc32(body)]).astype("<u8").tobytes()
    )


def _parse_header(frame: bytes) -> list[int]:
    if len(frame) < 8 * _HEADER_WORDS or not frame.startswith(
        MAGIC.to_bytes(7, "little")
    ):
        raise ValueError("not a frame of a token file")
    return simple8b.decode_single_values(np.frombuffer(frame, "<u8", _HEADER_WORDS))[
        1:
    ].tolist()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    specials_as_text: bool = False,
) -> None:
    """Encode every text, append ``end_id`` and write the stream to a new folder, one shard per shuffle partition.

    A null or empty text is written as just ``end_id``, a very long text gets its own frame, and empty input produces an
    empty stream. No rows are dropped: null ``doc_id`` values sort first, and duplicates are ordered deterministically
    by text hash. With ``specials_as_text``, special token strings in a text are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = WorkerSingleton(
        docs.sparkSession, lambda: TextEncoder(tokenizer_json, specials_as_text)
    )

    def encode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in iter_text_slices(batches):
            ids, offsets = encoder.get()(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "frame": [
                        _encode_frame(
                            shard, start, batch["doc_id"], np.diff(offsets) + 1, ids
                        )
                    ]
                }
            )
            start += len(ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames_df = sorted_df.mapInArrow(encode_frames, "frame binary")
    frames_df.select(F.col("frame").cast("string")).write.options(
        compression="none", **_TEXT_FORMAT_OPTIONS
    ).text(folder)


def _compute_shard_offsets(frames_df: DataFrame) -> dict[int, int]:
    """Return the global token offset of each shard. Only one count per file is collected to the driver."""

    def extract_frame_sizes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shards, _, token_counts, _ = zip(
                *map(_parse_header, batch["header"].to_pylist())
            )
            yield pa.record_batch({"shard": shards, "size": token_counts})

    headers_df = frames_df.select(
        F.substring("frame", 1, 8 * _HEADER_WORDS).alias("header")
    )
    shard_sizes = dict(
        sorted(
            headers_df.mapInArrow(extract_frame_sizes, "shard long, size long")
            .groupBy("shard")
            .sum("size")
            .collect()
        )
    )
    return dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))


def _decode_frame(
    frame: bytes, shard_offsets: dict[int, int], between: tuple[int, int] | None
) -> pa.RecordBatch:
    shard, start, _, null_id_count = _parse_header(frame)
    if zlib.crc32(frame[:-8]) != int.from_bytes(frame[-8:-1], "little"):
        raise ValueError(f"the frame at id {start} of shard {shard} is damaged")
    doc_id_seq, length_seq, token_seq = simple8b.parse_sequences(
        np.frombuffer(frame, "<u8")[_HEADER_WORDS:-1]
    )
    doc_ids = doc_id_seq.decode().view(np.int64)
    offsets = lengths_to_offsets(length_seq.decode().view(np.int64))
    start_row, stop_row = 0, len(doc_ids)
    if between:
        start_row = null_id_count + np.searchsorted(doc_ids[null_id_count:], between[0])
        stop_row = start_row + np.searchsorted(doc_ids[start_row:], between[1], "right")
    ids = token_seq.decode(offsets[start_row], offsets[stop_row]).astype("<i4")
    local_offsets = offsets[start_row : stop_row + 1] - offsets[start_row]
    checksums = [
        zlib.crc32(ids[low:high])
        for low, high in zip(local_offsets[:-1].tolist(), local_offsets[1:].tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_ids[start_row:stop_row],
                mask=np.arange(start_row, stop_row) < null_id_count,
            ),
            "start": shard_offsets[shard] + start + offsets[start_row:stop_row],
            "n_tokens": np.diff(local_offsets),
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": make_list_array(ids, local_offsets),
        }
    )


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read the documents of a token stream, optionally filtered to the inclusive ``doc_id`` range ``between``.

    ``start`` is the document's token offset in the full stream, ``ids`` includes the trailing end id, and ``ids_crc32``
    is the checksum of ``ids`` as little-endian 32-bit integers. A corrupt frame fails the job.
    """
    frames_df = (
        spark.read.options(**_TEXT_FORMAT_OPTIONS)
        .text(folder)
        .select(F.col("value").cast("binary").alias("frame"))
    )
    shard_offsets = _compute_shard_offsets(frames_df)

    def decode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch["frame"]:
                yield _decode_frame(frame.as_py(), shard_offsets, between)

    return frames_df.mapInArrow(decode_frames, DOCUMENTS_SCHEMA)
