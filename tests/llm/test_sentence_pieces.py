from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from mulewatch.llm import queries, segments, sentence_pieces
from mulewatch.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
    merge_symbols,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows

FRAGMENTS = [
    " ",
    "     ",
    "▁",
    "\n",
    "\r",
    "a",
    "the",
    "tion",
    "-",
    "==",
    "1",
    "é",
    "漢",
    "🙂",
    "<s>",
    "<0x41>",
    "\x00",
]


@pytest.fixture(scope="module")
def library(piece_vocabulary):
    return SentencePieceProcessor(model_file=piece_vocabulary)


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 1, "cd": 2, "abcd": 3}) == ["abcd"]


def test_encoding_matches_sentencepiece(library, piece_vocabulary, monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 5_000)
    codec = PieceCodec(Path(piece_vocabulary).read_bytes())

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encoding_matches(texts):
        ids, offsets = codec.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(library.encode, texts)
        )

    assert_encoding_matches()


def test_encode_raises_on_sentencepiece_mismatch(piece_vocabulary, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda text, costs: list(text)
    )
    with pytest.raises(ValueError, match="disagrees"):
        PieceCodec(Path(piece_vocabulary).read_bytes()).encode(
            pa.array(["", "the second text"])
        )


def test_encodes_and_decodes_edge_cases(
    spark, odd_docs, no_docs, library, piece_vocabulary
):
    encoded_rows = [
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = sort_rows(
        (doc_id, ids, library.decode(ids) if ids else "")
        for doc_id, ids in encoded_rows
    )
    assert sort_rows(encode_documents(odd_docs, piece_vocabulary).collect()) == expected
    encoded_df = spark.createDataFrame(
        [*encoded_rows, (99, None), (98, [None])], "doc_id long, ids array<int>"
    )
    expected_texts = sort_rows(
        [*((doc_id, text) for doc_id, _, text in expected), (99, ""), (98, "")]
    )
    assert (
        sort_rows(decode_documents(encoded_df, piece_vocabulary).collect())
        == expected_texts
    )
    assert encode_documents(no_docs, piece_vocabulary).collect() == []


def test_round_trip_digests_match_sentencepiece_on_corpus(spark, small_dir, library):
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        ids = library.encode(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(queries.piece_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
