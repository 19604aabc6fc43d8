from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from mulewatch.llm import queries, simple8b
from mulewatch.llm.segments import get_vocabulary_path
from mulewatch.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 1_500)), max_size=6)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "It",
    "'s",
    "'",
    ".",
    ",",
    "1",
    "é",
    " ",
    "\u0085",
    " ",
    "漢",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=60)
@given(RUNS, st.data())
def test_simple8b_round_trips_any_slice(runs, data):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(0, 2**bits, size, np.uint64) for bits, size in [(0, 0), *runs]]
    )
    words = simple8b.encode(values)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    (sequence,) = simple8b.parse_sequences(words)
    assert np.array_equal(sequence.decode(), values)
    assert np.array_equal(sequence.decode(start, stop), values[start:stop])
    assert (words >> 56).max() <= 0xF0


def test_simple8b_packs_words_greedily():
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [np.zeros(400, int), *(rng.integers(0, 2**bits, 130) for bits in range(1, 33))]
    )
    expected, offset = [], 0
    while offset < len(values):
        block = values[
            offset : (offset // simple8b.BLOCK_SIZE + 1) * simple8b.BLOCK_SIZE
        ].tolist()
        for selector, (count, width) in enumerate(
            zip(
                simple8b.SELECTOR_COUNTS.tolist(), simple8b.SELECTOR_BIT_WIDTHS.tolist()
            )
        ):
            if count <= len(block) and max(block[:count]) < 2**width:
                expected.append(
                    selector << 60
                    | sum(
                        value << width * slot
                        for slot, value in enumerate(block[:count])
                    )
                )
                offset += count
                break
    assert (
        simple8b.parse_sequences(simple8b.encode(values))[0].words.tolist() == expected
    )
    assert {word >> 60 for word in expected} == set(range(16))


@pytest.mark.parametrize(
    "name, specials_as_text",
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_per_word_encoding_matches_full_text_encoding(name, specials_as_text):
    tokenizer_json = Path(get_vocabulary_path(f"{name}.json")).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json, specials_as_text)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = specials_as_text

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def expected_stream(rows, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        start += len(ids)


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, byte_vocabulary, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(odd_docs, output_dir, byte_vocabulary, 2)
    expected = list(expected_stream(EDGE_CASE_ROWS, byte_vocabulary))
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    expected_in_range = [row for row in expected if row[0] in (6, 7)]
    assert (
        read_token_files(spark, output_dir, between=(6, 7)).orderBy("start").collect()
        == expected_in_range
    )


def test_reader_splits_files_across_tasks_and_detects_corruption(
    spark, byte_vocabulary, tmp_path
):
    docs = spark.createDataFrame(
        [(doc_id, EDGE_CASE_TEXTS[-1]) for doc_id in range(30)],
        "doc_id long, text string",
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
        write_token_files(docs, str(tmp_path / "whole"), byte_vocabulary, 2)
        tokens_df = read_token_files(spark, str(tmp_path / "whole"))
        rows = tokens_df.selectExpr(
            "doc_id", "start", "n_tokens", "spark_partition_id() AS task"
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((row.doc_id, row.start) for row in rows) == [
        (n, n * rows[0].n_tokens) for n in range(30)
    ]
    assert len({row.task for row in rows}) > 2

    # Flip one bit to simulate file corruption.
    corrupted = bytearray(next((tmp_path / "whole").glob("part-*")).read_bytes())
    corrupted[1_000] ^= 1
    (tmp_path / "damaged").write_bytes(corrupted)
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_empty_table_produces_empty_token_stream(
    spark, no_docs, byte_vocabulary, tmp_path
):
    write_token_files(no_docs, str(tmp_path / "tokens"), byte_vocabulary, 2)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_corpus_token_stream_matches_reference(spark, small_dir, byte_vocabulary):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(queries.token_stream(spark, small_dir).collect()) == [
        row[:4] for row in expected_stream(rows, byte_vocabulary)
    ]
