from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulewatch.llm import queries
from mulewatch.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    Winnower,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, sample_words


def reference_winnowing(winnower, text, kgram_size, window_size):
    """Compute fingerprints by brute force, hashing each k-gram separately and scanning every window."""
    code_points = np.array(
        [*map(ord, text), *[0x110000] * (kgram_size - len(text))], np.uint32
    )
    hashes = [
        int(winnower.gram_hashes(code_points[i : i + kgram_size])[0])
        for i in range(len(code_points) - kgram_size + 1)
        if text
    ]
    windows = (
        range(i, min(i + window_size, len(hashes)))
        for i in range(max(len(hashes) - window_size + 1, 1))
        if hashes
    )
    positions = sorted(
        {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    )
    return {"hashes": [hashes[i] for i in positions], "positions": positions}


@settings(deadline=None)
@given(
    st.lists(st.text("ab🙂", max_size=40), min_size=1, max_size=4),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_each_window_selects_its_rightmost_minimum(texts, kgram_size, window_size):
    winnower = Winnower(kgram_size, window_size)
    assert winnower(pa.array(texts)).to_pylist() == [
        reference_winnowing(winnower, text, kgram_size, window_size) for text in texts
    ]


def test_long_text_matches_reference_across_chunk_boundaries():
    winnower = Winnower()
    text = " ".join(sample_words(random.Random(0), 7_000))
    assert winnower(pa.array(["short", text])).to_pylist()[1] == reference_winnowing(
        winnower, text, KGRAM_SIZE, WINDOW_SIZE
    )


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(1)

    def generate_text(length):
        return "".join(rng.choices("abcdéfgh", k=length))

    passages = [generate_text(KGRAM_SIZE + WINDOW_SIZE - 1) for _ in range(100)]
    rows = [
        (
            n,
            generate_text(n) + passage + generate_text(50),
            generate_text(70) + passage + generate_text(n),
        )
        for n, passage in enumerate(passages)
    ]
    fingerprints = fingerprint_documents(
        documents(spark, rows, "other"), ["text", "other"]
    )
    columns = fingerprints["text"], fingerprints["other"]
    for doc_id, matches, similarity in fingerprints.select(
        "doc_id", matching_positions(*columns), jaccard_similarity(*columns)
    ).collect():
        _, text, other = rows[doc_id]
        assert matches and 0 < similarity < 1
        assert all(
            text[pos : pos + KGRAM_SIZE] == other[other_pos : other_pos + KGRAM_SIZE]
            for pos, other_pos in matches
        )


def test_fingerprinting_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = fingerprint_documents(odd_docs)
    actual = fingerprints.select(
        "doc_id",
        "text.hashes",
        jaccard_similarity(fingerprints["text"], fingerprints["text"]),
    ).collect()
    expected = (
        (doc_id, Winnower()(pa.array([text or ""])).to_pylist()[0]["hashes"], 1.0)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert {row.doc_id for row in actual if not row.hashes} == {0, 1}
    assert fingerprint_documents(no_docs).collect() == []


@pytest.mark.parametrize("count", [0, 1, None])
def test_fingerprint_robustness_compares_next_and_edited_texts(spark, tmp_path, count):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + 7 * n, f"text number {n % 150} " * 9) for n in range(400)),
    ][:count]
    documents(spark, rows[::-1], "next", "edited", "n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.fingerprint_robustness(spark, str(tmp_path)).collect()
    rows, actual = (
        sorted(records, key=lambda row: (row[0] is not None, row[0] or 0))
        for records in (rows, actual)
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]

    def compute_jaccard(*pair):
        first, second = (
            set(fingerprint["hashes"])
            for fingerprint in Winnower()(pa.array(pair)).to_pylist()
        )
        return len(first & second) / len(first | second) if first | second else 1

    texts = [text or "" for _, text in rows]
    fingerprint_by_text = {}
    wraparound = [text or "" for doc_id, text in rows if doc_id is not None][:1]
    for row, text, next_text in zip(actual, texts, texts[1:] + wraparound):
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            sha256(edited.encode()).hexdigest(),
        )
        assert fingerprint_by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert (
            fingerprint_by_text.setdefault(edited, row.edited_fingerprint)
            == row.edited_fingerprint
        )
        assert (row.near_edited, row.near_next) == (
            compute_jaccard(text, edited),
            compute_jaccard(text, next_text),
        )
