from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mulewatch.llm import bounded, queries
from mulewatch.llm.alignment import align_documents, compute_link_agreement
from mulewatch.llm.arrays import lengths_to_offsets
from mulewatch.llm.galloping import intersect
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (30, "Ends <|endoftext|> and <s> are text."),
    (31, "  \n\n  "),
    (32, "a" * 999 + "\u00ad \x7f"),
]

_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def pack_links(links):
    return np.array(links, np.int64).tobytes()


def brute_force_overlaps(first_ends, second_ends):
    """Return the index pairs of overlapping ranges by checking every position."""
    range_indices = (
        np.repeat(range(len(ends)), np.diff([0, *ends])).tolist()
        for ends in (first_ends, second_ends)
    )
    return sorted(set(zip(*range_indices)))


@pytest.fixture(scope="module")
def by_definition(byte_vocabulary, piece_vocabulary):
    tokenizer_a = Tokenizer.from_file(byte_vocabulary)
    tokenizer_b = SentencePieceProcessor(model_file=piece_vocabulary)
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text, overlap=False):
        a, b = tokenizer_a.encode(
            f" {text or ''}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        a_bytes = [bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(i))) for i in a]
        token_bytes = a_bytes, [piece_to_bytes(tokenizer_b.id_to_piece(i)) for i in b]
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            a, b, token_bytes = [], [], ([], [])
        a_ends, b_ends = (
            {end: index for index, end in enumerate(accumulate(map(len, side)), 1)}
            for side in token_bytes
        )
        boundaries = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
        pairs = (
            brute_force_overlaps(a_ends, b_ends)
            if overlap
            else [(i - 1, j - 1) for i, j in boundaries]
        )
        links = [a[i] << 32 | b[j] for i, j in pairs]
        groups = [
            (a[i:k], b[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *boundaries])
        ]
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return {
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(boundaries),
            "a_ids": a,
            "b_ids": b,
            "a_cuts": [i for i, _ in boundaries],
            "b_cuts": [j for _, j in boundaries],
            "groups": serialized_groups,
            "groups_sha256": serialized_groups
            and sha256(serialized_groups.encode()).hexdigest(),
            "links": links,
            "packed_links": pack_links(links),
        }

    return align


def get_alignment_stats(alignments):
    """Return ``(n_links, n_best, count_sum)`` for each alignment."""
    counts = Counter(link for alignment in alignments for link in alignment["links"])
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)
    link_lists = (alignment["links"] for alignment in alignments)
    is_best = {
        link: count == max_counts[link % 2**32] for link, count in counts.items()
    }
    return [
        (len(links), sum(map(is_best.get, links)), sum(map(counts.get, links)))
        for links in link_lists
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 3, 60, 299])] * 2), max_size=4),
    st.randoms(use_true_random=True),
)
def test_galloping_intersection_matches_brute_force(sizes, rng):
    rows = [
        [[*sorted(rng.sample(range(1, 300), size)), 300] * all(pair) for size in pair]
        for pair in sizes
    ]
    first, second = ([row[side] for row in rows] for side in range(2))
    offsets = [
        lengths_to_offsets(np.array(list(map(len, side)), int))
        for side in (first, second)
    ]
    matches = intersect(
        np.array(sum(first, []), int),
        offsets[0],
        np.array(sum(second, []), int),
        offsets[1],
    )
    row_starts = list(zip(offsets[0], offsets[1] + offsets[0][-1]))
    expected_common = [
        (x + a.index(end), y + b.index(end))
        for (a, b), (x, y) in zip(rows, row_starts)
        for end in a
        if end in b
    ]
    assert list(zip(*matches.common())) == expected_common
    expected_overlaps = [
        (x + i, y + j)
        for row, (x, y) in zip(rows, row_starts)
        for i, j in brute_force_overlaps(*row)
    ]
    assert list(zip(*matches.overlapping())) == expected_overlaps


@pytest.mark.parametrize("overlap", [False, True])
def test_edge_cases_match_reference_tokenizers(
    spark, byte_vocabulary, piece_vocabulary, by_definition, overlap
):
    actual = collect_rows(
        align_documents(
            documents(spark, ROWS), byte_vocabulary, piece_vocabulary, overlap=overlap
        )
    )
    expected = [
        {"doc_id": doc_id} | by_definition(text, overlap) for doc_id, text in ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row["doc_id"] for row in actual if not row["n_a"]} == {0, 1, 5}


@pytest.mark.parametrize("most_keys", [1_000_000, 0])
def test_link_counts_match_with_and_without_broadcast(
    spark, thin_slices, monkeypatch, most_keys
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", most_keys)
    hot_link = 1 << 32 | 9
    rare_link = 2 << 32 | 9
    tied_links = [3 << 32 | 8, 4 << 32 | 8]
    rows = [
        *((n, [hot_link, hot_link], "unrelated") for n in range(90)),
        (None, [rare_link, *tied_links], None),
        (5, [], ""),
        (5, [], ""),
    ]
    packed_rows = [
        (doc_id, pack_links(links), serial) for doc_id, links, serial in rows
    ]
    actual = compute_link_agreement(
        spark.createDataFrame(
            packed_rows, "doc_id long, packed_links binary, serial string"
        )
    ).collect()
    expected_stats = get_alignment_stats([{"links": links} for _, links, _ in rows])
    assert sort_rows(actual) == sort_rows(
        (doc_id, serial, *stats)
        for (doc_id, _, serial), stats in zip(rows, expected_stats)
    )


def test_empty_input_returns_no_alignments(no_docs, byte_vocabulary, piece_vocabulary):
    assert (
        compute_link_agreement(
            align_documents(no_docs, byte_vocabulary, piece_vocabulary)
        ).collect()
        == []
    )


def test_corpus_alignment_matches_reference(spark, medium_dir, by_definition):
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    alignments = [by_definition(doc.text) for doc in docs]
    expected = (
        (
            doc.doc_id,
            alignment["n_a"],
            alignment["n_b"],
            alignment["n_groups"],
            *stats,
            alignment["groups_sha256"],
        )
        for doc, alignment, stats in zip(
            docs, alignments, get_alignment_stats(alignments)
        )
    )
    assert sort_rows(queries.token_alignment(spark, medium_dir).collect()) == sort_rows(
        expected
    )
