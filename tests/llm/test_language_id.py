from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from mulewatch.llm import queries
from mulewatch.llm.arrays import binary_to_numpy
from mulewatch.llm.language_id import (
    LanguageModel,
    LanguageScorer,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from mulewatch.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    sample_words,
    generate_vocabulary,
)

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    "é".encode(),
    "bé".encode(),
]
LOG_PROBABILITIES = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
)


def enumerate_segmentations(data):
    """Return all segmentations of a byte string as lists of piece IDs."""
    if not data:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def test_likelihood_sums_over_all_segmentations():
    scorer = LanguageScorer(LanguageModel(["one", "two"], PIECES, LOG_PROBABILITIES))
    texts = {"Ababa, abÉ cab!": " ababa abé cab", "": "", "b": " b", "12 aab\n": " aab"}
    path_scores = (
        [
            LOG_PROBABILITIES[path].sum(axis=0)
            for path in enumerate_segmentations(text.encode())
        ]
        for text in texts.values()
    )
    assert scorer.log_likelihoods(pa.array(list(texts))) == pytest.approx(
        np.array(list(map(np.logaddexp.reduce, path_scores)))
    )


def test_expected_counts_weight_segmentations_by_posterior():
    segments = {b" ababab": 3, b"a": 2, b"baba": 1}
    log_probs = LOG_PROBABILITIES[:, 0]
    expected = np.zeros(len(PIECES))
    for segment, frequency in segments.items():
        weights = [
            math.exp(log_probs[path].sum()) for path in enumerate_segmentations(segment)
        ]
        for path, weight in zip(enumerate_segmentations(segment), weights):
            np.add.at(expected, path, frequency * weight / sum(weights))
    lattice = Lattice(PieceTrie(PIECES), *binary_to_numpy(pa.array(list(segments))))
    assert lattice.expected_counts(
        log_probs, np.array(list(segments.values()))
    ) == pytest.approx(expected)


def test_identifies_synthetic_languages_and_handles_edge_cases(
    spark, odd_docs, piece_vocabulary
):
    rng = random.Random(1)
    vocabularies = {"aa": WORDS, "bb": generate_vocabulary("sch ül ei gen zw ach", 300)}
    rows = [
        (100 + n, " ".join(sample_words(rng, 30, vocabularies[lang])), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    docs = documents(
        spark, [*rows, *EDGE_CASE_ROWS, (7_000, None, "cc"), rows[0]], "lang"
    )
    model = train_language_model(
        docs.filter("doc_id NOT BETWEEN 140 AND 159"), piece_vocabulary
    )
    assert model.languages == ["aa", "bb"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)
    filtered_df = filter_by_language(
        docs.filter("doc_id BETWEEN 140 AND 159"), model, ["bb"]
    )
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(141, 160, 2))
    predictions = identify_languages(odd_docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        4: 0,
    }


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    joined_df = queries.languages(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    num_docs, accuracy = (
        joined_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert num_docs > 200 and accuracy > 0.98
