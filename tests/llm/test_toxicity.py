from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mulewatch.llm import ordinal, queries
from mulewatch.llm.bounded import stratified_sample
from mulewatch.llm.ordinal import SparseMatrix, fit_ordinal, penalised_loss
from mulewatch.llm.toxicity import score_toxicity, train_toxicity
from mulewatch.llm.words import tokenize_normalized, hash_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, sample_words

# Synthetic insults, keyed by toxicity grade.
INSULTS = {0: [], 1: ["grumbo", "snarfle"], 3: ["zorgat", "BLIXT!"]}


def to_sparse_rows(matrix):
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = (
        to_sparse_rows(rng.poisson(0.5, (50, 4)).astype(float)),
        rng.integers(0, 4, 50),
        0.3,
        0.2,
    )
    params = rng.normal(size=7)
    steps = 1e-6 * np.eye(7)
    loss_plus, loss_minus = (
        np.array([penalised_loss(params + delta, *loss_args)[0] for delta in deltas])
        for deltas in (steps, -steps)
    )
    numerical_gradient = (loss_plus - loss_minus) / 2e-6
    assert penalised_loss(params, *loss_args)[1] == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.6, (20_000, 3)).astype(float)
    weights = [1.5, 0, -0.7]
    thresholds = [-0.5, 1, 3]
    model = fit_ordinal(
        to_sparse_rows(matrix),
        np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=20_000)),
    )
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )
    assert model.probabilities(to_sparse_rows(matrix[:9])).sum(axis=1) == pytest.approx(
        1
    )


def test_predicts_held_out_grades(spark, odd_docs):
    rng = random.Random(2)
    grades = {100 + n: rng.choice([0, 0, 0, 1, 3]) for n in range(600)}
    rows = [
        (n, " ".join(sample_words(rng, rng.randint(20, 150)) + 2 * INSULTS[grade]))
        for n, grade in grades.items()
    ]
    labels = [
        *list(grades.items())[:400],
        (100, grades[100]),
        (101, None),
        (None, 3),
        (99_999, 3),
        (0, 0),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, grade int")
    )
    held_out = score_toxicity(
        docs.filter("doc_id BETWEEN 500 AND 699"), model
    ).collect()
    assert {row.doc_id: row.toxic for row in held_out} == {
        n: grades[n] > 0 for n in range(500, 700)
    }
    assert np.mean([row.grade == grades[row.doc_id] for row in held_out]) > 0.97
    assert (
        np.mean([abs(row.expected_severity - grades[row.doc_id]) for row in held_out])
        < 0.1
    )
    predictions = (
        score_toxicity(odd_docs, model).select("doc_id", "toxic", "grade").collect()
    )
    assert sort_rows(predictions) == sort_rows(
        (doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_stem_features_detect_unseen_insult_variants(spark):
    """The synthetic insult has a unique suffix in each toxic training document, so only its stem is shared."""
    rng = random.Random(3)
    rows = [
        (n, " ".join(sample_words(rng, 40) + [f"grumbo{n}"] * (n % 4 == 0)))
        for n in range(200)
    ]
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS grade")
    model = train_toxicity(documents(spark, rows), labels)
    texts = ["Grumboish ba ko", "", "ba grum ko", "ko ba grumbos", "ko"]
    predictions = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic for row in predictions] == [True, False, False, True, False]


def test_model_trained_on_binary_labels_generalises(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    binary_labels = labels.selectExpr("doc_id", "toxic AS grade")
    model = train_toxicity(
        docs, binary_labels.filter("doc_id % 4 > 0"), split_flags_into=2
    )
    predictions = score_toxicity(docs, model).select("doc_id", "toxic")
    held_out = predictions.join(
        binary_labels.filter("doc_id % 4 = 0"), "doc_id"
    ).collect()
    assert model.regression.grades.tolist() == [0, 1, 2]
    assert not any(row.toxic for row in held_out if not row.grade)
    assert np.mean([row.toxic for row in held_out if row.grade]) > 0.4


def test_fit_ordinal_logs_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr(ordinal, "MAX_ITERATIONS", 1)
    fit_ordinal(to_sparse_rows(np.eye(4)), np.array([0, 0, 1, 2]))
    assert "has not converged" in caplog.text


@pytest.fixture(scope="module")
def corpus_model(spark, medium_dir):
    return queries.train_toxicity_model(spark, medium_dir)


def test_corpus_grades_match_sliding_window_reference(spark, medium_dir, corpus_model):
    weights = dict(
        zip(
            corpus_model.terms.view(np.uint64).tolist(), corpus_model.regression.weights
        )
    )

    def score_text(text):
        words = tokenize_normalized(pa.array([text]))
        stems = ~hash_spans(
            words.data, words.starts, np.minimum(words.starts + 5, words.ends)
        )
        terms = list(
            zip(
                words.hashes.tolist(),
                (stems * (words.ends - words.starts >= 5)).tolist(),
            )
        )
        windows = (
            terms[start : start + 200]
            for start in range(0, max(len(terms) - 100, 1), 100)
        )
        window_counts = (
            Counter(term for pair in window for term in pair if term in weights)
            for window in windows
        )
        max_score = max(
            sum(weights[term] * np.log1p(count) for term, count in counts.items())
            for counts in window_counts
        )
        damping = np.sqrt(100 / (100 + min(len(terms), 200)))
        tail_probs = 1 / (
            1 + np.exp(corpus_model.regression.thresholds - max_score * damping)
        )
        return (
            tail_probs[0] >= 0.5,
            pytest.approx(tail_probs[0]),
            (tail_probs >= 0.5).sum(),
            pytest.approx(tail_probs.sum()),
        )

    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row.doc_id: row[1:]
        for row in queries.toxicity_grades(spark, medium_dir).collect()
    }
    assert actual == {doc_id: score_text(text) for doc_id, text in texts.items()}


def test_long_clean_text_does_not_dilute_toxicity_or_cause_false_positives(
    spark, medium_dir, corpus_model, no_docs
):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rows = docs.join(labels, "doc_id").orderBy("doc_id").collect()
    clean_words = " ".join(row.text for row in rows if not row.toxic).split()
    clean_texts = [
        " ".join(clean_words[start : start + 20_000])
        for start in range(0, len(clean_words) - 20_000, 10_000)
    ]
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs, corpus_model).filter("toxic").collect()
    }
    true_positives = [row for row in rows if row.toxic and row.doc_id in flagged_ids]
    assert len(true_positives) > 0.8 * sum(row.toxic for row in rows)
    padded_texts = [
        f"{row.text} {clean_texts[row.doc_id % len(clean_texts)]}"
        for row in true_positives
    ]
    predictions = (
        score_toxicity(
            documents(spark, enumerate([*clean_texts, *padded_texts])), corpus_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.toxic for row in predictions[: len(clean_texts)])
    assert np.mean([row.toxic for row in predictions[len(clean_texts) :]]) >= 0.95
    assert (
        score_toxicity(
            documents(spark, [(0, clean_texts[0])]),
            corpus_model,
            cutoff=predictions[0].score,
        )
        .first()
        .toxic
    )
    assert score_toxicity(no_docs, corpus_model).collect() == []


def test_stratified_sample_caps_each_class_and_is_partition_invariant(spark):
    docs = documents(
        spark,
        [
            (doc_id, "text", "common" if doc_id % 100 else "rare")
            for doc_id in range(900)
        ],
        "lang",
    )
    input_dfs = (docs, docs.repartition(7))
    first, second = (
        stratified_sample(df, df.select("doc_id", "lang"), 40, "lang").collect()
        for df in input_dfs
    )
    assert sorted(first) == sorted(second)
    assert sorted(row.lang for row in first) == ["common"] * 40 + ["rare"] * 9
