"""Test PPM, Kneser-Ney and the word baseline against textbook reference implementations."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulewatch.llm import adaptive_trie, kneser_ney, ppm, queries, word_ngrams
from mulewatch.llm.arrays import binary_to_numpy
from mulewatch.llm.word_baseline import compute_baseline_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sample_words, split_words


def generate_rows(seed, num_rows):
    rng = random.Random(seed)
    return [
        (1_000 * seed + i, " ".join(sample_words(rng, rng.randint(0, 60))))
        for i in range(num_rows)
    ]


def extract_ngrams(symbols, context_length):
    """Return a ``(context, symbol)`` pair for each symbol, including the end-of-text marker."""
    padded = [("begin",), *symbols, ("end",)]
    return [
        (tuple(padded[max(i - context_length, 0) : i]), padded[i])
        for i in range(1, len(padded))
    ]


def count_successors(texts, context_length):
    counts = defaultdict(Counter)
    for symbols in texts:
        for context, symbol in extract_ngrams(symbols, context_length):
            for start in range(len(context) + 1):
                counts[context[start:]][symbol] += 1
    return counts


def ppm_probability(counts, method, context, symbol):
    escape_prob, excluded = 1.0, set()
    for successors in filter(
        None, (counts.get(context[start:]) for start in range(len(context) + 1))
    ):
        weights = {
            successor: count - (method == "D") / 2
            for successor, count in successors.items()
            if successor not in excluded
        }
        escape_weight = len(successors) / (2 if method == "D" else 1)
        if symbol in weights:
            return (
                escape_prob * weights[symbol] / (sum(weights.values()) + escape_weight)
            )
        escape_prob *= escape_weight / (sum(weights.values()) + escape_weight)
        excluded |= successors.keys()
    return escape_prob / (257 - len(excluded))


def reference_code_length(data, order, method):
    counts, bits = defaultdict(Counter), 0.0
    for context, symbol in extract_ngrams(data, order):
        bits -= math.log2(ppm_probability(counts, method, context, symbol))
        for start in range(len(context) + 1):
            counts[context[start:]][symbol] += 1
    return bits


def build_ppm_scorer(train_texts, order, method):
    probability = cache(
        partial(ppm_probability, count_successors(train_texts, order), method)
    )
    assert sum(
        probability(tuple(b"ko ba"[-order:]), symbol)
        for symbol in [*range(256), ("end",)]
    ) == pytest.approx(1)
    return lambda data: sum(
        math.log10(probability(*ngram)) for ngram in extract_ngrams(data, order)
    )


def build_kneser_ney_scorer(train_texts, order):
    raw_counts = count_successors(train_texts, order - 1)
    counts = defaultdict(Counter)
    for context, successors in raw_counts.items():
        if len(context) == order - 1 or context[:1] == (("begin",),):
            counts[context] = successors
        if context:
            counts[context[1:]].update(successors.keys())
    discounts = {}
    for size in range(order):
        n = Counter(
            count
            for context, successors in counts.items()
            if len(context) == size
            for count in successors.values()
        )
        estimates = [
            n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
        ]
        discounts[size] = [
            0,
            *(estimates if n[4] and min(estimates) > 0 else (0.5, 1, 1.5)),
        ]

    @cache
    def probability(context, word):
        lower_order_prob = (
            probability(context[1:], word) if context else 1 / (len(raw_counts[()]) + 1)
        )
        if not (successors := counts.get(context)):
            return lower_order_prob
        discount_mass, total = get_context_totals(context)
        return (
            successors[word]
            - discounts[len(context)][min(successors[word], 3)]
            + discount_mass * lower_order_prob
        ) / total

    @cache
    def get_context_totals(context):
        successors = counts[context]
        return (
            sum(
                discounts[len(context)][min(count, 3)] for count in successors.values()
            ),
            successors.total(),
        )

    assert sum(
        probability(tuple(train_texts[0][: order - 1]), word)
        for word in [*raw_counts[()], "?"]
    ) == pytest.approx(1)
    return lambda words: 10 ** -np.mean(
        [math.log10(probability(*ngram)) for ngram in extract_ngrams(words, order - 1)]
    )


def test_sharded_ppm_scores_match_reference_on_edge_cases(spark, few_resident_keys):
    train_rows = [*generate_rows(1, 30), *EDGE_CASE_ROWS[:6]]
    eval_rows = [*generate_rows(2, 20), *EDGE_CASE_ROWS]
    model = ppm.train_ppm(documents(spark, train_rows), order=6, escape_method="C")
    score = build_ppm_scorer([(text or "").encode() for _, text in train_rows], 6, "C")
    actual = {
        row.doc_id: row.log10_probability
        for row in ppm.score_documents(documents(spark, eval_rows), model).collect()
    }
    assert actual == pytest.approx(
        {doc_id: score((text or "").encode()) for doc_id, text in eval_rows}, rel=1e-9
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abcé\0", max_size=60), min_size=1, max_size=4),
    st.integers(0, 8),
    st.sampled_from("CD"),
)
def test_batched_adaptive_coding_matches_bytewise_reference(texts, order, method):
    actual = adaptive_trie.code_bits(
        *binary_to_numpy(pa.array(texts)), order, *ppm.ESCAPE_METHODS[method]
    )
    assert actual.tolist() == pytest.approx(
        [reference_code_length(text.encode(), order, method) for text in texts]
    )


def test_adaptive_coding_handles_saturated_contexts():
    noise = random.Random(0).randbytes(40_000)
    actual = adaptive_trie.code_bits(
        *binary_to_numpy(pa.array([noise])), 1, *ppm.ESCAPE_METHODS["C"]
    )
    assert actual[0] == pytest.approx(reference_code_length(noise, 1, "C")) and actual[
        0
    ] > 8 * len(noise)


def test_adaptive_scores_match_reference_on_edge_cases(odd_docs, no_docs):
    rows = ppm.score_adaptively(odd_docs, lower_case=True).collect()
    texts = dict(EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in rows:
        data = (texts[row.doc_id] or "").encode().lower()
        bits = reference_code_length(data, 4, "D")
        assert row[1:] == pytest.approx((len(data), -bits * math.log10(2), bits))
    assert ppm.score_adaptively(no_docs).collect() == []


def test_compression_scores_match_reference_on_corpus(
    spark, small_dir, few_resident_keys
):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    counts = Counter(
        token for text in train_texts.values() for token in [*split_words(text), None]
    )
    score = build_ppm_scorer(
        [text.encode().lower() for text in train_texts.values()], 4, "D"
    )
    total = counts.total()
    rows = queries.compression_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [
            counts[token] for token in [*split_words(texts[row.doc_id]), None]
        ]
        baseline = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (baseline, score(texts[row.doc_id].encode().lower())), rel=1e-9
        )


def test_perplexities_and_thresholds_match_reference_on_edge_cases(
    spark, few_resident_keys, thin_slices
):
    train_rows = generate_rows(3, 150)
    eval_rows = [
        *((*row, "aa" if row[0] % 4 else "bb") for row in generate_rows(4, 80)),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    model = kneser_ney.train_kneser_ney(documents(spark, train_rows))
    perplexity = build_kneser_ney_scorer(
        [split_words(text, lower_case=False) for _, text in train_rows], 3
    )
    rows = kneser_ney.classify_quality(
        documents(spark, eval_rows, "lang"), model, quantile=0.7
    ).collect()
    expected = {
        doc_id: perplexity(split_words(text, lower_case=False))
        for doc_id, text, _ in eval_rows
    }
    assert len(rows) == len(expected)
    assert {row.doc_id: row.perplexity for row in rows} == pytest.approx(
        expected, rel=1e-7
    )
    for row in rows:
        lang_perplexities = [
            other.perplexity for other in rows if other.lang == row.lang
        ]
        assert row.threshold == pytest.approx(np.quantile(lang_perplexities, 0.7))
        assert row.keep == (row.perplexity <= row.threshold)


def test_five_gram_model_supports_large_vocabulary(spark):
    train_rows = [*generate_rows(3, 150), (1, " ".join(f"w{i}" for i in range(50_000)))]
    eval_rows = [
        *generate_rows(4, 20),
        *train_rows[:5],
        (2, "w7 w8 w9 w10 w11 w12 w49999"),
        (3, "w9 w8 w50000"),
    ]
    texts = [split_words(text, lower_case=False) for _, text in train_rows]
    model = kneser_ney.train_kneser_ney(documents(spark, train_rows), order=5)
    perplexity = build_kneser_ney_scorer(texts, 5)
    assert model.alphabet == len(set().union(*texts)) + 2
    actual = dict(
        kneser_ney.compute_perplexity(documents(spark, eval_rows), model)
        .drop("n_tokens")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: perplexity(split_words(text, False)) for doc_id, text in eval_rows},
        rel=1e-7,
    )


def test_keeps_all_documents_tied_at_threshold(spark):
    model = kneser_ney.train_kneser_ney(documents(spark, [(0, "ba ko mi")]), order=2)
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in enumerate(["ba ko mi", *["ba ko tur"] * 4, "tur sen"])
    ]
    classified = sorted(
        kneser_ney.classify_quality(
            documents(spark, rows, "lang"), model, quantile=0.5
        ).collect()
    )
    assert [row.keep for row in classified] == [True] * 5 + [False] and classified[
        4
    ].perplexity == classified[4].threshold


def test_quality_filter_generalizes_to_held_out_documents(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = kneser_ney.train_kneser_ney(
        kneser_ney.select_trusted_texts(
            docs, labels.filter("quality = 1 AND doc_id % 4 > 0")
        )
    )
    held_out_df = kneser_ney.classify_quality(docs, model).join(
        labels.filter("quality = 0 OR doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "double(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.5


def test_low_quality_documents_have_highest_perplexity(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    labelled_df = queries.perplexity_quality(spark, medium_dir).join(labels, "doc_id")
    keep_rates = dict(
        labelled_df.selectExpr("quality", "double(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.5


def test_empty_input_produces_uniform_models_and_empty_scores(spark, no_docs):
    docs = documents(spark, [(1, "two words", None)], "lang")
    byte_model = ppm.train_ppm(no_docs)
    word_model = kneser_ney.train_kneser_ney(no_docs)
    assert ppm.score_documents(docs, byte_model).first().code_bits == pytest.approx(
        10 * math.log2(257)
    )
    assert kneser_ney.compute_perplexity(
        docs, word_model
    ).first().perplexity == pytest.approx(2)
    assert ppm.score_documents(no_docs, byte_model).collect() == []
    assert kneser_ney.classify_quality(no_docs, word_model).collect() == []
    assert compute_baseline_scores(no_docs, no_docs).collect() == []


def test_training_uses_all_trusted_documents(spark):
    docs = spark.range(6_100).selectExpr("id AS doc_id", "concat('word', id) AS text")
    trusted_ids_df = spark.range(12_000).selectExpr("id % 6000 AS doc_id")
    trusted_df = kneser_ney.select_trusted_texts(docs, trusted_ids_df)
    assert sorted(row.doc_id for row in trusted_df.collect()) == list(range(6_000))
    assert kneser_ney.train_kneser_ney(trusted_df, order=1).alphabet == 6_002


def test_batching_and_shard_replication_preserve_perplexity(spark, monkeypatch):
    monkeypatch.setattr(word_ngrams, "WAVE_BYTES", 8_000)
    monkeypatch.setattr(word_ngrams, "SHARD_BYTES", (8_000, 8_000))
    monkeypatch.setattr(word_ngrams, "ANSWERED_BYTES", 800)
    train_rows = generate_rows(3, 150)
    eval_rows = [*generate_rows(3, 40), *generate_rows(4, 40)]
    perplexity = build_kneser_ney_scorer(
        [split_words(text, lower_case=False) for _, text in train_rows], 3
    )
    model = kneser_ney.train_kneser_ney(documents(spark, train_rows))
    actual = dict(
        kneser_ney.compute_perplexity(documents(spark, eval_rows), model)
        .drop("n_tokens")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: perplexity(split_words(text, False)) for doc_id, text in eval_rows},
        rel=1e-7,
    )


def test_stored_model_is_smaller_than_raw_ngram_keys(spark):
    def get_checkpoint_bytes():
        return sum(
            path.stat().st_size
            for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        )

    words_expr = "transform(sequence(1, 1000), place -> concat('w', 1000 * id + place))"
    initial_bytes = get_checkpoint_bytes()
    model = kneser_ney.train_kneser_ney(
        spark.range(100).selectExpr(f"array_join({words_expr}, ' ') AS text")
    )
    assert (
        model.alphabet == 100_002
        and get_checkpoint_bytes() - initial_bytes < 8 * 300_000
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
