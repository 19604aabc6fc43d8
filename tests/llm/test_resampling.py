from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from mulewatch.llm import queries, regular_sampling
from mulewatch.llm.regular_sampling import assign_segments, build_sort_keys, with_rank
from mulewatch.llm.resampling import HashedNgrams, resample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    sample_words,
    generate_vocabulary,
)


def reference_resampling(
    rows, target_texts, max_ngram_size, num_buckets, percent, min_words, seed
):
    """Compute the expected ``(doc_id, n_features, weight, score, rank)`` rows without vectorization."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def extract_features(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + size]
            for size in range(1, max_ngram_size + 1)
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(b for text in texts for b in extract_features(text))
        for texts in ([t for _, t in rows], target_texts)
    )
    totals = raw_counts.total() + num_buckets, target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * totals[0] / ((raw_counts[b] + 1) * totals[1])
            )
        )
        for b in raw_counts
    }
    results, eligible = [], []
    for doc_id, text in rows:
        doc_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        weight = sum(map(log_ratios.get, extract_features(text)))
        gumbel_noise = -1000 * math.log(-math.log((doc_hash + 0.5) / 2**32))
        results.append(
            [
                doc_id,
                len(extract_features(text)),
                weight,
                weight + math.floor(gumbel_noise),
                None,
            ]
        )
        eligible += [results[-1]] * (len(tokenize(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sort_rows(results)


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(regular_sampling, "ROWS_PER_SEGMENT", (500, 500))


@pytest.mark.parametrize("value", ["IF(id % 3 = 0, 7, hash(id))", "-id", "0"])
def test_segments_are_at_most_twice_target_size(spark, small_segments, value):
    _, sizes = assign_segments(build_sort_keys(spark.range(0, 6_000, 1, 5), [value]))
    assert len(sizes) == 12 and sizes.sum() == 6_000 and sizes.max() <= 2 * 500


@pytest.mark.parametrize("most_samples", [1_000, 10])
def test_ranks_match_local_sort(spark, small_segments, monkeypatch, most_samples):
    monkeypatch.setattr(regular_sampling, "MAX_SAMPLES", most_samples)
    key_expr = f"CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN {-(2**63)}L WHEN 2 THEN 256 ELSE xxhash64(id % 700) END AS key"
    df = spark.range(0, 3_000, 1, 4).selectExpr(
        "id", key_expr, "'unrelated' AS rank", "id AS row", "0 AS segment"
    )
    ranked = with_rank(df, ["key", "-id"]).collect()
    ranked.sort(key=lambda row: (row.key is None, row.key or 0, -row.id))
    assert [row["rank"] for row in ranked] == list(range(1, 3_001))


@pytest.mark.parametrize("longest, has_target", [(1, False), (3, True)])
def test_resampling_matches_reference_on_edge_cases(spark, longest, has_target):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, " ".join(sample_words(rng, n))) for n in range(30)),
    ]
    rows += [(7, "A_b@C[d`é{0"), (None, "no id")]
    target_texts = ["ba ko mi", None, "été two spaces"] if has_target else []
    resampled_df = resample(
        documents(spark, rows),
        documents(spark, enumerate(target_texts)),
        90,
        2,
        HashedNgrams(longest, 97),
        5,
    )
    assert sort_rows(resampled_df.drop("n_words").collect()) == reference_resampling(
        rows, target_texts, longest, 97, 90, 2, 5
    )


def test_empty_corpus_returns_no_rows(no_docs, odd_docs):
    assert resample(no_docs, odd_docs).collect() == []


def test_sample_is_biased_towards_target_distribution(spark):
    rng = random.Random(1)
    target_vocabulary = generate_vocabulary("zu fe gor wi", 200)
    rows = [
        (
            n,
            " ".join(
                sample_words(rng, 30, target_vocabulary)
                if n % 5 == 0
                else sample_words(rng, 30)
            ),
        )
        for n in range(300)
    ]
    target_df = documents(
        spark, [(0, " ".join(sample_words(rng, 2_000, target_vocabulary)))]
    )
    sampled_rows = resample(documents(spark, rows), target_df).dropna().collect()
    assert len(sampled_rows) == 30 and all(row.doc_id % 5 == 0 for row in sampled_rows)


def test_benchmark_like_sample_matches_reference_on_corpus(spark, medium_dir):
    docs, benchmark_df = (
        queries.read_table(spark, medium_dir, name)
        for name in ("documents", "benchmark")
    )
    rows = docs.select("doc_id", "text").collect()
    target_texts = [row.text for row in benchmark_df.collect()]
    actual = queries.benchmark_like_sample(spark, medium_dir).collect()
    assert sort_rows(actual) == reference_resampling(
        rows, target_texts, 1, 10_000, 10, 20, 2024
    )
