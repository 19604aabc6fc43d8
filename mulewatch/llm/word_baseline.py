"""Unigram baseline for language-model scores: the log-likelihood of a text, assuming its words are independent."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mulewatch.functions.frames import with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.llm.batches import count_keys
from mulewatch.llm.bounded import make_narrow_materializer
from mulewatch.llm.weight_sums import sum_weights
from mulewatch.llm.words import tokenize_whitespace

PSEUDO_COUNT = 0.5

_END_TOKEN_KEY = 1


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_whitespace(pc.ascii_lower(texts))
    keys = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))


def compute_baseline_scores(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score)``. A text's tokens are its words and an end token.

    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens, where c is the token's training count, N
    the total number of training tokens and V the vocabulary size. ASCII letters are lower-cased. Edge cases are handled
    as in ``ppm.score_documents``.
    """
    counts = make_narrow_materializer(training_docs)(
        count_keys(training_docs, _hash_tokens)
    )
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    oov_log_prob = math.log10(
        PSEUDO_COUNT / (total_tokens + PSEUDO_COUNT * (vocab_size + 1))
    )
    weight_table = with_sql_columns(
        counts, gain=f"log10(count / {double(PSEUDO_COUNT)} + 1)", known="1D"
    )
    return sum_weights(docs, weight_table, ["gain", "known"], _hash_tokens).selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{total_tokens}L AS train_tokens",
        f"gain + n_keys * {double(oov_log_prob)} AS base_score",
    )
