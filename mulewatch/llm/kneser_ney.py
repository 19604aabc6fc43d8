"""Perplexity-based quality filtering with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is trained on word n-grams from trusted text. Tokens keep their case and punctuation so that all-caps and
noisy text gets a low probability. Perplexities are not comparable across languages, so each language has its own
threshold.

The model stores only counts, which are far more compact than probabilities. Probabilities are computed at scoring time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.llm.arrays import row_sums
from mulewatch.llm.batches import select_id_and_text
from mulewatch.llm.bounded import broadcast_if_small, make_narrow_materializer
from mulewatch.llm.word_ngrams import NgramLookupResult, NgramCounts
from mulewatch.operators.skew import salted_join, exact_quantiles

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_ORDER = 9


class SmoothingParams(NamedTuple):
    """The ``discounts`` per n-gram order, the sum of adjusted unigram counts, and the unknown-word probability."""

    discounts: np.ndarray
    word_total: int
    unknown: float

    def gains(self, lookup: NgramLookupResult) -> pa.Table:
        """Return each text's token count and its log10 probability gain over the same number of unknown words."""

        def get_discounted_counts(order_index: int) -> np.ndarray:
            adjusted_counts = lookup.variety.take(lookup.ngrams[order_index])
            return adjusted_counts - np.append(0, self.discounts[order_index]).take(
                adjusted_counts, mode="clip"
            )

        probabilities = (
            get_discounted_counts(0) / max(self.word_total, 1) + self.unknown
        )
        # An unseen context backs off entirely to the lower order.
        is_unseen = lookup.followers[0] == 0
        context_totals = lookup.followers[0] + is_unseen
        for order_index, contexts in enumerate(lookup.ngrams[:-1, :-1], start=1):
            backoff_mass = (
                self.discounts[order_index] @ lookup.followers[1:] + is_unseen
            ).take(contexts)
            probabilities[1:] = (
                get_discounted_counts(order_index)[1:]
                + backoff_mass * probabilities[1:]
            ) / context_totals.take(contexts)
        gains = np.log10(probabilities / self.unknown)
        gains[lookup.offsets[:-1]] = 0
        doc_totals = {
            "n_tokens": np.diff(lookup.offsets) - 1,
            "gain": row_sums(gains, lookup.offsets),
        }
        return pa.table({"doc_id": lookup.doc_ids} | doc_totals)


@dataclass(frozen=True)
class KneserNeyModel:
    """A language model backed by an n-gram count table of any size.

    ``alphabet`` is the vocabulary size: all known words plus the unknown-word and end-of-text tokens.
    """

    counts: NgramCounts
    alphabet: int
    smoothing: SmoothingParams


def discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen 1 to 4 times."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        count
        - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def select_trusted_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for the documents whose ``doc_id`` is in ``trusted_ids``."""
    distinct_ids = make_narrow_materializer(docs)(
        trusted_ids.select("doc_id").distinct()
    )
    return select_id_and_text(docs).join(
        broadcast_if_small(distinct_ids), "doc_id", "left_semi"
    )


def train_kneser_ney(trusted_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on all the given texts. Empty input produces a uniform model.

    Uses ``FALLBACK_DISCOUNTS`` where the counts are too sparse to estimate discounts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    counts = NgramCounts.of(trusted_docs, order)
    count_of_counts, totals = counts.tallies()
    discounts_by_order = np.array(
        [discounts(row[:4]) for row in count_of_counts.tolist()]
    )
    vocab_size = max(int(count_of_counts[0].sum()), 1) + 1
    word_total = int(totals[0].sum())
    backoff = (
        discounts_by_order[0]
        @ [*count_of_counts[0, :2], count_of_counts[0, 2:].sum()]
        / word_total
        if word_total
        else 1
    )
    return KneserNeyModel(
        counts,
        vocab_size,
        SmoothingParams(discounts_by_order, word_total, float(backoff / vocab_size)),
    )


def compute_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, perplexity)``, counting the end-of-text marker as a token."""
    text_gains = model.counts.fetch(
        docs, model.smoothing.gains, "doc_id long, n_tokens long, gain double"
    )
    doc_gains = aggregate(
        text_gains, ["doc_id"], n_tokens="sum(n_tokens) DIV count(*)", gain="avg(gain)"
    )
    mean_log_prob_sql = (
        f"gain / n_tokens + {double(math.log10(model.smoothing.unknown))}"
    )
    # Floating-point sums depend on summation order, so round to give identical texts the same perplexity.
    return doc_gains.selectExpr(
        "doc_id", "n_tokens", f"pow(10, round(-({mean_log_prob_sql}), 9)) AS perplexity"
    )


def classify_quality(
    docs: DataFrame, model: KneserNeyModel, quantile: float = 0.9
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, threshold, keep)``. ``docs`` must also have a ``lang`` column.

    ``threshold`` is the exact, interpolated ``quantile`` of the perplexities of all documents in the language.
    Documents at or below it are kept, so ties are kept or dropped together. A null language forms its own group. Null
    or empty texts are scored on the end-of-text token alone, and long texts are not truncated. The output has one row
    per ``doc_id``, including null. Rows sharing an ID are averaged and take the language that sorts first, so duplicate
    rows do not affect the result. Empty input produces an empty result.
    """
    languages = docs.selectExpr("bigint(doc_id) AS doc_id", "string(lang) AS lang")
    combined = compute_perplexity(docs, model).unionByName(
        languages, allowMissingColumns=True
    )
    scored = aggregate(
        combined,
        ["doc_id"],
        lang="min(lang)",
        n_tokens="max(n_tokens)",
        perplexity="max(perplexity)",
    )
    scored = with_sql_columns(
        make_narrow_materializer(docs)(scored),
        language="coalesce(concat('=', lang), '')",
        tie="xxhash64(doc_id)",
    )
    thresholds = make_narrow_materializer(scored)(
        exact_quantiles(scored, ["language"], ["perplexity", "tie"], threshold=quantile)
    )
    return salted_join(scored, thresholds, "language", "doc_id").selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "perplexity <= threshold AS keep",
    )
