"""Toxicity grading by ordinal regression on bag-of-terms features.

Terms are words and their stems, so inflected forms of an insult share a feature. Grade 0 is non-toxic and higher grades
are more severe. Spark selects the terms associated with toxicity from a bounded labelled sample, the model is fitted on
their sparse counts, and documents are then scored without a shuffle.

Each text is split into overlapping windows that cover all of it, and takes the score of its most toxic window, so
surrounding clean text cannot dilute a toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.llm.arrays import (
    make_list_array,
    list_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    unique_per_row,
    make_struct_array,
)
from mulewatch.llm.batches import (
    KEYED_SLICE_BYTES,
    Kernel,
    WorkerSingleton,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)
from mulewatch.llm.bounded import stratified_sample, make_narrow_materializer
from mulewatch.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from mulewatch.llm.words import TokenizedBatch, tokenize_normalized, hash_spans
from mulewatch.sources.scratch import scratch_scope

# Critical value of the likelihood-ratio (G) statistic at p = 0.001.
MIN_G_STATISTIC = 10.83
TYPICAL_WORDS = 100
STEM_PREFIX_BYTES = 5

# Number of words between window starts. Each window is two strides long.
WINDOW_STRIDE = 100

_NUM_REFITS = 2


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    regression: OrdinalModel


def _hash_terms(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of every term. Stems are fixed-length prefixes, regardless of language."""
    stemmable = np.flatnonzero(words.ends - words.starts >= STEM_PREFIX_BYTES)
    stems = ~hash_spans(
        words.data, words.starts[stemmable], words.starts[stemmable] + STEM_PREFIX_BYTES
    )
    return np.insert(words.hashes, stemmable, stems).view(np.int64), np.insert(
        np.arange(len(words.hashes)), stemmable, stemmable
    )


class _WindowFeatures(NamedTuple):
    """One feature row per window, with the offsets of each text's windows. Every text has at least one window."""

    features: SparseMatrix
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        vocabulary: pd.Index,
        assume_full_window: np.ndarray | bool = False,
    ) -> _WindowFeatures:
        """Compute log term counts per window, scaled down in longer windows, where chance matches are more likely.

        With ``assume_full_window``, a short text is scaled as if it were padded to a full window with non-toxic words.
        """
        words = tokenize_normalized(texts)
        lengths = np.diff(words.offsets)
        window_counts = np.maximum(-(-lengths // WINDOW_STRIDE) - 1, 1)
        terms, word_indices = _hash_terms(words)
        columns = vocabulary.get_indexer(terms)
        offsets = lengths_to_offsets(window_counts)
        width = max(len(vocabulary), 1)
        columns, word_indices = columns[columns >= 0], word_indices[columns >= 0]
        text_indices = np.searchsorted(words.offsets, word_indices, "right") - 1
        window_indices = (
            word_indices - words.offsets[text_indices]
        ) // WINDOW_STRIDE - np.array([[0], [1]])
        flat_indices = ((offsets[text_indices] + window_indices) * width + columns)[
            (window_indices >= 0) & (window_indices < window_counts[text_indices])
        ]
        cells, term_counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(cells, width)
        window_lengths = np.where(
            assume_full_window,
            2 * WINDOW_STRIDE,
            np.minimum(lengths, 2 * WINDOW_STRIDE),
        )
        length_norm = np.sqrt(TYPICAL_WORDS / (TYPICAL_WORDS + window_lengths)).repeat(
            window_counts
        )
        return cls(
            SparseMatrix(
                rows,
                columns,
                np.log1p(term_counts) * length_norm[rows],
                (offsets[-1], len(vocabulary)),
            ),
            offsets,
        )

    def worst(self, weights: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, taking the first on ties."""
        return np.lexsort(
            (-self.features.times(weights), offsets_to_row_indices(self.offsets))
        )[self.offsets[:-1]]


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    words = tokenize_normalized(texts)
    terms, word_indices = _hash_terms(words)
    return make_list_array(
        *unique_per_row(terms, np.searchsorted(word_indices, words.offsets))
    )


def _select_toxic_terms(sample: DataFrame) -> np.ndarray:
    """Select the terms whose documents are toxic significantly more often than the base rate, using a G-test."""
    num_docs, num_toxic = sample.selectExpr("count(*)", "count_if(grade > 0)").first()
    if num_toxic in (0, num_docs):
        return np.zeros(0, np.int64)
    terms_udf = make_text_udf(
        sample.sparkSession,
        lambda: _extract_distinct_terms,
        "array<long>",
        KEYED_SLICE_BYTES,
    )
    doc_terms = sample.select(
        "grade", F.explode_outer(terms_udf(F.col("text"))).alias("term")
    )
    counts = aggregate(
        doc_terms,
        ["term"],
        holders="count(term)",
        toxic="count(term) FILTER (WHERE grade > 0)",
    )
    base_rate = double(num_toxic / num_docs)
    cells = (("toxic", base_rate), ("(holders - toxic)", f"(1 - {base_rate})"))
    summands = (
        f"{observed} * ln(greatest({observed}, 1) / greatest(holders, 1) / {expected})"
        for observed, expected in cells
    )
    term_stats = with_sql_columns(
        counts.where(f"toxic > holders * {base_rate}"),
        evidence=f"2 * ({' + '.join(summands)})",
    )
    return np.sort(
        term_stats.where(f"evidence >= {MIN_G_STATISTIC}")
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _build_design_matrix(
    sample: DataFrame, terms: np.ndarray
) -> tuple[_WindowFeatures, np.ndarray]:
    """Collect window features and grades in ``doc_id`` order. Toxic texts are scaled as if embedded in clean text."""
    vocabulary = WorkerSingleton(sample.sparkSession, lambda: pd.Index(terms))

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, limit=KEYED_SLICE_BYTES):
            is_toxic = batch["grade"].to_numpy() > 0
            (rows, columns, values, _), offsets = _WindowFeatures.of(
                batch["text"], vocabulary.get(), is_toxic
            )
            entry_offsets = np.searchsorted(rows, offsets)
            entries = {
                "rows": rows - offsets[offsets_to_row_indices(entry_offsets)],
                "columns": columns,
                "values": values,
            }
            doc_columns = {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "count": np.diff(offsets),
            }
            yield pa.record_batch(
                doc_columns
                | {
                    name: make_list_array(entries[name], entry_offsets)
                    for name in entries
                }
            )

    schema = "doc_id long, grade int, count long, rows array<long>, columns array<long>, values array<double>"
    _, grades, window_counts, *list_columns = (
        sample.mapInArrow(featurize, schema).toArrow().sort_by("doc_id").columns
    )
    (rows, entry_offsets), (columns, _), (values, _) = (
        list_to_numpy(column.combine_chunks()) for column in list_columns
    )
    offsets = lengths_to_offsets(window_counts.to_numpy())
    features = SparseMatrix(
        rows + offsets[offsets_to_row_indices(entry_offsets)],
        columns,
        values,
        (offsets[-1], len(terms)),
    )
    return _WindowFeatures(features, offsets), grades.to_numpy()


def _grade_by_intensity(
    features: SparseMatrix, is_toxic: np.ndarray, num_toxic_grades: int
) -> np.ndarray:
    if not is_toxic.any():
        return is_toxic.astype(int)
    scores = features.times(fit_ordinal(features, is_toxic).weights)
    thresholds = np.quantile(
        scores[is_toxic], np.arange(1, num_toxic_grades) / num_toxic_grades
    )
    return np.where(is_toxic, 1 + np.searchsorted(thresholds, scores), 0)


def _select_training_examples(
    windows: _WindowFeatures, grades: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Select all windows of non-toxic texts and each toxic text's top window, as ranked by iterative binary fits."""
    window_grades = grades[offsets_to_row_indices(windows.offsets)]
    selected = np.arange(len(window_grades))
    for _ in range(_NUM_REFITS):
        weights = fit_ordinal(
            windows.features.taken(selected), window_grades[selected] > 0
        ).weights
        selected = np.union1d(
            np.flatnonzero(window_grades <= 0), windows.worst(weights)
        )
    return windows.features.taken(selected), window_grades[selected]


def train_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    max_documents: int = 20_000,
    split_flags_into: int | None = None,
) -> ToxicityModel:
    """Train a model on at most ``max_documents`` documents, labelled by a table of ``(doc_id, grade)``.

    For binary labels, ``split_flags_into`` bins the flagged documents into that many equal-sized grades by their score
    under a preliminary binary model. Labels with a null or no matching document are ignored, a document with several
    labels takes the highest grade, and identical texts are deduplicated. With no labels, the resulting model flags
    nothing.
    """
    labels = aggregate(
        grades.where("grade IS NOT NULL"), ["doc_id"], grade="max(int(grade))"
    )
    with scratch_scope(docs.sparkSession):
        raw_sample = stratified_sample(docs, labels, max_documents)
        sample = make_narrow_materializer(docs)(
            aggregate(raw_sample, ["text"], doc_id="min(doc_id)", grade="max(grade)")
        )
        terms = _select_toxic_terms(sample)
        features, targets = _select_training_examples(
            *_build_design_matrix(sample, terms)
        )
    if split_flags_into:
        targets = _grade_by_intensity(features, targets > 0, split_flags_into)
    return ToxicityModel(terms, fit_ordinal(features, targets))


def _predict_toxicity(
    spark: SparkSession, model: ToxicityModel, cutoff: float
) -> Column:
    def make_scoring_kernel() -> Kernel:
        vocabulary = pd.Index(model.terms)
        grades = model.regression.grades

        def score(texts: pa.Array) -> pa.Array:
            windows = _WindowFeatures.of(texts, vocabulary)
            grade_probs = model.regression.probabilities(windows.features)[
                windows.worst(model.regression.weights)
            ]
            toxic_prob = grade_probs[:, grades > 0].sum(axis=1)
            median = grades[np.argmax(grade_probs.cumsum(axis=1) > 0.5, axis=1)].astype(
                np.int32
            )
            return make_struct_array(
                toxic=toxic_prob >= cutoff,
                score=toxic_prob,
                grade=median,
                expected_severity=grade_probs @ grades,
            )

        return score

    return_type = "toxic boolean, score double, grade int, expected_severity double"
    return make_text_udf(spark, make_scoring_kernel, return_type, KEYED_SLICE_BYTES)(
        sanitize_text()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, toxic, score, grade, expected_severity)`` for every row, without a shuffle.

    All four values describe the text's most toxic window. ``score`` is the probability of a grade above 0, ``toxic`` is
    ``score >= cutoff``, and ``grade`` is the median predicted grade. Null or empty text scores the same as text with no
    vocabulary terms, and long text is not truncated. Rows are scored independently, so duplicate rows and null ids are
    preserved. Empty input gives an empty result, and other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", _predict_toxicity(docs.sparkSession, model, cutoff).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic, leaving the rest unchanged."""
    return docs.where(~_predict_toxicity(docs.sparkSession, model, cutoff)["toxic"])
