"""Language identification using unigram models over a fixed, public SentencePiece vocabulary.

Each language has its own piece probabilities, fitted by expectation maximisation (EM) as in Kudo (2018); the vocabulary
itself is never changed. A text's likelihood is summed over all its segmentations. Texts are lowercased, and ASCII
digits and punctuation are treated as spaces, since they indicate a text's genre more than its language.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mulewatch.functions.frames import aggregate
from mulewatch.llm.arrays import (
    binary_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    make_struct_array,
)
from mulewatch.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)
from mulewatch.llm.bounded import (
    stratified_sample,
    make_narrow_materializer,
    get_narrow_partition_count,
)
from mulewatch.llm.lattice import Lattice, PieceTrie
from mulewatch.llm.segments import PieceBoundaryFinder, SegmentCache, split_segments
from mulewatch.llm.sentence_pieces import get_text_piece_ids
from mulewatch.llm.words import is_ascii_letter
from mulewatch.sources.scratch import scratch_scope

UNDETERMINED = "und"
PSEUDO_COUNT = 0.05


class LanguageModel(NamedTuple):
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_pieces(model_file: str) -> list[bytes]:
    """Return the pieces of a SentencePiece vocabulary, plus all 256 single-byte pieces."""
    processor = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    return sorted(
        {piece.encode() for piece in get_text_piece_ids(processor)}
        | {bytes([byte]) for byte in range(256)}
    )


def _segments(
    texts: pa.Array, boundary_finder: PieceBoundaryFinder
) -> tuple[pa.Array, np.ndarray]:
    """Normalize texts to words prefixed by a single space, then split them at boundaries that no piece crosses."""
    data, offsets = binary_to_numpy(pc.utf8_lower(texts))
    data = np.insert(data, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    keep_mask = is_ascii_letter(data) | (data >= 0x80)
    data[~keep_mask] = ord(" ")
    keep_mask[:-1] |= keep_mask[1:]
    data = data[keep_mask]
    return split_segments(
        data,
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        boundary_finder(data),
    )


def _count_segments(
    sample: DataFrame, boundary_finder: PieceBoundaryFinder
) -> DataFrame:
    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            segments, offsets = _segments(batch["text"], boundary_finder)
            pairs = pa.table(
                {
                    "lang": batch["lang"].take(offsets_to_row_indices(offsets)),
                    "segment": segments,
                }
            )
            counts = pairs.group_by(["lang", "segment"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.select(["lang", "segment", "count_all"]).to_batches()

    partial_counts = sample.select("lang", "text").mapInArrow(
        count_batches, "lang string, segment binary, count_all long"
    )
    return aggregate(partial_counts, ["lang", "segment"], count="sum(count_all)")


def _run_em_step(
    counts: DataFrame, model: LanguageModel, trie: WorkerSingleton
) -> LanguageModel:
    """Run one EM iteration, collecting at most one value per language and piece to the driver."""
    languages = model.languages
    broadcast_log_probs = counts.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(broadcast_log_probs.value)
        for batch in iter_text_slices(batches, "segment"):
            for language in batch["lang"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_index = languages.index(language)
                lattice = Lattice(trie.get(), *binary_to_numpy(lang_batch["segment"]))
                expected_counts[:, lang_index] += lattice.expected_counts(
                    broadcast_log_probs.value[:, lang_index],
                    lang_batch["count"].to_numpy(),
                )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": expected_counts.flat[nonzero_indices]}
        )

    partial_counts = counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    total_counts = (
        aggregate(partial_counts, ["cell"], uses="sum(uses)")
        .coalesce(get_narrow_partition_count(counts))
        .toArrow()
    )
    smoothed_counts = np.full_like(model.log_probabilities, PSEUDO_COUNT)
    smoothed_counts.flat[total_counts["cell"].to_numpy()] += total_counts[
        "uses"
    ].to_numpy()
    return model._replace(
        log_probabilities=np.log(smoothed_counts / smoothed_counts.sum(axis=0))
    )


def train_language_model(
    docs: DataFrame,
    model_file: str,
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, sampling at most ``documents_per_language`` documents per language.

    Rows with a null ID, a null language or no words are ignored. If no rows remain, the model has no languages.
    """
    spark = docs.sparkSession
    pieces = read_pieces(model_file)
    labels = (
        docs.selectExpr("doc_id", "string(lang) AS lang")
        .filter("lang IS NOT NULL")
        .distinct()
    )
    with scratch_scope(spark):
        sample = stratified_sample(docs, labels, documents_per_language, stratum="lang")
        counts = make_narrow_materializer(docs)(
            _count_segments(sample, PieceBoundaryFinder(pieces))
        )
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        model = LanguageModel(
            languages,
            pieces,
            np.full((len(pieces), len(languages)), -np.log(len(pieces))),
        )
        trie = WorkerSingleton(spark, lambda: PieceTrie(pieces))
        for _ in range(iterations if languages else 0):
            model = _run_em_step(counts, model, trie)
    return model


class LanguageScorer:
    """Scores batches of texts with a ``LanguageModel``."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._trie = PieceTrie(model.pieces)
        self._borders = PieceBoundaryFinder(model.pieces)
        self._memo = SegmentCache(self._segment_scores, np.float64)

    def _segment_scores(self, segments: list[bytes]) -> list[bytes]:
        lattice = Lattice(
            self._trie,
            np.frombuffer(b"".join(segments), np.uint8),
            lengths_to_offsets(list(map(len, segments))),
        )
        scores = lattice.log_likelihoods(self._model.log_probabilities)
        return scores.view(f"V{scores.strides[0]}").ravel().tolist()

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        num_languages = len(self._model.languages)
        scores, offsets = self._memo(*_segments(texts, self._borders))
        return row_sums(scores.reshape(-1, num_languages), offsets // num_languages)

    def __call__(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        posteriors = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self._model.languages:
            scores = self.log_likelihoods(texts)[has_letters]
            predictions[has_letters] = np.array(self._model.languages, object)[
                scores.argmax(axis=1)
            ]
            posteriors[has_letters] = 1 / np.exp(
                scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=posteriors
        )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    # A slice holds one score per word and language, so use smaller slices when there are many languages.
    max_slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)
    return make_text_udf(
        spark,
        lambda: LanguageScorer(model),
        "lang_pred string, score double",
        max_slice_bytes,
    )(sanitize_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, using only its text and without a shuffle.

    ``score`` is the language's posterior under a uniform prior; ties go to the first language in model order. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Long texts
    are not truncated. Duplicate rows and null IDs are preserved, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep the rows predicted as one of ``languages`` (default: all in the model) with at least ``min_score``."""
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        F.exists(
            F.array(prediction),
            lambda x: x["lang_pred"].isin(allowed_languages)
            & (x["score"] >= min_score),
        )
    )
