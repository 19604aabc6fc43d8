"""Sample documents to match a target distribution using importance resampling (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. The log-ratios of target to corpus frequency per bucket form a
small lookup array, so documents are weighted map-side and texts are never shuffled. Adding Gumbel noise to the summed
log-ratios and taking the top k samples without replacement in proportion to the importance weights (Kool, van Hoof and
Welling, 2019). Logarithms are stored as fixed-point integers (thousandths), so sums and ranks do not depend on
summation order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    make_struct_array,
)
from mulewatch.llm.batches import (
    select_id_and_text,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)
from mulewatch.llm.regular_sampling import with_rank
from mulewatch.llm.words import tokenize_alphanumeric
from mulewatch.sources.scratch import materialize

MAX_BUCKETS = 1 << 22
LOG_SCALE = 1_000


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to ``longest`` words into buckets using CRC-32."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word and 1 to {MAX_BUCKETS:,} buckets"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket ids of all n-grams and the per-text offsets into them."""
        words, offsets = tokenize_alphanumeric(texts)
        for length in range(1, self.longest + 1):
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            ngrams = words
            if length > 1:
                starts = concat_ranges(offsets[:-1], counts)
                ngrams = pc.binary_join_element_wise(
                    *(words.take(starts + i) for i in range(length)), b" "
                )
            encoded = ngrams.dictionary_encode()
            hashes = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            yield (hashes % self.buckets).take(
                encoded.indices.to_numpy()
            ), lengths_to_offsets(counts)


def count_bucket_features(docs: DataFrame, featurizer: HashedNgrams) -> np.ndarray:
    """Count the features in each bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(featurizer.buckets, np.int64)
        for batch in iter_text_slices(batches):
            for bucket_ids, _ in featurizer.of(batch["text"]):
                local_counts += np.bincount(bucket_ids, minlength=featurizer.buckets)
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = aggregate(partial_counts, ["bucket"], count="sum(count)").toArrow()
    counts = np.zeros(featurizer.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, featurizer: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Return each bucket's target-to-corpus log-ratio with add-one smoothing, scaled by ``LOG_SCALE`` and floored."""
    corpus_counts, target_counts = (
        count_bucket_features(df, featurizer) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, featurizer: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return ``(doc_id, n_words, n_features, weight)`` per row, where ``weight`` sums the features' log-ratios."""

    def compute_batch_weights(texts: pa.Array) -> pa.Array:
        sums = [
            (np.diff(offsets), row_sums(log_ratios.take(bucket_ids), offsets))
            for bucket_ids, offsets in featurizer.of(texts)
        ]
        counts, weights = np.sum(sums, axis=0)
        return make_struct_array(n_words=sums[0][0], n_features=counts, weight=weights)

    weight_udf = make_text_udf(
        docs.sparkSession,
        lambda: compute_batch_weights,
        "n_words long, n_features long, weight long",
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", weight_udf(F.col("text")).alias("sums"))
        .select("doc_id", "sums.*")
    )


def _gumbel_noise(seed: int) -> str:
    hash_expr = f"bigint(conv(left(sha2(concat('{int(seed)}:', coalesce(string(doc_id), '')), 256), 8), 16, 10))"
    return f"floor(-{LOG_SCALE} * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    featurizer: HashedNgrams = HashedNgrams(),
    seed: int = 0,
) -> DataFrame:
    """Resample towards the ``text`` of ``target``, returning ``(doc_id, n_words, n_features, weight, score, rank)``.

    Every row is returned. Among rows with at least ``min_words`` words, the top ``percent`` percent by ``score`` are
    selected, rounding down. The score is the weight plus noise determined only by the seed and ``doc_id``. Selected
    rows get a 1-based ``rank``, with ties broken by ascending id, nulls last; all other rows have a null rank. Null and
    empty texts have no features and a weight of 0, and long texts are not truncated. Duplicate rows are counted and
    ranked separately. An empty target favours the corpus's rare features, an empty corpus gives an empty result, and
    other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    weights = compute_importance_weights(
        docs, compute_bucket_log_ratios(docs, target, featurizer), featurizer
    )
    scored = materialize(
        with_sql_columns(weights, score=f"weight + {_gumbel_noise(seed)}")
    )
    eligible = scored.filter(f"n_words >= {min_words}")
    sample_size = eligible.count() * percent // 100
    ranked = with_sql_columns(
        with_rank(eligible, ["-score", "doc_id"]),
        rank=f"IF(rank <= {sample_size}, rank, NULL)",
    )
    return ranked.unionByName(
        scored.filter(f"n_words < {min_words}"), allowMissingColumns=True
    )
