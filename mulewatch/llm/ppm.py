"""Score texts with prediction by partial matching (PPM; Cleary and Witten, 1984) over their UTF-8 bytes.

Each byte is predicted from the longest known context of up to ``order`` bytes. If the byte was never seen after that
context, the model encodes an escape and backs off to the next shorter context, excluding the symbols already ruled out.
The final fallback after the empty context is uniform over the remaining bytes and the end-of-text symbol.

A pretrained model measures how similar a text is to the training corpus. An adaptive model learns only from the
preceding bytes of the same text, so it measures how repetitive that text is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mulewatch.functions.frames import with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.llm.adaptive_trie import ALPHABET_SIZE, code_bits
from mulewatch.llm.arrays import binary_to_numpy, make_struct_array
from mulewatch.llm.batches import SLICE_BYTES, make_text_udf, sanitize_text
from mulewatch.llm.bounded import make_narrow_materializer, get_narrow_partition_count
from mulewatch.llm.ngrams import (
    FIRST_SYMBOL,
    NgramEncoder,
    compute_additive_weights,
    log_probabilities,
    build_ngram_trie,
)
from mulewatch.sources.scratch import materialized

# Use smaller slices because adaptive tries need about 200 bytes of memory per byte of text.
ADAPTIVE_SLICE_BYTES = SLICE_BYTES // 32

# Per distinct symbol in a context: (discount subtracted from its count, increment added to the escape count).
ESCAPE_METHODS = {"C": (0.0, 1.0), "D": (0.5, 0.5)}


@dataclass(frozen=True)
class PpmModel:
    """A pretrained context trie, represented as a DataFrame of weights that can be saved like any other table."""

    weights: DataFrame
    order: int
    lower_case: bool


def _make_ngram_encoder(order: int) -> NgramEncoder:
    return NgramEncoder(order + 1, bits=9)


def _extract_byte_keys(
    code: NgramEncoder, lower_case: bool, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_to_numpy(pc.ascii_lower(texts) if lower_case else texts)
    return code.keys(data.astype(np.uint16) + FIRST_SYMBOL, offsets)


@materialized
def _ppm_weights(
    docs: DataFrame, code: NgramEncoder, escape_method: str, lower_case: bool
) -> DataFrame:
    discount, escape_increment = map(double, ESCAPE_METHODS[escape_method])
    # Each context has at most one child per symbol, and each suffix one extension per symbol, so there are no hot keys.
    context_window = "OVER (PARTITION BY context)"
    nodes = with_sql_columns(
        build_ngram_trie(docs, code, partial(_extract_byte_keys, code, lower_case)),
        share=f"count - {discount}",
    )
    nodes = with_sql_columns(
        nodes,
        escape=f"sum({escape_increment}) {context_window}",
        total=f"sum(share + {escape_increment}) {context_window}",
    )
    nodes = make_narrow_materializer(docs)(nodes)
    lower_order = nodes.selectExpr(
        "key AS suffix", "share AS lower_share", "total AS lower_total"
    )
    joined = nodes.join(lower_order, "suffix", "left").fillna(
        {"lower_share": 1.0, "lower_total": float(ALPHABET_SIZE)}
    )
    # Every symbol seen after a context is also seen after its suffix, so exclusion rescales the lower-order
    # distribution by a constant factor.
    exclusion_factor = (
        f"lower_total / (lower_total - sum(lower_share) {context_window})"
    )
    estimates = with_sql_columns(
        joined,
        probability="share / total",
        lower="lower_share / lower_total",
        backoff=f"escape / total * {exclusion_factor}",
    )
    return compute_additive_weights(estimates).coalesce(
        get_narrow_partition_count(docs)
    )


def train_ppm(
    docs: DataFrame, order: int = 4, escape_method: str = "D", lower_case: bool = False
) -> PpmModel:
    """Train a PPM model from the context counts of all texts. The maximum ``order`` is 6.

    If ``lower_case`` is set, ASCII letters are lower-cased. Duplicate rows are each counted, and empty input gives a
    uniform model.
    """
    return PpmModel(
        _ppm_weights(docs, _make_ngram_encoder(order), escape_method, lower_case),
        order,
        lower_case,
    )


def score_documents(docs: DataFrame, model: PpmModel) -> DataFrame:
    """Return ``(doc_id, n_bytes, log10_probability, code_bits)``, with the end-of-text symbol included in the score.

    Null and empty texts are scored on the end-of-text symbol alone, and long texts are not truncated. The result has
    one row per ``doc_id``, including null. Rows with the same id are averaged, so duplicate rows do not affect the
    result. Empty input gives an empty result.
    """
    encoder = _make_ngram_encoder(model.order)
    key_extractor = partial(_extract_byte_keys, encoder, model.lower_case)
    return log_probabilities(
        docs, model.weights, encoder, key_extractor, ALPHABET_SIZE
    ).selectExpr(
        "doc_id",
        "n_symbols - 1 AS n_bytes",
        "log10_probability",
        f"-log10_probability * {double(math.log2(10))} AS code_bits",
    )


def score_adaptively(
    docs: DataFrame, order: int = 4, escape_method: str = "D", lower_case: bool = False
) -> DataFrame:
    """Score each row with a model that learns from its text alone, returning the same columns as ``score_documents``.

    Null and empty texts are scored on the end-of-text symbol alone. Long texts are not truncated, so memory use grows
    with text length. Rows are processed independently without a shuffle: identical texts get identical scores, and
    duplicate rows and null ids are preserved. Empty input gives an empty result.
    """
    if order < 0:
        raise ValueError("the order must not be negative")
    discount, escape_increment = ESCAPE_METHODS[escape_method]

    def score_batch(texts: pa.Array) -> pa.Array:
        data, offsets = binary_to_numpy(pc.ascii_lower(texts) if lower_case else texts)
        bits = code_bits(data, offsets, order, discount, escape_increment)
        return make_struct_array(
            n_bytes=np.diff(offsets),
            log10_probability=-bits / math.log2(10),
            code_bits=bits,
        )

    return_schema = "n_bytes long, log10_probability double, code_bits double"
    score_udf = make_text_udf(
        docs.sparkSession, lambda: score_batch, return_schema, ADAPTIVE_SLICE_BYTES
    )
    return docs.select("doc_id", score_udf(sanitize_text()).alias("code")).select(
        "doc_id", "code.*"
    )
