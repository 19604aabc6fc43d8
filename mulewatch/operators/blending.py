"""Deduplication and blending of the probabilities saved by multiple models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.text import trim_to_null

# Round blended scores so that floating-point summation order cannot move a score across a threshold.
BLEND_DECIMALS = 9


def get_max_scores(scores: DataFrame) -> DataFrame:
    """Return the highest valid ``prob`` for each model and account."""
    valid_scores = with_sql_columns(scores, acct=trim_to_null("acct")).filter(
        "acct IS NOT NULL AND prob BETWEEN 0 AND 1"
    )
    return aggregate(valid_scores, ["model_name", "acct"], prob="max(prob)")


def blend_scores(scores: DataFrame) -> DataFrame:
    """Return the unweighted mean of the ``get_max_scores`` output over the models that scored each account."""
    return aggregate(
        scores,
        ["acct"],
        model_count="count(*)",
        prob=f"round(avg(prob), {BLEND_DECIMALS})",
    )
