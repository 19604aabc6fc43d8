"""Queries that evaluate and blend the predicted probabilities of external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mulewatch.operators import diagnostics, metrics
from mulewatch.operators.accounts import get_alerted_accounts, with_label
from mulewatch.operators.blending import get_max_scores
from mulewatch.operators.skew import salted_join
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.plans import scoring
from mulewatch.plans.tabular import BASE_FEATURES, account_features
from mulewatch.sources.scratch import materialize, new_scratch_path
from mulewatch.sources.tables import EXTERNAL_SCORES, Tables

SCORER_KEY = ["model_name"]


def _get_labelled_scores(tables: Tables) -> DataFrame:
    return with_label(
        get_max_scores(tables.read(EXTERNAL_SCORES)),
        get_alerted_accounts(tables.alerts),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model, using alerts as labels."""
    return metrics.roc_auc(_get_labelled_scores(Tables(spark, data_dir)), SCORER_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at 50 thresholds and flag the best threshold."""
    return metrics.threshold_sweep(
        _get_labelled_scores(Tables(spark, data_dir)), SCORER_KEY
    )


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the focal loss and log-loss of each model, using alerts as labels."""
    return metrics.focal_loss(_get_labelled_scores(Tables(spark, data_dir)), SCORER_KEY)


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the features that differ between each model's false negatives and true positives."""
    tables = Tables(spark, data_dir)
    scores_df = materialize(_get_labelled_scores(tables))
    thresholds_df = (
        metrics.threshold_sweep(scores_df, SCORER_KEY)
        .filter("is_best")
        .select(*SCORER_KEY, "threshold")
    )
    positives_df = salted_join(
        scores_df.filter("label = 1"), thresholds_df, "model_name", "acct"
    )
    transfers_df = prepare_transfers(tables.transactions, tables.rates)
    features_df = account_features(
        transfers_df,
        tables.alerts,
        BASE_FEATURES,
        accounts=get_alerted_accounts(tables.alerts),
    )
    outcomes_df = positives_df.selectExpr(
        *SCORER_KEY, "acct", "prob >= threshold AS caught"
    ).join(features_df, "acct")
    return diagnostics.error_profile(outcomes_df, BASE_FEATURES, SCORER_KEY)


def blended_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the model scores, tune the threshold on the alerts and predict labels for the scoring list."""
    tables = Tables(spark, data_dir)
    scores_df = tables.read(EXTERNAL_SCORES)
    return scoring.blended_predictions(
        scores_df,
        tables.alerts,
        tables.scoring_list,
        output_dir or new_scratch_path(spark),
    )
