"""Stacking stage: cross-validate boosted trees on tabular and graph features, and write the predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.models.boosting import CrossValidation, FoldModel, cross_validate
from mulewatch.models.trees import feature_importance, with_probability
from mulewatch.operators import metrics
from mulewatch.operators.accounts import (
    get_alerted_accounts,
    get_feature_columns,
    build_scoring_frame,
    append_graph_features,
    with_label,
)
from mulewatch.operators.counterparties import EXPOSURE_COLUMNS, per_fold_alert_exposure
from mulewatch.operators.diagnostics import error_profile
from mulewatch.operators.sampling import assign_stratified_folds
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.plans.anomaly import fit_forest
from mulewatch.plans.graph_stage import GRAPH_FEATURE_TABLE
from mulewatch.plans.scoring import publish
from mulewatch.plans.tabular import ACCOUNT_FEATURES, BASE_FEATURES, account_features
from mulewatch.settings import BoostingSettings, Settings
from mulewatch.sources.checkpoints import Checkpoints
from mulewatch.sources.results import read_feature_table, write_table
from mulewatch.sources.scratch import materialize, scratch_scope
from mulewatch.sources.tables import Inputs

log = logging.getLogger(__name__)

FEATURE_TABLE = "account_features"
RESULT_TABLE = "account_results"
OUT_OF_FOLD_TABLE = "oof_probabilities"
METRICS_TABLE = "metrics"
TREE_TABLE = "boosted_trees.parquet"

QUICK_CV_FOLDS = 3
QUICK_CV_SEED = 88
QUICK_CV_SETTINGS = BoostingSettings(max_trees=500, patience=30)


def write_tabular_features(
    inputs: Inputs, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the tabular features and the fitted isolation forest, which must be reused to score new data."""
    with scratch_scope(inputs.transactions.sparkSession):
        transfers = prepare_transfers(inputs.transactions, inputs.rates)
        base_features = account_features(transfers, inputs.alerts, BASE_FEATURES)
        features = fit_forest(base_features, output_dir, settings.seed).scored(
            base_features, undefined=0
        )
        return write_table(
            features.select("acct", *ACCOUNT_FEATURES), f"{output_dir}/{FEATURE_TABLE}"
        )


def build_labelled_examples(
    features: DataFrame, alerts: DataFrame, num_folds: int, seed: int
) -> DataFrame:
    """Return each account's features with its ``label`` and a stratified ``fold``."""
    labels = materialize(
        with_label(features.select("acct"), get_alerted_accounts(alerts))
    )
    return materialize(assign_stratified_folds(labels, num_folds, seed)).join(
        features, "acct"
    )


def build_fold_models(
    feature_cols: Sequence[str], settings: Settings
) -> list[FoldModel]:
    """Return one model specification per fold of the table from ``build_training_table``."""
    overridden_cols = EXPOSURE_COLUMNS if settings.leak_free else ()
    overrides_by_fold = (
        {name: f"{name}_without_{fold}" for name in overridden_cols}
        for fold in range(settings.folds)
    )
    return [
        FoldModel(fold, feature_cols, overrides)
        for fold, overrides in enumerate(overrides_by_fold)
    ]


def build_training_table(
    features: DataFrame, transfers: DataFrame, alerts: DataFrame, settings: Settings
) -> DataFrame:
    """Build the training examples shared by all fold models.

    Alert exposure is computed from all labels, and this leakage makes the out-of-fold metrics optimistic. With
    ``settings.leak_free``, each model instead gets its own exposure columns, computed without its held-out labels.
    """
    examples = build_labelled_examples(features, alerts, settings.folds, settings.seed)
    exposure_aggs = {
        column: f"max({name}) FILTER (WHERE held_out_fold = {model.held_out_fold})"
        for model in build_fold_models((), settings)
        for name, column in model.stand_ins.items()
    }
    if not exposure_aggs:
        return examples
    exposure = per_fold_alert_exposure(
        transfers, examples.select("acct", "label", "fold"), settings.folds
    )
    return examples.join(aggregate(exposure, ["acct"], **exposure_aggs), "acct")


def fit_fold_models(
    features: DataFrame,
    transfers: DataFrame,
    alerts: DataFrame,
    settings: Settings,
    checkpoints: Checkpoints = Checkpoints(),
) -> CrossValidation:
    """Cross-validate boosted trees on a feature table."""
    examples = checkpoints.table(
        "examples", lambda: build_training_table(features, transfers, alerts, settings)
    )
    models = build_fold_models(get_feature_columns(features), settings)
    return cross_validate(
        examples, models, settings.boosting, settings.seed, checkpoints
    )


def run_quick_cv(
    features: DataFrame,
    alerts: DataFrame,
    boosting_settings: BoostingSettings = QUICK_CV_SETTINGS,
) -> DataFrame:
    """Cheaply evaluate a feature set. Return each feature's ``mean_gain`` and ``rank``, and the best out-of-fold F1."""
    feature_cols = get_feature_columns(features)
    examples = materialize(
        build_labelled_examples(features, alerts, QUICK_CV_FOLDS, QUICK_CV_SEED)
    )
    cv_result = cross_validate(
        examples,
        [FoldModel(fold, feature_cols) for fold in range(QUICK_CV_FOLDS)],
        boosting_settings,
    )
    _, best_f1 = metrics.find_best_threshold(cv_result.scores)
    ranking = feature_importance(cv_result.trees, feature_cols, len(feature_cols))
    return ranking.selectExpr(
        "feature", "mean_gain", "rank", f"{double(best_f1)} AS best_f1"
    )


def _write_diagnostics(
    cv_result: CrossValidation,
    features: DataFrame,
    predictions: DataFrame,
    threshold: float,
    output_dir: str,
) -> None:
    """Write and log the diagnostic tables, each of which has at most a few dozen rows."""
    feature_cols = get_feature_columns(features)
    positives = cv_result.scores.filter("label = 1").selectExpr(
        "acct", "'out_of_fold' AS model_name", f"prob >= {double(threshold)} AS caught"
    )
    reports = {
        METRICS_TABLE: with_sql_columns(
            metrics.classification_metrics(cv_result.scores, threshold),
            threshold=double(threshold),
        ),
        "label_counts": metrics.label_distribution(
            {"tabular": cv_result.scores, "predicted": predictions}
        ),
        "error_profile": error_profile(
            positives.join(features, "acct"), feature_cols, ["model_name"]
        ),
        "feature_importance": feature_importance(cv_result.trees, feature_cols),
    }

    def write_report(name: str) -> None:
        log.info(
            "%s: %s",
            name,
            [
                row.asDict()
                for row in write_table(reports[name], f"{output_dir}/{name}").collect()
            ],
        )

    run_concurrently(
        features.sparkSession, *(partial(write_report, name) for name in reports)
    )


def _build_account_results(
    oof_scores: DataFrame, predictions: DataFrame, alerts: DataFrame, threshold: float
) -> DataFrame:
    account_scores = aggregate(
        predictions.filter("acct IS NOT NULL"),
        ["acct"],
        list_rows="count(*)",
        prob="max(prob)",
    )
    accounts = oof_scores.selectExpr("acct", "fold", "prob AS oof_prob").join(
        account_scores, "acct", "full"
    )
    results = with_label(accounts, get_alerted_accounts(alerts)).selectExpr(
        "acct",
        "label = 1 AS alerted",
        "coalesce(list_rows, 0) AS list_rows",
        "fold",
        "oof_prob",
        "prob",
        f"{double(threshold)} AS threshold",
    )
    return metrics.apply_threshold(results, threshold)


def run_stacking_stage(
    inputs: Inputs,
    output_dir: str,
    settings: Settings = Settings(),
    tabular_features: DataFrame | None = None,
    checkpoints: Checkpoints = Checkpoints(),
) -> DataFrame:
    """Train, select the threshold, classify the scoring list and write all outputs. Return one row per known account.

    Graph features are read from the graph stage's output in ``output_dir``, if present. Pass ``tabular_features`` to
    reuse the result of an earlier ``write_tabular_features`` call, such as one run in parallel with the graph stage.
    """
    spark = inputs.transactions.sparkSession
    graph_features = read_feature_table(spark, f"{output_dir}/{GRAPH_FEATURE_TABLE}")
    with scratch_scope(spark):
        transfers = prepare_transfers(inputs.transactions, inputs.rates)
        features = append_graph_features(
            tabular_features or write_tabular_features(inputs, output_dir, settings),
            graph_features,
        )
        cv_result = fit_fold_models(
            features, transfers, inputs.alerts, settings, checkpoints
        )
        write_table(cv_result.trees, f"{output_dir}/{TREE_TABLE}")
        oof_scores = write_table(cv_result.scores, f"{output_dir}/{OUT_OF_FOLD_TABLE}")

        threshold = settings.manual_threshold
        if threshold is None:
            threshold, _ = metrics.find_best_threshold(oof_scores)
        scored_list = with_probability(
            build_scoring_frame(inputs.scoring_list, features), cv_result.ensemble
        )
        predictions = publish(scored_list, threshold, output_dir)
        _write_diagnostics(cv_result, features, predictions, threshold, output_dir)
        results = _build_account_results(
            oof_scores, predictions, inputs.alerts, threshold
        )
        return write_table(results, f"{output_dir}/{RESULT_TABLE}")
