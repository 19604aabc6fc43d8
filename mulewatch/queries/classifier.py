"""Queries for the boosted-tree classifier: training data, model training and inference with saved models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.models import boosting, shap, trees
from mulewatch.operators import counterparties, diagnostics, metrics, sampling
from mulewatch.operators.accounts import (
    get_all_accounts,
    get_alerted_accounts,
    get_feature_columns,
    lookup_account_features,
    get_scoring_accounts,
    append_graph_features,
    with_label,
)
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.plans import (
    appraisal,
    backtest,
    fold_models,
    graph_stage,
    scoring,
    stacking_stage,
)
from mulewatch.plans.graph import TransferGraph
from mulewatch.plans.tabular import ACCOUNT_FEATURES, BASE_FEATURES, account_features
from mulewatch.settings import BoostingSettings, Settings
from mulewatch.sources.results import read_feature_table, write_table
from mulewatch.sources.scratch import materialize, new_scratch_path, scratch_scope
from mulewatch.sources.tables import BOOSTED_TREES, NETWORK_WEIGHTS, Tables

FIRST_FOLD_INDEX = 0


def _transfers(tables: Tables) -> DataFrame:
    return prepare_transfers(tables.transactions, tables.rates)


def _build_account_labels(tables: Tables) -> DataFrame:
    return with_label(
        get_all_accounts(prepare_transfers(tables.transactions, {})),
        get_alerted_accounts(tables.alerts),
    )


def _assign_folds(tables: Tables) -> DataFrame:
    return materialize(
        sampling.assign_stratified_folds(
            materialize(_build_account_labels(tables)), Settings.folds
        )
    )


def _build_stacked_features(
    tables: Tables, columns: Sequence[str], output_dir: str
) -> DataFrame:
    inputs = tables.inputs
    tabular_features, _ = run_concurrently(
        tables.spark,
        lambda: account_features(_transfers(tables), inputs.alerts, columns),
        lambda: graph_stage.export_from_saved_weights(
            inputs, tables.read(NETWORK_WEIGHTS), output_dir
        ),
    )
    return append_graph_features(
        tabular_features,
        read_feature_table(
            tables.spark, f"{output_dir}/{graph_stage.GRAPH_FEATURE_TABLE}"
        ),
    )


def _load_first_fold_model(
    tables: Tables, accounts: DataFrame | None = None
) -> tuple[trees.Ensemble, DataFrame]:
    """Load the first saved fold model and compute the features it splits on for ``accounts`` (default: all)."""
    model = trees.Ensemble.from_table(
        tables.read(BOOSTED_TREES).filter(f"fold = {FIRST_FOLD_INDEX}")
    )
    return model, account_features(
        _transfers(tables), tables.alerts, model.features, accounts=accounts
    )


def _fit_first_fold(
    tables: Tables, features: DataFrame, settings: Settings
) -> tuple[trees.Ensemble, DataFrame]:
    """Fit a model with the first fold held out, and return it with the labelled examples."""
    examples = materialize(
        stacking_stage.build_labelled_examples(
            features, tables.alerts, settings.folds, settings.seed
        )
    )
    feature_columns = get_feature_columns(features)
    tree_table = boosting.fit_boosted_trees(
        examples, feature_columns, FIRST_FOLD_INDEX, settings.boosting, settings.seed
    )
    return trees.Ensemble.from_table(tree_table), examples


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to five stratified folds, with the positive class weight of each fold's training set."""
    return sampling.with_positive_weight(
        _assign_folds(Tables(spark, data_dir)), Settings.folds
    )


def per_fold_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert exposure per fold, excluding that fold's labels to prevent label leakage into validation."""
    tables = Tables(spark, data_dir)
    return counterparties.per_fold_alert_exposure(
        _transfers(tables), _assign_folds(tables), Settings.folds
    )


def stacked_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table from tabular features, the saved GNN's graph features and labels."""
    tables = Tables(spark, data_dir)
    features = _build_stacked_features(
        tables, ACCOUNT_FEATURES, output_dir or new_scratch_path(spark)
    )
    return with_label(features, get_alerted_accounts(tables.alerts))


def cross_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate every base tabular feature with every graph feature to identify redundant graph features."""
    features = _build_stacked_features(
        Tables(spark, data_dir), BASE_FEATURES, output_dir or new_scratch_path(spark)
    )
    return diagnostics.cross_correlation(
        features, BASE_FEATURES, graph_stage.GRAPH_FEATURES
    )


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train one class-weighted model with early stopping on the first fold, then score all accounts."""
    tables = Tables(spark, data_dir)
    features = account_features(_transfers(tables), tables.alerts, seed=settings.seed)
    model, examples = _fit_first_fold(tables, features, settings)
    tree_count = len(model.folds[FIRST_FOLD_INDEX])
    return trees.with_probability(examples, model).selectExpr(
        "acct",
        "label",
        f"fold = {FIRST_FOLD_INDEX} AS is_validation",
        "prob",
        f"{tree_count}L AS tree_count",
    )


def leak_free_cv_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute out-of-fold probabilities from features that exclude held-out labels, so leakage cannot inflate metrics."""
    tables = Tables(spark, data_dir)
    transfers = _transfers(tables)
    features = account_features(transfers, tables.alerts, seed=settings.seed)
    cv_result = stacking_stage.fit_fold_models(
        features, transfers, tables.alerts, replace(settings, leak_free=True)
    )
    path = f"{output_dir or new_scratch_path(spark)}/{stacking_stage.OUT_OF_FOLD_TABLE}"
    return write_table(cv_result.scores, path).withColumnRenamed("prob", "oof_prob")


def quick_cv(
    spark: SparkSession,
    data_dir: str,
    model: BoostingSettings = stacking_stage.QUICK_CV_SETTINGS,
) -> DataFrame:
    """Cross-validate the tabular features with three small models, reporting best F1 and feature importance."""
    tables = Tables(spark, data_dir)
    return stacking_stage.run_quick_cv(
        account_features(_transfers(tables), tables.alerts), tables.alerts, model
    )


def train_fold_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and publish the five fold models, and return each round's tree, sampled features and validation loss."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    settings = replace(settings, exchange_rates=tables.rates)
    return fold_models.train_fold_models(
        tables.transactions, tables.alerts, output_dir, settings
    ).learning_curves()


def graph_feature_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: BoostingSettings = stacking_stage.QUICK_CV_SETTINGS,
) -> DataFrame:
    """Run a graph stage ablation: report scores with and without the saved GNN's features, and their importance share."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    with scratch_scope(spark):
        features = _build_stacked_features(tables, ACCOUNT_FEATURES, output_dir)
        return appraisal.diagnose_graph_features(
            features, tables.alerts, output_dir, model
        )


def stacking_stage_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the full stacking stage on the tabular features and the saved GNN's graph features."""
    tables, output_dir = Tables(spark, data_dir), output_dir or new_scratch_path(spark)
    inputs = tables.inputs
    tabular_features, _ = run_concurrently(
        spark,
        lambda: stacking_stage.write_tabular_features(inputs, output_dir, settings),
        lambda: graph_stage.export_from_saved_weights(
            inputs, tables.read(NETWORK_WEIGHTS), output_dir, settings
        ),
    )
    return stacking_stage.run_stacking_stage(
        inputs, output_dir, settings, tabular_features
    )


def tabular_only_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the stacking stage on tabular features only, by using a directory with no graph feature table."""
    run_dir = f"{output_dir or new_scratch_path(spark)}/tabular_only"
    return stacking_stage.run_stacking_stage(
        Tables(spark, data_dir).inputs, run_dir, settings
    )


def select_top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Select the top node features (25 by default) using a 100-tree model trained on labels as of the split day."""
    output_dir = output_dir or new_scratch_path(spark)
    top_k = settings.top_node_features or graph_stage.NUM_TOP_NODE_FEATURES
    with scratch_scope(spark):
        return graph_stage.select_top_features(
            TransferGraph(Tables(spark, data_dir), settings), output_dir, top_k
        )


def stored_model_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the saved fold models on the scoring list, apply the manual threshold and write the predictions."""
    tables = Tables(spark, data_dir)
    return scoring.stored_model_predictions(
        tables.inputs, tables.read(BOOSTED_TREES), output_dir or new_scratch_path(spark)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their average split gain across the saved fold models."""
    return trees.feature_importance(Tables(spark, data_dir).read(BOOSTED_TREES))


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values of the first saved fold model's margin for each account on the scoring list."""
    tables = Tables(spark, data_dir)
    scoring_accounts = get_scoring_accounts(tables.scoring_list)
    model, features = _load_first_fold_model(tables, scoring_accounts)
    return shap.shap_attributions(
        lookup_account_features(scoring_accounts, features), model, FIRST_FOLD_INDEX
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's SHAP magnitude and direction over all accounts for the first saved fold model."""
    model, features = _load_first_fold_model(Tables(spark, data_dir))
    return shap.shap_summary(features, model, FIRST_FOLD_INDEX)


def forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train both stages on data as of the split day, then score all later data with the saved models."""
    return backtest.forward_backtest(
        Tables(spark, data_dir).inputs, output_dir or new_scratch_path(spark), settings
    )


def label_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the class counts of the tabular and graph training sets and of the saved models' predictions."""
    tables = Tables(spark, data_dir)
    predictions = stored_model_predictions(spark, data_dir, output_dir)
    return metrics.label_distribution(
        {
            "tabular": _build_account_labels(tables),
            "graph": TransferGraph(tables).vertices,
            "predicted": predictions,
        }
    )
