"""Tests for the training stages and full pipeline: holdout performance, result invariants, output files and restarts."""

import csv
import json
import statistics
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from mulewatch.models.network.weights import PRETRAINED
from mulewatch.operators.accounts import clean_account_table
from mulewatch.plans import graph_stage, stacking_stage
from mulewatch.plans.graph import TransferGraph
from mulewatch.plans.snapshots import backfill_node_features
from mulewatch.plans.tabular import ACCOUNT_FEATURES, BASE_FEATURES
from mulewatch.queries import classifier, inputs_sql
from mulewatch.settings import BoostingSettings, Settings, apply_overrides
from mulewatch.sources.tables import DELIVERED_TABLES, NETWORK_WEIGHTS, Inputs, Tables
from tests.compare import pairwise_auc, collect_rows, run_duckdb_query

SMALL_BOOSTING_SETTINGS = BoostingSettings(max_trees=25)
TINY_RUN_OVERRIDES = {
    "folds": 2,
    "top_node_features": 6,
    "pretrain": {"epochs": 1, "batch_size": 16, "updates_per_epoch": 2},
    "finetune": {
        "epoch_limit": 2,
        "negatives_per_positive": 2,
        "batch_size": 8,
        "updates_per_epoch": 2,
    },
    "boosting": {"max_trees": 5},
    "selection": {"max_trees": 3},
}


def table(path):
    return pq.read_table(path).to_pandas()


def read_predictions(output_dir):
    part_files = sorted(output_dir.glob("predictions.csv/part-*"))
    return [
        (row["acct"] or None, int(row["label"]))
        for path in part_files
        for row in csv.DictReader(path.open())
    ]


def assert_stacking_outputs_consistent(results, data_dir, output_dir):
    """Assert the invariants of the account results and output files for a stacking run with threshold tuning."""
    active_accounts, alerted_accounts, scoring_accounts = (
        [
            row["acct"]
            for row in run_duckdb_query(
                f"{inputs_sql.WITH_TRANSFERS} FROM {source}", data_dir
            )
        ]
        for source in ("accounts", "alerted", "listed ORDER BY row_no")
    )
    assert sorted(results.acct) == sorted(
        {*active_accounts, *scoring_accounts} - {None}
    )
    assert results.alerted.equals(results.acct.isin(alerted_accounts))
    assert list(results.list_rows) == list(map(scoring_accounts.count, results.acct))
    assert results.fold.notna().equals(results.acct.isin(active_accounts))
    assert results.oof_prob.notna().equals(results.fold.notna())
    assert results.prob.notna().equals(
        results.list_rows > 0
    ) and results.label.notna().equals(results.list_rows > 0)
    assert results.prob[results.fold.isna()].nunique() == 1

    oof_scores, (threshold,) = results.dropna(subset="fold"), set(results.threshold)

    def f1_at_threshold(percent):
        flagged = oof_scores.oof_prob >= percent / 100
        return (
            2
            * (flagged & oof_scores.alerted).sum()
            / (flagged.sum() + oof_scores.alerted.sum())
        )

    assert threshold == max(range(1, 51), key=f1_at_threshold) / 100
    assert table(output_dir / "metrics").f1[0] == pytest.approx(
        max(map(f1_at_threshold, range(1, 51)))
    )
    list_scores = table(output_dir / "list_probabilities").sort_values("row_no")
    assert read_predictions(output_dir) == list(
        zip(scoring_accounts, list_scores.prob >= threshold)
    )
    assert len(table(output_dir / "oof_probabilities")) == len(active_accounts)


def test_stacking_stage(spark, medium_dir, tmp_path):
    results = classifier.stacking_stage_run(
        spark, medium_dir, str(tmp_path), Settings(boosting=SMALL_BOOSTING_SETTINGS)
    ).toPandas()
    assert_stacking_outputs_consistent(results, medium_dir, tmp_path)
    oof_scores = results.dropna(subset="fold")
    assert pairwise_auc(oof_scores.oof_prob, oof_scores.alerted) > 0.75
    assert set(table(tmp_path / "feature_importance").feature) == {
        *ACCOUNT_FEATURES,
        *graph_stage.GRAPH_FEATURES,
    }


def test_stacking_stage_with_tabular_features_only(spark, medium_dir, tmp_path, caplog):
    results = classifier.tabular_only_run(
        spark, medium_dir, str(tmp_path), Settings(boosting=SMALL_BOOSTING_SETTINGS)
    ).toPandas()
    assert_stacking_outputs_consistent(results, medium_dir, tmp_path / "tabular_only")
    oof_scores = results.dropna(subset="fold")
    assert (
        pairwise_auc(oof_scores.oof_prob, oof_scores.alerted) > 0.75
        and "graph_features is missing" in caplog.text
    )
    assert set(table(tmp_path / "tabular_only/feature_importance").feature) == set(
        ACCOUNT_FEATURES
    )


def test_stacking_handles_missing_graph_features_and_empty_input(
    spark, empty_dir, caplog
):
    assert classifier.tabular_only_run(spark, empty_dir).count() == 0
    assert "graph_features is missing" in caplog.text


def test_stacked_features_and_cross_correlation(spark, messy_dir):
    stacked = classifier.stacked_features(spark, messy_dir).toPandas()
    assert list(stacked) == [
        "acct",
        *ACCOUNT_FEATURES,
        *graph_stage.GRAPH_FEATURES,
        "label",
    ]
    assert (
        stacked.acct.is_unique
        and "stranger" not in set(stacked.acct)
        and not stacked.isna().any(axis=None)
    )
    expected = stacked.drop(columns="acct").corr().abs()
    pairs = collect_rows(classifier.cross_correlation(spark, messy_dir))
    assert len(pairs) == len(BASE_FEATURES) * 4
    for pair in pairs:
        correlation = expected.at[pair["tabular_feature"], pair["graph_feature"]]
        assert (pair["abs_correlation"], pair["is_high"]) == (
            pytest.approx(correlation),
            correlation > 0.7,
        )


def test_leak_free_folds_prevent_label_leakage_from_self_transfers(spark):
    """With only self-transfers and random alerts, exposure equals the label and is the only predictive signal."""
    accounts = spark.range(900).selectExpr(
        "id AS txn_id", "string(id) AS acct", "pmod(hash(id), 4) = 0 AS alerted"
    )
    transfers = accounts.selectExpr(
        "txn_id", "acct AS from_acct", "acct AS to_acct", "1D AS amount_twd"
    )
    alerts = accounts.where("alerted").selectExpr("acct", "1 AS event_date")
    features = accounts.selectExpr(
        "acct",
        "double(alerted) AS received_from_alert_sum",
        "bigint(alerted) AS received_from_alert_count",
    )

    def compute_oof_auc(leak_free):
        settings = Settings(
            folds=3, leak_free=leak_free, boosting=BoostingSettings(max_trees=5)
        )
        scores = stacking_stage.fit_fold_models(
            features, transfers, alerts, settings
        ).scores.toPandas()
        return pairwise_auc(scores.prob, scores.label)

    assert (
        compute_oof_auc(leak_free=False) == 1 and compute_oof_auc(leak_free=True) < 0.55
    )


def test_leak_free_cv_meets_minimum_auc(spark, medium_dir, tmp_path):
    scores = classifier.leak_free_cv_scores(
        spark, medium_dir, str(tmp_path), Settings(boosting=SMALL_BOOSTING_SETTINGS)
    ).toPandas()
    assert scores.acct.is_unique and len(table(tmp_path / "oof_probabilities")) == len(
        scores
    )
    assert pairwise_auc(scores.oof_prob, scores.label) > 0.75


def test_single_model_meets_minimum_validation_auc(spark, medium_dir):
    scores = classifier.fit_boosted_trees(
        spark, medium_dir, Settings(boosting=SMALL_BOOSTING_SETTINGS)
    ).toPandas()
    validation_scores = scores[scores.is_validation]
    assert set(scores.tree_count) == {25} and len(validation_scores) == pytest.approx(
        len(scores) / 5, abs=2
    )
    assert pairwise_auc(validation_scores.prob, validation_scores.label) > 0.75


def test_feature_selection_ranks_predictive_feature_first(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    synthetic_alerts = (
        TransferGraph(tables)
        .node_features.where("received_max > 30000")
        .selectExpr("acct", "1 AS event_date")
    )
    graph = TransferGraph(
        Inputs(tables.transactions, synthetic_alerts, tables.scoring_list, tables.rates)
    )
    ranking = (
        graph_stage.select_top_features(graph, str(tmp_path), 3)
        .orderBy("rank")
        .toPandas()
    )
    assert (
        ranking.feature[0] == "received_max"
        and list(ranking.kept) == [True] * 3 + [False] * 17
    )
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    assert list(table(tmp_path / "selected_node_features")) == [
        "acct",
        *ranking.feature[:3],
    ]


def test_quick_cv_ranks_features_by_gain(spark, medium_dir):
    ranking = (
        classifier.quick_cv(spark, medium_dir, SMALL_BOOSTING_SETTINGS)
        .toPandas()
        .sort_values("rank")
    )
    assert sorted(ranking.feature) == sorted(ACCOUNT_FEATURES) and list(
        ranking["rank"]
    ) == list(range(1, 55))
    assert (
        ranking.mean_gain.is_monotonic_decreasing and 0.25 < ranking.best_f1[0] < 0.95
    )


def test_graph_feature_diagnosis_reports_f1_gain_and_shap_values(
    spark, medium_dir, tmp_path
):
    results = classifier.graph_feature_diagnosis(
        spark, medium_dir, str(tmp_path), SMALL_BOOSTING_SETTINGS
    ).toPandas()
    assert (
        min(
            pairwise_auc(results[name], results.label)
            for name in ("tabular_prob", "stacked_prob")
        )
        > 0.75
    )

    def best_f1(probs):
        predictions = (probs >= percent / 100 for percent in range(1, 51))
        return max(
            2 * results.label[flagged].sum() / (flagged.sum() + results.label.sum())
            for flagged in predictions
        )

    assert list(results.f1_gain.unique()) == pytest.approx(
        [best_f1(results.stacked_prob) - best_f1(results.tabular_prob)]
    )
    assert all(
        results[name].notna().equals(results.fold == 0)
        for name in ("graph_shap", "tabular_shap", "base_value")
    )
    attributions = results[results.fold == 0]
    margins = (
        attributions.base_value
        + attributions.tabular_shap
        + attributions.graph_shap.map(sum)
    )
    assert list(margins) == pytest.approx(
        list(np.log(attributions.stacked_prob / (1 - attributions.stacked_prob))),
        abs=1e-9,
    )
    assert dict(
        table(tmp_path / "feature_set_importance").feature_set.value_counts()
    ) == {"tabular": 54, "stacked": 58}
    mean_abs_shap = table(tmp_path / "graph_feature_influence").mean_abs_shap
    assert list(mean_abs_shap) == pytest.approx(
        abs(np.stack(attributions.graph_shap)).mean(axis=0)
    )


def test_finetuning_learns_synthetic_signal(spark, medium_dir, tmp_path):
    """Replace the alerts with the most active sender's payees, which message passing from that sender can identify."""
    tables = Tables(spark, medium_dir)
    links = TransferGraph(tables).links
    top_sender_links = links.where(
        links.src == links.selectExpr("mode(src)").first()[0]
    )
    alerts = top_sender_links.selectExpr(
        "dst AS acct", "int(pmod(hash(dst), 50)) AS event_date"
    )
    overrides = {
        "epoch_limit": 12,
        "learning_rate": 0.01,
        "batch_size": 64,
        "updates_per_epoch": 3,
    }
    inputs = Inputs(tables.transactions, alerts, tables.scoring_list, tables.rates)
    graph = TransferGraph(inputs, apply_overrides(Settings(), {"finetune": overrides}))
    encoded = graph.encoded()
    pretrained = graph_stage.load_saved_network(
        encoded, tables.read(NETWORK_WEIGHTS), PRETRAINED
    )
    labelled_graph = graph_stage.build_labelled_graph(graph, encoded, str(tmp_path))
    run = graph_stage.finetune_classifier(labelled_graph, pretrained, str(tmp_path))

    history = pd.DataFrame(collect_rows(run.history(spark)))
    assert (
        list(history.index[history.is_best]) == [history.val_auc.idxmax()]
        and history.val_auc.max() > 0.85
    )
    saved_weights = table(tmp_path / "finetuned_weights").set_index("tensor_name")
    assert list(saved_weights.weights["finetuned/classifier"]) == list(
        run.network.tensors["classifier"][:-1, 0]
    )
    assert (run.network.tensors["decoder1"] == pretrained.tensors["decoder1"]).all()


def test_backtest_trains_up_to_split_day_and_scores_unalerted_accounts(
    spark, messy_dir, tmp_path
):
    def query_accounts(query):
        return {
            row["acct"]
            for row in run_duckdb_query(
                f"{inputs_sql.WITH_TRANSFERS} {query}", messy_dir
            )
        } - {None}

    scores = classifier.forward_backtest(
        spark, messy_dir, str(tmp_path), apply_overrides(Settings(), TINY_RUN_OVERRIDES)
    ).toPandas()
    split_day = run_duckdb_query(inputs_sql.TEMPORAL_SPLIT, messy_dir)[0]["split_day"]
    alerts = clean_account_table(Tables(spark, messy_dir).alerts).toPandas()
    known_alerts = set(alerts.acct[alerts.event_date <= split_day])
    future_alerts = set(alerts.acct[alerts.event_date > split_day])
    train_accounts = query_accounts(
        f"SELECT unnest([from_acct, to_acct]) AS acct FROM transfers WHERE txn_date <= {split_day}"
    )
    assert sorted(scores.acct) == sorted(
        query_accounts("FROM accounts") - known_alerts
    ) and not scores.isna().any(axis=None)
    assert scores.is_new.equals(
        ~scores.acct.isin(train_accounts)
    ) and scores.later_alert.equals(scores.acct.isin(future_alerts))
    assert set(scores.threshold) == set(table(tmp_path / "trained/metrics").threshold)
    assert list(scores.label) == list(scores.prob >= scores.threshold)

    oof_scores = table(tmp_path / "trained/oof_probabilities")
    assert (
        set(oof_scores.acct) == train_accounts
        and set(oof_scores.acct[oof_scores.label == 1]) == known_alerts & train_accounts
    )
    report = table(tmp_path / "backtest_metrics").set_index("test")
    assert report.auc["later_alerts"] == pytest.approx(
        pairwise_auc(scores.prob, scores.later_alert)
    )
    assert report.auc["out_of_fold"] == pytest.approx(
        pairwise_auc(oof_scores.prob, oof_scores.label)
    )


def test_snapshot_backfill_preserves_other_partitions(spark, messy_dir, tmp_path):
    inputs = Tables(spark, messy_dir).inputs
    row_count = backfill_node_features(inputs, str(tmp_path), [40, 60]).count()
    original_files = sorted(tmp_path.glob("split_percent=40/*"))
    assert backfill_node_features(inputs, str(tmp_path), [60]).count() == row_count
    assert sorted(tmp_path.glob("split_percent=40/*")) == original_files
