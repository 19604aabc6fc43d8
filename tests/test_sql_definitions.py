"""Check that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from mulewatch.plans.tabular import ACCOUNT_FEATURES, ANOMALY_SCORE
from mulewatch.queries import (
    behaviour,
    behaviour_sql,
    classifier,
    classifier_sql,
    graph,
    graph_sql,
    inputs,
    inputs_sql,
    scorers,
    scorers_sql,
)
from tests.compare import RANK_TOLERANCE, assert_same_rows, run_duckdb_query

QUERY_CASES = [
    (inputs.input_quality_report, inputs_sql.INPUT_QUALITY_REPORT, "check_name"),
    (inputs.prepare_transfers, inputs_sql.PREPARE_TRANSFERS, "txn_id"),
    (inputs.account_legs, inputs_sql.ACCOUNT_LEGS, "txn_id direction"),
    (inputs.graph_transfers, inputs_sql.GRAPH_TRANSFERS, "txn_id"),
    (inputs.temporal_split, inputs_sql.TEMPORAL_SPLIT, ""),
    (behaviour.flow_stats, behaviour_sql.FLOW_STATS, "acct"),
    (behaviour.account_degrees, behaviour_sql.ACCOUNT_DEGREES, "acct"),
    (
        behaviour.counterparty_concentration,
        behaviour_sql.COUNTERPARTY_CONCENTRATION,
        "acct",
    ),
    (behaviour.account_age_turnover, behaviour_sql.ACCOUNT_AGE_TURNOVER, "acct"),
    (behaviour.night_activity, behaviour_sql.NIGHT_ACTIVITY, "acct"),
    (behaviour.flag_large_amounts, behaviour_sql.FLAG_LARGE_AMOUNTS, "txn_id"),
    (behaviour.large_amount_share, behaviour_sql.LARGE_AMOUNT_SHARE, "acct"),
    (behaviour.peak_activity, behaviour_sql.PEAK_ACTIVITY, "acct"),
    (behaviour.weekly_volatility, behaviour_sql.WEEKLY_VOLATILITY, "acct"),
    (behaviour.holding_time, behaviour_sql.HOLDING_TIME, "acct"),
    (behaviour.final_activity, behaviour_sql.FINAL_ACTIVITY, "acct"),
    (behaviour.lifecycle_share, behaviour_sql.LIFECYCLE_SHARE, "acct"),
    (behaviour.alert_exposure, behaviour_sql.ALERT_EXPOSURE, "acct"),
    (behaviour.pagerank, behaviour_sql.PAGERANK, "acct"),
    (behaviour.counterparty_profile, behaviour_sql.COUNTERPARTY_PROFILE, "acct"),
    (behaviour.top_net_receivers, behaviour_sql.TOP_NET_RECEIVERS, "acct"),
    (graph.graph_vertices, graph_sql.GRAPH_VERTICES, "acct"),
    (graph.graph_edges, graph_sql.GRAPH_EDGES, "txn_id"),
    (graph.recent_activity, graph_sql.RECENT_ACTIVITY, "acct"),
    (graph.iso_weekly_std, graph_sql.ISO_WEEKLY_STD, "acct"),
    (graph.send_intervals, graph_sql.SEND_INTERVALS, "acct"),
    (graph.node_features, graph_sql.NODE_FEATURES, "acct"),
    (graph.standardize_node_features, graph_sql.STANDARDIZE_NODE_FEATURES, "acct"),
    (
        graph.node_feature_snapshots,
        graph_sql.NODE_FEATURE_SNAPSHOTS,
        "split_percent acct",
    ),
    (graph.edge_attribute_stats, graph_sql.EDGE_ATTRIBUTE_STATS, "attr_name"),
    (graph.edge_features, graph_sql.EDGE_FEATURES, "txn_id"),
    (graph.holdout_edge_features, graph_sql.HOLDOUT_EDGE_FEATURES, "txn_id"),
    (graph.alert_holdout, graph_sql.ALERT_HOLDOUT, "acct"),
    (graph.alert_neighbor_risk, graph_sql.ALERT_NEIGHBOR_RISK, "acct"),
    (graph.flow_risk_imbalance, graph_sql.FLOW_RISK_IMBALANCE, "acct"),
    (
        classifier.stored_model_predictions,
        classifier_sql.STORED_MODEL_PREDICTIONS,
        "row_no",
    ),
    (classifier.feature_importance, classifier_sql.FEATURE_IMPORTANCE, "feature"),
    (
        classifier.label_distribution,
        classifier_sql.LABEL_DISTRIBUTION,
        "population label",
    ),
    (scorers.roc_auc, scorers_sql.ROC_AUC, "model_name"),
    (
        scorers.threshold_sweep,
        scorers_sql.THRESHOLD_SWEEP,
        "model_name threshold_percent",
    ),
    (scorers.focal_loss, scorers_sql.FOCAL_LOSS, "model_name"),
    (scorers.blended_predictions, scorers_sql.BLENDED_PREDICTIONS, "row_no"),
]

parametrize_queries = pytest.mark.parametrize(
    "query, sql, key", QUERY_CASES, ids=[query.__name__ for query, _, _ in QUERY_CASES]
)


@parametrize_queries
def test_query_matches_sql_on_dirty_data_with_hot_keys(
    spark, thin_slices, messy_dir, query, sql, key
):
    assert_same_rows(
        query(spark, messy_dir), run_duckdb_query(sql, messy_dir), *key.split()
    )


@parametrize_queries
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query, sql, key):
    assert_same_rows(
        query(spark, empty_dir), run_duckdb_query(sql, empty_dir), *key.split()
    )


def test_account_features_match_sql(spark, medium_dir):
    features = behaviour.account_features(spark, medium_dir)
    assert (
        features.columns == ["acct", *ACCOUNT_FEATURES] and len(ACCOUNT_FEATURES) == 54
    )
    assert_same_rows(
        features.drop(ANOMALY_SCORE),
        run_duckdb_query(behaviour_sql.MEASURED_FEATURES, medium_dir),
        "acct",
    )


def test_node_features_match_sql_without_hot_keys(spark, medium_dir):
    assert_same_rows(
        graph.node_features(spark, medium_dir),
        run_duckdb_query(graph_sql.NODE_FEATURES, medium_dir),
        "acct",
    )


def test_scoring_frame_matches_sql(spark, thin_slices, messy_dir):
    actual = behaviour.scoring_frame(spark, messy_dir)
    assert_same_rows(
        actual.drop(ANOMALY_SCORE),
        run_duckdb_query(behaviour_sql.MEASURED_SCORING_FRAME, messy_dir),
        "row_no",
    )


def test_error_profile_matches_sql(spark, medium_dir):
    expected = run_duckdb_query(scorers_sql.ERROR_PROFILE, medium_dir)
    assert expected
    actual = scorers.error_profile(spark, medium_dir)
    assert_same_rows(
        actual, expected, "model_name", "feature", tolerance=RANK_TOLERANCE
    )
