"""Tests for gradient boosting, the isolation forest and SHAP values."""

import logging
import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from mulewatch.functions.frames import create_local_df
from mulewatch.models.isolation import (
    SAMPLE_SIZE,
    fit_isolation_forest,
    with_isolation_score,
)
from mulewatch.models.trees import (
    Ensemble,
    feature_importance,
    with_margins,
    with_probability,
)
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.plans.tabular import ANOMALY_INPUTS, ANOMALY_SCORE, account_features
from mulewatch.queries import behaviour, behaviour_sql, classifier, inputs_sql
from mulewatch.sources.tables import BOOSTED_TREES, SchemaError, Tables
from tests.compare import index_by_key, collect_rows, run_duckdb_query
from tests.samples import make_df


def split(feature, threshold, left, right, cover):
    return {
        "feature": feature,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
        "cover": cover,
    }


def make_leaf(value, cover):
    return {"leaf_value": value, "cover": cover}


# The first tree splits on ``a`` twice along one path and on three features along another; the last is a single leaf.
TREES = [
    [
        split("a", 5.0, 1, 2, 100.0),
        split("b", 0.0, 3, 4, 70.0),
        make_leaf(3.0, 30.0),
        split("a", 2.0, 5, 6, 45.0),
        split("c", 1.0, 7, 8, 25.0),
        *(
            make_leaf(value, cover)
            for value, cover in ((-1.0, 5.0), (0.5, 40.0), (2.0, 10.0), (-4.0, 15.0))
        ),
    ],
    [split("c", 0.5, 2, 1, 10.0), make_leaf(1.0, 9.0), make_leaf(-2.0, 1.0)],
    [make_leaf(0.25, 7.0)],
]


def conditional_expectation(nodes, known_features, node_index=0):
    node = nodes[node_index]
    if node.get("feature") is None:
        return node["leaf_value"]
    children = (node["left_child"], node["right_child"])
    if node["feature"] in known_features:
        return conditional_expectation(
            nodes,
            known_features,
            children[known_features[node["feature"]] >= node["threshold"]],
        )
    return (
        sum(
            nodes[child]["cover"]
            * conditional_expectation(nodes, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def brute_force_shapley(row, feature):
    def coalition_value(names):
        return sum(
            conditional_expectation(nodes, {name: row[name] for name in names})
            for nodes in TREES
        )

    other_features = [name for name in "abc" if name != feature]
    subsets = [
        subset for size in range(3) for subset in combinations(other_features, size)
    ]
    return sum(
        (coalition_value([*subset, feature]) - coalition_value(subset))
        / (3 * math.comb(2, len(subset)))
        for subset in subsets
    )


def make_ensemble(spark, trees):
    rows = (
        {"tree_id": i, "fold": 0, "round_no": i, "nodes": nodes}
        for i, nodes in enumerate(trees)
    )
    return Ensemble.from_table(create_local_df(spark, rows, BOOSTED_TREES.ddl))


@pytest.fixture(scope="module")
def points(spark):
    """Return a grid of feature values below, at and above the split thresholds."""
    values = [
        (a, b, c) for a in (1.0, 2.0, 5.0) for b in (-1.0, 0.0) for c in (0.0, 0.5, 1.0)
    ]
    return make_df(
        spark,
        "acct string, a double, b double, c double",
        [(str(v), *v) for v in values],
    )


def test_margins_match_reference_tree_traversal(spark, points):
    for row in collect_rows(with_margins(points, make_ensemble(spark, TREES))):
        assert row["margins"] == [
            sum(conditional_expectation(nodes, row) for nodes in TREES)
        ]
    assert with_margins(points, make_ensemble(spark, TREES[2:])).first().margins == [
        0.25
    ]
    with pytest.raises(SchemaError, match="do not exist: b"):
        with_margins(points.drop("b"), make_ensemble(spark, TREES))


def test_saved_model_shap_values_sum_to_margins(spark, messy_dir):
    trees = [
        row["nodes"]
        for row in run_duckdb_query("FROM boosted_trees WHERE fold = 0", messy_dir)
    ]
    features = index_by_key(
        run_duckdb_query(behaviour_sql.MEASURED_FEATURES, messy_dir), "acct"
    )

    def compute_margin(acct):
        return sum(
            conditional_expectation(
                nodes, features.get(acct) or dict.fromkeys(features["shop"], 0)
            )
            for nodes in trees
        )

    attributions = pd.DataFrame(
        collect_rows(classifier.shap_attributions(spark, messy_dir))
    )
    base_value = attributions.base_value[0]
    shap_sums = attributions.groupby("acct").shap.sum()
    assert "unknown" in shap_sums and list(shap_sums + base_value) == pytest.approx(
        list(map(compute_margin, shap_sums.index))
    )

    summary = pd.DataFrame(
        collect_rows(classifier.shap_summary(spark, messy_dir))
    ).sort_values("rank")
    assert summary.mean_shap.sum() + base_value == pytest.approx(
        np.mean(list(map(compute_margin, features)))
    )
    assert (
        set(summary.account_count) == {len(features)}
        and summary.mean_abs_shap.is_monotonic_decreasing
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return imbalanced data with most positives at high ``x`` and ``y``; ``noise`` and ``flat`` are uninformative."""
    features = spark.range(0, 3000, 1, 1).selectExpr(
        "string(id) AS acct",
        "rand(1) AS x",
        "rand(2) AS y",
        "rand(3) AS noise",
        "0L AS flat",
        "int(id % 3) AS fold",
    )
    return features.selectExpr(
        "*", "int(rand(4) < IF(x > 0.7 AND y > 0.7, 0.8, 0.01)) AS label"
    )


def parse_validation_losses(caplog):
    """The validation log-loss after every round, those after the best included."""
    return [
        record.args[1]
        for record in caplog.records
        if "validation log-loss" in record.msg
    ]


def reference_isolation_scores(train_rows, num_trees=100, scored=None):
    rng, scored = np.random.default_rng(0), train_rows if scored is None else scored

    def average_path_length(size):
        return (
            size - 1
            if size < 3
            else 2 * (math.log(size - 1) + 0.5772157) - 2 * (size - 1) / size
        )

    def compute_path_lengths(sample, points, depth):
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_columns):
            return np.full(len(points), depth + average_path_length(len(sample)))
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        lengths = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, column], threshold)
            lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, column], threshold)], points[mask], depth + 1
            )
        return lengths

    lengths = [
        compute_path_lengths(rng.choice(train_rows, 256, replace=False), scored, 0)
        for _ in range(num_trees)
    ]
    return 0.5 - 2 ** (-np.mean(lengths, axis=0) / average_path_length(256))


def test_isolation_scores_match_reference_forest(spark, medium_dir):
    features = pd.DataFrame(
        run_duckdb_query(behaviour_sql.MEASURED_FEATURES, medium_dir)
    ).set_index("acct")
    expected = pd.Series(
        reference_isolation_scores(features[list(ANOMALY_INPUTS)].to_numpy().round(12)),
        features.index,
    )
    actual = pd.Series(dict(behaviour.isolation_scores(spark, medium_dir).collect()))
    assert sorted(actual.index) == sorted(expected.index)
    assert (
        actual.rank().corr(expected.rank()) > 0.9
        and (actual - expected).abs().mean() < 0.03
    )


def test_score_changes_match_reference_forest_fit_on_historical_data(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    split_day = run_duckdb_query(inputs_sql.TEMPORAL_SPLIT, medium_dir)[0]["split_day"]
    past_transfers = prepare_transfers(
        tables.transactions.where(f"txn_date <= {split_day}"), tables.rates
    )
    past_features = (
        account_features(past_transfers, columns=ANOMALY_INPUTS)
        .toPandas()
        .set_index("acct")
    )
    current_features = pd.DataFrame(
        run_duckdb_query(behaviour_sql.MEASURED_FEATURES, medium_dir)
    ).set_index("acct")
    inputs = (
        pd.concat(
            {
                "past_score": past_features,
                "current_score": current_features[past_features.columns],
            }
        )
        .sort_index()
        .round(12)
    )
    scores = reference_isolation_scores(
        inputs.loc["past_score"].to_numpy(), scored=inputs.to_numpy()
    )
    expected = (
        pd.Series(scores, inputs.index)
        .unstack(0)
        .eval("score_change = current_score - past_score")
    )
    actual = (
        behaviour.saved_forest_scores(spark, medium_dir)
        .toPandas()
        .set_index("acct")[expected.columns]
    )
    rank_correlations = actual.rank().corrwith(expected.rank())
    assert rank_correlations.pop("score_change") > 0.7 and rank_correlations.min() > 0.9
    assert (actual - expected).abs().mean().max() < 0.03


def test_isolation_trees_use_independent_uniform_samples(spark):
    """With 25% of accounts marked, the marked count in each tree's sample should follow a binomial distribution."""
    accounts = spark.range(200_000).selectExpr(
        "id AS acct", "int(id % 4 = 0) AS marked"
    )
    forest = Ensemble.from_table(
        fit_isolation_forest(accounts, ["marked"], 200_000)
    ).folds[0]
    assert [tree.cover[0] for tree in forest] == [SAMPLE_SIZE] * 100
    marked_counts = [tree.cover[2] for tree in forest]
    assert np.mean(marked_counts) == pytest.approx(64, abs=2.5) and np.std(
        marked_counts
    ) == pytest.approx(math.sqrt(48), abs=1.7)


def test_isolation_score_is_zero_for_constant_feature_or_single_account(examples):
    assert with_isolation_score(examples, ["flat"], trees=3).first()[
        ANOMALY_SCORE
    ] == pytest.approx(0)
    assert (
        with_isolation_score(examples.where("acct = '7'"), ["x"]).first()[ANOMALY_SCORE]
        == 0
    )
