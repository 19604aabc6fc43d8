"""Tests that random samples are correctly sized, unbiased and reproducible."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from mulewatch.operators import sampling
from mulewatch.queries import behaviour_sql, classifier, graph, graph_sql, inputs_sql
from mulewatch.settings import PretrainSettings
from tests.compare import (
    assert_row_values,
    close,
    index_by_key,
    collect_rows,
    run_duckdb_query,
)
from tests.samples import make_df


@pytest.fixture(scope="module")
def accounts(spark):
    """Return 3,001 accounts in key order, with every 31st labelled as alerted."""
    columns = (
        "format_string('a%05d', id) AS acct",
        "int(id % 31 = 0) AS label",
        "id AS vertex_index",
    )
    return spark.range(3001).selectExpr(*columns, "int(id % 7) AS event_date")


def is_uncorrelated_with_index(values):
    return abs(np.corrcoef(values, np.arange(len(values)))[0, 1]) < 0.06


def test_folds_are_balanced_random_and_reproducible(accounts, thin_slices):
    assignments = index_by_key(sampling.assign_stratified_folds(accounts, 5), "acct")
    for label in (0, 1):
        sizes = Counter(
            row["fold"] for row in assignments.values() if row["label"] == label
        )
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    assert is_uncorrelated_with_index(
        [assignments[acct]["fold"] for acct in sorted(assignments)]
    )
    assert (
        index_by_key(
            sampling.assign_stratified_folds(accounts.repartition(5), 5), "acct"
        )
        == assignments
    )
    assert (
        index_by_key(sampling.assign_stratified_folds(accounts, 5, seed=1), "acct")
        != assignments
    )


def test_positive_weight_is_class_ratio_of_training_folds(spark, messy_dir):
    rows = collect_rows(classifier.stratified_folds(spark, messy_dir))
    for row in rows:
        train_label_counts = Counter(
            other["label"] for other in rows if other["fold"] != row["fold"]
        )
        assert row["positive_weight"] == train_label_counts[0] / train_label_counts[1]
    without_positives = make_df(
        spark, "acct string, label int, fold int", [("a", 0, 0), ("b", 0, 1)]
    )
    assert (
        sampling.with_positive_weight(without_positives, 2).first().positive_weight == 1
    )


def test_per_fold_exposure_excludes_held_out_senders(spark, messy_dir):
    rows = index_by_key(
        classifier.per_fold_alert_exposure(spark, messy_dir), "acct", "held_out_fold"
    )
    total_exposure = index_by_key(
        run_duckdb_query(behaviour_sql.ALERT_EXPOSURE, messy_dir), "acct"
    )
    alerted = {
        row["acct"]
        for row in run_duckdb_query(
            f"{inputs_sql.WITH_TRANSFERS} FROM alerted", messy_dir
        )
    }
    payments = [
        row
        for row in run_duckdb_query(inputs_sql.PREPARE_TRANSFERS, messy_dir)
        if row["from_acct"] in alerted
    ]
    assert rows.keys() == {(acct, fold) for acct in total_exposure for fold in range(5)}
    for (acct, fold), row in rows.items():
        train_payments = (
            p
            for p in payments
            if p["to_acct"] == acct and rows[p["from_acct"], 0]["own_fold"] != fold
        )
        amounts = [
            payment["amount_twd"]
            for payment in train_payments
            if payment["amount_twd"] is not None
        ]
        assert_row_values(
            row,
            received_from_alert_sum=sum(amounts),
            received_from_alert_count=len(amounts),
            all_folds_sum=total_exposure[acct]["received_from_alert_sum"],
            all_folds_count=total_exposure[acct]["received_from_alert_count"],
        )


def test_negative_sampling_ratio(accounts, thin_slices):
    holdout = sampling.chronological_holdout(accounts.filter("label = 1"))
    sampled = index_by_key(sampling.sample_negatives(accounts, holdout), "acct")
    sizes = Counter((row["label"], row["split"]) for row in sampled.values())
    assert [sizes[1, split] for split in ("train", "validation", "unused")] == [
        77,
        20,
        0,
    ]
    assert [sizes[0, split] for split in ("train", "validation", "unused")] == [
        770,
        200,
        1934,
    ]
    assert is_uncorrelated_with_index(
        [sampled[acct]["split"] == "train" for acct in sorted(sampled)]
    )


def test_small_negative_pool_is_assigned_to_train_split(spark, messy_dir):
    sampled = collect_rows(graph.sample_negatives(spark, messy_dir))
    assert {row["split"] for row in sampled if row["label"] == 0} == {"train"}
    holdout = {
        row["acct"]: row["split"]
        for row in run_duckdb_query(graph_sql.ALERT_HOLDOUT, messy_dir)
    }
    assert {
        row["acct"]: row["split"] for row in sampled if row["label"] == 1
    } == holdout


def test_single_positive_leaves_all_accounts_unused(accounts):
    subset = accounts.filter("vertex_index < 20")
    sampled = sampling.sample_negatives(
        subset, sampling.chronological_holdout(subset.filter("label = 1"))
    )
    assert [row.split for row in sampled.collect()] == ["unused"] * 20


def test_masks_have_exact_sizes_and_vary_by_epoch(accounts):
    settings = PretrainSettings(batch_size=1024)
    epoch1, epoch2 = (
        collect_rows(
            sampling.mask_vertices(accounts, 3001, n, settings).orderBy("acct")
        )
        for n in (1, 2)
    )
    assert Counter(row["batch_id"] for row in epoch1) == {0: 1024, 1: 1024, 2: 953}
    assert Counter(row["batch_id"] for row in epoch1 if row["masked"]) == {
        0: 768,
        1: 768,
        2: 714,
    }
    masks = [[row["masked"] for row in rows] for rows in (epoch1, epoch2)]
    assert is_uncorrelated_with_index(
        [row["batch_id"] for row in epoch1]
    ) and is_uncorrelated_with_index(masks[0])
    assert (
        abs(np.corrcoef(masks)[0, 1]) < 0.06
        and abs(np.corrcoef(masks[0][1:], masks[0][:-1])[0, 1]) < 0.06
    )


def test_masked_vertex_features_are_zeroed(spark, messy_dir):
    scaled = {
        row.pop("acct"): list(row.values())
        for row in run_duckdb_query(graph_sql.STANDARDIZE_NODE_FEATURES, messy_dir)
    }
    rows = index_by_key(graph.mask_vertices(spark, messy_dir), "acct")
    assert rows.keys() == scaled.keys()
    assert all(
        close(row["x"], [0] * 20 if row["masked"] else scaled[acct])
        for acct, row in rows.items()
    )


def test_neighborhood_sampling_respects_fanouts(spark, messy_dir, thin_slices):
    edges = index_by_key(run_duckdb_query(graph_sql.GRAPH_EDGES, messy_dir), "txn_id")
    incoming = defaultdict(set)
    for txn_id, edge in edges.items():
        incoming[edge["dst"]].add(txn_id)
    rows = index_by_key(graph.sample_neighborhoods(spark, messy_dir), "acct")
    assert (
        rows.keys()
        == index_by_key(
            run_duckdb_query(graph_sql.GRAPH_VERTICES, messy_dir), "acct"
        ).keys()
    )
    assert rows["shop"]["hop1_txn_ids"] != sorted(incoming["shop"])[:20]
    for acct, row in rows.items():
        hop1_ids, hop2_ids = row["hop1_txn_ids"], row["hop2_txn_ids"]
        assert hop1_ids == sorted(
            set(hop1_ids) & incoming[acct]
        ) and hop2_ids == sorted(set(hop2_ids))
        assert row["incoming_count"] == len(incoming[acct])
        assert row["hop1_count"] == len(hop1_ids) == min(20, len(incoming[acct]))
        senders = {edges[txn_id]["src"] for txn_id in hop1_ids} - {acct}
        assert Counter(edges[n]["dst"] for n in hop2_ids) == Counter(
            {s: min(15, len(incoming[s])) for s in senders}
        )
