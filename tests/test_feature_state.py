"""Tests that batch and streaming-state features for tracked accounts match those computed from all transfers."""

import pytest

from mulewatch.operators.transfers import prepare_transfers
from mulewatch.plans.tabular import (
    ACCOUNT_FEATURES,
    ANOMALY_INPUTS,
    ANOMALY_SCORE,
    GRAPH_WIDE_FEATURES,
    account_features,
)
from mulewatch.queries import behaviour_sql
from mulewatch.sources.tables import Tables
from mulewatch.streaming.feature_state import FeatureState
from tests.compare import assert_same_rows, run_duckdb_query
from tests.samples import make_df

TRACKED_ACCOUNTS = ["a03", "a17", "帳戶", "unknown"]
LOCAL_FEATURES = [name for name in ACCOUNT_FEATURES if name not in GRAPH_WIDE_FEATURES]


@pytest.fixture(scope="module")
def tables(spark, messy_dir):
    return Tables(spark, messy_dir)


@pytest.fixture(scope="module")
def transfers(tables):
    return prepare_transfers(tables.transactions, tables.rates)


@pytest.fixture(scope="module")
def chosen(spark):
    return make_df(spark, "acct string", [(acct,) for acct in TRACKED_ACCOUNTS])


def reference_features(data_dir, columns):
    rows = run_duckdb_query(behaviour_sql.MEASURED_FEATURES, data_dir)
    return [
        {name: row[name] for name in ("acct", *columns)}
        for row in rows
        if row["acct"] in TRACKED_ACCOUNTS
    ]


def test_state_replaces_untracked_transfers_with_aggregates(
    spark, tables, transfers, chosen, messy_dir, tmp_path
):
    is_tracked = transfers.from_acct.isin(TRACKED_ACCOUNTS) | transfers.to_acct.isin(
        TRACKED_ACCOUNTS
    )
    in_first_batch = (is_tracked | (transfers.txn_date < 20)).eqNullSafe(True)
    state = FeatureState(chosen, LOCAL_FEATURES, str(tmp_path))
    # The second batch contains no tracked accounts and is replayed to check idempotency.
    for batch_id, predicate in (
        (0, in_first_batch),
        (1, ~in_first_batch),
        (1, ~in_first_batch),
    ):
        state.add(transfers.filter(predicate), batch_id)
    assert_same_rows(
        state.features(tables.alerts, 1),
        reference_features(messy_dir, LOCAL_FEATURES),
        "acct",
    )
    stored_count = spark.read.parquet(
        *map(str, tmp_path.glob("transfers/*/bucket=*"))
    ).count()
    assert stored_count == transfers.filter(is_tracked).count() < transfers.count() / 5

    for accounts, columns in (
        (chosen.filter("acct != 'a03'"), LOCAL_FEATURES),
        (chosen, ["pagerank"]),
    ):
        with pytest.raises(ValueError, match="new folder"):
            FeatureState(accounts, columns, str(tmp_path))


def test_tracked_account_anomaly_scores_use_forest_fitted_on_all_accounts(
    transfers, chosen
):
    all_scores = account_features(transfers, columns=[ANOMALY_SCORE])
    actual = account_features(transfers, columns=[ANOMALY_SCORE], accounts=chosen)
    assert_same_rows(actual, all_scores.join(chosen, "acct"), "acct")
