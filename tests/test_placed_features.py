"""Tests for computing account features from pre-partitioned transfer legs with a single shuffle."""

from mulewatch.functions import frames
from mulewatch.operators.activity import daily_profile
from mulewatch.operators.flows import amount_medians, flow_profile
from mulewatch.operators.skew import parts_by_key
from mulewatch.operators.transfers import (
    explode_account_legs,
    leg_totals,
    prepare_transfers,
)
from mulewatch.plans import tabular
from mulewatch.plans.tabular import ANOMALY_INPUTS, BASE_FEATURES, account_features
from mulewatch.sources.scratch import materialize
from mulewatch.sources.tables import Tables
from tests.compare import assert_same_rows, collect_rows


def test_non_skewed_accounts_aggregate_without_extra_shuffle(
    spark, messy_dir, monkeypatch, thin_slices
):
    monkeypatch.setattr(frames, "FEWEST_PLACED_ROWS_PER_TASK", 1)
    legs = materialize(
        explode_account_legs(prepare_transfers(Tables(spark, messy_dir).transactions))
    )
    with parts_by_key(legs, "acct", legs.count()) as (
        (non_skewed, sample),
        (skewed, _),
    ):
        assert 0 < skewed.count() == legs.count() - non_skewed.count() < legs.count()
        assert non_skewed.select("acct").intersect(skewed.select("acct")).isEmpty()
        aggregates = (
            flow_profile(non_skewed),
            amount_medians(non_skewed, sample),
            daily_profile(non_skewed, 1),
        )
        for df in (*aggregates, leg_totals(non_skewed)):
            above_cache, cache_scan, _ = (
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .partition("InMemoryTableScan")
            )
            assert cache_scan and "Exchange" not in above_cache


def test_prepartitioned_legs_produce_same_features(
    spark, messy_dir, monkeypatch, request
):
    tables = Tables(spark, messy_dir)
    transfers = prepare_transfers(tables.transactions, tables.rates)
    expected = collect_rows(account_features(transfers, tables.alerts, BASE_FEATURES))
    monkeypatch.setattr(frames, "FEWEST_PLACED_ROWS_PER_TASK", 1)
    request.getfixturevalue("thin_slices")
    assert_same_rows(
        account_features(transfers, tables.alerts, BASE_FEATURES), expected, "acct"
    )

    columns = [
        "sent_median",
        "max_tx_per_hour",
        "received_from_alert_sum",
        "to_counterparty_avg_out_degree",
    ]
    expected_subset = [
        {name: row[name] for name in ("acct", *columns)} for row in expected[::2]
    ]
    accounts = frames.create_local_df(spark, expected_subset, "acct string")
    assert_same_rows(
        account_features(transfers, tables.alerts, columns, accounts=accounts),
        expected_subset,
        "acct",
    )


def test_anomaly_inputs_do_not_shuffle_times_or_ids(spark, messy_dir, monkeypatch):
    tables = Tables(spark, messy_dir)
    distinct_counts = []
    transfers = prepare_transfers(tables.transactions, tables.rates)
    columns = [name for name in ANOMALY_INPUTS if name != "pagerank"]
    expected = collect_rows(
        account_features(transfers, columns=[*columns, "max_tx_per_day"]).drop(
            "max_tx_per_day"
        )
    )

    def spy_parts_by_key(legs, *args):
        distinct_counts.append(
            legs.select("txn_id", "txn_date", "hour", "total_seconds")
            .distinct()
            .count()
        )
        return parts_by_key(legs, *args)

    monkeypatch.setattr(tabular, "parts_by_key", spy_parts_by_key)
    assert_same_rows(account_features(transfers, columns=columns), expected, "acct")
    assert distinct_counts == [1]
