"""Check hand-computed features for six transfers to catch bugs shared by the Spark code and the reference SQL."""

from datetime import datetime

import pytest

from mulewatch.operators.flows import compute_large_amount_threshold
from mulewatch.operators.timeline import build_split_report
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.plans.graph import TransferGraph
from mulewatch.plans.tabular import ACCOUNT_FEATURES, BASE_FEATURES, account_features
from mulewatch.settings import EXCHANGE_RATES
from mulewatch.sources.tables import (
    ALERTS,
    SCORING_LIST,
    TRANSACTIONS,
    Inputs,
    SchemaError,
)
from tests.compare import assert_row_values, index_by_key
from tests.samples import make_df

TRANSFERS = [
    (1, "A", 1, "B", 1, 100.0, 1, "01:00:00", "TWD", "web"),
    (2, "A", 1, "B", 1, 10.0, 1, "01:30:00", "USD", "web"),
    (3, "A", 1, "C", 1, 200.0, 3, "06:00:00", None, "atm"),
    (4, "B", 1, "A", 1, 50.0, 9, "12:00:00", "XXX", "web"),
    (5, "A", 1, "A", 1, 400.0, 10, "23:00:00", "TWD", "app"),
    (6, "C", 1, "D", 2, 25000.0, 12, "05:59:59", "JPY", "atm"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(
        make_df(spark, TRANSACTIONS.ddl, TRANSFERS),
        make_df(spark, ALERTS.ddl, [("A", 8), ("Z", 11)]),
        make_df(spark, SCORING_LIST.ddl, [(1, "B"), (2, "Q")]),
        EXCHANGE_RATES,
    )


def test_large_amount_threshold(inputs):
    assert compute_large_amount_threshold(prepare_transfers(inputs.transactions)) == 750


def test_tabular_features(inputs):
    columns = [name for name in BASE_FEATURES if "pagerank" not in name]
    features = index_by_key(
        account_features(
            prepare_transfers(inputs.transactions), inputs.alerts, columns
        ),
        "acct",
    )
    assert sorted(features) == ["A", "B", "C", "D"]
    assert_row_values(
        features["A"],
        sent_count=4,
        sent_sum=1000,
        sent_std=129.0994,
        sent_median=250,
        out_degree=3,
        in_degree=2,
        net_flow=-550,
        sent_concentration_ratio=0.4,
        time_since_first_tx_days=11,
        sent_period_midnight_ratio=0.5,
        avg_fund_holding_time_minutes=2100,
        turnover_to_balance_ratio=131.8182,
        max_tx_per_day=2,
        freq_burst_ratio=3.6667,
        final_7d_amount_sum=850,
        final_7d_tx_count=3,
        final_7d_unique_counterparties=3,
        final_7d_amount_acceleration=6.5882,
        received_from_alert_sum=400,
        weekly_sent_sum_std=141.4214,
        weekly_sent_burst_ratio=1.2,
        lifecycle_sent_sum_ratio_last_half=0.4,
    )


def test_exposure_columns_are_omitted_without_alerts(inputs):
    transfers = prepare_transfers(inputs.transactions)
    assert account_features(transfers).columns[1:] == [
        name for name in ACCOUNT_FEATURES if "alert" not in name
    ]
    with pytest.raises(SchemaError, match="received_from_alert_sum"):
        account_features(transfers, columns=["received_from_alert_sum"])


def test_graph_structure_and_node_features(inputs):
    graph = TransferGraph(inputs)
    assert_row_values(
        build_split_report(inputs.transactions, graph.split).first(),
        split_day=8.2,
        cutoff=datetime(2023, 1, 3, 6),
    )
    assert dict(graph.vertices.collect()) == {"A": 1, "B": 0, "C": 0, "Z": 0, "Q": 0}
    assert dict(graph.edges.select("txn_id", "time_delta").collect()) == {
        1: -1,
        2: 1800,
        3: 189000,
    }
    assert_row_values(
        index_by_key(graph.node_features, "acct")["A"],
        time_since_first_tx_days=2,
        weekly_sent_sum_std=141.4214,
        final_7d_amount_acceleration=2.3333,
        sent_interval_mean_seconds=95400,
        sent_interval_std_seconds=132370.3894,
    )
