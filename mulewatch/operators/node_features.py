"""The 20 per-account input features of the graph neural network.

All functions take the training rows of ``prepare_graph_transfers``. Here "final" means the week before the cutoff (the
latest timestamp in those rows), whereas in the tabular features it is relative to each account's own last activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mulewatch.functions.clock import SECONDS_PER_DAY
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import total
from mulewatch.operators.accounts import assemble_features
from mulewatch.operators.activity import (
    RECENT_WINDOW_DAYS,
    acceleration_expr,
    weekly_volatility,
)
from mulewatch.operators.flows import FLOW_AGGREGATES
from mulewatch.operators.skew import with_gap
from mulewatch.operators.transfers import (
    PAIR_KEYS,
    explode_account_legs,
    expand_direction_names,
    expand_direction_exprs,
)

NODE_FEATURES = (
    "sent_count",
    "sent_sum",
    "sent_std",
    "sent_max",
    "received_count",
    "received_sum",
    "received_std",
    "received_max",
    "out_degree",
    "in_degree",
    "final_7d_sent_sum",
    "final_7d_received_sum",
    "final_7d_amount_acceleration",
    "weekly_sent_sum_std",
    "weekly_received_sum_std",
    "time_since_first_tx_days",
    "final_7d_tx_count",
    "final_7d_unique_counterparties",
    "sent_interval_mean_seconds",
    "sent_interval_std_seconds",
)

_IS_RECENT = f"seconds_to_cutoff <= {RECENT_WINDOW_DAYS * SECONDS_PER_DAY}"


def with_time_to_cutoff(transfers: DataFrame) -> DataFrame:
    """Add ``seconds_to_cutoff``, which is null for transfers without a timestamp."""
    cutoff = transfers.selectExpr("coalesce(max(epoch_seconds), 0)").first()[0]
    return with_sql_columns(transfers, seconds_to_cutoff=f"{cutoff}L - epoch_seconds")


def recent_flows(transfers_with_cutoff: DataFrame) -> DataFrame:
    """Compute lifetime totals, account age in whole days, and volume in the last week and day before the cutoff."""
    account_stats = aggregate(
        explode_account_legs(transfers_with_cutoff),
        ["acct"],
        **FLOW_AGGREGATES,
        **expand_direction_exprs(
            {"final_7d_{d}_sum": total("amount_twd", "{on_side} AND " + _IS_RECENT)}
        ),
        final_7d_tx_count=f"count_if({_IS_RECENT})",
        last_day_total=total("amount_twd", f"seconds_to_cutoff <= {SECONDS_PER_DAY}"),
        time_since_first_tx_days=f"max(seconds_to_cutoff) div {SECONDS_PER_DAY}",
    )
    acceleration = acceleration_expr(
        "last_day_total", "final_7d_sent_sum + final_7d_received_sum"
    )
    return with_sql_columns(account_stats, final_7d_amount_acceleration=acceleration)


def recent_counterparties(transfers_with_cutoff: DataFrame) -> DataFrame:
    """Count distinct payees and payers over the whole period and in its last week."""
    pairs = aggregate(
        transfers_with_cutoff.dropna(subset=PAIR_KEYS),
        PAIR_KEYS,
        seconds_to_cutoff="min(seconds_to_cutoff)",
    )
    return aggregate(
        explode_account_legs(pairs),
        ["acct"],
        out_degree="count_if(direction = 'sent')",
        in_degree="count_if(direction = 'received')",
        final_7d_unique_counterparties=f"count_if({_IS_RECENT})",
    )


def iso_weekly_std(transfers: DataFrame) -> DataFrame:
    """Compute the standard deviation of weekly totals per direction, over the ISO weeks with activity in it."""
    return weekly_volatility(explode_account_legs(transfers), "iso_week").select(
        "acct", *expand_direction_names("weekly_{d}_sum_std")
    )


def send_intervals(transfers: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the seconds between each account's timestamped outgoing transfers."""
    outgoing = transfers.selectExpr(
        "from_acct AS acct", "epoch_seconds", "txn_id"
    ).filter("acct IS NOT NULL")
    return aggregate(
        with_gap(outgoing, ["acct"], "epoch_seconds", "txn_id", "gap"),
        ["acct"],
        gap_count="count(gap)",
        sent_interval_mean_seconds="avg(gap)",
        sent_interval_std_seconds="stddev_samp(gap)",
    )


def node_features(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute all 20 features for the given accounts. Accounts without training transfers get all zeros."""
    with_cutoff = with_time_to_cutoff(transfers)
    feature_dfs = [
        recent_flows(with_cutoff),
        recent_counterparties(with_cutoff),
        iso_weekly_std(transfers),
        send_intervals(transfers),
    ]
    return assemble_features(accounts.select("acct"), feature_dfs, NODE_FEATURES)
