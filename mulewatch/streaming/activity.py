"""Streaming jobs that maintain per-account totals and recent activity features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import total
from mulewatch.operators import activity
from mulewatch.operators.accounts import assemble_features
from mulewatch.operators.flows import FLOW_AGGREGATES, flow_profile
from mulewatch.operators.skew import salted_join
from mulewatch.operators.transfers import (
    explode_account_legs,
    expand_direction_exprs,
    prepare_transfers,
)
from mulewatch.sources.batch_table import BatchTable, sums
from mulewatch.streaming.job import StreamJob

_ACCOUNT_KEY = ("acct",)

HOURLY_ACTIVITY_SCHEMA = "acct string, txn_date int, hour int, sent_count bigint, received_count bigint, amount_sum double"
DAILY_LEGS_SCHEMA = "acct string, direction string, peer string, txn_date int, transfer_count bigint, amount_sum double"
FINAL_ACTIVITY_SCHEMA = (
    "acct string, final_7d_sent_sum double, final_7d_received_sum double, final_7d_sent_count bigint, "
    "final_7d_received_count bigint, final_7d_unique_counterparties bigint, final_7d_amount_acceleration double"
)


def flow_totals(
    transactions: DataFrame, rates: Mapping[str, float], folder: str
) -> StreamJob:
    """Maintain flow aggregates, net flow and first and last active day, using one state row per account."""
    profile = flow_profile(explode_account_legs(prepare_transfers(transactions, rates)))
    totals = profile.select(
        "acct", *FLOW_AGGREGATES, "net_flow", "first_day", "last_day"
    )
    table = BatchTable(
        totals.sparkSession,
        f"{folder}/totals",
        totals.schema.toNullable().toDDL(),
        _ACCOUNT_KEY,
        _ACCOUNT_KEY,
    )
    return StreamJob.per_batch(totals, folder, table.write, table)


def hourly_activity(
    transactions: DataFrame, rates: Mapping[str, float], folder: str
) -> StreamJob:
    """Maintain transfer counts and amounts per account and event-time hour.

    Late rows are never dropped, so a state store could never evict an hour. The output table holds the state instead,
    and each batch appends increments for the affected hours without reading their current totals.
    """
    spark = transactions.sparkSession
    keys = ("acct", "txn_date", "hour")
    merge_exprs = sums("sent_count", "received_count", "amount_sum")
    table = BatchTable(
        spark,
        f"{folder}/hours/increments",
        HOURLY_ACTIVITY_SCHEMA,
        keys,
        period="txn_date DIV 7",
        folds=merge_exprs,
    )

    def process_batch(transfers: DataFrame, batch_id: int) -> None:
        if batch_id > table.next_batch():
            raise ValueError(
                f"{table.path} lacks the batches before {batch_id}; start in a new folder"
            )
        table.write(activity.hourly_activity(explode_account_legs(transfers)), batch_id)

    return StreamJob.per_batch(
        prepare_transfers(transactions, rates), folder, process_batch, table
    )


def _compute_final_activity(legs: DataFrame, last_days: DataFrame) -> DataFrame:
    """Compute the final 7-day features for accounts in ``last_days`` (``acct, last_day``) that have a dated transfer."""
    recent_legs = salted_join(legs, last_days, "acct", "peer, txn_date").filter(
        activity.in_recent_window("txn_date", "last_day")
    )
    counterparty_totals = aggregate(
        recent_legs,
        ["acct", "direction", "peer"],
        transfer_count="sum(transfer_count)",
        amount_sum="sum(amount_sum)",
        last_day_total=total("amount_sum", "txn_date = last_day"),
    )
    direction_templates = {
        "final_7d_{d}_sum": total("amount_sum", "{on_side}"),
        "final_7d_{d}_count": total("transfer_count", "{on_side}"),
    }
    account_totals = aggregate(
        counterparty_totals,
        ["acct"],
        **expand_direction_exprs(direction_templates),
        final_7d_unique_counterparties="count(peer)",
        last_day_total="sum(last_day_total)",
    )
    acceleration = activity.acceleration_expr(
        "last_day_total", "final_7d_sent_sum + final_7d_received_sum"
    )
    return with_sql_columns(account_totals, final_7d_amount_acceleration=acceleration)


def final_activity(
    transactions: DataFrame, rates: Mapping[str, float], folder: str
) -> StreamJob:
    """Maintain features over the 7-day window ending on each account's last active day.

    A high-volume account's counterparties would not fit in one state entry, so the state is a table of totals per
    account, counterparty and day. Each batch recomputes its accounts, reading only the buckets that cover their windows.
    An account's last day never decreases, so days that already precede its window are not stored.
    """
    spark = transactions.sparkSession
    daily_legs = BatchTable(
        spark,
        f"{folder}/daily_legs",
        DAILY_LEGS_SCHEMA,
        bucket_by=_ACCOUNT_KEY,
        period="txn_date DIV 28",
    )
    last_days = BatchTable(
        spark,
        f"{folder}/last_days",
        "acct string, last_day int",
        _ACCOUNT_KEY,
        _ACCOUNT_KEY,
    )
    table = BatchTable(
        spark,
        f"{folder}/final_activity",
        FINAL_ACTIVITY_SCHEMA,
        _ACCOUNT_KEY,
        _ACCOUNT_KEY,
    )

    def process_batch(transfers: DataFrame, batch_id: int) -> None:
        keys = ["acct", "direction", "peer", "txn_date"]
        legs = explode_account_legs(transfers).select(*keys, "txn_id", "amount_twd")
        updated_accounts = last_days.merge(
            aggregate(legs, ["acct"], last_day="max(txn_date)"),
            batch_id,
            last_day="max(last_day)",
        )
        recent_legs = salted_join(legs, updated_accounts, "acct", "txn_id").filter(
            activity.in_recent_window("txn_date", "last_day")
        )
        daily_legs.write(
            aggregate(
                recent_legs,
                keys,
                transfer_count="count(*)",
                amount_sum=total("amount_twd"),
            ),
            batch_id,
        )
        window_bounds = with_sql_columns(
            updated_accounts,
            txn_date=f"explode(array(bigint(last_day) - {activity.RECENT_WINDOW_DAYS - 1}, last_day))",
        )
        features = _compute_final_activity(
            daily_legs.read(before=batch_id + 1, like=window_bounds), updated_accounts
        )
        table.write(
            assemble_features(updated_accounts, [features], table.columns[1:]), batch_id
        )

    return StreamJob.per_batch(
        prepare_transfers(transactions, rates), folder, process_batch, table
    )
