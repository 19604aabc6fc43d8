"""Temporal features per account: age, activity bursts, weekly volatility and recent activity.

A mule account typically collects money for a few days, forwards it and goes dormant, so these features compare an
account's last active days with its full history. Undefined values may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mulewatch.functions.clock import week_number
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import smoothed_ratio, safe_divide, total
from mulewatch.operators.skew import with_gap
from mulewatch.operators.transfers import expand_direction_exprs

RECENT_WINDOW_DAYS = 7

_DAILY_AGGREGATES = {
    **expand_direction_exprs(
        {
            "{d}_rows": "count_if({on_side})",
            "{d}_total": total("amount_twd", "{on_side}"),
        }
    ),
    "received_amounts": "count(amount_twd) FILTER (WHERE direction = 'received')",
}
_WEEKLY_AGGREGATES = expand_direction_exprs(
    {
        "weekly_{d}_sum_mean": "avg({d}_week)",
        "weekly_{d}_sum_std": "stddev_samp({d}_week)",
        "weekly_{d}_sum_max": "max({d}_week)",
        "weekly_{d}_burst_ratio": smoothed_ratio("max({d}_week)", "avg({d}_week)"),
    }
)


def in_recent_window(day: str, last_day: str) -> str:
    return f"{day} > bigint({last_day}) - {RECENT_WINDOW_DAYS}"


def acceleration_expr(last_day_amount: str, recent_amount: str) -> str:
    """Build the SQL expression for the ratio of the last day's amount to the recent window's daily mean."""
    return smoothed_ratio(last_day_amount, f"({recent_amount}) / {RECENT_WINDOW_DAYS}")


def get_last_active_day(transfers: DataFrame) -> int:
    """Return the latest day on which any account was active, or 0 if none. Account ages are measured up to this day."""
    return (
        transfers.filter("coalesce(from_acct, to_acct) IS NOT NULL")
        .selectExpr("max(txn_date)")
        .first()[0]
        or 0
    )


def _lifespan_expr(first_day: str, end_day: int) -> str:
    return f"IF({first_day} = {end_day}, 1, {end_day}L - {first_day})"


def with_age(flows: DataFrame, end_day: int) -> DataFrame:
    """Add each account's age in days and its turnover per day of age to the output of ``flow_profile``."""
    return with_sql_columns(
        flows,
        time_since_first_tx_days=f"{end_day}L - first_day",
        turnover_to_balance_ratio=safe_divide(
            "sent_sum + received_sum", _lifespan_expr("first_day", end_day)
        ),
    )


def weekly_volatility(
    legs: DataFrame, week_expr: str = week_number("txn_date")
) -> DataFrame:
    """Compute the mean, standard deviation and maximum of each direction's weekly totals, over its active weeks."""
    total_exprs = expand_direction_exprs(
        {
            "{d}_week": "sum(coalesce(amount_twd, 0)) FILTER (WHERE {on_side} AND week IS NOT NULL)"
        }
    )
    weekly_totals = aggregate(
        with_sql_columns(legs, week=week_expr), ["acct", "week"], **total_exprs
    )
    return aggregate(weekly_totals, ["acct"], **_WEEKLY_AGGREGATES)


def _aggregate_daily(legs: DataFrame) -> DataFrame:
    """Aggregate to one row per account and day, with the account's first and last day. Undated legs form a null day.

    Legs are pre-aggregated by hour, so even a hot account sends a task a row count bounded by the date range. All
    later steps reuse this single shuffle by account.
    """
    hourly = aggregate(legs, ["acct", "txn_date", "hour"], **_DAILY_AGGREGATES)
    daily = aggregate(
        hourly.repartition("acct"),
        ["acct", "txn_date"],
        **{name: f"sum({name})" for name in _DAILY_AGGREGATES},
        hour_peak="max(sent_rows + received_rows) FILTER (WHERE hour IS NOT NULL)",
    )
    account_window = "OVER (PARTITION BY acct)"
    return with_sql_columns(
        daily,
        first_day=f"min(txn_date) {account_window}",
        last_day=f"max(txn_date) {account_window}",
    )


def _with_weekly_totals(daily: DataFrame) -> DataFrame:
    """Add each direction's weekly total to the account's first day of the week, if that direction had activity."""
    week_window = f"OVER (PARTITION BY acct, {week_number('txn_date')})"
    is_active_week_start = (
        f"txn_date = min(txn_date) {week_window} AND sum({{d}}_rows) {week_window} > 0"
    )
    return with_sql_columns(
        daily,
        **expand_direction_exprs(
            {
                "{d}_week": f"IF({is_active_week_start}, sum({{d}}_total) {week_window}, NULL)"
            }
        ),
    )


def daily_profile(legs: DataFrame, end_day: int) -> DataFrame:
    """Compute each account's daily and hourly peaks, recent activity, second-half ratios and ``weekly_volatility``."""
    is_recent = in_recent_window("txn_date", "last_day")
    is_second_half = "txn_date >= (bigint(first_day) + last_day) / 2"
    tx_count = "sent_rows + received_rows"
    amount = "sent_total + received_total"
    day_peak = f"max({tx_count}) FILTER (WHERE txn_date IS NOT NULL)"
    direction_exprs = {
        "final_7d_{d}_sum": total("{d}_total", is_recent),
        "final_7d_{d}_count": total("{d}_rows", is_recent),
        "lifecycle_{d}_sum_ratio_last_half": smoothed_ratio(
            total("{d}_total", is_second_half), total("{d}_total")
        ),
    }
    return aggregate(
        _with_weekly_totals(_aggregate_daily(legs)),
        ["acct"],
        **_WEEKLY_AGGREGATES,
        **expand_direction_exprs(direction_exprs),
        max_tx_per_day=day_peak,
        max_tx_per_hour="max(hour_peak) FILTER (WHERE txn_date IS NOT NULL)",
        freq_burst_ratio=smoothed_ratio(
            day_peak, f"sum({tx_count}) / {_lifespan_expr('min(txn_date)', end_day)}"
        ),
        final_7d_amount_sum=total(amount, is_recent),
        final_7d_tx_count=total(tx_count, is_recent),
        final_7d_amount_acceleration=acceleration_expr(
            total(amount, "txn_date = last_day"), total(amount, is_recent)
        ),
        final_7d_received_sum_ratio=smoothed_ratio(
            total("received_total", is_recent), total("received_total")
        ),
        final_7d_received_count_ratio=smoothed_ratio(
            total("received_rows", is_recent), total("received_amounts")
        ),
    )


def holding_time(legs: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Compute each account's fund holding time: the exact median gap, in minutes, between consecutive dated legs.

    ``median`` keeps one counter per distinct value. Distinct whole-second gaps sum to at most the length of the
    history, so even the busiest account has fewer than sqrt(2 * seconds) + 1 of them: 25,000 in ten years. Passing a
    small materialized ``sample`` of the legs avoids the extra scan that detects hot keys.
    """
    timestamps = legs.select("acct", "total_seconds", "txn_id")
    gaps = with_gap(timestamps, ["acct"], "total_seconds", "txn_id", "gap", sample)
    return aggregate(
        gaps,
        ["acct"],
        gap_count="count(gap)",
        avg_fund_holding_time_minutes="median(gap) / 60",
    )


def hourly_activity(legs: DataFrame) -> DataFrame:
    """Aggregate transfer counts and amounts per account, day and hour. Supports batch and streaming input."""
    return aggregate(
        legs.filter("txn_date IS NOT NULL AND hour IS NOT NULL"),
        ["acct", "txn_date", "hour"],
        **expand_direction_exprs({"{d}_count": "count_if({on_side})"}),
        amount_sum=total("amount_twd"),
    )
