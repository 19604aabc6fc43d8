"""Per-account transfer volume and amount statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import smoothed_ratio, double, safe_divide, total
from mulewatch.operators.skew import exact_quantiles
from mulewatch.operators.transfers import expand_direction_exprs
from mulewatch.sources.scratch import materialize, scratch_scope

NIGHT_END_HOUR = 6
OUTLIER_IQR_MULTIPLIER = 1.5

FLOW_AGGREGATES = expand_direction_exprs(
    {
        "{d}_count": "count(amount_twd) FILTER (WHERE {on_side})",
        "{d}_sum": total("amount_twd", "{on_side}"),
        "{d}_std": "coalesce(stddev_samp(amount_twd) FILTER (WHERE {on_side}), 0)",
        "{d}_max": "coalesce(max(amount_twd) FILTER (WHERE {on_side}), 0)",
    }
)


def _leg_ratio_exprs(name: str, condition: str) -> dict[str, str]:
    return expand_direction_exprs(
        {
            name: safe_divide(
                "count_if({on_side} AND " + condition + ")", "count_if({on_side})"
            )
        }
    )


def flow_profile(
    legs: DataFrame, large_amount_threshold: float | None = None
) -> DataFrame:
    """Compute the per-account features that need only a single aggregation, in batch or streaming mode.

    These are the count, sum, standard deviation and maximum per direction, net flow, dispersion, the first and last
    active day, and the fractions of transfers made at night or above ``large_amount_threshold``.
    """
    account_stats = aggregate(
        legs,
        ["acct"],
        **FLOW_AGGREGATES,
        **_leg_ratio_exprs("{d}_period_midnight_ratio", f"hour < {NIGHT_END_HOUR}"),
        **_leg_ratio_exprs(
            "{d}_is_large_amt_ratio", f"amount_twd > {double(large_amount_threshold)}"
        ),
        first_day="min(txn_date)",
        last_day="max(txn_date)",
    )
    dispersion = smoothed_ratio("{d}_std", smoothed_ratio("{d}_sum", "{d}_count"))
    return with_sql_columns(
        account_stats,
        net_flow="received_sum - sent_sum",
        **expand_direction_exprs({"{d}_dispersion_ratio": dispersion}),
    )


def amount_medians(legs: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Compute each account's exact median sent and received amounts. A small ``sample`` of the legs saves a scan."""
    amounts = legs.filter("amount_twd IS NOT NULL").select(
        "acct", "direction", "amount_twd", "txn_id"
    )
    medians = exact_quantiles(
        amounts,
        ["acct", "direction"],
        ["amount_twd", "txn_id"],
        sample=sample,
        median=0.5,
    )
    return aggregate(
        medians,
        ["acct"],
        **expand_direction_exprs(
            {"{d}_median": "max(median) FILTER (WHERE {on_side})"}
        ),
    )


def upper_fence_expr(iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER) -> str:
    """Return the SQL expression for Tukey's upper fence, based on columns ``q1`` and ``q3``."""
    return f"q3 + {double(iqr_multiplier)} * (q3 - q1)"


def compute_large_amount_threshold(
    transfers: DataFrame, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> float | None:
    """Compute the upper outlier threshold from the exact amount quartiles. Return None if there are no amounts."""
    counts = aggregate(
        transfers.filter("amount_twd IS NOT NULL"), ["amount_twd"], times="count(*)"
    )
    with scratch_scope(transfers.sparkSession):
        quartiles = exact_quantiles(
            materialize(counts), [], ["amount_twd"], "times", q1=0.25, q3=0.75
        )
        return quartiles.selectExpr(upper_fence_expr(iqr_multiplier)).first()[0]


def flag_large_amounts(transfers: DataFrame, threshold: float | None) -> DataFrame:
    """Add the threshold as ``upper_limit``, and ``is_large_amt``, which is 1 for amounts strictly above it."""
    return with_sql_columns(
        transfers,
        upper_limit=double(threshold),
        is_large_amt=f"IF(amount_twd > {double(threshold)}, 1, 0)",
    )
