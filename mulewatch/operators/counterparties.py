"""Counterparty features per account. Most are computed from ``pair_totals``, which has one row per account pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns, union_all
from mulewatch.functions.numeric import smoothed_ratio, safe_divide, total
from mulewatch.operators.accounts import assemble_features
from mulewatch.operators.activity import in_recent_window
from mulewatch.operators.skew import KeyPartition, salted_join, sample_for_skew
from mulewatch.operators.transfers import explode_account_legs, expand_direction_exprs

EXPOSURE_COLUMNS = ("received_from_alert_sum", "received_from_alert_count")


def _pairs_to_legs(pairs: DataFrame) -> DataFrame:
    """Explode pairs into sent and received legs. Input already in that form, such as ``leg_totals``, is unchanged."""
    return pairs if "peer" in pairs.columns else explode_account_legs(pairs)


def partner_profile(pairs: DataFrame) -> DataFrame:
    """Count distinct payees and payers, and compute the largest counterparty's share of each direction's amount."""
    max_peer_amount = "max(amount_sum) FILTER (WHERE {on_side} AND peer IS NOT NULL)"
    return aggregate(
        _pairs_to_legs(pairs),
        ["acct"],
        out_degree="count(peer) FILTER (WHERE direction = 'sent')",
        in_degree="count(peer) FILTER (WHERE direction = 'received')",
        **expand_direction_exprs(
            {
                "{d}_concentration_ratio": smoothed_ratio(
                    max_peer_amount, total("amount_sum", "{on_side}")
                )
            }
        ),
    )


def count_recent_counterparties(pairs: DataFrame) -> DataFrame:
    """Count distinct payees plus distinct payers in the recent window ending on each account's last active day.

    A counterparty is in the window exactly when the pair's last day is, so counting pairs by last day is sufficient.
    """
    daily_counts = aggregate(
        _pairs_to_legs(pairs), ["acct", "last_day"], partners="count(peer)"
    )
    with_last_day = with_sql_columns(
        daily_counts, own_last_day="max(last_day) OVER (PARTITION BY acct)"
    )
    recent_count = total("partners", in_recent_window("last_day", "own_last_day"))
    return aggregate(
        with_last_day, ["acct"], final_7d_unique_counterparties=recent_count
    )


def _filter_by_senders(
    transfers: DataFrame, senders: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Join transfers to the ``senders`` block on sender, keeping its columns. ``acct`` is the receiving account."""
    payments = transfers.selectExpr(
        "txn_id", "from_acct", "to_acct AS acct", "amount_twd"
    ).filter("acct IS NOT NULL")
    return salted_join(
        payments,
        senders.withColumnRenamed("acct", "from_acct"),
        "from_acct",
        "txn_id",
        sample=sample,
    )


def alert_exposure(
    transfers: DataFrame, alerted: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Sum and count the amounts received from the ``alerted`` block, omitting accounts with no such transfers.

    Passing a small ``sample`` of the transfers avoids the extra scan that detects hot sender keys.
    """
    return aggregate(
        _filter_by_senders(transfers, alerted.select("acct"), sample),
        ["acct"],
        received_from_alert_sum=total("amount_twd"),
        received_from_alert_count="count(amount_twd)",
    )


def per_fold_alert_exposure(
    transfers: DataFrame, fold_assignments: DataFrame, num_folds: int
) -> DataFrame:
    """Compute alert exposure for each held-out fold, counting only alerted senders from the other folds.

    ``fold_assignments`` has ``acct``, ``label`` and ``fold``. Excluding the held-out fold prevents a self-transfer
    from leaking the account's own label to the model.
    """
    payments = _filter_by_senders(
        transfers, fold_assignments.filter("label = 1").select("acct", "fold")
    )
    agg_exprs = {
        "all_folds_sum": "sum(amount_twd)",
        "all_folds_count": "count(amount_twd)",
    }
    for fold in range(num_folds):
        agg_exprs[f"sum_{fold}"] = f"sum(amount_twd) FILTER (WHERE fold != {fold})"
        agg_exprs[f"count_{fold}"] = f"count(amount_twd) FILTER (WHERE fold != {fold})"
    wide_df = assemble_features(
        fold_assignments,
        [aggregate(payments, ["acct"], **agg_exprs)],
        ["fold", *agg_exprs],
    )
    stack_args = ", ".join(
        f"{fold}, fold, sum_{fold}, count_{fold}" for fold in range(num_folds)
    )
    stack_columns = ", ".join(("held_out_fold", "own_fold", *EXPOSURE_COLUMNS))
    return wide_df.selectExpr(
        "acct",
        f"stack({num_folds}, {stack_args}) AS ({stack_columns})",
        "all_folds_sum",
        "all_folds_count",
    )


def counterparty_means(
    pairs: DataFrame | Sequence[KeyPartition],
    values: DataFrame,
    **means: tuple[str, str],
) -> DataFrame:
    """Average columns of the ``values`` block over each account's counterparties, weighted by transfer count.

    Each keyword maps an output name to a column and direction: ``("pagerank", "sent")`` averages over payees.
    ``pairs`` may also be partitions of ``leg_totals``. Values are joined on ``acct`` and then aggregated by ``peer``,
    so legs already partitioned by account need no shuffle for the join.
    """
    if isinstance(pairs, DataFrame):
        legs = explode_account_legs(
            pairs.select("from_acct", "to_acct", "transfer_count")
        )
        pairs = [KeyPartition(legs, sample_for_skew(legs))]
    legs_with_values = union_all(
        salted_join(
            legs.select("acct", "direction", "peer", "transfer_count"),
            values,
            "acct",
            "peer",
            "left",
            sample=legs_sample,
        )
        for legs, legs_sample in pairs
    )
    agg_exprs = {}
    for name, (column, direction) in means.items():
        direction_filter = f"direction != '{direction}'"
        agg_exprs[name] = safe_divide(
            total(f"double({column}) * transfer_count", direction_filter),
            total("transfer_count", direction_filter),
        )
    return aggregate(
        legs_with_values.filter("peer IS NOT NULL"), ["peer"], **agg_exprs
    ).withColumnRenamed("peer", "acct")


def alert_neighbor_risk(
    pairs: DataFrame, scores: DataFrame, alerted: DataFrame
) -> DataFrame:
    """Average the sender's ``prob`` over transfers received from alerted accounts. Missing scores count as 0."""
    senders = assemble_features(
        alerted.select("acct"), [scores], ["prob"]
    ).withColumnRenamed("acct", "from_acct")
    return aggregate(
        salted_join(
            pairs.withColumnRenamed("to_acct", "acct"), senders, "from_acct", "acct"
        ),
        ["acct"],
        alert_edge_count="sum(transfer_count)",
        gnn_alert_neighbor_risk=safe_divide(
            "sum(prob * transfer_count)", "sum(transfer_count)"
        ),
    )


def flow_risk_imbalance(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute mean payee ``prob`` minus mean payer ``prob``, which is positive when money flows to riskier accounts."""
    risks = counterparty_means(
        pairs, scores, out_risk=("prob", "sent"), in_risk=("prob", "received")
    )
    return with_sql_columns(risks, gnn_flow_risk_imbalance="out_risk - in_risk")
