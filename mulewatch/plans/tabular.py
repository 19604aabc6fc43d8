"""Compute the 54 behavioural, network and anomaly features of every account from all transfers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import with_sql_columns, union_all
from mulewatch.models.isolation import IsolationForest, select_forest_candidates
from mulewatch.operators import activity, counterparties, flows
from mulewatch.operators.accounts import (
    get_all_accounts,
    get_alerted_accounts,
    assemble_features,
)
from mulewatch.operators.counterparties import EXPOSURE_COLUMNS
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.operators.pagerank import pagerank
from mulewatch.operators.skew import KeyPartition, bloom_prefilter, parts_by_key
from mulewatch.operators.transfers import PAIR_KEYS, explode_account_legs, leg_totals
from mulewatch.settings import SEED
from mulewatch.sources.scratch import materialize, materialized
from mulewatch.sources.tables import SchemaError

ANOMALY_SCORE = "iforest_anomaly_score"

# Feature columns of the training table, in order.
ACCOUNT_FEATURES = (
    "sent_count",
    "sent_sum",
    "sent_std",
    "sent_max",
    "sent_median",
    "out_degree",
    "received_count",
    "received_sum",
    "received_std",
    "received_max",
    "received_median",
    "in_degree",
    "net_flow",
    "sent_concentration_ratio",
    "received_concentration_ratio",
    "pagerank",
    "time_since_first_tx_days",
    "sent_period_midnight_ratio",
    "received_period_midnight_ratio",
    "sent_is_large_amt_ratio",
    "received_is_large_amt_ratio",
    "avg_fund_holding_time_minutes",
    "turnover_to_balance_ratio",
    "max_tx_per_day",
    "max_tx_per_hour",
    "freq_burst_ratio",
    ANOMALY_SCORE,
    "final_7d_sent_sum",
    "final_7d_received_sum",
    "final_7d_sent_count",
    "final_7d_received_count",
    "final_7d_amount_sum",
    "final_7d_tx_count",
    "final_7d_unique_counterparties",
    "final_7d_amount_acceleration",
    "final_7d_received_sum_ratio",
    "final_7d_received_count_ratio",
    "sent_dispersion_ratio",
    "received_dispersion_ratio",
    *EXPOSURE_COLUMNS,
    "to_counterparty_avg_out_degree",
    "to_counterparty_avg_pagerank",
    "from_counterparty_avg_pagerank",
    "weekly_sent_sum_mean",
    "weekly_sent_sum_std",
    "weekly_sent_sum_max",
    "weekly_sent_burst_ratio",
    "weekly_received_sum_mean",
    "weekly_received_sum_std",
    "weekly_received_sum_max",
    "weekly_received_burst_ratio",
    "lifecycle_sent_sum_ratio_last_half",
    "lifecycle_received_sum_ratio_last_half",
)

# Deterministic features, which involve no random sampling.
BASE_FEATURES = tuple(name for name in ACCOUNT_FEATURES if name != ANOMALY_SCORE)

# Features that depend on every transfer in the graph.
GRAPH_WIDE_FEATURES = frozenset(
    {ANOMALY_SCORE, *(name for name in ACCOUNT_FEATURES if "pagerank" in name)}
)

# Input columns of the isolation forest.
ANOMALY_INPUTS = (
    "sent_sum",
    "sent_count",
    "received_sum",
    "received_count",
    "in_degree",
    "out_degree",
    "pagerank",
    "net_flow",
)

COUNTERPARTY_MEANS = {
    "to_counterparty_avg_out_degree": ("out_degree", "sent"),
    "to_counterparty_avg_pagerank": ("pagerank", "sent"),
    "from_counterparty_avg_pagerank": ("pagerank", "received"),
}

# Features that need only a transfer's endpoints and amount, and placeholders for the columns they do not use.
_TIME_INDEPENDENT_FEATURES = frozenset(
    {*ANOMALY_INPUTS, ANOMALY_SCORE, *COUNTERPARTY_MEANS}
)
_TIME_COLUMN_PLACEHOLDERS = {
    "txn_id": "0L",
    "txn_date": "int(NULL)",
    "hour": "int(NULL)",
    "total_seconds": "bigint(NULL)",
}


class GlobalAggregates(NamedTuple):
    """Bank-wide aggregates needed for the features that depend on other accounts' transfers.

    ``partners`` holds each sender's ``out_degree`` and, for ``GRAPH_WIDE_FEATURES``, each account's ``pagerank``.
    """

    end_day: int
    large_limit: float | None
    partners: DataFrame


def _join_feature_blocks(
    blocks: Sequence[DataFrame], required_cols: set[str]
) -> DataFrame:
    """Join feature blocks and select the required columns. The first block must contain every account."""
    required_blocks = [
        block for block in blocks[1:] if required_cols.intersection(block.columns)
    ]
    columns = [
        name
        for block in (blocks[0], *required_blocks)
        for name in block.columns
        if name in required_cols
    ]
    return assemble_features(blocks[0], required_blocks, columns)


def _compute_amount_features(
    parts: Sequence[KeyPartition],
    transfers: DataFrame,
    get_large_threshold: Callable[[], float | None],
    alerted: DataFrame | None,
    end_day: int,
    required_cols: set[str],
) -> DataFrame:
    large_threshold, exposure = (
        get_large_threshold()
        if any("is_large_amt" in name for name in required_cols)
        else None
    ), []
    if required_cols.intersection(EXPOSURE_COLUMNS):
        senders = materialize(alerted.select("acct"))
        exposure = [
            counterparties.alert_exposure(
                bloom_prefilter(transfers, senders, "from_acct"), senders
            )
        ]

    def compute_partition(legs: DataFrame, sample: DataFrame) -> DataFrame:
        blocks = [activity.with_age(flows.flow_profile(legs, large_threshold), end_day)]
        if any(name.endswith("_median") for name in required_cols):
            blocks.append(flows.amount_medians(legs, sample))
        return _join_feature_blocks(blocks + exposure, required_cols)

    return union_all(materialize(compute_partition(*part)) for part in parts)


def _compute_time_features(
    parts: Sequence[KeyPartition], end_day: int, required_cols: set[str]
) -> DataFrame:
    def compute_partition(legs: DataFrame, sample: DataFrame) -> DataFrame:
        blocks = [activity.daily_profile(legs, end_day)]
        if "avg_fund_holding_time_minutes" in required_cols:
            blocks.append(activity.holding_time(legs, sample))
        return _join_feature_blocks(blocks, required_cols)

    return union_all(materialize(compute_partition(*part)) for part in parts)


def _ranked(
    partners: DataFrame, totals: Sequence[KeyPartition], known: DataFrame | None
) -> DataFrame:
    if known is not None:
        return partners.join(known.select("acct", "pagerank"), "acct")
    sent_legs = union_all(legs for legs, _ in totals).filter("direction = 'sent'")
    return pagerank(
        materialize(sent_legs.selectExpr("acct AS from_acct", "peer AS to_acct")),
        partners,
    )


def _prefilter_partitions(
    parts: Sequence[KeyPartition], target_accounts: DataFrame | None, end: str
) -> Sequence[KeyPartition]:
    """Bloom-filter each partition to ``target_accounts`` on column ``end``. Avoids a shuffle but allows false positives."""
    return (
        parts
        if target_accounts is None
        else [
            KeyPartition(bloom_prefilter(df, target_accounts, end), sample)
            for df, sample in parts
        ]
    )


def _compute_network_features(
    parts: Sequence[KeyPartition],
    own: Sequence[KeyPartition],
    target_accounts: DataFrame | None,
    known: DataFrame | None,
    required_cols: set[str],
) -> DataFrame:
    """Compute degrees and PageRank from all ``parts``, and the rest for ``target_accounts``, whose legs are in ``own``."""
    totals = [KeyPartition(leg_totals(legs), sample) for legs, sample in parts]
    partners = materialize(
        union_all(counterparties.partner_profile(legs) for legs, _ in totals)
    )
    if any("pagerank" in name for name in required_cols):
        partners = _ranked(partners, totals, known)
    blocks = [
        (
            partners
            if target_accounts is None
            else bloom_prefilter(partners, target_accounts, "acct")
        ),
        union_all(
            counterparties.count_recent_counterparties(leg_totals(legs))
            for legs, _ in own
        ),
    ]
    mean_specs = {
        name: spec for name, spec in COUNTERPARTY_MEANS.items() if name in required_cols
    }
    if mean_specs:
        peers = partners if known is None else known
        blocks.append(
            counterparties.counterparty_means(
                _prefilter_partitions(totals, target_accounts, "peer"),
                peers,
                **mean_specs,
            )
        )
    return materialize(_join_feature_blocks(blocks, required_cols))


def _build_anomaly_inputs(
    candidates: DataFrame,
    numbers: AccountIdEncoder,
    amount_df: DataFrame,
    network_df: DataFrame,
) -> DataFrame:
    """Return the features of the bounded sample from ``select_forest_candidates``, keyed by original account ID."""
    id_lookup = F.broadcast(
        numbers.encode(candidates.selectExpr("acct", "acct AS key"), "acct")
    )
    return with_sql_columns(
        amount_df.join(id_lookup, "acct").join(
            network_df.join(id_lookup, "acct", "left_semi"), "acct"
        ),
        acct="key",
    )


@materialized
def account_features(
    transfers: DataFrame,
    alerts: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    seed: int = SEED,
    accounts: DataFrame | None = None,
    bank: GlobalAggregates | None = None,
    forest: IsolationForest | None = None,
) -> DataFrame:
    """Return one feature row per account in the output of ``prepare_transfers``, filling undefined values with 0.

    Without ``alerts``, the two exposure columns are omitted. Passing ``columns`` skips work that only other features
    need, notably PageRank and the isolation forest. Passing ``accounts`` restricts the result to those accounts without
    changing their values, and avoids computing and joining features for the rest. With the global aggregates in
    ``bank``, ``transfers`` only needs to cover those accounts, and features the aggregates cannot support are omitted.
    The anomaly score uses the saved ``forest`` if one is given; otherwise a new forest is fitted.
    """
    excluded_cols = set(EXPOSURE_COLUMNS if alerts is None else ())
    if bank and "pagerank" not in bank.partners.columns:
        excluded_cols |= GRAPH_WIDE_FEATURES
    if bank and forest is None:
        excluded_cols.add(ANOMALY_SCORE)
    available_cols = [name for name in ACCOUNT_FEATURES if name not in excluded_cols]
    columns = available_cols if columns is None else list(columns)
    unknown_cols = [name for name in columns if name not in available_cols]
    if unknown_cols:
        raise SchemaError(f"no such account features: {', '.join(unknown_cols)}")
    required_cols = {*columns, *(ANOMALY_INPUTS if ANOMALY_SCORE in columns else ())}

    id_encoder = AccountIdEncoder(get_all_accounts(transfers))
    projected_df = transfers.select(
        "txn_id", *PAIR_KEYS, "amount_twd", "txn_date", "hour", "total_seconds"
    )
    is_time_independent = required_cols <= _TIME_INDEPENDENT_FEATURES
    encoded_df = materialize(
        id_encoder.encode(
            (
                with_sql_columns(projected_df, **_TIME_COLUMN_PLACEHOLDERS)
                if is_time_independent
                else projected_df
            ),
            *PAIR_KEYS,
        )
    )
    alerted = (
        None
        if alerts is None
        else id_encoder.encode_known(get_alerted_accounts(alerts))
    )
    end_day = bank.end_day if bank else activity.get_last_active_day(encoded_df)
    partners = id_encoder.encode_known(bank.partners) if bank else None

    def get_large_threshold() -> float | None:
        return (
            bank.large_limit
            if bank
            else flows.compute_large_amount_threshold(encoded_df)
        )

    candidates, target_accounts, target_encoder = None, None, id_encoder
    if ANOMALY_SCORE in required_cols and forest is None:
        # A new isolation forest samples from all accounts, even when only a subset is scored.
        num_accounts = id_encoder.accounts.count()
        candidates = select_forest_candidates(
            id_encoder.accounts, num_accounts, seed=seed
        ).select("acct")
    if accounts is not None:
        target_encoder = id_encoder.among(
            accounts
            if candidates is None
            else candidates.union(accounts.select("acct"))
        )
        target_accounts = id_encoder.encode(target_encoder.accounts, "acct")

    with parts_by_key(
        explode_account_legs(encoded_df), "acct", 2 * encoded_df.count()
    ) as parts:
        target_parts = _prefilter_partitions(parts, target_accounts, "acct")
        network_df, amount_df, time_df = run_concurrently(
            transfers.sparkSession,
            lambda: _compute_network_features(
                parts, target_parts, target_accounts, partners, required_cols
            ),
            lambda: _compute_amount_features(
                target_parts,
                encoded_df,
                get_large_threshold,
                alerted,
                end_day,
                required_cols,
            ),
            lambda: (
                None
                if is_time_independent
                else _compute_time_features(target_parts, end_day, required_cols)
            ),
        )
    features = amount_df.join(network_df, "acct")
    features = target_encoder.decode(
        features if is_time_independent else features.join(time_df, "acct", "left")
    )
    if candidates is not None:
        anomaly_inputs = _build_anomaly_inputs(
            candidates, id_encoder, amount_df, network_df
        )
        forest = IsolationForest.fitted(
            anomaly_inputs, ANOMALY_INPUTS, num_accounts, seed=seed
        )
        features = (
            features
            if accounts is None
            else features.join(accounts, "acct", "left_semi")
        )
    if ANOMALY_SCORE in required_cols:
        features = forest.scored(features, undefined=0)
    return features.select("acct", *columns)
