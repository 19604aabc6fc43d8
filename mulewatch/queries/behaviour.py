"""Per-account feature queries over all transfers, by feature group and as the full feature table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import with_sql_columns
from mulewatch.models.isolation import with_isolation_score
from mulewatch.operators import accounts, activity, counterparties, flows, sketches
from mulewatch.operators import pagerank as ranking
from mulewatch.operators.accounts import (
    get_all_accounts,
    get_alerted_accounts,
    assemble_features,
    with_label,
)
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.operators.skew import top_k_with_rank
from mulewatch.operators.transfers import (
    PAIR_KEYS,
    explode_account_legs,
    expand_direction_names,
    pair_totals,
    prepare_transfers,
)
from mulewatch.plans import anomaly, tabular
from mulewatch.settings import Settings
from mulewatch.sources.scratch import materialize, materialized, new_scratch_path
from mulewatch.sources.tables import Tables

NUM_TOP_RECEIVERS = 100


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return prepare_transfers(tables.transactions, tables.rates)


def _load_transfers_without_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transfers without the exchange rate table, for features that do not depend on amounts."""
    return with_sql_columns(
        prepare_transfers(Tables(spark, data_dir).transactions, {}),
        amount_twd="double(NULL)",
    )


def _build_daily_profile(transfers: DataFrame) -> DataFrame:
    return activity.daily_profile(
        explode_account_legs(transfers), activity.get_last_active_day(transfers)
    )


def _ranked(transfers: DataFrame) -> tuple[AccountIdEncoder, DataFrame, DataFrame]:
    """Return the account ID encoder, the pair counts, and per-account degrees and PageRank, keyed by encoded ID."""
    raw_pairs = with_sql_columns(
        materialize(pair_totals(transfers).select(*PAIR_KEYS, "transfer_count")),
        amount_sum="0D",
    )
    degrees = materialize(
        counterparties.partner_profile(raw_pairs).select(
            "acct", "out_degree", "in_degree"
        )
    )
    id_encoder = AccountIdEncoder(degrees)
    encoded_pairs = id_encoder.encode(raw_pairs, *PAIR_KEYS)
    return (
        id_encoder,
        encoded_pairs,
        ranking.pagerank(encoded_pairs, id_encoder.encode(degrees, "acct")),
    )


def flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, standard deviation, max and exact median of each account's sent and received amounts."""
    legs = explode_account_legs(_transfers(spark, data_dir))
    stat_columns = expand_direction_names(
        "{d}_count", "{d}_sum", "{d}_std", "{d}_max", "{d}_median"
    )
    columns = [
        *stat_columns,
        "net_flow",
        *expand_direction_names("{d}_dispersion_ratio"),
    ]
    return assemble_features(
        flows.flow_profile(legs), [flows.amount_medians(legs)], columns
    )


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct payees (out-degree) and payers (in-degree)."""
    pairs = pair_totals(_load_transfers_without_rates(spark, data_dir))
    return counterparties.partner_profile(pairs).select(
        "acct", "out_degree", "in_degree"
    )


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest counterparty's share of each account's sent and received amounts."""
    profile = counterparties.partner_profile(pair_totals(_transfers(spark, data_dir)))
    return assemble_features(
        profile, [], expand_direction_names("{d}_concentration_ratio")
    )


def account_age_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's age in days and its average daily turnover over that period."""
    transfers = _transfers(spark, data_dir)
    profile = activity.with_age(
        flows.flow_profile(explode_account_legs(transfers)),
        activity.get_last_active_day(transfers),
    )
    return assemble_features(
        profile, [], ["time_since_first_tx_days", "turnover_to_balance_ratio"]
    )


def night_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's transfers made between 00:00 and 06:00."""
    profile = flows.flow_profile(
        explode_account_legs(_load_transfers_without_rates(spark, data_dir))
    )
    return profile.select("acct", *expand_direction_names("{d}_period_midnight_ratio"))


def flag_large_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers whose amount exceeds the global outlier threshold."""
    transfers = _transfers(spark, data_dir).select("txn_id", "amount_twd")
    return flows.flag_large_amounts(
        transfers, flows.compute_large_amount_threshold(transfers)
    )


def large_amount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's transfers that exceed the outlier threshold."""
    transfers = _transfers(spark, data_dir)
    profile = flows.flow_profile(
        explode_account_legs(transfers), flows.compute_large_amount_threshold(transfers)
    )
    return profile.select("acct", *expand_direction_names("{d}_is_large_amt_ratio"))


def peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's peak daily and hourly transfer counts and its peak-to-average daily ratio."""
    return assemble_features(
        _build_daily_profile(_load_transfers_without_rates(spark, data_dir)),
        [],
        ["max_tx_per_day", "max_tx_per_hour", "freq_burst_ratio"],
    )


def weekly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, max and peak-to-mean ratio of each account's weekly totals."""
    weekly_stats = activity.weekly_volatility(
        explode_account_legs(_transfers(spark, data_dir))
    )
    return assemble_features(
        weekly_stats, [], accounts.get_feature_columns(weekly_stats)
    )


def holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's fund holding time as the median gap between its consecutive transfers."""
    gaps = activity.holding_time(
        explode_account_legs(_load_transfers_without_rates(spark, data_dir))
    )
    return assemble_features(gaps, [], ["gap_count", "avg_fund_holding_time_minutes"])


def final_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, counterparties, acceleration and inflow share for the 7 days ending on each account's last active day."""
    transfers = _transfers(spark, data_dir)
    columns = [
        name for name in tabular.ACCOUNT_FEATURES if name.startswith("final_7d_")
    ]
    return assemble_features(
        _build_daily_profile(transfers),
        [counterparties.count_recent_counterparties(pair_totals(transfers))],
        columns,
    )


def lifecycle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's sent and received amounts in the second half of its active period."""
    return assemble_features(
        _build_daily_profile(_transfers(spark, data_dir)),
        [],
        expand_direction_names("lifecycle_{d}_sum_ratio_last_half"),
    )


def alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts each account received from alerted accounts."""
    transfers = _transfers(spark, data_dir)
    exposure = counterparties.alert_exposure(
        transfers, get_alerted_accounts(Tables(spark, data_dir).alerts)
    )
    return assemble_features(
        get_all_accounts(transfers), [exposure], counterparties.EXPOSURE_COLUMNS
    )


@materialized
def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank on the directed payer-to-payee graph."""
    id_encoder, _, ranks = _ranked(_load_transfers_without_rates(spark, data_dir))
    return id_encoder.decode(ranks.select("acct", "pagerank"))


@materialized
def counterparty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean out-degree and PageRank of each account's payees, and the mean PageRank of its payers."""
    id_encoder, pairs, ranks = _ranked(_load_transfers_without_rates(spark, data_dir))
    means = counterparties.counterparty_means(
        pairs, ranks, **tabular.COUNTERPARTY_MEANS
    )
    return id_encoder.decode(
        assemble_features(ranks, [means], list(tabular.COUNTERPARTY_MEANS))
    )


def top_net_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top accounts by net inflow, with the amount each received from alerted accounts."""
    transfers = _transfers(spark, data_dir)
    alerted_accounts = get_alerted_accounts(Tables(spark, data_dir).alerts)
    totals = assemble_features(
        flows.flow_profile(explode_account_legs(transfers)),
        [],
        ["net_flow", "received_sum", "sent_sum"],
    )
    top_receivers = materialize(
        top_k_with_rank(totals, ["-net_flow", "acct"], NUM_TOP_RECEIVERS)
    )
    incoming = transfers.join(
        F.broadcast(top_receivers.selectExpr("acct AS to_acct")), "to_acct", "left_semi"
    )
    payer_features = [
        counterparties.partner_profile(pair_totals(incoming)),
        counterparties.alert_exposure(incoming, alerted_accounts),
    ]
    columns = [
        "rank",
        "net_flow",
        "received_sum",
        "sent_sum",
        "in_degree",
        "received_from_alert_sum",
    ]
    return with_sql_columns(
        with_label(
            assemble_features(top_receivers, payer_features, columns), alerted_accounts
        ),
        alerted="label = 1",
    ).drop("label")


@materialized
def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's flow and network features with an isolation forest; lower is more anomalous."""
    transfers = _transfers(spark, data_dir)
    id_encoder, _, ranks = _ranked(transfers)
    profile = flows.flow_profile(
        explode_account_legs(id_encoder.encode(transfers, *PAIR_KEYS))
    )
    features = materialize(assemble_features(profile, [ranks], tabular.ANOMALY_INPUTS))
    return id_encoder.decode(
        with_isolation_score(features, tabular.ANOMALY_INPUTS).select(
            "acct", tabular.ANOMALY_SCORE
        )
    )


def saved_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute per-account anomaly score changes using one saved isolation forest fitted on data up to the split day."""
    tables = Tables(spark, data_dir)
    settings_with_rates = replace(settings, exchange_rates=tables.rates)
    return anomaly.anomaly_changes(
        tables.transactions, output_dir or new_scratch_path(spark), settings_with_rates
    )


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 54 behavioural, network and anomaly features for every account."""
    return tabular.account_features(
        _transfers(spark, data_dir), Tables(spark, data_dir).alerts
    )


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every row of the scoring list to its account's features, in training column order."""
    tables = Tables(spark, data_dir)
    scoring_accounts = accounts.get_scoring_accounts(tables.scoring_list)
    features = tabular.account_features(
        _transfers(spark, data_dir), tables.alerts, accounts=scoring_accounts
    )
    return accounts.build_scoring_frame(tables.scoring_list, features)


def approx_large_amount_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all amounts and the outlier threshold derived from them."""
    return sketches.approx_large_amount_limit(_transfers(spark, data_dir))


def approx_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of each account's payees and payers."""
    return sketches.approx_degrees(
        explode_account_legs(
            _load_transfers_without_rates(spark, data_dir).select(*PAIR_KEYS)
        )
    )


def approx_amount_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of each account's sent and received amounts."""
    return sketches.approx_amount_medians(
        explode_account_legs(_transfers(spark, data_dir))
    )
