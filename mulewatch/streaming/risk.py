"""Streaming jobs that maintain alert exposure and model scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.models.isolation import IsolationForest
from mulewatch.models.trees import Ensemble, with_probability
from mulewatch.operators.accounts import (
    lookup_account_features,
    get_scoring_accounts,
    clean_account_table,
)
from mulewatch.operators.counterparties import EXPOSURE_COLUMNS
from mulewatch.operators.metrics import apply_threshold
from mulewatch.operators.skew import salted_join
from mulewatch.operators.transfers import PAIR_KEYS, pair_totals, prepare_transfers
from mulewatch.plans.scoring import MANUAL_THRESHOLD
from mulewatch.sources.batch_table import BatchTable, sums
from mulewatch.sources.scratch import materialize
from mulewatch.sources.tables import Inputs
from mulewatch.streaming.feature_state import FeatureState
from mulewatch.streaming.job import StreamJob

PAYMENTS_SCHEMA = (
    "from_acct string, to_acct string, amount_sum double, amount_count bigint"
)
EXPOSURE_SCHEMA = (
    "acct string, received_from_alert_sum double, received_from_alert_count bigint"
)
SCORES_SCHEMA = "acct string, has_transfers boolean, prob double, label int"


def pending_payments(spark: SparkSession, folder: str) -> BatchTable:
    """Return the state table of ``alert_exposure``: payment totals per non-alerted sender and payee."""
    path = f"{folder}/pending_payments"
    merge_exprs = sums("amount_sum", "amount_count")
    return BatchTable(
        spark,
        path,
        PAYMENTS_SCHEMA,
        PAIR_KEYS,
        bucket_by=("from_acct",),
        folds=merge_exprs,
        deletes=True,
    )


def alert_exposure(
    transactions: DataFrame, alerts: DataFrame, rates: Mapping[str, float], folder: str
) -> StreamJob:
    """Maintain the amount each account received from alerted accounts, with both transfers and alerts as streams.

    Alerts apply retroactively. A stream-stream join would keep every past transfer in the state of its sender's
    partition, so transfers are instead buffered as pair totals in a table bucketed by sender. A payment is counted in
    the first batch in which both it and its sender's alert are known. It is buffered only if the alert has not arrived
    yet, and is deleted once counted. Each batch looks up only its own senders and appends increments without reading
    the current totals.
    """
    spark = transactions.sparkSession
    pending = pending_payments(spark, folder)
    alerted_senders = BatchTable(
        spark, f"{folder}/alerted_senders", "from_acct string", bucket_by=("from_acct",)
    )
    key = ("acct",)
    table = BatchTable(
        spark,
        f"{folder}/exposure",
        EXPOSURE_SCHEMA,
        key,
        bucket_by=key,
        folds=sums(*EXPOSURE_COLUMNS),
    )
    transfers = (
        prepare_transfers(transactions, rates)
        .select(*PAIR_KEYS, "amount_twd", "txn_date")
        .dropna(subset=PAIR_KEYS)
    )
    events = transfers.unionByName(
        clean_account_table(alerts).select("acct"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments = materialize(
            pair_totals(batch_df.filter("acct IS NULL")).select(*pending.columns)
        )
        batch_alerts = batch_df.selectExpr("acct AS from_acct").dropna().distinct()
        known_alerts = alerted_senders.read(
            before=batch_id, like=payments.select("from_acct").union(batch_alerts)
        )
        new_alerts = alerted_senders.write(
            batch_alerts.join(known_alerts, "from_acct", "anti"), batch_id
        )
        flagged_payments = salted_join(
            payments,
            with_sql_columns(known_alerts.union(new_alerts), alerted="true"),
            "from_acct",
            "to_acct",
            "left",
        )
        pending.write(
            flagged_payments.filter("alerted IS NULL"), batch_id, deleted=new_alerts
        )
        buffered_payments = materialize(pending.read(before=batch_id, like=new_alerts))
        backfilled_payments = salted_join(
            buffered_payments, new_alerts, "from_acct", "to_acct"
        )
        alerted_payments = (
            flagged_payments.filter("alerted")
            .drop("alerted")
            .unionByName(backfilled_payments)
        )
        increments = aggregate(
            alerted_payments.withColumnRenamed("to_acct", "acct"),
            ["acct"],
            received_from_alert_sum="sum(amount_sum)",
            received_from_alert_count="sum(amount_count)",
        )
        table.write(increments, batch_id)

    return StreamJob.per_batch(events, folder, process_batch, table)


def rescored_accounts(
    inputs: Inputs,
    trees: DataFrame,
    folder: str,
    threshold: float = MANUAL_THRESHOLD,
    forest: IsolationForest | None = None,
) -> StreamJob:
    """Rescore the accounts in the scoring list with the saved models. Only ``inputs.transactions`` is a stream.

    Any transfer can change any account's features through the outlier limit, the last day and the payees' degrees. Each
    batch therefore updates these aggregates, scores all listed accounts from their own transfers, and upserts the
    scores that changed. For models that use the anomaly score, pass the ``forest`` they were trained with.
    """
    ensemble = Ensemble.from_table(trees)
    scoring_accounts = get_scoring_accounts(inputs.scoring_list)
    state = FeatureState(scoring_accounts, ensemble.features, folder, forest)
    table = BatchTable(trees.sparkSession, f"{folder}/scores", SCORES_SCHEMA, ("acct",))

    def process_batch(transfers: DataFrame, batch_id: int) -> None:
        state.add(transfers, batch_id)
        features = lookup_account_features(
            scoring_accounts, state.features(inputs.alerts, batch_id)
        )
        scores = apply_threshold(
            with_probability(features, ensemble), threshold
        ).select(*table.columns)
        table.write(
            scores.join(table.read(before=batch_id), table.columns, "anti"), batch_id
        )

    return StreamJob.per_batch(
        prepare_transfers(inputs.transactions, inputs.rates),
        folder,
        process_batch,
        table,
    )
