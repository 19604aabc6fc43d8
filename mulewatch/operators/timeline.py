"""Selects the home-bank transfers for the graph and splits them by date into a training period and later days."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mulewatch.functions import clock
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.operators.transfers import normalize
from mulewatch.settings import EXCHANGE_RATES, Settings

log = logging.getLogger(__name__)

HOME_BANK_TYPE = 1


def filter_home_bank_transfers(transactions: DataFrame) -> DataFrame:
    """Keep the transfers between two home-bank accounts, or all transfers if an account-type column is missing."""
    if not {"from_acct_type", "to_acct_type"} <= set(transactions.columns):
        log.warning(
            "the transactions lack an account-type column; keeping all of them in the graph"
        )
        return transactions
    return transactions.filter(
        f"from_acct_type = {HOME_BANK_TYPE} AND to_acct_type = {HOME_BANK_TYPE}"
    )


@dataclass(frozen=True)
class TimeSplit:
    """The date range of the home-bank transfers and the fraction of it used for training.

    ``first_day`` and ``last_day`` are None if no transfer has a date.
    """

    first_day: int | None
    last_day: int | None
    ratio: float

    @classmethod
    def of(
        cls, transactions: DataFrame, ratio: float = Settings.split_ratio
    ) -> TimeSplit:
        return cls(
            *filter_home_bank_transfers(transactions)
            .selectExpr("min(txn_date)", "max(txn_date)")
            .first(),
            ratio,
        )

    @property
    def split_day(self) -> float | None:
        """The last training day, unrounded."""
        return (
            None
            if self.first_day is None
            else self.first_day + self.ratio * (self.last_day - self.first_day)
        )

    @property
    def in_train(self) -> str:
        """SQL predicate for the training period. It compares integers to allow predicate pushdown."""
        return (
            f"txn_date IS NOT NULL AND txn_date <= floor({double(self.split_day or 0)})"
        )


def prepare_graph_transfers(
    transactions: DataFrame,
    split: TimeSplit,
    rates: Mapping[str, float] = EXCHANGE_RATES,
) -> DataFrame:
    """Normalise home-bank transfers and add timestamps. Unlike in ``prepare_transfers``, unparseable times stay null."""
    elapsed_seconds = f"(bigint(txn_date) - ({split.first_day or 0})) * {clock.SECONDS_PER_DAY} + second_of_day"
    timestamped = with_sql_columns(
        normalize(filter_home_bank_transfers(transactions), rates),
        epoch_seconds=f"{clock.ANCHOR_EPOCH_SECONDS} + {elapsed_seconds}",
    )
    return timestamped.selectExpr(
        "txn_id",
        "from_acct",
        "to_acct",
        "currency",
        "channel",
        "amount_twd",
        "txn_date",
        "epoch_seconds",
        f"{clock.epoch_to_timestamp_ntz('epoch_seconds')} AS event_time",
        f"{clock.iso_week('epoch_seconds')} AS iso_week",
        f"{split.in_train} AS in_train",
    )


def build_split_report(transactions: DataFrame, split: TimeSplit) -> DataFrame:
    """Return one row with the split day, the cutoff (the latest training timestamp) and each split's row count."""
    summary = aggregate(
        prepare_graph_transfers(transactions, split),
        [],
        same_bank_rows="count(*)",
        first_day="min(txn_date)",
        last_day="max(txn_date)",
        split_day=double(split.split_day),
        cutoff="max(event_time) FILTER (WHERE in_train)",
        train_rows="count_if(in_train)",
        later_rows="count(txn_date) FILTER (WHERE NOT in_train)",
        undated_rows="count_if(txn_date IS NULL)",
    )
    return summary.select(
        transactions.selectExpr("count(*)").scalar().alias("all_rows"), "*"
    )
