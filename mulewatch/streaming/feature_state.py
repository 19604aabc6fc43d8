"""Streaming state for computing the features of selected accounts without rescanning all transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.models.isolation import IsolationForest
from mulewatch.operators.skew import bloom_prefilter
from mulewatch.operators.transfers import (
    PAIR_KEYS,
    TRANSFER_SCHEMA,
    explode_account_legs,
)
from mulewatch.plans.rank_ledger import RankLedger
from mulewatch.plans.tabular import (
    ANOMALY_SCORE,
    GRAPH_WIDE_FEATURES,
    GlobalAggregates,
    account_features,
)
from mulewatch.sources import files
from mulewatch.sources.batch_table import BatchTable, sums
from mulewatch.sources.scratch import materialize
from mulewatch.streaming.amounts import AmountCounts


def _filter_transfers_by_accounts(
    transfers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Keep transfers sent or received by ``accounts``. Bloom filter false positives do not affect any feature."""
    return bloom_prefilter(transfers, accounts.select("acct"), *PAIR_KEYS)


class _PayeeCounts:
    """Tracks each account's ``out_degree``, storing previously seen sender-payee pairs for deduplication."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._pairs = BatchTable(
            spark,
            f"{folder}/pairs",
            "from_acct string, to_acct string",
            bucket_by=PAIR_KEYS,
        )
        key = ("acct",)
        schema = "acct string, out_degree bigint"
        self._degrees = BatchTable(
            spark, f"{folder}/degrees", schema, key, key, folds=sums("out_degree")
        )

    def add(self, transfers: DataFrame, batch_id: int) -> None:
        pairs = transfers.select(*PAIR_KEYS).dropna()
        known_pairs = with_sql_columns(
            self._pairs.read(before=batch_id, like=pairs), is_known="true"
        )
        distinct_pairs = aggregate(
            known_pairs.unionByName(with_sql_columns(pairs, is_known="false")),
            PAIR_KEYS,
            is_known="max(is_known)",
        )
        new_pairs = self._pairs.write(distinct_pairs.filter("NOT is_known"), batch_id)
        self._degrees.write(
            aggregate(
                new_pairs.selectExpr("from_acct AS acct"),
                ["acct"],
                out_degree="count(*)",
            ),
            batch_id,
        )

    def after(self, batch_id: int) -> DataFrame:
        return self._degrees.read(batch_id + 1)


class FeatureState:
    """Stores the transfers of a fixed set of accounts, along with running bank-wide aggregates.

    The aggregates are the last day, the amount counts, each account's out-degree and, if ``columns`` require it, its
    PageRank. The exception is an anomaly score without a saved ``forest``: the forest is then refitted on all accounts
    each time, so all transfers are stored. A state folder cannot be resumed for different accounts, because it lacks
    their history.
    """

    def __init__(
        self,
        accounts: DataFrame,
        columns: Sequence[str],
        folder: str,
        forest: IsolationForest | None = None,
    ) -> None:
        self._spark = spark = accounts.sparkSession
        self._accounts = accounts
        self._columns = columns
        self._forest = forest
        self._keeps_all = ANOMALY_SCORE in columns and forest is None
        needs_pagerank = not GRAPH_WIDE_FEATURES.isdisjoint(columns)
        self._transfers = BatchTable(spark, f"{folder}/transfers", TRANSFER_SCHEMA)
        self._last_days = BatchTable(spark, f"{folder}/last_days", "last_day int")
        self._partners = (RankLedger if needs_pagerank else _PayeeCounts)(spark, folder)
        self._amounts = AmountCounts(spark, folder)
        accounts_fingerprint = (
            "all"
            if self._keeps_all
            else accounts.selectExpr("bit_xor(xxhash64(acct))").first()[0]
        )
        self._claim(
            f"{folder}/_followed_accounts",
            f"{accounts_fingerprint}, ranks: {needs_pagerank}".encode(),
        )

    def _claim(self, marker_path: str, fingerprint: bytes) -> None:
        if not self._transfers.next_batch():
            files.write_bytes(self._spark, marker_path, fingerprint)
        elif (
            not files.exists(self._spark, marker_path)
            or files.read_bytes(self._spark, marker_path) != fingerprint
        ):
            raise ValueError(
                f"{marker_path}: this state was kept for other accounts or features; start in a new folder"
            )

    def add(self, transfers: DataFrame, batch_id: int) -> None:
        """Ingest one batch of ``prepare_transfers`` output. Idempotent for a given ``batch_id``."""
        if self._keeps_all:
            self._transfers.write(transfers, batch_id)
            return
        transfers = materialize(transfers)
        run_concurrently(
            self._spark,
            lambda: self._transfers.write(
                _filter_transfers_by_accounts(transfers, self._accounts), batch_id
            ),
            lambda: self._last_days.write(
                aggregate(
                    explode_account_legs(transfers), [], last_day="max(txn_date)"
                ),
                batch_id,
            ),
            lambda: self._amounts.add(
                transfers.selectExpr("0 AS txn_date", "amount_twd"), batch_id
            ),
            lambda: self._partners.add(transfers, batch_id),
        )

    def _totals(self, batch_id: int) -> GlobalAggregates:
        end_day = (
            self._last_days.read(batch_id + 1).selectExpr("max(last_day)").first()[0]
            or 0
        )
        needs_limit = any("is_large_amt" in name for name in self._columns)
        upper_limit = (
            self._amounts.limits([0], batch_id).first().upper_limit
            if needs_limit
            else None
        )
        return GlobalAggregates(end_day, upper_limit, self._partners.after(batch_id))

    def features(self, alerts: DataFrame, batch_id: int) -> DataFrame:
        """Return ``account_features`` for the tracked accounts over all transfers up to and including ``batch_id``."""
        feature_kwargs = {
            "accounts": self._accounts,
            "bank": None if self._keeps_all else self._totals(batch_id),
        }
        return account_features(
            self._transfers.read(batch_id + 1),
            alerts,
            self._columns,
            forest=self._forest,
            **feature_kwargs,
        )
