"""Persistent sender-receiver aggregates, updated incrementally from batches of transfers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.operators.transfers import PAIR_KEYS, pair_totals, prepare_transfers
from mulewatch.sources.batch_table import BatchTable, sums
from mulewatch.sources.scratch import materialize, scratch_scope

TOTALS_SCHEMA = (
    "from_acct string, to_acct string, transfer_count bigint, amount_count bigint, amount_sum double, "
    "first_day int, last_day int"
)
_MERGE_AGGREGATES = sums("transfer_count", "amount_count", "amount_sum") | {
    "first_day": "min(first_day)",
    "last_day": "max(last_day)",
}


class PairLedger:
    """Pair totals that count each ``txn_id`` exactly once across replayed or overlapping batches. Single writer only."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._totals = BatchTable(
            spark,
            f"{base_dir}/pair_totals",
            TOTALS_SCHEMA,
            PAIR_KEYS,
            bucket_by=PAIR_KEYS,
            folds=_MERGE_AGGREGATES,
        )
        self._counted = BatchTable(
            spark, f"{base_dir}/counted_transfers", "txn_id bigint"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def merge(self, transactions: DataFrame, rates: Mapping[str, float]) -> None:
        """Append one batch as deltas, without reading the stored totals.

        Writing the totals commits the batch. If the job fails before that, the table is unchanged, and the next batch
        reuses the batch number and overwrites the transaction IDs recorded by the failed attempt.
        """
        batch_id = self._totals.next_batch()
        min_id, max_id = transactions.selectExpr("min(txn_id)", "max(txn_id)").first()
        processed_ids = self._counted.read(before=batch_id).filter(
            F.col("txn_id").between(min_id, max_id)
        )
        transfers = prepare_transfers(transactions, rates).dropna(subset=PAIR_KEYS)
        with scratch_scope(transactions.sparkSession):
            incoming_transfers = transfers.select(
                "txn_id", *PAIR_KEYS, "amount_twd", "txn_date"
            )
            new_transfers = materialize(
                incoming_transfers.join(processed_ids, "txn_id", "anti")
            )
            if new_transfers.isEmpty():
                return
            self._counted.write(new_transfers, batch_id)
            self._totals.write(pair_totals(new_transfers), batch_id)
