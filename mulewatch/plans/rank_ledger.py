"""A persistent graph and its PageRank scores, updated incrementally from batches of transfers."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.frames import aggregate, with_sql_columns, create_local_df
from mulewatch.operators.accounts import get_transfer_endpoints
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.operators.pagerank import (
    MAX_PUSH_ROUNDS,
    local_push_pagerank,
    pushed_pagerank,
)
from mulewatch.operators.transfers import PAIR_KEYS
from mulewatch.sources.batch_table import BatchTable
from mulewatch.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

RANKS_SCHEMA = "load_no int, acct string, is_new boolean, out_degree bigint, mass double, residual double, pagerank double"


def _accounts(
    previous_ranks: DataFrame, incoming_pairs: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Return the state of each previously ranked or incoming account, with out-degrees updated for ``new_pairs``."""
    combined_df = previous_ranks.select("acct", "out_degree", "mass", "residual")
    for df in (
        new_pairs.selectExpr("from_acct AS acct", "to_acct AS payee"),
        get_transfer_endpoints(incoming_pairs).select("acct"),
    ):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return aggregate(
        combined_df,
        ["acct"],
        is_new="count(mass) = 0",
        new_payees="count(payee)",
        out_degree="coalesce(max(out_degree), 0) + count(payee)",
        mass="coalesce(max(mass), 0)",
        residual="coalesce(max(residual), 1)",
    )


class RankLedger:
    """Store the distinct sender-receiver pairs and every account's PageRank after each batch. Single writer only.

    Individual transfers are not stored. Each update starts from the stored masses and residuals and propagates only the
    changes caused by new pairs. Pairs are bucketed by sender, so a local update reads only the edges it traverses.
    Every update converges to the same guaranteed tolerance, so errors do not accumulate across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tolerance: float = 1e-3,
        max_rounds: int = MAX_PUSH_ROUNDS,
    ) -> None:
        self._spark = spark
        self._limits = {"tolerance": tolerance, "max_rounds": max_rounds}
        self._pairs = BatchTable(
            spark,
            f"{base_dir}/payees",
            "from_acct string, to_acct string",
            bucket_by=PAIR_KEYS[:1],
        )
        self._ranks = BatchTable(
            spark, f"{base_dir}/ranks", RANKS_SCHEMA, period="load_no"
        )

    def history(self) -> DataFrame:
        """Return ``(load_no, acct, is_new, pagerank)`` for every batch and every account known as of that batch."""
        return self._ranks.read().drop("out_degree", "mass", "residual")

    def after(self, load_no: int) -> DataFrame:
        """Return the ``RANKS_SCHEMA`` snapshot written by batch ``load_no``."""
        return self._ranks.read(
            like=create_local_df(self._spark, [{"load_no": load_no}], "load_no int")
        )

    def add(self, transfers: DataFrame, load_no: int) -> None:
        """Ingest one batch of normalised transfers. Batches are numbered from 0, and replaying one is a no-op.

        Writing the ranks commits the batch. If the job stops or fails to converge before that, the graph and ranks
        remain as of the previous batch.
        """
        next_load_no = self._ranks.next_batch()
        if load_no > next_load_no:
            raise ValueError(f"load {load_no} cannot come before load {next_load_no}")
        if load_no < next_load_no:
            log.info("load %d is already ranked", load_no)
            return
        with scratch_scope(self._spark):
            incoming_pairs = materialize(transfers.select(*PAIR_KEYS).distinct())
            existing_pairs = self._pairs.read(before=load_no, like=incoming_pairs)
            new_pairs = self._pairs.write(
                incoming_pairs.dropna().join(existing_pairs, list(PAIR_KEYS), "anti"),
                load_no,
            )
            accounts = materialize(
                _accounts(self.after(load_no - 1), incoming_pairs, new_pairs)
            )
            self._ranks.write(
                with_sql_columns(
                    self._ranked(accounts, new_pairs, load_no), load_no=str(load_no)
                ),
                load_no,
            )

    def _ranked(
        self, accounts: DataFrame, new_pairs: DataFrame, load_no: int
    ) -> DataFrame:
        read_pairs = partial(self._pairs.read, load_no + 1)
        if local_ranks := local_push_pagerank(
            new_pairs, accounts, read_pairs, **self._limits
        ):
            return local_ranks
        id_encoder = AccountIdEncoder(accounts)
        pairs = id_encoder.encode(read_pairs(), *PAIR_KEYS)
        return id_encoder.decode(
            pushed_pagerank(pairs, id_encoder.encode(accounts, "acct"), **self._limits)
        )
