"""Numeric surrogate IDs for long string account keys, for jobs that shuffle and sort them repeatedly."""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import collect_bounded, with_sql_columns
from mulewatch.operators.skew import bloom_prefilter
from mulewatch.sources.scratch import materialize

# About 1,000 colliding keys are expected among 100 billion accounts.
MAX_COLLISIONS = 100_000


class AccountIdEncoder:
    """Maps account keys one-to-one to numeric IDs. Encoding needs no join, so it is unaffected by skew.

    An account's ID is a hash of its key. The rare keys with a hash collision are detected once and get negative IDs.
    """

    def __init__(self, accounts: DataFrame, bits: int = 63) -> None:
        self._accounts = materialize(accounts.select("acct"))
        self._bits = bits
        hash_counts = with_sql_columns(
            self._accounts, sharers=f"count(*) OVER (PARTITION BY {self._hash('acct')})"
        )
        colliding = collect_bounded(
            hash_counts.filter("sharers > 1"),
            MAX_COLLISIONS,
            "accounts with equal hashes",
        )
        self._colliding = sorted(row.acct for row in colliding)

    @property
    def accounts(self) -> DataFrame:
        """The materialized keys of the accounts known to this encoder."""
        return self._accounts

    def among(self, df: DataFrame) -> AccountIdEncoder:
        """Return an encoder with the same IDs, restricted to the accounts in ``df``. Decoding drops all others."""
        keys = materialize(df.select(F.col("acct").cast(self._accounts.dtypes[0][1])))
        encoder = copy(self)
        encoder._accounts = materialize(
            bloom_prefilter(self._accounts, keys, "acct").join(
                keys, "acct", "left_semi"
            )
        )
        return encoder

    def _hash(self, column: str) -> str:
        return f"IF({column} IS NULL, NULL, shiftrightunsigned(xxhash64({column}), {64 - self._bits}))"

    def _number(self, column: str) -> Column:
        hashed = F.expr(self._hash(column))
        key = F.col(column)
        if not self._colliding:
            return hashed
        return F.when(
            key.isin(self._colliding), -F.array_position(F.lit(self._colliding), key)
        ).otherwise(hashed)

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the account keys in ``columns`` with their IDs. Each key must be null or known to this encoder."""
        return df.withColumns({column: self._number(column) for column in columns})

    def encode_known(self, df: DataFrame) -> DataFrame:
        """Encode ``acct``, dropping unknown accounts because their hashes were never checked for collisions."""
        return self.encode(df.join(self._accounts, "acct", "left_semi"), "acct")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the IDs in ``acct`` with the original account keys."""
        id_lookup = self._accounts.withColumn("_number", self._number("acct"))
        return id_lookup.join(df.withColumnRenamed("acct", "_number"), "_number").drop(
            "_number"
        )
