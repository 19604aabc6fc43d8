"""Normalises raw transactions into transfers and derives the account legs and pair totals that all features use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.functions import clock
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double, finite_or_null, total
from mulewatch.functions.text import quote_identifier, trim_to_null
from mulewatch.settings import EXCHANGE_RATES, HOME_CURRENCY

DIRECTIONS = ("sent", "received")
PAIR_KEYS = ("from_acct", "to_acct")

TRANSFER_SCHEMA = (
    "txn_id bigint, from_acct string, to_acct string, currency string, channel string, amount_twd double, "
    "txn_date int, time_text string, second_of_day int, hour int, total_seconds bigint, week int"
)

_PAIR_AGGREGATES = {
    "transfer_count": "count(*)",
    "amount_count": "count(amount_twd)",
    "amount_sum": total("amount_twd"),
    "first_day": "min(txn_date)",
    "last_day": "max(txn_date)",
}


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim whitespace from every string column; blank values become null."""
    return with_sql_columns(
        df,
        **{
            name: trim_to_null(quote_identifier(name))
            for name, data_type in df.dtypes
            if data_type == "string"
        },
    )


def _lookup_exchange_rate(currency_col: str, rates: Mapping[str, float]) -> Column:
    if not rates:
        return F.lit(1.0)
    rate_map = F.map_from_arrays(
        F.lit(list(rates)), F.expr(f"array({', '.join(map(double, rates.values()))})")
    )
    return F.coalesce(F.try_element_at(rate_map, F.col(currency_col)), F.lit(1.0))


def normalize(
    transactions: DataFrame, rates: Mapping[str, float] = EXCHANGE_RATES
) -> DataFrame:
    """Trim strings, convert the amount to TWD (rate 1 for an unknown currency) and parse the time of day."""
    cleaned = with_sql_columns(
        transactions,
        from_acct=trim_to_null("from_acct"),
        to_acct=trim_to_null("to_acct"),
        currency=trim_to_null("currency_type"),
        channel=trim_to_null("channel_type"),
        time_text=clock.normalize_time("txn_time"),
        second_of_day=clock.second_of_day("txn_time"),
        hour=clock.extract_hour("txn_time"),
    )
    return cleaned.withColumn(
        "amount_twd",
        F.expr(finite_or_null("txn_amt")) * _lookup_exchange_rate("currency", rates),
    )


def prepare_transfers(
    transactions: DataFrame, rates: Mapping[str, float] = EXCHANGE_RATES
) -> DataFrame:
    """Return one normalised row per transaction, for batch or streaming input.

    An unparseable time is treated as midnight in ``total_seconds``.
    """
    return normalize(transactions, rates).selectExpr(
        "txn_id",
        "from_acct",
        "to_acct",
        f"coalesce(currency, '{HOME_CURRENCY}') AS currency",
        "channel",
        "amount_twd",
        "txn_date",
        "time_text",
        "second_of_day",
        "hour",
        f"bigint(txn_date) * {clock.SECONDS_PER_DAY} + coalesce(second_of_day, 0) AS total_seconds",
        f"{clock.week_number('txn_date')} AS week",
    )


def explode_account_legs(transfers: DataFrame) -> DataFrame:
    """Explode each row into one ``(direction, acct, peer)`` leg per non-null account. A self-transfer has two legs."""
    legs_expr = "stack(2, 'sent', from_acct, to_acct, 'received', to_acct, from_acct) AS (direction, acct, peer)"
    return (
        transfers.selectExpr("*", legs_expr).drop(*PAIR_KEYS).filter("acct IS NOT NULL")
    )


def pair_totals(transfers: DataFrame) -> DataFrame:
    """Aggregate by sender and receiver, as the basis of all network features. Pairs with a null account are kept."""
    return aggregate(transfers, PAIR_KEYS, **_PAIR_AGGREGATES)


def leg_totals(legs: DataFrame) -> DataFrame:
    """Aggregate legs by account, direction and peer.

    Equivalent to ``explode_account_legs`` on ``pair_totals``, but needs no shuffle if ``legs`` is partitioned by account.
    """
    return aggregate(legs, ["acct", "direction", "peer"], **_PAIR_AGGREGATES)


def expand_direction_exprs(templates: Mapping[str, str]) -> dict[str, str]:
    """Expand SQL templates for both directions: ``{d}`` becomes the direction and ``{on_side}`` a predicate for it."""
    return {
        name.format(d=direction): sql.format(
            d=direction, on_side=f"direction = '{direction}'"
        )
        for direction in DIRECTIONS
        for name, sql in templates.items()
    }


def expand_direction_names(*names: str) -> list[str]:
    """Expand ``{d}`` in column names, returning all ``sent`` names followed by all ``received`` names."""
    return [name.format(d=direction) for direction in DIRECTIONS for name in names]
