"""Account lists, labels and the joins that assemble feature blocks.

A *block* is a table with at most one row per ``acct``, so joins between blocks are never skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mulewatch.functions.frames import (
    aggregate,
    with_sql_columns,
    union_all,
    select_zero_filled,
)
from mulewatch.functions.numeric import double
from mulewatch.operators.skew import salted_join
from mulewatch.operators.transfers import PAIR_KEYS, explode_account_legs, trim_strings


def get_transfer_endpoints(transfers: DataFrame) -> DataFrame:
    """Return one ``acct`` row for each non-null sender and receiver of the normalised transfers."""
    return explode_account_legs(transfers.select(*PAIR_KEYS)).select("acct")


def clean_account_table(df: DataFrame) -> DataFrame:
    """Trim the string columns of a raw account table and drop rows with a null ``acct``."""
    return trim_strings(df).filter("acct IS NOT NULL")


def get_all_accounts(transfers: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the distinct accounts that appear in the normalised transfers or in any of the raw ``tables``."""
    return union_all(
        [
            get_transfer_endpoints(transfers),
            *(clean_account_table(table.select("acct")) for table in tables),
        ]
    ).distinct()


def get_alerted_accounts(alerts: DataFrame) -> DataFrame:
    """Return one row per alerted account, with its earliest non-null ``event_date``."""
    return aggregate(
        clean_account_table(alerts), ["acct"], event_date="min(event_date)"
    )


def get_alerted_as_of(alerts: DataFrame, day: float | None) -> DataFrame:
    """Return the accounts first alerted on or before ``day``."""
    return get_alerted_accounts(alerts).filter(f"event_date <= {double(day)}")


def with_label(accounts: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``label``: 1 for accounts in the ``positives`` block, otherwise 0."""
    labeled = accounts.join(positives.selectExpr("acct", "1 AS label"), "acct", "left")
    return with_sql_columns(labeled, label="coalesce(label, 0)")


def get_scoring_accounts(scoring_list: DataFrame) -> DataFrame:
    """Return one row per account in the scoring list, with its row count as ``list_rows``."""
    return aggregate(clean_account_table(scoring_list), ["acct"], list_rows="count(*)")


def assemble_features(
    accounts: DataFrame, blocks: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Left-join ``blocks`` onto the accounts and select ``columns``, filling missing or undefined values with 0."""
    for block in blocks:
        accounts = accounts.join(block, "acct", "left")
    return select_zero_filled(accounts, ["acct"], columns)


def get_feature_columns(block: DataFrame) -> list[str]:
    return [name for name in block.columns if name != "acct"]


def append_graph_features(tabular: DataFrame, graph: DataFrame | None) -> DataFrame:
    """Append the graph features, if there are any, to the tabular ones. Accounts outside the graph get 0."""
    if graph is None:
        return tabular
    return assemble_features(
        tabular, [graph], get_feature_columns(tabular) + get_feature_columns(graph)
    )


def lookup_account_features(accounts: DataFrame, features: DataFrame) -> DataFrame:
    """Join features onto distinct accounts and add ``has_transfers``. Accounts without transfers get all zeros."""
    joined = accounts.join(with_sql_columns(features, _found="true"), "acct", "left")
    return select_zero_filled(
        joined,
        [*accounts.columns, "_found IS NOT NULL AS has_transfers"],
        get_feature_columns(features),
    )


def build_scoring_frame(scoring_list: DataFrame, features: DataFrame) -> DataFrame:
    """Like ``lookup_account_features``, but per scoring list row, where duplicate or null keys may skew the join."""
    joined = salted_join(
        trim_strings(scoring_list),
        with_sql_columns(features, _found="true"),
        "acct",
        "row_no",
        "left",
    )
    return select_zero_filled(
        joined,
        ["row_no", "acct", "_found IS NOT NULL AS has_transfers"],
        get_feature_columns(features),
    )
