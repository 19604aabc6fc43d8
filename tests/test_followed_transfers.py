"""Tests that a stream filters transfers to its tracked accounts without a shuffle."""

from mulewatch.streaming.feature_state import _filter_transfers_by_accounts


def test_filters_transfers_by_tracked_accounts_without_shuffle(spark):
    account_exprs = (
        "nullif(string(id), '7') AS from_acct",
        "string(id + 500) AS to_acct",
    )
    transfers = spark.range(1_000).selectExpr("id AS txn_id", *account_exprs)
    tracked_accounts = (
        spark.range(400, 600).selectExpr("string(id) AS acct").hint("merge")
    )
    actual = _filter_transfers_by_accounts(transfers, tracked_accounts)
    assert sorted(row.txn_id for row in actual.collect()) == [
        *range(100),
        *range(400, 600),
    ]
    assert (
        "hashpartitioning" not in actual._jdf.queryExecution().executedPlan().toString()
    )
