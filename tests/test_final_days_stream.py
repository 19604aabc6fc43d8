"""Tests that the final-activity stream does not store days that can never fall in the trailing window."""

from mulewatch.sources.batch_table import BatchTable
from mulewatch.sources.tables import TRANSACTIONS
from mulewatch.streaming import activity
from mulewatch.streaming.job import read_stream
from tests.compare import index_by_key
from tests.samples import make_dirty_tables, write_rows


def stream_daily_transfers(spark, input_dir, days):
    """Append a batch with one transfer of 10 from ``a`` to ``b`` on each given day, and return the input stream."""
    row = dict(zip(TRANSACTIONS.columns, make_dirty_tables()[TRANSACTIONS.name][0]))
    row |= {"from_acct": "a", "to_acct": "b", "txn_amt": 10.0, "txn_time": "08:00:00"}
    batch_id = len(list(input_dir.glob("*.parquet")))
    rows = [
        tuple((row | {"txn_id": 1_000 * batch_id + day, "txn_date": day}).values())
        for day in days
    ]
    write_rows(input_dir / f"{batch_id}.parquet", TRANSACTIONS, rows)
    return read_stream(spark, TRANSACTIONS, str(input_dir))


def test_days_before_trailing_window_are_not_stored(spark, tmp_path):
    for days in (range(1, 41), [3, 33, 34]):
        actual = activity.final_activity(
            stream_daily_transfers(spark, tmp_path / "in", days), {}, f"{tmp_path}/job"
        ).catch_up()
    assert index_by_key(actual, "acct")["a"]["final_7d_sent_count"] == 8
    stored = BatchTable(
        spark, f"{tmp_path}/job/daily_legs", activity.DAILY_LEGS_SCHEMA
    ).read()
    assert {row.txn_date for row in stored.collect()} == set(range(34, 41))
