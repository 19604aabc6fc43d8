"""Tests that the hourly stream's cost per micro-batch is independent of previously stored output."""

from mulewatch.sources.batch_table import BatchTable
from mulewatch.streaming import activity
from tests.compare import index_by_key
from tests.test_final_days_stream import stream_daily_transfers


def test_late_transfer_updates_hourly_aggregate_without_reading_stored_output(
    spark, tmp_path, monkeypatch
):
    for days in ([1, 2], [1]):
        job = activity.hourly_activity(
            stream_daily_transfers(spark, tmp_path / "in", days),
            {},
            str(tmp_path / "job"),
        )
        with monkeypatch.context() as patch:
            patch.delattr(BatchTable, "versions")
            job.start(availableNow=True).awaitTermination()
    actual = index_by_key(job.read().filter("acct = 'a'"), "txn_date")
    assert {
        day: (row["sent_count"], row["amount_sum"]) for day, row in actual.items()
    } == {1: (2, 20), 2: (1, 10)}
