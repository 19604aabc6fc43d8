"""Check that each streaming job matches its batch definition after late-arriving data, a crash and a restart."""

import pytest
from pyspark.errors import StreamingQueryException

from mulewatch.plans.pair_ledger import PairLedger
from mulewatch.settings import EXCHANGE_RATES
from mulewatch.sources import batch_table, files
from mulewatch.sources.batch_table import BatchTable
from mulewatch.sources.tables import ALERTS, BOOSTED_TREES, TRANSACTIONS, Inputs, Tables
from mulewatch.streaming import activity, amounts, final_tables_sql, risk, transfers
from mulewatch.streaming.job import read_stream
from tests.compare import assert_same_rows, index_by_key, run_duckdb_query
from tests.samples import make_df, make_dirty_tables, write_rows


def with_rates(build_job):
    return lambda stream, alerts, tables, output_dir: build_job(
        stream, tables.rates, output_dir
    )


def edges(stream, alerts, tables, output_dir):
    return transfers.edge_time_deltas(stream, output_dir)


def exposure(stream, alerts, tables, output_dir):
    return risk.alert_exposure(stream, alerts, tables.rates, output_dir)


def scores(stream, alerts, tables, output_dir):
    inputs = Inputs(stream, tables.alerts, tables.scoring_list, tables.rates)
    return risk.rescored_accounts(inputs, tables.read(BOOSTED_TREES), output_dir)


# Output table name -> (job factory, reference SQL, key columns).
JOBS = {
    "transfers": (
        with_rates(transfers.prepared_transfers),
        final_tables_sql.PREPARED_TRANSFERS,
        "txn_id",
    ),
    "totals": (with_rates(activity.flow_totals), final_tables_sql.FLOW_TOTALS, "acct"),
    "hours": (
        with_rates(activity.hourly_activity),
        final_tables_sql.HOURLY_ACTIVITY,
        "acct txn_date hour",
    ),
    "final_activity": (
        with_rates(activity.final_activity),
        final_tables_sql.FINAL_ACTIVITY,
        "acct",
    ),
    "edges": (edges, final_tables_sql.EDGE_TIME_DELTAS, "txn_id"),
    "exposure": (exposure, final_tables_sql.ALERT_EXPOSURE, "acct"),
    "scores": (scores, final_tables_sql.RESCORED_ACCOUNTS, "acct"),
    "limits": (
        with_rates(amounts.large_amount_limits),
        final_tables_sql.DAILY_LARGE_AMOUNT_LIMITS,
        "txn_date",
    ),
}


def crash_at_commit(patch, table_name, committed):
    """Inject a failure just before the table's batch commit marker is written, or just after if ``committed``."""
    original_touch = files.touch

    def failing_touch(spark, path):
        if committed or f"/{table_name}/" not in path:
            original_touch(spark, path)
        if f"/{table_name}/" in path:
            raise OSError("crash made up for the test")

    patch.setattr(batch_table.files, "touch", failing_touch)


@pytest.mark.parametrize("table", JOBS)
def test_stream_matches_batch_after_restart(
    spark, messy_dir, tmp_path, monkeypatch, table
):
    build_job, sql, key = JOBS[table]
    rows_by_table = make_dirty_tables()

    def write_input_files(part):
        for schema in (TRANSACTIONS, ALERTS):
            write_rows(
                tmp_path / schema.name / f"{part}.parquet",
                schema,
                rows_by_table[schema.name][part::3],
            )

    def run_job():
        streams = (
            read_stream(spark, schema, str(tmp_path / schema.name), 1)
            for schema in (TRANSACTIONS, ALERTS)
        )
        return build_job(
            *streams, Tables(spark, messy_dir), str(tmp_path / "job")
        ).catch_up()

    write_input_files(0)
    assert run_job().count() > 0
    write_input_files(1)
    write_input_files(2)
    if table == "transfers":
        # Corrupt an input file so that its micro-batch fails after the stream has planned it.
        (tmp_path / TRANSACTIONS.name / "2.parquet").write_bytes(b"not Parquet at all")
        with pytest.raises(StreamingQueryException):
            run_job()
        write_input_files(2)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            crash_at_commit(patch, table, committed=True)
            run_job()
    assert_same_rows(
        run_job().drop("seconds"), run_duckdb_query(sql, messy_dir), *key.split()
    )


def test_pair_ledger_counts_each_transfer_once(spark, messy_dir, tmp_path, monkeypatch):
    transactions = Tables(spark, messy_dir).transactions
    ledger = PairLedger(spark, str(tmp_path))
    assert ledger.read().count() == 0
    ledger.merge(transactions.filter("txn_id > 3000"), EXCHANGE_RATES)
    totals_before_crash = index_by_key(ledger.read(), "from_acct", "to_acct")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        crash_at_commit(patch, "pair_totals", committed=False)
        ledger.merge(transactions.filter("txn_id < 1000"), EXCHANGE_RATES)
    assert index_by_key(ledger.read(), "from_acct", "to_acct") == totals_before_crash

    for predicate in (
        "txn_id BETWEEN 900 AND 3500",
        "false",
        "txn_id < 1000",
        "txn_id > 3000",
    ):
        ledger.merge(transactions.filter(predicate), EXCHANGE_RATES)
    assert_same_rows(
        ledger.read(),
        run_duckdb_query(final_tables_sql.PAIR_TOTALS, messy_dir),
        "from_acct",
        "to_acct",
    )


def test_snapshots_replace_earlier_batches(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path / "table"),
        "key string, total bigint",
        ("key",),
        snapshot_every=2,
    )
    for batch_id, keys in ((0, "ab"), (1, "bc"), (2, "cd"), (2, "cd"), (3, "a")):
        changed_df = table.merge(
            make_df(spark, table.schema, [(key, 1) for key in keys]),
            batch_id,
            total="sum(total)",
        )
        assert sorted(row.key for row in changed_df.collect()) == list(keys)
    assert dict(table.read().collect()) == {"a": 2, "b": 2, "c": 2, "d": 1}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2, "c": 1}
    assert table.versions().count() == 5


def test_merge_reads_and_writes_only_affected_buckets(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "key bigint, total bigint",
        ("key",),
        ("key",),
        snapshot_every=2,
    )
    for batch_id in range(2):
        table.merge(
            spark.range(200).selectExpr("id AS key", "1L AS total"),
            batch_id,
            total="sum(total)",
        )
    update_df = make_df(spark, table.schema, [(7, 5)])
    affected_buckets = {
        path.split("/")[-2] for path in table.read(like=update_df).inputFiles()
    }
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/bucket=*/part-*")
        if path.parent.name not in affected_buckets
    }
    assert len(affected_buckets) == 1 and other_files

    # Temporarily corrupt all other buckets so that the merge fails if it reads them.
    for path in other_files:
        path.write_bytes(b"spoilt for the test")
    assert table.merge(update_df, 2, total="sum(total)").collect() == [(7, 7)]
    assert {path.name for path in tmp_path.glob("*2/bucket=*")} == affected_buckets
    for path, content in other_files.items():
        path.write_bytes(content)
    assert dict(table.read().collect()) == dict.fromkeys(range(200), 2) | {7: 7}
