"""Incremental state must match a full recomputation, at a cost proportional to the size of each load."""

from collections import Counter

import numpy as np
import pytest

from mulewatch.operators import pagerank
from mulewatch.operators.counterparties import partner_profile
from mulewatch.operators.transfers import pair_totals, prepare_transfers
from mulewatch.plans.rank_ledger import RankLedger
from mulewatch.sources import batch_table, files
from mulewatch.sources.batch_table import BatchTable, sums
from mulewatch.sources.tables import ALERTS, TRANSACTIONS, Tables
from mulewatch.streaming import risk
from mulewatch.streaming.amounts import AmountCounts
from mulewatch.streaming.job import read_stream
from tests.compare import assert_row_values, index_by_key, rows_scanned
from tests.samples import make_df, stopping, write_rows


@pytest.fixture(scope="module")
def transfers(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    return prepare_transfers(tables.transactions, tables.rates)


@pytest.fixture
def small_groups(spark):
    spark.conf.set(batch_table.GROUP_ROWS_SETTING, "100")
    yield
    spark.conf.unset(batch_table.GROUP_ROWS_SETTING)


def reference_pagerank(transfers, steps=300):
    pairs = {tuple(row) for row in transfers.select("from_acct", "to_acct").collect()}
    accounts = sorted({acct for pair in pairs for acct in pair} - {None})
    transition = np.array(
        [[(src, dst) in pairs for dst in accounts] for src in accounts], float
    )
    transition[~transition.any(axis=1)] = 1
    transition = 0.85 * transition / transition.sum(axis=1, keepdims=True) + 0.15 / len(
        accounts
    )
    return dict(zip(accounts, np.linalg.matrix_power(transition, steps).mean(axis=0)))


@pytest.mark.parametrize("steps", [0, 3])
def test_fixed_iteration_pagerank_matches_reference(transfers, steps):
    pairs = pair_totals(transfers)
    ranks = pagerank.pagerank_after(pairs, partner_profile(pairs), steps).select(
        "acct", "pagerank"
    )
    assert dict(ranks.collect()) == pytest.approx(
        reference_pagerank(transfers, steps), rel=1e-12
    )


def test_incremental_pagerank_matches_full_recomputation(spark, transfers, tmp_path):
    ledger = RankLedger(spark, str(tmp_path))
    load_filters = ["coalesce(txn_date, 0) < 9", "txn_date >= 9", "true"]
    ledger.add(transfers.where(load_filters[0]), 0)
    initial_history = index_by_key(ledger.history(), "load_no", "acct")
    with pytest.raises(pagerank.ConvergenceError, match="in 1 rounds"):
        RankLedger(spark, str(tmp_path), max_rounds=1).add(
            transfers.selectExpr("from_acct", "'x' AS to_acct"), 1
        )
    with pytest.raises(ValueError, match="before load 1"):
        ledger.add(transfers, 2)
    ledger.add(transfers, 0)
    assert index_by_key(ledger.history(), "load_no", "acct") == initial_history

    previous_ranks = {}
    for load_no, load_filter in enumerate(load_filters):
        ledger.add(transfers.where(load_filter), load_no)
        rows = index_by_key(ledger.after(load_no), "acct")
        expected = reference_pagerank(
            transfers.where(" OR ".join(load_filters[: load_no + 1]))
        )
        assert {acct: row["pagerank"] for acct, row in rows.items()} == pytest.approx(
            expected, rel=1e-3
        )
        assert {
            acct for acct, row in rows.items() if row["is_new"]
        } == expected.keys() - previous_ranks.keys()
        previous_ranks = expected


def test_new_edge_updates_only_downstream_masses(spark, tmp_path):
    ledger = RankLedger(spark, str(tmp_path))
    chains = (
        spark.range(400)
        .where("id % 4 < 3")
        .selectExpr("string(id) AS from_acct", "string(id + 1) AS to_acct")
    )
    ledger.add(chains, 0)
    ledger.add(make_df(spark, "from_acct string, to_acct string", [("1", "6")]), 1)
    before, after = (
        dict(ledger.after(load_no).select("acct", "mass").collect())
        for load_no in (0, 1)
    )
    assert {acct for acct in before if before[acct] != after[acct]} == {
        "2",
        "3",
        "6",
        "7",
    }


def test_small_loads_scan_few_pairs_and_keep_residuals_exact(
    spark, tmp_path, monkeypatch, small_groups
):
    def make_triangles(count):
        """Build ``count`` disjoint components, each with the edges a -> b, a -> c and b -> c."""
        pairs = spark.range(count).selectExpr(
            "id", "stack(3, 'a', 'b', 'a', 'c', 'b', 'c') AS (src, dst)"
        )
        return pairs.selectExpr("src || id AS from_acct", "dst || id AS to_acct")

    ledger = RankLedger(spark, str(tmp_path), tolerance=0.05)
    num_triangles = 20_000
    ledger.add(make_triangles(num_triangles), 0)
    loads = [
        [("a0", "b1"), ("a0", "b0"), ("new", "c2"), ("lone", None)],
        [("b1", "b1"), ("c0", "c1")],
    ]
    reads, read = [], BatchTable.read
    monkeypatch.setattr(
        BatchTable,
        "read",
        lambda *args, **kwargs: reads.append(read(*args, **kwargs)) or reads[-1],
    )
    for load_no, load in enumerate(loads, 1):
        ledger.add(make_df(spark, "from_acct string, to_acct string", load), load_no)
    pair_reads = [df for df in reads if "to_acct" in df.columns and df.collect()]
    assert 0 < sum(map(rows_scanned, pair_reads)) < 3 * num_triangles / 10

    ranks = ledger.after(2).toPandas().set_index("acct")
    pairs = make_triangles(num_triangles).union(
        make_df(spark, "from_acct string, to_acct string", sum(loads, []))
    )
    pairs = pairs.dropna().distinct().toPandas()

    def propagate(masses):
        contributions = pairs.from_acct.map(
            0.85 * masses / pairs.from_acct.value_counts()
        )
        return 1 + contributions.groupby(pairs.to_acct).sum().reindex(
            masses.index, fill_value=0
        )

    assert np.allclose(
        propagate(ranks.mass) - ranks.mass, ranks.residual, rtol=0, atol=1e-12
    )
    exact_masses = ranks.mass
    for _ in range(12):
        exact_masses = propagate(exact_masses)
    assert np.allclose(
        ranks.pagerank, exact_masses / exact_masses.sum(), rtol=0.05, atol=0
    )
    assert len(
        ranks
    ) == 3 * num_triangles + 2 and ranks.pagerank.sum() == pytest.approx(1)


def test_high_fanout_update_converges_on_full_graph(spark, tmp_path):
    hub_edges = [("hub", f"payee{i}") for i in range(30)]
    ledger = RankLedger(spark, str(tmp_path))
    schema = "from_acct string, to_acct string"
    for load_no, load in enumerate([[], hub_edges, [("donor", "hub")]]):
        ledger.add(make_df(spark, schema, load), load_no)
    expected = reference_pagerank(
        make_df(spark, schema, [*hub_edges, ("donor", "hub")])
    )
    assert dict(ledger.after(2).select("acct", "pagerank").collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_key_lookup_scans_small_fraction_of_history(spark, tmp_path, small_groups):
    pending = risk.pending_payments(spark, str(tmp_path))
    num_rows = 1_200_000
    columns = (
        "string(id DIV 4) AS from_acct",
        "string(id) AS to_acct",
        "1D AS amount_sum",
        "1L AS amount_count",
    )
    pending.write(spark.range(num_rows).selectExpr(*columns), 0)
    matched = pending.versions(
        like=spark.range(0, 300_000, 300).selectExpr("string(id) AS from_acct")
    )
    assert len(matched.collect()) == 4_000 and rows_scanned(matched) < num_rows / 10


def test_increments_and_deletions_survive_partial_and_full_compaction(spark, tmp_path):
    schema = "owner string, item int, total bigint"
    keys = ("owner", "item")
    table = BatchTable(
        spark,
        str(tmp_path),
        schema,
        keys,
        ("owner",),
        "0",
        2,
        sums("total"),
        deletes=True,
    )
    expected = Counter()
    for batch, (added, deleted) in enumerate(
        [("ab", ""), ("ab", ""), ("ab", "a"), ("a", "b"), ("ab", ""), ("", "ab")]
    ):
        rows = [(owner, batch % 2, 1) for owner in added]
        table.write(
            make_df(spark, schema, rows),
            batch,
            make_df(spark, "owner string", list(zip(deleted))),
        )
        expected = Counter(
            {key: total for key, total in expected.items() if key[0] not in deleted}
        )
        expected.update(row[:2] for row in rows)
        assert {row[:2]: row.total for row in table.read().collect()} == expected
    assert table.versions().where("NOT _deleted").count() == 0


def test_pending_payments_are_evicted_once_sender_is_alerted(spark, tmp_path):
    def process_batch(batch, payments, alerted):
        rows = [
            (batch, src, 1, dst, 1, 10.0, 1, "10:00:00", "TWD", "web")
            for src, dst in payments
        ]
        write_rows(
            tmp_path / TRANSACTIONS.name / f"{batch}.parquet", TRANSACTIONS, rows
        )
        write_rows(
            tmp_path / ALERTS.name / f"{batch}.parquet",
            ALERTS,
            [(acct, 1) for acct in alerted],
        )
        streams = (
            read_stream(spark, schema, str(tmp_path / schema.name))
            for schema in (TRANSACTIONS, ALERTS)
        )
        exposure = risk.alert_exposure(*streams, {}, str(tmp_path / "job")).catch_up()
        state = risk.pending_payments(spark, str(tmp_path / "job")).read()
        return {row[0] + row[1] for row in state.collect()}, {
            row[0]: row[2] for row in exposure.collect()
        }

    assert process_batch(0, ["ax", "ay", "bx"], "") == ({"ax", "ay", "bx"}, {})
    assert process_batch(1, ["ax"], "a") == ({"bx"}, {"x": 2, "y": 1})


def test_running_quartiles_are_exact_and_prune_other_ranges(
    spark, tmp_path, monkeypatch, small_groups
):
    amount_expr = (
        "IF(id % 50 = 0, NULL, round(exp(7 + 2 * randn(1)) - 200, 2)) AS amount_twd"
    )
    df = spark.range(0, 90_000, 1, 2).selectExpr(
        "id", "nullif(int(id % 4), 0) AS txn_date", amount_expr
    )
    counts = AmountCounts(spark, str(tmp_path))
    for batch in range(2):
        counts.add(df.where(f"id % 7 % 3 = {batch}"), batch)
    with stopping(files, "touch", after=1):
        counts.add(df, 2)
    counts.add(df.where("id % 7 % 3 = 2"), 2)

    reads, versions = [], BatchTable.versions
    monkeypatch.setattr(
        BatchTable, "versions", lambda *args: reads.append(versions(*args)) or reads[-1]
    )
    limits = index_by_key(counts.limits(counts.days(2), 2), "txn_date")
    pandas_df = df.toPandas()
    for day in (1, 2, 3):
        amounts = pandas_df.amount_twd[pandas_df.txn_date.fillna(0) <= day].dropna()
        q1, q3 = amounts.quantile([0.25, 0.75])
        assert_row_values(
            limits.pop(day),
            1e-9,
            amount_count=len(amounts),
            q1=q1,
            q3=q3,
            upper_limit=q3 + 1.5 * (q3 - q1),
        )
    (amount_read,) = (read for read in reads if "amount_twd" in read.columns)
    assert (
        not limits
        and amount_read.collect()
        and rows_scanned(amount_read) < len(pandas_df) / 20
    )
