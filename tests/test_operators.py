"""Tests for operator edge cases, input validation, scratch tables and query plans."""

import os
from types import SimpleNamespace

import numpy as np
import pytest

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import collect_bounded
from mulewatch.operators import metrics
from mulewatch.operators.pagerank import ConvergenceError, pagerank
from mulewatch.operators.timeline import TimeSplit, prepare_graph_transfers
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.queries import behaviour, graph, scorers
from mulewatch.settings import Settings, apply_overrides
from mulewatch.sources.scratch import materialize, new_scratch_path, scratch_scope
from mulewatch.sources.tables import ALERTS, TRANSACTIONS, SchemaError
from tests.compare import assert_row_values
from tests.samples import WIDE_SPACE, make_df


def transactions(spark, *day_time_pairs):
    rows = [
        (n, "a", 1, "b", 1, 1.0, day, time, None, None)
        for n, (day, time) in enumerate(day_time_pairs)
    ]
    return make_df(spark, TRANSACTIONS.ddl, rows)


def test_parses_time_strings(spark):
    expected = {
        "0": ("00:00:00", 0, 0),
        "930": ("00:09:30", 570, 0),
        f"{WIDE_SPACE}235959": ("23:59:59", 86399, 23),
        "08:30:00\n": ("08:30:00", 30600, 8),
        "24:00:00": ("24:00:00", 86400, 24),
        "1:2:3": ("1:2:3", 3723, 1),
        "03:15": ("03:15", None, 3),
        "123:00:00": ("123:00:00", None, None),
        "1234567": ("1234567", None, None),
        "９３０": ("９３０", None, None),
        " ": (None, None, None),
    }
    prepared = prepare_transfers(
        transactions(spark, *((1, time) for time in expected))
    ).orderBy("txn_id")
    assert list(
        map(tuple, prepared.select("time_text", "second_of_day", "hour").collect())
    ) == list(expected.values())


def test_extreme_days_do_not_overflow(spark):
    df = transactions(spark, (-(2**31), "10:00:00"), (2**31 - 1, "10:00:00"))
    assert [row.week for row in prepare_transfers(df).collect()] == [
        (-(2**31) - 1) // 7,
        (2**31 - 2) // 7,
    ]
    assert [
        row.iso_week for row in prepare_graph_transfers(df, TimeSplit.of(df)).collect()
    ] == [52, None]


def test_graph_keeps_all_transfers_when_account_type_column_is_missing(spark, caplog):
    df = TRANSACTIONS.validate(
        transactions(spark, (1, "1"), (2, "2")).drop("to_acct_type")
    )
    assert prepare_graph_transfers(df, TimeSplit.of(df)).count() == 2
    assert "lack an account-type column" in caplog.text


def test_schema_validation_reports_all_errors(spark):
    with pytest.raises(
        SchemaError, match="acct is missing; event_date is string, not int"
    ):
        ALERTS.validate(make_df(spark, "event_date string", []))


def test_pagerank_converges_on_cycle_where_extrapolation_is_ineffective(spark):
    edges = [(n, (n + 1) % 7) for n in range(7)] + [(n, 0) for n in range(7, 40)]
    pairs = make_df(spark, "from_acct bigint, to_acct bigint", edges)
    accounts = spark.range(40).selectExpr("id AS acct", "1 AS out_degree")
    transition = np.zeros((40, 40))
    for src, dst in edges:
        transition[dst, src] = 0.85
    expected = np.linalg.solve(np.eye(40) - transition, np.full(40, 0.15 / 40))
    ranks = [
        row.pagerank for row in pagerank(pairs, accounts).orderBy("acct").collect()
    ]
    assert ranks == pytest.approx(expected, rel=1e-3)
    with pytest.raises(ConvergenceError, match="in 8 iterations"):
        pagerank(pairs, accounts, max_iterations=8)


def test_best_threshold_picks_lowest_on_ties(spark):
    scored = make_df(spark, "prob double, label int", [(0.06, 0), (0.29, 1), (0.9, 1)])
    assert metrics.find_best_threshold(scored) == (0.07, 1.0)
    assert_row_values(
        metrics.classification_metrics(scored, 0.29).first(),
        tp=2,
        fp=0,
        precision=1,
        recall=1,
    )
    assert_row_values(
        metrics.classification_metrics(scored, 0.95).first(), fn=2, precision=0, f1=0
    )


def test_settings_reject_unknown_keys():
    assert apply_overrides(
        Settings(), {"finetune": {"fanouts": [5, 5]}}
    ).finetune.fanouts == (5, 5)
    with pytest.raises(ValueError, match="depth"):
        apply_overrides(Settings(), {"boosting": {"depth": 3}})


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = materialize(spark.range(3))
    entries_before = sorted(os.listdir(checkpoint_dir))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert inner_df.count() == 5 and checkpoint_dir in inner_df.inputFiles()[0]
    assert (
        sorted(os.listdir(checkpoint_dir)) == entries_before and outer_df.count() == 3
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [
        behaviour.flow_stats,
        behaviour.holding_time,
        behaviour.final_activity,
        graph.graph_edges,
        scorers.roc_auc,
    ],
)
def test_relational_plans_have_no_python_udfs_or_cross_joins(
    spark, messy_dir, thin_slices, capsys, query
):
    query(spark, messy_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert not [
        keyword
        for keyword in ("Python", "InArrow", "Cartesian", "NestedLoop")
        if keyword in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir, capsys):
    graph.send_intervals(spark, messy_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(from_acct_type,1)" in plan
        and "LessThanOrEqual(txn_date," in plan
        and "txn_amt" not in plan
    )
