"""Compare sketch estimates with exact values on tables large enough for the sketches to be approximate."""

import numpy as np
import pytest

from mulewatch.operators import sketches
from mulewatch.operators.transfers import explode_account_legs
from mulewatch.queries import behaviour, behaviour_sql, graph, graph_sql, inputs_sql
from tests.compare import assert_same_rows, index_by_key, run_duckdb_query

SIZE = 60_000


@pytest.fixture(scope="module")
def busy(spark):
    """Return one transfer per sender to a single hub account; the amounts are a permutation of 0 to SIZE - 1."""
    return spark.range(SIZE).selectExpr(
        "string(id) AS from_acct",
        "'hub' AS to_acct",
        f"double(id * 7919 % {SIZE}) AS amount_twd",
    )


def test_approx_quartiles(busy):
    row = sketches.approx_large_amount_limit(busy).first()
    assert (row.q1, row.q3) == pytest.approx((SIZE / 4, 3 * SIZE / 4), abs=SIZE / 1000)
    assert (row.amount_count, row.upper_limit, row.large_count) == (
        SIZE,
        row.q3 + 1.5 * (row.q3 - row.q1),
        0,
    )


def test_large_count_is_exact(spark, messy_dir, empty_dir):
    amounts = [
        row["amount_twd"]
        for row in run_duckdb_query(inputs_sql.PREPARE_TRANSFERS, messy_dir)
    ]
    row = behaviour.approx_large_amount_limit(spark, messy_dir).first()
    assert (
        row.large_count
        == sum(amount is not None and amount > row.upper_limit for amount in amounts)
        > 0
    )
    assert tuple(behaviour.approx_large_amount_limit(spark, empty_dir).first()) == (
        0,
        None,
        None,
        None,
        0,
    )


def test_approx_degrees(spark, busy, messy_dir):
    hub = (
        sketches.approx_degrees(explode_account_legs(busy))
        .filter("acct = 'hub'")
        .first()
    )
    assert (hub.sent_rows, hub.received_rows, hub.out_degree) == (0, SIZE, 0)
    assert hub.in_degree == pytest.approx(SIZE, rel=0.03)
    degrees = behaviour.approx_degrees(spark, messy_dir).select(
        "acct", "out_degree", "in_degree"
    )
    assert_same_rows(
        degrees, run_duckdb_query(behaviour_sql.ACCOUNT_DEGREES, messy_dir), "acct"
    )


def test_approx_medians(spark, busy, messy_dir):
    hub = (
        sketches.approx_amount_medians(explode_account_legs(busy))
        .filter("acct = 'hub'")
        .first()
    )
    assert hub.received_median == pytest.approx(SIZE / 2, abs=SIZE / 100)
    legs = [
        leg
        for leg in run_duckdb_query(inputs_sql.ACCOUNT_LEGS, messy_dir)
        if leg["amount_twd"] is not None
    ]
    for acct, row in index_by_key(
        behaviour.approx_amount_medians(spark, messy_dir), "acct"
    ).items():
        for direction in ("sent", "received"):
            amounts = np.array(
                [
                    leg["amount_twd"]
                    for leg in legs
                    if (leg["acct"], leg["direction"]) == (acct, direction)
                ]
            )
            estimate = row[f"{direction}_median"]
            assert row[f"{direction}_count"] == len(amounts) and (
                len(amounts) or estimate == 0
            )
            assert max(
                (amounts < estimate).sum(), (amounts > estimate).sum()
            ) <= 0.51 * len(amounts)


def test_approx_two_hop_reach(spark, busy, messy_dir):
    edges = busy.selectExpr("from_acct AS src", "to_acct AS dst").union(
        spark.sql("VALUES ('hub', 'payee')")
    )
    accounts = edges.selectExpr("explode(array(src, dst)) AS acct").distinct()
    payee = (
        sketches.approx_two_hop_reach(edges, accounts).filter("acct = 'payee'").first()
    )
    assert payee[1:4] == (1, 1, SIZE) and payee.reach == pytest.approx(
        SIZE + 2, rel=0.06
    )
    exact = run_duckdb_query(graph_sql.EXACT_TWO_HOP_REACH, messy_dir)
    assert_same_rows(graph.approx_two_hop_reach(spark, messy_dir), exact, "acct")
