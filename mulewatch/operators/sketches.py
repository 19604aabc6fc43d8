"""Approximate aggregations using mergeable sketches, for inputs on which the exact operators are too expensive.

Sketches are bounded in size and built in each task before the shuffle, so hot accounts need no skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.operators.accounts import assemble_features
from mulewatch.operators.flows import upper_fence_expr
from mulewatch.operators.skew import salted_join
from mulewatch.operators.transfers import expand_direction_exprs
from mulewatch.sources.scratch import materialize

# A quantile sketch's rank error is at most 1 / accuracy.
QUARTILE_ACCURACY = 4_000
MEDIAN_ACCURACY = 1_000

# A HyperLogLog sketch with 2 ** bits registers has a standard error of about 1.04 / sqrt(2 ** bits): 0.8% and 1.6%.
DEGREE_SKETCH_BITS = 14
REACH_SKETCH_BITS = 12


def approx_large_amount_limit(transfers: DataFrame) -> DataFrame:
    """Return one row with approximate quartiles, their outlier threshold and the exact count of amounts above it."""
    quartiles_expr = (
        f"percentile_approx(amount_twd, array(0.25, 0.75), {QUARTILE_ACCURACY})"
    )
    quartiles = aggregate(
        transfers, [], q1=f"{quartiles_expr}[0]", q3=f"{quartiles_expr}[1]"
    )
    estimate = with_sql_columns(quartiles, upper_limit=upper_fence_expr()).first()
    return aggregate(
        transfers,
        [],
        amount_count="count(amount_twd)",
        **{name: double(value) for name, value in estimate.asDict().items()},
        large_count=f"count_if(amount_twd > {double(estimate.upper_limit)})",
    )


def approx_degrees(legs: DataFrame) -> DataFrame:
    """Compute exact transfer counts and approximate distinct payee and payer counts per account in one shuffle."""
    degree_template = f"hll_sketch_estimate(hll_sketch_agg(peer, {DEGREE_SKETCH_BITS}) FILTER (WHERE direction = '{{}}'))"
    return aggregate(
        legs,
        ["acct"],
        **expand_direction_exprs({"{d}_rows": "count_if({on_side})"}),
        out_degree=degree_template.format("sent"),
        in_degree=degree_template.format("received"),
    )


def approx_amount_medians(legs: DataFrame) -> DataFrame:
    """Compute exact amount counts and approximate median amounts per account in one shuffle."""
    median_expr = f"percentile_approx(amount_twd, 0.5, {MEDIAN_ACCURACY})"
    templates = {
        "{d}_count": "count(amount_twd) FILTER (WHERE {on_side})",
        "{d}_median": "coalesce(" + median_expr + " FILTER (WHERE {on_side}), 0)",
    }
    return aggregate(legs, ["acct"], **expand_direction_exprs(templates))


def approx_two_hop_reach(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute exact edge counts and approximate distinct accounts in each account's two-hop incoming neighbourhood.

    Each payer contributes one HyperLogLog sketch of its own payers, so two-hop paths are never enumerated.
    """
    pairs = materialize(
        aggregate(
            edges.selectExpr("dst AS acct", "src"),
            ["acct", "src"],
            edge_count="count(*)",
        )
    )
    self_loops = accounts.selectExpr("acct", "acct AS src", "0L AS edge_count")
    first_hop = materialize(
        aggregate(
            pairs.unionByName(self_loops),
            ["acct"],
            hop1_edge_count="sum(edge_count)",
            payer_count="count_if(src != acct)",
            circle=f"hll_sketch_agg(src, {REACH_SKETCH_BITS})",
        )
    )
    payer_sketches = first_hop.selectExpr("acct AS src", "hop1_edge_count", "circle")
    second_hop = aggregate(
        salted_join(pairs.filter("src != acct"), payer_sketches, "src", "acct"),
        ["acct"],
        hop2_edge_count="sum(hop1_edge_count)",
        wider_circle="hll_union_agg(circle)",
    )
    reach_expr = "greatest(hll_sketch_estimate(hll_union(circle, wider_circle)), payer_count + 1)"
    reach_df = with_sql_columns(
        first_hop.join(second_hop, "acct", "left"), reach=reach_expr
    )
    return assemble_features(
        reach_df, [], ["hop1_edge_count", "payer_count", "hop2_edge_count", "reach"]
    )
