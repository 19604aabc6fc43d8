"""Tests for the number of edges assigned to each task of the network model."""

from types import SimpleNamespace

from mulewatch.functions.frames import with_sql_columns
from mulewatch.models.network import blocks
from mulewatch.models.network.blocks import Graph, blocked
from mulewatch.operators.edges import COMPACT_EDGE_COLUMNS


def test_double_precision_block_size_is_bounded_at_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    vertices = spark.range(2_000).selectExpr("id AS acct", "array(1D) AS x")
    edges = spark.range(180_000).selectExpr(
        "id AS txn_id", "id % 999 AS src", "1000 + id % 1000 AS dst"
    )
    encoder = SimpleNamespace(expander=lambda dtype: None)
    with blocked(
        Graph(
            vertices,
            with_sql_columns(edges, **dict.fromkeys(COMPACT_EDGE_COLUMNS, "0")),
            ("x",),
            encoder,
        )
    ) as partitioned:
        block_sizes = [
            row["count"]
            for row in partitioned.home.edges.groupBy("block").count().collect()
        ]
    assert sum(block_sizes) == 180_000 and max(block_sizes) < 80_000


def test_hot_key_edges_are_balanced_across_overflow_blocks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(blocks, "slice_rows", lambda _: 100)
    edges = spark.range(12_000).selectExpr(
        "id AS txn_id", "100 + id AS src", "id % 60 AS dst"
    )
    assigned_edges, _, overflow_blocks = blocks._assign_blocks(
        Graph(spark.range(12_100).toDF("acct"), edges, (), None), 400
    )
    block_sizes = dict(assigned_edges.groupBy("block").count().collect())
    assert (
        sorted(block_sizes) == list(overflow_blocks)
        and sum(block_sizes.values()) == 12_000
    )
    assert max(block_sizes.values()) < 480
