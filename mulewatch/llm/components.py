"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Edges point from the larger node ID to the smaller. No step increases the edge count or collects an adjacency list: each
is an aggregation and a salted join, materialized so that losing an executor only reruns its tasks. Before every step,
each task contracts its own edges locally in bounded chunks, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate
from mulewatch.operators.skew import salted_join, slice_rows
from mulewatch.sources.scratch import materialize

SLICES_PER_TASK = 10

_BATCHES_PER_CONTRACTION = 100


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with edges from every non-root node to the root of its component in that chunk."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in pa.Table.from_batches(chunk)],
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            endpoints = roots[endpoints]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
        )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    joined_df = salted_join(edges, lowest, "node", "parent")
    return joined_df.selectExpr(
        "IF(parent = root, node, parent) AS node", "root AS parent"
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's children to the node's smallest parent."""
    grandparents = lowest.withColumnRenamed("node", "parent")
    return salted_join(edges, grandparents, "parent", "node", "left").selectExpr(
        "node", "coalesce(root, parent) AS parent"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for the connected components of materialized edges ``(a, b)``.

    The root is the smallest node in its component and has no row of its own.
    """
    num_partitions = 1 + input_edges.count() // (
        SLICES_PER_TASK * slice_rows(input_edges.sparkSession)
    )
    edges = input_edges.select("a", "b").repartition(num_partitions)
    step = _large_star
    while True:
        edges = materialize(edges.mapInArrow(_contract_edges, "node long, parent long"))
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)"
        )
        convergence_exprs = {
            "forks": "min(parent) < max(parent)",
            "relays": "count(parent) < count(*)",
        }
        nodes = aggregate(
            endpoints, ["node"], root="min(parent)", **convergence_exprs
        ).filter("root IS NOT NULL")
        nodes = materialize(nodes.coalesce(num_partitions))
        has_multiple_parents, has_intermediate_nodes = nodes.selectExpr(
            "bool_or(forks)", "bool_or(relays)"
        ).first()
        min_parents = nodes.select("node", "root")
        if not has_multiple_parents and not has_intermediate_nodes:
            return min_parents
        step = (
            _small_star
            if has_multiple_parents
            and (step is _large_star or not has_intermediate_nodes)
            else _large_star
        )
        edges = step(edges, min_parents).repartition(num_partitions, "node")
