"""Point-in-time snapshots of node features at several cutoffs, for out-of-time model validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.operators.node_features import NODE_FEATURES, node_features
from mulewatch.plans.graph import TransferGraph
from mulewatch.sources.results import write_table
from mulewatch.sources.scratch import scratch_scope
from mulewatch.sources.tables import Inputs

SPLIT_PERCENTS = (40, 60, 80, 100)


def backfill_node_features(
    inputs: Inputs, path: str, split_percents: Sequence[int] = SPLIT_PERCENTS
) -> DataFrame:
    """Overwrite one partition per cutoff (a percentage of the date range), keep the others and return the table."""
    spark = inputs.transactions.sparkSession
    with scratch_scope(spark):
        graph = TransferGraph(inputs)
        transfers = graph.transfers
        vertices = graph.vertices

        def write_snapshot(percent: int) -> None:
            snapshot_transfers = transfers.filter(
                replace(graph.split, ratio=percent / 100).in_train
            )
            write_table(
                node_features(snapshot_transfers, vertices),
                f"{path}/split_percent={percent}",
            )

        run_concurrently(
            spark,
            *(partial(write_snapshot, percent) for percent in set(split_percents)),
        )
    return spark.read.parquet(path).selectExpr(
        "int(split_percent) AS split_percent", "acct", *NODE_FEATURES
    )
