"""Streaming jobs that output one row per transfer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mulewatch.functions.clock import SECONDS_PER_DAY
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.operators.edges import build_edges, with_time_delta
from mulewatch.operators.skew import salted_join
from mulewatch.operators.timeline import filter_home_bank_transfers
from mulewatch.operators.transfers import TRANSFER_SCHEMA, prepare_transfers
from mulewatch.sources.batch_table import BatchTable
from mulewatch.sources.scratch import materialize
from mulewatch.streaming.job import StreamJob

EDGE_SCHEMA = "txn_id bigint, src string, dst string, seconds bigint, time_delta bigint"
LAST_SENDS_SCHEMA = "src string, period bigint, seconds bigint"

_PERIOD_EXPR = f"seconds DIV {28 * SECONDS_PER_DAY}"


def prepared_transfers(
    transactions: DataFrame, rates: Mapping[str, float], folder: str
) -> StreamJob:
    """Normalise incoming transfers and append them to a Parquet table that the feature jobs can read."""
    path = f"{folder}/transfers"
    writer = (
        prepare_transfers(transactions, rates)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return StreamJob(
        writer,
        folder,
        lambda: transactions.sparkSession.read.schema(TRANSFER_SCHEMA).parquet(path),
    )


def edge_time_deltas(transactions: DataFrame, folder: str) -> StreamJob:
    """Maintain the home-bank edge table, updating an edge's time delta when a late edge directly precedes it.

    For each sender, a batch needs only the stored edges at or after its earliest new timestamp, plus the preceding
    timestamp. Edges are bucketed by sender and period. Each sender's latest timestamp per period is used to prune
    buckets, so a batch without late rows reads no stored edges.
    """
    spark = transactions.sparkSession
    table = BatchTable(
        spark,
        f"{folder}/edges",
        EDGE_SCHEMA,
        ("txn_id",),
        bucket_by=("src",),
        period=_PERIOD_EXPR,
    )
    last_sends = BatchTable(
        spark,
        f"{folder}/last_sends",
        LAST_SENDS_SCHEMA,
        ("src", "period"),
        bucket_by=("src",),
    )
    edges = build_edges(
        prepare_transfers(filter_home_bank_transfers(transactions))
    ).selectExpr(
        "txn_id",
        "src",
        "dst",
        "IF(second_of_day IS NULL, NULL, total_seconds) AS seconds",
    )

    def process_batch(new_edges: DataFrame, batch_id: int) -> None:
        new_edges = materialize(new_edges)
        earliest_times = aggregate(new_edges, ["src"], since="min(seconds)")
        period_max_times = materialize(
            last_sends.read(before=batch_id, like=new_edges).join(earliest_times, "src")
        )
        affected_versions = table.versions(
            before=batch_id, like=period_max_times.filter("seconds >= since")
        )
        stored_edges = materialize(
            salted_join(affected_versions, earliest_times, "src", "txn_id")
        )
        later_edges = table.latest(
            stored_edges.filter("seconds >= since")
        ).withColumnRenamed("time_delta", "stored_delta")
        earlier_times = stored_edges.unionByName(
            period_max_times, allowMissingColumns=True
        ).filter("seconds < since")
        anchors = with_sql_columns(
            aggregate(earlier_times, ["src"], seconds="max(seconds)"),
            txn_id="0L",
            is_anchor="true",
        )
        context_edges = materialize(
            later_edges.unionByName(anchors, allowMissingColumns=True)
        )
        edges_with_deltas = with_time_delta(
            context_edges.unionByName(new_edges, allowMissingColumns=True), "seconds"
        )
        table.write(
            edges_with_deltas.filter(
                "is_anchor IS NULL AND time_delta IS DISTINCT FROM stored_delta"
            ),
            batch_id,
        )
        timestamped_edges = with_sql_columns(
            new_edges.filter("seconds IS NOT NULL"), period=_PERIOD_EXPR
        )
        last_sends.merge(
            aggregate(timestamped_edges, last_sends.keys, seconds="max(seconds)"),
            batch_id,
            seconds="max(seconds)",
        )

    return StreamJob.per_batch(edges, folder, process_batch, table)
