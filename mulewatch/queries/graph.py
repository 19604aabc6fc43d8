"""Queries for the home-bank transfer graph: vertices, edges, features and training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import with_sql_columns
from mulewatch.operators import counterparties, sampling, sketches
from mulewatch.operators import node_features as nodes
from mulewatch.operators.accounts import assemble_features
from mulewatch.operators.blending import get_max_scores
from mulewatch.operators.edges import (
    EdgeEncoder,
    build_edges,
    index_vertices,
    with_time_delta,
)
from mulewatch.operators.timeline import TimeSplit, prepare_graph_transfers
from mulewatch.plans.graph import TransferGraph
from mulewatch.plans.snapshots import backfill_node_features
from mulewatch.sources.scratch import materialized, new_scratch_path
from mulewatch.sources.tables import EXTERNAL_SCORES, Tables

# External model whose scores are used to compute neighbour risk without running the GNN.
BASELINE_SCORER = "legacy"


def _get_training_transfers(tables: Tables, priced: bool = True) -> DataFrame:
    rates = tables.rates if priced else {}
    return prepare_graph_transfers(
        tables.transactions, TimeSplit.of(tables.transactions), rates
    ).filter("in_train")


def _get_baseline_scores(tables: Tables) -> DataFrame:
    return get_max_scores(
        tables.read(EXTERNAL_SCORES).filter(F.col("model_name") == BASELINE_SCORER)
    ).drop("model_name")


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's accounts with their vertex index and their label as of the split day."""
    return index_vertices(TransferGraph(Tables(spark, data_dir)).vertices).select(
        "acct", "vertex_index", "label"
    )


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training graph's edges, each with the time since the sender's previous edge."""
    edges = build_edges(_get_training_transfers(Tables(spark, data_dir)))
    return with_time_delta(
        edges.select("txn_id", "src", "dst", "amount_twd", "epoch_seconds")
    )


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's age at the training cutoff and its activity in the preceding 7 days."""
    transfers = nodes.with_time_to_cutoff(
        _get_training_transfers(Tables(spark, data_dir))
    )
    columns = [
        "final_7d_sent_sum",
        "final_7d_received_sum",
        "final_7d_tx_count",
        "final_7d_unique_counterparties",
        "final_7d_amount_acceleration",
        "time_since_first_tx_days",
    ]
    return assemble_features(
        nodes.recent_flows(transfers), [nodes.recent_counterparties(transfers)], columns
    )


def iso_weekly_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each account's ISO-week totals in the training period."""
    weekly_std = nodes.iso_weekly_std(_get_training_transfers(Tables(spark, data_dir)))
    return assemble_features(
        weekly_std, [], ["weekly_sent_sum_std", "weekly_received_sum_std"]
    )


def send_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the intervals between each account's outgoing transfers in the training period."""
    intervals = nodes.send_intervals(
        _get_training_transfers(Tables(spark, data_dir), priced=False)
    )
    return assemble_features(
        intervals,
        [],
        ["gap_count", "sent_interval_mean_seconds", "sent_interval_std_seconds"],
    )


@materialized
def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GNN's 20 input features for each account."""
    return TransferGraph(Tables(spark, data_dir)).node_features


@materialized
def standardize_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the node features to zero mean and unit variance."""
    return TransferGraph(Tables(spark, data_dir)).scaled_features


def node_feature_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill node feature snapshots at 40, 60, 80 and 100 percent of the date range."""
    path = f"{output_dir or new_scratch_path(spark)}/node_feature_snapshots"
    return backfill_node_features(Tables(spark, data_dir).inputs, path)


def edge_attribute_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the currency and channel vocabularies and the scaling statistics of the edge attributes."""
    return TransferGraph(Tables(spark, data_dir)).save_encoder(
        output_dir or new_scratch_path(spark)
    )


def edge_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each training transfer as a standardised attribute vector, saving the statistics for reuse."""
    graph = TransferGraph(Tables(spark, data_dir))
    graph.save_encoder(output_dir or new_scratch_path(spark))
    return graph.encoder.encode(graph.edges)


def holdout_edge_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the transfers after the split day using the statistics saved from the training period."""
    graph = TransferGraph(Tables(spark, data_dir))
    return EdgeEncoder.from_table(
        graph.save_encoder(output_dir or new_scratch_path(spark))
    ).encode(graph.later_edges)


def alert_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the accounts alerted by the split day into training (earlier) and validation (later) sets."""
    return TransferGraph(Tables(spark, data_dir)).holdout


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GNN's training and validation sets, sampling ten negatives per alerted account."""
    return TransferGraph(Tables(spark, data_dir)).draw_splits()


def sample_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each account's two-hop incoming neighbourhood using the fine-tuning fan-outs."""
    graph = TransferGraph(Tables(spark, data_dir))
    return sampling.sample_neighborhoods(graph.links, graph.vertices)


def mask_vertices(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Shuffle accounts into batches for one pre-training epoch and mask 75% of each with the initial (zero) mask token."""
    graph = TransferGraph(Tables(spark, data_dir))
    batched_vertices = sampling.mask_vertices(
        graph.vertex_vectors(indexed=True), graph.vertices.count(), epoch
    )
    return with_sql_columns(
        batched_vertices, x="IF(masked, array_repeat(0D, size(x)), x)"
    ).select("acct", "batch_id", "masked", "x")


def alert_neighbor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk score of each account's alerted payers."""
    tables = Tables(spark, data_dir)
    graph = TransferGraph(tables)
    risk = counterparties.alert_neighbor_risk(
        graph.pairs, _get_baseline_scores(tables), graph.vertices.filter("label = 1")
    )
    return assemble_features(
        graph.vertices, [risk], ["alert_edge_count", "gnn_alert_neighbor_risk"]
    )


def flow_risk_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk score of each account's payees minus that of its payers."""
    tables = Tables(spark, data_dir)
    graph = TransferGraph(tables)
    imbalance = counterparties.flow_risk_imbalance(
        graph.pairs, _get_baseline_scores(tables)
    )
    return assemble_features(
        graph.vertices, [imbalance], ["out_risk", "in_risk", "gnn_flow_risk_imbalance"]
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each account's full two-hop incoming neighbourhood."""
    graph = TransferGraph(Tables(spark, data_dir))
    return sketches.approx_two_hop_reach(graph.links, graph.vertices)
