"""Graph stage: train the graph attention network on the home-bank graph and export four features per account."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import aggregate, with_sql_columns, create_local_df
from mulewatch.functions.numeric import double
from mulewatch.models.boosting import fit_boosted_trees
from mulewatch.models.network import inference
from mulewatch.models.network.blocks import Graph, blocked
from mulewatch.models.network.finetuning import Finetuning, LabelledGraph, finetune
from mulewatch.models.network.pretraining import pretrain
from mulewatch.models.network.weights import (
    FINETUNED,
    PRETRAINED,
    Network,
    load_state,
    init_random_weights,
    build_state_table,
)
from mulewatch.models.trees import feature_importance
from mulewatch.operators.accounts import assemble_features
from mulewatch.operators.counterparties import alert_neighbor_risk, flow_risk_imbalance
from mulewatch.operators.metrics import label_distribution
from mulewatch.operators.node_features import NODE_FEATURES
from mulewatch.operators.sampling import TRAIN, VALIDATION
from mulewatch.operators.transfers import PAIR_KEYS
from mulewatch.plans.graph import TransferGraph
from mulewatch.settings import Settings
from mulewatch.sources.checkpoints import Checkpoints
from mulewatch.sources.results import write_table
from mulewatch.sources.scratch import materialize, scratch_scope
from mulewatch.sources.tables import Inputs

log = logging.getLogger(__name__)

GRAPH_FEATURES = (
    "gnn_fraud_prob",
    "gnn_recon_error",
    "gnn_alert_neighbor_risk",
    "gnn_flow_risk_imbalance",
)
GRAPH_FEATURE_TABLE = "graph_features"

NUM_TOP_NODE_FEATURES = 25
RANKING_SCHEMA = "feature string, importance double, rank int, kept boolean"


def select_top_features(
    graph: TransferGraph, output_dir: str, num_features: int = NUM_TOP_NODE_FEATURES
) -> DataFrame:
    """Rank node features by normalised mean gain, using a model trained on the labels known as of the split day.

    Write the ranking and the top ``num_features`` features of every account. Return the ranking.
    """
    training_df = materialize(
        with_sql_columns(graph.node_features.join(graph.vertices, "acct"), fold="1")
    )
    trees = fit_boosted_trees(
        training_df, NODE_FEATURES, 0, graph.settings.selection, graph.settings.seed
    )
    gains = (
        feature_importance(trees, NODE_FEATURES, len(NODE_FEATURES))
        .orderBy("rank")
        .collect()
    )
    total_gain = sum(row.mean_gain for row in gains) or 1.0
    ranking = (
        row.asDict()
        | {"importance": row.mean_gain / total_gain, "kept": row.rank <= num_features}
        for row in gains
    )
    selected_df = graph.node_features.select(
        "acct", *(row.feature for row in gains[:num_features])
    )
    write_table(selected_df, f"{output_dir}/selected_node_features")
    return write_table(
        create_local_df(graph.spark, ranking, RANKING_SCHEMA).coalesce(1),
        f"{output_dir}/node_feature_ranks",
    )


def load_saved_network(
    encoded_graph: Graph,
    weights: DataFrame,
    state: str,
    settings: Settings = Settings(),
) -> Network:
    """Load a saved network state. The pre-trained state has no classifier, so it gets a randomly initialised one."""
    network = Network(
        encoded_graph.node_features, encoded_graph.encoder.names, settings.network
    )
    if state == PRETRAINED:
        network = replace(
            network,
            tensors={
                "classifier": init_random_weights(network, settings.seed).tensors[
                    "classifier"
                ]
            },
        )
    return load_state(network, weights, state)


def pretrain_encoder(
    encoded_graph: Graph,
    output_dir: str,
    settings: Settings = Settings(),
    checkpoints: Checkpoints = Checkpoints(),
) -> DataFrame:
    """Pre-train from random weights, write the loss history and final weights, and return the weights table."""
    spark = encoded_graph.edges.sparkSession
    initial_network = init_random_weights(
        Network(
            encoded_graph.node_features, encoded_graph.encoder.names, settings.network
        ),
        settings.seed,
    )
    network, losses = pretrain(
        encoded_graph, initial_network, settings.pretrain, settings.seed, checkpoints
    )
    history = (
        {"epoch": epoch, "loss": loss} for epoch, loss in enumerate(losses, start=1)
    )
    write_table(
        create_local_df(spark, history, "epoch int, loss double").coalesce(1),
        f"{output_dir}/pretraining_history",
    )
    return write_table(
        build_state_table(spark, network, PRETRAINED, ["classifier"]),
        f"{output_dir}/{PRETRAINED}_weights",
    )


def build_labelled_graph(
    graph: TransferGraph, encoded_graph: Graph, output_dir: str
) -> LabelledGraph:
    """Sample the train and validation accounts for fine-tuning, and write their class counts."""
    splits = materialize(graph.draw_splits())
    subsets = {"graph": splits} | {
        split: splits.filter(f"split = '{split}'") for split in (TRAIN, VALIDATION)
    }
    class_counts = write_table(
        label_distribution(subsets), f"{output_dir}/graph_class_counts"
    )
    log.info(
        "class counts: %s", sorted(tuple(row)[:3] for row in class_counts.collect())
    )
    return LabelledGraph(
        encoded_graph,
        encoded_graph.with_own_keys(splits),
        graph.settings.finetune,
        graph.settings.seed,
    )


def finetune_classifier(
    labelled_graph: LabelledGraph,
    pretrained: Network,
    output_dir: str,
    checkpoints: Checkpoints = Checkpoints(),
) -> Finetuning:
    """Fine-tune the network, saving the weights at each new best epoch and the training history at the end."""

    def save_weights(network: Network) -> None:
        write_table(
            build_state_table(labelled_graph.spark, network, FINETUNED),
            f"{output_dir}/{FINETUNED}_weights",
        )

    run = finetune(labelled_graph, pretrained, save_weights, checkpoints)
    if not run.epochs:
        save_weights(run.network)
    history = with_sql_columns(
        run.history(labelled_graph.spark),
        final_val_auc=f"IF(is_best, {double(run.final_auc)}, NULL)",
    )
    write_table(history.coalesce(1), f"{output_dir}/finetuning_history")
    return run


def export_graph_features(
    graph: TransferGraph,
    encoded_graph: Graph,
    pretrained: Network,
    finetuned: Network,
    output_dir: str,
) -> DataFrame:
    """Write the four graph features of every vertex and return the table."""
    id_encoder = graph.numbers
    indexed_graph = encoded_graph.under(id_encoder)
    endpoints = indexed_graph.edges.select("src", "dst").toDF(*PAIR_KEYS)
    with blocked(indexed_graph) as partitioned_graph:
        scoring_input, reconstruction_input = inference.after_first_layers(
            partitioned_graph, [finetuned, pretrained]
        )
        risk, reconstruction_errors, pairs = run_concurrently(
            graph.spark,
            lambda: inference.graph_risk_score(scoring_input, finetuned),
            lambda: inference.reconstruction_error(reconstruction_input, pretrained),
            lambda: materialize(
                aggregate(endpoints, PAIR_KEYS, transfer_count="count(*)")
            ),
        )
    scores = risk.selectExpr("acct", "gnn_fraud_prob AS prob")
    neighbor_risk = alert_neighbor_risk(
        pairs, scores, id_encoder.encode(graph.vertices.filter("label = 1"), "acct")
    )
    features = assemble_features(
        risk,
        [reconstruction_errors, neighbor_risk, flow_risk_imbalance(pairs, scores)],
        GRAPH_FEATURES,
    )
    return write_table(
        id_encoder.decode(features), f"{output_dir}/{GRAPH_FEATURE_TABLE}"
    )


def export_from_saved_weights(
    inputs: Inputs, weights: DataFrame, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Export the graph features without training, from a table of both pre-trained and fine-tuned weights."""
    with scratch_scope(weights.sparkSession):
        graph = TransferGraph(inputs, settings)
        encoded_graph = graph.encoded()
        networks = (
            load_saved_network(encoded_graph, weights, state, settings)
            for state in (PRETRAINED, FINETUNED)
        )
        return export_graph_features(graph, encoded_graph, *networks, output_dir)


def apply_graph_stage(
    inputs: Inputs, model_dir: str, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Export graph features for new data, using the networks and scaling parameters saved in ``model_dir``."""
    spark = inputs.transactions.sparkSession
    with scratch_scope(spark):
        graph = TransferGraph.with_saved_scaling(inputs, model_dir, settings)
        encoded_graph = graph.encoded(list(graph.node_moments))
        weights = spark.read.parquet(
            *(f"{model_dir}/{state}_weights" for state in (PRETRAINED, FINETUNED))
        )
        networks = (
            load_saved_network(encoded_graph, weights, state, settings)
            for state in (PRETRAINED, FINETUNED)
        )
        return export_graph_features(graph, encoded_graph, *networks, output_dir)


def run_graph_stage(
    inputs: Inputs,
    output_dir: str,
    settings: Settings = Settings(),
    checkpoints: Checkpoints = Checkpoints(),
) -> DataFrame:
    """Build the graph, pre-train, fine-tune and export. Return the exported features joined with account labels.

    If there are too few alerts to fine-tune, the risk score comes from an untrained classifier and this is logged.
    """
    with scratch_scope(inputs.transactions.sparkSession):
        graph, feature_cols = TransferGraph(inputs, settings), NODE_FEATURES
        if settings.top_node_features:
            ranking = select_top_features(graph, output_dir, settings.top_node_features)
            feature_cols = [
                row.feature for row in ranking.filter("kept").orderBy("rank").collect()
            ]
        encoded_graph = graph.encoded(feature_cols, indexed=True)
        indexed_graph = encoded_graph.numbered()
        weights, labelled_graph, labels, *_ = run_concurrently(
            graph.spark,
            lambda: pretrain_encoder(indexed_graph, output_dir, settings, checkpoints),
            lambda: build_labelled_graph(graph, indexed_graph, output_dir),
            lambda: write_table(graph.vertices, f"{output_dir}/graph_labels"),
            lambda: graph.save_encoder(output_dir),
            lambda: graph.save_node_scaling(feature_cols, output_dir),
        )
        pretrained = load_saved_network(encoded_graph, weights, PRETRAINED, settings)
        finetuned = finetune_classifier(
            labelled_graph, pretrained, output_dir, checkpoints
        ).network
        return labels.join(
            export_graph_features(
                graph, encoded_graph, pretrained, finetuned, output_dir
            ),
            "acct",
        )
