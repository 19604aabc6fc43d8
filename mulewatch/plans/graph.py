"""Builds the tables that describe the home-bank transfer graph of the training period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import aggregate
from mulewatch.models.network.blocks import Graph
from mulewatch.models.trees import feature_vector
from mulewatch.operators.accounts import get_alerted_as_of
from mulewatch.operators.edges import (
    EdgeEncoder,
    build_edges,
    build_vertices,
    index_vertices,
    with_time_delta,
)
from mulewatch.operators.node_features import NODE_FEATURES, node_features
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.operators.sampling import chronological_holdout, sample_negatives
from mulewatch.operators.scaling import (
    Moments,
    fit_moments,
    build_moments_table,
    read_moments,
    standardize,
)
from mulewatch.operators.timeline import TimeSplit, prepare_graph_transfers
from mulewatch.operators.transfers import PAIR_KEYS
from mulewatch.settings import Settings
from mulewatch.sources.results import write_table
from mulewatch.sources.scratch import materialize
from mulewatch.sources.tables import Inputs, Tables

EDGE_STATS_TABLE = "edge_attribute_stats"
NODE_STATS_TABLE = "node_feature_stats"


class TransferGraph:
    """Builds the graph's tables lazily and materialises those that several downstream steps read."""

    def __init__(
        self, inputs: Inputs | Tables, settings: Settings = Settings()
    ) -> None:
        self.inputs, self.settings = inputs, settings
        self.spark = inputs.transactions.sparkSession
        self.split = TimeSplit.of(inputs.transactions, settings.split_ratio)
        self._ends = prepare_graph_transfers(inputs.transactions, self.split).select(
            "txn_id", *PAIR_KEYS, "in_train"
        )

    @classmethod
    def with_saved_scaling(
        cls, inputs: Inputs, model_dir: str, settings: Settings = Settings()
    ) -> TransferGraph:
        """Build the graph of all dated home-bank transfers, reusing a training run's vocabularies and statistics."""
        graph = cls(inputs, replace(settings, split_ratio=1.0))
        read_parquet = graph.spark.read.parquet
        graph.encoder = EdgeEncoder.from_table(
            read_parquet(f"{model_dir}/{EDGE_STATS_TABLE}")
        )
        graph.node_moments = read_moments(
            read_parquet(f"{model_dir}/{NODE_STATS_TABLE}"), len(NODE_FEATURES)
        )
        return graph

    @cached_property
    def transfers(self) -> DataFrame:
        """All home-bank transfers, including those outside the training period."""
        return materialize(
            prepare_graph_transfers(
                self.inputs.transactions, self.split, self.inputs.rates
            ).drop("event_time")
        )

    @cached_property
    def vertices(self) -> DataFrame:
        """The labelled vertices, as ``(acct, label)``."""
        alerts = self.inputs.alerts
        scoring_list = self.inputs.scoring_list
        return materialize(
            build_vertices(self._ends, alerts, scoring_list, self.split.split_day)
        )

    @cached_property
    def numbers(self) -> AccountIdEncoder:
        """The encoder that maps vertex account IDs to compact surrogate keys."""
        return AccountIdEncoder(self.vertices)

    @property
    def links(self) -> DataFrame:
        """The training edges without their attributes, as ``(txn_id, src, dst)``."""
        return build_edges(self._ends.filter("in_train")).drop("in_train")

    @cached_property
    def pairs(self) -> DataFrame:
        """The number of parallel training edges per sender and receiver."""
        return materialize(
            aggregate(
                self._ends.filter("in_train").dropna(),
                PAIR_KEYS,
                transfer_count="count(*)",
            )
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The training edges with their raw attributes."""
        train_transfers = self.transfers.filter("in_train").drop(
            "txn_date", "iso_week", "in_train"
        )
        return materialize(with_time_delta(build_edges(train_transfers)))

    @property
    def later_edges(self) -> DataFrame:
        """The edges after the split day, with time deltas computed from those edges only."""
        return with_time_delta(
            build_edges(self.transfers.filter("NOT in_train AND txn_date IS NOT NULL"))
        )

    @cached_property
    def encoder(self) -> EdgeEncoder:
        return EdgeEncoder.fit(self.edges, self.transfers)

    def save_encoder(self, output_dir: str) -> DataFrame:
        """Write the edge attributes' names and statistics, and return that table."""
        return write_table(
            self.encoder.to_table(self.spark).coalesce(1),
            f"{output_dir}/{EDGE_STATS_TABLE}",
        )

    @cached_property
    def node_features(self) -> DataFrame:
        train_transfers = self.numbers.encode(
            self.transfers.filter("in_train"), *PAIR_KEYS
        )
        return materialize(
            self.numbers.decode(
                node_features(
                    train_transfers, self.numbers.encode(self.vertices, "acct")
                )
            )
        )

    @cached_property
    def node_moments(self) -> dict[str, Moments]:
        return fit_moments(self.node_features, NODE_FEATURES)

    def save_node_scaling(self, features: Sequence[str], output_dir: str) -> None:
        """Write the scaling statistics of the given node features, in the network's input order."""
        stats_df = build_moments_table(
            self.spark, {name: self.node_moments[name] for name in features}
        )
        write_table(stats_df.coalesce(1), f"{output_dir}/{NODE_STATS_TABLE}")

    @property
    def scaled_features(self) -> DataFrame:
        return standardize(self.node_features, self.node_moments)

    @property
    def holdout(self) -> DataFrame:
        """The accounts alerted as of the split day, split chronologically into training and validation sets."""
        alerted = get_alerted_as_of(self.inputs.alerts, self.split.split_day)
        return chronological_holdout(alerted, self.settings.finetune.train_share)

    def draw_splits(self) -> DataFrame:
        """Return ``(acct, label, split)`` for the holdout's positives and the negatives sampled for them."""
        return sample_negatives(
            self.vertices,
            self.holdout,
            self.settings.finetune.negatives_per_positive,
            self.settings.seed,
        )

    def vertex_vectors(
        self, features: Sequence[str] = NODE_FEATURES, indexed: bool = False
    ) -> DataFrame:
        """Return the scaled feature vectors as ``(acct, x)``, plus ``vertex_index`` if ``indexed`` is true."""
        vectors = self.scaled_features.select(
            "acct", feature_vector(features).alias("x")
        )
        return index_vertices(vectors) if indexed else vectors

    def encoded(
        self, features: Sequence[str] = NODE_FEATURES, indexed: bool = False
    ) -> Graph:
        """Encode the graph as input for the network, building the vertex and edge tables concurrently."""
        run_concurrently(self.spark, lambda: self.transfers, lambda: self.vertices)
        vertices, _ = run_concurrently(
            self.spark,
            lambda: self.vertex_vectors(features, indexed),
            lambda: self.encoder,
        )
        return Graph(
            vertices, self.encoder.compact(self.edges), tuple(features), self.encoder
        )
