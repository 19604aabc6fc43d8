"""Compare the distributed network with a per-account reference implementation."""

import hashlib
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from mulewatch.models.network import blocks
from mulewatch.models.network.arithmetic import LOSS_KEY, Dropout, gelu
from mulewatch.models.network.weights import (
    FINETUNED,
    PRETRAINED,
    Network,
    load_state,
    init_random_weights,
    build_state_table,
)
from mulewatch.operators.node_features import NODE_FEATURES
from mulewatch.operators.sampling import mask_vertices
from mulewatch.plans.graph import TransferGraph
from mulewatch.plans.graph_stage import load_saved_network
from mulewatch.queries import graph_sql
from mulewatch.settings import NetworkShape
from mulewatch.sources.tables import NETWORK_WEIGHTS, SchemaError, Tables
from tests.compare import run_duckdb_query

exact_gelu = np.vectorize(lambda z: z * math.erfc(-z / math.sqrt(2)) / 2)


def is_masked(acct):
    return hashlib.md5(acct.encode()).hexdigest()[0] in "0123456789ab"


class ReferenceNetwork:
    """NumPy reference implementation that evaluates the network one account at a time on the SQL-defined graph."""

    def __init__(self, data_dir, weight_rows=None):
        weight_rows = (
            weight_rows
            or pq.read_table(f"{data_dir}/network_weights.parquet").to_pylist()
        )
        self.saved = {row["tensor_name"]: row for row in weight_rows}
        self.x = {
            row.pop("acct"): row
            for row in run_duckdb_query(graph_sql.STANDARDIZE_NODE_FEATURES, data_dir)
        }
        stats = sorted(
            run_duckdb_query(graph_sql.EDGE_ATTRIBUTE_STATS, data_dir),
            key=lambda row: row["attr_index"],
        )
        names = [row["attr_name"] for row in stats]
        self.edges = run_duckdb_query(graph_sql.EDGE_FEATURES, data_dir)
        in_edges = defaultdict(list)
        for edge in self.edges:
            if edge["src"] != edge["dst"]:
                in_edges[edge["dst"]].append((edge["src"], edge["attr"]))
        self.incoming = {}
        for acct in self.x:
            loop_attr = (
                np.mean([attr for _, attr in in_edges[acct]], axis=0)
                if in_edges[acct]
                else np.zeros(len(names))
            )
            self.incoming[acct] = [
                (src, dict(zip(names, attr)))
                for src, attr in [*in_edges[acct], (acct, loop_attr)]
            ]

    def apply(self, name, inputs):
        tensor = self.saved[name]
        values = [inputs.get(input_name, 0) for input_name in tensor["input_names"]]
        return tensor["bias"] + np.array(values) @ np.reshape(
            tensor["weights"], (-1, tensor["width"])
        )

    @staticmethod
    def activated(values):
        return {f"h{index}": value for index, value in enumerate(exact_gelu(values))}

    def layer(self, prefix, states):
        outputs, coefficients = {}, {}
        source_projections = {
            acct: self.apply(f"{prefix}_source", state)
            for acct, state in states.items()
        }
        for acct, edges in self.incoming.items():
            messages = np.array([source_projections[src] for src, _ in edges])
            combined = messages + [
                self.apply(f"{prefix}_edge", attr) for _, attr in edges
            ]
            combined += self.apply(f"{prefix}_target", states[acct])
            scores = (
                np.where(combined < 0, 0.2 * combined, combined)
                * self.saved[f"{prefix}_attention"]["bias"]
            )
            scores = scores.reshape(-1, 4, 16).sum(axis=2)
            weights = np.exp(scores - scores.max(axis=0))
            coefficients[acct] = weights / weights.sum(axis=0)
            pooled = (messages * coefficients[acct].repeat(16, axis=1)).sum(axis=0)
            outputs[acct] = pooled + self.saved[f"{prefix}_bias"]["bias"]
        return outputs, coefficients

    def embed(self, model_state, states):
        for layer in (1, 2):
            states = {
                acct: self.activated(h)
                for acct, h in self.layer(f"{model_state}/layer{layer}", states)[
                    0
                ].items()
            }
        return states

    def logits(self):
        return {
            acct: self.apply("finetuned/classifier", h)[0]
            for acct, h in self.embed(FINETUNED, self.x).items()
        }

    def decode(self, states):
        return {
            acct: self.apply(
                "pretrained/decoder2",
                self.activated(self.apply("pretrained/decoder1", h)),
            )
            for acct, h in self.embed(PRETRAINED, states).items()
        }

    def errors(self):
        return {
            acct: np.mean((d - list(self.x[acct].values())) ** 2)
            for acct, d in self.decode(self.x).items()
        }

    def masked_loss(self):
        mask_token = dict(
            zip(NODE_FEATURES, self.saved["pretrained/mask_token"]["bias"])
        )
        decoded = self.decode(
            {acct: mask_token if is_masked(acct) else x for acct, x in self.x.items()}
        )
        pairs = [
            (decoded[acct], np.array(list(x.values())))
            for acct, x in self.x.items()
            if is_masked(acct)
        ]
        return 1 - np.mean(
            [a @ b / np.linalg.norm(a) / np.linalg.norm(b) for a, b in pairs]
        )


@pytest.fixture(scope="module")
def by_hand(messy_dir):
    return ReferenceNetwork(messy_dir)


@pytest.fixture(scope="module")
def encoded(spark, messy_dir):
    return TransferGraph(Tables(spark, messy_dir)).encoded()


@pytest.fixture(scope="module")
def weights(spark, messy_dir):
    return Tables(spark, messy_dir).read(NETWORK_WEIGHTS)


@pytest.fixture
def small_blocks(thin_slices, monkeypatch):
    """Force multiple home blocks and split the edges of high-degree accounts across multiple overflow blocks."""
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", (80, 80))


def test_gelu_is_exact():
    z = np.concatenate([np.linspace(-12, 12, 20_001), [-1e9, 1e9]])
    value, derivative = gelu(z)
    assert value == pytest.approx(exact_gelu(z), abs=1e-9)
    assert derivative[:-2] == pytest.approx(
        (exact_gelu(z + 1e-6) - exact_gelu(z - 1e-6))[:-2] / 2e-6, abs=1e-7
    )


def test_dropout_is_deterministic_unbiased_and_independent():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    first, repeated, next_epoch = (
        Dropout(0.6, (1, epoch)).scales(keys, 1, 4, np.float32) for epoch in (1, 1, 2)
    )
    assert (first == repeated).all() and first.mean() == pytest.approx(1, abs=0.02)
    assert np.corrcoef(np.hstack([first, next_epoch]).T) == pytest.approx(
        np.eye(8), abs=0.02
    )


def assert_gradients_match_finite_differences(compute_sums, network, step, tolerance):
    """Check gradients by central differences, perturbing all tensors along their gradients to catch an error in any."""
    sums = compute_sums(network)
    gradients = {
        name: sums[name].reshape(network.tensors[name].shape)
        for name in sums.keys() - {LOSS_KEY}
    }
    sq_norms = {name: (grad**2).sum() for name, grad in gradients.items()}
    epsilon = step * min(sq_norms.values()) ** 0.5

    def compute_perturbed_loss(delta):
        perturbed = {
            name: network.tensors[name] + delta * grad / sq_norms[name]
            for name, grad in gradients.items()
        }
        return compute_sums(network.with_tensors(perturbed))[LOSS_KEY][0]

    loss_plus = compute_perturbed_loss(epsilon)
    loss_minus = compute_perturbed_loss(-epsilon)
    assert (loss_plus - loss_minus) / (2 * epsilon) == pytest.approx(
        len(gradients), rel=tolerance
    )
    return sums


def test_saved_weights_round_trip_and_are_validated(spark):
    template = Network(
        ("f", "g"), ("amount",), NetworkShape(layers=1, heads=2, head_width=2)
    )
    original = init_random_weights(template, 3)
    state_df = build_state_table(spark, original, FINETUNED)
    reordered = load_state(
        replace(template, node_features=("g", "new")), state_df, FINETUNED
    ).tensors["layer1_source"]
    _, g, bias = original.tensors["layer1_source"]
    assert (reordered == [g, np.zeros(4), bias]).all()
    with pytest.raises(SchemaError, match="lacks finetuned/decoder1"):
        load_state(
            template, state_df.filter("tensor_name != 'finetuned/decoder1'"), FINETUNED
        )
    with pytest.raises(SchemaError, match="does not have 6 outputs"):
        load_state(
            replace(template, shape=NetworkShape(layers=1, heads=3, head_width=2)),
            state_df,
            FINETUNED,
        )
