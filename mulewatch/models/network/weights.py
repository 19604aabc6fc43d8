"""Network parameters and their serialization to and from the weights table.

Each tensor is an affine map, ``output = bias + inputs @ weights``; a plain vector is a map without inputs. The table
stores one row per tensor, named ``STATE/NAME``, and inputs are matched by name on load.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import collect_bounded, create_local_df
from mulewatch.settings import NetworkShape
from mulewatch.sources.tables import NETWORK_WEIGHTS, SchemaError

PRETRAINED, FINETUNED = "pretrained", "finetuned"
MAX_TENSORS = 1_000


@dataclass(frozen=True)
class Network:
    """Network parameters. Each entry of ``tensors`` is a matrix with one row per input and a final bias row."""

    node_features: tuple[str, ...]
    edge_attributes: tuple[str, ...]
    shape: NetworkShape = NetworkShape()
    tensors: dict[str, np.ndarray] = field(default_factory=dict)

    def layout(self) -> dict[str, tuple[tuple[str, ...], int]]:
        """Return the input names and output width of every tensor."""
        width = self.shape.width
        feature_count = len(self.node_features)
        hidden_names = tuple(f"h{index}" for index in range(width))
        layout = {}
        for layer in range(1, self.shape.layers + 1):
            inputs = self.node_features if layer == 1 else hidden_names
            components = {
                "source": inputs,
                "target": inputs,
                "edge": self.edge_attributes,
                "attention": (),
                "bias": (),
            }
            layout |= {
                f"layer{layer}_{component}": (names, width)
                for component, names in components.items()
            }
        head_widths = {"decoder1": width, "decoder2": feature_count, "classifier": 1}
        return (
            layout
            | {name: (hidden_names, outputs) for name, outputs in head_widths.items()}
            | {"mask_token": ((), feature_count)}
        )

    def vector(self, name: str) -> np.ndarray:
        return self.tensors[name][-1]

    def apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs @ self.tensors[name][:-1]
        outputs += self.vector(name)
        return outputs

    def with_tensors(self, tensors: dict[str, np.ndarray]) -> Network:
        return replace(self, tensors=self.tensors | tensors)

    def astype(self, dtype: np.dtype) -> Network:
        return self.with_tensors(
            {name: tensor.astype(dtype) for name, tensor in self.tensors.items()}
        )


def init_random_weights(network: Network, seed: int) -> Network:
    """Initialize weights: Glorot-uniform for attention layers, uniform scaled by fan-in for dense layers."""
    rng = np.random.default_rng(seed)
    tensors = {}
    for name, (inputs, width) in network.layout().items():
        weight_range = bias_range = 1 / math.sqrt(len(inputs)) if inputs else 0.0
        if name.startswith("layer"):
            weight_range = math.sqrt(6 / (len(inputs) + width))
        if name.endswith("_attention"):
            bias_range = math.sqrt(6 / (network.shape.heads + network.shape.head_width))
        if name.endswith("_edge"):
            bias_range = 0.0
        weights = rng.uniform(-weight_range, weight_range, (len(inputs), width))
        tensors[name] = np.vstack(
            [weights, rng.uniform(-bias_range, bias_range, width)]
        )
    return network.with_tensors(tensors)


def _load_matrix(row: Row, inputs: Sequence[str], width: int) -> np.ndarray:
    if (
        row.width != width
        or len(row.bias) != width
        or len(row.weights) != len(row.input_names) * width
    ):
        raise SchemaError(
            f"{row.tensor_name} does not have {width} outputs for each of its inputs"
        )
    weights_by_input = dict(
        zip(row.input_names, np.array(row.weights, float).reshape(-1, width))
    )
    matrix = np.vstack(
        [
            *(weights_by_input.get(name, np.zeros(width)) for name in inputs),
            np.array(row.bias, float),
        ]
    )
    if not np.isfinite(matrix).all():
        raise SchemaError(f"{row.tensor_name} holds numbers that are not finite")
    return matrix


def load_state(network: Network, weights_df: DataFrame, state: str) -> Network:
    """Load a saved state and validate its shapes. A tensor may be missing only if ``network`` already has it."""
    rows = collect_bounded(
        weights_df.filter(F.col("tensor_name").startswith(f"{state}/")),
        MAX_TENSORS,
        "tensors",
    )
    rows_by_name = {row.tensor_name.removeprefix(f"{state}/"): row for row in rows}
    layout = network.layout()
    missing = [
        f"{state}/{name}"
        for name in layout
        if name not in rows_by_name and name not in network.tensors
    ]
    if missing:
        raise SchemaError(f"the saved network lacks {', '.join(missing)}")
    return network.with_tensors(
        {
            name: _load_matrix(rows_by_name[name], *layout[name])
            for name in layout
            if name in rows_by_name
        }
    )


def build_state_table(
    spark: SparkSession, network: Network, state: str, exclude: Sequence[str] = ()
) -> DataFrame:
    rows = (
        {
            "tensor_name": f"{state}/{name}",
            "input_names": list(inputs),
            "width": width,
            "weights": network.tensors[name][:-1].ravel(),
            "bias": network.vector(name),
        }
        for name, (inputs, width) in network.layout().items()
        if name not in exclude
    )
    return create_local_df(spark, rows, NETWORK_WEIGHTS.ddl).coalesce(1)
