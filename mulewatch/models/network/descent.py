"""Gradient aggregation across tasks, and the AdamW optimizer (Loshchilov and Hutter, 2019)."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.matrices import (
    NamedArrays,
    arrays_from_bytes,
    serialize_arrays,
    add_key_prefix,
    extract_by_prefix,
)
from mulewatch.functions.resident import FAN_IN
from mulewatch.models.network.arithmetic import LOSS_KEY, Gradients
from mulewatch.models.network.weights import Network

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def add_sums(first: Gradients, second: Gradients) -> Gradients:
    return {
        name: np.add(first.get(name, 0), second.get(name, 0), dtype=np.float64)
        for name in first | second
    }


def sum_packed_gradients(partials: pa.Table) -> Gradients:
    """Deserialize and sum the partial gradients in the ``values`` column."""
    return reduce(add_sums, map(arrays_from_bytes, partials["values"].to_pylist()), {})


def tree_aggregate_gradients(partials: DataFrame, num_partials: int) -> Gradients:
    """Sum serialized gradients with a tree aggregation whose depth depends on ``num_partials``."""

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table({"values": [serialize_arrays(sum_packed_gradients(group))]})

    while num_partials > FAN_IN:
        num_partials = -(-num_partials // FAN_IN)
        groups = partials.withColumn(
            "adder", F.spark_partition_id() % num_partials
        ).groupBy("adder")
        partials = groups.applyInArrow(merge_group, "values binary")
    return sum_packed_gradients(partials.toArrow())


class AdamW:
    """AdamW optimizer holding a network and its moment estimates. Tensors without a gradient are not updated."""

    def __init__(self, network: Network, weight_decay: float) -> None:
        self.network = network
        self._weight_decay = weight_decay
        self._steps = 0
        self._means: NamedArrays = {}
        self._squares: NamedArrays = {}

    def step(self, grads: Gradients, learning_rate: float) -> None:
        """Take one optimization step on the mean loss, given gradients summed over the examples."""
        self._steps += 1
        updated = {}
        for name in grads.keys() - {LOSS_KEY}:
            tensor = self.network.tensors[name]
            gradient = grads[name].reshape(tensor.shape) / grads[LOSS_KEY][1]
            first_moment = (
                _MEAN_DECAY * self._means.get(name, 0) + (1 - _MEAN_DECAY) * gradient
            )
            second_moment = (
                _SQUARE_DECAY * self._squares.get(name, 0)
                + (1 - _SQUARE_DECAY) * gradient**2
            )
            self._means[name], self._squares[name] = first_moment, second_moment
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._steps)) + _EPSILON
            )
            updated[name] = tensor - learning_rate * (
                first_moment / (1 - _MEAN_DECAY**self._steps) / denominator
                + self._weight_decay * tensor
            )
        self.network = self.network.with_tensors(updated)

    def state(self) -> NamedArrays:
        """Return the weights, moment estimates and step count needed to resume training."""
        moments = add_key_prefix("means", self._means) | add_key_prefix(
            "squares", self._squares
        )
        return (
            add_key_prefix("weights", self.network.tensors)
            | moments
            | {"steps": np.array(self._steps)}
        )

    def restore(self, state: NamedArrays) -> None:
        self.network, self._steps = self.network.with_tensors(
            extract_by_prefix("weights", state)
        ), int(state["steps"])
        self._means, self._squares = extract_by_prefix(
            "means", state
        ), extract_by_prefix("squares", state)
