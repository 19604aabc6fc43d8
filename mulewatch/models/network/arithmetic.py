"""NumPy kernels for the forward and backward passes that a task runs on one edge block."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from mulewatch.models.network.weights import Network

LEAKY_SLOPE = 0.2

# Edges per chunk, small enough for temporary arrays to stay in the CPU cache.
_CHUNK_SIZE = 2048

# Viewing two adjacent floats as one complex number adds both in a single operation, with identical results.
_COMPLEX_DTYPES = {
    np.dtype(np.float32): np.complex64,
    np.dtype(np.float64): np.complex128,
}

# NumPy has no erf, so the normal CDF is approximated by a series expansion around precomputed grid points.
_GRID_STEP, _GRID_END = 1 / 128, 9
_GRID_CDF = np.array(
    [
        math.erfc(-z / math.sqrt(2)) / 2
        for z in np.arange(-_GRID_END, _GRID_END + 1, _GRID_STEP)
    ]
)

# Per-task sums: one gradient per tensor name, plus the loss and example count under ``LOSS_KEY``.
Gradients = dict[str, np.ndarray]
LOSS_KEY = "loss"


def gelu(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact GELU, ``z`` times the normal CDF (accurate to 1e-11), and its derivative."""
    clipped = np.clip(z, -_GRID_END, _GRID_END)
    nearest = np.rint(clipped / _GRID_STEP)
    offset = clipped - nearest * _GRID_STEP
    density = np.exp(-clipped * clipped / 2) / math.sqrt(2 * math.pi)
    correction = (
        density
        * offset
        * (1 + offset * (clipped / 2 + offset * (clipped * clipped - 1) / 6))
    )
    cdf = (
        _GRID_CDF.astype(z.dtype).take(
            (nearest + _GRID_END / _GRID_STEP).astype(np.intp), mode="clip"
        )
        + correction
    )
    return z * cdf, cdf + clipped * density


class Dropout(NamedTuple):
    """Deterministic dropout based on a hash of each row's key, so any task can reproduce it in the backward pass."""

    rate: float = 0.0
    seed: tuple[int, ...] = ()

    def scales(
        self, keys: np.ndarray, site_id: int, width: int, dtype: np.dtype
    ) -> np.ndarray:
        """Return ``width`` factors per key: 0 if dropped, else ``1 / (1 - rate)`` to preserve the expected value."""
        if not self.rate:
            return np.ones((len(keys), width), dtype)
        salts = np.random.default_rng([*self.seed, site_id]).integers(
            2**64, size=(2, width), dtype=np.uint64
        )
        hashes = (keys.view(np.uint64)[:, None] ^ salts[0]) * (salts[1] | 1)
        return (hashes >= int(self.rate * 2**64)).astype(dtype) / (1 - self.rate)


def scatter_reduce(
    ufunc: np.ufunc, out: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reduce ``values`` into the given ``rows`` of ``out`` in place. ``ufunc.at`` is much faster with flat indices."""
    width, view_dtype = out.shape[1], None
    if (
        ufunc is np.add
        and width % 2 == 0
        and out.dtype == values.dtype
        and out.dtype in _COMPLEX_DTYPES
    ):
        width = width // 2
        view_dtype = _COMPLEX_DTYPES[out.dtype]
    flat = out.ravel().view(view_dtype or out.dtype)
    for start in range(0, len(rows), _CHUNK_SIZE):
        indices = rows[start : start + _CHUNK_SIZE, None] * width + np.arange(width)
        ufunc.at(
            flat,
            indices.ravel(),
            values[start : start + _CHUNK_SIZE]
            .ravel()
            .view(view_dtype or values.dtype),
        )
    return out


def scatter_sum(num_rows: int, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` by row index into a new matrix with ``num_rows`` rows."""
    return scatter_reduce(
        np.add, np.zeros((num_rows, values.shape[1]), values.dtype), rows, values
    )


def affine_backward(
    network: Network,
    name: str,
    inputs: np.ndarray,
    d_output: np.ndarray,
    grads: Gradients,
) -> np.ndarray:
    """Store an affine layer's parameter gradient in ``grads`` and return the gradient of its inputs."""
    grads[name] = np.vstack([inputs.T @ d_output, d_output.sum(axis=0)])
    return d_output @ network.tensors[name][:-1].T


class BlockEdges(NamedTuple):
    """A block's edges. ``src`` and ``dst`` index the block's account state matrix; ``key`` is a hash for dropout."""

    src: np.ndarray
    dst: np.ndarray
    attr: np.ndarray
    key: np.ndarray

    def tally(self, num_rows: int) -> np.ndarray:
        """Sum each row's incoming edge attributes, with the in-degree appended as the last column."""
        return scatter_sum(
            num_rows, self.dst, np.pad(self.attr, ((0, 0), (0, 1)), constant_values=1)
        )

    def with_self_loops(
        self, rows: np.ndarray, keys: np.ndarray, attr_sums: np.ndarray
    ) -> BlockEdges:
        """Add self-loops for ``rows`` with the mean attributes of their incoming edges, or zeros if there are none."""
        means = attr_sums[rows, :-1] / np.maximum(attr_sums[rows, -1:], 1)
        return BlockEdges(*map(np.concatenate, zip(self, (rows, rows, means, keys))))


class PartialAttention(NamedTuple):
    """A softmax over a subset of each account's edges: the log-sum-exp per head and the weighted mean message."""

    log_total: np.ndarray
    mean: np.ndarray


class AttentionLayer:
    """One attention layer on one block. Outputs cover rows up to the last receiver, so order receivers first."""

    def __init__(
        self,
        network: Network,
        layer: int,
        states: np.ndarray,
        edges: BlockEdges,
        dropout: Dropout,
    ) -> None:
        shape = network.shape
        self.network = network
        self.states = states
        self.edges = edges
        self._prefix = f"layer{layer}_"
        self._source = network.apply(self._prefix + "source", states)
        self.receivers = edges.dst.max(initial=-1) + 1
        self._target = network.apply(self._prefix + "target", states[: self.receivers])
        self._kept = dropout.scales(edges.key, layer, shape.heads, states.dtype)
        # Multiplying by this matrix sums each head's channels; its transpose broadcasts a value across them.
        self._by_head = np.repeat(
            np.eye(shape.heads, dtype=states.dtype), shape.head_width, axis=0
        )
        self._scorer = (
            network.vector(self._prefix + "attention")[:, None] * self._by_head
        )
        self.scores = np.empty_like(self._kept)
        for chunk in self._chunks():
            self.scores[chunk] = (
                self._mixed(chunk, self._messages(chunk)) @ self._scorer
            )

    def _chunks(self) -> Iterator[slice]:
        return (
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(self.scores), _CHUNK_SIZE)
        )

    def _messages(self, chunk: slice) -> np.ndarray:
        return self._source.take(self.edges.src[chunk], axis=0)

    def _mixed(self, chunk: slice, messages: np.ndarray) -> np.ndarray:
        hidden = self.network.apply(self._prefix + "edge", self.edges.attr[chunk])
        hidden += messages
        hidden += self._target.take(self.edges.dst[chunk], axis=0)
        return np.maximum(hidden, LEAKY_SLOPE * hidden, out=hidden)

    def pool(
        self, rows: np.ndarray | None = None, partials: PartialAttention | None = None
    ) -> PartialAttention:
        """Aggregate the block's messages, merging in any ``partials`` that other blocks computed for ``rows``.

        A partial result enters the softmax exactly like a single edge whose score is its log-sum-exp.
        """
        targets, scores = self.edges.dst, self.scores
        if partials is not None:
            targets = np.concatenate([targets, rows])
            scores = np.vstack([scores, partials.log_total])
        shape = (self.receivers, self.network.shape.heads)
        max_scores = scatter_reduce(
            np.maximum, np.full(shape, -np.inf, scores.dtype), targets, scores
        )
        weights = np.exp(scores - max_scores.take(targets, axis=0))
        totals = scatter_sum(len(max_scores), targets, weights)
        weights /= totals.take(targets, axis=0)

        mean = np.zeros_like(self._target)
        local_weights = weights[: len(self.scores)] * self._kept
        for chunk in self._chunks():
            scatter_reduce(
                np.add,
                mean,
                self.edges.dst[chunk],
                self._messages(chunk) * (local_weights[chunk] @ self._by_head.T),
            )
        if partials is not None:
            scatter_reduce(
                np.add,
                mean,
                rows,
                partials.mean * (weights[len(local_weights) :] @ self._by_head.T),
            )
        return PartialAttention(max_scores + np.log(np.maximum(totals, 1)), mean)

    def output(self, pooled: PartialAttention, rows: np.ndarray) -> np.ndarray:
        """Return the layer's pre-activation output for rows whose edges have all been pooled."""
        return pooled.mean[rows] + self.network.vector(self._prefix + "bias")

    def backward(
        self,
        pooled: PartialAttention,
        d_output: np.ndarray,
        owned_rows: np.ndarray,
        grads: Gradients,
    ) -> np.ndarray:
        """Store this block's contribution to the layer's gradients and return the gradient of its states.

        ``pooled`` must cover all of each receiver's edges across all blocks; ``d_output`` is the gradient of the
        output. Only ``owned_rows`` contribute to the output bias gradient.
        """
        d_source = np.zeros_like(self._source)
        d_target = np.zeros_like(self._target)
        d_edge = np.zeros_like(self.network.tensors[self._prefix + "edge"])
        d_scorer = np.zeros_like(self._scorer)
        mean_d_weights = (d_output * pooled.mean) @ self._by_head
        for chunk in self._chunks():
            dst = self.edges.dst[chunk]
            dropout_scales = self._kept[chunk]
            messages = self._messages(chunk)
            d_pooled = d_output.take(dst, axis=0)
            hidden = self._mixed(chunk, messages)
            weights = np.exp(self.scores[chunk] - pooled.log_total.take(dst, axis=0))
            d_scores = weights * (
                dropout_scales * ((d_pooled * messages) @ self._by_head)
                - mean_d_weights.take(dst, axis=0)
            )
            d_hidden = d_scores @ self._scorer.T
            d_hidden *= np.maximum(hidden > 0, hidden.dtype.type(LEAKY_SLOPE))
            d_scorer += hidden.T @ d_scores
            d_edge[:-1] += self.edges.attr[chunk].T @ d_hidden
            scatter_reduce(np.add, d_target, dst, d_hidden)
            scatter_reduce(
                np.add,
                d_source,
                self.edges.src[chunk],
                d_hidden + d_pooled * ((weights * dropout_scales) @ self._by_head.T),
            )
        grads[self._prefix + "edge"] = d_edge
        grads[self._prefix + "attention"] = (d_scorer * self._by_head).sum(axis=1)
        grads[self._prefix + "bias"] = d_output[owned_rows].sum(axis=0)
        d_states = affine_backward(
            self.network, self._prefix + "source", self.states, d_source, grads
        )
        rows = slice(self.receivers)
        d_states[rows] += affine_backward(
            self.network, self._prefix + "target", self.states[rows], d_target, grads
        )
        return d_states


def decode(network: Network, embeddings: np.ndarray) -> np.ndarray:
    return network.apply("decoder2", gelu(network.apply("decoder1", embeddings))[0])


def cosine_loss(
    network: Network, embeddings: np.ndarray, features: np.ndarray, grads: Gradients
) -> np.ndarray:
    """Store the summed cosine reconstruction loss and decoder gradients, and return the embeddings' gradient."""
    hidden, gelu_derivative = gelu(network.apply("decoder1", embeddings))
    decoded = network.apply("decoder2", hidden)
    decoded_norm, target_norm = (
        np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-8)
        for v in (decoded, features)
    )
    decoded_unit = decoded / decoded_norm
    target_unit = features / target_norm
    similarity = (decoded_unit * target_unit).sum(axis=1, keepdims=True)
    grads[LOSS_KEY] = np.array([(1 - similarity).sum(), len(features)])
    d_hidden = affine_backward(
        network,
        "decoder2",
        hidden,
        (similarity * decoded_unit - target_unit) / decoded_norm,
        grads,
    )
    return affine_backward(
        network, "decoder1", embeddings, d_hidden * gelu_derivative, grads
    )


def focal_loss(
    network: Network,
    embeddings: np.ndarray,
    labels: np.ndarray,
    alpha: float,
    gamma: float,
    grads: Gradients,
) -> np.ndarray:
    """Store the summed focal loss and classifier gradient, and return the embeddings' gradient."""
    sign = (2 * labels[:, None] - 1).astype(embeddings.dtype)
    cross_entropy = np.logaddexp(0, -sign * network.apply("classifier", embeddings))
    error_prob = -np.expm1(-cross_entropy)
    grads[LOSS_KEY] = np.array(
        [(alpha * error_prob**gamma * cross_entropy).sum(), len(labels)]
    )
    d_logits = (
        -sign
        * alpha
        * error_prob**gamma
        * (error_prob + gamma * (1 - error_prob) * cross_entropy)
    )
    return affine_backward(network, "classifier", embeddings, d_logits, grads)
