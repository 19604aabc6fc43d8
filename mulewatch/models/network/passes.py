"""Forward and backward passes of one attention layer over a partitioned graph, as message shuffles between blocks.

In the forward pass, each account's ``STATE`` is sent to the blocks that read it. Overflow blocks aggregate their share
of a high-degree account's edges and send that ``PARTIAL`` to its home block, which adds the self-loop and computes the
exact softmax. In the backward pass, each block sends the ``GRADIENT`` of the states it read to their home blocks, and
the home block of a high-degree account sends a ``RELAY`` to the overflow blocks. Neighbours are never sampled or
dropped. When many blocks send messages for one account, they are tree-aggregated before reaching its home block.

A layer reads only the edges into accounts close enough, by the graph's ``hop``, to affect a requested output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mulewatch.functions.frames import with_sql_columns, union_all
from mulewatch.functions.matrices import (
    serialize_arrays,
    pack,
    positions,
    to_list_array,
    unpack,
    unpack_vectors_into,
)
from mulewatch.models.network.arithmetic import (
    AttentionLayer,
    Dropout,
    BlockEdges,
    Gradients,
    PartialAttention,
    cosine_loss,
    decode,
    gelu,
    scatter_sum,
)
from mulewatch.models.network.blocks import (
    ROUTED_MARKER,
    BlockedGraph,
    EdgeBlocks,
    home_block_expr,
)
from mulewatch.models.network.descent import add_sums, sum_packed_gradients
from mulewatch.models.network.weights import Network
from mulewatch.settings import NetworkShape
from mulewatch.sources.scratch import materialize

# Message kinds. ``TARGET`` holds a masked account's true features; ``SUM`` holds a block's accumulated gradients.
STATE, PARTIAL, TARGET, GRADIENT, RELAY, SUM = range(6)

# A message is sent to its ``readers`` or, if it has none, to its account's home block. Messages that may have a high
# fan-in record the sending block as their ``origin``. State messages carry their account's ``hop``.
MESSAGE_SCHEMA = (
    "kind int, acct {key_type}, readers array<int>, values binary, origin int, hop int"
)

Readout = Callable[[AttentionLayer, PartialAttention, np.ndarray], np.ndarray]


def gelu_readout(
    attention: AttentionLayer, pooled: PartialAttention, rows: np.ndarray
) -> np.ndarray:
    return gelu(attention.output(pooled, rows))[0]


def _build_messages(
    kind: int, accounts: pa.Array, values: pa.Array, **extra_columns: pa.Array | None
) -> pa.Table:
    int_type = pa.int32()
    types = {
        "kind": int_type,
        "acct": accounts.type,
        "readers": pa.list_(int_type),
        "values": pa.binary(),
    }
    types |= {"origin": int_type, "hop": int_type}
    provided = extra_columns | {
        "kind": np.full(len(accounts), kind),
        "acct": accounts,
        "values": values,
    }
    columns = [
        pa.nulls(len(accounts)) if provided.get(name) is None else provided[name]
        for name in types
    ]
    return pa.table(columns, schema=pa.schema(types))


def _merged(
    messages: pa.RecordBatch, kind: int, shape: NetworkShape, dtype: np.dtype
) -> pa.RecordBatch:
    """Merge consecutive messages with the same account and origin, summing gradients and pooling partials."""
    key_changes = [
        pc.not_equal(messages[name][1:], messages[name][:-1])
        for name in ("acct", "origin")
    ]
    is_group_start = np.append(True, pc.or_(*key_changes))
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    width = len(messages["values"][0].as_py()) // np.dtype(dtype).itemsize
    values = unpack(pa.chunked_array([messages["values"]]), width, dtype)
    merged = np.add.reduceat(values, group_starts)
    if kind == PARTIAL:
        log_total, mean, _ = np.hsplit(values, [shape.heads, shape.heads + shape.width])
        merged[:, : shape.heads] = np.logaddexp.reduceat(log_total, group_starts)
        weights = np.exp(log_total - merged[group_ids, : shape.heads]).repeat(
            shape.head_width, axis=1
        )
        merged[:, shape.heads : shape.heads + shape.width] = np.add.reduceat(
            mean * weights, group_starts
        )
    return (
        messages.select(["acct", "origin"])
        .take(group_starts)
        .append_column("values", pack(merged))
    )


class LocalBlock:
    """One block's edges and incoming messages, converted to the matrices used by its attention layer.

    Receivers are ordered first. In a home block these are the accounts it owns; in an overflow block they are the
    high-degree accounts whose edges it aggregates.
    """

    def __init__(
        self,
        network: Network,
        layer: int,
        dropout: Dropout,
        edges: pa.Table,
        attr: np.ndarray,
        messages: pa.Table,
    ) -> None:
        self.network = network.astype(attr.dtype)
        self._layer = layer
        self._mail = messages
        self._dtype = attr.dtype
        self.sums: Gradients = {}

        # Only home blocks receive messages with a non-empty readers list.
        has_readers = pc.list_value_length(messages["readers"]).to_numpy() > 0
        is_receiver = (
            has_readers
            if has_readers.any()
            else pc.is_in(messages["acct"], edges["dst"].unique()).to_numpy()
        )
        is_state = messages["kind"].to_numpy() == STATE
        receivers = np.flatnonzero(is_state & is_receiver)
        order = np.concatenate([receivers, np.flatnonzero(is_state & ~is_receiver)])
        state_metadata = messages.drop_columns("values").take(order)
        self.owned = np.arange(np.count_nonzero(has_readers))
        self.accounts, self.readers = (
            state_metadata["acct"],
            state_metadata["readers"][: len(self.owned)],
        )
        self._origins, self.hops = (
            state_metadata["block"],
            state_metadata["hop"][: len(self.owned)],
        )
        self._routed = state_metadata["routed"]
        self._masked = messages["values"].is_null().to_numpy()[order]
        states = np.empty(
            (len(order), len(network.tensors[f"layer{layer}_source"]) - 1), attr.dtype
        )
        rows = np.full(len(messages), -1)
        rows[order[~self._masked]] = np.flatnonzero(~self._masked)
        unpack_vectors_into(states, rows, messages["values"])
        if self._masked.any():
            states[self._masked] = self.network.vector("mask_token")

        endpoints = positions(
            pa.chunked_array(
                edges["src"].chunks + edges["dst"].chunks, edges["src"].type
            ),
            self.accounts,
        )
        local_edges = BlockEdges(*np.split(endpoints, 2), attr, edges["key"].to_numpy())
        shape = network.shape
        self.helped, *partials, tallies = self.read(
            PARTIAL, shape.heads, shape.width, attr.shape[1] + 1
        )
        self._partials = PartialAttention(*partials)
        self.tallies = local_edges.tally(len(receivers)) + scatter_sum(
            len(receivers), self.helped, tallies
        )
        edges_with_loops = local_edges.with_self_loops(
            self.owned, state_metadata["key"].to_numpy()[self.owned], self.tallies
        )
        self.attention = AttentionLayer(
            self.network, layer, states, edges_with_loops, dropout
        )

    def read(self, kind: int, *widths: int) -> tuple[np.ndarray, ...]:
        """Return the account row indices for one message kind, then the values split into matrices of ``widths``."""
        messages = self._mail.filter(pc.equal(self._mail["kind"], kind))
        rows = (
            positions(messages["acct"], self.accounts)
            if len(messages)
            else np.empty(0, np.intp)
        )
        return rows, *np.hsplit(
            unpack(messages["values"], sum(widths), self._dtype), np.cumsum(widths)[:-1]
        )

    def write(
        self,
        kind: int,
        rows: np.ndarray,
        *matrices: np.ndarray,
        readers: pa.Array | None = None,
    ) -> pa.Table:
        values = pack(np.hstack([matrix[rows] for matrix in matrices]))
        origins = self._origins.take(rows) if kind == PARTIAL else None
        return _build_messages(
            kind, self.accounts.take(rows), values, readers=readers, origin=origins
        )

    def pool(self) -> PartialAttention:
        return self.attention.pool(self.helped, self._partials)

    def backward(
        self, pooled: PartialAttention, upstream: np.ndarray
    ) -> list[pa.Table]:
        """Return ``GRADIENT`` messages for the states used and a ``SUM`` of local and received parameter gradients.

        The first layer emits no ``GRADIENT`` messages, because its states are input features.
        """
        d_states = self.attention.backward(pooled, upstream, self.owned, self.sums)
        messages = []
        if self._layer == 1:
            self.sums["mask_token"] = d_states[self._masked].sum(axis=0)
        else:
            used_rows = np.union1d(self.attention.edges.src, self.attention.edges.dst)
            origins = pc.if_else(
                self._routed, self._origins, pa.scalar(None, pa.int32())
            ).take(used_rows)
            messages.append(
                _build_messages(
                    GRADIENT,
                    self.accounts.take(used_rows),
                    pack(d_states[used_rows]),
                    origin=origins,
                )
            )
        gradient_sums = add_sums(
            self.sums,
            sum_packed_gradients(self._mail.filter(pc.equal(self._mail["kind"], SUM))),
        )
        null_account = pa.nulls(1, self.accounts.type)
        current_block = pa.array([[self._mail["block"][0].as_py()]])
        return [
            *messages,
            _build_messages(
                SUM,
                null_account,
                pa.array([serialize_arrays(gradient_sums)]),
                readers=current_block,
            ),
        ]


def overflow_forward(block: LocalBlock) -> pa.Table:
    return block.write(
        PARTIAL, np.arange(block.attention.receivers), *block.pool(), block.tallies
    )


def home_forward(block: LocalBlock) -> pa.Table:
    states = gelu_readout(block.attention, block.pool(), block.owned)
    return _build_messages(
        STATE,
        block.accounts.take(block.owned),
        pack(states),
        readers=block.readers,
        hop=block.hops,
    )


def home_backward(block: LocalBlock) -> pa.Table:
    network = block.network
    pooled = block.pool()
    owned = block.owned
    outputs, gelu_derivative = gelu(block.attention.output(pooled, owned))
    upstream = scatter_sum(len(owned), *block.read(GRADIENT, network.shape.width))
    masked_rows, features = block.read(TARGET, len(network.node_features))
    if len(masked_rows):
        upstream[masked_rows] += cosine_loss(
            network, outputs[masked_rows], features, block.sums
        )
    upstream *= gelu_derivative

    high_degree_rows = np.unique(block.helped)
    relays = block.write(
        RELAY,
        high_degree_rows,
        *pooled,
        upstream,
        readers=block.readers.take(high_degree_rows),
    )
    return pa.concat_tables([relays, *block.backward(pooled, upstream)])


def overflow_backward(block: LocalBlock) -> pa.Table:
    shape = block.network.shape
    rows, *relayed = block.read(RELAY, shape.heads, shape.width, shape.width)
    # Relays also reach blocks where the high-degree account is only a sender, so keep just the receiver rows.
    is_receiver = rows < block.attention.receivers
    log_total, mean, upstream = (
        scatter_sum(block.attention.receivers, rows[is_receiver], matrix[is_receiver])
        for matrix in relayed
    )
    return pa.concat_tables(block.backward(PartialAttention(log_total, mean), upstream))


def _compute_edge_scores(block: LocalBlock) -> pa.Table:
    edges = block.attention.edges
    edge_columns = {
        "key": edges.key,
        "src": block.accounts.take(edges.src),
        "dst": block.accounts.take(edges.dst),
    }
    scores = block.attention.scores.astype(float)
    return pa.table(
        edge_columns | {f"score{head}": column for head, column in enumerate(scores.T)}
    )


@dataclass(frozen=True)
class LayerPass:
    """One network layer on a partitioned graph. ``states``, ``inputs`` and ``upstream`` are message DataFrames."""

    graph: BlockedGraph
    network: Network
    layer: int
    dropout: Dropout = Dropout()

    def _run(
        self,
        blocks: EdgeBlocks,
        task: Callable[[LocalBlock], pa.Table],
        messages: DataFrame,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        layer_args = (self.network, self.layer, self.dropout)
        edge_vectors = self.graph.edge_vectors
        home_block = home_block_expr("acct", self.graph.home.numbers)
        max_hop = self.network.shape.layers - self.layer
        # Only the copy sent to the home block keeps its readers, which marks that block as the account's owner. Other
        # copies get an empty list rather than null, since Spark converts a run of null lists to Arrow in quadratic time.
        readers_expr = f"IF(block = {home_block} AND hop <= {max_hop}, readers, array()) AS readers"
        sum_destination = f"array(readers[0] % {len(self.graph.home.numbers)})"
        destinations = f"IF(kind = {SUM}, {sum_destination}, coalesce(readers, array({home_block})))"
        replicated = messages.selectExpr("*", f"explode({destinations}) AS block")
        if self.graph.routes:
            replicated = replicated.unionByName(self.graph.routes.copies(messages))
        routed_expr = (
            f"coalesce(array_contains(readers, {ROUTED_MARKER}), false) AS routed"
        )
        messages_by_block = replicated.selectExpr(
            "block",
            "kind",
            "acct",
            "xxhash64(acct) AS key",
            routed_expr,
            readers_expr,
            "values",
            "hop",
        )

        def process_block(edges: pa.Table, block_messages: pa.Table) -> pa.Table:
            # Arrow's allocator would otherwise retain memory freed by earlier blocks, and NumPy could not reuse it.
            pa.default_memory_pool().release_unused()
            return task(
                LocalBlock(*layer_args, edges, edge_vectors(edges), block_messages)
            )

        key_type = dict(self.graph.vertices.dtypes)["acct"]
        return blocks.meet(
            messages_by_block,
            process_block,
            schema.format(key_type=key_type),
            f"{self.graph.hop} <= {max_hop}",
        )

    def _thinned(self, messages: DataFrame, kind: int) -> DataFrame:
        """Tree-aggregate materialized messages of one kind that have an origin, limiting each account's fan-in."""
        sender_count = self.graph.block_count
        fan_in = self.graph.fan_in
        if sender_count <= fan_in:
            return messages
        merge_args = kind, self.network.shape, self.graph.dtype
        mergeable = messages.filter("origin IS NOT NULL").select(
            "acct", "origin", "values"
        )
        while sender_count > fan_in:
            sender_count = -(-sender_count // fan_in)
            partitioned = with_sql_columns(
                mergeable, origin=f"int(origin DIV {fan_in})"
            ).repartition("acct", "origin")
            mergeable = partitioned.sortWithinPartitions("acct", "origin").mapInArrow(
                lambda batches: (
                    _merged(batch, *merge_args) for batch in batches if len(batch)
                ),
                mergeable.schema,
            )
        merged = with_sql_columns(materialize(mergeable), kind=str(kind))
        return messages.filter("origin IS NULL").unionByName(
            merged, allowMissingColumns=True
        )

    def with_partials(
        self, states: DataFrame, is_materialized: bool = False
    ) -> DataFrame:
        """Return the home blocks' inputs: the states plus the partial aggregates from the overflow blocks."""
        if (self.graph.overflow or self.graph.routes) and not is_materialized:
            states = materialize(states)
        if self.graph.overflow is None:
            return states
        partials = materialize(self._run(self.graph.overflow, overflow_forward, states))
        return states.union(self._thinned(partials, PARTIAL))

    def forward(self, inputs: DataFrame) -> DataFrame:
        """Compute the states for the next layer."""
        return self._run(self.graph.home, home_forward, inputs)

    def read_out(self, inputs: DataFrame, readout: Readout) -> DataFrame:
        """Return ``(acct, values)``, applying ``readout`` to each account's fully pooled attention."""

        def apply_readout(block: LocalBlock) -> pa.Table:
            values = readout(block.attention, block.pool(), block.owned).astype(float)
            return pa.table(
                {
                    "acct": block.accounts.take(block.owned),
                    "values": to_list_array(values),
                }
            )

        return self._run(
            self.graph.home,
            apply_readout,
            inputs,
            "acct {key_type}, values array<double>",
        )

    def squared_errors(self, inputs: DataFrame, targets: DataFrame) -> DataFrame:
        """Return ``(acct, error)``: the mean squared error between each ``TARGET`` and its reconstruction."""

        def compute_errors(block: LocalBlock) -> pa.Table:
            rows, features = block.read(TARGET, len(block.network.node_features))
            decoded = decode(
                block.network, gelu_readout(block.attention, block.pool(), rows)
            )
            return pa.table(
                {
                    "acct": block.accounts.take(rows),
                    "error": np.mean((decoded - features) ** 2, 1, float),
                }
            )

        return self._run(
            self.graph.home,
            compute_errors,
            inputs.union(targets),
            "acct {key_type}, error double",
        )

    def backward(self, inputs: DataFrame, upstream: DataFrame) -> DataFrame:
        """Backpropagate through this layer and return the accumulated parameter gradients and the state gradients.

        ``upstream`` is either ``TARGET`` messages or the result of the next layer's backward pass.
        """
        messages = self._run(self.graph.home, home_backward, inputs.union(upstream))
        if self.graph.overflow is not None:
            home_messages = materialize(messages)
            overflow_inputs = inputs.filter(f"kind = {STATE}").union(
                home_messages.filter(f"kind = {RELAY}")
            )
            overflow_messages = self._run(
                self.graph.overflow, overflow_backward, overflow_inputs
            )
            messages = home_messages.filter(f"kind != {RELAY}").union(overflow_messages)
        return (
            self._thinned(materialize(messages), GRADIENT)
            if self.graph.routes and self.layer > 1
            else messages
        )

    def edge_scores(self, inputs: DataFrame) -> DataFrame:
        """Return ``(key, src, dst, score0, ...)``: the pre-softmax score per head for every edge and self-loop."""
        score_fields = ", ".join(
            f"score{head} double" for head in range(self.network.shape.heads)
        )
        schema = f"key bigint, src string, dst string, {score_fields}"
        block_sets = (self.graph.home, self.graph.overflow)
        return union_all(
            self._run(blocks, _compute_edge_scores, inputs, schema)
            for blocks in block_sets
            if blocks
        )


def build_input_messages(
    vertices: DataFrame, mask_condition: str = "false", hop: str = "0"
) -> DataFrame:
    """Build the first layer's ``STATE`` messages. Masked accounts send null, which represents the mask token."""
    values_expr = f"IF({mask_condition}, NULL, state) AS values"
    return vertices.selectExpr(
        f"{STATE} AS kind",
        "acct",
        "readers",
        values_expr,
        "int(NULL) AS origin",
        f"{hop} AS hop",
    )


def build_target_messages(vertices: DataFrame) -> DataFrame:
    """Build ``TARGET`` messages holding the vertex features for the last layer to reconstruct."""
    return with_sql_columns(
        build_input_messages(vertices, hop="int(NULL)"),
        kind=str(TARGET),
        readers="CAST(NULL AS array<int>)",
    )
