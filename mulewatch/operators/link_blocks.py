"""Iterative message passing over a graph, without reshuffling its links or account keys.

Accounts are hash-partitioned into blocks. In each superstep, a block sends every peer block a packed vector with one
sum per payee in that peer. Both sides precompute the vector layout once. To avoid skew, a high-degree sender sends only
its own value and the payees' blocks fan it out, so no single task has to process all of its links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mulewatch.functions.frames import cached, with_sql_columns, choose_num_partitions
from mulewatch.functions.matrices import positions
from mulewatch.functions.numeric import double, total
from mulewatch.operators.skew import salted_join, slice_rows
from mulewatch.sources.scratch import materialize

LINKS_PER_BLOCK = (50_000, 1_500_000)

# A block's state between supersteps: vectors with one value per account.
State = Sequence[np.ndarray]

_ROUTING_COLUMNS = (
    "sent_rows",
    "sent_slots",
    "received_rows",
    "received_slots",
    "peers",
    "starts",
)
_MESSAGE_SCHEMA = "block int, origin int, values binary"
_RETAINED_STATE_ORIGIN = -1


@dataclass(frozen=True)
class Superstep:
    """``send`` returns the outgoing values and the state to retain. ``receive`` merges that state with the inflow."""

    send: Callable[[State], tuple[np.ndarray, State]]
    receive: Callable[[State, np.ndarray], State]


def _slots(endpoints: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's slot in the concatenated per-peer message vectors, and the peer block of each slot."""
    ranks = (
        pc.rank(endpoints["via"].combine_chunks(), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    channels = (
        2 * endpoints["peer"].to_numpy().astype(np.int64)
        + endpoints["is_relayed"].to_numpy()
    )
    slot_keys, slots = np.unique(channels << 32 | ranks, return_inverse=True)
    return slots, slot_keys >> 33


def _routed(accounts: pa.Table, endpoints: pa.Table) -> pa.Table:
    sent = endpoints.filter(endpoints["is_sent"])
    received = endpoints.filter(pc.invert(endpoints["is_sent"]))
    keys, (slots, peers) = accounts["acct"].combine_chunks(), _slots(sent)
    routes = (
        positions(sent["acct"], keys),
        slots,
        positions(received["acct"], keys),
        _slots(received)[0],
    )
    routes += np.unique(peers, return_index=True)
    block_columns = {
        "block": accounts["block"][:1],
        "accounts": pa.ListArray.from_arrays([0, len(keys)], keys),
    }
    routing_columns = {
        name: [route.astype(np.int32).tobytes()]
        for name, route in zip(_ROUTING_COLUMNS, routes)
    }
    return pa.table(
        block_columns
        | {"shares": [accounts["share"].to_numpy().tobytes()]}
        | routing_columns
    )


def _decode_vector(value: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype)


def _get_routing_array(block: pa.Table, name: str) -> np.ndarray:
    return _decode_vector(block[name][0], np.int32)


def _send_messages(step: Superstep, block: pa.Table, state: State) -> pa.Table:
    (outgoing, retained), block_id, peers = (
        step.send(state),
        block["block"][0].as_py(),
        _get_routing_array(block, "peers").tolist(),
    )
    contributions = (outgoing * _decode_vector(block["shares"][0])).take(
        _get_routing_array(block, "sent_rows")
    )
    sums = np.split(
        np.bincount(_get_routing_array(block, "sent_slots"), contributions),
        _get_routing_array(block, "starts"),
    )[1:]
    headers = {
        "block": [block_id, *peers],
        "origin": [_RETAINED_STATE_ORIGIN] + [block_id] * len(peers),
    }
    payloads = [vector.tobytes() for vector in (np.array(retained, float), *sums)]
    return pa.table(
        {name: pa.array(ids, pa.int32()) for name, ids in headers.items()}
        | {"values": payloads}
    )


def _receive_messages(step: Superstep, block: pa.Table, messages: pa.Table) -> State:
    retained, *sums = map(_decode_vector, messages.sort_by("origin")["values"])
    account_count = len(_decode_vector(block["shares"][0]))
    incoming = np.concatenate([np.empty(0), *sums])
    inflow = np.bincount(
        _get_routing_array(block, "received_rows"),
        incoming.take(_get_routing_array(block, "received_slots")),
        account_count,
    )
    return step.receive(retained.reshape(-1, account_count), inflow.astype(float))


def _run_first_superstep(
    step: Superstep, columns: Sequence[str], block: pa.Table, rows: pa.Table
) -> pa.Table:
    aligned_rows = rows.take(positions(block["accounts"][0].values, rows["src"]))
    return _send_messages(
        step, block, [aligned_rows[name].to_numpy() for name in columns]
    )


def _run_next_superstep(
    last: Superstep, step: Superstep, block: pa.Table, messages: pa.Table
) -> pa.Table:
    return _send_messages(step, block, _receive_messages(last, block, messages))


def _finalize_supersteps(
    last: Superstep, columns: Sequence[str], block: pa.Table, messages: pa.Table
) -> pa.Table:
    return pa.table(
        [block["accounts"][0].values, *_receive_messages(last, block, messages)],
        ["src", *columns],
    )


def _block_id_expr(key: str, count: int) -> str:
    return f"int(pmod(xxhash64({key}), {count}))"


@dataclass(frozen=True)
class LinkBlocks:
    """A graph partitioned into ``count`` blocks, with one cached row per non-empty block."""

    table: DataFrame
    count: int

    def _meet(
        self, messages: DataFrame, func: Callable, schema: str, *extra_columns: str
    ) -> DataFrame:
        blocks = self.table.selectExpr(
            "block", "shares", *_ROUTING_COLUMNS, *extra_columns
        ).groupBy("block")
        grouped_messages = messages.repartitionById(self.count, "block").groupBy(
            "block"
        )
        return blocks.cogroup(grouped_messages).applyInArrow(
            lambda block, rows: func(block, rows), schema
        )

    def after(
        self, supersteps: Sequence[Superstep], state: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Chain supersteps into one plan. ``state`` has one row per account ``src``; ``columns`` names the outputs."""
        run_first = partial(
            _run_first_superstep, supersteps[0], state.drop("src").columns
        )
        messages = self._meet(
            with_sql_columns(state, block=_block_id_expr("src", self.count)),
            run_first,
            _MESSAGE_SCHEMA,
            "accounts",
        )
        for previous_step, step in zip(supersteps, supersteps[1:]):
            messages = self._meet(
                messages,
                partial(_run_next_superstep, previous_step, step),
                _MESSAGE_SCHEMA,
            )
        schema = ", ".join(
            [
                f"src {dict(state.dtypes)['src']}",
                *(f"{name} double" for name in columns),
            ]
        )
        return self._meet(
            messages,
            partial(_finalize_supersteps, supersteps[-1], columns),
            schema,
            "accounts",
        )


def _build_link_endpoints(links: DataFrame, count: int) -> DataFrame:
    """Build routing rows for both ends of each link. Between two blocks, links with the same ``via`` share a slot."""

    def build_side(local_column: str, peer_column: str, is_sent: str) -> DataFrame:
        block_exprs = (
            f"{_block_id_expr(local_column, count)} AS block",
            f"{_block_id_expr(peer_column, count)} AS peer",
        )
        via = "IF(is_relayed, src, dst) AS via"
        endpoints = links.selectExpr(
            *block_exprs,
            f"{local_column} AS acct",
            via,
            "is_relayed",
            f"{is_sent} AS is_sent",
        )
        return endpoints.filter("is_relayed != is_sent").union(
            endpoints.filter("is_relayed = is_sent").distinct()
        )

    return build_side("src", "dst", "true").union(build_side("dst", "src", "false"))


@contextmanager
def link_blocks(
    pairs: DataFrame, accounts: DataFrame, damping: float
) -> Iterator[LinkBlocks]:
    """Partition distinct pairs and all their accounts into cached blocks. Link weights are ``damping / out_degree``."""
    spark = pairs.sparkSession
    is_hot = f"out_degree > {slice_rows(spark)}"
    graph_size, hot_count = accounts.selectExpr(
        f"count(*) + {total('out_degree')}", f"count_if({is_hot})"
    ).first()
    # With a single partition, Spark would reshuffle both sides of the cogroup.
    block_count = max(
        choose_num_partitions(spark, int(graph_size), *LINKS_PER_BLOCK), 2
    )
    links = pairs.selectExpr("from_acct AS src", "to_acct AS dst").dropna()
    if hot_count:
        hot_senders = materialize(
            accounts.filter(is_hot).selectExpr("acct AS src", "true AS is_busy")
        )
        links = salted_join(links, hot_senders, "src", "dst", "left")
    endpoints = _build_link_endpoints(
        with_sql_columns(
            links, is_relayed="is_busy IS NOT NULL" if hot_count else "false"
        ),
        block_count,
    )
    share_expr = f"{double(damping)} / greatest(out_degree, 1) AS share"
    vertices = accounts.selectExpr(
        f"{_block_id_expr('acct', block_count)} AS block", "acct", share_expr
    )
    vertices, endpoints = (
        df.repartitionById(block_count, "block").groupBy("block")
        for df in (vertices, endpoints)
    )
    binary_fields = ", ".join(
        f"{name} binary" for name in ("shares", *_ROUTING_COLUMNS)
    )
    schema = (
        f"block int, accounts array<{dict(accounts.dtypes)['acct']}>, {binary_fields}"
    )
    routing_table = materialize(
        vertices.cogroup(endpoints).applyInArrow(_routed, schema)
    )
    with cached(routing_table.repartitionById(block_count, "block")) as table:
        yield LinkBlocks(table, block_count)
