"""Partition the graph into edge blocks that each fit in a task, regardless of degree skew.

Every account has a *home* block, which normally holds all its incoming edges. The incoming edges of a high-degree
account are spread across *overflow* blocks instead. Edges are partitioned once and cached; after that only account
states are shuffled, once per block that reads them rather than once per edge. An account with few reader blocks
lists them inline. The readers of a high-fan-out account are stored in a routing table instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mulewatch.functions.frames import (
    aggregate,
    cached,
    with_sql_columns,
    choose_num_partitions,
    union_all,
)
from mulewatch.functions.matrices import pack_vector_column
from mulewatch.functions.numeric import total
from mulewatch.operators.edges import COMPACT_EDGE_COLUMNS, EdgeEncoder
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.operators.skew import Salting, salted_join, slice_rows, with_position
from mulewatch.sources.scratch import materialize

EDGES_PER_BLOCK = (10_000, 200_000)
MAX_PARTITIONS = 20_000

# A task holds several copies of each source vertex's state, so double precision needs smaller blocks.
MAX_FLOAT64_EDGES = 64_000

# Maximum number of reader blocks listed in one row, and maximum fan-in when aggregating an account's messages.
MAX_INLINE_READERS = 128

# Sentinel in an account's ``readers`` list that stands for the blocks stored in the routing table.
ROUTED_MARKER = -1

_EDGE_COLUMNS = ("block", "key", "src", "dst", *COMPACT_EDGE_COLUMNS)


@dataclass(frozen=True)
class Graph:
    """Vertices ``(acct, x, ...)`` whose vectors hold ``node_features``, and edges in the encoder's compact form."""

    vertices: DataFrame
    edges: DataFrame
    node_features: tuple[str, ...]
    encoder: EdgeEncoder
    numbers: AccountIdEncoder | None = None

    def numbered(self) -> Graph:
        """Materialize the graph with account keys encoded as numeric IDs, since training shuffles them many times."""
        vertices = materialize(self.vertices)
        id_encoder = AccountIdEncoder(vertices)
        edges = materialize(id_encoder.encode(self.edges, "src", "dst"))
        return replace(
            self,
            vertices=id_encoder.encode(vertices, "acct"),
            edges=edges,
            numbers=id_encoder,
        )

    def under(self, numbers: AccountIdEncoder) -> Graph:
        """Encode account keys like ``numbered``, but skip materializing, for a graph that is partitioned only once."""
        edges = numbers.encode(self.edges, "src", "dst")
        return replace(
            self,
            vertices=numbers.encode(self.vertices, "acct"),
            edges=edges,
            numbers=numbers,
        )

    def with_own_keys(self, block: DataFrame) -> DataFrame:
        """Apply the graph's account ID encoding, if any, to the ``acct`` column of ``block``."""
        return self.numbers.encode(block, "acct") if self.numbers else block


@dataclass(frozen=True)
class EdgeBlocks:
    """The cached edges of the blocks whose IDs are in ``numbers``. A task processes its blocks one at a time."""

    edges: DataFrame
    numbers: range

    @staticmethod
    def _partitioned(rows: DataFrame, numbers: range) -> DataFrame:
        in_range = rows.filter(f"block >= {numbers.start} AND block < {numbers.stop}")
        # Spark would reshuffle both sides of the cogroup if they had a single partition.
        return in_range.repartitionById(
            min(max(len(numbers), 2), MAX_PARTITIONS), "block"
        )

    @classmethod
    def place(
        cls, edges: DataFrame, numbers: range, cache_stack: ExitStack
    ) -> EdgeBlocks:
        sorted_edges = cls._partitioned(edges, numbers).sortWithinPartitions(
            "block", "dst"
        )
        return cls(cache_stack.enter_context(cached(sorted_edges)), numbers)

    def accounts(self) -> DataFrame:
        """Return distinct ``(block, acct)`` pairs for the endpoints of each block's edges."""
        return self.edges.selectExpr(
            "block", "explode(array(src, dst)) AS acct"
        ).distinct()

    def meet(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        edge_filter: str = "true",
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Shuffle ``messages`` to these blocks, cogroup them with the filtered edges and apply ``func`` per block."""
        edges = self.edges.filter(edge_filter).selectExpr(
            *_EDGE_COLUMNS, *extra_columns
        )
        partitioned_messages = self._partitioned(messages, self.numbers)
        return (
            edges.groupBy("block")
            .cogroup(partitioned_messages.groupBy("block"))
            .applyInArrow(func, schema)
        )


class RoutingTable:
    """``(acct, block)`` pairs that map each high-fan-out account to its reader blocks, excluding its home block."""

    def __init__(self, table: DataFrame) -> None:
        self._salting = Salting(table, "acct")
        self._table = self._salting.spread(table, "block")

    def copies(self, messages: DataFrame) -> DataFrame:
        """Replicate each routed message once per reader ``block``, using a salted join to spread the work."""
        routed = self._salting.replicate(
            messages.filter(f"array_contains(readers, {ROUTED_MARKER})")
        )
        return routed.join(self._table, self._salting.join_keys).drop("_salt")


@dataclass(frozen=True)
class BlockedGraph:
    """A partitioned graph. ``vertices`` also have ``state`` (packed ``x``) and ``readers`` (the blocks that need it).

    ``hop`` is a SQL expression for how many hops a vertex, or an edge's receiver, lies upstream of the target
    accounts. Once a network's first layer has run, ``hidden_states`` holds its output as materialized messages.
    """

    vertices: DataFrame
    home: EdgeBlocks
    overflow: EdgeBlocks | None
    routes: RoutingTable | None
    edge_vectors: Callable[[pa.Table], np.ndarray]
    dtype: type[np.floating]
    fan_in: int
    hop: str = "0"
    hidden_states: DataFrame | None = None

    @property
    def block_count(self) -> int:
        return (self.overflow or self.home).numbers.stop


def home_block_expr(acct: str, home_ids: range) -> str:
    return f"int(pmod(xxhash64({acct}), {len(home_ids)}))"


def _assign_blocks(graph: Graph, max_edges: int) -> tuple[DataFrame, range, range]:
    """Return the edges with a ``block`` column, and the ID ranges of the home and overflow blocks."""
    spark = graph.edges.sparkSession
    skew_threshold = slice_rows(spark)
    edges = graph.edges.filter("src != dst")
    in_degrees = materialize(aggregate(edges, ["dst"], load="count(*)"))
    is_skewed = f"load > {skew_threshold}"
    num_home_edges, num_overflow_edges = in_degrees.selectExpr(
        total("load", f"NOT {is_skewed}"), total("load", is_skewed)
    ).first()
    home_ids = range(
        choose_num_partitions(
            spark,
            num_home_edges + graph.vertices.count(),
            EDGES_PER_BLOCK[0],
            max_edges,
        )
    )
    if not num_overflow_edges:
        return (
            with_sql_columns(edges, block=home_block_expr("dst", home_ids)),
            home_ids,
            range(0),
        )

    num_overflow_blocks = choose_num_partitions(
        spark, num_overflow_edges, skew_threshold, max_edges
    )
    # Number the splits of all high-degree accounts consecutively and assign them round-robin to balance the blocks.
    split_counts = in_degrees.filter(is_skewed).selectExpr(
        "dst", f"ceil(load / {skew_threshold}) AS parts"
    )
    skewed_accounts = materialize(
        with_position(split_counts, [], ["dst"], "parts").drop("group_size")
    )
    split_expr = "position + pmod(xxhash64('part', txn_id), parts)"
    block_expr = f"IF(parts IS NULL, {home_block_expr('dst', home_ids)}, int({home_ids.stop} + pmod({split_expr}, {num_overflow_blocks})))"
    assigned_edges = with_sql_columns(
        salted_join(edges, skewed_accounts, "dst", "txn_id", "left"), block=block_expr
    )
    return (
        assigned_edges,
        home_ids,
        range(home_ids.stop, home_ids.stop + num_overflow_blocks),
    )


def _split_inline_and_routed(
    block_accounts: DataFrame, home_ids: range
) -> tuple[DataFrame, RoutingTable | None]:
    """Split ``(block, acct)`` pairs into inline readers, including ``ROUTED_MARKER`` rows, and the routing table."""
    block_accounts = materialize(block_accounts)
    high_fanout = materialize(
        aggregate(block_accounts, ["acct"], reach="count(*)").filter(
            f"reach > {MAX_INLINE_READERS}"
        )
    )
    if high_fanout.isEmpty():
        return block_accounts, None
    flagged = materialize(
        salted_join(block_accounts, high_fanout, "acct", "block", "left")
    )
    routes = flagged.filter(
        f"reach IS NOT NULL AND block != {home_block_expr('acct', home_ids)}"
    ).select("acct", "block")
    inline = (
        flagged.filter("reach IS NULL")
        .select("acct", "block")
        .union(high_fanout.selectExpr("acct", str(ROUTED_MARKER)))
    )
    return inline, RoutingTable(materialize(routes))


@contextmanager
def blocked(
    graph: Graph, dtype: type[np.floating] = np.float64
) -> Iterator[BlockedGraph]:
    """Partition the graph and keep its edge blocks cached until the context exits. Self-transfers are excluded."""
    max_edges = (
        min(EDGES_PER_BLOCK[1], MAX_FLOAT64_EDGES)
        if dtype == np.float64
        else EDGES_PER_BLOCK[1]
    )
    edges, home_ids, overflow_ids = _assign_blocks(graph, max_edges)
    edges = with_sql_columns(edges, key="xxhash64(txn_id)").drop(
        "txn_id", "parts", "position"
    )
    with ExitStack() as cache_stack:
        home = EdgeBlocks.place(edges, home_ids, cache_stack)
        overflow = (
            EdgeBlocks.place(edges, overflow_ids, cache_stack) if overflow_ids else None
        )
        block_accounts = union_all(
            blocks.accounts() for blocks in (home, overflow) if blocks
        )
        routes = None
        if len(home_ids) + len(overflow_ids) > MAX_INLINE_READERS:
            block_accounts, routes = _split_inline_and_routed(block_accounts, home_ids)
        vertices = graph.vertices.join(
            aggregate(block_accounts, ["acct"], readers="collect_list(block)"),
            "acct",
            "left",
        )
        readers_expr = f"array_union(coalesce(readers, array()), array({home_block_expr('acct', home_ids)}))"
        vertices = materialize(
            with_sql_columns(vertices, readers=readers_expr).withColumn(
                "state", pack_vector_column("x", dtype)
            )
        )
        yield BlockedGraph(
            vertices,
            home,
            overflow,
            routes,
            graph.encoder.expander(dtype),
            dtype,
            MAX_INLINE_READERS,
        )
