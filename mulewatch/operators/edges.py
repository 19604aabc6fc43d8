"""Build the graph's edges, one per transfer, and encode their attribute vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, collect_bounded, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.operators.accounts import get_all_accounts, get_alerted_as_of, with_label
from mulewatch.operators.scaling import (
    Moments,
    fit_moments,
    build_moments_table,
    read_moments,
    standardize,
)
from mulewatch.operators.skew import with_gap, with_position

NO_PREVIOUS_EDGE = -1
MAX_ATTRIBUTES = 10_000

# Numeric attributes map a name to an edge column; categorical attributes map a name prefix to an edge column.
NUMERIC_ATTRIBUTES = {
    "amount": "amount_twd",
    "time_delta": "time_delta",
    "epoch_seconds": "epoch_seconds",
}
CATEGORICAL_ATTRIBUTES = {"curr_": "currency", "chan_": "channel"}
COMPACT_EDGE_COLUMNS = (*NUMERIC_ATTRIBUTES.values(), *CATEGORICAL_ATTRIBUTES.values())


def build_vertices(
    transfers: DataFrame,
    alerts: DataFrame,
    scoring_list: DataFrame,
    split_day: float | None,
) -> DataFrame:
    """Return ``(acct, label)`` for every account in the graph. Only alerts known as of the split day give label 1."""
    return with_label(
        get_all_accounts(transfers, alerts, scoring_list),
        get_alerted_as_of(alerts, split_day),
    )


def index_vertices(vertices: DataFrame) -> DataFrame:
    """Add a zero-based ``vertex_index``, ordered by account key."""
    return (
        with_position(vertices, [], ["acct"])
        .withColumnRenamed("position", "vertex_index")
        .drop("group_size")
    )


def build_edges(transfers: DataFrame) -> DataFrame:
    """Convert transfers to edges with non-null ``src`` and ``dst``, keeping parallel edges and self-loops."""
    edges = transfers.withColumnsRenamed({"from_acct": "src", "to_acct": "dst"})
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def with_time_delta(edges: DataFrame, time_column: str = "epoch_seconds") -> DataFrame:
    """Add the seconds since the sender's previous edge, or -1 for its first edge and edges without a timestamp."""
    gaps = with_gap(edges, ["src"], time_column, "txn_id", "time_delta")
    return with_sql_columns(
        gaps, time_delta=f"coalesce(time_delta, {NO_PREVIOUS_EDGE})"
    )


@dataclass(frozen=True)
class EdgeEncoder:
    """Encodes edges as standardised attribute vectors, using per-attribute statistics stored in vector order."""

    moments: dict[str, Moments]

    @classmethod
    def fit(cls, edges: DataFrame, vocabulary_df: DataFrame) -> EdgeEncoder:
        """Fit on the training edges. ``vocabulary_df`` adds categories so later edges share the same vector layout."""
        columns = CATEGORICAL_ATTRIBUTES.values()
        rows = edges.selectExpr(*columns, "1 AS weight").union(
            vocabulary_df.selectExpr(*columns, "0 AS weight")
        )
        combinations = aggregate(rows, list(columns), weight="sum(weight)")
        unpivoted = combinations.unpivot("weight", list(columns), "category", "level")
        levels = aggregate(unpivoted, ["category", "level"], ones="sum(weight)")
        level_rows = collect_bounded(levels, MAX_ATTRIBUTES, "currencies and channels")

        numeric_moments = fit_moments(edges, list(NUMERIC_ATTRIBUTES.values()))
        edge_count = numeric_moments["time_delta"].value_count
        moments = {
            name: numeric_moments[column] for name, column in NUMERIC_ATTRIBUTES.items()
        }
        for prefix, column in CATEGORICAL_ATTRIBUTES.items():
            counts = {
                row.level: row.ones
                for row in level_rows
                if row.category == column and row.level is not None
            }
            moments |= {
                prefix + level: Moments.of_indicator(counts[level], edge_count)
                for level in sorted(counts)
            }
        return cls(moments)

    @classmethod
    def from_table(cls, table: DataFrame) -> EdgeEncoder:
        return cls(read_moments(table, MAX_ATTRIBUTES + len(NUMERIC_ATTRIBUTES)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return build_moments_table(spark, self.moments)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.moments)

    def _indicator_values(self) -> list[tuple[float, float]]:
        """Return the z-scores of 0 and 1 for each attribute."""
        return [
            (moments.z_score(0), moments.z_score(1))
            for moments in self.moments.values()
        ]

    def compact(self, edges: DataFrame) -> DataFrame:
        """Return ``(txn_id, src, dst)`` and ``COMPACT_EDGE_COLUMNS``, a lossless and much smaller form of the vector.

        Numeric columns are standardised. Each category is replaced by its one-hot index, or 0 if it is null or unseen.
        """
        names = F.lit(list(self.moments))
        category_indices = {
            column: F.greatest(
                F.array_position(names, F.expr(f"'{prefix}' || {column}")) - 1, F.lit(0)
            ).cast("int")
            for prefix, column in CATEGORICAL_ATTRIBUTES.items()
        }
        numeric_moments = {
            column: self.moments[name] for name, column in NUMERIC_ATTRIBUTES.items()
        }
        return (
            standardize(edges, numeric_moments)
            .withColumns(category_indices)
            .select("txn_id", "src", "dst", *COMPACT_EDGE_COLUMNS)
        )

    def encode(self, edges: DataFrame) -> DataFrame:
        """Return ``(txn_id, src, dst, attr)``, where ``attr`` is the dense attribute vector."""
        category_columns = ", ".join(CATEGORICAL_ATTRIBUTES.values())
        exprs = [
            f"IF({index} IN ({category_columns}), {double(on)}, {double(off)})"
            for index, (off, on) in enumerate(self._indicator_values())
        ]
        exprs[: len(NUMERIC_ATTRIBUTES)] = NUMERIC_ATTRIBUTES.values()
        return self.compact(edges).selectExpr(
            "txn_id", "src", "dst", f"array({', '.join(exprs)}) AS attr"
        )

    def expander(self, dtype: np.dtype) -> Callable[[pa.Table], np.ndarray]:
        """Return a function that expands compact edges into a dense attribute matrix inside a Spark task."""
        off, on = np.array(self._indicator_values(), dtype).T

        def expand(edges: pa.Table) -> np.ndarray:
            vectors = np.tile(off, (len(edges), 1))
            for column in CATEGORICAL_ATTRIBUTES.values():
                indices = edges[column].to_numpy()
                vectors[np.arange(len(edges)), indices] = on[indices]
            for index, column in enumerate(NUMERIC_ATTRIBUTES.values()):
                vectors[:, index] = edges[column].to_numpy()
            return vectors

        return expand
