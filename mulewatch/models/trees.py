"""Loading, scoring and feature importance for tree ensembles stored as a table with one tree per row."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.matrices import to_list_array, to_matrix
from mulewatch.functions.numeric import sigmoid
from mulewatch.functions.text import quote_identifier
from mulewatch.operators.skew import top_k_with_rank
from mulewatch.sources.tables import SchemaError

MAX_TREES = 100_000
MAX_REPORTED_IMPORTANCES = 70


def feature_vector(columns: Sequence[str]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'double({quote_identifier(name)})' for name in columns)}) AS array<double>)"
    )


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node, with the root at index 0.

    Values below the threshold go left, and a leaf's child indices point to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, *arrays: np.ndarray) -> Tree:
        """Build a tree from its node arrays, given in field order, and compute its depth."""
        children, level, depth = arrays[2].tolist(), [0], 0
        while level := [
            child for node in level for child in children[node] if child != node
        ]:
            depth += 1
            if depth >= len(children):
                raise SchemaError("the nodes of a tree form a cycle")
        return cls(*arrays, depth)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        node = np.zeros(len(rows), np.intp)
        for _ in range(self.depth):
            goes_right = rows.take(
                row_offsets + self.feature.take(node)
            ) >= self.threshold.take(node)
            node = self.children.take(2 * node + goes_right)
        return self.value.take(node)


@dataclass(frozen=True)
class Ensemble:
    """The trees of each fold's model, and the features they split on."""

    features: tuple[str, ...]
    folds: dict[int, list[Tree]]

    @classmethod
    def from_table(cls, trees: DataFrame) -> Ensemble:
        table = trees.select("fold", "round_no", "nodes").limit(MAX_TREES + 1).toArrow()
        if len(table) > MAX_TREES:
            raise ValueError(f"expected at most {MAX_TREES:,} trees, found more")
        table = table.sort_by([("fold", "ascending"), ("round_no", "ascending")])
        node_lists = table["nodes"].combine_chunks()
        nodes = node_lists.flatten()
        sizes = node_lists.value_lengths().to_numpy()
        features = nodes.field("feature").drop_null().unique().sort()

        def get_numeric_field(name: str) -> np.ndarray:
            return nodes.field(name).fill_null(0).to_numpy()

        is_leaf = nodes.field("feature").is_null().to_numpy(zero_copy_only=False)
        starts = sizes.cumsum() - sizes
        node_indices = np.arange(len(nodes)) - starts.repeat(sizes)
        children = np.stack(
            [
                np.where(is_leaf, node_indices, get_numeric_field(f"{side}_child"))
                for side in ("left", "right")
            ],
            axis=1,
        )
        feature_indices = (
            pc.index_in(nodes.field("feature"), features)
            .fill_null(0)
            .to_numpy()
            .astype(np.intp)
        )
        arrays = (
            feature_indices,
            get_numeric_field("threshold"),
            children,
            get_numeric_field("cover"),
            get_numeric_field("leaf_value") * is_leaf,
        )
        folds = defaultdict(list)
        for fold, start, size in zip(
            table["fold"].to_pylist(), starts.tolist(), sizes.tolist()
        ):
            folds[fold].append(
                Tree.of(*(array[start : start + size] for array in arrays))
            )
        return cls(tuple(features.to_pylist()), dict(folds))

    def of_fold(self, fold: int) -> Ensemble:
        return Ensemble(self.features, {fold: self.folds[fold]})

    def inputs(self, df: DataFrame) -> Column:
        """Return the feature vector column, after checking that ``df`` has every required feature."""
        missing = [name for name in self.features if name not in df.columns]
        if missing:
            raise SchemaError(
                f"the trees split on features that do not exist: {', '.join(missing)}"
            )
        return feature_vector(self.features)


def with_margins(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``margins``: per fold, the sum of the leaf values that the row reaches."""

    @F.arrow_udf("array<double>")
    def margins(vectors: pa.Array) -> pa.Array:
        rows = to_matrix(vectors, len(ensemble.features))
        fold_margins = np.zeros((len(ensemble.folds), len(rows)))
        for margin, trees in zip(fold_margins, ensemble.folds.values()):
            for tree in trees:
                margin += tree.predict(rows)
        return to_list_array(fold_margins.T)

    return df.withColumn("margins", margins(ensemble.inputs(df)))


def with_probability(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``prob``, the mean predicted probability across folds."""
    if not ensemble.folds:
        raise ValueError("there are no trees to score with")
    prob_sum_expr = " + ".join(
        sigmoid(f"margins[{index}]") for index in range(len(ensemble.folds))
    )
    return with_sql_columns(
        with_margins(df, ensemble), prob=f"({prob_sum_expr}) / {len(ensemble.folds)}"
    ).drop("margins")


def feature_importance(
    trees: DataFrame,
    features: Sequence[str] = (),
    limit: int = MAX_REPORTED_IMPORTANCES,
) -> DataFrame:
    """Rank features by their average gain per split, averaged over all folds. A fold without the feature counts as 0.

    Any ``features`` given are listed even if no tree uses them.
    """
    splits = trees.selectExpr("fold", "inline(nodes)").filter("feature IS NOT NULL")
    per_fold = aggregate(
        splits, ["fold", "feature"], gain="avg(gain)", splits="count(*)"
    )
    requested_features = trees.sparkSession.range(1).select(
        F.explode(F.lit(list(features)).cast("array<string>")).alias("feature")
    )
    overall = aggregate(
        per_fold.unionByName(requested_features, allowMissingColumns=True),
        ["feature"],
        mean_gain="coalesce(sum(gain), 0)",
        split_count="coalesce(sum(splits), 0)",
        fold_count="count(fold)",
    )
    num_folds = trees.selectExpr("greatest(count(DISTINCT fold), 1)").scalar()
    return top_k_with_rank(
        overall.withColumn("mean_gain", F.col("mean_gain") / num_folds),
        ["-mean_gain", "feature"],
        limit,
    )
