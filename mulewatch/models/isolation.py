"""Isolation forest (Liu, Ting and Zhou, 2008): accounts isolated by few random splits are anomalous.

Each account has a deterministic random sample key (``lot``) per tree, and each tree samples the accounts with the
lowest keys. Bottom-k samples are mergeable: the sample of a union of two tables is the bottom k of their two samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mulewatch.functions.draws import draw, uniform
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.matrices import to_matrix
from mulewatch.functions.numeric import double
from mulewatch.models.trees import Ensemble, feature_vector, with_margins
from mulewatch.settings import SEED
from mulewatch.sources.tables import BOOSTED_TREES, SchemaError

NUM_TREES = 100
SAMPLE_SIZE = 256
EULER_GAMMA = 0.5772157

FOREST_SCHEMA = f"{BOOSTED_TREES.ddl}, input_names array<string>, sample_size int"


def expected_path_length(size: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``size`` accounts."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + EULER_GAMMA) - 2 * (size - 1) / size


def _build_tree(
    sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> list[dict]:
    """Build the nodes of one tree. A leaf's value is the path length of the accounts that reach it."""
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    while len(nodes) < len(queue):
        rows, depth = queue[len(nodes)]
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_columns = np.flatnonzero(low < high)
        node = {"cover": float(len(rows))}
        if depth == max_depth or not len(splittable_columns):
            node["leaf_value"] = depth + expected_path_length(len(rows))
        else:
            column = rng.choice(splittable_columns)
            fraction = rng.random()
            split_point = (1 - fraction) * low[column] + fraction * high[column]
            threshold = min(
                max(split_point, math.nextafter(low[column], math.inf)), high[column]
            )
            node |= {"feature": features[column], "threshold": threshold}
            node |= {"left_child": len(queue), "right_child": len(queue) + 1}
            left_mask = rows[:, column] < threshold
            queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
        nodes.append(node)
    return nodes


def _select_lowest_sample_keys(candidates: DataFrame) -> DataFrame:
    ranked = with_sql_columns(
        candidates, rank="row_number() OVER (PARTITION BY tree ORDER BY lot, acct)"
    )
    return ranked.where(f"rank <= {SAMPLE_SIZE}").select("tree", "lot", "acct", "x")


def _sample_key_threshold(account_count: int) -> str:
    # Oversample by a factor of three, so the probability that a tree gets too few candidates is below 1e-100.
    return double(3 * SAMPLE_SIZE / max(account_count, 1))


def select_forest_candidates(
    accounts: DataFrame, account_count: int, trees: int = NUM_TREES, seed: int = SEED
) -> DataFrame:
    """Return the accounts that any tree may sample, with their minimum sample key in ``lowest``.

    Selection depends only on the account key. At most about ``3 * SAMPLE_SIZE`` per tree remain, for any input size.
    """
    with_min_key = with_sql_columns(
        accounts, lowest=f"-expm1(ln({uniform('lowest lot', seed, 'acct')}) / {trees})"
    )
    return with_min_key.where(f"lowest <= {_sample_key_threshold(account_count)}")


def draw_forest_sample(
    accounts: DataFrame,
    features: Sequence[str],
    account_count: int,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Draw an independent uniform sample of accounts for each tree, as ``(tree, lot, acct, x)`` rows.

    An account's minimum sample key is drawn first and the rest above it, which keeps all keys independent and uniform.
    The many accounts whose minimum is too high for any tree can thus be filtered out before the per-tree explode.
    """
    candidates = with_sql_columns(
        select_forest_candidates(
            accounts.select("acct", feature_vector(features).alias("x")),
            account_count,
            trees,
            seed,
        ),
        luckiest=f"pmod({draw('luckiest tree', seed, 'acct')}, {trees})",
    )
    exploded = with_sql_columns(candidates, tree=f"explode(sequence(0, {trees - 1}))")
    key_expr = f"lowest + IF(tree = luckiest, 0, (1 - lowest) * {uniform('other lot', seed, 'acct', 'tree')})"
    return _select_lowest_sample_keys(
        with_sql_columns(exploded, lot=key_expr).where(
            f"lot <= {_sample_key_threshold(account_count)}"
        )
    )


def merge_samples(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two samples drawn with the same seed. An account in both keeps its newer feature values."""
    combined = with_sql_columns(older, is_newer="false").unionByName(
        with_sql_columns(newer, is_newer="true")
    )
    return _select_lowest_sample_keys(
        aggregate(combined, ["tree", "lot", "acct"], x="max_by(x, is_newer)")
    )


def build_forest(
    sample: DataFrame, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Build each tree in a task from the output of ``draw_forest_sample``, and return ``FOREST_SCHEMA`` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(FOREST_SCHEMA))

    def fit_tree(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        nodes = _build_tree(
            to_matrix(group["x"], len(features)),
            features,
            np.random.default_rng([seed, tree_id]),
        )
        row = {"tree_id": tree_id, "fold": 0, "round_no": tree_id, "nodes": nodes}
        return pa.Table.from_pylist(
            [row | {"input_names": list(features), "sample_size": len(group)}],
            arrow_schema,
        )

    return (
        sample.select("tree", "x").groupBy("tree").applyInArrow(fit_tree, FOREST_SCHEMA)
    )


def fit_isolation_forest(
    accounts: DataFrame,
    features: Sequence[str],
    account_count: int,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Sample the accounts and build a forest from the sample."""
    return build_forest(
        draw_forest_sample(accounts, features, account_count, trees, seed),
        features,
        seed,
    )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest that can score any DataFrame containing its ``features``."""

    features: tuple[str, ...]
    sample_size: int
    trees: Ensemble

    @classmethod
    def from_table(cls, forest_df: DataFrame) -> IsolationForest:
        features, sample_size = forest_df.select(
            "input_names", "sample_size"
        ).first() or ((), 0)
        return cls(tuple(features), sample_size, Ensemble.from_table(forest_df))

    @classmethod
    def fitted(
        cls,
        accounts: DataFrame,
        features: Sequence[str],
        account_count: int,
        trees: int = NUM_TREES,
        seed: int = SEED,
    ) -> IsolationForest:
        """Fit a forest on ``account_count`` accounts. The input must include all ``select_forest_candidates`` rows."""
        ensemble = Ensemble.from_table(
            fit_isolation_forest(accounts, features, account_count, trees, seed)
        )
        return cls(tuple(features), min(SAMPLE_SIZE, account_count), ensemble)

    def scored(self, accounts: DataFrame, undefined: float | None = None) -> DataFrame:
        """Add ``iforest_anomaly_score``, from -0.5 to 0.5, where lower is more anomalous.

        A forest fitted on fewer than two accounts has no splits, so every row gets the score ``undefined``.
        """
        missing = [name for name in self.features if name not in accounts.columns]
        if missing:
            raise SchemaError(
                f"the forest was fitted on features that do not exist: {', '.join(missing)}"
            )
        if self.sample_size < 2:
            return with_sql_columns(accounts, iforest_anomaly_score=double(undefined))
        expected_total_length = len(self.trees.folds[0]) * expected_path_length(
            self.sample_size
        )
        score_expr = f"0.5 - pow(2, -margins[0] / {double(expected_total_length)})"
        return with_sql_columns(
            with_margins(accounts, self.trees), iforest_anomaly_score=score_expr
        ).drop("margins")


def with_isolation_score(
    accounts: DataFrame,
    features: Sequence[str],
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Fit a forest on ``accounts`` and add their anomaly scores. If there is only one account, it scores 0."""
    return IsolationForest.fitted(
        accounts, features, accounts.count(), trees, seed
    ).scored(accounts, undefined=0)
