"""Train/validation splits, cross-validation folds, vertex masking and neighbourhood sampling.

Sample sizes are exact. Random values are hashes of the seed and the row's key, so they do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mulewatch.functions.draws import draw, permute_index
from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.operators.skew import salted_join, with_position
from mulewatch.settings import SEED, FinetuneSettings, PretrainSettings
from mulewatch.sources.scratch import materialize

TRAIN = "train"
VALIDATION = "validation"
UNUSED = "unused"


def chronological_holdout(
    alerted: DataFrame, train_share: float = FinetuneSettings.train_share
) -> DataFrame:
    """Split alerted accounts by ``event_date`` into training (earlier) and validation (later) sets.

    If there is only one account, its ``split`` is null.
    """
    split_expr = f"IF(position < floor({double(train_share)} * group_size), '{TRAIN}', '{VALIDATION}')"
    ranked = with_position(alerted, [], ["event_date", "acct"])
    return ranked.selectExpr(
        "acct", "event_date", f"IF(group_size < 2, NULL, {split_expr}) AS split"
    )


def sample_negatives(
    vertices: DataFrame,
    holdout: DataFrame,
    negatives_per_positive: int = FinetuneSettings.negatives_per_positive,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(acct, label, split)`` for the holdout's positives and the label-0 accounts.

    Negatives are sampled for training first, then for validation. The rest are marked as unused.
    """
    holdout = materialize(holdout)
    train_count, total_count = holdout.selectExpr(
        f"count_if(split = '{TRAIN}')", "count(split)"
    ).first()
    candidates = vertices.filter("label = 0").selectExpr(
        "acct", "label", f"{draw('negatives', seed, 'acct')} AS lot"
    )
    split_expr = (
        f"CASE WHEN position < {train_count * negatives_per_positive} THEN '{TRAIN}' "
        f"WHEN position < {total_count * negatives_per_positive} THEN '{VALIDATION}' ELSE '{UNUSED}' END"
    )
    negatives = with_position(candidates, [], ["lot", "acct"]).selectExpr(
        "acct", "label", f"{split_expr} AS split"
    )
    return negatives.unionByName(
        holdout.selectExpr(
            "acct", "1 AS label", f"coalesce(split, '{UNUSED}') AS split"
        )
    )


def assign_stratified_folds(
    labelled: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Return ``(acct, label, fold)``, assigning each label's accounts to folds round-robin in random order.

    Within each label, fold sizes differ by at most 1.
    """
    randomized = labelled.selectExpr(
        "acct", "label", f"{draw('folds', seed, 'acct')} AS lot"
    )
    ranked = with_position(randomized, ["label"], ["lot", "acct"])
    return ranked.selectExpr("acct", "label", f"int(position % {num_folds}) AS fold")


def positive_weight(condition: str) -> str:
    """Return a SQL aggregate for the negative-to-positive ratio among matching rows, or 1 if none is positive."""
    return f"coalesce(try_divide(count_if({condition} AND label = 0), count_if({condition} AND label = 1)), 1)"


def with_positive_weight(folds_df: DataFrame, num_folds: int) -> DataFrame:
    """Add the positive class weight of the model that holds out the row's fold."""
    weights = folds_df.selectExpr(
        *(positive_weight(f"fold != {fold}") for fold in range(num_folds))
    ).first()
    return with_sql_columns(
        folds_df, positive_weight=f"array({', '.join(map(double, weights))})[fold]"
    )


def shuffle_position_expr(vertex_count: int, epoch: int, seed: int = SEED) -> str:
    """Return SQL that maps ``vertex_index`` to its position in a pre-training epoch's random permutation."""
    return permute_index("vertex_index", vertex_count, f"mask {seed} {epoch}")


def batch_and_mask_exprs(
    position: str, vertex_count: int, settings: PretrainSettings
) -> tuple[str, str]:
    """Return SQL for a vertex's batch ID and mask flag, given its position from ``shuffle_position_expr``."""
    batch_size = settings.batch_size
    batch_rows = (
        f"least({batch_size}, {vertex_count}L - {position} + {position} % {batch_size})"
    )
    return (
        f"{position} div {batch_size}",
        f"{position} % {batch_size} < floor({double(settings.mask_rate)} * {batch_rows})",
    )


def mask_vertices(
    vertices: DataFrame,
    vertex_count: int,
    epoch: int,
    settings: PretrainSettings = PretrainSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Add one epoch's ``batch_id`` and ``masked`` to vertices that have a ``vertex_index``, without a Spark shuffle."""
    batch_expr, mask_expr = batch_and_mask_exprs("place", vertex_count, settings)
    permuted = with_sql_columns(
        vertices, place=shuffle_position_expr(vertex_count, epoch, seed)
    )
    return with_sql_columns(permuted, batch_id=batch_expr, masked=mask_expr).drop(
        "place"
    )


def sample_incoming_edges(
    edges: DataFrame, fanout: int, seed: int = SEED, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``fanout`` incoming edges per account, ranked from 1 in ``pick``. Any prefix is also a valid sample.

    Spark applies the limit in every task before the shuffle, so no single task receives all edges of a high-degree
    account. Each group of ``group_cols`` values is sampled independently.
    """
    random_key = draw("neighbours", seed, "txn_id", *group_cols)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(['dst', *group_cols])} ORDER BY {random_key}, txn_id)"
    return with_sql_columns(edges, pick=rank_expr).filter(f"pick <= {fanout}")


def sample_neighborhoods(
    edges: DataFrame,
    accounts: DataFrame,
    fanouts: tuple[int, int] = FinetuneSettings.fanouts,
    seed: int = SEED,
) -> DataFrame:
    """Sample each account's first-hop and second-hop incoming edges, returned as sorted lists of transaction IDs."""
    hop1_fanout, hop2_fanout = fanouts
    sampled = sample_incoming_edges(
        edges.select("txn_id", "src", "dst"), max(fanouts), seed
    )
    adjacency = materialize(
        aggregate(
            sampled.withColumnRenamed("dst", "acct"),
            ["acct"],
            own_ids=f"sort_array(collect_list(txn_id) FILTER (WHERE pick <= {hop1_fanout}))",
            senders=f"collect_set(src) FILTER (WHERE pick <= {hop1_fanout} AND src != acct)",
            lent_ids=f"collect_list(txn_id) FILTER (WHERE pick <= {hop2_fanout})",
        )
    )
    sender_edges = salted_join(
        adjacency.selectExpr("acct", "explode(senders) AS src"),
        adjacency.selectExpr("acct AS src", "lent_ids"),
        "src",
        "acct",
    )
    second_hop = aggregate(
        sender_edges,
        ["acct"],
        further_ids="sort_array(flatten(collect_list(lent_ids)))",
    )
    incoming_counts = aggregate(
        edges.selectExpr("dst AS acct"), ["acct"], incoming_count="count(*)"
    )
    for df in (incoming_counts, adjacency, second_hop):
        accounts = accounts.join(df, "acct", "left")
    return accounts.selectExpr(
        "acct",
        "coalesce(incoming_count, 0) AS incoming_count",
        f"least(coalesce(incoming_count, 0), {hop1_fanout}) AS hop1_count",
        "coalesce(own_ids, array()) AS hop1_txn_ids",
        "coalesce(further_ids, array()) AS hop2_txn_ids",
    )
