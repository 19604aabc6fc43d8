"""Binary classification metrics, computed per ``by`` group from rows with ``prob`` and ``label`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns, union_all
from mulewatch.functions.numeric import double, safe_divide, total
from mulewatch.operators.skew import with_position
from mulewatch.settings import FinetuneSettings
from mulewatch.sources.scratch import materialize

# The threshold search covers whole percentages from 1 up to this value.
MAX_THRESHOLD_PERCENT = 50
MIN_PROBABILITY = 1e-7

_METRIC_EXPRS = {
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC from the positives' rank sum. Ties count as half; a single-class group scores 0."""
    class_count_exprs = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
    }
    counts_by_score = materialize(aggregate(scored, [*by, "prob"], **class_count_exprs))
    u_statistic = "sum(positives * (position + negatives / 2))"
    return aggregate(
        with_position(counts_by_score, by, ["prob"], weight="negatives"),
        by,
        positive_count=total("positives"),
        negative_count=total("negatives"),
        auc=safe_divide(u_statistic, "double(sum(positives)) * sum(negatives)"),
    )


def _compute_confusion_metrics(
    df: DataFrame, keys: Sequence[str], predicted_positive: str, weight: str
) -> DataFrame:
    counts = aggregate(
        df,
        keys,
        tp=total(weight, f"{predicted_positive} AND label = 1"),
        fp=total(weight, f"{predicted_positive} AND label = 0"),
        fn=total(weight, f"NOT {predicted_positive} AND label = 1"),
        tn=total(weight, f"NOT {predicted_positive} AND label = 0"),
    )
    return with_sql_columns(counts, **_METRIC_EXPRS)


def classification_metrics(
    scored: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for the prediction ``prob >= threshold``."""
    return _compute_confusion_metrics(scored, by, f"(prob >= {double(threshold)})", "1")


def threshold_sweep(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``classification_metrics`` at each candidate threshold. ``is_best`` marks the lowest with the top F1.

    Rows are first bucketed by the highest threshold they reach, so only the bucket counts are exploded per threshold.
    """
    # Floating-point error can push prob * 100 across an integer, so compare prob with the nearest threshold directly.
    bucket_expr = f"least(rint(prob * 100) - IF(prob >= rint(prob * 100) / 100, 0, 1), {MAX_THRESHOLD_PERCENT})"
    histogram = aggregate(
        with_sql_columns(scored, reached=bucket_expr),
        [*by, "reached", "label"],
        accounts="count(*)",
    )
    candidates = histogram.selectExpr(
        "*", f"explode(sequence(1, {MAX_THRESHOLD_PERCENT})) AS threshold_percent"
    )
    candidates = with_sql_columns(candidates, threshold="threshold_percent / 100")
    keys = [*by, "threshold_percent", "threshold"]
    sweep = _compute_confusion_metrics(
        candidates, keys, "(reached >= threshold_percent)", "accounts"
    )
    return with_sql_columns(
        sweep,
        is_best=f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY f1 DESC, threshold) = 1",
    )


def find_best_threshold(scored: DataFrame) -> tuple[float, float]:
    """Return the best candidate threshold across all rows and its F1. Empty input gives the lowest candidate."""
    ranked = threshold_sweep(with_sql_columns(scored, whole="true"), ["whole"]).orderBy(
        F.desc("f1"), "threshold"
    )
    return tuple(ranked.select("threshold", "f1").first() or (0.01, 0.0))


def apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    """Set ``label`` to 1 where ``prob >= threshold``, 0 where it is lower, and null where ``prob`` is null."""
    return with_sql_columns(scores, label=f"int(prob >= {double(threshold)})")


def with_losses(
    scored: DataFrame,
    alpha: float = FinetuneSettings.focal_alpha,
    gamma: float = FinetuneSettings.focal_gamma,
) -> DataFrame:
    """Add per-row ``cross_entropy`` and ``focal_loss``. ``alpha`` scales both classes equally."""
    true_class_prob = (
        f"greatest(IF(label = 1, prob, 1 - prob), {double(MIN_PROBABILITY)})"
    )
    focal_expr = f"{double(alpha)} * pow(1 - {true_class_prob}, {double(gamma)}) * -ln({true_class_prob})"
    return with_sql_columns(
        scored, cross_entropy=f"-ln({true_class_prob})", focal_loss=focal_expr
    )


def focal_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the total and mean focal loss, and the log loss."""
    return aggregate(
        with_losses(scored),
        by,
        account_count="count(*)",
        focal_sum="sum(focal_loss)",
        focal_mean="avg(focal_loss)",
        log_loss="avg(cross_entropy)",
    )


def label_distribution(populations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and share of both classes in each named DataFrame, including classes with no rows."""
    counts = union_all(
        aggregate(
            df, [], zeros="count_if(label = 0)", ones="count_if(label = 1)"
        ).withColumn("population", F.lit(name))
        for name, df in populations.items()
    )
    classes = counts.selectExpr(
        "population",
        "stack(2, 0, zeros, 1, ones) AS (label, row_count)",
        "zeros + ones AS n",
    )
    return with_sql_columns(classes, share=safe_divide("row_count", "n")).drop("n")
