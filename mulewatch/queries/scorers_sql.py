"""DuckDB definitions of the queries in ``scorers``."""

from mulewatch.queries.behaviour_sql import WITH_BEHAVIOUR
from mulewatch.queries.inputs_sql import WITH_TRANSFERS, trim_to_null

SCORES_CTE = f"""scores AS (
    SELECT model_name, acct, max(prob) AS prob, acct IN (SELECT acct FROM alerted) AS positive
    FROM (SELECT model_name, {trim_to_null("acct")} AS acct, prob FROM external_scores WHERE prob BETWEEN 0 AND 1)
    WHERE acct IS NOT NULL GROUP BY model_name, acct
)"""


def _build_threshold_sweep_cte(source_table: str) -> str:
    return f"""sweep AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1 AS is_best
    FROM (
        SELECT model_name, threshold_percent, threshold,
               count(*) FILTER (prob >= threshold AND positive) AS tp,
               count(*) FILTER (prob >= threshold AND NOT positive) AS fp,
               count(*) FILTER (prob < threshold AND positive) AS fn,
               count(*) FILTER (prob < threshold AND NOT positive) AS tn,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
        FROM (SELECT *, threshold_percent / 100 AS threshold
              FROM (SELECT *, unnest(range(1, 51))::INT AS threshold_percent FROM {source_table}))
        GROUP BY model_name, threshold_percent, threshold
    )
)"""


ROC_AUC = f"""{WITH_TRANSFERS}, {SCORES_CTE}
SELECT model_name, count(*) FILTER (positive) AS positive_count, count(*) FILTER (NOT positive) AS negative_count,
       coalesce((SELECT avg((sign(p.prob - n.prob) + 1) / 2) FROM scores p JOIN scores n USING (model_name)
                 WHERE p.model_name = s.model_name AND p.positive AND NOT n.positive), 0) AS auc
FROM scores s GROUP BY model_name"""

THRESHOLD_SWEEP = f"{WITH_TRANSFERS}, {SCORES_CTE}, {_build_threshold_sweep_cte('scores')} SELECT * FROM sweep"

FOCAL_LOSS = f"""{WITH_TRANSFERS}, {SCORES_CTE}
SELECT model_name, count(*) AS account_count, sum(-0.25 * (1 - p) ** 2 * ln(p)) AS focal_sum,
       focal_sum / account_count AS focal_mean, avg(-ln(p)) AS log_loss
FROM (SELECT model_name, greatest(if(positive, prob, 1 - prob), 1e-7) AS p FROM scores) GROUP BY model_name"""

ERROR_PROFILE = f"""{WITH_BEHAVIOUR}, {SCORES_CTE}, {_build_threshold_sweep_cte("scores")}
SELECT * FROM (
    SELECT model_name, feature, count(*) FILTER (prob < threshold) AS fn_count,
           count(*) FILTER (prob >= threshold) AS tp_count, avg(feature_value) FILTER (prob < threshold) AS fn_mean,
           avg(feature_value) FILTER (prob >= threshold) AS tp_mean, fn_mean / (tp_mean + 1e-9) AS ratio
    FROM scores JOIN sweep USING (model_name) JOIN feature_values USING (acct)
    WHERE positive AND is_best GROUP BY model_name, feature
)
WHERE ratio < 0.9 OR ratio > 1.1
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY ratio, feature) <= 25"""

BLENDED_PREDICTIONS = f"""{WITH_TRANSFERS}, {SCORES_CTE}, blends AS (
    SELECT 'blend' AS model_name, acct, positive, count(*) AS models, round(avg(prob), 9) AS prob
    FROM scores GROUP BY ALL
), {_build_threshold_sweep_cte("blends")}
SELECT *, (prob >= threshold)::INT AS label
FROM (SELECT row_no, acct, coalesce(models, 0) AS model_count, coalesce(prob, 0) AS prob,
             coalesce((SELECT threshold FROM sweep WHERE is_best), 0.01) AS threshold
      FROM listed LEFT JOIN blends USING (acct))"""
