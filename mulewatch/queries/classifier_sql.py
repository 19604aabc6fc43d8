"""DuckDB reference SQL for the queries in ``classifier`` that use saved models."""

from mulewatch.queries.behaviour_sql import WITH_BEHAVIOUR

_NODES_CTE = """nodes AS (
    SELECT tree_id, fold, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM boosted_trees
)"""

WITH_PREDICTIONS = f"""{WITH_BEHAVIOUR}, {_NODES_CTE}, descent(row_no, acct, tree_id, node) AS (
    SELECT row_no, acct, unnest((SELECT list(tree_id) FROM boosted_trees)), 0 FROM listed
    UNION ALL
    SELECT row_no, acct, tree_id, if(coalesce(feature_value, 0) < threshold, left_child, right_child)
    FROM descent JOIN nodes USING (tree_id, node) LEFT JOIN feature_values USING (acct, feature)
    WHERE feature IS NOT NULL
), predictions AS (
    SELECT row_no, acct, avg(1 / (1 + exp(-margin))) AS prob, (prob >= 0.35)::INT AS label
    FROM (SELECT row_no, acct, fold, sum(leaf_value) AS margin
          FROM descent JOIN nodes USING (tree_id, node) GROUP BY ALL)
    GROUP BY row_no, acct
)"""

STORED_MODEL_PREDICTIONS = f"{WITH_PREDICTIONS} SELECT * FROM predictions"

FEATURE_IMPORTANCE = f"""WITH {_NODES_CTE}
SELECT *, row_number() OVER (ORDER BY mean_gain DESC, feature)::INT AS rank
FROM (
    SELECT feature, sum(gain) / (SELECT count(DISTINCT fold) FROM boosted_trees) AS mean_gain,
           sum(splits)::BIGINT AS split_count, count(*) AS fold_count
    FROM (SELECT fold, feature, avg(gain) AS gain, count(*) AS splits FROM nodes WHERE feature IS NOT NULL GROUP BY ALL)
    GROUP BY feature
)
QUALIFY rank <= 70"""

LABEL_DISTRIBUTION = f"""{WITH_PREDICTIONS}, members AS (
    SELECT 'tabular' AS population, (acct IN (SELECT acct FROM alerted))::INT AS label, 1 AS one FROM accounts
    UNION ALL
    SELECT 'graph', (acct IN (SELECT acct FROM alerted WHERE event_date <= (SELECT split_day FROM span)))::INT, 1
    FROM (SELECT unnest([from_acct, to_acct]) AS acct FROM home UNION SELECT acct FROM alerts
          UNION SELECT acct FROM listed)
    WHERE acct IS NOT NULL
    UNION ALL
    SELECT 'predicted', label, 1 FROM predictions
)
SELECT population, label, count(one) AS row_count,
       coalesce(count(one) / nullif(sum(count(one)) OVER (PARTITION BY population), 0), 0) AS share
FROM (SELECT population, unnest([0, 1]) AS label FROM (VALUES ('tabular'), ('graph'), ('predicted')) t(population))
LEFT JOIN members USING (population, label)
GROUP BY population, label"""
