"""DuckDB reference SQL for the queries in ``graph``."""

from mulewatch.operators.node_features import NODE_FEATURES as _COLUMNS
from mulewatch.queries.behaviour_sql import DIRECTION_TOTALS, expand_directions
from mulewatch.queries.inputs_sql import WITH_TRANSFERS
from mulewatch.queries.scorers_sql import SCORES_CTE

_RECENT_FILTER = "event_time >= cutoff - INTERVAL 7 DAY"

WITH_GRAPH = f"""{WITH_TRANSFERS}, {SCORES_CTE}, known AS (
    SELECT * FROM alerted WHERE event_date <= (SELECT split_day FROM span)
), vertices AS (
    SELECT acct, (acct IN (SELECT acct FROM known))::INT AS label
    FROM (SELECT unnest([from_acct, to_acct]) AS acct FROM home UNION SELECT acct FROM alerts
          UNION SELECT acct FROM listed)
    WHERE acct IS NOT NULL
), dated_edges AS (
    SELECT txn_id, from_acct AS src, to_acct AS dst, amount_twd, epoch(event_time)::BIGINT AS epoch_seconds,
           coalesce(date_diff('second', lag(event_time) OVER sender, event_time), -1) AS time_delta,
           currency, channel, in_train
    FROM home_transfers WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL AND txn_date IS NOT NULL
    WINDOW sender AS (PARTITION BY from_acct, in_train ORDER BY event_time NULLS LAST, txn_id)
), edges AS (
    SELECT * FROM dated_edges WHERE in_train
), attributes AS (
    SELECT attr_name, (row_number() OVER (ORDER BY kind, attr_name) - 1)::INT AS attr_index
    FROM (VALUES (0, 'amount'), (1, 'time_delta'), (2, 'epoch_seconds')
          UNION SELECT 3, 'curr_' || currency FROM home UNION SELECT 4, 'chan_' || channel FROM home) t(kind, attr_name)
    WHERE attr_name IS NOT NULL
), edge_values AS (
    SELECT txn_id, src, dst, in_train, attr_name,
           CASE attr_name WHEN 'amount' THEN amount_twd WHEN 'time_delta' THEN time_delta
                WHEN 'epoch_seconds' THEN epoch_seconds WHEN 'curr_' || currency THEN 1 WHEN 'chan_' || channel THEN 1
                ELSE 0 END AS value
    FROM (SELECT *, unnest((SELECT list(attr_name) FROM attributes)) AS attr_name FROM dated_edges)
), attribute_stats AS (
    SELECT attr_name, attr_index, count(value) AS value_count, avg(value) AS mean, stddev_pop(value) AS std
    FROM attributes LEFT JOIN (FROM edge_values WHERE in_train) USING (attr_name) GROUP BY ALL
), edge_vectors AS (
    SELECT txn_id, src, dst, in_train,
           list(coalesce((value - mean) / if(std = 0, 1, std), 0) ORDER BY attr_index) AS attr
    FROM edge_values JOIN attribute_stats USING (attr_name) GROUP BY ALL
), periods AS (
    SELECT *, max(event_time) OVER (PARTITION BY split_percent) AS cutoff
    FROM (SELECT *, unnest([40, 60, 80, 100]) AS split_percent FROM home_transfers)
    WHERE txn_date <= (SELECT first_day + (last_day - first_day) * split_percent / 100 FROM span)
), period_legs AS (
    SELECT 'sent' AS direction, from_acct AS acct, to_acct AS peer, * FROM periods WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT 'received', to_acct, from_acct, * FROM periods WHERE to_acct IS NOT NULL
), recent AS (
    SELECT split_percent, acct, {expand_directions(DIRECTION_TOTALS)},
           count(DISTINCT peer) FILTER (direction = 'sent') AS out_degree,
           count(DISTINCT peer) FILTER (direction = 'received') AS in_degree,
           {expand_directions(f"coalesce(sum(amount_twd) FILTER ($side AND {_RECENT_FILTER}), 0) AS final_7d_$d_sum")},
           count(*) FILTER ({_RECENT_FILTER}) AS final_7d_tx_count,
           count(DISTINCT direction || peer) FILTER ({_RECENT_FILTER}) AS final_7d_unique_counterparties,
           coalesce(sum(amount_twd) FILTER (event_time >= cutoff - INTERVAL 1 DAY), 0)
               / ((final_7d_sent_sum + final_7d_received_sum) / 7 + 1e-6) AS final_7d_amount_acceleration,
           coalesce(max(date_diff('second', event_time, cutoff)) // 86400, 0) AS time_since_first_tx_days
    FROM period_legs GROUP BY split_percent, acct
), weekly AS (
    SELECT split_percent, acct,
           {expand_directions("coalesce(stddev_samp(total) FILTER ($side AND iso_week IS NOT NULL), 0) AS weekly_$d_sum_std")}
    FROM (SELECT split_percent, acct, direction, iso_week, coalesce(sum(amount_twd), 0) AS total
          FROM period_legs GROUP BY ALL)
    GROUP BY split_percent, acct
), intervals AS (
    SELECT split_percent, acct, count(gap) AS gap_count, coalesce(avg(gap), 0) AS sent_interval_mean_seconds,
           coalesce(stddev_samp(gap), 0) AS sent_interval_std_seconds
    FROM (SELECT *, date_diff('second', lag(event_time) OVER sender, event_time) AS gap
          FROM period_legs WHERE direction = 'sent'
          WINDOW sender AS (PARTITION BY split_percent, acct ORDER BY event_time))
    GROUP BY split_percent, acct
), snapshots AS (
    SELECT split_percent, acct, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _COLUMNS)}
    FROM (SELECT acct, unnest([40, 60, 80, 100]) AS split_percent FROM vertices)
    NATURAL LEFT JOIN recent NATURAL LEFT JOIN weekly NATURAL LEFT JOIN intervals
), standing AS (
    SELECT acct, label, coalesce(prob, 0) AS prob
    FROM vertices LEFT JOIN (SELECT acct, prob FROM scores WHERE model_name = 'legacy') USING (acct)
)"""

GRAPH_VERTICES = f"{WITH_GRAPH} SELECT acct, row_number() OVER (ORDER BY acct) - 1 AS vertex_index, label FROM vertices"

GRAPH_EDGES = f"{WITH_GRAPH} SELECT txn_id, src, dst, amount_twd, epoch_seconds, time_delta FROM edges"

RECENT_ACTIVITY = f"""{WITH_GRAPH}
SELECT acct, COLUMNS('^final_7d_'), time_since_first_tx_days FROM recent WHERE split_percent = 80"""

ISO_WEEKLY_STD = f"{WITH_GRAPH} SELECT * EXCLUDE (split_percent) FROM weekly WHERE split_percent = 80"

SEND_INTERVALS = f"{WITH_GRAPH} SELECT * EXCLUDE (split_percent) FROM intervals WHERE split_percent = 80"

NODE_FEATURES = f"{WITH_GRAPH} SELECT * EXCLUDE (split_percent) FROM snapshots WHERE split_percent = 80"

NODE_FEATURE_SNAPSHOTS = f"{WITH_GRAPH} SELECT * FROM snapshots"

_Z_SCORES = (
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS {c}"
    for c in _COLUMNS
)

STANDARDIZE_NODE_FEATURES = f"{WITH_GRAPH} SELECT acct, {', '.join(_Z_SCORES)} FROM snapshots WHERE split_percent = 80"

EDGE_ATTRIBUTE_STATS = f"{WITH_GRAPH} SELECT * FROM attribute_stats"

EDGE_FEATURES = (
    f"{WITH_GRAPH} SELECT txn_id, src, dst, attr FROM edge_vectors WHERE in_train"
)

HOLDOUT_EDGE_FEATURES = (
    f"{WITH_GRAPH} SELECT txn_id, src, dst, attr FROM edge_vectors WHERE NOT in_train"
)

ALERT_HOLDOUT = f"""{WITH_GRAPH}
SELECT acct, event_date,
       CASE WHEN count(*) OVER () < 2 THEN NULL
            WHEN row_number() OVER (ORDER BY event_date, acct) <= count(*) OVER () * 4 // 5 THEN 'train'
            ELSE 'validation' END AS split
FROM known"""

ALERT_NEIGHBOR_RISK = f"""{WITH_GRAPH}
SELECT acct, count(prob) AS alert_edge_count, coalesce(avg(prob), 0) AS gnn_alert_neighbor_risk
FROM vertices LEFT JOIN (SELECT dst AS acct, prob FROM edges JOIN standing ON src = acct WHERE label = 1) USING (acct)
GROUP BY acct"""

FLOW_RISK_IMBALANCE = f"""{WITH_GRAPH}
SELECT acct, coalesce(payees, 0) AS out_risk, coalesce(payers, 0) AS in_risk,
       out_risk - in_risk AS gnn_flow_risk_imbalance
FROM vertices
LEFT JOIN (SELECT src AS acct, avg(prob) AS payees FROM edges JOIN standing ON dst = acct GROUP BY src) USING (acct)
LEFT JOIN (SELECT dst AS acct, avg(prob) AS payers FROM edges JOIN standing ON src = acct GROUP BY dst) USING (acct)"""

# Exact reference values for the estimates from ``approx_two_hop_reach``.
EXACT_TWO_HOP_REACH = f"""{WITH_GRAPH}, payers AS (
    SELECT DISTINCT dst AS acct, src AS payer FROM edges WHERE src != dst
), members AS (
    SELECT acct, acct AS member FROM vertices UNION SELECT * FROM payers
    UNION SELECT acct, src FROM payers JOIN edges ON dst = payer
)
SELECT acct, (SELECT count(*) FROM edges WHERE dst = v.acct) AS hop1_edge_count,
       (SELECT count(*) FROM payers p WHERE p.acct = v.acct) AS payer_count,
       (SELECT count(*) FROM payers p JOIN edges ON dst = payer WHERE p.acct = v.acct) AS hop2_edge_count,
       (SELECT count(*) FROM members m WHERE m.acct = v.acct) AS reach
FROM vertices v"""
