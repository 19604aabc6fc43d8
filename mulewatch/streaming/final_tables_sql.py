"""DuckDB reference queries for the streaming job and pair ledger tables after all input has been processed."""

from mulewatch.queries.behaviour_sql import (
    DIRECTION_TOTALS,
    WITH_BEHAVIOUR,
    expand_directions,
)
from mulewatch.queries.classifier_sql import WITH_PREDICTIONS
from mulewatch.queries.inputs_sql import WITH_TRANSFERS

PREPARED_TRANSFERS = f"{WITH_TRANSFERS} SELECT * FROM transfers"

FLOW_TOTALS = f"""{WITH_TRANSFERS}
SELECT acct, {expand_directions(DIRECTION_TOTALS)}, received_sum - sent_sum AS net_flow,
       min(txn_date) AS first_day, max(txn_date) AS last_day
FROM legs GROUP BY acct"""

HOURLY_ACTIVITY = f"""{WITH_TRANSFERS}
SELECT acct, txn_date, hour, {expand_directions("count(*) FILTER ($side) AS $d_count")}, coalesce(sum(amount_twd), 0) AS amount_sum
FROM legs WHERE txn_date IS NOT NULL AND hour IS NOT NULL GROUP BY acct, txn_date, hour"""

ALERT_EXPOSURE = f"""{WITH_TRANSFERS}
SELECT acct, coalesce(sum(amount_twd), 0) AS received_from_alert_sum, count(amount_twd) AS received_from_alert_count
FROM legs WHERE direction = 'received' AND peer IN (SELECT acct FROM alerted) GROUP BY acct"""

FINAL_ACTIVITY = f"""{WITH_BEHAVIOUR}
SELECT acct, final_7d_sent_sum, final_7d_received_sum, final_7d_sent_count, final_7d_received_count,
       final_7d_unique_counterparties, final_7d_amount_acceleration
FROM final_days"""

EDGE_TIME_DELTAS = f"""{WITH_TRANSFERS}
SELECT txn_id, from_acct AS src, to_acct AS dst,
       coalesce(moment - lag(moment) OVER (PARTITION BY from_acct ORDER BY moment NULLS LAST, txn_id), -1) AS time_delta
FROM (SELECT *, 86400::BIGINT * txn_date + second_of_day AS moment FROM home)
WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL"""

RESCORED_ACCOUNTS = f"""{WITH_PREDICTIONS}
SELECT acct, acct IN (SELECT acct FROM accounts) AS has_transfers, any_value(prob) AS prob, any_value(label) AS label
FROM predictions WHERE acct IS NOT NULL GROUP BY acct"""

PAIR_TOTALS = f"""{WITH_TRANSFERS}
SELECT from_acct, to_acct, count(*) AS transfer_count, count(amount_twd) AS amount_count,
       coalesce(sum(amount_twd), 0) AS amount_sum, min(txn_date) AS first_day, max(txn_date) AS last_day
FROM transfers WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL GROUP BY from_acct, to_acct"""

DAILY_LARGE_AMOUNT_LIMITS = f"""{WITH_TRANSFERS}
SELECT days.txn_date, count(amount_twd) AS amount_count, quantile_cont(amount_twd, 0.25) AS q1,
       quantile_cont(amount_twd, 0.75) AS q3, q3 + 1.5 * (q3 - q1) AS upper_limit
FROM (SELECT DISTINCT txn_date FROM transfers WHERE txn_date IS NOT NULL) days
JOIN transfers ON coalesce(transfers.txn_date, days.txn_date) <= days.txn_date
GROUP BY days.txn_date"""
