"""DuckDB definitions of the queries in ``behaviour``."""

from mulewatch.queries.inputs_sql import WITH_TRANSFERS


def expand_directions(template: str) -> str:
    """Select-list items for sending, then receiving: ``$d`` is the direction and ``$side`` a test for it."""
    return ", ".join(
        template.replace("$side", f"direction = '{d}'").replace("$d", d)
        for d in ("sent", "received")
    )


DIRECTION_TOTALS = """
    count(amount_twd) FILTER ($side) AS $d_count,
    coalesce(sum(amount_twd) FILTER ($side), 0) AS $d_sum,
    coalesce(stddev_samp(amount_twd) FILTER ($side), 0) AS $d_std,
    coalesce(max(amount_twd) FILTER ($side), 0) AS $d_max"""

_WEEKLY_TOTALS = """
    coalesce(avg(total) FILTER ($side AND week IS NOT NULL), 0) AS weekly_$d_sum_mean,
    coalesce(stddev_samp(total) FILTER ($side AND week IS NOT NULL), 0) AS weekly_$d_sum_std,
    coalesce(max(total) FILTER ($side AND week IS NOT NULL), 0) AS weekly_$d_sum_max,
    weekly_$d_sum_max / (weekly_$d_sum_mean + 1e-6) AS weekly_$d_burst_ratio"""

_CONCENTRATION = """
    coalesce(max(total) FILTER ($side AND peer IS NOT NULL) / (sum(total) FILTER ($side) + 1e-6), 0)
    AS $d_concentration_ratio"""

_SECOND_HALF = """
    coalesce(sum(amount_twd) FILTER ($side AND txn_date >= first_day + (last_day - first_day) / 2)
             / (sum(amount_twd) FILTER ($side) + 1e-6), 0) AS lifecycle_$d_sum_ratio_last_half"""

WITH_BEHAVIOUR = f"""{WITH_TRANSFERS.replace("WITH", "WITH RECURSIVE", 1)}, flow_stats AS (
    SELECT acct, {expand_directions(DIRECTION_TOTALS + ", coalesce(median(amount_twd) FILTER ($side), 0) AS $d_median")},
           received_sum - sent_sum AS net_flow,
           {expand_directions("$d_std / ($d_sum / ($d_count + 1e-6) + 1e-6) AS $d_dispersion_ratio")}
    FROM legs GROUP BY acct
), degrees AS (
    SELECT acct, count(DISTINCT peer) FILTER (direction = 'sent') AS out_degree,
           count(DISTINCT peer) FILTER (direction = 'received') AS in_degree
    FROM legs GROUP BY acct
), concentration AS (
    SELECT acct, {expand_directions(_CONCENTRATION)}
    FROM (SELECT acct, direction, peer, coalesce(sum(amount_twd), 0) AS total FROM legs GROUP BY ALL) GROUP BY acct
), lives AS (
    SELECT acct, min(txn_date)::BIGINT AS first_day, max(txn_date)::BIGINT AS last_day, count(*) AS leg_count,
           coalesce(sum(amount_twd), 0) AS turnover, max(max(txn_date)) OVER () - min(txn_date)::BIGINT AS age
    FROM legs GROUP BY acct
), age_turnover AS (
    SELECT acct, coalesce(age, 0) AS time_since_first_tx_days,
           coalesce(turnover / if(age = 0, 1, age), 0) AS turnover_to_balance_ratio
    FROM lives
), night AS (
    SELECT acct, {expand_directions("coalesce(avg(if(hour BETWEEN 0 AND 5, 1, 0)) FILTER ($side), 0) AS $d_period_midnight_ratio")}
    FROM legs GROUP BY acct
), flagged AS (
    SELECT txn_id, amount_twd, upper_limit, if(amount_twd > upper_limit, 1, 0) AS is_large_amt
    FROM (SELECT *, (SELECT q[2] + 1.5 * (q[2] - q[1])
                     FROM (SELECT quantile_cont(amount_twd, [0.25, 0.75]) AS q FROM transfers)) AS upper_limit
          FROM transfers)
), large_share AS (
    SELECT acct, {expand_directions("coalesce(avg(is_large_amt) FILTER ($side), 0) AS $d_is_large_amt_ratio")}
    FROM legs JOIN flagged USING (txn_id) GROUP BY acct
), peaks AS (
    SELECT acct, coalesce(max(per_day) FILTER (txn_date IS NOT NULL), 0) AS max_tx_per_day,
           coalesce(max(per_hour) FILTER (txn_date IS NOT NULL AND hour IS NOT NULL), 0) AS max_tx_per_hour,
           coalesce(max_tx_per_day / (any_value(leg_count / if(age = 0, 1, age)) + 1e-6), 0) AS freq_burst_ratio
    FROM (SELECT *, count(*) OVER (PARTITION BY acct, txn_date) AS per_day,
                 count(*) OVER (PARTITION BY acct, txn_date, hour) AS per_hour FROM legs)
    JOIN lives USING (acct) GROUP BY acct
), weekly AS (
    SELECT acct, {expand_directions(_WEEKLY_TOTALS)}
    FROM (SELECT acct, direction, week, coalesce(sum(amount_twd), 0) AS total FROM legs GROUP BY ALL) GROUP BY acct
), holding AS (
    SELECT acct, count(gap) AS gap_count, coalesce(median(gap / 60), 0) AS avg_fund_holding_time_minutes
    FROM (SELECT acct, total_seconds - lag(total_seconds) OVER (PARTITION BY acct ORDER BY total_seconds) AS gap
          FROM legs)
    GROUP BY acct
), final_days AS (
    SELECT acct,
           {expand_directions("coalesce(sum(amount_twd) FILTER ($side AND txn_date > last_day - 7), 0) AS final_7d_$d_sum")},
           {expand_directions("count(*) FILTER ($side AND txn_date > last_day - 7) AS final_7d_$d_count")},
           final_7d_sent_sum + final_7d_received_sum AS final_7d_amount_sum,
           final_7d_sent_count + final_7d_received_count AS final_7d_tx_count,
           count(DISTINCT direction || peer) FILTER (txn_date > last_day - 7) AS final_7d_unique_counterparties,
           coalesce(sum(amount_twd) FILTER (txn_date = last_day), 0) / (final_7d_amount_sum / 7 + 1e-6)
               AS final_7d_amount_acceleration,
           final_7d_received_sum / (coalesce(sum(amount_twd) FILTER (direction = 'received'), 0) + 1e-6)
               AS final_7d_received_sum_ratio,
           final_7d_received_count / (count(amount_twd) FILTER (direction = 'received') + 1e-6)
               AS final_7d_received_count_ratio
    FROM legs JOIN lives USING (acct) GROUP BY acct
), lifecycle AS (
    SELECT acct, {expand_directions(_SECOND_HALF)} FROM legs JOIN lives USING (acct) GROUP BY acct
), exposure AS (
    SELECT acct, coalesce(sum(exposed), 0) AS received_from_alert_sum, count(exposed) AS received_from_alert_count
    FROM (SELECT acct, if(direction = 'received' AND peer IN (SELECT acct FROM alerted), amount_twd, NULL) AS exposed
          FROM legs)
    GROUP BY acct
), links AS (
    SELECT DISTINCT acct AS src, peer AS dst FROM legs WHERE direction = 'sent' AND peer IS NOT NULL
), walk(step, acct, out_degree, pagerank) AS (
    SELECT 0, acct, out_degree, 1 / count(*) OVER () FROM degrees
    UNION ALL
    SELECT step + 1, acct, out_degree,
           0.85 * coalesce(inflow, 0) + (0.85 * sum(if(out_degree = 0, pagerank, 0)) OVER () + 0.15) / count(*) OVER ()
    FROM walk LEFT JOIN (
        SELECT dst AS acct, sum(pagerank / out_degree) AS inflow FROM walk JOIN links ON acct = src GROUP BY dst
    ) USING (acct)
    WHERE step < 120
), ranks AS (
    SELECT acct, out_degree, pagerank FROM walk WHERE step = 120
), partners AS (
    SELECT legs.acct,
           coalesce(avg(out_degree) FILTER (direction = 'sent'), 0) AS to_counterparty_avg_out_degree,
           coalesce(avg(pagerank) FILTER (direction = 'sent'), 0) AS to_counterparty_avg_pagerank,
           coalesce(avg(pagerank) FILTER (direction = 'received'), 0) AS from_counterparty_avg_pagerank
    FROM legs LEFT JOIN ranks ON peer = ranks.acct GROUP BY legs.acct
), features AS (
    SELECT * EXCLUDE (gap_count)
    FROM flow_stats NATURAL JOIN degrees NATURAL JOIN concentration NATURAL JOIN age_turnover NATURAL JOIN night
    NATURAL JOIN large_share NATURAL JOIN peaks NATURAL JOIN weekly NATURAL JOIN holding NATURAL JOIN final_days
    NATURAL JOIN lifecycle NATURAL JOIN exposure NATURAL JOIN ranks NATURAL JOIN partners
), feature_values AS (
    UNPIVOT (SELECT acct, COLUMNS(* EXCLUDE (acct))::DOUBLE FROM features)
    ON COLUMNS(* EXCLUDE (acct)) INTO NAME feature VALUE feature_value
)"""

FLOW_STATS = f"{WITH_BEHAVIOUR} SELECT * FROM flow_stats"
ACCOUNT_DEGREES = f"{WITH_BEHAVIOUR} SELECT * FROM degrees"
COUNTERPARTY_CONCENTRATION = f"{WITH_BEHAVIOUR} SELECT * FROM concentration"
ACCOUNT_AGE_TURNOVER = f"{WITH_BEHAVIOUR} SELECT * FROM age_turnover"
NIGHT_ACTIVITY = f"{WITH_BEHAVIOUR} SELECT * FROM night"
FLAG_LARGE_AMOUNTS = f"{WITH_BEHAVIOUR} SELECT * FROM flagged"
LARGE_AMOUNT_SHARE = f"{WITH_BEHAVIOUR} SELECT * FROM large_share"
PEAK_ACTIVITY = f"{WITH_BEHAVIOUR} SELECT * FROM peaks"
WEEKLY_VOLATILITY = f"{WITH_BEHAVIOUR} SELECT * FROM weekly"
HOLDING_TIME = f"{WITH_BEHAVIOUR} SELECT * FROM holding"
FINAL_ACTIVITY = f"{WITH_BEHAVIOUR} SELECT * FROM final_days"
LIFECYCLE_SHARE = f"{WITH_BEHAVIOUR} SELECT * FROM lifecycle"
ALERT_EXPOSURE = f"{WITH_BEHAVIOUR} SELECT * FROM exposure"

# These four hold the limit of the PageRank iteration, which the queries reach only within their tolerance.
PAGERANK = f"{WITH_BEHAVIOUR} SELECT acct, pagerank FROM ranks"
COUNTERPARTY_PROFILE = f"{WITH_BEHAVIOUR} SELECT * FROM partners"
MEASURED_FEATURES = f"{WITH_BEHAVIOUR} SELECT * FROM features"
MEASURED_SCORING_FRAME = f"""{WITH_BEHAVIOUR}
SELECT row_no, acct, sent_count IS NOT NULL AS has_transfers, coalesce(COLUMNS(* EXCLUDE (row_no, acct)), 0)
FROM (FROM listed LEFT JOIN features USING (acct))"""

TOP_NET_RECEIVERS = f"""{WITH_BEHAVIOUR}
SELECT acct, row_number() OVER (ORDER BY net_flow DESC, acct)::INT AS rank, net_flow, received_sum, sent_sum, in_degree,
       received_from_alert_sum, acct IN (SELECT acct FROM alerted) AS alerted
FROM flow_stats NATURAL JOIN degrees NATURAL JOIN exposure
QUALIFY rank <= 100"""
