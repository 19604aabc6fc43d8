"""DuckDB definitions of the queries in ``inputs``, and the base CTEs shared by all other queries."""


def trim_to_null(column: str) -> str:
    whitespace = r"[\pZ\t\n\v\f\r\x{85}]+"
    return (
        f"nullif(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), '')"
    )


WITH_TRANSFERS = f"""
WITH raw AS (
    SELECT txn_id, from_acct_type, to_acct_type, txn_date,
           {trim_to_null("from_acct")} AS from_acct,
           {trim_to_null("to_acct")} AS to_acct,
           {trim_to_null("currency_type")} AS currency,
           {trim_to_null("channel_type")} AS channel,
           {trim_to_null("txn_time")} AS clock,
           CASE WHEN isfinite(txn_amt) THEN txn_amt END AS amount
    FROM acct_transaction
), timed AS (
    SELECT raw.*, amount * coalesce(rate, 1) AS amount_twd,
           CASE WHEN regexp_full_match(clock, '[0-9]{{1,6}}')
                THEN printf('%02d:%02d:%02d', clock::INT // 10000, clock::INT // 100 % 100, clock::INT % 100)
                ELSE clock END AS time_text
    FROM raw LEFT JOIN exchange_rates USING (currency)
), normalised AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '[0-9]{{1,2}}(:[0-9]{{1,2}}){{2}}')
                THEN split_part(time_text, ':', 1)::INT * 3600 + split_part(time_text, ':', 2)::INT * 60
                     + split_part(time_text, ':', 3)::INT END AS second_of_day,
           try_cast(regexp_extract(time_text, '^([0-9]{{1,2}}):', 1) AS INT) AS hour
    FROM timed
), transfers AS (
    SELECT txn_id, from_acct, to_acct, coalesce(currency, 'TWD') AS currency, channel, amount_twd, txn_date, time_text,
           second_of_day, hour, 86400::BIGINT * txn_date + coalesce(second_of_day, 0) AS total_seconds,
           floor((txn_date::BIGINT - 1) / 7)::INT AS week
    FROM normalised
), legs AS (
    SELECT 'sent' AS direction, from_acct AS acct, to_acct AS peer, * FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT 'received', to_acct, from_acct, * FROM transfers WHERE to_acct IS NOT NULL
), accounts AS (
    SELECT DISTINCT acct FROM legs
), alerts AS (
    SELECT {trim_to_null("acct")} AS acct, event_date FROM acct_alert
), alerted AS (
    SELECT acct, min(event_date) AS event_date FROM alerts WHERE acct IS NOT NULL GROUP BY acct
), listed AS (
    SELECT row_no, {trim_to_null("acct")} AS acct FROM acct_predict
), home AS (
    SELECT * FROM normalised WHERE from_acct_type = 1 AND to_acct_type = 1
), span AS (
    SELECT min(txn_date) AS first_day, max(txn_date) AS last_day,
           min(txn_date) + 0.8::DOUBLE * (max(txn_date) - min(txn_date)) AS split_day
    FROM home
), home_transfers AS (
    SELECT txn_id, from_acct, to_acct, currency, channel, amount_twd, txn_date,
           TIMESTAMP '2023-01-01' + to_days(txn_date - first_day) + to_seconds(second_of_day) AS event_time,
           week(event_time)::INT AS iso_week,
           coalesce(txn_date <= (SELECT split_day FROM span), false) AS in_train
    FROM (SELECT *, (SELECT first_day FROM span) AS first_day FROM home)
)"""

PREPARE_TRANSFERS = f"{WITH_TRANSFERS} SELECT * FROM transfers"

ACCOUNT_LEGS = f"""{WITH_TRANSFERS}
SELECT txn_id, direction, acct, peer, amount_twd, txn_date, hour, total_seconds FROM legs"""

GRAPH_TRANSFERS = f"{WITH_TRANSFERS} SELECT * FROM home_transfers"

TEMPORAL_SPLIT = f"""{WITH_TRANSFERS}
SELECT (SELECT count(*) FROM acct_transaction) AS all_rows, count(*) AS same_bank_rows,
       min(txn_date) AS first_day, max(txn_date) AS last_day, (SELECT split_day FROM span) AS split_day,
       max(event_time) FILTER (in_train) AS cutoff, count(*) FILTER (in_train) AS train_rows,
       count(txn_date) FILTER (NOT in_train) AS later_rows, count(*) FILTER (txn_date IS NULL) AS undated_rows
FROM home_transfers"""

_ACCOUNTS_WITHOUT_TRANSFERS_COUNT = (
    "count(acct) FILTER (acct NOT IN (SELECT acct FROM accounts))"
)
_MISSING_RATE_COUNT = (
    "count(currency) FILTER (currency NOT IN (SELECT currency FROM exchange_rates))"
)
_QUALITY_CHECKS = (
    (
        "missing_account",
        "normalised",
        "count(*) FILTER (from_acct IS NULL OR to_acct IS NULL)",
    ),
    (
        "missing_account_type",
        "normalised",
        "count(*) FILTER (from_acct_type IS NULL OR to_acct_type IS NULL)",
    ),
    ("missing_amount", "normalised", "count(*) - count(amount)"),
    ("missing_day", "normalised", "count(*) - count(txn_date)"),
    ("unreadable_time", "normalised", "count(*) - count(second_of_day)"),
    ("missing_currency", "normalised", "count(*) - count(currency)"),
    ("unknown_currency", "normalised", _MISSING_RATE_COUNT),
    (
        "alert_incomplete",
        "alerts",
        "count(*) FILTER (acct IS NULL OR event_date IS NULL)",
    ),
    ("alert_repeated", "alerts", "count(acct) - count(DISTINCT acct)"),
    ("alert_without_transfers", "alerts", _ACCOUNTS_WITHOUT_TRANSFERS_COUNT),
    ("predict_missing_account", "listed", "count(*) - count(acct)"),
    ("predict_repeated", "listed", "count(acct) - count(DISTINCT acct)"),
    ("predict_without_transfers", "listed", _ACCOUNTS_WITHOUT_TRANSFERS_COUNT),
)

INPUT_QUALITY_REPORT = WITH_TRANSFERS + " UNION ALL ".join(
    f"\nSELECT '{check_name}' AS check_name, count(*) AS total_rows, {bad_rows_expr} AS bad_rows FROM {table}"
    for check_name, table, bad_rows_expr in _QUALITY_CHECKS
)
