"""Data quality checks that count the input defects affecting features or labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.functions.numeric import total
from mulewatch.operators.accounts import get_all_accounts
from mulewatch.operators.transfers import normalize, trim_strings
from mulewatch.sources.tables import Inputs

TRANSFER_DEFECT_CONDITIONS = {
    "missing_account": "from_acct IS NULL OR to_acct IS NULL",
    "missing_account_type": "from_acct_type IS NULL OR to_acct_type IS NULL",
    "missing_amount": "amount_twd IS NULL",
    "missing_day": "txn_date IS NULL",
    "unreadable_time": "second_of_day IS NULL",
    "missing_currency": "currency IS NULL",
    "unknown_currency": "currency IS NOT NULL AND NOT has_rate",
}


def _run_checks(df: DataFrame, checks: dict[str, tuple[str, str]]) -> DataFrame:
    """Run all checks in one pass. Each check is a pair of SQL aggregates counting total rows and bad rows."""
    stack_args = ", ".join(
        f"'{name}', {total_expr}, {bad_expr}"
        for name, (total_expr, bad_expr) in checks.items()
    )
    return df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, total_rows, bad_rows)"
    )


def _check_transfers(transfers: DataFrame, currencies: list[str]) -> DataFrame:
    missing_columns = {
        name: "int(NULL)"
        for name in ("from_acct_type", "to_acct_type")
        if name not in transfers.columns
    }
    flagged = with_sql_columns(transfers, **missing_columns).withColumn(
        "has_rate", F.col("currency").isin(currencies)
    )
    return _run_checks(
        flagged,
        {
            name: ("count(*)", f"count_if({condition})")
            for name, condition in TRANSFER_DEFECT_CONDITIONS.items()
        },
    )


def _check_account_lists(inputs: Inputs, active_accounts: DataFrame) -> DataFrame:
    alerts = inputs.alerts.selectExpr(
        "acct", "'alert' AS list", "event_date IS NULL AS undated"
    )
    scoring_accounts = inputs.scoring_list.selectExpr(
        "acct", "'predict' AS list", "false AS undated"
    )
    account_counts = aggregate(
        trim_strings(alerts.unionByName(scoring_accounts)),
        ["acct"],
        alert_rows="count_if(list = 'alert')",
        predict_rows="count_if(list = 'predict')",
        undated_rows="count_if(undated)",
    )
    checks = {
        "alert_incomplete": (
            total("alert_rows"),
            total("IF(acct IS NULL, alert_rows, undated_rows)"),
        ),
        "predict_missing_account": (
            total("predict_rows"),
            total("predict_rows", "acct IS NULL"),
        ),
    }
    for name in ("alert", "predict"):
        count_col = f"{name}_rows"
        checks[f"{name}_repeated"] = (
            total(count_col),
            total(f"{count_col} - 1", f"acct IS NOT NULL AND {count_col} > 0"),
        )
        checks[f"{name}_without_transfers"] = (
            total(count_col),
            total(count_col, "acct IS NOT NULL AND active IS NULL"),
        )
    return _run_checks(
        account_counts.join(
            with_sql_columns(active_accounts, active="true"), "acct", "left"
        ),
        checks,
    )


def input_quality_report(inputs: Inputs) -> DataFrame:
    """Return ``(check_name, total_rows, bad_rows)`` for every check, passed or not. A row may fail several checks."""
    transfers = normalize(inputs.transactions, inputs.rates)
    transfer_report = _check_transfers(transfers, list(inputs.rates))
    return transfer_report.unionByName(
        _check_account_lists(inputs, get_all_accounts(transfers))
    )
