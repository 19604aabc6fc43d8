"""Ingestion jobs that convert a table of delivered files to cleaned CSV or typed tables. Reruns overwrite the output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns, union_all
from mulewatch.operators.skew import with_position
from mulewatch.sources.deliveries import (
    parse_files,
    read_cleaned,
    require_columns,
    typed_records,
    write_cleaned,
)
from mulewatch.sources.results import write_table
from mulewatch.sources.scratch import materialize, scratch_scope
from mulewatch.sources.tables import (
    ALERTS,
    DELIVERED_TABLES,
    SCORING_LIST,
    TRANSACTIONS,
    TableSchema,
)

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 5


def _parse_table_files(files: DataFrame, *tables: TableSchema) -> DataFrame:
    return materialize(
        parse_files(
            files.filter(F.col("file_name").isin([table.file_name for table in tables]))
        )
    )


def _write_error_report(errors_df: DataFrame, path: str, description: str) -> None:
    """Write all errors to a table and, if there are any, log a warning with a few examples and the table path."""
    examples = write_table(errors_df, path).take(MAX_LOGGED_EXAMPLES)
    if examples:
        log.warning(
            "skipped %s, such as %s; all are listed in %s",
            description,
            [tuple(row) for row in examples],
            path,
        )


def _filter_valid_records(parsed_df: DataFrame, report_path: str) -> DataFrame:
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "delivery_id", "file_name", "reason"
    )
    _write_error_report(rejected_df, report_path, "rejected files")
    return parsed_df.filter("reason IS NULL")


def missing_files(files: DataFrame) -> DataFrame:
    """Return ``(delivery_id, file_name)`` for each expected file missing from a delivery."""
    expected_names = (table.file_name for table in DELIVERED_TABLES)
    missing_names_sql = ", ".join(
        f"IF(any(file_name = '{name}'), NULL, '{name}')" for name in expected_names
    )
    missing_df = aggregate(
        files, ["delivery_id"], names=f"array_compact(array({missing_names_sql}))"
    )
    return missing_df.selectExpr("delivery_id", "explode(names) AS file_name")


def clean_input_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Rewrite the valid files as trimmed UTF-8 CSV and return the records read back from the cleaned copy."""
    _write_error_report(
        missing_files(files),
        f"{output_dir}/missing_files",
        "files that deliveries lack",
    )
    with scratch_scope(files.sparkSession):
        valid_df = _filter_valid_records(
            _parse_table_files(files, *DELIVERED_TABLES), f"{output_dir}/rejected_files"
        )
        write_cleaned(valid_df, f"{output_dir}/cleaned_csv")
        manifest = write_table(
            valid_df.drop("status", "reason", "records"), f"{output_dir}/cleaned_files"
        )
    return read_cleaned(manifest, f"{output_dir}/cleaned_csv")


def _load_table(valid_df: DataFrame, table: TableSchema, output_dir: str) -> DataFrame:
    """Write one typed table. Rows are numbered across files in ``file_id`` order, so later files never renumber them."""
    files = valid_df.filter(f"file_name = '{table.file_name}'")
    row_num_col = table.row_number
    if row_num_col is None:
        records = typed_records(files, table, "delivery_id")
    else:
        offsets = with_position(
            files.select("file_id", "record_count"), [], ["file_id"], "record_count"
        )
        files = files.join(
            offsets.selectExpr("file_id", f"position AS {row_num_col}"), "file_id"
        )
        records = with_sql_columns(
            typed_records(files, table, "delivery_id", row_num_col),
            **{row_num_col: f"{row_num_col} + record_no"},
        )
    return write_table(records, f"{output_dir}/{table.name}.parquet")


def _load_tables(
    files: DataFrame, tables: list[TableSchema], output_dir: str, report_name: str
) -> list[DataFrame]:
    with scratch_scope(files.sparkSession):
        parsed_df = _parse_table_files(files, *tables)
        valid_df = _filter_valid_records(
            union_all(require_columns(parsed_df, table) for table in tables),
            f"{output_dir}/{report_name}",
        )
        return [_load_table(valid_df, table, output_dir) for table in tables]


def load_transfer_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the delivered transfers as one typed table, using the table name that ``Tables`` expects."""
    return _load_tables(files, [TRANSACTIONS], output_dir, "rejected_transfer_files")[0]


def load_account_lists(files: DataFrame, output_dir: str) -> list[DataFrame]:
    """Write the alert table and the scoring list, whose ``row_no`` preserves file and record order."""
    return _load_tables(
        files, [ALERTS, SCORING_LIST], output_dir, "rejected_list_files"
    )
