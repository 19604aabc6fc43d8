"""Queries for file ingestion, data quality checks and transfer normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.frames import with_sql_columns
from mulewatch.operators import quality, timeline, transfers
from mulewatch.plans import ingest
from mulewatch.sources.deliveries import parse_files
from mulewatch.sources.scratch import new_scratch_path
from mulewatch.sources.tables import DELIVERED_FILES, Tables


def file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of each delivered file and report whether the file is usable."""
    return parse_files(
        Tables(spark, data_dir).read(DELIVERED_FILES),
        without=("reason", "header", "records"),
    )


def clean_input_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the delivered files as trimmed UTF-8 CSV and return the cleaned records."""
    files_df = Tables(spark, data_dir).read(DELIVERED_FILES)
    return ingest.clean_input_files(files_df, output_dir or new_scratch_path(spark))


def load_transfer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered transfer files into one typed table with stable row numbers."""
    files_df = Tables(spark, data_dir).read(DELIVERED_FILES)
    return ingest.load_transfer_files(
        files_df, output_dir or new_scratch_path(spark)
    ).drop("delivery_id")


def load_account_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered alerts and scoring lists into typed tables and return their union."""
    files_df = Tables(spark, data_dir).read(DELIVERED_FILES)
    alerts_df, scoring_list_df = ingest.load_account_lists(
        files_df, output_dir or new_scratch_path(spark)
    )
    combined_df = with_sql_columns(alerts_df, list_name="'alert'").unionByName(
        with_sql_columns(scoring_list_df, list_name="'predict'"), True
    )
    return combined_df.select(
        "file_id",
        "record_no",
        "delivery_id",
        "list_name",
        "acct",
        "event_date",
        "has_bad_number",
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the three input tables that would affect features or labels."""
    return quality.input_quality_report(Tables(spark, data_dir).inputs)


def prepare_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise transfers: trim strings, convert amounts to TWD and derive time of day, elapsed seconds and week."""
    tables = Tables(spark, data_dir)
    return transfers.prepare_transfers(tables.transactions, tables.rates)


def account_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each transfer into one row for the sender and one for the receiver."""
    legs_df = transfers.explode_account_legs(prepare_transfers(spark, data_dir))
    return legs_df.select(
        "txn_id",
        "direction",
        "acct",
        "peer",
        "amount_twd",
        "txn_date",
        "hour",
        "total_seconds",
    )


def graph_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers between home-bank accounts, with timestamps and a training-period flag."""
    tables = Tables(spark, data_dir)
    split = timeline.TimeSplit.of(tables.transactions)
    return timeline.prepare_graph_transfers(
        tables.transactions, split, tables.rates
    ).drop("epoch_seconds")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the temporal split cutoff for home-bank transfers and the row counts before and after it."""
    transactions_df = Tables(spark, data_dir).transactions
    return timeline.build_split_report(
        transactions_df, timeline.TimeSplit.of(transactions_df)
    )
