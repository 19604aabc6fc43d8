"""Readers and writers for result tables. Writes overwrite existing output, so jobs are safe to rerun."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mulewatch.sources import files
from mulewatch.sources.tables import SchemaError

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Write ``(acct, label)`` as CSV. Reading the part files in name order yields the rows in ``row_no`` order."""
    predictions_df.orderBy("row_no").select("acct", "label").write.mode(
        "overwrite"
    ).options(**CSV_DIALECT).csv(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read an optional feature table keyed by ``acct``. Return None if it is missing, but raise if it is invalid."""
    if not files.exists(spark, path):
        log.warning("feature table %s is missing; going on without it", path)
        return None
    features_df = spark.read.parquet(path)
    if "acct" not in features_df.columns:
        raise SchemaError(f"{path}: acct is missing")
    return features_df
