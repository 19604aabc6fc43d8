"""Small DataFrame helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mulewatch.functions.numeric import finite_or_zero
from mulewatch.functions.text import quote_identifier

FEWEST_PLACED_ROWS_PER_TASK = 10_000


def aggregate(df: DataFrame, keys: Sequence[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute one SQL aggregate per keyword argument."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {quote_identifier(name)}") for name, sql in exprs.items())
    )


def with_sql_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column per keyword argument, each given as a SQL expression."""
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def select_zero_filled(
    df: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Select ``keys`` and ``columns``, replacing null, NaN and infinite values in ``columns`` with 0."""
    return df.selectExpr(
        *keys,
        *(
            f"{finite_or_zero(quote_identifier(name))} AS {quote_identifier(name)}"
            for name in columns
        ),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model, to the driver. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}, found more")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records. Using Arrow avoids a Python stage each time it is evaluated."""
    spark_schema = StructType.fromDDL(schema)
    batch = pa.RecordBatch.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema)


def choose_num_partitions(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a partition count for an iterative job: one per core, subject to the min and max rows per partition."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // min_rows)
    return max(1, parallelism, -(-rows // max_rows))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def should_repartition(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count is large enough to fill the session's shuffle partitions."""
    return rows >= _get_shuffle_partitions(spark) * FEWEST_PLACED_ROWS_PER_TASK


def cache_partitioned_by(
    df: DataFrame, keys: Sequence[str], rows: int
) -> AbstractContextManager[DataFrame]:
    """Repartition by ``keys`` and cache, so that repeated joins on those keys do not shuffle the DataFrame again.

    If its row count, ``rows``, is too small to fill the shuffle partitions, it is left as is for AQE to coalesce.
    """
    if not should_repartition(df.sparkSession, rows):
        return nullcontext(df)
    return cached(df.repartition(_get_shuffle_partitions(df.sparkSession), *keys))
