"""Helpers for selecting size-bounded subsets of large tables that are safe to collect or broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.draws import draw
from mulewatch.functions.frames import (
    aggregate,
    collect_bounded,
    with_sql_columns,
    create_local_df,
)
from mulewatch.llm.batches import select_id_and_text
from mulewatch.sources.scratch import materialize

MAX_STRATA = 1_000
MAX_BROADCAST_KEYS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_narrow_partition_count(source: DataFrame) -> int:
    """Return the partition count for narrow tables derived from ``source``: one per input file, at least one per core.

    The shuffle partition count is tuned for full texts and would split narrow tables into too many small files.
    """
    return max(
        source.sparkSession.sparkContext.defaultParallelism, len(source.inputFiles())
    )


def make_narrow_materializer(source: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` wrapper that writes at most ``get_narrow_partition_count(source)`` files."""
    num_partitions = get_narrow_partition_count(source)
    return lambda df: materialize(df.coalesce(num_partitions))


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of join keys if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def stratified_sample(
    docs: DataFrame, labels: DataFrame, limit: int, stratum: str = "''"
) -> DataFrame:
    """Sample at most ``limit`` rows of ``labels`` per stratum and join each to its document's ``text``.

    ``stratum`` is a string-valued SQL expression. Rows are selected by a hash of ``doc_id``, so the sample is
    deterministic and independent of partitioning.
    """
    texts = select_id_and_text(docs)
    materializer = make_narrow_materializer(docs)
    labels = with_sql_columns(
        materializer(labels.join(texts, "doc_id", "left_semi")),
        _stratum=stratum,
        _draw=f"{draw('labelled sample', 0, 'bigint(doc_id)')} / pow(2, 64) + 0.5",
    )
    strata = aggregate(labels, ["_stratum"], size="count(*)").coalesce(1)
    stratum_sizes = collect_bounded(strata, MAX_STRATA, "classes of documents")
    # Downsample first so that the window function ranks only slightly more than `limit` rows per stratum.
    fractions = [
        {"_stratum": row["_stratum"], "_share": (1.1 * limit + 50) / row["size"]}
        for row in stratum_sizes
    ]
    fractions_df = create_local_df(
        docs.sparkSession, fractions, "_stratum string, _share double"
    )
    joined_df = labels.join(F.broadcast(fractions_df), "_stratum")
    ranked_df = with_sql_columns(
        joined_df.filter("_draw <= _share"),
        _rank="row_number() OVER (PARTITION BY _stratum ORDER BY _draw)",
    )
    sampled_df = ranked_df.filter(f"_rank <= {limit}").drop(
        "_stratum", "_draw", "_share", "_rank"
    )
    return texts.join(broadcast_if_small(materializer(sampled_df)), "doc_id")


def top_count_condition(df: DataFrame, limit: int) -> Column:
    """Return a filter condition that selects at most ``limit`` of the rows with the highest ``count``."""
    count_bin = F.floor(4 * F.log2(F.col("count") + 1))
    min_bin, total_rows = 0, 0
    # Safe to collect: a 64-bit count falls into one of only 253 bins.
    for bin_index, bin_size in sorted(
        df.groupBy(count_bin).count().coalesce(1).collect(), reverse=True
    ):
        total_rows += bin_size
        if total_rows > limit:
            min_bin = bin_index + 1
            break
    return count_bin >= min_bin


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job, for a chain of jobs that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
