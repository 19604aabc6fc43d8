"""Compute exact global ranks using parallel sorting by regular sampling (PSRS; Shi and Schaeffer, 1992).

Each partition is sorted locally into a run. Evenly spaced samples from all runs determine the splitters, which
range-partition the runs into segments. Each segment is shuffled to one task and merged, and its local positions are
offset by the sizes of the preceding segments to give global ranks. Unlike random sampling, regular sampling
*guarantees* that no segment is much more than twice the average size, regardless of the data distribution. Ties are
broken by position within the run, so duplicate values cannot cause skew either.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mulewatch.functions.frames import with_sql_columns, choose_num_partitions
from mulewatch.llm.arrays import binary_to_numpy, lengths_to_offsets
from mulewatch.sources.scratch import materialize

ROWS_PER_SEGMENT = (10_000, 500_000)

# Limits on the data collected to the driver or broadcast. Larger samples are ranked recursively in Spark.
MAX_SAMPLES = 200_000
MAX_SEGMENTS = 1_000_000

# monotonically_increasing_id() stores the row's index within its partition in the lower 33 bits.
_INDEX_IN_RUN_SQL = f"(serial & {2**33 - 1}L)"


def _to_sortable_bytes(int_expr: str) -> str:
    """Return SQL that encodes an integer expression as eight order-preserving bytes."""
    return f"unhex(lpad(hex(bigint({int_expr}) ^ shiftleft(1L, 63)), 16, '0'))"


def _keys_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = binary_to_numpy(pa.chunked_array(column).combine_chunks())
    return data.view(f"S{len(data) // len(column) if len(column) else 1}")


def _materialize_sorted_runs(keyed_df: DataFrame) -> DataFrame:
    """Sort and materialize each partition of ``(row, key)``, adding a ``serial`` that also makes the keys unique."""
    sorted_df = with_sql_columns(
        keyed_df.sortWithinPartitions("key"), serial="monotonically_increasing_id()"
    )
    return with_sql_columns(
        materialize(sorted_df), key=f"concat(key, {_to_sortable_bytes('serial')})"
    )


def _choose_splitters(runs: DataFrame) -> np.ndarray:
    """Return the inclusive upper-bound key of every segment except the last.

    Each sample represents ``stride`` rows. A segment holds the rows represented by its samples, plus less than one
    extra stride per run. The stride is small enough that these extra rows total at most the average segment size.
    """
    num_rows, num_runs = runs.selectExpr(
        "count(*)", f"count_if({_INDEX_IN_RUN_SQL} = 0)"
    ).first()
    num_segments = min(
        choose_num_partitions(runs.sparkSession, num_rows, *ROWS_PER_SEGMENT),
        MAX_SEGMENTS,
    )
    stride = max(2, num_rows // (num_segments * max(num_runs, 1)))
    samples_per_segment = max(1, -(-num_rows // (num_segments * stride)))
    samples = runs.filter(f"({_INDEX_IN_RUN_SQL} + 1) % {stride} = 0").select("key")
    if num_rows // stride <= MAX_SAMPLES:
        return np.sort(_keys_to_numpy(samples.toArrow()["key"]))[
            samples_per_segment - 1 :: samples_per_segment
        ][: num_segments - 1]
    splitters_df = _ranked(samples.selectExpr("key AS row", "key")).filter(
        f"rank % {samples_per_segment} = 0"
    )
    return np.sort(_keys_to_numpy(splitters_df.toArrow()["row"]))[: num_segments - 1]


def assign_segments(keyed_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return sorted runs of ``(row, key, segment)`` and the row count of each segment, in segment order."""
    runs = _materialize_sorted_runs(keyed_df)
    splitters = _choose_splitters(runs)
    splitters_bc = keyed_df.sparkSession.sparkContext.broadcast(splitters)

    @F.arrow_udf("int")
    def find_segment(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(splitters_bc.value, _keys_to_numpy(keys)), pa.int32()
        )

    segmented_df = runs.select("row", "key", find_segment("key").alias("segment"))
    segment_sizes = np.zeros(len(splitters) + 1, np.int64)
    counts = segmented_df.groupBy("segment").count().toArrow()
    segment_sizes[counts["segment"].to_numpy()] = counts["count"].to_numpy()
    return segmented_df, segment_sizes


def _ranked(keyed_df: DataFrame) -> DataFrame:
    segmented_df, segment_sizes = assign_segments(keyed_df)
    offsets_bc = keyed_df.sparkSession.sparkContext.broadcast(
        lengths_to_offsets(segment_sizes)
    )

    def rank_segment(table: pa.Table) -> pa.Table:
        # NumPy's stable string sort detects the presorted runs and merges them.
        order = np.argsort(_keys_to_numpy(table["key"]), kind="stable")
        first_rank = offsets_bc.value[table["segment"][0].as_py()] + 1
        return pa.table(
            {
                "row": table["row"].take(order),
                "rank": first_rank + np.arange(len(order)),
            }
        )

    schema = StructType([keyed_df.schema["row"], StructField("rank", LongType())])
    return (
        segmented_df.repartitionById(len(segment_sizes), "segment")
        .groupBy("segment")
        .applyInArrow(rank_segment, schema.toNullable())
    )


def build_sort_keys(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each ``row`` as a struct, with a binary ``key`` that sorts by the integer expressions, nulls last."""
    key_parts = (
        f"IF(({expr}) IS NULL, X'01', X'00'), {_to_sortable_bytes(f'coalesce({expr}, 0)')}"
        for expr in order
    )
    return df.selectExpr("struct(*) AS row", f"concat({', '.join(key_parts)}) AS key")


def with_rank(
    df: DataFrame, order: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add or replace a column with a 1-based global row number, ascending by the integer expressions in ``order``.

    Nulls sort last, and tied rows get consecutive ranks in arbitrary order. The input is evaluated once and should
    have few columns. Empty input gives an empty result.
    """
    ranked_df = _ranked(build_sort_keys(df, order))
    input_cols = (
        ranked_df["row"][column].alias(column)
        for column in df.columns
        if column != output_col
    )
    return ranked_df.select(*input_cols, ranked_df["rank"].alias(output_col))
