"""Helpers for passing texts to NumPy code inside Spark tasks, in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate
from mulewatch.llm.arrays import binary_to_numpy, iter_row_slices

SLICE_BYTES = 2 << 20

# Generating one key per symbol takes many times as much memory as the text itself.
KEYED_SLICE_BYTES = SLICE_BYTES // 2
MAX_PENDING_COUNTS = 1_000_000

Kernel = Callable[[pa.Array], pa.Array]
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WorkerSingleton:
    """An object that each Python worker builds lazily from a broadcast factory and reuses across tasks.

    The serialized factory must be bounded in size. Any state the object accumulates may only act as a cache, because a
    new executor starts from scratch.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], object]) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self):
        state = self._slot.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
            del state["recipe"]
        return state["built"]


def sanitize_text(name: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(binary_to_numpy(batch[column])[1], limit):
            yield batch[row_slice]
            # Arrow's memory pool would otherwise retain the freed memory, and NumPy could not reuse it.
            pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a kernel, built once per worker, to a column of non-null texts."""
    kernel = WorkerSingleton(spark, kernel_factory)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(binary_to_numpy(texts)[1], limit):
                yield kernel.get()(texts[row_slice])

    return F.arrow_udf(apply_kernel, return_type)


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return ``(key, count)`` for the 64-bit keys of all texts. Tasks pre-aggregate their keys before the shuffle."""

    def merge_counts(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(pending)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return (
            sums.select(["values", "counts_sum"])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in iter_text_slices(batches, limit=KEYED_SLICE_BYTES):
            keys, _ = extract_keys(batch["text"])
            pending.append(
                pa.RecordBatch.from_struct_array(pa.array(keys).value_counts())
            )
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return aggregate(partial_counts_df, ["key"], count="sum(count)")
