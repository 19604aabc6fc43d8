"""Shared utilities for reading streaming sources and starting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mulewatch.sources.batch_table import BatchTable
from mulewatch.sources.scratch import scratch_scope
from mulewatch.sources.tables import TableSchema


def read_stream(
    spark: SparkSession,
    table: TableSchema,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    @classmethod
    def per_batch(
        cls,
        stream: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], object],
        table: BatchTable,
    ) -> StreamJob:
        """Create a job that passes each batch's new or updated rows to ``process_batch``, which must be idempotent."""

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(table.spark):
                process_batch(batch_df, batch_id)

        return cls(
            stream.writeStream.outputMode("update").foreachBatch(
                process_in_scratch_scope
            ),
            folder,
            table.read,
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
