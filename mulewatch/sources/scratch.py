"""Scratch tables that cut lineage and outlive any executor.

They are Parquet tables in the shared folder that the cluster names in ``spark.checkpoint.dir``. Unlike a checkpointed
RDD, such a table has a true size for the planner and lets each reader skip the columns it does not need. Only a
local session may go without that setting; it gets a temporary folder that lasts as long as the process.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Account keys are long strings over a small alphabet, which the default codec can hardly shorten.
COMPRESSION = "zstd"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    own_folder = tempfile.mkdtemp(prefix="mulewatch-")
    atexit.register(shutil.rmtree, own_folder, ignore_errors=True)
    context.setCheckpointDir(own_folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """A path in the shared folder that nothing else uses."""
    return (
        f"{_active_scope.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Keep the scratch tables made inside the block in a new folder, and remove that folder afterwards."""
    folder = new_scratch_path(spark, "scope")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        own_folder = spark._jvm.org.apache.hadoop.fs.Path(folder)
        own_folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            own_folder, True
        )


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a table once and return a scan of it."""
    return _store(df, new_scratch_path(df.sparkSession))


def materialize_in_buckets(
    parts: Sequence[DataFrame], key: str, buckets: int
) -> DataFrame:
    """Compute one part of a table after another, and return a scan that needs no shuffle to be grouped by a key."""
    spark = parts[0].sparkSession
    name = f"scratch_{uuid.uuid4().hex}"
    parts[0].limit(0).write.bucketBy(buckets, key).saveAsTable(
        name, "parquet", path=new_scratch_path(spark)
    )
    try:
        for part in parts:
            part.write.insertInto(name)
        return spark.table(name)
    finally:
        # Only the name goes. The table is external, so its files stay, and the scan remembers their buckets.
        spark.sql(f"DROP TABLE {name}")


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job whose first argument is a DataFrame or a session: keep its result, drop its other tables."""

    @wraps(job)
    def run(first: DataFrame | SparkSession, *args, **kwargs) -> DataFrame:
        spark = first.sparkSession if isinstance(first, DataFrame) else first
        folder = new_scratch_path(spark, job.__name__.strip("_"))
        with scratch_scope(spark):
            return _store(job(first, *args, **kwargs), folder)

    return run
