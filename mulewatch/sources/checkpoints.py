"""Checkpoints that let long-running jobs resume after an interruption."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.matrices import (
    NamedArrays,
    arrays_from_bytes,
    serialize_arrays,
)
from mulewatch.sources import files
from mulewatch.sources.results import write_table
from mulewatch.sources.scratch import materialize

INTERVAL_SETTING = "spark.mulewatch.checkpointSeconds"
DEFAULT_INTERVAL = 20

_CHECKSUM_BYTES = 32


def compute_table_digest(df: DataFrame) -> str:
    """Compute a digest of the table contents that is independent of row order."""
    return str(
        tuple(
            df.selectExpr(
                "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28)))"
            ).first()
        )
    )


class Checkpoints:
    """No-op checkpoint store for runs that do not need to be resumable."""

    def load(self, name: str) -> NamedArrays | None:
        """Return the latest state saved under ``name``, or None if there is none."""
        return None

    def save(self, name: str, state: NamedArrays) -> None:
        """Atomically replace the state saved under ``name``."""

    def is_due(self, name: str) -> bool:
        """Return whether the checkpoint interval has elapsed for ``name``."""
        return False

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a table. A resumed run reads the same rows that its saved states were computed from."""
        return materialize(build_fn())


class FolderCheckpoints(Checkpoints):
    """Directory-backed checkpoint store, valid only for the run identified by ``fingerprint``. Single writer only.

    Saves alternate between two files, each prefixed with a checksum of the fingerprint and content. Truncated files
    and files from other runs fail validation and are ignored, so saves are atomic on any storage and need no deletes.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, fingerprint: str
    ) -> None:
        self._spark = spark
        self._folder = checkpoint_dir
        self._fingerprint = fingerprint.encode()
        self._interval = float(spark.conf.get(INTERVAL_SETTING, str(DEFAULT_INTERVAL)))
        self._saves: dict[str, int] = {}
        self._saved_at: dict[str, float] = {}

    def _seal(self, content: bytes) -> bytes:
        return hashlib.sha256(self._fingerprint + content).digest()

    def _read(self, file_name: str) -> bytes | None:
        data = files.read_if_intact(self._spark, f"{self._folder}/{file_name}")
        return (
            data[_CHECKSUM_BYTES:]
            if data[:_CHECKSUM_BYTES] == self._seal(data[_CHECKSUM_BYTES:])
            else None
        )

    def _write(self, file_name: str, content: bytes) -> None:
        files.write_bytes(
            self._spark, f"{self._folder}/{file_name}", self._seal(content) + content
        )

    def load(self, name: str) -> NamedArrays | None:
        states = map(
            arrays_from_bytes,
            filter(None, (self._read(f"{name}.{slot}") for slot in range(2))),
        )
        latest = max(states, key=lambda state: state["_saves"], default=None)
        self._saves[name] = 0 if latest is None else int(latest.pop("_saves"))
        return latest

    def save(self, name: str, state: NamedArrays) -> None:
        if name not in self._saves:
            self.load(name)
        version = self._saves[name] + 1
        self._write(
            f"{name}.{version % 2}",
            serialize_arrays(state | {"_saves": np.array(version)}),
        )
        self._saves[name], self._saved_at[name] = version, time.monotonic()

    def is_due(self, name: str) -> bool:
        last_saved_at = self._saved_at.setdefault(name, time.monotonic())
        return time.monotonic() - last_saved_at >= self._interval

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self._folder}/{name}"
        status_file = f"{name}.status"
        if self._read(status_file) == b"complete":
            return self._spark.read.parquet(path)
        self._write(status_file, b"begun")
        df = write_table(build_fn(), path)
        self._write(status_file, b"complete")
        return df
