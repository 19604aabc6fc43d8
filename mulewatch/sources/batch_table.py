"""Parquet tables with incremental, exactly-once batch writes."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mulewatch.functions.frames import (
    aggregate,
    collect_bounded,
    with_sql_columns,
    create_local_df,
)
from mulewatch.operators.skew import salted_join
from mulewatch.sources import files
from mulewatch.sources.scratch import COMPRESSION, materialize

HASH_BUCKETS_SETTING = "spark.mulewatch.tableBuckets"
GROUP_ROWS_SETTING = "spark.mulewatch.tableGroupRows"
DEFAULT_GROUP_ROWS = 4_096
MAX_BUCKETS = 1_000_000

# Lookups with more keys than this skip the hash filter and scan the matching buckets in full.
MAX_LOOKUP_KEYS = 2_000

_COMMITTED = "_COMMITTED"
_MANIFEST = "_manifest.json"

BatchesByBucket = dict[str, list[int]]


class _Manifest(NamedTuple):
    """Table snapshot as of one batch. Maps each bucket to the IDs of the batches that store its rows."""

    hash_buckets: int
    pieces: BatchesByBucket


def _select_batches_to_compact(batch_ids: Sequence[int], current_id: int) -> list[int]:
    """Select the trailing batches to compact. An old batch is eligible once its age reaches the ID range it covers."""
    eligible_indices = (
        i
        for i, (prev_id, batch_id) in enumerate(zip([-1, *batch_ids], batch_ids))
        if batch_id - prev_id <= current_id - batch_id
    )
    return list(batch_ids[next(eligible_indices, -1) :])


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one directory per batch. A batch is visible only after it is committed.

    Without ``keys`` the table is append-only. With keys, each batch upserts only the changed rows and reads return the
    latest row per key. If ``folds`` maps each non-key column to a SQL aggregate, rows are instead increments that are
    written without reading existing data and aggregated on read. With ``deletes`` enabled, a batch can delete all rows
    for a ``bucket_by`` value. A batch that passes its own ID as ``before`` when reading is idempotent on replay.

    Rows are bucketed by a hash of the ``bucket_by`` columns and by the integer expression ``period``, both of which
    must be constant for a key. Files are sorted by that hash and use small row groups with Bloom filters, so key
    lookups can prune buckets and row groups. A bucket's most recent batches are compacted once it has
    ``snapshot_every`` batches. The number of hash buckets is fixed by the first batch.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    period: str = "0"
    snapshot_every: int = 20
    folds: Mapping[str, str] = field(default_factory=dict)
    deletes: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.bucket_by)})" if self.bucket_by else "0L"

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:010d}"

    def _last_batch(self, before: int | None = None) -> int:
        committed_ids = map(
            int, files.list_folders_with_marker(self.spark, self.path, _COMMITTED)
        )
        return max(
            (
                batch_id
                for batch_id in committed_ids
                if before is None or batch_id < before
            ),
            default=-1,
        )

    def _manifest(self, before: int | None) -> _Manifest:
        last_batch_id = self._last_batch(before)
        if last_batch_id < 0:
            parallelism = self.spark.sparkContext.defaultParallelism
            return _Manifest(
                int(self.spark.conf.get(HASH_BUCKETS_SETTING, str(parallelism))), {}
            )
        return _Manifest(
            **json.loads(
                files.read_bytes(
                    self.spark, f"{self._folder(last_batch_id)}/{_MANIFEST}"
                )
            )
        )

    def _bucket(self, manifest: _Manifest) -> str:
        return f"concat(coalesce(string({self.period}), 'none'), '_', pmod({self._hash}, {manifest.hash_buckets}))"

    def _touched(self, df: DataFrame, manifest: _Manifest) -> BatchesByBucket:
        """Return the manifest entries of the existing buckets that the rows of ``df`` map to."""
        buckets = collect_bounded(
            df.selectExpr(self._bucket(manifest)).distinct(), MAX_BUCKETS, "buckets"
        )
        return {
            bucket: manifest.pieces[bucket]
            for (bucket,) in buckets
            if bucket in manifest.pieces
        }

    def _scan(self, batches_by_bucket: BatchesByBucket) -> DataFrame:
        schema = f"{self.schema}, _batch bigint, _deleted boolean, _hash bigint"
        paths = [
            f"{self._folder(batch_id)}/bucket={bucket}"
            for bucket in sorted(batches_by_bucket)
            for batch_id in batches_by_bucket[bucket]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def next_batch(self) -> int:
        return self._last_batch() + 1

    def versions(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Return all stored row versions, including superseded ones, with their ``_batch``.

        ``like`` enables best-effort pruning: rows that match none of its period and ``bucket_by`` values may be skipped.
        """
        manifest = self._manifest(before)
        if like is None or not manifest.pieces:
            return self._scan(manifest.pieces)
        lookup_keys = (
            like.selectExpr(self._bucket(manifest), self._hash)
            .distinct()
            .limit(MAX_LOOKUP_KEYS + 1)
            .collect()
        )
        if len(lookup_keys) > MAX_LOOKUP_KEYS:
            return self._scan(self._touched(like, manifest))
        df = self._scan(
            {bucket: manifest.pieces.get(bucket, []) for bucket, _ in lookup_keys}
        )
        return (
            df.filter(
                f"_hash IN ({', '.join(f'{key_hash}L' for _, key_hash in lookup_keys)})"
            )
            if lookup_keys
            else df
        )

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Resolve row versions to the current rows by applying deletes, then aggregating or deduplicating by key."""
        if self.deletes:
            keyed_df = with_sql_columns(
                versions_df, _owner=f"struct({', '.join(self.bucket_by)})"
            )
            tombstones_df = aggregate(
                keyed_df.filter("_deleted"), ["_owner"], _dropped_in="max(_batch)"
            )
            joined_df = salted_join(
                keyed_df.filter("NOT _deleted"),
                tombstones_df,
                "_owner",
                ", ".join(self.columns),
                "left",
            )
            versions_df = joined_df.filter("_batch >= coalesce(_dropped_in, 0)")
        if self.folds:
            versions_df = aggregate(versions_df, self.keys, **self.folds)
        elif self.keys:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _batch DESC)"
            versions_df = with_sql_columns(versions_df, _age=row_number_expr).filter(
                "_age = 1"
            )
        return versions_df.select(*self.columns)

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        return self.latest(self.versions(before, like))

    def _carried(
        self,
        to_compact: BatchesByBucket,
        changes_df: DataFrame,
        manifest: _Manifest,
        batch_id: int,
    ) -> DataFrame:
        """Return the compacted rows not superseded by ``changes_df``. Tombstones are kept while older batches remain."""
        existing_df = self._scan(to_compact).drop("_hash")
        retained_df = self.latest(
            existing_df.unionByName(changes_df.filter("_deleted"))
        )
        if self.keys and not self.folds:
            retained_df = retained_df.join(
                changes_df.filter("NOT _deleted"), list(self.keys), "left_anti"
            )
        partially_compacted = [
            bucket
            for bucket, batch_ids in to_compact.items()
            if batch_ids != manifest.pieces[bucket]
        ]
        tombstones_df = existing_df.filter("_deleted").filter(
            F.expr(self._bucket(manifest)).isin(partially_compacted)
        )
        return with_sql_columns(
            retained_df, _batch=f"{batch_id - 1}L", _deleted="false"
        ).unionByName(tombstones_df)

    def _store(self, df: DataFrame, manifest: _Manifest, batch_dir: str) -> list[str]:
        """Write ``df`` partitioned by bucket and return the names of the buckets written."""
        rows_per_group = self.spark.conf.get(
            GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)
        )
        lookup_options = {
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.bloom.filter.expected.ndv#_hash": rows_per_group,
            "parquet.bloom.filter.fpp#_hash": "0.000001",
        }
        bucketed_df = with_sql_columns(
            df, _hash=self._hash, bucket=self._bucket(manifest)
        ).hint("rebalance", "bucket")
        writer = bucketed_df.sortWithinPartitions("bucket", "_hash").write.options(
            **(lookup_options if self.bucket_by else {})
        )
        writer = (
            writer.partitionBy("bucket")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(batch_dir, compression=COMPRESSION)
        names = (
            entry.path.rpartition("/")[2]
            for entry in files.list_files(self.spark, batch_dir)
        )
        return [
            name.removeprefix("bucket=") for name in names if name.startswith("bucket=")
        ]

    def write(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Commit ``df`` as a batch and read it back. Earlier rows with ``bucket_by`` values in ``deleted`` are deleted."""
        manifest = self._manifest(batch_id)
        batch_dir = self._folder(batch_id)
        df = df.selectExpr(*self.columns, f"{batch_id}L AS _batch", "false AS _deleted")
        if deleted is not None:
            if not self.deletes or self.period != "0":
                raise ValueError(
                    "only a table that is declared with deletes and has no periods can drop rows"
                )
            tombstones_df = deleted.selectExpr(
                *self.bucket_by, f"{batch_id}L AS _batch", "true AS _deleted"
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        to_compact = {}
        if (self.keys or self.bucket_by) and max(
            map(len, manifest.pieces.values()), default=0
        ) >= self.snapshot_every:
            df = materialize(df)
            affected_buckets = self._touched(df, manifest).items()
            to_compact = {
                bucket: _select_batches_to_compact(batch_ids, batch_id)
                for bucket, batch_ids in affected_buckets
                if len(batch_ids) >= self.snapshot_every
            }
            df = df.unionByName(self._carried(to_compact, df, manifest, batch_id))

        written_buckets = self._store(df, manifest, batch_dir)
        for bucket, compacted_ids in to_compact.items():
            del manifest.pieces[bucket][-len(compacted_ids) :]
        for bucket in written_buckets:
            manifest.pieces.setdefault(bucket, []).append(batch_id)
        files.write_bytes(
            self.spark,
            f"{batch_dir}/{_MANIFEST}",
            json.dumps(manifest._asdict()).encode(),
        )
        files.touch(self.spark, f"{batch_dir}/{_COMMITTED}")
        batch_df = self._scan({bucket: [batch_id] for bucket in written_buckets})
        return batch_df.filter(f"_batch = {batch_id} AND NOT _deleted").select(
            *self.columns
        )

    def merge(
        self, increments_df: DataFrame, batch_id: int, **agg_exprs: str
    ) -> DataFrame:
        """Aggregate increments with the existing rows by key at write time, then upsert and return the results."""
        increments_df = materialize(increments_df)
        existing_df = self.latest(
            self.versions(batch_id, like=increments_df).join(
                increments_df, list(self.keys), "left_semi"
            )
        )
        return self.write(
            aggregate(existing_df.unionByName(increments_df), self.keys, **agg_exprs),
            batch_id,
        )


def sums(*columns: str) -> dict[str, str]:
    """Build a ``folds`` mapping that sums each of the given columns."""
    return {name: f"sum({name})" for name in columns}
