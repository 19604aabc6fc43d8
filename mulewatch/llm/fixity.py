"""Fixity auditing of WARC archive replicas using Merkle trees.

Each archive is split into ordered byte ranges: one per catalog record, plus a final range for any trailing bytes. A
leaf hashes a range's offset and bytes; an internal node hashes its own range and its children in order. Replicas are
hashed independently, so sites only need to exchange trees. The audit compares the roots and descends only into
subtrees that differ. The catalog is included as an extra tree, which also detects corruption shared by all replicas.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns, union_all
from mulewatch.llm.bounded import make_narrow_materializer
from mulewatch.llm.warc import open_archive
from mulewatch.sources.files import qualify_path

FANOUT = 16
CATALOG_REPLICA = "(catalog)"
TASK_BYTES = 256 << 20

_RECORDS_PER_RUN = 64
_READ_CHUNK_BYTES = 1 << 20
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


class AuditResult(NamedTuple):
    """The output tables of a replica audit.

    ``roots`` holds each replica's root ``digest`` per archive. ``visited`` holds the tree nodes that were compared.
    ``findings`` has one row per corrupt range of each ``replica``, with the catalog's columns and a ``problem``:
    ``altered``, ``truncated``, ``missing`` (the whole file) or ``extended`` (bytes after the last record).
    """

    roots: DataFrame
    visited: DataFrame
    findings: DataFrame


def _ranges(catalog: DataFrame) -> DataFrame:
    """Return the byte ranges of the catalog's records, plus an empty trailing range for each archive."""
    required_columns = ["archive", "ordinal", "offset", "length", "sha256"]
    records = (
        catalog.select(*required_columns, "url", "page_id")
        .dropna(subset=required_columns)
        .distinct()
    )
    trailing_ranges = aggregate(
        records, ["archive"], ordinal="max(ordinal) + 1", offset="max(offset + length)"
    )
    return records.unionByName(
        with_sql_columns(trailing_ranges, length="0L", sha256=f"'{_EMPTY_SHA256}'"),
        allowMissingColumns=True,
    )


def _hash_byte_ranges(
    directory: str, archive: str, ranges: list[dict]
) -> Iterator[tuple[int | None, str | None]]:
    """Yield the number of bytes read and their SHA-256 for each range, or nulls if the file is missing."""
    try:
        stream = open_archive(directory, archive)
    except FileNotFoundError:
        yield from [(None, None)] * len(ranges)
        return
    with stream:
        file_size = stream.size()
        for start, length in map(itemgetter("offset", "length"), ranges):
            stop, digest = (
                min(start + length, file_size) if length else file_size
            ), hashlib.sha256()
            for position in range(start, stop, _READ_CHUNK_BYTES):
                digest.update(
                    stream.read_at(min(_READ_CHUNK_BYTES, stop - position), position)
                )
            yield max(stop - start, 0), digest.hexdigest()


def _build_merkle_leaves(
    ranges: DataFrame, replicas: Mapping[str, str], num_partitions: int
) -> DataFrame:
    replica_dirs = {
        name: qualify_path(ranges.sparkSession, directory)
        for name, directory in replicas.items()
    }

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            by_archive = [
                (archive, list(rows))
                for archive, rows in groupby(batch.to_pylist(), itemgetter("archive"))
            ]
            for name, directory in replica_dirs.items():
                results = (
                    result
                    for archive, rows in by_archive
                    for result in _hash_byte_ranges(directory, archive, rows)
                )
                bytes_read, digests = zip(*results)
                new_columns = [
                    pa.repeat(name, len(batch)),
                    pa.array(bytes_read, pa.int64()),
                    pa.array(digests, pa.string()),
                ]
                yield pa.record_batch(
                    [*batch.columns, *new_columns],
                    [*batch.column_names, "replica", "found", "sha256"],
                )

    # Partition by runs of consecutive records so that a very large archive is read by many tasks.
    locations = ranges.select("archive", "ordinal", "offset", "length")
    partitioned = locations.repartition(
        num_partitions, "archive", F.expr(f"ordinal DIV {_RECORDS_PER_RUN}")
    )
    schema = "archive string, ordinal long, offset long, length long, replica string, found long, sha256 string"
    replica_hashes = partitioned.sortWithinPartitions("archive", "ordinal").mapInArrow(
        hash_batches, schema
    )
    catalog_hashes = with_sql_columns(
        ranges, replica=f"'{CATALOG_REPLICA}'", found="length"
    ).select(*replica_hashes.columns)
    digest_sql = "sha2(concat_ws(':', 'leaf', offset, coalesce(sha256, 'missing')), 256) AS digest"
    return replica_hashes.union(catalog_hashes).selectExpr(
        "replica", "archive", "ordinal AS node", "offset", "length", "found", digest_sql
    )


def _build_merkle_levels(
    leaves: DataFrame, max_leaves: int, materialize: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Build and materialize each level of all trees, from the leaves up to one root per replica and archive."""
    levels = [materialize(leaves)]
    child_digests_sql = "sort_array(collect_list(struct(offset, digest))).digest"
    while FANOUT ** (len(levels) - 1) < max_leaves:
        parents = aggregate(
            with_sql_columns(levels[-1], node=f"node DIV {FANOUT}"),
            ["replica", "archive", "node"],
            offset="min(offset)",
            length="sum(length)",
            digest=f"sha2(concat_ws(':', 'node', min(offset), sum(length), {child_digests_sql}), 256)",
        )
        levels.append(materialize(parents))
    return levels


def _diff_merkle_trees(
    levels: list[DataFrame], materialize: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return the nodes compared at each level, from the roots down, with ``differs`` flagging digest mismatches."""
    level_diffs: list[DataFrame] = []
    for height, nodes in reversed(list(enumerate(levels))):
        if level_diffs:
            mismatched_parents = (
                level_diffs[-1]
                .filter("differs")
                .selectExpr("archive", "node AS parent")
            )
            nodes = with_sql_columns(nodes, parent=f"node DIV {FANOUT}").join(
                mismatched_parents, ["archive", "parent"], "left_semi"
            )
        node_diffs = aggregate(
            nodes, ["archive", "node"], differs="min(digest) != max(digest)"
        )
        level_diffs.append(with_sql_columns(materialize(node_diffs), level=str(height)))
    return level_diffs


def audit_replicas(catalog: DataFrame, replicas: Mapping[str, str]) -> AuditResult:
    """Audit named replica directories against a catalog from ``warc``. Corrupt bytes are only hashed, never parsed.

    Catalog rows are deduplicated, and those with a null location or hash are skipped. Records of any length are read
    in chunks. Files not listed in the catalog are ignored, so an empty catalog produces empty tables.
    """
    if CATALOG_REPLICA in replicas:
        raise ValueError(f"{CATALOG_REPLICA} cannot name a replica")
    materialize = make_narrow_materializer(catalog)
    ranges = materialize(_ranges(catalog))
    max_leaves, total_bytes = ranges.selectExpr(
        "coalesce(max(ordinal) + 1, 0)", "coalesce(sum(length), 0)"
    ).first()
    num_partitions = max(
        catalog.sparkSession.sparkContext.defaultParallelism,
        total_bytes * len(replicas) // TASK_BYTES,
    )
    levels = _build_merkle_levels(
        _build_merkle_leaves(ranges, replicas, num_partitions), max_leaves, materialize
    )
    level_diffs = _diff_merkle_trees(levels, materialize)

    mismatched_leaves = levels[0].join(
        level_diffs[-1].filter("differs"), ["archive", "node"], "left_semi"
    )
    expected_digest_sql = f"max(IF(replica = '{CATALOG_REPLICA}', digest, NULL)) OVER (PARTITION BY archive, node)"
    problem_sql = """CASE WHEN found IS NULL THEN 'missing' WHEN found < length THEN 'truncated'
                      WHEN found > length THEN 'extended' ELSE 'altered' END"""
    corrupt_leaves = with_sql_columns(
        mismatched_leaves, sealed=expected_digest_sql
    ).filter("digest != sealed AND (length > 0 OR found > 0)")
    problems = corrupt_leaves.selectExpr(
        "archive", "node AS ordinal", "replica", f"{problem_sql} AS problem"
    )
    findings = ranges.join(problems, ["archive", "ordinal"])
    return AuditResult(
        levels[-1].select("archive", "replica", "digest"),
        union_all(level_diffs),
        findings,
    )


def build_record_report(catalog: DataFrame, audit: AuditResult) -> DataFrame:
    """Return every record and range of unexpected trailing bytes with a ``corrupt`` flag and per-replica ``problems``.

    Catalog rows are deduplicated, and records with a null page ID or URL are still reported. Records that the audit
    skipped have no problems. An empty catalog produces an empty report, and extra columns are ignored.
    """
    key_columns = ["archive", "ordinal", "offset", "length", "page_id", "url"]
    notes = audit.findings.selectExpr(
        *key_columns, "concat(replica, ': ', problem) AS note"
    )
    records_and_notes = catalog.select(*key_columns).unionByName(
        notes, allowMissingColumns=True
    )
    return aggregate(
        records_and_notes,
        key_columns,
        corrupt="count(note) > 0",
        problems="sort_array(collect_list(note))",
    )
