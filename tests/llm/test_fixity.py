"""Tests for WARC fixity audits, using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import gzip
import shutil
from datetime import UTC, datetime
from hashlib import sha256
from itertools import batched
from pathlib import Path

import pytest

from mulewatch.llm import queries
from mulewatch.llm.fixity import FANOUT, audit_replicas, build_record_report
from mulewatch.llm.warc import catalog_archives, write_archives
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

CAPTURE_TIME = datetime(2020, 2, 3, tzinfo=UTC)
PAGES = [
    *((page_id, html, None) for page_id, html in EDGE_CASE_ROWS),
    (50, "\r\n\r\nWARC/1.1\r\n", "http://example.com/a b\r\nWARC-Type: é"),
    *((100 + i, f"<p>{i}</p>", f"http://example.com/{i}") for i in range(1_200)),
]


def make_pages_df(spark, rows):
    pages = documents(spark, rows, "url", "archive", "offset", "ordinal")
    return pages.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "first copy"
    return archive_dir, write_archives(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        CAPTURE_TIME,
        archive_bytes=90_000,
    )


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 1
    path.write_bytes(data)


def test_every_page_is_written_at_its_catalog_offset(spark, archived):
    archive_dir, catalog = archived
    blocks = []
    for row in catalog.where("record_type = 'resource'").collect():
        record = gzip.decompress(
            (archive_dir / row.archive).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        blocks.append((row.page_id, block.removesuffix(b"\r\n\r\n").decode()))
    assert sort_rows(blocks) == sort_rows(
        (page_id, html or "") for page_id, html, _ in PAGES
    )
    assert sort_rows(catalog_archives(spark, str(archive_dir)).collect()) == sort_rows(
        catalog.collect()
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(archive_dir), CAPTURE_TIME)


def test_bit_flip_is_located_via_single_merkle_path(archived, tmp_path):
    archive_dir, catalog = archived
    mirror = shutil.copytree(archive_dir, tmp_path / "mirror")
    target_record = catalog.where("ordinal = 100").first()
    corrupt_byte(
        mirror / target_record.archive, target_record.offset + target_record.length - 1
    )
    audit = audit_replicas(
        catalog.union(catalog), {"here": str(archive_dir), "there": str(mirror)}
    )
    report = build_record_report(catalog, audit).collect()
    assert len(report) == catalog.count()
    assert [(row.page_id, row.problems) for row in report if row.corrupt] == [
        (target_record.page_id, ["there: altered"])
    ]
    visited = audit.visited.collect()
    num_archives = len(list(archive_dir.iterdir()))
    assert sorted(row.level for row in visited if row.differs) == [0, 1, 2, 3]
    assert len(visited) <= num_archives + 3 * FANOUT
    assert (
        audit.roots.select("archive", "digest").distinct().count() == num_archives + 1
    )


def test_detects_missing_truncated_extended_and_identically_corrupted_files(
    archived, tmp_path
):
    archive_dir, catalog = archived
    records = sorted(catalog.collect())
    missing, truncated, extended, altered = (
        [row for row in records if row.archive == path.name]
        for path in sorted(archive_dir.iterdir())[:4]
    )
    replica_a = shutil.copytree(archive_dir, tmp_path / "a")
    corrupt_byte(replica_a / altered[3].archive, altered[3].offset)
    replica_b = shutil.copytree(
        replica_a, tmp_path / "b", ignore=shutil.ignore_patterns(missing[0].archive)
    )
    (replica_a / truncated[0].archive).write_bytes(
        (archive_dir / truncated[0].archive).read_bytes()[: truncated[-2].offset + 5]
    )
    (replica_b / extended[0].archive).write_bytes(
        (archive_dir / extended[0].archive).read_bytes() + b"?"
    )
    findings = audit_replicas(
        catalog, {"a": str(replica_a), "b": str(replica_b)}
    ).findings
    assert sorted(
        findings.select("replica", "archive", "ordinal", "problem").collect()
    ) == sorted(
        [
            *(("b", row.archive, row.ordinal, "missing") for row in missing),
            *(("a", row.archive, row.ordinal, "truncated") for row in truncated[-2:]),
            ("b", extended[0].archive, len(extended), "extended"),
            *((replica, altered[0].archive, 3, "altered") for replica in "ab"),
        ]
    )


def test_empty_input_produces_empty_report(spark, tmp_path):
    catalog = write_archives(
        make_pages_df(spark, []), str(tmp_path / "none"), CAPTURE_TIME
    )
    assert (
        build_record_report(
            catalog, audit_replicas(catalog, {"only": str(tmp_path / "none")})
        ).collect()
        == []
    )


def test_merkle_roots_match_reference(archived):
    archive_dir, catalog = archived

    def compute_digest(*parts):
        return sha256(":".join(map(str, parts)).encode()).hexdigest()

    def build_parent_node(children):
        starts, lengths, digests = zip(*children)
        return (
            starts[0],
            sum(lengths),
            compute_digest("node", starts[0], sum(lengths), *digests),
        )

    levels = {}
    for name, records in catalog.toPandas().sort_values("ordinal").groupby("archive"):
        data = (archive_dir / name).read_bytes()
        ranges = [*zip(records.offset, records.length), (len(data), 0)]
        levels[name] = [
            (
                start,
                size,
                compute_digest(
                    "leaf", start, sha256(data[start : start + size]).hexdigest()
                ),
            )
            for start, size in ranges
        ]
    while max(map(len, levels.values())) > 1:
        levels = {
            name: list(map(build_parent_node, batched(nodes, FANOUT)))
            for name, nodes in levels.items()
        }
    roots = audit_replicas(catalog, {"only": str(archive_dir)}).roots.where(
        "replica = 'only'"
    )
    assert dict(roots.select("archive", "digest").collect()) == {
        name: nodes[0][2] for name, nodes in levels.items()
    }


def test_report_matches_bytewise_replica_comparison(spark, small_dir, tmp_path):
    replicas = [tmp_path / "mirror"]

    def replicate(_, primary):
        replicas.append(Path(primary))
        shutil.copytree(primary, replicas[0])
        for path in replicas[0].glob("*.gz"):
            for offset in range(100, path.stat().st_size, 9_001):
                corrupt_byte(path, offset)
        return {"mirror": str(replicas[0])}

    rows = queries.audited_archives(spark, small_dir, CAPTURE_TIME, replicate).collect()
    assert {row.corrupt for row in rows} == {True, False}
    for row in rows:
        mirrored, original = (
            (replica / row.archive).read_bytes()[row.offset :][: row.length]
            for replica in replicas
        )
        assert row.problems == ["mirror: altered"] * (mirrored != original)
