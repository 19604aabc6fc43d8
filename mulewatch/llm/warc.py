"""Write and catalog WARC 1.1 archives with one gzip member per record.

A catalog has one row per record: its ``archive``, its ``ordinal`` within that archive, the ``offset``, ``length`` and
``sha256`` of its compressed bytes, and its ``record_type``, ``url`` and ``page_id``. Tasks stream files through
PyArrow, so any filesystem supported by both PyArrow and Spark works, and no file is ever loaded fully into memory.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from mulewatch.llm.batches import iter_text_slices, sanitize_text
from mulewatch.sources.files import exists, qualify_path
from mulewatch.sources.scratch import materialize

CATALOG_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "ordinal": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
    }
)
ARCHIVE_SUFFIX = ".warc.gz"
GZIP_LEVEL = 3

_PAGE_ID_FIELD = "WARC-Page-ID"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HEADER_BYTES = 1 << 16
_READ_BYTES = 1 << 14
_CATALOG_BATCH_ROWS = 4_096


def open_archive(directory: str, name: str) -> pa.NativeFile:
    """Open an archive for reading. ``directory`` must be a fully qualified URI."""
    filesystem, path = FileSystem.from_uri(directory)
    return filesystem.open_input_file(f"{path}/{name}")


@contextmanager
def new_archive(directory: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = FileSystem.from_uri(directory)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _encode_record(fields: dict[str, str], block: bytes) -> bytes:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse_catalog_fields(record: bytes) -> dict:
    """Parse the catalog columns that come from a record's WARC header."""
    lines = record.partition(b"\r\n\r\n")[0].decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    page_id = fields.get(_PAGE_ID_FIELD.lower(), "")
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
    }


def _iter_resource_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in iter_text_slices(batches, "html"):
        for page in batch.to_pylist():
            target_uri = quote(page["url"], _URL_SAFE_CHARS) or "about:blank"
            fields = {
                "WARC-Type": "resource",
                "WARC-Target-URI": target_uri,
                "Content-Type": "text/html; charset=utf-8",
            }
            yield fields | (
                {} if page["page_id"] is None else {_PAGE_ID_FIELD: page["page_id"]}
            ), page["html"]


def _iter_catalog_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), CATALOG_SCHEMA)
        for chunk in batched(rows, _CATALOG_BATCH_ROWS)
    )


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as WARC archives in a new directory and return their catalog.

    Each partition writes archives of about ``archive_bytes``, each starting with a ``warcinfo`` record. Every row
    becomes a ``resource`` record, with no deduplication or truncation. Null HTML gives an empty block, a null or empty
    URL becomes ``about:blank``, and a null id omits the id field. Empty input writes nothing and gives an empty catalog.
    """
    if exists(pages.sparkSession, directory):
        raise FileExistsError(directory)
    directory, warc_date = qualify_path(
        pages.sparkSession, directory
    ), captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        resources = _iter_resource_records(batches)
        for archive_index, first_resource in enumerate(resources):
            name = f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}{ARCHIVE_SUFFIX}"
            offset = 0
            warcinfo_fields = {
                "WARC-Type": "warcinfo",
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            records = chain(
                [
                    (warcinfo_fields, b"format: WARC File Format 1.1\r\n"),
                    first_resource,
                ],
                resources,
            )
            with new_archive(directory, name) as stream:
                for ordinal, (fields, block) in enumerate(records):
                    record_id = uuid.uuid5(
                        uuid.NAMESPACE_URL,
                        f"{warc_date}/{name}/{ordinal}/{zlib.crc32(block)}",
                    )
                    record = _encode_record(
                        {
                            **fields,
                            "WARC-Record-ID": f"<{record_id.urn}>",
                            "WARC-Date": warc_date,
                        },
                        block,
                    )
                    member = gzip.compress(record, GZIP_LEVEL, mtime=0)
                    stream.write(member)
                    location = {
                        "archive": name,
                        "ordinal": ordinal,
                        "offset": offset,
                        "length": len(member),
                    }
                    yield {
                        **location,
                        "sha256": hashlib.sha256(member).hexdigest(),
                        **_parse_catalog_fields(record),
                    }
                    offset += len(member)
                    if ordinal and offset >= archive_bytes:
                        break

    sanitized_pages = pages.select(
        pages["page_id"].cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("html"),
    )
    # Sort deterministically so that a retried task writes identical files.
    sorted_pages = sanitized_pages.sortWithinPartitions(*sanitized_pages.columns)
    return materialize(
        sorted_pages.mapInArrow(
            lambda batches: _iter_catalog_batches(write_partition(batches)),
            from_arrow_schema(CATALOG_SCHEMA),
        )
    )


def _members(stream: BinaryIO, name: str) -> Iterator[dict]:
    offset, pending = 0, b""
    for ordinal in count():
        if not (pending := pending or stream.read(_READ_BYTES)):
            return
        decompressor = zlib.decompressobj(wbits=31)
        digest = hashlib.sha256()
        header = b""
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_READ_BYTES)):
                raise EOFError(f"{name} ends within the record at byte {offset}")
            header += decompressor.decompress(chunk)[: _HEADER_BYTES - len(header)]
            pending = decompressor.unused_data
            digest.update(chunk[: len(chunk) - len(pending)])
            length += len(chunk) - len(pending)
        location = {
            "archive": name,
            "ordinal": ordinal,
            "offset": offset,
            "length": length,
        }
        yield {
            **location,
            "sha256": digest.hexdigest(),
            **_parse_catalog_fields(header),
        }
        offset += length


def catalog_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Build a catalog from the current contents of a directory's archives. Fails if one cannot be decompressed."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(directory)
    )
    directory = qualify_path(spark, directory)

    def scan_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with open_archive(directory, name) as stream:
                yield from _members(stream, name)

    names = files.selectExpr("substring_index(path, '/', -1) AS name")
    return materialize(
        names.mapInArrow(
            lambda batches: _iter_catalog_batches(scan_archives(batches)),
            from_arrow_schema(CATALOG_SCHEMA),
        )
    )
