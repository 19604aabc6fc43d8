"""Tests for ingesting file deliveries and standalone CSV files. All data, including the corrupt files, is synthetic."""

import csv
import io
import logging
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from mulewatch.queries import inputs
from mulewatch.sources.tables import Tables
from tests.compare import index_by_key, collect_rows
from tests.samples import WIDE_SPACE, write_tables

TRANSFER_HEADER = (
    "txn_amt,from_acct,to_acct,txn_date,txn_time,currency_type,channel_type"
)
TWO_TRANSFERS = '"1,200",a,b,01,930,,web\n.5e1,a, ,2,bad,USD,'
CSV_EDGE_CASES = [
    'a "b", c',
    "two\r\nlines",
    "bare\rreturn",
    "許功蓋\\",
    '"',
    "#hash",
    "nul\0byte",
    "x" * 300_000,
]


def to_csv_bytes(rows, encoding="utf-8"):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode(encoding)


FILES = [
    (
        -5,
        1,
        "acct_predict.csv",
        to_csv_bytes(
            [["acct", "memo"], *([f" p{n}\t", m] for n, m in enumerate(CSV_EDGE_CASES))]
        ),
    ),
    (
        2,
        1,
        "acct_alert.csv",
        f"acct,event_date,acct\n{WIDE_SPACE}甲,+07,z\n\n,1.5\nc\n".encode("big5"),
    ),
    (
        3,
        1,
        "acct_transaction.csv",
        f"{TRANSFER_HEADER}\n{TWO_TRANSFERS}".encode("utf-8-sig"),
    ),
    (
        4,
        2,
        "acct_transaction.csv",
        f"{TRANSFER_HEADER},to_acct_type\n1e999,€,b,2147483648,,,,1".encode("cp950"),
    ),
    (5, 2, "acct_transaction.csv", b"from_acct,to_acct\na,b\n"),
    (6, 2, "acct_alert.csv", b'acct,event_date\n"open,1\n'),
    (7, 3, "acct_alert.csv", b"acct,event_date\na,1,\n"),
    (8, 3, "acct_predict.csv", b"acct\n\xff\xff\n"),
    (9, 3, "acct_predict.csv", None),
    (10, 3, "acct_predict.csv", b"\xef\xbb\xbf\r\n\n"),
    (11, 3, "acct_predict.csv", b"acct"),
    (12, 3, "acct_predict.csv", b'acct\n""\n \nlone\rreturn\n'),
    (13, 4, "notes.txt", b"done"),
]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory, small_dir):
    return write_tables(
        tmp_path_factory.mktemp("delivered"), small_dir, csv_files=FILES
    )


def test_file_encodings(spark, delivered):
    actual = (
        inputs.file_encodings(spark, delivered)
        .orderBy("file_id")
        .drop("file_id", "delivery_id", "file_name")
    )
    assert list(map(tuple, actual.collect())) == [
        ("utf-8", False, "ok", len(CSV_EDGE_CASES)),
        ("big5hkscs", False, "ok", 3),
        ("utf-8", True, "ok", 2),
        ("cp950", False, "ok", 1),
        ("utf-8", False, "ok", 1),
        ("utf-8", False, "malformed", None),
        ("utf-8", False, "malformed", None),
        (None, False, "undecodable", None),
        (None, False, "empty", None),
        ("utf-8", True, "empty", None),
        ("utf-8", False, "ok", 0),
        ("utf-8", False, "ok", 3),
        ("utf-8", False, "ok", 0),
    ]


def test_cleaning_round_trip_and_reports(spark, delivered, tmp_path, caplog):
    inputs.clean_input_files(spark, delivered, str(tmp_path))
    records = index_by_key(
        inputs.clean_input_files(spark, delivered, str(tmp_path)),
        "file_id",
        "record_no",
    )
    assert len(records) == len(CSV_EDGE_CASES) + 10
    assert [records[-5, n + 1]["fields"] for n in range(len(CSV_EDGE_CASES))] == [
        [f"p{n}", m] for n, m in enumerate(CSV_EDGE_CASES)
    ]
    assert [records[2, n]["fields"] for n in (1, 2, 3)] == [
        ["甲", "+07", "z"],
        [None, "1.5", None],
        ["c", None, None],
    ]
    assert [records[12, n]["fields"] for n in (1, 2, 3)] == [
        [None],
        [None],
        ["lone\rreturn"],
    ]

    (output_file,) = tmp_path.glob("cleaned_csv/file_name=acct_alert.csv/*/part-*")
    assert output_file.read_text("utf-8").splitlines()[:2] == [
        "file_id,record_no,acct,event_date,acct",
        "2,1,甲,+07,z",
    ]
    assert sorted(
        pq.read_table(tmp_path / "rejected_files")["file_id"].to_pylist()
    ) == [6, 7, 8, 9, 10]
    assert sorted(
        pq.read_table(tmp_path / "missing_files")["delivery_id"].to_pylist()
    ) == [2, 3, 4, 4, 4]
    assert "deliveries lack" in caplog.text and "a quote is never closed" in caplog.text


def test_load_transfer_files(spark, delivered, tmp_path):
    first_load = collect_rows(
        inputs.load_transfer_files(spark, delivered, str(tmp_path)).orderBy("txn_id")
    )
    assert [tuple(row.values()) for row in first_load] == [
        (3, 1, 1, "a", None, "b", None, None, 1, "930", None, "web", True),
        (3, 2, 2, "a", None, None, None, 5.0, 2, "bad", "USD", None, False),
        (4, 1, 3, "€", None, "b", 1, None, None, None, None, None, True),
    ]
    assert (
        collect_rows(
            inputs.load_transfer_files(spark, delivered, str(tmp_path)).orderBy(
                "txn_id"
            )
        )
        == first_load
    )
    assert Tables(spark, str(tmp_path)).transactions.count() == 3
    (rejected,) = pq.read_table(tmp_path / "rejected_transfer_files").to_pylist()
    assert rejected["file_id"] == 5 and rejected["reason"].startswith(
        "lacks txn_amt, txn_date"
    )


def test_load_account_lists(spark, delivered):
    loaded = (
        inputs.load_account_lists(spark, delivered)
        .filter("file_id > 0")
        .orderBy("file_id", "record_no")
    )
    assert list(map(tuple, loaded.collect())) == [
        (2, 1, 1, "alert", "甲", 7, False),
        (2, 2, 1, "alert", None, None, True),
        (2, 3, 1, "alert", "c", None, False),
        (12, 1, 3, "predict", None, None, False),
        (12, 2, 3, "predict", None, None, False),
        (12, 3, 3, "predict", "lone\rreturn", None, False),
    ]


@pytest.mark.parametrize(
    "query",
    [inputs.clean_input_files, inputs.load_transfer_files, inputs.load_account_lists],
)
def test_no_deliveries(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
