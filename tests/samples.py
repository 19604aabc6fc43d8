"""Small input tables for tests. All accounts, transfers and data quality issues are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mulewatch.functions.frames import create_local_df
from mulewatch.sources import tables

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"

_ARROW_TYPES = {"bigint": "int64", "int": "int32"}
_DATA_TABLES = (
    *tables.DELIVERED_TABLES,
    tables.EXTERNAL_SCORES,
    tables.DELIVERED_FILES,
)
_STATIC_TABLES = (tables.RATES, tables.NETWORK_WEIGHTS, tables.BOOSTED_TREES)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).fieldNames()
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


@contextmanager
def stopping(target: object, name: str, after: int = 0) -> Iterator[None]:
    """Simulate a crash by patching a function to fail after ``after`` calls, and assert that the block raises."""
    original = getattr(target, name)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise InterruptedError("stop made up for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, name, call_or_fail)
        yield


@contextmanager
def counting_additions() -> Iterator[list[int]]:
    """Record the number of indices passed to each ``np.add.at`` call within the block."""
    counts, original_add = [], np.add

    def record_add_at(
        target: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> None:
        counts.append(len(indices))
        original_add.at(target, indices, values)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=record_add_at))
        yield counts


def write_rows(path: Path, table: tables.TableSchema, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES.get(dtype, dtype) for name, dtype in table.columns.items()}
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema),
        path,
    )


def write_tables(
    output_dir: Path, static_tables_dir: str, **rows: Sequence[tuple]
) -> str:
    """Write the given rows to a data directory, copy in the rates and saved models, and leave other tables empty."""
    for table in _DATA_TABLES:
        write_rows(
            output_dir / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    for table in _STATIC_TABLES:
        shutil.copyfile(
            f"{static_tables_dir}/{table.name}.parquet",
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def make_dirty_tables() -> dict[str, list[tuple]]:
    """Generate tables with every defect type. Of the 600 transfers, one hot key sends a third and another receives a third."""
    rng = random.Random(7)
    accounts = [f"a{i:02d}" for i in range(50)] + [
        "A00",
        "帳戶",
        "x" * 2000,
        'it\'s, "quoted"',
    ]

    def maybe_corrupt(value: object, *dirty_values: object) -> object:
        return rng.choice(dirty_values) if rng.random() < 0.12 else value

    def sample_account(hot_key: str | None = None) -> str | None:
        name = hot_key if hot_key and rng.random() < 0.36 else rng.choice(accounts)
        return maybe_corrupt(
            name, None, "", WIDE_SPACE, f" {name}\t", f"{HARD_SPACE}{name}{WIDE_SPACE}"
        )

    def make_transfer() -> tuple:
        txn_time = f"{rng.randrange(24):02d}:{rng.choice([0, 30, 59]):02d}:{rng.choice([0, 59]):02d}"
        return (
            sample_account("payroll"),
            maybe_corrupt(1, 2, 0, None),
            sample_account("shop"),
            maybe_corrupt(1, 2, None),
            maybe_corrupt(
                rng.choice([1000.0, round(rng.lognormvariate(7, 2), 2)]),
                None,
                math.nan,
                math.inf,
                0.0,
                -250.0,
            ),
            maybe_corrupt(rng.randint(1, 45), None, 0, 3, 3, -8),
            maybe_corrupt(
                txn_time,
                None,
                "",
                "bad",
                "930",
                " 235959 ",
                "7",
                "3:15",
                "24:00:00",
                "1:2:3",
                "99:99:99",
                "1234567",
            ),
            maybe_corrupt("TWD", None, " ", "USD", " JPY ", "usd", "XXX"),
            maybe_corrupt(
                rng.choice(["web", "app"]), None, "", "ATM", "atm", "臨櫃", "o'clock"
            ),
        )

    transfers = [make_transfer() for _ in range(580)]
    transfers += transfers[:14] + [
        ("undated", 1, "a01", 1, 5.0, None, "10:00:00", "TWD", "web"),
        ("loner", 1, "loner", 1, None, 9, "bad", None, None),
        ("ping", 1, "pong", 1, 70.0, 12, "08:00:00", "TWD", "web"),
        ("pong", 1, "ping", 1, 70.0, 12, "08:00:00", "TWD", "web"),
        ("a02", 1, "ping", 1, 10.0, 45, "09:00:00", "CHF", "late only"),
        (None, 2, " ", 2, 1e7, 90, "09:00:00", "TWD", "web"),
    ]
    rng.shuffle(transfers)
    alerts = [
        (sample_account(), maybe_corrupt(rng.randint(1, 45), None)) for _ in range(16)
    ]
    alerts += alerts[:3] + [
        ("payroll", 4),
        ("payroll", 44),
        ("stranger", 2),
        ("loner", None),
    ]
    scoring_accounts = [sample_account("shop") for _ in range(60)] + ["unknown", None]
    scores = [
        (
            sample_account(),
            scorer,
            maybe_corrupt(
                round(rng.random(), digits),
                None,
                0.0,
                1.0,
                1.5,
                -0.1,
                math.nan,
                0.07,
                0.29,
            ),
        )
        for scorer, digits in (("legacy", 6), ("rules", 2))
        for _ in range(70)
    ]
    return {
        "acct_transaction": [(7 * i - 50, *row) for i, row in enumerate(transfers)],
        "acct_alert": alerts,
        "acct_predict": [
            (1000 - 3 * i, acct) for i, acct in enumerate(scoring_accounts)
        ],
        "external_scores": scores
        + scores[:5]
        + [("payroll", "one class", 0.4), ("a03", "never valid", 2.0)],
    }
