"""Helpers for comparing results with DuckDB reference queries or expected rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TOLERANCE = 1e-7
RANK_TOLERANCE = 1e-3


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | Sequence[dict], *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def close(
    actual: object,
    expected: object,
    rel_tol: float = TOLERANCE,
    abs_tol: float = TOLERANCE,
) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            close(*pair, rel_tol, abs_tol) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=abs_tol)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Sequence[dict],
    expected: DataFrame | Sequence[dict],
    *key: str,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that keys, columns and values match. PageRank columns use the PageRank job's relative tolerance."""
    actual_by_key = index_by_key(actual, *key)
    expected_by_key = index_by_key(expected, *key)
    assert actual_by_key.keys() == expected_by_key.keys()
    for row_key, row in expected_by_key.items():
        assert actual_by_key[row_key].keys() == row.keys()
        for name, value in row.items():
            tolerances = (
                (RANK_TOLERANCE, 0) if "pagerank" in name else (tolerance, tolerance)
            )
            assert close(
                actual_by_key[row_key][name], value, *tolerances
            ), f"{name} of {row_key} should be {value}"


def assert_row_values(
    row: Mapping, tolerance: float = 1e-4, **expected: object
) -> None:
    mismatches = {
        name: row[name]
        for name, value in expected.items()
        if not close(row[name], value, 1e-9, tolerance)
    }
    assert (
        not mismatches
    ), f"found {mismatches}, expected { {name: expected[name] for name in mismatches} }"


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute AUC by brute force, as the fraction of correctly ranked (positive, negative) pairs."""
    positives, negatives = (
        [s for s, label in zip(scores, labels) if label == target] for target in (1, 0)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scan of a filtered DataFrame that has just been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
