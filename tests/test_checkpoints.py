"""Tests that checkpoints are complete, belong to the run that loads them, and survive an interrupted write."""

import numpy as np

from mulewatch.sources import checkpoints
from mulewatch.sources.checkpoints import FolderCheckpoints, compute_table_digest
from tests.samples import make_df, stopping


def test_truncated_checkpoint_falls_back_to_previous(spark, tmp_path):
    def open_checkpoints(fingerprint="run"):
        return FolderCheckpoints(spark, str(tmp_path), fingerprint)

    for step in range(3):
        open_checkpoints().save("state", {"step": np.array(step)})
    assert (
        open_checkpoints().load("state") == {"step": 2}
        and open_checkpoints("another run").load("state") is None
    )

    # Truncate the latest file to simulate a crash mid-write.
    latest_file = max(
        tmp_path.glob("state.*"), key=lambda path: path.stat().st_mtime_ns
    )
    latest_file.write_bytes(latest_file.read_bytes()[:-9])
    assert open_checkpoints().load("state") == {"step": 1}
    open_checkpoints().save("state", {"step": np.array(7)})
    assert open_checkpoints().load("state") == {"step": 7}


def test_table_is_built_once_per_run_and_rebuilt_after_interrupted_write(
    spark, tmp_path
):
    def count_table_rows(fingerprint, num_rows):
        return (
            FolderCheckpoints(spark, str(tmp_path), fingerprint)
            .table("rows", lambda: spark.range(num_rows))
            .count()
        )

    assert (
        count_table_rows("first", 3),
        count_table_rows("first", 9),
        count_table_rows("second", 4),
    ) == (3, 3, 4)
    with stopping(checkpoints, "write_table"):
        count_table_rows("third", 5)
    assert count_table_rows("second", 6) == 6


def test_table_digest_detects_changes_and_ignores_row_order(spark):
    rows = [("a", None), ("b", "c"), ("b", "c")]
    variants = (rows, rows[::-1], rows[:2], [(None, "a"), *rows[1:]])
    original, reordered, *modified = (
        compute_table_digest(make_df(spark, "x string, y string", variant))
        for variant in variants
    )
    assert original == reordered and original not in modified
