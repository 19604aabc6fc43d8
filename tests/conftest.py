from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mulewatch.operators.skew import SLICE_ROWS_SETTING
from mulewatch.session import build_session
from mulewatch.sources.checkpoints import INTERVAL_SETTING
from tests.samples import make_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a daylight saving time zone, to catch results that depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def thin_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold to a few dozen rows so that small tables exercise the skew-handling code paths."""
    spark.conf.set(SLICE_ROWS_SETTING, "8")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def eager_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Checkpoint after every training step."""
    spark.conf.set(INTERVAL_SETTING, "0")
    yield
    spark.conf.unset(INTERVAL_SETTING)


def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), small_dir, **make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), small_dir)
