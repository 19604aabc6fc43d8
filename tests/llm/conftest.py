from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from mulewatch.llm.queries import BYTE_VOCABULARY_FILE, PIECE_VOCABULARY_FILE
from mulewatch.llm.segments import get_vocabulary_path
from mulewatch.llm.weight_sums import MAX_IN_MEMORY_KEYS_SETTING
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS, "lang")


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [], "lang")


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return get_vocabulary_path(BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def piece_vocabulary() -> str:
    return get_vocabulary_path(PIECE_VOCABULARY_FILE)


@pytest.fixture
def few_resident_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the in-memory key limit so that a small model mostly uses the sharded join, as a large one would."""
    spark.conf.set(MAX_IN_MEMORY_KEYS_SETTING, "40")
    yield
    spark.conf.unset(MAX_IN_MEMORY_KEYS_SETTING)
