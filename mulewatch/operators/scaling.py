"""Z-score standardisation using the population standard deviation (MLlib's scaler uses the sample one)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.frames import (
    collect_bounded,
    with_sql_columns,
    create_local_df,
)
from mulewatch.functions.numeric import double, finite_or_zero

MOMENTS_SCHEMA = (
    "attr_name string, attr_index int, value_count bigint, mean double, std double"
)


class Moments(NamedTuple):
    """Summary statistics of a column's non-null values. ``mean`` and ``std`` are None if there are no values."""

    value_count: int
    mean: float | None
    std: float | None

    @classmethod
    def of_indicator(cls, ones_count: int, row_count: int) -> Moments:
        """Compute the statistics of a 0/1 column from its number of ones and its row count."""
        if not row_count:
            return cls(0, None, None)
        return cls(
            row_count,
            ones_count / row_count,
            math.sqrt(ones_count * (row_count - ones_count)) / row_count,
        )

    def z_score(self, value: float) -> float:
        return 0.0 if self.mean is None else (value - self.mean) / (self.std or 1)

    def scale(self, expr: str) -> str:
        """Return SQL for the z-score of ``expr``. Constant columns are only centred, and missing values become 0."""
        return finite_or_zero(
            f"({expr} - {double(self.mean)}) / {double(self.std or 1)}"
        )


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the count, mean and standard deviation of each column in one pass.

    Constant columns are detected by ``min = max``, because summation introduces floating-point error.
    """
    agg_exprs = (
        f"struct(count({name}), IF(min({name}) = max({name}), double(min({name})), avg({name})), "
        f"IF(min({name}) = max({name}), 0, stddev_pop({name})))"
        for name in columns
    )
    return {
        name: Moments(*values)
        for name, values in zip(columns, df.selectExpr(*agg_exprs).first())
    }


def build_moments_table(
    spark: SparkSession, moments: Mapping[str, Moments]
) -> DataFrame:
    """Convert fitted statistics to a DataFrame, recording their order in ``attr_index``."""
    rows = (
        {"attr_name": name, "attr_index": i, **stats._asdict()}
        for i, (name, stats) in enumerate(moments.items())
    )
    return create_local_df(spark, rows, MOMENTS_SCHEMA)


def read_moments(table: DataFrame, limit: int) -> dict[str, Moments]:
    rows = sorted(
        collect_bounded(table, limit, "fitted statistics"),
        key=lambda row: row.attr_index,
    )
    return {row.attr_name: Moments(row.value_count, row.mean, row.std) for row in rows}


def standardize(df: DataFrame, moments: Mapping[str, Moments]) -> DataFrame:
    """Replace each column in ``moments`` with its z-score. The statistics may have been fitted on another table."""
    return with_sql_columns(
        df, **{name: stats.scale(name) for name, stats in moments.items()}
    )
