"""Joins, lags, ranks and quantiles that stay parallel and exact under data skew.

Each operator starts from a small random sample, about one row per slice of ``spark.mulewatch.sliceRows`` rows. A key
that appears several times in the sample is hot, and its sampled rows are the split points that divide it into slices
for different tasks. Joins need only the number of slices, which is kept for the ``MAX_HOT_KEYS`` most frequent keys.
Ordered slices need the split points, of which up to ``MAX_CUTS`` are broadcast. If there are more, the broadcast ones
only define coarse sections, and the split points within each section come from a joined table, so slices stay small at
any scale. These two limits bound everything broadcast here. The sample affects only how the work is partitioned, never
the result. Operators on the same rows can share one materialised ``sample_for_skew`` result, saving a pass each.

Inputs are read more than once, so they should be cheap to recompute or materialised. Only join keys may be null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import (
    aggregate,
    with_sql_columns,
    should_repartition,
    cache_partitioned_by,
)
from mulewatch.functions.numeric import double
from mulewatch.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.mulewatch.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
MAX_HOT_KEYS = 100_000
MAX_CUTS = 20_000
MIN_SPLIT_POINTS = 4

# Maximum size of a Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 19


def slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample about one row per slice, for detecting hot keys and choosing split points."""
    # PySpark ignores a keyword seed if the fraction is passed positionally.
    return df.sample(fraction=1 / max(slice_rows(df.sparkSession), 2), seed=1)


def _find_hot_keys(sample: DataFrame, key: str) -> DataFrame | None:
    """Return the hot key values (``_hot``) and their slice counts (``_parts``), or None if no key is hot."""
    key_counts = aggregate(
        sample.selectExpr(f"{key} AS _hot"), ["_hot"], _parts="int(count(*))"
    )
    hot_keys = (
        key_counts.filter(f"_parts >= {MIN_SPLIT_POINTS}")
        .orderBy(F.desc("_parts"), "_hot")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        sample.sparkSession.createDataFrame(hot_keys, key_counts.schema)
        if hot_keys.num_rows
        else None
    )


class Salting:
    """Salts the hot values of a join key, including null, to spread them over several tasks. A no-op if none is hot.

    Pass an upper bound on the rows per key as ``per_key`` to skip the sampling pass when no key can be hot.
    """

    def __init__(
        self,
        facts: DataFrame,
        key: str,
        per_key: float = math.inf,
        sample: DataFrame | None = None,
    ) -> None:
        may_be_hot = per_key >= MIN_SPLIT_POINTS * slice_rows(facts.sparkSession)
        self._key = key
        self._parts = (
            _find_hot_keys(sample or sample_for_skew(facts), key)
            if may_be_hot
            else None
        )
        self.join_keys = [key] if self._parts is None else [key, "_salt"]

    def spread(self, facts: DataFrame, salt_by: str) -> DataFrame:
        """Salt each row of the skewed side by hashing columns (``a`` or ``a, b``) that vary within a key."""
        return self._salted(
            facts, f"int(pmod(xxhash64({salt_by}), coalesce(_parts, 1)))"
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of the lookup side once per salt value of its key."""
        return self._salted(lookup, "explode(sequence(0, coalesce(_parts, 1) - 1))")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self._parts is None:
            return df
        joined = df.join(
            F.broadcast(self._parts), F.expr(f"{self._key} <=> _hot"), "left"
        )
        return joined.selectExpr("*", f"{salt_expr} AS _salt").drop("_hot", "_parts")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    per_key: float = math.inf,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key, salting the hot keys."""
    salting = Salting(facts, key, per_key, sample)
    return (
        salting.spread(facts, salt_by)
        .join(salting.replicate(lookup), salting.join_keys, how)
        .drop("_salt")
    )


def _bloom_position_exprs(key: str) -> tuple[str, str]:
    """Return SQL for a key's word index in the Bloom filter and its bitmask, which has up to four bits set."""
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (32, 38, 44, 50)
    )
    return f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS})", f"({bitmask})"


def bloom_prefilter(facts: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows in which any of ``columns`` matches the single column of ``keys``, allowing false positives.

    The Bloom filter is bounded in size, so ``facts`` is never shuffled, regardless of the number of keys.
    """
    word_index, bitmask = _bloom_position_exprs("_key")
    bloom_filter = materialize(
        aggregate(
            with_sql_columns(keys.toDF("_key"), word=word_index),
            ["word"],
            bits=f"bit_or({bitmask})",
        )
    )
    joined, conditions = facts, []
    for column in columns:
        word_index, bitmask = _bloom_position_exprs(column)
        column_filter = F.broadcast(
            bloom_filter.toDF(f"_{column}_word", f"_{column}_bits")
        )
        joined = joined.join(
            column_filter, F.expr(f"{word_index} = _{column}_word"), "left"
        )
        conditions.append(f"(_{column}_bits & {bitmask}) = {bitmask}")
    return joined.filter(" OR ".join(conditions)).select(*facts.columns)


class KeyPartition(NamedTuple):
    """All ``rows`` for a subset of keys, and a ``sample`` for detecting the hot keys among them."""

    rows: DataFrame
    sample: DataFrame


@contextmanager
def parts_by_key(df: DataFrame, key: str, rows: int) -> Iterator[list[KeyPartition]]:
    """Split a table of ``rows`` rows into parts with disjoint keys, for repeated aggregations and windows by that key.

    Non-hot keys are repartitioned once and cached, so those steps need no further shuffle. Hot keys form a separate
    part that is not repartitioned. A table that is too small to be worth repartitioning is yielded as a single part.
    """
    sample = materialize(sample_for_skew(df))
    if not should_repartition(df.sparkSession, rows):
        yield [KeyPartition(df, sample)]
        return
    non_hot_df, hot_parts = df, []
    if hot_keys := _find_hot_keys(sample, key):
        non_hot_df, hot_df = (
            df.join(F.broadcast(hot_keys), F.expr(f"{key} <=> _hot"), how)
            for how in ("anti", "semi")
        )
        hot_parts = [KeyPartition(hot_df, sample)]
    with cache_partitioned_by(non_hot_df, [key], rows) as partitioned_df:
        yield [KeyPartition(partitioned_df, sample.limit(0)), *hot_parts]


class _SlicedRows(NamedTuple):
    """Rows with ``_is_hot``, a ``_slice`` ID that increases in sort order, and the preceding split point ``_last_cut``."""

    rows: DataFrame
    fit_a_broadcast: bool


def _sample_split_points(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample up to ``MAX_CUTS`` of the ``_cut`` values and collect them into a sorted ``_cuts`` array per key."""
    return aggregate(
        sample.orderBy(F.rand(2**40)).limit(MAX_CUTS),
        keys,
        _cuts="sort_array(collect_list(_cut))",
    )


def _assign_slices(df: DataFrame, position: str, max_split_points: int) -> DataFrame:
    """Replace ``_cuts`` with the ``_SlicedRows`` columns. A row's slice ID is the number of split points before it."""
    df = with_sql_columns(df, _slice="0")
    # Unroll the binary search into one projection per bit so that it stays in whole-stage codegen.
    for bit in reversed(range(max_split_points.bit_length())):
        df = with_sql_columns(
            df,
            _slice=f"_slice + IF(get(_cuts, _slice + {2**bit - 1}) < {position}, {2**bit}, 0)",
        )
    return with_sql_columns(
        df, _is_hot="_cuts IS NOT NULL", _last_cut="get(_cuts, _slice - 1)"
    ).drop("_cuts")


def _slice_by_broadcast(
    df: DataFrame, keys: Sequence[str], position: str, split_points: pa.Table
) -> DataFrame:
    cuts = df.sparkSession.createDataFrame(split_points)
    df = (
        df.join(F.broadcast(cuts), list(keys), "left")
        if keys
        else df.withColumn("_cuts", cuts.scalar())
    )
    return _assign_slices(
        df, position, pc.max(pc.list_value_length(split_points["_cuts"])).as_py()
    )


def _slice_by_salted_join(
    df: DataFrame, keys: Sequence[str], position: str, cuts: DataFrame
) -> DataFrame:
    """Split rows into sections by a broadcast subset of the split points, then slice each section via a salted join."""
    section_bounds = _sample_split_points(cuts, keys).toArrow()
    section_expr = f"struct({', '.join([*keys, '_slice'])})"
    sectioned_cuts = with_sql_columns(
        _slice_by_broadcast(cuts, keys, "_cut", section_bounds), _section=section_expr
    )
    sections = materialize(
        aggregate(sectioned_cuts, ["_section"], _cuts="sort_array(collect_list(_cut))")
    )
    max_split_points = sections.selectExpr("max(size(_cuts))").first()[0]
    rows = _slice_by_broadcast(df, keys, position, section_bounds)
    rows = with_sql_columns(
        rows, _section=section_expr, _has_borders="_is_hot", _border="_last_cut"
    )
    return with_sql_columns(
        _assign_slices(
            salted_join(rows, sections, "_section", position, "left"),
            position,
            max_split_points,
        ),
        _is_hot="_is_hot OR _has_borders",
        _slice="shiftleft(bigint(_section._slice), 32) + _slice",
        _last_cut="coalesce(_last_cut, _border)",
    ).drop("_section", "_has_borders", "_border")


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sample: DataFrame | None
) -> _SlicedRows | None:
    """Range-partition the rows of hot keys into ordered slices. Return None if no key is hot."""
    position = f"struct({', '.join(order)})"
    sample = (sample or sample_for_skew(df)).selectExpr(*keys, f"{position} AS _cut")
    sampled_cuts = _sample_split_points(sample, keys).toArrow()
    cut_counts = pc.list_value_length(sampled_cuts["_cuts"]).to_numpy()
    if cut_counts.sum() < MAX_CUTS:
        hot_cuts = sampled_cuts.filter(cut_counts >= MIN_SPLIT_POINTS)
    else:
        # The sample hit the broadcast limit, so filter to hot keys first to keep other keys from counting against it.
        cuts = materialize(sample)
        if keys:
            hot_keys = aggregate(cuts, keys, _count="count(*)").filter(
                f"_count >= {MIN_SPLIT_POINTS}"
            )
            cuts = materialize(cuts.join(hot_keys, list(keys), "left_semi"))
        if cuts.count() > MAX_CUTS:
            return _SlicedRows(
                _slice_by_salted_join(df, keys, position, cuts), fit_a_broadcast=False
            )
        hot_cuts = _sample_split_points(cuts, keys).toArrow()
    return (
        _SlicedRows(
            _slice_by_broadcast(df, keys, position, hot_cuts), fit_a_broadcast=True
        )
        if hot_cuts.num_rows
        else None
    )


def _over_clause(
    keys: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def with_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    output_col: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the time since the key's previous row. It is null for rows without a time and for the first row with one.

    ``sample`` may contain additional keys, but for keys present in ``df`` it must contain only rows of ``df``.
    """
    order = [time_col, tie_breaker]
    slices = _slice_hot_keys(df, keys, order, sample)
    if slices is None:
        return with_sql_columns(
            df,
            **{output_col: f"{time_col} - lag({time_col}) {_over_clause(keys, order)}"},
        )
    # Split points are actual rows, so a slice's first row is preceded by the split point that ends the previous slice.
    sliced = with_sql_columns(slices.rows, _carried=f"_last_cut.{time_col}")
    previous_time = (
        f"coalesce(lag({time_col}) {_over_clause([*keys, '_slice'], order)}, _carried)"
    )
    return with_sql_columns(
        sliced, **{output_col: f"{time_col} - {previous_time}"}
    ).select(*df.columns, output_col)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str = "1",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the total weight of the key's preceding rows, and ``group_size``, that of all its rows.

    With the default weight, these are the zero-based row number and the key's row count.
    """

    def preceding_sum(
        value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        return f"sum({value}) {_over_clause(partition_by, order_by, 'ROWS UNBOUNDED PRECEDING')} - {value}"

    def partition_sum(
        value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        return f"sum({value}) {_over_clause(partition_by, order_by, 'ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"

    slices = _slice_hot_keys(df, keys, order, sample)
    if slices is None:
        return with_sql_columns(
            df,
            position=preceding_sum(weight, keys, order),
            group_size=partition_sum(weight, keys, order),
        )
    slice_keys = [*keys, "_slice"]
    slice_sizes = aggregate(
        slices.rows.filter("_is_hot"), slice_keys, _size=f"sum({weight})"
    )
    if slices.fit_a_broadcast:
        prefix_sums = with_sql_columns(
            slice_sizes,
            _offset=preceding_sum("_size", keys, ["_slice"]),
            _total=partition_sum("_size", keys, ["_slice"]),
        )
        offsets = F.broadcast(prefix_sums)
    else:
        prefix_sums = with_position(
            materialize(slice_sizes.withColumnRenamed("_slice", "_number")),
            keys,
            ["_number"],
            "_size",
        )
        offsets = prefix_sums.selectExpr(
            *keys, "_number AS _slice", "position AS _offset", "group_size AS _total"
        )
    local_positions = with_sql_columns(
        slices.rows,
        position=preceding_sum(weight, slice_keys, order),
        group_size=partition_sum(weight, slice_keys, order),
    )
    return local_positions.join(offsets.drop("_size"), slice_keys, "left").selectExpr(
        *df.columns,
        "position + coalesce(_offset, 0) AS position",
        "coalesce(_total, group_size) AS group_size",
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str = "1",
    sample: DataFrame | None = None,
    **fractions: float,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``order[0]`` per key, one column per entry in ``fractions``.

    Additional ordering columns only break ties, so that equal values can be split across slices. Each row counts as
    ``weight`` occurrences of its value.
    """
    value_col = order[0]
    conditions, agg_exprs = [], {}
    for name, fraction in fractions.items():
        target_rank = f"({double(fraction)} * (group_size - 1))"
        is_lower, is_upper = (
            f"{round_fn}{target_rank} BETWEEN position AND position + {weight} - 1"
            for round_fn in ("floor", "ceil")
        )
        lower, upper = (
            f"max({value_col}) FILTER (WHERE {condition})"
            for condition in (is_lower, is_upper)
        )
        agg_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * max({target_rank} - floor{target_rank})"
        )
        conditions += [is_lower, is_upper]
    return aggregate(
        with_position(df, keys, order, weight, sample).filter(" OR ".join(conditions)),
        keys,
        **agg_exprs,
    )


def top_k_with_rank(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order of the ``order`` SQL expressions, with a 1-based ``rank``.

    Each task computes a local top-k, so the window function only ever sees ``limit`` rows.
    """
    return with_sql_columns(
        df.orderBy(*map(F.expr, order)).limit(limit),
        rank=f"row_number() {_over_clause([], order)}",
    )
