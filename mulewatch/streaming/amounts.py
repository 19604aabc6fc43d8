"""Exact quartiles of all transfer amounts, maintained incrementally without a full re-sort.

Counts are stored in two tables: a bounded-size histogram of narrow amount ranges, and per-amount counts bucketed by
range. The histogram locates each quartile's range and its offset within it, so only those few ranges are read from the
second table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.concurrency import run_concurrently
from mulewatch.functions.frames import aggregate, collect_bounded, with_sql_columns
from mulewatch.functions.numeric import double
from mulewatch.operators.flows import upper_fence_expr
from mulewatch.operators.skew import with_position
from mulewatch.operators.transfers import prepare_transfers
from mulewatch.sources.batch_table import BatchTable, sums
from mulewatch.sources.scratch import materialize
from mulewatch.streaming.job import StreamJob

LIMITS_SCHEMA = (
    "txn_date int, amount_count bigint, q1 double, q3 double, upper_limit double"
)
QUARTILES = {"q1": 0.25, "q3": 0.75}

# Limits the broadcast size: each day has four target positions.
MAX_DAYS = 100_000

# Monotonic log-scale buckets about 0.8% wide, so all double values map to fewer than 200,000 ranges.
AMOUNT_BUCKET_EXPR = "IF(amount_twd < 0, -1, 1) * floor(128 * log1p(abs(amount_twd)))"


def _compute_cumulative_counts(
    counts: DataFrame, requested: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the running sum of ``times`` per ``keys`` at each requested ``txn_date``, including undated counts."""
    combined = counts.unionByName(
        with_sql_columns(requested, times="0L", is_asked="true"),
        allowMissingColumns=True,
    )
    cumulative = with_sql_columns(
        combined,
        times=f"sum(times) OVER (PARTITION BY {', '.join(keys)} ORDER BY txn_date NULLS FIRST)",
    )
    return cumulative.filter("is_asked AND times > 0").drop("is_asked")


class AmountCounts:
    """Daily frequency counts of each amount. Batches append their counts without reading existing state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        keys = ("txn_date", "amount_range")
        schema = "txn_date int, amount_range bigint, times bigint"
        self._ranges = BatchTable(
            spark, f"{folder}/ranges", schema, keys, folds=sums("times")
        )
        keys = (*keys, "amount_twd")
        schema = f"{schema}, amount_twd double"
        self._amounts = BatchTable(
            spark,
            f"{folder}/amounts",
            schema,
            keys,
            ("amount_range",),
            folds=sums("times"),
        )

    def add(self, transfers: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch of ``(txn_date, amount_twd)`` rows and return its counts by day and range. Safe to replay."""
        amount_counts = aggregate(
            transfers, ["txn_date", "amount_twd"], times="count(amount_twd)"
        )
        bucketed_counts = materialize(
            with_sql_columns(amount_counts, amount_range=AMOUNT_BUCKET_EXPR)
        )
        range_counts, _ = run_concurrently(
            self._spark,
            lambda: self._ranges.write(
                aggregate(bucketed_counts, self._ranges.keys, times="sum(times)"),
                batch_id,
            ),
            lambda: self._amounts.write(bucketed_counts.filter("times > 0"), batch_id),
        )
        return range_counts

    def days(self, batch_id: int) -> list[int]:
        """Return the sorted days that have a transfer, up to and including ``batch_id``."""
        distinct_days = (
            self._ranges.versions(batch_id + 1).select("txn_date").dropna().distinct()
        )
        return sorted(
            day for (day,) in collect_bounded(distinct_days, MAX_DAYS, "days")
        )

    def _sought(self, days_expr: str, batch_id: int) -> DataFrame:
        """Locate the range and ``offset`` of the amounts at the floor and ceiling rank of each day's quartiles."""
        counts = self._ranges.read(batch_id + 1).filter("times > 0")
        requested = with_sql_columns(
            counts.select("amount_range").distinct(), txn_date=days_expr
        )
        histogram = with_sql_columns(
            _compute_cumulative_counts(counts, requested, ["amount_range"]),
            below="sum(times) OVER (PARTITION BY txn_date ORDER BY amount_range) - times",
            amount_count="sum(times) OVER (PARTITION BY txn_date)",
        )
        stack_args = [
            f"'{name}', '{side}', {side}({double(fraction)} * (amount_count - 1)) - below"
            for name, fraction in QUARTILES.items()
            for side in ("floor", "ceil")
        ]
        offsets = histogram.selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (quartile, side, offset)",
        )
        return materialize(
            offsets.filter("offset BETWEEN 0 AND times - 1").drop("below", "times")
        )

    def limits(self, days: Sequence[int], batch_id: int) -> DataFrame:
        """Return a ``LIMITS_SCHEMA`` row per day, over undated amounts and those up to that day, as of ``batch_id``."""
        days_expr = f"explode(CAST(array({', '.join(map(str, days))}) AS array<int>))"
        targets = self._sought(days_expr, batch_id)
        range_keys = ["txn_date", "amount_range"]
        target_ranges = F.broadcast(
            aggregate(targets, ["amount_range"], days="collect_set(txn_date)")
        )
        counts = materialize(
            self._amounts.read(batch_id + 1, like=targets).join(
                target_ranges, "amount_range", "left_semi"
            )
        )
        amount_keys = ["amount_range", "amount_twd"]
        requested = (
            counts.select(*amount_keys).distinct().join(target_ranges, "amount_range")
        )
        cumulative = materialize(
            _compute_cumulative_counts(
                counts,
                requested.selectExpr(*amount_keys, "explode(days) AS txn_date"),
                amount_keys,
            )
        )
        candidates = with_position(
            cumulative, range_keys, ["amount_twd"], "times"
        ).join(F.broadcast(targets), range_keys)

        def build_interpolation_expr(name: str) -> str:
            low, high = (
                f"{agg_func}(amount_twd) FILTER (WHERE quartile = '{name}')"
                for agg_func in ("min", "max")
            )
            return f"{low} + ({high} - {low}) * ({double(QUARTILES[name])} * (max(amount_count) - 1) % 1)"

        all_days = self._spark.range(1).selectExpr(
            f"{days_expr} AS txn_date", "0L AS amount_count"
        )
        bounds = candidates.filter(
            "offset - position BETWEEN 0 AND times - 1"
        ).unionByName(all_days, allowMissingColumns=True)
        quartile_exprs = {name: build_interpolation_expr(name) for name in QUARTILES}
        daily_quartiles = aggregate(
            bounds, ["txn_date"], amount_count="max(amount_count)", **quartile_exprs
        )
        return with_sql_columns(daily_quartiles, upper_limit=upper_fence_expr())


def large_amount_limits(
    transactions: DataFrame, rates: Mapping[str, float], folder: str
) -> StreamJob:
    """Maintain each day's exact quartiles and outlier limit over all amounts up to that day, including undated ones.

    Late rows are never dropped. Each batch recomputes and upserts only its earliest affected day and all later days.
    """
    spark = transactions.sparkSession
    counts = AmountCounts(spark, folder)
    table = BatchTable(spark, f"{folder}/limits", LIMITS_SCHEMA, ("txn_date",))

    def process_batch(transfers: DataFrame, batch_id: int) -> None:
        batch_counts = counts.add(transfers, batch_id)
        earliest_day, has_undated = batch_counts.selectExpr(
            "min(txn_date)", "any(txn_date IS NULL AND times > 0)"
        ).first()
        if has_undated or earliest_day is not None:
            affected_days = [
                day
                for day in counts.days(batch_id)
                if has_undated or day >= earliest_day
            ]
            table.write(counts.limits(affected_days, batch_id), batch_id)

    amounts = prepare_transfers(transactions, rates).select("txn_date", "amount_twd")
    return StreamJob.per_batch(amounts, folder, process_batch, table)
