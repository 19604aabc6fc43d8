"""Bucket refinement for dissimilar sets that share the same posting lists, such as texts generated from one template.

Shingles that occur in exactly the same sets, such as those around one template value, are merged into a *phrase*
weighted by its shingle count. This reduces a templated text to a few phrases, making subset enumeration cheap again.
With phrases ordered rarest first, a bucket represents the first few phrases that two sets have in common. It is split
on the next phrase as long as the comparisons saved outweigh the rows added. A set skips no more weight than a match
could be missing, so two similar sets always end up in the same bucket, and larger groups get longer subsets.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from mulewatch.functions.frames import aggregate, with_sql_columns, union_all
from mulewatch.llm.shingle_sets import SUBSET_COST
from mulewatch.operators.skew import salted_join

# Estimating a split's cost scans its members' phrases, so only try it with at least this many outsiders per phrase.
_OUTSIDERS_PER_PHRASE = 4

_MEMBER_COLUMNS = (
    "bucket",
    "members",
    "set_id",
    "size",
    "reach",
    "root",
    "root != main AS outsider",
)

Materializer = Callable[[DataFrame], DataFrame]


def _phrases(sets: DataFrame, count: int, materializer: Materializer) -> DataFrame:
    """Return each set's ``phrases``: a representative ``shingle``, its ``weight`` and the suffix weight ``onward``."""
    postings = sets.selectExpr("set_id", "explode(shared) AS shingle")
    shingle_stats = aggregate(
        postings, ["shingle"], holders="count(*)", digest="bit_xor(set_id)"
    ).filter("holders > 1")
    phrases = materializer(
        aggregate(
            shingle_stats,
            ["holders", "digest"],
            shingle="min(shingle)",
            weight="count(*)",
        ).drop("digest")
    )
    set_phrases = salted_join(postings, phrases, "shingle", "set_id", per_key=count)
    with_suffix_weights = with_sql_columns(
        set_phrases,
        onward="sum(weight) OVER (PARTITION BY set_id ORDER BY holders DESC, shingle DESC)",
    )
    return aggregate(
        with_suffix_weights,
        ["set_id"],
        phrases="collect_list(struct(shingle, weight, onward))",
    )


class _BucketSplitter:
    """Splits buckets by phrase, tracking each member's ``matched`` weight and its remaining weight, ``rest``."""

    def __init__(
        self, sets: DataFrame, threshold: Fraction, materializer: Materializer
    ) -> None:
        self._count = sets.count()
        self._store = materializer
        self._part, self._whole = threshold.as_integer_ratio()
        self._phrases = materializer(_phrases(sets, self._count, materializer))

    def _suffices(self, overlap: str, size: str) -> str:
        """Build a SQL predicate for whether ``overlap`` could meet the threshold for a set of ``size`` in its bucket."""
        matches_smallest = f"({overlap}) * {self._part + self._whole} >= {self._part} * ({size} + smallest)"
        return f"({matches_smallest} AND ({overlap}) * {self._whole} >= {self._part} * {size})"

    def join(
        self, members: DataFrame, buckets: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return salted_join(
            members, buckets, "bucket", "set_id", how, per_key=self._count
        )

    def children(self, members: DataFrame) -> DataFrame:
        """Explode each member into one row per phrase that could be the next one it shares with a match."""
        is_candidate = (
            f"next.onward <= rest AND {self._suffices('matched + next.onward', 'size')}"
        )
        candidates = members.join(self._phrases, "set_id").selectExpr(
            "*", f"inline(filter(phrases, next -> {is_candidate}))"
        )
        return candidates.selectExpr(
            "xxhash64(bucket, shingle) AS bucket",
            "bucket AS parent",
            "cost AS parent_cost",
            "set_id",
            "size",
            "root",
            "size(phrases) AS n_phrases",
            "matched + onward AS reach",
            "matched + weight AS matched",
            "onward - weight AS rest",
        )

    def paying(self, children: DataFrame) -> DataFrame:
        """Materialize one row per child bucket, keeping only splits whose total ``cost`` is below the parent's.

        A bucket's cost covers its rows and comparisons. A bucket with no outsiders costs nothing, as it is dropped later.
        """
        common_aggs = {"smallest": "min(smallest)", "n_phrases": "max(n_phrases)"}
        group_keys = ["bucket", "parent", "parent_cost", "matched"]
        components = aggregate(
            with_sql_columns(children, smallest="size"),
            [*group_keys, "root"],
            sets="count(*)",
            **common_aggs,
        )
        size_aggs = {
            "members": "sum(sets)",
            "outsiders": "sum(sets) - max(sets)",
            "main": "max(struct(sets, root)).root",
        }
        has_enough_outsiders = (
            f"outsiders >= greatest({SUBSET_COST}, {_OUTSIDERS_PER_PHRASE} * n_phrases)"
        )
        buckets = with_sql_columns(
            aggregate(components, group_keys, **size_aggs, **common_aggs),
            cost=f"IF(outsiders = 0, 0, double(members) * (outsiders + {SUBSET_COST}))",
            # If the matched phrases alone could meet the threshold, similar sets may share no further phrase to split on.
            may_split=f"{has_enough_outsiders} AND NOT {self._suffices('matched', 'smallest')}",
        )
        buckets = self._store(buckets)
        split_decisions = aggregate(
            buckets, ["parent"], pays="sum(cost) < max(parent_cost)"
        )
        accepted_buckets = salted_join(
            buckets, split_decisions.filter("pays"), "parent", "bucket"
        )
        return self._store(
            accepted_buckets.select(
                "bucket", "parent", "members", "main", "smallest", "cost", "may_split"
            )
        )


def refine_buckets(
    sets: DataFrame, threshold: Fraction, materializer: Materializer
) -> DataFrame:
    """Bucket materialized ``(set_id, size, root, shared)`` rows so that similar sets with different roots share a bucket.

    Returns one row per bucket member, with the bucket size in ``members``. ``outsider`` flags a member whose root is not
    the bucket's most frequent one, and ``reach`` is an upper bound on its overlap with the matches this bucket covers.
    """
    splitter = _BucketSplitter(sets, threshold, materializer)
    finished_levels = []
    members = with_sql_columns(
        sets.drop("shared"),
        bucket="0L",
        matched="0L",
        rest="size",
        smallest="0L",
        cost="double('inf')",
    )
    children = splitter.children(members)
    buckets = splitter.paying(children)
    while True:
        members = materializer(
            splitter.join(
                children.drop("parent", "parent_cost"),
                buckets.filter("cost > 0").drop("parent"),
            )
        )
        splittable = members.filter("may_split")
        if splittable.isEmpty():
            return union_all(
                level.selectExpr(*_MEMBER_COLUMNS)
                for level in (*finished_levels, members)
            )
        children = splitter.children(splittable)
        buckets = splitter.paying(children)
        finished_levels.append(
            splitter.join(
                members, buckets.selectExpr("parent AS bucket").distinct(), "left_anti"
            )
        )
