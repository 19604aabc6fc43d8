"""Exact Jaccard self-join of shingle sets using the size-aware heavy-light method (Deng, Tao and Li, 2018).

With shingles ordered rarest first, two similar sets share two shingles in their prefixes. A *light* set (small prefix)
enumerates its 2-subsets, and light sets are joined on equal subsets. A *heavy* set scans the inverted lists of its
prefix and counts the hits. The heavy-light boundary is the prefix size with the lowest estimated cost. Both kinds of
bucket are stored in one table, and every candidate pair is verified by its exact intersection.

Finding connected components needs only a small fraction of the edges, so each bucket's members are first compared only
with its most central member, the pivot. Members that end up in a different component from the pivot are then compared
with all others that pass the size, position and sketch filters. No edge between two components is missed, and a group
of near-duplicates never generates all of its pairs. Buckets spanning many components, typically caused by templated
text, are first split using longer subsets (see ``crowds``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions.frames import aggregate, with_sql_columns
from mulewatch.llm.batches import sanitize_text
from mulewatch.llm.bounded import (
    broadcast_if_small,
    make_narrow_materializer,
    get_narrow_partition_count,
    short_lived_shuffles,
)
from mulewatch.llm.components import connected_components
from mulewatch.llm.crowds import refine_buckets
from mulewatch.llm.shingle_sets import (
    SKETCH_COLUMNS,
    SUBSET_COST,
    SUBSET_SIZE,
    summarize_documents,
    build_set_profiles,
)
from mulewatch.operators.skew import Salting, salted_join, slice_rows
from mulewatch.sources.scratch import materialize, materialized

MAX_LIGHT_PREFIX = 64

# A bucket that spans at least this many components is oversized, and its sets are reassigned to finer buckets.
CROWD_COMPONENTS = 256

_BANDING_MEMBER_THRESHOLD = 64
_BAND_RATIO = 1.04


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``light_prefix`` overrides the cost-based heavy-light boundary. It affects performance only, not the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    light_prefix: int | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0.5 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached_by(self, overlap: str, first_size: str, second_size: str) -> str:
        """Return a SQL predicate that checks the threshold exactly, using integer arithmetic."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator} >= {numerator} * ({first_size} + {second_size})"


def choose_light_prefix_limit(profiles: DataFrame) -> int:
    """Return the light prefix limit at which enumerating subsets saves the most over scanning inverted lists.

    A subset's cost is its own row plus the sets it joins with, estimated from how many sets start with the same
    subset. Near-duplicates, whose subset buckets are as large as their inverted lists, therefore stay heavy.
    """
    eligible = with_sql_columns(
        profiles.filter(f"prefix <= {MAX_LIGHT_PREFIX}"),
        subset=f"xxhash64(slice(shared, 1, {SUBSET_SIZE}))",
    )
    subset_stats = aggregate(
        eligible,
        ["subset", "prefix"],
        sets="double(count(*))",
        scans="sum(double(scan_cost))",
    )
    subset_costs = with_sql_columns(
        subset_stats,
        per_subset=f"sets * ({SUBSET_COST} + sum(sets) OVER (PARTITION BY subset))",
    )
    prefix_costs = aggregate(
        subset_costs, ["prefix"], per_subset="sum(per_subset)", scans="sum(scans)"
    ).coalesce(1)
    cost_by_limit, net_cost = {0: 0}, 0
    for prefix, subset_cost, scan_cost in sorted(prefix_costs.collect()):
        net_cost += subset_cost * math.comb(prefix, SUBSET_SIZE) - scan_cost
        cost_by_limit[prefix] = net_cost
    return min(cost_by_limit, key=cost_by_limit.get)


class _JaccardJoin:
    """Holds the materialized intermediate tables of one similarity join."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self.store = make_narrow_materializer(docs)
        self.documents = materialize(
            summarize_documents(docs, similarity.shingle_words)
        )
        first_doc_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
        nonempty_docs = self.documents.filter("set_id IS NOT NULL")
        self.sets = self.store(
            aggregate(
                nonempty_docs, ["set_id"], size="max(n_shingles)", first=first_doc_sql
            )
        )
        profiles = build_set_profiles(
            docs, self.documents, self.sets, similarity.shingle_words, similarity.ratio
        )
        self._profiles = self.store(profiles)
        self.candidates = self._profiles.count()
        self._members = self._bucket_members()

    def _signatures(self) -> DataFrame:
        """Return every set's inverted list entries, which only heavy sets probe, and the light sets' subsets.

        ``reach`` is an upper bound on the overlap with any set whose first two common shingles include this entry's
        last shingle.
        """
        light_limit = self._similarity.light_prefix
        is_heavy_sql = f"prefix > {choose_light_prefix_limit(self._profiles) if light_limit is None else light_limit}"
        shingles = with_sql_columns(
            self._profiles,
            heavy=is_heavy_sql,
            light=f"IF({is_heavy_sql}, NULL, slice(shared, 1, prefix))",
        ).selectExpr("*", "posexplode(slice(shared, 1, prefix)) AS (place, shingle)")
        return shingles.selectExpr(
            "*", "explode(sequence(0, IF(heavy, 0, place))) AS partner"
        ).selectExpr(
            "IF(partner = 0, shingle, xxhash64(light[partner - 1], shingle)) AS bucket",
            "heavy OR partner > 0 AS probes",
            f"IF(partner = 0, 1, {SUBSET_SIZE}) AS hits",
            f"least(n_shared, n_shared - place + {SUBSET_SIZE - 1}) AS reach",
            "set_id",
            "size",
            "centrality",
        )

    def _bucket_members(self) -> DataFrame:
        signatures = self._signatures()
        pivot_sql = "max(struct(centrality, set_id, size, reach)) FILTER (WHERE probes)"
        buckets = aggregate(signatures, ["bucket"], members="count(*)", pivot=pivot_sql)
        buckets = self.store(buckets.filter("members > 1 AND pivot IS NOT NULL"))
        return self.store(
            salted_join(
                signatures.drop("centrality"),
                buckets,
                "bucket",
                "set_id",
                per_key=self.candidates,
            )
        )

    def _verified(self, collisions: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` that have at least ``SUBSET_SIZE`` total ``hits`` and meet the threshold."""
        hit_counts = aggregate(collisions, ["a", "b"], hits="sum(hits)")
        joined = pairs = self.store(
            hit_counts.filter(f"hits >= {SUBSET_SIZE}").drop("hits")
        )
        for side, other_side in (("a", "b"), ("b", "a")):
            salting = Salting(pairs, side, self.candidates)
            sets = self._profiles.selectExpr(
                f"set_id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            joined = (
                salting.spread(joined, other_side)
                .join(salting.replicate(sets), salting.join_keys)
                .drop("_salt")
            )
        overlap_sql = "size(array_intersect(a_shared, b_shared)) AS overlap"
        overlaps = self.store(
            joined.selectExpr("a", "b", "a_size", "b_size", overlap_sql)
        )
        return overlaps.filter(
            self._similarity.reached_by("overlap", "a_size", "b_size")
        )

    def links_to_pivots(self) -> DataFrame:
        can_match_sql = self._similarity.reached_by(
            "least(reach, pivot.reach)", "size", "pivot.size"
        )
        collisions = self._members.filter(f"set_id != pivot.set_id AND {can_match_sql}")
        return self._verified(
            collisions.selectExpr("set_id AS a", "pivot.set_id AS b", "hits")
        )

    def _unsettled_members(self, components: DataFrame | None) -> DataFrame:
        """Return the members of multi-component buckets. ``outsider`` flags those outside the pivot's component."""
        members = with_sql_columns(
            self._members, is_pivot="set_id = pivot.set_id", root="set_id"
        ).drop("pivot")
        if components is not None:
            joined = members.join(
                components.selectExpr("node AS set_id", "root AS known"),
                "set_id",
                "left",
            )
            members = self.store(
                with_sql_columns(joined, root="coalesce(known, root)").drop("known")
            )
        bucket_stats = aggregate(
            members,
            ["bucket"],
            main="max(root) FILTER (WHERE is_pivot)",
            mixed="min(root) < max(root)",
        )
        mixed_buckets = self.store(bucket_stats.filter("mixed").drop("mixed"))
        component_counts = aggregate(
            members.filter(f"members >= {CROWD_COMPONENTS}"),
            ["bucket"],
            roots="count(DISTINCT root)",
        )
        oversized_buckets = self.store(
            component_counts.filter(f"roots >= {CROWD_COMPONENTS}").select("bucket")
        )
        regular_buckets = mixed_buckets.join(oversized_buckets, "bucket", "left_anti")
        unresolved = salted_join(
            members, regular_buckets, "bucket", "set_id", per_key=self.candidates
        )
        unresolved = with_sql_columns(unresolved, outsider="root != main").drop(
            "main", "is_pivot"
        )
        if not oversized_buckets.isEmpty():
            unresolved = unresolved.unionByName(
                self._dispersed(members, oversized_buckets)
            )
        return unresolved.join(
            self._profiles.select("set_id", "n_shared", *SKETCH_COLUMNS), "set_id"
        )

    def _dispersed(self, members: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
        """Reassign members of oversized buckets to finer buckets, where a single collision yields a candidate pair."""
        oversized_members = salted_join(
            members, oversized_buckets, "bucket", "set_id", per_key=self.candidates
        ).select("set_id", "root")
        sets = self.store(
            oversized_members.distinct().join(
                self._profiles.select("set_id", "size", "shared"), "set_id"
            )
        )
        refined_members = self.store(
            refine_buckets(sets, self._similarity.ratio, self.store)
        )
        return with_sql_columns(refined_members, probes="true", hits=str(SUBSET_SIZE))

    def links_between(self, components: DataFrame | None) -> DataFrame:
        """Return all edges between sets in different components, or every edge if ``components`` is None.

        Large buckets are split into bands by set size, and an ``outsider`` probes only the bands it could match. Hot
        buckets are also salted to spread them across tasks.
        """
        members = self._unsettled_members(components)
        numerator, denominator = self._similarity.ratio.as_integer_ratio()

        def band_sql(size: str) -> str:
            return f"IF(members < {_BANDING_MEMBER_THRESHOLD}, 0, int(log({_BAND_RATIO}, {size})))"

        min_size_sql = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        max_size_sql = f"reach * {numerator + denominator} DIV {numerator} - size"
        num_salts_sql = f"(1 + members DIV {slice_rows(members.sparkSession)})"
        probe_side = members.filter(f"outsider AND {min_size_sql} <= {max_size_sql}")
        probe_side = with_sql_columns(
            probe_side,
            band=f"explode(sequence({band_sql(min_size_sql)}, {band_sql(max_size_sql)}))",
        )
        probe_side = with_sql_columns(
            probe_side, part=f"explode(sequence(0L, {num_salts_sql} - 1))"
        )
        index_side = with_sql_columns(
            members, band=band_sql("size"), part=f"pmod(set_id, {num_salts_sql})"
        )

        hamming_distance_sql = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in SKETCH_COLUMNS
        )
        max_overlap_sql = f"least(x.reach, y.reach, (x.n_shared + y.n_shared - ({hamming_distance_sql})) DIV 2)"
        join_condition = f"""x.bucket = y.bucket AND x.band = y.band AND x.part = y.part AND x.root != y.root
            AND (x.probes OR y.probes) AND (NOT y.outsider OR x.set_id < y.set_id)
            AND {self._similarity.reached_by(max_overlap_sql, "x.size", "y.size")}"""
        collisions = probe_side.alias("x").join(
            index_side.alias("y"), F.expr(join_condition)
        )
        return self._verified(
            collisions.selectExpr(
                "least(x.set_id, y.set_id) AS a",
                "greatest(x.set_id, y.set_id) AS b",
                "x.hits",
            )
        )


@materialized
def _grouped_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label every row with the representative (``first``) document of its near-duplicate group."""
    with short_lived_shuffles(docs.sparkSession):
        join = _JaccardJoin(docs, similarity)
        components = connected_components(join.links_to_pivots())
        cross_component_edges = join.links_between(components).select("a", "b")
        if not cross_component_edges.isEmpty():
            components = connected_components(cross_component_edges.union(components))
        labelled_sets = join.sets.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        sets = join.store(
            labelled_sets.selectExpr(
                "set_id", "first", "coalesce(root, set_id) AS root"
            )
        )
        representatives = join.store(aggregate(sets, ["root"], first="min(first)"))
        groups = salted_join(
            sets.drop("first"),
            representatives,
            "root",
            "set_id",
            per_key=join.candidates,
        ).drop("root")
        labelled_docs = salted_join(
            join.documents.drop("frequent"), groups, "set_id", "doc_id", "left"
        )
    return labelled_docs.select("doc_id", "text_hash", "n_shingles", "first").coalesce(
        get_narrow_partition_count(docs)
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, identifying each component by its smallest ``doc_id``.

    Null texts and texts without words have an empty shingle set and match nothing. Long texts are not truncated. The
    threshold is inclusive. Duplicate rows are preserved. Rows with a null ID are matched normally, but ``component_id``
    is null only if every ID in the component is null. Empty input produces an empty result.
    """
    grouped = _grouped_documents(docs, similarity)
    return grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(first.doc_id, doc_id) AS component_id"
    )


@materialized
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(first_id, second_id, jaccard)`` for every matching pair of distinct shingle sets.

    Each set is identified by its smallest ``doc_id``. Unlike the group assignments, this output can grow quadratically
    with the size of a near-duplicate group.
    """
    join = _JaccardJoin(docs, similarity)
    edges = join.links_between(None)
    for side, other_side in (("a", "b"), ("b", "a")):
        edges = salted_join(
            edges,
            join.sets.selectExpr(f"set_id AS {side}", f"first AS {side}_first"),
            side,
            other_side,
        )
    return edges.selectExpr(
        "least(a_first, b_first).doc_id AS first_id",
        "greatest(a_first, b_first).doc_id AS second_id",
        "overlap / (a_size + b_size - overlap) AS jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    Texts without words are all kept. Rows with the same ID and text are deduplicated to one row.
    """
    should_keep_sql = "bool_or(first IS NULL OR first.doc_id <=> doc_id AND first.text_hash = text_hash)"
    decisions = aggregate(
        _grouped_documents(docs, similarity),
        ["doc_id", "text_hash"],
        stays=should_keep_sql,
        copies="count(*)",
    )
    duplicate_keys = broadcast_if_small(
        make_narrow_materializer(docs)(
            decisions.filter("NOT stays OR copies > 1").drop("copies")
        )
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicate_keys["doc_id"]) & (
        F.xxhash64(sanitize_text()) == duplicate_keys["text_hash"]
    )
    unique_docs = docs.join(duplicate_keys, join_condition, "left_anti")
    keys_to_deduplicate = duplicate_keys.filter("stays")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    grouped_duplicates = docs.join(
        keys_to_deduplicate, join_condition, "left_semi"
    ).groupBy(docs["doc_id"], F.xxhash64(sanitize_text()))
    return unique_docs.union(
        grouped_duplicates.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )
