from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from mulewatch.functions.frames import create_local_df
from mulewatch.llm import crowds, jaccard_join, queries, queries_sql
from mulewatch.llm.components import connected_components
from mulewatch.llm.jaccard_join import (
    SimilarityConfig,
    choose_light_prefix_limit,
    find_near_duplicate_groups,
    similar_pairs,
)
from mulewatch.sources.scratch import materialize
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    sample_words,
    split_words,
)


def make_near_duplicate_rows():
    """Build a large near-threshold group, a chain, a frequent passage, duplicates, and pairs at exactly 0.8 Jaccard."""
    rng = random.Random(2)
    base, passage, chain = (sample_words(rng, size) for size in (150, 60, 130))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 5))[: rng.randint(120, 170)]
        for _ in range(150)
    ]
    texts += [passage + sample_words(rng, rng.randint(1, 25)) for _ in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 31, 10)]
    texts += [list("abcdefghijklmn"[:size]) for size in range(1, 15)] + [
        ["Same", "words"],
        ["same\t", "WORDS"],
    ] * 40
    rng.shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        *((100 + i, " ".join(words)) for i, words in enumerate(texts)),
    ]


def get_shingles(text):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force_similar_pairs(rows):
    """Return the minimum doc ID per distinct shingle set, and the Jaccard similarity of each pair at or above 0.8."""
    canonical_ids = {
        get_shingles(text): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -(row[0] or 0))
        if split_words(text)
    }
    pairs = ((x, y, len(x & y)) for x, y in combinations(canonical_ids, 2))
    matches = (
        (x, y, overlap)
        for x, y, overlap in pairs
        if 100 * overlap >= 80 * (len(x) + len(y) - overlap)
    )
    return canonical_ids, {
        tuple(sorted((canonical_ids[x], canonical_ids[y]))): overlap / len(x | y)
        for x, y, overlap in matches
    }


def find_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_groups_match_brute_force(spark, thin_slices):
    rows = make_near_duplicate_rows()
    canonical_ids, edges = brute_force_similar_pairs(rows)
    roots = find_connected_components(edges)
    canonical_rows = (
        (doc_id, len(get_shingles(text)), canonical_ids.get(get_shingles(text), doc_id))
        for doc_id, text in rows
    )
    expected = sort_rows(
        (doc_id, size, roots.get(canonical_id, canonical_id))
        for doc_id, size, canonical_id in canonical_rows
    )
    assert (
        sort_rows(find_near_duplicate_groups(documents(spark, rows)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "light_prefix", [0, 12, 64], ids=["all heavy", "mixed", "all light"]
)
def test_finds_all_pairs_for_any_light_prefix_limit(spark, light_prefix):
    rows = make_near_duplicate_rows()
    actual = similar_pairs(
        documents(spark, rows), SimilarityConfig(light_prefix=light_prefix)
    ).collect()
    _, expected = brute_force_similar_pairs(rows)
    assert sorted(actual) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert 0.8 in expected.values()


def test_light_prefix_limit_balances_subset_and_scan_costs(spark):
    costs = [(2, 4), (3, 90_000), (5, 50_000), (20, 40), (30, 15_000), (500, 10**9)]
    rows = (
        {"prefix": size, "scan_cost": cost, "shared": [size, 0]} for size, cost in costs
    )
    profiles = create_local_df(
        spark, rows, "prefix int, scan_cost long, shared array<long>"
    )
    assert choose_light_prefix_limit(profiles) == 5
    assert choose_light_prefix_limit(profiles.filter("scan_cost < 100")) == 0

    frequent_df = spark.range(2_000).selectExpr(
        "id", "20 AS prefix", "20 * 2000 AS scan_cost"
    )
    assert (
        choose_light_prefix_limit(frequent_df.selectExpr("*", "array(id, 0) AS shared"))
        == 20
    )
    assert (
        choose_light_prefix_limit(frequent_df.selectExpr("*", "array(1, 0) AS shared"))
        == 0
    )


def test_splitting_skewed_buckets_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD_COMPONENTS", 30)
    monkeypatch.setattr(crowds, "SUBSET_COST", 1)
    monkeypatch.setattr(crowds, "_OUTSIDERS_PER_PHRASE", 1)
    rng = random.Random(4)
    template = sample_words(rng, 100)
    variants = (
        [
            f"choice{rng.randrange(4)}" if i % 16 == 8 else word
            for i, word in enumerate(template)
        ]
        for _ in range(400)
    )
    rows = [
        *make_near_duplicate_rows(),
        *(
            (1_000 + n, " ".join(words[: 100 - n % 3]))
            for n, words in enumerate(variants)
        ),
    ]
    actual = similar_pairs(documents(spark, rows)).collect()
    assert sorted(actual) == sorted(
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(rows)[1].items()
    )


def test_comparisons_on_templated_text_scale_subquadratically(spark):
    def count_comparisons(num_sets):
        """Count comparisons for a 196-shingle template with 12 slots, each taking 1 of 10 words and changing 5 shingles."""
        word_expr = "IF(place < 60, pmod(xxhash64(id, place DIV 5), 10), 0)"
        shingles_expr = f"transform(sequence(0, 195), place -> xxhash64(place, {word_expr})) AS shared"
        sets = spark.range(num_sets).selectExpr(
            "xxhash64(id) AS set_id", "196L AS size", "id AS root", shingles_expr
        )
        members = crowds.refine_buckets(materialize(sets), Fraction(4, 5), materialize)
        return members.filter("outsider").selectExpr("sum(members)").first()[0]

    small_count = count_comparisons(4_000)
    large_count = count_comparisons(16_000)
    assert small_count < 4_000**2 / 4 and large_count < 8 * small_count


def test_connected_components_match_reference_on_random_graph(spark, thin_slices):
    rng = random.Random(3)
    edges = [(rng.randrange(-120, 120), rng.randrange(-120, 120)) for _ in range(170)]
    actual_df = connected_components(
        create_local_df(spark, ({"a": a, "b": b} for a, b in edges), "a long, b long")
    )
    assert sorted(actual_df.collect()) == sorted(
        item for item in find_connected_components(edges).items() if item[0] != item[1]
    )


def test_groups_match_sql_reference_on_corpus(spark, medium_dir):
    expected = run_duckdb_query(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected, "doc_id")
