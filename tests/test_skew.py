"""Compare skew-aware operators with plain Python on data where one key and one value each cover a third of the rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mulewatch.operators import skew
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.sources.scratch import materialize
from tests.compare import index_by_key, collect_rows
from tests.samples import make_df

_rng = random.Random(3)
ROWS = [
    (
        row_id,
        "hot" if row_id % 3 == 0 else f"k{_rng.randrange(150)}",
        _rng.choice([5, _rng.randrange(-40, 400), 77]),
    )
    for row_id in range(900)
]


@pytest.fixture
def table(spark, thin_slices):
    return make_df(spark, "id bigint, key string, value bigint", ROWS)


@pytest.fixture(
    params=[skew.MAX_CUTS, 80, 6], ids=["whole sample fits", "hot keys fit", "sections"]
)
def any_broadcast_limit(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", request.param)


def groups(rows):
    grouped = defaultdict(list)
    for row_id, key, value in sorted(rows, key=lambda row: (row[2], row[0])):
        grouped[key].append((row_id, value))
    return grouped


def test_gaps_span_slice_boundaries_and_skip_null_times(
    spark, table, any_broadcast_limit
):
    null_times = make_df(
        spark,
        "id bigint, key string, value bigint",
        [(1000 + n, "hot", None) for n in range(60)],
    )
    expected = dict.fromkeys(range(1000, 1060))
    for group in groups(ROWS).values():
        expected[group[0][0]] = None
        expected |= {
            row_id: value - previous
            for (_, previous), (row_id, value) in zip(group, group[1:])
        }
    gaps = skew.with_gap(table.union(null_times), ["key"], "value", "id", "gap")
    assert dict(gaps.select("id", "gap").collect()) == expected


def test_positions_per_key(table, any_broadcast_limit):
    actual = index_by_key(skew.with_position(table, ["key"], ["value", "id"]), "id")
    for group in groups(ROWS).values():
        assert [actual[row_id]["position"] for row_id, _ in group] == list(
            range(len(group))
        )
        assert {actual[row_id]["group_size"] for row_id, _ in group} == {len(group)}


def test_weighted_positions_without_partition_keys(table, any_broadcast_limit):
    actual = index_by_key(skew.with_position(table, [], ["id"], weight="value"), "id")
    values = [value for _, _, value in ROWS]
    assert [actual[row_id]["position"] for row_id in range(len(ROWS))] == [
        0,
        *np.cumsum(values)[:-1],
    ]


def test_exact_quantiles_match_numpy(table):
    actual = index_by_key(
        skew.exact_quantiles(
            table, ["key"], ["value", "id"], low=0.25, middle=0.5, top=1.0
        ),
        "key",
    )
    for key, group in groups(ROWS).items():
        expected = np.quantile([value for _, value in group], [0.25, 0.5, 1.0])
        assert [
            actual[key][name] for name in ("low", "middle", "top")
        ] == pytest.approx(expected)


def test_positions_are_unchanged_when_sample_is_capped(table, monkeypatch):
    expected = index_by_key(skew.with_position(table, ["key"], ["value", "id"]), "id")
    monkeypatch.setattr(skew, "MAX_CUTS", 20)
    assert (
        index_by_key(skew.with_position(table, ["key"], ["value", "id"]), "id")
        == expected
    )


def test_slice_sizes_stay_bounded_when_split_points_exceed_broadcast_limit(
    table, monkeypatch
):
    def get_slice_sizes():
        sliced = skew._slice_hot_keys(table, ["key"], ["value", "id"], None).rows
        return sorted(
            row["count"] for row in sliced.groupBy("key", "_slice").count().collect()
        )

    baseline_sizes = get_slice_sizes()
    monkeypatch.setattr(skew, "MAX_CUTS", 2)
    assert get_slice_sizes() == baseline_sizes and max(baseline_sizes) < 60


def test_shared_sample_may_contain_extra_keys(table):
    shared = materialize(skew.sample_for_skew(table))
    subset = table.filter("key < 'k5'")
    gaps = (
        skew.with_gap(subset, ["key"], "value", "id", "gap", sample)
        for sample in (shared, shared.limit(0))
    )
    sliced, unsliced = (index_by_key(df, "id") for df in gaps)
    assert sliced == unsliced


def test_salting_splits_hot_key(table):
    salting = skew.Salting(table, "key")
    sizes = Counter(
        tuple(row)
        for row in salting.spread(table, "id").select(*salting.join_keys).collect()
    )
    assert max(sizes.values()) < 30


def test_salt_buckets_stay_bounded_when_table_exceeds_limits(table, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 5)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    facts = table.selectExpr("id", "IF(id % 9 = 1, 'warm', key) AS key")
    salting = skew.Salting(facts, "key")
    sizes = (
        salting.spread(facts, "id")
        .groupBy(*salting.join_keys)
        .count()
        .groupBy("key")
        .max("count")
    )
    max_bucket_sizes = dict(sizes.collect())
    assert max_bucket_sizes["hot"] < 30 and max_bucket_sizes["warm"] == 100
    assert skew.salted_join(
        facts, facts.select("key").distinct(), "key", "id"
    ).count() == len(ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, table, how):
    facts = table.union(
        make_df(
            spark,
            "id bigint, key string, value bigint",
            [(-n - 1, None, 0) for n in range(80)],
        )
    )
    lookup = make_df(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("k1", "z"), ("absent", "w")],
    )
    actual = collect_rows(skew.salted_join(facts, lookup, "key", "id", how))
    expected = collect_rows(facts.join(lookup, "key", how))
    assert Counter(frozenset(row.items()) for row in actual) == Counter(
        frozenset(row.items()) for row in expected
    )


def test_encoded_account_ids_stay_unique_when_hashes_collide(table):
    accounts = table.selectExpr("key AS acct").distinct()
    encoder = AccountIdEncoder(accounts, bits=8)
    encoded = encoder.encode(accounts.selectExpr("acct", "acct AS name"), "acct")
    ids = [row.acct for row in encoded.collect()]
    assert len(set(ids)) == len(ids) and min(ids) < 0 <= max(ids)
    assert sorted(map(tuple, encoder.decode(encoded).collect())) == [
        (key, key) for key in sorted(groups(ROWS))
    ]
