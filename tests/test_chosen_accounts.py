"""Tests for jobs that need features for only a subset of accounts."""

import pytest

from mulewatch.models.isolation import select_forest_candidates, draw_forest_sample
from mulewatch.operators.accounts import get_alerted_accounts, get_scoring_accounts
from mulewatch.operators.numbering import AccountIdEncoder
from mulewatch.plans import tabular
from mulewatch.queries import behaviour, scorers
from mulewatch.sources.tables import Tables
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that spies on a function and collects the rows returned by each subsequent call."""

    def spy_on(target, name):
        results, original = [], getattr(target, name)

        def record_call(*args, **kwargs):
            results.append(collect_rows(result := original(*args, **kwargs)))
            return result

        monkeypatch.setattr(target, name, record_call)
        return results

    return spy_on


def test_forest_sample_from_candidates_matches_sample_from_all_accounts(spark):
    accounts = spark.range(20_000).selectExpr("string(id) AS acct", "id % 97 AS size")
    candidates = select_forest_candidates(accounts, 20_000, trees=3)
    assert candidates.count() < 2_500
    actual, expected = (
        sorted(draw_forest_sample(df, ["size"], 20_000, 3).collect())
        for df in (candidates, accounts)
    )
    assert actual == expected and len(actual) == 3 * 256


def test_scoring_frame_stores_features_only_for_scoring_accounts(
    spark, messy_dir, results_of
):
    all_features = collect_rows(behaviour.account_features(spark, messy_dir))
    scoring_accounts = {
        row.acct
        for row in get_scoring_accounts(Tables(spark, messy_dir).scoring_list).collect()
    }
    expected = [row for row in all_features if row["acct"] in scoring_accounts]
    captured = results_of(tabular, "account_features")
    actual = (
        behaviour.scoring_frame(spark, messy_dir)
        .filter("has_transfers")
        .drop("row_no", "has_transfers")
    )
    assert 0 < len(captured[0]) == len(expected) < len(all_features)
    assert_same_rows(actual.distinct(), expected, "acct")


def test_error_profile_joins_features_only_for_alerted_accounts(
    spark, messy_dir, results_of
):
    decoded = results_of(AccountIdEncoder, "decode")
    scorers.error_profile(spark, messy_dir)
    alerted_accounts = {
        row.acct
        for row in get_alerted_accounts(Tables(spark, messy_dir).alerts).collect()
    }
    assert decoded[0] and {row["acct"] for row in decoded[0]} <= alerted_accounts
