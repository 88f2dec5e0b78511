"""Tests for per-key group operators and deduplication policies."""

import random

import pytest
from pyspark.sql.functions import col, shiftright

from ballotlink.functions.urls import is_placeholder
from ballotlink.operators import duplicates, groups
from tests.support import assert_rows_equal, make_df

# Maps each group's URLs, in row order, to the positions kept by each of the five dedup policies.
EXPECTED_SURVIVORS = {
    ("a",): ([0], [0], [], [0], [0]),
    ("ne",): ([0], [0], [], [0], [0]),
    ("a", "b"): ([], [0], [0], [0, 1], [0, 1]),
    ("ne", "a"): ([], [0], [0], [1], [1]),
    ("a", "b", "ne"): ([], [0], [0, 1], [0, 1, 2], [0, 1]),
    ("a", None): ([], [0], [0], [0], [0]),
    ("a", "NE"): ([], [0], [0], [0], [0]),
    ("ne", "ne"): ([], [0], [0], [0, 1], [0, 1]),
}


@pytest.fixture
def rows(spark):
    """Build the test groups in reverse row order, giving one group a null key."""
    records = [
        (None if group_index == 4 else group_index, 10 * group_index + position, url)
        for group_index, group in enumerate(EXPECTED_SURVIVORS)
        for position, url in enumerate(group)
    ]
    return make_df(spark, "k int, row int, url string", *reversed(records)).repartition(
        3
    )


def get_expected_survivors(policy):
    policy_index = duplicates.DEDUP_POLICIES.index(policy)
    return [
        [10 * n + pos]
        for n, positions in enumerate(EXPECTED_SURVIVORS.values())
        for pos in positions[policy_index]
    ]


def test_policy_flags(rows):
    flagged_rows = duplicates.with_policy_flags(
        rows, ["k"], "row", is_placeholder("url")
    ).collect()
    for policy in duplicates.DEDUP_POLICIES:
        assert_rows_equal(
            [[row.row] for row in flagged_rows if row[policy]],
            get_expected_survivors(policy),
        )


def test_each_dedup_operator_matches_its_policy(rows):
    placeholder_condition = is_placeholder("url")
    results_by_policy = {
        "drop_all": duplicates.drop_all_duplicates(rows, ["k"]),
        "keep_first": groups.keep_first(rows, ["k"], ["row"]),
        "all_but_last": duplicates.with_duplicate_flags(rows, ["k"], "row").filter(
            "seen_later"
        ),
        "prune_pairs": duplicates.prune_placeholder_pairs(
            rows, ["k"], placeholder_condition
        ),
        "prune_all": duplicates.prune_placeholders(rows, ["k"], placeholder_condition),
    }
    for policy, result_df in results_by_policy.items():
        assert_rows_equal(result_df.select("row"), get_expected_survivors(policy))


def test_only_full_pruning_recomputes_duplicate_count(rows):
    pair_df = rows.filter("k = 3")
    placeholder_condition = is_placeholder("url")
    assert (
        duplicates.prune_placeholder_pairs(pair_df, ["k"], placeholder_condition)
        .first()
        .dup
        == 2
    )
    assert (
        duplicates.prune_placeholders(pair_df, ["k"], placeholder_condition).first().dup
        == 1
    )


def test_splits_preserve_all_rows(rows):
    condition_split = duplicates.split_by_condition(rows, col("url") == "a")
    key_split = duplicates.split_duplicates(rows, ["k"])
    assert_rows_equal(key_split.kept.select("row"), get_expected_survivors("drop_all"))
    for kept_df, removed_df in (condition_split, key_split):
        assert_rows_equal(kept_df.union(removed_df), rows.collect())


def test_keep_first_and_last_return_full_rows_and_sort_nulls_first(spark):
    df = make_df(
        spark, "k int, at int, v string", (1, 2, None), (1, None, "x"), (1, 1, "y")
    )
    assert_rows_equal(groups.keep_first(df, ["k"], ["at"]), [(1, None, "x")])
    assert_rows_equal(groups.keep_last(df, ["k"], ["at"]), [(1, 2, None)])


def test_ranks_are_consecutive_across_buckets(spark):
    rng = random.Random(2)
    records = [(rng.choice("aaab") if n % 7 else None, n) for n in range(-60, 60)]
    df = make_df(spark, "k string, n int", *rng.sample(records, len(records)))
    expected = [
        (k, n, sum(k == other_key and m <= n for other_key, m in records))
        for k, n in records
    ]
    assert_rows_equal(groups.with_rank(df, ["k"], "n", shiftright("n", 3)), expected)
