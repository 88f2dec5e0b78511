"""Tests for equi-joins, with and without null-safe key matching."""

import random

import pytest

from ballotlink.errors import SchemaError
from ballotlink.operators import joins
from ballotlink.operators.linkage import link_in_passes, with_unique_match
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def left(spark):
    return make_df(spark, "k string", "a", "a", None, None, "b")


@pytest.fixture
def right(spark):
    return make_df(spark, "k string", "a", "a", None)


def test_semi_and_anti_joins_preserve_left_duplicates_without_fan_out(left, right):
    assert_rows_equal(
        joins.semi_join(left, right, ["k"]), [["a"], ["a"], [None], [None]]
    )
    assert_rows_equal(joins.anti_join(left, right, ["k"]), [["b"]])
    assert_rows_equal(
        joins.anti_join(left, right, ["k"], null_safe=False), [["b"], [None], [None]]
    )


def test_membership_flags_are_never_null(spark, left, right):
    lookups = {"in_right": right, "in_other": make_df(spark, "k string", "a", "b")}
    flagged_df = joins.with_membership_flags(
        left.distinct(), ["k"], null_safe=False, **lookups
    )
    assert_rows_equal(
        flagged_df, [("a", True, True), ("b", False, True), (None, False, False)]
    )


def test_left_join_keeps_left_key_names_and_suffixes_conflicting_columns(spark):
    left_df = make_df(spark, "k string, name string", ("a", "x"), ("b", "y"))
    right_df = make_df(
        spark, "id string, name string, k string", ("a", "p", "1"), ("a", "q", "2")
    )
    joined_df = joins.left_join(left_df, right_df, {"k": "id"})
    assert joined_df.columns == ["k", "name_x", "name_y", "k_y"]
    assert_rows_equal(
        joined_df, [("a", "x", "p", "1"), ("a", "x", "q", "2"), ("b", "y", None, None)]
    )


def test_natural_join_requires_shared_column(spark, left):
    names_df = make_df(spark, "name string, k string", ("none", None), ("bee", "b"))
    joined_df = joins.natural_join(left.distinct(), names_df)
    assert_rows_equal(joined_df, [("a", None), ("b", "bee"), (None, "none")])
    with pytest.raises(SchemaError):
        joins.natural_join(left, names_df.select("name"))


@pytest.mark.parametrize("null_safe", [True, False])
def test_tiled_join_emits_each_pair_exactly_once(spark, null_safe):
    keys = random.Random(1).choices(["hot", "warm", "cold", None], [12, 4, 1, 3], k=80)
    left_rows = list(enumerate(keys[:45]))
    right_rows = list(enumerate(keys[45:]))
    joined_df = joins.tiled_join(
        make_df(spark, "i int, k string", *left_rows),
        make_df(spark, "j int, k string", *right_rows),
        ["k"],
        ("i", "j"),
        null_safe=null_safe,
        tile_pairs=16,
    )
    expected = [
        (i, j, keys[:45].count(left_key), keys[45:].count(left_key))
        for i, left_key in left_rows
        for j, right_key in right_rows
        if left_key == right_key and (null_safe or left_key)
    ]
    assert_rows_equal(joined_df.select("i", "j", "n_left", "n_right"), expected)


def test_left_join_keeps_unmatched_rows_once_for_tiled_and_untiled_keys(spark):
    left_rows = list(enumerate(["hot"] * 3 + ["lonely"] * 9 + [None] * 3 + ["cold"]))
    left_df = make_df(spark, "i int, k string", *left_rows)
    right_df = make_df(spark, "j int, k string", *[(0, "hot")] * 9, (1, None))
    joined_df = joins.tiled_join(
        left_df, right_df, ["k"], ("i", "j"), "left", null_safe=False, tile_pairs=2
    )
    expected = [(i, 0, 9) for i in range(3)] * 9 + [
        (i, None, 0) for i, _ in left_rows[3:]
    ]
    assert_rows_equal(joined_df.select("i", "j", "n_right"), expected)


def test_id_is_assigned_only_for_unique_match(spark, left):
    lookup_df = make_df(
        spark, "k string, id int", ("a", 1), ("a", 2), ("b", 3), (None, 4)
    )
    linked_df = with_unique_match(left.distinct(), lookup_df, ["k"], "id")
    assert_rows_equal(linked_df, [("a", 2, None), ("b", 1, 3), (None, 0, None)])


def test_earlier_pass_can_resolve_ambiguity_in_later_pass(spark):
    df = make_df(
        spark,
        "row int, a string, b string",
        (1, "x", "p"),
        (2, "?", "p"),
        (3, "?", None),
    )
    lookup_df = make_df(
        spark, "id int, a string, b string", (7, "x", "p"), (8, "y", "p")
    )
    links_df, matches_per_pass = link_in_passes(
        df, lookup_df, [["a"], ["b"]], "row", "id"
    )
    assert_rows_equal(links_df, [(1, 7, 1), (2, 8, 2), (3, None, None)])
    assert matches_per_pass == [1, 1]


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_tiled_join_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(joins, "TASK_ROWS", 200)
    input_dfs = [
        spark.range(n_rows).selectExpr("id AS k", f"id AS {name}") for name in "ab"
    ]
    pairs_df = joins.tiled_join(*input_dfs, ["k"], ("a", "b")).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in pairs_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 150
