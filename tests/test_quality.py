"""Tests for pre-publication data quality checks and summary statistics on large tables."""

import pytest
from pyspark.sql.functions import col, expr

from ballotlink.errors import DataQualityError
from ballotlink.operators import quality
from ballotlink.operators.summaries import estimate_distinct_counts, find_heavy_hitters
from ballotlink.plans.profiling import approx_distinct_counts
from tests.support import assert_rows_equal, make_df, run_reference_sql


def test_null_counts_as_one_key_and_total_row_sums_groups(spark):
    df = make_df(
        spark, "g string, id string", ("x", "a"), ("y", "a"), ("y", None), ("y", None)
    )
    assert_rows_equal(quality.profile_key(df, "id"), [(4, 2, 2, 2, False)])
    expected = [("x", False, 1, 1), ("y", False, 2, 3), ("Total", True, 3, 4)]
    assert_rows_equal(quality.compute_group_totals(df, "g", "id"), expected)


def test_duplicate_key_fails_uniqueness_check(spark):
    quality.require_unique(make_df(spark, "id string", "a", None), "id", "the table")
    with pytest.raises(DataQualityError, match="1 values of id"):
        quality.require_unique(
            make_df(spark, "id string", "a", "a", "b"), "id", "the table"
        )


def test_row_comparison_counts_lost_and_added_rows_including_duplicates(spark):
    written_df = make_df(spark, "v string", "a", "a", None)
    quality.require_same_rows(
        written_df, make_df(spark, "v string", None, "a", "a"), "it"
    )
    with pytest.raises(DataQualityError, match="2 rows lost, 1 added"):
        quality.require_same_rows(written_df, make_df(spark, "v string", "a", ""), "it")


def test_part_counts_must_sum_to_total():
    quality.require_counts_reconcile(3, {"kept": 1, "removed": 2}, "it")
    with pytest.raises(DataQualityError):
        quality.require_counts_reconcile(4, {"kept": 1, "removed": 2}, "it")


def test_finds_heavy_hitters_at_exact_threshold(spark):
    value_expr = (
        "CASE id % 100 WHEN 0 THEN 'heavy' WHEN 1 THEN NULL ELSE string(id) END AS v"
    )
    df = spark.range(50_000, numPartitions=7).selectExpr(value_expr)
    assert_rows_equal(
        find_heavy_hitters(df, ["v"], 0.01), [("v", "heavy", 500), ("v", None, 500)]
    )


def test_distinct_estimate_counts_shared_values_once_in_rollup(spark):
    df = spark.range(400_000).select(
        (col("id") < 200_000).alias("g"), expr("id % 200000 v")
    )
    for row in estimate_distinct_counts(
        df, {"group": ["g"], "all": []}, values="v"
    ).collect():
        assert row.n_rows == (400_000 if row.level == "all" else 200_000)
        assert row["values"] == pytest.approx(200_000, rel=0.03)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_registry_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:4]: row[4:] for row in approx_distinct_counts(spark, data_dir).collect()
    }
    exact = {
        row[:4]: row[4:] for row in run_reference_sql("exact_distinct_counts", data_dir)
    }
    assert estimates.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05, abs=2)
