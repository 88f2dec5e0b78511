"""Tests that Bloom filtering before an anti join preserves results and reduces shuffle size."""

from functools import partial
from hashlib import shake_128

import pytest

from ballotlink.operators.joins import anti_join
from ballotlink.operators.sifting import (
    BloomFilterParams,
    split_by_bloom_filter,
    bloom_anti_join,
)
from ballotlink.plans import incremental, maintenance
from tests.support import assert_rows_equal, make_df, table


def measure_shuffle_bytes(spark, build_df):
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    build_df().write.format("noop").mode("append").save()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_matches_plain_anti_join_with_nulls_duplicates_and_renamed_keys(
    spark, null_safe, max_bytes
):
    keys = [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("b", 1),
        (None, 2),
        (None, None),
        ("", 0),
        ("c", None),
    ]
    left_df = make_df(spark, "k string, n long", *keys)
    right_df = make_df(
        spark, "j string, n long", ("a", 1), ("a", 1), (None, 2), ("c", 3)
    )
    options = {"on": {"k": "j", "n": "n"}, "null_safe": null_safe}
    result_df = bloom_anti_join(left_df, right_df, max_bytes=max_bytes, **options)
    assert_rows_equal(result_df, anti_join(left_df, right_df, **options).collect())


def test_no_false_negatives_and_few_false_positives_unless_filter_is_skipped(spark):
    df = spark.range(100_000)
    members_df = spark.range(0, 100_000, 10)
    maybe_present_df, absent_df = split_by_bloom_filter(df, members_df, ["id"])
    assert absent_df.filter("id % 10 = 0").count() == 0
    assert 100_000 - absent_df.count() == maybe_present_df.count() < 10_000 + 900
    assert split_by_bloom_filter(df, members_df.limit(0), ["id"]).doubtful.count() == 0
    assert (
        split_by_bloom_filter(df, members_df, ["id"], max_bytes=1000).absent.count()
        == 0
    )
    assert (
        split_by_bloom_filter(
            df, members_df.selectExpr("int(id) AS id"), ["id"]
        ).absent.count()
        == 0
    )


def test_shuffles_far_less_than_plain_anti_join(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(100_000).selectExpr("id", "sha2(string(id), 256) AS payload")
    right_df = spark.range(0, 100_000, 20)
    plain_bytes = measure_shuffle_bytes(
        spark, lambda: anti_join(left_df, right_df, ["id"])
    )
    bloom_bytes = measure_shuffle_bytes(
        spark, lambda: bloom_anti_join(left_df, right_df, ["id"])
    )
    assert 0 < bloom_bytes < plain_bytes / 10


@pytest.mark.parametrize("max_bytes", [2500, 5000, 10_000, 20_000])
def test_undersized_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, max_bytes
):
    df = spark.range(100_000)
    members_df = spark.range(0, 100_000, 10)
    params = BloomFilterParams.best_for(10_000, max_bytes)
    absent_df = split_by_bloom_filter(df, members_df, ["id"], max_bytes).absent
    n_absent, n_false_negatives = absent_df.selectExpr(
        "count(*)", "count_if(id % 10 = 0)"
    ).first()
    assert n_false_negatives == 0 and 8 * params.n_words <= max_bytes
    assert 1 - n_absent / 90_000 == pytest.approx(params.pass_rate, rel=0.1, abs=0.003)


def test_hot_key_duplicates_do_not_use_filter_capacity(spark):
    members_df = spark.range(100_000).selectExpr("if(id < 500, id, 0) AS id")
    assert (
        500
        <= split_by_bloom_filter(
            spark.range(10_000), members_df, ["id"], max_bytes=1000
        ).doubtful.count()
        < 700
    )


def test_bloom_filter_reduces_merge_corrections_shuffle(
    spark, medium_data, configured, monkeypatch
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = partial(maintenance.merge_corrections, spark, medium_data)
    bloom_bytes = measure_shuffle_bytes(spark, job)
    monkeypatch.setattr(
        BloomFilterParams, "best_for", lambda *_: BloomFilterParams(1.0, 0, 0)
    )
    plain_bytes = measure_shuffle_bytes(spark, job)
    assert 0 < bloom_bytes < plain_bytes / 2


def test_finding_undelivered_profiles_does_not_shuffle_delivered_ones(
    spark, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic profiles with long, incompressible URLs.
    urls = [shake_128(str(n).encode()).hexdigest(2000) for n in range(300)]
    rows = [
        {"figure_name": "ANA", "figure_id": str(n), "url": url}
        for n, url in enumerate(urls)
    ]
    profiles_df = incremental.with_identity(table(spark, "profiles", *rows))
    delivered_df = table(spark, "delivered", *rows[2:])
    corrections_df = table(spark, "corrections")
    find_undelivered = partial(
        incremental.leftovers, profiles_df, delivered_df, corrections_df, ["row_id"]
    )
    assert_rows_equal(find_undelivered().select("figure_id"), [("0",), ("1",)])
    assert measure_shuffle_bytes(spark, find_undelivered) < sum(map(len, urls)) / 4
