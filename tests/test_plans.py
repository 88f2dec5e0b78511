"""Tests for physical plans: skew handling, scan pruning and single evaluation of keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ballotlink.operators import duplicates, groups, joins, similarity
from ballotlink.operators.linkage import with_unique_match
from ballotlink.plans import profiling
from ballotlink.plans.linking import golden_profiles
from ballotlink.plans.registry import persons_of
from ballotlink.plans.terms import PROFILE_SIDE
from ballotlink.sources.tables import read_table

# Scale the thresholds down so a kilobyte-sized hot key is handled like a gigabyte-sized one
# on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "48",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and other keys are unique."""
    return spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: groups.with_group_size(df, ["k"]),
        lambda df: groups.with_group_stats(df, ["k"], least=F.min("id")),
        lambda df: duplicates.with_policy_flags(df, ["k"], "id", col("id") > 5),
        lambda df: joins.anti_join(df, df.filter("k > 9"), ["k"]),
        lambda df: joins.semi_join(df, df, ["k"], null_safe=False),
        lambda df: joins.with_membership_flags(df, ["k"], is_listed=df),
        lambda df: with_unique_match(df, df.toDF("entry", "k"), ["k"], "entry"),
    ],
)
def test_skewed_key_is_split_across_tasks(hot_rows, configured, plan_of, operator):
    configured(LARGE_DATA_CONF)
    result_df = operator(hot_rows)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
    assert "Window" not in plan_of(result_df)


def test_skew_is_detected_with_thousands_of_partitions(hot_rows, configured, plan_of):
    configured(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "2100"})
    result_df = groups.with_group_size(hot_rows, ["k"])
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(1500, 1500), (200_000, 2), (2, 200_000)]
)
def test_tiled_join_distributes_hot_key_across_partitions(spark, n_left, n_right):
    left_df = spark.range(n_left).selectExpr("id AS i", "id < 0 AS k")
    right_df = spark.range(n_right).selectExpr("id AS j", "id < 0 AS k")
    pairs_df = joins.tiled_join(left_df, right_df, ["k"], ("i", "j"), tile_pairs=1000)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_left * n_right
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_tiled_join_without_hot_keys_shuffles_each_side_once(hot_rows, plan_of):
    left_df = hot_rows.selectExpr("id AS i", "id AS k")
    right_df = hot_rows.toDF("j", "k")
    assert (
        plan_of(joins.tiled_join(left_df, right_df, ["k"], ("i", "j"))).count(
            "hashpartitioning"
        )
        == 2
    )


def test_similarity_join_distributes_hot_signature_across_partitions(spark):
    left_df, right_df = (
        spark.range(1500).selectExpr(
            f"string(id) AS {side}_text", "1 AS block", "7 AS signature"
        )
        for side in ("left", "right")
    )
    pairs_df = similarity._sharing_a_signature(left_df, right_df, ["block"])
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1500**2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


@pytest.mark.parametrize(
    "job", [profiling.approx_distinct_counts, profiling.approx_hot_keys]
)
def test_sketches_preserve_scan_parallelism(
    spark, small_data, plan_of, monkeypatch, job
):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    job(spark, small_data).collect()
    assert any("_bucket" in plan for plan in plans)
    assert not any("Coalesce" in plan for plan in plans)


def test_persons_plan_pushes_filters_prunes_columns_and_shuffles_once(
    spark, small_data, plan_of
):
    persons_df = persons_of(read_table(spark, small_data, "registry"), "1309")
    plan = plan_of(persons_df.select("nr_cpf_candidato"), "formatted")
    assert "EqualTo(snapshot_label,1309)" in plan
    assert "Not(EqualTo(ds_situacao_candidatura,INAPTO))" in plan
    assert "nm_candidato" not in plan
    assert plan.count("hashpartitioning") == 1


def test_filter_on_key_does_not_recompute_it(spark, small_data, plan_of):
    keyed_df = PROFILE_SIDE.select(
        read_table(spark, small_data, "profiles"), "name_key"
    )
    assert plan_of(keyed_df.filter("name_key != ''")).count("translate(") == 1


def test_key_is_compiled_in_projection_not_interpreted_in_generator(hot_rows, plan_of):
    keyed_df = PROFILE_SIDE.select(
        hot_rows.selectExpr("string(id) AS figure_name"), "name_key"
    )
    (key_node,) = [
        node for node in plan_of(keyed_df).splitlines() if "translate(" in node
    ]
    assert "Project" in key_node and keyed_df.columns == ["name_key"]


def test_linking_plan_avoids_python_udfs_cross_joins_and_windows(
    spark, small_data, plan_of
):
    plan = plan_of(golden_profiles(spark, small_data))
    assert not any(
        node in plan for node in ("Python", "Cartesian", "NestedLoop", "Window")
    )
