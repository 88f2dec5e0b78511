"""Profile new or very large inputs before running a delivery on them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from ballotlink.functions.keys import match_key
from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS
from ballotlink.operators.columns import drop_columns, union_by_name, with_computed
from ballotlink.operators.summaries import estimate_distinct_counts, find_heavy_hitters
from ballotlink.session import run_concurrently
from ballotlink.sources.tables import read_table, read_tables

REGISTRY_LEVELS = {
    "snapshot_office": ("snapshot_label", "ds_cargo"),
    "snapshot": ("snapshot_label",),
    "office": ("ds_cargo",),
    "total": (),
}

# Columns that the jobs use as join and grouping keys.
LINKING_COLUMNS = {
    "registry": (PERSON_ID, "nr_candidato", "nm_ue"),
    "profiles": ("figure_name", "figure_id", "url"),
}


def match_columns_to_template(
    template: DataFrame, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Match each batch column to the template column with the highest Jaccard similarity.

    Values are normalized to match keys, and the keys are counted per set of columns containing
    them. All intersection and union sizes derive from those counts, which avoids pairwise joins.
    """

    def unpivot_table(df: DataFrame, table: str | None) -> DataFrame:
        unpivoted_df = df.unpivot([], df.columns, "column_name", "value")
        return unpivoted_df.withColumn("table_name", lit(table).cast("string"))

    values_df = union_by_name(
        unpivot_table(template, None),
        *[unpivot_table(df, name) for name, df in batches.items()]
    )
    qualified_name = concat_ws(".", "table_name", "column_name")
    column_set_counts = (
        with_computed(values_df.distinct(), key=match_key("value"))
        .filter("key != ''")
        .groupBy("key")
        .agg(sort_array(collect_set(qualified_name)).alias("holders"))
        .groupBy("holders")
        .count()
        # A zero-count sentinel row ensures one output row per column even if the tables are empty.
        .union(template.sparkSession.sql("SELECT array(), 0"))
    )

    batch_columns = [
        [table, column] for table, df in batches.items() for column in df.columns
    ]
    in_column = array_contains("holders", qualified_name)
    in_candidate = array_contains("holders", col("candidate"))
    intersection_count = when(in_column & in_candidate, col("count"))
    union_count = when(in_column | in_candidate, col("count"))
    similarity_df = (
        column_set_counts.withColumn("column", explode(lit(batch_columns)))
        .selectExpr("*", "column[0] AS table_name", "column[1] AS column_name")
        .withColumn("candidate", explode(lit(template.columns)))
        .groupBy("table_name", "column_name", "candidate")
        .agg(
            coalesce(F.sum(intersection_count) / F.sum(union_count), lit(0.0)).alias(
                "similarity"
            )
        )
    )
    best_match = min_by("candidate", struct(-col("similarity"), "candidate"))
    return similarity_df.groupBy("table_name", "column_name").agg(
        when(F.max("similarity") > 0, best_match).alias("template_column"),
        F.max("similarity").alias("similarity"),
    )


def column_alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a template column for each column of an external batch, based on value overlap."""
    batch_names = ("legacy_profiles", "late_profiles")
    profiles, *batches = read_tables(spark, data_dir, "profiles", *batch_names)
    batches_by_name = {
        name: drop_columns(df, "row_id") for name, df in zip(batch_names, batches)
    }
    return match_columns_to_template(profiles.select(*PROFILE_COLUMNS), batches_by_name)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct registry IDs and names by snapshot and office, with subtotals and total."""
    registry = read_table(spark, data_dir, "registry")
    return estimate_distinct_counts(
        registry, REGISTRY_LEVELS, approx_ids=PERSON_ID, approx_names="nm_candidato"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Detect placeholder values and other hot keys in the linking columns that could skew a run."""

    def find_hot_keys(table: str) -> DataFrame:
        return find_heavy_hitters(
            read_table(spark, data_dir, table), LINKING_COLUMNS[table], min_share
        )

    hot_key_dfs = run_concurrently(
        spark, *[partial(find_hot_keys, table) for table in LINKING_COLUMNS]
    )
    return union_by_name(*hot_key_dfs).withColumnRenamed("count", "approx_rows")
