"""Rollups and sketches that summarise a large table without shuffling its raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from ballotlink.functions.values import first_matching_case
from ballotlink.operators.columns import alias_columns, quoted, union_by_name
from ballotlink.operators.quality import row_count_subquery

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Per-partition sketches are merged in two stages: into this many buckets, then across buckets.
MERGE_BUCKETS = 64


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_bucket", spark_partition_id() % MERGE_BUCKETS)


def rollup_levels(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate over named grouping sets in one pass; ``level`` names each row's grouping set."""
    columns = list(dict.fromkeys(name for level in levels.values() for name in level))
    # A grouping ID has one bit set for each column that the grouping set excludes.
    column_bits = {
        name: 1 << position for position, name in enumerate(reversed(columns))
    }
    grouping_ids = {
        name: sum(column_bits.values()) - sum(map(column_bits.get, level))
        for name, level in levels.items()
    }
    level_name = first_matching_case(
        {
            name: F.grouping_id() == grouping_id
            for name, grouping_id in grouping_ids.items()
        }
    )
    grouped = rows.groupingSets([list(level) for level in levels.values()], *columns)
    return grouped.agg(level_name.alias("level"), *alias_columns(measures)).select(
        "level", *columns, *measures
    )


def estimate_distinct_counts(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], **columns: str
) -> DataFrame:
    """Return ``n_rows`` and each column's approximate distinct non-null count at every level.

    HyperLogLog sketches are built at the finest grain and merged for the coarser levels.
    """
    group_columns = dict.fromkeys(name for level in levels.values() for name in level)
    # HLL sketches ignore empty strings, so hash the values first.
    sketches = {
        name: hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)
        for name, column in columns.items()
    }
    grouped = _with_merge_bucket(rows).groupBy("_bucket", *group_columns)
    sketches_df = grouped.agg(F.count("*").alias("n_rows"), *alias_columns(sketches))
    estimates = {name: hll_sketch_estimate(hll_union_agg(name)) for name in columns}
    return rollup_levels(sketches_df, levels, n_rows=F.sum("n_rows"), **estimates)


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``count`` for strings in ``min_share`` or more of rows.

    A global heavy hitter is also a heavy hitter in at least one merge bucket, so it must appear in
    that bucket's top ``2 / min_share`` sketch. A second pass counts only those candidates and null.
    """
    top_k = math.ceil(2 / min_share)
    sketches = {
        name: expr(f"approx_top_k({quoted(name)}, {top_k}, {20 * top_k})")
        for name in columns
    }
    buckets = _with_merge_bucket(rows).groupBy("_bucket")
    buckets = buckets.agg(
        (F.count("*") / top_k).alias("_least"), *alias_columns(sketches)
    ).collect()
    candidates = [
        {
            value
            for bucket in buckets
            for value, count in bucket[name]
            if count >= bucket["_least"]
        }
        for name in columns
    ]
    candidate_dfs = [
        rows.filter(col(name).isin(values) | isnull(name)).select(
            lit(name).alias("column_name"), col(name).alias("value")
        )
        for name, values in zip(columns, candidates)
    ]
    counts = union_by_name(*candidate_dfs).groupBy("column_name", "value").count()
    return counts.filter(col("count") / row_count_subquery(rows) >= min_share)
