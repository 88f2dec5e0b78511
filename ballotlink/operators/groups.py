"""Skew-resistant group statistics and ranking.

A window partitioned by the key would send a whole group to one task. These operators aggregate
instead, which reduces a hot key before the shuffle, and join the aggregates back where needed.
Null keys form a group like any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from ballotlink.operators.columns import conform_to_template, alias_columns
from ballotlink.operators.joins import left_join
from ballotlink.session import get_shuffle_partitions
from ballotlink.sources.folders import materialize


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], **stats: Column
) -> DataFrame:
    """Add aggregates of each row's group."""
    return left_join(rows, rows.groupBy(*keys).agg(*alias_columns(stats)), keys)


def with_group_size(
    rows: DataFrame, keys: Sequence[str], size: str = "dup", **stats: Column
) -> DataFrame:
    """Add the size of each row's group, plus ``stats``, which are null for single-row groups.

    Only duplicate keys are joined back, and they are usually a small fraction of the table.
    """
    group_stats = rows.groupBy(*keys).agg(count("*").alias(size), *alias_columns(stats))
    joined = left_join(rows, group_stats.filter(col(size) > 1), keys)
    return joined.withColumn(size, coalesce(size, lit(1)))


def _keep_one_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_picked")
    )
    return conform_to_template(selected.select(*keys, "_picked.*"), rows.columns)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row of each group, ordered by ``order_cols`` with nulls first."""
    return _keep_one_per_group(rows, keys, order_cols, min_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row of each group, ordered by ``order_cols`` with nulls first."""
    return _keep_one_per_group(rows, keys, order_cols, max_by)


def with_rank(
    rows: DataFrame, keys: Sequence[str], order_col: str, band: Column
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, ordered by the unique ``order_col``.

    ``band`` is an order-preserving bucketing of ``order_col``. Rows are numbered within their band
    and offset by the sizes of the preceding bands, so a task sorts one band, not a whole group.
    """
    banded = rows.withColumn("_band", band)
    preceding_bands = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        banded.groupBy(*keys, "_band")
        .count()
        .select(*keys, "_band", F.sum("count").over(preceding_bands).alias("_shift"))
        .filter("_shift IS NOT NULL")
    )
    rank_in_band = row_number().over(
        Window.partitionBy(*keys, "_band").orderBy(order_col)
    )
    return (
        left_join(banded, offsets, [*keys, "_band"])
        .withColumn("rank", rank_in_band + coalesce("_shift", lit(0)))
        .drop("_band", "_shift")
    )


def with_global_row_number(
    rows: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_cols``, which must be unique together.

    Each task numbers one range partition, and only the partition sizes are combined. The partitions
    are materialized first, because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order_cols
    )
    columns = struct("*"), struct(*order_cols), spark_partition_id()
    materialized = materialize(
        partitioned.select(*columns).toDF("row", "order", "range")
    )
    ranked = with_rank(materialized, [], "order", col("range"))
    return ranked.select("row.*", col("rank").alias(output_col))
