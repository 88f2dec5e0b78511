"""Deduplication policies for rows that share a key. They differ on groups of 1, 2 and 3 rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from ballotlink.errors import JobError
from ballotlink.functions.values import null_as_false
from ballotlink.operators.groups import with_group_size
from ballotlink.sources.folders import materialize

DEDUP_POLICIES = ("drop_all", "keep_first", "all_but_last", "prune_pairs", "prune_all")


class Split(NamedTuple):
    """Two DataFrames that together contain every input row exactly once."""

    kept: DataFrame
    removed: DataFrame


def split_by_condition(df: DataFrame, condition: Column) -> Split:
    """Split rows into those where the condition is true and those where it is false or null."""
    return Split(df.filter(condition), df.filter(~null_as_false(condition)))


def drop_all_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows with a unique key. Unlike ``dropDuplicates``, this drops every copy.

    The max of a single-row group is the row itself, so one aggregation both finds and returns it.
    """
    value_aggs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    groups = df.groupBy(*keys).agg(count("*").alias("_rows"), *value_aggs)
    return groups.filter("_rows = 1").select(*df.columns)


def split_duplicates(df: DataFrame, keys: Sequence[str]) -> Split:
    """Split rows into those with a unique key and those with a duplicate key."""
    parts = split_by_condition(with_group_size(df, keys, "_rows"), col("_rows") == 1)
    return Split(*(part.drop("_rows") for part in parts))


def with_duplicate_flags(
    df: DataFrame, keys: Sequence[str], order_col: str, **stats: Column
) -> DataFrame:
    """Add ``dup``, ``seen_earlier``, ``seen_later`` and ``is_duplicate`` by a unique ``order_col``."""
    with_counts = with_group_size(
        df, keys, _first=F.min(order_col), _last=F.max(order_col), **stats
    )
    flags = {
        "seen_earlier": null_as_false(col(order_col) > col("_first")),
        "seen_later": null_as_false(col(order_col) < col("_last")),
        "is_duplicate": col("dup") > 1,
    }
    return with_counts.withColumns(flags).drop("_first", "_last")


def _is_redundant_placeholder(is_placeholder: Column) -> Column:
    return is_placeholder & null_as_false(col("_real") > 0)


def prune_placeholders(
    df: DataFrame, keys: Sequence[str], is_placeholder: Column
) -> DataFrame:
    """Drop placeholders from groups that have a real value; ``dup`` is the size after pruning."""
    with_counts = with_group_size(df, keys, _real=count_if(~is_placeholder))
    n_remaining = when(col("_real") > 0, col("_real")).otherwise(col("dup"))
    return (
        with_counts.filter(~_is_redundant_placeholder(is_placeholder))
        .withColumn("dup", n_remaining)
        .drop("_real")
    )


def prune_placeholder_pairs(
    df: DataFrame, keys: Sequence[str], is_placeholder: Column
) -> DataFrame:
    """Drop placeholders in two-row groups with a real value; ``dup`` is the size before pruning."""
    with_counts = with_group_size(df, keys, _real=count_if(~is_placeholder))
    return with_counts.filter(
        ~(_is_redundant_placeholder(is_placeholder) & (col("dup") == 2))
    ).drop("_real")


def with_policy_flags(
    df: DataFrame, keys: Sequence[str], order_col: str, is_placeholder: Column
) -> DataFrame:
    """Add ``dup`` and one flag per policy in ``DEDUP_POLICIES``, true if it would keep the row."""
    flagged = with_duplicate_flags(df, keys, order_col, _real=count_if(~is_placeholder))
    return flagged.select(
        *df.columns,
        "dup",
        (~col("is_duplicate")).alias("drop_all"),
        (~col("seen_earlier")).alias("keep_first"),
        col("seen_later").alias("all_but_last"),
        (~(_is_redundant_placeholder(is_placeholder) & (col("dup") == 2))).alias(
            "prune_pairs"
        ),
        (~_is_redundant_placeholder(is_placeholder)).alias("prune_all"),
    )


def apply_dedup_policies(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_placeholder: Column,
    policies: Sequence[str],
) -> DataFrame:
    """Apply deduplication policies in order, each to the rows kept by the previous one.

    Returns every row, with ``removed_by`` set to the policy that removed it, or null if it is kept.
    """
    unknown = [policy for policy in policies if policy not in DEDUP_POLICIES]
    if unknown:
        raise JobError(
            f"unknown duplicate policies {unknown}; choose from {list(DEDUP_POLICIES)}"
        )
    marked = df.withColumn("removed_by", lit(None).cast("string"))
    for n_applied, policy in enumerate(policies):
        remaining, removed = split_by_condition(
            materialize(marked) if n_applied else marked, isnull("removed_by")
        )
        flagged = with_policy_flags(remaining, keys, order_col, is_placeholder)
        marked = removed.union(flagged.select(*df.columns, when(~col(policy), policy)))
    return marked
