"""Salted aggregations, lookups and top-k ranking for heavily skewed keys.

Each group is split into salt buckets. A shuffle on the unsalted key only sees one row per bucket,
and the input rows are shuffled by key and salt, regardless of the session's skew join settings.
Null keys form a group like any other. The input is scanned twice, so it should be materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_agg, col, explode, pmod, row_number, xxhash64

from ballotlink.operators.joins import left_join
from ballotlink.session import get_shuffle_partitions

_SALTS_PER_TASK = 8
_MERGE_FAN_IN = 8


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))


def with_group_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    value_col: Column | str,
) -> DataFrame:
    """Add ``output_col``, the ``agg_fn`` (sum, min or max) of ``value_col`` over each row's group.

    A group's salt buckets are partially aggregated within each task before the final merge. The
    size of its salt list is bounded by the task count, regardless of how many rows it has.
    """
    salted_df = _add_salt(df, salt_by)
    partial_df = salted_df.groupBy(key, "_salt").agg(
        agg_fn(value_col).alias(output_col)
    )
    groups_df = partial_df.groupBy(key).agg(
        agg_fn(output_col).alias(output_col), array_agg("_salt").alias("_salts")
    )
    aggregates_df = groups_df.select(key, explode("_salts").alias("_salt"), output_col)
    return left_join(salted_df, aggregates_df, [key, "_salt"]).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per key; unmatched rows get nulls."""
    salted_df = _add_salt(df, salt_by)
    salted_lookup_df = left_join(
        salted_df.select(*join_keys, "_salt").distinct(), lookup_df, join_keys
    )
    return left_join(salted_df, salted_lookup_df, [*join_keys, "_salt"]).drop("_salt")


def top_k_per_group(
    df: DataFrame, key: str, salt_by: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, with a 1-based ``rank`` column.

    Each salt bucket keeps its own top ``k``, and buckets are merged a few at a time. The task that
    computes a group's final ranking therefore reads only a small multiple of ``k`` of its rows,
    regardless of the task count.
    """
    n_buckets = get_shuffle_partitions(df.sparkSession)
    rank = row_number().over(Window.partitionBy(key, "_cell").orderBy(*order_by))
    df = df.withColumn("_cell", pmod(xxhash64(salt_by), n_buckets))
    while True:
        df = df.withColumn("rank", rank).filter(col("rank") <= k)
        if n_buckets == 1:
            return df.drop("_cell")
        n_buckets = -(-n_buckets // _MERGE_FAN_IN)
        df = df.withColumn("_cell", col("_cell") % n_buckets)
