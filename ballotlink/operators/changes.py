"""Change detection between snapshots of a table that has one row per key."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ballotlink.functions.values import all_matching_cases


def join_before_after(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, returning one row per non-null key.

    ``columns`` are packed into the structs ``before`` and ``after``, each null if the key is missing
    from that snapshot. Other columns are passed through.
    """

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, struct(*columns)).drop(*columns)

    return pack_columns(old, "before").join(pack_columns(new, "after"), key, "full")


def join_consecutive_snapshots(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    label_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Compute :func:`join_before_after` for all consecutive pairs of ``labels`` in one shuffle.

    ``from_label`` and ``to_label`` identify the snapshots that each row compares.
    """
    label_pairs = lit([list(pair) for pair in pairwise(labels)]).cast(
        "array<array<string>>"
    )
    matching_pairs = F.filter(
        label_pairs, lambda pair: array_contains(pair, col(label_col))
    )
    from_label = get("step", 0)
    to_label = get("step", 1)
    return (
        df.withColumn("step", explode(matching_pairs))
        .groupBy(from_label.alias("from_label"), to_label.alias("to_label"), key)
        .agg(
            F.max(when(col(label_col) == from_label, struct(*columns))).alias("before"),
            F.max(when(col(label_col) == to_label, struct(*columns))).alias("after"),
        )
    )


def classify_change(added: str, removed: str, changed: str) -> Column:
    """Return the change type by comparing ``before`` and ``after``, or null if they are equal."""
    return (
        when(isnull("before"), added)
        .when(isnull("after"), removed)
        .when(col("before") != col("after"), changed)
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the names of the columns that differ between ``before`` and ``after``."""
    return all_matching_cases(
        {name: expr(f"NOT before.{name} <=> after.{name}") for name in columns}
    )


def apply_scd2_snapshot(
    open_versions: DataFrame,
    snapshot: DataFrame,
    key: str,
    columns: Sequence[str],
    label: str,
) -> DataFrame:
    """Apply a snapshot to the open versions of an SCD Type 2 history table.

    Returns the newly closed versions, with ``valid_to`` set to ``label``, and the versions that are
    open afterwards. Unchanged keys keep their ``valid_from``.
    """
    compared = join_before_after(
        open_versions.select(key, "valid_from", *columns),
        snapshot.select(key, *columns),
        key,
        columns,
    )
    is_unchanged = col("before").eqNullSafe(col("after"))
    closed_version = struct(
        "valid_from",
        lit(label).alias("valid_to"),
        when(~is_unchanged, col("before")).alias("row"),
    )
    current_version = struct(
        when(is_unchanged, col("valid_from")).otherwise(label).alias("valid_from"),
        lit(None).cast("string").alias("valid_to"),
        col("after").alias("row"),
    )
    return (
        compared.select(key, inline(array(closed_version, current_version)))
        .filter(isnotnull("row"))
        .select(key, "valid_from", "valid_to", "row.*")
    )
