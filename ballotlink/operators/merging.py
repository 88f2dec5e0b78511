"""Three-way merge of independently edited copies of a table against their common base version."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from ballotlink.functions.values import all_matching_cases, first_matching_case
from ballotlink.operators.columns import alias_columns, union_by_name
from ballotlink.operators.joins import with_membership_flags

CHANGE_TYPES = ("kept", "edited", "deleted", "added", "absent")
MERGE_OUTCOMES = ("merged", "dropped", "conflict")


def _classify_version_change(version: Column, covers_case: Column) -> Column:
    in_base = isnotnull("sent")
    conditions = {
        "added": version.isNotNull() & ~in_base,
        "edited": version != col("sent"),
        "kept": version.isNotNull(),
        "deleted": in_base & covers_case,
    }
    return first_matching_case(conditions, "absent")


def _distinct_edited_values(versions: Sequence[Column], column: str) -> Column:
    """Return a cell's distinct added or edited values, wrapped in structs to preserve nulls."""
    edits = [
        when(
            version.isNotNull()
            & (isnull("sent") | ~version[column].eqNullSafe(col("sent")[column])),
            struct(version[column].alias("value")),
        )
        for version in versions
    ]
    return array_compact(array_distinct(array(*edits)))


def three_way_merge(
    base: DataFrame,
    copies: Mapping[str, DataFrame],
    key: Sequence[str],
    columns: Sequence[str],
    case_keys: Sequence[str],
) -> DataFrame:
    """Merge edited copies against ``base``, returning one row per ``key`` found in any input.

    Keys must be unique within each input. Each row has the base values in the struct ``sent`` and,
    per copy, its values in ``version_<name>`` and one of ``CHANGE_TYPES`` in ``change_<name>``.
    ``case_keys`` is the subset of ``key`` that identifies a case. A copy covers only the cases in
    which it has a row: a base row it lacks is ``deleted`` in those cases and ``absent`` in others.

    Merging is per cell, so two copies may edit different columns of the same row. The ``outcome``
    is ``conflict`` if copies set a cell to different values (``disputed`` lists those columns), or
    if one deletes a row that another contains. Otherwise a deleted row is ``dropped``, and any other
    is ``merged``, with the result in ``columns``. Keys and cells use null-safe equality.
    """

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, struct(*columns).alias(name))

    inputs = {"sent": base} | {f"version_{name}": df for name, df in copies.items()}
    unioned = union_by_name(*[pack_columns(df, name) for name, df in inputs.items()])
    versions_by_key = unioned.groupBy(*key).agg(
        *[F.max(name).alias(name) for name in inputs]
    )
    coverage_lookups = {f"covers_{name}": df for name, df in copies.items()}
    versions_by_key = with_membership_flags(
        versions_by_key, case_keys, **coverage_lookups
    )

    versions = [col(f"version_{name}") for name in copies]
    changes = {
        f"change_{name}": _classify_version_change(version, col(f"covers_{name}"))
        for name, version in zip(copies, versions)
    }
    edits = struct(
        *alias_columns(
            {column: _distinct_edited_values(versions, column) for column in columns}
        )
    )
    conflicting_cols = all_matching_cases(
        {column: size(col("edits")[column]) > 1 for column in columns}
    )
    is_deleted = reduce(or_, [col(change) == "deleted" for change in changes])
    outcomes = {
        "conflict": (size("disputed") > 0)
        | (is_deleted & coalesce(*versions).isNotNull()),
        "dropped": is_deleted,
    }

    def merge_column(column: str) -> Column:
        edit = get(col("edits")[column], 0)
        value = when(edit.isNull(), col("sent")[column]).otherwise(edit["value"])
        return when(col("outcome") == "merged", value).alias(column)

    return (
        versions_by_key.withColumns(changes | {"edits": edits})
        .withColumn("disputed", conflicting_cols)
        .withColumn("outcome", first_matching_case(outcomes, "merged"))
        .select(
            *key, *changes, "outcome", *map(merge_column, columns), "disputed", *inputs
        )
    )
