"""Data quality metrics and checks used to validate a table before publishing."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from ballotlink.errors import DataQualityError
from ballotlink.functions.text import is_blank
from ballotlink.operators.columns import explode_records, quoted


def counted(
    rows: DataFrame, conditions: Mapping[str, Column] | None = None
) -> tuple[DataFrame, Observation]:
    """Observe the total and per-condition row counts while the returned DataFrame is written."""
    observation = Observation()
    condition_counts = [
        count_if(condition).alias(name)
        for name, condition in (conditions or {}).items()
    ]
    return (
        rows.observe(observation, count("*").alias("rows"), *condition_counts),
        observation,
    )


def build_value_conditions(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build one equality condition per listed column value, for use with :func:`counted`."""
    return {value: col(column) == value for value in values}


def row_count_subquery(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in another DataFrame's expressions."""
    return rows.agg(count("*")).scalar()


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def count_distinct_with_null(*columns: str) -> Column:
    """Count distinct values, treating null as a value."""
    return count_distinct(struct(*columns))


def profile_key(rows: DataFrame, key: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return row, column and distinct key counts and the max rows per key, per group or overall."""
    return (
        rows.groupBy(*group_by, key)
        .count()
        .groupBy(*group_by)
        .agg(
            total("count").alias("n_rows"),
            lit(len(rows.columns)).alias("n_columns"),
            count("*").alias("n_ids"),
            coalesce(F.max("count"), lit(0)).alias("largest_group"),
        )
        .withColumn("is_unique", col("n_ids") == col("n_rows"))
    )


def compute_group_totals(rows: DataFrame, group_by: str, key: str) -> DataFrame:
    """Count distinct keys and rows per group, and append a ``Total`` row that sums the groups.

    Unlike in a rollup, a key that appears in two groups is counted twice in the total.
    """
    group_counts = profile_key(rows, key, [group_by]).select(
        group_by, lit(False).alias("is_total"), "n_ids", "n_rows"
    )
    return group_counts.union(
        group_counts.agg(lit("Total"), lit(True), total("n_ids"), total("n_rows"))
    )


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and blank values in a single pass, returning one row per column."""
    counts = rows.agg(
        count("*").alias("n_rows"),
        array(*[count_if(isnull(name)) for name in columns]).alias("nulls"),
        array(*[count_if(is_blank(name)) for name in columns]).alias("blanks"),
    )
    column_stats = explode_records(
        {"column_name": name, "n_null": get("nulls", i), "n_blank": get("blanks", i)}
        for i, name in enumerate(columns)
    )
    return counts.select(column_stats, "n_rows")


def preview(rows: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by a unique column, with a 1-based ``position``."""
    sortable_row = struct(col(order_by).alias("order"), struct("*").alias("row"))
    top_rows = (
        rows.orderBy(order_by)
        .limit(limit)
        .agg(sort_array(collect_list(sortable_row)).alias("rows"))
    )
    return top_rows.select(posexplode("rows")).selectExpr(
        "pos + 1 AS position", "col.row.*"
    )


def require_unique(rows: DataFrame, key: str, what: str) -> None:
    """Raise a :class:`DataQualityError` if the key column contains duplicates."""
    n_duplicate_keys = rows.groupBy(key).count().filter("count > 1").count()
    if n_duplicate_keys:
        raise DataQualityError(
            f"{n_duplicate_keys} values of {key} occur more than once in {what}"
        )


def require_same_rows(expected_df: DataFrame, actual_df: DataFrame, what: str) -> None:
    """Raise a :class:`DataQualityError` unless both DataFrames hold the same multiset of rows."""
    columns = [quoted(name) for name in expected_df.columns]
    signed_df = expected_df.selectExpr(*columns, "1 AS _sign").union(
        actual_df.selectExpr(*columns, "-1")
    )
    count_diffs = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("_surplus"))
    n_missing, n_extra = count_diffs.agg(
        total(greatest("_surplus", lit(0))), -total(least("_surplus", lit(0)))
    ).first()
    if n_missing or n_extra:
        raise DataQualityError(
            f"{what} does not read back intact: {n_missing} rows lost, {n_extra} added"
        )


def require_counts_reconcile(
    expected_total: int, subtotals: Mapping[str, int], what: str
) -> None:
    """Raise a :class:`DataQualityError` unless the subtotals sum to the expected total."""
    if sum(subtotals.values()) != expected_total:
        raise DataQualityError(
            f"{dict(subtotals)} do not add up to the {expected_total} rows of {what}"
        )
