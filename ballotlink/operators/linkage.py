"""Deterministic record linkage against a reference table on exact, non-null key matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ballotlink.operators.columns import union_by_name
from ballotlink.operators.joins import left_join
from ballotlink.operators.quality import counted
from ballotlink.sources.folders import materialize


def with_unique_match(
    df: DataFrame, reference: DataFrame, keys: Sequence[str], reference_id_col: str
) -> DataFrame:
    """Add ``n_matches``, and ``reference_id_col`` where exactly one reference record matches.

    The reference table is aggregated by key before the join, so the join never fans out.
    """
    unique_id = when(count("*") == 1, F.min(reference_id_col))
    lookup = reference.groupBy(*keys).agg(
        count("*").alias("n_matches"), unique_id.alias(reference_id_col)
    )
    return left_join(df, lookup, keys, null_safe=False).fillna({"n_matches": 0})


def link_in_passes(
    df: DataFrame,
    reference: DataFrame,
    passes: Sequence[Sequence[str]],
    row_id_col: str,
    reference_id_col: str,
) -> tuple[DataFrame, list[int]]:
    """Link records in multiple passes, each matching the remaining records on its own set of keys.

    A row is linked if exactly one unmatched reference record has its key values; that record is then
    excluded from later passes. Returns each row's ``reference_id_col`` and ``match_pass``, both null
    if it is never linked, and the number of rows linked in each pass.
    """
    # Union both sides so a single aggregation finds the links and excludes the linked records.
    unmatched = materialize(union_by_name(df, reference))
    is_input_row = col(row_id_col).isNotNull()
    is_linked = col("_link").isNotNull()
    results, linked_counts = [], []
    for pass_number, keys in enumerate(passes, start=1):
        is_unique_match = (count(reference_id_col) == 1) & (count(row_id_col) > 0)
        links = unmatched.groupBy(*keys).agg(
            when(is_unique_match, F.min(reference_id_col)).alias("_link")
        )
        joined = left_join(unmatched, links.filter(is_linked), keys, null_safe=False)
        joined, counts = counted(joined, {"linked": is_input_row & is_linked})
        pass_result = materialize(joined)
        linked_counts.append(counts.get["linked"])
        results.append(
            pass_result.filter(is_input_row & is_linked).select(
                row_id_col,
                col("_link").alias(reference_id_col),
                lit(pass_number).alias("match_pass"),
            )
        )
        unmatched = pass_result.filter(~is_linked).drop("_link")
    return (
        union_by_name(*results, unmatched.filter(is_input_row).select(row_id_col)),
        linked_counts,
    )
