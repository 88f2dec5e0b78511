"""Export ambiguous rows as sheets for manual review, and import the reviewed results.

One job exports a sheet and a later job reads it back, so no run blocks on a reviewer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from ballotlink.election import PERSON_ID_DIGITS
from ballotlink.functions.values import first_matching_case, matches, whole_number_text
from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS
from ballotlink.operators.columns import cast_all_to_string, union_by_name
from ballotlink.operators.joins import join, with_membership_flags
from ballotlink.plans.publishing import to_delivery_schema
from ballotlink.plans.registry import persons_of
from ballotlink.plans.terms import PROFILE_SIDE
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables
from ballotlink.sources.text_files import write_csv

REVIEW_SHEET_EXPORT_PATH = "exports/review_sheet"

_VALID_ID_PATTERN = rf"\A[0-9]{{{PERSON_ID_DIGITS}}}\z"


def sheet_of(reviews: DataFrame, label: str) -> DataFrame:
    """Return the rows of the reviewed sheet for a snapshot."""
    return reviews.filter(col("sheet") == label)


def is_duplicate_resolved() -> Column:
    """Return whether ``dup`` marks the row as having no remaining duplicates; false if null."""
    return col("dup").eqNullSafe(1)


def write_review_sheet(
    store: Store,
    df: DataFrame,
    case_column: str,
    label: str,
    export_path: str = REVIEW_SHEET_EXPORT_PATH,
) -> str:
    """Write a CSV review sheet with each case's rows contiguous in one file, at any data size."""
    partitioned = df.repartition(case_column).sortWithinPartitions(case_column, "url")
    return store.export(
        export_path, label, lambda folder: write_csv(partitioned, folder)
    )


def add_review_verdicts(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``dup_text`` and a ``verdict``: ``bad_id``, ``unknown_id``, ``open`` or ``settled``."""
    join_keys = ["sheet", PERSON_ID]
    flagged = with_membership_flags(
        reviews,
        join_keys,
        is_person=persons_of(registry).withColumnRenamed("snapshot_label", "sheet"),
        has_rival=reviews.groupBy(*join_keys).count().filter("count > 1"),
    )
    verdict_cases = {
        "bad_id": ~matches(PERSON_ID, _VALID_ID_PATTERN),
        "unknown_id": ~col("is_person"),
        "open": ~is_duplicate_resolved() | col("has_rival"),
    }
    return flagged.select(
        *reviews.columns,
        whole_number_text("dup").alias("dup_text"),
        first_matching_case(verdict_cases, "settled").alias("verdict"),
    )


def apply_reviews(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Replace each group of duplicate profiles with its rows from the latest sheet containing it.

    Adds ``origin`` and ``status``, which is ``resolved`` if the group has one row left.
    """
    group_keys = ["figure_name", "figure_id", "place"]
    columns = ("row_id", *PROFILE_COLUMNS)
    rows = PROFILE_SIDE.add(
        union_by_name(
            profiles.selectExpr("'profiles' AS origin", *columns),
            reviews.selectExpr("'reviews' AS origin", *columns, "sheet"),
        ),
        "place",
    )
    # Each sheet is a version of the group; the original profiles are the version with a null sheet.
    version = struct("sheet", "count")
    original_version = F.max(when(isnull("sheet"), version))
    selected_versions = (
        rows.groupBy(*group_keys, "sheet")
        .count()
        .groupBy(*group_keys)
        .agg(
            when(original_version["count"] > 1, F.max(version))
            .otherwise(original_version)
            .alias("version")
        )
        .filter(isnotnull("version"))
        .select(*group_keys, "version.*")
    )
    status = when(col("count") == 1, "resolved").otherwise("pending")
    return join(rows, selected_versions, [*group_keys, "sheet"]).select(
        "origin", *columns, status.alias("status")
    )


def review_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the reviewed sheets and partition their rows into settled, open and quarantined."""
    reviews, registry = read_tables(spark, data_dir, "reviews", "registry")
    store = Store(spark, out_dir)
    verdict = col("verdict")
    partition = when(verdict.isin("settled", "open"), verdict).otherwise("quarantine")
    classified = store.save(
        add_review_verdicts(reviews, registry), "returned_reviews", parts=partition
    )
    store.save(
        cast_all_to_string(to_delivery_schema(classified.filter(verdict == "settled"))),
        "settled_reviews",
    )
    return classified.select("row_id", "sheet", PERSON_ID, "url", "dup_text", "verdict")


def merge_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace duplicate profiles with their reviewed rows and save them partitioned by status."""
    merged = apply_reviews(*read_tables(spark, data_dir, "profiles", "reviews"))
    return Store(spark, out_dir).save(merged, "reviewed_profiles", parts=col("status"))
