"""Completeness and data quality reports for a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.functions.keys import match_key
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import PERSON_ID
from ballotlink.operators.columns import explode_records, union_by_name
from ballotlink.operators.joins import join, left_join
from ballotlink.operators.quality import (
    compute_group_totals,
    profile_key,
    count_missing_values,
    preview,
    row_count_subquery,
    total,
)
from ballotlink.operators.summaries import rollup_levels
from ballotlink.plans.registry import SNAPSHOT_PERSON_KEY, is_eligible, persons_of
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE
from ballotlink.sources.tables import read_table, read_tables

# Columns that the client expects to be populated.
REQUIRED_COLUMNS = (
    "figure_name",
    "nome_urna",
    "figure_id",
    "district_id",
    "district_name",
    "office_title",
    "party_id",
    "party",
    "ocd_id",
    "url",
)

# Tables that should have one row per person, mapped to the columns that scope that uniqueness.
KEYED_TABLES = {
    "registry": ("snapshot_label",),
    "reviews": ("sheet",),
    "delivered": (),
    "corrections": (),
}

COVERAGE_LEVELS = {
    "place_office": ("place", "office"),
    "place": ("place",),
    "office": ("office",),
    "party": ("nm_partido",),
    "total": (),
}

OFFICE_LEVELS = {
    "court_office": ("snapshot_label", "office", "ds_cargo"),
    "office": ("snapshot_label", "office"),
    "total": ("snapshot_label",),
}

# Fields checked for drift, mapped to the derived column compared for each.
DRIFT_COMPARISON_FIELDS = {
    "name": "name",
    "ballot_name": "ballot_name",
    "number": "number",
    "party": "party_name",
    "place": "place",
    "office": "office",
}


def count_by_office(delivery: DataFrame) -> DataFrame:
    """Count IDs and rows per office, with a grand total row."""
    return compute_group_totals(delivery, "office_title", PERSON_ID)


def count_missing_required_values(delivery: DataFrame) -> DataFrame:
    """Count null and blank values in each of the ``REQUIRED_COLUMNS``."""
    return count_missing_values(delivery, REQUIRED_COLUMNS)


def office_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered rows and IDs per office, with a grand total row."""
    return count_by_office(read_table(spark, data_dir, "delivered"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column of the delivery."""
    return count_missing_required_values(read_table(spark, data_dir, "delivered"))


def delivery_preview(spark: SparkSession, data_dir: str, *, size: int = 6) -> DataFrame:
    """Return a deterministic preview of the delivery's first rows for manual inspection."""
    return preview(read_table(spark, data_dir, "delivered"), "row_id", size)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of each table in ``KEYED_TABLES`` and whether its person ID is unique."""
    reports = []
    for (table_name, group_columns), df in zip(
        KEYED_TABLES.items(), read_tables(spark, data_dir, *KEYED_TABLES)
    ):
        label_columns = lit(table_name).alias("table_name"), coalesce(
            *group_columns, lit("all")
        ).alias("label")
        reports.append(
            profile_key(df, PERSON_ID, group_columns)
            .select(*label_columns, "*")
            .drop(*group_columns)
        )
    return union_by_name(*reports)


def registry_office_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's persons per office, giving the expected counts for a delivery.

    Counts are rolled up by the court's office name, by the delivery's office name, and in total.
    """
    persons = REGISTRY_SIDE.add(
        persons_of(read_table(spark, data_dir, "registry")), "office"
    )
    return rollup_levels(persons, OFFICE_LEVELS, persons=count("*"))


def delivery_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery with each snapshot: retained and withdrawn rows, missing persons."""
    delivered, registry = read_tables(spark, data_dir, "delivered", "registry")
    # Flag IDs instead of filtering them, so a snapshot with no persons still gets an output row.
    is_person = isnotnull(PERSON_ID) & (count_if(is_eligible()) == 1)
    registry_ids = registry.groupBy(*SNAPSHOT_PERSON_KEY).agg(
        is_person.alias("is_person")
    )
    retained_count = when(col("is_person"), col("count"))
    snapshot_totals = (
        left_join(registry_ids, delivered.groupBy(PERSON_ID).count(), [PERSON_ID])
        .groupBy("snapshot_label")
        .agg(
            count_if("is_person").alias("persons"),
            total(retained_count).alias("retained_rows"),
            count(retained_count).alias("covered_persons"),
        )
    )
    return snapshot_totals.select(
        "snapshot_label",
        "persons",
        "retained_rows",
        (row_count_subquery(delivered) - col("retained_rows")).alias("withdrawn_rows"),
        "covered_persons",
        (col("persons") - col("covered_persons")).alias("missing_persons"),
    )


def coverage_rollup(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Report the share of persons delivered with a non-placeholder URL by state, office, party."""
    registry, delivered = read_tables(spark, data_dir, "registry", "delivered")
    page_flags = delivered.groupBy(PERSON_ID).agg(
        F.max(~is_placeholder("url")).alias("has_page")
    )
    persons = REGISTRY_SIDE.add(persons_of(registry, snapshot), "place", "office")
    coverage = rollup_levels(
        left_join(persons, page_flags, [PERSON_ID]),
        COVERAGE_LEVELS,
        persons=count("*"),
        covered=count("has_page"),
        with_page=count_if("has_page"),
    )
    return coverage.withColumn("page_share", col("with_page") / col("persons"))


def delivery_field_drift(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """List delivered values that differ from the registry, flagging spelling-only differences."""
    delivered, registry = read_tables(spark, data_dir, "delivered", "registry")
    compared_columns = DRIFT_COMPARISON_FIELDS.values()
    joined = join(
        PROFILE_SIDE.select(delivered, "row_id", PERSON_ID, *compared_columns),
        REGISTRY_SIDE.select(
            persons_of(registry, snapshot), PERSON_ID, *compared_columns
        ),
        [PERSON_ID],
    )
    unpivoted_fields = explode_records(
        {
            "field": field,
            "delivered_value": col(f"{column}_x"),
            "registry_value": col(f"{column}_y"),
        }
        for field, column in DRIFT_COMPARISON_FIELDS.items()
    )
    drift_cases = {
        "missing": isnull("delivered_value") | isnull("registry_value"),
        "spelling": match_key("delivered_value") == match_key("registry_value"),
    }
    return (
        joined.select("row_id", unpivoted_fields)
        .filter("NOT delivered_value <=> registry_value")
        .withColumn("kind", first_matching_case(drift_cases, "different"))
    )
