"""Reconcile the returned copies of a review sheet against the version that was sent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, isnull

from ballotlink.election import LATEST_SNAPSHOT, SECOND_SNAPSHOT
from ballotlink.errors import JobError
from ballotlink.layouts import (
    BACKLOG_COLUMNS,
    CANDIDACY_COLUMNS,
    PERSON_ID,
    SOURCE_COLUMNS,
)
from ballotlink.operators.columns import explode_records, union_by_name
from ballotlink.operators.groups import keep_first
from ballotlink.operators.merging import CHANGE_TYPES, MERGE_OUTCOMES, three_way_merge
from ballotlink.operators.quality import counted, build_value_conditions
from ballotlink.plans.incremental import WORKLIST_TABLE, incremental_worklist
from ballotlink.plans.reviews import sheet_of
from ballotlink.session import run_concurrently
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table
from ballotlink.sources.text_files import write_csv

LINES_TABLE = "reconciled_lines"
UNIDENTIFIED_TABLE = "returned_without_id"
MERGED_EXPORT = "exports/merged_sheet"
CONFLICT_EXPORT = "exports/sheet_conflicts"

# Each sheet line represents one page proposed for one person.
LINE_KEY = (PERSON_ID, "url")


def _deduplicate_lines(sheet: DataFrame) -> DataFrame:
    order_cols = ["row_id"] if "row_id" in sheet.columns else SOURCE_COLUMNS
    df = sheet.filter(isnotnull(PERSON_ID)).select(
        *order_cols, *LINE_KEY, *CANDIDACY_COLUMNS
    )
    return keep_first(df, LINE_KEY, order_cols)


def _explode_conflict_versions(
    conflicts_df: DataFrame, copy_names: Sequence[str]
) -> DataFrame:
    """Explode each conflicting line into one row for the sent version and one per returned copy."""
    versions = [{"copy": "sent", "change": None, "cells": col("sent")}] + [
        {"copy": name, "change": col(f"change_{name}"), "cells": col(f"version_{name}")}
        for name in copy_names
    ]
    disputed = array_join("disputed", " ").alias("disputed")
    exploded_df = conflicts_df.select(*LINE_KEY, disputed, explode_records(versions))
    return exploded_df.select(*LINE_KEY, "copy", "change", "disputed", "cells.*")


def reconcile_sheets(
    store: Store, sent_df: DataFrame, copies: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Merge the copies of a sheet and save all outputs; see :func:`three_way_merge`.

    Duplicate lines within a sheet are resolved by keeping the first row. If a copy has no lines
    for a person, that person is treated as unreviewed and their lines do not count as deleted.
    """
    deduped_copies = {name: _deduplicate_lines(df) for name, df in copies.items()}
    lines_df = three_way_merge(
        _deduplicate_lines(sent_df),
        deduped_copies,
        LINE_KEY,
        CANDIDACY_COLUMNS,
        [PERSON_ID],
    )
    change_conditions = {
        f"{name}_{c}": col(f"change_{name}") == c
        for name in copies
        for c in CHANGE_TYPES
    }
    lines_df, metrics = counted(
        lines_df, change_conditions | build_value_conditions("outcome", MERGE_OUTCOMES)
    )
    lines_df = store.save(lines_df, LINES_TABLE, label, parts=col("outcome"))

    merged_df = (
        lines_df.filter("outcome = 'merged'")
        .select(*BACKLOG_COLUMNS, PERSON_ID)
        .orderBy(*LINE_KEY)
    )
    conflicts_df = _explode_conflict_versions(
        lines_df.filter("outcome = 'conflict'"), list(copies)
    )
    missing_id_df = union_by_name(*copies.values()).filter(isnull(PERSON_ID))
    run_concurrently(
        store.spark,
        lambda: store.export(
            MERGED_EXPORT, label, lambda path: write_csv(merged_df, path)
        ),
        lambda: store.export(
            CONFLICT_EXPORT, label, lambda path: write_csv(conflicts_df, path)
        ),
        lambda: store.save(missing_id_df, UNIDENTIFIED_TABLE, label),
    )
    summary = {
        "copies": {
            name: {c: metrics.get[f"{name}_{c}"] for c in CHANGE_TYPES}
            for name in copies
        },
        "outcomes": {outcome: metrics.get[outcome] for outcome in MERGE_OUTCOMES},
    }
    store.report("reconciliation", summary, label)
    change_cols = [f"change_{name}" for name in copies]
    return lines_df.select(*LINE_KEY, *change_cols, "outcome", *CANDIDACY_COLUMNS)


def reconcile_review_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = SECOND_SNAPSHOT,
    copies: Sequence[str] = (SECOND_SNAPSHOT, LATEST_SNAPSHOT),
) -> DataFrame:
    """Merge the returned copies of a review sheet and export reviewer conflicts separately.

    ``copies`` names sheets in the ``reviews`` table. They are compared with the snapshot's worklist
    as saved when it was sent, even if the inputs have changed since. The worklist is generated
    only if it is missing from the output directory.
    """
    if not copies or not all(name.replace("_", "").isalnum() for name in copies):
        raise JobError(
            f"name one or more copies, in letters and digits; got {list(copies)}"
        )
    store = Store(spark, out_dir)
    reviews = read_table(spark, data_dir, "reviews")
    if not store.has(WORKLIST_TABLE, snapshot):
        incremental_worklist(spark, data_dir, store.root.path, snapshot=snapshot)
    returned_sheets = {name: sheet_of(reviews, name) for name in copies}
    return store.transact(
        lambda txn: reconcile_sheets(
            txn, txn.load(WORKLIST_TABLE, snapshot), returned_sheets, snapshot
        )
    )
