"""Tests for review sheet merges against hand-computed results. All people are fictional."""

import csv
from pathlib import Path

from ballotlink.layouts import PERSON_ID
from ballotlink.plans import reconciling
from ballotlink.plans.incremental import WORKLIST_TABLE
from tests.support import assert_rows_equal, table, write_tables

SAME = ("Ana", "PA")
NAME = ("Anna", "PA")
PARTY = ("Ana", None)
# Keyed by (person ID, URL). Each value holds the (name, party) as sent and in each returned copy,
# then each copy's change type, the merge outcome and the merged (name, party).
RECONCILIATION_CASES = {
    ("1", "kept"): (SAME, SAME, SAME, "kept", "kept", "merged", SAME),
    ("1", None): (SAME, NAME, PARTY, "edited", "edited", "merged", ("Anna", None)),
    ("1", "alike"): (SAME, NAME, NAME, "edited", "edited", "merged", NAME),
    ("1", "rival"): (SAME, PARTY, ("Ana", ""), "edited", "edited", "conflict", None),
    ("1", "struck"): (SAME, None, SAME, "deleted", "kept", "conflict", None),
    ("1", "gone"): (SAME, None, None, "deleted", "deleted", "dropped", None),
    ("2", "gone"): (SAME, None, None, "deleted", "absent", "dropped", None),
    ("2", "new"): (None, PARTY, None, "added", "absent", "merged", PARTY),
    ("3", "unseen"): (SAME, None, None, "absent", "absent", "merged", SAME),
    ("4", "twice"): (None, PARTY, PARTY, "added", "added", "merged", PARTY),
    ("4", "rival"): (None, SAME, PARTY, "added", "added", "conflict", None),
}


def make_sheet_rows(version_index, label):
    columns = PERSON_ID, "url", "figure_name", "party_id"
    rows = [
        (*key, *case[version_index])
        for key, case in RECONCILIATION_CASES.items()
        if case[version_index]
    ]
    return [dict(zip(columns, values), sheet=label) for values in rows]


def read_exported_rows(store, name):
    files = Path(store.folder(name, "1209")).glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_three_way_merges_copies_cell_by_cell_against_saved_sheet(
    spark, tmp_path, store, out_dir
):
    store.save(
        table(spark, "delivered", *make_sheet_rows(0, None), {"url": "u"}),
        WORKLIST_TABLE,
        "1209",
    )
    duplicate_row = {
        "sheet": "1209",
        PERSON_ID: "1",
        "url": "kept",
        "figure_name": "Other",
    }
    ignored_rows = [
        duplicate_row,
        {"sheet": "1309", "url": "no id"},
        {"sheet": "1409", PERSON_ID: "3"},
    ]
    reviews = [*make_sheet_rows(1, "1209"), *make_sheet_rows(2, "1309"), *ignored_rows]
    data_dir = write_tables(tmp_path / "data", {"reviews": reviews})
    reconciled_df = reconciling.reconcile_review_sheets(spark, data_dir, out_dir)
    expected = [
        (*key, *case[3:6], *(case[6] or (None, None)))
        for key, case in RECONCILIATION_CASES.items()
    ]
    assert_rows_equal(
        reconciled_df.select(*reconciled_df.columns[:5], "figure_name", "party_id"),
        expected,
    )

    assert len(read_exported_rows(store, reconciling.MERGED_EXPORT)) == 6
    conflicts = read_exported_rows(store, reconciling.CONFLICT_EXPORT)
    edit_conflicts = [
        row for row in conflicts if (row[PERSON_ID], row["url"]) == ("1", "rival")
    ]
    expected_versions = [
        ("sent", "PA", "party_id"),
        ("1209", "NA", "party_id"),
        ("1309", "", "party_id"),
    ]
    assert_rows_equal(
        [(row["copy"], row["party_id"], row["disputed"]) for row in edit_conflicts],
        expected_versions,
    )
    assert len(conflicts) == 3 * 3
    assert_rows_equal(
        store.load(reconciling.UNIDENTIFIED_TABLE, "1209").select("url"), [["no id"]]
    )
    report = store.load_json("reports/reconciliation", "1209")["copies"]
    assert report["1209"] == {
        "kept": 1,
        "edited": 3,
        "deleted": 3,
        "added": 3,
        "absent": 1,
    }
