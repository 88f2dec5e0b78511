"""Tests for the three-stage delivery cycle: release rows, persisted outputs, and resuming after a failure."""

import csv
import shutil
from pathlib import Path

import pytest

from ballotlink.errors import JobError, MissingInputError
from ballotlink.layouts import DELIVERY_COLUMNS, PERSON_ID, TABLE_SCHEMAS
from ballotlink.plans import cycle, incremental, publishing, recovery
from ballotlink.plans.cycle import delivery_cycle
from ballotlink.sources.store import Store
from tests.support import (
    STATEMENTS,
    assert_rows_equal,
    connect_duckdb,
    read_table_rows,
    run_reference_sql,
    write_tables,
)

JOBS = {
    "0905": "initial_delivery",
    "1209": "incremental_delivery",
    "1309": "recovery_delivery",
}


def compute_expected_cycle(data_dir):
    """Run each job's reference SQL in sequence and return the release rows and final unmatched records."""
    db = connect_duckdb(data_dir)
    columns = ", ".join(DELIVERY_COLUMNS)
    releases = []
    db.execute(f"CREATE TABLE all_batches AS {STATEMENTS.render('conform_batches')}")
    for label, job in JOBS.items():
        db.execute(f"CREATE TABLE release_{label} AS {STATEMENTS.render(job)}")
        releases += db.execute(
            f"SELECT '{label}', {columns} FROM release_{label}"
        ).fetchall()
        unmatched_by_table = {
            name: db.execute(STATEMENTS.render(name)).fetchall()
            for name in ("unmatched_profiles", "registry_remaining")
        }
        db.execute(
            f"""CREATE OR REPLACE VIEW delivered AS SELECT 0 row_id, {columns} FROM release_{label};
            CREATE OR REPLACE VIEW profiles AS
            SELECT row_number() OVER (ORDER BY source_rank, source_id, record_no) AS row_id, *
            FROM all_batches"""
        )
    return releases, unmatched_by_table


def compute_expected_errata(old_data_dir, new_data_dir):
    """Return the inserts, updates and deletes between the expected releases of two data directories."""
    old_rows, new_rows = (
        {(row[0], row[-1]): row[1:-1] for row in compute_expected_cycle(data_dir)[0]}
        for data_dir in (old_data_dir, new_data_dir)
    )
    changes = {
        key: "update" if key in old_rows else "insert"
        for key, _ in new_rows.items() - old_rows.items()
    }
    changes |= dict.fromkeys(old_rows.keys() - new_rows.keys(), "delete")
    return [
        (*key, change_type, *(new_rows.get(key) or old_rows[key]))
        for key, change_type in changes.items()
    ]


def read_all_tables(data_dir):
    return {name: read_table_rows(data_dir, name) for name in TABLE_SCHEMAS}


def get_stale_releases(store, data_dir):
    stale_df = cycle.release_status(store.spark, data_dir, store.root.path).filter(
        "status = 'stale'"
    )
    return dict(stale_df.select("release_label", "changed_inputs").collect())


@pytest.fixture(scope="module")
def finished(spark, small_data, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("cycle")))
    delivery_cycle(spark, small_data, store.root.path)
    return store


def test_initial_stage_writes_intermediate_tables_and_reports(small_data, finished):
    def count_rows(table):
        return finished.load(table, "0905").count()

    assert_rows_equal(
        finished.load("stacked_profiles", "0905"),
        run_reference_sql("conform_batches", small_data),
    )
    assert_rows_equal(
        finished.load("registry_gaps", "0905"),
        run_reference_sql("initial_coverage_gaps", small_data),
    )
    n_unquarantined = len(run_reference_sql("unquarantined_rows", small_data))
    assert (
        count_rows("quarantined_profiles")
        == count_rows("stacked_profiles") - n_unquarantined
    )
    assert count_rows("linked_profiles") == len(
        {p[:3] for p in run_reference_sql("initial_pairs", small_data)}
    )
    totals = finished.load("reports/office_totals", "0905").filter("is_total").first()
    assert totals.n_rows == totals.n_ids == count_rows("delivery")
    assert count_rows("reports/missing_values") == 10
    assert finished.labels(publishing.JSON_EXPORT) == ["0905"]


@pytest.mark.parametrize(
    ("label", "separator"), [("0905", ","), ("1209", ";"), ("1309", ",")]
)
def test_audit_and_export_agree_with_the_release(finished, label, separator):
    release_rows = publishing.load_release(finished, label).collect()
    audit_counts = dict(
        finished.load(cycle.AUDIT_TABLE, label).select("item", "n_rows").collect()
    )
    assert audit_counts["delivery"] == len(release_rows)
    exported_rows = []
    for csv_path in Path(
        finished.folder(publishing.CSV_EXPORTS[separator], label)
    ).glob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file, delimiter=separator)
        assert header == list(DELIVERY_COLUMNS)
        exported_rows += rows
    assert_rows_equal(
        exported_rows, [["NA" if v is None else v for v in row] for row in release_rows]
    )


@pytest.mark.parametrize(
    ("table", "lost", "stale"),
    [
        ("delivered", {}, {}),
        ("reviews", {"sheet": "1309"}, {"1309": ["reviews/1309"]}),
        ("corrections", {}, {"1209": ["corrections"], "1309": ["delivery/1209"]}),
        (
            "registry",
            {"snapshot_label": "0309"},
            {
                "0905": ["registry/0309"],
                "1209": ["delivery/0905"],
                "1309": ["delivery/0905", "delivery/1209"],
            },
        ),
    ],
)
def test_deleted_input_row_marks_only_dependent_releases_stale(
    small_data, finished, tmp_path, table, lost, stale
):
    tables = {name: rows[::-1] for name, rows in read_all_tables(small_data).items()}
    tables[table].remove(
        next(row for row in tables[table] if lost.items() <= row.items())
    )
    assert get_stale_releases(finished, write_tables(tmp_path, tables)) == stale


def test_interrupted_rerun_of_completed_stage_is_fully_recomputed(
    spark, small_data, finished, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    tables = read_all_tables(small_data)
    removed_id = publishing.load_release(finished, "1209").first()[PERSON_ID]
    tables["registry"] = [
        row for row in tables["registry"] if row[PERSON_ID] != removed_id
    ]
    data_dir = write_tables(tmp_path, tables)
    store = Store(spark, str(shutil.copytree(finished.root.path, tmp_path / "out")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "publish_csv", raise_interrupted)
        delivery_cycle(spark, data_dir, store.root.path, stage="incremental")
    with pytest.raises(MissingInputError, match="release 1209 is not finished"):
        delivery_cycle(spark, data_dir, store.root.path, stage="recovery")

    n_rows = (
        delivery_cycle(spark, data_dir, store.root.path)
        .filter("release_label = 1209")
        .count()
    )
    assert n_rows == publishing.load_release(finished, "1209").count() - 1
    test_audit_and_export_agree_with_the_release(store, "1209", ";")


def test_new_snapshot_adds_recovery_release_without_modifying_delivered_rows(
    spark, small_data, finished, tmp_path
):
    tables = read_all_tables(small_data)
    latest_rows = [row for row in tables["registry"] if row["snapshot_label"] == "1309"]
    removed_id = publishing.load_release(finished, "1309").first()[PERSON_ID]
    label_override = {"snapshot_label": "1409"}
    tables["registry"] += [
        row | label_override for row in latest_rows if row[PERSON_ID] != removed_id
    ]
    out_dir = str(shutil.copytree(finished.root.path, tmp_path / "out"))
    snapshots = ["0309", "1209", "1309", "1409"]
    releases_df = delivery_cycle(
        spark, write_tables(tmp_path, tables), out_dir, snapshots=snapshots
    )
    old_rows, new_rows = (
        {r[1:] for r in releases_df.collect() if r.release_label == label}
        for label in snapshots[2:]
    )
    assert [row[-1] for row in old_rows - new_rows] == [removed_id]


def test_missing_inputs_and_unknown_stages_raise_descriptive_errors(
    spark, small_data, tmp_path, out_dir
):
    with pytest.raises(MissingInputError, match="no snapshot 309"):
        delivery_cycle(spark, small_data, out_dir, snapshots=["309"])
    with pytest.raises(MissingInputError, match="input table profiles"):
        delivery_cycle(spark, str(tmp_path), out_dir)
    with pytest.raises(JobError, match="initial, incremental, recovery"):
        delivery_cycle(spark, str(tmp_path), out_dir, stage="final")
