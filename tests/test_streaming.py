"""Tests for streaming jobs, restarted after each input batch. All rows are synthetic."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ballotlink.layouts import PERSON_ID, TABLE_SCHEMAS, build_schema
from ballotlink.sources.store import Store
from ballotlink.streaming import collection, upkeep
from ballotlink.streaming.runtime import (
    KeyedTable,
    land_files,
    read_appended_table,
    await_queries,
    read_file_stream,
    read_table_stream,
)
from tests.support import make_arrow_table, assert_rows_equal, make_df, table

NOON = datetime(2026, 9, 1, 12)


class WatchedFolder:
    """A directory used as the streaming file source for one input table."""

    def __init__(self, spark, tmp_path, name):
        self.name, self.folder = name, tmp_path / name
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), name)

    def land(self, *rows):
        file = self.folder / f"{len(os.listdir(self.folder))}.parquet"
        pq.write_table(make_arrow_table(self.name, rows), file)


@pytest.fixture(autouse=True)
def state_in_two_partitions(configured):
    configured({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def profiles(spark, tmp_path):
    return WatchedFolder(spark, tmp_path, "profiles")


def make_registry_row(label, person_id, status="APTO", **overrides):
    row = {"ds_cargo": "SENADOR", "ds_situacao_candidatura": status, **overrides}
    return row | {"snapshot_label": label, PERSON_ID: person_id}


def test_each_file_is_ingested_once_regardless_of_age(spark, tmp_path, store):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    csv_text = "figure_name;figure_id;url\nVEL;007;u\ncut\n"
    for name in ("é a.csv", "ZZ.csv", "old.csv"):
        (landing_dir / name).write_text(csv_text)
        if name == "old.csv":
            os.utime(landing_dir / name, (0, 86400))
        await_queries(
            collection.start_file_intake(
                read_file_stream(spark, str(landing_dir)), store
            )
        )
    lines_df = collection.read_intake_lines(store).select(
        "file_name", "record_no", "figure_id"
    )
    assert_rows_equal(lines_df, [("é a.csv", 1, "007"), ("old.csv", 1, "007")])
    intake_df = read_appended_table(
        store, collection.INTAKE_TABLE, collection.INTAKE_SCHEMA
    )
    rejected_df = intake_df.filter("verdict = 'rejected'").select(
        "record_no", "rejected_line"
    )
    assert_rows_equal(rejected_df, [(2, "cut")] * 2)


def test_land_files_preserves_id_and_name_for_unusual_file_names(
    spark, tmp_path, store
):
    names = [
        "_a.csv",
        ".a.csv",
        "a 10:30.csv",
        "../é/*.csv",
        "é" * 6000 + ".csv",
        "_a.csv",
        "",
    ]
    csv_text = "figure_name;figure_id;url\nVEL;007;u\n"
    landing_dir = str(tmp_path / "drop")
    files_df = table(
        spark,
        "batch_files",
        *[{"file_name": name, "file_text": csv_text} for name in names],
    )
    for batch_df in (files_df.filter("file_id < 4"), files_df):
        land_files(batch_df, landing_dir)
        await_queries(
            collection.start_file_intake(read_file_stream(spark, landing_dir), store)
        )
    lines_df = collection.read_intake_lines(store).select("file_id", "file_name")
    assert_rows_equal(lines_df, enumerate(names[:-1], start=1))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, profiles, store, out_dir
):
    profiles.land({"url": "a"})
    await_queries(collection.start_distinct_profiles(profiles.stream, store))
    offset_log = Path(
        out_dir, "progress", collection.DISTINCT_TABLE, "offsets", "0"
    ).read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicates_across_restarts_and_replays(profiles, store, monkeypatch):
    def run_stream():
        await_queries(collection.start_distinct_profiles(profiles.stream, store))

    def save_then_fail(*args, original_save=Store.save):
        original_save(*args)
        raise InterruptedError

    profiles.land({"url": "a"}, {"url": "a"}, {"url": None})
    run_stream()
    profiles.land({"url": None}, {"url": "b"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "save", save_then_fail)
        run_stream()
    profiles.land({"url": "a"}, {"url": "b"}, {"url": "c"})
    run_stream()
    assert_rows_equal(
        collection.distinct_profiles(store).select("url"), [["a"], ["b"], ["c"], [None]]
    )


def test_routed_profiles_are_partitioned_by_outcome(spark, profiles, store, out_dir):
    def make_candidate(person_id, name, status="APTO"):
        ballot_fields = {"nr_candidato": "10", "nm_ue": "DISTRITO FEDERAL"}
        return make_registry_row(
            "1309", person_id, status, nm_candidato=name, **ballot_fields
        )

    people = [
        ("1", "LUÍS"),
        ("2", "ANA"),
        ("3", "ANNA"),
        ("4", "VEL"),
        ("5", "VEL", "INAPTO"),
    ]
    registry_df = table(
        spark, "registry", *[make_candidate(*person) for person in people]
    )
    ballot_fields = {"figure_id": "10", "district_id": "Federal District"}
    for batch in ({1: "Luiz", 2: "Ana"}, {3: "Vel", 4: None}):
        profiles.land(
            *[
                ballot_fields | {"row_id": row_id, "figure_name": name}
                for row_id, name in batch.items()
            ]
        )
        await_queries(
            collection.start_registry_routing(profiles.stream, registry_df, store)
        )
    expected = [
        (1, "matched", "1"),
        (2, "review", None),
        (3, "denied", None),
        (4, "unmatched", None),
    ]
    assert_rows_equal(collection.read_routed_profiles(store), expected)
    assert "outcome=denied" in os.listdir(f"{out_dir}/{collection.ROUTED_TABLE}")


def test_accepted_row_is_quarantined_when_duplicate_arrives(profiles, store):
    def run_and_read_identities():
        await_queries(collection.start_duplicate_quarantine(profiles.stream, store))
        return collection.IDENTITIES.read(store).select(
            "n_rows", "first_row_id", "status", "url"
        )

    profiles.land({"row_id": 9, "district_id": "Aruvã", "url": "a"})
    assert_rows_equal(run_and_read_identities(), [(1, 9, "accepted", "a")])
    profiles.land({"row_id": 4, "district_id": "ARUVA ", "url": "b"})
    assert_rows_equal(run_and_read_identities(), [(2, 4, "quarantined", None)])


def test_late_row_is_counted_by_event_date_regardless_of_session_time_zone(
    profiles, store, configured
):
    configured({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    next_year_row = {"collected_at": NOON + timedelta(days=365), "url": "a"}
    for batch in (
        [{"collected_at": NOON, "url": "a"}, next_year_row],
        [{"collected_at": NOON}, {}],
    ):
        profiles.land(*batch)
        await_queries(collection.start_collection_progress(profiles.stream, store))
    expected = [(date(2026, 9, 1), None, 2, 1, 1), (date(2027, 9, 1), None, 1, 0, 1)]
    assert_rows_equal(collection.DAILY_PROGRESS.read(store), expected)
    assert (
        read_appended_table(
            store, collection.UNDATED_TABLE, TABLE_SCHEMAS["profiles"]
        ).count()
        == 1
    )


def test_out_of_order_correction_does_not_overwrite_newer_one(spark, tmp_path, store):
    def make_correction(row_id, person_id, url, corrected_at):
        return {
            "row_id": row_id,
            PERSON_ID: person_id,
            "url": url,
            "corrected_at": corrected_at,
        }

    source = WatchedFolder(spark, tmp_path, "corrections")
    delivered_df = table(
        spark, "delivered", *[{PERSON_ID: n, "url": "delivered"} for n in "123"]
    )
    batches = [
        [make_correction(5, "1", None, NOON), make_correction(6, None, "lost", NOON)],
        [
            make_correction(7, "1", "old", NOON - timedelta(days=1)),
            make_correction(8, "2", "undated", None),
        ],
        [make_correction(5, "1", None, NOON), make_correction(9, "4", "new", NOON)],
    ]
    for batch in batches:
        source.land(*batch)
        await_queries(upkeep.start_corrections(source.stream, delivered_df, store))
    expected = [
        ("1", None, 5),
        ("2", "undated", 8),
        ("3", "delivered", None),
        ("4", "new", 9),
    ]
    corrected_df = upkeep.read_corrected_delivery(store)
    assert_rows_equal(
        corrected_df.select(PERSON_ID, "url", "correction_row_id"), expected
    )
    unidentified_df = read_appended_table(
        store, upkeep.UNIDENTIFIED_TABLE, TABLE_SCHEMAS["corrections"]
    )
    assert_rows_equal(unidentified_df.select("url"), [["lost"]])


def test_incomplete_snapshot_emits_no_alerts(spark, tmp_path, store):
    source = WatchedFolder(spark, tmp_path, "registry")
    manifest_dir = tmp_path / "manifests"
    manifest_dir.mkdir()
    for label, n_rows in {"01": 2, "02": 3, "03": 2}.items():
        (manifest_dir / label).write_text(
            json.dumps({"snapshot_label": label, "n_rows": n_rows})
        )
    delivered_df = table(
        spark, "delivered", {PERSON_ID: "a"}, {PERSON_ID: "b"}, {PERSON_ID: "b"}, {}
    )

    def ingest_and_read_alerts(*rows):
        source.land(*rows)
        await_queries(
            upkeep.start_withdrawal_alerts(
                source.stream, str(manifest_dir), delivered_df, store
            )
        )
        return upkeep.read_registration_alerts(store)

    assert_rows_equal(
        ingest_and_read_alerts(make_registry_row("01", "a", "INAPTO")), []
    )
    first_alerts = [("a", "01", "withdrawn")]
    assert_rows_equal(
        ingest_and_read_alerts(
            make_registry_row("01", "b"), make_registry_row("02", "b")
        ),
        first_alerts,
    )
    later_alerts = [
        ("a", "02", "reinstated"),
        ("b", "02", "withdrawn"),
        ("b", "03", "reinstated"),
    ]
    remaining_rows = [
        make_registry_row(label, person_id)
        for label in ("02", "03")
        for person_id in "ab"
    ]
    assert_rows_equal(
        ingest_and_read_alerts(*remaining_rows), first_alerts + later_alerts
    )


def test_late_manifest_triggers_pending_alerts(spark, tmp_path, store):
    source = WatchedFolder(spark, tmp_path, "registry")
    manifest_dir = tmp_path / "manifests"
    manifest_dir.mkdir()
    delivered_df = table(spark, "delivered", {PERSON_ID: "a"})

    def run_and_read_alerts():
        await_queries(
            upkeep.start_withdrawal_alerts(
                source.stream, str(manifest_dir), delivered_df, store
            )
        )
        return upkeep.read_registration_alerts(store)

    source.land(make_registry_row("01", "a", "INAPTO"))
    assert_rows_equal(run_and_read_alerts(), [])
    (manifest_dir / "01").write_text(json.dumps({"snapshot_label": "01", "n_rows": 1}))
    assert_rows_equal(run_and_read_alerts(), [("a", "01", "withdrawn")])


def test_profiles_and_reviews_join_regardless_of_arrival_order(
    spark, tmp_path, profiles, store
):
    reviews = WatchedFolder(spark, tmp_path, "reviews")
    key_fields = {"figure_name": "V", "figure_id": "1"}

    def make_review(row_id, delay, dup=1.0):
        return key_fields | {
            "row_id": row_id,
            "url": "u",
            "dup": dup,
            "reviewed_at": NOON + delay,
        }

    def run_stream():
        await_queries(upkeep.start_review_pairs(profiles.stream, reviews.stream, store))

    max_delay = timedelta(days=14)
    epsilon = timedelta(microseconds=1)
    reviews.land(
        make_review(1, max_delay),
        make_review(2, max_delay + epsilon),
        make_review(3, -epsilon),
        make_review(4, epsilon, 2.0),
    )
    run_stream()
    profiles.land(
        key_fields | {"url": "u", "collected_at": NOON}, key_fields | {"url": "u"}
    )
    run_stream()
    reviews.land(make_review(5, timedelta()), make_review(6, timedelta(seconds=1.9)))
    run_stream()
    assert_rows_equal(
        upkeep.review_pairs(store), [(1, 1, 14 * 86400), (1, 5, 0), (1, 6, 1)]
    )


def test_keyed_table_is_consistent_across_compactions_and_replays(spark, store):
    keyed_table = KeyedTable(
        "t", build_schema("k", "v"), keys=["k"], order=["v"], compact_every=2
    )
    batches = [("0", "a", "2"), ("1", "b", "1"), ("1", "b", "1"), ("2", "a", "1")]
    for batch_id, *row in batches:
        keyed_table.upsert(
            store, make_df(spark, "k string, v string", tuple(row)), batch_id.zfill(12)
        )
    assert_rows_equal(keyed_table.read(store), [("a", "2"), ("b", "1")])
    change_files = [
        file for file in keyed_table.read(store).inputFiles() if "/changes/" in file
    ]
    assert change_files and all(
        "snapshot=000000000002" in file for file in change_files
    )
