"""Tests for job side outputs and options. All people in the test data are fictional."""

import csv
from collections import Counter
from functools import partial
from itertools import groupby
from pathlib import Path

import pytest

from ballotlink.errors import JobError, SchemaError, MissingInputError
from ballotlink.layouts import DELIVERY_SCHEMA, PERSON_ID
from ballotlink.plans import (
    backlog,
    collecting,
    incremental,
    initial,
    intake,
    linking,
    maintenance,
    profiles,
    recovery,
    registry,
    registry_changes,
    repairs,
    reviews,
    supplement,
)
from ballotlink.sources.importing import import_table
from ballotlink.sources.tables import read_table
from tests.support import assert_rows_equal, run_reference_sql, table


def make_registry_row(person_id, number, status="APTO"):
    return {
        "snapshot_label": "0309",
        PERSON_ID: person_id,
        "nr_candidato": number,
        "nm_ue": "ARUVÃ",
        "ds_cargo": "SENADOR",
        "nm_partido": "PARTIDO A",
        "ds_situacao_candidatura": status,
    }


def run_resolution(spark, profile_rows, persons, **options):
    """Resolve (number, name, ballot name) profiles against (ID, number) persons to (name, ID)."""
    slot = {"district_id": "Aruva", "office_title": "Senador"}
    columns = ("figure_id", "figure_name", "nome_urna")
    profiles_df = table(
        spark, "profiles", *[slot | dict(zip(columns, row)) for row in profile_rows]
    )
    profiles_df = profiles_df.selectExpr(
        "*", "3 AS source_rank", "row_id AS source_id", "0 AS record_no"
    )
    persons_df = initial.get_persons_with_slots(
        table(spark, "registry", *[make_registry_row(*p) for p in persons]), "0309"
    )
    return initial.resolve_slots(profiles_df, persons_df, **options).select(
        "figure_name", PERSON_ID
    )


def test_slot_resolves_only_when_exactly_one_row_remains(spark):
    ballot_names_by_slot = {
        "lone": ["A"],
        "repeated": ["B", None, None],
        "thrice": ["A", "A", "A"],
        "unrelated": ["A", "B"],
        "excepted": ["A", "ANA D'ULM"],
    }
    rows = [
        (k, f"{k} {n}", name)
        for k, names in ballot_names_by_slot.items()
        for n, name in enumerate(names)
    ]
    resolved_df = run_resolution(
        spark, rows, [(number, number) for number in ballot_names_by_slot]
    )
    expected = [
        ("lone 0", "lone"),
        ("repeated 1", "repeated"),
        ("excepted 1", "excepted"),
    ]
    assert_rows_equal(resolved_df, expected)


def test_id_overrides_resolve_shared_slots_without_affecting_unique_rows(spark):
    rows = [
        ("10", "VEL LUN", "VEL"),
        ("10", "ORA TIM", "ORA"),
        ("11", "VEL LUNA", "LUNA"),
    ]
    persons = [("1", "10"), ("2", "10"), ("3", "11")]
    assert_rows_equal(run_resolution(spark, rows, persons), [("VEL LUNA", "3")])
    resolved_df = run_resolution(
        spark, rows, persons, id_overrides={"VEL": "1", "VEL LUN": "2"}
    )
    assert_rows_equal(
        resolved_df, [("VEL LUN", "2"), ("ORA TIM", "1"), ("VEL LUNA", "3")]
    )


def test_exception_text_can_be_overridden_or_disabled(spark):
    rows = [("10", "FIRST", "D'ULM"), ("10", "SECOND", "DA LUZ")]
    persons = [("1", "10")]
    assert_rows_equal(
        run_resolution(spark, rows, persons, exception="LUZ"), [("SECOND", "1")]
    )
    assert_rows_equal(run_resolution(spark, rows, persons, exception=None), [])


def test_name_rules_rewrite_conflicting_pairs_before_resolution(spark):
    rows = [
        ("10", "VEL LUN", "VEL"),
        ("10", "ORA TIM", "ORA"),
        ("11", "VEL LUNA", "LUNA"),
    ]
    persons = [("1", "10"), ("2", "10"), ("3", "11")]
    rules_df = table(spark, "corrections", {"figure_name": "VEL", PERSON_ID: "9"})
    resolved_df = run_resolution(spark, rows, persons, name_rules=rules_df)
    assert_rows_equal(resolved_df, [("VEL LUN", "9"), ("VEL LUNA", "3")])


def test_schema_error_names_batch_with_missing_column(spark, small_data):
    batches = intake.read_batches(spark, small_data)
    invalid_batches = batches._replace(
        legacy_profiles=batches.legacy_profiles.drop("numero")
    )
    with pytest.raises(
        SchemaError, match=r"the legacy batch lacks the columns \['figure_id'\]"
    ):
        intake.union_batches(invalid_batches)


def test_deny_list_includes_duplicate_ids_only_with_keep_repeated(spark):
    registry_df = table(
        spark,
        "registry",
        *[make_registry_row(person_id, "10", "INAPTO") for person_id in "112"],
    )
    assert registry.build_deny_list(registry_df, "0309").count() == 1
    assert (
        registry.build_deny_list(registry_df, "0309", keep_repeated=True).count() == 3
    )


def test_registry_report_accounts_for_every_row(spark, awkward_data, store, out_dir):
    registry.registry_prepare(spark, awkward_data, out_dir)
    report = store.load_json("reports/persons")
    eligible_counts = Counter(
        row[1] for row in run_reference_sql("eligible_rows", awkward_data)
    )
    assert list(report) == store.labels("persons") == sorted(eligible_counts)
    for label, metrics in report.items():
        assert metrics["persons"] == store.load("persons", label).count()
        assert (
            metrics["persons"] + metrics["repeated_or_without_id"]
            == eligible_counts[label]
        )


def test_history_merge_is_incremental_and_idempotent_for_latest_snapshot(
    spark, awkward_data, store, out_dir
):
    registry_df = read_table(spark, awkward_data, "registry")
    for label in ("0309", "1009", "1009"):
        registry_changes.merge_into_history(store, registry_df, label)
    with pytest.raises(JobError, match="older than 1009"):
        registry_changes.merge_into_history(store, registry_df, "0309")
    history_df = registry_changes.registry_history(spark, awkward_data, out_dir)
    assert_rows_equal(history_df, run_reference_sql("registry_history", awkward_data))


def test_incremental_delivery_saves_pending_rows_and_registration_counts(
    spark, awkward_data, store, out_dir
):
    delivery_df = incremental.incremental_delivery(spark, awkward_data, out_dir)
    report = store.load_json("reports/registration", "1209")
    added_count = store.load("proposals", "1209", part="added").count()
    assert report["sim"] == delivery_df.count()
    assert report["sim"] + report["não"] + report["unmarked"] == report["rows"]
    assert (
        report["rows"]
        == added_count + read_table(spark, awkward_data, "delivered").count()
    )
    pending_df = store.load("proposals", "1209", part="pending")
    assert (
        pending_df.count()
        and pending_df.join(delivery_df, ["origin", "row_id"]).isEmpty()
    )


def test_recovery_reports_row_counts_and_saves_pending_reviews(
    spark, small_data, store, out_dir
):
    delivery = recovery.recovery_delivery(spark, small_data, out_dir).collect()
    origin_counts = Counter(row.origin for row in delivery)
    reviewed_ids = {row[PERSON_ID] for row in delivery if row.origin == "review"}
    links = run_reference_sql("backlog_link", small_data)
    pending = [
        row for row in links if row[-3] == "review" and row[-1] not in reviewed_ids
    ]
    assert_rows_equal(store.load("pending_reviews", "1309"), pending)
    for outcome in backlog.OUTCOMES:
        saved_df = store.load("backlog_links", "1309", part=outcome)
        assert_rows_equal(saved_df, [row for row in links if row[-3] == outcome])
    assert store.load_json("reports/recovery", "1309") == {
        "retained": origin_counts["previous"],
        "withdrawn": read_table(spark, small_data, "delivered").count()
        - origin_counts["previous"],
        "recovered_by_link": origin_counts["linked"],
        "recovered_by_review": origin_counts["review"],
        "pending": len(pending),
        "delivery": len(delivery),
    }


def test_review_case_rows_are_contiguous_in_one_file(
    spark, small_data, store, out_dir, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cases_df = backlog.review_export(spark, small_data, out_dir)
    files = list(
        Path(store.folder(reviews.REVIEW_SHEET_EXPORT_PATH, "1309")).glob("*.csv")
    )
    run_lengths = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            case_ids = [row["case_id"] for row in csv.DictReader(csv_file)]
        run_lengths += [
            (case_id, len(list(rows))) for case_id, rows in groupby(case_ids)
        ]
    assert len(files) > 1
    assert_rows_equal(cases_df.select("case_id", "dup").distinct(), run_lengths)


def test_exported_sheet_can_be_imported_as_reviews(
    spark, small_data, store, out_dir, tmp_path
):
    cases_df = backlog.review_export(spark, small_data, out_dir).select(
        PERSON_ID, "url", "dup"
    )
    sheet_dir = store.folder(reviews.REVIEW_SHEET_EXPORT_PATH, "1309")
    data_dir = str(tmp_path / "data")
    for label in ("1209", "1309", "1309"):
        import_table(spark, sheet_dir, "reviews", data_dir, {"sheet": label})
    imported_df = read_table(spark, data_dir, "reviews")
    assert (
        imported_df.select("row_id").distinct().count()
        == imported_df.count()
        == 2 * cases_df.count()
    )
    expected = [
        (person_id, url or None, dup) for person_id, url, dup in cases_df.collect()
    ]
    assert_rows_equal(
        reviews.sheet_of(imported_df, "1309").select(*cases_df.columns), expected
    )


def test_review_import_splits_settled_open_and_quarantined(
    spark, awkward_data, store, out_dir
):
    rows = reviews.review_import(spark, awkward_data, out_dir).collect()
    verdict_counts = Counter(row.verdict for row in rows)
    settled_df = store.load("settled_reviews")
    assert (settled_df.schema, settled_df.count()) == (
        DELIVERY_SCHEMA,
        verdict_counts["settled"],
    )
    assert store.load("returned_reviews", part="open").count() == verdict_counts["open"]
    invalid_count = verdict_counts["bad_id"] + verdict_counts["unknown_id"]
    assert store.load("returned_reviews", part="quarantine").count() == invalid_count


def test_delivery_upsert_is_idempotent(spark, awkward_data, store, out_dir):
    expected = run_reference_sql("delivery_upsert", awkward_data)
    maintenance.delivery_upsert(spark, awkward_data, out_dir)
    deleted = store.load(maintenance.DELETED_TABLE).collect()
    assert len(deleted) == len(run_reference_sql("corrected_rows", awkward_data)) - len(
        expected
    )
    assert_rows_equal(
        store.load("rows_without_id").select(PERSON_ID).distinct(), [[None]]
    )
    assert_rows_equal(
        maintenance.delivery_upsert(spark, awkward_data, out_dir), expected
    )
    assert_rows_equal(store.load(maintenance.DELETED_TABLE), deleted)
    assert store.load_json("reports/merge")["files_written"] == 0


@pytest.mark.parametrize(
    ("job", "output", "label"),
    [
        (maintenance.delivery_upsert, maintenance.KEYED_TABLE, "current"),
        (initial.initial_delivery, "delivery", "0905"),
        (incremental.incremental_delivery, "delivery", "1409"),
        (recovery.recovery_delivery, "delivery", "1409"),
        (repairs.repaired_release, repairs.REPAIRED_TABLE, "1409"),
        (maintenance.revalidate_delivery, "retained_delivery", "1409"),
        (maintenance.delivery_change_feed, "exports/change_feed", "1409"),
        (supplement.supplementary_delivery, supplement.SUPPLEMENT_TABLE, "1409"),
    ],
)
def test_unknown_snapshot_fails_without_overwriting_stored_table(
    spark, awkward_data, store, out_dir, job, output, label
):
    store.save(table(spark, "delivered", {}), output, label)
    with pytest.raises(MissingInputError, match="no snapshot 1409"):
        job(spark, awkward_data, out_dir, snapshot="1409")
    assert store.load(output, label).count() == 1


def test_link_refresh_resumes_from_latest_stored_snapshot(
    spark, awkward_data, store, out_dir
):
    refresh = partial(
        registry_changes.refresh_stored_links, spark, awkward_data, out_dir
    )
    refresh(up_to="1209")
    initial_version = store.version(registry_changes.LINK_HISTORY.table, "0309")
    with pytest.raises(MissingInputError, match="no snapshot 1409"):
        refresh(up_to="1409")
    expected = run_reference_sql("refresh_stored_links", awkward_data)
    assert_rows_equal(refresh(), expected)
    assert store.version(registry_changes.LINK_HISTORY.table, "0309") == initial_version
    changes_df = store.load(registry_changes.LINK_CHANGES_TABLE, "1309")
    assert_rows_equal(changes_df, [row for row in expected if "1309" in row[1:3]])


def test_strict_deny_list_also_denies_rows_missed_by_default(spark, awkward_data):
    links = backlog.backlog_link(spark, awkward_data, strict_deny_list=True).collect()
    missed_rows = run_reference_sql("deny_list_escapes", awkward_data)
    denied = [
        row
        for row in run_reference_sql("backlog_link", awkward_data)
        if row[9] == "denied"
    ] + missed_rows
    assert missed_rows
    assert_rows_equal(
        [row[:9] for row in links if row.outcome == "denied"],
        [row[:9] for row in denied],
    )


def test_initial_delivery_applies_name_rules(spark, awkward_data):
    delivery_df = initial.initial_delivery(
        spark, awkward_data, name_rules="corrections"
    )
    pairs = {
        (*pair[:3], pair[-1]): pair[3:-1]
        for pair in run_reference_sql("initial_pairs", awkward_data)
    }
    resolved = run_reference_sql("resolve_pair_conflicts", awkward_data)
    assert_rows_equal(
        delivery_df, [(*pairs[pair[:4]], pair[4]) for pair in resolved if pair[-1]]
    )


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_forms_are_packed_into_fewest_sheets_per_state(
    spark, request, data, store, out_dir
):
    data_dir = request.getfixturevalue(data)
    forms_df = collecting.collection_sheets(spark, data_dir, out_dir, sheet_rows=4)
    assert_rows_equal(
        forms_df.drop("sheet_id"), run_reference_sql("collection_forms", data_dir)
    )
    sheets = store.load(collecting.SHEET_LIST_TABLE, "1309").collect()
    expected_counts = {
        state: -(-n // 4) for state, n in forms_df.groupBy("nome_ue").count().collect()
    }
    assert Counter(sheet.nome_ue for sheet in sheets) == expected_counts
    export_dir = Path(store.folder(collecting.SHEETS_EXPORT, "1309"))
    for sheet in sheets:
        [file] = export_dir.glob(f"sheet_id={sheet.sheet_id}/*.csv")
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == collecting.FORM_COLUMNS and len(rows) == sheet.n_rows <= 4


@pytest.mark.parametrize(
    ("job", "source", "output", "parts"),
    [
        (
            profiles.split_duplicates,
            "profiles",
            "split_profiles",
            ["unique", "quarantined"],
        ),
        (
            profiles.profile_validation,
            "profiles",
            "validation",
            ["clean", "quarantined"],
        ),
        (
            maintenance.deduplicate_delivery,
            "delivered",
            "deduplication",
            ["kept", "removed"],
        ),
        (maintenance.deny_list_screen, "delivered", "screening", ["cleared", "denied"]),
        (
            maintenance.revalidate_delivery,
            "delivered",
            "revalidation",
            ["retained", "withdrawn"],
        ),
    ],
)
def test_each_row_is_written_to_exactly_one_part(
    spark, awkward_data, store, out_dir, job, source, output, parts
):
    job(spark, awkward_data, out_dir)
    [label] = store.labels(output)
    accepted_df, rejected_df = (
        store.load(output, label, part=part).select("row_id") for part in parts
    )
    assert accepted_df.count() and rejected_df.count()
    assert_rows_equal(
        accepted_df.union(rejected_df),
        read_table(spark, awkward_data, source).select("row_id").collect(),
    )


def test_state_labels_can_be_flagged_without_being_repaired(
    spark, awkward_data, store, out_dir
):
    flagged_df = profiles.repair_state_labels(
        spark, awkward_data, out_dir, flag_only=True
    )
    labels_df = read_table(spark, awkward_data, "profiles").select(
        "row_id", "district_id"
    )
    assert_rows_equal(flagged_df.select(*labels_df.columns), labels_df.collect())
    repair_count = sum(
        row[-1] for row in run_reference_sql("repair_state_labels", awkward_data)
    )
    assert store.load_json("reports/state_repairs")["repaired"] == repair_count


def test_link_cascade_reports_match_counts_per_pass(
    spark, awkward_data, store, out_dir
):
    links = linking.link_cascade(spark, awkward_data, out_dir).collect()
    matches_per_pass = Counter(
        f"pass_{row.match_pass}" for row in links if row.match_pass
    )
    assert store.load_json("reports/cascade_links", "1309") == matches_per_pass
