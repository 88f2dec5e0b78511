"""Test jobs on small inputs with hand-computed expected results. All people are fictional."""

from datetime import datetime

from tests.support import assert_rows_equal
from tests.worked import WITHHELD_ID, listed, row


def test_incremental_worklist_assigns_ids_and_statuses(run):
    people = [
        ("1", "ANA", "11"),
        ("2", "BIA", "12"),
        ("3", "CAU", "13"),
        ("9", "DAN", "14"),
    ]
    people += [("10", "DAN", "14"), ("5", "EVA", "15")]
    profiles = [
        row("ANA", "11"),
        row("ANA", "11", "ARUVÃ "),  # Duplicate of the first row
        row("BIA", "12", url="NE"),  # Placeholder URL alongside one real URL
        row("BIA", "12"),
        *[
            row("CAU", "13", url=url) for url in ("ne", "u", "v")
        ],  # All three conflicting rows are kept
        row(
            "DAN", "14"
        ),  # Matches two persons; the lexicographically smallest ID is used
        row("EVA", "15"),  # Person already delivered under another ballot number
        row("FAB", "20"),  # State and ballot number already delivered
        *[row("GIL", "20", url=url) for url in "uv"],  # Same as above, but quarantined
        row("HUGO", "21"),  # Manually corrected
    ]
    result_df = run(
        "incremental_worklist",
        "row_id ID dup status",
        registry=[listed(*person, day="1209") for person in people],
        profiles=profiles,
        delivered=[row("X", "20", "ARUVÃ", person_id="5")],
        corrections=[row("HUGO", "99")],
    )
    expected = [(1, "1", 1, "ready"), (4, "2", 2, "review"), (8, "10", 1, "ready")]
    expected += [(n, "3", 3, "review") for n in (5, 6, 7)]
    assert_rows_equal(
        result_df, expected + [(n, None, None, "unmatched") for n in (9, 11, 12)]
    )


def test_backlog_combines_undelivered_profiles_and_open_reviews(run):
    result_df = run(
        "build_backlog",
        "figure_name url dup",
        profiles=[
            row("DONE"),
            *[row("ANA", url=url) for url in ("u", "u", "NE", None, "ne ")],
            *[row("BIA", url=url) for url in ("ne", None)],
        ],
        delivered=[row("DONE", state="ARUVÃ", url="other")],
        reviews=[
            row("OPEN", sheet="1209", dup=2.0),
            row("DONE", sheet="1209", dup=None),
            row("SETTLED", sheet="1209", dup=1.0),
            row("LATER", sheet="1309", dup=2.0),
        ],
    )
    expected = [("ANA", "u", 2), ("ANA", "ne ", 2), ("BIA", "ne", 2), ("BIA", None, 2)]
    assert_rows_equal(result_df, [*expected, ("OPEN", "u", 1), ("DONE", "u", 1)])


def test_backlog_link_outcomes_and_deny_list_escapes(run):
    registry = [
        listed(str(n), name)
        for n, name in enumerate("LUÍS ANA ANNA BIA CAU DAN".split())
    ]
    registry += [
        listed("6", "DAN", status="INAPTO"),
        listed("7", "EVA", state="DISTRITO FEDERAL"),
    ]
    registry += [listed("8", "FAB", status="INAPTO")] * 2 + [
        listed(None, "GIL", status="INAPTO")
    ]
    profiles = [*map(row, ["Luiz", "Ana", "Bia", "Cau", "Dan", "Fab", "Gil", None])]
    profiles += [row("BIA", url="v"), row("Eva", state="Federal District")]
    tables = {
        "registry": registry,
        "profiles": profiles,
        "delivered": [row("X", person_id="4")],
    }
    expected = [
        ("Luiz", "matched", 1, "0"),
        ("Ana", "review", 1, None),
        ("Bia", "review", 1, "3"),
        ("BIA", "review", 1, "3"),
        ("Cau", "review", 1, "4"),
        ("Dan", "denied", 1, None),
        ("Eva", "matched", 2, "7"),
        *[(name, "unmatched", None, None) for name in ("Fab", "Gil", None)],
    ]
    assert_rows_equal(
        run("backlog_link", "figure_name outcome match_pass ID", **tables), expected
    )
    escapes_df = run("deny_list_escapes", "figure_name n_entries cause", **tables)
    assert_rows_equal(escapes_df, [("Fab", 2, "repeated_id"), ("Gil", 1, "no_id")])


def test_reviews_replace_only_duplicate_groups(run):
    result_df = run(
        "merge_reviews",
        "origin row_id status",
        profiles=map(row, "ANA BIA BIA CAU CAU DAN DAN".split()),
        reviews=[
            *[
                row(name, state="ARUVÃ", sheet="1209")
                for name in "ANA BIA CAU CAU EVA".split()
            ],
            row("BIA", sheet="1309"),
        ],
    )
    expected = [("profiles", 1, "resolved"), ("reviews", 6, "resolved")]
    expected += [("reviews", 3, "pending"), ("reviews", 4, "pending")]
    assert_rows_equal(
        result_df, [*expected, ("profiles", 6, "pending"), ("profiles", 7, "pending")]
    )


def test_exact_links_ignore_names_and_match_nulls(run):
    result_df = run(
        "link_exact",
        "row_id ID party persons_per_row rows_per_person",
        registry=[listed("1", "ANA"), listed("2", "BIA"), listed("3", "CAU", None)],
        profiles=[
            row("X", party="OWN"),
            row("Y", None),
            row("Y", None),
            row("ANA", "010"),
        ],
    )
    expected = [(1, "1", "OWN", 2, 1), (1, "2", "OWN", 2, 1)]
    assert_rows_equal(
        result_df, [*expected, (2, "3", "PARTIDO A", 1, 2), (3, "3", "PARTIDO A", 1, 2)]
    )


def test_normalized_links_ignore_office_and_never_match_nulls(run):
    result_df = run(
        "link_normalized",
        "row_id ID n_persons same_spelling",
        registry=[
            listed("1", "LUÍS MELLO", state="DISTRITO FEDERAL"),
            *map(listed, "234", ["ANA", "ANNA", None]),
        ],
        profiles=[
            row("luiz  melo", state="Federal District", office_title="Deputado"),
            row("ANA"),
            row(None),
            row("ANA", "010"),
        ],
    )
    expected = [(1, "1", 1, False), (2, "2", 2, True), (2, "3", 2, False)]
    assert_rows_equal(result_df, [*expected, (3, None, 0, None), (4, None, 0, None)])


def test_golden_record_uses_most_frequent_url_and_latest_values(run):
    urls = ["u", "v", "v", "u", "ne", "NE", None, "w"]
    profiles = [row("Ana", url=url) for url in urls] + [row("Bia", url="ne")]
    profiles[0]["party_id"], profiles[2]["party_id"] = "OLD", "NEW"
    result_df = run(
        "golden_profiles",
        "ID url party_id n_rows n_urls needs_review",
        registry=[listed("1", "ANA"), listed("2", "BIA")],
        profiles=profiles,
    )
    assert_rows_equal(
        result_df, [("1", "u", "NEW", 8, 3, True), ("2", None, None, 1, 0, False)]
    )


def test_unmatched_profiles_get_first_applicable_reason(run):
    cases = {
        "missing_field": row("ANA", state=None),
        "not_eligible": row("BIA"),
        "wrong_state": row("ANA", state="Elsewhere"),
        "wrong_number": row("ANA", "11"),
        "wrong_name": row("CAU"),
        "unknown": row("CAU", "11"),
    }
    registry = [listed("1", "ANA"), listed("2", "BIA", status="INAPTO")]
    profiles = [*cases.values(), row("Anna")]
    result_df = run(
        "unmatched_reasons", "row_id reason", registry=registry, profiles=profiles
    )
    assert_rows_equal(result_df, enumerate(cases, start=1))


def test_change_feed_excludes_no_op_changes(run):
    result_df = run(
        "delivery_change_feed",
        "ID change url",
        registry=[listed(person_id, "X") for person_id in "124"],
        delivered=[
            *[row("X", person_id=n) for n in "123"],
            row("X", url="v", person_id="2"),
        ],
        corrections=[
            row("X", url="dated", person_id="1", corrected_at=datetime(2026, 9, 5)),
            row("X", url="undated", person_id="1"),
            *[row("X", person_id=person_id) for person_id in ("2", "4", "5", None)],
        ],
    )
    assert_rows_equal(
        result_df,
        [("1", "update", "dated"), ("3", "delete", "u"), ("4", "insert", "u")],
    )


def test_detects_changes_between_snapshots(run):
    before = [listed(str(n), "X", str(n), day="0309") for n in range(1, 6)]
    after = [
        listed("1", "X", "1", "Aruva "),
        listed("2", "Y", "2", nm_partido=None),
        listed("3", "X", "3", status="INAPTO"),
        *[listed("4", "X", "4")] * 2,
        listed("6", "Z", "3"),
        listed("7", "X", "7", status=None),
    ]
    tables = {"registry": before + after, "delivered": [row("X", person_id="3")]}
    expected = [("2", "changed", "nm_candidato,nm_partido"), ("6", "added", None)]
    diff_df = run("registry_snapshot_diff", "ID change changed_columns", **tables)
    assert_rows_equal(
        diff_df, expected + [(person_id, "removed", None) for person_id in "345"]
    )
    transitions = [("APTO", status, 1) for status in ("INAPTO", "repeated", "absent")]
    transitions += [
        ("APTO", "APTO", 2),
        ("absent", "APTO", 1),
        ("absent", "missing", 1),
    ]
    assert_rows_equal(
        run("status_transitions", "from_status to_status n_ids", **tables), transitions
    )
    columns = "nr_candidato old_id new_id new_name old_delivered new_delivered"
    assert_rows_equal(
        run("ballot_substitutions", columns, **tables),
        [("3", "3", "6", "Z", True, False)],
    )


def test_counts_single_character_edits_in_confirmed_matches(run):
    names = ["Lu iz", "LUIZ", "Lui", "Luisa", "Lucy", "luis", "Ruis"]
    labels = [*[(n, True) for n in range(1, 8)], (1, True), (2, None), (7, False)]
    result_df = run(
        "spelling_confusions",
        "registry_char profile_char n_pairs",
        registry=[listed("1", "LUÍS")],
        profiles=map(row, names),
        match_labels=[
            dict(profile_row_id=n, registry_row_id=1, is_match=v) for n, v in labels
        ],
    )
    assert_rows_equal(result_df, [("s", "z", 2), ("s", "", 1), ("", "a", 1)])


def test_column_aliases_are_inferred_from_value_overlap(run):
    result_df = run(
        "column_alias_discovery",
        "column_name template_column similarity",
        profiles=[row("ANA", nome_urna="ANA"), row("BIA", nome_urna="BIA")],
        legacy_profiles=[
            {"numero": "Anna", "url": "10", "title": "?"},
            {"numero": "Cau"},
        ],
    )
    expected = [("numero", "figure_name", 1 / 3), ("url", "figure_id", 1.0)]
    assert_rows_equal(
        result_df.filter("template_column IS NOT NULL OR similarity > 0"), expected
    )


def test_different_people_sharing_an_id_are_not_duplicates(run):
    delivered = [row(name, person_id=WITHHELD_ID) for name in ("ANA", "BIA")]
    delivered += [row("CAU"), row("CAU"), row("DAN", url="ne", person_id="1")]
    delivered += [row(name, person_id="1") for name in ("EVA", "Dann", "DAN")]
    result_df = run("deduplicate_delivery", "row_id removed_by", delivered=delivered)
    assert_rows_equal(result_df.dropna(), [(5, "prune_all"), (8, "keep_first")])


def test_partial_name_correction_replaces_only_the_matching_person(run):
    result_df = run(
        "merge_corrections",
        "origin row_id ID",
        registry=[listed("1", "ANA MELO LUZ"), listed("2", "ANA MELO LUZ", "11")],
        profiles=[
            row("Anna Mello Luz"),
            row("ANA MELO LUZ", "11"),
            row("BIA"),
            row("CAU"),
        ],
        corrections=[
            row("ANA MELO LUZ"),
            row("ANA LUZ", person_id="1"),
            row("Bia"),
            row(None),
        ],
    )
    expected = [("profiles", 2, None), ("profiles", 4, None)]
    assert_rows_equal(
        result_df, [*expected, ("corrections", 2, "1"), ("corrections", 3, None)]
    )


def test_equivalent_urls_count_as_one_page(run):
    urls = ["https://www.rede.example/ana", "REDE.example/ana/?ref=x", "ne", "junk"]
    result_df = run(
        "quarantined_persons",
        "ID quarantined_rows pages other_rows",
        registry=[listed("1", "ANA", day="0309"), listed("2", "BIA", "11", day="0309")],
        profiles=[
            *[row("ANA", url=url) for url in urls],
            *[row("BIA", "11", url=f"rede.example/{n}") for n in range(2)],
            row("Bia", "11"),
        ],
    )
    assert_rows_equal(result_df, [("1", 4, 1, 0), ("2", 2, 2, 1)])


def test_person_ids_are_repaired_and_used_in_release(run):
    ana_id, bia_id = "00000000017", "00000000025"
    tables = {
        "registry": [listed(ana_id, "ANA"), listed(bia_id, "BIA", "11")],
        "delivered": [
            row("Partial", url="ne", person_id="17"),
            row("Anna", nome_urna="NA", party='"A"', party_id=""),
            row("BIA", "11", url="ne", person_id=ana_id),
            row("GONE", person_id="99999999999"),
            row("UNKNOWN", person_id=WITHHELD_ID),
        ],
    }
    repairs_df = run("repair_person_ids", "row_id new_id fault", **tables)
    expected_repairs = [
        (1, ana_id, "lost_zeros"),
        (2, ana_id, "missing"),
        (3, bia_id, "other_person"),
    ]
    assert_rows_equal(
        repairs_df, [*expected_repairs, (4, "99999999999", None), (5, None, "withheld")]
    )
    release_rows = sorted(
        run("repaired_release", "row_id ID fate csv_record", **tables).collect()
    )
    assert_rows_equal(repairs_df.drop("fault"), [record[:2] for record in release_rows])
    expected_outcomes = ["duplicate", "released", "released", "withdrawn", "unresolved"]
    assert [record.fate for record in release_rows] == expected_outcomes
    expected_csv = (
        f'"Aruva",NA,NA,"Senador","Anna","NA","10","","u",NA,"""A""","{ana_id}"'
    )
    assert [record.csv_record for record in release_rows[:2]] == [None, expected_csv]


def test_rows_without_usable_id_are_tracked_by_match_key(run):
    people = [("1", "ANA"), (WITHHELD_ID, "Anna"), (None, "BIA"), (WITHHELD_ID, "BIA")]
    people += [("2", "CAU"), ("3", "CAU"), (None, "CAU"), (None, "S")]
    registry = [listed(*person, day=str(n % 2)) for n, person in enumerate(people)]
    columns = "row_id candidate_key person_id basis n_snapshots"
    expected = [
        (1, 1, "1", "id", 2),
        (2, 1, "1", "recovered", 2),
        (3, 3, None, "anonymous", 2),
        (4, 3, None, "anonymous", 2),
        (5, 5, "2", "id", 1),
        (6, 6, "3", "id", 1),
        (7, 7, None, "ambiguous", 1),
        (8, 8, None, "alone", 1),
    ]
    assert_rows_equal(
        run("registry_candidate_index", columns, registry=registry), expected
    )


def test_registry_rows_get_first_applicable_exclusion_rule(run):
    cases = [
        ("person", listed("1", "X")),
        ("ruled_out", listed("1", "X", status="INAPTO", ds_cargo=None)),
        ("no_status", listed("2", "X", status=None)),
        ("no_office", listed("3", "X", ds_cargo=None)),
        ("excluded_office", listed(None, "X", ds_cargo="1º SUPLENTE")),
        ("no_id", listed(None, "X")),
        *[("repeated_id", listed("4", "X"))] * 2,
    ]
    expected_statuses, registry = zip(*cases)
    result_df = run("filter_eligible", "row_id standing", registry=registry)
    assert_rows_equal(result_df, enumerate(expected_statuses, start=1))


def test_initial_delivery_reports_outcome_per_row(run):
    cases = [
        *[("quarantined", row("ANA", "1"))] * 2,
        ("delivered", row("BIA", "1")),
        ("no_person", row("CAU", "9")),
        ("undecided", row("DAN", "2", nome_urna="D")),
        ("undecided", row("EVA", "2", nome_urna="E")),
        ("delivered", row("FAB", "3", nome_urna="F")),
        ("beaten", row("Fab", "3", nome_urna="F")),
    ]
    expected_outcomes, profiles = zip(*cases)
    registry = [listed(number, "X", number, day="0309") for number in "123"]
    result_df = run(
        "initial_row_fates", "source_id fate", registry=registry, profiles=profiles
    )
    assert_rows_equal(result_df, enumerate(expected_outcomes, start=1))


def test_deny_list_match_overrides_allow_list_match(run):
    registry = [*map(listed, "1234", ["ANA", "BIA", "BIA", "CAU"])]
    registry += [listed("5", "CAU", status="INAPTO"), listed("6", "DAN", day="1209")]
    profiles = map(row, ["Anna", "Bia", "Cau", "Dan"])
    result_df = run(
        "link_allow_deny", "row_id outcome ID", registry=registry, profiles=profiles
    )
    expected_unlinked = [
        (2, "review", None),
        (3, "denied", None),
        (4, "unmatched", None),
    ]
    assert_rows_equal(result_df, [(1, "matched", "1"), *expected_unlinked])


def test_gaps_exclude_persons_with_real_url_matched_by_id_or_name_and_state(run):
    result_df = run(
        "registry_gaps",
        "ID",
        registry=map(listed, "1234", ["ANA", "BIA", "CAU", "DAN"]),
        delivered=[row("X", person_id="1"), row("BIA", url="ne", person_id="2")],
        corrections=[row("Cau", "99"), row("DAN", state="Elsewhere")],
    )
    assert_rows_equal(result_df, [["2"], ["4"]])


def test_registry_resolves_state_label_and_district_code_conflicts(run):
    result_df = run(
        "state_code_arbitration",
        "row_id verdict",
        states=[{"sigla": "TV", "uf": "Tavim"}],
        registry=map(listed, "123", "ABC", ["10"] * 3, ["TAVIM", "ARUVÃ", "ELSEWHERE"]),
        profiles=[
            *[row(name, ocd_id="country:xz/fed:tv") for name in "ABCD"],
            row("A", state="Tavim", ocd_id="country:xz/fed:tv"),
        ],
    )
    assert_rows_equal(
        result_df, enumerate(["code", "label", "neither", "unknown"], start=1)
    )


def test_party_list_is_validated_against_majority_of_linked_candidates(run):
    result_df = run(
        "party_list_check",
        "party_id support witnesses finding",
        registry=[listed("1", "A"), listed("2", "B", nm_partido="PARTIDO B")],
        profiles=[
            row(name, party_id=party) for name, party in ["Ap", "Ap", "Bp", "Bq", "Br"]
        ],
        parties=[{"party": "PARTIDO A", "party_id": party} for party in "pq"],
    )
    assert_rows_equal(
        result_df,
        [("p", 2, 3, "agrees"), ("q", 1, 1, "differs"), ("r", 1, 1, "unlisted")],
    )


def test_office_counts_roll_up_persons_per_snapshot_at_three_levels(run):
    result_df = run(
        "registry_office_counts",
        "level snapshot_label office ds_cargo persons",
        registry=[
            listed("1", "A"),
            listed(
                "2", "B", ds_cargo="SENADOR "
            ),  # Same office with trailing whitespace
            listed("3", "C", status="INAPTO"),
            *[
                listed("4", name) for name in "DE"
            ],  # IDs duplicated within a snapshot are excluded
            listed("4", "D", day="1209"),
        ],
    )
    expected = [
        ("court_office", "1309", "Senador", label, 1)
        for label in ("SENADOR", "SENADOR ")
    ]
    expected += [("court_office", "1209", "Senador", "SENADOR", 1)]
    for day, person_count in [("1209", 1), ("1309", 2)]:
        expected += [
            ("office", day, "Senador", None, person_count),
            ("total", day, None, None, person_count),
        ]
    assert_rows_equal(result_df, expected)
