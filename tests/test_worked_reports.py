"""Test additional jobs on small inputs with hand-computed results. All people are fictional."""

from itertools import combinations
from math import log

from ballotlink.plans.collecting import collection_sheets
from tests.support import assert_rows_equal, write_tables
from tests.worked import WITHHELD_ID, listed, row


def test_blocking_rule_search_reports_cost_and_recall(run):
    labels = [
        (1, 1, True),
        (1, 1, True),
        (2, 2, True),
        (3, 2, True),
        (3, 2, False),
        (3, 1, None),
    ]
    result_rows = run(
        "blocking_rule_search",
        "rule n_pairs largest_block found pair_recall efficient",
        registry=[
            listed("1", "ANA"),
            listed("2", "BIA", status="INAPTO"),
            listed("", "", day="0"),
        ],
        profiles=[row("Anna"), row("Bia", "11"), row(None)],
        match_labels=[
            {
                "profile_row_id": profile_row_id,
                "registry_row_id": registry_row_id,
                "is_match": is_match,
            }
            for profile_row_id, registry_row_id, is_match in labels
        ],
    ).collect()
    expected = {
        ("name", 2, 1, 2, 1.0, True),
        ("ballot_name", 0, 0, 0, 0.0, True),
        ("number", 4, 4, 1, 0.5, False),
        ("name+number", 1, 1, 1, 0.5, True),
        ("place+office", 6, 6, 2, 1.0, False),
    }
    assert len(result_rows) == 31 and expected <= set(map(tuple, result_rows))


def test_stored_link_is_valid_until_person_or_outcome_changes(run):
    registry = [listed("1", "ANA", day=day) for day in ("0309", "1209", "1309")]
    registry += [
        listed("2", "ANA", day="1209", status="INAPTO"),
        listed("3", "BIA", day="1209"),
    ]
    result_df = run(
        "refresh_stored_links",
        "row_id valid_from valid_to outcome ID",
        registry=[*registry, listed("4", "BIA")],
        profiles=[row("Ana"), row("Bia"), row("Cau")],
    )
    expected = [
        (1, "0309", "1209", "matched", "1"),
        (1, "1209", "1309", "denied", None),
        (1, "1309", None, "matched", "1"),
        (2, "0309", "1209", "unmatched", None),
        (2, "1209", "1309", "matched", "3"),
        (2, "1309", None, "matched", "4"),
        (3, "0309", None, "unmatched", None),
    ]
    assert_rows_equal(result_df, expected)


def test_ineligible_candidates_bypass_deny_list_only_with_duplicate_or_unusable_id(run):
    ineligible = [
        ("1", "ANA"),
        ("2", "BIA"),
        ("2", "BIA"),
        (None, "CAU"),
        *[(WITHHELD_ID, "DUDA")] * 2,
    ]
    registry = [listed(*entry, status="INAPTO") for entry in ineligible]
    registry += [
        listed("3", "CAU"),
        listed(None, "EDU", state="DISTRITO FEDERAL", status="INAPTO"),
    ]
    result_df = run(
        "deny_list_escapes",
        "figure_name outcome ID n_entries cause",
        registry=registry,
        profiles=[
            *map(row, "Ana Bia Cau Duda Fia".split()),
            row("Edu", state="Federal District"),
        ],
    )
    expected = [
        ("Bia", "unmatched", None, 2, "repeated_id"),
        ("Cau", "matched", "3", 1, "no_id"),
        ("Duda", "unmatched", None, 2, "no_id"),
        ("Edu", "unmatched", None, 1, "no_id"),
    ]
    assert_rows_equal(result_df, expected)


def test_persons_without_a_page_are_batched_into_fewest_sheets(spark, tmp_path):
    names = ["ANA", "BIA", "CAU", "DUDA"]
    tables = {
        "registry": [
            *map(listed, "1234", names),
            listed("5", "EDU", state=None, nm_partido=None),
        ],
        "delivered": [
            row("Ana", url="rede.example/a", person_id="1"),
            row("Bia", person_id="2"),
        ],
        "profiles": [
            row("Cau", url="rede.example/c"),
            row("Cau", url="rede.example/d"),
        ],
        "parties": [
            {"party": "PARTIDO A", "party_id": party_id}
            for party_id in ("PB", "PA", None)
        ],
    }
    forms_df = collection_sheets(spark, write_tables(tmp_path, tables), sheet_rows=2)
    expected = [
        ("BIA", "no_page", "PA", None),
        ("CAU", "in_review", "PA", None),
        ("DUDA", "not_found", "PA", None),
        ("EDU", "not_found", None, None),
    ]
    assert_rows_equal(
        forms_df.select("nm_candidato", "reason", "sg_partido", "url1"), expected
    )
    sheet_sizes_df = forms_df.groupBy("sheet_id", "nome_ue").count().drop("sheet_id")
    assert_rows_equal(sheet_sizes_df, [("Aruva", 2), ("Aruva", 1), (None, 1)])


def test_delivery_balance_counts_delivered_rows_and_registry_persons(run):
    result_df = run(
        "delivery_balance",
        "snapshot_label persons retained_rows withdrawn_rows covered_persons missing_persons",
        registry=[
            listed("1", "A"),
            listed("2", "B"),
            listed("1", "A", status="INAPTO", day="0"),
        ],
        delivered=[
            row("A", person_id=person_id) for person_id in ("1", "1", "01", None, None)
        ],
    )
    assert_rows_equal(result_df, [("0", 0, 0, 5, 0, 0), ("1309", 2, 2, 3, 1, 1)])


def test_null_and_blank_values_are_counted_separately(run):
    delivered = [row(name) for name in (None, None, "", " \t", " ", "NA", "ne")]
    result_rows = run(
        "null_profile", "column_name n_null n_blank n_rows", delivered=delivered
    ).collect()
    expected = {("figure_name", 2, 3, 7), ("url", 0, 0, 7), ("party", 7, 0, 7)}
    assert len(result_rows) == 10 and expected <= set(map(tuple, result_rows))


def test_name_tokens_are_weighted_by_idf_over_all_persons(run):
    result_df = run(
        "name_tokens",
        "token occurrences persons as_first weight",
        registry=[*map(listed, "12344", [" ANA D'ULM ANA", "VEL Anã", None, "X", "X"])],
    )
    expected = [
        ("ana", 3, 2, 1, log(1.5)),
        ("d'ulm", 1, 1, 0, log(3)),
        ("vel", 1, 1, 1, log(3)),
    ]
    assert_rows_equal(result_df, expected)


def test_duplicate_ids_get_first_applicable_conflict_type(run):
    registry = [
        listed(person_id, "ANA") for person_id in ("1", "1", "2", "3", "4", None, None)
    ]
    registry += [listed("2", None, status=None), listed("3", "ANA", status=None)]
    registry += [listed("4", "Anna"), listed("4", "BIA", day="1209")]
    columns = "ID n_rows n_names n_statuses n_variants kind"
    expected = [
        ("1", 2, 1, 1, 1, "copies"),
        ("2", 2, 2, 2, 2, "different_people"),
        ("3", 2, 1, 2, 2, "status_clash"),
        ("4", 2, 1, 1, 2, "other"),
    ]
    assert_rows_equal(
        run("registry_id_conflicts", columns, registry=registry), expected
    )


URL_CLAIM_ROWS = [
    row("Ana", url="rede.example/a", party_id="PA"),
    row("ANÃ", url="https://rede.example/a/", party_id="pa"),
    row("Ana", url="rede.example/b", party_id="PA"),
    row(None, url="www.rede.example/b"),
    row(None, url="rede.example/b", party_id="pa"),
    row(None, url="ne"),
    row("Ana", "11", url="ne"),
]


def test_shared_urls_require_multiple_distinct_identities(run):
    columns = "page_key claimants n_rows n_parties first_row_id"
    assert_rows_equal(
        run("shared_urls", columns, profiles=URL_CLAIM_ROWS),
        [("rede.example/b", 2, 3, 2, 3)],
    )


def test_clusters_link_transitively_by_identity_and_url_ignoring_placeholders(run):
    result_df = run(
        "identity_clusters", "row_id cluster_id cluster_size", profiles=URL_CLAIM_ROWS
    )
    assert_rows_equal(
        result_df, [*[(row_id, 1, 5) for row_id in range(1, 6)], (6, 6, 1), (7, 7, 1)]
    )


def test_name_collisions_are_unresolvable_only_with_same_ballot_number(run):
    names = ["LUIS", "LUIZ", "LUIS", "LUIS", None, None]
    numbers = ["1", "1", None, None, "1", "1"]
    result_df = run(
        "match_key_collisions",
        "name_key state_key persons spellings least_id inseparable",
        registry=[*map(listed, ["9", "10", "3", "4", "5", "6"], names, numbers)],
    )
    assert_rows_equal(result_df, [("lui", "aruva", 4, 2, "10", 2)])


def test_lookups_fill_only_nulls_and_preserve_row_count(run):
    result_df = run(
        "enrich_profiles",
        "row_id ocd_id district_type party n_filled",
        profiles=[
            row("A", party_id="PA"),
            row("B", ocd_id=""),
            row("C", state="X", party_id="pa"),
        ],
        districts=[
            {"state": "Aruvã", "title": "Senador", "ocd_id": "o", "district_type": "t"}
        ],
        parties=[
            {"party": name, "party_id": party_id}
            for name, party_id in zip("baz", ["PA", "PA", None])
        ],
    )
    assert_rows_equal(
        result_df,
        [(1, "o", "t", "a", 3), (2, "", "t", "z", 2), (3, None, None, None, 0)],
    )


def test_id_override_uses_last_rule_matching_consecutive_name_tokens(run):
    names = ["ANA  VEL TOR", "ANA TOR VEL", "MARIANA", None]
    rules = {"ANA": "7", "ANA VEL": "8", "ana": "9", "TOR": None, " ": "9"}
    result_df = run(
        "override_ids_by_name",
        "row_id new_id rule_row_id",
        delivered=[
            *[row(name, person_id="1") for name in names],
            row("ANA", person_id="2"),
        ],
        corrections=[
            row(name, person_id=person_id) for name, person_id in rules.items()
        ],
    )
    assert_rows_equal(
        result_df, [(1, "8", 2), (2, "7", 1), (3, "1", None), (4, "1", None)]
    )


def test_field_drift_distinguishes_spelling_missing_and_different_values(run):
    result_df = run(
        "delivery_field_drift",
        "row_id field delivered_value registry_value kind",
        registry=[listed("1", "LUIS")],
        delivered=[row("Luiz", "11", person_id="1"), row("Other", person_id="2")],
    )
    expected = [
        (1, "name", "Luiz", "LUIS", "spelling"),
        (1, "number", "11", "10", "different"),
        (1, "party", None, "PARTIDO A", "missing"),
    ]
    assert_rows_equal(result_df, expected)


def test_each_normalization_step_matches_its_spelling_variant(run):
    names = [
        "BIA",
        "CAU",
        "JOÃO",
        "LUCAS",
        "LUIS",
        "LUIZ",
        "MELLO",
        "ANNA",
        "DE VEL",
        None,
    ]
    spellings = [
        "BIA",
        "BIA",
        "Cau",
        "Joao",
        "Luca",
        "LUIS",
        "Melo",
        "Ana",
        "Devel",
        None,
        "EVA",
    ]
    persons = [listed(str(index), name) for index, name in enumerate(names)]
    result_df = run(
        "match_rule_yield",
        "n_steps linked_rows ambiguous_rows linked_persons",
        registry=[*persons, listed("20", "EVA", status="INAPTO")],
        profiles=[*map(row, spellings), row("BIA", "11"), row("BIA", state="Tor")],
    )
    counts = [
        (3, 0, 2),
        (4, 0, 3),
        (5, 0, 4),
        (6, 0, 5),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]
    assert_rows_equal(
        result_df,
        [(steps, *metrics) for steps, metrics in enumerate([*counts, (9, 1, 9)])],
    )


def test_place_alias_requires_two_unambiguous_matches_and_a_majority(run):
    states = {"ANA": "DISTRITO FEDERAL", "BIA": "ARUVÃ", "CAU": "ARUVÃ", "EVA": None}
    names_by_label = {
        "Federal District": "Ana Bia Eva",
        "FEDERAL DISTRICT": "Anna",
        "Tied": "Ana Ana Bia Bia",
        "Lone": "Ana",
        "Aruva": "Bia Bia",
        "Namesakes": "Cau Cau",
    }
    result_df = run(
        "place_alias_discovery",
        "label_key registry_key support witnesses",
        registry=[
            *[listed(n, n, state=state) for n, state in states.items()],
            listed("2", "CAU"),
        ],
        profiles=[
            row(n, state=label)
            for label, names in names_by_label.items()
            for n in names.split()
        ],
    )
    assert_rows_equal(result_df, [("federalditrict", "ditritofederal", 2, 3)])


def test_coverage_counts_distinct_persons_and_separates_null_party_from_total(run):
    person_urls = [
        ("1", "ne"),
        ("1", "u"),
        ("1", "u"),
        ("2", "NE"),
        ("2", None),
        ("4", "u"),
    ]
    result_df = run(
        "coverage_rollup",
        "level place office nm_partido persons covered with_page page_share",
        registry=[
            listed("1", "ANA"),
            listed("2", "BIA", nm_partido=None),
            listed("3", "CAU", state="TOR"),
            listed("4", "EVA", status="INAPTO"),
        ],
        delivered=[
            row("Any", url=url, person_id=person_id) for person_id, url in person_urls
        ],
    )
    expected = [
        ("place_office", "Aruva", "Senador", None, 2, 2, 1, 0.5),
        ("place_office", "Tor", "Senador", None, 1, 0, 0, 0.0),
        ("place", "Aruva", None, None, 2, 2, 1, 0.5),
        ("place", "Tor", None, None, 1, 0, 0, 0.0),
        ("office", None, "Senador", None, 3, 2, 1, 1 / 3),
        ("party", None, None, "PARTIDO A", 2, 1, 1, 0.5),
        ("party", None, None, None, 1, 1, 0, 0.0),
        ("total", None, None, None, 3, 2, 1, 1 / 3),
    ]
    assert_rows_equal(result_df, expected)


def test_batches_conflict_only_when_url_sets_are_nonempty_and_disjoint(run):
    legacy = [
        ("Ana", "u"),
        ("Ana", "u"),
        ("Bia", "u"),
        ("Bia", "v"),
        ("Cau", "NE"),
        (None, "v"),
    ]
    ballot_key = {"state": "ARUVÃ", "title": "Senador", "numero": "10"}
    result_df = run(
        "batch_overlap",
        "rank_a rank_b identities_a identities_b in_both conflicting",
        legacy_profiles=[
            ballot_key | {"nome_completo": n, "url": u}
            for n, u in [*legacy, ("EVA", "u")]
        ],
        profiles=[
            row(name, url="v") for name in ["Ana", "Bia", "Cau", None, "Eva", "Ivo"]
        ],
    )
    sizes = {1: 5, 2: 0, 3: 6, 4: 0, 5: 0}
    disjoint_pairs = set(combinations(sizes, 2)) - {(1, 3)}
    assert_rows_equal(
        result_df,
        [
            (1, 3, 5, 6, 4, 1),
            *[(a, b, sizes[a], sizes[b], 0, 0) for a, b in disjoint_pairs],
        ],
    )


def test_match_rules_are_evaluated_on_all_non_null_labels_with_existing_rows(run):
    labels = [(1, 1, True), (1, 1, True), (2, 2, True), (3, 1, False), (3, 2, False)]
    result_df = run(
        "match_rule_quality",
        "rule tp fp fn tn match_precision match_recall",
        registry=[
            listed("1", "ANA", nm_urna_candidato="A"),
            listed("2", "BIA", state="DISTRITO FEDERAL"),
        ],
        profiles=[
            row("ANA", nome_urna="A"),
            row("BIA", state="Federal District"),
            row("Cau"),
        ],
        match_labels=[
            {
                "profile_row_id": profile_row_id,
                "registry_row_id": registry_row_id,
                "is_match": is_match,
            }
            for profile_row_id, registry_row_id, is_match in [
                *labels,
                (3, 1, None),
                (9, 1, True),
            ]
        ],
    )
    expected = [
        ("slot", 3, 1, 0, 1, 0.75, 1.0),
        ("exact_names", 2, 0, 1, 2, 1.0, 2 / 3),
        ("tolerant", 2, 0, 1, 2, 1.0, 2 / 3),
        ("tolerant_alias", 3, 0, 0, 2, 1.0, 1.0),
    ]
    assert_rows_equal(result_df, expected)


def test_step_audit_reports_removed_rows_and_join_fan_out(run):
    id_number_pairs = [("1", "10"), ("2", "10"), ("3", "11"), ("4", "12"), ("4", "12")]
    eligible = [
        listed(person_id, "ANY", number, day="0309")
        for person_id, number in id_number_pairs
    ]
    conflicting_rows = [row(name, "11", nome_urna=name) for name in ("Cau", "Cao")]
    result_df = run(
        "initial_step_audit",
        "step rows_in rows_out rows_removed",
        registry=[
            *eligible,
            listed("5", "ANY", status="INAPTO", day="0309"),
            listed("6", "ANY"),
        ],
        profiles=[
            row("Ana"),
            *conflicting_rows,
            *[row("Eva", "12")] * 2,
            row("Ivo", office_title="Other"),
        ],
        late_profiles=[{"nm_candidato": "WITHOUT YEAR"}],
    )
    expected = [
        ("eligible", 6, 5, 1),
        ("unique_id", 5, 3, 2),
        ("conform", 7, 5, 2),
        ("quarantine", 5, 3, 2),
        ("link", 3, 4, -1),
        ("resolve", 4, 2, 2),
    ]
    assert_rows_equal(result_df, expected)
