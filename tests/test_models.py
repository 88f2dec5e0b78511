"""Tests for models: held-out accuracy, label leakage and parity with brute-force references."""

import math
import random
from collections import defaultdict

import pytest

from ballotlink.errors import MissingInputError
from ballotlink.layouts import DELIVERY_SCHEMA, PERSON_ID, TABLE_SCHEMAS
from ballotlink.models.active_review import active_review, select_uncertain_pairs
from ballotlink.models.field_weights import FIELDS, match_weights_em
from ballotlink.models.learned_links import UNCERTAIN_LINKS_EXPORT, learned_recovery
from ballotlink.models.pair_classifier import FEATURES, match_classifier, suspect_labels
from ballotlink.models.scorecard import Scorecard, PatternCounts
from ballotlink.models.url_choice import url_choice_model
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    read_table_rows,
    run_reference_sql,
    write_tables,
)


def pair_of(label):
    return label["profile_row_id"], label["registry_row_id"]


def test_scorecard_fits_match_rates_and_scores_consistently_in_spark(spark):
    pattern_counts = [
        PatternCounts(0, (0,), 9000, 1000),
        PatternCounts(0, (1,), 2000, 8000),
        PatternCounts(0, (2,), 10**9, 0),
    ]
    model = Scorecard.fit({"f": 3}, pattern_counts)
    probabilities = [model.chance([level]) for level in range(3)]
    assert probabilities == pytest.approx([0.9, 0.2, 1.0], abs=0.005)
    scores = make_df(spark, "f int", 0, 1, 2).select(model.score()).collect()
    assert [score for (score,) in scores] == pytest.approx(probabilities)
    assert Scorecard.fit({"f": 3}, []).chance([0]) == 0.5


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_field_weights_match_brute_force_em(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pairs = run_reference_sql("field_agreements", data_dir)
    prior, m, u = 0.1, [0.9] * 4, [0.1] * 4

    def likelihood(pair, rates):
        return math.prod(
            rate if agrees else 1 - rate for agrees, rate in zip(pair, rates)
        )

    def clip(value):
        return min(max(value, 0.000001), 0.999999)

    def estimate_rates(weights):
        agreement_totals = [
            sum(w for w, pair in zip(weights, pairs) if pair[f]) for f in range(4)
        ]
        return [clip(total / sum(weights)) for total in agreement_totals]

    for _ in range(20):
        pair_odds = [
            prior * likelihood(pair, m) / (1 - prior) / likelihood(pair, u)
            for pair in pairs
        ]
        posteriors = [odds / (1 + odds) for odds in pair_odds]
        m, u = estimate_rates(posteriors), estimate_rates(
            [1 - posterior for posterior in posteriors]
        )
        prior = clip(sum(posteriors) / len(pairs))

    actual = {row.field: row[1:] for row in match_weights_em(spark, data_dir).collect()}
    assert actual == {
        f: pytest.approx((m[i], u[i], prior)) for i, f in enumerate(FIELDS)
    }


@pytest.mark.parametrize(
    "job",
    [
        match_weights_em,
        match_classifier,
        suspect_labels,
        url_choice_model,
        active_review,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_classifier_is_accurate_on_held_out_labels(spark, medium_data, store, out_dir):
    scored = match_classifier(spark, medium_data, out_dir).collect()
    assert_rows_equal(
        [row[:2] for row in scored], run_reference_sql("candidate_pairs", medium_data)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    predictions = {row[:2]: row.predicted for row in scored}
    labelled_rows = [
        row
        for row in read_table_rows(medium_data, "match_labels")
        if row["is_match"] is not None
    ]
    accuracy = sum(
        predictions[pair_of(row)] == row["is_match"] for row in labelled_rows
    ) / len(labelled_rows)
    assert accuracy >= 0.92
    report = store.load_json("reports/match_classifier")
    assert report["accuracy"] == pytest.approx(accuracy)
    assert min(report["precision"], report["recall"]) >= 0.9


def test_classifier_has_no_label_leakage_and_saved_model_ignores_labels(
    spark, awkward_data, tmp_path, out_dir
):
    with pytest.raises(MissingInputError):
        match_classifier(spark, awkward_data, out_dir, train=False)
    scored = match_classifier(spark, awkward_data, out_dir).collect()
    assert_rows_equal(
        [row[:2] for row in scored], run_reference_sql("candidate_pairs", awkward_data)
    )

    tables = generate_edge_case_tables()
    target_id = tables["match_labels"][-1]["profile_row_id"]
    for label in tables["match_labels"]:
        if label["profile_row_id"] == target_id:
            label["is_match"] = not label["is_match"]
    flipped_data = write_tables(tmp_path / "flipped", tables)
    assert_rows_equal(
        match_classifier(spark, flipped_data, out_dir, train=False), scored
    )
    changed_rows = set(match_classifier(spark, flipped_data).collect()) - set(scored)
    assert changed_rows and all(row.profile_row_id != target_id for row in changed_rows)


def test_detects_most_flipped_labels_with_few_false_positives(
    spark, medium_data, tmp_path
):
    tables = {name: read_table_rows(medium_data, name) for name in TABLE_SCHEMAS}
    labelled_rows = [
        label for label in tables["match_labels"] if label["is_match"] is not None
    ]
    flipped = random.Random(5).sample(labelled_rows, 20)
    for label in flipped:
        label["is_match"] = not label["is_match"]
    suspects = {
        row[:2]
        for row in suspect_labels(spark, write_tables(tmp_path, tables)).collect()
    }
    assert len(suspects & set(map(pair_of, flipped))) >= 14
    assert len(suspects) <= len(flipped) + 0.05 * len(labelled_rows)


def validate_and_group_proposals(proposals, data_dir):
    """Validate the proposals and return the chosen URLs and the reviewed URLs, keyed by case."""
    reference_rows = run_reference_sql("rival_pages", data_dir)
    assert_rows_equal(
        [row[:3] for row in proposals], [row[:3] for row in reference_rows]
    )
    proposals_by_case = defaultdict(list)
    for row in proposals:
        proposals_by_case[row[:2]].append(row)
    chosen_urls = {}
    for case, candidates in proposals_by_case.items():
        best = min(candidates, key=lambda row: (-row.score, row.url))
        assert [row for row in candidates if row.chosen] == [best]
        assert all(0 <= row.score <= 1 for row in candidates)
        chosen_urls[case] = best.url
    return chosen_urls, {
        row[:2]: row[3] for row in reference_rows if row[3] is not None
    }


def test_chosen_url_matches_reviewed_url_in_most_cases(
    spark, medium_data, store, out_dir
):
    proposals = url_choice_model(spark, medium_data, out_dir).collect()
    chosen_urls, reviewed_urls = validate_and_group_proposals(proposals, medium_data)
    accuracy = sum(
        chosen_urls[case] == url for case, url in reviewed_urls.items()
    ) / len(reviewed_urls)
    assert accuracy >= 0.75
    report = store.load_json("reports/url_choice")
    assert report == {
        "held_out_cases": len(reviewed_urls),
        "accuracy": pytest.approx(accuracy),
    }


def test_url_choice_model_has_no_label_leakage(spark, awkward_data, tmp_path, out_dir):
    proposals = url_choice_model(spark, awkward_data, out_dir).collect()
    target_case = min(validate_and_group_proposals(proposals, awkward_data)[1])
    tables = generate_edge_case_tables()
    other_reviews = [
        row
        for row in tables["reviews"]
        if (row["figure_name"], row["figure_id"]) != target_case
    ]
    data_dir = write_tables(
        tmp_path / "unreviewed", tables | {"reviews": other_reviews}
    )
    assert_rows_equal(
        url_choice_model(spark, data_dir, out_dir, train=False), proposals
    )
    changed_rows = set(url_choice_model(spark, data_dir).collect()) - set(proposals)
    assert changed_rows and all(row[:2] != target_case for row in changed_rows)


def test_active_review_trains_accurate_model_on_small_budget(
    spark, medium_data, store, out_dir
):
    log = active_review(
        spark, medium_data, out_dir, cycles=4, batch_size=20, queue=True
    ).collect()
    queried = {(row.profile_row_id, row.registry_row_id) for row in log}
    labelled = set(map(pair_of, read_table_rows(medium_data, "match_labels")))
    assert len(log) == len(queried) == 80 and queried <= labelled
    assert all(row.reviews_spent == 20 * row.cycle for row in log)
    assert max(log).held_out_accuracy >= 0.9
    queue = {row[:2] for row in store.load("review_queue", "1309").collect()}
    assert len(queue) == 20 and not queue & labelled


def test_selects_rare_uncertain_pairs_over_confident_pairs(spark):
    weights = {name: [0.0] * levels for name, levels in FEATURES.items()}
    model = Scorecard(0.0, weights | {"name_level": [6.0, -6.0, 0.3, -0.3]})
    pairs_df = spark.range(2000).selectExpr(
        "id AS profile_row_id",
        "id AS registry_row_id",
        "int(id % 2 + if(id < 40, 2, 0)) AS name_level",
        *[f"0 AS {name}" for name in list(FEATURES)[1:]],
    )
    selected = select_uncertain_pairs(pairs_df, model, 10).collect()
    assert len(selected) == 10 and {pair.name_level for pair in selected} == {2, 3}


def test_learned_recovery_links_most_unmatched_profiles_and_saved_model_reproduces_results(
    spark, medium_data, store, out_dir
):
    rows = learned_recovery(spark, medium_data, out_dir).collect()
    unmatched = [
        row[:1]
        for row in run_reference_sql("link_allow_deny", medium_data)
        if row[1] == "unmatched"
    ]
    assert_rows_equal([row[:1] for row in rows], unmatched)
    scores_by_decision = defaultdict(list)
    for _, person_id, score, decision in rows:
        assert (person_id is None) == (score is None) == (decision == "none")
        scores_by_decision[decision].append(score)
    assert (
        1 >= min(scores_by_decision["accept"]) > max(scores_by_decision["review"]) > 0
    )
    report = store.load_json("reports/learned_recovery")
    assert (
        report["true_labels"] > 20
        and report["precision"] >= 0.9
        and report["recall"] >= 0.8
    )
    accepted_df = store.load("accepted_links", "1309", DELIVERY_SCHEMA).select(
        PERSON_ID
    )
    assert_rows_equal(
        accepted_df, [row[1:2] for row in rows if row.decision == "accept"]
    )
    assert store.labels(UNCERTAIN_LINKS_EXPORT) == ["1309"]
    assert_rows_equal(
        learned_recovery(spark, medium_data, out_dir, train=False, threshold=0), rows
    )


def test_learned_recovery_returns_no_rows_for_empty_input(spark, empty_data):
    assert learned_recovery(spark, empty_data).collect() == []
