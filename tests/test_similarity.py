"""Test similarity joins, connected components and assignment against brute-force references.

All misspellings are synthetic.
"""

import random

import pytest
from pyspark.sql.functions import array_join, shiftright, struct, substring

from ballotlink.operators import assignment, graph, similarity
from ballotlink.operators.similarity import (
    edit_distance_join,
    phrase_join,
    trigram_join,
)
from ballotlink.plans.linking import approx_similar_names, one_to_one_assignment
from tests.support import assert_rows_equal, to_multiset, make_df, run_reference_sql
from tests.test_sifting import measure_shuffle_bytes


def reference_edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def reference_greedy_match(candidates):
    matches = []
    matched_left_ids = set()
    matched_right_ids = set()
    for distance, left_id, right_id in sorted(candidates):
        if left_id not in matched_left_ids and right_id not in matched_right_ids:
            matches.append((left_id, right_id, distance))
            matched_left_ids.add(left_id)
            matched_right_ids.add(right_id)
    return matches


def make_misspelled_texts(rng, base_texts, count, alphabet="abcdé😀"):
    """Generate (block, text) rows, with each text up to three edits away from a base text."""
    rows = []
    for _ in range(count):
        text = rng.choice(base_texts)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        rows.append((rng.choice([1, 1, 1, 2, None]), text))
    return rows


def spy_on_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs(spark, limit):
    rng = random.Random(limit)
    base_texts = [
        "".join(rng.choices("abcdé😀", k=size)) for size in (0, 1, 2, 3, 5, 8, 13, 30)
    ]
    left = make_misspelled_texts(rng, base_texts, 150)
    right = make_misspelled_texts(rng, base_texts, 150)
    dfs = [
        make_df(spark, "block int, text string", *rows, (1, None))
        for rows in (left, right)
    ]
    expected = {
        (left_block, left_text, right_text, distance)
        for left_block, left_text in left
        for right_block, right_text in right
        if left_block
        and left_block == right_block
        and (distance := reference_edit_distance(left_text, right_text)) <= limit
    }
    assert_rows_equal(edit_distance_join(*dfs, ["block"], "text", limit), expected)


def test_signatures_are_used_only_for_blocks_with_many_right_texts(spark, monkeypatch):
    left = [(1, "anna"), (1, "berta"), (2, "anna7"), (3, "anna"), (None, "anna")]
    right = [
        (1, "ana"),
        (1, "carla"),
        (None, "anna"),
        *[(2, f"anna{n}") for n in range(10, 40)],
    ]
    dfs = [make_df(spark, "block int, text string", *rows) for rows in (left, right)]
    signature_calls = spy_on_calls(monkeypatch, similarity, "_sharing_a_signature")
    expected = [
        (1, "anna", "ana", 1),
        *[(2, "anna7", f"anna{n}7", 1) for n in (1, 2, 3)],
    ]
    assert_rows_equal(edit_distance_join(*dfs, ["block"], "text", 1), expected)
    [(left_df, right_df, _)] = signature_calls
    assert_rows_equal(
        left_df.select("block").union(right_df.select("block")).distinct(), [(2,)]
    )


def assert_high_recall(actual, expected):
    actual, expected = to_multiset(actual), to_multiset(expected)
    assert not actual - expected
    assert len(actual) >= int(0.95 * len(expected))
    assert all(pair[-1] < 1 for pair in expected - actual)


def test_trigram_join_has_high_recall_on_short_and_long_texts(spark):
    rng = random.Random(3)
    base_texts = ["".join(rng.choices("abcdefghijk", k=size)) for size in range(2, 40)]
    left, right = make_misspelled_texts(rng, base_texts, 500), make_misspelled_texts(
        rng, base_texts, 500
    )
    left += [(1, text[:5]) for text in base_texts]
    right += [(1, text[:6]) for text in base_texts]
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for _, text in left + right
    }
    expected = {
        (left_block, left_text, right_text, jaccard)
        for left_block, left_text in left
        for right_block, right_text in right
        if left_block and left_block == right_block and trigrams[left_text]
        if (
            jaccard := len(trigrams[left_text] & trigrams[right_text])
            / len(trigrams[left_text] | trigrams[right_text])
        )
        >= 0.7
    }
    dfs = [make_df(spark, "block int, text string", *rows) for rows in (left, right)]
    assert len(expected) > 300
    assert_high_recall(trigram_join(*dfs, ["block"], "text", 0.7), expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_approx_similar_names_has_high_recall_and_no_false_positives(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    result_df = approx_similar_names(spark, data_dir)
    assert_high_recall(result_df, run_reference_sql("exact_similar_names", data_dir))


def test_trigram_join_does_not_shuffle_text_once_per_sketch(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1000)) for _ in range(40)
    ]
    df = make_df(spark, "block int, text string", *[(1, text) for text in texts])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: trigram_join(df, df, ["block"], "text", 0.7)
    )
    assert shuffle_bytes < 12 * sum(map(len, texts))


def test_splitting_skewed_sketch_buckets_preserves_all_pairs(spark, monkeypatch):
    rows = make_misspelled_texts(random.Random(8), ["abcdefghijklmnopqrstuvwxyz"], 99)
    df = make_df(spark, "block int, text string", *rows)
    expected = trigram_join(df, df, ["block"], "text", 0.7).collect()
    monkeypatch.setattr(similarity, "SLICE_TEXTS", 3)
    assert len(expected) > 100
    assert_rows_equal(trigram_join(df, df, ["block"], "text", 0.7), expected)


def test_phrase_join_matches_consecutive_whole_words(spark):
    texts_df = make_df(spark, "name string", "A B\xa0C", "AB C", "B A", None)
    phrases_df = make_df(
        spark, "phrase array<string>", ["B", "C"], ["A", "C"], ["A"], ["C", "D"]
    )
    expected = [("A B\xa0C", "B C"), ("A B\xa0C", "A"), ("B A", "A")]
    matches_df = phrase_join(texts_df, "name", phrases_df)
    assert_rows_equal(matches_df.select("name", array_join("phrase", " ")), expected)


def test_connected_components_converges_quickly_on_chain_star_and_random_edges(
    spark, monkeypatch
):
    rng = random.Random(4)
    nodes = rng.sample(range(-5000, 5000), 1500)
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1100]
    other_nodes = nodes[1100:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(star_nodes[0], node) for node in star_nodes],
    ]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(200)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    materialize_calls = spy_on_calls(monkeypatch, graph, "materialize")
    result_df = graph.connected_components(
        make_df(spark, "a long, b long", *edges), "a", "b"
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if min(members) < node
        ],
    )
    assert len(materialize_calls) <= 15


def run_assignment_with_reference(spark, left, right, **options):
    """Return the Spark and sequential greedy assignments for two lists of (block, text, ID)."""
    result_df = assignment.assign_closest(
        make_df(spark, "block int, text string, left_id long", *left),
        make_df(spark, "block int, text string, right_id string", *right),
        ["block"],
        struct(shiftright("left_id", 3), substring("right_id", 1, 1)),
        max_share=0.5,
        **options,
    )
    candidates = [
        (distance, left_id, right_id)
        for left_block, left_text, left_id in left
        for right_block, right_text, right_id in right
        if left_block == right_block
        and 2 * (distance := reference_edit_distance(left_text, right_text))
        <= max(len(left_text), len(right_text))
    ]
    return result_df, reference_greedy_match(candidates)


@pytest.mark.parametrize(
    ("seed", "max_block_pairs"), [(1, 0), (2, 60), (1, 10_000), (2, 10_000)]
)
def test_assignment_matches_sequential_greedy_reference(spark, seed, max_block_pairs):
    rng = random.Random(seed)
    name_rows = [
        row for row in make_misspelled_texts(rng, ["aaaa", "aabb"], 24, "ab") if row[1]
    ]
    ids = rng.sample(range(200), 120)
    left = [(*rng.choice(name_rows[:14]), left_id) for left_id in ids[:60]]
    right = [(*rng.choice(name_rows[11:]), str(right_id)) for right_id in ids[60:]]
    assert_rows_equal(
        *run_assignment_with_reference(
            spark, left, right, max_block_pairs=max_block_pairs
        )
    )


def test_duplicates_on_both_sides_are_assigned_in_one_iteration(spark, monkeypatch):
    left = [(1, "anna", left_id) for left_id in range(150)]
    right = [(1, "anne", str(right_id)) for right_id in range(100)]
    pairing_calls = spy_on_calls(monkeypatch, assignment, "_pair_runs")
    assert_rows_equal(*run_assignment_with_reference(spark, left, right))
    assert len(pairing_calls) == 1


def test_typos_in_large_block_are_matched_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(120)]
    left = [(1, name[: 8 if n < 3 else 11], n) for n, name in enumerate(names)]
    comparison_calls = spy_on_calls(monkeypatch, assignment, "_near_queues")
    assert_rows_equal(
        *run_assignment_with_reference(
            spark, left, [(1, name, str(n)) for n, name in enumerate(names)]
        )
    )
    [(unmatched_df, *_)] = comparison_calls
    assert unmatched_df.count() == 6


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_one_to_one_assignment_resolves_conflicts_by_closest_name(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = reference_greedy_match(
        run_reference_sql("assignment_candidates", data_dir)
    )
    assert_rows_equal(one_to_one_assignment(spark, data_dir), expected)
