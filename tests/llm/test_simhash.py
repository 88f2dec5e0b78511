"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ballotlink.llm import queries, simhash
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def near(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(size):
    """Generate fingerprints by flipping a few bits of earlier ones, giving chains and near misses."""
    rng = Random(5)
    fingerprints = [0, -1, 0x1234_5678_9ABC_DEF0]
    while len(fingerprints) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    return sorted(set(fingerprints))


@pytest.fixture(scope="module")
def rows():
    edited = [(100 + n, prose(9, 900) + " more" * n) for n in range(6)]
    return [
        *make_edge_case_rows(),
        *edited,
        *[(200 + n, prose(2).swapcase()) for n in range(12)],
    ]


def test_pivot_filter_keeps_all_pairs_within_hamming_distance():
    fingerprints = make_clustered_fingerprints(400)
    pair_indices = simhash.find_near_pairs(
        np.zeros(len(fingerprints)), np.array(fingerprints).view(np.uint64), 3
    )
    pairs = [
        tuple(sorted((fingerprints[i], fingerprints[j]))) for i, j in pair_indices.T
    ]
    assert sorted(pairs) == [(a, b) for a, b in near(fingerprints) if a < b]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(700)
    edges = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint long", *fingerprints), 3, bucket_size=12
    )
    assert find_connected_components(
        fingerprints, edges.collect()
    ) == find_connected_components(fingerprints, near(fingerprints))


def test_groups_match_connected_components_of_near_pairs(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(fingerprints, near(set(fingerprints)))

    def min_doc_id(fingerprint):
        ids = [
            id_
            for (id_, _), other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        return min(set(ids) - {None}, default=None)

    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    expected = [
        (id_, fingerprint, min_doc_id(fingerprint))
        for (id_, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_rows_equal(
        [(id_, fingerprint % 2**64, group) for id_, fingerprint, group in actual],
        expected,
    )
    assert len({fingerprint for _, fingerprint, group in expected if group == 100}) > 1


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
        (9, prose(1)),
        (None, prose(2)),
    ]
    docs = make_documents_df(
        spark, [*rows, (None, prose(2)), (3, prose(5)), (7, None), (8, " ")]
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, prose(1)), (None, prose(2)), (3, prose(5)), (7, None)]
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_job_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [(1, None), *[(n, prose(n)) for n in range(2, 9)]]
    actual = queries.near_duplicates(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(
        actual, [(id_, f"{reference_simhash(text):016x}", id_) for id_, text in rows]
    )


def test_deduplication_shuffles_text_only_once(spark, configured, capsys):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")])
    simhash.drop_near_duplicates(docs).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
    assert len([node for node in shuffles if re.search("document#|text#", node)]) == 1
