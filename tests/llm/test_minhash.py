"""Test MinHash sketches against their definition, and clustering against all-pairs comparison."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotlink.llm import minhash, queries, sketches
from ballotlink.llm.arrays import sizes_to_offsets
from ballotlink.llm.hashing import GOLDEN_RATIO_64, mix_hashes
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    edge_case_text_strategy,
)
from tests.support import assert_rows_equal, read_table_rows


def get_shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return set(zip(*[words[start:] for start in range(min(size, len(words)))]))


def brute_force_clusters(rows, size=4):
    shingle_sets = [get_shingles(text, size) for _, text in rows]
    postings = defaultdict(list)
    clusters = [{row} for row in range(len(rows))]
    for row, shingles in enumerate(shingle_sets):
        for other, overlap in Counter(
            o for shingle in shingles for o in postings[shingle]
        ).items():
            if (
                100 * overlap
                >= 80 * (len(shingles) + len(shingle_sets[other]) - overlap)
                and row not in clusters[other]
            ):
                clusters[other] |= clusters[row]
                for member in clusters[row]:
                    clusters[member] = clusters[other]
        for shingle in shingles:
            postings[shingle].append(row)
    ids = [doc_id for doc_id, _ in rows]
    min_ids = [
        min((ids[m] for m in cluster if ids[m] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (id_, len(shingles), min_id, id_ == min_id)
        for id_, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(" "), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def sketched(hash_sets, n_bins):
    return sketches.compute_sketches(
        np.concatenate(hash_sets), sizes_to_offsets(list(map(len, hash_sets))), n_bins
    )


def test_sketch_holds_min_per_bin_across_rounds_with_no_empty_bins():
    rng, n_bins = np.random.default_rng(0), 24
    hash_sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 2, 7, 100, 40_000)
    ]
    expected = np.full((len(hash_sets), n_bins), 2**64 - 1, np.uint64)
    for bins, hashes in zip(expected, hash_sets):
        for round_idx in range(2 * n_bins):
            mixed = mix_hashes(
                hashes + np.uint64(round_idx * int(GOLDEN_RATIO_64) % 2**64)
            )
            bin_ids = (
                (mixed >> 32) * n_bins >> 32
                if round_idx < n_bins
                else 0 * mixed + round_idx - n_bins
            )
            for bin_id in set(bin_ids.tolist()):
                min_value = round_idx << 32 | int(
                    (mixed[bin_ids == bin_id] % 2**32).min()
                )
                bins[bin_id] = min(bins[bin_id], min_value)
    assert (
        sketched(hash_sets, n_bins) == expected
    ).all() and expected.max() < 2 * n_bins << 32
    assert expected[0].max() >= n_bins << 32 > 1 << 32 > expected[-1].max()


@pytest.mark.parametrize("union", [10, 100, 3000])
def test_jaccard_estimate_is_unbiased_and_as_precise_as_independent_hashes(union):
    elements = np.random.default_rng(union).integers(
        2**64, size=(500, union), dtype=np.uint64
    )
    n_exclusive = union // 10
    left = sketched(elements[:, n_exclusive:], 256)
    right = sketched(elements[:, :-n_exclusive], 256)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.004)
    assert estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 256)
    matching_bands = (
        sketches.band_keys(left, 64) == sketches.band_keys(right, 64)
    ).sum(axis=1)
    assert matching_bands.min() > minhash.MinHashConfig().spare_bands() == 8


@settings(deadline=None, max_examples=50)
@given(
    texts=st.lists(edge_case_text_strategy, min_size=1, max_size=6),
    size=st.integers(1, 5),
)
def test_shingle_sets_are_deduplicated(texts, size):
    expected = [len(get_shingles(text, size)) for text in texts]
    assert sketches.shingle_sets(pa.array(texts), size).sizes.tolist() == expected
    assert (
        np.diff(sketches.hashed_shingle_sets(pa.array(texts), size)[1]).tolist()
        == expected
    )


def test_clusters_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    def make_text(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop + 3))

    at_threshold = [(100, make_text(0, 90)), (101, make_text(10, 100))]
    below_threshold = [(102, make_text(200, 290)), (103, make_text(211, 300))]
    chain = [
        (120 - step, make_text(1000 + 8 * step, 1100 + 8 * step)) for step in range(9)
    ]
    short_docs = [
        (130, "two words"),
        (131, "ONE\n"),
        (132, "two words more"),
        (133, None),
        (134, ""),
    ]
    rows = [
        *make_edge_case_rows(),
        *at_threshold,
        *below_threshold,
        *chain,
        *short_docs,
        (140, prose(3).upper()),
        (141, prose(3)),
    ]
    actual = minhash.similarity_groups(
        make_documents_df(spark, rows), queries.JACCARD_CONFIG
    ).collect()
    assert_rows_equal(actual, brute_force_clusters(rows))
    component_ids = {row.doc_id: row.component_id for row in actual}
    expected = {
        101: 100,
        103: 103,
        120: 112,
        130: 4,
        131: 3,
        132: 132,
        134: 134,
        None: 141,
    }
    assert {id_: component_ids[id_] for id_ in expected} == expected


@pytest.mark.parametrize("slice_bytes", [30_000, minhash.CLUSTER_SLICE_BYTES])
def test_large_duplicate_clusters_and_shared_passage_match_brute_force(
    spark, slice_bytes
):
    original, passage = prose(1, 150), prose(2, 60)
    variants = [apply_random_edits(original, n, 1 + n % 9) for n in range(200)]
    texts = [
        *variants,
        *[apply_random_edits(text, 1, 2) for text in variants[::3]],
        *[prose(5)] * 100,
    ]
    texts += [f"{passage} {prose(100 + n // 2, 5 + n % 40)}" for n in range(200)]
    rows = list(enumerate(Random(0).sample(texts, len(texts))))
    clusters_df = minhash.similarity_groups(
        make_documents_df(spark, rows), slice_bytes=slice_bytes
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows, 5))


def revisions(n_texts):
    """Return a chain of synthetic texts, each a near-duplicate of only its closest neighbours."""
    return [
        " ".join(f"w{n}" for n in range(4 * step, 4 * step + 100))
        for step in range(n_texts)
    ]


def bridged_crowds(n_texts):
    """Return two synthetic clusters of near-duplicates connected by a short chain of revisions."""
    bridge = revisions(30)
    return [
        *bridge,
        *[f"{bridge[-(n % 2)]} own{n}" for n in range(n_texts - len(bridge))],
    ]


@pytest.mark.parametrize("corpus", [revisions, bridged_crowds])
def test_multi_slice_cluster_needs_few_verifications_per_document(
    spark, monkeypatch, corpus
):
    original_verify = minhash._verified
    row_counts = []

    def spy_verify(candidates_df, config):
        row_counts.append(candidates_df.count())
        return original_verify(candidates_df, config)

    monkeypatch.setattr(minhash, "_verified", spy_verify)
    rows = list(enumerate(Random(0).sample(corpus(1200), 1200)))
    clusters_df = minhash.similarity_groups(
        make_documents_df(spark, rows), slice_bytes=40_000
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows, 5))
    assert sum(row_counts) < 12 * len(rows)


def test_rejects_band_config_with_insufficient_recall():
    with pytest.raises(ValueError, match="more or shorter bands"):
        minhash.MinHashConfig(percent=50).spare_bands()
    assert minhash.MinHashConfig(percent=50, band_bins=2).spare_bands() == 1
    assert minhash.MinHashConfig(percent=100).spare_bands() == 63


def test_job_matches_brute_force_on_sample_corpus(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    assert_rows_equal(
        queries.jaccard_duplicates(spark, medium_data), brute_force_clusters(rows)
    )
