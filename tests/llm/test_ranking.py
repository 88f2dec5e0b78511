"""Test Block-Max MaxScore retrieval against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotlink.llm import maxscore, queries, ranking
from ballotlink.sources.folders import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def tokenize_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_ranking(docs, query_rows, k):
    term_freqs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    hits = []
    for query_id, text in query_rows:
        query_tf, scored = Counter(tokenize_terms(text)), []
        idf = {
            t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in query_tf
        }
        for doc_id, tf in term_freqs:
            length_norm = 75 + 25 * tf.total() * n_docs // total_terms
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm)
                for t in idf.keys() & tf
            }
            term_scores = [
                query_tf[t] * idf[t] * impact for t, impact in impacts.items()
            ]
            scored.append((-sum(term_scores), doc_id is not None, doc_id))
        for rank, (neg_score, _, doc_id) in enumerate(sorted(scored)[:k], start=1):
            hits += [(query_id, rank, doc_id, -neg_score)] * (neg_score < 0)
    return hits


def make_random_shard(seed, n_documents):
    """Build posting lists of decreasing length, with small integer impacts so many documents tie."""
    rng = np.random.default_rng(seed)
    has_term = rng.random((60, n_documents)) < 1 / np.arange(1, 61)[:, None] ** 1.5
    has_term[:, -1] = True
    counts = has_term * rng.geometric(0.7, has_term.shape)
    doc_ids = rng.permutation(n_documents)

    def compute_impacts(counts, doc_indices):
        return counts * (3 - 2 * doc_indices // n_documents)

    blocks = maxscore.PostingBlocks.of(
        has_term.sum(axis=1), has_term.nonzero()[1], counts[has_term]
    )
    return (
        maxscore.MaxScoreSearcher(blocks, doc_ids, compute_impacts),
        compute_impacts(counts, np.arange(n_documents)),
        doc_ids,
    )


@settings(deadline=None)
@given(values=st.lists(st.integers(0, 300) | st.integers(0, 2**62)))
def test_varints_round_trip(values):
    encoded, offsets = maxscore.encode_varints(np.array(values, np.int64))
    assert maxscore.decode_varints(encoded).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(1, -(-value.bit_length() // 7)) for value in values
    ]


@pytest.mark.parametrize("n_documents", [1, 17, 3000])
def test_heap_shared_across_shards_returns_exact_top_k_with_ties(n_documents):
    shards = [make_random_shard(seed, n_documents) for seed in (1, 2)]
    rng = np.random.default_rng(3)
    for n_terms in [0, 1, 1, 2, 3, 5, 8, 20, 60] * 5:
        term_ids, weights = rng.permutation(60)[:n_terms], rng.integers(1, 5, n_terms)
        heap, hits = maxscore.TopKHeap(10), []
        for searcher, impacts, doc_ids in shards:
            searcher.search(term_ids, weights, heap)
            hits += [
                (-score, id_)
                for score, id_ in zip(weights @ impacts[term_ids], doc_ids)
                if score
            ]
        assert list(zip(-heap.scores, heap.ids)) == sorted(hits)[:10]


def test_skips_decompressing_most_blocks_of_frequent_terms():
    searcher, impacts, _ = make_random_shard(3, 50_000)
    term_ids = np.array([0, 1, 2, 40, 50])
    searcher.search(term_ids, np.array([1, 3, 5, 60, 70]), maxscore.TopKHeap(10))
    n_blocks = np.count_nonzero(impacts[term_ids]) / maxscore.BLOCK_POSTINGS
    assert n_blocks > 1000 and searcher.n_decompressed < n_blocks / 5


@pytest.mark.parametrize(("peak", "n_decompressed"), [(0, 1), (600, 2)])
def test_decompresses_block_only_if_block_max_lets_candidate_enter_top_k(
    peak, n_decompressed
):
    counts = np.ones(641, np.int64)
    counts[peak], counts[-1] = 50, 60
    blocks = maxscore.PostingBlocks.of(
        np.array([640, 1]), np.append(np.arange(640), 639), counts
    )
    searcher = maxscore.MaxScoreSearcher(
        blocks, np.arange(640), lambda counts, _: counts
    )
    heap = maxscore.TopKHeap(1, np.array([100]), np.array([-1]))
    searcher.search(np.array([0, 1]), np.array([1, 1]), heap)
    assert searcher.n_decompressed == n_decompressed and heap.ids.tolist() == [-1]


def test_edge_cases_across_multiple_shards_and_passes_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (100 + n, prose(n % 3 and n, 10 + n % 50 * (n % 3))) for n in range(400)
    ]
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(3)),
        (20, prose(0, 10)),
        (21, prose(2) * 2),
    ]
    query_rows += [
        (22, "unheard-of"),
        (23, prose(9, 3000)),
        (24, "ÉTÉ"),
        (25, "KA ka_ka"),
    ]
    index_df = materialize(
        ranking.build_index(make_documents_df(spark, rows), shard_bytes=3000)
    )
    assert index_df.count() > 10
    queries_df = add_conflicting_columns(
        make_df(spark, "query_id long, text string", *query_rows, query_rows[-1])
    )
    ranked_df = ranking.rank_documents(index_df, queries_df, 20, pass_terms=400)
    assert_rows_equal(ranked_df, brute_force_ranking(rows, query_rows, 20))


def test_job_matches_reference_sql(spark, medium_data):
    matches_df = queries.benchmark_matches(spark, medium_data)
    assert matches_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert [dtype for _, dtype in matches_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows_equal(matches_df, run_reference_sql("benchmark_matches", medium_data))
