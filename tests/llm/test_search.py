"""Test BM25 search against brute-force scoring of every document."""

import math
from collections import Counter
from unicodedata import category

import numpy as np
import pytest

from ballotlink.llm import queries, search, wand
from ballotlink.llm.wand import ZONE_DOCUMENTS, Shard, TopK
from ballotlink.sources.folders import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df


def build_shard(impacts, positions=None):
    """Build a shard from an impact matrix with a row per posting list and a column per document."""
    has_posting = impacts > 0
    positions = np.arange(impacts.shape[1]) if positions is None else positions
    return Shard(
        has_posting.sum(axis=1),
        has_posting.nonzero()[1],
        impacts[has_posting],
        positions,
    )


def make_random_impacts(seed, n_documents):
    """Generate posting lists of decreasing length, with integer impacts to produce many ties."""
    rng = np.random.default_rng(seed)
    has_posting = rng.random((60, n_documents)) < np.arange(1, 61)[:, None] ** -1.5
    has_posting[np.arange(60), rng.integers(n_documents, size=60)] = True
    return has_posting * rng.integers(1, 4, has_posting.shape).astype(float)


def search_shard(shard, term_ids, top_k):
    shard.search(np.array(term_ids, int), top_k)
    return list(zip(top_k.places.tolist(), top_k.scores.tolist()))


def reference_bm25(rows, query_rows, k):
    """Score every document against every query and yield the top k hits per query."""

    def count_terms(text):
        lowered = (char.lower()[0] for char in text or "")
        return Counter(
            "".join(c if category(c)[0] in "LNM" else " " for c in lowered).split()
        )

    term_counts = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    mean_length = sum(counts.total() for _, counts in term_counts) / len(rows)
    for query_id, text in query_rows:
        hits, query_terms = [], count_terms(text).keys()
        for doc_id, counts in term_counts:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
            score = sum(
                math.log((len(rows) + 1) / (doc_freqs[term] + 0.5))
                * (counts[term] * 2.2 / (counts[term] + length_norm))
                for term in query_terms & counts.keys()
            )
            hits += [(doc_id, round(score, 6))] if score else []
        hits.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0] or 0))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


@pytest.mark.parametrize("n_documents", [1, 17, 2000])
@pytest.mark.parametrize("run_zones", [1, 3, 512])
@pytest.mark.parametrize("to_beat", [(0, 0), (9, 700), (20, 0)])
def test_pruning_returns_exact_top_k_with_ties(
    monkeypatch, n_documents, run_zones, to_beat
):
    monkeypatch.setattr(wand, "_RUN_ZONES", run_zones)
    rng = np.random.default_rng(2)
    impacts = make_random_impacts(1, n_documents)
    positions = rng.permutation(n_documents)
    impacts *= rng.integers(1, 5, (60, 1))
    shard = build_shard(impacts, positions)
    for n_terms in [0, 1, 1, 2, 3, 5, 8, 20, 60] * 5:
        term_ids = rng.permutation(60)[:n_terms]
        ranked = sorted(zip(-impacts[term_ids].sum(axis=0), positions))
        top_hits = [hit for hit in ranked[:10] if hit < (-to_beat[0], to_beat[1])]
        expected = [(position, -neg_score) for neg_score, position in top_hits]
        assert search_shard(shard, term_ids, TopK(10, *to_beat)) == expected


def test_cursors_skip_to_pivot_without_reading_earlier_blocks():
    impacts = np.zeros((2, 1000 * ZONE_DOCUMENTS))
    impacts[0], impacts[1, -1] = 1, 5
    shard = build_shard(impacts)
    assert search_shard(shard, [0, 1], TopK(1, 2)) == [(impacts.shape[1] - 1, 6)]
    assert (shard.n_bounded, shard.n_opened) == (2, ZONE_DOCUMENTS + 1)


def test_block_max_pruning_applies_to_short_posting_lists():
    impacts = np.zeros((2, 100 * ZONE_DOCUMENTS))
    impacts[0, [0, 500, 1500]], impacts[1, [1, 900, 1500]] = [1, 4, 3], [1, 4, 3]
    shard = build_shard(impacts)
    assert search_shard(shard, [0, 1], TopK(1, 5)) == [(1500, 6)]
    assert (shard.n_bounded, shard.n_opened) == (6, 2)


def test_skips_shard_with_upper_bound_below_threshold():
    shard = build_shard(make_random_impacts(3, 2000))
    assert search_shard(shard, [0, 1], TopK(10, 6.5)) == []
    assert (shard.n_bounded, shard.n_opened) == (0, 0)


def test_skips_most_postings_without_initial_threshold():
    impacts = make_random_impacts(3, 50_000)
    term_ids = [0, 1, 2, 20, 30]
    impacts[term_ids] *= np.array([[0.1], [0.7], [1.1], [3.7], [3.9]])
    shard = build_shard(impacts)
    assert len(search_shard(shard, term_ids, TopK(10))) == 10
    assert shard.n_opened < np.count_nonzero(impacts[term_ids]) / 8


@pytest.mark.parametrize("n_documents", [1, 17, 2000])
@pytest.mark.parametrize("cells", [1, 10_000, 2**22])
def test_batch_search_returns_exact_top_k_with_ties(monkeypatch, n_documents, cells):
    monkeypatch.setattr(wand, "_MERGED_CELLS", cells)
    rng = np.random.default_rng(4)
    # float32 cannot represent these impacts to six decimal places.
    impacts = make_random_impacts(1, n_documents) * 100.000003
    positions = rng.permutation(n_documents)
    query_batch = [
        rng.permutation(60)[:n_terms] for n_terms in [0, 1, 2, 5, 20, 60] * 5
    ]
    results = [TopK(10) for _ in query_batch]
    build_shard(impacts, positions).search_all(query_batch, results)
    for term_ids, top_k in zip(query_batch, results):
        ranked = sorted(zip(-impacts[term_ids].sum(axis=0).round(6), positions))
        assert list(zip(-top_k.scores, top_k.places)) == [
            hit for hit in ranked[:10] if hit[0]
        ]


def test_batch_search_skips_most_postings_for_long_queries_of_common_terms():
    rng = np.random.default_rng(5)
    term_probs = np.minimum(20 / np.arange(1, 1501), 0.9)[:, None] ** 1.5
    impacts = (rng.random((1500, 6000)) < term_probs) * -np.log(term_probs)
    impacts = impacts[impacts.any(axis=1)]
    query_batch = [
        impacts[:, document].nonzero()[0] for document in range(0, 6000, 100)
    ]
    batch_shard = build_shard(impacts)
    per_query_shard = build_shard(impacts)
    results = [TopK(10) for _ in query_batch]
    batch_shard.search_all(query_batch, results)
    for term_ids, top_k in zip(query_batch, results):
        assert search_shard(per_query_shard, term_ids, TopK(10)) == list(
            zip(top_k.places, top_k.scores)
        )
    assert batch_shard.n_opened < per_query_shard.n_opened / 10


def test_scores_and_ties_across_rounds_match_reference_bm25(spark):
    duplicates = [
        (n, prose(5, 40)) for n in [*range(400, 100, -1), 101, None, None, -(2**63)]
    ]
    rows = [
        *duplicates,
        *make_edge_case_rows(),
        *[(n, prose(n, n % 90)) for n in range(500, 700)],
    ]
    query_rows = [
        (1, prose(5, 40)),
        (2, prose(2)),
        (3, "KA"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    index = materialize(
        search.build_index(make_documents_df(spark, rows), shard_bytes=3000)
    )
    assert index.count() > 2 * search.ROUND_GROWTH_FACTOR
    actual = search.search(
        index, make_df(spark, "query_id long, text string", *query_rows), k=6
    )
    assert_rows_equal(actual, list(reference_bm25(rows, query_rows, 6)))


def test_multi_round_search_over_many_shards_matches_reference_sql(spark, tmp_path):
    rows = [
        (n, prose(n % 350 if n % 3 else 0, 10 + n % 50 * (n % 3)))
        for n in range(1, 600)
    ]
    rows += [
        (1000 + 100 * n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000)])
    ]
    docs = make_documents_df(spark, rows)
    index = materialize(search.build_index(docs, shard_bytes=3000))
    assert index.count() > 2 * search.ROUND_GROWTH_FACTOR
    queries_df = docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    expected = run_reference_sql("similar_documents", write_corpus(tmp_path, rows))
    assert_rows_equal(search.search(index, queries_df), expected)


def test_returns_null_ids_and_duplicate_rows_but_deduplicates_queries(spark):
    docs = make_documents_df(
        spark, [(2, "Red fox"), (2, "red fox"), (None, "red, fox"), (5, "blue")]
    )
    queries_df = make_df(
        spark, "query_id long, text string", (None, "RED"), (None, "red"), (1, "green")
    )
    actual = search.search(materialize(search.build_index(docs)), queries_df)
    assert_rows_equal(
        actual.drop("score"), [(None, 1, None), (None, 2, 2), (None, 3, 2)]
    )


def test_colocates_similar_documents_in_balanced_partitions_without_losing_rows(spark):
    rows = [
        (n, "ab"[n % 2] * (20 if n % 10 > 1 else 200), "xy"[n % 2]) for n in range(2000)
    ]
    rows += [(None, None, None), (None, None, None), (7, "", "x")]
    docs = make_df(spark, "doc_id long, text string, lang string", *rows)
    partitions = (
        search.partition_by_similarity(docs, ["lang"], shard_bytes=10_000)
        .rdd.glom()
        .collect()
    )
    assert_rows_equal(
        [row for partition in partitions for row in partition],
        [row[:2] for row in rows],
    )
    assert (
        max(sum(len(row.text or "") for row in partition) for partition in partitions)
        < 15_000
    )
    assert (
        sum(
            len({row.text for row in partition if row.text}) > 1
            for partition in partitions
        )
        <= 3
    )
    assert search.partition_by_similarity(docs.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql("similar_documents", medium_data)
    assert_rows_equal(queries.similar_documents(spark, medium_data), expected)
