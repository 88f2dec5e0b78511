"""Test hierarchical shrinkage of site quality rates and the text classifier that feeds it."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from ballotlink.llm import queries, site_quality
from tests.llm.samples import make_documents_df, junk, make_edge_case_rows, prose
from tests.support import assert_rows_equal, make_df, read_table_rows

EVIDENCE_SCHEMA = "doc_id long, host string, path string, logit double"


def make_site_rows(host, path, n_good, n_bad):
    """Build rows for confidently classified documents, plus a neutral one (logit 0) with ID 0."""
    logits = [0.0] + [4.0] * n_good + [-4.0] * n_bad
    return [(doc_id, host, path, logit) for doc_id, logit in enumerate(logits)]


def score_site_rows(spark, *sites):
    rows = site_quality.with_site_scores(
        make_df(spark, EVIDENCE_SCHEMA, *sum(sites, []))
    ).collect()
    return {(row.host, row.path, row.doc_id): row for row in rows}


def test_neutral_document_score_follows_site_rate_weighted_by_sample_size(spark):
    rows = score_site_rows(
        spark,
        make_site_rows("good", "news", 190, 10),
        make_site_rows("good", "forum", 10, 50),
        make_site_rows("good", "new", 0, 0),
        make_site_rows("spam", None, 10, 150),
        make_site_rows("sparse", None, 0, 1),
        make_site_rows("unseen", None, 0, 0),
        make_site_rows(None, None, 0, 9),
    )
    neutral_scores = {
        (host, path): row.score for (host, path, id_), row in rows.items() if id_ == 0
    }
    assert neutral_scores["good", "news"] > 0.9 and neutral_scores["spam", None] < 0.1
    assert neutral_scores["good", "forum"] < 0.3 and neutral_scores["good", "new"] > 0.7
    assert neutral_scores["spam", None] < 0.15 < neutral_scores["sparse", None] < 0.5
    assert (
        neutral_scores["unseen", None]
        == neutral_scores[None, None]
        == pytest.approx(0.5)
    )
    assert rows["spam", None, 1].score > 0.5 > rows["good", "news", 200].score


def test_host_rate_is_beta_posterior_with_method_of_moments_prior(spark):
    sites = [
        make_site_rows(f"host{n_good}", None, n_good, 19 - n_good)
        for n_good in (4, 8, 12, 16)
    ]
    probs = 1 / (1 + np.exp(-np.array([[row[3] for row in rows] for rows in sites])))
    within_var = probs.var(axis=1, ddof=1).mean()
    prior_strength = within_var / (probs.mean(axis=1).var(ddof=1) - within_var / 20)
    expected = (prior_strength * (probs.sum() + 0.5) / 81 + probs[0, 1:].sum()) / (
        prior_strength + 19
    )
    assert score_site_rows(spark, *sites)["host4", None, 0].host_rate == pytest.approx(
        expected
    )


def test_rates_and_scores_match_reference_anova(spark):
    rng = np.random.default_rng(1)
    logits = sum(rng.normal(size=shape) for shape in [(4, 1, 1), (4, 3, 1), (4, 3, 10)])
    probs = 1 / (1 + np.exp(-logits))
    by_host = probs.reshape(4, 30)
    global_rate = (probs.sum() + 0.5) / 121
    within_var = by_host.var(axis=1, ddof=1).mean()
    prior_strength = max(
        2, within_var / (by_host.mean(axis=1).var(ddof=1) - within_var / 30)
    )
    host_rates = (
        prior_strength * global_rate + probs.sum((1, 2), keepdims=True) - probs
    ) / (prior_strength + 29)
    within_var = probs.var(axis=2, ddof=1).mean()
    prior_strength = max(
        2,
        within_var / (probs.mean(axis=2).var(axis=1, ddof=1).mean() - within_var / 10),
    )
    path_rates = (prior_strength * host_rates + probs.sum(2, keepdims=True) - probs) / (
        prior_strength + 9
    )
    odds = (
        np.exp(logits) * path_rates / (1 - path_rates) * (1 - global_rate) / global_rate
    )

    rows = score_site_rows(
        spark, [(n, str(h), str(p), x) for (h, p, n), x in np.ndenumerate(logits)]
    )
    actual = [rows[str(h), str(p), n][-3:] for h, p, n in np.ndindex(logits.shape)]
    expected = np.stack([host_rates, path_rates, odds / (1 + odds)], axis=-1).reshape(
        -1, 3
    )
    assert np.array(actual) == pytest.approx(expected)


def test_extracts_host_and_first_path_segment_from_url(spark):
    urls = (
        "https://WWW.Example.org/blog/1?x=/y/",
        "http://example.org/page",
        "no url",
        None,
    )
    expected = [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
    assert_rows_equal(
        make_df(spark, "url string", *urls).select(
            *site_quality.extract_host_and_path("url")
        ),
        expected,
    )


def test_scores_all_edge_case_rows(spark):
    training_rows = [(n, junk(n) if n % 4 == 0 else prose(n)) for n in range(100, 300)]
    labels = [(n, int(n % 4 > 0)) for n in range(100, 250)]
    docs = make_documents_df(spark, [*training_rows, *make_edge_case_rows()])
    classifier = site_quality.train_text_classifier(
        docs, make_df(spark, "doc_id long, quality int", *labels)
    )
    host, path = col("doc_id") % 7, col("host")
    rows = site_quality.quality_scores(docs, classifier, host, path).collect()
    assert len(rows) == len(training_rows) + len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    kept_ids = {row.doc_id for row in rows if row.kept}
    assert kept_ids & set(range(250, 300)) == {n for n in range(250, 300) if n % 4}
    assert kept_ids >= {51, None} and not kept_ids & {0, 1, 2}


def test_job_is_accurate_on_held_out_labels(spark, medium_data):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, medium_data).collect()
    }
    labels = read_table_rows(medium_data, "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in held_out])
        > 0.97
    )
