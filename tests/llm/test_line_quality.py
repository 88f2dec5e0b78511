"""Test the CRF against brute force, and the quality rules against reference SQL and synthetic junk."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from ballotlink.llm import line_quality, queries
from ballotlink.llm.crf import LinearChainCrf
from ballotlink.llm.shapes import notice_ratio
from tests.llm.samples import (
    make_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, read_table_rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def build_chain_model(parameters):
    return LinearChainCrf(parameters[:3], parameters[3:].reshape(2, 2))


def score_all_label_sequences(model, features):
    emissions = features @ model.weights
    return {
        labels: emissions @ labels + sum(map(model.transitions.item, pairwise(labels)))
        for labels in product([0, 1], repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_best_label_sequence_per_chain(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 0, 1, 8, 11])
    model = build_chain_model(rng.normal(size=7))
    features = rng.normal(size=(11, 3))
    labels = model.decode(features, offsets)
    for start, stop in pairwise(offsets):
        scores = score_all_label_sequences(model, features[start:stop])
        assert tuple(labels[start:stop]) == max(scores, key=scores.get)


def test_log_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    labels = (1, 0, 0, 1, 1)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(5, 3))

    def brute_force_loss(parameters):
        scores = score_all_label_sequences(build_chain_model(parameters), features)
        return np.logaddexp.reduce(list(scores.values())) - scores[labels]

    loss, gradient = build_chain_model(parameters).log_loss(
        features[:, None], np.bool_(labels)[:, None]
    )
    numerical_gradient = [
        (brute_force_loss(parameters + step) - loss) / 1e-6 for step in 1e-6 * np.eye(7)
    ]
    assert loss == pytest.approx(brute_force_loss(parameters))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_thresholds_and_metrics_match_hand_computed_values(spark):
    repeated_ngram = "a b c d e f g h i"
    unique_words = [f"w{n}" for n in range(42)]
    texts = [
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        f"{repeated_ngram}\n{' '.join(unique_words)}\n{repeated_ngram}",
        f"{repeated_ngram} {' '.join(unique_words[:41])}\n{repeated_ngram}",
        "x " * 9,
        "é#<>\n \n \né#<>\né#<>\r\né#<>",
    ]
    report_df = line_quality.quality_report(make_documents_df(spark, enumerate(texts)))
    expected = [
        (0, 19, 47, 0, 0, 0, True),
        (1, 20, 50, 0, 0, 0, False),
        (2, 60, 134, 0, 1, 18, False),
        (3, 59, 131, 0, 0, 18, True),
        (4, 9, 9, 0, 0, 9, True),
        (5, 4, 16, 12, 2, 0, True),
    ]
    assert_rows_equal(report_df.select(METRIC_COLUMNS), expected)


def test_edge_case_metrics_match_reference_sql_and_filter_preserves_columns(
    spark, tmp_path
):
    distinct_rows = list(dict.fromkeys(make_edge_case_rows()))
    report_df = line_quality.quality_report(make_documents_df(spark, distinct_rows))
    assert_rows_equal(
        report_df.select(METRIC_COLUMNS),
        run_reference_sql("word_measures", write_corpus(tmp_path, distinct_rows)),
    )
    filtered_df = line_quality.drop_low_quality(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert_rows_equal(
        filtered_df, make_documents_df(spark, make_edge_case_rows()[-5:]).collect()
    )


@pytest.mark.parametrize("n_labels", [0, 200])
def test_content_share_determines_whether_document_is_kept(spark, n_labels):
    training_rows = [(n, junk(n) if n % 4 == 0 else prose(n)) for n in range(n_labels)]
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        *[(n, int(n % 4 > 0)) for n, _ in training_rows],
    )
    model = line_quality.train_line_model(
        make_documents_df(spark, training_rows), labels_df
    )
    content_a, content_b, menu = (
        " ".join(text.split()) for text in (prose(901), prose(902), junk(903))
    )
    texts = [
        f"{menu[:200]}\n\n{content_a}\nYes.\n{content_b}\n© All rights reserved.",
        f"{content_a[:200]}.\n{menu}",
        *map(junk, range(910, 913)),
    ]
    report_df = line_quality.quality_report(
        make_documents_df(spark, enumerate(texts)), model
    )
    first, second, *junk_rows = report_df.orderBy("doc_id").collect()
    assert first.kept and first.boilerplate_lines == [0, 5]
    assert (
        not second.kept
        and second.boilerplate_lines == [1]
        and 0 < second.content_share < 0.5
    )
    assert not any(row.kept or row.base_failed for row in junk_rows)


def test_job_matches_reference_sql_and_sample_labels(spark, medium_data):
    report = queries.quality_verdicts(spark, medium_data).collect()
    assert_rows_equal(
        [row[: len(METRIC_COLUMNS)] for row in report],
        run_reference_sql("word_measures", medium_data),
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_data, "labels")
    }
    eval_rows = [row for row in report if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99


def test_job_runs_without_labels_table(spark, tmp_path):
    make_documents_df(spark, [(1, prose(1)), (2, junk(2))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    verdicts_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_rows_equal(verdicts_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_notice_ratio_is_relative_to_line_length():
    lines = ["Click HERE", "x" * 390 + "click here", "Read more. " * 100, "plain", ""]
    assert notice_ratio(pa.array(lines)) == pytest.approx([1, 0.25, 1, 0, 0])
