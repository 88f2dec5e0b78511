"""Test the toxicity model on synthetic insults and held-out labels."""

import math
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ballotlink.llm import queries, toxicity
from ballotlink.llm.fitting import sample_labelled_texts, minimize
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    rude,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df, read_table_rows

TRAINING_ROWS = [(n, rude(n) if n % 5 == 0 else prose(n)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        *[(n, int(n % 5 == 0)) for n, _ in TRAINING_ROWS],
    )
    return toxicity.train_toxicity(make_documents_df(spark, TRAINING_ROWS), labels)


def reference_features(text):
    """Yield the hashed character n-gram features of each passage."""
    words = [
        w.translate(dict.fromkeys(map(ord, string.punctuation), " "))
        for w in text.split()
    ]
    n_passages = max(1, math.ceil(len(words) / 1000))
    for index in range(n_passages):
        passage = words[
            index * len(words) // n_passages : (index + 1) * len(words) // n_passages
        ]
        counts = Counter()
        for word in (f" {word.lower()} " for word in passage):
            for ngram in (
                word[i : i + n] for n in range(4, 8) for i in range(len(word) - n + 1)
            ):
                hash_value = 1
                for char in ngram:
                    hash_value = (hash_value + ord(char)) * 0x9E3779B185EBCA87 % 2**64
                counts[(hash_value >> 40) - (hash_value >> 63 << 24)] += 1
        yield Counter(
            {
                ngram: n / (n + 0.015 * (len(passage) + 20))
                for ngram, n in counts.items()
            }
        )


def test_ratios_scores_and_fit_match_reference_implementation(spark):
    training_rows = [
        *TRAINING_ROWS[:100],
        (300, f"{prose(300, 1500)} {rude(2) * 3}"),
        (301, prose(1, 2100)),
    ]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        *[(n, int(n % 5 == 0)) for n, _ in training_rows],
    )
    model = toxicity.train_toxicity(make_documents_df(spark, training_rows), labels)
    is_toxic = np.array([n % 5 == 0 for n, _ in training_rows])
    doc_features = [
        np.array(
            [
                [passage[ngram] for ngram in model.grams]
                for passage in reference_features(text)
            ]
        )
        for _, text in training_rows
    ]
    passages = np.concatenate(doc_features)
    in_toxic_doc = is_toxic.repeat(list(map(len, doc_features)))
    rates = [
        passages[mask].mean(axis=0) + 1 / len(passages)
        for mask in (in_toxic_doc, ~in_toxic_doc)
    ]
    log_ratios = np.log(rates[0] / rates[1])
    assert (
        model.ratios == pytest.approx(log_ratios, abs=1e-5) and log_ratios.std() > 0.1
    )

    top_passages = np.array(
        [max(features * log_ratios, key=model.weights.dot) for features in doc_features]
    )
    scores = 1 / (1 + np.exp(-model.bias - top_passages @ model.weights))
    assert model.scores(
        pa.array([text for _, text in training_rows])
    ).tolist() == pytest.approx(scores)
    gradient = (
        (scores - is_toxic) @ top_passages
        + 0.2 * model.weights
        + 0.02 * np.sign(model.weights)
    )
    assert abs(gradient).max() < 0.01


def test_generalizes_to_unseen_texts_and_insult_variants(model):
    toxic_texts = [
        *map(rude, range(1000, 1030)),
        prose(7, 30) + " DIMWITS! dimwitted (nitwits)",
    ]
    assert min(model.scores(pa.array(toxic_texts)).to_pylist()) > toxicity.THRESHOLD
    assert max(model.scores(pa.array(map(prose, range(1000, 1100)))).to_pylist()) < 0.1


def test_detects_toxic_passage_at_end_of_long_text(model):
    long_text = prose(1, 60_000)
    toxic_suffix = " ".join(rude(n, 30) for n in range(5))
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} {toxic_suffix}"])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.9


def test_words_unique_to_clean_texts_do_not_mask_toxicity(spark):
    training_rows = [
        (n, text if n % 5 == 0 else f"{text} kindly") for n, text in TRAINING_ROWS
    ]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        *[(n, int(n % 5 == 0)) for n, _ in TRAINING_ROWS],
    )
    model = toxicity.train_toxicity(make_documents_df(spark, training_rows), labels)
    adversarial_texts = [f"{rude(n)} kindly kindly kindly" for n in range(1000, 1010)]
    assert (
        min(model.scores(pa.array(adversarial_texts)).to_pylist()) > toxicity.THRESHOLD
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, model):
    docs = make_documents_df(spark, [*make_edge_case_rows(), (99, rude(1))])
    scored = toxicity.with_toxicity(docs, model).filter("score BETWEEN 0 AND 1")
    assert_rows_equal(
        scored.select("doc_id", "predicted"),
        [*[(n, 0) for n, _ in make_edge_case_rows()], (99, 1)],
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, model),
        make_documents_df(spark, make_edge_case_rows()).collect(),
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels = make_df(
        spark, "doc_id long, toxic int", (1, 0), (2, 1), (3, 0), (4, None), (None, 1)
    )
    assert_rows_equal(
        sample_labelled_texts(docs, labels, "toxic", 9), [("a", True), ("", False)]
    )
    assert sample_labelled_texts(docs, labels, "toxic", 1).count() == 1


def test_solver_finds_known_lasso_optimum():
    targets = np.array([3.0, -2.0, 0.4, 0.4])
    l1_penalties = np.array([1, 1, 1, 0])
    solution = minimize(
        lambda w: (np.sum((w - targets) ** 2) / 2, w - targets),
        np.zeros(4),
        l1_penalties,
    )
    assert solution == pytest.approx([2, -1, 0, 0.4], abs=1e-3)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n for n, _ in TRAINING_ROWS if zlib.crc32(str(n).encode()) % 4 == 2}
    labels = [(n, None, int(n in held_out and n % 5 == 0)) for n, _ in TRAINING_ROWS]
    scores = queries.toxicity_scores(
        spark, write_corpus(tmp_path, TRAINING_ROWS, labels)
    ).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out
    assert len({row.score for row in scores}) == 1 and not scores[0].predicted


def test_job_is_accurate_on_held_out_labels(spark, medium_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_data, "labels")
    }
    scores = queries.toxicity_scores(spark, medium_data).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )
