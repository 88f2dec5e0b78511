"""Test the branch-and-bound collocation search against brute-force n-gram counting."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from ballotlink.errors import SchemaError
from ballotlink.llm import collocations, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def make_corpus_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "lang string, text string", *rows).coalesce(3)
    )


def brute_force_collocations(rows, top_k, min_count):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in (1, 2, 3):
                ngrams = zip(*[words[start:] for start in range(size)])
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    results = []
    for lang, freq in counts_by_lang.items():
        candidates = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ]
        trigrams = [phrase for phrase in candidates if len(phrase) == 3]
        subsumed = {
            p for t in trigrams for p in (t[:2], t[1:]) if 100 * freq[t] >= 50 * freq[p]
        }
        scored = []
        for p in set(candidates) - subsumed:
            splits = [(freq[p[:split]], freq[p[split:]]) for split in range(1, len(p))]
            scores = [10**6 * freq[p] ** 2 // (left * right) for left, right in splits]
            scored.append(
                (
                    -min(scores),
                    -freq[p],
                    b" ".join(p),
                    splits[scores.index(min(scores))],
                )
            )
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (neg_score, neg_count, phrase, split) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            results.append(
                (lang, rank, phrase.decode(), -neg_count, *split, n_words, -neg_score)
            )
    return results


def test_small_corpus_matches_hand_computed_scores(spark):
    text = (
        "New York\tcity. " * 2 + "new york; york, city! " + "ha ha ha ha? É b. é b. é b"
    )
    phrases_df = collocations.mine_collocations(
        make_corpus_df(spark, [(None, text)]), min_count=2
    ).phrases
    assert phrases_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert [dtype for _, dtype in phrases_df.dtypes].count("bigint") == 6
    expected = [
        ("und", 1, "é b", 2, 2, 3, 20, 666_666),
        ("und", 2, "new york city", 2, 3, 3, 20, 444_444),
        ("und", 3, "ha ha ha", 2, 4, 3, 20, 333_333),
    ]
    assert_rows_equal(phrases_df, expected)


@pytest.mark.parametrize("top", [7, 5000])
def test_edge_cases_and_multiple_languages_match_brute_force(spark, top):
    rng = Random(1)
    names = [" ".join(f"N{n}x{part}" for part in range(2 + n % 3)) for n in range(30)]
    rows = [
        (
            rng.choice(["en", "en", "fr", None, "und"]),
            f"{prose(n % 150)} {rng.choice(names)}",
        )
        for n in range(400)
    ]
    rows += [
        *[("", text) for text in EDGE_CASE_TEXTS] * 3,
        ("rare", "one"),
        ("fr", prose(1, 30_000)),
    ]
    result = collocations.mine_collocations(
        make_corpus_df(spark, rows), top, min_count=3
    )
    assert_rows_equal(result.phrases, brute_force_collocations(rows, top, 3))


def test_prunes_bigrams_with_upper_bound_below_top_k_threshold(spark):
    rows = [("en", prose(n, 200)) for n in range(200)]
    rows += [("en", f"first{n} second{n}") for n in range(100)] * 3
    result = collocations.mine_collocations(
        make_corpus_df(spark, rows), top=10, min_count=3
    )
    assert_rows_equal(result.phrases, brute_force_collocations(rows, 10, 3))
    assert (
        result.expanded == [100]
        and len(brute_force_collocations(rows, 10**6, 3)) > 1000
    )


def test_search_continues_past_subsumed_bigrams_and_breaks_ties(spark):
    subsumed = [("en", f"a{n} b{n} the. " * 2) for n in range(40)] + [
        ("en", "the. " * 900)
    ]
    tied = [("en", f"c{n} d{n}. c{n}. " * (2 + (n == 7))) for n in range(9)]
    result = collocations.mine_collocations(
        make_corpus_df(spark, subsumed + tied), top=3, min_count=2
    )
    assert result.expanded[0] == 80 and len(result.expanded) == 2
    assert_rows_equal(
        result.phrases.select("rank", "phrase"),
        [(1, "c7 d7"), (2, "c0 d0"), (3, "c1 d1")],
    )


def test_scores_are_exact_when_products_overflow_64_bits(spark):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15 - 1
    counts_df = make_df(
        spark, "a long, l long, r long", (phrase_count, left_count, right_count)
    )
    assert (
        counts_df.select(collocations.scaled_ratio(("a", "a"), ("l", "r"))).first()[0]
        == 999_999
    )


def test_missing_lang_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="lang"):
        collocations.mine_collocations(make_df(spark, "text string", "a"))


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql("top_collocations", medium_data)
    assert_rows_equal(queries.top_collocations(spark, medium_data), expected)
