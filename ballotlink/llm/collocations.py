"""Mine the most cohesive bigrams and trigrams per language using best-first branch and bound.

A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, scores
``a * a / (l * r)``, minimized over its splits. For any phrase that starts with the words ``x y``,
splitting after ``x`` gives ``a <= r`` and ``a <= f(x y)``, so its score is at most
``f(x y) / f(x)``. The counts of a prefix therefore give an upper bound for all of its extensions.

The frequent bigrams form the search frontier, which is expanded in rounds, highest bounds first.
Each round is one corpus scan that counts only the phrases containing that round's bigrams. The
search ends for a language when no remaining bound can beat or tie the last of its top-k phrases.
Most trigrams are therefore never counted, and the result is still exact.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    make_valid_utf8,
    min_by,
    pmod,
    substring_index,
)

from ballotlink.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    rebatch,
    run_offsets,
    translate_bytes,
)
from ballotlink.llm.hashing import BitmapFilter, combine_hashes, hash_values
from ballotlink.llm.salting import salted_lookup, top_k_per_group
from ballotlink.llm.tasks import map_arrow_partitions, sanitize_text
from ballotlink.operators.columns import require_columns
from ballotlink.operators.joins import anti_join, join
from ballotlink.operators.quality import counted
from ballotlink.sources.folders import materialize

SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

# Each round lowers the score threshold to cover this many times more bigrams than the last.
_ROUND_GROWTH_FACTOR = 8
_BANDS_PER_DOUBLING = 8
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(SEGMENT_DELIMITERS)).encode(),
)
_COUNT_SCHEMA = "lang string, phrase string, a long"
_PHRASE_KEYS = ["lang", "phrase"]
_SCORED_COLUMNS = [*_PHRASE_KEYS, "a", "l", "r", "score"]


class MiningResult(NamedTuple):
    """The ranked phrases and the number of bigrams expanded in each search round."""

    phrases: DataFrame
    expanded: list[int]


def _tokenize_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, TokenizedTexts]]:
    for batch in rebatch(batches, "text", SLICE_BYTES):
        for lang in batch["lang"].unique():
            texts = translate_bytes(
                batch["text"].filter(pc.equal(batch["lang"], lang)),
                _NORMALIZATION_TABLE,
            )
            yield lang, TokenizedTexts.words(pc.split_pattern(texts, "\n").flatten())


def _is_bigram_start(words: TokenizedTexts) -> np.ndarray:
    """Return whether each word except the last is followed by a word in the same segment."""
    is_continuation = np.ones(len(words.codes) + 1, bool)
    is_continuation[words.offsets] = False
    return is_continuation[1:-1]


def _count_code_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct code pairs as arrays of left codes, right codes and counts."""
    keys = left_codes.astype(np.int64) << 32 | right_codes
    keys.sort()
    offsets = run_offsets(keys)
    return *np.divmod(keys[offsets[:-1]], 2**32), np.diff(offsets)


def _build_count_rows(lang: pa.Scalar, counts: np.ndarray, *words: pa.Array) -> dict:
    phrases = pc.binary_join_element_wise(*words, " ")
    return {"lang": pa.repeat(lang, len(counts)), "phrase": phrases, "a": counts}


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for lang, words in _tokenize_by_language(batches):
        starts = np.flatnonzero(_is_bigram_start(words))
        *bigrams, bigram_counts = _count_code_pairs(
            words.codes[starts], words.codes[starts + 1]
        )
        yield _build_count_rows(lang, np.array([len(words.codes)]), pa.array([""]))
        yield _build_count_rows(
            lang, np.bincount(words.codes, None, len(words.distinct)), words.distinct
        )
        yield _build_count_rows(lang, bigram_counts, *map(words.distinct.take, bigrams))


def _count_extensions(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast
) -> Iterator[dict]:
    for lang, words in _tokenize_by_language(batches):
        hashes = hash_values(words.distinct)[words.codes]
        is_bigram = _is_bigram_start(words)
        is_candidate = sieve.value.passes(combine_hashes(hashes[:-1], hashes[1:]))
        starts = np.flatnonzero(
            is_bigram[:-1] & is_bigram[1:] & (is_candidate[:-1] | is_candidate[1:])
        )
        prefixes = words.codes[starts].astype(np.int64) << 32 | words.codes[starts + 1]
        prefixes, prefix_ids = np.unique(prefixes, return_inverse=True)
        prefix_ids, last_codes, counts = _count_code_pairs(
            prefix_ids, words.codes[starts + 2]
        )
        trigrams = *np.divmod(prefixes[prefix_ids], 2**32), last_codes
        yield _build_count_rows(lang, counts, *map(words.distinct.take, trigrams))


def _hash_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        hashes = hash_values(pc.split_pattern(batch["phrase"], " ").flatten())
        yield {"hash": combine_hashes(hashes[::2], hashes[1::2]).view(np.int64)}


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PHRASE_KEYS).agg(F.sum("a").alias("a"))


def scaled_ratio(
    numerator_cols: tuple[str, ...], denominator_cols: tuple[str, ...]
) -> Column:
    """Return ``SCORE_SCALE`` times the ratio of two products of counts, floored exactly."""
    dividend, divisor = (
        " * ".join(f"CAST({name} AS DECIMAL(19))" for name in cols)
        for cols in (numerator_cols, denominator_cols)
    )
    return expr(f"({dividend} * {SCORE_SCALE}) div ({divisor})")


def _score_phrases(phrases: DataFrame, counts: DataFrame, n_words: int) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` from each phrase's lowest-scoring split.

    ``phrases`` should be materialized, and each phrase must have ``n_words`` words.
    """
    sides = [side for split in range(1, n_words) for side in (split, split - n_words)]
    parts = phrases.withColumn("side", explode(lit(sides))).withColumn(
        "part", expr("substring_index(phrase, ' ', side)")
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "a AS f")
    parts_with_counts = salted_lookup(parts, part_counts, ["lang", "part"], "phrase")
    splits = (
        parts_with_counts.groupBy(
            *_PHRASE_KEYS, "a", pmod("side", n_words).alias("cut")
        )
        .agg(expr("max_by(f, side) AS l"), expr("min_by(f, side) AS r"))
        .withColumn("score", scaled_ratio(("a", "a"), ("l", "r")))
    )
    sort_key = col("score") * n_words + col("cut")
    min_split_aggs = [
        min_by(name, sort_key).alias(name) for name in ("l", "r", "score")
    ]
    return splits.groupBy(*_PHRASE_KEYS, "a").agg(*min_split_aggs)


def _estimate_score_thresholds(frontier: DataFrame, target_rank: int) -> DataFrame:
    """Return a ``floor`` per language, just below the score of the bigram at ``target_rank``.

    Languages with fewer bigrams are omitted. The threshold estimates the final top-k cutoff. It
    does not affect the result, but a good estimate makes the current round the last.
    """
    band = floor(_BANDS_PER_DOUBLING * log2(1 + col("score"))).alias("band")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    )
    return (
        frontier.groupBy("lang", band)
        .count()
        .withColumn("better", cumulative_count)
        .filter(col("better") >= target_rank)
        .groupBy("lang")
        .agg((F.pow(2, F.max("band") / _BANDS_PER_DOUBLING) - 2).alias("floor"))
    )


def _find_frequent_trigrams(
    texts: DataFrame, bigrams: DataFrame, n_bigrams: int, min_count: int
) -> DataFrame:
    """Return frequent trigrams that start or end with a given bigram, plus some false positives."""
    hashes = map_arrow_partitions(bigrams.select("phrase"), _hash_bigrams, "hash long")
    bigram_filter = texts.sparkSession.sparkContext.broadcast(
        BitmapFilter.of(hashes, n_bigrams)
    )
    counts = map_arrow_partitions(
        texts, partial(_count_extensions, sieve=bigram_filter), _COUNT_SCHEMA
    )
    return materialize(_sum_counts(counts).filter(col("a") >= min_count))


def _select_maximal_phrases(
    bigrams: DataFrame, trigrams: DataFrame, counts: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Return the bigrams not subsumed by a trigram, plus trigrams prefixed by any input bigram."""
    sub_bigrams = [substring_index("phrase", " ", n_words) for n_words in (2, -2)]
    max_trigram_counts = (
        trigrams.select("lang", explode(array(*sub_bigrams)).alias("phrase"), "a")
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("a").alias("longer"))
    )
    subsumed = join(bigrams, max_trigram_counts, _PHRASE_KEYS).filter(
        f"100 * longer >= {subsumption_percent} * a"
    )
    join_keys = {"lang": "lang", "prefix": "phrase"}
    extensions = join(
        trigrams.withColumn("prefix", sub_bigrams[0]), bigrams, join_keys, "semi"
    ).drop("prefix")
    maximal_bigrams = anti_join(bigrams, subsumed, _PHRASE_KEYS).select(
        *_SCORED_COLUMNS
    )
    return maximal_bigrams.union(
        _score_phrases(materialize(extensions), counts, 3).select(*_SCORED_COLUMNS)
    )


def _prune_frontier(frontier: DataFrame, top_phrases: DataFrame, top: int) -> DataFrame:
    """Keep the bigrams whose upper bound can still beat or tie their language's top-k cutoff."""
    cutoffs = top_phrases.filter(col("rank") == top).selectExpr(
        "lang", "score AS bar", "a AS bar_count"
    )
    with_cutoffs = salted_lookup(frontier, cutoffs, ["lang"], "phrase")
    can_reach_cutoff = "bar IS NULL OR bound > bar OR (bound = bar AND a >= bar_count)"
    return with_cutoffs.filter(can_reach_cutoff).select(*frontier.columns)


def mine_collocations(
    docs: DataFrame, top: int = 2000, min_count: int = 10, subsumption_percent: int = 50
) -> MiningResult:
    """Find the ``top`` best phrases per ``lang``, with ``rank``, ``phrase``, counts and ``score``.

    Texts are ASCII-lowercased, split into segments on ``SEGMENT_DELIMITERS``, and tokenized on
    spaces and tabs. ``a`` is the phrase count within segments, including overlaps, and must be at
    least ``min_count``. ``l`` and ``r`` are the counts of the parts of the lowest-scoring split
    (the earlier one on a tie), and ``n`` is the language's total word count. A bigram is dropped if
    a trigram containing it accounts for at least ``subsumption_percent`` percent of its count.
    Score ties are broken by higher count, then by ascending byte order.

    A null language is treated as ``UNKNOWN_LANGUAGE``. Null and empty texts contribute no words,
    texts are never truncated, and duplicate rows are each counted. Ids and other columns are
    ignored. Languages without a frequent phrase produce no rows, and neither does empty input.
    """
    if min(top, min_count) < 1:
        raise ValueError("top and min_count must be at least 1")
    require_columns(docs, ("lang", "text"), "the corpus")
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    # The row for the empty phrase holds the language's total word count.
    is_total = col("phrase") == ""
    counts = _sum_counts(map_arrow_partitions(texts, _count_prefixes, _COUNT_SCHEMA))
    counts = materialize(counts.filter(is_total | (col("a") >= min_count)))

    is_bigram = col("phrase").contains(" ")
    sort_order = [desc("score"), desc("a"), "phrase"]
    frontier = _score_phrases(counts.filter(is_bigram), counts.filter(~is_bigram), 2)
    frontier = materialize(frontier.withColumn("bound", scaled_ratio(("a",), ("l",))))
    top_phrases = frontier.select(*_SCORED_COLUMNS, lit(0).alias("rank")).limit(0)
    n_expanded = []
    target_rank = top
    while not frontier.isEmpty():
        target_rank *= _ROUND_GROWTH_FACTOR
        should_expand = expr("floor IS NULL OR bound >= floor")
        with_thresholds = salted_lookup(
            frontier,
            _estimate_score_thresholds(frontier, target_rank),
            ["lang"],
            "phrase",
        )
        with_thresholds, observation = counted(with_thresholds, {"due": should_expand})
        with_thresholds = materialize(with_thresholds)
        n_expanded.append(observation.get["due"])
        bigrams = with_thresholds.filter(should_expand)
        trigrams = _find_frequent_trigrams(texts, bigrams, n_expanded[-1], min_count)
        candidates = _select_maximal_phrases(
            bigrams, trigrams, counts, subsumption_percent
        ).union(top_phrases.select(*_SCORED_COLUMNS))
        top_phrases = materialize(
            top_k_per_group(candidates, "lang", "phrase", sort_order, top)
        )
        frontier = materialize(
            _prune_frontier(
                with_thresholds.filter(~should_expand).drop("floor"), top_phrases, top
            )
        )

    totals = counts.filter(is_total).selectExpr("lang", "a AS n")
    ranked = salted_lookup(top_phrases, totals, ["lang"], "phrase")
    rank = col("rank").cast("long")
    return MiningResult(
        ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score"), n_expanded
    )
