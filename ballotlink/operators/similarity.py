"""Text similarity joins that avoid all-pairs comparison within large blocks.

Each distinct text gets a fixed number of signatures, and only texts that share one are compared.
Both inputs need a text column and the ``block_keys`` columns, which must be equal and non-null for
a match. The result has the blocking keys, ``left_text``, ``right_text`` and the score, with one row
per pair of distinct texts. Duplicate texts add no cost here and are joined back by the caller.
"""

from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    array_union,
    col,
    explode,
    expr,
    get,
    length,
    levenshtein,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    substr,
    transform,
    try_divide,
    xxhash64,
)

from ballotlink.functions.text import trigrams, words
from ballotlink.operators.columns import with_computed
from ballotlink.operators.joins import join, left_join, tiled_join
from ballotlink.session import get_shuffle_partitions, get_num_partitions
from ballotlink.sources.folders import materialize, materialize_all

# With these settings, texts with Jaccard similarity 0.7 share a signature over 99% of the time.
SKETCH_SIZE = 4
NUM_SKETCHES = 32
# Target number of sketches per join task, and of left texts per salt bucket of one signature.
SKETCHES_PER_TASK = 2**20
SLICE_TEXTS = 500
# Comparing a text directly with up to this many others is cheaper than joining on its segments.
SKEW_THRESHOLD_TEXTS = 16


class _Alignment(NamedTuple):
    """A text's change in length, and the indices and shifts of two unedited segments."""

    growth: int
    first: int
    first_shift: int
    second: int
    second_shift: int


def _distinct_texts(
    rows: DataFrame, block_keys: Sequence[str], text: str, side: str
) -> DataFrame:
    """Deduplicate texts and repartition evenly, since signatures cost far more than the scan."""
    texts = (
        rows.select(*block_keys, col(text).alias(f"{side}_text")).dropna().distinct()
    )
    return texts.repartition(
        get_shuffle_partitions(rows.sparkSession), f"{side}_text", *block_keys
    )


def _sharing_a_signature(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Return text pairs that share a signature, spreading skewed signatures across all tasks."""
    text_columns = ("left_text", "right_text")
    pairs = tiled_join(
        *materialize_all(left, right), ["signature", *block_keys], text_columns
    )
    return pairs.select(*block_keys, *text_columns)


def _enumerate_alignments(n_segments: int, max_indels: int) -> list[_Alignment]:
    """List alignments with two unedited segments and up to ``max_indels`` insertions/deletions."""
    alignments = set()
    for length_deltas in product(range(-max_indels, max_indels + 1), repeat=n_segments):
        if sum(map(abs, length_deltas)) <= max_indels:
            unchanged = [
                (i, sum(length_deltas[:i]))
                for i in range(n_segments)
                if not length_deltas[i]
            ]
            alignments.update(
                _Alignment(sum(length_deltas), *a, *b)
                for a, b in combinations(unchanged, 2)
            )
    return sorted(alignments)


def _segment_signatures(
    texts: DataFrame, text: str, n_segments: int, alignments: Sequence[_Alignment]
) -> DataFrame:
    """For each text and alignment, hash the two substrings at the unedited segments' positions."""
    alignments_sql = ", ".join(str(tuple(alignment)) for alignment in alignments)
    aligned_df = texts.withColumn("size", length(text)).selectExpr(
        "*", f"inline(array({alignments_sql})) AS ({', '.join(_Alignment._fields)})"
    )
    original_length = col("size") - col("growth")

    def extract_segment(segment: str) -> Column:
        start, end = (
            ((col(segment) + n) * original_length / n_segments).cast("int")
            for n in (0, 1)
        )
        return substr(text, 1 + start + col(f"{segment}_shift"), end - start)

    signature = xxhash64(
        original_length,
        "first",
        extract_segment("first"),
        "second",
        extract_segment("second"),
    )
    return aligned_df.select(*texts.columns, signature.alias("signature"))


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Return all text pairs whose Levenshtein ``distance`` is at most ``max_distance``.

    Pass the smaller input as ``left``. Each right text is split into ``max_distance + 2`` segments.
    An edit affects one segment, so two of them appear unchanged in any matching text, shifted by at
    most the number of preceding edits (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Left texts
    try every such alignment, so no pair is missed. Blocks with at most ``SKEW_THRESHOLD_TEXTS``
    right texts skip the signatures and are compared exhaustively.
    """
    n_segments = max_distance + 2
    left_texts, right_texts = materialize_all(
        _distinct_texts(left, block_keys, text, "left"),
        _distinct_texts(right, block_keys, text, "right"),
    )
    large_blocks = materialize(
        right_texts.groupBy(*block_keys)
        .count()
        .filter(col("count") > SKEW_THRESHOLD_TEXTS)
    )

    def compute_signatures(texts: DataFrame, side: str, max_indels: int) -> DataFrame:
        texts = join(texts, large_blocks, block_keys, "semi").repartition(
            get_shuffle_partitions(texts.sparkSession)
        )
        return _segment_signatures(
            texts,
            f"{side}_text",
            n_segments,
            _enumerate_alignments(n_segments, max_indels),
        )

    return (
        _sharing_a_signature(
            compute_signatures(left_texts, "left", max_distance),
            compute_signatures(right_texts, "right", 0),
            block_keys,
        )
        .unionByName(
            join(
                left_texts,
                join(right_texts, large_blocks, block_keys, "anti"),
                block_keys,
            )
        )
        .withColumn("distance", levenshtein("left_text", "right_text", max_distance))
        .filter("distance >= 0")
        .distinct()
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays treated as sets, or null if both are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return try_divide(array_size(intersection), array_size(union))


def _hashed_trigrams(text: str) -> Column:
    return transform(trigrams(text), lambda gram: F.hash(gram))


def _with_trigram_summary(
    rows: DataFrame, block_keys: Sequence[str], text: str, side: str
) -> DataFrame:
    """Return each distinct text with a summary: an ID, a trigram count and a trigram bitmap."""
    text_column = f"{side}_text"
    texts = _distinct_texts(rows, block_keys, text, side).filter(
        length(text_column) >= 3
    )
    return with_computed(texts, grams=_hashed_trigrams(text_column)).selectExpr(
        *block_keys,
        text_column,
        f"monotonically_increasing_id() AS {side}_id",
        f"size(grams) AS {side}_size",
        f"aggregate(grams, 0L, (bits, gram) -> bits | shiftleft(1L, gram & 63)) AS {side}_bits",
    )


def _compute_minhash_signatures(
    summary_df: DataFrame, block_keys: Sequence[str], side: str, n_sketches: int
) -> DataFrame:
    """Hash each sketch and its block into a ``signature``, keeping the summary but not the text."""
    # A sentinel common to all sets lets a 3-element set produce the same sketch as a 4-element set.
    members = array_append(_hashed_trigrams(f"{side}_text"), 0)
    seeded_df = summary_df.withColumn("members", members).withColumn(
        "seed", explode(sequence(lit(1), lit(n_sketches)))
    )
    sorted_hashes = sort_array(
        transform("members", lambda member: F.hash("seed", member))
    )
    block_values = [col(name).cast("string") for name in block_keys]
    signature = xxhash64(*block_values, F.slice(sorted_hashes, 1, SKETCH_SIZE)).alias(
        "signature"
    )
    return seeded_df.select(signature, f"{side}_bits", f"{side}_id", f"{side}_size")


def _join_on_signature(
    left: DataFrame, right: DataFrame, n_partitions: int
) -> DataFrame:
    """Join the summaries on ``signature``, salting signatures that are skewed on the left side."""
    left, max_salts = materialize(left), 4 * get_shuffle_partitions(left.sparkSession)
    skewed_signatures = (
        left.groupBy("signature").count().filter(col("count") > SLICE_TEXTS)
    )
    skewed_signatures = materialize(skewed_signatures)
    n_salts = expr(f"least(ceil(nvl(count, 1) / {SLICE_TEXTS}), {max_salts})")

    def salt_signatures(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt = left_join(rows, skewed_signatures, ["signature"]).withColumn(
            "slice", salt
        )
        salted_df = with_salt.withColumn("signature", xxhash64("signature", "slice"))
        return salted_df.select(*rows.columns).repartition(n_partitions, "signature")

    salted_left = salt_signatures(left, 1 + pmod(xxhash64("left_id"), n_salts))
    salted_right = salt_signatures(right, explode(sequence(lit(1), n_salts)))
    return salted_left.join(salted_right.hint("merge"), "signature")


def trigram_join(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    text: str,
    min_similarity: float,
    n_sketches: int = NUM_SKETCHES,
) -> DataFrame:
    """Return text pairs whose trigram Jaccard ``similarity`` is at least ``min_similarity``.

    The join is approximate: it may miss a few pairs, but returns no false positives. A signature is
    the ``SKETCH_SIZE`` smallest trigram hashes under one hash function (Broder's bottom-k sketch).
    Sets with similarity s share it with probability about s ** SKETCH_SIZE, and equal sets always
    do. Lower thresholds need a higher ``n_sketches``.

    Most signature collisions come from a single common word. Each bit that differs between two
    bitmaps implies a trigram that only one text has, which gives an upper bound on the similarity.
    That bound prunes nearly all such pairs within the join stage and never drops a true match.
    Only the remaining pairs are shuffled and joined back to their texts.
    """
    left_summaries, right_summaries = materialize_all(
        _with_trigram_summary(left, block_keys, text, "left"),
        _with_trigram_summary(right, block_keys, text, "right"),
    )
    collisions = _join_on_signature(
        _compute_minhash_signatures(left_summaries, block_keys, "left", n_sketches),
        _compute_minhash_signatures(right_summaries, block_keys, "right", n_sketches),
        get_num_partitions(
            left.sparkSession,
            n_sketches * (left_summaries.count() + right_summaries.count()),
            SKETCHES_PER_TASK,
        ),
    )
    total_size = expr("left_size + right_size")
    hamming_distance = expr("bit_count(left_bits ^ right_bits)")
    prefiltered = collisions.filter(
        (total_size - hamming_distance) / (total_size + hamming_distance)
        >= min_similarity
    )
    pairs = join(
        prefiltered.select("left_id", "right_id").distinct(),
        left_summaries,
        ["left_id"],
    )
    candidates = with_computed(
        join(pairs, right_summaries, ["right_id", *block_keys]).select(
            *block_keys, "left_text", "right_text"
        ),
        left_grams=trigrams("left_text"),
        right_grams=trigrams("right_text"),
    )
    return (
        candidates.withColumn("similarity", jaccard("left_grams", "right_grams"))
        .filter(col("similarity") >= min_similarity)
        .drop("left_grams", "right_grams")
    )


def phrase_join(texts: DataFrame, text: str, phrases: DataFrame) -> DataFrame:
    """Join each text to the ``phrases`` rows whose ``phrase`` array is one of its word n-grams.

    Each word is joined to the lengths of the phrases that start with it, and only those n-grams are
    extracted and joined. The work per text does not grow with the number of phrases. A phrase that
    occurs twice in a text produces two rows.
    """
    first_words = phrases.select(
        get("phrase", 0).alias("_word"), size("phrase").alias("_size")
    )
    word_positions = texts.withColumn("_words", words(text)).select(
        "*", posexplode("_words").alias("_at", "_word")
    )
    ngrams = (
        join(word_positions, first_words.distinct(), ["_word"])
        .filter("_at + _size <= size(_words)")
        .selectExpr(*texts.columns, "slice(_words, _at + 1, _size) AS phrase")
    )
    return join(ngrams, phrases, ["phrase"])
