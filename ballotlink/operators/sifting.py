"""Bloom filter joins that avoid shuffling rows that definitely have no match.

Spark's built-in runtime filters only discard rows, so they cannot be used for an anti join. Here a
Bloom filter on the other table's join keys splits the input: rejected rows bypass the shuffle, and
only the rest go through an exact join. The filter uses two bytes per key, so it works for tables
that are far too large to broadcast. It is a blocked Bloom filter: all bits for a key lie in one
64-bit word, so a probe is one lookup in generated code (Putze, Sanders and Singler, WEA 2007).

The filter never exceeds its byte limit. Additional keys reduce the bits available per key, which
only raises the false positive rate and sends more rows to the exact join.
"""

from math import comb, exp
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    expr,
    get,
    shiftrightunsigned,
    xxhash64,
)

from ballotlink.operators.columns import conform_to_template, quoted, with_computed
from ballotlink.operators.joins import JoinKeys, anti_join, normalize_join_keys

MAX_FILTER_BYTES = 2**25

# These settings give a false positive rate of about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
# Above this false positive rate, the filter is not worth a second scan of the input.
_MAX_FALSE_POSITIVE_RATE = 0.5


class BloomSplit(NamedTuple):
    """Input rows split into possible matches (``doubtful``) and definite misses (``absent``)."""

    doubtful: DataFrame
    absent: DataFrame


class BloomFilterParams(NamedTuple):
    """A Bloom filter's false positive rate, bits set per key and size in 64-bit words."""

    pass_rate: float
    n_bits: int
    n_words: int

    @classmethod
    def best_for(cls, n_keys: int, max_bytes: int) -> Self:
        """Pick the most selective filter within ``max_bytes``; a zero-word one passes every key."""
        n_words = min(1 + n_keys // _KEYS_PER_WORD, max_bytes // 8)
        if not n_words:
            return cls(1.0, 0, 0)
        bit_counts = range(1, _BITS_PER_KEY + 1)
        return min(
            cls(_false_positive_rate(n_keys / n_words, n_bits), n_bits, n_words)
            for n_bits in bit_counts
        )

    def word(self) -> Column:
        """Return the index of the word that ``_hash`` maps to."""
        return (shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % self.n_words).cast(
            "int"
        )

    def bits(self) -> Column:
        """Return the bitmask that ``_hash`` sets in its word."""
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(self.n_bits)
        ]
        return expr(" | ".join(bit_exprs))


def _false_positive_rate(keys_per_word: float, n_bits: int) -> float:
    """Estimate the rate by inclusion-exclusion over unset bits, assuming Poisson keys per word."""
    prob_unset = (63 / 64) ** n_bits
    return sum(
        (-1) ** n * comb(n_bits, n) * exp(keys_per_word * (prob_unset**n - 1))
        for n in range(n_bits + 1)
    )


def _choose_filter_params(keys_df: DataFrame, max_bytes: int) -> BloomFilterParams:
    """Size the filter by the cheap row count, or by estimated distinct keys if that won't fit."""
    n_keys = keys_df.count()
    if 8 * n_keys > _KEYS_PER_WORD * max_bytes:
        (n_keys,) = keys_df.agg(approx_count_distinct(xxhash64("*"))).first()
    return BloomFilterParams.best_for(n_keys, max_bytes)


def _build_bloom_filter(keys_df: DataFrame, params: BloomFilterParams) -> Column:
    """Build the filter as an array column. Tasks merge the bits, so only words are collected."""
    hashes = with_computed(keys_df, _hash=xxhash64("*"))
    nonzero_words = hashes.groupBy(params.word()).agg(bit_or(params.bits())).toArrow()
    words = np.zeros(params.n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    # A scalar subquery is sent to the tasks like a literal, but is not inlined in the plan string.
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    return keys_df.sparkSession.createDataFrame(filter_table).scalar()


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, on: JoinKeys, max_bytes: int = MAX_FILTER_BYTES
) -> BloomSplit:
    """Split rows into possible matches and definite misses without a shuffle. Keys are null-safe.

    If a filter of ``max_bytes`` would pass most absent keys, or the join key types differ, no
    filter is built and all rows are returned as ``doubtful``. Both inputs are scanned more than
    once, so they should be read from storage.
    """
    key_mapping = normalize_join_keys(on)
    left_keys = conform_to_template(rows, list(key_mapping))
    right_keys = conform_to_template(other, list(key_mapping.values()))
    types_match = all(
        left[1] == right[1] for left, right in zip(left_keys.dtypes, right_keys.dtypes)
    )
    if (
        not types_match
        or (params := _choose_filter_params(right_keys, max_bytes)).pass_rate
        > _MAX_FALSE_POSITIVE_RATE
    ):
        return BloomSplit(rows, rows.limit(0))
    hashed_df = with_computed(rows, _hash=xxhash64(*map(quoted, key_mapping)))
    might_match = (
        get(_build_bloom_filter(right_keys, params), params.word()).bitwiseAND(
            params.bits()
        )
        == params.bits()
    )
    return BloomSplit(
        hashed_df.filter(might_match).drop("_hash"),
        hashed_df.filter(~might_match).drop("_hash"),
    )


def bloom_anti_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    *,
    null_safe: bool = True,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the same rows as :func:`anti_join`, with nearly all of them bypassing the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, other, on, max_bytes)
    return anti_join(candidates_df, other, on, null_safe=null_safe).union(unmatched_df)
