"""64-bit hashing of words and n-grams, and a size-bounded membership filter over the hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

MAX_FILTER_BYTES = 2**23


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each value's bytes."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix, in place."""
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of its next element."""
    return mix_hashes(hashes * GOLDEN_RATIO_64 + next_hashes)


@dataclass(frozen=True)
class BitmapFilter:
    """A bitmap membership filter over hashes, with no false negatives and few false positives.

    Its size is capped at ``MAX_FILTER_BYTES`` so it can be broadcast. A larger set only raises the
    false positive rate; false positives must then be removed by an exact join.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> Self:
        """Build from about ``n_hashes`` rows with a long ``hash`` column, sized at a word per row."""
        n_words = min(1 << n_hashes.bit_length(), MAX_FILTER_BYTES // 8)
        word_index = shiftrightunsigned("hash", 6).bitwiseAND(n_words - 1).alias("word")
        bits = expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
        nonzero_words = hashes.groupBy(word_index).agg(bits).toArrow()
        words = np.zeros(n_words, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that might be in the set."""
        words = self.words.take((hashes >> 6 & len(self.words) - 1).view(np.int64))
        return (words >> (hashes & 63) & 1).astype(bool)
