"""Language-independent surface features of lines and documents."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballotlink.llm.arrays import TokenizedTexts, to_byte_buffer, segment_sums

SYMBOLS = "#*$%&|<>"
# Boilerplate phrases found in banners, footers and calls to action.
NOTICE_PATTERN = (
    r"©|all rights reserved|copyright \d|privacy policy|terms of (?:use|service)|uses? cookies"
    r"|accept (?:all|cookies)|enable javascript|our newsletter|subscribe (?:now|to)"
    r"|sign (?:in|up)\b|click here|read more|share (?:this|on)|follow us|advertisement|sponsored"
    r"|leave a (?:reply|comment)"
)
# A match counts for its surrounding sentence, estimated at this multiple of the match length.
_NOTICE_MATCH_SPAN = 10

SHAPE_FEATURES = (
    "length",
    "word_length",
    "symbols",
    "punctuation",
    "digits",
    "letterless_words",
    "shouted_words",
    "capitalised_words",
    "stuttered_words",
)


def count_chars(characters: str, words: pa.Array) -> np.ndarray:
    """Count the occurrences of the given ASCII characters in each word."""
    data, offsets = to_byte_buffer(words)
    return segment_sums(
        np.isin(np.arange(256), list(characters.encode()))[data], offsets
    )


def notice_ratio(texts: pa.Array) -> np.ndarray:
    """Estimate the fraction of each text, from 0 to 1, that consists of boilerplate notices."""
    match_indices = np.flatnonzero(
        pc.match_substring_regex(texts, NOTICE_PATTERN, ignore_case=True)
    )
    matched = texts.take(match_indices)
    ratios = np.zeros(len(texts))
    stripped = pc.replace_substring_regex(matched, f"(?i){NOTICE_PATTERN}", "")
    ratios[match_indices] = (
        1 - pc.utf8_length(stripped).to_numpy() / pc.utf8_length(matched).to_numpy()
    )
    return np.minimum(_NOTICE_MATCH_SPAN * ratios, 1)


def compute_shape_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row of ``SHAPE_FEATURES`` in [0, 1] per text, all 0 for a text without words."""
    vocab = words.distinct
    lengths = pc.utf8_length(vocab).to_numpy()
    n_punct = count_chars(string.punctuation, vocab)
    n_digits = count_chars(string.digits, vocab)
    n_chars = words.sums(lengths)
    per_char = 1 / np.maximum(n_chars, 1)
    per_word = 1 / np.maximum(words.sizes, 1)
    repeats_previous = np.zeros(len(words.codes) + 1, bool)
    repeats_previous[1:-1] = words.codes[1:] == words.codes[:-1]
    repeats_previous[words.offsets] = False
    return np.column_stack(
        [
            np.minimum(np.log1p(words.sizes) / 6, 1),
            np.minimum(n_chars * per_word / 10, 1),
            words.sums(count_chars(SYMBOLS, vocab)) * per_char,
            words.sums(n_punct) * per_char,
            words.sums(n_digits) * per_char,
            words.sums(n_punct + n_digits == lengths) * per_word,
            words.sums(pc.utf8_is_upper(vocab).to_numpy(False) & (lengths > 2))
            * per_word,
            words.sums(pc.utf8_is_title(vocab).to_numpy(False)) * per_word,
            segment_sums(repeats_previous, words.offsets) * per_word,
        ]
    )
