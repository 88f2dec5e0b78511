"""Whitespace, case and accent normalization using Spark's built-in string functions."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    char_length,
    col,
    concat,
    floor,
    initcap,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    when,
)

Text = Column | str

# Unlike \s and trim(), this covers the no-break space and the other Unicode spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# ASCII equivalents of letters that have no Unicode decomposition.
STROKED_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "Ø": "O", "Ł": "L", "Đ": "D"}
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "ẞ": "SS", "Æ": "AE", "Œ": "OE"}

# The inclusive range of Hangul syllables, and their leading, vowel and trailing jamo.
_HANGUL_SYLLABLE_RANGE = ("\uac00", "\ud7a3")
_JAMO = [
    "".join(map(chr, range(first, first + count)))
    for first, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27))
]


def as_column(text: Text) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(text) if isinstance(text, str) else text


def replace_chain(
    text: Text, rules: Iterable[tuple[str, str]], *, regex: bool = False
) -> Column:
    """Apply ``(old, new)`` replacements in order, each in a single left-to-right pass."""
    result = as_column(text)
    replace = regexp_replace if regex else F.replace
    for old, new in rules:
        result = replace(result, lit(old), lit(new))
    return result


def trim_white_space(text: Text) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_extract(text, rf"(?s)\A{WHITE_SPACE}*+(.*[^{WHITE_SPACE}])?", 1)


def delete_white_space(text: Text) -> Column:
    """Remove all Unicode whitespace."""
    return regexp_replace(text, WHITE_SPACE, "")


def is_blank(text: Text) -> Column:
    """Check whether a string is empty or all whitespace. Null input returns null."""
    return as_column(text).rlike(rf"\A{WHITE_SPACE}*+\z")


def words(text: Text) -> Column:
    """Split a string on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def title_case(text: Text) -> Column:
    """Convert to title case, treating whitespace and hyphens as word boundaries."""
    # initcap only splits on plain spaces, so temporarily insert one after each word break.
    word_break = f"([-{WHITE_SPACE}])"
    spaced = regexp_replace(text, word_break, "$1 ")
    return regexp_replace(initcap(spaced), word_break + " ", "$1")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build the ``translate`` arguments that map accented characters to their base character."""
    mapping = dict(STROKED_LETTERS)
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            mapping[char] = STROKED_LETTERS.get(base, base)
    return "".join(mapping), "".join(mapping.values())


def _decompose_hangul(syllable: Column) -> Column:
    """Decompose a Hangul syllable into two or three jamo using the standard Unicode algorithm."""
    index = F.ascii(syllable) - ord(_HANGUL_SYLLABLE_RANGE[0])
    leading, vowel, trailing = (lit(chars) for chars in _JAMO)
    jamo = concat(
        substr(leading, 1 + floor(index / (21 * 28)).cast("int"), lit(1)),
        substr(vowel, 1 + floor(index / 28).cast("int") % 21, lit(1)),
        substr(trailing, index % 28, least(index % 28, lit(1))),
    )
    return when(syllable.between(*_HANGUL_SYLLABLE_RANGE), jamo).otherwise(syllable)


def fold_accents(text: Text) -> Column:
    """Decompose text, strip accents and expand ligatures such as ß and Æ, preserving case."""
    text = as_column(text)
    jamo_text = array_join(transform(split(text, ""), _decompose_hangul), "")
    decomposed = when(
        text.rlike(f"[{'-'.join(_HANGUL_SYLLABLE_RANGE)}]"), jamo_text
    ).otherwise(text)
    unaccented = regexp_replace(
        translate(decomposed, *_build_accent_mapping()), r"\p{M}", ""
    )
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, text).otherwise(replace_chain(unaccented, LIGATURES.items()))


def plain_words(text: Text) -> Column:
    """Tokenize a string into lowercase, unaccented words."""
    return words(fold_accents(lower(text)))


def trigrams(text: Text) -> Column:
    """Return the distinct character trigrams of a string, counting by code point."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
