"""Normalized match keys that turn fuzzy matching into an equi-join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha2,
    to_json,
)

from ballotlink.functions.text import (
    Text,
    as_column,
    delete_white_space,
    fold_accents,
    replace_chain,
)

# (old, new) replacements for spellings that collectors often confuse, applied in order.
SPELLING_REPLACEMENTS = (("s", ""), ("z", ""), ("ll", "l"), ("nn", "n"))


def _make_replace_step(rule: tuple[str, str]) -> Callable[[Column], Column]:
    return lambda text: replace_chain(text, [rule])


KEY_NORMALIZATION_STEPS = (
    lower,
    fold_accents,
    *map(_make_replace_step, SPELLING_REPLACEMENTS),
    delete_white_space,
)


def match_key(text: Text) -> Column:
    """Build a join key that ignores case, accents, whitespace and common spelling variants.

    For example, ``Luíz Souza`` matches ``LUIS SOUSA`` and ``Anna`` matches ``Ana``.
    Whitespace is removed last, so this is not idempotent: always pass the raw text.
    """
    key = as_column(text)
    for step in KEY_NORMALIZATION_STEPS:
        key = step(key)
    return key


def match_key_with_aliases(text: Text, aliases: Mapping[str, str]) -> Column:
    """Build a match key, resolving each label in ``aliases`` to its canonical label."""
    key = match_key(text)
    for alias, canonical in aliases.items():
        # An anchored replace references the key expression once; when/otherwise would duplicate it.
        alias_pattern = concat(lit(r"\A\Q"), match_key(lit(alias)), lit(r"\E\z"))
        replacement = regexp_replace(match_key(lit(canonical)), r"[\\$]", r"\\$0")
        key = regexp_replace(key, alias_pattern, replacement)
    return key


def composite_key(*values: Text, separator: str = "_", missing: str = "NA") -> Column:
    """Concatenate values into a human-readable key. Different inputs can collide."""
    return concat_ws(separator, *[coalesce(value, lit(missing)) for value in values])


def fingerprint(*values: Text) -> Column:
    """Return a collision-resistant SHA-256 hash of the values that is stable across runs."""
    return sha2(to_json(array(*values)), 256)
