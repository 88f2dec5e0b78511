"""Shared definitions of the fields and match keys used to compare profiles with registry rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from ballotlink.election import STATE_ALIASES
from ballotlink.functions.keys import match_key_with_aliases, match_key
from ballotlink.functions.labels import normalize_office, normalize_place
from ballotlink.functions.text import plain_words
from ballotlink.operators.columns import with_computed

# Identifies a position on the ballot; not unique, since a few people may share one.
BALLOT_SLOT_KEYS = ("number", "place", "office")
# Two collected rows that agree on these keys refer to the same candidate.
IDENTITY_KEYS = ("name", "number", "office", "place")
# Spelling-tolerant join keys, without and with state aliases resolved.
NORMALIZED_KEYS = ("name_key", "number", "state_key")
NORMALIZED_ALIASED_KEYS = ("name_key", "number", "aliased_state_key")

# Maps each derived key to its source field and the function that derives it.
_DERIVED_KEYS = {
    "name_key": ("name", match_key),
    "ballot_key": ("ballot_name", match_key),
    "name_words": ("name", plain_words),
    "ballot_words": ("ballot_name", plain_words),
    "state_key": ("state", match_key),
    "aliased_state_key": (
        "state",
        lambda state: match_key_with_aliases(state, STATE_ALIASES),
    ),
    "place": ("state", normalize_place),
    "office": ("office_label", normalize_office),
}


@cache
def _get_key_expression(derive: Callable[[str], Column], column: str) -> Column:
    """Return a key expression, cached because building one takes hundreds of JVM calls."""
    return derive(column)


@dataclass(frozen=True)
class Side:
    """Maps the comparison fields to their column names in one source schema."""

    name: str
    ballot_name: str
    number: str
    state: str
    office_label: str
    party_name: str

    def term(self, key: str) -> Column:
        """Return the expression for a raw field, a derived match key or a normalised label."""
        field, derive = _DERIVED_KEYS.get(key, (key, col))
        return _get_key_expression(derive, getattr(self, field))

    def add(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add one column for each named field or derived key."""
        return with_computed(df, **{key: self.term(key) for key in keys})

    def signed(self, df: DataFrame) -> DataFrame:
        """Add ``signature``, a struct of ``NORMALIZED_ALIASED_KEYS``; null if any key is blank."""
        is_complete = expr(
            " AND ".join(f"{key} != ''" for key in NORMALIZED_ALIASED_KEYS)
        )
        signature = when(is_complete, struct(*NORMALIZED_ALIASED_KEYS))
        keyed = self.add(df, *NORMALIZED_ALIASED_KEYS)
        return keyed.withColumn("signature", signature).drop(*NORMALIZED_ALIASED_KEYS)

    def select(self, df: DataFrame, *names: str) -> DataFrame:
        """Select the named columns, deriving any that the DataFrame does not already have."""
        missing_keys = [name for name in names if name not in df.columns]
        return self.add(df, *missing_keys).selectExpr(*names)


PROFILE_SIDE = Side(
    "figure_name", "nome_urna", "figure_id", "district_id", "office_title", "party"
)
REGISTRY_SIDE = Side(
    "nm_candidato",
    "nm_urna_candidato",
    "nr_candidato",
    "nm_ue",
    "ds_cargo",
    "nm_partido",
)
