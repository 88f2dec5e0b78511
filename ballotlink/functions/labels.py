"""Normalize state and office labels across data sources."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
)

from ballotlink.election import COUNTRY, OFFICE_TITLE_MAPPING, PLACE_NAME_REPLACEMENTS
from ballotlink.functions.text import (
    Text,
    as_column,
    fold_accents,
    replace_chain,
    title_case,
    trim_white_space,
)


def normalize_place(state: Text) -> Column:
    """Normalize a state label, e.g. ``RIO DE TAUVÁ`` to ``Rio de Tauva``. Idempotent."""
    cleaned = replace_chain(
        title_case(trim_white_space(fold_accents(state))), PLACE_NAME_REPLACEMENTS
    )
    return regexp_replace(cleaned, rf"(?s)\A.*{COUNTRY}.*\z", COUNTRY)


def _map_label(label: Text, mapping: Mapping[str, str]) -> Column:
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return lookup[as_column(label)]


def normalize_office(office: Text) -> Column:
    """``DEPUTADO ESTADUAL`` becomes ``Deputado do estado``. Applying it again changes nothing."""
    # Fast path: most labels are in the registry's uppercase or already canonical, so skip cleanup.
    common_labels = {
        variant: canonical
        for label, canonical in OFFICE_TITLE_MAPPING.items()
        for variant in (canonical, label.upper())
    }
    cleaned = title_case(trim_white_space(office))
    return coalesce(
        _map_label(office, common_labels),
        _map_label(cleaned, OFFICE_TITLE_MAPPING),
        cleaned,
    )


def state_code(district_code: Text) -> Column:
    """Extract everything after the first ``ed:`` in a district code, or null if it has no state."""
    return get(split(district_code, "ed:", 2), 1)
