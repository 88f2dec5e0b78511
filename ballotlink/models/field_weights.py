"""Unsupervised estimation of per-field match weights.

The model is the two-class mixture of Fellegi and Sunter ("A Theory for Record Linkage", 1969).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.layouts import build_schema
from ballotlink.operators.columns import create_literal_df
from ballotlink.operators.pair_counts import count_pairs
from ballotlink.plans.linking import read_profiles_and_persons
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE
from ballotlink.sources.folders import materialize_all

# Maps each weighted field to the term that is compared for equality.
FIELDS = {
    "name": "name_key",
    "ballot_name": "ballot_key",
    "place": "place",
    "office": "office",
}

# Initial EM parameters, and the bounds that keep estimates away from 0 and 1.
START_MATCH_SHARE = 0.1
START_M = 0.9
START_U = 0.1
PROBABILITY_BOUNDS = (0.000001, 0.999999)

_WEIGHTS_SCHEMA = build_schema(
    "field", *[(name, DoubleType()) for name in ("m", "u", "match_share")]
)


def count_agreement_patterns(
    left: DataFrame, right: DataFrame, blocking_key: str, columns: Sequence[str]
) -> list[int]:
    """Count within-block pairs per exact agreement pattern, indexed by bitmask (bit i is column i).

    Pairs are never materialized. The number agreeing on *at least* a set of columns comes from
    multiplying the two sides' group sizes, and inclusion-exclusion then gives the exact counts.
    """
    masks = range(2 ** len(columns))
    block_masks = [mask | 1 << len(columns) for mask in masks]
    at_least_counts = count_pairs(
        *materialize_all(left, right), [*columns, blocking_key], block_masks
    )
    counts = [at_least_counts[mask].pairs for mask in block_masks]
    for bit in (1 << position for position in range(len(columns))):
        for mask in masks:
            if not mask & bit:
                counts[mask] -= counts[mask | bit]
    return counts


def fit_mixture(
    counts: Sequence[int], iterations: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the mixture to the output of :func:`count_agreement_patterns` by expectation-maximisation.

    Returns each field's agreement rate among matches (m) and non-matches (u), and the proportion
    of pairs that are matches.
    """
    n_fields = len(counts).bit_length() - 1
    pair_counts = np.array(counts, dtype=float)
    agrees = np.arange(len(counts))[:, None] >> np.arange(n_fields) & 1
    m = np.full(n_fields, START_M)
    u = np.full(n_fields, START_U)
    match_share = START_MATCH_SHARE
    for _ in range(iterations):
        p_match = match_share * np.where(agrees, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(agrees, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            pair_counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        m, u = (
            np.clip(weight @ agrees / weight.sum(), *PROBABILITY_BOUNDS)
            for weight in (matches, non_matches)
        )
        match_share = float(
            np.clip(matches.sum() / pair_counts.sum(), *PROBABILITY_BOUNDS)
        )
    return m, u, match_share


def match_weights_em(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    iterations: int = 20
) -> DataFrame:
    """Estimate each field's match weight over all profile-person pairs that share a ballot number."""
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    terms = list(FIELDS.values())
    counts = count_agreement_patterns(
        PROFILE_SIDE.select(profiles, "number", *terms),
        REGISTRY_SIDE.select(persons, "number", *terms),
        "number",
        terms,
    )
    if not any(counts):
        return create_literal_df(spark, [], _WEIGHTS_SCHEMA)
    m, u, match_share = fit_mixture(counts, iterations)
    rows = [(*row, match_share) for row in zip(FIELDS, m.tolist(), u.tolist())]
    return create_literal_df(spark, rows, _WEIGHTS_SCHEMA)
