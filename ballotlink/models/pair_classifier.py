"""Supervised classifier that predicts whether a profile and a registry row are the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    levenshtein,
    lit,
    struct,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.functions.values import first_matching_case
from ballotlink.models.scorecard import (
    CrossFittedScorecard,
    assign_fold,
    level,
    count_labels_by_pattern,
)
from ballotlink.operators.columns import alias_columns
from ballotlink.operators.joins import tiled_join
from ballotlink.operators.similarity import jaccard
from ballotlink.plans.diagnostics import with_profile_and_registry_rows
from ballotlink.plans.registry import get_snapshot
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE, BALLOT_SLOT_KEYS, Side
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize, materialize_all
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

MODEL_NAME = "match_classifier"
PAIR_KEY = ("profile_row_id", "registry_row_id")

# Unlabelled pairs are compared only if they agree on these fields.
BLOCKING_KEY = ("number", "place")

FEATURES = {
    "name_level": 8,
    "ballot_level": 8,
    "number_level": 3,
    "place_level": 3,
    "office_level": 3,
    "party_level": 3,
}


def with_comparison_fields(df: DataFrame, side: Side, output_col: str) -> DataFrame:
    """Add a struct column with the fields needed to compute the pair features."""
    terms = (
        "name_key",
        "name_words",
        "ballot_key",
        "ballot_words",
        *BALLOT_SLOT_KEYS,
        "party_name",
    )
    return df.withColumn(
        output_col, struct(*[side.term(term).alias(term) for term in terms])
    )


def _get_field_pair(field: str) -> tuple[Column, Column]:
    return col(f"fields_x.{field}"), col(f"fields_y.{field}")


def _agreement_level(field: str) -> Column:
    """Return the field's agreement level: 0 if equal, 1 if different, 2 if missing."""
    left, right = _get_field_pair(field)
    return level(left == right, left != right)


def _similarity_level(key: str, words: str) -> Column:
    """Return a similarity level: same words (0), same key (1), typo (2), Jaccard bins (3-6), missing (7)."""
    similarity = coalesce(jaccard(*_get_field_pair(words)), lit(0.0))
    return (
        when(_agreement_level(key) == 2, 7)
        .when(_agreement_level(key) == 0, _agreement_level(words))
        .when(levenshtein(*_get_field_pair(key), 2) >= 0, 2)
        .otherwise(6 - ceil(3 * similarity).cast("int"))
    )


def build_pair_features() -> dict[str, Column]:
    """Build the fold and ``FEATURES`` columns from ``fields_x`` (profile) and ``fields_y`` (registry)."""
    return {
        "fold": assign_fold("fields_x.name_key", "fields_x.number"),
        "name_level": _similarity_level("name_key", "name_words"),
        "ballot_level": _similarity_level("ballot_key", "ballot_words"),
        "number_level": _agreement_level("number"),
        "place_level": _agreement_level("place"),
        "office_level": _agreement_level("office"),
        "party_level": _agreement_level("party_name"),
    }


def build_labelled_pairs(
    profiles: DataFrame, registry: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the features of each labelled pair, with its ``positives`` and ``negatives`` counts."""
    is_match = col("is_match")
    label_counts = labels.groupBy(*PAIR_KEY).agg(
        count_if(is_match).alias("positives"), count_if(~is_match).alias("negatives")
    )
    pairs = with_comparison_fields(
        with_profile_and_registry_rows(label_counts, profiles, registry),
        PROFILE_SIDE,
        "fields_x",
    )
    pairs = with_comparison_fields(pairs, REGISTRY_SIDE, "fields_y")
    return materialize(
        pairs.select(
            *label_counts.columns,
            "snapshot_label",
            *alias_columns(build_pair_features()),
        )
    )


def build_candidate_pairs(profiles: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the features of each profile-registry pair that agrees on ``BLOCKING_KEY``."""

    def prepare_side(df: DataFrame, side: Side, id_col: str) -> DataFrame:
        columns = [
            f"row_id AS {id_col}",
            "fields",
            *[f"fields.{term}" for term in BLOCKING_KEY],
        ]
        return with_comparison_fields(df, side, "fields").selectExpr(*columns)

    profile_fields, registry_fields = materialize_all(
        prepare_side(profiles, PROFILE_SIDE, PAIR_KEY[0]),
        prepare_side(registry, REGISTRY_SIDE, PAIR_KEY[1]),
    )
    pairs = tiled_join(
        profile_fields, registry_fields, BLOCKING_KEY, PAIR_KEY, null_safe=False
    )
    return pairs.select(*PAIR_KEY, *alias_columns(build_pair_features()))


def read_pairs(spark: SparkSession, data_dir: str, snapshot: str) -> list[DataFrame]:
    """Read the input tables and return the snapshot's candidate pairs and all labelled pairs."""
    tables = read_tables(spark, data_dir, "profiles", "registry", "match_labels")
    profiles, registry, labels = tables
    return run_concurrently(
        spark,
        lambda: build_candidate_pairs(profiles, get_snapshot(registry, snapshot)),
        lambda: build_labelled_pairs(profiles, registry, labels),
    )


def match_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    train: bool = True,
) -> DataFrame:
    """Score every pair that shares a ballot number and a state, or that has been labelled.

    Training saves the model and reports its metrics on held-out labels. Without ``train``, the
    model is loaded from ``out_dir``.
    """
    candidate_pairs, labelled = read_pairs(spark, data_dir, snapshot)
    store = Store(spark, out_dir)
    if train:
        pattern_counts = count_labels_by_pattern(labelled, FEATURES)
        model = CrossFittedScorecard.fit(FEATURES, pattern_counts)
        model.save(store, MODEL_NAME)
        store.report(MODEL_NAME, model.held_out_quality(pattern_counts))
    score = CrossFittedScorecard.load(store, MODEL_NAME).score()
    in_block = (col("snapshot_label") == snapshot) & expr(
        "number_level + place_level = 0"
    )
    all_pairs = candidate_pairs.union(
        labelled.filter(~in_block).select(*candidate_pairs.columns)
    )
    return all_pairs.select(*PAIR_KEY, score.alias("score")).selectExpr(
        "*", "score >= 0.5 predicted"
    )


def suspect_labels(
    spark: SparkSession, data_dir: str, *, doubt: float = 0.9
) -> DataFrame:
    """Find possibly mislabelled pairs that should be reviewed before retraining.

    A pair is ``contradicted`` if it has both positive and negative labels, and ``disputed`` if its
    out-of-fold model gives the opposite label a probability of at least ``doubt``.
    """
    tables = read_tables(spark, data_dir, "profiles", "registry", "match_labels")
    labelled = build_labelled_pairs(*tables)
    score = col("score")
    reasons = {
        "contradicted": expr("positives > 0 AND negatives > 0"),
        "disputed": when(col("positives") > 0, 1 - score).otherwise(score) >= doubt,
    }
    return (
        labelled.filter("positives + negatives > 0")
        .withColumn(
            "score",
            CrossFittedScorecard.fit(
                FEATURES, count_labels_by_pattern(labelled, FEATURES)
            ).score(),
        )
        .select(
            *PAIR_KEY,
            "positives",
            "negatives",
            score,
            first_matching_case(reasons).alias("reason"),
        )
        .filter(isnotnull("reason"))
    )
