"""Link profiles missed by the tolerant match key, using a model trained on labelled pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnull,
    least,
    lit,
    min_by,
    struct,
)

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import DELIVERY_COLUMNS, PERSON_ID
from ballotlink.models.pair_classifier import (
    FEATURES,
    build_labelled_pairs,
    build_pair_features,
    with_comparison_fields,
)
from ballotlink.models.scorecard import CrossFittedScorecard, count_labels_by_pattern
from ballotlink.operators.columns import alias_columns
from ballotlink.operators.joins import join, left_join, semi_join, tiled_join
from ballotlink.plans.backlog import registry_verdicts, with_outcome
from ballotlink.plans.publishing import to_delivery_schema
from ballotlink.plans.registry import is_eligible, persons_of, get_snapshot
from ballotlink.plans.reviews import write_review_sheet
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize_all
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

MODEL_NAME = "learned_recovery"
THRESHOLD_NAME = f"models/{MODEL_NAME}_threshold"
UNCERTAIN_LINKS_EXPORT = "exports/doubtful_links"
# Matches scoring below this are never proposed.
MIN_CANDIDATE_SCORE = 0.1

# A profile is compared with every person who shares at least one of these keys, so blocking
# tolerates an error in any single field and in most pairs of fields.
BLOCKING_KEYS = (
    ("number", "place"),
    ("name_key", "number"),
    ("name_key", "place"),
    ("name_key", "ballot_key"),
    ("ballot_key", "number"),
    ("ballot_key", "place", "office"),
)


def _explode_blocking_keys(df: DataFrame, id_col: str) -> DataFrame:
    key_exprs = [
        concat(
            *[
                part
                for term in blocking_key
                for part in (lit(f"\0{term}="), f"fields.{term}")
            ]
        )
        for blocking_key in BLOCKING_KEYS
    ]
    exploded = df.select(id_col, "fields", explode(array(*key_exprs)).alias("block"))
    return exploded.filter("block IS NOT NULL")


def find_best_person_matches(
    profiles: DataFrame, persons: DataFrame, model: CrossFittedScorecard
) -> DataFrame:
    """Return ``row_id``, the best person's ID and ``score`` for each profile with a plausible match.

    A profile matches at most one person, so the odds are normalized across its possible matches
    and a close runner-up lowers the score.
    """
    ids = ("row_id", PERSON_ID)
    pairs = tiled_join(
        _explode_blocking_keys(profiles, ids[0]),
        _explode_blocking_keys(persons, ids[1]),
        ["block"],
        ids,
    )
    prob = least(model.score(), lit(1 - 1e-9))
    odds = pairs.select(*ids, *alias_columns(build_pair_features())).withColumn(
        "odds", prob / (1 - prob)
    )
    return (
        odds.select(*ids, "odds")
        .distinct()
        .groupBy("row_id")
        .agg(
            min_by(PERSON_ID, struct(-col("odds"), PERSON_ID)).alias(PERSON_ID),
            F.round(F.max("odds") / (1 + F.sum("odds")), 9).alias("score"),
        )
        .filter(col("score") >= MIN_CANDIDATE_SCORE)
    )


def evaluate_accepted_links(
    decisions: DataFrame, person_rows: DataFrame, labels: DataFrame
) -> dict:
    """Compute precision and recall over the labels that join to both ``decisions`` and ``person_rows``."""
    expected_ids = person_rows.selectExpr(
        "row_id AS registry_row_id", f"{PERSON_ID} AS meant"
    )
    labelled = join(
        labels.filter("is_match IS NOT NULL"), expected_ids, ["registry_row_id"]
    )
    labelled = join(labelled, decisions, {"profile_row_id": "row_id"}).selectExpr(
        "is_match", f"decision = 'accept' AND {PERSON_ID} = meant AS is_accepted"
    )
    true_positives = "count_if(is_match AND is_accepted)"
    metrics = labelled.selectExpr(
        "count_if(is_match) AS true_labels",
        f"try_divide({true_positives}, count_if(is_accepted)) AS precision",
        f"try_divide({true_positives}, count_if(is_match)) AS recall",
    )
    return metrics.first().asDict()


def learned_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    train: bool = True,
    threshold: float = 0.7,
) -> DataFrame:
    """Propose a person for each unmatched profile; accept confident links and export the rest for review.

    Each profile is scored by a model trained without its labels, so the reported metrics are held
    out. Training saves the model and the acceptance ``threshold``; without ``train``, both are
    loaded from ``out_dir``.
    """
    tables = read_tables(spark, data_dir, "profiles", "registry", "match_labels")
    profiles, registry, labels = tables
    store = Store(spark, out_dir)
    if train:
        pattern_counts = count_labels_by_pattern(
            build_labelled_pairs(profiles, registry, labels), FEATURES
        )
        CrossFittedScorecard.fit(FEATURES, pattern_counts).save(store, MODEL_NAME)
        store.save_json({"threshold": threshold}, THRESHOLD_NAME)
    model = CrossFittedScorecard.load(store, MODEL_NAME)
    threshold = store.load_json(THRESHOLD_NAME)["threshold"]

    outcomes = with_outcome(profiles, registry_verdicts(registry, snapshot))
    unmatched, persons = materialize_all(
        with_comparison_fields(
            outcomes.filter("outcome = 'unmatched'").drop(PERSON_ID),
            PROFILE_SIDE,
            "fields",
        ),
        with_comparison_fields(persons_of(registry, snapshot), REGISTRY_SIDE, "fields"),
    )
    cases = {"none": isnull("score"), "accept": col("score") >= threshold}
    decision = first_matching_case(cases, "review").alias("decision")
    proposals = left_join(
        unmatched, find_best_person_matches(unmatched, persons, model), ["row_id"]
    )
    proposals = proposals.select("row_id", *DELIVERY_COLUMNS, "score", decision)
    decisions = store.save(proposals, "learned_links", snapshot, parts=col("decision"))

    accepted = to_delivery_schema(decisions.filter("decision = 'accept'"))
    uncertain = join(
        decisions.filter("decision = 'review'"), persons.drop("fields"), [PERSON_ID]
    )
    person_rows = semi_join(
        get_snapshot(registry, snapshot).filter(is_eligible()), persons, [PERSON_ID]
    )
    run_concurrently(
        spark,
        lambda: store.save(accepted, "accepted_links", snapshot),
        lambda: write_review_sheet(
            store, uncertain, PERSON_ID, snapshot, UNCERTAIN_LINKS_EXPORT
        ),
        lambda: store.report(
            MODEL_NAME, evaluate_accepted_links(decisions, person_rows, labels)
        ),
    )
    return decisions.select("row_id", PERSON_ID, "score", "decision")
