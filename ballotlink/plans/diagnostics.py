"""Diagnostics for missed and false matches, used to correct rows and tune the normalized key."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    every,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    struct,
    substring,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.functions.keys import KEY_NORMALIZATION_STEPS
from ballotlink.functions.text import delete_white_space, fold_accents
from ballotlink.functions.values import first_matching_case, null_as_false
from ballotlink.layouts import PERSON_ID
from ballotlink.operators.columns import union_by_name, with_computed
from ballotlink.operators.duplicates import drop_all_duplicates
from ballotlink.operators.joins import join, with_membership_flags
from ballotlink.operators.quality import row_count_subquery, total
from ballotlink.operators.summaries import rollup_levels
from ballotlink.plans.linking import (
    read_profiles_and_persons,
    prepare_unlinked_rows_and_persons,
)
from ballotlink.plans.registry import persons_of, get_snapshot
from ballotlink.plans.terms import (
    PROFILE_SIDE,
    REGISTRY_SIDE,
    BALLOT_SLOT_KEYS,
    NORMALIZED_KEYS,
    NORMALIZED_ALIASED_KEYS,
)
from ballotlink.sources.tables import read_table, read_tables

# The linking rules used by the deliveries, mapped to their join keys.
LINK_RULES = {
    "slot": BALLOT_SLOT_KEYS,
    "exact_names": ("name", "number", "ballot_name"),
    "tolerant": NORMALIZED_KEYS,
    "tolerant_alias": NORMALIZED_ALIASED_KEYS,
}

# The keys that still match a person when one of a row's three keys is wrong.
NEAR_MISS_RULES = {
    "wrong_state": ("name_key", "number"),
    "wrong_number": ("name_key", "aliased_state_key"),
    "wrong_name": ("number", "aliased_state_key"),
}


def with_profile_and_registry_rows(
    pairs: DataFrame, profiles: DataFrame, registry: DataFrame
) -> DataFrame:
    """Inner join each pair to the profile and registry rows that it references."""
    with_profile = join(pairs, profiles, {"profile_row_id": "row_id"})
    return join(with_profile, registry, {"registry_row_id": "row_id"})


def unmatched_reasons(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Report to data collectors why each unlinked profile failed to match."""
    profiles, registry = read_tables(spark, data_dir, "profiles", "registry")
    unlinked, persons = prepare_unlinked_rows_and_persons(
        profiles, persons_of(registry, snapshot)
    )
    # An unlinked row matches no person on all three keys, so any registry match must be ineligible.
    registry_keys = REGISTRY_SIDE.select(
        get_snapshot(registry, snapshot), *NORMALIZED_ALIASED_KEYS
    )
    unlinked = with_membership_flags(
        unlinked, NORMALIZED_ALIASED_KEYS, not_eligible=registry_keys
    )
    for reason, join_keys in NEAR_MISS_RULES.items():
        unlinked = with_membership_flags(unlinked, join_keys, **{reason: persons})
    reasons = {
        "missing_field": isnull(concat(*NORMALIZED_ALIASED_KEYS)),
        **{reason: col(reason) for reason in ("not_eligible", *NEAR_MISS_RULES)},
    }
    return unlinked.select(
        "row_id", first_matching_case(reasons, "unknown").alias("reason")
    )


def match_rule_yield(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Count the linked and ambiguously linked profiles after each key normalization step.

    Rows and persons are aggregated per key, so the matching pairs are never materialized.
    """
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    keys = ("name", "number", "place")
    combined = union_by_name(
        PROFILE_SIDE.select(profiles, *keys).withColumn("is_row", lit(True)),
        REGISTRY_SIDE.select(persons, *keys).withColumn("is_row", lit(False)),
    )
    key_counts = (
        combined.dropna()
        .groupBy(col("name").alias("name_0"), "number", "place")
        .agg(
            count_if("is_row").alias("rows"), count_if(~col("is_row")).alias("persons")
        )
    )
    for i, step in enumerate(KEY_NORMALIZATION_STEPS):
        key_counts = key_counts.withColumn(f"name_{i + 1}", step(col(f"name_{i}")))
    name_columns = [f"name_{i}" for i in range(len(KEY_NORMALIZATION_STEPS) + 1)]
    matched_keys = (
        key_counts.select(
            "*", posexplode(array(*name_columns)).alias("n_steps", "name")
        )
        .groupBy("n_steps", *keys)
        .agg(F.sum("rows").alias("rows"), F.sum("persons").alias("persons"))
        .filter("rows > 0 AND persons > 0")
    )
    all_steps = spark.range(len(name_columns), numPartitions=1).selectExpr(
        "int(id) AS n_steps"
    )
    return (
        union_by_name(matched_keys, all_steps)
        .groupBy("n_steps")
        .agg(
            total("rows").alias("linked_rows"),
            total(when(col("persons") > 1, col("rows"))).alias("ambiguous_rows"),
            total("persons").alias("linked_persons"),
        )
    )


def match_key_collisions(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Find groups of persons whose normalized name and state keys collide.

    ``inseparable`` counts the persons who also share a ballot number.
    """
    keys = ("name_key", "state_key")
    persons = persons_of(read_table(spark, data_dir, "registry"), snapshot)
    person_keys = REGISTRY_SIDE.select(
        persons, PERSON_ID, *keys, "name", "number"
    ).dropna(subset=list(keys))
    subgroups = rollup_levels(
        person_keys,
        {"spelling": (*keys, "name"), "number": (*keys, "number")},
        size=count("*"),
        least_id=F.min(PERSON_ID),
    )
    is_spelling = col("level") == "spelling"
    shares_number = isnotnull("number") & (col("size") > 1)
    groups = subgroups.groupBy(*keys).agg(
        total(when(is_spelling, col("size"))).alias("persons"),
        count_if(is_spelling).alias("spellings"),
        F.min("least_id").alias("least_id"),
        total(when(shares_number, col("size"))).alias("inseparable"),
    )
    return groups.filter("persons > 1")


def place_alias_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    min_support: int = 2,
) -> DataFrame:
    """Infer which of the collectors' state labels are aliases of registry states.

    Each row whose name and number match exactly one person is a vote for that person's state. A
    label is reported if a differently spelled state has a majority of its votes and at least
    ``min_support`` of them.
    """
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    join_keys = ["name_key", "number"]
    unambiguous_persons = drop_all_duplicates(
        REGISTRY_SIDE.select(persons, *NORMALIZED_KEYS), join_keys
    )
    votes = (
        join(
            PROFILE_SIDE.select(profiles, *NORMALIZED_KEYS),
            unambiguous_persons,
            join_keys,
            null_safe=False,
        )
        .selectExpr("state_key_x AS label_key", "state_key_y AS registry_key")
        .dropna()
        .groupBy("label_key", "registry_key")
        .count()
    )
    labels = votes.groupBy("label_key").agg(
        max_by("registry_key", "count").alias("registry_key"),
        F.max("count").alias("support"),
        F.sum("count").alias("witnesses"),
    )
    supported = labels.filter(col("support") >= min_support)
    return supported.filter("registry_key != label_key AND 2 * support > witnesses")


def name_tokens(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Compute the IDF weight of each registered name token; rare tokens are strong match evidence."""
    persons = persons_of(read_table(spark, data_dir, "registry"), snapshot)
    tokenized = with_computed(persons, tokens=REGISTRY_SIDE.term("name_words"))
    is_first_occurrence = expr("array_position(tokens, token) = position + 1")
    counts = (
        tokenized.select("tokens", posexplode("tokens").alias("position", "token"))
        .groupBy("token")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_occurrence).alias("persons"),
            count_if(col("position") == 0).alias("as_first"),
        )
    )
    return counts.withColumn("weight", ln(row_count_subquery(persons) / col("persons")))


def match_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each linking rule against the labelled pairs."""
    labels, *source_tables = read_tables(
        spark, data_dir, "match_labels", "profiles", "registry"
    )
    pairs = with_profile_and_registry_rows(
        labels.filter(isnotnull("is_match")), *source_tables
    )
    keys = dict.fromkeys(key for rule_keys in LINK_RULES.values() for key in rule_keys)
    agreements = with_computed(
        pairs,
        **{
            key: null_as_false(PROFILE_SIDE.term(key) == REGISTRY_SIDE.term(key))
            for key in keys
        },
    )
    is_match = col("is_match")
    confusion_matrices = []
    for rule, rule_keys in LINK_RULES.items():
        is_predicted_match = reduce(and_, map(col, rule_keys))
        outcomes = {
            "tp": is_predicted_match & is_match,
            "fp": is_predicted_match & ~is_match,
            "fn": ~is_predicted_match & is_match,
            "tn": ~is_predicted_match & ~is_match,
        }
        counts = [
            count_if(condition).alias(outcome)
            for outcome, condition in outcomes.items()
        ]
        confusion_matrices.append(struct(lit(rule).alias("rule"), *counts))
    return (
        agreements.agg(array(*confusion_matrices).alias("tallies"))
        .select(inline("tallies"))
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS match_precision",
            "try_divide(tp, tp + fn) AS match_recall",
        )
    )


def spelling_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-character substitutions, insertions and deletions in confirmed matches' names."""
    labels, *source_tables = read_tables(
        spark, data_dir, "match_labels", "profiles", "registry"
    )
    labels_by_pair = labels.groupBy("profile_row_id", "registry_row_id")
    confirmed = labels_by_pair.agg(every("is_match").alias("confirmed")).filter(
        "confirmed"
    )
    names = with_computed(
        with_profile_and_registry_rows(confirmed, *source_tables),
        listed=delete_white_space(fold_accents(lower("nm_candidato"))),
        typed=delete_white_space(fold_accents(lower("figure_name"))),
    )
    char_matches_sql = (
        "zip_with(split(listed, ''), split(typed, ''), (a, b) -> a <=> b)"
    )
    edits = names.filter(levenshtein("listed", "typed", 1) == 1).selectExpr(
        "listed", "typed", f"int(array_position({char_matches_sql}, false)) AS position"
    )

    def get_edited_char(column: str, other_column: str) -> Column:
        is_shorter = length(column) < length(other_column)
        return when(is_shorter, "").otherwise(substring(column, col("position"), 1))

    return edits.groupBy(
        get_edited_char("listed", "typed").alias("registry_char"),
        get_edited_char("typed", "listed").alias("profile_char"),
    ).agg(count("*").alias("n_pairs"))
