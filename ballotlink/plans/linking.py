"""Exact and fuzzy record linkage between profiles and the persons in a registry snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    max_by,
    min_by,
    shiftright,
    size,
    struct,
    substring,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.functions.text import words
from ballotlink.functions.urls import is_placeholder
from ballotlink.layouts import PERSON_ID
from ballotlink.operators.assignment import assign_closest
from ballotlink.operators.columns import with_computed
from ballotlink.operators.duplicates import split_duplicates
from ballotlink.operators.joins import anti_join, join, left_join, tiled_join
from ballotlink.operators.linkage import link_in_passes, with_unique_match
from ballotlink.operators.similarity import (
    edit_distance_join,
    phrase_join,
    trigram_join,
)
from ballotlink.plans.registry import persons_of
from ballotlink.plans.terms import (
    PROFILE_SIDE,
    REGISTRY_SIDE,
    BALLOT_SLOT_KEYS,
    NORMALIZED_ALIASED_KEYS,
)
from ballotlink.sources.folders import materialize, materialize_all
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

# Join keys for each matching pass, from strictest to loosest.
MATCH_PASSES = (
    ("name", "number", "place"),
    ("name_key", "number", "place"),
    ("ballot_key", "number", "place"),
    ("name_key", "place", "office"),
    ("name_key", "number"),
)

# Golden record columns that take the most recently collected non-null value.
LATEST_VALUE_COLUMNS = ("nome_urna", "party_id", "ocd_id")


def read_profiles_and_persons(
    spark: SparkSession, data_dir: str, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    """Read the profiles and the persons in the given registry snapshot."""
    profiles, registry = read_tables(spark, data_dir, "profiles", "registry")
    return profiles, persons_of(registry, snapshot)


def prepare_unlinked_rows_and_persons(
    profiles: DataFrame, persons: DataFrame, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with no match on the normalised keys, and all persons.

    Both are materialised so that their keys are computed only once.
    """
    keys = NORMALIZED_ALIASED_KEYS
    keyed_persons = materialize(
        REGISTRY_SIDE.select(persons, PERSON_ID, *keys, *extra_keys)
    )
    keyed_profiles = PROFILE_SIDE.select(profiles, "row_id", *keys, *extra_keys)
    return (
        materialize(anti_join(keyed_profiles, keyed_persons, keys, null_safe=False)),
        keyed_persons,
    )


def build_golden_records(linked: DataFrame) -> DataFrame:
    """Build one record per ID from its most frequent URL and latest non-null attribute values."""
    valid_url = when(~is_placeholder("url"), col("url")).alias("url")
    latest_values = [
        F.max(when(isnotnull(name), struct("row_id", name))).alias(name)
        for name in LATEST_VALUE_COLUMNS
    ]
    url_stats = linked.groupBy(PERSON_ID, valid_url).agg(
        F.count("*").alias("rows"), F.max("row_id").alias("last_row"), *latest_values
    )
    return url_stats.groupBy(PERSON_ID).agg(
        max_by("url", when(isnotnull("url"), struct("rows", "last_row"))).alias("url"),
        *[F.max(name)[name].alias(name) for name in LATEST_VALUE_COLUMNS],
        F.sum("rows").alias("n_rows"),
        F.count("url").alias("n_urls"),
        (F.count("url") > 1).alias("needs_review"),
    )


def with_name_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule``: the row ID and person ID of the last rule whose name occurs in the row's name.

    Names match on contiguous sequences of whole words. Each distinct name is searched only once.
    """
    rule = struct("row_id", PERSON_ID)
    phrases = (
        with_computed(rules.filter(isnotnull(PERSON_ID)), phrase=words("figure_name"))
        .filter(size("phrase") > 0)
        .groupBy("phrase")
        .agg(F.max(rule).alias("rule"))
    )
    matches = phrase_join(df.select("figure_name").distinct(), "figure_name", phrases)
    last_rules = matches.groupBy("figure_name").agg(F.max("rule").alias("rule"))
    return left_join(df, last_rules, ["figure_name"])


def link_exact(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Join profiles to persons on ballot number, state and office, and report the join fan-out."""
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    keyed_profiles, keyed_persons = materialize_all(
        PROFILE_SIDE.select(profiles, "row_id", "name", "party", *BALLOT_SLOT_KEYS),
        REGISTRY_SIDE.select(
            persons, PERSON_ID, "name", "nm_partido", *BALLOT_SLOT_KEYS
        ),
    )
    return tiled_join(
        keyed_profiles, keyed_persons, BALLOT_SLOT_KEYS, ("row_id", PERSON_ID)
    ).selectExpr(
        "row_id",
        PERSON_ID,
        "name_x",
        "name_y",
        "coalesce(party, nm_partido) AS party",
        "n_right AS persons_per_row",
        "n_left AS rows_per_person",
    )


def link_normalized(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Left join profiles to persons on normalised name, normalised state and exact ballot number."""
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    keys = NORMALIZED_ALIASED_KEYS
    keyed_profiles, keyed_persons = materialize_all(
        PROFILE_SIDE.select(profiles, "row_id", "name", *keys),
        REGISTRY_SIDE.select(persons, PERSON_ID, "name", *keys),
    )
    links = tiled_join(
        keyed_profiles,
        keyed_persons,
        keys,
        ("row_id", PERSON_ID),
        "left",
        null_safe=False,
    )
    return links.selectExpr(
        "row_id", PERSON_ID, "n_right AS n_persons", "name_x = name_y AS same_spelling"
    )


def link_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Link in passes from strictest to loosest, each over the profiles and persons still unlinked."""
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    all_keys = dict.fromkeys(key for pass_keys in MATCH_PASSES for key in pass_keys)
    keyed_profiles = PROFILE_SIDE.select(profiles, "row_id", *all_keys)
    keyed_persons = REGISTRY_SIDE.select(persons, PERSON_ID, *all_keys)
    links, link_counts = link_in_passes(
        keyed_profiles, keyed_persons, MATCH_PASSES, "row_id", PERSON_ID
    )
    pass_metrics = {
        f"pass_{number}": count for number, count in enumerate(link_counts, start=1)
    }
    store = Store(spark, out_dir)
    store.report("cascade_links", pass_metrics, snapshot)
    return store.save(links, "cascade_links", snapshot)


def link_edit_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    max_distance: int = 2,
) -> DataFrame:
    """Suggest the closest name by edit distance for each unlinked profile.

    Blocks on ballot number only, so a match may come from any state.
    """
    unlinked, persons = prepare_unlinked_rows_and_persons(
        *read_profiles_and_persons(spark, data_dir, snapshot)
    )
    unlinked = unlinked.filter("name_key != ''")
    persons = persons.filter("name_key != ''")
    name_pairs = edit_distance_join(
        unlinked, persons, ["number"], "name_key", max_distance
    )
    persons_by_name = persons.groupBy(
        "number", col("name_key").alias("right_text")
    ).agg(F.count("*").alias("persons"), F.min(PERSON_ID).alias(PERSON_ID))
    best_matches = (
        join(name_pairs, persons_by_name, ["number", "right_text"])
        .groupBy("number", col("left_text").alias("name_key"))
        .agg(
            min_by(PERSON_ID, struct("distance", PERSON_ID)).alias(PERSON_ID),
            F.min("distance").alias("distance"),
            F.sum("persons").alias("n_candidates"),
        )
    )
    suggestions = join(unlinked, best_matches, ["number", "name_key"])
    return suggestions.select("row_id", PERSON_ID, "distance", "n_candidates")


def approx_similar_names(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Match unlinked profiles to persons in the same state by name trigrams, ignoring ballot number."""
    unlinked, persons = prepare_unlinked_rows_and_persons(
        *read_profiles_and_persons(spark, data_dir, snapshot), "place"
    )
    matches = trigram_join(unlinked, persons, ["place"], "name_key", min_similarity)
    for text_column, records, id_columns in (
        ("left_text", unlinked, ("right_text", "row_id")),
        ("right_text", persons, ("row_id", PERSON_ID)),
    ):
        ids_by_name = records.selectExpr(
            id_columns[1], "place", f"name_key AS {text_column}"
        )
        matches = tiled_join(
            materialize(matches), ids_by_name, ["place", text_column], id_columns
        )
        matches = matches.drop("n_left", "n_right")
    return matches.select("row_id", PERSON_ID, "similarity")


def one_to_one_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    max_share: float = 0.5,
) -> DataFrame:
    """Match profiles to persons one-to-one within each ballot slot, closest names first.

    Names whose distance exceeds ``max_share`` of the longer key's length are never paired.
    """
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    keyed_profiles = PROFILE_SIDE.select(
        profiles, *BALLOT_SLOT_KEYS, "name_key", "row_id"
    ).toDF(*BALLOT_SLOT_KEYS, "text", "left_id")
    keyed_persons = REGISTRY_SIDE.select(
        persons, *BALLOT_SLOT_KEYS, "name_key", PERSON_ID
    ).toDF(*BALLOT_SLOT_KEYS, "text", "right_id")
    # Each bucket holds at most 65,536 row IDs, or 100,000 eleven-digit person IDs.
    id_bucket = struct(shiftright("left_id", 16), substring("right_id", 1, 6))
    has_name = col("text") != ""
    pairs = assign_closest(
        keyed_profiles.filter(has_name),
        keyed_persons.filter(has_name),
        BALLOT_SLOT_KEYS,
        id_bucket,
        max_share,
    )
    return pairs.toDF("row_id", PERSON_ID, "distance")


def golden_profiles(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Merge the profiles uniquely matched to each person into one golden record."""
    profiles, persons = read_profiles_and_persons(spark, data_dir, snapshot)
    keys = NORMALIZED_ALIASED_KEYS
    keyed_profiles = PROFILE_SIDE.add(profiles, *keys)
    keyed_persons = REGISTRY_SIDE.add(persons, *keys)
    return build_golden_records(
        with_unique_match(keyed_profiles, keyed_persons, keys, PERSON_ID).filter(
            "n_matches = 1"
        )
    )


def override_ids_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate IDs in the delivery, using the corrections as name-to-ID override rules."""
    delivered, corrections = read_tables(spark, data_dir, "delivered", "corrections")
    rows_with_id = delivered.filter(isnotnull(PERSON_ID)).select(
        "row_id", PERSON_ID, "figure_name"
    )
    conflicts = split_duplicates(rows_with_id, [PERSON_ID]).removed
    return with_name_rule(conflicts, corrections).selectExpr(
        "row_id",
        f"{PERSON_ID} AS old_id",
        f"coalesce(rule.{PERSON_ID}, {PERSON_ID}) AS new_id",
        "rule.row_id AS rule_row_id",
    )
