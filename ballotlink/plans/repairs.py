"""Resolve conflicting values against the registry and propose repairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lpad,
    min_by,
    struct,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT, PERSON_ID_DIGITS
from ballotlink.functions.labels import normalize_place
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import if_else, first_matching_case, matches
from ballotlink.layouts import (
    DELIVERY_SCHEMA,
    DELIVERY_COLUMNS,
    PERSON_ID,
    PROFILE_COLUMNS,
)
from ballotlink.operators.columns import rename_columns, with_computed
from ballotlink.operators.duplicates import drop_all_duplicates
from ballotlink.operators.groups import with_group_stats
from ballotlink.operators.joins import left_join, natural_join, with_membership_flags
from ballotlink.operators.linkage import with_unique_match
from ballotlink.operators.quality import (
    counted,
    build_value_conditions,
    require_counts_reconcile,
    require_same_rows,
    require_unique,
)
from ballotlink.plans.lookups import build_party_lookup
from ballotlink.plans.profiles import with_repaired_state
from ballotlink.plans.publishing import to_delivery_schema
from ballotlink.plans.registry import persons_for, persons_of, usable_id
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE, NORMALIZED_ALIASED_KEYS
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables
from ballotlink.sources.text_files import read_records, write_records

REPAIR_OUTCOMES = ("released", "duplicate", "withdrawn", "unresolved")
REPAIRED_TABLE = "repaired_release"
REPAIRED_EXPORT = "exports/repaired_csv"


def with_proposed_id(delivered: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each row with its ``old_id``, the registry's proposed ``new_id`` and any ``fault``.

    A short ID is ``lost_zeros`` if, zero-padded, it matches a person with the row's ballot number.
    Otherwise the ID comes from the unique match on the normalized keys, and an old ID that differs
    is classified as ``missing``, ``other_person`` or ``unknown``. Without a unique match the row
    keeps its ID, unless it is redacted (``withheld``). ``fault`` is null if the ID is unchanged.
    """
    join_keys = NORMALIZED_ALIASED_KEYS
    is_short = matches("old_id", rf"\A[0-9]{{1,{PERSON_ID_DIGITS - 1}}}\z")
    rows = rename_columns(delivered, {PERSON_ID: "old_id"}).withColumn(
        "padded_id", when(is_short, lpad("old_id", PERSON_ID_DIGITS, "0"))
    )
    rows = with_unique_match(
        PROFILE_SIDE.add(rows, *join_keys),
        REGISTRY_SIDE.add(persons, *join_keys),
        join_keys,
        PERSON_ID,
    )
    rows = with_membership_flags(rows, {"old_id": PERSON_ID}, is_taken=persons)
    padded_id_keys = {"padded_id": PERSON_ID, "figure_id": "nr_candidato"}
    rows = with_membership_flags(
        rows, padded_id_keys, null_safe=False, lost_zeros=persons
    )

    proposed_id = if_else(col("lost_zeros"), col("padded_id"), col(PERSON_ID))
    fault_cases = {
        "withheld": isnull("new_id"),
        "lost_zeros": col("lost_zeros"),
        "missing": isnull("old_id"),
        "other_person": col("is_taken"),
    }
    fault = when(
        expr("NOT new_id <=> old_id"), first_matching_case(fault_cases, "unknown")
    )
    repaired = rows.withColumn("new_id", coalesce(proposed_id, usable_id("old_id")))
    return repaired.select(
        "row_id", *PROFILE_COLUMNS, "old_id", "new_id", fault.alias("fault")
    )


def repair_person_ids(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Propose the person ID to release for each delivered row, and classify any ID error."""
    delivered, registry = read_tables(spark, data_dir, "delivered", "registry")
    return with_proposed_id(delivered, persons_of(registry, snapshot)).drop(
        *PROFILE_COLUMNS
    )


def with_repair_outcome(delivered: DataFrame, persons: DataFrame) -> DataFrame:
    """Apply the repaired IDs and set each row's ``fate`` to one of ``REPAIR_OUTCOMES``.

    One row is released per person: the first with a non-placeholder URL, or else the first overall.
    """
    repaired_id = col("new_id").alias(PERSON_ID)
    rows = with_proposed_id(delivered, persons).select(
        "row_id", *PROFILE_COLUMNS, repaired_id
    )
    rows = materialize(with_membership_flags(rows, [PERSON_ID], is_person=persons))
    best_row_id = F.min(struct(is_placeholder("url").alias("no_page"), "row_id"))[
        "row_id"
    ]
    outcome_cases = {
        "unresolved": isnull(PERSON_ID),
        "withdrawn": ~col("is_person"),
        "released": col("row_id") == col("best"),
    }
    ranked = with_group_stats(rows, [PERSON_ID], best=best_row_id)
    outcome = first_matching_case(outcome_cases, "duplicate").alias("fate")
    return ranked.select("row_id", *DELIVERY_COLUMNS, outcome)


def repaired_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Publish a cleaned release of the manually maintained delivery and return each row's outcome.

    The CSV export is committed only if it round-trips exactly, keeping null, the empty string and
    the literal NA distinct. Released rows include their ``csv_record`` from the exported files.
    """
    delivered, registry = read_tables(spark, data_dir, "delivered", "registry")
    store = Store(spark, out_dir)
    classified = with_repair_outcome(delivered, persons_for(store, registry, snapshot))
    classified, observation = counted(
        classified, build_value_conditions("fate", REPAIR_OUTCOMES)
    )

    def validate_outcomes(df: DataFrame) -> None:
        require_counts_reconcile(
            delivered.count(),
            {outcome: observation.get[outcome] for outcome in REPAIR_OUTCOMES},
            "delivered",
        )
        require_unique(
            df.filter("fate = 'released'"), PERSON_ID, "the repaired release"
        )

    def publish(txn: Store) -> tuple[DataFrame, DataFrame]:
        outcomes = txn.save(
            classified,
            "release_fates",
            snapshot,
            parts=col("fate"),
            check=validate_outcomes,
        )
        release = txn.save(
            to_delivery_schema(outcomes.filter("fate = 'released'")),
            REPAIRED_TABLE,
            snapshot,
        )
        export_path = txn.export(
            REPAIRED_EXPORT, snapshot, partial(write_records, release)
        )
        records = read_records(spark, export_path, DELIVERY_SCHEMA)
        require_same_rows(release, records, "the CSV export")
        return outcomes, records

    outcomes, records = store.transact(publish)
    records = records.selectExpr(PERSON_ID, "'released' AS fate", "csv_record")
    return left_join(
        outcomes.select("row_id", PERSON_ID, "fate"), records, [PERSON_ID, "fate"]
    )


def state_code_arbitration(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Resolve conflicts between a profile's state label and district code using the registry.

    Label repair trusts the code, but codes can be pasted incorrectly too. The state of the unique
    match on name key and ballot number determines the verdict: ``code``, ``label`` or ``neither``.
    """
    profiles, states, registry = read_tables(
        spark, data_dir, "profiles", "states", "registry"
    )
    repairs = with_repaired_state(
        profiles.withColumn("label", col("district_id")), states
    )
    conflicts = with_computed(
        repairs.filter("repaired"),
        label_place=normalize_place("label"),
        code_place=normalize_place("district_id"),
    ).filter("label_place != code_place")

    join_keys = ["name_key", "number"]
    persons = REGISTRY_SIDE.select(persons_of(registry, snapshot), *join_keys, "place")
    joined = left_join(
        PROFILE_SIDE.add(conflicts, *join_keys),
        drop_all_duplicates(persons, join_keys),
        join_keys,
        null_safe=False,
    )
    verdict_cases = {
        "code": col("place") == col("code_place"),
        "label": col("place") == col("label_place"),
        "neither": isnotnull("place"),
    }
    verdict = first_matching_case(verdict_cases, "unknown").alias("verdict")
    return joined.select("row_id", "label_place", "code_place", verdict)


def party_list_check(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Validate the party lookup, which supplies the party of recovered rows, against the registry.

    Each abbreviation in use is mapped to the most common registry party among its linked profiles.
    Comparing that with the lookup's name gives a finding: ``agrees``, ``differs`` or ``unlisted``.
    """
    profiles, parties, registry = read_tables(
        spark, data_dir, "profiles", "parties", "registry"
    )
    join_keys = NORMALIZED_ALIASED_KEYS
    rows = PROFILE_SIDE.select(profiles, "party_id", *join_keys)
    persons = REGISTRY_SIDE.select(
        persons_of(registry, snapshot), "nm_partido", *join_keys
    )
    matches_by_party = with_unique_match(
        rows, persons, join_keys, "nm_partido"
    ).groupBy("party_id", "nm_partido")
    most_common_parties = (
        matches_by_party.count()
        .dropna()
        .groupBy("party_id")
        .agg(
            min_by("nm_partido", struct(-col("count"), "nm_partido")).alias(
                "registry_party"
            ),
            F.max("count").alias("support"),
            F.sum("count").alias("witnesses"),
        )
    )
    finding_cases = {
        "unlisted": isnull("listed_party"),
        "agrees": col("listed_party") == col("registry_party"),
    }
    joined = natural_join(most_common_parties, build_party_lookup(parties))
    return joined.withColumn("finding", first_matching_case(finding_cases, "differs"))
