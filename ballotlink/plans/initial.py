"""The first delivery: union the batches, quarantine duplicates, and link by ballot slot.

Within a slot, every person matches every row. All of a slot's persons therefore have the same
conflicting rows, so conflicts are resolved once per slot. The row-person pairs are materialized
only when name rules need them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from ballotlink.election import CONTEST_EXCEPTION, FIRST_RELEASE, FIRST_SNAPSHOT
from ballotlink.errors import JobError
from ballotlink.functions.values import null_as_false, override_by_pattern
from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS, SOURCE_COLUMNS, build_schema
from ballotlink.operators.columns import union_by_name
from ballotlink.operators.duplicates import split_by_condition
from ballotlink.operators.groups import with_group_size, with_group_stats
from ballotlink.operators.joins import anti_join, join, tiled_join
from ballotlink.operators.quality import counted, require_unique
from ballotlink.operators.sifting import split_by_bloom_filter
from ballotlink.plans.intake import (
    STACKED_IDENTITY_KEY,
    STACKED_TABLE,
    Batches,
    read_batches,
    union_batches,
)
from ballotlink.plans.linking import with_name_rule
from ballotlink.plans.publishing import (
    RELEASE_TABLE,
    SavedTable,
    to_delivery_schema,
    publish_csv,
    publish_json,
)
from ballotlink.plans.registry import persons_for, persons_of
from ballotlink.plans.reports import count_missing_required_values, count_by_office
from ballotlink.plans.terms import REGISTRY_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table

# Ballot slot join keys, mapping stacked profile columns to person columns.
SLOT_COLUMNS = {
    "figure_id": "nr_candidato",
    "district_id": "place",
    "office_title": "office",
}
_GAP_COLUMNS = (
    PERSON_ID,
    "nm_ue",
    "nm_candidato",
    "nm_urna_candidato",
    "ds_cargo",
    "nr_candidato",
)
NAME_RULES_SCHEMA = build_schema(("row_id", LongType()), "figure_name", PERSON_ID)


class SlotConflictRules(NamedTuple):
    """Manual rules for resolving slot conflicts; see :func:`resolve_slots`."""

    exception: str | None = CONTEST_EXCEPTION
    id_overrides: Mapping[str, str] | None = None
    name_rules: DataFrame | None = None


def read_slot_conflict_rules(
    spark: SparkSession,
    data_dir: str,
    exception: str | None,
    name_rules: str | None,
    id_overrides: Mapping[str, str] | None = None,
) -> SlotConflictRules:
    """Build the rules from job options; ``name_rules`` names a table with ``NAME_RULES_SCHEMA``."""
    name_rules_df = (
        read_table(spark, data_dir, name_rules, NAME_RULES_SCHEMA)
        if name_rules
        else None
    )
    return SlotConflictRules(exception, id_overrides, name_rules_df)


def get_persons_with_slots(registry: DataFrame, snapshot: str) -> DataFrame:
    """Return a snapshot's persons with the ``place`` and ``office`` slot columns added."""
    return REGISTRY_SIDE.add(persons_of(registry, snapshot), "place", "office")


def link_by_slot(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Keep rows whose slot has persons, adding ``n_persons`` and the person ID if it is unambiguous."""
    unambiguous_id = when(count("*") == 1, F.min(PERSON_ID))
    slots = persons.groupBy(*SLOT_COLUMNS.values()).agg(
        count("*").alias("n_persons"), unambiguous_id.alias(PERSON_ID)
    )
    return join(rows, slots, SLOT_COLUMNS)


def _matches_exception(exception: str | None) -> Column:
    return (
        null_as_false(col("nome_urna").contains(exception)) if exception else lit(False)
    )


def _pairs_to_delivery_rows(pairs: DataFrame) -> DataFrame:
    return to_delivery_schema(
        pairs.withColumn("party", coalesce("party", "nm_partido"))
    )


def select_winning_rows(
    rows: DataFrame, group_keys: Sequence[str], exception: str | None
) -> DataFrame:
    """Select at most one row per ``group_keys`` group, dropping groups that cannot be resolved.

    A single-row group keeps its row. In a larger group, a row is eligible if a later row has the
    same ballot name or if its ballot name contains the exception text. It is selected only if it
    is the group's sole eligible row.
    """
    name_keys = [*group_keys, "nome_urna"]
    row_struct = struct(
        *SOURCE_COLUMNS, *[name for name in PROFILE_COLUMNS if name not in name_keys]
    )
    name_groups = rows.groupBy(*name_keys).agg(
        count("*").alias("rows"), F.min(row_struct).alias("earliest")
    )

    n_eligible = when(_matches_exception(exception), col("rows")).otherwise(
        col("rows") - 1
    )
    groups = name_groups.groupBy(*group_keys).agg(
        ((F.sum("rows") == 1) | (F.sum(n_eligible) == 1)).alias("is_decided"),
        max_by(struct("nome_urna", "earliest"), n_eligible).alias("best"),
    )
    return groups.filter("is_decided").select(
        *group_keys, "best.nome_urna", "best.earliest.*"
    )


def apply_name_rules_to_pairs(
    rows: DataFrame, persons: DataFrame, name_rules: DataFrame, exception: str | None
) -> DataFrame:
    """Pair each row with every person in its slot and apply the name rules to the pairs.

    A pair is ``conflicting`` if its person also matches other rows. Its ``new_id`` comes from the
    last rule contained in its name, if any. It is ``kept`` if it meets the eligibility criteria of
    :func:`select_winning_rows` among the conflicting pairs with that ID. Non-conflicting pairs are
    always kept. A kept pair ``is_delivered`` if no other kept pair has the same ``new_id``.
    """
    slot_keys = list(SLOT_COLUMNS)
    sort_key = struct(*SOURCE_COLUMNS, "old_id")
    slot_persons = persons.select(*SLOT_COLUMNS.values(), PERSON_ID, "nm_partido")
    pairs = tiled_join(
        rows.select(
            *SOURCE_COLUMNS, *PROFILE_COLUMNS, xxhash64(*SOURCE_COLUMNS).alias("spread")
        ),
        slot_persons.toDF(*slot_keys, "old_id", "nm_partido"),
        slot_keys,
        ("spread", "old_id"),
    )
    pairs = materialize(pairs.withColumn("conflicting", col("n_left") > 1))
    conflicting, non_conflicting = split_by_condition(pairs, col("conflicting"))
    remapped = with_name_rule(conflicting, name_rules).withColumns(
        {
            "new_id": coalesce(f"rule.{PERSON_ID}", "old_id"),
            "rule_row_id": col("rule.row_id"),
        }
    )
    remapped = with_group_stats(
        materialize(remapped), ["new_id", "nome_urna"], last=F.max(sort_key)
    )
    flagged = union_by_name(
        remapped.withColumn(
            "kept", (sort_key < col("last")) | _matches_exception(exception)
        ),
        non_conflicting.withColumns({"new_id": col("old_id"), "kept": lit(True)}),
    )
    flagged = with_group_stats(flagged, ["new_id"], n_kept=count_if("kept"))
    return flagged.withColumn("is_delivered", expr("kept AND n_kept = 1"))


def resolve_slots(
    rows: DataFrame,
    persons: DataFrame,
    exception: str | None = CONTEST_EXCEPTION,
    id_overrides: Mapping[str, str] | None = None,
    name_rules: DataFrame | None = None,
) -> DataFrame:
    """Return one delivery row for each person whose slot resolves to a single row.

    ``id_overrides`` maps name patterns to person IDs. A row that shares its slot with other rows
    and matches a pattern is removed from the slot and considered only for that person, who is in
    turn excluded from matching by slot. Alternatively, ``name_rules`` remap each row-person pair
    independently; see :func:`apply_name_rules_to_pairs`.
    """
    if name_rules is not None:
        if id_overrides:
            raise JobError("give either name rules or ID overrides, not both")
        pairs = apply_name_rules_to_pairs(rows, persons, name_rules, exception).filter(
            "is_delivered"
        )
        return _pairs_to_delivery_rows(pairs.withColumnRenamed("new_id", PERSON_ID))
    override_matches = []
    if id_overrides:
        override_id = override_by_pattern(lit(None), "figure_name", id_overrides)
        with_slot_size = with_group_size(rows, list(SLOT_COLUMNS), "rivals")
        with_override_id = with_slot_size.withColumn(
            PERSON_ID, when(col("rivals") > 1, override_id)
        )
        overridden, rows = split_by_condition(with_override_id, isnotnull(PERSON_ID))
        override_matches = [
            join(
                select_winning_rows(overridden, [PERSON_ID], exception),
                persons,
                [PERSON_ID],
            )
        ]
        persons = anti_join(persons, overridden, [PERSON_ID])
    slot_matches = join(
        select_winning_rows(rows, list(SLOT_COLUMNS), exception), persons, SLOT_COLUMNS
    )
    return _pairs_to_delivery_rows(union_by_name(slot_matches, *override_matches))


def find_coverage_gaps(stacked: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the persons whose slot has no profile row, not even a quarantined one."""
    join_keys = {
        person_col: profile_col for profile_col, person_col in SLOT_COLUMNS.items()
    }
    return anti_join(persons, stacked, join_keys).select(*_GAP_COLUMNS)


def release_initial(
    store: Store,
    batches: Batches,
    get_persons: Callable[[], DataFrame],
    label: str = FIRST_RELEASE,
    conflict_rules: SlotConflictRules = SlotConflictRules(),
) -> SavedTable:
    """Build the first release and save all outputs needed by later runs and the client.

    ``get_persons`` returns the stored output of :func:`get_persons_with_slots`, and runs
    concurrently with the union of the batches.
    """
    counts = {}

    def save_and_count(rows: DataFrame, table: str, **options) -> DataFrame:
        observed, observation = counted(rows)
        saved = store.save(observed, table, label, **options)
        counts[table] = observation.get["rows"]
        return saved

    stacked, persons = run_concurrently(
        store.spark,
        lambda: save_and_count(union_batches(batches), STACKED_TABLE),
        get_persons,
    )
    # Aggregate once on just the four identity columns, and reuse the result to find coverage gaps.
    identities = materialize(stacked.groupBy(*STACKED_IDENTITY_KEY).count())
    duplicate_keys = identities.filter("count > 1")
    possible_duplicates, known_unique = split_by_bloom_filter(
        stacked, duplicate_keys, STACKED_IDENTITY_KEY
    )

    def build_delivery() -> DataFrame:
        unique = join(
            possible_duplicates, duplicate_keys, STACKED_IDENTITY_KEY, "anti"
        ).union(known_unique)
        linked = save_and_count(link_by_slot(unique, persons), "linked_profiles")
        resolved = resolve_slots(linked, persons, *conflict_rules)
        check_unique_ids = partial(
            require_unique, key=PERSON_ID, what=f"release {label}"
        )
        return save_and_count(resolved, RELEASE_TABLE, check=check_unique_ids)

    delivery, *_ = run_concurrently(
        store.spark,
        build_delivery,
        lambda: save_and_count(
            join(possible_duplicates, duplicate_keys, STACKED_IDENTITY_KEY, "semi"),
            "quarantined_profiles",
        ),
        lambda: save_and_count(
            find_coverage_gaps(identities, persons), "registry_gaps"
        ),
    )
    run_concurrently(
        store.spark,
        lambda: publish_csv(store, delivery, ",", label),
        lambda: publish_json(store, delivery, label),
        lambda: store.save(count_by_office(delivery), "reports/office_totals", label),
        lambda: store.save(
            count_missing_required_values(delivery), "reports/missing_values", label
        ),
    )
    return SavedTable(delivery, counts)


def initial_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = FIRST_SNAPSHOT,
    label: str = FIRST_RELEASE,
    exception: str | None = CONTEST_EXCEPTION,
    name_rules: str | None = None,
    id_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a delivery of one profile per person from the five batches and the first extract."""
    batches = read_batches(spark, data_dir)
    registry = read_table(spark, data_dir, "registry")
    conflict_rules = read_slot_conflict_rules(
        spark, data_dir, exception, name_rules, id_overrides
    )

    def publish(store: Store) -> DataFrame:
        get_persons = partial(persons_for, store, registry, snapshot, "place", "office")
        return release_initial(store, batches, get_persons, label, conflict_rules).rows

    return Store(spark, out_dir).transact(publish)
