"""Change detection and SCD Type 2 history across registry snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import LongType, StructType

from ballotlink.election import FIRST_SNAPSHOT, LATEST_SNAPSHOT
from ballotlink.errors import JobError, MissingInputError
from ballotlink.layouts import PERSON_ID, build_schema
from ballotlink.operators.changes import (
    join_consecutive_snapshots,
    apply_scd2_snapshot,
    classify_change,
    changed_columns,
)
from ballotlink.operators.duplicates import drop_all_duplicates
from ballotlink.operators.joins import join, with_membership_flags
from ballotlink.plans.backlog import registry_verdicts, with_outcome
from ballotlink.plans.registry import (
    SNAPSHOT_PERSON_KEY,
    persons_of,
    list_snapshot_labels,
    get_snapshot,
    filter_unique_ids,
)
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE, NORMALIZED_ALIASED_KEYS
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table, read_tables

_IDENTITY_COLUMNS = ("nr_candidato", "nm_candidato", "nm_urna_candidato")
_PARTY_AND_STATUS_COLUMNS = ("nm_partido", "ds_situacao_candidatura")
COMPARED_COLUMNS = (*_IDENTITY_COLUMNS, "place", "office", *_PARTY_AND_STATUS_COLUMNS)
VERSIONED_COLUMNS = (*_IDENTITY_COLUMNS, "ds_cargo", *_PARTY_AND_STATUS_COLUMNS)


@dataclass(frozen=True)
class HistoryTable:
    """A stored SCD Type 2 table: a key, ``valid_from``, ``valid_to`` and the tracked columns."""

    table: str
    schema: StructType

    def merge(self, store: Store, snapshot_df: DataFrame, label: str) -> DataFrame:
        """Merge one snapshot into the history and return the versions it closes or leaves open.

        A merge reads only the previously open versions and writes those it closes to a separate
        partition. Closed versions are never rewritten, and the latest merge is safe to rerun.
        """
        merged_labels = store.labels(self.table)
        if merged_labels and label < merged_labels[-1]:
            raise JobError(
                f"snapshot {label} is older than {merged_labels[-1]}, which is already merged"
            )
        previous_labels = [
            merged_label for merged_label in merged_labels if merged_label < label
        ][-1:]
        open_versions = store.load_many(
            self.table, previous_labels, self.schema, part="open"
        )
        key, _, _, *tracked_columns = self.schema.names
        versions = apply_scd2_snapshot(
            open_versions, snapshot_df, key, tracked_columns, label
        )
        partition = when(isnull("valid_to"), "open").otherwise("closed")
        return store.save(versions, self.table, label, parts=partition)

    def due(self, store: Store, labels: Sequence[str]) -> list[str]:
        """Return the labels to merge, including the latest merged one in case it was reimported."""
        latest_merged = max(store.labels(self.table), default="")
        return [label for label in labels if label >= latest_merged]

    def load(self, store: Store) -> DataFrame:
        """Load all closed and currently open versions."""
        merged_labels = store.labels(self.table)
        closed_versions = store.load_many(
            self.table, merged_labels, self.schema, part="closed"
        )
        return closed_versions.union(
            store.load_many(self.table, merged_labels[-1:], self.schema, part="open")
        )


_VALIDITY_COLUMNS = ("valid_from", "valid_to")
CANDIDACY_HISTORY = HistoryTable(
    "registry_history", build_schema(PERSON_ID, *_VALIDITY_COLUMNS, *VERSIONED_COLUMNS)
)
LINK_HISTORY = HistoryTable(
    "link_history",
    build_schema(("row_id", LongType()), *_VALIDITY_COLUMNS, "outcome", PERSON_ID),
)
LINK_CHANGES_TABLE = "link_changes"


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the persons who were added, removed or changed between consecutive snapshots."""
    registry = read_table(spark, data_dir, "registry")
    persons = REGISTRY_SIDE.add(persons_of(registry), "place", "office")
    compared = join_consecutive_snapshots(
        persons,
        PERSON_ID,
        COMPARED_COLUMNS,
        "snapshot_label",
        list_snapshot_labels(registry),
    )
    changed_column_names = array_join(changed_columns(COMPARED_COLUMNS), ",")
    return (
        compared.withColumn("change", classify_change("added", "removed", "changed"))
        .filter(isnotnull("change"))
        .withColumn(
            "changed_columns", when(col("change") == "changed", changed_column_names)
        )
        .drop("before", "after")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs for each status transition between consecutive snapshots.

    Besides the court's statuses, an ID can be ``absent``, ``repeated`` or ``missing`` a status.
    """
    registry = read_table(spark, data_dir, "registry")
    status = coalesce(F.max("ds_situacao_candidatura"), lit("missing"))
    statuses = (
        registry.filter(isnotnull(PERSON_ID))
        .groupBy(*SNAPSHOT_PERSON_KEY)
        .agg(when(count("*") > 1, "repeated").otherwise(status).alias("status"))
    )
    transitions = join_consecutive_snapshots(
        statuses,
        PERSON_ID,
        ["status"],
        "snapshot_label",
        list_snapshot_labels(registry),
    )
    return transitions.groupBy(
        "from_label",
        "to_label",
        coalesce("before.status", lit("absent")).alias("from_status"),
        coalesce("after.status", lit("absent")).alias("to_status"),
    ).agg(count("*").alias("n_ids"))


def merge_into_history(store: Store, registry: DataFrame, label: str) -> None:
    """Merge one snapshot into the stored candidacy history."""
    CANDIDACY_HISTORY.merge(
        store, filter_unique_ids(get_snapshot(registry, label)), label
    )


def registry_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the snapshots into an SCD Type 2 history with one row per candidacy version.

    A version is closed when a value changes or its ID is absent from or duplicated in a snapshot.
    An existing history is updated incrementally, starting from its latest snapshot.
    """
    registry = read_table(spark, data_dir, "registry")
    store = Store(spark, out_dir)
    for label in CANDIDACY_HISTORY.due(store, list_snapshot_labels(registry)):
        merge_into_history(store, registry, label)
    return CANDIDACY_HISTORY.load(store)


def refresh_stored_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    up_to: str | None = None,
) -> DataFrame:
    """Update the link history, recording when a profile's matched person or outcome changed.

    Snapshots are applied in order, from the latest stored one through ``up_to`` (default: the
    last). The versions that each one opens or closes are also saved to ``LINK_CHANGES_TABLE``.
    """
    profiles, registry = read_tables(spark, data_dir, "profiles", "registry")
    store = Store(spark, out_dir)
    labels = list_snapshot_labels(registry)
    if up_to is not None:
        if up_to not in labels:
            raise MissingInputError(
                f"the registry has no snapshot {up_to}; it has {labels}"
            )
        labels = labels[: labels.index(up_to) + 1]
    profile_keys = materialize(
        PROFILE_SIDE.select(profiles, "row_id", *NORMALIZED_ALIASED_KEYS)
    )
    for label in LINK_HISTORY.due(store, labels):
        outcomes = with_outcome(profile_keys, registry_verdicts(registry, label))
        versions = LINK_HISTORY.merge(store, outcomes, label)
        changed_versions = versions.filter(coalesce("valid_to", "valid_from") == label)
        store.save(changed_versions, LINK_CHANGES_TABLE, label)
    return LINK_HISTORY.load(store)


def ballot_substitutions(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = FIRST_SNAPSHOT,
    new: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Find ballot slots reassigned to another person, where linking by number would mismatch."""
    registry, delivered = read_tables(spark, data_dir, "registry", "delivered")
    slot_key = ["place", "office", "nr_candidato"]

    def get_unique_slot_holders(label: str, prefix: str) -> DataFrame:
        persons = REGISTRY_SIDE.select(
            persons_of(registry, label), *slot_key, PERSON_ID, "nm_candidato"
        )
        return drop_all_duplicates(persons, slot_key).toDF(
            *slot_key, f"{prefix}_id", f"{prefix}_name"
        )

    slots = join(
        get_unique_slot_holders(old, "old"),
        get_unique_slot_holders(new, "new"),
        slot_key,
        null_safe=False,
    )
    reassigned = slots.filter("old_id != new_id")
    reassigned = with_membership_flags(
        reassigned, {"old_id": PERSON_ID}, old_delivered=delivered
    )
    return with_membership_flags(
        reassigned, {"new_id": PERSON_ID}, new_delivered=delivered
    )
