"""Post-release maintenance of a delivery: revalidation, screening and corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT, NOT_REGISTERED, REGISTERED
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import if_else, first_matching_case
from ballotlink.layouts import (
    DELIVERY_COLUMNS,
    PERSON_ID,
    PROFILE_COLUMNS,
    build_schema,
)
from ballotlink.operators.changes import join_before_after, classify_change
from ballotlink.operators.columns import union_by_name
from ballotlink.operators.duplicates import apply_dedup_policies, split_by_condition
from ballotlink.operators.groups import keep_first, keep_last
from ballotlink.operators.joins import (
    left_join,
    find_missing_keys,
    with_membership_flags,
)
from ballotlink.operators.linkage import with_unique_match
from ballotlink.operators.quality import counted, build_value_conditions
from ballotlink.operators.sifting import split_by_bloom_filter, bloom_anti_join
from ballotlink.plans.publishing import to_delivery_schema
from ballotlink.plans.registry import (
    build_deny_list,
    persons_for,
    persons_of,
    require_snapshot,
    load_persons_if_current,
    get_snapshot,
    usable_id,
)
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE, NORMALIZED_ALIASED_KEYS
from ballotlink.sources.folders import materialize
from ballotlink.sources.ranges import RangePartitionedTable
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table, read_tables

KEYED_TABLE = "keyed_delivery"
DELETED_TABLE = "deleted_from_delivery"
KEYED_DELIVERY_SCHEMA = build_schema(PERSON_ID, *PROFILE_COLUMNS, "action")

# Orders a person's corrections from oldest to newest; a null timestamp sorts as the oldest.
CORRECTION_ORDER = ("corrected_at", "row_id")


def with_registration(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add the ``registered`` status column.

    It is ``REGISTERED`` if the row's ID is in ``persons``, ``NOT_REGISTERED`` for any other row
    with a ballot number, and null otherwise.
    """
    status_conditions = {
        REGISTERED: ~col("is_unlisted"),
        NOT_REGISTERED: isnotnull("figure_id"),
    }
    unlisted_ids = find_missing_keys(rows, persons, PERSON_ID)
    flagged = with_membership_flags(rows, [PERSON_ID], is_unlisted=unlisted_ids)
    return flagged.withColumn(
        "registered", first_matching_case(status_conditions)
    ).drop("is_unlisted")


def build_registration_conditions() -> dict[str, Column]:
    """Return one condition per status set by :func:`with_registration`, for counting rows."""
    status_conditions = build_value_conditions(
        "registered", (REGISTERED, NOT_REGISTERED)
    )
    return status_conditions | {"unmarked": isnull("registered")}


def deduplicate_by_person(delivered: DataFrame) -> DataFrame:
    """Return the first delivered row for each non-null person ID."""
    first_rows = keep_first(
        delivered.filter(isnotnull(PERSON_ID)), [PERSON_ID], ["row_id"]
    )
    return first_rows.selectExpr(PERSON_ID, *PROFILE_COLUMNS)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each non-null person ID."""
    return keep_last(
        corrections.filter(isnotnull(PERSON_ID)), [PERSON_ID], CORRECTION_ORDER
    )


def upsert_corrections(table: DataFrame, corrections: DataFrame) -> DataFrame:
    """Idempotently upsert corrections as whole rows into a ``KEYED_DELIVERY_SCHEMA`` table."""
    latest_corrections = get_latest_corrections(corrections).selectExpr(
        PERSON_ID, *PROFILE_COLUMNS
    )
    action = (
        when(isnull("before"), "inserted")
        .when(isnotnull("after") & (col("action") == "kept"), "updated")
        .otherwise(col("action"))
    )
    return (
        join_before_after(table, latest_corrections, PERSON_ID, PROFILE_COLUMNS)
        .withColumns({"row": coalesce("after", "before"), "action": action})
        .select(PERSON_ID, "row.*", "action")
    )


def _to_keyed_delivery(delivered: DataFrame) -> DataFrame:
    return deduplicate_by_person(delivered).withColumn("action", lit("kept"))


def revalidate_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Validate delivered rows against a registry snapshot; split them into retained and withdrawn."""
    delivered, registry = read_tables(spark, data_dir, "delivered", "registry")
    store = Store(spark, out_dir)
    is_retained = col("registered") == REGISTERED
    require_snapshot(registry, snapshot)
    persons = load_persons_if_current(store, registry, snapshot) or persons_of(
        registry, snapshot
    )
    validated, status_counts = counted(
        with_registration(delivered, persons), build_registration_conditions()
    )
    outcome = when(is_retained, "retained").otherwise("withdrawn")
    validated = store.save(validated, "revalidation", snapshot, parts=outcome)
    store.save(
        to_delivery_schema(validated.filter(is_retained)), "retained_delivery", snapshot
    )
    store.report("revalidation", status_counts.get, snapshot)
    return validated.select("row_id", PERSON_ID, "figure_id", "registered")


def deny_list_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    keep_repeated: bool = False,
) -> DataFrame:
    """Find delivered rows that match the deny list by ID or by normalised name keys.

    A row that also matches an eligible person is flagged as ``also_eligible`` but is still denied.
    """
    delivered, registry = read_tables(spark, data_dir, "delivered", "registry")
    require_snapshot(registry, snapshot)
    deny_list = build_deny_list(registry, snapshot, keep_repeated=keep_repeated)
    keys = NORMALIZED_ALIASED_KEYS
    flagged = with_membership_flags(
        PROFILE_SIDE.add(delivered, *keys),
        keys,
        null_safe=False,
        by_name=REGISTRY_SIDE.select(deny_list, *keys),
    )
    persons = persons_of(registry, snapshot)
    flagged = with_membership_flags(
        flagged.drop(*keys),
        [PERSON_ID],
        null_safe=False,
        by_id=deny_list,
        also_eligible=persons,
    )
    is_denied = col("by_id") | col("by_name")
    outcome = when(is_denied, "denied").otherwise("cleared")
    screened = Store(spark, out_dir).save(flagged, "screening", snapshot, parts=outcome)
    denied = screened.filter(is_denied)
    return denied.select("row_id", PERSON_ID, "by_id", "by_name", "also_eligible")


def deduplicate_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policies: Sequence[str] = ("prune_all", "keep_first"),
) -> DataFrame:
    """Deduplicate delivered rows by ID and normalised name, applying ``policies`` in order.

    By default each group keeps its first row with a non-placeholder URL, falling back to its first
    row. Rows that share an ID but have different normalised names may be different people, so they
    are all kept, as are rows whose ID is missing or withheld.
    """
    delivered = read_table(spark, data_dir, "delivered")
    rows_with_id, rows_without_id = split_by_condition(
        delivered, isnotnull(usable_id())
    )
    keyed = PROFILE_SIDE.add(rows_with_id, "name_key")
    keys = [PERSON_ID, "name_key"]
    flagged = apply_dedup_policies(
        keyed, keys, "row_id", is_placeholder("url"), policies
    ).drop("name_key")
    outcome = when(isnull("removed_by"), "kept").otherwise("removed")
    saved = Store(spark, out_dir).save(
        union_by_name(flagged, rows_without_id), "deduplication", parts=outcome
    )
    return saved.select("row_id", PERSON_ID, "removed_by")


def _prefilter_persons(corrections: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Return the persons matching a correction's ID or ballot number, plus a few false positives.

    The Bloom filter passes either all rows of an ID or none, so duplicate IDs can be detected
    without shuffling the rows it excludes.
    """
    number_matches = split_by_bloom_filter(
        snapshot_rows, corrections, {"nr_candidato": "figure_id"}
    ).doubtful
    ids = materialize(
        number_matches.select(PERSON_ID).union(corrections.select(PERSON_ID))
    )
    return persons_of(split_by_bloom_filter(snapshot_rows, ids, [PERSON_ID]).doubtful)


def _with_candidate(corrections: DataFrame, persons: DataFrame) -> DataFrame:
    """Add each correction's matched ID as ``person`` and its normalised keys as ``candidate``."""
    keys = NORMALIZED_ALIASED_KEYS
    keyed_persons = materialize(
        REGISTRY_SIDE.select(persons, PERSON_ID, *keys).toDF("person", *keys)
    )
    keys_by_id = keyed_persons.select("person", struct(*keys).alias("registered"))
    matched_by_keys = with_unique_match(
        PROFILE_SIDE.add(corrections, *keys), keyed_persons, keys, "person"
    )
    resolved_columns = {
        "person": if_else(isnull("registered"), col("person"), col(PERSON_ID)),
        "candidate": coalesce("registered", struct(*keys)),
    }
    return left_join(matched_by_keys, keys_by_id, {PERSON_ID: "person"}).withColumns(
        resolved_columns
    )


def merge_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Replace all profiles of a manually corrected candidate with the latest correction and its ID.

    Corrections often contain a partial name, so they are matched by person ID first, falling back
    to normalised name, ballot number and state. Profiles with the same name but a different number
    or state are unchanged. Corrections with neither a matching ID nor a complete key are saved to
    ``incomplete_corrections``.
    """
    profiles, corrections, registry = read_tables(
        spark, data_dir, "profiles", "corrections", "registry"
    )
    require_snapshot(registry, snapshot)
    store = Store(spark, out_dir)
    keys = NORMALIZED_ALIASED_KEYS
    persons = _prefilter_persons(corrections, get_snapshot(registry, snapshot))
    resolved = materialize(_with_candidate(corrections, persons))
    valid, incomplete = split_by_condition(
        resolved, isnotnull(coalesce("person", concat(*keys)))
    )
    latest_corrections = keep_last(
        valid, ["person", "candidate"], CORRECTION_ORDER
    ).withColumns(
        {"origin": lit("corrections"), PERSON_ID: coalesce("person", PERSON_ID)}
    )
    corrected_keys = valid.select(*keys).union(valid.select("candidate.*"))
    keyed_profiles = PROFILE_SIDE.add(profiles, *keys)
    unchanged = bloom_anti_join(keyed_profiles, corrected_keys, keys, null_safe=False)
    merged = union_by_name(
        unchanged.withColumn("origin", lit("profiles")), latest_corrections
    )
    store.save(incomplete.select(*corrections.columns), "incomplete_corrections")
    return store.save(
        merged.select("origin", "row_id", *DELIVERY_COLUMNS), "corrected_profiles"
    )


def merge_into_delivery(
    store: Store,
    table: RangePartitionedTable,
    corrections: DataFrame,
    persons: DataFrame,
) -> None:
    """Upsert corrections into a stored delivery, moving rows to and from the deleted rows table.

    Only the ID column is scanned in full. Whole rows are read, and files rewritten, only where a
    row is corrected or its person has been removed from or restored to the registry.
    """
    removed_ids = find_missing_keys(table.read(store), persons, PERSON_ID)
    affected_ids = materialize(
        removed_ids.union(corrections.select(PERSON_ID).dropna()).distinct()
    )
    deleted = store.load_many(
        DELETED_TABLE, store.labels(DELETED_TABLE), KEYED_DELIVERY_SCHEMA
    )
    existing = union_by_name(table.look_up(store, affected_ids), deleted)
    upserted = materialize(upsert_corrections(existing, corrections))
    deleted = store.save(upserted.join(persons, PERSON_ID, "anti"), DELETED_TABLE)
    merge_stats = table.merge(store, upserted.join(deleted, PERSON_ID, "anti"), deleted)
    store.report("merge", merge_stats._asdict())


def delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    file_rows: int = RangePartitionedTable.file_rows,
    compact: bool = False,
) -> DataFrame:
    """Upsert corrections into the stored delivery and delete persons who are no longer registered.

    The first run creates the table from the delivered rows. A merge commits the table and its
    deleted rows atomically, so an interrupted run leaves the old table intact. If two merges run
    concurrently, the later one is retried on the result of the earlier one. Deleted rows are
    retained, included in every later merge, and restored if their person is registered again. With
    ``compact``, the same commit also compacts the small files left by deletions.
    """
    delivered, corrections, registry = read_tables(
        spark, data_dir, "delivered", "corrections", "registry"
    )
    store = Store(spark, out_dir)
    table = RangePartitionedTable(
        KEYED_TABLE, KEYED_DELIVERY_SCHEMA, PERSON_ID, file_rows
    )
    persons = persons_for(store, registry, snapshot).select(PERSON_ID)
    input_rows = union_by_name(
        delivered.selectExpr("'delivered' AS origin", "*"),
        corrections.selectExpr("'corrections' AS origin", "*"),
    )

    def create_table_if_missing(txn: Store) -> None:
        if not txn.has(KEYED_TABLE):
            table.replace(txn, _to_keyed_delivery(delivered))

    def run_merge(txn: Store) -> DataFrame:
        merge_into_delivery(txn, table, corrections, persons)
        if compact:
            txn.report("compaction", table.compact(txn)._asdict())
        txn.save(input_rows.filter(isnull(PERSON_ID)), "rows_without_id")
        return table.read(txn)

    store.transact(create_table_if_missing)
    return store.transact(run_merge)


def delivery_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Write the inserts, updates and deletes that turn the last release into the corrected one."""
    delivered, corrections, registry = read_tables(
        spark, data_dir, "delivered", "corrections", "registry"
    )
    require_snapshot(registry, snapshot)
    latest_corrections = get_latest_corrections(corrections).selectExpr(
        PERSON_ID, *PROFILE_COLUMNS
    )
    joined = join_before_after(
        deduplicate_by_person(delivered), latest_corrections, PERSON_ID, PROFILE_COLUMNS
    )
    change_feed = (
        with_membership_flags(
            joined, [PERSON_ID], is_person=persons_of(registry, snapshot)
        )
        .withColumn("after", when(col("is_person"), coalesce("after", "before")))
        .filter("NOT before <=> after")
        .withColumn("row", coalesce("after", "before"))
        .select(
            PERSON_ID,
            classify_change("insert", "delete", "update").alias("change"),
            "row.*",
        )
    )
    return Store(spark, out_dir).save(change_feed, "exports/change_feed", snapshot)
