"""The second delivery: link the remaining profiles by exact name, and merge reviews and corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from ballotlink.election import REGISTERED, SECOND_SNAPSHOT
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import DELIVERY_COLUMNS, PERSON_ID, PROFILE_COLUMNS
from ballotlink.operators.columns import union_by_name
from ballotlink.operators.duplicates import prune_placeholder_pairs, split_by_condition
from ballotlink.operators.groups import keep_first
from ballotlink.operators.joins import (
    anti_join,
    join,
    left_join,
    semi_join,
    find_unreferenced_rows,
    with_membership_flags,
)
from ballotlink.operators.quality import counted, build_value_conditions
from ballotlink.operators.sifting import split_by_bloom_filter
from ballotlink.plans.maintenance import (
    build_registration_conditions,
    with_registration,
)
from ballotlink.plans.publishing import (
    RELEASE_TABLE,
    SavedTable,
    to_delivery_schema,
    publish_csv,
)
from ballotlink.plans.registry import persons_for
from ballotlink.plans.reviews import is_duplicate_resolved, sheet_of, write_review_sheet
from ballotlink.plans.terms import IDENTITY_KEYS, PROFILE_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

WORKLIST_TABLE = "worklist"
STATUSES = ("ready", "review", "unmatched")

_EXACT_MATCH_KEYS = {
    "figure_name": "nm_candidato",
    "figure_id": "nr_candidato",
    "nome_urna": "nm_urna_candidato",
}


def with_identity(profiles: DataFrame) -> DataFrame:
    """Add the identity key columns and materialize the result so they are computed only once."""
    return materialize(PROFILE_SIDE.add(profiles, *IDENTITY_KEYS))


def _load_worklist_inputs(
    store: Store, profiles: DataFrame, registry: DataFrame, snapshot: str
) -> list[DataFrame]:
    get_persons = partial(persons_for, store, registry, snapshot)
    return run_concurrently(store.spark, partial(with_identity, profiles), get_persons)


def leftovers(
    rows: DataFrame, delivered: DataFrame, corrections: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return deduplicated profiles that are quarantined or whose state and number were not delivered.

    Names with a manual correction are excluded, since the correction supersedes them.
    """
    delivered_keys = PROFILE_SIDE.select(delivered, "place", "number")
    # All three filters depend only on the identity keys, so apply them before shuffling full rows.
    identities = with_membership_flags(
        rows.groupBy(*IDENTITY_KEYS).count(),
        delivered_keys.columns,
        is_served=delivered_keys,
    )
    undelivered = identities.filter("count > 1 OR NOT is_served")
    uncorrected = materialize(
        anti_join(undelivered, corrections, {"name": "figure_name"})
    )
    rows = split_by_bloom_filter(rows, uncorrected, IDENTITY_KEYS).doubtful
    remaining = join(rows, uncorrected, IDENTITY_KEYS, "semi").select(
        *order, *PROFILE_COLUMNS, "place"
    )
    return keep_first(
        remaining, ["figure_name", "figure_id", "url", "place"], order
    ).drop("place")


def build_worklist(
    profiles: DataFrame,
    delivered: DataFrame,
    corrections: DataFrame,
    persons: DataFrame,
    order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Match the remaining profiles to undelivered persons by exact names and ballot number.

    Adds the person ID, ``dup`` and ``status``. ``profiles`` must come from :func:`with_identity`.
    ``order`` lists the columns that uniquely identify a profile row and define the row order.
    """
    undelivered_by_key = find_unreferenced_rows(persons, delivered, PERSON_ID).groupBy(
        *_EXACT_MATCH_KEYS.values()
    )
    remaining = leftovers(profiles, delivered, corrections, order)
    linked = left_join(
        remaining,
        undelivered_by_key.agg(F.min(PERSON_ID).alias(PERSON_ID)),
        _EXACT_MATCH_KEYS,
    )

    matched, unmatched = split_by_condition(materialize(linked), isnotnull(PERSON_ID))
    pruned = prune_placeholder_pairs(matched, [PERSON_ID], is_placeholder("url"))
    status = first_matching_case(
        {"unmatched": isnull(PERSON_ID), "ready": is_duplicate_resolved()}, "review"
    )
    return union_by_name(pruned, unmatched).withColumn("status", status)


def save_worklist(store: Store, worklist: DataFrame, label: str) -> SavedTable:
    """Save the worklist partitioned by status, and write the matched rows to a review sheet."""
    observed, observation = counted(
        worklist, build_value_conditions("status", STATUSES)
    )
    saved = store.save(observed, WORKLIST_TABLE, label, parts=col("status"))
    write_review_sheet(store, saved.filter(isnotnull(PERSON_ID)), PERSON_ID, label)
    store.report("worklist", observation.get, label)
    return SavedTable(
        saved, {f"worklist_{status}": observation.get[status] for status in STATUSES}
    )


def _select_with_origin(origin: str, rows: DataFrame, *extra_exprs: str) -> DataFrame:
    row_id_expr = "row_id" if "row_id" in rows.columns else "bigint(NULL) AS row_id"
    return rows.selectExpr(
        f"'{origin}' AS origin", row_id_expr, *DELIVERY_COLUMNS, *extra_exprs
    )


def propose_additions(
    worklist: DataFrame, sheet: DataFrame, corrections: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Union the linked, reviewed and corrected rows, adding ``origin`` and ``is_pending``.

    A person's rows in the review sheet replace that person's linked rows. A row is pending if it
    is an unresolved duplicate, or if adding it would duplicate a person ID in the delivery.
    """
    linked = worklist.filter(isnotnull(PERSON_ID))
    proposals = union_by_name(
        _select_with_origin("linked", anti_join(linked, sheet, [PERSON_ID]), "dup"),
        _select_with_origin("review", semi_join(sheet, linked, [PERSON_ID]), "dup"),
        _select_with_origin("correction", corrections, "1 AS dup"),
    )
    person_ids = (
        proposals.filter(is_duplicate_resolved())
        .select(PERSON_ID)
        .union(delivered.select(PERSON_ID))
    )
    duplicate_ids = person_ids.groupBy(PERSON_ID).count().filter("count > 1")
    joined = left_join(proposals, duplicate_ids, [PERSON_ID], null_safe=False)
    return joined.withColumn(
        "is_pending", ~is_duplicate_resolved() | isnotnull("count")
    ).drop("count")


def release_incremental(
    store: Store,
    worklist: DataFrame,
    delivered: DataFrame,
    corrections: DataFrame,
    reviews: DataFrame,
    persons: DataFrame,
    label: str,
) -> SavedTable:
    """Append non-pending proposals to the previous delivery and publish the rows still registered."""
    proposals = propose_additions(
        worklist, sheet_of(reviews, label), corrections, delivered
    )
    proposals, proposal_metrics = counted(proposals, {"pending": col("is_pending")})
    partition_expr = when(col("is_pending"), "pending").otherwise("added")
    proposals = store.save(proposals, "proposals", label, parts=partition_expr)

    additions = proposals.filter("NOT is_pending").drop("dup", "is_pending")
    flagged = with_registration(
        additions.union(_select_with_origin("previous", delivered)), persons
    )
    flagged, registration_metrics = counted(flagged, build_registration_conditions())
    registered = flagged.filter(col("registered") == REGISTERED).drop("registered")
    delivery = store.save(registered, RELEASE_TABLE, label)
    publish_csv(store, to_delivery_schema(delivery), ";", label)
    store.report("registration", registration_metrics.get, label)

    counts = {
        "pending": proposal_metrics.get["pending"],
        "stacked": registration_metrics.get["rows"],
    }
    return SavedTable(
        delivery, counts | {RELEASE_TABLE: registration_metrics.get[REGISTERED]}
    )


def incremental_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = SECOND_SNAPSHOT,
) -> DataFrame:
    """Link the profiles remaining after a delivery to undelivered persons, for review."""
    profiles, delivered, corrections, registry = read_tables(
        spark, data_dir, "profiles", "delivered", "corrections", "registry"
    )

    def publish(store: Store) -> DataFrame:
        keyed_profiles, persons = _load_worklist_inputs(
            store, profiles, registry, snapshot
        )
        worklist = build_worklist(keyed_profiles, delivered, corrections, persons)
        return save_worklist(store, worklist, snapshot).rows

    return Store(spark, out_dir).transact(publish)


def incremental_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = SECOND_SNAPSHOT,
) -> DataFrame:
    """Merge linked, reviewed and corrected rows into the previous delivery and publish it."""
    profiles, delivered, corrections, reviews, registry = read_tables(
        spark, data_dir, "profiles", "delivered", "corrections", "reviews", "registry"
    )

    def publish(store: Store) -> SavedTable:
        keyed_profiles, persons = _load_worklist_inputs(
            store, profiles, registry, snapshot
        )
        worklist = build_worklist(keyed_profiles, delivered, corrections, persons)
        matched = materialize(worklist.filter(isnotnull(PERSON_ID)))
        return release_incremental(
            store, matched, delivered, corrections, reviews, persons, snapshot
        )

    return Store(spark, out_dir).transact(publish).rows
