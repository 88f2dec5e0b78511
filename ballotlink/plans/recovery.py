"""Build the third delivery from the revalidated second plus persons recovered from the backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ballotlink.election import LATEST_SNAPSHOT, SECOND_SNAPSHOT
from ballotlink.functions.urls import is_placeholder
from ballotlink.layouts import BACKLOG_COLUMNS, DELIVERY_COLUMNS, PERSON_ID
from ballotlink.operators.columns import union_by_name
from ballotlink.operators.duplicates import drop_all_duplicates
from ballotlink.operators.groups import keep_first
from ballotlink.operators.joins import (
    anti_join,
    natural_join,
    semi_join,
    find_unreferenced_rows,
    find_missing_keys,
)
from ballotlink.operators.quality import counted, build_value_conditions
from ballotlink.operators.sifting import split_by_bloom_filter, bloom_anti_join
from ballotlink.plans.backlog import (
    BacklogInputs,
    compute_backlog_links,
    prepare_backlog,
    read_backlog_inputs,
)
from ballotlink.plans.lookups import build_party_lookup
from ballotlink.plans.publishing import (
    RELEASE_TABLE,
    SavedTable,
    to_delivery_schema,
    publish_csv,
)
from ballotlink.plans.registry import entries_of, persons_of, require_snapshot
from ballotlink.plans.reviews import sheet_of
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table, read_tables

REMAINING_TABLE = "registry_remaining"

_ROW_COLUMNS = (*BACKLOG_COLUMNS, PERSON_ID)
_PERSON_COLUMNS = (
    PERSON_ID,
    "nr_candidato",
    "nm_candidato",
    "nm_urna_candidato",
    "nm_ue",
    "ds_cargo",
)


def _get_resolved_reviews(
    links: DataFrame, sheet: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return the sheet row for each undelivered person under review who has exactly one."""
    review_ids = anti_join(
        links.filter("outcome = 'review'").select(PERSON_ID), delivered, [PERSON_ID]
    )
    unique_reviews = drop_all_duplicates(sheet.selectExpr(*_ROW_COLUMNS), [PERSON_ID])
    return semi_join(unique_reviews, review_ids, [PERSON_ID], null_safe=False)


def build_recovery_delivery(
    links: DataFrame,
    sheet: DataFrame,
    delivered: DataFrame,
    persons: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """Union the previous rows of still-registered persons with one row per recovered person."""
    matched_df = links.filter("outcome = 'matched'").selectExpr(*_ROW_COLUMNS)
    linked_df = keep_first(matched_df, [PERSON_ID], BACKLOG_COLUMNS).withColumn(
        "origin", lit("linked")
    )
    reviewed_df = _get_resolved_reviews(links, sheet, delivered).withColumn(
        "origin", lit("review")
    )
    recovered_df = natural_join(
        linked_df.union(reviewed_df), build_party_lookup(parties)
    ).withColumns({"district_name": lit(None), "party": col("listed_party")})
    withdrawn_ids = materialize(find_missing_keys(delivered, persons, PERSON_ID))
    previous_df = delivered.withColumn("origin", lit("previous"))
    retained_df = bloom_anti_join(previous_df, withdrawn_ids, [PERSON_ID])
    output_cols = ("origin", *DELIVERY_COLUMNS)
    return retained_df.selectExpr(*output_cols).union(
        recovered_df.selectExpr(*output_cols)
    )


def dry_run_recovery(
    inputs: BacklogInputs,
    parties: DataFrame,
    sheet: str,
    snapshot: str,
    strict_deny_list: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the persons, backlog links and delivery of a recovery without publishing them."""
    require_snapshot(inputs.registry, snapshot)
    entries = materialize(entries_of(inputs.registry, snapshot, strict_deny_list))
    persons = entries.filter("NOT is_barred")
    links = compute_backlog_links(inputs, sheet, entries)
    review_sheet = sheet_of(inputs.reviews, snapshot)
    return (
        persons,
        links,
        build_recovery_delivery(
            links, review_sheet, inputs.delivered, persons, parties
        ),
    )


def find_uncovered_persons(persons: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return persons with no match in the delivery by ID or by fuzzy name and state keys.

    Few delivered rows share these keys with an undelivered person, so a Bloom filter limits the
    shuffle to those candidate rows.
    """
    join_keys = ("name_key", "aliased_state_key")
    undelivered_df = find_unreferenced_rows(persons, delivery, PERSON_ID)
    undelivered_df = materialize(
        REGISTRY_SIDE.select(undelivered_df, *_PERSON_COLUMNS, *join_keys)
    )
    possible_matches = split_by_bloom_filter(
        PROFILE_SIDE.select(delivery, *join_keys), undelivered_df, join_keys
    ).doubtful
    uncovered_df = anti_join(undelivered_df, possible_matches, join_keys)
    return uncovered_df.withColumnRenamed("aliased_state_key", "state_key")


def release_recovery(
    store: Store,
    links: DataFrame,
    delivered: DataFrame,
    reviews: DataFrame,
    persons: DataFrame,
    parties: DataFrame,
    label: str,
) -> SavedTable:
    """Publish the delivery with the recovered persons, and save the rows still under review."""
    df = build_recovery_delivery(
        links, sheet_of(reviews, label), delivered, persons, parties
    )
    df, origin_metrics = counted(
        df, build_value_conditions("origin", ("previous", "linked", "review"))
    )
    delivery = store.save(df, RELEASE_TABLE, label)

    resolved_df = delivery.filter("origin = 'review'")
    pending_df, pending_metrics = counted(
        anti_join(links.filter("outcome = 'review'"), resolved_df, [PERSON_ID])
    )
    n_previous, *_ = run_concurrently(
        store.spark,
        delivered.count,
        lambda: store.save(pending_df, "pending_reviews", label),
        lambda: publish_csv(store, to_delivery_schema(delivery), ",", label),
    )
    counts = {
        "retained": origin_metrics.get["previous"],
        "withdrawn": n_previous - origin_metrics.get["previous"],
        "recovered_by_link": origin_metrics.get["linked"],
        "recovered_by_review": origin_metrics.get["review"],
        "pending": pending_metrics.get["rows"],
        RELEASE_TABLE: origin_metrics.get["rows"],
    }
    store.report("recovery", counts, label)
    return SavedTable(delivery, counts)


def recovery_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
    strict_deny_list: bool = False,
) -> DataFrame:
    """Add persons recovered by fuzzy matching or manual review to the delivery, and publish it."""
    inputs = read_backlog_inputs(spark, data_dir)
    parties = read_table(spark, data_dir, "parties")
    _, delivered, reviews, _ = inputs

    def publish(store: Store) -> DataFrame:
        (links, _), persons = prepare_backlog(
            store, inputs, sheet, snapshot, strict_deny_list
        )
        return release_recovery(
            store, links, delivered, reviews, persons, parties, snapshot
        ).rows

    return Store(spark, out_dir).transact(publish)


def registry_remaining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
    strict_deny_list: bool = False,
) -> DataFrame:
    """Save the persons who would still have no profile after the recovery."""
    inputs = read_backlog_inputs(spark, data_dir)
    store = Store(spark, out_dir)
    parties = read_table(spark, data_dir, "parties")
    persons, _, delivery = dry_run_recovery(
        inputs, parties, sheet, snapshot, strict_deny_list
    )
    delivery_keys = materialize(
        delivery.select(PERSON_ID, "figure_name", "district_id")
    )
    return store.save(
        find_uncovered_persons(persons, delivery_keys), REMAINING_TABLE, snapshot
    )


def registry_gaps(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """List persons who lack a non-placeholder URL in both the delivery and the corrections."""
    delivered, corrections, registry = read_tables(
        spark, data_dir, "delivered", "corrections", "registry"
    )
    profiles_with_url = union_by_name(delivered, corrections).filter(
        ~is_placeholder("url")
    )
    return find_uncovered_persons(persons_of(registry, snapshot), profiles_with_url)
