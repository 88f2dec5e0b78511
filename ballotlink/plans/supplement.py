"""Supplementary delivery for eligible candidates with a duplicate, withheld or missing ID.

The regular release is keyed by ID, so it cannot include these candidates. Here they are identified
by candidate key and matched to profiles on signature. Profile rows are aggregated per signature
before the join, so a signature that is frequent on both sides causes no many-to-many row explosion.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    when,
)

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.errors import DataQualityError
from ballotlink.functions.urls import page_key
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS, REGISTRY_COLUMNS
from ballotlink.operators.columns import with_computed
from ballotlink.operators.groups import with_group_size
from ballotlink.operators.joins import join, left_join, semi_join, with_membership_flags
from ballotlink.operators.quality import counted, build_value_conditions, require_unique
from ballotlink.operators.sifting import split_by_bloom_filter
from ballotlink.plans.publishing import publish_csv
from ballotlink.plans.registry import (
    candidate_index,
    build_deny_list,
    is_eligible,
    persons_of,
    require_snapshot,
    get_snapshot,
)
from ballotlink.plans.reviews import write_review_sheet
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

OUTCOMES = ("not_found", "denied", "no_page", "review", "released")
OUTCOME_TABLE = "supplement_outcomes"
SUPPLEMENT_TABLE = "supplement"
SUPPLEMENT_EXPORT_PATH = "exports/supplement_csv"
REVIEW_SHEET_EXPORT_PATH = "exports/supplement_review_sheet"
OPEN_CASES_TABLE = "supplement_open"


def get_eligible_entries(registry: DataFrame, snapshot: str) -> DataFrame:
    """Return a snapshot's eligible rows with their candidate key, signature and ``is_person``."""
    eligible = (
        get_snapshot(registry, snapshot)
        .filter(is_eligible())
        .select("row_id", PERSON_ID)
    )
    is_person = isnotnull(PERSON_ID) & (col("dup") == 1)
    flagged = with_group_size(eligible, [PERSON_ID]).select(
        "row_id", is_person.alias("is_person")
    )
    index = candidate_index(registry).select(
        "row_id", "candidate_key", "person_id", "signature"
    )
    return flagged.join(index, "row_id")


def _aggregate_match_evidence(signatures: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the matching profile rows per matched candidate, across all of its signatures."""
    by_page = matches.groupBy("signature", "page")
    pages = materialize(
        by_page.agg(count("*").alias("n"), F.min("row_id").alias("row_id"))
    )
    per_signature = pages.groupBy("signature").agg(
        F.sum("n").alias("n_rows"),
        count("page").alias("n_pages"),
        F.min(when(isnotnull("page"), col("row_id"))).alias("profile_row_id"),
    )
    totals = (
        join(signatures, per_signature, ["signature"])
        .groupBy("candidate_key")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_pages")],
            *[F.max(name).alias(name) for name in ("is_denied", "n_bearers")],
            F.min("profile_row_id").alias("profile_row_id"),
        )
    )
    # A page can only be double-counted for a candidate with multiple signatures.
    multi_signature = with_group_size(signatures, ["candidate_key"]).filter("dup > 1")
    distinct_pages = join(multi_signature, pages, ["signature"]).groupBy(
        "candidate_key"
    )
    distinct_pages = distinct_pages.agg(count_distinct("page").alias("n_distinct"))
    evidence = left_join(totals, distinct_pages, ["candidate_key"])
    return evidence.withColumn("n_pages", coalesce("n_distinct", "n_pages"))


def classify_unmatched_candidates(
    entries: DataFrame, profiles: DataFrame, deny_list: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign an ``outcome`` to each candidate without a unique person ID.

    Returns the classified candidates, their signatures and the matching profile rows.
    """
    candidates = materialize(
        entries.groupBy("candidate_key", "person_id")
        .agg(
            F.max("is_person").alias("is_person"), F.min("row_id").alias("entry_row_id")
        )
        .filter("NOT is_person")
    )
    all_signatures = (
        entries.filter("signature IS NOT NULL")
        .select("candidate_key", "signature")
        .distinct()
    )
    all_signatures = with_group_size(all_signatures, ["signature"], "n_bearers")
    signatures = semi_join(all_signatures, candidates, ["candidate_key"])
    signatures = with_membership_flags(
        signatures, ["signature"], is_denied=REGISTRY_SIDE.signed(deny_list)
    )
    signatures = materialize(signatures)
    # Few profiles share a ballot number with these candidates, so prefilter before computing keys.
    prefiltered = split_by_bloom_filter(
        profiles, signatures.select("signature.number"), {"figure_id": "number"}
    ).doubtful
    matches = semi_join(
        PROFILE_SIDE.signed(prefiltered), signatures, ["signature"], null_safe=False
    )
    matches = materialize(with_computed(matches, page=page_key("url")))

    outcome_conditions = {
        "not_found": col("n_rows") == 0,
        "denied": col("is_denied"),
        "no_page": col("n_pages") == 0,
        "review": expr("n_pages > 1 OR n_bearers > 1"),
    }
    classified = (
        left_join(
            candidates,
            _aggregate_match_evidence(signatures, matches),
            ["candidate_key"],
        )
        .fillna({"n_rows": 0, "n_pages": 0})
        .withColumn("outcome", first_matching_case(outcome_conditions, "released"))
        .withColumn(
            "profile_row_id", expr("if(outcome = 'released', profile_row_id, NULL)")
        )
    )
    profile_rows = matches.select("row_id", *PROFILE_COLUMNS)
    classified = left_join(
        classified, profile_rows, {"profile_row_id": "row_id"}, null_safe=False
    )
    outcome_columns = "outcome", "n_rows", "n_pages", "profile_row_id", "entry_row_id"
    return (
        classified.select(
            "candidate_key", "person_id", *outcome_columns, *PROFILE_COLUMNS
        ),
        signatures,
        matches,
    )


def _build_review_rows(
    classified: DataFrame, signatures: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each profile row that matches a candidate under review.

    A row that matches several such candidates appears once, under the lowest candidate key.
    """
    under_review = join(
        signatures, classified.filter("outcome = 'review'"), ["candidate_key"], "semi"
    )
    min_key = F.min("candidate_key").alias("candidate_key")
    rows = join(
        matches,
        under_review.groupBy("signature", "n_bearers").agg(min_key),
        ["signature"],
    )
    return rows.selectExpr(
        "candidate_key", "n_bearers AS n_candidates", "row_id", *PROFILE_COLUMNS
    )


def _validate_no_regular_persons(released: DataFrame, persons: DataFrame) -> None:
    require_unique(released, "candidate_key", "the supplement")
    if n_persons := semi_join(released, persons, {"person_id": PERSON_ID}).count():
        raise DataQualityError(
            f"{n_persons} rows of the supplement belong in the regular release"
        )


def supplementary_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Publish pages for candidates with a duplicate, withheld or missing ID, and list open cases.

    A candidate is ``released`` if the profile rows matching its signatures have exactly one
    distinct page, match no other candidate and are not on the deny list. The release, its CSV
    export, the review sheet and the open cases for the data collectors are published in one
    transaction.
    """
    registry, profiles = read_tables(spark, data_dir, "registry", "profiles")
    require_snapshot(registry, snapshot)
    entries = materialize(get_eligible_entries(registry, snapshot))
    classified, signatures, matches = classify_unmatched_candidates(
        entries, profiles, build_deny_list(registry, snapshot)
    )
    check = partial(
        _validate_no_regular_persons, persons=persons_of(registry, snapshot)
    )

    def publish(store: Store) -> DataFrame:
        observed_df, observation = counted(
            classified, build_value_conditions("outcome", OUTCOMES)
        )
        saved = store.save(observed_df, OUTCOME_TABLE, snapshot, parts=col("outcome"))

        def publish_release() -> None:
            rows = saved.filter("outcome = 'released'")
            rows = rows.select(*PROFILE_COLUMNS, "person_id", "candidate_key")
            rows = store.save(rows, SUPPLEMENT_TABLE, snapshot, check=check)
            publish_csv(store, rows, ",", snapshot, SUPPLEMENT_EXPORT_PATH)

        open_cases = saved.filter("outcome IN ('not_found', 'no_page')").selectExpr(
            "candidate_key", "person_id", "outcome", "entry_row_id AS row_id"
        )
        registry_rows = get_snapshot(registry, snapshot).select(
            "row_id", *REGISTRY_COLUMNS
        )
        review_rows = _build_review_rows(saved, signatures, matches)
        run_concurrently(
            spark,
            publish_release,
            lambda: write_review_sheet(
                store, review_rows, "candidate_key", snapshot, REVIEW_SHEET_EXPORT_PATH
            ),
            lambda: store.save(
                open_cases.join(registry_rows, "row_id"), OPEN_CASES_TABLE, snapshot
            ),
        )
        store.report("supplement", observation.get, snapshot)
        return saved

    output_columns = (
        "candidate_key",
        "person_id",
        "outcome",
        "n_rows",
        "n_pages",
        "profile_row_id",
        "url",
    )
    return Store(spark, out_dir).transact(publish).select(*output_columns)
