"""Build the backlog of undelivered profiles and link it to the registry on normalised keys."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ballotlink.election import (
    LATEST_SNAPSHOT,
    SECOND_SNAPSHOT,
    STATE_ALIASES,
    REDACTED_PERSON_ID,
)
from ballotlink.functions.keys import fingerprint, match_key
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import if_else, first_matching_case
from ballotlink.layouts import (
    BACKLOG_SCHEMA,
    BACKLOG_COLUMNS,
    CANDIDACY_COLUMNS,
    PERSON_ID,
)
from ballotlink.operators.columns import explode_records, union_by_name
from ballotlink.operators.duplicates import prune_placeholders
from ballotlink.operators.groups import keep_first, with_group_size
from ballotlink.operators.joins import anti_join, join, left_join, with_membership_flags
from ballotlink.operators.quality import (
    counted,
    build_value_conditions,
    require_counts_reconcile,
)
from ballotlink.operators.sifting import split_by_bloom_filter
from ballotlink.plans.publishing import SavedTable
from ballotlink.plans.registry import (
    build_deny_list,
    entries_of,
    require_snapshot,
    load_persons_if_current,
)
from ballotlink.plans.reviews import is_duplicate_resolved, sheet_of, write_review_sheet
from ballotlink.plans.terms import (
    PROFILE_SIDE,
    REGISTRY_SIDE,
    NORMALIZED_KEYS,
    NORMALIZED_ALIASED_KEYS,
)
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

BACKLOG_TABLE = "backlog"
UNMATCHED_TABLE = "unmatched_profiles"
OUTCOMES = ("matched", "review", "denied", "unmatched")


class BacklogInputs(NamedTuple):
    """Input tables for building and linking the backlog."""

    profiles: DataFrame
    delivered: DataFrame
    reviews: DataFrame
    registry: DataFrame


def read_backlog_inputs(spark: SparkSession, data_dir: str) -> BacklogInputs:
    """Read the input tables for :func:`prepare_backlog`."""
    return BacklogInputs(*read_tables(spark, data_dir, *BacklogInputs._fields))


def _to_backlog_schema(rows: DataFrame) -> DataFrame:
    normalized_columns = {
        "district_id": PROFILE_SIDE.term("place"),
        "office_title": PROFILE_SIDE.term("office"),
    }
    return rows.selectExpr(*BACKLOG_COLUMNS).withColumns(normalized_columns)


def collect_backlog(
    profiles: DataFrame, delivered: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return distinct undelivered profiles and open reviews, dropping redundant placeholders."""
    # The Bloom filter uses only the keys that need no normalisation, so no row is normalised twice.
    maybe_delivered, never_delivered = split_by_bloom_filter(
        profiles, delivered, ["figure_id", "figure_name"]
    )
    undelivered = anti_join(
        _to_backlog_schema(maybe_delivered),
        _to_backlog_schema(delivered),
        ["figure_id", "figure_name", "district_id"],
    )
    other_dfs = [
        df.select(*BACKLOG_COLUMNS)
        for df in (never_delivered, sheet.filter(~is_duplicate_resolved()))
    ]
    backlog = undelivered.union(
        _to_backlog_schema(union_by_name(*other_dfs))
    ).distinct()
    return prune_placeholders(backlog, CANDIDACY_COLUMNS, is_placeholder("url"))


def _aggregate_verdict(counts: Column) -> Column:
    """Aggregate entries where ``counts`` is true into ``is_barred`` and the ID, if unambiguous."""
    is_barred = count_if(counts & col("is_barred")) > 0
    unique_person_id = when(
        (count_if(counts) == 1) & ~is_barred, F.min(when(counts, col(PERSON_ID)))
    )
    return struct(is_barred.alias("is_barred"), unique_person_id.alias(PERSON_ID))


def registry_verdicts(registry: DataFrame, snapshot: str) -> DataFrame:
    """Return ``is_barred`` and the person ID for each join key of a person or barred candidate.

    The ID is null unless the key matches exactly one person and no barred candidate.
    """
    join_keys = NORMALIZED_ALIASED_KEYS
    grouped = REGISTRY_SIDE.add(entries_of(registry, snapshot), *join_keys).groupBy(
        *join_keys
    )
    return grouped.agg(_aggregate_verdict(lit(True)).alias("verdict")).select(
        *join_keys, "verdict.*"
    )


def with_outcome(profiles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the person ID and ``outcome`` by looking up each row in :func:`registry_verdicts`.

    Rows are processed independently, so this also works on a stream. The join key columns are
    reused if the input already has all of them.
    """
    join_keys = NORMALIZED_ALIASED_KEYS
    keyed_df = (
        profiles
        if set(join_keys) <= set(profiles.columns)
        else PROFILE_SIDE.add(profiles, *join_keys)
    )
    joined_df = left_join(keyed_df, verdicts, join_keys, null_safe=False)
    outcome_conditions = {
        "unmatched": isnull("is_barred"),
        "denied": col("is_barred"),
        "review": isnull(PERSON_ID),
    }
    outcome = first_matching_case(outcome_conditions, "matched").alias("outcome")
    return joined_df.select(*profiles.columns, PERSON_ID, outcome)


def _group_by_key_and_alias(entries: DataFrame) -> GroupedData:
    """Group entries by their own keys (``match_pass`` 1) and by state aliases (2)."""
    state_key = col("state_key")
    spellings = [{"spelling": state_key, "match_pass": 1}]
    for alias, canonical_name in STATE_ALIASES.items():
        alias_key = when(
            state_key == match_key(lit(canonical_name)), match_key(lit(alias))
        )
        spellings.append({"spelling": alias_key, "match_pass": 2})
    return (
        REGISTRY_SIDE.add(entries, *NORMALIZED_KEYS)
        .select("*", explode_records(spellings))
        .filter(isnotnull("spelling"))
        .groupBy("name_key", "number", col("spelling").alias("state_key"))
    )


def build_two_pass_index(
    entries: DataFrame, agg_func: Callable[[Column], Column] = _aggregate_verdict
) -> DataFrame:
    """Return each normalised key's first ``match_pass`` and ``agg_func`` over that pass's entries.

    Aliases apply only to keys with no direct entry. A single lookup therefore covers both the
    direct match and the alias fallback, and the backlog is shuffled only once.
    """
    match_pass = col("match_pass")
    verdict = if_else(
        F.min(match_pass) == 1, agg_func(match_pass == 1), agg_func(match_pass == 2)
    )
    return (
        _group_by_key_and_alias(entries)
        .agg(F.min(match_pass).alias("match_pass"), verdict.alias("verdict"))
        .select(*NORMALIZED_KEYS, "match_pass", "verdict.*")
    )


def link_backlog(
    backlog: DataFrame, index: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Add ``outcome``, ``match_pass`` and the person ID from a :func:`build_two_pass_index` result.

    A row is ``matched`` only if it matches exactly one person, who has not been delivered yet and
    has a single URL in the backlog. A match to a barred candidate takes precedence over any other.
    """
    keyed_df = PROFILE_SIDE.select(backlog, *BACKLOG_COLUMNS, *NORMALIZED_KEYS)
    joined_df = materialize(
        left_join(keyed_df, index, NORMALIZED_KEYS, null_safe=False).drop(
            *NORMALIZED_KEYS
        )
    )
    person_records = union_by_name(
        joined_df.selectExpr(PERSON_ID, "struct(url) AS address"),
        delivered.selectExpr(PERSON_ID, "true AS is_delivered"),
    )
    has_conflict = expr(
        "count(is_delivered) > 0 OR min(address) != max(address) AS in_doubt"
    )
    conflict_flags = person_records.groupBy(PERSON_ID).agg(
        count("address").alias("hits"), has_conflict
    )
    flagged_df = left_join(
        joined_df,
        conflict_flags.filter("hits > 0 AND in_doubt"),
        [PERSON_ID],
        null_safe=False,
    )
    outcome_conditions = {
        "denied": col("is_barred"),
        "unmatched": isnull("match_pass"),
        "review": isnull(PERSON_ID) | col("in_doubt"),
    }
    outcome = first_matching_case(outcome_conditions, "matched").alias("outcome")
    return flagged_df.select(*BACKLOG_COLUMNS, outcome, "match_pass", PERSON_ID)


def compute_backlog_links(
    inputs: BacklogInputs, sheet: str, entries: DataFrame
) -> DataFrame:
    """Build and link the backlog for a review sheet without overwriting any saved table."""
    backlog = collect_backlog(
        inputs.profiles, inputs.delivered, sheet_of(inputs.reviews, sheet)
    )
    return link_backlog(backlog, build_two_pass_index(entries), inputs.delivered)


def save_links(
    store: Store, backlog: DataFrame, links: DataFrame, label: str
) -> SavedTable:
    """Save the links partitioned by outcome, provided the counts reconcile with the backlog."""
    observed_df, observation = counted(
        links, build_value_conditions("outcome", OUTCOMES)
    )

    def get_outcome_counts() -> dict[str, int]:
        return {f"backlog_{outcome}": observation.get[outcome] for outcome in OUTCOMES}

    def validate_counts(_: DataFrame) -> None:
        require_counts_reconcile(backlog.count(), get_outcome_counts(), "the backlog")

    saved_df = store.save(
        observed_df, "backlog_links", label, parts=col("outcome"), check=validate_counts
    )
    store.report("backlog_links", get_outcome_counts(), label)
    return SavedTable(saved_df, get_outcome_counts())


def prepare_backlog(
    store: Store,
    inputs: BacklogInputs,
    sheet: str,
    snapshot: str,
    strict_deny_list: bool = False,
    persons: DataFrame | None = None,
) -> tuple[SavedTable, DataFrame]:
    """Save the backlog for a review sheet, then save its links to a later registry snapshot.

    If ``persons`` is not given, it is loaded from the store or, failing that, computed together
    with the deny list. It is also returned, so that downstream steps need not recompute it.
    """
    profiles, delivered, reviews, registry = inputs

    def save_backlog() -> None:
        backlog = collect_backlog(profiles, delivered, sheet_of(reviews, sheet))
        store.save(backlog, BACKLOG_TABLE, sheet)

    def index_entries() -> tuple[DataFrame, DataFrame]:
        require_snapshot(registry, snapshot)
        known_persons = (
            load_persons_if_current(store, registry, snapshot)
            if persons is None
            else persons
        )
        if known_persons is None:
            entries = materialize(entries_of(registry, snapshot, strict_deny_list))
            return build_two_pass_index(entries), entries.filter("NOT is_barred")
        deny_list = build_deny_list(registry, snapshot, keep_repeated=strict_deny_list)
        entries = union_by_name(
            known_persons, deny_list.withColumn("is_barred", lit(True))
        )
        return build_two_pass_index(entries.fillna({"is_barred": False})), known_persons

    _, (index, known_persons) = run_concurrently(
        store.spark, save_backlog, index_entries
    )
    backlog = store.load(BACKLOG_TABLE, sheet, BACKLOG_SCHEMA)
    return (
        save_links(store, backlog, link_backlog(backlog, index, delivered), snapshot),
        known_persons,
    )


def distinct_unmatched(links: DataFrame) -> DataFrame:
    """Return rows that neither pass matched, deduplicated by name key, state key, number, URL."""
    unmatched_df = links.filter("outcome = 'unmatched'").select(
        PROFILE_SIDE.term("name_key").alias("name_key"),
        PROFILE_SIDE.term("aliased_state_key").alias("state_key"),
        *BACKLOG_COLUMNS,
    )
    return keep_first(
        unmatched_df, ["name_key", "state_key", "figure_id", "url"], BACKLOG_COLUMNS
    )


def review_cases(links: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return rows to review with a ``case_id``, case size, ``reason`` and an empty correction."""
    case_id = fingerprint(*map(PROFILE_SIDE.term, NORMALIZED_ALIASED_KEYS)).alias(
        "case_id"
    )
    cases = links.filter("outcome = 'review'").select(
        case_id, *BACKLOG_COLUMNS, PERSON_ID
    )
    cases = with_membership_flags(
        with_group_size(cases, ["case_id"]), [PERSON_ID], is_delivered=delivered
    )
    reason_conditions = {
        "several_persons": isnull(PERSON_ID),
        "already_delivered": col("is_delivered"),
    }
    review_columns = {
        "reason": first_matching_case(reason_conditions, "several_urls"),
        "correcao": lit(None).cast("string"),
    }
    return cases.withColumns(review_columns).drop("is_delivered")


def export_review_cases(
    store: Store, links: DataFrame, delivered: DataFrame, label: str
) -> DataFrame:
    """Save the output of :func:`review_cases` and export it as a review sheet."""
    cases = store.save(review_cases(links, delivered), "review_cases", label)
    write_review_sheet(store, cases, "case_id", label)
    return cases


def build_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
) -> DataFrame:
    """Save undelivered profiles and open reviews as the backlog for the next run."""
    profiles, delivered, reviews = read_tables(
        spark, data_dir, "profiles", "delivered", "reviews"
    )
    backlog = collect_backlog(profiles, delivered, sheet_of(reviews, sheet))
    return Store(spark, out_dir).save(backlog, BACKLOG_TABLE, sheet)


def backlog_link(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
    strict_deny_list: bool = False,
) -> DataFrame:
    """Link the backlog to eligible and barred candidates on normalised keys and assign outcomes."""
    inputs = read_backlog_inputs(spark, data_dir)
    links, _ = Store(spark, out_dir).transact(
        lambda store: prepare_backlog(store, inputs, sheet, snapshot, strict_deny_list)
    )
    return links.rows


def link_allow_deny(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Check every profile, delivered or not, against a snapshot's persons and deny list."""
    profiles, registry = read_tables(spark, data_dir, "profiles", "registry")
    classified_df = with_outcome(profiles, registry_verdicts(registry, snapshot))
    return classified_df.select("row_id", "outcome", PERSON_ID)


def unmatched_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
    strict_deny_list: bool = False,
) -> DataFrame:
    """Save the distinct backlog profiles that match neither an eligible nor a barred candidate."""
    inputs = read_backlog_inputs(spark, data_dir)
    require_snapshot(inputs.registry, snapshot)
    links = compute_backlog_links(
        inputs, sheet, entries_of(inputs.registry, snapshot, strict_deny_list)
    )
    return Store(spark, out_dir).save(
        distinct_unmatched(links), UNMATCHED_TABLE, snapshot
    )


def review_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
    strict_deny_list: bool = False,
) -> DataFrame:
    """Export ambiguous backlog rows as a review sheet, with conflicting rows grouped together."""
    inputs = read_backlog_inputs(spark, data_dir)
    store = Store(spark, out_dir)
    require_snapshot(inputs.registry, snapshot)
    links = compute_backlog_links(
        inputs, sheet, entries_of(inputs.registry, snapshot, strict_deny_list)
    )
    return export_review_cases(store, links, inputs.delivered, snapshot)


def deny_list_escapes(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
) -> DataFrame:
    """Find backlog rows that only the strict deny list would reject, to assess enabling it.

    The ``cause`` is ``repeated_id`` if the barred entries that the row matches include a duplicated
    ID, or ``no_id`` if all their IDs are missing or redacted.
    """

    def aggregate_barred_matches(counts: Column) -> Column:
        is_barred_match = counts & col("is_barred")
        has_id = count_if(is_barred_match & (col(PERSON_ID) != REDACTED_PERSON_ID)) > 0
        cause = if_else(has_id, "repeated_id", "no_id")
        return struct(
            count_if(is_barred_match).alias("n_entries"), cause.alias("cause")
        )

    inputs = read_backlog_inputs(spark, data_dir)
    links = compute_backlog_links(inputs, sheet, entries_of(inputs.registry, snapshot))
    strict_index = build_two_pass_index(
        entries_of(inputs.registry, snapshot, strict=True), aggregate_barred_matches
    )
    not_denied_df = PROFILE_SIDE.add(
        links.filter("outcome != 'denied'"), *NORMALIZED_KEYS
    )
    strict_only_df = join(
        not_denied_df,
        strict_index.filter("n_entries > 0"),
        NORMALIZED_KEYS,
        null_safe=False,
    )
    return strict_only_df.select(
        *BACKLOG_COLUMNS, "outcome", PERSON_ID, "n_entries", "cause"
    )
