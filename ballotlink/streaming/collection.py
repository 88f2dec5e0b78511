"""Streaming jobs that ingest collector submissions: batch files and individual profiles.

Duplicates and late rows must be handled no matter how late they arrive, so these jobs set no
watermark and keep one state entry per key. State is stored in RocksDB unless the session configures
another state store provider.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnotnull,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import if_else
from ballotlink.layouts import (
    BACKLOG_SCHEMA,
    BACKLOG_COLUMNS,
    PERSON_ID,
    PROFILE_COLUMNS,
    build_schema,
)
from ballotlink.operators.duplicates import split_by_condition
from ballotlink.plans.backlog import registry_verdicts, with_outcome
from ballotlink.plans.terms import PROFILE_SIDE
from ballotlink.sources.batch_files import describe_files, get_line_status, parse_lines
from ballotlink.sources.store import Store
from ballotlink.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    KeyedTable,
    Trigger,
    append_stream_to_table,
    start_foreach_batch,
    read_appended_table,
)

INTAKE_TABLE = "intake_lines"
INTAKE_SCHEMA = build_schema(
    ("file_id", LongType()),
    "file_name",
    ("record_no", IntegerType()),
    *PROFILE_COLUMNS,
    "rejected_line",
    "verdict",
)
DISTINCT_TABLE = "distinct_profiles"
VERDICT_TABLE = "registry_verdicts"
ROUTED_TABLE = "routed_profiles"
UNDATED_TABLE = "undated_profiles"

_IDENTITY_KEYS = ("figure_name", "figure_id", "office", "place")
IDENTITIES = KeyedTable(
    "identities",
    build_schema(
        *_IDENTITY_KEYS,
        ("n_rows", LongType()),
        ("first_row_id", LongType()),
        "status",
        "url",
    ),
    keys=_IDENTITY_KEYS,
    order=["n_rows"],
)
_DAILY_COUNT_FIELDS = [
    (name, LongType()) for name in ("n_rows", "n_placeholders", "n_found")
]
DAILY_PROGRESS = KeyedTable(
    "daily_progress",
    build_schema(("day", DateType()), "place", *_DAILY_COUNT_FIELDS),
    keys=["day", "place"],
    order=["n_rows"],
)


def start_file_intake(
    files: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append the lines of each incoming batch file; accepted and rejected lines commit atomically."""
    lines = parse_lines(describe_files(files), ["file_id", "file_name"])
    validated = lines.withColumn("verdict", get_line_status())
    return [
        append_stream_to_table(
            validated.select(*INTAKE_SCHEMA.names),
            store,
            INTAKE_TABLE,
            trigger,
            "verdict",
        )
    ]


def read_intake_lines(store: Store) -> DataFrame:
    """Return the accepted lines of all files ingested so far, with the profile columns."""
    lines = read_appended_table(store, INTAKE_TABLE, INTAKE_SCHEMA)
    return lines.filter("verdict = 'accepted'").drop("rejected_line", "verdict")


def start_distinct_profiles(
    profiles: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Deduplicate profiles, emitting each once in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas an aggregation combines
    them map-side. The batch timestamp is checkpointed and identifies the micro-batch: a profile is
    new if it was first and last seen in the same batch.
    """
    grouped = profiles.withColumn("batch", current_timestamp()).groupBy(
        *BACKLOG_COLUMNS
    )
    new_profiles = (
        grouped.agg(expr("min(batch) = max(batch) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def save_batch(batch_df: DataFrame, batch_label: str) -> None:
        store.save(batch_df, DISTINCT_TABLE, batch_label)

    return [
        start_foreach_batch(new_profiles, store, DISTINCT_TABLE, trigger, save_batch)
    ]


def distinct_profiles(store: Store) -> DataFrame:
    """Return the deduplicated profiles emitted so far."""
    return store.load_many(DISTINCT_TABLE, store.labels(DISTINCT_TABLE), BACKLOG_SCHEMA)


def start_registry_routing(
    profiles: DataFrame,
    registry: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    *,
    snapshot: str = LATEST_SNAPSHOT,
) -> list[StreamingQuery]:
    """Route each incoming profile to ``matched``, ``review``, ``denied`` or ``unmatched``.

    The snapshot is cleaned, keyed and stored once, so each micro-batch only needs a lookup.
    """
    if snapshot not in store.labels(VERDICT_TABLE):
        store.save(registry_verdicts(registry, snapshot), VERDICT_TABLE, snapshot)
    routed = with_outcome(profiles, store.load(VERDICT_TABLE, snapshot))
    return [append_stream_to_table(routed, store, ROUTED_TABLE, trigger, "outcome")]


def read_routed_profiles(store: Store) -> DataFrame:
    """Return the outcome of each profile routed so far, with the person ID for matches."""
    return read_appended_table(
        store, ROUTED_TABLE, build_schema(("row_id", LongType()), "outcome", PERSON_ID)
    )


def start_duplicate_quarantine(
    profiles: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Upsert into ``IDENTITIES``, quarantining a previously accepted row when a duplicate arrives."""
    is_unique = count("*") == 1
    identities = (
        PROFILE_SIDE.add(profiles, "office", "place")
        .groupBy(*_IDENTITY_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            if_else(is_unique, "accepted", "quarantined").alias("status"),
            when(is_unique, F.max("url")).alias("url"),
        )
    )
    upsert = partial(IDENTITIES.upsert, store)
    return [start_foreach_batch(identities, store, IDENTITIES.name, trigger, upsert)]


def start_collection_progress(
    profiles: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Upsert counts per collection date and state into ``DAILY_PROGRESS``; store undated rows separately."""
    dated, undated = split_by_condition(profiles, isnotnull("collected_at"))
    day = col("collected_at").cast("date").alias("day")
    place = PROFILE_SIDE.term("place")
    counts = dated.groupBy(day, place.alias("place")).agg(
        count("*").alias("n_rows"),
        count_if(is_placeholder("url")).alias("n_placeholders"),
        count_if(~is_placeholder("url")).alias("n_found"),
    )
    upsert = partial(DAILY_PROGRESS.upsert, store)
    return [
        start_foreach_batch(counts, store, DAILY_PROGRESS.name, trigger, upsert),
        append_stream_to_table(undated, store, UNDATED_TABLE, trigger),
    ]
