"""Streaming jobs that maintain a published delivery from corrections, registry extracts and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    make_dt_interval,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from ballotlink.errors import DataQualityError
from ballotlink.functions.values import if_else
from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS, build_schema
from ballotlink.operators.columns import union_by_name
from ballotlink.operators.groups import keep_last
from ballotlink.operators.joins import with_membership_flags
from ballotlink.operators.quality import total
from ballotlink.plans.maintenance import get_latest_corrections, deduplicate_by_person
from ballotlink.plans.registry import SNAPSHOT_PERSON_KEY, is_eligible, get_snapshot
from ballotlink.plans.reviews import is_duplicate_resolved
from ballotlink.sources.store import Store
from ballotlink.sources.text_files import read_json
from ballotlink.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    KeyedTable,
    Trigger,
    append_stream_to_table,
    start_foreach_batch,
    read_appended_table,
    read_json_stream,
)

CORRECTED_DELIVERY = KeyedTable(
    "corrected_delivery",
    build_schema(
        PERSON_ID,
        *PROFILE_COLUMNS,
        ("correction_row_id", LongType()),
        ("corrected_at", TimestampNTZType()),
    ),
    keys=[PERSON_ID],
    order=["corrected_at", "correction_row_id"],
)
UNIDENTIFIED_TABLE = "corrections_without_id"

# The sender's manifest declares the expected row count of each extract.
MANIFEST_SCHEMA = build_schema("snapshot_label", ("n_rows", LongType()))
ALERT_TABLE = "registration_alerts"
ALERT_SCHEMA = build_schema(PERSON_ID, "snapshot_label", "event")
_ARRIVAL_TABLE = "registry_arrivals"
_ARRIVAL_SCHEMA = build_schema(
    *SNAPSHOT_PERSON_KEY, ("n_rows", LongType()), ("n_eligible", LongType())
)

PAIR_TABLE = "review_pairs"
PAIR_SCHEMA = build_schema(
    *[
        (name, LongType())
        for name in ("profile_row_id", "review_row_id", "wait_seconds")
    ]
)


def start_corrections(
    corrections: DataFrame,
    delivered: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Upsert incoming corrections into the stored delivery; store those without an ID separately.

    Each row keeps its correction timestamp, so a late-arriving older correction never overwrites a
    newer one.
    """
    CORRECTED_DELIVERY.seed(store, deduplicate_by_person(delivered))

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        latest_corrections = get_latest_corrections(batch_df).withColumnRenamed(
            "row_id", "correction_row_id"
        )
        CORRECTED_DELIVERY.upsert(store, latest_corrections, batch_label)

    return [
        start_foreach_batch(
            corrections, store, CORRECTED_DELIVERY.name, trigger, upsert_batch
        ),
        append_stream_to_table(
            corrections.filter(isnull(PERSON_ID)), store, UNIDENTIFIED_TABLE, trigger
        ),
    ]


def read_corrected_delivery(store: Store) -> DataFrame:
    """Return the current delivery, with the row ID of the latest correction applied to each row."""
    return CORRECTED_DELIVERY.read(store).drop("corrected_at")


def read_registration_alerts(store: Store) -> DataFrame:
    """Return the alerts for all snapshots processed so far."""
    return store.load_many(ALERT_TABLE, store.labels(ALERT_TABLE), ALERT_SCHEMA)


def _build_alerts(
    arrivals: DataFrame, delivered: DataFrame, previous_alerts: DataFrame, label: str
) -> DataFrame:
    """Build alerts for delivered IDs whose status in a snapshot differs from their last known status."""
    eligible_counts = (
        get_snapshot(arrivals, label)
        .groupBy(PERSON_ID)
        .agg(F.sum("n_eligible").alias("n"))
    )
    latest_alerts = keep_last(previous_alerts, [PERSON_ID], ["snapshot_label"])
    statuses = with_membership_flags(
        delivered.select(PERSON_ID).dropna().distinct(),
        [PERSON_ID],
        is_person=eligible_counts.filter("n = 1"),
        was_withdrawn=latest_alerts.filter("event = 'withdrawn'"),
    )
    event = if_else(col("is_person"), "reinstated", "withdrawn")
    changed = statuses.filter("is_person = was_withdrawn")
    return changed.select(
        PERSON_ID, lit(label).alias("snapshot_label"), event.alias("event")
    )


def alert_on_complete_snapshots(
    store: Store, delivered: DataFrame, manifest_folder: str
) -> None:
    """Save alerts for each new snapshot in order, stopping at the first incomplete one.

    Processing a partial snapshot would report everyone in its missing rows as withdrawn.
    """
    arrivals = store.load_many(
        _ARRIVAL_TABLE, store.labels(_ARRIVAL_TABLE), _ARRIVAL_SCHEMA
    )
    manifests = read_json(store.spark, manifest_folder, MANIFEST_SCHEMA)
    row_counts = union_by_name(
        arrivals, manifests.withColumnRenamed("n_rows", "announced")
    )
    for last_processed_label in store.labels(ALERT_TABLE)[-1:]:
        row_counts = row_counts.filter(col("snapshot_label") > last_processed_label)
    pending_snapshots = (
        row_counts.groupBy("snapshot_label")
        .agg(total("n_rows"), F.max("announced"))
        .collect()
    )
    for label, n_received, n_expected in sorted(pending_snapshots):
        if n_expected is None or n_received < n_expected:
            return
        if n_received > n_expected:
            raise DataQualityError(
                f"snapshot {label} has {n_received} rows instead of {n_expected}"
            )
        alerts = _build_alerts(
            arrivals, delivered, read_registration_alerts(store), label
        )
        store.save(alerts, ALERT_TABLE, label)


def start_withdrawal_alerts(
    registry: DataFrame,
    manifest_folder: str,
    delivered: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Alert when a delivered person loses or regains registration, as extracts arrive in order.

    An extract may span any number of micro-batches. Its manifest, a JSON line in ``manifest_folder``
    matching ``MANIFEST_SCHEMA``, determines when it is complete. That folder is also a streaming
    source, so a manifest may arrive after its rows.
    """
    manifests = read_json_stream(
        store.spark, manifest_folder, MANIFEST_SCHEMA
    ).selectExpr("true AS is_manifest")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        registry_rows = batch_df.filter("is_manifest IS NULL")
        counts = registry_rows.groupBy(*SNAPSHOT_PERSON_KEY).agg(
            count("*").alias("n_rows"), count_if(is_eligible()).alias("n_eligible")
        )
        store.save(counts, _ARRIVAL_TABLE, batch_label)
        alert_on_complete_snapshots(store, delivered, manifest_folder)

    return [
        start_foreach_batch(
            union_by_name(registry, manifests),
            store,
            ALERT_TABLE,
            trigger,
            process_batch,
        )
    ]


def start_review_pairs(
    profiles: DataFrame,
    reviews: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    *,
    max_wait_days: int = 14,
    salts: int = 16,
) -> list[StreamingQuery]:
    """Join each collected page to the resolved reviews that confirmed it within ``max_wait_days``.

    Either side may arrive first and arbitrarily late, so both stay in the join state. To mitigate
    skew, profiles are salted and the much smaller review stream is replicated for each salt, which
    spreads a hot key over ``salts`` state partitions. ``salts`` must not change for an existing
    checkpoint.
    """
    join_keys = ["figure_name", "figure_id", "url"]
    salted_profiles = profiles.select(
        *join_keys,
        "collected_at",
        col("row_id").alias("profile_row_id"),
        pmod(F.hash("row_id"), lit(salts)).alias("salt"),
    )
    replicated_reviews = reviews.filter(is_duplicate_resolved()).select(
        *join_keys,
        "reviewed_at",
        col("row_id").alias("review_row_id"),
        explode(lit(list(range(salts)))).alias("salt"),
    )
    wait_time = col("reviewed_at") - col("collected_at")
    pairs = (
        salted_profiles.dropna()
        .join(replicated_reviews.dropna(), [*join_keys, "salt"])
        .filter(
            wait_time.between(make_dt_interval(), make_dt_interval(lit(max_wait_days)))
        )
        .select(
            "profile_row_id",
            "review_row_id",
            wait_time.cast("long").alias("wait_seconds"),
        )
    )
    return [append_stream_to_table(pairs, store, PAIR_TABLE, trigger)]


def review_pairs(store: Store) -> DataFrame:
    """Return the pairs joined so far, with the time from collection to review in whole seconds."""
    return read_appended_table(store, PAIR_TABLE, PAIR_SCHEMA)
