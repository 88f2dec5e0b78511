"""Import the court's registry extracts and determine which candidates are eligible for delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    substring_index,
)

from ballotlink.election import (
    EXCLUDED_OFFICE,
    FILE_EXCLUDE,
    FILE_INCLUDE,
    INELIGIBLE_STATUS,
    SUBSTITUTE_OFFICE_WORD,
    REDACTED_PERSON_ID,
)
from ballotlink.errors import MissingInputError
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import PERSON_ID, REGISTRY_COLUMNS, TABLE_SCHEMAS
from ballotlink.operators.columns import quoted, union_by_name
from ballotlink.operators.duplicates import drop_all_duplicates, with_duplicate_flags
from ballotlink.operators.groups import with_group_stats
from ballotlink.operators.joins import join, left_join
from ballotlink.operators.quality import count_distinct_with_null
from ballotlink.plans.terms import REGISTRY_SIDE
from ballotlink.session import get_shuffle_partitions
from ballotlink.sources.csv_scan import LATIN_1, Dialect, scan_csv
from ballotlink.sources.folders import materialize
from ballotlink.sources.importing import assign_row_ids
from ballotlink.sources.lineage import EMPTY_VERSION, content_hash
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table
from ballotlink.sources.text_files import matches_file_filter, read_csv_folder

SNAPSHOT_PERSON_KEY = ("snapshot_label", PERSON_ID)
PERSONS_TABLE = "persons"
# Maps each snapshot label in the persons table to the content hash of its source extract.
PERSONS_SOURCES = "persons_sources"
# An ID with more rows than this, such as the redacted ID, would skew its bucket.
_HOT_ID_ROW_THRESHOLD = 1000


def is_eligible() -> Column:
    """Return whether a row's status and office are both eligible; never true if either is null."""
    office = col("ds_cargo")
    return (
        (col("ds_situacao_candidatura") != INELIGIBLE_STATUS)
        & ~office.contains(SUBSTITUTE_OFFICE_WORD)
        & (office != EXCLUDED_OFFICE)
    )


def usable_id(column: str = PERSON_ID) -> Column:
    """Return the person ID, or null if it is redacted."""
    return nullif(column, lit(REDACTED_PERSON_ID))


def get_snapshot(registry: DataFrame, label: str) -> DataFrame:
    """Return the registry rows with the given snapshot label."""
    return registry.filter(col("snapshot_label") == label)


def extract_of(registry: DataFrame, label: str) -> DataFrame:
    """Return the source columns of one snapshot, without the row IDs assigned on import."""
    return get_snapshot(registry, label).select(*REGISTRY_COLUMNS)


def list_snapshot_labels(registry: DataFrame) -> list[str]:
    """Return the distinct snapshot labels, oldest first."""
    return sorted(
        label for (label,) in registry.select("snapshot_label").distinct().collect()
    )


def require_snapshot(registry: DataFrame, label: str) -> None:
    """Raise if a non-empty registry lacks the snapshot, as using it would withdraw every person."""
    if get_snapshot(registry, label).isEmpty() and (
        labels := list_snapshot_labels(registry)
    ):
        raise MissingInputError(
            f"the registry has no snapshot {label}; it has {labels}"
        )


def filter_unique_ids(registry: DataFrame) -> DataFrame:
    """Return the rows whose ID is non-null and unique within their snapshot."""
    rows_with_id = registry.filter(isnotnull(PERSON_ID))
    return drop_all_duplicates(
        rows_with_id.selectExpr("snapshot_label", *REGISTRY_COLUMNS),
        SNAPSHOT_PERSON_KEY,
    )


def persons_of(registry: DataFrame, label: str | None = None) -> DataFrame:
    """Return the *persons* of one or all snapshots: eligible rows with an ID unique among them.

    A duplicate ID does not identify whose page is being delivered, so all of its rows are dropped.
    """
    rows = registry if label is None else get_snapshot(registry, label)
    return filter_unique_ids(rows.filter(is_eligible()))


def build_deny_list(
    registry: DataFrame, label: str, *, keep_repeated: bool = False
) -> DataFrame:
    """Return the candidates ruled ineligible in a snapshot.

    As with persons, rows with a null or duplicate ID are dropped unless ``keep_repeated`` is set.
    """
    is_barred = col("ds_situacao_candidatura") == INELIGIBLE_STATUS
    barred_rows = get_snapshot(registry, label).filter(is_barred)
    return barred_rows if keep_repeated else filter_unique_ids(barred_rows)


def entries_of(registry: DataFrame, label: str, strict: bool = False) -> DataFrame:
    """Return a snapshot's persons and deny list, distinguished by the ``is_barred`` flag.

    With ``strict``, the deny list also includes rows whose ID is duplicated, redacted or null.
    """
    is_barred = col("ds_situacao_candidatura") == INELIGIBLE_STATUS
    rows = get_snapshot(registry, label).select(
        *REGISTRY_COLUMNS, is_barred.alias("is_barred")
    )
    needs_unique_id = is_eligible() if strict else is_eligible() | is_barred
    rows_with_id = rows.filter(needs_unique_id & isnotnull(PERSON_ID))
    unique_rows = drop_all_duplicates(rows_with_id, [PERSON_ID, "is_barred"])
    return unique_rows.union(rows.filter(is_barred)) if strict else unique_rows


def _bucket_by_person_id(registry: DataFrame) -> DataFrame:
    """Repartition eligible rows by ID so deduplication and the bucketed write share a shuffle."""
    rows = registry.filter(is_eligible() & isnotnull(PERSON_ID))
    hot_ids = (
        rows.groupBy(*SNAPSHOT_PERSON_KEY)
        .count()
        .filter(col("count") > _HOT_ID_ROW_THRESHOLD)
    )
    without_hot_ids = join(rows, materialize(hot_ids), SNAPSHOT_PERSON_KEY, "anti")
    return without_hot_ids.repartition(
        get_shuffle_partitions(registry.sparkSession), PERSON_ID
    )


def _load_persons_sources(store: Store) -> dict[str, str]:
    return store.load_json(PERSONS_SOURCES) if store.has(PERSONS_SOURCES) else {}


def prepare_persons(
    store: Store, registry: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Save the persons of the given snapshots (default: all), skipping those already up to date.

    The table has ``place`` and ``office`` join keys for matching profiles and is bucketed by ID, so
    the registry is deduplicated and shuffled once per extract, however many jobs join to it.
    """
    rows = (
        registry
        if labels is None
        else registry.filter(col("snapshot_label").isin(*labels))
    )
    stats_df = rows.groupBy("snapshot_label").agg(
        content_hash(REGISTRY_COLUMNS), count("*"), count_if(is_eligible())
    )
    snapshot_stats = dict.fromkeys(labels or (), (EMPTY_VERSION, 0, 0))
    snapshot_stats |= {label: stats for label, *stats in stats_df.collect()}

    def build_persons(snapshot_labels: Sequence[str]) -> DataFrame:
        selected = registry.filter(col("snapshot_label").isin(*snapshot_labels))
        return REGISTRY_SIDE.add(
            persons_of(_bucket_by_person_id(selected)), "place", "office"
        )

    def refresh_stale_snapshots(txn: Store) -> None:
        versions = _load_persons_sources(txn)
        stale = {
            label: stats
            for label, stats in snapshot_stats.items()
            if versions.get(label) != stats[0]
        }
        if not stale:
            return
        persons = txn.save_each(
            build_persons(list(stale)),
            PERSONS_TABLE,
            "snapshot_label",
            stale,
            bucketed_by=PERSON_ID,
        )
        person_counts = dict.fromkeys(stale, 0) | dict(
            persons.groupBy("snapshot_label").count().collect()
        )
        filter_report = txn.load_json("reports/persons") if versions else {}
        for label, (version, n_rows, n_eligible) in sorted(stale.items()):
            versions[label] = version
            filter_report[label] = {
                "rows": n_rows,
                "ineligible": n_rows - n_eligible,
                "repeated_or_without_id": n_eligible - person_counts[label],
                "persons": person_counts[label],
            }
        txn.save_json(versions, PERSONS_SOURCES)
        txn.report("persons", filter_report)

    store.transact(refresh_stale_snapshots)
    return (
        store.load_many(PERSONS_TABLE, sorted(snapshot_stats))
        if snapshot_stats
        else build_persons([])
    )


def load_persons_if_current(
    store: Store, registry: DataFrame, label: str
) -> DataFrame | None:
    """Load a snapshot's saved persons, or return ``None`` if they are missing or stale."""
    if saved_version := _load_persons_sources(store).get(label):
        (current_version,) = (
            extract_of(registry, label).agg(content_hash(REGISTRY_COLUMNS)).first()
        )
        if current_version == saved_version:
            return store.load(PERSONS_TABLE, label)
    return None


def persons_for(
    store: Store, registry: DataFrame, label: str, *terms: str
) -> DataFrame:
    """Load a snapshot's saved persons if current, or else materialize them in a temporary table.

    ``terms`` may request the ``place`` and ``office`` columns. Raises if the label is unknown.
    """
    require_snapshot(registry, label)
    if (saved := load_persons_if_current(store, registry, label)) is not None:
        return saved
    persons = persons_of(registry, label)
    return materialize(REGISTRY_SIDE.add(persons, *terms) if terms else persons)


def import_extracts(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    include: str = FILE_INCLUDE,
    exclude: str | None = FILE_EXCLUDE,
    separator: str | None = None,
    encoding: str | None = None,
    multiline: bool = True,
    fallback: str = LATIN_1,
) -> DataFrame:
    """Import a folder of the court's CSV extracts, filtered by name, as one snapshot per label."""
    dialect = Dialect(separator, encoding, multiline, fallback)
    rows = read_csv_folder(
        spark, folder, TABLE_SCHEMAS["registry"], include, exclude, dialect
    )
    return Store(spark, out_dir).save_each(rows, "registry", "snapshot_label")


def import_download(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    include: str = FILE_INCLUDE,
    exclude: str | None = FILE_EXCLUDE,
    separator: str | None = None,
    encoding: str | None = None,
    multiline: bool = True,
    fallback: str = LATIN_1,
) -> DataFrame:
    """Import the court's raw download: one folder per day, with files whose schemas may differ.

    The snapshot label is the name of a file's parent folder, after any ``=``. Extra columns are
    preserved. Row IDs are assigned in file order, continuing from the highest existing row ID.
    """
    file_filter = matches_file_filter("_metadata.file_name", include, exclude)
    scan = scan_csv(
        spark, folder, file_filter, Dialect(separator, encoding, multiline, fallback)
    )
    scan.require_columns(REGISTRY_COLUMNS)
    parent_dir = expr("url_decode(replace(split_part(_file, '/', -2), '+', '%2B'))")

    def save_snapshots(store: Store) -> DataFrame:
        existing = store.load_many(
            "registry", store.labels("registry"), TABLE_SCHEMAS["registry"]
        )
        new_rows = assign_row_ids(
            scan, existing.agg(F.max("row_id")).first()[0] or 0
        ).select(
            "row_id",
            substring_index(parent_dir, "=", -1).alias("snapshot_label"),
            *[
                quoted(name)
                for name in scan.headings
                if name not in ("row_id", "snapshot_label")
            ],
        )
        return store.save_each(new_rows, "registry", "snapshot_label")

    return Store(spark, out_dir).transact(save_snapshots)


def registry_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the persons of every snapshot for reuse by delivery jobs with the same output folder."""
    return prepare_persons(
        Store(spark, out_dir), read_table(spark, data_dir, "registry")
    )


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registry row as a ``person`` or by the first exclusion rule it matches."""
    registry = read_table(spark, data_dir, "registry")
    duplicate_ids = (
        registry.filter(is_eligible())
        .groupBy(*SNAPSHOT_PERSON_KEY)
        .count()
        .filter("count > 1")
    )
    status = col("ds_situacao_candidatura")
    exclusion_rules = {
        "no_status": status.isNull(),
        "ruled_out": status == INELIGIBLE_STATUS,
        "no_office": isnull("ds_cargo"),
        "excluded_office": ~is_eligible(),
        "no_id": isnull(PERSON_ID),
        "repeated_id": isnotnull("count"),
    }
    eligibility = first_matching_case(exclusion_rules, "person").alias("standing")
    with_counts = left_join(registry, duplicate_ids, SNAPSHOT_PERSON_KEY)
    return with_counts.select("row_id", *SNAPSHOT_PERSON_KEY, eligibility)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each registry row whose ID also occurs earlier or later in its snapshot."""
    registry = read_table(spark, data_dir, "registry").select(
        "row_id", *SNAPSHOT_PERSON_KEY
    )
    return with_duplicate_flags(registry, SNAPSHOT_PERSON_KEY, "row_id").drop(
        *SNAPSHOT_PERSON_KEY
    )


def registry_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate ID: exact copies, different people, a status conflict, or other."""
    registry = read_table(spark, data_dir, "registry").drop("row_id")
    id_counts = registry.groupBy(*SNAPSHOT_PERSON_KEY).agg(count("*").alias("n_rows"))
    duplicates = join(
        registry, id_counts.filter("n_rows > 1"), SNAPSHOT_PERSON_KEY, null_safe=False
    )
    conflicts = (
        REGISTRY_SIDE.add(duplicates.distinct(), "name_key")
        .groupBy(*SNAPSHOT_PERSON_KEY, "n_rows")
        .agg(
            count_distinct_with_null("name_key").alias("n_names"),
            count_distinct_with_null("ds_situacao_candidatura").alias("n_statuses"),
            count("*").alias("n_variants"),
        )
    )
    conflict_cases = {
        "copies": col("n_variants") == 1,
        "different_people": col("n_names") > 1,
        "status_clash": col("n_statuses") > 1,
    }
    return conflicts.withColumn("kind", first_matching_case(conflict_cases, "other"))


def candidate_index(registry: DataFrame) -> DataFrame:
    """Return each registry row's ``candidate_key``, ``person_id``, ``basis`` and ``signature``.

    ``basis`` is ``id`` if the row has a usable ID. Otherwise it depends on how many registry IDs
    share the row's normalized match keys: one (``recovered``), none (``anonymous``) or several
    (``ambiguous``). If a match key is missing, it is ``alone``. ``candidate_key`` is the
    candidate's lowest row ID.
    """
    with_signature = REGISTRY_SIDE.signed(registry).withColumn("id", usable_id())
    rows = materialize(
        with_signature.select("row_id", "snapshot_label", "id", "signature")
    )
    id_ranges = rows.groupBy("signature").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    basis_cases = {
        "id": isnotnull("id"),
        "alone": isnull("signature"),
        "anonymous": isnull("least"),
        "recovered": col("least") == col("greatest"),
    }
    rows_without_id = left_join(
        rows.filter("id IS NULL"), id_ranges, ["signature"], null_safe=False
    )
    classified = (
        union_by_name(rows.filter("id IS NOT NULL"), rows_without_id)
        .withColumn("basis", first_matching_case(basis_cases, "ambiguous"))
        .selectExpr(
            "row_id",
            "snapshot_label",
            "basis",
            "if(basis = 'recovered', least, id) AS person_id",
            "signature",
            "if(basis = 'anonymous', signature, NULL) AS sole_mark",
            "if(basis IN ('alone', 'ambiguous'), row_id, NULL) AS lone_row",
        )
    )
    return with_group_stats(
        classified,
        ["person_id", "sole_mark", "lone_row"],
        candidate_key=F.min("row_id"),
        n_snapshots=count_distinct("snapshot_label"),
    ).select(
        "row_id", "candidate_key", "person_id", "basis", "n_snapshots", "signature"
    )


def registry_candidate_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every registry row, with or without an ID, a candidate key stable across snapshots."""
    index = candidate_index(read_table(spark, data_dir, "registry")).drop("signature")
    return Store(spark, out_dir).save(index, "candidate_index")
