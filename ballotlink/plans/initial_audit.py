"""Audits of the initial delivery: coverage gaps, per-step row counts and row-level outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType

from ballotlink.election import CONTEST_EXCEPTION, FIRST_RELEASE, FIRST_SNAPSHOT
from ballotlink.functions.urls import page_key
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import PERSON_ID, SOURCE_COLUMNS, build_schema
from ballotlink.operators.columns import create_literal_df, union_by_name
from ballotlink.operators.duplicates import drop_all_duplicates
from ballotlink.operators.groups import with_group_size
from ballotlink.operators.joins import join, left_join
from ballotlink.operators.quality import total
from ballotlink.plans.initial import (
    NAME_RULES_SCHEMA,
    SLOT_COLUMNS,
    find_coverage_gaps,
    link_by_slot,
    resolve_slots,
    apply_name_rules_to_pairs,
    get_persons_with_slots,
    select_winning_rows,
)
from ballotlink.plans.intake import (
    STACKED_IDENTITY_KEY,
    file_rows,
    read_batches,
    union_batches,
)
from ballotlink.plans.registry import is_eligible, get_snapshot
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize, materialize_all
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table

_STEP_AUDIT_SCHEMA = build_schema(
    "step", *[(f"rows_{suffix}", LongType()) for suffix in ("in", "out", "removed")]
)


def _load_audit_inputs(
    spark: SparkSession, data_dir: str, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    """Return the unioned rows (row count per identity key in ``dup``) and the snapshot's persons."""
    unioned = materialize(union_batches(read_batches(spark, data_dir)))
    persons = get_persons_with_slots(read_table(spark, data_dir, "registry"), snapshot)
    return with_group_size(unioned, STACKED_IDENTITY_KEY), persons


def initial_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = FIRST_SNAPSHOT,
    label: str = FIRST_RELEASE,
) -> DataFrame:
    """Save the persons with no profile in any batch, so that collectors can follow up."""
    unioned = union_batches(read_batches(spark, data_dir))
    persons = get_persons_with_slots(read_table(spark, data_dir, "registry"), snapshot)
    return Store(spark, out_dir).save(
        find_coverage_gaps(unioned, persons), "registry_gaps", label
    )


def initial_step_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = FIRST_SNAPSHOT,
    label: str = FIRST_RELEASE,
) -> DataFrame:
    """Count the input and output rows of each step of the initial delivery.

    This is a dry run: it saves the counts and publishes nothing.
    """
    batches = read_batches(spark, data_dir)
    registry = read_table(spark, data_dir, "registry")
    sources = (*batches[:3], file_rows(batches.batch_files))
    unioned, persons, n_received, (n_listed, n_eligible) = run_concurrently(
        spark,
        lambda: materialize(union_batches(batches)),
        lambda: materialize(get_persons_with_slots(registry, snapshot)),
        union_by_name(*[source.select(lit(1)) for source in sources]).count,
        get_snapshot(registry, snapshot).agg(count("*"), count_if(is_eligible())).first,
    )
    unique_rows = materialize(drop_all_duplicates(unioned, STACKED_IDENTITY_KEY))
    n_persons, n_unioned, n_unique, (n_pairs,), n_delivered = run_concurrently(
        spark,
        persons.count,
        unioned.count,
        unique_rows.count,
        link_by_slot(unique_rows, persons).agg(total("n_persons")).first,
        resolve_slots(unique_rows, persons).count,
    )
    step_counts = {
        "eligible": (n_listed, n_eligible),
        "unique_id": (n_eligible, n_persons),
        "conform": (n_received, n_unioned),
        "quarantine": (n_unioned, n_unique),
        "link": (n_unique, n_pairs),
        "resolve": (n_pairs, n_delivered),
    }
    audit_rows = [
        (step, n_in, n_out, n_in - n_out) for step, (n_in, n_out) in step_counts.items()
    ]
    return Store(spark, out_dir).save(
        create_literal_df(spark, audit_rows, _STEP_AUDIT_SCHEMA), "step_audit", label
    )


def initial_row_fates(
    spark: SparkSession, data_dir: str, *, snapshot: str = FIRST_SNAPSHOT
) -> DataFrame:
    """Label each unioned row with its outcome in the initial delivery.

    ``fate`` is ``quarantined`` (duplicate identity key), ``no_person`` (no person in its slot),
    ``undecided`` (no row was selected for its slot), ``delivered``, or ``beaten`` (another row
    was selected).
    """
    rows, persons = _load_audit_inputs(spark, data_dir, snapshot)
    slot_keys = list(SLOT_COLUMNS)
    source_key = struct(*SOURCE_COLUMNS)
    winning_rows = select_winning_rows(
        rows.filter("dup = 1"), slot_keys, CONTEST_EXCEPTION
    )
    person_slots = persons.select(*SLOT_COLUMNS.values(), PERSON_ID).toDF(
        *slot_keys, PERSON_ID
    )
    slots = union_by_name(
        person_slots, winning_rows.select(*slot_keys, source_key.alias("winner"))
    ).groupBy(*slot_keys)
    slots = slots.agg(F.max(PERSON_ID).alias("holder"), F.max("winner").alias("winner"))
    outcome_conditions = {
        "quarantined": col("dup") > 1,
        "no_person": isnull("holder"),
        "undecided": isnull("winner"),
        "delivered": col("winner") == source_key,
    }
    outcome = first_matching_case(outcome_conditions, "beaten").alias("fate")
    return left_join(rows, slots, slot_keys).select(*SOURCE_COLUMNS, outcome)


def quarantined_persons(
    spark: SparkSession, data_dir: str, *, snapshot: str = FIRST_SNAPSHOT
) -> DataFrame:
    """List the persons with quarantined rows and count the distinct pages in those rows.

    URLs are normalised, so variants of the same URL count once. Rows that all point to one page
    are plain duplicates and can be released without review.
    """
    rows, persons = _load_audit_inputs(spark, data_dir, snapshot)
    is_quarantined = col("dup") > 1
    slot_counts = rows.groupBy(*SLOT_COLUMNS).agg(
        count_if(is_quarantined).alias("quarantined_rows"),
        count_distinct(when(is_quarantined, page_key("url"))).alias("pages"),
        count_if(~is_quarantined).alias("other_rows"),
    )
    quarantined = join(
        slot_counts.filter("quarantined_rows > 0"), persons, SLOT_COLUMNS
    )
    return quarantined.select(
        PERSON_ID, "nm_candidato", "quarantined_rows", "pages", "other_rows"
    )


def resolve_pair_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str = FIRST_SNAPSHOT,
    name_rules: str = "corrections",
    exception: str | None = CONTEST_EXCEPTION,
) -> DataFrame:
    """Preview the effect of a name rules table on each linked pair in the initial delivery."""
    unique_rows, persons = materialize_all(
        drop_all_duplicates(
            union_batches(read_batches(spark, data_dir)), STACKED_IDENTITY_KEY
        ),
        get_persons_with_slots(read_table(spark, data_dir, "registry"), snapshot),
    )
    rules = read_table(spark, data_dir, name_rules, NAME_RULES_SCHEMA)
    result_columns = (
        "old_id",
        "new_id",
        "rule_row_id",
        "conflicting",
        "kept",
        "is_delivered",
    )
    return apply_name_rules_to_pairs(unique_rows, persons, rules, exception).select(
        *SOURCE_COLUMNS, *result_columns
    )
