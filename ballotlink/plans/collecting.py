"""Generate data collection sheets for persons who still have no profile page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, count, isnotnull, lit, substring

from ballotlink.election import ELECTION_YEAR, LATEST_SNAPSHOT, SECOND_SNAPSHOT
from ballotlink.functions.keys import fingerprint
from ballotlink.functions.urls import page_key
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import PERSON_ID, TABLE_SCHEMAS
from ballotlink.operators.groups import with_rank
from ballotlink.operators.joins import left_join, with_membership_flags
from ballotlink.plans.backlog import read_backlog_inputs
from ballotlink.plans.recovery import dry_run_recovery
from ballotlink.plans.terms import REGISTRY_SIDE
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table
from ballotlink.sources.text_files import write_csv

SHEETS_EXPORT = "exports/collection_sheets"
SHEET_LIST_TABLE = "collection_sheet_list"
# Completed forms are ingested as a late batch, so they use its columns.
FORM_COLUMNS = TABLE_SCHEMAS["late_profiles"].names[1:]


def build_collection_forms(
    persons: DataFrame,
    links: DataFrame,
    delivery: DataFrame,
    parties: DataFrame,
    year: str,
) -> DataFrame:
    """Build one form row, with a ``reason``, for each person who has no page in the delivery."""
    page_flags = delivery.groupBy(PERSON_ID).agg(
        F.max(page_key("url").isNotNull()).alias("has_page")
    )
    missing_page_df = left_join(persons, page_flags, [PERSON_ID]).filter(
        "has_page IS NOT TRUE"
    )
    missing_page_df = with_membership_flags(
        missing_page_df, [PERSON_ID], in_review=links.filter("outcome = 'review'")
    )
    abbreviations = parties.groupBy("party").agg(F.min("party_id").alias("sg_partido"))
    reason_conditions = {
        "no_page": isnotnull("has_page"),
        "in_review": col("in_review"),
    }
    form_fields = {
        "reason": first_matching_case(reason_conditions, "not_found"),
        "ano_eleicao": lit(year),
        "nome_ue": REGISTRY_SIDE.term("place"),
        "url1": lit(None).cast("string"),
    }
    forms = left_join(
        missing_page_df, abbreviations, {"nm_partido": "party"}, null_safe=False
    )
    return forms.withColumns(form_fields).select(PERSON_ID, "reason", *FORM_COLUMNS)


def with_sheet_id(forms: DataFrame, sheet_rows: int) -> DataFrame:
    """Add ``sheet_id``, batching each state's forms by ``sheet_rows`` in person ID order."""
    ranked_df = with_rank(forms, ["nome_ue"], PERSON_ID, substring(PERSON_ID, 1, 5))
    state_hash = substring(fingerprint("nome_ue"), 1, 16)
    sheet_id = concat_ws("-", state_hash, ceil(col("rank") / sheet_rows)).alias(
        "sheet_id"
    )
    return ranked_df.select(PERSON_ID, sheet_id, "reason", *FORM_COLUMNS)


def collection_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str = SECOND_SNAPSHOT,
    snapshot: str = LATEST_SNAPSHOT,
    strict_deny_list: bool = False,
    year: str = ELECTION_YEAR,
    sheet_rows: int = 200,
) -> DataFrame:
    """Export blank forms for persons who still have no page, as one CSV per state and sheet."""
    inputs = read_backlog_inputs(spark, data_dir)
    store = Store(spark, out_dir)
    parties = read_table(spark, data_dir, "parties")
    recovery = dry_run_recovery(inputs, parties, sheet, snapshot, strict_deny_list)
    batched_forms = with_sheet_id(
        materialize(build_collection_forms(*recovery, parties, year)), sheet_rows
    )
    forms = store.save(batched_forms, "collection_forms", snapshot)

    def write_sheets(path: str) -> None:
        sheets = forms.select("sheet_id", *FORM_COLUMNS).repartition("sheet_id")
        write_csv(sheets, path, folders_by=["sheet_id"])

    store.export(SHEETS_EXPORT, snapshot, write_sheets)
    sheet_sizes = forms.groupBy("sheet_id", "nome_ue").agg(count("*").alias("n_rows"))
    store.save(sheet_sizes, SHEET_LIST_TABLE, snapshot)
    return forms
