"""Ingestion of collector batches, which differ in column names, column order and value labels."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    sha2,
    when,
)

from ballotlink.election import COLLECTED_OFFICES
from ballotlink.functions.urls import is_placeholder
from ballotlink.functions.values import is_one_of
from ballotlink.layouts import PROFILE_COLUMNS, SOURCE_COLUMNS
from ballotlink.operators.columns import (
    apply_aliases,
    conform_to_template,
    union_by_name,
)
from ballotlink.operators.groups import with_group_stats
from ballotlink.operators.joins import left_join
from ballotlink.plans.lookups import build_district_lookup
from ballotlink.plans.terms import PROFILE_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.batch_files import (
    filter_accepted_lines,
    describe_files,
    get_line_status,
    parse_lines,
)
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table, read_tables

STACKED_TABLE = "stacked_profiles"

# Maps profile columns to their aliases in the legacy and electoral court schemas.
COLUMN_ALIASES = {
    "district_id": ("state", "nome_ue"),
    "district_name": ("state", "nome_ue"),
    "office_title": ("title", "ds_cargo"),
    "figure_name": ("nome_completo", "nm_candidato"),
    "nome_urna": ("nm_urna_candidato",),
    "figure_id": ("numero", "nr_candidato"),
    "party_id": ("sigla_partido", "sg_partido"),
    "party": ("nome_partido", "nm_partido"),
    "url": ("url1",),
}

# Source order, which determines which of two conflicting rows counts as the earlier one.
SOURCE_RANKS = LEGACY, COMMA_FILES, COLLECTED, LATE, SEMICOLON_FILES = range(1, 6)
_RANK_PAIRS = tuple(combinations(SOURCE_RANKS, 2))

# Identifies a candidate in the unioned rows, whose state and office labels are already normalised.
STACKED_IDENTITY_KEY = ("figure_name", "figure_id", "office_title", "district_id")


class Batches(NamedTuple):
    """The collectors' source tables, plus the district table used to enrich the late batch."""

    profiles: DataFrame
    legacy_profiles: DataFrame
    late_profiles: DataFrame
    batch_files: DataFrame
    districts: DataFrame


def read_batches(spark: SparkSession, data_dir: str) -> Batches:
    """Read the input tables for :func:`union_batches`."""
    return Batches(*read_tables(spark, data_dir, *Batches._fields))


def file_rows(batch_files: DataFrame) -> DataFrame:
    """Parse the files in the drop folder and return the accepted lines."""
    return filter_accepted_lines(parse_lines(describe_files(batch_files), ["file_id"]))


def _conform_source(df: DataFrame, rank: int, source_name: str) -> DataFrame:
    aliased = apply_aliases(df, COLUMN_ALIASES)
    return conform_to_template(
        aliased, ["row_id", *PROFILE_COLUMNS], source_name
    ).selectExpr(
        f"{rank} AS source_rank",
        "row_id AS source_id",
        "0 AS record_no",
        *PROFILE_COLUMNS,
    )


def _conform_file_sources(lines: DataFrame) -> DataFrame:
    is_comma_separated = col("separator") == ","
    derived_columns = {
        "source_rank": when(is_comma_separated, COMMA_FILES).otherwise(SEMICOLON_FILES),
        "source_id": col("file_id"),
        "district_name": when(is_comma_separated, col("district_name")).otherwise(
            col("district_id")
        ),
    }
    return conform_to_template(
        lines.withColumns(derived_columns), [*SOURCE_COLUMNS, *PROFILE_COLUMNS]
    )


def _with_districts(late_profiles: DataFrame, districts: DataFrame) -> DataFrame:
    aliased = apply_aliases(
        late_profiles.filter(isnotnull("ano_eleicao")), COLUMN_ALIASES
    )
    keyed = PROFILE_SIDE.add(aliased, "place", "office")
    enriched = left_join(keyed, build_district_lookup(districts), ["place", "office"])
    return enriched.select("*", "district.*")


def union_batches(batches: Batches) -> DataFrame:
    """Union all five sources in the profile schema and normalise the state and office labels."""
    collected = batches.profiles.filter(is_one_of("office_title", COLLECTED_OFFICES))
    late = _with_districts(batches.late_profiles, batches.districts)
    unioned = union_by_name(
        _conform_source(batches.legacy_profiles, LEGACY, "the legacy batch"),
        _conform_source(collected, COLLECTED, "the collected profiles"),
        _conform_source(late, LATE, "the late batch"),
        _conform_file_sources(file_rows(batches.batch_files)),
    )
    return unioned.withColumns(
        {
            "district_id": PROFILE_SIDE.term("place"),
            "office_title": PROFILE_SIDE.term("office"),
        }
    )


def conform_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform the five batches to one schema and save their union, including duplicates."""
    unioned = union_batches(read_batches(spark, data_dir))
    return Store(spark, out_dir).save(unioned, STACKED_TABLE)


def batch_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the drop folder into the profile schema, recording rejected lines and skipped files."""
    files = describe_files(read_table(spark, data_dir, "batch_files"))
    store = Store(spark, out_dir)
    parsed = parse_lines(files, ["file_id", "file_name"])
    skipped = files.filter("status != 'loaded'").select(
        "file_id", "file_name", "status"
    )
    lines, _ = run_concurrently(
        spark,
        lambda: store.save(parsed, "batch_lines", parts=get_line_status()),
        lambda: store.save(skipped, "skipped_files"),
    )
    return filter_accepted_lines(lines).drop("file_name")


def batch_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch file's status, its line counts, and any earlier file it duplicates."""
    described = describe_files(read_table(spark, data_dir, "batch_files"))
    line_counts = (
        parse_lines(described, ["file_id"])
        .groupBy("file_id")
        .agg(
            count_if(isnull("rejected_line")).alias("accepted"),
            count("rejected_line").alias("rejected"),
        )
    )
    # Compare contents by digest to avoid shuffling the file text.
    is_loaded = col("status") == "loaded"
    digest = when(is_loaded, sha2("file_text", 256))
    files = described.select("file_id", "file_name", "status", digest.alias("digest"))
    files = with_group_stats(files, ["digest"], first_id=F.min("file_id"))
    is_duplicate = is_loaded & (col("first_id") < col("file_id"))
    return (
        left_join(files, line_counts, ["file_id"])
        .fillna({"accepted": 0, "rejected": 0})
        .withColumn("copy_of", when(is_duplicate, col("first_id")))
        .drop("digest", "first_id")
    )


def _summarize_source_coverage(unioned: DataFrame) -> DataFrame:
    """Flag which sources contain each candidate, which have a page, and which pairs share one."""
    page = when(~is_placeholder("url"), col("url")).alias("page")
    per_page = unioned.groupBy(*STACKED_IDENTITY_KEY, page).agg(
        *[expr(f"any(source_rank = {rank}) AS in_{rank}") for rank in SOURCE_RANKS]
    )
    flag_exprs = [
        *[f"any(in_{rank}) AS in_{rank}" for rank in SOURCE_RANKS],
        *[
            f"any(page IS NOT NULL AND in_{rank}) AS page_in_{rank}"
            for rank in SOURCE_RANKS
        ],
        *[
            f"any(page IS NOT NULL AND in_{a} AND in_{b}) AS agree_{a}_{b}"
            for a, b in _RANK_PAIRS
        ],
    ]
    return per_page.groupBy(*STACKED_IDENTITY_KEY).agg(*map(expr, flag_exprs))


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of batches, count the candidates in both and those with conflicting pages.

    Aggregates the union of the batches once to avoid pairwise joins.
    """
    candidates = _summarize_source_coverage(
        union_batches(read_batches(spark, data_dir))
    )
    overlap_exprs = [f"""struct(
            {a} AS rank_a,
            {b} AS rank_b,
            count_if(in_{a}) AS identities_a,
            count_if(in_{b}) AS identities_b,
            count_if(in_{a} AND in_{b}) AS in_both,
            count_if(page_in_{a} AND page_in_{b} AND NOT agree_{a}_{b}) AS conflicting
        )""" for a, b in _RANK_PAIRS]
    return candidates.agg(array(*map(expr, overlap_exprs)).alias("lines")).select(
        inline("lines")
    )
