"""Clean and validate the collected profiles before linking them to the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    size,
    when,
)

from ballotlink.functions.keys import composite_key
from ballotlink.functions.labels import normalize_place, state_code
from ballotlink.functions.text import fold_accents, is_blank
from ballotlink.functions.urls import is_placeholder, is_web_url, page_key, classify_url
from ballotlink.functions.values import all_matching_cases, null_as_false, matches
from ballotlink.layouts import PROFILE_COLUMNS
from ballotlink.operators.columns import with_computed
from ballotlink.operators.duplicates import DEDUP_POLICIES, with_policy_flags
from ballotlink.operators.graph import connected_components
from ballotlink.operators.groups import with_group_size
from ballotlink.operators.joins import left_join, with_membership_flags
from ballotlink.operators.quality import (
    count_distinct_with_null,
    counted,
    require_counts_reconcile,
)
from ballotlink.plans.lookups import (
    build_district_lookup,
    build_party_lookup,
    build_state_lookup,
)
from ballotlink.plans.terms import IDENTITY_KEYS, PROFILE_SIDE
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table, read_tables

VALIDATION_RULES = (
    "missing_name",
    "bad_number",
    "bad_url",
    "unknown_party",
    "unknown_code",
    "state_mismatch",
)


def with_repaired_state(
    df: DataFrame, states: DataFrame, *, flag_only: bool = False
) -> DataFrame:
    """Overwrite state labels that conflict with the state in the row's district code.

    Adds ``state_code`` and ``repaired``. Accent differences are ignored, and the label is kept if
    the code has no known state. Use ``flag_only`` when codes are less reliable than labels.
    """
    coded_df = df.withColumn("state_code", state_code("ocd_id"))
    coded_df = left_join(coded_df, build_state_lookup(states), ["state_code"])
    label = col("district_id")
    expected = col("uf")
    is_mismatch = null_as_false(
        (label != expected) & (fold_accents(label) != fold_accents(expected))
    )
    flagged_df = coded_df.withColumn("repaired", is_mismatch)
    repaired_label = (
        label if flag_only else when(col("repaired"), expected).otherwise(label)
    )
    return flagged_df.withColumn("district_id", repaired_label).drop("uf")


def with_lookups_filled(
    df: DataFrame, districts: DataFrame, parties: DataFrame
) -> DataFrame:
    """Fill null district codes, district types and party names, counting fills in ``n_filled``."""
    keyed_df = PROFILE_SIDE.add(df, "place", "office")
    joined_df = left_join(
        keyed_df, build_district_lookup(districts), ["place", "office"]
    )
    joined_df = left_join(joined_df, build_party_lookup(parties), ["party_id"])
    lookup_cols = {
        "ocd_id": "district.ocd_id",
        "district_type": "district.district_type",
        "party": "listed_party",
    }
    filled_cols = {name: coalesce(name, source) for name, source in lookup_cols.items()}
    fill_flags = [
        (isnull(name) & isnotnull(source)).cast("int")
        for name, source in lookup_cols.items()
    ]
    return joined_df.withColumns(filled_cols | {"n_filled": sum(fill_flags)}).select(
        *df.columns, "n_filled"
    )


def with_rule_violations(
    df: DataFrame, districts: DataFrame, parties: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, an array of the ``VALIDATION_RULES`` that the row violates."""
    district_codes = districts.select("ocd_id", normalize_place("state").alias("place"))
    flagged_df = with_membership_flags(
        PROFILE_SIDE.add(df, "place"), ["ocd_id"], is_listed_code=districts
    )
    flagged_df = with_membership_flags(
        flagged_df, ["ocd_id", "place"], is_its_state=district_codes
    )
    flagged_df = with_membership_flags(
        flagged_df, ["party_id"], null_safe=False, is_listed_party=parties
    )
    violations = {
        "missing_name": isnull("figure_name") | is_blank("figure_name"),
        "bad_number": ~matches("figure_id", r"\A[0-9]+\z"),
        "bad_url": ~is_placeholder("url") & ~is_web_url("url"),
        "unknown_party": ~col("is_listed_party"),
        "unknown_code": ~col("is_listed_code"),
        "state_mismatch": col("is_listed_code")
        & isnotnull("place")
        & ~col("is_its_state"),
    }
    return flagged_df.select(
        *df.columns, all_matching_cases(violations).alias("broken_rules")
    )


def cluster_rows(profiles: DataFrame) -> DataFrame:
    """Map each ``row_id`` to the minimum ``row_id`` in its connected component.

    Rows with the same identity are first collapsed into one node, and each node is then linked to
    the minimum node sharing its page. This limits the graph to one edge per row, regardless of how
    many rows share a page.
    """
    identity_cols = ["name_key", "number", "place"]
    keyed_df = PROFILE_SIDE.add(profiles, *identity_cols)
    keys_df = materialize(
        keyed_df.select("row_id", *identity_cols, page_key("url").alias("page_key"))
    )
    min_row_ids = keys_df.groupBy(*identity_cols).agg(F.min("row_id").alias("first"))
    nodes = materialize(
        left_join(keys_df, min_row_ids, identity_cols, null_safe=False).select(
            "row_id", "page_key", coalesce("first", "row_id").alias("node")
        )
    )
    edges = with_group_size(
        nodes.filter(isnotnull("page_key")), ["page_key"], least=F.min("node")
    )
    components = connected_components(edges.filter("least < node"), "node", "least")
    clustered_df = left_join(nodes, components, ["node"])
    return clustered_df.select(
        "row_id", coalesce("component", "node").alias("cluster_id")
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each profile's state and office for comparison across sources."""
    return PROFILE_SIDE.select(
        read_table(spark, data_dir, "profiles"), "row_id", "place", "office"
    )


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's accent-folded name and its fuzzy name and state match keys."""
    profiles = read_table(spark, data_dir, "profiles")
    folded_df = profiles.withColumn("name_folded", fold_accents("figure_name"))
    return PROFILE_SIDE.select(
        folded_df, "row_id", "name_folded", "name_key", "state_key"
    )


def canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize profile URLs and flag placeholders and invalid values."""
    keyed_df = read_table(spark, data_dir, "profiles").withColumn(
        "page_key", page_key("url")
    )
    return keyed_df.select(
        "row_id", classify_url("url", "page_key").alias("kind"), "page_key"
    )


def repair_state_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    flag_only: bool = False
) -> DataFrame:
    """Overwrite state names that conflict with the district code and report the count."""
    profiles, states = read_tables(spark, data_dir, "profiles", "states")
    repairs_df = with_repaired_state(profiles, states, flag_only=flag_only)
    repairs_df = repairs_df.select("row_id", "state_code", "district_id", "repaired")
    repairs_df, metrics = counted(repairs_df, {"repaired": col("repaired")})
    store = Store(spark, out_dir)
    saved_df = store.save(repairs_df, "state_repairs")
    store.report("state_repairs", metrics.get)
    return saved_df


def enrich_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing district codes, district types and party names from the lookup tables."""
    enriched_df = with_lookups_filled(
        *read_tables(spark, data_dir, "profiles", "districts", "parties")
    )
    return enriched_df.select("row_id", "ocd_id", "district_type", "party", "n_filled")


def profile_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine profiles that fail a format or lookup check, and return their rule violations."""
    validated_df = with_rule_violations(
        *read_tables(spark, data_dir, "profiles", "districts", "parties")
    )
    validated_df, metrics = counted(
        validated_df, {r: array_contains("broken_rules", r) for r in VALIDATION_RULES}
    )
    store = Store(spark, out_dir)
    partition_col = when(size("broken_rules") == 0, "clean").otherwise("quarantined")
    saved_df = store.save(validated_df, "validation", parts=partition_col)
    store.report("broken_rules", metrics.get)
    return saved_df.select("row_id", explode("broken_rules").alias("rule"))


def split_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every profile that shares its name, number, office and state with another row."""
    profiles = read_table(spark, data_dir, "profiles")
    store = Store(spark, out_dir)
    is_quarantined = col("quarantined")
    flagged_df = with_group_size(
        PROFILE_SIDE.add(profiles, *IDENTITY_KEYS), IDENTITY_KEYS
    ).select(
        "row_id",
        *PROFILE_COLUMNS,
        composite_key(*IDENTITY_KEYS).alias("identity_text"),
        (col("dup") > 1).alias("quarantined"),
    )
    flagged_df, metrics = counted(
        flagged_df, {"unique": ~is_quarantined, "removed": is_quarantined}
    )

    def check_row_counts(_: DataFrame) -> None:
        output_counts = {name: metrics.get[name] for name in ("unique", "removed")}
        require_counts_reconcile(profiles.count(), output_counts, "the profiles")

    partition_col = when(is_quarantined, "quarantined").otherwise("unique")
    saved_df = store.save(
        flagged_df, "split_profiles", parts=partition_col, check=check_row_counts
    )
    store.report("split_profiles", metrics.get)
    return saved_df.select("row_id", "identity_text", "quarantined")


def duplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare which profiles are kept under each of the five deduplication policies."""
    df = PROFILE_SIDE.select(
        read_table(spark, data_dir, "profiles"), "row_id", "url", *IDENTITY_KEYS
    )
    df = df.withColumn("no_page", is_placeholder("url")).drop("url")
    flagged_df = with_policy_flags(df, IDENTITY_KEYS, "row_id", col("no_page"))
    return flagged_df.select("row_id", "dup", *DEDUP_POLICIES)


def shared_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages attributed to multiple candidates, such as party pages and copy-paste errors."""
    keyed_df = with_computed(
        read_table(spark, data_dir, "profiles"), page_key=page_key("url")
    )
    return (
        PROFILE_SIDE.add(keyed_df.filter(isnotnull("page_key")), "name_key")
        .groupBy("page_key")
        .agg(
            count_distinct_with_null("name_key", "figure_id").alias("claimants"),
            count("*").alias("n_rows"),
            count_distinct("party_id").alias("n_parties"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("claimants > 1")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles linked by identity or page, so each cluster can be handled as one case."""
    clusters = cluster_rows(read_table(spark, data_dir, "profiles"))
    return with_group_size(clusters, ["cluster_id"], "cluster_size")
