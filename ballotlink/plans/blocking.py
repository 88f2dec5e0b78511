"""Evaluate the cost and recall of blocking rules before running a large record linkage job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import every, expr
from pyspark.sql.types import BooleanType, DoubleType, LongType

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.layouts import build_schema
from ballotlink.operators.columns import create_literal_df
from ballotlink.operators.joins import join
from ballotlink.operators.pair_counts import count_pairs
from ballotlink.plans.registry import get_snapshot
from ballotlink.plans.terms import PROFILE_SIDE, REGISTRY_SIDE
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import materialize_all
from ballotlink.sources.tables import read_tables

# Maps each blocking field to the term used to compare it. A rule is a bitmask over these fields.
FIELDS = {
    "name": "name_key",
    "ballot_name": "ballot_key",
    "number": "number",
    "place": "place",
    "office": "office",
}
_FIELD_BITS = {term: 1 << position for position, term in enumerate(FIELDS.values())}
_RULE_MASKS = range(1, 1 << len(FIELDS))
_REPORT_SCHEMA = build_schema(
    "rule",
    *[(name, LongType()) for name in ("n_pairs", "largest_block", "found")],
    ("pair_recall", DoubleType()),
    ("efficient", BooleanType()),
)


def _count_match_agreements(
    profiles: DataFrame, entries: DataFrame, labels: DataFrame
) -> dict[int, int]:
    """Count confirmed matches by agreement pattern, the bitmask of fields on which they agree."""
    labels_by_pair = labels.groupBy("profile_row_id", "registry_row_id")
    confirmed_pairs = labels_by_pair.agg(every("is_match").alias("confirmed")).filter(
        "confirmed"
    )
    matches = join(confirmed_pairs, profiles, {"profile_row_id": "row_id"})
    matches = join(matches, entries, {"registry_row_id": "row_id"})
    agreement_mask_sql = " + ".join(
        f"if({term}_x = {term}_y, {bit}, 0)" for term, bit in _FIELD_BITS.items()
    )
    return dict(matches.groupBy(expr(agreement_mask_sql)).count().collect())


def blocking_rule_search(
    spark: SparkSession, data_dir: str, *, snapshot: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Count the candidate pairs and retained matches for every combination of blocking fields.

    A rule is ``efficient`` if it is Pareto-optimal: no other rule is at least as good on both
    counts and better on one. The candidate pairs are counted without being generated.
    """
    tables = read_tables(spark, data_dir, "profiles", "registry", "match_labels")
    profiles, registry, labels = tables
    keyed_dfs = materialize_all(
        PROFILE_SIDE.select(profiles, "row_id", *_FIELD_BITS),
        REGISTRY_SIDE.select(get_snapshot(registry, snapshot), "row_id", *_FIELD_BITS),
    )
    costs, agreement_counts = run_concurrently(
        spark,
        lambda: count_pairs(*keyed_dfs, list(_FIELD_BITS), _RULE_MASKS),
        lambda: _count_match_agreements(*keyed_dfs, labels),
    )
    match_counts = {
        rule: sum(n for mask, n in agreement_counts.items() if mask & rule == rule)
        for rule in _RULE_MASKS
    }
    scores = {rule: (-costs[rule].pairs, match_counts[rule]) for rule in _RULE_MASKS}

    def build_report_row(rule: int) -> tuple:
        rule_name = "+".join(
            field for field, term in FIELDS.items() if rule & _FIELD_BITS[term]
        )
        recall = (
            match_counts[rule] / sum(agreement_counts.values())
            if agreement_counts
            else None
        )
        score = scores[rule]
        is_dominated = any(
            a >= score[0] and b >= score[1] and (a, b) != score
            for a, b in scores.values()
        )
        return rule_name, *costs[rule], match_counts[rule], recall, not is_dominated

    return create_literal_df(
        spark, [build_report_row(rule) for rule in _RULE_MASKS], _REPORT_SCHEMA
    )
