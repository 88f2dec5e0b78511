"""Greedy one-to-one assignment by name distance, computed in parallel.

The result is the same as scanning all candidate pairs of a block by ascending distance, left ID and
right ID, and accepting a pair if both records are still unmatched.

Records with the same text form a queue in ID order. Greedy matching only takes the head of a queue,
so distances are computed between queues and whole ranges can be paired by rank. Exact matches are
paired first, then typos, found by a signature-based join; only the rest of a block is compared
pairwise. A block with few candidates is processed by one task; an oversized block is reduced in
distributed iterations, each of which pairs the queues that are mutual best matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from ballotlink.operators.columns import union_by_name, with_computed
from ballotlink.operators.duplicates import split_by_condition
from ballotlink.operators.groups import with_rank
from ballotlink.operators.joins import join, left_join, tiled_join
from ballotlink.operators.similarity import edit_distance_join
from ballotlink.sources.folders import materialize

# Maximum number of candidate pairs per block that a single task processes.
MAX_BLOCK_PAIRS = 10_000
MAX_TYPO_DISTANCE = 2

_IS_PAIRED = "left_id IS NOT NULL AND right_id IS NOT NULL"


def _pair_exact_matches(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str], band: Column
) -> DataFrame:
    """Pair the n-th left record with the n-th right record that has the same text."""
    records = materialize(union_by_name(left, right)).withColumns(
        {"is_left": isnotnull("left_id"), "member": struct("left_id", "right_id")}
    )
    return (
        with_rank(records, [*block_keys, "text", "is_left"], "member", band)
        .groupBy(*block_keys, "text", "rank")
        .agg(F.max("left_id").alias("left_id"), F.max("right_id").alias("right_id"))
    )


def _get_queue_heads(
    unmatched: DataFrame, block_keys: Sequence[str], side: str
) -> DataFrame:
    """Return the first unmatched ID, its rank and the queue size for each queue on one side."""
    return (
        unmatched.filter(f"{side}_id IS NOT NULL")
        .groupBy(*block_keys, col("text").alias(f"{side}_text"))
        .agg(
            F.min(f"{side}_id").alias(f"{side}_front"),
            F.min("rank").alias(f"{side}_rank"),
            count("*").alias(f"{side}_size"),
        )
    )


def _max_distance_expr(max_share: float) -> str:
    return f"int(greatest(length(left_text), length(right_text)) * {max_share})"


def _near_queues(
    unmatched: DataFrame, block_keys: Sequence[str], max_share: float
) -> DataFrame:
    """Return candidate edges: pairs of queues in a block within the edit distance threshold."""
    text_cols = ("left_text", "right_text")
    candidates = tiled_join(
        _get_queue_heads(unmatched, block_keys, "left"),
        _get_queue_heads(unmatched, block_keys, "right"),
        block_keys,
        text_cols,
    )
    distance = expr(
        f"levenshtein(left_text, right_text, {_max_distance_expr(max_share)})"
    )
    return (
        with_computed(candidates, distance=distance)
        .filter("distance >= 0")
        .drop("n_left", "n_right")
    )


def _refresh_edges(
    edges: DataFrame, unmatched: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Keep the edges whose queues are both non-empty, and update their queue heads."""
    active_edges = edges.select(*block_keys, "left_text", "right_text", "distance")
    for side in ("left", "right"):
        active_edges = join(
            active_edges,
            _get_queue_heads(unmatched, block_keys, side),
            [*block_keys, f"{side}_text"],
        )
    return active_edges


def _find_typo_edges(
    unmatched: DataFrame, block_keys: Sequence[str], max_share: float
) -> DataFrame:
    """Find edges within ``MAX_TYPO_DISTANCE`` by signature. Blocks with a null key yield none."""
    sides = [unmatched.filter(f"{side}_id IS NOT NULL") for side in ("left", "right")]
    candidates = edit_distance_join(*sides, block_keys, "text", MAX_TYPO_DISTANCE)
    return _refresh_edges(
        candidates.filter(f"distance <= {_max_distance_expr(max_share)}"),
        unmatched,
        block_keys,
    )


def _propose_match_ranges(edges: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return the start and stop of the range to match in both queues of each mutual best edge.

    A range stops at the head of a competing queue at the same distance, which takes priority there.
    """
    endpoints = edges.withColumn("text", explode(array("left_text", "right_text")))
    priority = ("distance", "left_front", "right_front")
    by_queue = Window.partitionBy(*block_keys, "text").orderBy(*priority)
    # Spark also applies a rank limit before the shuffle, so no task receives all of a queue's edges.
    best_two = endpoints.withColumn("choice", row_number().over(by_queue)).filter(
        "choice <= 2"
    )
    with_runner_up = best_two.withColumn(
        "rival", lead(struct(*priority)).over(by_queue)
    )

    def range_stop(side: str) -> Column:
        head_col = f"{side}_front"
        limits_range = f"rival.distance = distance AND rival.{head_col} > {head_col}"
        return expr(f"min(if({limits_range}, rival.{head_col}, NULL)) AS {side}_stop")

    mutual_best = (
        with_runner_up.filter("choice = 1")
        .groupBy(
            *block_keys,
            "left_text",
            "right_text",
            "left_rank",
            "right_rank",
            "distance",
        )
        .agg(count("*").alias("votes"), range_stop("left"), range_stop("right"))
        .filter("votes = 2")
    )
    return mutual_best.selectExpr(
        *block_keys,
        "left_text AS edge",
        "distance",
        "left_stop",
        "right_stop",
        "stack(2, left_text, left_rank, right_text, right_rank) AS (text, start)",
    )


def _pair_runs(
    unmatched: DataFrame, match_ranges: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Pair records at the same offset in two matching ranges; leave all others unpaired."""
    in_range = "edge IS NOT NULL AND coalesce(left_id < left_stop, right_id < right_stop, true)"
    pair_key = f"if({in_range}, struct(edge AS text, start - rank AS rank), struct(text, rank))"
    value_cols = ("text", "rank", "left_id", "right_id", "distance")
    return (
        left_join(unmatched, match_ranges, [*block_keys, "text"])
        .groupBy(*block_keys, expr(pair_key).alias("seat"))
        .agg(*[F.max(name).alias(name) for name in value_cols])
        .drop("seat")
    )


def _assign_sequentially(
    edges: DataFrame, unmatched: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Scan each block's candidate pairs in order. Callers must check the block size first."""
    pairs = edges
    for side in ("left", "right"):
        records = unmatched.select(
            *block_keys, col("text").alias(f"{side}_text"), f"{side}_id"
        )
        pairs = join(
            pairs,
            records.filter(f"{side}_id IS NOT NULL"),
            [*block_keys, f"{side}_text"],
        )

    def accept_if_unmatched(accepted: Column, pair: Column) -> Column:
        is_matched = exists(
            accepted,
            lambda prev: (prev.left_id == pair.left_id)
            | (prev.right_id == pair.right_id),
        )
        return when(is_matched, accepted).otherwise(concat(accepted, array(pair)))

    sorted_pairs = sort_array(collect_list(struct("distance", "left_id", "right_id")))
    blocks = pairs.groupBy(*block_keys).agg(sorted_pairs.alias("pairs"))
    return blocks.select(
        inline(aggregate("pairs", F.slice("pairs", 1, 0), accept_if_unmatched))
    )


def _assign_greedily(
    edges: DataFrame,
    unmatched: DataFrame,
    block_keys: Sequence[str],
    max_block_pairs: int,
) -> DataFrame:
    """Return the pairs accepted by greedy matching over the given edges."""
    accepted = []
    while True:
        block_sizes = edges.groupBy(*block_keys).agg(
            expr("sum(double(left_size) * right_size) AS pairs")
        )
        oversized = block_sizes.filter(col("pairs") > max_block_pairs)
        if oversized.isEmpty():
            return union_by_name(
                *accepted, _assign_sequentially(edges, unmatched, block_keys)
            )
        accepted.append(
            materialize(
                _assign_sequentially(
                    join(edges, oversized, block_keys, "anti"), unmatched, block_keys
                )
            )
        )

        edges, unmatched = (
            join(df, oversized, block_keys, "semi") for df in (edges, unmatched)
        )
        aligned = materialize(
            _pair_runs(unmatched, _propose_match_ranges(edges, block_keys), block_keys)
        )
        pairs, unpaired = split_by_condition(aligned, expr(_IS_PAIRED))
        accepted.append(pairs.select("left_id", "right_id", "distance"))
        unmatched = unpaired.drop("distance")
        edges = materialize(_refresh_edges(edges, unmatched, block_keys))


def assign_closest(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    band: Column,
    max_share: float,
    max_block_pairs: int = MAX_BLOCK_PAIRS,
) -> DataFrame:
    """Match records one-to-one and return ``left_id``, ``right_id`` and Levenshtein ``distance``.

    Both inputs need the ``block_keys`` columns and a non-null ``text``; ``left`` needs a unique
    ``left_id`` and ``right`` a unique ``right_id``. ``band`` buckets both IDs as in
    :func:`with_rank`. Two texts are candidates if their distance is at most ``max_share`` of the
    longer one's length. ``max_block_pairs`` affects only the execution strategy, never the result.
    """
    aligned = materialize(_pair_exact_matches(left, right, block_keys, band))
    exact_matches, unmatched = split_by_condition(aligned, expr(_IS_PAIRED))
    typo_edges = materialize(_find_typo_edges(unmatched, block_keys, max_share))
    typo_matches = materialize(
        _assign_greedily(typo_edges, unmatched, block_keys, max_block_pairs)
    )
    for id_col in ("left_id", "right_id"):
        unmatched = join(unmatched, typo_matches, [id_col], "anti")
    unmatched = materialize(unmatched)
    fuzzy_matches = _assign_greedily(
        materialize(_near_queues(unmatched, block_keys, max_share)),
        unmatched,
        block_keys,
        max_block_pairs,
    )
    return union_by_name(
        exact_matches.selectExpr("left_id", "right_id", "0 AS distance"),
        typo_matches,
        fuzzy_matches,
    )
