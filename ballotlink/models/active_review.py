"""Active learning: spend a limited review budget on the model's most uncertain links."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from ballotlink.election import LATEST_SNAPSHOT
from ballotlink.layouts import build_schema
from ballotlink.models.pair_classifier import (
    FEATURES,
    PAIR_KEY,
    build_candidate_pairs,
    build_labelled_pairs,
)
from ballotlink.models.scorecard import (
    Scorecard,
    PatternCounts,
    compute_metrics,
    count_labels_by_pattern,
)
from ballotlink.operators.columns import create_literal_df
from ballotlink.operators.groups import keep_first
from ballotlink.operators.joins import anti_join, join
from ballotlink.plans.registry import get_snapshot
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

# This fold is used only for evaluation; its labels are never queried.
HELD_OUT_FOLD = 0

_PAIR_SCHEMA = build_schema(*[(name, LongType()) for name in PAIR_KEY])
_METRICS = ("accuracy", "precision", "recall")
REVIEW_LOG_SCHEMA = build_schema(
    ("cycle", IntegerType()),
    *[(name, LongType()) for name in PAIR_KEY],
    ("score", DoubleType()),
    ("is_match", BooleanType()),
    ("reviews_spent", IntegerType()),
    *[(f"held_out_{metric}", DoubleType()) for metric in _METRICS],
)


def select_uncertain_pairs(pairs: DataFrame, model: Scorecard, size: int) -> DataFrame:
    """Select a diverse batch of at most ``size`` pairs whose ``score`` is close to 0.5.

    Pairs with identical features are redundant for training, so they are hashed into buckets
    (``turn``) and deduplicated within each bucket. Uncertainty is discounted for higher buckets.
    """
    pair_hash = xxhash64(*PAIR_KEY)
    scored = pairs.withColumns(
        {"score": model.score(), "turn": pmod(pair_hash, lit(size))}
    )
    uncertainty = expr("score * (1 - score) / sqrt(1 + turn)")
    return (
        keep_first(scored, [*FEATURES, "turn"], PAIR_KEY)
        .orderBy(-uncertainty, pair_hash)
        .limit(size)
    )


def _majority_label(pair: Row) -> bool | None:
    """Return the pair's majority label, or ``None`` on a tie."""
    return None if pair.positives == pair.negatives else pair.positives > pair.negatives


def _train_on_reviews(reviewed: Sequence[Row]) -> Scorecard:
    pattern_counts = [
        PatternCounts(
            pair.fold,
            tuple(pair[name] for name in FEATURES),
            int(label),
            int(not label),
        )
        for pair in reviewed
        if (label := _majority_label(pair)) is not None
    ]
    return Scorecard.fit(FEATURES, pattern_counts)


def active_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot: str = LATEST_SNAPSHOT,
    cycles: int = 6,
    batch_size: int = 30,
    queue: bool = False,
) -> DataFrame:
    """Repeatedly query labels for the most uncertain links and retrain on all labels so far.

    The labelled pairs simulate manual review: a label is revealed only when its pair is queried,
    and ties still count against the budget. The result has one row per queried pair, with the
    held-out metrics after its cycle. The job also saves the model and compares it with a random
    sampling baseline on the same budget. With ``queue``, it also scores the unlabelled pairs,
    which costs as much as a full linking run, and saves the next batch to review.
    """
    tables = read_tables(spark, data_dir, "profiles", "registry", "match_labels")
    (profiles, registry, _), labelled = tables, build_labelled_pairs(*tables)
    is_held_out = col("fold") == HELD_OUT_FOLD
    pool = labelled.filter(~is_held_out)
    held_out = count_labels_by_pattern(labelled.filter(is_held_out), FEATURES)

    def evaluate(model: Scorecard) -> dict[str, float | None]:
        return compute_metrics(
            (model.chance(counts.pattern), counts) for counts in held_out
        )

    reviewed, log = [], []
    model = _train_on_reviews([])
    for cycle in range(1, cycles + 1):
        queried = create_literal_df(
            spark,
            [[pair[name] for name in PAIR_KEY] for pair in reviewed],
            _PAIR_SCHEMA,
        )
        batch = select_uncertain_pairs(
            join(pool, queried, PAIR_KEY, "anti"), model, batch_size
        ).collect()
        reviewed += batch
        model = _train_on_reviews(reviewed)
        cycle_stats = [len(reviewed), *map(evaluate(model).get, _METRICS)]
        log += [
            [
                cycle,
                *(p[name] for name in PAIR_KEY),
                p.score,
                _majority_label(p),
                *cycle_stats,
            ]
            for p in batch
        ]

    random_baseline = _train_on_reviews(
        pool.orderBy(xxhash64(*PAIR_KEY)).take(len(reviewed))
    )
    store = Store(spark, out_dir)
    store.save_json(asdict(model), "models/active_review")
    store.report(
        "active_review",
        {"least_sure": evaluate(model), "at_random": evaluate(random_baseline)},
    )
    if queue:
        candidate_pairs = build_candidate_pairs(
            profiles, get_snapshot(registry, snapshot)
        )
        next_batch = select_uncertain_pairs(
            anti_join(candidate_pairs, labelled, PAIR_KEY), model, batch_size
        )
        store.save(next_batch.select(*PAIR_KEY, "score"), "review_queue", snapshot)
    return store.save(
        create_literal_df(spark, log, REVIEW_LOG_SCHEMA), "review_log", snapshot
    )
