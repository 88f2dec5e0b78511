"""Choose among a candidate's competing URLs, using a model trained on past reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from ballotlink.functions.keys import match_key
from ballotlink.functions.text import fold_accents
from ballotlink.functions.urls import is_placeholder, page_key
from ballotlink.models.scorecard import (
    CrossFittedScorecard,
    assign_fold,
    level,
    count_labels_by_pattern,
)
from ballotlink.operators.columns import alias_columns, with_computed
from ballotlink.operators.groups import with_group_stats
from ballotlink.operators.joins import join, left_join, with_membership_flags
from ballotlink.operators.quality import count_distinct_with_null, counted
from ballotlink.plans.reviews import is_duplicate_resolved
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_tables

MODEL_NAME = "url_choice"
CASE_KEY = ("figure_name", "figure_id")

FEATURES = {
    "form_level": 3,
    "name_level": 3,
    "number_level": 2,
    "sharing_level": 2,
    "copies_level": 3,
    "timing_level": 3,
    "standing_level": 3,
    "rivals_level": 3,
}


def _count_name_words_in_url() -> Column:
    """Count the distinct words (4+ letters) of the full name and ballot name that appear in the URL."""
    names = fold_accents(lower(concat_ws(" ", "figure_name", "nome_urna")))
    long_words = array_distinct(regexp_extract_all(names, lit(r"\p{L}{4,}"), 0))
    return size(F.filter(long_words, lambda word: lower("url").contains(word)))


def rival_pages(profiles: DataFrame) -> DataFrame:
    """Return the fold and ``FEATURES`` for each URL of every candidate with multiple URLs."""
    valid_profiles = profiles.filter(~is_placeholder("url")).dropna(
        subset=list(CASE_KEY)
    )
    url_stats = valid_profiles.groupBy(*CASE_KEY, "url").agg(
        count("*").alias("copies"),
        F.max("collected_at").alias("seen_at"),
        F.max("nome_urna").alias("nome_urna"),
    )
    url_stats = materialize(url_stats.withColumn("page_key", page_key("url")))

    numbers_per_page = url_stats.groupBy("page_key").agg(
        count_distinct("figure_id").alias("numbers")
    )
    ambiguous_cases = (
        url_stats.groupBy(*CASE_KEY).agg(count("*").alias("urls")).filter("urls > 1")
    )
    url_options = with_membership_flags(
        join(url_stats, ambiguous_cases, CASE_KEY),
        ["page_key"],
        is_shared=numbers_per_page.filter("numbers > 1"),
    )
    url_options = with_computed(
        url_options,
        name_words=_count_name_words_in_url(),
        has_number=array_contains(split("url", "[^0-9]+"), col("figure_id")),
    )
    evidence = least("name_words", lit(2)) + col("has_number").cast("int")
    url_options = with_group_stats(
        materialize(url_options),
        CASE_KEY,
        strongest=F.max(evidence),
        weakest=F.min(evidence),
        earliest=F.min("seen_at"),
        latest=F.max("seen_at"),
    )
    features = {
        "fold": assign_fold(match_key("figure_name"), "figure_id"),
        "form_level": level(
            expr("url = 'https://www.' || page_key"), isnotnull("page_key")
        ),
        "name_level": least("name_words", lit(2)),
        "number_level": level(col("has_number")),
        "sharing_level": level(col("is_shared")),
        "copies_level": level(col("copies") == 1, col("copies") == 2),
        "timing_level": level(expr("seen_at = earliest"), expr("seen_at = latest")),
        "standing_level": level(evidence < col("strongest"), evidence > col("weakest")),
        "rivals_level": level(col("urls") == 2, col("urls") == 3),
    }
    return url_options.select(*CASE_KEY, "url", *alias_columns(features))


def with_review_labels(url_options: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the ``was_kept`` label, which is null unless the resolved reviews agree on one of the case's URLs."""
    consensus = (
        reviews.filter(is_duplicate_resolved())
        .groupBy(*CASE_KEY)
        .agg(when(count_distinct_with_null("url") == 1, F.min("url")).alias("url"))
    )
    approved_urls = join(
        consensus, url_options, [*CASE_KEY, "url"], "semi"
    ).withColumnRenamed("url", "kept_url")
    labelled = left_join(url_options, approved_urls, CASE_KEY)
    return labelled.withColumn("was_kept", col("url") == col("kept_url")).drop(
        "kept_url"
    )


def url_choice_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train: bool = True
) -> DataFrame:
    """Score the competing URLs of every ambiguous candidate and propose the highest-scoring one.

    Training saves the model. Without ``train``, the model is loaded from ``out_dir``. In both cases
    the job reports held-out accuracy: how often the proposal matches the reviewers' choice.
    """
    profiles, reviews = read_tables(spark, data_dir, "profiles", "reviews")
    url_options = materialize(
        with_review_labels(materialize(rival_pages(profiles)), reviews)
    )
    store = Store(spark, out_dir)
    was_kept = col("was_kept")
    if train:
        label_cols = {
            "positives": was_kept.cast("int"),
            "negatives": (~was_kept).cast("int"),
        }
        pattern_counts = count_labels_by_pattern(
            url_options.withColumns(label_cols), FEATURES
        )
        CrossFittedScorecard.fit(FEATURES, pattern_counts).save(store, MODEL_NAME)

    scored = url_options.withColumn(
        "score", CrossFittedScorecard.load(store, MODEL_NAME).score()
    )
    ranked = with_group_stats(
        scored, CASE_KEY, best=min_by("url", struct(-col("score"), "url"))
    )
    is_chosen = col("url") == col("best")
    conditions = {
        "cases": is_chosen & was_kept.isNotNull(),
        "hits": is_chosen & was_kept,
    }
    ranked, observation = counted(ranked, conditions)
    proposals = ranked.select(*CASE_KEY, "url", "score", is_chosen.alias("chosen"))
    proposals = store.save(proposals, "url_proposals")
    n_cases = observation.get["cases"]
    n_correct = observation.get["hits"]
    store.report(
        MODEL_NAME,
        {
            "held_out_cases": n_cases,
            "accuracy": n_correct / n_cases if n_cases else None,
        },
    )
    return proposals
