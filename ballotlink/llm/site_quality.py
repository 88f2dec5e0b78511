"""Document quality scores that combine a text classifier with host and path priors.

A classifier predicts the probability that each text is high quality. These probabilities are summed
per path and per host over the corpus. Host rates are shrunk toward the global rate, and path rates
toward their host's, as beta posteriors whose prior strengths are estimated from the between-group
variance (empirical Bayes). The path rate then replaces the global rate as each document's prior.
Sites with few documents thus have little effect, and a confident text score outweighs the prior.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from ballotlink.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    offsets_to_segment_ids,
)
from ballotlink.llm.fitting import sample_labelled_texts, minimize, sigmoid
from ballotlink.llm.hashing import hash_values
from ballotlink.llm.salting import salted_lookup
from ballotlink.llm.shapes import SHAPE_FEATURES, compute_shape_features
from ballotlink.llm.tasks import make_batched_udf, sanitize_text
from ballotlink.operators.quality import total
from ballotlink.sources.folders import materialize

THRESHOLD = 0.5
# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e9

# Shape features rarely exceed 0.1; scale them up so they are regularized like the other features.
_SHAPE_SCALE = 10
_L2_PENALTY = 1.0
_MAX_LOGIT = 30.0
_TEXTS_PER_BATCH = 4096


def _extract_features(texts: pa.Array, width: int) -> np.ndarray:
    """Return a has-words flag, shape features, lexical diversity and hashed term frequencies."""
    words = TokenizedTexts.words(texts)
    distinct, counts = words.counted()
    diversity = np.log1p(distinct.sizes) / np.log1p(np.maximum(words.sizes, 1))
    buckets = (hash_values(pc.utf8_lower(words.distinct)) % width).view(np.int64)[
        distinct.codes
    ]
    bucket_counts = np.bincount(
        offsets_to_segment_ids(distinct.offsets) * width + buckets,
        counts,
        len(texts) * width,
    )
    term_freqs = bucket_counts.reshape(-1, width) / np.maximum(words.sizes, 1)[:, None]
    shape_features = _SHAPE_SCALE * np.column_stack(
        [compute_shape_features(words), diversity]
    )
    return np.column_stack([words.sizes > 0, shape_features, np.sqrt(term_freqs)])


def _extract_packed_features(texts: pa.Array, width: int) -> pa.Array:
    features = _extract_features(texts, width).astype("<f4")
    return to_binary_array(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over shape features and words hashed into ``word_columns`` buckets."""

    word_columns: int
    weights: np.ndarray

    def logits(self, texts: pa.Array) -> pa.Array:
        """Return the log odds that each text is high quality; blank texts get the minimum."""
        logits = np.zeros(len(texts))
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch_slice = slice(start, start + _TEXTS_PER_BATCH)
            features = _extract_features(texts[batch_slice], self.word_columns)
            logits[batch_slice] = np.where(
                features[:, 0], features @ self.weights, -_MAX_LOGIT
            )
        return pa.array(logits.clip(-_MAX_LOGIT, _MAX_LOGIT))


def train_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    word_columns: int = 256,
) -> TextClassifier:
    """Fit a classifier on at most ``max_examples`` documents with a ``quality`` label of 1 or 0.

    With no labels, the classifier predicts a probability of 0.5 for every non-blank text.
    """
    examples = sample_labelled_texts(docs, labels, "quality", max_examples)
    feature_fn = partial(_extract_packed_features, width=word_columns)
    features_col = make_batched_udf(docs.sparkSession, feature_fn, "binary")(
        "text"
    ).alias("features")
    sample = examples.select(
        "label", xxhash64("text").alias("key"), features_col
    ).toArrow()
    sample = sample.sort_by("key")
    features = (
        to_byte_buffer(sample["features"].combine_chunks())[0].view("<f4").astype(float)
    )
    features = features.reshape(-1, len(SHAPE_FEATURES) + word_columns + 2)
    targets = sample["label"].to_numpy()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY / 2 * weights @ weights
        )
        return loss, (sigmoid(logits) - targets) @ features + _L2_PENALTY * weights

    return TextClassifier(
        word_columns, minimize(loss_and_gradient, np.zeros(features.shape[1]))
    )


def extract_host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.``, and the first directory of its path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _estimate_prior_strength(groups: DataFrame, *parent_cols: str) -> float:
    """Estimate the parent rate's pseudo-count as within-group over between-group variance.

    Both variances are method-of-moments estimates for unequal group sizes, so groups that differ no
    more than expected by chance are pooled completely.
    """
    n = col("n").cast("double")
    score_sum = col("good")
    parent_stats = groups.groupBy(*parent_cols).agg(
        F.sum(col("squares") - score_sum * score_sum / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(score_sum * score_sum / n) - F.sum(score_sum) ** 2 / F.sum(n)).alias(
            "between"
        ),
        greatest(count("*") - 1, lit(0)).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    totals = parent_stats.agg(
        *[total(name).alias(name) for name in parent_stats.columns[len(parent_cols) :]]
    )
    ss_within, dof_within, ss_between, dof_between, weight = totals.first()
    within_variance = ss_within / max(dof_within, 1)
    excess_ss = ss_between - dof_between * within_variance
    if not dof_within or not dof_between or excess_ss <= 0:
        return MAX_STRENGTH
    return min(max(within_variance * weight / excess_ss, MIN_STRENGTH), MAX_STRENGTH)


def with_site_scores(logits_df: DataFrame) -> DataFrame:
    """Compute ``text_score``, ``host_rate``, ``path_rate`` and ``score`` for each document.

    ``logits_df`` must be materialized and contain ``doc_id``, ``host``, ``path`` and ``logit``.
    ``text_score`` is the sigmoid of the logit. ``host_rate`` and ``path_rate`` are leave-one-out
    estimates, so a row's own text is not counted twice; for a null host both are the global rate.
    """
    rows = logits_df.withColumn("text_score", 1 / (1 + exp(-col("logit"))))
    text_score = col("text_score")
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    path_stats = materialize(
        rows.groupBy("host", "path").agg(
            count("*").alias("n"),
            F.sum(text_score).alias("good"),
            F.sum(text_score * text_score).alias("squares"),
        )
    )
    n_documents, score_sum = path_stats.agg(total("n"), total("good")).first()
    global_rate = (score_sum + 0.5) / (n_documents + 1)
    path_stats = path_stats.filter("host IS NOT NULL")
    host_stats = path_stats.groupBy("host").agg(*sum_exprs)

    def shrink_to_prior(
        count_col: str, sum_col: str, prior: Column, strength: float
    ) -> Column:
        leave_one_out_sum = (col(sum_col) - text_score).cast("double")
        return coalesce(
            (strength * prior + leave_one_out_sum) / (strength + col(count_col) - 1),
            prior,
        )

    host_rate = shrink_to_prior(
        "host_n", "host_good", lit(global_rate), _estimate_prior_strength(host_stats)
    )
    path_rate = shrink_to_prior(
        "n", "good", col("host_rate"), _estimate_prior_strength(path_stats, "host")
    )
    clipped_rate = least(greatest("path_rate", lit(1e-9)), lit(1 - 1e-9))
    logit_shift = F.log(clipped_rate / (1 - clipped_rate)) - log(
        global_rate / (1 - global_rate)
    )
    host_sums = host_stats.selectExpr("host", "n AS host_n", "good AS host_good")
    site_stats = salted_lookup(path_stats, host_sums, ["host"], "path")
    return (
        salted_lookup(rows, site_stats, ["host", "path"], "doc_id")
        .withColumn("host_rate", host_rate)
        .withColumn("path_rate", path_rate)
        .withColumn("score", F.round(1 / (1 + exp(-col("logit") - logit_shift)), 9))
        .select(
            "doc_id", "host", "path", "text_score", "host_rate", "path_rate", "score"
        )
    )


def quality_scores(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the :func:`with_site_scores` columns per row, plus ``kept`` (``score >= threshold``).

    ``host`` and ``path`` identify a document's source; :func:`extract_host_and_path` derives both
    from a URL. A null host gets no site prior, while a null path is treated as a regular path. Null
    or blank texts score 0, and texts are never truncated. Null ids and duplicate rows are scored
    and counted normally. Other columns are ignored, and empty input gives an empty result.
    """
    logit = make_batched_udf(docs.sparkSession, classifier.logits, "double")(
        sanitize_text("text")
    )
    logits_df = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), logit.alias("logit")
    )
    scored_df = with_site_scores(materialize(logits_df))
    return scored_df.withColumn("kept", col("score") >= threshold)
