"""Toxicity scoring with a linear model over character n-grams, scaled by naive Bayes ratios.

Each n-gram feature is multiplied by its log-count ratio between toxic and non-toxic texts before
fitting a logistic regression (Wang and Manning, "Baselines and Bigrams", ACL 2012). Regularization
then favors the n-grams that naive Bayes finds informative, which helps most when labels are scarce.

N-grams never cross word boundaries, so they are extracted once per distinct word in a batch. Each
feature is a saturating function of the n-gram's rate in a passage, so an isolated match has little
effect. Both training and scoring take the maximum over a text's passages, so long texts do not
dilute toxic content. The features are exactly the n-grams overrepresented in toxic texts, because
benign words should not offset an insult.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log,
    shiftright,
    when,
    xxhash64,
)

from ballotlink.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch,
)
from ballotlink.llm.fitting import sample_labelled_texts, minimize, sigmoid
from ballotlink.llm.tasks import (
    map_arrow_partitions,
    make_batched_udf,
    to_struct_array,
    sanitize_text,
)

GRAM_LENGTHS = range(4, 8)
PASSAGE_WORDS = 1000
THRESHOLD = 0.3
# N-grams are hashed to feature ids of this many bits, which bounds the model size.
FEATURE_BITS = 24

# A feature equals 0.5 at this many matches per word; the padding smooths rates in very short texts.
_HALF_RATE, _PADDING_WORDS = 0.015, 20
# Critical value of the G statistic at p = 0.01.
_MIN_G_STATISTIC = 6.6
# In large samples even a small lift is significant, and common n-grams would make every row dense.
_MIN_LIFT = 1.5
_LASSO, _RIDGE = 0.02, 0.2
# Prior log odds, which every text gets in the absence of labelled evidence.
_PRIOR_BIAS = -3.0
_COUNT_BATCH_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B185EBCA87)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes of the lowercased n-grams and their word indices."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    text = (
        to_byte_buffer(padded)[0].tobytes().translate(_PUNCTUATION_TO_SPACES).decode()
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_ids = offsets_to_segment_ids(
        sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for length in range(1, GRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in GRAM_LENGTHS:
            within_word = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield hashes[within_word].view(np.int64), word_ids[within_word]


def _ngrams_by_word(
    words: pa.Array, vocabulary: np.ndarray | None = None
) -> TokenizedTexts:
    """Split each word into n-grams, keeping only the features in ``vocabulary`` if one is given."""
    hashes, word_ids = map(np.concatenate, zip(*_hash_ngrams(words)))
    if vocabulary is None:
        encoded = pa.array(hashes).dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
    else:
        distinct = pa.array(vocabulary)
        codes = (
            pc.index_in(hashes >> 64 - FEATURE_BITS, distinct).fill_null(-1).to_numpy()
        )
        codes, word_ids = codes[codes >= 0], word_ids[codes >= 0]
    offsets = sizes_to_offsets(np.bincount(word_ids, minlength=len(words)))
    return TokenizedTexts(distinct, codes[word_ids.argsort(kind="stable")], offsets)


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, TokenizedTexts, np.ndarray]:
    """Split texts into equal-length passages and extract their features.

    Return the passage offsets of the texts, the features of each passage and the feature values.
    """
    words = TokenizedTexts.words(texts)
    n_passages = np.maximum(1, -(-words.sizes // PASSAGE_WORDS))
    scaled_starts = concat_ranges(
        np.zeros_like(n_passages), n_passages
    ) * words.sizes.repeat(n_passages)
    starts = words.offsets[:-1].repeat(n_passages) + scaled_starts // n_passages.repeat(
        n_passages
    )
    passages = TokenizedTexts(
        words.distinct, words.codes, np.append(starts, len(words.codes))
    )
    ngrams, counts = passages.refined(
        _ngrams_by_word(words.distinct, vocabulary)
    ).counted()
    rates = counts / (passages.sizes + _PADDING_WORDS).repeat(ngrams.sizes)
    return sizes_to_offsets(n_passages), ngrams, rates / (rates + _HALF_RATE)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram features, their log-count ratios and weights, and a bias."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the maximum passage score of each text."""
        passage_offsets, ngrams, values = _extract_features(texts, self.grams)
        contributions = values * (self.ratios * self.weights)[ngrams.codes]
        logits = self.bias + np.bincount(
            offsets_to_segment_ids(ngrams.offsets), contributions, passage_offsets[-1]
        )
        return pa.array(sigmoid(np.maximum.reduceat(logits, passage_offsets[:-1])))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in rebatch(batches, "text", _COUNT_BATCH_BYTES):
        words, _ = TokenizedTexts.words(batch["text"]).counted()
        ngrams, _ = words.refined(_ngrams_by_word(words.distinct)).counted()
        is_toxic = batch["label"].to_numpy(zero_copy_only=False).repeat(ngrams.sizes)
        yield {
            "gram": ngrams.distinct,
            "toxic": np.bincount(
                ngrams.codes[is_toxic], minlength=len(ngrams.distinct)
            ),
            "texts": np.bincount(ngrams.codes, minlength=len(ngrams.distinct)),
        }


def _select_toxic_ngrams(examples_df: DataFrame) -> np.ndarray:
    """Return the feature ids of n-grams significantly more frequent in toxic texts (G-test)."""
    n_texts, n_toxic = examples_df.agg(F.count("*"), count_if("label")).first()

    def log_likelihood(toxic: Column, texts: Column) -> Column:
        toxic_term, non_toxic_term, total_term = (
            count * log(greatest(count, lit(1)))
            for count in (toxic, texts - toxic, texts)
        )
        return toxic_term + non_toxic_term - total_term

    toxic, texts = F.sum("toxic"), F.sum("texts")
    split_log_likelihood = log_likelihood(toxic, texts) + log_likelihood(
        n_toxic - toxic, n_texts - texts
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_texts))
    )
    exceeds_min_lift = (
        toxic * (n_texts - n_toxic) > _MIN_LIFT * (texts - toxic) * n_toxic
    )
    selected_df = (
        map_arrow_partitions(
            examples_df, _count_ngrams, "gram long, toxic long, texts long"
        )
        .groupBy("gram")
        .agg(when(exceeds_min_lift, g_statistic).alias("association"))
        .filter(col("association") > _MIN_G_STATISTIC)
        .select(shiftright("gram", 64 - FEATURE_BITS))
        .distinct()
    )
    return np.sort(selected_df.toArrow()[0].to_numpy())


def _build_feature_arrays(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    passage_offsets, ngrams, values = _extract_features(texts, vocabulary)
    to_list_array = partial(pa.ListArray.from_arrays, ngrams.offsets[passage_offsets])
    return to_struct_array(
        sizes=pa.ListArray.from_arrays(passage_offsets, ngrams.sizes),
        codes=to_list_array(ngrams.codes),
        values=to_list_array(values.astype(np.float32)),
    )


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label of 1 or 0 in ``labels_df``.

    At most ``max_examples`` texts are used. Their feature values are collected to the driver, but
    the texts are not. Unless both classes are present, every text gets the same score.
    """
    examples_df = sample_labelled_texts(docs_df, labels_df, "toxic", max_examples)
    vocabulary = _select_toxic_ngrams(examples_df)
    features_udf = make_batched_udf(
        docs_df.sparkSession,
        partial(_build_feature_arrays, vocabulary=vocabulary),
        "struct<sizes: array<long>, codes: array<int>, values: array<float>>",
    )
    features_df = examples_df.select(
        "label", xxhash64("text").alias("key"), features_udf("text").alias("of")
    )
    sample = features_df.select("label", "key", "of.*").toArrow().sort_by("key")
    is_toxic = sample["label"].to_numpy()
    passage_offsets = sizes_to_offsets(pc.list_value_length(sample["sizes"]).to_numpy())
    sizes, codes, values = (
        pc.list_flatten(column).to_numpy() for column in sample.columns[2:]
    )
    passage_ids = offsets_to_segment_ids(sizes_to_offsets(sizes))
    text_ids = offsets_to_segment_ids(passage_offsets)

    def log_rates(in_class: np.ndarray) -> np.ndarray:
        counts = np.bincount(codes, values * in_class[passage_ids], len(vocabulary))
        return np.log(counts / max(1, in_class.sum()) + 1 / max(1, len(in_class)))

    ratios = log_rates(is_toxic[text_ids]) - log_rates(~is_toxic[text_ids])
    scaled_values = values * ratios[codes]
    prior = np.append(np.zeros(len(vocabulary)), _PRIOR_BIAS)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        passage_logits = weights[-1] + np.bincount(
            passage_ids, scaled_values * weights[codes], len(text_ids)
        )
        logits = np.maximum.reduceat(passage_logits, passage_offsets[:-1])
        errors = sigmoid(logits) - is_toxic
        delta = weights - prior
        loss = (
            np.sum(np.logaddexp(0, logits) - is_toxic * logits)
            + _RIDGE / 2 * delta @ delta
        )
        # Propagate each text's error to its highest-scoring passage, splitting it evenly on ties.
        is_max = passage_logits == logits[text_ids]
        passage_errors = is_max * (errors / np.bincount(text_ids, is_max))[text_ids]
        gradient = np.append(
            np.bincount(
                codes, scaled_values * passage_errors[passage_ids], len(vocabulary)
            ),
            errors.sum(),
        )
        return loss, gradient + _RIDGE * delta

    fitted = minimize(
        loss_and_gradient, prior, np.append(np.full(len(vocabulary), _LASSO), 0)
    )
    nonzero = np.flatnonzero(fitted[:-1])
    return ToxicityModel(
        vocabulary[nonzero], ratios[nonzero], fitted[nonzero], float(fitted[-1])
    )


def score_toxicity(
    spark: SparkSession, text: str | Column, model: ToxicityModel
) -> Column:
    """Return a column with each text's toxicity score, from 0 to 1.

    A null or empty text scores the same as a text with no matching features.
    """
    return make_batched_udf(spark, model.scores, "double")(sanitize_text(text))


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, computed from ``text`` only, and ``predicted``, 1 if ``score >= threshold``.

    All rows are kept, including duplicates and null ids. Existing columns with these names are
    overwritten. An empty DataFrame stays empty.
    """
    scored_df = docs_df.withColumn(
        "score", score_toxicity(docs_df.sparkSession, "text", model)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns and without a shuffle."""
    return docs_df.filter(
        score_toxicity(docs_df.sparkSession, "text", model) < threshold
    )
