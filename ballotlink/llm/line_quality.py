"""Quality filtering: fixed word-level thresholds, then the fraction of the text in content lines.

A conditional random field (CRF) labels each line as content or boilerplate from its shape features
and its neighbours, so a short line is content within prose but boilerplate within a menu.
Each document is scored independently; having duplicates in the corpus never lowers its score.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import posexplode, xxhash64

from ballotlink.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from ballotlink.llm.crf import LinearChainCrf
from ballotlink.llm.fitting import sample_labelled_texts
from ballotlink.llm.shapes import (
    SHAPE_FEATURES,
    SYMBOLS,
    count_chars,
    notice_ratio,
    compute_shape_features,
)
from ballotlink.llm.tasks import make_batched_udf, to_struct_array, sanitize_text

WINDOW_WORDS = 8
FEATURES = (
    *SHAPE_FEATURES,
    "repeated_words",
    "ends_sentence",
    "bias",
    "repeated_line",
    "notice",
)

# Heuristic weights for content lines: the default model without labels, and the prior with them.
_HEURISTIC_WEIGHTS = {
    "length": 3.0,
    "symbols": -20.0,
    "punctuation": -4.0,
    "digits": -3.0,
    "letterless_words": -5.0,
    "shouted_words": -4.0,
    "capitalised_words": -1.5,
    "stuttered_words": -6.0,
    "repeated_words": -1.0,
    "ends_sentence": 1.5,
    "bias": 0.3,
    "repeated_line": -6.0,
    "notice": -6.0,
}
DEFAULT_LINE_MODEL = LinearChainCrf(
    np.array([_HEURISTIC_WEIGHTS.get(name, 0.0) for name in FEATURES]), np.eye(2)
)

_SENTENCE_END = r"""[.!?…。！？।؟]["'”’»)]*\s*$"""
_RUN_LINES = 6
_CHAIN_LINES = 32
_PRIOR_STRENGTH = 0.5
_REPORT_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
    "n_repeat_words: long, base_failed: boolean, kept: boolean, content_share: double, "
    "boilerplate_lines: array<int>>"
)


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeated_percent: int = 30
    min_content_share: float = 0.5


def _in_repeated_window(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    n_windows = np.maximum(np.diff(offsets) - WINDOW_WORDS + 1, 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    windows = np.empty((len(starts), WINDOW_WORDS + 1), np.int32)
    windows[:, -1] = offsets_to_segment_ids(sizes_to_offsets(n_windows))
    for shift in range(WINDOW_WORDS):
        windows[:, shift] = codes[starts + shift]
    window_offsets = np.arange(len(starts) + 1) * (WINDOW_WORDS + 1)
    window_ids = (
        to_binary_array(windows.ravel(), window_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    coverage_deltas = np.zeros(len(codes) + 1, np.int8)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + WINDOW_WORDS] -= 1
    return coverage_deltas.cumsum(dtype=np.int8)[:-1] > 0


class _LineStats:
    """Statistics for the non-blank lines of a batch of texts. ``offsets`` delimits each text."""

    def __init__(self, texts: pa.Array):
        lines_per_text = pc.split_pattern(texts, "\n")
        all_offsets = sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
        words = TokenizedTexts.words(lines_per_text.flatten())
        nonblank_indices = np.flatnonzero(words.sizes)
        words = TokenizedTexts(
            words.distinct, words.codes, sizes_to_offsets(words.sizes[nonblank_indices])
        )
        lines = lines_per_text.flatten().take(nonblank_indices)
        self.offsets = nonblank_indices.searchsorted(all_offsets)
        text_indices = offsets_to_segment_ids(self.offsets)
        self.numbers = nonblank_indices - all_offsets[text_indices]

        self.n_words = words.sizes
        self.n_chars = words.sums(pc.utf8_length(words.distinct).to_numpy())
        self.n_symbols = words.sums(count_chars(SYMBOLS, words.distinct))
        is_repeated = _in_repeated_window(words.codes, words.offsets[self.offsets])
        self.n_repeated = segment_sums(is_repeated, words.offsets)
        line_keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
        self.is_copy = np.ones(len(lines), bool)
        self.is_copy[np.unique(line_keys, return_index=True)[1]] = False

        self.features = np.column_stack(
            [
                compute_shape_features(words),
                self.n_repeated / self.n_words,
                pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(False),
                np.ones(len(lines)),
                self.is_copy,
                notice_ratio(lines),
            ]
        )

    def totals(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(line_values, self.offsets)


def _chunk_lines(texts: pa.Array) -> pa.Array:
    lines = _LineStats(texts)
    n_chunks = -(-np.diff(lines.offsets) // _RUN_LINES)
    starts = lines.offsets[:-1].repeat(n_chunks) + _RUN_LINES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    chunk_offsets = np.append(starts, lines.offsets[-1]) * len(FEATURES)
    chunks = to_binary_array(lines.features.astype("<f4").ravel(), chunk_offsets)
    return pa.ListArray.from_arrays(sizes_to_offsets(n_chunks), chunks)


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000
) -> LinearChainCrf:
    """Train the line model on the documents that have a ``quality`` of 1 or 0 in ``labels``.

    Lines inherit their document's label, except that duplicate lines and notices are boilerplate.
    Short chunks of lines from many documents are concatenated into sequences so that the model sees
    label transitions. ``max_examples`` caps both the documents and the chunks used. Returns
    ``DEFAULT_LINE_MODEL`` unless both classes are present.
    """
    examples = sample_labelled_texts(docs, labels, "quality", max_examples)
    chunk_udf = make_batched_udf(docs.sparkSession, _chunk_lines, "array<binary>")
    chunks = (
        examples.select(
            "label", xxhash64("text").alias("key"), chunk_udf("text").alias("runs")
        )
        .select("label", "key", posexplode("runs").alias("number", "features"))
        .orderBy(xxhash64("key", "number"))
        .limit(max_examples)
        .collect()
    )
    if len({chunk.label for chunk in chunks}) < 2:
        return DEFAULT_LINE_MODEL
    matrices = [
        np.frombuffer(chunk.features, "<f4").reshape(-1, len(FEATURES))
        for chunk in chunks
    ]
    features = np.concatenate(matrices).astype(float)
    is_content = np.repeat(
        [chunk.label for chunk in chunks], [len(matrix) for matrix in matrices]
    )
    for feature_name in ("repeated_line", "notice"):
        is_content &= features[:, FEATURES.index(feature_name)] < 0.5
    seq_length = min(_CHAIN_LINES, len(features))
    seq_indices = (
        np.arange(len(features) // seq_length * seq_length).reshape(-1, seq_length).T
    )
    return DEFAULT_LINE_MODEL.fitted(
        features[seq_indices], is_content[seq_indices], _PRIOR_STRENGTH
    )


def _compute_report(
    texts: pa.Array, model: LinearChainCrf, limits: QualityThresholds
) -> pa.Array:
    lines = _LineStats(texts)
    is_content = model.decode(lines.features, lines.offsets)
    n_words = lines.totals(lines.n_words)
    n_chars = lines.totals(lines.n_chars)
    n_repeated = lines.totals(lines.n_repeated)
    is_repetitive = 100 * n_repeated > limits.max_repeated_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    content_share = lines.totals(lines.n_chars * is_content) / np.maximum(n_chars, 1)
    return to_struct_array(
        n_words=n_words,
        word_chars=n_chars,
        n_symbols=lines.totals(lines.n_symbols),
        n_dup_lines=lines.totals(lines.is_copy),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= limits.min_content_share),
        content_share=content_share,
        boilerplate_lines=pa.ListArray.from_arrays(
            sizes_to_offsets(lines.totals(~is_content)),
            lines.numbers[~is_content].astype(np.int32),
        ),
    )


def _build_report_column(
    spark: SparkSession, model: LinearChainCrf, limits: QualityThresholds
) -> Column:
    return make_batched_udf(
        spark, partial(_compute_report, model=model, limits=limits), _REPORT_SCHEMA
    )(sanitize_text("text"))


def quality_report(
    docs: DataFrame,
    model: LinearChainCrf = DEFAULT_LINE_MODEL,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics and a ``kept`` flag for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    code points in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in an 8-gram that occurs more than once. ``base_failed`` flags
    too few words or too many repeated words. ``content_share`` is the fraction of ``word_chars``
    outside ``boilerplate_lines``, which holds zero-based line numbers.

    A null or blank text gets 0 for every metric and is not kept. Thresholds are inclusive.
    Null ids and duplicate rows are reported like any other row, and extra columns are ignored.
    Empty input produces an empty report.
    """
    report_col = _build_report_column(docs.sparkSession, model, limits)
    return docs.select("doc_id", report_col.alias("report")).select(
        "doc_id", "report.*"
    )


def drop_low_quality(
    docs: DataFrame,
    model: LinearChainCrf = DEFAULT_LINE_MODEL,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter to the rows :func:`quality_report` keeps, preserving all columns, without a shuffle."""
    return docs.filter(_build_report_column(docs.sparkSession, model, limits)["kept"])
