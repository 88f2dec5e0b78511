"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, quality filtering, near-duplicate removal and sequence packing.
Each stage's output is materialized to shared storage and read back, so losing an executor never
triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ballotlink.llm import line_quality, queries, simhash, toxicity
from ballotlink.llm.corpus import has_table, read_corpus, read_training_labels
from ballotlink.sources.folders import materialize, release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the rows it flags, preserving all columns.

    Null and empty texts count as non-toxic, and a long text is scored by its most toxic passage. A
    score equal to the threshold is dropped. Duplicate rows are kept or dropped together, input
    column names cannot collide with internal ones, and empty input gives empty output. Raises an
    error if ``data_dir`` has no labels.
    """
    model = toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the rows that fail the quality rules, preserving all columns.

    Null and empty texts fail the minimum word count, and a long text is evaluated in full. A value
    equal to a threshold passes. Duplicate rows are kept or dropped together, input column names
    cannot collide with internal ones, and empty input gives empty output. If ``data_dir`` has no
    labels, lines are scored by heuristics only.
    """
    model = line_quality.DEFAULT_LINE_MODEL
    if has_table(spark, data_dir, "labels"):
        model = line_quality.train_line_model(
            docs, read_training_labels(spark, data_dir)
        )
    return line_quality.drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, preserving all columns.

    Null and empty texts form one cluster, null IDs sort last, and exact duplicates are reduced to
    one row. A long text is processed in full, input column names cannot collide with internal ones,
    and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def pack(
    spark: SparkSession, docs: DataFrame, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per document chunk, with its position in the sequences written to ``out_dir``.

    Every row is packed, including duplicates. A null or empty text becomes a single EOS token, and
    a long text is split into several chunks. Other columns are ignored, and empty input gives no
    chunks.
    """
    return queries.placed_pieces(docs, out_dir=out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the position of each chunk.

    Training sequences are written to ``out_dir``, which must be a new folder; if it is omitted, only
    the packing plan is computed. Each stage's output is released as soon as the next one is
    materialized. An empty corpus produces no sequences.
    """
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        stage_kwargs = {"out_dir": out_dir} if stage is pack else {}
        docs, previous_docs = (
            materialize(stage(spark, docs, data_dir, **stage_kwargs)),
            docs,
        )
        release_materialized(previous_docs)
    return docs
