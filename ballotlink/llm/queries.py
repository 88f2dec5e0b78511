"""Jobs that run each corpus operator on a data directory with production settings.

The jobs return compact results, with digests in place of token ids and payloads, so that two runs
can be compared. Call the underlying operators for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    substring_index,
)

from ballotlink.llm import (
    bpe,
    collocations,
    extraction,
    line_quality,
    minhash,
    packing,
    ranking,
    search,
    simhash,
    site_quality,
    token_files,
    toxicity,
    warc,
)
from ballotlink.llm.arrays import ID
from ballotlink.llm.corpus import (
    has_table,
    is_held_out,
    read_corpus,
    read_training_labels,
)
from ballotlink.llm.vocabulary import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    resolve_tokenizer_path,
)
from ballotlink.operators.columns import require_columns
from ballotlink.sources.folders import materialize, create_scratch_folder

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEQUENCE_TOKENS = 4096
PACKED_END_ID = 1
STORED_END_ID = 2
QUERY_SAMPLE_INTERVAL = 100
TOP_K = 10
JACCARD_CONFIG = minhash.MinHashConfig(shingle_words=4, percent=80)
BENCHMARK_TOP_K = 20


def _token_count_column() -> Column:
    return expr(f"octet_length(ids) div {ID.itemsize}").alias("n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    docs_df = read_corpus(spark, data_dir)
    groups_df = simhash.near_duplicate_groups(
        docs_df, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer = bpe.ByteLevelBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return bpe.round_trip(read_corpus(spark, data_dir), tokenizer).select(
        "doc_id",
        _token_count_column(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def placed_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each chunk's position and token id checksum.

    If ``out_dir`` is given, it must not exist yet, and the sequences are written to it as Parquet.
    Otherwise the token ids are dropped before the shuffles.
    """
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    chunks_df = packing.chunk_documents(
        docs_df, tokenizer_path, PACKED_END_ID, SEQUENCE_TOKENS
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    packed_df = packing.pack_chunks(
        checksummed_df if out_dir else checksummed_df.drop("ids"), SEQUENCE_TOKENS
    )
    if out_dir:
        packing.assemble_sequences(packed_df).write.parquet(out_dir)
    return packed_df.drop("ids")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using Sum-of-Squares bin packing."""
    return placed_pieces(read_corpus(spark, data_dir), tokenizer_dir)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 100th document, using its full text as the query."""
    docs_df = read_corpus(spark, data_dir)
    queries_df = docs_df.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    partitioned_df = search.partition_by_similarity(
        docs_df, by=["lang"] if "lang" in docs_df.columns else []
    )
    return search.search(
        materialize(search.build_index(partitioned_df)), queries_df, TOP_K
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token files, then read them back and return checksums."""
    output_path = out_dir or create_scratch_folder(spark, "tokens").path
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_corpus(spark, data_dir), output_path, tokenizer_path, STORED_END_ID
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", _token_count_column(), crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read them back and return the record metadata."""
    output_path = out_dir or create_scratch_folder(spark, "archives").path
    warc.write_archives(read_corpus(spark, data_dir, "pages"), output_path)
    return warc.read_archives(spark, output_path).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = extraction.with_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = char_length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score every document."""
    docs_df = read_corpus(spark, data_dir)
    model = toxicity.train_toxicity(docs_df, read_training_labels(spark, data_dir))
    scored_df = toxicity.with_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, classify its lines, and flag whether to keep it.

    If ``data_dir`` has no labels table, lines are classified by heuristics only.
    """
    docs_df = read_corpus(spark, data_dir)
    model = line_quality.DEFAULT_LINE_MODEL
    if has_table(spark, data_dir, "labels"):
        model = line_quality.train_line_model(
            docs_df, read_training_labels(spark, data_dir)
        )
    return line_quality.quality_report(docs_df, model).drop("boilerplate_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document from its text and source.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the site section.
    """
    docs_df = read_corpus(spark, data_dir)
    require_columns(docs_df, ("source", "lang"), "input table documents")
    classifier = site_quality.train_text_classifier(
        docs_df, read_training_labels(spark, data_dir)
    )
    return site_quality.quality_scores(docs_df, classifier, col("source"), col("lang"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language."""
    return collocations.mine_collocations(read_corpus(spark, data_dir)).phrases


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by the Jaccard similarity of their shingles, keeping one per group."""
    return minhash.similarity_groups(read_corpus(spark, data_dir), JACCARD_CONFIG)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank documents against each benchmark item to detect possible benchmark contamination."""
    index_df = materialize(ranking.build_index(read_corpus(spark, data_dir)))
    queries_df = read_corpus(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    ranked_df = ranking.rank_documents(index_df, queries_df, BENCHMARK_TOP_K)
    return ranked_df.withColumnRenamed("query_id", "item_id")
