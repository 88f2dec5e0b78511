"""Ranked lexical search: exact integer BM25 over a sharded, compressed inverted index.

Shards are built within the input partitions, so indexing needs no shuffle. Term weights and length
norms use corpus-wide statistics, which makes scores comparable across shards. Each task keeps one
top-k heap per query across all its shards, and the heaps are then merged hierarchically. Integer
arithmetic makes every sum, bound and tie exact, regardless of the order in which terms are added.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    floor,
    inline,
    log,
    pmod,
    xxhash64,
)

from ballotlink.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    rebatch,
    run_offsets,
    translate_bytes,
)
from ballotlink.llm.files import open_input_file
from ballotlink.llm.maxscore import TopKHeap, PostingBlocks, MaxScoreSearcher
from ballotlink.llm.salting import salted_lookup, top_k_per_group
from ballotlink.llm.tasks import map_arrow_partitions, sanitize_text
from ballotlink.operators.columns import require_columns, union_by_name
from ballotlink.operators.joins import semi_join
from ballotlink.operators.quality import total
from ballotlink.sources.folders import materialize

SHARD_BYTES = 2**23
# Target number of distinct (query, term) pairs handled in one pass over the index.
TERMS_PER_PASS = 2**20

_ASCII_DELIMITERS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _ASCII_DELIMITERS,
    string.ascii_lowercase.encode() + b" " * len(_ASCII_DELIMITERS),
)
# Within tasks, a null id is represented by the minimum long value.
_NULL_ID_SENTINEL = -(2**63)
_BLOCK_METADATA_FIELDS = PostingBlocks._fields[:-1]
_SHARD_SCHEMA = (
    "n_documents long, n_terms long, doc_ids binary, lengths binary, terms array<string>, "
    "sizes array<int>, blocks binary, postings binary"
)
_HIT_SCHEMA = "query_id long, doc_id long, score long"


class Bm25Params(NamedTuple):
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in hundredths."""

    k1: int = 12
    b: int = 25


class _CorpusStats(NamedTuple):
    n_documents: int
    n_terms: int
    saturation: Bm25Params

    def dampings(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's BM25 length norm.

        This is the term frequency, in thousandths, at which a term contributes half its weight.
        """
        k1, b = self.saturation
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        # Use Python integers, since the product may overflow 64 bits.
        scaled_lengths = [
            b * length * self.n_documents // self.n_terms
            for length in unique_lengths.tolist()
        ]
        return k1 * (100 - b + np.array(scaled_lengths, np.int64))[inverse]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.words(translate_bytes(texts, _NORMALIZATION_TABLE))


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[dict]:
    for batch in rebatch(batches, "text", shard_bytes):
        terms = _tokenize(batch["text"])
        doc_ids = batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        if not len(terms.codes):
            continue
        # Sort by length so that the first document in each block has the smallest length norm.
        order = np.lexsort((doc_ids, terms.sizes))
        keys = terms.codes.astype(np.int64) << 32
        keys |= order.argsort().repeat(terms.sizes)
        keys.sort()
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        term_offsets = run_offsets(keys >> 32)
        doc_freqs = np.diff(term_offsets)
        term_freqs = np.diff(key_offsets).astype(np.int32)
        *block_metadata, postings = PostingBlocks.of(
            doc_freqs, keys.astype(np.int32), term_freqs
        )
        to_list_array = partial(pa.ListArray.from_arrays, [0, len(doc_freqs)])
        yield {
            "n_documents": [np.count_nonzero(terms.sizes)],
            "n_terms": [len(terms.codes)],
            "doc_ids": [doc_ids[order].astype("<i8").tobytes()],
            "lengths": [terms.sizes[order].astype("<i8").tobytes()],
            "terms": to_list_array(terms.distinct.take(keys[term_offsets[:-1]] >> 32)),
            "sizes": to_list_array(doc_freqs.astype(np.int32)),
            "blocks": [np.array(block_metadata, "<i4").tobytes()],
            "postings": [postings.tobytes()],
        }


def build_index(docs_df: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build a compressed inverted index from ``doc_id`` and ``text``, with one row per shard.

    Materialize the index before searching it.

    A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    Every term of every row is indexed, including duplicate rows, rows with a null id and texts
    longer than ``shard_bytes``. Texts that are null or have no terms do not count as documents, and
    an empty input yields no shards. Other columns are ignored. Shards are independent of each
    other, so more documents can be indexed by appending rows.
    """
    require_columns(docs_df, ("doc_id", "text"), "the corpus")
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return map_arrow_partitions(
        texts_df, partial(_build_shards, shard_bytes=shard_bytes), _SHARD_SCHEMA
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in rebatch(batches, "text", SHARD_BYTES):
        terms, term_freqs = _tokenize(batch["text"]).counted()
        query_ids = batch["query_id"].take(
            np.arange(batch.num_rows).repeat(terms.sizes)
        )
        yield {
            "query_id": query_ids,
            "term": terms.distinct.take(terms.codes),
            "repeats": term_freqs,
        }


def _weight_query_terms(
    queries_df: DataFrame, index_df: DataFrame, n_documents: int
) -> DataFrame:
    """Return ``query_id``, ``term`` and ``weight`` (query TF times IDF) for terms with IDF > 0."""
    texts_df = queries_df.select(
        col("query_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    counts_df = map_arrow_partitions(
        texts_df, _count_terms, "query_id long, term string, repeats long"
    )
    query_terms_df = materialize(
        counts_df.groupBy("query_id", "term").agg(F.sum("repeats").alias("repeats"))
    )
    index_terms_df = index_df.select(
        inline(arrays_zip("terms", "sizes")).alias("term", "size")
    )
    idf = floor(1000 * log((2 * n_documents + 2) / (2 * F.sum("size") + 1)))
    idf_df = (
        semi_join(index_terms_df, query_terms_df, ["term"])
        .groupBy("term")
        .agg(idf.alias("rarity"))
    )
    weighted_df = salted_lookup(query_terms_df, idf_df, ["term"], "query_id").filter(
        "rarity > 0"
    )
    return weighted_df.selectExpr("query_id", "term", "repeats * rarity AS weight")


def _open_shard(shard: pa.RecordBatch, corpus: _CorpusStats) -> MaxScoreSearcher:
    def read_array(column: str, dtype: str) -> np.ndarray:
        return np.frombuffer(shard[column][0].as_buffer(), dtype)

    def compute_impact(term_freqs: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        return (
            10**9
            * term_freqs
            // np.maximum(1000 * term_freqs + length_norms[doc_indices], 1)
        )

    length_norms = corpus.dampings(read_array("lengths", "<i8"))
    block_metadata = read_array("blocks", "<i4").reshape(
        len(_BLOCK_METADATA_FIELDS), -1
    )
    blocks = PostingBlocks(*block_metadata, read_array("postings", "u1"))
    return MaxScoreSearcher(blocks, read_array("doc_ids", "<i8"), compute_impact)


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries_uri: str, k: int, corpus: _CorpusStats
) -> Iterator[dict]:
    with open_input_file(queries_uri) as file:
        query_terms = pq.ParquetFile(file).read(use_threads=False).sort_by("query_id")
    query_offsets = run_offsets(
        query_terms["query_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    )
    weights = query_terms["weight"].to_numpy()
    heaps = [TopKHeap(k) for _ in query_offsets[1:]]
    if not heaps:
        return
    for shard in (batch[i : i + 1] for batch in batches for i in range(batch.num_rows)):
        searcher = _open_shard(shard, corpus)
        term_ids = (
            pc.index_in(query_terms["term"], shard["terms"].flatten())
            .fill_null(-1)
            .to_numpy()
        )
        matched_rows = np.flatnonzero(term_ids >= 0)
        for heap, (start, stop) in zip(
            heaps, pairwise(sizes_to_offsets(term_ids >= 0)[query_offsets].tolist())
        ):
            query_rows = matched_rows[start:stop]
            searcher.search(
                term_ids[query_rows].astype(np.int64), weights[query_rows], heap
            )
    doc_ids = np.concatenate([heap.ids for heap in heaps])
    hit_query_rows = query_offsets[:-1].repeat([len(heap.ids) for heap in heaps])
    yield {
        "query_id": query_terms["query_id"].combine_chunks().take(hit_query_rows),
        "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL),
        "score": np.concatenate([heap.scores for heap in heaps]),
    }


def rank_documents(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    bm25_params: Bm25Params = Bm25Params(),
    pass_terms: int = TERMS_PER_PASS,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has IDF
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms with term frequency ``tf``
    scores that IDF times ``10**9 * tf // (1000 * tf + k1 * (100 - b + b * n * N // L))`` for each
    occurrence of the term in the query.

    Queries are keyed by ``query_id``, which may be null. Duplicate rows count once, and different
    texts with the same id are merged into one query. Only positive scores are returned, so a null
    text, a text with no terms, an empty index or an empty query table yields no rows. Ties are
    broken by ascending ``doc_id``, nulls first. Other columns are ignored. There is no limit on the
    number or length of queries: they are hash-partitioned into files of about ``pass_terms`` terms,
    and each task reads one such file, once.
    """
    if k < 1 or bm25_params.k1 < 0 or not 0 <= bm25_params.b <= 100:
        raise ValueError("k must be at least 1, k1 at least 0, and b from 0 to 100")
    require_columns(queries_df, ("query_id", "text"), "the queries")
    corpus = _CorpusStats(
        *index_df.agg(total("n_documents"), total("n_terms")).first(), bm25_params
    )
    query_terms_df = materialize(
        _weight_query_terms(queries_df, index_df, corpus.n_documents)
    )
    n_passes = 1 + query_terms_df.count() // pass_terms
    hit_dfs = []
    for pass_index in range(n_passes):
        pass_terms_df = query_terms_df.filter(
            pmod(xxhash64("query_id"), n_passes) == pass_index
        )
        (uri,) = materialize(pass_terms_df.repartition(1)).inputFiles()
        search_fn = partial(_search_shards, queries_uri=uri, k=k, corpus=corpus)
        hit_dfs.append(
            map_arrow_partitions(index_df.drop("sizes"), search_fn, _HIT_SCHEMA)
        )
    top_k_df = top_k_per_group(
        union_by_name(*hit_dfs), "query_id", "doc_id", [desc("score"), "doc_id"], k
    )
    return top_k_df.select("query_id", "rank", "doc_id", "score")
