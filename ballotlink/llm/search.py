"""Exact BM25 top-k search over a sharded inverted index.

Shards are built from the existing partitions; :func:`partition_by_similarity` can repartition the
documents first so that a query skips most shards. Scores use corpus-wide document frequencies and
mean document length, so they are comparable across shards and merging per-shard top k is exact.

Shards are searched in rounds of increasing size. A query's current k-th hit (score and id) is the
pruning threshold for the next round. Later shards therefore prune more, and even a shard of
duplicates returns only the few hits that change the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log1p,
    log2,
    octet_length,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from ballotlink.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    rebatch,
    run_offsets,
)
from ballotlink.llm.files import open_input_file
from ballotlink.llm.salting import salted_lookup, top_k_per_group
from ballotlink.llm.tasks import map_arrow_partitions, make_batched_udf, sanitize_text
from ballotlink.llm.wand import Shard, TopK
from ballotlink.operators.columns import create_literal_df
from ballotlink.operators.joins import left_join
from ballotlink.operators.quality import total
from ballotlink.sources.folders import materialize, release_materialized

SHARD_BYTES = 12 * 2**20
ROUND_GROWTH_FACTOR = 16

_SHARD_SCHEMA = (
    "lot double, doc_ids array<long>, lengths array<long>, n_documents long, n_words long, "
    "terms array<string>, sizes array<int>, documents binary, counts binary"
)
_HIT_SCHEMA = "query_id long, doc_id long, score double"
_QUERY_BLOCK_BYTES = 2**23
# A task reads the queries once per group of shards holding this many bytes of document indices.
_MAX_LOADED_BYTES = 2**25
# Document groups are hashed into this many buckets, which bounds the table of group sizes.
_NUM_GROUP_BUCKETS = 256
# Hash-based assignment makes partition sizes vary, so target slightly less than a full shard.
_SHARD_FILL_FACTOR = 0.9


class Bm25Params(NamedTuple):
    """BM25 parameters: term frequency saturation (``k1``) and length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase runs of letters, digits and combining marks."""
    words = TokenizedTexts.words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pN\pM]+")
    return words.refined(TokenizedTexts.of_lists(parts))


def _to_single_list(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_postings(docs: pa.RecordBatch) -> dict:
    # Sort by length so that similar-length documents share a block, keeping block-max bounds tight.
    docs = docs.take(
        pc.array_sort_indices(pc.binary_length(docs["text"]), order="descending")
    )
    terms = tokenize_terms(docs["text"])
    postings = terms.codes.astype(np.int64) << 32
    postings |= offsets_to_segment_ids(terms.offsets)
    postings.sort()
    occurrence_offsets = run_offsets(postings)
    postings = postings[occurrence_offsets[:-1]]
    list_offsets = run_offsets(postings >> 32)
    single_row_offsets = np.array([0, len(postings)])
    return {
        "doc_ids": _to_single_list(docs["doc_id"]),
        "lengths": _to_single_list(terms.sizes),
        "n_documents": [docs.num_rows],
        "n_words": [len(terms.codes)],
        "terms": _to_single_list(
            terms.distinct.take(postings[list_offsets[:-1]] >> 32)
        ),
        "sizes": _to_single_list(np.diff(list_offsets).astype(np.int32)),
        "documents": to_binary_array(postings.astype("<i4"), single_row_offsets),
        "counts": to_binary_array(
            np.diff(occurrence_offsets).astype("<i4"), single_row_offsets
        ),
    }


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    for shard_idx, docs in enumerate(rebatch(batches, "text", shard_bytes)):
        sampling_key = (
            xxh64_intdigest(f"{partition_id}/{shard_idx}".encode()) >> 11
        ) / 2**53
        yield {"lot": [sampling_key], **_build_postings(docs)}


def partition_by_similarity(
    docs: DataFrame, by: Sequence[str] = (), shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Repartition ``doc_id`` and ``text`` into shard-sized partitions by group and text length.

    ``by`` names columns that correlate with vocabulary, such as language. A shard of similar
    documents has fewer, denser posting lists, and its score upper bounds prune most unrelated
    queries immediately. Partitioning does not affect search results.
    """
    text_bytes = octet_length(sanitize_text("text")) + 1
    group_bucket = pmod(xxhash64(lit(0), *by), lit(_NUM_GROUP_BUCKETS))
    cell = shiftleft(group_bucket, 8) + floor(4 * log2(text_bytes))
    rows = docs.select("doc_id", "text", text_bytes.alias("size"), cell.alias("cell"))
    sizes = dict(sorted(rows.groupBy("cell").sum("size").collect()))
    starts = [0, *accumulate(sizes.values())]
    schema = StructType.fromDDL("cell long, n_bytes long, start long")
    cells_df = create_literal_df(
        docs.sparkSession, list(zip(sizes, sizes.values(), starts)), schema
    )
    byte_offset = col("start") + pmod(xxhash64("doc_id", "text"), "n_bytes")
    n_shards = 1 + int(starts[-1] / (_SHARD_FILL_FACTOR * shard_bytes))
    shard_id = (byte_offset / (starts[-1] + 1) * n_shards).cast("int")
    return (
        rows.join(cells_df, "cell")
        .repartitionById(n_shards, shard_id)
        .select("doc_id", "text")
    )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index of ``doc_id`` and ``text``, one row per shard.

    Materialize the index before searching it. Each shard covers about ``shard_bytes`` of text, and
    its ``lot``, a pseudorandom value in [0, 1), determines the round in which it is searched.

    Every row is indexed, including duplicates and rows with a null id. Texts that are null or have
    no terms count toward corpus statistics but never match. A text larger than ``shard_bytes`` is
    indexed in full as its own shard. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return map_arrow_partitions(
        texts, partial(_build_shards, shard_bytes=shard_bytes), _SHARD_SCHEMA
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms, _ = tokenize_terms(texts).counted()
    return pa.ListArray.from_arrays(terms.offsets, terms.distinct.take(terms.codes))


def _weight_query_terms(
    queries: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus, with their IDF weights."""
    terms = make_batched_udf(queries.sparkSession, _distinct_terms, "array<string>")(
        sanitize_text("text")
    )
    tokenized_df = queries.select(col("query_id").cast("long"), terms.alias("terms"))
    query_terms_df = materialize(
        tokenized_df.select("query_id", explode("terms").alias("term")).distinct()
    )
    doc_freq = F.sum("size")
    idf_df = (
        index.select(inline(arrays_zip("terms", "sizes")).alias("term", "size"))
        .groupBy("term")
        .agg(log1p((n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight"))
    )
    return (
        salted_lookup(query_terms_df, idf_df, ["term"], "query_id")
        .filter("weight IS NOT NULL")
        .groupBy("query_id")
        .agg(sort_array(collect_list(struct("term", "weight"))).alias("terms"))
    )


def _read_query_blocks(files: Sequence[str]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for uri in files:
        with open_input_file(uri) as file:
            for batch in pq.ParquetFile(file).iter_batches(256, use_threads=False):
                buffer.append(batch)
                if sum(batch.nbytes for batch in buffer) > _QUERY_BLOCK_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _init_top_k(block: pa.RecordBatch, sorted_ids: pa.Array, k: int) -> list[TopK]:
    """Create an empty top k per query, seeded with its k-th hit's score and ``sorted_ids`` rank."""
    last_ids = block["last_id"]
    n_smaller = (
        sorted_ids.drop_null().to_numpy().searchsorted(last_ids.fill_null(0).to_numpy())
    )
    id_ranks = pc.if_else(
        last_ids.is_valid(), n_smaller + sorted_ids.null_count, 0
    ).to_pylist()
    return [
        TopK(k, *kth_hit)
        for kth_hit in zip(block["last_score"].fill_null(0).to_pylist(), id_ranks)
    ]


def _load_shard(
    row: pa.RecordBatch,
    weights: np.ndarray,
    id_ranks: np.ndarray,
    mean_length: float,
    bm25: Bm25Params,
) -> Shard:
    """Load the posting lists with a positive weight and compute each posting's BM25 impact."""
    sizes = row["sizes"].flatten().to_numpy()
    is_queried = weights > 0
    posting_mask = is_queried.repeat(sizes)
    sizes = sizes[is_queried]
    doc_indices = np.frombuffer(row["documents"][0].as_buffer(), "<i4")[
        posting_mask
    ].astype(np.intp)
    term_freqs = np.frombuffer(row["counts"][0].as_buffer(), "<i4")[posting_mask]
    length_norms = bm25.k1 * (
        1 - bm25.b + bm25.b * row["lengths"].flatten().to_numpy() / mean_length
    )
    impacts = term_freqs * (bm25.k1 + 1) / (term_freqs + length_norms[doc_indices])
    return Shard(
        sizes, doc_indices, impacts * weights[is_queried].repeat(sizes), id_ranks
    )


def _get_query_terms(block: pa.RecordBatch) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the terms of a query block and the weight of each distinct term."""
    flat_terms, flat_weights = block["terms"].flatten().flatten()
    terms = TokenizedTexts.of(
        flat_terms, sizes_to_offsets(block["terms"].value_lengths().to_numpy())
    )
    weights = np.zeros(len(terms.distinct))
    weights[terms.codes] = flat_weights.to_numpy()
    return terms, weights


def _resolve_posting_lists(
    terms: TokenizedTexts, term_weights: np.ndarray, shard_terms: pa.Array
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Map query terms to a shard's posting lists.

    Return the weight of every list (0 if not queried) and, per query, the indices of its lists
    among the queried ones.
    """
    list_ids = pc.index_in(terms.distinct, shard_terms).fill_null(-1).to_numpy()
    in_shard = list_ids >= 0
    weights = np.zeros(len(shard_terms))
    weights[list_ids[in_shard]] = term_weights[in_shard]
    matched = in_shard.take(terms.codes).nonzero()[0]
    list_ids = sizes_to_offsets(weights > 0)[list_ids].take(terms.codes.take(matched))
    offsets = matched.searchsorted(terms.offsets)
    return weights, [list_ids[start:stop] for start, stop in pairwise(offsets.tolist())]


def _search_shard_group(
    rows: pa.RecordBatch,
    files: Sequence[str],
    k: int,
    mean_length: float,
    bm25: Bm25Params,
) -> Iterator[dict]:
    """Run each query block against a group of shards, carrying the top k from shard to shard."""
    ids = rows["doc_ids"].flatten()
    order = np.lexsort(
        (ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False))
    )
    sorted_ids = ids.take(order)
    shard_ends = rows["n_documents"].to_numpy().cumsum()
    id_ranks_by_shard = np.split(order.argsort(), shard_ends[:-1])
    for block in _read_query_blocks(files):
        top_ks, query_terms = _init_top_k(block, sorted_ids, k), _get_query_terms(block)
        for i, id_ranks in enumerate(id_ranks_by_shard):
            weights, lists_by_query = _resolve_posting_lists(
                *query_terms, rows["terms"][i].values
            )
            shard = _load_shard(rows[i : i + 1], weights, id_ranks, mean_length, bm25)
            shard.search_all(lists_by_query, top_ks)
        query_indices = np.arange(len(top_ks)).repeat(
            [len(top_k.places) for top_k in top_ks]
        )
        yield {
            "query_id": block["query_id"].take(query_indices),
            "doc_id": sorted_ids.take(
                np.concatenate([top_k.places for top_k in top_ks])
            ),
            "score": np.concatenate([top_k.scores for top_k in top_ks]),
        }


def _search_shards(batches: Iterator[pa.RecordBatch], **settings) -> Iterator[dict]:
    for rows in rebatch(batches, "documents", _MAX_LOADED_BYTES):
        yield from _search_shard_group(rows, **settings)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A query is the set of terms in the ``text`` of all rows sharing a ``query_id``, including null.
    Only documents with a positive score are hits, so a query without terms or an empty index
    returns none. Scores have six decimals, and ties are broken by ascending id, nulls first.

    Queries are neither broadcast nor replicated per shard. Each task streams them in blocks from
    shared storage, so their number and length are unlimited. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index_stats = index.agg(count("*"), total("n_documents"), total("n_words")).first()
    n_shards, n_documents, n_words = (max(value, 1) for value in index_stats)
    threshold_cols = {
        "last_score": lit(None).cast("double"),
        "last_id": lit(None).cast("long"),
    }
    query_df = materialize(
        _weight_query_terms(queries, index, n_documents).withColumns(threshold_cols)
    )
    search_fn = partial(
        _search_shards, k=k, mean_length=n_words / n_documents, bm25=bm25
    )
    top_hits = None
    lower_bound = 0.0
    upper_bound = ROUND_GROWTH_FACTOR / n_shards
    while True:
        round_shards = index.filter(
            (col("lot") >= lower_bound) & (col("lot") < upper_bound)
        )
        hits = map_arrow_partitions(
            round_shards, partial(search_fn, files=query_df.inputFiles()), _HIT_SCHEMA
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        top_hits = top_k_per_group(
            hits, "query_id", "doc_id", [desc("score"), "doc_id"], k
        )
        if upper_bound >= 1:
            return top_hits.select("query_id", "rank", "doc_id", "score")
        top_hits = materialize(top_hits)
        lower_bound = upper_bound
        upper_bound = upper_bound * ROUND_GROWTH_FACTOR
        kth_hits = top_hits.filter(col("rank") == k)
        kth_hits = kth_hits.selectExpr(
            "query_id", "score AS last_score", "doc_id AS last_id"
        )
        query_df, prev_query_df = (
            materialize(
                left_join(query_df.drop(*threshold_cols), kth_hits, ["query_id"])
            ),
            query_df,
        )
        release_materialized(prev_query_df)
