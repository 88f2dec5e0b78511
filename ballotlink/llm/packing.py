"""Pack documents into training sequences using Sum-of-Squares bin packing.

Let ``N(g)`` be the number of open sequences with ``g`` free tokens. Each chunk is assigned so as to
minimize the sum of all ``N(g) ** 2`` (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", JACM 2006). This keeps many gap sizes available, so later chunks find exact fits.
"""

from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ballotlink.errors import SchemaError
from ballotlink.llm.arrays import (
    ID,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    unpack_token_ids,
)
from ballotlink.llm.tasks import make_batched_udf, ship_library, sanitize_text
from ballotlink.llm.tokenizing import DocumentEncoder
from ballotlink.session import get_shuffle_partitions
from ballotlink.sources.folders import materialize

# Sequences with more than this fraction of unused capacity are repacked.
_SLACK_RATIO = 0.001


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack the lengths in input order and return the sequence index of each.

    Ties go to the smallest gap, and an open sequence is preferred over a new one.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    assignments, n_sequences = [], 0
    for length in lengths.tolist():
        # ``deltas[g]`` is the change in the sum of squares if a gap of ``g + length`` shrinks to ``g``.
        # The last entry opens a new sequence. Empty and full sequences are excluded from the sum.
        increases = 2 * gap_counts[: capacity + 1 - length] + 1
        increases[0] = 0
        deltas = np.where(
            gap_counts[length:] > 0, increases - 2 * gap_counts[length:] + 1, 2**62
        )
        deltas[-1] = increases[-1]
        new_gap = int(deltas.argmin())
        if new_gap + length == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[new_gap + length].pop()
            gap_counts[new_gap + length] -= 1
        gap_counts[new_gap] += 1
        sequences_by_gap[new_gap].append(sequence_id)
        assignments.append(sequence_id)
    return np.array(assignments, np.int64)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack the lengths in descending order and return the 0-based sequence index of each.

    Underfilled sequences are repacked until the number of sequences stops decreasing.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence_ids = np.zeros(len(lengths), np.int64)
    sequence_ids[order] = pack_sum_of_squares(lengths[order], capacity)
    while True:
        is_underfilled = np.bincount(sequence_ids, lengths) < capacity * (
            1 - _SLACK_RATIO
        )
        repack_indices = order[is_underfilled[sequence_ids[order]]]
        repacked_ids = pack_sum_of_squares(lengths[repack_indices], capacity)
        if len(np.unique(repacked_ids)) >= is_underfilled.sum():
            return sequence_ids
        sequence_ids[repack_indices] = len(is_underfilled) + repacked_ids
        sequence_ids = np.unique(sequence_ids, return_inverse=True)[1]


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by("row")
    lengths = shard["length"].to_numpy()
    sequence_ids = pack_lengths(lengths, capacity)
    order = np.argsort(sequence_ids, kind="stable")
    sequence_ids = sequence_ids[order]
    shard_offsets = sizes_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "row": shard["row"].take(order),
            "sequence_id": shard["shard"][0].as_py() << 32 | sequence_ids,
            "offset": shard_offsets
            - shard_offsets[sequence_ids.searchsorted(sequence_ids)],
        }
    )


def _chunk_texts(texts: pa.Array, encoder: DocumentEncoder, capacity: int) -> pa.Array:
    token_ids, offsets = unpack_token_ids(encoder(texts))
    n_chunks = -(-np.diff(offsets) // capacity)
    starts = offsets[:-1].repeat(n_chunks) + capacity * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    chunks = to_binary_array(token_ids, np.append(starts, len(token_ids)))
    return pa.ListArray.from_arrays(sizes_to_offsets(n_chunks), chunks)


def chunk_documents(
    docs_df: DataFrame, tokenizer_path: str | Path, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one single-token chunk.
    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Null ids
    and duplicate rows are processed like any other document, and extra columns are ignored.
    """
    chunk_fn = partial(
        _chunk_texts, encoder=DocumentEncoder(tokenizer_path, eos_id), capacity=capacity
    )
    chunks = make_batched_udf(docs_df.sparkSession, chunk_fn, "array<binary>")(
        sanitize_text("text")
    )
    return (
        docs_df.select("doc_id", chunks.alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"octet_length(ids) div {ID.itemsize} AS length",
            "ids",
        )
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Pack chunks contiguously by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Rows are distributed evenly into shards of about ``shard_pieces`` rows, regardless of their
    values, and each shard is packed by one task. Every row is assigned, including duplicates, and
    the result is deterministic for the same input files. Raises ``SchemaError`` if a length is
    null, not positive or greater than ``capacity``. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, and an empty input gives an empty result.
    """
    ship_library(chunks_df.sparkSession)
    indexed_df = materialize(
        chunks_df.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"),
            col("length").cast("long"),
            struct("*").alias("piece"),
        )
    )
    has_valid_length = col("length").between(1, capacity)
    n_chunks, n_valid = indexed_df.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_chunks:
        raise SchemaError(
            f"{n_chunks - n_valid} pieces have no length from 1 to {capacity}"
        )
    shard_id = pmod(xxhash64("row"), max(1, -(-n_chunks // shard_pieces)))
    assignments_df = (
        indexed_df.select("row", "length", shard_id.alias("shard"))
        # An explicit partition count prevents AQE coalescing: rows are tiny but expensive to pack.
        .repartition(get_shuffle_partitions(chunks_df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            "row long, sequence_id long, offset long",
        )
    )
    return indexed_df.join(assignments_df, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with ``doc_ids`` and ``lengths`` in chunk order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
