"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Hamming distance satisfies the triangle inequality: if the distances from two fingerprints to a
reference fingerprint (a pivot) differ by more than ``d``, the two differ in more than ``d`` bits.
A table of distances to many pivots therefore prunes nearly all pairs; only the rest are verified.

Each table must fit in a single task. Fingerprints within ``d`` bits agree on at least one of
``d + 1`` disjoint bit sets, so they are bucketed by those sets. Oversized buckets are split again
on their remaining bits. Buckets are never truncated, so no match is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ballotlink.llm.salting import salted_lookup, with_group_aggregate
from ballotlink.llm.tasks import map_arrow_partitions, make_batched_udf, sanitize_text
from ballotlink.operators.columns import union_by_name
from ballotlink.operators.graph import connected_components
from ballotlink.operators.quality import counted
from ballotlink.sources.folders import materialize

SHINGLE_SEED = 42
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64)

_SHINGLES_PER_BATCH = 2**16


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = [
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))


def simhash_column(
    spark: SparkSession, text: str | Column, shingle_words: int = 3
) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_batched_udf(spark, fingerprint_fn, "long")(sanitize_text(text))


def find_near_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x n array of index pairs that share a bucket and are within ``max_distance``."""
    pivot_dists = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], buckets))
    pivot_dists = pivot_dists[order]
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    pairs = [np.zeros((2, 0), np.intp)]
    active = np.arange(len(fingerprints))
    # Buckets are sorted by distance to the first pivot, so a row's scan ends once that bound fails.
    for lag in count(1):
        active = active[active + lag < len(fingerprints)]
        in_range = pivot_dists[active + lag, 0] - pivot_dists[active, 0] <= max_distance
        active = active[in_range & (buckets[active + lag] == buckets[active])]
        if not len(active):
            return order[np.concatenate(pairs, axis=1)]
        candidates = active[
            abs(pivot_dists[active] - pivot_dists[active + lag]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + lag]
        )
        pairs.append(candidates[distances <= max_distance] + [[0], [lag]])


def _find_component_roots(n_nodes: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by bucket so that no bucket spans two batches."""
    buffer = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = int(buckets.searchsorted(buckets[-1]))
        yield rows[:last_bucket_start]
        buffer = [rows[last_bucket_start:]]
    yield from buffer


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    for rows in _rebatch_by_bucket(batches):
        fingerprints = rows["fingerprint"].to_numpy()
        pairs = find_near_pairs(
            rows["bucket"].to_numpy(), fingerprints.view(np.uint64), max_distance
        )
        roots = fingerprints[_find_component_roots(len(fingerprints), pairs)]
        yield {
            "one": fingerprints[fingerprints != roots],
            "other": roots[fingerprints != roots],
        }


def _split_buckets(entries: DataFrame, n_parts: int) -> DataFrame:
    """Explode each entry into ``n_parts`` rows, each adding a disjoint set of bits to its mask."""
    free_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    masks = f"""transform(sequence(0, {n_parts - 1}), part -> aggregate(
        filter(free, (bit, position) -> position % {n_parts} = part),
        mask, (fixed, bit) -> fixed | shiftleft(1L, bit)))"""
    return (
        entries.selectExpr(
            "fingerprint", "mask", f"explode(array({free_bits})) AS free"
        )
        .selectExpr("fingerprint", f"explode({masks}) AS mask")
        .selectExpr("*", "xxhash64(mask, fingerprint & mask) AS bucket")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would, but
    each bucket yields fewer edges than it has fingerprints. Buckets larger than ``bucket_size`` are
    split again; this affects performance only, never the components.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be from 0 to 15 bits")
    # A bucket above this size has more than max_distance free bits, so splitting it makes progress.
    is_oversized = col("size") > max(bucket_size, 2**max_distance)
    entries = fingerprints.selectExpr("fingerprint", "0L AS mask").distinct()
    final_dfs = []
    while True:
        bucketed_df = _split_buckets(entries, max_distance + 1)
        sized_df = with_group_aggregate(
            bucketed_df, "bucket", "fingerprint", "size", F.sum, lit(1)
        )
        sized_df, counts = counted(sized_df, {"crowded": is_oversized})
        sized_df = materialize(sized_df)
        final_dfs.append(sized_df.filter(~is_oversized).select("bucket", "fingerprint"))
        if not counts.get["crowded"]:
            break
        entries = sized_df.filter(is_oversized)
    buckets = (
        union_by_name(*final_dfs).repartition("bucket").sortWithinPartitions("bucket")
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return map_arrow_partitions(buckets, find_edges, "one long, other long")


def _assign_groups(
    docs: DataFrame, row_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``row``, ``fingerprint`` and ``group``, the smallest fingerprint in the component."""
    fingerprint = simhash_column(docs.sparkSession, "text", shingle_words)
    fingerprints = materialize(
        docs.select(row_key.alias("row"), fingerprint.alias("fingerprint"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance), "one", "other"
    )
    grouped_df = salted_lookup(
        fingerprints, components.toDF("fingerprint", "group"), ["fingerprint"], "row"
    )
    return grouped_df.withColumn("group", coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in that component are null. Null and blank texts have fingerprint 0 and are matched like any
    other text. Duplicate rows are preserved, and texts are never truncated. Other columns are
    ignored, and empty input gives an empty result.
    """
    grouped_df = materialize(
        _assign_groups(docs, col("doc_id"), shingle_words, max_distance)
    )
    labelled_df = with_group_aggregate(
        grouped_df, "group", "row", "component_id", F.min, "row"
    )
    return labelled_df.select(col("row").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Exact duplicates collapse to one row.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )
    groups = _assign_groups(docs, row_key, shingle_words, max_distance).groupBy("group")
    representatives = groups.agg(F.min("row").alias("row"))
    # Match the key types exactly so that the window and inner join share one shuffle of the texts.
    row_key = row_key.cast(representatives.schema["row"].dataType)
    return (
        docs.select(row_key.alias("row"), struct("*").alias("document"))
        .withColumn("copy", row_number().over(Window.partitionBy("row").orderBy("row")))
        .filter("copy = 1")
        .join(representatives, "row")
        .select("document.*")
    )
