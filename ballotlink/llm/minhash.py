"""Near-duplicate grouping by Jaccard similarity: sketching, LSH banding and exact verification.

1. Each text is sketched without a shuffle, and exact duplicates are collapsed into one node.
2. Nodes whose sketches match on a band share a bucket. Similar nodes share many buckets, so each
   node can skip its largest ones, which typically come from passages common to many documents.
3. Each bucket is assigned whole to its most central member, whose buckets together form a cluster.
   Clusters overlap, but do not grow transitively along revision chains or across bridge nodes.
4. Each text is shuffled once to each of its few clusters, where a task compares full shingle sets
   and emits only the edges that merge groups. A large cluster is split into slices, with its centre
   replicated to each. Only the texts still disconnected from the centre after this pass are then
   compared against every slice.

Buckets and clusters are never truncated, and every edge is verified on the exact shingle sets.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from ballotlink.llm.arrays import SLICE_BYTES, sizes_to_offsets, run_offsets
from ballotlink.llm.salting import salted_lookup, with_group_aggregate
from ballotlink.llm.sketches import (
    band_keys,
    hashed_shingle_sets,
    shingle_sets,
    find_similar_components,
    compute_sketches,
)
from ballotlink.llm.tasks import (
    map_arrow_partitions,
    make_batched_udf,
    to_struct_array,
    sanitize_text,
)
from ballotlink.operators.columns import require_columns
from ballotlink.operators.graph import connected_components
from ballotlink.operators.joins import join, left_join
from ballotlink.operators.sifting import split_by_bloom_filter
from ballotlink.session import get_shuffle_partitions
from ballotlink.sources.folders import materialize, materialize_all

CLUSTER_SLICE_BYTES = 2**22
# Added to each text's byte size when sizing slices, which caps a slice at a few thousand texts.
_TEXT_OVERHEAD = 1024


class MinHashConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with a similarity of exactly ``percent`` has a false negative rate of at most about
    ``miss_rate``. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 64
    band_bins: int = 4
    miss_rate: float = 1e-6

    def spare_bands(self) -> int:
        """Return how many buckets a node can skip, since a matching pair shares more than that."""
        if (
            min(self.shingle_words, self.n_bands, self.band_bins) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100"
            )
        p_match = (self.percent / 100) ** self.band_bins
        n = self.n_bands
        binomial_cdf = accumulate(
            comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n)
        )
        n_spare = sum(probability <= self.miss_rate for probability in binomial_cdf) - 1
        if n_spare < 0:
            raise ValueError(
                f"{self} would miss too many pairs; use more or shorter bands"
            )
        return n_spare


def _sketch_texts(texts: pa.Array, similarity: MinHashConfig) -> pa.Array:
    hashes, offsets = hashed_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    n_bins = similarity.n_bands * similarity.band_bins
    keys = [np.zeros((0, similarity.n_bands), np.uint64)]
    unique_offsets = np.unique(offsets)
    # Sketch a few hundred texts at a time so that their bins fit in the CPU cache.
    for start in range(0, len(unique_offsets) - 1, 256):
        chunk_offsets = unique_offsets[start : start + 257]
        sketches = compute_sketches(
            hashes[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
            n_bins,
        )
        keys.append(band_keys(sketches, similarity.n_bands))
    buckets = np.concatenate(keys).ravel().view(np.int64)
    bucket_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes > 0) * similarity.n_bands, buckets
    )
    return to_struct_array(n_shingles=sizes, buckets=bucket_lists)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return texts.withColumn("digest", unhex(sha2("text", 256)))


def _sketch_documents(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's unique id, the join keys for its text, its sizes and its ``buckets``."""
    sketch_fn = partial(_sketch_texts, similarity=similarity)
    sketch_udf = make_batched_udf(
        docs.sparkSession, sketch_fn, "struct<n_shingles: long, buckets: array<long>>"
    )
    sketched = _prepare_texts(docs).select(
        "doc_id",
        "digest",
        (octet_length("text").cast("long") + _TEXT_OVERHEAD).alias("weight"),
        sketch_udf("text").alias("sketch"),
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        sketched.select(row_id, "doc_id", "digest", "weight", "sketch.*")
    )


def _candidates(nodes: DataFrame, spare_bands: int) -> DataFrame:
    """Return the nodes with enough shared buckets to have a match, each with its smallest buckets.

    All nodes sort buckets in the same order, so two that share more than ``spare_bands`` both keep
    their first shared bucket. ``centrality`` is highest for the text the others were derived from.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    return (
        join(node_buckets, shared_buckets, ["bucket"])
        .repartition("node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "bucket")))["bucket"].alias(
                "buckets"
            ),
            F.sum("count").alias("centrality"),
        )
        .filter(size("buckets") > spare_bands)
        .withColumn("buckets", F.slice("buckets", 1, size("buckets") - spare_bands))
    )


def _relabel_groups(nodes: DataFrame, names: DataFrame) -> DataFrame:
    """Relabel ``group`` using the (old, new) mapping in ``names``, leaving unmapped groups as is."""
    joined = left_join(nodes, names.toDF("group", "new_name"), ["group"])
    return joined.withColumn("group", coalesce("new_name", "group")).drop("new_name")


def _centrality_sort_key() -> Column:
    return struct("centrality", "node")


def _cluster_candidates(candidates: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``cluster``. All nodes in a bucket share a cluster."""
    node_cols = "node", "weight", "centrality"
    node_buckets = candidates.select(*node_cols, explode("buckets").alias("bucket"))
    with_leader = with_group_aggregate(
        node_buckets, "bucket", "node", "leader", F.max, _centrality_sort_key()
    )
    return with_leader.select(
        *node_cols, col("leader.node").alias("cluster")
    ).distinct()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into batches of a few megabytes, without splitting a tile."""
    buffer, buffered_bytes, last_tile = [], 0, None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        for start, stop in pairwise(run_offsets(tiles).tolist()):
            if buffered_bytes > SLICE_BYTES and tiles[start] != last_tile:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:stop])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            last_tile = tiles[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[dict]:
    for batch in _rebatch_by_tile(batches):
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        groups = batch["group"].to_numpy()
        sizes = shingles.sizes
        roots = groups.copy()
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
            codes = shingles.codes[shingles.offsets[start] : shingles.offsets[stop]]
            tile_rows = slice(start, stop)
            roots[tile_rows] = find_similar_components(
                codes, sizes[tile_rows], groups[tile_rows], similarity.percent
            )
        yield {"one": groups[groups != roots], "other": roots[groups != roots]}


def _verified(placed: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return edges connecting the groups of similar texts with the same ``cluster`` and ``place``."""
    # A hash collision is harmless: it only produces a larger tile.
    tiles = placed.select(xxhash64("cluster", "place").alias("tile"), "group", "text")
    # An explicit count stops Spark from coalescing these small but compute-heavy partitions.
    n_partitions = get_shuffle_partitions(placed.sparkSession)
    partitioned = tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    verify_fn = partial(_verify_tiles, similarity=similarity)
    return map_arrow_partitions(partitioned, verify_fn, "one long, other long")


def _assign_slices(members: DataFrame, n_slices: Column) -> DataFrame:
    """Drop singleton clusters and add ``centre``, ``n_slices`` and ``slice`` to each member."""
    centre = when(count("*") > 1, F.max(_centrality_sort_key())["node"])
    clusters = members.groupBy("cluster").agg(
        n_slices.alias("n_slices"), centre.alias("centre")
    )
    sliced = salted_lookup(members, clusters, ["cluster"], "node").filter(
        "centre IS NOT NULL"
    )
    return sliced.withColumn("slice", pmod(xxhash64("node"), "n_slices"))


def _replicate_centres(sliced: DataFrame, texts: DataFrame) -> DataFrame:
    """Set each text's ``place`` to its slice, and replicate each centre to all its cluster's slices."""
    place_col = expr(
        "explode(if(node = centre, sequence(0L, n_slices - 1), array(slice)))"
    )
    return sliced.join(texts, "node").withColumn("place", place_col)


def _replicate_for_unmatched(
    large_clusters: DataFrame, texts: DataFrame, n_slices: Column
) -> DataFrame:
    """Replicate texts so each unmatched node shares a ``place`` with every member of its cluster."""
    unmatched_slice_counts = (
        large_clusters.filter("is_stray")
        .groupBy("cluster")
        .agg(n_slices.alias("n_strays"))
    )
    large_clusters = salted_lookup(
        large_clusters, unmatched_slice_counts, ["cluster"], "node"
    ).filter("n_strays > 0")
    # Each place pairs one slice of the unmatched nodes with one slice of the whole cluster.
    member_places = (
        "transform(sequence(0L, n_strays - 1), stray -> stray * n_slices + slice)"
    )
    first_place = "pmod(xxhash64(node, cluster), n_strays) * n_slices"
    unmatched_places = (
        f"if(is_stray, sequence({first_place}, {first_place} + n_slices - 1), array())"
    )
    place_col = expr(f"explode(array_union({member_places}, {unmatched_places}))")
    return large_clusters.join(texts, "node").withColumn("place", place_col)


def _iter_group_mappings(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig, slice_bytes: int
) -> Iterator[DataFrame]:
    """Yield :func:`_relabel_groups` mappings that, applied in order, give each component one label."""

    def find_components(placed: DataFrame) -> DataFrame:
        return connected_components(_verified(placed, similarity), "one", "other")

    n_slices = ceil(F.sum("weight") / slice_bytes)
    sliced = materialize(_assign_slices(members, n_slices)).withColumn(
        "group", col("node")
    )
    group_mapping = find_components(_replicate_centres(sliced, texts))
    yield group_mapping

    large_clusters = _relabel_groups(sliced.filter("n_slices > 1"), group_mapping)
    centre_groups = large_clusters.filter("node = centre").selectExpr(
        "cluster", "group AS home"
    )
    large_clusters = salted_lookup(large_clusters, centre_groups, ["cluster"], "node")
    large_clusters = materialize(
        large_clusters.selectExpr("*", "group != home AS is_stray")
    )
    if not large_clusters.filter("is_stray").isEmpty():
        yield find_components(_replicate_for_unmatched(large_clusters, texts, n_slices))


def similarity_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    slice_bytes: int = CLUSTER_SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each text is represented by
    the set of distinct shingles over its full length; a text shorter than a shingle counts as one.
    Two texts match if their Jaccard similarity is at least ``percent`` (inclusive). A component is
    identified by its minimum id, and the rows with that id are kept. ``slice_bytes`` affects
    performance only, never the result.

    A null or blank text has an empty set and matches nothing. Duplicate input rows are preserved
    in the output. ``component_id`` is null only if every id in the component is null. Extra
    columns are ignored, and empty input produces an empty result. ``docs`` is scanned twice, so
    it should be read from storage.
    """
    spare_bands = similarity.spare_bands()
    require_columns(docs, ("doc_id", "text"), "the corpus")
    sketched = _sketch_documents(docs, similarity)
    rows = with_group_aggregate(
        sketched.drop("buckets"), "digest", "row", "node", F.min, "row"
    )
    rows = materialize(rows.withColumn("node", expr("if(n_shingles = 0, row, node)")))
    nodes = rows.filter("row = node").select("node", "doc_id", "digest", "weight")
    banded = sketched.selectExpr("row AS node", "buckets").join(nodes, "node", "semi")

    candidates = materialize(_candidates(banded, spare_bands).join(nodes, "node"))
    candidate_keys = candidates.select("node", "doc_id", "digest")
    texts = _prepare_texts(
        split_by_bloom_filter(
            docs.select("doc_id", "text"), candidate_keys, ["doc_id"]
        ).doubtful
    )
    texts = join(texts, candidate_keys, ["doc_id", "digest"]).select("node", "text")
    members, texts = materialize_all(
        _cluster_candidates(candidates), texts.dropDuplicates(["node"])
    )
    singleton_groups = candidates.selectExpr("node", "node AS group")
    groups = reduce(
        _relabel_groups,
        _iter_group_mappings(members, texts, similarity, slice_bytes),
        singleton_groups,
    )

    grouped = salted_lookup(rows.drop("digest", "weight"), groups, ["node"], "row")
    grouped = materialize(grouped.withColumn("group", coalesce("group", "node")))
    with_component_id = with_group_aggregate(
        grouped, "group", "row", "component_id", F.min, "doc_id"
    )
    kept_col = expr("doc_id <=> component_id AS kept")
    return with_component_id.select("doc_id", "n_shingles", "component_id", kept_col)
