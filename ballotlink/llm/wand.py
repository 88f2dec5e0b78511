"""Top-k retrieval over one shard of an inverted index using block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011. Each of a
query's posting lists has a cursor, and the search repeats three steps:

1. Sort the cursors by document. The pivot is the first position where their lists' upper bounds
   sum to the threshold. No earlier document can enter the top k, so lagging cursors skip to it.
2. Compute a tighter bound from the block maxima at the pivot. If it is below the threshold, every
   list skips its block without reading it.
3. Otherwise, read the blocks of the strong (high-scoring) lists. Probe the weak lists only for
   documents that can still reach the threshold given their block maxima, then raise the threshold
   using the full scores.

All lists are split at the same document boundaries into zones (Dimopoulos et al., "Optimizing Top-k
Document Retrieval Strategies for Block-Max Indexes", WSDM 2013), so a rare term raises the bound
only near its postings. Steps 2 and 3 are vectorized over a range of zones starting at the pivot.

Summing the maxima of many long lists greatly overestimates any single document's score. When
queries share long lists, each query therefore merges the ones it uses into a single list, whose
block maxima are taken over the summed scores. One matrix multiplication does this for a batch of
queries, and the tighter bounds let the search skip most of the remaining blocks.
"""

from collections.abc import Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

from ballotlink.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

# Each block records which documents of its zone it contains in a 64-bit mask.
ZONE_DOCUMENTS = 64
# Scores are rounded before ranking so that identical documents tie regardless of summation order.
SCORE_DECIMALS = 6

_ROUNDING_TOLERANCE = 10.0**-SCORE_DECIMALS
# With no initial threshold, zone ranges start small and double, so early hits prune larger ranges.
_OPENING_ZONES, _RUN_ZONES = 8, 128
# In an average zone, the maxima of a query's weak lists sum to this fraction of the gap between
# the merged list's bound and the threshold.
_WEAK_SHARE = 0.4
_BITS = 1 << np.arange(ZONE_DOCUMENTS, dtype="<u8")
# A list is worth merging once it contributes to this fraction of all (query, document) pairs.
_MERGED_SHARE = 1 / 200
# Maximum number of cells in the matrix of lists to merge, and in the merged lists held at once.
_MERGED_CELLS = 2**22


class _MergedPostings(NamedTuple):
    """Several of a query's posting lists merged, with score upper bounds per document and per zone.

    ``gains`` holds the exact score contributions, one row per document, and ``asked`` flags the
    columns that belong to the query.
    """

    bounds: np.ndarray
    maxima: np.ndarray
    gains: np.ndarray
    asked: np.ndarray


class TopK:
    """A query's top ``k`` hits so far, ordered by descending ``scores``, then ascending ``places``.

    A hit must outrank the initial ``score`` and ``place``, e.g. the k-th hit from other shards.
    """

    def __init__(self, k: int, score: float = 0.0, place: int = 0):
        self._k = k
        self._score = score
        self._place = place
        self.scores = np.zeros(0)
        self.places = np.zeros(0, np.int64)

    @property
    def threshold(self) -> float:
        """The value an upper bound must exceed for its document to qualify or tie after rounding."""
        return max(self._score - _ROUNDING_TOLERANCE, 0.0)

    def offer(self, scores: np.ndarray, places: np.ndarray) -> None:
        """Insert the fully scored documents that outrank the current cutoff, keeping the top k."""
        scores = scores.round(SCORE_DECIMALS)
        qualifies = (scores > self._score) | (
            (scores == self._score) & (places < self._place)
        )
        scores = np.append(self.scores, scores[qualifies])
        places = np.append(self.places, places[qualifies])
        top_indices = np.lexsort((places, -scores))[: self._k]
        self.scores, self.places = scores[top_indices], places[top_indices]
        if len(top_indices) == self._k:
            self._score, self._place = self.scores[-1], self.places[-1]


class Shard:
    """Posting lists over the documents ``0 .. len(places) - 1``, with a maximum score per block.

    The lists are concatenated in ``documents`` and ``gains``, and must be non-empty. A document's
    score is the sum of its positive gains across a query's lists, and its entry in ``places``
    identifies it in the results. ``n_bounded`` counts the block maxima that searches have read, and
    ``n_opened`` counts the postings.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        documents: np.ndarray,
        gains: np.ndarray,
        places: np.ndarray,
    ):
        self._offsets = offsets = sizes_to_offsets(sizes)
        self._documents = documents
        self._gains = gains
        self._places = places
        self._n_zones = -(-len(places) // ZONE_DOCUMENTS)
        keys = (
            offsets_to_segment_ids(offsets) * self._n_zones
            + documents // ZONE_DOCUMENTS
        )
        block_offsets = run_offsets(keys)
        starts = block_offsets[:-1]
        self._block_starts = starts
        self._block_sizes = np.diff(block_offsets)
        self._block_members = np.bitwise_or.reduceat(
            _BITS[documents % ZONE_DOCUMENTS], starts
        )
        self._block_keys, self._block_zones = keys[starts], keys[starts] % self._n_zones
        self._block_maxima = np.maximum.reduceat(gains, starts)
        list_offsets = block_offsets.searchsorted(offsets)
        self._list_starts = list_offsets[:-1]
        self._list_ends = list_offsets[1:]
        self._list_maxima = np.maximum.reduceat(self._block_maxima, self._list_starts)
        self._zone_means = (
            np.add.reduceat(self._block_maxima, self._list_starts) / self._n_zones
        )
        zero_bounds = np.zeros(self._n_zones * ZONE_DOCUMENTS)
        empty_gains = np.zeros((len(zero_bounds), 0))
        self._unmerged = _MergedPostings(
            zero_bounds, np.zeros(self._n_zones), empty_gains, np.zeros(0)
        )
        self.n_bounded = self.n_opened = 0

    def search_all(
        self, queries: Sequence[np.ndarray], collectors: Sequence[TopK]
    ) -> None:
        """Run :meth:`search` for a batch of queries, merging the posting lists that many share."""
        is_competitive = [
            self._list_maxima[q].sum() > top_k.threshold
            for q, top_k in zip(queries, collectors)
        ]
        if not any(is_competitive):
            return
        queries, collectors = list(compress(queries, is_competitive)), list(
            compress(collectors, is_competitive)
        )
        shared_ids, gains = self._shared_lists(queries)
        columns = np.full(len(self._list_starts), len(shared_ids))
        columns[shared_ids] = np.arange(len(shared_ids))
        # Inflate by more than the float32 summation error so that the sums remain upper bounds.
        inflated_gains = gains.astype(np.float32)
        inflated_gains *= 1 + (len(shared_ids) + 2) * np.finfo(np.float32).eps
        batch_size = max(_MERGED_CELLS // max(gains.shape) // 4, 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            query_masks = np.zeros((len(batch), len(shared_ids) + 1), np.float32)
            for mask, list_ids in zip(query_masks, batch):
                mask[columns[list_ids]] = 1
            bounds = query_masks[:, :-1] @ inflated_gains.T
            maxima = bounds.reshape(len(batch), -1, ZONE_DOCUMENTS).max(axis=2)
            for i, list_ids in enumerate(batch):
                merged = _MergedPostings(
                    bounds[i], maxima[i], gains, query_masks[i, :-1]
                )
                self.search(
                    list_ids[columns[list_ids] == len(shared_ids)],
                    collectors[start + i],
                    merged,
                )

    def search(
        self, list_ids: np.ndarray, best: TopK, merged: _MergedPostings | None = None
    ) -> None:
        """Offer ``best`` every document that could enter the top k.

        Each cursor is the index of its posting list's next block.
        """
        list_ids = list_ids[self._list_maxima[list_ids].argsort()]
        cursors = self._list_starts[list_ids]
        range_size = _RUN_ZONES if best.threshold else _OPENING_ZONES
        merged = merged or self._unmerged
        zone_range = range(0)
        while (
            pivot := self._pivot(
                list_ids, cursors, merged, zone_range.stop, best.threshold
            )
        ) is not None:
            zone_range = range(pivot, min(pivot + range_size, self._n_zones))
            cursors = self._skipped_to(list_ids, cursors, zone_range.start)
            end_cursors = self._skipped_to(list_ids, cursors, zone_range.stop)
            self._evaluate(
                list_ids, cursors, end_cursors - cursors, merged, zone_range, best
            )
            if zone_range.stop == self._n_zones:
                return
            has_next = end_cursors < self._list_ends[list_ids]
            list_ids = list_ids[has_next]
            cursors = end_cursors[has_next]
            range_size = min(2 * range_size, _RUN_ZONES)

    def _shared_lists(
        self, queries: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists most worth merging and a dense matrix of their gains, one column each."""
        sizes = np.diff(self._offsets)
        n_rows = self._n_zones * ZONE_DOCUMENTS
        pair_counts = np.bincount(np.concatenate(queries), minlength=len(sizes)) * sizes
        shared_ids = (pair_counts > _MERGED_SHARE * len(queries) * n_rows).nonzero()[0]
        shared_ids = shared_ids[
            (-pair_counts[shared_ids]).argsort()[: _MERGED_CELLS // n_rows]
        ]
        postings = concat_ranges(self._offsets[shared_ids], sizes[shared_ids])
        gains = np.zeros((n_rows, len(shared_ids)))
        columns = offsets_to_segment_ids(sizes_to_offsets(sizes[shared_ids]))
        gains[self._documents[postings], columns] = self._gains[postings]
        return shared_ids, gains

    def _pivot(
        self,
        list_ids: np.ndarray,
        cursors: np.ndarray,
        merged: _MergedPostings,
        start: int,
        threshold: float,
    ) -> int | None:
        """Return the first zone from ``start`` whose cumulative upper bound exceeds the threshold."""
        bound_increments = np.bincount(
            self._block_zones[cursors], self._list_maxima[list_ids], self._n_zones
        )
        zones = (
            (bound_increments.cumsum() + merged.maxima)[start:] > threshold
        ).nonzero()[0]
        return start + int(zones[0]) if len(zones) else None

    def _skipped_to(
        self, list_ids: np.ndarray, cursors: np.ndarray, zone: int
    ) -> np.ndarray:
        """Return the cursors with any lagging ones advanced to the first block at or after ``zone``."""
        if zone == self._n_zones:
            return self._list_ends[list_ids]
        advanced = cursors.copy()
        lagging = (self._block_zones[cursors] < zone).nonzero()[0]
        advanced[lagging] = self._block_keys.searchsorted(
            list_ids[lagging] * self._n_zones + zone
        )
        return advanced

    def _evaluate(
        self,
        list_ids: np.ndarray,
        cursors: np.ndarray,
        n_blocks: np.ndarray,
        merged: _MergedPostings,
        zone_range: range,
        best: TopK,
    ) -> None:
        """Prune a zone range using each list's next ``n_blocks`` maxima, then score the candidates."""
        threshold = best.threshold
        blocks = concat_ranges(cursors, n_blocks)
        zones = self._block_zones.take(blocks)
        maxima = self._block_maxima.take(blocks)
        zones -= zone_range.start
        self.n_bounded += len(blocks)
        first_doc = zone_range.start * ZONE_DOCUMENTS
        merged_maxima = merged.maxima[zone_range.start : zone_range.stop]
        gap = threshold - float(merged_maxima.max())
        n_weak = self._zone_means[list_ids].cumsum().searchsorted(_WEAK_SHARE * gap)
        weak = slice(0, n_blocks[:n_weak].sum())
        strong = slice(weak.stop, None)

        zone_thresholds = threshold - np.bincount(
            zones[weak], maxima[weak], len(zone_range)
        )
        is_live = (
            np.bincount(zones[strong], maxima[strong], len(zone_range)) + merged_maxima
            > zone_thresholds
        )
        if not np.count_nonzero(is_live):
            return
        live_blocks = blocks[strong].compress(is_live.take(zones[strong]))
        postings = concat_ranges(
            self._block_starts.take(live_blocks), self._block_sizes.take(live_blocks)
        )
        scores = self._read(postings, zone_range)
        bounds = merged.bounds[first_doc : first_doc + len(scores)]
        is_candidate = scores + bounds > zone_thresholds.repeat(ZONE_DOCUMENTS)
        if not len(candidates := is_candidate.nonzero()[0]):
            return
        if weak.stop:
            candidate_masks = (
                np.packbits(is_candidate, bitorder="little")
                .view("<u8")
                .take(zones[weak])
            )
            scores = scores + self._read(
                self._postings_of(blocks[weak], candidate_masks), zone_range
            )
            candidates = candidates[scores[candidates] + bounds[candidates] > threshold]
        if len(candidates):
            exact_scores = (
                scores[candidates] + merged.gains[first_doc + candidates] @ merged.asked
            )
            best.offer(exact_scores, self._places[first_doc + candidates])

    def _postings_of(
        self, blocks: np.ndarray, candidate_masks: np.ndarray
    ) -> np.ndarray:
        """Return the posting indices of each block's candidates, using a popcount of the lower bits."""
        member_masks = self._block_members.take(blocks)
        candidate_masks &= member_masks
        matched = (candidate_masks != 0).nonzero()[0]
        bits = np.unpackbits(
            candidate_masks.take(matched).view(np.uint8), bitorder="little"
        )
        mask_indices, bit_indices = np.divmod(
            bits.view(bool).nonzero()[0], ZONE_DOCUMENTS
        )
        matched = matched.take(mask_indices)
        ranks = np.bitwise_count(
            member_masks.take(matched) & (_BITS - 1).take(bit_indices)
        )
        return self._block_starts.take(blocks.take(matched)) + ranks

    def _read(self, postings: np.ndarray, zone_range: range) -> np.ndarray:
        """Sum the gains of the given postings for each document in a zone range."""
        self.n_opened += len(postings)
        documents = self._documents.take(postings)
        documents -= zone_range.start * ZONE_DOCUMENTS
        return np.bincount(
            documents, self._gains.take(postings), len(zone_range) * ZONE_DOCUMENTS
        )
