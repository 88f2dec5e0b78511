"""Compressed posting lists and top-k retrieval with Block-Max MaxScore.

See Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995, and Chakrabarti et
al., "Interval-Based Pruning for Top-k Processing over Compressed Lists", ICDE 2011.

A query's posting lists are sorted by score upper bound. The lowest-bound lists, whose bounds sum to
less than the current k-th score, are non-essential: a document that appears only in them cannot
enter the top k. Candidates are read from the essential lists only. The maxima of the blocks that
could contain a candidate then bound its remaining score, and a block of a non-essential list is
decompressed only if one of its candidates can still enter the top k.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np

from ballotlink.llm.arrays import sizes_to_offsets, concat_ranges

BLOCK_POSTINGS = 64

# Documents are scanned in windows that double in size, so an early threshold prunes the larger ones.
_INITIAL_WINDOW_SIZE = 256
_BOUNDS_PER_BATCH = 2**21

# Computes a posting's impact score from its term frequency and document index. It must be
# non-decreasing in the term frequency and non-increasing in the document index.
ImpactFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as unsigned LEB128 varints, returning the bytes and their offsets."""
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >> shift > 0
    offsets = sizes_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the integers written by :func:`encode_varints`."""
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    # Index -1 wraps to the last byte, which always ends a varint, so the backward scan stops there.
    while len(continued := np.flatnonzero(data[positions - 1] > 127)):
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values


class PostingBlocks(NamedTuple):
    """Posting lists stored in ``data`` as blocks of document gaps and term frequencies.

    Uncompressed per-block metadata: list id, first and last document, max frequency and end offset.
    """

    lists: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    top_counts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, doc_indices: np.ndarray, term_freqs: np.ndarray
    ) -> Self:
        """Build from concatenated non-empty lists of the given sizes, each sorted by document."""
        n_blocks = -(-sizes // BLOCK_POSTINGS)
        list_ids = np.arange(len(sizes)).repeat(n_blocks)
        starts = sizes_to_offsets(sizes)[list_ids] + BLOCK_POSTINGS * concat_ranges(
            0 * n_blocks, n_blocks
        )
        stops = np.append(starts, len(doc_indices))[1:]
        gaps = np.diff(doc_indices, prepend=doc_indices[:1])
        gaps[starts] = 0
        data, offsets = encode_varints(np.column_stack([gaps, term_freqs]).ravel())
        max_freqs = np.maximum.reduceat(term_freqs, starts)
        first_docs = doc_indices[starts]
        last_docs = doc_indices[stops - 1]
        return cls(list_ids, first_docs, last_docs, max_freqs, offsets[2 * stops], data)

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each posting's block position in ``blocks``, document index and term frequency."""
        starts = np.where(blocks > 0, self.ends[blocks - 1], 0)
        values = decode_varints(
            self.data[concat_ranges(starts, self.ends[blocks] - starts)]
        )
        gaps, term_freqs = values[::2], values[1::2]
        is_first, gap_sums = gaps == 0, gaps.cumsum()
        block_positions = is_first.cumsum() - 1
        return (
            block_positions,
            gap_sums + (self.firsts[blocks] - gap_sums[is_first])[block_positions],
            term_freqs,
        )


@dataclass
class TopKHeap:
    """A query's current top ``k`` hits in descending score order, with ties broken by lower id."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def is_full(self) -> bool:
        """Whether the heap holds ``k`` hits, so that a new hit would evict one."""
        return len(self.scores) == self.k

    @property
    def threshold(self) -> int:
        """The minimum score that could still enter the top k."""
        return self.scores[-1] if self.is_full else 1

    def admits(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the documents that would enter the top k with the given scores."""
        return (
            scores + (ids < self.ids[-1]) > self.scores[-1]
            if self.is_full
            else scores > 0
        )

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in new hits and keep the top k."""
        scores = np.append(self.scores, scores)
        ids = np.append(self.ids, ids)
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[top_indices], ids[top_indices]


class MaxScoreSearcher:
    """Block-Max MaxScore search over one shard. Document indices are positions in ``ids``."""

    def __init__(self, blocks: PostingBlocks, ids: np.ndarray, impact_fn: ImpactFn):
        self._blocks = blocks
        self._ids = ids
        self._impact = impact_fn
        # A sentinel block after the last list keeps every block lookup in bounds.
        base_keys = blocks.lists.astype(np.int64) * len(ids)
        self._first_keys = np.append(base_keys + blocks.firsts, 2**62)
        self._last_keys = np.append(base_keys + blocks.lasts, 2**62)
        self._maxima = np.append(
            impact_fn(blocks.top_counts.astype(np.int64), blocks.firsts), 0
        )
        list_starts = np.flatnonzero(np.diff(blocks.lists, prepend=-1))
        self._list_maxima = np.maximum.reduceat(self._maxima, list_starts)
        self.n_decompressed = 0

    def search(self, list_ids: np.ndarray, weights: np.ndarray, heap: TopKHeap) -> None:
        """Score documents against the weighted posting lists and add the top hits to ``heap``."""
        upper_bounds = weights * self._list_maxima[list_ids]
        sort_order = upper_bounds.argsort()
        list_ids = list_ids[sort_order]
        weights = weights[sort_order]
        cum_bounds = upper_bounds[sort_order].cumsum()
        max_window_size = 1 + _BOUNDS_PER_BATCH // (1 + len(list_ids))
        start = 0
        window_size = len(self._ids) if heap.is_full else _INITIAL_WINDOW_SIZE
        while start < len(self._ids) and (
            pivot := cum_bounds.searchsorted(heap.threshold)
        ) < len(list_ids):
            stop = min(start + min(window_size, max_window_size), len(self._ids))
            doc_indices, scores = self._candidates(
                list_ids[pivot:], weights[pivot:], start, stop
            )
            is_competitive = heap.admits(
                scores + (cum_bounds[pivot - 1] if pivot else 0), self._ids[doc_indices]
            )
            self._complete(
                doc_indices[is_competitive],
                scores[is_competitive],
                list_ids[:pivot],
                weights[:pivot],
                heap,
            )
            start, window_size = stop, 2 * window_size

    def _decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.n_decompressed += len(blocks)
        return self._blocks.decompress(blocks)

    def _candidates(
        self, list_ids: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's documents found in the essential lists, with their partial scores."""
        base_keys = list_ids * len(self._ids)
        first_blocks = self._last_keys.searchsorted(base_keys + start)
        n_blocks = self._first_keys.searchsorted(base_keys + stop) - first_blocks
        block_positions, doc_indices, term_freqs = self._decompress(
            concat_ranges(first_blocks, n_blocks)
        )
        in_window = (doc_indices >= start) & (doc_indices < stop)
        term_scores = weights.repeat(n_blocks)[block_positions] * self._impact(
            term_freqs, doc_indices
        )
        scores = np.zeros(stop - start, np.int64)
        np.add.at(scores, doc_indices[in_window] - start, term_scores[in_window])
        matched = np.flatnonzero(scores)
        return start + matched, scores[matched]

    def _complete(
        self,
        doc_indices: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        heap: TopKHeap,
    ) -> None:
        """Replace non-essential block maxima with exact scores, pruning candidates after each list."""
        keys = list_ids[:, None] * len(self._ids) + doc_indices
        blocks = self._last_keys.searchsorted(keys)
        block_maxima = (
            weights[:, None] * self._maxima[blocks] * (self._first_keys[blocks] <= keys)
        )
        upper_bounds = scores + block_maxima.sum(axis=0)
        ids = self._ids[doc_indices]
        active = np.flatnonzero(heap.admits(upper_bounds, ids))
        for i in reversed(range(len(list_ids))):
            if not len(active):
                return
            if len(to_score := active[block_maxima[i, active] > 0]):
                _, block_docs, term_freqs = self._decompress(
                    np.unique(blocks[i, to_score])
                )
                target_docs = doc_indices[to_score]
                positions = block_docs.searchsorted(target_docs)
                term_scores = weights[i] * self._impact(
                    term_freqs[positions] * (block_docs[positions] == target_docs),
                    target_docs,
                )
                upper_bounds[to_score] += term_scores - block_maxima[i, to_score]
                active = active[heap.admits(upper_bounds[active], ids[active])]
        heap.add(upper_bounds[active], ids[active])
