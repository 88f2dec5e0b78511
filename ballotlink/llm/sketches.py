"""Batch computation of shingle sets and their similarity sketches.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", FOCS 2017. Each round hashes every
element of a set to a bin and a value, and each bin keeps its minimum; later rounds produce larger
values. The first half of the rounds choose bins at random. In the second half each round targets a
fixed bin, so every bin is filled even for a singleton set. Two sketches match in a bin with
probability equal to their sets' Jaccard similarity, and the match count is as concentrated as for
independent MinHashes. However, a large set needs only one or two rounds, not one hash per bin.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballotlink.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from ballotlink.llm.hashing import (
    GOLDEN_RATIO_64,
    combine_hashes,
    hash_values,
    mix_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
# With few elements, several rounds are vectorized together. This affects speed only.
_PLACEMENTS_PER_BATCH = 2**15


def _build_shingle_windows(
    words: TokenizedTexts, shingle_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and each text's shingle offsets.

    A non-blank text shorter than a shingle is padded to one shingle with an out-of-vocabulary code.
    """
    padded_sizes = np.where(words.sizes > 0, np.maximum(words.sizes, shingle_words), 0)
    pad_positions = words.offsets[1:].repeat(padded_sizes - words.sizes)
    codes = np.insert(words.codes, pad_positions, len(words.distinct))
    shingle_counts = np.maximum(padded_sizes - shingle_words + 1, 0)
    starts = concat_ranges(sizes_to_offsets(padded_sizes)[:-1], shingle_counts)
    return [
        codes[position:].take(starts) for position in range(shingle_words)
    ], sizes_to_offsets(shingle_counts)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.words(pc.ascii_lower(texts))


def shingle_sets(texts: pa.Array, shingle_words: int) -> TokenizedTexts:
    """Return each text's distinct shingles, dictionary-encoded so that codes never collide."""
    columns, offsets = _build_shingle_windows(_tokenize(texts), shingle_words)
    boundaries = np.arange(offsets[-1] + 1) * shingle_words
    return TokenizedTexts.of(
        to_binary_array(np.column_stack(columns).ravel(), boundaries), offsets
    ).counted()[0]


def hashed_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, stable across batches, and the offsets."""
    words = _tokenize(texts)
    word_hashes = np.append(hash_values(words.distinct), np.uint64(0))
    columns, offsets = _build_shingle_windows(words, shingle_words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for position, codes in enumerate(columns):
        hashes += combine_hashes(word_hashes, np.uint64(position)).take(codes)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], unique_indices.searchsorted(offsets)


def compute_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one sketch of ``n_bins`` values per set; only empty sets have unfilled bins."""
    bins = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    unfilled = np.flatnonzero(np.diff(offsets))
    rounds_done = 0
    set_ids = offsets_to_segment_ids(offsets)
    while len(unfilled):
        stop = min(
            rounds_done + max(1, _PLACEMENTS_PER_BATCH // len(hashes)),
            (rounds_done // n_bins + 1) * n_bins,
        )
        rounds = np.arange(rounds_done, stop, dtype=np.uint64)[:, None]
        values = mix_hashes(hashes + rounds * GOLDEN_RATIO_64)
        bin_indices = (
            (values >> 32) * n_bins >> 32 if rounds_done < n_bins else rounds - n_bins
        )
        values &= 2**32 - 1
        values |= rounds << 32
        flat_indices = set_ids * n_bins + bin_indices.view(np.int64)
        np.minimum.at(bins.ravel(), flat_indices.ravel(), values.ravel())
        has_empty_bin = bins[unfilled].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            is_active = has_empty_bin.repeat(np.diff(offsets)[unfilled])
            hashes = hashes[is_active]
            set_ids = set_ids[is_active]
            unfilled = unfilled[has_empty_bin]
        rounds_done = stop
    return bins


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` LSH bands and return one hash per band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.hsplit(sketches, sketches.shape[1] // n_bands):
        keys = combine_hashes(keys, values)
    return keys


def find_similar_components(
    codes: np.ndarray, sizes: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return, for each set, the smallest of the ``groups`` in its connected component.

    Sets are linked if their Jaccard similarity is at least ``threshold_pct`` percent. Sets that are
    already connected, or share too few elements with any others, are not compared. Sets with the
    highest shared fraction go first, so a cluster of near-duplicates is merged in one pass. Members
    of large groups go last, when nothing is left to compare.
    """
    _, codes, frequencies = np.unique(codes, return_inverse=True, return_counts=True)
    is_shared = frequencies[codes] > 1
    offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
    codes = codes[is_shared]
    n_shared = np.diff(offsets)
    group_ids, roots, group_sizes = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    order = np.lexsort((-n_shared / sizes, group_sizes[roots]))
    order = order[100 * n_shared[order] >= threshold_pct * sizes[order]]
    in_probe = np.zeros(len(frequencies), bool)
    for n_processed, probe in enumerate(order[:-1].tolist(), start=1):
        candidates = order[n_processed:][roots[order[n_processed:]] != roots[probe]]
        # Smallest overlap that satisfies 100 * overlap >= threshold_pct * union.
        min_overlap = -(
            -threshold_pct * (sizes[probe] + sizes[candidates]) // (100 + threshold_pct)
        )
        can_match = np.minimum(n_shared[probe], n_shared[candidates]) >= min_overlap
        if not can_match.any():
            continue
        candidates = candidates[can_match]
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        matches = in_probe[
            codes[concat_ranges(offsets[candidates], n_shared[candidates])]
        ]
        in_probe[probe_codes] = False
        overlaps = np.add.reduceat(
            matches, sizes_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
        )
        merged_roots = np.append(
            roots[candidates[overlaps >= min_overlap[can_match]]], roots[probe]
        )
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return group_ids[roots]
