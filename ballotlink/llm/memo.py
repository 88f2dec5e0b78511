"""A token id cache for short byte strings, with vectorised batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ballotlink.llm.arrays import (
    ID,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    unpack_token_ids,
)

# A cache key is a piece's zero-padded bytes, with its length stored in the last byte.
_KEY_BYTES = 24
_KEY_DTYPE = np.dtype((np.void, _KEY_BYTES))
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    np.uint64
)
# Odd multipliers that distribute keys across the hash table slots.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def _build_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(_KEY_BYTES, np.uint8)))
    windows = np.ndarray(len(data), _KEY_DTYPE, padded, strides=(1,))
    sizes = np.minimum(sizes, _KEY_BYTES)
    keys = windows[starts].view(np.uint64).reshape(-1, len(_HASH_MULTIPLIERS))
    keys &= _KEY_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes
    return keys


def _extend_in_place(array: np.ndarray, values: np.ndarray) -> None:
    array.resize((len(array) + len(values), *array.shape[1:]), refcheck=False)
    array[len(array) - len(values) :] = values


class TokenCache:
    """Caches the token ids of text pieces, and is cleared once its entries exceed ``max_bytes``.

    Lookups compare the whole piece, so results never depend on the cache contents.
    """

    def __init__(self, max_bytes: int = 2**26, slot_bits: int = 23):
        self._max_bytes = max_bytes
        self._slot_bits = slot_bits
        self._forget()

    def __reduce__(self) -> tuple:
        """Pickle only the settings, so a copy sent to a task starts empty."""
        return type(self), (self._max_bytes, self._slot_bits)

    def _forget(self) -> None:
        # Empty slots point to entry 0, the empty piece.
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = np.zeros((1, len(_HASH_MULTIPLIERS)), np.uint64)
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, ID)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        spans: tuple[np.ndarray, np.ndarray],
        encode_misses: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the packed token ids of each text in ``data``, as delimited by ``offsets``.

        ``spans`` holds the start and stop offsets of the pieces. ``encode_misses`` receives the
        distinct uncached pieces and returns the packed token ids of each.
        """
        if (
            self._keys.nbytes + self._offsets.nbytes + self._ids.nbytes
            > self._max_bytes
        ):
            self._forget()
        starts, sizes = spans[0], spans[1] - spans[0]
        keys = _build_keys(data, starts, sizes)
        slots = (keys @ _HASH_MULTIPLIERS >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots.take(slots).astype(np.intp)
        mismatch = self._keys.take(entries, axis=0) != keys
        misses = np.flatnonzero(
            mismatch[:, 0] | mismatch[:, 1] | mismatch[:, 2] | (sizes >= _KEY_BYTES)
        )
        if len(misses):
            sizes = sizes[misses]
            pieces = to_binary_array(
                data[concat_ranges(starts[misses], sizes)], sizes_to_offsets(sizes)
            )
            distinct = pieces.dictionary_encode()
            new_entries = len(self._keys) + distinct.indices.to_numpy()
            self._append(encode_misses(distinct.dictionary))
            entries[misses] = self._slots[slots[misses]] = new_entries
            self._keys[new_entries] = keys[misses]
        token_starts = self._offsets.take(entries)
        token_counts = self._offsets[1:].take(entries) - token_starts
        token_ids = self._ids.take(concat_ranges(token_starts, token_counts))
        return to_binary_array(
            token_ids, sizes_to_offsets(token_counts)[starts.searchsorted(offsets)]
        )

    def _append(self, encoded: pa.Array) -> None:
        token_ids, offsets = unpack_token_ids(encoded)
        _extend_in_place(self._offsets, len(self._ids) + offsets[1:])
        _extend_in_place(self._ids, token_ids)
        _extend_in_place(
            self._keys, np.zeros((len(encoded), len(_HASH_MULTIPLIERS)), np.uint64)
        )
