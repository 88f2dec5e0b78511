"""Whole-batch operations on texts inside a task.

Most words of a corpus are repeats. The operators therefore cut a batch into :class:`Pieces`, do
their costly work once per distinct piece, and carry the results back to the texts by indexing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20

# Token ids travel in binary columns, as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of several adjoining runs begins, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers or flags; 0 for an empty run."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    ends = sizes.cumsum()
    return (starts + sizes - ends).repeat(sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    is_border = np.ones(len(ordered) + 1, bool)
    is_border[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_border)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The adjoining bytes of texts or binary values without nulls, and their offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per run of ``data``, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with their bytes mapped by a table that changes only ASCII into ASCII."""
    data, offsets = to_byte_buffer(texts)
    mapped = np.frombuffer(data.tobytes().translate(table), np.uint8)
    return to_binary_array(mapped, offsets).view(pa.string())


def pack_token_ids(lists: Sequence[Sequence[int]]) -> pa.Array:
    """One binary value per list of token ids."""
    ids = pa.array(lists, pa.large_list(pa.uint32()))
    return to_binary_array(ids.values.to_numpy().astype(ID), ids.offsets.to_numpy())


def unpack_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The adjoining token ids of binary values, and their offsets."""
    data, offsets = to_byte_buffer(values)
    if (offsets % ID.itemsize).any():
        raise ValueError(
            f"a value of token ids must be a multiple of {ID.itemsize} bytes long"
        )
    return data.view(ID), offsets // ID.itemsize


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of values that hold at most ``max_bytes``; a longer value is a run of its own."""
    offsets, start = to_byte_buffer(values)[1], 0
    while start < len(values):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches that fill ``max_bytes`` of one column as far as they can.

    Each row counts one byte more, so that a run of empty values ends a batch too.
    """
    waiting, room = [], max_bytes
    for batch in batches:
        while batch.num_rows:
            costs = to_byte_buffer(batch[column])[1] + np.arange(batch.num_rows + 1)
            fitting = max(
                int(costs.searchsorted(room, "right")) - 1, 0 if waiting else 1
            )
            waiting.append(batch[:fitting])
            batch = batch[fitting:]
            room = room - costs[fitting]
            if batch.num_rows:
                full = pa.concat_batches(waiting)
                waiting = []
                room = max_bytes
                yield full
    if waiting:
        yield pa.concat_batches(waiting)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as sequences of pieces, such as words.

    Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> Self:
        """From all pieces in order, and the offsets of the texts among them."""
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """From a list of pieces per text; empty pieces are left out."""
        pieces = cls.of(
            lists.flatten(), sizes_to_offsets(lists.value_lengths().to_numpy())
        )
        empty = pc.index(pc.binary_length(pieces.distinct), 0).as_py()
        if empty < 0:
            return pieces
        gaps = np.flatnonzero(pieces.codes == empty)
        offsets = pieces.offsets - gaps.searchsorted(pieces.offsets)
        return cls(pieces.distinct, np.delete(pieces.codes, gaps), offsets)

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """The runs of characters between ASCII white space."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def sizes(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    def sums(self, per_distinct: np.ndarray) -> np.ndarray:
        """Per text, the sum of a whole number that is given for each distinct piece."""
        return segment_sums(per_distinct[self.codes], self.offsets)

    def refined(self, finer: Self) -> Self:
        """Replace each piece by its own pieces; ``finer`` has one text per distinct piece."""
        sizes = finer.sizes[self.codes]
        codes = finer.codes[concat_ranges(finer.offsets[self.codes], sizes)]
        return type(self)(finer.distinct, codes, sizes_to_offsets(sizes)[self.offsets])

    def counted(self) -> tuple[Self, np.ndarray]:
        """The texts with each of their pieces once, and how often each of those occurred."""
        keys = offsets_to_segment_ids(self.offsets) << 32
        keys |= self.codes
        keys.sort()
        runs = run_offsets(keys)
        codes = keys[runs[:-1]].astype(np.int32)
        return type(self)(
            self.distinct, codes, runs.searchsorted(self.offsets)
        ), np.diff(runs)
