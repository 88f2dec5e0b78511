"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a mixture of three models:

* order 0: the frequencies of all ids coded so far;
* order 1: the id predicted from the previous id;
* order 2: the id predicted from the previous two ids.

Mixing weights are learned online, separately for each combination of the two predictions'
confidence levels. Only the set of ids in use is stored. The decoder rebuilds the rest of the model
from the ids it has decoded, using integer arithmetic so that results are identical on every
machine. The model is reset for each block.

A block is split into lanes of consecutive ids. Each lane has its own range coder, but all lanes
share the model and advance in lockstep, so each step takes a few vectorized operations.
"""

import zlib

import numpy as np

from ballotlink.llm.arrays import ID, sizes_to_offsets, concat_ranges

MAX_IDS = 2**20
IDS_PER_LANE = 1024

_TOTAL_BITS = 30
_WORD_BITS = 32
_ORDER2_SLOTS = 2**18
_CONFIDENCE_BITS = 4
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
_REWEIGHT_INTERVAL = 16
# A miss lowers a prediction's confidence by 1. At zero, the observed id replaces the prediction.
_CONFIDENCE_PER_HIT = 3


class _ContextMixingModel:
    """The mixed distribution of each lane's next id, as intervals within ``2**_TOTAL_BITS``.

    An id's interval width is its order-0 frequency times ``scale``, plus the extra probability mass
    (``spikes``) of each prediction that matches it. Two-row arrays hold order 1 and order 2.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self.frequency_bits = max(12, (vocab_size - 1).bit_length() + 4)
        self.counts = np.zeros(vocab_size, np.int64)
        self.uncounted: list[np.ndarray] = []
        self.slots = np.zeros(_ORDER2_SLOTS + vocab_size, np.int32)
        self.contexts = np.zeros((2, n_lanes), np.intp)
        self.previous = np.zeros(n_lanes, np.intp)
        self.trials = np.full(2 * _CONFIDENCE_LEVELS**2, 2, np.int64)
        self.credit = np.full((2, 2 * _CONFIDENCE_LEVELS**2), 2**13, np.int64)
        self.step = 0
        # Store the bounds as arrays: NumPy compares them several times faster than scalars.
        self.zeros = np.zeros((2, n_lanes), np.int32)
        self.full_trust = self.zeros + (_CONFIDENCE_LEVELS - 1)
        self._set_frequencies()
        self._set_weights()
        self._predict()

    def _set_frequencies(self) -> None:
        free_mass = (1 << self.frequency_bits) - len(self.counts)
        smoothed_counts = 256 * self.counts + 1
        self.frequencies = (
            1 + smoothed_counts * free_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self.cumulative = sizes_to_offsets(self.frequencies).astype(np.int32)
        self.inverse = None

    def _set_weights(self) -> None:
        self.spike_table = (self.credit // self.trials * 63 << _TOTAL_BITS - 22).astype(
            np.int32
        )
        order0_mass = (1 << _TOTAL_BITS) - self.spike_table[0] - self.spike_table[1]
        self.scale_table = order0_mass >> self.frequency_bits

    def _predict(self) -> None:
        entries = self.slots.take(self.contexts)
        self.guesses, self.trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _CONFIDENCE_LEVELS - 1,
        )
        state = (self.trust[0] * _CONFIDENCE_LEVELS + self.trust[1]) * 2 + (
            self.guesses[0] == self.guesses[1]
        )
        self.state = state.astype(np.intp)
        self.scale = self.scale_table.take(self.state)
        self.spikes = self.spike_table.take(self.state, axis=1)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target value."""
        if self.inverse is None:
            ids = np.arange(
                len(self.counts), dtype=np.min_scalar_type(len(self.counts))
            )
            self.inverse = ids.repeat(self.frequencies)
        spike_offsets = targets - self.scale * self.cumulative.take(self.guesses)
        is_order2_first = self.guesses[1] < self.guesses[0]
        spike_offsets[0] -= self.spikes[1] * is_order2_first
        spike_offsets[1] -= self.spikes[0] * ~is_order2_first
        spike_mass = np.minimum(np.maximum(spike_offsets, self.zeros), self.spikes)
        order0_targets = targets - spike_mass[0] - spike_mass[1]
        return self.inverse.take(order0_targets // self.scale).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model with the ids."""
        indices = ids.astype(np.intp)
        hits = (self.guesses == ids).astype(np.int32)
        preceding_mass = self.spikes * (self.guesses < ids)
        hit_mass = self.spikes * hits
        starts = (
            self.scale * self.cumulative.take(indices)
            + preceding_mass[0]
            + preceding_mass[1]
        )
        widths = self.scale * self.frequencies.take(indices) + hit_mass[0] + hit_mass[1]

        self.step += 1
        self.uncounted.append(ids)
        if self.step.bit_count() == 1:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=len(self.counts)
            )
            self.uncounted = []
            self._set_frequencies()
        if self.step < _REWEIGHT_INTERVAL or self.step % _REWEIGHT_INTERVAL == 0:
            self._reweigh((hit_mass.astype(np.int64) << 16) // widths)

        confidence = np.maximum(
            self.trust + hits * (_CONFIDENCE_PER_HIT + 1) - 1, self.zeros
        )
        confidence = np.minimum(confidence, self.full_trust)
        predictions = ids + (self.guesses - ids) * np.sign(confidence)
        # When lanes share a context, the last write wins.
        self.slots[self.contexts.ravel()] = (
            predictions << _CONFIDENCE_BITS | confidence
        ).ravel()
        self.contexts[0] = indices + _ORDER2_SLOTS
        self.contexts[1] = (self.previous * 40_503 + indices) & _ORDER2_SLOTS - 1
        self.previous = indices
        self._predict()
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def _reweigh(self, shares: np.ndarray) -> None:
        """Weight each prediction by its mean share of the observed ids' probability.

        Shares are in 16-bit fixed point.
        """
        self.trials += np.bincount(self.state, minlength=len(self.trials))
        for share_sums, share in zip(self.credit, shares):
            np.add.at(share_sums, self.state, share)
        self._set_weights()


def _get_lanes_and_steps(n_tokens: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_tokens // IDS_PER_LANE))
    return n_lanes, -(-n_tokens // n_lanes)


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids, which must be below ``MAX_IDS``.

    The output is a bitmap of the ids in use, the word count of each lane, then the encoded words.
    """
    if ids.max(initial=0) >= MAX_IDS:
        raise ValueError(f"token ids must be below {MAX_IDS}, but one is {ids.max()}")
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_used[ids] = True
    id_to_symbol = is_used.cumsum(dtype=np.int32) - 1
    n_lanes, n_steps = _get_lanes_and_steps(len(ids))
    padded_symbols = np.pad(id_to_symbol[ids], (0, n_lanes * n_steps - len(ids)))
    model = _ContextMixingModel(max(int(is_used.sum()), 1), n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    words = np.zeros(n_lanes * (n_steps + 2), "<u4")
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    cursors = lane_starts.copy()
    for symbols in np.ascontiguousarray(padded_symbols.reshape(n_lanes, n_steps).T):
        starts, widths = model.advance(symbols)
        unit = span >> _TOTAL_BITS
        increment, span = unit * starts, unit * widths
        low += increment
        carry_positions = cursors[(low < increment).nonzero()] - 1
        while len(carry_positions):
            words[carry_positions] += 1
            carry_positions = carry_positions[words[carry_positions] == 0] - 1
        (renorm_lanes,) = (span < 1 << _WORD_BITS).nonzero()
        positions = cursors[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[positions], cursors[renorm_lanes] = (renorm_low >> _WORD_BITS).astype(
            "<u4"
        ), positions + 1
        low[renorm_lanes] = renorm_low << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
    words[cursors], words[cursors + 1] = low >> _WORD_BITS, low.astype(np.uint32)
    lane_sizes = cursors + 2 - lane_starts
    bitmap = zlib.compress(np.packbits(is_used))
    return (
        bitmap
        + lane_sizes.astype("<u2").tobytes()
        + words[concat_ranges(lane_starts, lane_sizes)].tobytes()
    )


def decompress(data: bytes, n_tokens: int) -> np.ndarray:
    """Decode ``n_tokens`` token ids from the output of :func:`compress`."""
    decompressor = zlib.decompressobj()
    used_ids = np.flatnonzero(
        np.unpackbits(np.frombuffer(decompressor.decompress(data), np.uint8))
    )
    used_ids = used_ids.astype(ID)
    data = decompressor.unused_data
    n_lanes, n_steps = _get_lanes_and_steps(n_tokens)
    model = _ContextMixingModel(max(len(used_ids), 1), n_lanes)
    words = np.frombuffer(data[2 * n_lanes :], "<u4")
    cursors = sizes_to_offsets(np.frombuffer(data, "<u2", n_lanes))[:-1] + 2
    code = words[cursors - 2].astype(np.uint64) << _WORD_BITS | words[cursors - 1]
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    decoded_ids = np.empty((n_steps, n_lanes), ID)
    for step in range(n_steps):
        unit = span >> _TOTAL_BITS
        symbols = model.find((code // unit).astype(np.int32))
        decoded_ids[step] = used_ids.take(symbols)
        starts, widths = model.advance(symbols)
        code -= unit * starts
        span = unit * widths
        (renorm_lanes,) = (span < 1 << _WORD_BITS).nonzero()
        positions = cursors[renorm_lanes]
        code[renorm_lanes], cursors[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[positions],
            positions + 1,
        )
        span[renorm_lanes] <<= _WORD_BITS
    return decoded_ids.T.ravel()[:n_tokens]
