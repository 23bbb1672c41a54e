"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i belongs to lane ``i % num_lanes``. All lanes advance in lockstep and share one stream of 32-bit words.
"""

import numpy as np

_STATE_LOWER_BOUND = np.uint64(1 << 31)
_SYMBOLS_PER_LANE = 512
_MAX_LANES = 4096


class FrequencyTable:
    """Symbol frequencies for rANS coding, indexed by symbol. The frequencies must sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies
        self._bits = int(self.frequencies.sum()).bit_length() - 1
        self._symbols = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies.astype(np.int64)
        )

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize ``counts``, giving each observed symbol a nonzero frequency. At least one count must be positive."""
        num_observed = int(np.count_nonzero(counts))
        total = 1 << max(12, num_observed.bit_length() + 5)
        frequencies = (counts > 0) + (
            counts * ((total - num_observed) / counts.sum())
        ).astype(np.int64)
        frequencies[np.argmax(counts)] += total - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` into the final lane states, which initialize the decoder, and words in decoding order."""
        num_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 2), _MAX_LANES)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._starts[lane_symbols]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by ``encode``."""
        states = states.copy()
        symbols = np.empty(count, "<u4")
        read_offset = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << self._bits) - 1)
            lane_symbols = self._symbols[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state[:] = (
                self.frequencies[lane_symbols] * (state >> self._bits)
                + slot
                - self._starts[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                read_offset : read_offset + len(renorm_lanes)
            ]
            read_offset += len(renorm_lanes)
        return symbols
