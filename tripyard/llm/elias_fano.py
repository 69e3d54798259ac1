"""Elias-Fano coding of ascending whole numbers, with a select structure for single values.

n values below u take about 2 + log2(u / n) bits each: their low bits stand
side by side, and their high parts are the gaps between the ones of a bit
string. The i-th value is found from the place of the i-th one, and the place
of every 256th one is kept so that a look-up reads a short piece only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 256


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code an ascending array of non-negative numbers; repeats are allowed."""
        v = np.asarray(values, np.int64)
        if not len(v):
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int((int(v[-1]) + 1) // len(v)).bit_length() - 1)
        places = (v >> low_bits) + np.arange(len(v))
        ones = np.zeros(int(places[-1]) + 1, np.uint8)
        ones[places] = 1
        low = (v[:, None] >> np.arange(low_bits)) & 1
        return cls(len(v), low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(ones, bitorder="little").tobytes(), places[::SAMPLE_EVERY].astype("<u4").tobytes())

    def _with_low(self, places: np.ndarray, first: int) -> np.ndarray:
        """Values of the ones at `places`, the first of which is number `first`."""
        order = np.arange(first, first + len(places))
        high = (places - order) << self.low_bits
        if not self.low_bits or not len(places):
            return high
        begin = first * self.low_bits
        end = (first + len(places)) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8, -(-end // 8) - begin // 8, begin // 8),
                             bitorder="little")[begin % 8: begin % 8 + end - begin]
        return high | (bits.reshape(-1, self.low_bits).astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def values(self) -> np.ndarray:
        """Every value, in order."""
        return self._with_low(np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")), 0)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest kept place on."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        samples = np.frombuffer(self.samples, "<u4")
        k = i // SAMPLE_EVERY
        begin = int(samples[k]) // 8
        end = int(samples[k + 1]) // 8 + 1 if k + 1 < len(samples) else len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, end - begin, begin), bitorder="little")
        bits[: int(samples[k]) - begin * 8] = 0
        place = np.flatnonzero(bits)[i - k * SAMPLE_EVERY] + begin * 8
        return int(self._with_low(np.array([place]), i)[0])
