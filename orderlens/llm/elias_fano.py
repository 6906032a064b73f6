"""Elias-Fano coding of sorted numbers, with vectorised search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Numbers with the same upper part that are compared one by one before the search by halving.
COMPARED = 4

_IS_ZERO = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") == 0
#: For each byte and number of a zero bit in it, the place of that bit.
_ZERO_IN_BYTE = np.argsort(~_IS_ZERO, axis=1, kind="stable").ravel()


@dataclass
class EliasFano:
    """A sorted sequence of distinct 64-bit numbers in about log2(range / n) + 2 bits each.

    The lower ``low_bits`` bits of each number are packed one after another.
    The upper parts are a bit vector: a one for each number, and a zero
    whenever the upper part rises by one. ``zeros`` counts the zeros in front
    of each 64-bit word of that vector.
    """

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    zeros: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        largest = int(values[-1]) if n else 0
        low_bits = max((largest // max(n, 1)).bit_length() - 1, 0)
        mask = np.uint64((1 << low_bits) - 1)
        low = np.zeros(n * low_bits // 64 + 2, np.uint64)
        at = np.arange(n, dtype=np.uint64) * np.uint64(low_bits)
        word, shift, part = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63), values & mask
        np.bitwise_or.at(low, word, part << shift)
        over = shift > 0
        np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
        size = (largest >> low_bits) + n + 2
        bits = np.zeros(-(-size // 64) * 64, bool)
        bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        zeros = np.arange(len(high)) * 64 - np.concatenate([[0], ones[:-1]])
        return cls(n, low_bits, low, high, zeros)

    def _bucket(self, upper: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller upper part: the ones in front of zero number ``upper - 1``."""
        k = upper - 1
        word = np.searchsorted(self.zeros, np.maximum(k, 0), side="right") - 1
        rest = k - self.zeros[word]
        bits = self.high[word]
        place = np.zeros(len(k), np.int64)  # of the zero with number ``rest`` in its word: by halving down to a byte
        for step in (32, 16, 8):
            inside = step - np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            right = rest >= inside
            place += right * step
            rest -= right * inside
            bits = bits >> (right * step).astype(np.uint64)
        place += _ZERO_IN_BYTE[(bits & np.uint64(255)).astype(np.int64) * 8 + rest]
        return np.where(k < 0, 0, word * 64 + place - k)

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        upper = self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return ((self.low[word] >> shift) | upper) & np.uint64((1 << self.low_bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1.

        Most upper parts belong to few numbers, so the first ones are compared
        one by one; what is left is searched for by halving.
        """
        found = np.full(len(values), -1)
        if not self.n:
            return found
        upper = (values >> np.uint64(self.low_bits)).astype(np.int64)
        top = len(self.high) * 64 - self.n - 1  # upper parts beyond the last number have no zero of their own
        open_ = np.flatnonzero(upper < top)
        upper, target = upper[open_], values[open_] & np.uint64((1 << self.low_bits) - 1)
        first = self._bucket(upper)
        for _ in range(COMPARED):
            bit = first + upper  # set if there is a further number with this upper part
            more = np.flatnonzero(self.high[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1))
            low = self._low(first[more])
            same = more[low == target[more]]
            found[open_[same]] = first[same]
            more = more[low < target[more]]
            if not len(more):
                return found
            open_, upper, target, first = open_[more], upper[more], target[more], first[more] + 1
        last = end = self._bucket(upper + 1)
        while (wide := first < last).any():
            middle = (first + last) // 2
            less = wide & (self._low(np.minimum(middle, self.n - 1)) < target)
            first = np.where(less, middle + 1, first)
            last = np.where(wide & ~less, middle, last)
        same = (first < end) & (self._low(np.minimum(first, self.n - 1)) == target)
        found[open_[same]] = first[same]
        return found
