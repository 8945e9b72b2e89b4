"""64-bit hashes of the words of a text and of runs of words, without a loop over words."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of stretches of a sequence of numbers, each from its sum of powers."""

    def __init__(self, base: int = _BASE):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._powers = [np.ones(1, np.uint64)] * 2

    def of(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._powers[0]):
            for i, base in enumerate(self._bases):
                powers = np.full(2 * len(values) + 4096, base, np.uint64)
                powers[0] = 1
                self._powers[i] = np.multiply.accumulate(powers)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[0][: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._powers[1][starts])

    def runs(self, values: np.ndarray, length: int) -> np.ndarray:
        """Every ``length`` consecutive values."""
        starts = np.arange(max(0, len(values) - length + 1))
        return self.of(values, starts, starts + length)


class WordHashes:
    """Words are what stands between ASCII white space (space, tab, line feed and the three
    after it); ``bytes.split`` separates the same ones."""

    def __init__(self):
        self._spans = Spans()

    def of(self, text: bytes) -> np.ndarray:
        raw = np.frombuffer(text, np.uint8)
        edge = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
        return self._spans.of(raw + np.uint64(1), edge[::2], edge[1::2])
