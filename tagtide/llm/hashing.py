"""Rabin-Karp hashes of word and character sequences, modulo 2^64."""

import numpy as np
import xxhash

# Two independent bases. Both are odd so that they are invertible modulo 2^64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class RollingHash:
    """Polynomial rolling hash that hashes any range of a sequence in constant time.

    Sliding a window adds one term and removes another, so the hash of a range is the difference
    of two prefix sums, divided by the power of the base at the start of the range.
    """

    def __init__(self, base: int = BASE):
        self._factors = (base, pow(base, -1, 1 << 64))
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def running_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute the prefix sums that ``between`` uses to hash ranges of ``values``."""
        count = len(values)
        if count > len(self._powers):
            self._powers, self._inverse_powers = (
                np.full(count, factor, np.uint64).cumprod() for factor in self._factors
            )
        prefix_sums = np.zeros(count + 1, np.uint64)
        (values * self._powers[:count]).cumsum(out=prefix_sums[1:])
        return prefix_sums

    def between(
        self,
        prefix_sums: np.ndarray,
        starts: np.ndarray | slice,
        ends: np.ndarray | slice,
    ) -> np.ndarray:
        """Return the hash of each range from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` values. Shorter input yields an empty array."""
        count = max(0, len(values) - width + 1)
        return self.between(
            self.running_sums(values), slice(count), slice(width, width + count)
        )
