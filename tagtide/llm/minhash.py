"""Shingling, MinHash sketches, and approximate and exact Jaccard similarity checks."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tagtide.llm.hashing import BASE, RollingHash, hash_words

SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
        ("signature", pa.binary()),
    ]
)

_ROWS_PER_BAND = 4
_HASHES_PER_BATCH = 32
_SIGNATURE_LENGTH = 4 * _HASHES_PER_BATCH
# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_CHUNK_SIZE = 1024


class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Words are split on ASCII whitespace, with A-Z lowercased.
    A text with fewer words forms a single shingle, and a text without words has none. Shingles are
    stored as 64-bit hashes.

    ``miss_probability`` bounds both the probability that a pair at the threshold shares no LSH
    band and the posterior probability that a pruned pair is actually a near duplicate.
    """

    def __init__(
        self,
        threshold: float = 0.75,
        shingle_words: int = 5,
        miss_probability: float = 1e-6,
    ):
        if not 0 < threshold < 1 or not 0 < miss_probability < 1 or shingle_words < 1:
            raise ValueError(
                "threshold and miss_probability must be in (0, 1), shingle_words >= 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self._shingle_words = shingle_words
        band_miss_probability = 1 - threshold**_ROWS_PER_BAND
        self.bands = math.ceil(
            math.log(miss_probability) / math.log(band_miss_probability)
        )
        self.least_agreements = [
            _min_signature_matches(n_compared, threshold, miss_probability)
            for n_compared in range(
                _HASHES_PER_BATCH, _SIGNATURE_LENGTH + 1, _HASHES_PER_BATCH
            )
        ]
        # Bands and signatures use separate permutations so candidate selection cannot bias pruning.
        shape = (2, self.bands * _ROWS_PER_BAND + _SIGNATURE_LENGTH)
        factors, self._offsets = np.random.default_rng(0).integers(
            1 << 32, size=shape, dtype="u4"
        )
        self._factors = factors | 1
        self._band_factors = np.full(
            self.bands * _ROWS_PER_BAND, BASE, np.uint64
        ).cumprod()
        self._rolling = RollingHash()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        words = text.lower().split()
        width = max(1, min(len(words), self._shingle_words))
        hashes = np.sort(self._rolling.windows(hash_words(words), width))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray, bytes]:
        """Return a ``SKETCH_TYPE`` tuple: shingle count, 128-bit set hash, buckets, signature."""
        shingles = self.shingles(text)
        values = (shingles >> 32).astype(np.uint32)
        minhashes = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_CHUNK_SIZE):
            permuted = values[start : start + _SHINGLE_CHUNK_SIZE, None] * self._factors
            permuted += self._offsets
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        band_terms = minhashes[_SIGNATURE_LENGTH:] * self._band_factors
        buckets = (
            band_terms.reshape(self.bands, _ROWS_PER_BAND).sum(axis=1).view(np.int64)
        )
        signature = minhashes[:_SIGNATURE_LENGTH].astype(np.uint8).tobytes()
        return len(shingles), xxhash.xxh3_128_digest(shingles), buckets, signature

    def survivors(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter row pairs from two signature matrices to those that may be near duplicates.

        Signatures are compared in batches, and a pair is pruned as soon as its running match count
        makes it too unlikely to meet the threshold. This is BayesLSH-Lite, from Satuluri and
        Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
        """
        match_counts = np.zeros(len(left_rows), np.uint8)
        for batch_index, min_matches in enumerate(self.least_agreements):
            batch = slice(
                batch_index * _HASHES_PER_BATCH, (batch_index + 1) * _HASHES_PER_BATCH
            )
            match_counts += (left[left_rows, batch] == right[right_rows, batch]).sum(
                1, np.uint8
            )
            keep_mask = match_counts >= min_matches
            left_rows = left_rows[keep_mask]
            right_rows = right_rows[keep_mask]
            match_counts = match_counts[keep_mask]
        return left_rows, right_rows

    def are_alike(self, intersection_size, left_size, right_size):
        """Check the exact Jaccard similarity against the threshold using integer arithmetic.

        Accepts numbers, NumPy arrays or Spark columns.
        """
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack signatures into a byte matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, _SIGNATURE_LENGTH
    )


def _min_signature_matches(
    n_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the fewest matches for which ``P(similarity >= threshold) >= miss_probability``.

    The prior on the similarity is uniform, and the posterior is summed over a fine grid.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    match_probability = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    n_matches = np.arange(n_compared + 1)[:, None]
    likelihood = match_probability**n_matches * (1 - match_probability) ** (
        n_compared - n_matches
    )
    posterior = likelihood[:, similarity + 1 / 4000 >= threshold].sum(
        1
    ) / likelihood.sum(1)
    return int(np.argmax(posterior >= miss_probability))
