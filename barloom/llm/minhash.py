"""Shingling, MinHash LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012), using the variant that verifies the remaining candidates exactly.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from barloom.llm.corpus import WHITESPACE_WORD_PATTERN
from barloom.llm.ragged import lengths_to_offsets, split_words, build_translation_table
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
SIGNATURE_SCHEMA = "buckets array<bigint>, signature binary"
# Signatures are compared in BATCHES batches of BATCH_SIZE one-byte hashes.
BATCHES, BATCH_SIZE = 8, 32

_WORD_TRANSLATION_TABLE = build_translation_table(WHITESPACE_WORD_PATTERN)
# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each 64-bit hash state. The result depends on the order in which values are added."""
    mixed = (state ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _compute_minhashes(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a MinHash matrix with one row per hash function and one column per set. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    shingles = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    non_empty_indices = np.flatnonzero(sizes)
    minhashes = np.zeros((num_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in enumerate(
        np.random.default_rng(seed).integers(2**32, size=num_hashes, dtype=np.uint32)
    ):
        minhashes[row, non_empty_indices] = np.minimum.reduceat(
            np.multiply(shingles, multiplier | 1, out=permuted), starts
        )
    return minhashes


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``miss`` bounds the false negative rate for pairs exactly at the threshold; the rate is much lower for more
    similar pairs. This error budget is split equally between banding and pruning. Pairs below the threshold never
    match.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-6
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                "Sizes must be positive, percent from 1 to 100, and miss between 0 and 1."
            )

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss / 2, band_miss_probability))
            if band_miss_probability
            else 1
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to remain a candidate.

        Under a uniform prior, the posterior probability of a match rate of at least ``t``, given ``m`` matches in
        ``n``, equals the probability of at most ``m`` successes in ``n + 1`` trials at rate ``t``. Pruning when it is
        below ``(1 - t)`` times the per-batch ``miss`` budget stays within that budget regardless of the true prior.
        """
        threshold, min_matches = self.percent / 100, []
        for trials in range(BATCH_SIZE + 1, BATCHES * BATCH_SIZE + 2, BATCH_SIZE):
            binomial_pmf = (
                math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
                for k in range(trials)
            )
            min_matches.append(
                bisect_left(
                    list(accumulate(binomial_pmf)),
                    (1 - threshold) * self.miss / 2 / BATCHES,
                )
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A non-empty text has at least one shingle."""
        words, offsets = split_words(texts, _WORD_TRANSLATION_TABLE)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        hashes_by_width = [np.zeros(len(word_hashes) + 1, np.uint64)]
        for step in range(self.shingle_words):
            hashes_by_width.append(
                _combine_hashes(hashes_by_width[-1][:-1], word_hashes[step:])
            )

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if start == end:
                return word_hashes[:0]
            width = min(self.shingle_words, end - start)
            sorted_hashes = np.sort(hashes_by_width[width][start : end - width + 1])
            return sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]

        return [
            get_distinct_shingles(start, end)
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(shingles) for shingles in sets]),
            np.concatenate(sets).view(np.int64),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: shingle count, 128-bit set hash and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        sizes = pa.array(map(len, sets))
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets))
        columns = [sizes, fingerprints, self._buckets(sets)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct per text: LSH buckets and an independent set of one-byte MinHashes.

        Byte collisions only make pruning more conservative.
        """
        sets = self.shingle_sets(texts)
        minhashes = _compute_minhashes(sets, BATCHES * BATCH_SIZE, seed=2)
        signature_bytes = pa.array(
            [column.tobytes() for column in (minhashes >> 1).astype(np.uint8).T]
        )
        return pa.StructArray.from_arrays(
            [self._buckets(sets), signature_bytes], ["buckets", "signature"]
        )

    def _buckets(self, sets: list[np.ndarray]) -> pa.Array:
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in _compute_minhashes(
            sets, self.band_rows * self.bands, seed=1
        ).reshape(self.band_rows, self.bands, -1):
            buckets = _combine_hashes(buckets, row)
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * self.bands, buckets.T.ravel().view(np.int64)
        )

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the pruning test against the query signature after every batch."""
        match_counts = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            match_counts = match_counts + (
                signatures[candidates, batch] == signatures[query_index, batch]
            ).sum(axis=1)
            candidates = candidates[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
            if not len(candidates):
                break
        return candidates

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
