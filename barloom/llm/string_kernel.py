"""A support vector machine over words, with a gap-weighted subsequence kernel.

Word similarity is based on shared three-character subsequences, each down-weighted by the number of characters it
skips (Lodhi et al., "Text Classification using String Kernels", 2002). The kernel is only evaluated against
a few hundred landmark words (Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2001).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.ragged import (
    code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of characters a subsequence may skip, and the factor applied to its weight for each one.
MOST_SKIPPED, DECAY = 2, 0.7
# The normalised kernel is raised to this power, so that words sharing only a syllable have near-zero similarity.
DEGREE = 3

# Word boundary markers, which distinguish an offensive word from a longer word that contains it.
_START, _END = "\x02", "\x03"
_FEATURE_BITS = 20
_SKIP_BITS = MOST_SKIPPED.bit_length()
_MULTIPLIERS = np.random.default_rng(0).integers(
    2**32, size=3, dtype=np.uint32
) | np.uint32(1)
_WORDS_PER_BLOCK = 512


def _hash_subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word's subsequences into a sparse unit vector, returned in COO form as (word, feature, weight)."""
    codes, lengths = code_points(
        pc.binary_join_element_wise(_START, words.cast(pa.string()), _END, "")
    )
    word_keys = lengths_to_segment_ids(lengths) << (_FEATURE_BITS + _SKIP_BITS)
    first, second, third = (codes * multiplier for multiplier in _MULTIPLIERS)
    packed_keys = []
    for middle, last in combinations(range(1, MOST_SKIPPED + 3), 2):
        count = max(len(codes) - last, 0)
        feature_ids = (
            first[:count] + second[middle : middle + count] + third[last:]
        ) >> (32 - _FEATURE_BITS)
        packed_keys.append(
            (word_keys[:count] | (feature_ids << _SKIP_BITS | last - 2))[
                word_keys[:count] == word_keys[last:]
            ]
        )
    packed_keys = np.sort(np.concatenate(packed_keys))

    entries = packed_keys >> _SKIP_BITS
    is_first_occurrence = np.diff(entries, prepend=-1) != 0
    decays = DECAY ** np.arange(MOST_SKIPPED + 1)
    weights = np.bincount(
        np.cumsum(is_first_occurrence) - 1, decays[packed_keys & (1 << _SKIP_BITS) - 1]
    )
    entries = entries[is_first_occurrence]
    word_ids = entries >> _FEATURE_BITS
    return (
        word_ids,
        entries & (1 << _FEATURE_BITS) - 1,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkIndex:
    """An inverted index from hashed subsequences to landmark words."""

    def __init__(self, words: Sequence[str]):
        landmark_ids, feature_ids, weights = _hash_subsequences(
            pa.array(words, pa.string())
        )
        order = np.argsort(feature_ids, kind="stable")
        self._size = len(words)
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(feature_ids, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks, one block of rows at a time."""
        for start in range(0, len(words), _WORDS_PER_BLOCK):
            block = words[start : start + _WORDS_PER_BLOCK]
            word_ids, feature_ids, weights = _hash_subsequences(block)
            posting_starts = self._offsets[feature_ids]
            posting_counts = self._offsets[feature_ids + 1] - posting_starts
            matched = np.flatnonzero(posting_counts)
            entries = np.repeat(matched, posting_counts[matched])
            postings = concat_ranges(posting_starts[matched], posting_counts[matched])
            flat_indices = word_ids[entries] * self._size + self._landmark[postings]
            cosines = np.bincount(
                flat_indices,
                weights[entries] * self._weight[postings],
                len(block) * self._size,
            )
            kernel = cosines = cosines.astype(np.float32).reshape(
                len(block), self._size
            )
            for _ in range(DEGREE - 1):
                kernel = kernel * cosines
            yield kernel

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        return np.vstack(list(self.kernel_blocks(pa.array(words, pa.string()))))


@dataclass(frozen=True)
class WordSVM:
    """A kernel SVM whose margin is ``bias`` plus the coefficient-weighted sum of a word's landmark kernel values."""

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    def margins(self, words: pa.Array) -> np.ndarray:
        if not self.landmarks or not len(words):
            return np.full(len(words), self.bias)
        coefficients = np.array(self.coefficients)
        blocks = LandmarkIndex(self.landmarks).kernel_blocks(words)
        # Unlike a BLAS product, einsum sums each row in the same order regardless of its position in the block.
        return (
            np.concatenate(
                [np.einsum("wl,l->w", kernel, coefficients) for kernel in blocks]
            )
            + self.bias
        )


def fit_svm(
    words: Sequence[str], signed_weights: Sequence[float], landmarks: Sequence[str]
) -> WordSVM:
    """Fit an SVM with squared hinge loss. Each weight's sign is the class label and its magnitude the sample weight."""
    index = LandmarkIndex(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(index.kernel(landmarks).astype(float))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack([index.kernel(words) @ whitening, np.ones(len(words))])
    coef = _solve_newton(features, np.sign(signed_weights), np.abs(signed_weights))
    return WordSVM(
        tuple(landmarks), tuple((whitening @ coef[:-1]).tolist()), float(coef[-1])
    )


def _solve_newton(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal problem with damped Newton steps, each a ridge regression on the margin-violating samples."""

    def loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + sample_weights @ np.maximum(1 - labels * (features @ coef), 0) ** 2
        )

    coef = np.zeros(features.shape[1])
    while True:
        violates_margin = labels * (features @ coef) < 1
        sqrt_weights = np.sqrt(sample_weights[violates_margin])
        weighted = features[violates_margin] * sqrt_weights[:, None]
        ridge_coef = np.linalg.solve(
            weighted.T @ weighted + np.eye(len(coef)),
            weighted.T @ (sqrt_weights * labels[violates_margin]),
        )
        next_coef = min(
            (coef + (ridge_coef - coef) / 2**halvings for halvings in range(6)),
            key=loss,
        )
        if loss(next_coef) > loss(coef) * (1 - 1e-4):
            return next_coef
        coef = next_coef
