"""A word-level support vector machine (SVM) with a subsequence kernel and the Nystroem approximation.

The kernel (Lodhi et al., 2002) compares two words by their shared subsequences of three to five characters, with a
decay factor for each skipped character. This makes it robust to inserting or deleting a letter.

The SVM is trained in the span of a few hundred landmark words (Williams and Seeger, 2001). Its decision function is
a weighted sum of kernel values against the landmarks, precomputed as one weight per hashed subsequence, so the
scoring cost is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_slices

_SHORTEST = 3
_LONGEST = 5
_MAX_SKIPS = 2
_DECAY = 0.7
_SLOT_BITS = 22
# An odd number near 2^32 divided by the golden ratio.
_HASH_BASE = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**15


class _EncodedWords:
    """Words encoded as a flat array of code points, with start and end markers around each word."""

    def __init__(self, words: pa.Array) -> None:
        sizes = pc.utf8_length(words).to_numpy() + 2
        delimited = (
            "\x02"
            + "\x03\x02".join(words.to_numpy(zero_copy_only=False))
            + "\x03" * (_LONGEST + _MAX_SKIPS)
        )
        self.offsets = lengths_to_offsets(sizes)
        self._sizes = sizes
        self._codes = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
        self._room = np.minimum(
            np.repeat(self.offsets[1:], sizes) - np.arange(self.offsets[-1]), 99
        ).astype(np.int8)

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield each gap pattern's hash slot per position, a mask of where it fits within the word, and its weight."""
        size = self.offsets[-1]
        stack = [(self._codes[:size] * _HASH_BASE, 1, 1)]
        while stack:
            hashes, length, span = stack.pop()
            if length >= _SHORTEST:
                yield hashes >> np.uint32(
                    32 - _SLOT_BITS
                ), self._room >= span, _DECAY ** (span - length)
            if length < _LONGEST:
                mixed = hashes ^ (hashes >> np.uint32(15))
                for last in range(span, length + _MAX_SKIPS + 1):
                    stack.append(
                        (
                            (mixed + self._codes[last : last + size]) * _HASH_BASE,
                            length + 1,
                            last + 1,
                        )
                    )

    def norms(self) -> np.ndarray:
        """Compute each feature vector's L2 norm from the word length alone, assuming no subsequence repeats."""
        squared_norms = np.zeros(len(self._sizes))
        for length in range(_SHORTEST, _LONGEST + 1):
            num_patterns = 1
            for skips in range(_MAX_SKIPS + 1):
                squared_norms += (
                    num_patterns
                    * _DECAY ** (2 * skips)
                    * np.maximum(self._sizes - length - skips + 1, 0)
                )
                num_patterns = num_patterns * (length - 1 + skips) // (skips + 1)
        return np.sqrt(np.maximum(squared_norms, 1))


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalised feature vectors in sparse COO format: word indices, hash slots and values."""
    encoded = _EncodedWords(words)
    word_indices = np.repeat(np.arange(len(words)), np.diff(encoded.offsets))
    norms = encoded.norms()
    features = (
        (word_indices[mask], slots[mask], weight)
        for slots, mask, weight in encoded.subsequences()
    )
    entries = [(rows, slots, weight / norms[rows]) for rows, slots, weight in features]
    return tuple(map(np.concatenate, zip(*entries)))


def compute_kernel(words: pa.Array, other_words: pa.Array) -> np.ndarray:
    """Compute the kernel matrix between ``words`` and ``other_words``."""
    entries = _extract_features(other_words)
    columns, slots, values = (part[np.argsort(entries[1])] for part in entries)
    blocks = []
    for batch in iter_text_slices([words], 2**9):
        rows, batch_slots, batch_values = _extract_features(batch)
        match_starts = np.searchsorted(slots, batch_slots)
        match_counts = np.searchsorted(slots, batch_slots, "right") - match_starts
        match_indices = concat_ranges(match_starts, match_counts)
        flat_indices = (
            np.repeat(rows * len(other_words), match_counts) + columns[match_indices]
        )
        products = np.repeat(batch_values, match_counts) * values[match_indices]
        blocks.append(
            np.bincount(flat_indices, products, len(batch) * len(other_words)).reshape(
                len(batch), -1
            )
        )
    return np.concatenate(blocks)


@dataclass
class KernelMachine:
    """A kernel SVM that computes a word's margin as ``kernel(word, landmarks) @ coefficients + bias``."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    @cached_property
    def _weights(self) -> np.ndarray:
        word_indices, slots, values = _extract_features(
            pa.array(self.landmarks, pa.string())
        )
        return np.bincount(
            slots, values * self.coefficients[word_indices], 2**_SLOT_BITS
        ).astype(np.float32)

    def margins(self, words: pa.Array) -> np.ndarray:
        blocks = [np.zeros(0)]
        for batch in iter_text_slices([words], _SLICE_BYTES):
            encoded = _EncodedWords(batch)
            totals = np.zeros(encoded.offsets[-1], np.float32)
            for slots, mask, weight in encoded.subsequences():
                totals += self._weights.take(slots) * mask * np.float32(weight)
            blocks.append(
                np.add.reduceat(totals, encoded.offsets[:-1], dtype=np.float64)
                / encoded.norms()
            )
        return np.concatenate(blocks) + self.bias

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_weights"}


def train_machine(
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    max_landmarks: int,
    num_passes: int = 4,
) -> KernelMachine:
    """Train an SVM on words with ``labels`` of 1 or -1, using squared hinge loss weighted by ``costs``.

    Nearly all negative words lie far from the decision boundary, so training uses hard example mining: each pass fits
    a working set and extends it with the worst margin violators. Half the landmarks are the highest-cost positive
    words, and each pass adds its worst violators to them.
    """
    by_cost = np.argsort(-costs, kind="stable")
    positive = by_cost[labels[by_cost] > 0]
    negative = by_cost[labels[by_cost] < 0]
    if not len(positive) or not len(negative):
        return KernelMachine([], np.zeros(0), -1.0)
    working_set = positive[: 4 * max_landmarks]
    landmark_idx = positive[: max_landmarks // 2]
    hard_idx = negative
    for _ in range(num_passes):
        working_set = np.union1d(working_set, hard_idx[: 2 * max_landmarks])
        landmark_idx = np.append(
            landmark_idx,
            hard_idx[~np.isin(hard_idx, landmark_idx)][
                : max_landmarks // (2 * num_passes)
            ],
        )
        svm = _fit_nystrom(
            words.take(working_set),
            labels[working_set],
            costs[working_set],
            words.take(landmark_idx),
        )
        losses = costs * np.maximum(1 - labels * svm.margins(words), 0) ** 2
        hard_idx = np.argsort(-losses, kind="stable")[: np.count_nonzero(losses)]
    return svm


def _fit_nystrom(
    words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelMachine:
    """Map words to Nystroem features that approximate the kernel, then fit a linear SVM with Newton's method."""
    eigenvalues, eigenvectors = np.linalg.eigh(compute_kernel(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    features[:, :-1] = compute_kernel(words, landmarks) @ whitening

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(30):
        active = labels * (features @ weights) < 1
        sqrt_costs = np.sqrt(costs[active], dtype=np.float32)
        scaled = features[active] * sqrt_costs[:, None]
        target = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(weights)),
            (sqrt_costs * labels[active]) @ scaled,
        )
        best = min(
            (
                weights + (target - weights).astype(np.float32) / 2**halvings
                for halvings in range(6)
            ),
            key=objective,
        )
        if objective(best) > objective(weights) * (1 - 1e-3):
            break
        weights = best
    return KernelMachine(
        landmarks.to_pylist(), whitening @ weights[:-1], float(weights[-1])
    )
