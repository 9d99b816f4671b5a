"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and an SVM on its Nyström features.

Word similarity is based on shared character subsequences, whose weights decay with each skipped character.
A word with an inserted character therefore keeps most of the original's subsequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from mailroster.llm.batches import lengths_to_offsets, concat_ranges, split_by_size
from mailroster.llm.svm import fit_svm

SHORTEST = 3
LONGEST = 5
MOST_SKIPPED = 2
DECAY = 0.5

_FEATURE_BITS = 21
_LETTERS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class WordSvm:
    """A kernel SVM in primal form, with one weight per subsequence that occurs in the landmarks.

    The cost of scoring a word is therefore independent of the number of landmarks.
    """

    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's signed margin. Values above zero predict the positive class."""
        weight_table = np.zeros(1 << _FEATURE_BITS, np.float32)
        weight_table[self.subsequences] = self.weights
        margins = np.full(len(words), self.bias)
        for start, stop in split_by_size(_padded_lengths(words), _LETTERS_PER_BATCH):
            offsets = lengths_to_offsets(_padded_lengths(words[start:stop]))[:-1]
            scores = squared_weights = np.float32(0)
            for hashes, weights in _iter_subsequences(words[start:stop]):
                scores = scores + weight_table.take(hashes) * weights
                squared_weights = squared_weights + weights * weights
            margins[start:stop] += np.add.reduceat(scores, offsets) / _norms(
                squared_weights, offsets
            )
        return margins


def fit_word_svm(
    words: Sequence[str],
    is_positive: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> WordSvm:
    """Train a support vector machine in the subspace spanned by the landmarks (Williams and Seeger, 2001)."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        subsequence_kernel(landmarks, landmarks).astype(np.float64)
    )
    above_cutoff = eigenvalues > 1e-4 * eigenvalues[-1]
    whitening = (
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    ).astype(np.float32)
    weights, bias = fit_svm(
        subsequence_kernel(words, landmarks) @ whitening, is_positive, costs
    )
    landmark_ids, hashes, values = _extract_features(landmarks)
    subsequences, feature_ids = np.unique(hashes, return_inverse=True)
    return WordSvm(
        subsequences,
        np.bincount(feature_ids, values * (whitening @ weights)[landmark_ids]),
        bias,
    )


def subsequence_kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the word-by-landmark kernel matrix using an inverted index of the landmarks' subsequences."""
    landmark_ids, landmark_hashes, landmark_values = _extract_features(landmarks)
    order = landmark_hashes.argsort()
    landmark_ids = landmark_ids[order]
    landmark_values = landmark_values[order]
    index = lengths_to_offsets(
        np.bincount(landmark_hashes, minlength=1 << _FEATURE_BITS)
    )
    kernel = np.zeros((len(words), len(landmarks)), np.float32)
    for start, stop in split_by_size(_padded_lengths(words), 1024):
        word_ids, hashes, values = _extract_features(words[start:stop])
        counts = index[hashes + 1] - index[hashes]
        matches = concat_ranges(index[hashes], counts)
        flat_indices = (
            np.repeat(word_ids * len(landmarks), counts) + landmark_ids[matches]
        )
        sums = np.bincount(
            flat_indices,
            np.repeat(values, counts) * landmark_values[matches],
            (stop - start) * len(landmarks),
        )
        kernel[start:stop] = sums.reshape(stop - start, -1)
    return kernel


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and normalised weight of every subsequence occurrence."""
    hashes, weights = map(np.array, zip(*_iter_subsequences(words), strict=True))
    lengths = _padded_lengths(words)
    word_ids = np.broadcast_to(
        np.repeat(np.arange(len(words)), lengths), weights.shape
    )[weights > 0]
    norms = _norms((weights * weights).sum(axis=0), lengths_to_offsets(lengths)[:-1])
    return word_ids, hashes[weights > 0], weights[weights > 0] / norms[word_ids]


def _iter_subsequences(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gap pattern, yield the hash and weight of the subsequence starting at each character.

    Words are padded with a space on both sides. Subsequences that would run past the end get zero weight.
    """
    lengths = _padded_lengths(words)
    n_chars = lengths.sum()
    padded_text = "".join(f" {word} " for word in words) + " " * (
        LONGEST + MOST_SKIPPED
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    n_remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_chars)
    in_bounds = {
        span: (n_remaining >= span).astype(np.float32)
        for span in range(SHORTEST, LONGEST + MOST_SKIPPED + 1)
    }

    def extend(
        hashes: np.ndarray, length: int, skipped: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        span = length + skipped
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[span - 1 : span - 1 + n_chars]
        ) * np.uint32(0x9E3779B1)
        if length >= SHORTEST:
            yield hashes >> (32 - _FEATURE_BITS), in_bounds[span] * np.float32(
                DECAY**skipped
            )
        if length < LONGEST:
            for next_skipped in range(skipped, MOST_SKIPPED + 1):
                yield from extend(hashes, length + 1, next_skipped)

    return extend(np.zeros(n_chars, np.uint32), 1, 0)


def _padded_lengths(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words)) + 2


def _norms(squared_weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the L2 norms that scale each word's self-similarity to 1, assuming it has no repeated subsequences."""
    return np.sqrt(np.maximum(np.add.reduceat(squared_weights, offsets), 1))
