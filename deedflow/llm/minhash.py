"""Word shingling, min-max hash signatures, and exact Jaccard comparison of shingle sets.

See Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Under a random permutation, the
probability that two sets have the same minimum equals their Jaccard similarity, and the same holds
for the maximum. Keeping both gives a signature of the same length from half as many permutations,
with a slightly lower variance.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    rolling_hashes,
    run_start_mask,
)
from deedflow.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for shingling and locality-sensitive hashing (LSH).

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` percent.

    A band holds the minimum and maximum under `band_permutations` permutations. The defaults give
    a false negative rate of about 3e-9 at 80 percent; lower thresholds need shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_permutations: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_permutations, self.percent)
            < 1
        ):
            raise ValueError(
                "shingles, bands, permutations and the percentage must be positive"
            )

    def miss_chance(self) -> float:
        """Return the probability that two large sets exactly at the threshold share no band."""
        return (1 - (self.percent / 100) ** (2 * self.band_permutations)) ** self.bands


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, and their offsets."""
    words = Words.of(pc.ascii_lower(texts))
    values, starts, sizes = _pad_short_texts(
        words.hashes()[0], words.counts, shingle_words
    )
    return _deduplicate_per_row(
        mix64(rolling_hashes(values, shingle_words).take(starts)), sizes
    )


def exact_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_shingles`, but return dense, collision-free shingle IDs instead of hashes.

    Each shingle is encoded as an integer whose digits are its word IDs, and is reindexed before it
    can overflow. This takes a fraction of the memory of a hash table of the shingles.
    """
    words = Words.of(pc.ascii_lower(texts))
    values, starts, sizes = _pad_short_texts(
        words.vocabulary()[1] + 1, words.counts, shingle_words
    )
    shingles = np.zeros(len(starts), np.int64)
    base = int(values.max(initial=0)) + 1
    for word_index in range(shingle_words):
        if (int(shingles.max(initial=0)) + 1) * base > 2**63:
            shingles = np.unique(shingles, return_inverse=True)[1]
        shingles *= base
        shingles += values[word_index:].take(starts)
    return _deduplicate_per_row(np.unique(shingles, return_inverse=True)[1], sizes)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Return each set's minimum and maximum under each permutation, or zeros for an empty set."""
    multipliers, addends = (
        _random_uint64(seed, 2 * permutations).astype(np.uint32).reshape(2, -1)
    )
    non_empty = offsets[:-1] < offsets[1:]
    starts = offsets[:-1][non_empty]
    values = hashes.astype(np.uint32)
    extremes = np.empty((permutations, 2, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for (minima, maxima), multiplier, addend in zip(extremes, multipliers | 1, addends):
        np.multiply(values, multiplier, out=permuted)
        permuted += addend
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    result = np.zeros((len(non_empty), 2 * permutations), np.uint32)
    result[non_empty] = extremes.reshape(2 * permutations, -1).T
    return result


def compute_band_keys(
    hashes: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a row of LSH bucket keys for each set. Different bands use different keys."""
    permutations = similarity.bands * similarity.band_permutations
    terms = compute_signatures(hashes, offsets, permutations, similarity.seed).astype(
        np.uint64
    )
    terms *= _random_uint64(similarity.seed + 1, 2 * permutations) | 1
    return terms.reshape(len(terms), similarity.bands, -1).sum(axis=2).view(np.int64)


def merge_similar_labels(
    texts: pa.Array,
    bands: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the labels of similar texts that share a band key and have different `sides` values.

    Returns the smallest label in each text's connected component. Already connected texts are never
    compared, and candidates with the most matching bands are checked first, so a cluster of
    near-duplicates takes linear time.
    """
    shingles, offsets = exact_sets(texts, similarity.shingle_words)
    sizes, labels = np.diff(offsets), labels.copy()
    shingle_mask = np.zeros(shingles.max(initial=0) + 1, bool)
    for i in range(1, len(labels)):
        candidates = np.flatnonzero((labels[:i] != labels[i]) & (sides[:i] != sides[i]))
        band_matches = np.count_nonzero(bands[candidates] == bands[i], axis=1)
        candidates = candidates[
            np.argsort(-band_matches)[: np.count_nonzero(band_matches)]
        ]
        current_shingles = shingles[offsets[i] : offsets[i + 1]]
        batch_size = 1
        shingle_mask[current_shingles] = True
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            found = shingle_mask.take(
                shingles.take(concat_ranges(offsets[batch], sizes[batch]))
            )
            intersection = reduce_rows(
                np.add, found, lengths_to_offsets(sizes[batch]), np.int64
            )
            union = sizes[batch] + sizes[i] - intersection
            for label in np.unique(
                labels[batch[100 * intersection >= similarity.percent * union]]
            ):
                labels[labels == max(label, labels[i])] = min(label, labels[i])
            candidates = candidates[labels[candidates] != labels[i]]
            batch_size = 8 * batch_size
        shingle_mask[current_shingles] = False
    return labels


def _random_uint64(seed: int, count: int) -> np.ndarray:
    return mix64(
        mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed % 2**64)
    )


def _pad_short_texts(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short, non-empty texts to the width of one shingle.

    Returns the padded values, each shingle's start index, and the number of shingles per text.
    """
    lengths = np.where(counts, np.maximum(counts, width), 0)
    offsets = lengths_to_offsets(lengths)
    sizes = np.maximum(lengths - width + 1, 0)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = values
    return padded, concat_ranges(offsets[:-1], sizes), sizes


def _deduplicate_per_row(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets):
        values[start:end].sort()
    is_first = run_start_mask(values, lengths_to_row_indices(sizes))
    return values[is_first], lengths_to_offsets(
        reduce_rows(np.add, is_first, offsets, np.int64)
    )
