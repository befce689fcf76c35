"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
N-grams are the rows of a matrix of code points, whose last column is the predicted character.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from deedflow.llm.arrays import GOLDEN_GAMMA, mix64

ALPHABET_SIZE = sys.maxunicode + 1
DISCOUNT_RANGE = (0.1, 0.9)
DEFAULT_DISCOUNT = 0.75


class HashArray(NamedTuple):
    """Lookup table stored as parallel arrays of sorted hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, self.values.dtype)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramOrder(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for a single order."""

    discounted: HashArray
    left_over: HashArray


Model = Sequence[NgramOrder]


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a model from distinct n-grams and their counts, returning the lowest order first.

    Lower orders use continuation counts: the number of distinct characters preceding each n-gram.
    """
    orders = []
    while ngrams.shape[1]:
        hashes = hash_ngrams(ngrams)
        hashes, first_indices, ngram_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_indices]
        counts = np.bincount(ngram_ids, counts)
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        discount = _estimate_discount(counts)
        discounted_probs = (counts - discount) / totals[context_ids]
        backoff_weights = discount * np.bincount(context_ids) / totals
        orders.append(
            NgramOrder(
                HashArray(hashes, discounted_probs.astype(np.float32)),
                HashArray(contexts, backoff_weights.astype(np.float32)),
            )
        )
        ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
    return orders[::-1]


def compute_probabilities(
    models: Sequence[Model], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
    keys = [np.unique(hash_ngrams(suffix), return_inverse=True) for suffix in suffixes]
    contexts = [
        np.unique(hash_ngrams(suffix[:, :-1]), return_inverse=True)
        for suffix in suffixes
    ]
    for model in models:
        probabilities = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, (key, key_ids), (context, context_ids) in zip(
            model, keys, contexts, strict=True
        ):
            probabilities *= order.left_over.get(context, 1)[context_ids]
            probabilities += order.discounted.get(key, 0)[key_ids]
        yield probabilities


def get_lookup_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct hashes that `compute_probabilities` looks up for these n-grams."""
    suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
    parts = [part for suffix in suffixes for part in (suffix, suffix[:, :-1])]
    return np.unique(np.concatenate([hash_ngrams(part) for part in parts]))


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), GOLDEN_GAMMA, np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def _estimate_discount(counts: np.ndarray) -> float:
    """Return Ney's discount estimate, clipped to avoid extreme values on small samples."""
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return (
        float(np.clip(n1 / (n1 + 2 * n2), *DISCOUNT_RANGE)) if n1 else DEFAULT_DISCOUNT
    )
