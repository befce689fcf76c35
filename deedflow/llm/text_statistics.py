"""Language-agnostic text quality statistics, transformed to be approximately normal.

Counts and lengths are log-transformed. Proportions use the variance-stabilizing arcsine square root
transform, and are smoothed toward zero for texts too short to estimate them reliably.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedflow.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from deedflow.llm.words import Words

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "byte_entropy",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
)

_SENTENCE_MARKS = ".,"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS)
_SHORT_WORD_BYTES = 3
_SMOOTHING_WORDS = 10
_SMOOTHING_BYTES = 60


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Values are finite even for empty texts."""
    data, offsets = from_binary_array(texts)
    text_lengths = np.diff(offsets)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    byte_probs = histograms / np.maximum(text_lengths, 1)[:, None]

    words = Words.of(texts)
    word_counts, (vocabulary, word_codes) = words.counts, words.vocabulary()
    word_lengths = pc.binary_length(words.values).to_numpy()
    repeated_word_counts, top_word_counts = _count_repeats(word_codes, word_counts)
    bigram_counts = np.maximum(word_counts - 1, 0)
    bigram_starts = concat_ranges(words.offsets[:-1], bigram_counts)
    bigram_codes = (
        word_codes[bigram_starts].astype(np.int64) * len(vocabulary)
        + word_codes[bigram_starts + 1]
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_counts = reduce_rows(np.add, is_nonempty, lines.offsets.to_numpy(), np.int64)
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty]

    def char_ratio_feature(characters: str) -> np.ndarray:
        return _arcsine_transform(
            histograms[:, list(characters.encode())].sum(axis=1),
            text_lengths + _SMOOTHING_BYTES,
        )

    def word_ratio_feature(counts: np.ndarray) -> np.ndarray:
        return _arcsine_transform(counts, word_counts + _SMOOTHING_WORDS)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values, words.offsets, np.int64)

    columns = {
        "words": np.log1p(word_counts),
        "word_length": np.log1p(
            sum_per_text(word_lengths) / np.maximum(word_counts, 1)
        ),
        "line_length": np.log1p(word_counts / np.maximum(line_counts, 1)),
        "byte_entropy": -(
            byte_probs * np.log2(np.where(histograms, byte_probs, 1))
        ).sum(axis=1),
        "capitals": char_ratio_feature(string.ascii_uppercase),
        "digits": char_ratio_feature(string.digits),
        "symbols": char_ratio_feature(_SYMBOLS),
        "sentence_marks": char_ratio_feature(_SENTENCE_MARKS),
        "long_words": word_ratio_feature(
            sum_per_text(word_lengths > _SHORT_WORD_BYTES)
        ),
        "repeated_words": word_ratio_feature(repeated_word_counts),
        "commonest_word": word_ratio_feature(top_word_counts),
        "repeated_pairs": word_ratio_feature(
            _count_repeats(bigram_codes, bigram_counts)[0]
        ),
        "repeated_lines": _arcsine_transform(
            _count_repeats(line_codes, line_counts)[0], line_counts + 1
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _arcsine_transform(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / totals))


def _count_repeats(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate codes and the frequency of its most common code."""
    num_codes = int(codes.max(initial=0)) + 1
    keys, frequencies = np.unique(
        lengths_to_row_indices(counts) * num_codes + codes, return_counts=True
    )
    distinct_counts = np.bincount(keys // num_codes, minlength=len(counts))
    return counts - distinct_counts, reduce_rows(
        np.maximum, frequencies, lengths_to_offsets(distinct_counts), np.int64
    )
