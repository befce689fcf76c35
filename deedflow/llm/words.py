"""Split batches of texts into words on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from deedflow.llm.arrays import lengths_to_offsets, reduce_rows

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        values = parts.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        counts = reduce_rows(np.add, is_word, parts.offsets.to_numpy(), np.int64)
        return cls(
            values if is_word.all() else values.filter(is_word),
            lengths_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape (2, num_words)."""
        distinct_words, codes = self.vocabulary()
        digests = b"".join(
            map(xxh3_128_digest, distinct_words.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(codes, axis=1)


def as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]
