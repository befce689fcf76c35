"""Tokenize texts into a binary column of little-endian uint32 token IDs."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from deedflow.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from deedflow.llm.documents import text_or_empty
from deedflow.llm.tasks import Columns, chunks, make_text_udf
from deedflow.llm.words import WHITESPACE, Words, as_strings

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_ENCODE_CHUNK_BYTES = 64 << 10
_CACHE_BYTES = 64 << 20
_PROBE_WORDS = ("One", "word,", "it's", "42", "naïve", "(text)", "end.")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(df: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add an `ids` column: the token IDs of `text`, without special tokens, followed by `eos_id`.

    Null or empty text yields only `eos_id`. The `tokenizers` file is read on the driver and
    broadcast to the executors.
    """
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    job_id = uuid4().hex

    def tokenize(texts: pa.Array) -> Columns:
        return {
            "ids": _get_cached_encoder(job_id, tokenizer_broadcast.value).encode(texts)
        }

    ids = make_text_udf(df.sparkSession, tokenize, "ids BINARY", _CHUNK_BYTES)(
        text_or_empty()
    )["ids"]
    return df.withColumn(
        "ids", concat(ids, lit(np.array(eos_id, TOKEN_ID_DTYPE).tobytes()))
    )


class Encoder:
    """Text encoder that caches token IDs per word if the tokenizer discards whitespace.

    With such a tokenizer, a text's IDs are the concatenation of its words' IDs. Most words recur
    often, so a size-limited cache makes encoding about ten times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        per_word_ids = b"".join(self._encode_whole(pa.array(_PROBE_WORDS)).to_pylist())
        probe_texts = pa.array(
            [space.join(["", *_PROBE_WORDS, space]) for space in WHITESPACE]
        )
        self.word_by_word = set(self._encode_whole(probe_texts).to_pylist()) == {
            per_word_ids
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.word_by_word:
            return self._encode_whole(texts)
        words = Words.of(texts)
        vocabulary, codes = words.vocabulary()
        data, offsets = from_binary_array(self._word_ids(vocabulary).take(codes))
        return to_binary_array(data, offsets[words.offsets])

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        cached_ids = self._known["ids"].filter(vocab_indices.is_valid())
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_ids = self._encode_whole(new_words)
        if len(new_words) and self._known.get_total_buffer_size() < _CACHE_BYTES:
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], pa.binary())]
        for chunk in chunks(texts, _ENCODE_CHUNK_BYTES):
            strings = as_strings(texts[chunk])
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            encoded_chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), offsets
                )
            )
        return pa.concat_arrays(encoded_chunks)


@lru_cache(maxsize=1)
def _get_cached_encoder(job_id: str, tokenizer_json: str) -> Encoder:
    """Return the encoder shared by all of a job's tasks on this Python worker."""
    return Encoder(tokenizer_json)
