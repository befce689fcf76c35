import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deedflow.llm import packing
from deedflow.llm.packing import SequenceLimits
from deedflow.llm.tokens import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path
from tests.llm.made_up import assert_extra_columns_preserved, to_multiset, documents

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def as_ids(data):
    return np.frombuffer(data, TOKEN_ID_DTYPE).tolist()


def collect_and_validate_sequences(rows, limits):
    """Return each sequence's pieces in order, asserting they are contiguous and within all limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            piece.length or 0 for piece in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert sum(piece.length or 0 for piece in pieces) <= limits.tokens
        assert sum(piece.loss_tokens or 0 for piece in pieces) <= limits.loss_tokens
        assert len(pieces) <= limits.segments
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(name, by_word):
    path = resolve_tokenizer_path(f"{name}.json")
    rng = random.Random(0)
    parts = [
        *"aeΣİß'sd1.\u0301\u00a0\u2003\x1c\0 \t\n\x0b😀中",
        "<|endoftext|>",
        "'ll",
        "word",
    ]
    encoder = Encoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    assert encoder.word_by_word == by_word
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(as_ids, encoder.encode(pa.array(texts)).to_pylist())) == expected
        )


def test_dot_product_heuristic_packs_complementary_items_together():
    demands = np.array([[7, 7, 3, 3, 3], [1, 1, 6, 6, 3]])
    assert list(packing.fill_bins(demands, np.array([10, 7]))) == [[2, 0], [3, 1], [4]]
    with pytest.raises(ValueError):
        list(packing.fill_bins(demands, np.array([10, 5])))


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(500, 99, 500),
        SequenceLimits(500, 3, 500),
        SequenceLimits(500, 99, 150),
    ],
)
def test_packing_is_near_optimal_for_each_binding_limit(spark, limits):
    rng = random.Random(0)
    lengths = [rng.randint(1, 150) for _ in range(1500)]
    sizes = [(i, length, rng.randint(0, length)) for i, length in enumerate(lengths)]
    sizes += [(None, 50, 10)] * 750 + [(1, None, None)]
    pieces = documents(spark, sizes, "doc_id BIGINT, length BIGINT, loss_tokens BIGINT")
    rows = packing.pack_pieces(pieces, limits, pool_size=600).collect()

    _, tokens, loss_tokens = np.array(
        [[value or 0 for value in size] for size in sizes]
    ).sum(axis=0)
    lower_bound = max(
        tokens / limits.tokens,
        len(sizes) / limits.segments,
        loss_tokens / limits.loss_tokens,
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(sizes)
    assert len(collect_and_validate_sequences(rows, limits)) <= 1.12 * lower_bound
    assert_extra_columns_preserved(rows)


def test_sequences_contain_every_document_token_exactly_once(
    spark, awkward, vocabulary, encode
):
    limits = SequenceLimits(tokens=300, segments=5, loss_tokens=300)
    pieces = packing.tokenize_documents(
        documents(spark, awkward), vocabulary, END, limits
    )
    packed = packing.pack_pieces(pieces, limits)
    rows = packed.collect()

    encoded = [(doc_id, encode(text)) for doc_id, text in awkward]
    assert to_multiset(
        (row.doc_id, row.doc_tokens, row.start, as_ids(row.ids)) for row in rows
    ) == to_multiset(
        (doc_id, len(ids), start, ids[start : start + 300])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 300)
    )
    expected = collect_and_validate_sequences(rows, limits)
    for sequence in packing.build_sequences(packed, limits, pad_id=70_000).collect():
        sequence_pieces = expected.pop(sequence.sequence_id)
        ids = as_ids(b"".join(piece.ids for piece in sequence_pieces))
        padding = 0 if len(ids).bit_count() == 1 else 300 - len(ids)
        assert as_ids(sequence.ids) == ids + [70_000] * padding
        assert sequence.offsets == [piece.offset for piece in sequence_pieces]
    assert not expected


def test_loss_applies_only_to_assistant_turns_and_only_oversized_chats_are_split(
    spark, vocabulary, encode
):
    # Synthetic chat turns.
    chats = {
        1: [("user", "what is a lease"), ("assistant", "a contract"), (None, None)],
        2: [("user", "tell me more " * 20), ("assistant", "no")],
        None: [("assistant", "one two three four five six seven eight nine ten")],
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, messages in chats.items()
        for i, turn in enumerate(messages)
    ]
    schema = "conv_id INT, turn INT, role STRING, text STRING"
    turns_df = documents(spark, turns[::-1] + turns[:1], schema)
    rows = packing.tokenize_conversations(
        turns_df, vocabulary, END, SequenceLimits(32, 4, 8)
    ).collect()

    expected = []
    for conv_id, chunk_size in {1: 32, 2: 32, None: 8}.items():
        tokens_with_mask = [
            (token_id, role == "assistant")
            for role, text in chats[conv_id]
            for token_id in encode(text)
        ]
        for start in range(0, len(tokens_with_mask), chunk_size):
            ids, mask = zip(*tokens_with_mask[start : start + chunk_size])
            expected.append((conv_id, start, len(ids), sum(mask), ids, bytes(mask)))
    assert to_multiset(
        (*row[:4], as_ids(row.ids), row.loss_mask) for row in rows
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    pieces = packing.tokenize_documents(
        documents(spark, []), vocabulary, END, SequenceLimits()
    )
    assert (
        packing.build_sequences(
            packing.pack_pieces(pieces, SequenceLimits()), SequenceLimits()
        ).collect()
        == []
    )
