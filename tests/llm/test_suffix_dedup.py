import random
import sys
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm import occurrences, suffix_dedup
from deedflow.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from deedflow.llm.bwt import sort_suffixes
from deedflow.llm.suffix_dedup import remove_earlier_matches
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    generate_text,
)


def results(rows):
    columns = ("doc_id", "n_bytes", "n_removed", "removed", "kept_bytes")
    return to_multiset([row[name] for name in columns] for row in rows)


@pytest.mark.parametrize(
    ("count", "longest", "alphabet", "shortest", "block_rows"),
    [
        (1, 1, 2, 1, 4),
        (5, 6, 2, 1, 3),
        (40, 12, 3, 5, 17),
        (60, 9, 256, 1, 99),
        (3, 255, 1, 9, 64),
    ],
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path, count, longest, alphabet, shortest, block_rows
):
    rng = random.Random(0)
    lengths = [rng.randint(0, longest) for _ in range(count - 1)] + [longest]
    strings = [bytes(rng.choices(range(alphabet), k=length)) for length in lengths]
    actual = sort_suffixes(
        *from_binary_array(pa.array(strings)), f"file:{tmp_path}", shortest, block_rows
    )
    expected = sorted(
        (string[start:], -len(string), string_id, start)
        for string_id, string in enumerate(strings)
        for start in range(len(string) - shortest + 1)
    )
    expected_lcp = [
        len(commonprefix([prev[0], curr[0]])) for prev, curr in pairwise(expected)
    ]
    assert list(zip(actual.strings, actual.starts)) == [
        suffix[2:] for suffix in expected
    ]
    assert actual.common.tolist() == [0, *expected_lcp]
    assert list(tmp_path.iterdir()) == []


def test_bwt_avoids_full_comparison_sort_per_column(tmp_path):
    rng, sort_sizes = random.Random(0), []
    strings = [bytes(rng.choices(b"abcd", k=74)) for _ in range(500)]

    def record_sort_size(frame, event, function):
        # NumPy uses a comparison sort for values wider than 16 bits, so only count those.
        if event == "c_call" and function.__qualname__ in (
            "ndarray.sort",
            "ndarray.argsort",
        ):
            sort_sizes.append(function.__self__.size * (function.__self__.itemsize > 2))

    data, offsets = from_binary_array(pa.array(strings))
    original_profiler = sys.getprofile()
    sys.setprofile(record_sort_size)
    try:
        actual = sort_suffixes(data, offsets, f"file:{tmp_path}")
    finally:
        sys.setprofile(original_profiler)
    suffixes = [
        strings[string_id][start:]
        for string_id, start in zip(actual.strings, actual.starts)
    ]
    assert suffixes == sorted(
        string[start:] for string in strings for start in range(74)
    )
    assert sort_sizes and sum(sort_sizes) < 3 * len(data)


def test_matches_require_smaller_doc_id_and_never_span_documents(spark):
    texts = [
        (5, "abcdabcd"),
        (6, "efg"),
        (7, "xbcdaycdefg"),
        (7, "aycd"),
        (2, "é1"),
        (9, "aé1éé"),
    ]
    assert results(
        remove_earlier_matches(documents(spark, texts), 3).collect()
    ) == to_multiset(
        [
            (5, 8, 0, [], b"abcdabcd"),
            (6, 3, 0, [], b"efg"),
            (7, 11, 7, [(1, 5), (8, 11)], b"xycd"),
            (7, 4, 0, [], b"aycd"),
            (2, 3, 0, [], "é1".encode()),
            (9, 8, 3, [(1, 4)], "aéé".encode()),
        ]
    )


def test_edge_case_texts_match_brute_force(spark, awkward):
    rows = remove_earlier_matches(documents(spark, awkward)).collect()
    assert results(rows) == to_multiset(brute_force.earlier_matches(awkward, 50))
    assert_extra_columns_preserved(rows)


def test_frequent_anchors_and_oversized_shards_do_not_affect_results(
    spark, awkward, settings, as_if_large, monkeypatch
):
    short_docs = [(doc_id, text) for doc_id, text in awkward if len(text or "") < 5000]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "6"})
    monkeypatch.setattr(occurrences, "_HELD_ENTRIES", 20)
    monkeypatch.setattr(suffix_dedup, "_SHARD_PIECES", 80)
    rows = remove_earlier_matches(
        documents(spark, short_docs), width=16, crowded=9
    ).collect()
    assert results(rows) == to_multiset(brute_force.earlier_matches(short_docs, 16))


@pytest.mark.parametrize("crowded", [2, 50_000])
def test_passage_repeated_within_batch_is_partitioned_once(crowded):
    passage = generate_text(random.Random(0), 60)

    def partition_copies(n_copies):
        texts = pa.array([passage] * n_copies)
        row_ids = np.arange(n_copies)
        offsets = lengths_to_offsets(suffix_dedup._anchors(50, texts).sizes)
        counts = to_binary_array(
            np.full(offsets[-1], 2, occurrences.COUNT_DTYPE), offsets
        )
        columns = {"number": row_ids, "rank": -row_ids, "text": texts, "counts": counts}
        resolved, *batches = suffix_dedup._deal_pieces(
            50, crowded, 4, [pa.record_batch(columns)]
        )
        return resolved, sum(
            len(from_binary_array(batch["data"])[0]) for batch in batches
        )

    resolved, payload_bytes = partition_copies(1000)
    assert payload_bytes == partition_copies(1)[1]
    assert resolved["number"].tolist() == list(range(999))
    assert resolved["spans"].to_pylist() == [[len(passage.encode())]] * 999
    assert np.unique(resolved["shard"], return_counts=True)[1].max() < 50


def test_empty_input_returns_no_rows_and_invalid_width_raises(spark):
    assert remove_earlier_matches(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_earlier_matches(documents(spark, []), 171)
