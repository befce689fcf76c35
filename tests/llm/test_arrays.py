import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm import arrays
from deedflow.llm.tasks import chunks
from deedflow.llm.words import Words
from tests.llm import brute_force

quick_settings = settings(deadline=None, database=None, max_examples=60)
texts_strategy = st.lists(
    st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0\0😀", max_size=12), max_size=8
)


@quick_settings
@given(texts_strategy)
def test_words_split_on_ascii_whitespace_only(values):
    words = Words.of(pa.array(["skipped by the slice", *values])[1:])
    expected = [brute_force.words(text) for text in values]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values.to_pylist() == sum(expected, [])


@quick_settings
@given(texts_strategy)
def test_binary_array_round_trip(values):
    column = pa.array(["skipped by the slice", *values, None])[1:]
    encoded = [text.encode() for text in values]
    assert arrays.to_binary_array(*arrays.from_binary_array(column)).to_pylist() == [
        *encoded,
        b"",
    ]


@quick_settings
@given(texts_strategy, st.integers(1, 20))
def test_chunks_cover_each_text_exactly_once(values, size):
    column = pa.array(values, pa.string())
    assert [text for chunk in chunks(column, size) for text in values[chunk]] == values


@quick_settings
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_match(values, width):
    hashes = arrays.rolling_hashes(np.array(values, np.uint64), width).tolist()
    windows = brute_force.windows(tuple(values), width)
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_rolling_hashes_are_position_independent_in_long_sequence():
    hashes = arrays.rolling_hashes(np.tile(np.arange(7, dtype=np.uint8), 20_000), 35)
    assert (
        len(hashes) == 139_966
        and (hashes[7:] == hashes[:-7]).all()
        and len(set(hashes)) == 7
    )


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20))), st.integers(1, 4))
def test_merges_overlapping_and_adjacent_intervals(items, width):
    group_ids, starts = np.array(items, np.int64).reshape(-1, 2).T
    expected = [
        (group_id, *span)
        for group_id in range(3)
        for span in brute_force.cut(range(30), starts[group_ids == group_id], width)[1]
    ]
    assert (
        list(zip(*arrays.merge_intervals(group_ids, starts, starts + width)))
        == expected
    )
