import random
from collections import Counter

import pytest

from deedflow.llm import fingerprints
from deedflow.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    paragraph_digests,
    with_fingerprints,
)
from tests.llm.made_up import assert_extra_columns_preserved, documents

VERSIONS_SCHEMA = "doc_id BIGINT, old STRING, new STRING"


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().split(b"\n")))
    )


def make_numbered_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_versions_recovers_exact_paragraph_diff(spark, awkward):
    rng = random.Random(0)
    pairs = [(a[1], b[1]) for a, b in zip(awkward, awkward[1:])] + [
        ("a\na\nb", " b \r\n\na")
    ]
    for size in (1, 3, 10, 100, 5000):
        pairs.append(
            tuple(
                make_numbered_paragraphs(rng.choices(range(size), k=size))
                for _ in range(2)
            )
        )
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    results = compare_versions(
        documents(spark, rows, VERSIONS_SCHEMA), "old", "new", "change"
    ).collect()

    for row in results:
        old, new = (
            set(paragraph_digests((text or "").encode())) for text in (row.old, row.new)
        )
        old_counts = count_paragraphs(row.old)
        new_counts = count_paragraphs(row.new)
        intersection_size = (old_counts & new_counts).total()
        union_size = (old_counts | new_counts).total()
        assert (row.change.removed, row.change.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.change.likeness == pytest.approx(
            intersection_size / union_size if union_size else 1
        )
    assert len(results) == len(rows)
    assert max(row.change.cells for row in results) > 100 * DEFAULT_CELLS
    assert_extra_columns_preserved(results)


def test_repeated_short_lines_do_not_collide_with_other_lines(spark):
    text = "\n".join(
        f"{number:0{width}}" for width in range(1, 18) for number in range(200)
    )
    assert len(set(paragraph_digests(f"{text}\n".encode() * 20))) == 17 * 200 * 20

    pairs = [(0, "100\n100", "100\n107"), (1, "100\n100\n107", "x")]
    result_df = compare_versions(
        documents(spark, pairs, VERSIONS_SCHEMA), "old", "new", "change"
    )
    changes = {row.doc_id: row.change for row in result_df.collect()}
    assert changes[0].likeness == pytest.approx(1 / 3)
    assert changes[0].added == paragraph_digests(b"107")
    assert (changes[1].likeness, len(changes[1].removed)) == (0, 3)


def test_paragraphs_with_colliding_digests_are_counted_once(monkeypatch):
    monkeypatch.setattr(fingerprints, "xxh3_64_intdigest", len)
    assert paragraph_digests(b"one\ntwo\nthree") == paragraph_digests(b"one\nthree")


def test_stored_fingerprints_detect_small_edit_in_long_text(spark):
    texts = [
        make_numbered_paragraphs(range(9000)),
        make_numbered_paragraphs(range(1, 9002)),
        make_numbered_paragraphs(range(500)),
        "",
        None,
    ]
    texts.append(texts[0])
    fingerprinted = (
        with_fingerprints(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    original, edited, truncated, empty, null, duplicate = (
        row.fingerprint for row in fingerprinted
    )
    assert [row.n_paragraphs for row in fingerprinted] == [9000, 9001, 500, 0, 0, 9000]
    assert (original, empty) == (duplicate, null) and len(original) == len(empty)

    pairs_df = documents(
        spark,
        [(0, original, edited), (1, original, truncated), (2, None, empty)],
        VERSIONS_SCHEMA,
    )
    rows = (
        compare_fingerprints(pairs_df, "old", "new", "change")
        .orderBy("doc_id")
        .collect()
    )
    added = sorted(paragraph_digests(make_numbered_paragraphs([9000, 9001]).encode()))
    assert rows[0].change == (
        pytest.approx(8999 / 9002),
        paragraph_digests(b"paragraph 0"),
        added,
    )
    assert rows[1].change == (None, None, None)
    assert rows[2].change == (1, [], [])


def test_empty_input_returns_no_rows_and_invalid_cell_count_raises(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        with_fingerprints(documents(spark, []), cells=10)
