"""Tests for license scanning. All notices are synthetic, and many are deliberately corrupted."""

import random
import re

import pytest

from deedflow.llm.licenses import NOTICES, Notice, scan_licenses
from tests.llm import brute_force
from tests.llm.made_up import assert_extra_columns_preserved, documents, generate_text


def test_matches_report_edit_distance_and_span_in_original_text(spark):
    texts = {
        1: "Für alle: the GNU  General\nPublic Licence, v3 – or the (MIT) License.",
        2: "CC BY-NC; cc by cc_by",
        3: "A permit license, an apache helicopter, acc by night, MITLICENSE",
        4: None,
        5: "x " * 500_000 + "Apache License",
    }
    rows = {
        row.doc_id: row
        for row in scan_licenses(documents(spark, texts.items())).collect()
    }

    def get_matches(doc_id):
        hits, text = rows[doc_id].notices, texts[doc_id]
        return [
            (hit.label, hit.edits, hit.word, text[hit.start : hit.end]) for hit in hits
        ]

    assert get_matches(1) == [
        ("gpl", 1, 3, "GNU  General\nPublic Licence"),
        ("mit", 0, 11, "MIT) License"),
    ]
    assert get_matches(2) == [
        ("cc-by", 0, 0, "CC BY"),
        ("cc-by-nc", 0, 0, "CC BY-NC"),
        ("cc-by", 0, 3, "cc by"),
        ("cc-by", 0, 5, "cc_by"),
    ]
    assert get_matches(3) == [("mit", 1, 9, "MITLICENSE")]
    assert get_matches(5) == [("apache", 0, 500_000, "Apache License")]
    assert (rows[2].labels, rows[3].score) == (
        ["cc-by", "cc-by-nc"],
        pytest.approx(10 / 11),
    )
    assert (rows[4].n_words, rows[4].notices, rows[4].labels, rows[4].score) == (
        0,
        [],
        [],
        0,
    )


def test_seed_filter_finds_all_matches_within_max_edits(spark):
    rng = random.Random(0)

    def corrupt_notice(notice):
        text = notice.phrase
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", " ", "x", "é"])
                + text[pos + rng.randint(0, 1) :]
            )
        return f"{generate_text(rng, rng.randint(0, 1))} {text} {generate_text(rng, rng.randint(0, 1))}"

    def min_edit_distance(text, notice):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        candidates = (
            span
            for span in spans
            if abs(len(span) - len(notice.phrase)) <= notice.max_edits
        )
        return min(
            (brute_force.edit_distance(span, notice.phrase) for span in candidates),
            default=99,
        )

    target_notices = [notice for notice in NOTICES for _ in range(30)]
    for row in scan_licenses(
        documents(spark, enumerate(map(corrupt_notice, target_notices)))
    ).collect():
        notice = target_notices[row.doc_id]
        edits = min_edit_distance(row.text, notice)
        actual = [hit.edits for hit in row.notices if hit.phrase == notice.phrase]
        assert actual == [edits] * (edits <= notice.max_edits), row.text


def test_edge_case_texts_have_no_notices(spark, awkward):
    rows = scan_licenses(documents(spark, awkward)).collect()
    assert len(rows) == len(awkward) and not any(row.labels for row in rows)
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows_and_invalid_notice_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("gpl", "gpl", 3)])
