import pytest

from deedflow.llm import occurrences
from deedflow.llm.substring_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.made_up import assert_extra_columns_preserved, to_multiset, documents


def results(rows):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, row.removed, row.kept_text)
        for row in rows
    )


def test_removes_all_occurrences_of_windows_repeated_in_original_input(spark):
    texts = [
        (1, "a b c d\n e"),
        (2, "x b c d y z"),
        (3, "x y z"),
        (4, "q q q q"),
        (5, "A b c"),
    ]
    assert results(
        remove_repeated_windows(documents(spark, texts), 3).collect()
    ) == to_multiset(
        [
            (1, 5, 3, [(1, 4)], "a e"),
            (2, 6, 3, [(1, 4)], "x y z"),
            (3, 3, 0, [], "x y z"),
            (4, 4, 4, [(0, 4)], ""),
            (5, 3, 0, [], "A b c"),
        ]
    )


def test_edge_case_texts_match_brute_force(spark, awkward):
    docs = documents(spark, awkward).selectExpr("*", "'replaced' AS N_Words")
    rows = remove_repeated_windows(docs).collect()
    assert results(rows) == to_multiset(brute_force.repeated_windows(awkward, 35))
    assert_extra_columns_preserved(rows)


def test_small_batches_and_oversized_buckets_do_not_affect_results(
    spark, awkward, settings, as_if_large, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(occurrences, "_HELD_ENTRIES", 20)
    rows = remove_repeated_windows(documents(spark, awkward), 2).collect()
    assert results(rows) == to_multiset(brute_force.repeated_windows(awkward, 2))


def test_empty_input_returns_no_rows_and_invalid_width_raises(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_windows(documents(spark, []), 0)
