from hashlib import sha256

from deedflow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.made_up import assert_extra_columns_preserved, to_multiset, documents
from tests.llm.plans import get_query_plan


def collect_dedup_results(df):
    return to_multiset(row[:4] for row in df.collect())


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = [
        (1, "ab"),
        (3, "a\tb"),
        (2, "a b"),
        (None, "ab\n"),
        (4, "a\u00a0b"),
        (5, "AB"),
    ]
    docs += [(6, None), (7, ""), (8, "\x0b\x0c\r"), (9, "x" * 10**6), (9, "x" * 10**6)]
    result_df = DigestIndex(spark).add(documents(spark, docs))
    assert collect_dedup_results(result_df) == to_multiset(
        [(1, 2, 4, False), (3, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False)]
        + [(4, 4, 1, True), (5, 5, 1, True), (9, 9, 2, True), (9, 9, 2, False)]
        + [(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]
    )
    assert (
        result_df.filter("doc_id = 3").first().text_sha256 == sha256(b"ab").hexdigest()
    )
    assert "Python" not in get_query_plan(result_df)


def test_index_persists_across_sessions_and_add_is_idempotent(spark, tmp_path):
    initial_index = DigestIndex(spark, str(tmp_path), buckets=3)
    initial_index.add(documents(spark, [(5, "old"), (6, "other")]))
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, str(tmp_path), buckets=7)
    batch_df = documents(spark, [(1, "o l d"), (5, "old"), (2, "new"), (3, "new")])
    expected = to_multiset(
        [(1, 5, 2, False), (5, 5, 2, False), (2, 2, 2, True), (3, 2, 2, False)]
    )
    assert (
        collect_dedup_results(index.add(batch_df, "second"))
        == collect_dedup_results(index.add(batch_df, "second"))
        == expected
    )
    assert index.buckets == 3
    assert sorted(row.keep_id for row in index.entries().collect()) == [2, 5, 6]


def test_anti_join_does_not_shuffle_bucketed_index(spark):
    digests_df = spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    plan = get_query_plan(DigestIndex(spark, buckets=5).unseen(digests_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_retained_rows_are_unchanged_and_shuffled_once(spark, as_if_large):
    docs = [(1, "a b"), (1, "a b"), (1, "c"), (2, "ab"), (None, None), (None, None)]
    deduped_df = drop_exact_duplicates(documents(spark, docs))
    plan = get_query_plan(deduped_df)
    rows = deduped_df.collect()
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 1
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [(1, "a b"), (1, "c"), (None, None)]
    )
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
