import random
from collections import Counter, defaultdict

import pytest

from deedflow.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from deedflow.sources.inputs import create_control_table
from tests.llm.made_up import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    generate_text,
)
from tests.llm.plans import get_query_plan

SCHEMA = f"{DOCS_SCHEMA}, lang STRING, source STRING"
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)
AVAILABLE_BY_LEAF = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 20,
    ("web", "de", "a"): 150,
    ("books", "en", "c"): 400,
    ("books", None, None): 10,
    ("spam", "en", "d"): 420,
}


@pytest.mark.parametrize(
    ("budget", "max_epochs", "expected"),
    [
        # Source b and the null language have too few tokens; their siblings cover the shortfall.
        (400, 1, [180, 20, 100, 90, 10]),
        # The budget is half the corpus. German also falls short, but web keeps its 75% share.
        (None, 1, [580, 20, 150, 240, 10]),
        # Books exceed their 25% share only once the web domain is exhausted.
        (1570, 1, [1000, 20, 150, 390, 10]),
        (10**6, 2.5, [2500, 50, 375, 1000, 25]),
        (5, 1, [2, 1, 1, 1, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, budget, max_epochs, expected
):
    leaves = create_control_table(
        spark, AVAILABLE_BY_LEAF.items(), "leaf ARRAY<STRING>, supply BIGINT"
    )
    rows = allocate_leaf_budgets(
        leaves, MIXTURE_LEVELS, budget, 0.5, max_epochs
    ).collect()
    budgets = {tuple(row.leaf): row.budget for row in rows}
    if budget == 5:
        assert sorted(budgets.values()) == sorted(expected)
    else:
        assert budgets == dict(zip(AVAILABLE_BY_LEAF, expected))


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark, as_if_large):
    rng = random.Random(0)
    leaves = (
        [("en", "hot")] * 600
        + [("en", "rare")] * 40
        + [("de", None)] * 90
        + [(None, "x")] * 3
    )
    rows = [
        (i, generate_text(rng, rng.randint(0, 30)), *leaf)
        for i, leaf in enumerate(leaves)
    ]
    docs = documents(
        spark, [*rows, (None, "no id", "en", "hot"), (7, None, "de", None)], SCHEMA
    )
    levels = [MixtureLevel("lang", {"en": 2}), MixtureLevel("source")]
    mixed = sample_mixture(docs, levels, budget=9000, max_epochs=3, seed=4)
    selected = mixed.collect()

    budgets = {(row.lang, row.source): row.leaf_budget for row in selected}
    rows_by_leaf = defaultdict(list)
    candidates = docs.selectExpr("*", "explode(array(0L, 1L, 2L)) AS epoch")
    sort_key_expr = "xxhash64(xxhash64(4, doc_id, coalesce(text, '')), epoch) AS place"
    for row in sorted(
        candidates.selectExpr("*", sort_key_expr).collect(), key=lambda row: row[-2:]
    ):
        rows_by_leaf[row.lang, row.source].append(row)
    expected = []
    for leaf, remaining in budgets.items():
        for row in rows_by_leaf[leaf]:
            n_tokens = len((row.text or "").split())
            if n_used := min(n_tokens, remaining):
                expected.append((row.doc_id, row.epoch, n_tokens, n_used))
                remaining -= n_used

    actual = [(row.doc_id, row.epoch, row.n_tokens, row.n_used) for row in selected]
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(row.n_used for row in selected) == sum(budgets.values()) == 9000
    assert {row.epoch for row in selected} == {0, 1, 2}
    assert_extra_columns_preserved(selected)
    assert "Python" not in get_query_plan(mixed)


def test_duplicate_rows_split_remaining_budget_and_texts_are_not_shuffled(spark):
    rows = [(1, "a b c d", "en", "copies")] * 3 + [(2, "word " * 200_000, "en", "long")]
    mixed = sample_mixture(
        documents(spark, rows, SCHEMA), [MixtureLevel("source")], budget=12
    )
    actual = Counter((row.doc_id, row.n_tokens, row.n_used) for row in mixed.collect())
    assert actual == {(1, 4, 2): 3, (2, 200_000, 6): 1}
    assert "Exchange hashpartitioning" not in get_query_plan(mixed)


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert (
        sample_mixture(
            documents(spark, [], SCHEMA), [MixtureLevel("lang"), MixtureLevel("source")]
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
