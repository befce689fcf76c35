import random

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm.minhash import (
    SimilarityConfig,
    merge_similar_labels,
    exact_sets,
    compute_signatures,
)
from deedflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from deedflow.sources.scratch import Scratch
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.memory import run_with_peak_memory_mb
from tests.llm.plans import get_query_plan


def test_min_max_signatures_estimate_similarity_without_bias():
    n_shared = 60
    n_exclusive = 20
    n_permutations = 32
    n_pairs = 2000
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    offsets = np.arange(n_pairs + 1) * (n_shared + n_exclusive)
    left, right = (
        compute_signatures(sets.ravel(), offsets, n_permutations, seed=0)
        for sets in (hashes[:, n_exclusive:], hashes[:, :-n_exclusive])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.6) < 0.005
    assert estimates.var() < 1.1 * 0.6 * 0.4 / (2 * n_permutations)
    assert SimilarityConfig().miss_chance() < 1e-8


def test_merges_labels_only_when_exact_jaccard_meets_threshold():
    texts = pa.array(
        ["a b c d e", "A B C D", "a b c x y", "p q r", "p q r s", "b c d e e e"]
    )
    indices = np.arange(len(texts))
    labels = merge_similar_labels(
        texts,
        np.zeros((len(texts), 1)),
        indices,
        indices,
        SimilarityConfig(shingle_words=1),
    )
    assert labels.tolist() == [0, 0, 2, 3, 4, 0]


def test_edge_case_texts_match_brute_force(spark, awkward):
    actual = find_near_duplicates(
        documents(spark, awkward), SimilarityConfig(shingle_words=2)
    )
    assert to_multiset(row[:4] for row in actual.collect()) == to_multiset(
        brute_force.near_duplicates(awkward, 2)
    )


def test_finds_all_near_duplicates_when_buckets_span_many_blocks(spark):
    """Cover a large cluster, a transitive chain, and pairs among dissimilar texts that share most buckets."""
    rng = random.Random(1)
    original = generate_text(rng, 100)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    texts = [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(120)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 5))
    colliding_texts = [f"{boilerplate} {generate_text(rng, 16)}" for _ in range(50)]
    texts += (
        chain
        + colliding_texts
        + [apply_random_edits(rng, text, 4) for text in colliding_texts[::2]]
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    actual = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(2), block_bytes=60_000
    )
    assert to_multiset(row[:4] for row in actual.collect()) == to_multiset(
        brute_force.near_duplicates(rows, 2)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = random.Random(2)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    expected = [
        (3, first),
        (3, second),
        (8, "two words"),
        (10, None),
        (11, ""),
        (None, "alone"),
    ]
    duplicates = [
        (3, first),
        (4, apply_random_edits(rng, first, 2)),
        (None, second),
        (9, "Two  WORDS"),
    ]
    rows = drop_near_duplicates(documents(spark, duplicates + expected)).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("width", [1, 2, 5, 9, 30])
def test_shingle_ids_match_only_for_identical_shingles(width):
    rng = random.Random(0)
    # With 255 words, each word ID takes a full byte, so an overflow would drop the leading words.
    original = [f"w{i}" for i in range(255)]
    texts = [original, [], original[:1], original[:3]] + [
        [rng.choice(original) if rng.random() < 0.03 else word for word in original]
        for _ in range(6)
    ]
    shingle_ids, offsets = exact_sets(pa.array(map(" ".join, texts)), width)
    actual = [set(ids) for ids in np.split(shingle_ids, offsets[1:-1])]
    expected = [
        {
            tuple(text[i : i + width])
            for i in range(max(len(text) - width + 1, bool(text)))
        }
        for text in texts
    ]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (actual, expected)
    ]
    assert overlaps[0] == overlaps[1]


def test_shingle_sets_for_full_tile_use_bounded_memory():
    rng = random.Random(0)
    texts = pa.array([generate_text(rng, 1000) for _ in range(550)])
    (_, offsets), peak_mb = run_with_peak_memory_mb(exact_sets, texts, 5)
    assert np.diff(offsets).tolist() == [996] * 550
    assert peak_mb < 80


def test_arrow_batch_size_is_capped_regardless_of_session_config(
    spark, settings, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_store = Scratch.store
    limits = []

    def store_spy(scratch, df):
        if "Arrow" in get_query_plan(df):
            limits.append(spark.conf.get(config_key))
        return original_store(scratch, df)

    settings({config_key: "1g"})
    monkeypatch.setattr(Scratch, "store", store_spy)
    find_near_duplicates(documents(spark, [(1, "a b c"), (2, "d e f")]))
    assert set(limits) == {"8m"}
