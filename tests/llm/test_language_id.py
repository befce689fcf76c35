import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm import kneser_ney, language_id, model_shards
from deedflow.llm.language_id import (
    drop_unidentified,
    fit_language_models,
    identify_languages,
)
from deedflow.operators import joins
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.llm.memory import run_with_peak_memory_mb

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang STRING"


def to_ngram_array(strings):
    return np.array([list(map(ord, string)) for string in strings], np.uint32)


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(count) for count in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2), 0.1), 0.9) if n1 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    text = generate_text(random.Random(0), 60)
    counts = Counter(brute_force.windows(text, 3))
    model = kneser_ney.estimate_model(
        to_ngram_array(counts), np.array([*counts.values()])
    )
    for context in ("ka", "zk", "zz"):
        ngrams = [context + character for character in (*set(text), "?")]
        (actual,) = kneser_ney.compute_probabilities([model], to_ngram_array(ngrams))
        assert actual == pytest.approx(
            [reference_probability(counts, ngram) for ngram in ngrams], 1e-5
        )
        assert actual.sum() + actual[-1] * (
            kneser_ney.ALPHABET_SIZE - len(ngrams)
        ) == pytest.approx(1)


def generate_labelled_docs(seed, count, languages=("aa", "bb")):
    rng = random.Random(seed)
    labels = rng.choices(languages, k=count)
    return [
        (i, generate_text(rng, rng.randint(3, 120), lang), lang)
        for i, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def languages(spark):
    edge_cases = [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_models(
        documents(spark, generate_labelled_docs(0, 2000) + edge_cases, LABELLED_SCHEMA),
        rejection_rate=0.02,
    )


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, languages):
    docs = documents(
        spark, generate_labelled_docs(1, 900, ("aa", "bb", "cc")), LABELLED_SCHEMA
    )
    rows = identify_languages(docs, languages).collect()
    known = [row for row in rows if row.lang != "cc"]
    assert sorted(languages.models) == ["aa", "bb"]
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in known)
    assert sum(row.rejected for row in known) < 0.05 * len(known)
    assert all(
        row.rejected and row.lang_pred != "und" for row in rows if row.lang == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, languages, awkward):
    texts = [
        *awkward,
        (1, "12 + ½ = ²\u0301"),
        (2, "Kalo, MITA... 7 ren!"),
        (2, "kalo mita ren"),
    ]
    rows = identify_languages(documents(spark, texts), languages).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "bb") and row.cross_entropy > 0
        else:
            assert (row.lang_pred, row.score, row.cross_entropy) == ("und", 0, None)
            assert row.rejected
    assert rows[-1].cross_entropy == pytest.approx(rows[-2].cross_entropy)
    assert_extra_columns_preserved(rows)


def test_drops_rejected_rows_and_keeps_others_unchanged(spark, languages):
    valid_text = generate_text(random.Random(3), 300)
    docs = documents(
        spark, [(1, valid_text), (1, valid_text), (2, None), (3, "qqq xxx jjj")]
    )
    rows = drop_unidentified(
        docs.selectExpr("*", "'own' AS score"), languages
    ).collect()
    assert [(row.doc_id, row.text, row.score) for row in rows] == [
        (1, valid_text, "own")
    ] * 2


def test_distinguishes_languages_with_small_training_set(spark):
    docs = documents(spark, generate_labelled_docs(4, 80), LABELLED_SCHEMA)
    predictions = identify_languages(docs, fit_language_models(docs))
    assert predictions.filter("lang != lang_pred OR rejected").isEmpty()


def test_rejects_outliers_with_small_training_set_and_single_document_language(spark):
    rare_text = "ωψχ φυτ " * 20
    docs = documents(
        spark,
        [*generate_labelled_docs(8, 40), (40, rare_text, "rare")],
        LABELLED_SCHEMA,
    )
    texts = [
        (0, generate_text(random.Random(9), 200, "cc")),
        (1, "τχωυ ψφ χτυω " * 50),
        (2, rare_text),
    ]
    predictions = identify_languages(documents(spark, texts), fit_language_models(docs))
    unknown, scrambled, known = (
        predictions.orderBy("doc_id").select("lang_pred", "rejected").collect()
    )
    assert unknown.rejected
    assert (scrambled, known) == (("rare", True), ("rare", False))


def test_large_alphabet_model_retains_all_ngrams_above_one_million(spark):
    # Synthetic texts of random CJK ideographs.
    rng = random.Random(5)
    alphabet = [chr(0x4E00 + i) for i in range(200)]
    texts = ["".join(rng.choices(alphabet, k=110_000)) for _ in range(10)]
    ngrams = {
        padded[i : i + 4]
        for padded in map("   {} ".format, texts)
        for i in range(110_001)
    }
    fitted = fit_language_models(
        documents(spark, [(1, text, "zz") for text in texts], LABELLED_SCHEMA)
    )
    assert len(fitted.models["zz"][-1].discounted.hashes) == len(ngrams) > 1_000_000


def test_sharded_models_match_broadcast_models(spark, awkward, monkeypatch):
    train_docs = documents(
        spark, [*generate_labelled_docs(6, 3), (3, "ωψχ φυτ", "rare")], LABELLED_SCHEMA
    )
    unseen = [
        (doc_id, text)
        for doc_id, text, _ in generate_labelled_docs(7, 60, ("aa", "bb", "cc"))
    ]
    eval_docs = documents(spark, [*awkward, *unseen, *unseen[:5], (1, "ωψχ")])
    broadcast = fit_language_models(train_docs)
    expected = identify_languages(eval_docs, broadcast).collect()

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 10_000)
    sharded = fit_language_models(train_docs)
    assert isinstance(sharded.models, model_shards.ShardedModels)
    assert (sharded.usual_entropy, sharded.max_excess) == (
        broadcast.usual_entropy,
        broadcast.max_excess,
    )
    actual = identify_languages(eval_docs, sharded).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert (
        identify_languages(documents(spark, [(1, "12")]), sharded).first().lang_pred
        == "und"
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_models = fit_language_models(documents(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "kalo")]), empty_models)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_models).collect() == []


def counted_by_language_and_fold(batches):
    totals = Counter()
    for counts in language_id._count_ngrams(4, batches):
        grouped = pa.table(counts).group_by(["lang", "fold"], use_threads=False)
        for row in grouped.aggregate([("count", "sum")]).to_pylist():
            totals[row["lang"], row["fold"]] += row["count_sum"]
    return totals


def test_task_counts_one_million_distinct_ngrams_in_bounded_memory():
    rng = random.Random(0)
    group_keys = [(lang, fold) for lang in "abcd" for fold in range(8)]
    # Synthetic texts of random letters, so n-grams rarely repeat.
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9999)) for _ in range(128)
    ]
    rows = [(*key, text) for key, text in zip(4 * group_keys, texts, strict=True)]
    batches = pa.table(
        list(map(pa.array, zip(*rows))), ["lang", "fold", "text"]
    ).to_batches(32)
    totals, peak_mb = run_with_peak_memory_mb(counted_by_language_and_fold, batches)
    assert totals == dict.fromkeys(group_keys, 40_000)
    assert peak_mb < 50
