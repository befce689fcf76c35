import random

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm.quality import (
    fit_quality_model,
    score_quality,
    fit_regularized_gaussians,
    with_statistics,
)
from deedflow.llm.text_statistics import STATISTICS, compute_text_statistics
from deedflow.sources.inputs import create_control_table
from tests.llm.made_up import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
# Deliberate corruptions used to generate low-quality examples.
JUNK_TEXT_GENERATORS = (
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
)


def test_regularized_gaussians_match_reference_log_density():
    points = np.random.default_rng(0).normal(size=(2, 50, 3)) * [
        [[1, 2, 3]],
        [[3, 1, 1]],
    ]
    augmented = np.concatenate([np.ones((2, 50, 1)), points], axis=2)
    gaussians = fit_regularized_gaussians(
        augmented.transpose(0, 2, 1) @ augmented, pooling=0.3, shrinkage=0.2
    )

    class_covariances = [np.cov(rows.T, bias=True) for rows in points]
    for gaussian, rows, covariance in zip(gaussians, points, class_covariances):
        blended_cov = 0.7 * covariance + 0.3 * np.mean(class_covariances, axis=0)
        shrunk_cov = 0.8 * blended_cov + 0.2 * np.diag(
            points.reshape(-1, 3).var(axis=0)
        )
        centred = rows - rows.mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        expected = -(np.linalg.slogdet(shrunk_cov)[1] + distances) / 2
        assert gaussian.log_density(rows) == pytest.approx(expected)


def test_statistics_are_finite_and_independent_of_batching(awkward):
    texts = pa.array([text or "" for _, text in awkward])
    batched = compute_text_statistics(texts)
    assert batched.shape == (len(texts), len(STATISTICS)) and np.isfinite(batched).all()
    per_row = np.vstack(
        [compute_text_statistics(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert batched == pytest.approx(per_row)


def test_classifies_unlabelled_texts_and_scores_edge_cases(spark, awkward):
    rng, texts, true_labels = random.Random(0), [], {}
    for doc_id in range(1000, 1800):
        text = generate_text(rng, rng.randint(20, 300), rng.choice(list(SYLLABLES)))
        true_labels[doc_id] = int(rng.random() < 0.75)
        texts.append(
            (
                doc_id,
                (
                    text
                    if true_labels[doc_id]
                    else rng.choice(JUNK_TEXT_GENERATORS)(text.split())
                ),
            )
        )
    train_labels = [label for label in true_labels.items() if label[0] % 2]
    labels = create_control_table(
        spark,
        train_labels + train_labels[:9] + [(None, 1), (1000, None)],
        LABELS_SCHEMA,
    )
    docs = with_statistics(documents(spark, texts + awkward))
    rows = score_quality(docs, fit_quality_model(docs, labels)).collect()

    held_out = [
        row for row in rows if row.doc_id in true_labels and row.doc_id % 2 == 0
    ]
    assert (
        np.mean([(row.score >= 0.5) == true_labels[row.doc_id] for row in held_out])
        > 0.98
    )
    assert len(rows) == len(texts + awkward) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1), (3, 0), (3, 1), (4, 7)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    texts = [(1, "some words"), (2, None), (3, "disputed"), (4, "odd label")]
    docs = with_statistics(documents(spark, texts))
    model = fit_quality_model(docs, create_control_table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 4
    )
    assert score_quality(with_statistics(documents(spark, [])), model).collect() == []
