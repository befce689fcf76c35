"""Run the queries on a data directory and validate them against reference SQL and held-out documents."""

from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from deedflow.llm import queries, recipe
from deedflow.llm.documents import read_table
from deedflow.llm.expected import read_expected_sql
from deedflow.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.compare import assert_same_rows


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, "repeated_passages"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.exact_duplicates, "exact_duplicates"),
        (queries.license_notices, "exact_license_mentions"),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    columns, rows = run_sql(small_data, read_expected_sql(statement))
    result = query(spark, small_data)
    assert result.columns[: len(columns)] == columns
    assert_same_rows(result.select(*columns), rows)


def test_held_out_quality_labels_are_predicted(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    rows = queries.quality_scores(spark, medium_data).join(labels, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    for label in (0, 1):
        held_out = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_held_out_languages_are_predicted_with_low_rejection_rate(spark, medium_data):
    languages = read_table(spark, medium_data).select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, medium_data)
        .join(languages, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_packed_pieces_cover_all_tokens_with_minimal_padding(spark, medium_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER))
    expected = []
    for doc_id, text in run_sql(medium_data, "SELECT doc_id, text FROM documents")[1]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), crc32(piece), len(ids)))
    rows = queries.packed_documents(spark, medium_data).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert sum(row.length for row in rows) >= 0.99 * 4096 * len(
        {row.sequence_id for row in rows}
    )


def test_mixture_matches_weights_unless_language_is_exhausted(spark, medium_data):
    rows = queries.source_mixture(spark, medium_data).collect()
    domain_weights, lang_weights, _ = (level.weights for level in recipe.LEVELS)
    for domain, domain_weight in domain_weights.items():
        domain_tokens = sum(row.n_used for row in rows if row.domain == domain)
        assert domain_tokens == pytest.approx(
            domain_weight * sum(row.n_used for row in rows), abs=1
        )

        tokens_per_weight, exhausted = {}, set()
        for lang, lang_weight in lang_weights.items():
            lang_rows = [
                row for row in rows if (row.domain, row.lang) == (domain, lang)
            ]
            tokens_per_weight[lang] = sum(row.n_used for row in lang_rows) / lang_weight
            if set(Counter(row.doc_id for row in lang_rows).values()) == {3}:
                exhausted.add(lang)
        for lang in tokens_per_weight.keys() - exhausted:
            assert tokens_per_weight[lang] == pytest.approx(
                max(tokens_per_weight.values()), rel=0.001
            )
