import random

import corpus_pipeline
from deedflow.sources.scratch import store
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCS_SCHEMA,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)

SCHEMA = f"{DOCS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT, epoch STRING, score STRING"


def test_each_stage_takes_effect_and_preserves_retained_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [(doc_id, generate_text(rng, 150)) for doc_id in range(40)] + [
        (40, generate_text(rng, 6000))
    ]
    clean += [(None, generate_text(rng, 50))]
    non_alphabetic = [(50, None), (51, ""), (52, "1 2 3")]
    duplicates = [clean[0], (60, clean[1][1].replace(" ", "", 3))]
    near_duplicates = [
        (70, apply_random_edits(rng, clean[2][1], 1)),
        (71, clean[3][1].upper()),
    ]
    rows = [
        (
            *doc,
            rng.choice(["en", "en", None]),
            rng.choice(["src1", "web", None]),
            None,
            "a",
            "b",
        )
        for doc in clean + non_alphabetic + duplicates + near_duplicates
    ]

    tables = [documents(spark, rows, SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(store(stage(spark, tables[-1], str(tmp_path))))
    raw, identified, exact_deduped, near_deduped, mixed, pieces = (
        table.collect() for table in tables
    )

    assert all(table.columns == tables[0].columns for table in tables[:-1])
    assert (
        to_multiset(mixed)
        < to_multiset(near_deduped)
        < to_multiset(exact_deduped)
        < to_multiset(identified)
        < to_multiset(raw)
    )
    assert to_multiset(row[:2] for row in identified) == to_multiset(
        clean + duplicates + near_duplicates
    )
    assert to_multiset(row[:2] for row in exact_deduped) == to_multiset(
        clean + near_duplicates
    )
    assert to_multiset(row[:2] for row in near_deduped) == to_multiset(clean)
    word_counts = [
        sum(len(brute_force.words(row.text)) for row in stage_rows)
        for stage_rows in (mixed, near_deduped)
    ]
    assert word_counts[0] >= int(0.8 * word_counts[1])
    assert to_multiset(row[:1] for row in pieces if row.start == 0) == to_multiset(
        row[:1] for row in mixed
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in pieces
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
