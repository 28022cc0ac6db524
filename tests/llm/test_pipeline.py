"""End-to-end pipeline tests on a synthetic corpus with a case targeting each stage."""

from random import Random

import pytest

import corpus_pipeline
from meterhouse.session import materialize
from tests.builders import create_df
from tests.llm.corpus import (
    assert_passed_through,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_random = Random(0)
ORIGINAL = generate_text(_random, 300)
PASSAGE = generate_text(_random, 55)
QUESTION = generate_text(_random, 14)
# Case name -> (doc_id, text). The case name is stored in the source column.
CASES = {
    "clean": (1, generate_text(_random, 80)),
    "no id": (None, generate_text(_random, 80)),
    "very long": (1, generate_text(_random, 60_000)),
    "null": (2, None),
    "empty": (3, ""),
    "no letter": (4, "1 2 3"),
    "original": (5, ORIGINAL),
    "copy": (6, ORIGINAL),
    "near copy": (7, apply_random_edits(_random, ORIGINAL, 2)),
    "holds the passage": (8, f"{generate_text(_random, 40)}\n{PASSAGE}\nwend"),
    "is the passage": (9, PASSAGE),
    "leak": (10, f"{generate_text(_random, 40)} {QUESTION}"),
}
DROPPED_BY_STAGE = [
    {"null", "empty", "no letter"},
    {"copy", "near copy"},
    {"is the passage"},
    {"leak"},
    set(),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder, library_ids):
    rows = [
        (doc_id, text, doc_id and "xx", name, len(text or ""))
        for name, (doc_id, text) in CASES.items()
    ]
    docs_df, remaining_cases = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]), "score", "n_words"
    ), set(CASES)
    for (name, stage), dropped_cases in zip(
        corpus_pipeline.STAGES, DROPPED_BY_STAGE, strict=True
    ):
        input_df, docs_df, remaining_cases = (
            docs_df,
            materialize(stage(spark, docs_df, folder)),
            remaining_cases - dropped_cases,
        )
        assert {
            row.source for row in docs_df.select("source").collect()
        } == remaining_cases, name
        assert docs_df.dtypes == input_df.dtypes or not dropped_cases

    result = docs_df.collect()
    expected_texts = {
        name: CASES[name][1].replace(f"{PASSAGE}\n", "") for name in remaining_cases
    }
    assert sorted(
        (row.source, row.n_chars, row.token_ids, row.round_trips) for row in result
    ) == sorted(
        (name, len(text), library_ids(text), True)
        for name, text in expected_texts.items()
    )
    assert_passed_through(result)


def test_empty_corpus_returns_no_rows(spark, folder):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
