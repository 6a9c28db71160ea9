"""The five stages together. The personal data and the benchmark are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from freightloom.llm.tokenization import TOKEN_DTYPE
from freightloom.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    create_df,
    generate_text,
)
from tests.rows import values

COLUMNS = "doc_id text lang"
BENCHMARK_ITEM = generate_text(77, 30)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_filters_redacts_and_packs_documents(spark, folder, plain_ids):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(n, 300, languages[n % 4]), languages[n % 4])
        for n in range(40)
    ]
    dirty_rows = [
        (50, "12345 !!!", "en"),
        (51, clean_rows[0][1], "en"),
        (52, replace_random_words(clean_rows[4][1], 0.01, seed=1), "en"),
        (53, f"{generate_text(53, 99)} {BENCHMARK_ITEM}", "en"),
        (54, f"{generate_text(54, 99)} jo@example.org", None),
    ]
    create_df(spark, clean_rows + dirty_rows, COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )

    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).sort("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_DTYPE)
        )
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows} | {
        54: f"{generate_text(54, 99)} <EMAIL>"
    }
    assert tokens_by_doc == {
        doc_id: plain_ids(text) + [1] for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (1, "at 10.0.0.1")]], ids=["empty", "odd"]
)
def test_filter_stages_preserve_input_schema(spark, folder, rows):
    docs = documents(spark, [(*row, None) for row in rows], COLUMNS)
    docs = input_df = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    expected_ids = [None, -(1 << 62), 1, *range(9004, 9011), 9010] if rows else []
    assert values(
        docs, "doc_id", "n_chars = length(text)", *CONFLICTING_COLUMN_NAMES
    ) == [(doc_id, True, *CONFLICTING_COLUMN_NAMES) for doc_id in expected_ids]
    assert pack(spark, docs, folder).filter("start = 0").count() == len(expected_ids)
