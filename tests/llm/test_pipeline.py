"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from stowcast.llm.tables import SCHEMAS
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import table_path, write_table
from tests.llm.test_decontamination import QUESTION
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, make_prose

METADATA_COLUMNS_DDL = ", lang string, source string, n_chars long"
TEXTS = [
    *[
        (n, make_prose(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de", "en", "de"])
    ],
    (10, make_prose(0, 80).replace(" ", "  "), "en"),
    (11, make_prose(2, 80).upper(), "en"),
    (12, f"{make_prose(12, 80)} {QUESTION}", "en"),
    (13, make_prose(13, lang="ru"), None),
    *[(*row, None) for row in EDGE_CASE_ROWS[:-1]],
]
ROWS = [(*row, None, None) for row in TEXTS]
EXPECTED_CLEAN_IDS = [1, 2, 3, 10, 905, 906, 907, 907, None]


@pytest.fixture
def data_dir(table, tmp_path) -> str:
    write_table(
        table(SCHEMAS["benchmark"], [(1, QUESTION)]),
        table_path(str(tmp_path), "benchmark"),
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(
    spark, documents, data_dir
):
    docs_df = documents(ROWS, METADATA_COLUMNS_DDL)
    input_columns = docs_df.columns
    input_rows = to_multiset(docs_df)
    expected_ids_by_stage = [
        [*EXPECTED_CLEAN_IDS, 12, 11, 0, 906],
        [*EXPECTED_CLEAN_IDS, 12, 11],
        [*EXPECTED_CLEAN_IDS, 12],
        EXPECTED_CLEAN_IDS,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            [(doc_id,) for doc_id in expected_ids]
        ), name
        assert (
            docs_df.columns == input_columns and to_multiset(docs_df) <= input_rows
        ), name
    assert corpus_pipeline.encode_tokens(spark, docs_df, data_dir).count() == len(
        EXPECTED_CLEAN_IDS
    )


def test_pipeline_tokenizes_clean_documents_end_to_end(
    spark, table, data_dir, library_ids
):
    write_table(table(SCHEMAS["documents"], ROWS), table_path(data_dir, "documents"))
    result = corpus_pipeline.run(spark, data_dir).collect()
    expected = {
        (doc_id, *library_ids(text))
        for doc_id, text, _ in TEXTS
        if doc_id in EXPECTED_CLEAN_IDS
    }
    assert to_multiset([(row.doc_id, *row.token_ids) for row in result]) == to_multiset(
        list(expected)
    )
    assert all(row.n_tokens == len(row.token_ids) for row in result)


def test_empty_corpus_produces_empty_output(spark, table, data_dir):
    write_table(table(SCHEMAS["documents"]), table_path(data_dir, "documents"))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
