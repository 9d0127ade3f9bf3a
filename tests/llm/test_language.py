"""Tests for language identification on held-out texts."""

import pytest

from stowcast.errors import InvalidDataError
from stowcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.texts import EDGE_CASE_ROWS, WORDS, to_multiset, make_prose

LANG_COLUMN_DDL = ", lang string"
GREEK_TEXT = "Αυτή είναι μια πρόταση στα ελληνικά"


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        (seed, make_prose(seed, lang=lang), lang)
        for lang in WORDS
        for seed in range(20)
    ]
    invalid_rows = [(1, GREEK_TEXT, None), (2, None, "xx"), (None, "123", "yy")]
    return fit_language_model(documents(rows + invalid_rows, LANG_COLUMN_DDL))


def detect_spans(documents, model, text: str, **options) -> list[tuple[str, str]]:
    (row,) = identify_languages(documents([(1, text)]), model, **options).collect()
    return [(span.lang, text[span.start : span.stop]) for span in row.spans]


def test_learns_only_languages_with_alphabetic_text(model):
    assert set(model.languages) == set(WORDS)


def test_identifies_held_out_texts_regardless_of_existing_label(documents, model):
    languages = [*WORDS] * 10
    rows = [
        (doc_id, make_prose(100 + doc_id, 12, lang), "en")
        for doc_id, lang in enumerate(languages)
    ]
    result = (
        identify_languages(documents(rows, LANG_COLUMN_DDL), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang for row in result] == languages
    assert min(row.score for row in result) > 0.99


def test_segments_multilingual_text_into_spans(documents, model):
    segments = [
        (lang, make_prose(7, num_words, lang))
        for lang, num_words in (("de", 40), ("ru", 9), ("en", 12))
    ]
    text = " 🙂 ".join(segment for _, segment in segments)
    assert detect_spans(documents, model, text) == [
        (lang, segment[:-1]) for lang, segment in segments
    ]

    (row,) = identify_languages(documents([(1, text)]), model).collect()
    german_fraction = sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )
    assert (row.lang, row.score) == ("de", pytest.approx(german_fraction))


def test_switch_penalty_controls_whether_loanword_starts_span(documents, model):
    text = "through the window und before the morning"
    assert detect_spans(documents, model, text, switch_penalty=40) == [("en", text)]
    assert ("de", "und") in detect_spans(documents, model, text, switch_penalty=2)


def test_script_excludes_languages_regardless_of_switch_penalty(documents, model):
    spans = detect_spans(
        documents, model, f"the house і the water {GREEK_TEXT}", switch_penalty=500
    )
    assert spans == [
        ("en", "the house"),
        ("uk", "і"),
        ("en", "the water"),
        ("und", GREEK_TEXT),
    ]


def test_handles_edge_case_rows(documents, model):
    docs_df = documents([*EDGE_CASE_ROWS, (1, GREEK_TEXT)])
    result = identify_languages(docs_df, model).collect()
    predictions_by_id = {row.doc_id: (row.lang, round(row.score, 1)) for row in result}
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    assert {predictions_by_id[doc_id] for doc_id in (901, 902, 903, 904)} == {
        ("und", 0)
    }
    assert {predictions_by_id[doc_id] for doc_id in (905, 906, None)} == {("en", 1)}
    assert predictions_by_id[1] == (model.languages[0], 0)
    filtered_df = filter_by_language_score(
        documents([*EDGE_CASE_ROWS[:-1], (1, GREEK_TEXT)]), model
    )
    assert to_multiset(filtered_df) == to_multiset(documents(EDGE_CASE_ROWS[4:-1]))


def test_handles_empty_input(documents, model):
    assert identify_languages(documents([]), model).collect() == []
    empty_model = fit_language_model(documents([], LANG_COLUMN_DDL))
    result_df = identify_languages(
        documents([(1, "Some words"), (2, None)]), empty_model
    )
    assert to_multiset(result_df.select("lang", "score")) == to_multiset(
        [("und", 0.0)] * 2
    )


def test_rejects_too_many_distinct_languages(documents):
    with pytest.raises(InvalidDataError, match="languages"):
        fit_language_model(
            documents([(n, "text", str(n)) for n in range(300)], LANG_COLUMN_DDL)
        )
