"""Tests for the quality classifier on held-out documents."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stowcast.llm.line_features import FEATURES, Lines
from stowcast.llm.quality import QualitySettings, fit_quality_model, score_quality
from tests.llm.texts import EDGE_CASE_ROWS, make_prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int, lines: int = 4) -> str:
    """Generate prose deliberately corrupted into menu-like, all-caps or symbol-heavy text."""
    text = make_prose(seed, 20 * lines, lines=lines)
    return [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", "#$% "),
    ][seed % 3]


def make_labelled_rows(seeds: range) -> list[tuple]:
    high_quality_rows = [
        (n, make_prose(n, 30 + n % 90, lines=1 + n % 6), 1) for n in seeds if n % 4
    ]
    return high_quality_rows + [
        (n, (f"{make_prose(n, 8)}\n" if n % 8 else "") + make_low_quality_text(n), 0)
        for n in seeds
        if not n % 4
    ]


@pytest.fixture(scope="module")
def model(documents, table):
    rows = make_labelled_rows(range(240))
    edge_case_labels = [
        (None, 1),
        (1, None),
        (901, 0),
        (902, 1),
        (906, 0),
        (906, 1),
        (5000, 0),
        (2, 1),
    ]
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels
    )
    docs_df = documents([row[:2] for row in rows] + EDGE_CASE_ROWS)
    return fit_quality_model(
        docs_df,
        labels_df,
        QualitySettings(documents_per_label=100, lines_per_label=300),
    )


def test_line_features_match_hand_computed_values():
    lines = Lines.of(pa.array(["", "Go 42 | go!\n \ngo, 42 GO.", "go, 42 GO."]))
    assert (lines.bounds.tolist(), lines.starts.tolist()) == ([0, 0, 2, 3], [0, 14, 0])
    features = dict(zip(FEATURES, lines.features.T.tolist(), strict=True))
    assert features["symbols"] == [1 / 21, 0, 0]
    assert features["capitals"] == [1 / 21, 2 / 20, 2 / 20]
    assert features["blanks"] == [3 / 21, 2 / 20, 2 / 20]
    assert features["share_of_text"] == [11 / 21, 10 / 21, 1]
    assert features["ends_with_stop"] == [0, 1, 1]
    assert features["repeated_word_pairs"] == [0, 2 / 7, 0]
    assert features["repeated_line"] == [0, 1, 0]


def test_classifies_held_out_documents(documents, model):
    rows = make_labelled_rows(range(1000, 1100))
    scores = score_quality(documents([row[:2] for row in rows]), model).collect()
    assert {row.doc_id: row.score >= 0.3 for row in scores} == {
        row[0]: row[2] for row in rows
    }


def make_long_low_quality_text(seed: int) -> str:
    return "\n".join(make_low_quality_text(n) for n in range(seed, seed + 300))


def rejected_labels_with_oversized_text(
    documents, table, train_rows: list[tuple], held_out_rows: list[tuple]
) -> list:
    """Fit a model and return the true labels of the held-out documents it rejects.

    A low-quality document that exceeds the line limit is added to the training set, with an ID
    chosen so that it is sampled first.
    """
    candidate_ids_df = table("doc_id long", [(n,) for n in range(2000, 12_000)])
    train_rows = [
        *train_rows,
        (
            candidate_ids_df.orderBy(F.xxhash64("doc_id")).first().doc_id,
            make_long_low_quality_text(0),
            0,
        ),
    ]
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in train_rows]
    )
    docs_df = documents([row[:2] for row in train_rows])
    model = fit_quality_model(docs_df, labels_df, QualitySettings(lines_per_label=1000))
    scored_df = score_quality(documents([row[:2] for row in held_out_rows]), model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    return [label for doc_id, _, label in held_out_rows if scores[doc_id] < 0.3]


def test_oversized_document_does_not_displace_other_training_samples(documents, table):
    train_rows = make_labelled_rows(range(240))
    held_out_rows = make_labelled_rows(range(1000, 1100))
    assert (
        rejected_labels_with_oversized_text(documents, table, train_rows, held_out_rows)
        == [0] * 25
    )


def test_learns_label_whose_only_document_exceeds_line_limit(documents, table):
    high_quality_rows = [row for row in make_labelled_rows(range(340)) if row[2]]
    held_out_rows = [
        *high_quality_rows[180:],
        (1000, make_long_low_quality_text(400), 0),
    ]
    assert rejected_labels_with_oversized_text(
        documents, table, high_quality_rows[:180], held_out_rows
    ) == [0]


def test_score_is_length_weighted_mean_of_line_scores(documents, model):
    text = f"{make_prose(1, 90, lines=3)}\n\n{make_low_quality_text(1, lines=2)}"
    (row,) = score_quality(documents([(1, text)]), model).collect()
    assert [text[line.start : line.stop] for line in row.lines] == [
        *filter(None, text.split("\n"))
    ]
    assert [round(line.good) for line in row.lines] == [1, 1, 1, 0, 0]
    weighted_sum = sum(line.good * (line.stop - line.start) for line in row.lines)
    assert row.score == pytest.approx(weighted_sum / len(text.replace("\n", "")))


def test_ambiguous_line_is_classified_like_adjacent_lines(model):
    def classify_middle_lines(context: str) -> list[bool]:
        texts = [
            f"{context}\n{make_prose(5, 40).replace(' ', ' | ', num_pipes)}\n{context}"
            for num_pipes in range(40)
        ]
        return (model.marginals(Lines.of(pa.array(texts)))[1::3] > 0.5).tolist()

    prose_predictions = classify_middle_lines(make_prose(3, 20))
    low_quality_predictions = classify_middle_lines(make_low_quality_text(3, lines=1))
    assert model.switch_penalty > 0
    assert (prose_predictions[0], low_quality_predictions[-1]) == (True, False)
    assert sum(prose_predictions) > sum(low_quality_predictions) + 5


def test_handles_edge_case_rows(documents, model):
    result = (
        score_quality(documents(EDGE_CASE_ROWS), model)
        .select("doc_id", "score")
        .collect()
    )
    scores = dict(result)
    assert len(result) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in result
    )
    assert [scores[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    assert min(scores[doc_id] for doc_id in (906, None)) > 0.9


def test_handles_empty_input(documents, table, model):
    assert score_quality(documents([]), model).collect() == []
    empty_model = fit_quality_model(documents([]), table(LABELS_SCHEMA))
    assert score_quality(documents([(1, "Text.")]), empty_model).first().score == 0.5
