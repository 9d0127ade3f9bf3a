"""Tests for benchmark leak detection against a dynamic programming reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowcast.llm.decontamination import MatchSettings, drop_contaminated, find_leaks
from stowcast.llm.edit_distance import find_best_match
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, to_multiset

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = (
    "A train leaves Zürich at 9:15 and covers 240 km in two hours. What is its speed?"
)


def distance(pattern: str, text: str, anywhere: bool = True) -> int:
    positions = np.arange(len(text) + 1)
    code_points = np.array([*map(ord, text)], int)
    row = positions * (not anywhere)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min() if anywhere else row[-1])


def folded(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def contains_short_item(text: str, item: str) -> bool:
    if " " in item:
        return f" {item} " in f" {folded(text)} "
    return item in map(folded, text.splitlines())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "c"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    min_distance, start, stop = find_best_match(pattern, text, len(pattern))
    assert (
        min_distance
        == distance(pattern, text)
        == distance(pattern, text[start:stop], anywhere=False)
    )
    assert min_distance == 0 or find_best_match(pattern, text, min_distance - 1) is None


@pytest.mark.parametrize(
    "rate, block", [(0.1, 10**6), (0.25, 700), (0.02, 10**6), (0.0, 10**6)]
)
def test_finds_exactly_the_items_within_max_edit_distance(
    documents, table, rate, block
):
    rng = random.Random(rate)

    def random_text(length: int) -> str:
        return "".join(rng.choices("aabbc d", k=length))

    items = [(item_id, random_text(rng.randrange(15, 160))) for item_id in range(16)]
    rows = []
    for doc_id in range(120):
        item = rng.choice(items)[1]
        edited_item = apply_random_edits(
            item, rng.randrange(int(2 * rate * len(item)) + 2), rng
        )
        rows.append(
            (
                doc_id,
                random_text(rng.choice([0, 50]))
                + edited_item
                + random_text(rng.choice([0, 50])),
            )
        )

    expected = [
        (doc_id, item_id, edit_distance)
        for doc_id, text in rows
        for item_id, item in items
        if (len(folded(item)) >= 20 or contains_short_item(text, folded(item)))
        and (edit_distance := distance(folded(item), folded(text)))
        <= len(folded(item)) * rate + 1e-9
    ]
    settings = MatchSettings(error_rate=rate, block_characters=block)
    leaks_df = find_leaks(documents(rows), table(BENCHMARK_SCHEMA, items), settings)
    assert to_multiset(leaks_df.select("doc_id", "item_id", "distance")) == to_multiset(
        expected
    )
    assert 20 < len({row[0] for row in expected}) < len(rows)

    clean_df = drop_contaminated(
        documents(rows), table(BENCHMARK_SCHEMA, items), settings
    )
    assert {row.doc_id for row in clean_df.collect()} == set(range(120)) - {
        row[0] for row in expected
    }


def test_span_offsets_refer_to_original_text(documents, table):
    edited_question = "a TRAIN leaves  Zurich at 9.15,\nand covers 250 km in two hours - what is its speed"
    text = f"🙂 Quiz:   {edited_question}? Good luck."
    (leak,) = find_leaks(
        documents([(1, text)]), table(BENCHMARK_SCHEMA, [(7, QUESTION)])
    ).collect()
    assert (leak.item_id, leak.distance, text[leak.start : leak.stop]) == (
        7,
        2,
        edited_question,
    )


def test_matches_do_not_cross_document_boundaries(table):
    docs_df = table(
        "doc_id long, text string", [(1, QUESTION[:40]), (2, QUESTION[40:])]
    ).coalesce(1)
    assert find_leaks(docs_df, table(BENCHMARK_SCHEMA, [(7, QUESTION)])).collect() == []


def test_short_items_require_exact_whole_word_match(table):
    # Synthetic benchmark items and documents.
    items = [
        "Who wrote Hamlet?",
        "中国的首都是哪里？",
        "これは何ですか",
        "Paris",
        "?!",
        QUESTION,
    ]
    cases = [
        ("Who wrote Hamlet?", 0, "Who wrote Hamlet"),
        ("Tell me WHO  wrote hamlet and why", 0, "WHO  wrote hamlet"),
        ("Who wrote hamlets? And who wrote Hamlet?", 0, "who wrote Hamlet"),
        ("请问中国的首都是哪里呢？北京。", 1, "中国的首都是哪里"),
        ("先生、これは何ですかと聞いた。", 2, "これは何ですか"),
        ("Paris", 3, "Paris"),
        ("Is it Paris or Rome?\r\n - PARIS!\r\nRight.", 3, "PARIS"),
        (f"x{QUESTION}", 5, QUESTION[:-1]),
    ]
    clean_texts = [
        "Who wrote",
        "Hamlet?",
        "Who wrote Hamlets",
        "Anywho wrote Hamlet",
        "Who wrote Hamlit",
    ]
    clean_texts += [
        "Paris in May",
        "We left Paris",
        "Parish",
        "中国的首都是北京",
        "?!",
        "",
        None,
    ]
    rows = list(enumerate([text for text, _, _ in cases] + clean_texts))
    docs_df = table("doc_id long, text string", rows).coalesce(1)
    benchmark_df = table(BENCHMARK_SCHEMA, list(enumerate(items)))
    assert to_multiset(find_leaks(docs_df, benchmark_df)) == to_multiset(
        [
            (doc_id, item_id, 0, text.index(span), text.index(span) + len(span))
            for doc_id, (text, item_id, span) in enumerate(cases)
        ]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        rows[len(cases) :]
    )


def test_handles_edge_cases_in_documents_and_benchmark(documents, table):
    contaminated_rows = [
        (1, f"{LONG_TEXT} {QUESTION}"),
        (None, QUESTION * 300),
        (2, QUESTION),
        (2, QUESTION),
    ]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, QUESTION),
        (8, None),
        (9, ""),
        (10, "the"),
    ]
    docs_df = documents(EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = table(BENCHMARK_SCHEMA, items)
    assert to_multiset(
        find_leaks(docs_df, benchmark_df).select("doc_id", "item_id", "start")
    ) == to_multiset(
        [
            (doc_id, item_id, text.index(QUESTION))
            for doc_id, text in contaminated_rows
            for item_id in (7, None)
        ]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        documents(EDGE_CASE_ROWS)
    )


def test_empty_input_has_no_leaks(documents, table):
    assert (
        find_leaks(documents([]), table(BENCHMARK_SCHEMA, [(7, QUESTION)])).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents([(1, QUESTION), (2, None)]), table(BENCHMARK_SCHEMA)
        ).count()
        == 2
    )
