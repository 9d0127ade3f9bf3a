"""Tests for the predefined corpus queries on the sample datasets."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from stowcast.llm import queries, queries_sql
from tests.comparison import assert_matches_sql
from tests.llm.test_decontamination import folded
from tests.llm.test_simhash import (
    find_near_pairs,
    reference_simhash,
    find_component_roots,
)
from tests.llm.texts import to_multiset


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(medium_data) -> dict[int, str]:
    return read_column_by_id(medium_data, "documents", "text")


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_bpe_round_trip(spark, medium_data, texts, library_ids):
    def compute_token_count_and_digests(text: str) -> tuple:
        token_ids = library_ids(text)
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_token_ids(token_ids), text.encode())
        )

    expected = [
        (doc_id, *compute_token_count_and_digests(text))
        for doc_id, text in texts.items()
    ]
    assert to_multiset(queries.bpe_round_trip(spark, medium_data)) == to_multiset(
        expected
    )


def test_token_file_round_trip(spark, medium_data, texts, library_ids):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = [*library_ids(text), 0]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert to_multiset(
        queries.token_file_round_trip(spark, medium_data)
    ) == to_multiset(expected)


def test_benchmark_leaks(spark, medium_data, texts):
    items = {
        item_id: folded(text)
        for item_id, text in read_column_by_id(medium_data, "benchmark", "text").items()
    }
    docs = {doc_id: folded(text) for doc_id, text in texts.items()}
    exact_matches = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    leaks_df = queries.benchmark_leaks(spark, medium_data).filter("distance = 0")
    assert exact_matches and to_multiset(
        leaks_df.select("doc_id", "item_id")
    ) == to_multiset(exact_matches)


def test_exact_duplicate_groups(spark, medium_data):
    result_df = queries.exact_duplicate_groups(spark, medium_data)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, medium_data)


def test_near_duplicate_groups(spark, medium_data, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = find_component_roots(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 2)
    )
    min_id_by_root = {
        roots[bits]: doc_id for doc_id, bits in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{bits % 2**64:016x}", min_id_by_root[roots[bits]])
        for doc_id, bits in fingerprints.items()
    ]
    assert to_multiset(
        queries.near_duplicate_groups(spark, medium_data)
    ) == to_multiset(expected)


def test_document_languages(spark, medium_data):
    true_labels = read_column_by_id(medium_data, "documents", "lang")
    result = queries.document_languages(spark, medium_data).collect()
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id in true_labels]
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "query, column, recall",
    [(queries.toxicity_scores, "toxic", 0.8), (queries.quality_scores, "quality", 0.9)],
)
def test_classifiers_meet_held_out_recall_for_both_labels(
    spark, large_data, query, column, recall
):
    result = query(spark, large_data).collect()
    doc_ids = read_column_by_id(large_data, "documents", "lang")
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        [(doc_id, assign_fold(doc_id, 5) == 0) for doc_id in doc_ids]
    )

    true_labels = read_column_by_id(large_data, "labels", column)
    held_out_rows = [row for row in result if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in held_out_rows
            if true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= recall * len(predictions) > 50
