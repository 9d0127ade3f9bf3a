"""Tests for exact deduplication against an in-memory reference, and for its index layout."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from stowcast.llm.exact_dedup import (
    IndexLayout,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    read_duplicate_groups,
)
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, make_prose

TIED_LENGTH_ROWS = [
    (10, "a b"),
    (11, "a\tb"),
    (12, "ab"),
    (None, "a\nb"),
    (13, "a\xa0b"),
    (14, "A b"),
]
KEEP_LONGEST_ROWS = [
    (20, "é 🙂"),
    (21, "\x0bé\x0c🙂\r"),
    (21, "é🙂"),
    (None, "only"),
    (None, "only"),
]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    result = []
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            result.append(
                (doc_id, members[0][0], len(members), rank == 0, digest, text)
            )
    return result


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(4)
    texts = [
        make_prose(0 if i % 3 == 0 else rng.randrange(250), 20) for i in range(600)
    ]
    return [(1000 + n, text + " " * rng.randrange(4)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "layout",
    [IndexLayout(), IndexLayout(bucket_bytes=20_000, key_bits=3)],
    ids=["wide", "colliding"],
)
def test_duplicate_groups_match_reference(documents, layout):
    rows = EDGE_CASE_ROWS + TIED_LENGTH_ROWS + KEEP_LONGEST_ROWS + make_skewed_corpus()
    expected = [row[:-1] for row in expected_groups(rows)]
    assert to_multiset(find_exact_duplicates(documents(rows), layout)) == to_multiset(
        expected
    )


def test_full_buckets_split_and_duplicate_keys_use_overflow_pages(
    spark, documents, tmp_path
):
    rows = make_skewed_corpus()
    build_index(documents(rows), str(tmp_path), IndexLayout(bucket_bytes=2200))
    directory = spark.read.parquet(f"{tmp_path}/directory.parquet").collect()
    global_depth = max(slot.local_depth for slot in directory)
    assert sorted(slot.slot for slot in directory) == list(range(2**global_depth))
    assert min(slot.local_depth for slot in directory) < global_depth
    for slot in directory:
        assert slot.bucket == slot.slot - slot.slot % 2 ** (
            global_depth - slot.local_depth
        )

    entries = spark.read.parquet(f"{tmp_path}/entries.parquet").collect()
    assert max(Counter(entry.key for entry in entries).values()) >= 200
    assert max(Counter((entry.bucket, entry.page) for entry in entries).values()) < 35
    assert to_multiset(read_duplicate_groups(spark, str(tmp_path))) == to_multiset(
        [row[:-1] for row in expected_groups(rows)]
    )


def test_keeps_one_complete_row_per_group(documents):
    rows = EDGE_CASE_ROWS + TIED_LENGTH_ROWS + KEEP_LONGEST_ROWS
    expected_rows = [
        (doc_id, text)
        for doc_id, _, _, is_kept, _, text in expected_groups(rows)
        if is_kept
    ]
    result_df = drop_exact_duplicates(documents(rows))
    assert result_df.columns == documents([]).columns
    assert to_multiset(result_df) == to_multiset(documents(expected_rows))


def test_empty_input_has_no_groups(documents):
    assert find_exact_duplicates(documents([])).collect() == []
