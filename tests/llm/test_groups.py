"""Tests for the DataFrame helpers shared by the corpus operators."""

import pytest

from stowcast.llm import groups
from tests.llm.texts import to_multiset


@pytest.mark.parametrize("max_broadcast_rows", [0, 10], ids=["many", "few"])
def test_removes_duplicates_regardless_of_broadcast_threshold(
    table, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    df = table(
        "id long, text string", [(1, "a"), *[(2, "b")] * 50, (3, None), (3, None)]
    )
    assert to_multiset(groups.deduplicate_by_key(df, ["id"])) == to_multiset(
        [(1, "a"), (2, "b"), (3, None)]
    )


def test_skips_shuffle_when_keys_are_unique(table):
    df = table("id long, text string", [(1, "a"), (2, "a")])
    assert groups.deduplicate_by_key(df, ["id"]) is df
