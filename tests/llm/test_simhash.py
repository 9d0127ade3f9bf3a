"""Tests for SimHash fingerprints, edges and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from stowcast.llm.components import connected_components
from stowcast.llm.hashing import xxh64_spans
from stowcast.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, make_prose


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles if shingle
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    )
    return signed(int("0" + "".join(majority_bits), 2))


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(nodes, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_span_hashes_match_xxhash_for_all_lengths():
    content = random.Random(1).randbytes(70)
    starts, stops = np.triu_indices(len(content) + 1)
    expected = [xxhash.xxh64_intdigest(content[a:b], 42) for a, b in zip(starts, stops)]
    assert xxh64_spans(content, starts, stops, 42).tolist() == expected


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference(documents, width):
    short_rows = [
        (1, "One"),
        (2, " one\x0bTWO "),
        (3, "É a\xa0b c d"),
        (4, "a a a a a b"),
    ]
    rows = short_rows + (EDGE_CASE_ROWS if width == 3 else [])
    expected = [(doc_id, reference_simhash(text, width)) for doc_id, text in rows]
    assert to_multiset(compute_fingerprints(documents(rows), width)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 9), (1, 2), (2, 999), (2, 3), (3, 3), (4, 999)]
)
def test_edges_yield_same_components_as_all_near_pairs(table, max_distance, max_bucket):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = set(map(signed, fingerprints))

    fingerprints_df = table("fingerprint long", [(node,) for node in nodes])
    edges = set(
        to_multiset(
            find_near_duplicate_edges(fingerprints_df, max_distance, max_bucket)
        )
    )
    assert edges <= set(find_near_pairs(nodes, max_distance))
    assert find_component_roots(nodes, edges) == find_component_roots(
        nodes, find_near_pairs(nodes, max_distance)
    )


def test_dense_cluster_does_not_generate_all_pairs(table):
    dense_cluster_df = table("fingerprint long", [(bits,) for bits in range(4096)])
    midpoints, single_bit_neighbours = 65, 12
    assert (
        find_near_duplicate_edges(dense_cluster_df, max_distance=2).count()
        <= (midpoints + single_bit_neighbours) * 4096
    )


@pytest.mark.parametrize("max_bucket", [2, 999], ids=["crowded", "sparse"])
def test_signatures_and_midpoints_are_never_broadcast(table, max_bucket):
    fingerprints_df = table("fingerprint long", [(bits,) for bits in range(64)])
    edges_df = find_near_duplicate_edges(fingerprints_df, max_bucket=max_bucket)
    assert edges_df.collect()
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("BroadcastHashJoin .* Inner", plan)


def test_connected_components_on_path_star_and_cycle_graphs(table):
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges += [(900, 901), (901, 902), (902, 900), (900, 901), (950, 950)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result_df = connected_components(table("left long, right long", edges))
    assert to_multiset(result_df) == to_multiset(
        [(node, root) for node, root in roots.items() if node != root]
    )


def test_components_plan_size_estimate_stays_bounded_on_path_graph(table):
    roots_df = connected_components(
        table("left long, right long", [(n, n + 1) for n in range(8)])
    )
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


def make_near_duplicates() -> list[tuple]:
    originals = [make_prose(seed, 900) for seed in range(4)]
    return [(n, f"{originals[n % 4]} {make_prose(n, n // 4)}") for n in range(60)]


def test_near_duplicate_components_match_brute_force(documents):
    rows = EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[5:] + make_near_duplicates()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = {bits for _, bits in fingerprints}
    roots = find_component_roots(nodes, find_near_pairs(nodes, 2))
    assert len(set(roots.values())) < len(nodes)

    def get_component_id(bits: int) -> int | None:
        member_ids = (
            doc_id
            for doc_id, other_bits in fingerprints
            if roots[other_bits] == roots[bits]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    expected = [(doc_id, bits, get_component_id(bits)) for doc_id, bits in fingerprints]
    assert to_multiset(find_near_duplicates(documents(rows))) == to_multiset(expected)


def test_keeps_one_complete_row_per_component(documents):
    rows = [*EDGE_CASE_ROWS, (950, make_prose(906).upper()), (None, make_prose(907))]
    expected_rows = [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:6], *EDGE_CASE_ROWS[7:]]
    assert to_multiset(drop_near_duplicates(documents(rows))) == to_multiset(
        documents(expected_rows)
    )


def test_empty_input_has_no_components(documents):
    assert find_near_duplicates(documents([])).collect() == []
