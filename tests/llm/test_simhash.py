from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playlens.llm import simhash
from playlens.llm.components import EDGE_SCHEMA, connected_components
from playlens.operators.relational import create_literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    collect_in_corpus_order,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[pos : pos + 3]), 42)
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def pairs_within_hamming_distance(fingerprints, max_distance: int):
    return (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 2048), (3, 6), (0, 2048), (1, 2048), (4, 2048)]
)
def test_near_duplicate_edges_give_same_components_as_brute_force(
    spark, distance, tile_size
):
    rng, fingerprints = random.Random(distance), set()
    for group in range(400):
        centre = rng.getrandbits(64) if group else 0
        fingerprints.add(centre)
        for _ in range(60 if group < 2 else 1):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = create_literal_table(
        spark, [(value,) for value in signed], "fingerprint BIGINT"
    )
    edges = simhash.find_near_duplicate_edges(df, distance, tile_size).collect()
    assert smallest_reachable(signed, edges) == smallest_reachable(
        signed, pairs_within_hamming_distance(signed, distance)
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    shuffled = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(1000, 1200)),
    ]
    edges += [(2100, leaf) for leaf in range(2000, 2200) if leaf != 2100] * 2
    edges_df = create_literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, links_per_task=50).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_grouping_and_deduplication_match_brute_force(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 6, 400, 'él')} {generate_text(doc_id, doc_id % 9)}",
        )
        for doc_id in range(80)
    ]
    rows += [
        (100, "Two WORDS"),
        (101, " two\twords\n"),
        (102, "É"),
        (103, "é"),
        (104, "a b c d"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    fingerprints = {row[1]: compute_expected_fingerprint(row[1]) for row in rows}
    roots = smallest_reachable(
        fingerprints.values(), pairs_within_hamming_distance(fingerprints.values(), 3)
    )
    representatives = {}
    for doc_id, text in collect_in_corpus_order(docs):
        representatives.setdefault(roots[fingerprints[text]], (doc_id, text))
    assert len(representatives) < len(set(fingerprints.values())) - 10

    expected = [
        (
            row[0],
            f"{fingerprints[row[1]]:016x}",
            representatives[roots[fingerprints[row[1]]]][0],
        )
        for row in rows
    ]
    assert to_multiset(simhash.near_duplicate_groups(docs).collect()) == to_multiset(
        expected
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        representatives.values()
    )
