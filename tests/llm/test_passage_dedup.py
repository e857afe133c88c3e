from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import minimizers
from playlens.llm.passage_dedup import dedup_passages
from playlens.llm.suffix_sort import deep_shallow_order, suffix_words
from tests.llm.support import (
    to_multiset,
    documents,
    collect_in_corpus_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings as session_settings

REPETITIVE_BYTE_CHUNKS = st.lists(
    st.sampled_from([b"a" * 21, b"ab" * 9, b"\xff", b"\x01", b"\x80"]),
    min_size=1,
    max_size=25,
)


@settings(deadline=None)
@given(REPETITIVE_BYTE_CHUNKS.map(b"".join))
def test_full_depth_sort_of_single_bucket_matches_suffix_array(text):
    starts = np.arange(len(text))
    words = suffix_words(np.frombuffer(text, np.uint8), starts, len(text) - starts)
    assert deep_shallow_order(words, np.array([len(text)])).tolist() == sorted(
        starts, key=lambda pos: text[pos:]
    )


@settings(deadline=None)
@given(REPETITIVE_BYTE_CHUNKS.map(b"".join), st.integers(1, 40), st.integers(1, 50))
def test_buckets_are_sorted_independently_and_stably(text, bucket_size, depth):
    starts = np.arange(len(text))
    padded = text + bytes(depth)
    order = deep_shallow_order(
        suffix_words(np.frombuffer(text, np.uint8), starts, depth),
        np.bincount(starts // bucket_size),
    )
    assert order.tolist() == sorted(
        starts, key=lambda pos: (pos // bucket_size, padded[pos : pos + depth])
    )


@settings(deadline=None)
@given(REPETITIVE_BYTE_CHUNKS.map(b"".join), st.integers(8, 60))
def test_segments_cover_each_window_once_and_equal_windows_share_a_minimizer(
    text, length
):
    minimizer_by_window, covered = {}, []
    for segments in minimizers.iter_segments(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), length
    ):
        for _, start, num_windows, anchor_offset, anchor in zip(*segments):
            for pos in range(start, start + num_windows):
                minimizer = (anchor, start + anchor_offset - pos)
                assert (
                    minimizer_by_window.setdefault(text[pos : pos + length], minimizer)
                    == minimizer
                )
                covered.append(pos)
    assert covered == list(range(len(text) - length + 1))


def brute_force_deduplicate(
    ordered_docs: list[tuple], length: int
) -> dict[tuple, tuple]:
    seen, results = set(), {}
    for doc_id, text in ordered_docs:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed_mask[pos : pos + length] = b"\x01" * length
            seen.add(data[pos : pos + length])
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removed_mask))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removed_mask),
            spans,
            retained_bytes,
        )
    return results


@pytest.mark.parametrize(("length", "bucket_size"), [(100, 16_384), (100, 5), (24, 50)])
def test_dedup_passages_matches_brute_force(spark, length, bucket_size):
    rng = random.Random(length)
    passages = [generate_text(seed, 60, "él") for seed in range(4)]

    def sample_excerpt() -> str:
        start = rng.randint(0, 100)
        return rng.choice(passages)[
            start : start + rng.choice([60, 85, 90, 95, 150, 400])
        ]

    rows = [
        (
            doc_id,
            f"{generate_text(100 + doc_id, 20)}{sample_excerpt()}{rng.choice('xyz')}{sample_excerpt()}",
        )
        for doc_id in range(120)
    ]
    boundary_text = generate_text(5, 40)[:100]
    rows += [
        (200, boundary_text),
        (201, boundary_text[:99]),
        (202, boundary_text),
        (203, boundary_text[:50]),
        (204, boundary_text[50:]),
        (205, boundary_text + boundary_text),
    ]
    rows += [
        (300, "a" * 500),
        (301, "ab" * 300),
        (302, generate_text(9005, 40_000)[65_000:66_000]),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    expected = brute_force_deduplicate(collect_in_corpus_order(docs), length)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        deduped_rows = dedup_passages(docs, length, bucket_size).collect()
    actual = (
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in deduped_rows
    )
    assert to_multiset(actual) == to_multiset(expected[row[:2]] for row in rows)
    assert {(row.id, row.row, row["a.b"]) for row in deduped_rows} == {
        ("own", "own", "own")
    }
