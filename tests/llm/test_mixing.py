from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from playlens.llm import mixing
from playlens.operators.relational import create_literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import settings

ROWS = [
    (
        doc_id,
        generate_text(doc_id, 5 + doc_id % 90),
        "ka",
        "hot" if doc_id % 3 == 0 else f"s{doc_id % 7}",
    )
    for doc_id in range(300)
]
ROWS += make_edge_case_rows()


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining
            * weights[name]
            / sum(weights[n] for n in sizes if n not in targets)
            for name in sizes
        }
        capped = {
            name: 3 * sizes[name]
            for name in sizes
            if name not in targets and allocations[name] > 3 * sizes[name]
        }
        if not capped:
            return allocations | targets
        targets |= capped


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs), block_words=32)


def test_each_source_meets_target_word_count(mix):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    assert (
        1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )

    actual = mix.taken().collect()
    sampled_words = Counter()
    assert to_multiset((r.doc_id, r.size, r.source) for r in actual) == to_multiset(
        (r[0], len(split_words(r[1])), r[3]) for r in ROWS
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_blocks_are_full_and_schedule_prefixes_are_proportional(mix):
    pieces = mix.pieces.select(
        "slot", "block", "offset", "start", "length", "size", "origin.source"
    ).toPandas()
    pieces = pieces.fillna({"source": "(null)"}).sort_values(["slot", "offset"])
    assert (
        pieces.groupby("slot").length.cumsum() - pieces.length == pieces.offset
    ).all()
    assert (pieces.start + pieces.length <= pieces["size"]).all()
    slots = pieces.groupby(["slot", "source", "block"]).length.sum().reset_index()
    assert slots.slot.is_unique
    for source, source_slots in slots.groupby("source"):
        assert (
            source_slots.block.tolist() == list(range(len(source_slots)))
            and (source_slots.length[:-1] == 32).all()
        )
        expected_counts = np.arange(1, len(slots) + 1) * len(source_slots) / len(slots)
        assert (
            np.abs((slots.source == source).cumsum() - expected_counts).max()
            <= np.log2(len(slots)) / 2
        )


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        docs = documents(spark, ROWS[::-1], partitions=7)
        rerun_mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs), block_words=32)
        assert to_multiset(rerun_mix.taken().collect()) == to_multiset(
            mix.taken().collect()
        )


def test_whole_document_copy_counts_match_plan(docs, mix):
    mixed_df = mix.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    rows = mixed_df.collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert {row[:4] for row in rows} <= set(ROWS)
    for row in mix.taken().where("doc_id BETWEEN 0 AND 299").collect():
        assert copy_counts[row.doc_id] == int(row.taken / row.size + 0.5)


def test_plan_mix_with_custom_weights(spark):
    docs = documents(
        spark,
        [
            (1, "w " * 90, None, "web"),
            (2, "b " * 6, None, "books"),
            (3, "s " * 4, None, "spam"),
        ],
    )
    weights_df = create_literal_table(
        spark,
        [("web", 1.0), ("books", 1.0), ("absent", 5.0)],
        "source STRING, weight DOUBLE",
    )
    result_df = (
        mixing.plan_mix(docs, weights_df, share=0.5, max_epochs=2)
        .taken()
        .select("doc_id", "target", "taken")
    )
    assert sorted(result_df.collect()) == [(1, 38.0, 38), (2, 12.0, 12), (3, 0.0, 0)]


def test_heavily_duplicated_row_is_spread_across_slots_and_partitions(
    spark, monkeypatch
):
    rows = [(doc_id, "kato", None, "web") for doc_id in range(400)] + [
        (None, "nashi", None, "web")
    ] * 200
    docs = documents(spark, rows)
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs), block_words=60)
    duplicates_per_slot = Counter(
        row.slot for row in mix.pieces.where("doc_id IS NULL").collect()
    )
    assert len(duplicates_per_slot) == 10 and max(duplicates_per_slot.values()) < 35

    monkeypatch.setattr(mixing, "COPIES_PER_LOT", 16)
    mixed_rows = (
        mix.whole_documents(docs)
        .selectExpr("doc_id", "text", "lang", "source", "spark_partition_id()")
        .collect()
    )
    assert to_multiset(row[:4] for row in mixed_rows) == to_multiset(rows)
    assert len({row[4] for row in mixed_rows if row.doc_id is None}) > 1
