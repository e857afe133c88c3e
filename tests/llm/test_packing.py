from __future__ import annotations

import math
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlens.llm import packing, plans, tokens
from playlens.llm.packing import BestFit
from tests.llm.support import to_multiset, documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "it",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "語",
    "😀",
]
FRAGMENTS += ["!", "×", "÷", "ж", "ł", "Z", "|"]


def get_tokenizer_path(name: str = plans.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request):
    return tokens.Encoder(get_tokenizer_path(request.param).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<"]), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def brute_force_pack(packer: BestFit, lengths: list[int]) -> list[int]:
    free_capacities, assignments = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])

        def compute_cost(index: int, demand=demand) -> float:
            free_ratio = free_capacities[index] / packer.capacity
            demand_ratio = demand / packer.capacity
            return np.dot(
                packer.weights,
                (
                    (free_ratio - demand_ratio) ** 2
                    if packer.rule == "norm"
                    else -free_ratio * demand_ratio
                ),
            )

        best = min(
            (i for i, free in enumerate(free_capacities) if (free >= demand).all()),
            key=compute_cost,
            default=len(free_capacities),
        )
        free_capacities += [packer.capacity] * (best == len(free_capacities))
        free_capacities[best] = free_capacities[best] - demand
        assignments.append(best)
    return assignments


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=60),
    st.sampled_from(["norm", "dot"]),
)
def test_best_fit_matches_brute_force(lengths, rule):
    packer = BestFit(64, 4, 2048, (1.0, 0.5, 0.25), rule)
    assert packer.place(np.array(lengths))[0].tolist() == brute_force_pack(
        packer, lengths
    )


def test_exceeding_any_capacity_starts_new_sequence():
    lengths = np.array([6, 3, 1])
    assert BestFit(10).place(lengths)[0].tolist() == [0, 0, 0]
    assert BestFit(10, max_documents=2).place(lengths)[0].tolist() == [0, 0, 1]
    assert BestFit(10, max_attention=40).place(lengths)[0].tolist() == [0, 1, 0]
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFit(10, max_attention=30).place(lengths)


def test_manifest_covers_each_token_once_with_near_optimal_packing(spark):
    rows = [
        (doc_id, generate_text(doc_id, random.Random(doc_id).randint(1, 300)))
        for doc_id in range(400)
    ] + make_edge_case_rows()
    rows += [(500, "a" + " a" * 1022), (501, "a" + " a" * 1023)]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(stop - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop].tobytes()),
                )
            )

    actual = (
        plans.packing_manifest(documents(spark, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    sequence_lengths = {}
    for row in actual:
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) == 1024
    assert len(sequence_lengths) <= 1.02 * math.ceil(
        sum(sequence_lengths.values()) / 1024
    )


def test_sequences_from_multiple_pools_decode_to_original_documents(spark):
    rows = [(doc_id, generate_text(doc_id, 8)) for doc_id in range(100)] + [
        (7, "one row, many times")
    ] * 200
    pieces_df = tokens.tokenize_documents(
        documents(spark, rows), str(get_tokenizer_path()), 64, end_id=2
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    decoded = []
    for row in packing.assemble_sequences(
        packing.pack_pieces(pieces_df, BestFit(64, 3), pool_size=40)
    ).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= 64 and len(row.doc_ids) <= 3
        decoded += zip(
            row.doc_ids,
            (
                tokenizer.decode(part[:-1].tolist())
                for part in np.split(ids, row.offsets[1:])
            ),
        )
    assert to_multiset(decoded) == to_multiset(rows)
