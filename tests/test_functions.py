from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from playlens.functions import arrays as helpers
from playlens.functions import markup, text
from playlens.functions.documents import parse_json_object
from playlens.operators.relational import create_literal_table

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)
SCORES = [-np.inf, -1, 0, 1e-8, 1, 2]


def evaluate_column(spark, texts, column) -> list:
    return [
        row[0]
        for row in create_literal_table(
            spark, [(value,) for value in texts], "text STRING"
        )
        .select(column)
        .collect()
    ]


def test_parse_json_object_requires_single_complete_object(spark):
    # Cover every prefix and suffix of a synthetic JSON record, plus other deliberately malformed inputs.
    valid_json = '{"user": "u\\"1", "list": [{"a": 1}, {"a": null}], "more": {"b": [true, 1.5e3]}}'
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)] + [
        valid_json[start:] for start in range(1, len(valid_json))
    ]
    suffixes = [
        " \n",
        "x",
        ",",
        "}",
        "]",
        valid_json,
        "," + valid_json,
        '],"other":[1',
        ',{"_seal":1}]}',
    ]
    texts += [*(valid_json + suffix for suffix in suffixes), "[]", "1"]
    texts += [
        "{'user': 'u'}",
        '{"user": "u",}',
        '{"more": tru}',
        '{"list": [{"a": 1,}]}',
        '{"user": "a\tb"}',
    ]

    def is_json_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    parsed = evaluate_column(
        spark,
        texts,
        parse_json_object("text", "user STRING, list ARRAY<STRUCT<a INT>>"),
    )
    assert [raw for raw, doc in zip(texts, parsed) if doc is not None] == list(
        filter(is_json_object, texts)
    )


def test_anchor_hrefs_matches_tags_and_attributes_exactly(spark):
    page = """<a title="see class=" href="1"><a href="2" data-class="x"><a class="x y" href="3">
        <abbr class="x" href="4"><a hidden class="x"\thref="5">
        <a href="6" rel="<a" class="x"><a class="x"><a class="X" href="7">"""
    assert evaluate_column(spark, [page], markup.anchor_hrefs("text", "x")) == [
        ["5", "6"]
    ]
    assert evaluate_column(spark, [page], markup.anchor_hrefs("text")) == [
        ["1", "2", "3", "5", "6", "7"]
    ]


def test_div_after_unclosed_div_is_still_extracted(spark):
    page = '<div class="row">a<div class="row">b</div>c'
    assert evaluate_column(spark, [page], markup.div_contents("text", "row")) == [
        ['a<div class="row">b', "b"]
    ]


def test_large_pages_are_parsed_without_truncation(spark):
    page = "<div " + 'x="1" ' * 20_000 + 'class="row">' + '<a href="x">tag</a>' * 50_000
    (actual,) = evaluate_column(
        spark, [page], markup.anchor_texts(markup.div_contents("text", "row")[0])
    )
    assert actual == ["tag"] * 50_000


def test_text_helpers(spark):
    int_strings = ["7", "007", "7\n", "-7", "٧", "1234567890", ""]
    assert evaluate_column(spark, int_strings, text.parse_unsigned_int("text")) == [
        7,
        7,
        *[None] * 5,
    ]
    assert evaluate_column(spark, [" \t\r\na  "], text.trimmed("text")) == ["a "]
    assert evaluate_column(
        spark, ['Gamma™, "Gold"🎲'], text.strip_non_ascii("text", drop_quotes=True)
    ) == ["Gamma, Gold"]
    assert evaluate_column(spark, ["a_b, x <br>été 𝒜 𝒜𝒜"], text.tokens("text")) == [
        ["a_b", "br", "été", "𝒜𝒜"]
    ]


@hypothesis_settings
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=50),
        elements=st.sampled_from(SCORES),
    ),
    st.integers(1, 5),
)
def test_top_k_per_row_matches_stable_sort(scores, k):
    expected = [
        (row, column, rank)
        for row, values in enumerate(scores.round(6))
        for rank, column in enumerate(np.argsort(-values, kind="stable")[:k], 1)
        if np.isfinite(values[column])
    ]
    assert list(zip(*helpers.top_k_per_row(scores, k))) == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)).map(sorted))
def test_join_indices_matches_nested_loop_join(left, right):
    expected = [
        (i, j) for i, a in enumerate(left) for j, b in enumerate(right) if a == b
    ]
    assert (
        list(zip(*helpers.join_indices(np.array(left, int), np.array(right, int))))
        == expected
    )


def test_join_indices_by_group_keeps_each_group_in_one_chunk(monkeypatch):
    monkeypatch.setattr(helpers, "CHUNK", 7)
    rng = np.random.default_rng(0)
    left = rng.integers(6, size=60)
    right = np.sort(rng.integers(5, size=20))
    group_ids = np.arange(60) // 4
    chunks = list(helpers.join_indices_by_group(left, right, group_ids))
    assert len(chunks) > 5
    assert np.array_equal(
        np.concatenate(chunks, axis=1), helpers.join_indices(left, right)
    )
    assert sum(len(set(group_ids[left_idx])) for left_idx, _ in chunks) == len(
        set(group_ids)
    )


def test_dense_handles_sliced_map_arrays():
    maps = pa.array(
        [[("a", 1.0)], None, [("b", 2.0), ("z", 9.0)], [("a", 3.0)]],
        pa.map_(pa.string(), pa.float64()),
    )
    assert helpers.dense(maps[1:], ["a", "b"]).tolist() == [[0, 0], [0, 2], [3, 0]]
