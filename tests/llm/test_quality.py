from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import quality
from playlens.llm.corpus import checkpoint_stage
from playlens.llm.decision_list import Condition, DecisionList, Rule, learn_rules
from playlens.operators.relational import create_literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "b ", "é#", "\n", "\r", " ", "\x1c"])).map(
            "".join
        )
    )
)
def test_statistics_match_reference_implementation(texts):
    counts = quality.count_texts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == [
        compute_expected_counts(text) for text in texts
    ]


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def get_true_labels(features):
        return (features["a"] > 0.8) | ((features["b"] > 0.6) & (features["c"] <= 0.3))

    rules = learn_rules(train, get_true_labels(train) ^ (rng.random(4000) < 0.03)).rules
    assert (
        np.any([rule.holds(test) for rule in rules], axis=0) == get_true_labels(test)
    ).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 16


def test_learns_no_rules_from_random_labels_or_constant_features():
    rng = np.random.default_rng(0)
    assert not learn_rules({"a": rng.random(3000)}, rng.random(3000) < 0.1).rules
    assert not learn_rules({"a": np.ones(100)}, np.arange(100) < 50).rules


def test_reports_first_matching_rule(spark):
    range_rule = Rule((Condition("x", True, 1.5), Condition("x", False, 2.5)))
    threshold_rule = Rule((Condition("x", True, 0.5),))
    df = spark.range(4)
    actual = df.select(
        "id", DecisionList((range_rule, threshold_rule)).first_match({"x": df.id})
    ).collect()
    assert dict(actual) == {
        0: None,
        1: "x > 0.5",
        2: "x > 1.5 AND x <= 2.5",
        3: "x > 0.5",
    }


def test_rejects_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [
        (doc_id, transforms[doc_id % 4](generate_text(doc_id, 60 + doc_id)))
        for doc_id in range(200)
    ]
    rows += [
        (300, generate_text(300, 49)),
        (301, generate_text(301, 50)),
        (302, f"{generate_text(302, 30)} " * 2),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(100)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (9001, 1),
        (777, 0),
    ]
    stats_df = checkpoint_stage(quality.with_statistics(documents(spark, rows)))
    rules = quality.fit_rules(
        stats_df, create_literal_table(spark, labels, "doc_id BIGINT, quality INT")
    )
    actual = quality.apply_rules(stats_df, rules).collect()

    assert to_multiset(
        (r.doc_id, *(r[name] for name in BASE_COUNT_COLUMNS)) for r in actual
    ) == to_multiset((row[0], *compute_expected_counts(row[1])) for row in rows)
    passed_by_id = {row.doc_id: row.kept for row in actual}
    assert all(passed_by_id[doc_id] == (doc_id % 4 < 2) for doc_id in range(200))
    assert [passed_by_id[doc_id] for doc_id in (300, 301, 302, 9001, 9002, 9005)] == [
        False,
        True,
        False,
        False,
        False,
        True,
    ]
