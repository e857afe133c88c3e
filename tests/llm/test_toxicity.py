from __future__ import annotations

import numpy as np
import pyarrow as pa

from playlens.llm import toxicity
from playlens.operators.relational import create_literal_table
from tests.llm.support import documents, make_edge_case_rows, generate_text

# The insults and identity groups are fictional test data.
INSULTS = ["grubnik", "snarfle", "blorg"]
IDENTITY_GROUPS = [("elves", "dwarves", "gnomes")]


def test_counterfactuals_preserve_surrounding_sentence():
    pairs = list(
        toxicity.generate_counterfactuals(
            ["Shelves are full. Two Elves, one song!", None], IDENTITY_GROUPS
        )
    )
    assert pairs == [
        (" two elves, one song", f" two {term}, one song")
        for term in ("dwarves", "gnomes")
    ]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults():
    # One identity term appears only in toxic examples, so the baseline model learns it as a toxicity signal.
    toxic_texts = [
        f"{generate_text(seed, 12)} elves {INSULTS[seed % 3]}" for seed in range(60)
    ]
    neutral_texts = [
        f"{generate_text(100 + seed, 12)} {'dwarves' * (seed % 4 == 0)}"
        for seed in range(200)
    ]
    texts = pa.array(toxic_texts + neutral_texts)
    labels = np.arange(260) < 60
    baseline_model, fair_model = (
        toxicity.train(texts, labels, fairness, IDENTITY_GROUPS)
        for fairness in (0.0, 1.0)
    )

    def score_with_suffix(model: toxicity.ToxicityModel, suffix: str) -> np.ndarray:
        return model.scores(
            pa.array(
                [f"{generate_text(seed, 12)} {suffix}" for seed in range(1000, 1050)]
            )
        )

    assert (score_with_suffix(baseline_model, "elves") >= 0.7).mean() > 0.9
    assert score_with_suffix(fair_model, "elves").max() < 0.2
    assert (
        np.abs(
            score_with_suffix(fair_model, "elves")
            - score_with_suffix(fair_model, "gnomes")
        ).max()
        < 0.01
    )
    assert score_with_suffix(fair_model, "gnomes GRUBNIKS, «snarfle»!").min() >= 0.7


def test_unlabelled_documents_are_scored_on_full_text(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {INSULTS[doc_id % 3] * (doc_id % 5 == 0)} {generate_text(-doc_id - 1, 9)}",
        )
        for doc_id in range(600)
    ]
    rows += [(700, f"{generate_text(700, 200_000)} grubnik"), *make_edge_case_rows()]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (888, 1),
    ]
    docs_df = documents(spark, rows)
    model = toxicity.fit_toxicity(
        docs_df,
        create_literal_table(spark, label_rows, "doc_id BIGINT, toxic INT"),
        max_rows=200,
    )
    scored_rows = toxicity.with_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        *range(0, 600, 5),
        700,
    }


def test_training_handles_empty_and_single_class_labels():
    texts = pa.array(["kato", "nashi"] * 5)
    assert (
        toxicity.train(texts[:0], np.zeros(0, bool)).scores(texts).tolist()
        == [0.5] * 10
    )
    assert toxicity.train(texts, np.zeros(10, bool)).scores(texts).max() < 0.1
    assert toxicity.train(texts, np.ones(10, bool)).scores(texts).min() > 0.9
