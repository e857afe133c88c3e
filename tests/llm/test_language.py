from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from playlens.llm import language
from playlens.llm.gru import PAD, ByteTagger
from tests.llm.support import SYLLABLES, documents, make_edge_case_rows, generate_text

LANGUAGES = sorted(SYLLABLES)
# Imbalanced classes: 90% of the documents are in the first language.
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate([LANGUAGES[0]] * 170 + LANGUAGES * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_languages(
        documents(spark, TRAINING_ROWS + make_edge_case_rows()), max_rows=30, steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(
        *(weights.astype(float) for weights in ByteTagger.untrained(3, 4, rng))
    )
    windows = rng.integers(3, size=(7, 5)).astype(np.uint8)
    labels = rng.integers(3, size=(7, 5))
    windows[4:, 0] = PAD
    for weights, gradient in zip(tagger, tagger.gradients(windows, labels)[1]):
        direction = rng.normal(size=weights.shape) * (gradient != 0)
        weights += 1e-6 * direction
        loss_plus = tagger.gradients(windows, labels)[0]
        weights -= 2e-6 * direction
        loss_minus = tagger.gradients(windows, labels)[0]
        weights += 1e-6 * direction
        assert direction.any() and (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_padding_does_not_change_probabilities(model):
    window = np.frombuffer(b"kashito", np.uint8)[:, None]
    padded = np.vstack([window, np.full((9, 1), PAD, np.uint8)])
    np.testing.assert_allclose(
        model.tagger.probabilities(padded)[:, :7],
        model.tagger.probabilities(window),
        atol=1e-6,
    )


def test_classifies_unseen_documents_and_marks_non_alphabetic_as_undetermined(
    spark, model
):
    expected = {doc_id: LANGUAGES[doc_id % 3] for doc_id in range(1000, 1090)}
    rows = [
        (doc_id, generate_text(doc_id, 6, lang), "wrong")
        for doc_id, lang in expected.items()
    ] + make_edge_case_rows()
    actual = language.with_language(documents(spark, rows), model).collect()
    expected |= dict.fromkeys([9001, 9002, 9003, 9004], "und") | {
        9005: "ka",
        9006: "él",
        9007: "жу",
        None: "ka",
    }
    assert len(actual) == len(rows)
    assert expected.items() <= {row.doc_id: row.lang_pred for row in actual}.items()
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in actual
    )


def test_labels_every_byte_and_pools_over_full_text(model):
    head = generate_text(1, 300, "ka")
    tail = generate_text(2, 900, "él")
    labels = np.array(model.label_bytes(head + tail))
    assert (labels[: len(head)] == "ka").mean() > 0.95 and (
        labels[len(head) :] == "él"
    ).mean() > 0.95
    pooled = dict(zip(model.languages, model.probabilities(pa.array([head + tail]))[0]))
    assert pooled["ka"] == pytest.approx(len(head) / len(labels), abs=0.03)


def test_rejects_mixed_language_and_non_alphabetic_documents(spark, model):
    mixed_text = "".join(
        generate_text(3, 200, lang).encode()[:600].decode(errors="ignore")
        for lang in LANGUAGES
    )
    docs = documents(
        spark, [(1, generate_text(1, 30)), (2, mixed_text), (3, "1 2 3"), (4, None)]
    )
    assert (
        language.filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "kato")])
    assert language.with_language(docs, language.fit_languages(docs)).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_predictions_are_robust_to_rare_noisy_labels(spark):
    mislabelled_rows = [
        (500 + i, generate_text(500 + i, 300), lang)
        for i, lang in enumerate(["KA", "ka-JP", "unknown", ""])
    ]
    model = language.fit_languages(
        documents(spark, TRAINING_ROWS + mislabelled_rows), steps=120
    )
    unseen_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 40, lang), lang)
            for doc_id, lang in enumerate(LANGUAGES * 10, 1000)
        ],
    )
    assert (
        language.with_language(unseen_df, model).filter("lang_pred = lang").count()
        == 30
    )
    assert language.filter_by_language_score(unseen_df, model).count() == 30


def test_empty_model_rejects_only_non_alphabetic_documents(spark):
    docs = documents(spark, [(1, "kato"), (2, "1 2 3"), (3, None)])
    assert (
        language.filter_by_language_score(docs, language.LanguageModel()).collect()
        == docs.filter("doc_id = 1").collect()
    )
