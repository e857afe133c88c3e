from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from playlens.models import topics
from playlens.operators.relational import create_literal_table
from playlens.plans import features, features_sql
from tests.support import settings, run_sql_to_pandas


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("work")


@pytest.fixture(scope="module")
def weights(spark, data_dir, work):
    topics_pdf = features.description_topics(spark, data_dir, str(work)).toPandas()
    return topics_pdf.pivot(index="appid", columns="topic", values="weight")


def sum_pairwise_cosines(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the sum of cosine similarities over all ordered row pairs (excluding self-pairs) and the pair count."""
    return np.array(
        [
            (unit_vectors.sum(axis=0) ** 2).sum() - len(unit_vectors),
            len(unit_vectors) * (len(unit_vectors) - 1),
        ]
    )


def test_games_with_same_first_tag_have_similar_topics(weights, data_dir):
    assert (
        weights.shape[1] == 50
        and (weights >= 0).all().all()
        and np.allclose(weights.sum(axis=1), 1)
    )
    empty_doc_weights = weights.drop(
        run_sql_to_pandas(features_sql.DESCRIPTION_TERM_COUNTS, data_dir).appid
    )
    assert len(empty_doc_weights) and (empty_doc_weights == 1 / 50).all().all()

    tags_pdf = run_sql_to_pandas(
        f"SELECT appid, tags[1] AS tag FROM ({features_sql.CATEGORICAL_PROFILES})",
        data_dir,
    )
    unit_vectors = weights.div(np.linalg.norm(weights, axis=1), axis=0)
    same_tag_totals = sum(
        sum_pairwise_cosines(group.to_numpy())
        for _, group in unit_vectors.groupby(tags_pdf.set_index("appid").tag)
    )
    assert np.divide(*same_tag_totals) > 5 * np.divide(
        *sum_pairwise_cosines(unit_vectors.to_numpy())
    )


def test_top_words_are_consistent_with_topic_weights(spark, weights, data_dir, work):
    words_pdf = (
        features.topic_top_words(spark, data_dir)
        .toPandas()
        .sort_values(["topic", "rank"])
    )
    export_pdf = pd.concat(
        pd.read_csv(part, keep_default_na=False)
        for part in (work / "topic_words").glob("*/part-*")
    )
    assert (
        export_pdf.sort_values(["topic", "rank"]).term.tolist()
        == words_pdf.term.tolist()
    )
    counts_pdf = run_sql_to_pandas(features_sql.DESCRIPTION_TERM_COUNTS, data_dir)
    assert (
        words_pdf["rank"].tolist() == list(range(1, 21)) * 50
        and words_pdf.term.nunique() >= 100
    )
    assert (
        set(words_pdf.term) <= set(counts_pdf.term)
        and (words_pdf.groupby("topic").weight.sum() <= 1).all()
    )
    assert words_pdf.groupby("topic").weight.is_monotonic_decreasing.all()
    joined_pdf = counts_pdf.merge(words_pdf)
    is_dominant_topic = joined_pdf.topic == joined_pdf.appid.map(weights.idxmax(axis=1))
    assert (
        joined_pdf.term_count[is_dominant_topic].sum()
        > 5 * joined_pdf.term_count.sum() / 50
    )


def test_dominant_topics_match_weights_regardless_of_partitioning(
    spark, weights, data_dir
):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        actual = (
            features.dominant_topics(spark, data_dir)
            .toPandas()
            .sort_values(["appid", "rank"])
        )
    expected = (
        weights.stack().rename("weight").reset_index().query("weight.round(9) > 0.02")
    )
    expected = expected.sort_values(["appid", "weight"], ascending=[True, False])
    np.testing.assert_allclose(
        actual[["appid", "topic", "weight"]], expected, rtol=1e-9
    )


def test_recovers_two_synthetic_topics_from_edge_case_documents(spark):
    topic_texts = ["Laser ship orbit laser <br> ", "ÉPÉE dragon quest 🎲 dragon "]
    rows = [
        (appid, "the " + topic_texts[appid % 2] * (1 + appid % 5))
        for appid in range(40)
    ] + [(40, None), (41, "the")]
    documents_df = create_literal_table(spark, rows, "appid BIGINT, text STRING")
    model = topics.fit(
        documents_df, create_literal_table(spark, [("the",)], "word STRING"), k=2
    )
    dominant_topics = {row.appid: row.topic for row in model.dominant().collect()}
    assert dominant_topics == {
        appid: (dominant_topics[0] + appid) % 2 for appid in range(40)
    }
    top_terms = {row.topic: row.term for row in model.top_words(1).collect()}
    assert top_terms == {dominant_topics[0]: "laser", dominant_topics[1]: "dragon"}


def test_empty_vocabulary_yields_uniform_topic_weights(spark):
    documents_df = create_literal_table(
        spark, [(1, "unique words"), (2, None)], "appid BIGINT, text STRING"
    )
    model = topics.fit(
        documents_df, create_literal_table(spark, [], "word STRING"), k=2
    )
    assert sorted(model.weights().collect()) == [
        (1, 0, 0.5),
        (1, 1, 0.5),
        (2, 0, 0.5),
        (2, 1, 0.5),
    ]
    assert model.dominant().isEmpty() and model.top_words().isEmpty()
