"""Compare plans run with production settings against reference implementations on a full dataset."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from playlens.llm import plans, plans_sql
from tests.support import assert_same_rows

SQL_BY_PLAN = {
    plans.deduplicated_lines: plans_sql.DEDUPLICATED_LINES_SQL,
    plans.deduplicated_passages: plans_sql.DEDUPLICATED_PASSAGES_SQL,
    plans.quality_verdicts: plans_sql.BASE_QUALITY_SQL,
    plans.source_mix: plans_sql.SOURCE_TARGETS_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(SQL_BY_PLAN[plan]).to_arrow_table()
    assert_same_rows(plan(spark, data_dir).select(expected.column_names), expected)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").set_index("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    is_query = embeddings.index % 20 == 0
    scores = vectors[is_query] @ vectors.T
    scores[np.arange(is_query.sum()), is_query] = -np.inf

    actual = (
        plans.nearest_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    query_idx = embeddings.index[is_query].get_indexer(actual.query_id)
    neighbour_idx = embeddings.index.get_indexer(actual.vec_id)
    assert actual["rank"].tolist() == list(range(1, 21)) * is_query.sum()
    np.testing.assert_allclose(
        actual.score, scores[query_idx, neighbour_idx], rtol=1e-12
    )
    assert (
        scores[query_idx, neighbour_idx] >= np.sort(scores)[query_idx, -20]
    ).mean() >= 0.9
