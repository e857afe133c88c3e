"""End-to-end tests for the plans and the corpus pipeline on complete data directories."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from playlens.llm import corpus, plans
from playlens.operators.relational import create_literal_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)

TABLE_SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
PER_DOCUMENT_PLANS = [
    plans.toxicity_scores,
    plans.deduplicated_lines,
    plans.source_mix,
    plans.quality_verdicts,
    plans.deduplicated_passages,
    plans.document_languages,
    plans.near_duplicate_groups,
]
OTHER_PLANS = [
    plans.nearest_neighbours,
    plans.packed_pieces,
    plans.formatted_conversations,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no_rows")
    for name, schema in TABLE_SCHEMAS.items():
        create_literal_table(spark, [], schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("plan", PER_DOCUMENT_PLANS + OTHER_PLANS)
def test_empty_tables_give_empty_results(spark, no_rows, plan):
    assert plan(spark, no_rows).collect() == []


@pytest.mark.parametrize("plan", [plans.deduplicated_lines, plans.source_mix])
def test_plans_avoid_python_udfs_and_cross_joins(spark, tiny_dir, monkeypatch, plan):
    intermediate_dfs = []
    original_materialize = corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    result_df = plan(spark, tiny_dir)
    assert result_df.count() == plans.read(spark, tiny_dir, "documents").count()
    for df in (*intermediate_dfs, result_df):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop",
            df._jdf.queryExecution().toString(),
        )


def test_held_out_accuracy(spark, data_dir):
    docs, labels_df = (
        plans.read(spark, data_dir, name) for name in ("documents", "labels")
    )

    def compute_accuracy(df, is_correct_expr: str) -> float:
        return df.selectExpr(f"avg(int({is_correct_expr}))").first()[0]

    languages_df = plans.document_languages(spark, data_dir)
    toxicity_df = plans.toxicity_scores(spark, data_dir)
    assert (
        compute_accuracy(
            languages_df.where("held_out").join(docs, "doc_id"), "lang_pred = lang"
        )
        > 0.98
    )
    assert (
        compute_accuracy(
            toxicity_df.where("held_out").join(labels_df, "doc_id"), "predicted = toxic"
        )
        > 0.95
    )


def test_each_stage_consumes_previous_stage_output(spark):
    base_text = generate_text(1, 3000)
    rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang, lang)
        for doc_id, lang in enumerate(["ka", "él", "жу"] * 8, 100)
    ]
    rows += [
        (1, base_text, "ka", "a"),
        (2, f"{base_text} kato nashi", "ka", "a"),
        (3, f"kikoto\n{base_text}!", "ka", "a"),
    ]
    docs = documents(spark, rows + make_edge_case_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    columns, results = docs.columns, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = corpus.checkpoint_stage(run_stage(spark, docs, ""))
        results[name] = docs.collect()
    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }

    assert {row[0] for row in rows} <= set(ids["language_id"])
    assert not {9001, 9002, 9003, 9004} & set(ids["language_id"])
    assert len(ids["line_dedup"]) == len(ids["language_id"])
    assert [
        (row.text, row.n_chars) for row in results["line_dedup"] if row.doc_id == 3
    ] == [("kikoto", 6)]
    assert [
        ids["simhash_near_dedup"].count(doc_id) for doc_id in (1, 2, 3, 9006, 9007)
    ] == [1, 0, 1, 1, 2]
    assert ids["mix_sources"].count(100) == 3 and set(ids["mix_sources"]) <= set(
        ids["simhash_near_dedup"]
    )
    packed_doc_ids = [
        row.doc_id for row in results["best_fit_packing"] if row.piece == 0
    ]
    assert sorted(packed_doc_ids, key=str) == sorted(ids["mix_sources"], key=str)
