"""Bag-of-words features. A *documents* table has one ``text`` per ``appid``; null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.text import tokens
from playlens.operators.relational import (
    join_lookup,
    create_literal_table,
    repartition_for_fan_out,
)
from playlens.scratch import materialize

# Inclusive document frequency bounds for vocabulary terms: a minimum count and a maximum percentage.
MIN_DOC_FREQUENCY = 2
MAX_DOC_FREQUENCY_PERCENT = 95


def _count_term_occurrences(
    documents: DataFrame, stop_words: DataFrame, lower_case: bool
) -> DataFrame:
    text = F.lower("text") if lower_case else F.col("text")
    terms = repartition_for_fan_out(documents.select("appid", "text"), "appid").select(
        "appid", F.explode(tokens(text)).alias("term")
    )
    filtered_terms = terms.join(
        stop_words.selectExpr("word AS term"), "term", "left_anti"
    )
    return filtered_terms.groupBy("appid", "term").agg(F.expr("count(*) AS term_count"))


def _select_top_terms(counts: DataFrame, n_documents: int, size: int) -> list[str]:
    totals = counts.groupBy("term").agg(
        F.expr("count(*) AS documents"), F.expr("sum(term_count) AS occurrences")
    )
    candidates = totals.filter(
        f"documents >= {MIN_DOC_FREQUENCY} AND documents * 100 <= {n_documents * MAX_DOC_FREQUENCY_PERCENT}"
    )
    return sorted(
        row.term
        for row in candidates.orderBy(F.desc("occurrences"), "term")
        .limit(size)
        .collect()
    )


def vocabulary(documents: DataFrame, stop_words: DataFrame, size: int) -> list[str]:
    """Return the ``size`` most frequent lowercase terms within the document frequency bounds, sorted by term."""
    return _select_top_terms(
        _count_term_occurrences(documents, stop_words, lower_case=True),
        documents.count(),
        size,
    )


def compute_term_counts(
    documents: DataFrame, stop_words: DataFrame, size: int = 1000
) -> DataFrame:
    """Count each :func:`vocabulary` term per document. ``term_index`` is the term's position in the vocabulary."""
    counts = materialize(
        _count_term_occurrences(documents, stop_words, lower_case=True)
    )
    terms = _select_top_terms(counts, documents.count(), size)
    term_index = create_literal_table(
        documents.sparkSession, list(enumerate(terms)), "term_index INT, term STRING"
    )
    return counts.join(term_index, "term").select(
        "appid", "term", "term_index", "term_count"
    )


def compute_tfidf(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute case-sensitive, sublinear TF-IDF over all terms, L1-normalized per document."""
    counts = materialize(
        _count_term_occurrences(documents, stop_words, lower_case=False)
    )
    idf = counts.groupBy("term").agg(
        F.expr(f"ln({1 + documents.count()} / (1 + count(*))) + 1 AS rarity")
    )
    raw_weights = join_lookup(counts, idf, "term").selectExpr(
        "appid", "term", "(1 + ln(term_count)) * rarity AS weight"
    )
    return raw_weights.withColumn(
        "weight", F.col("weight") / F.sum("weight").over(Window.partitionBy("appid"))
    )
