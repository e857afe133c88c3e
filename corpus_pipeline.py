"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
return the ``documents`` schema. Nulls, duplicate rows and empty tables are handled as described in ``playlens.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import language, line_dedup, mixing, plans, simhash
from playlens.llm.corpus import checkpoint_stage, unnest_row
from playlens.scratch import drop_materialized


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on ``lang`` and drop documents that have no letters or are not mostly in one known language.

    If no document has a ``lang`` label, only documents without letters are dropped.
    """
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute ``n_chars``. No documents are dropped."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = line_dedup.dedup_lines(docs.select("doc_id", "text", metadata))
    length_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unnest_row(deduped, {"text": F.col("text"), **length_columns})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Documents without words are all in one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the cyclic source weights 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document copy into 1,024-token sequences."""
    return plans.packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = plans.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = checkpoint_stage(stage(spark, docs, sf_dir))
        drop_materialized(previous)
    return docs
