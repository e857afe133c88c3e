"""Plans that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    chat,
    language,
    line_dedup,
    mixing,
    packing,
    passage_dedup,
    quality,
    simhash,
    tokens,
    toxicity,
)
from playlens.llm.corpus import checkpoint_stage
from playlens.llm.neighbour_graph import build_graph
from playlens.llm.neighbour_search import search_to_recall
from playlens.session import enable_skew_join_optimization

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return enable_skew_join_optimization(spark).read.parquet(
        f"{data_dir}/{table}.parquet"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``n_folds``, equals ``fold``. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0").select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
    return search_to_recall(build_graph(vectors), queries, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).taken()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    stats_df = checkpoint_stage(
        quality.with_statistics(read(spark, data_dir, "documents")).select(
            "doc_id", *quality.COUNT_COLUMNS
        )
    )
    classified_df = quality.apply_rules(
        stats_df, quality.fit_rules(stats_df, read(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence id and offset of each document piece, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokens.tokenize_documents(docs, path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        packing.BestFit(SEQUENCE_TOKENS),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing_manifest(read(spark, data_dir, "documents"), tokenizer_dir)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, returning per-document counts and a hash of the kept bytes."""
    deduped_df = passage_dedup.dedup_passages(
        read(spark, data_dir, "documents"), min_bytes=100
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a fifth of the documents held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = language.with_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group those linked within Hamming distance 3."""
    return simhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training text with loss spans."""
    return chat.format_conversations(
        read(spark, data_dir, "conversations"), chat.standard_template()
    )


PLANS = [
    nearest_neighbours,
    toxicity_scores,
    deduplicated_lines,
    source_mix,
    quality_verdicts,
    packed_pieces,
    deduplicated_passages,
    document_languages,
    near_duplicate_groups,
    formatted_conversations,
]
