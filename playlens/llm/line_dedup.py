"""Exact and near-duplicate line removal using a join on deletion neighbourhoods.

A line's *variants* are generated by deleting up to ``max_edits`` characters and marking the edit positions. Two
lines share a variant if and only if their edit distance is within the bound (Bocek, Hunt and Stiller, 2007). Lines
that share a variant are therefore near duplicates, and each is compared only with the earliest rather than pairwise.

Uses only built-in Spark SQL functions, and partial aggregation handles all skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.corpus import KEY, WORD, nest_with_key, checkpoint_stage, unnest_row
from playlens.operators.relational import join_lookup, repartition_for_fan_out
from playlens.scratch import drop_materialized

LINE_KEY = [*KEY, "line_no"]
# Lines never contain a newline, so it can safely mark a deletion or insertion position.
_EDIT_MARKER = "\n"
_LENGTH_BUCKET_WIDTH = 16


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 10) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Lines are split on ``\\n`` and compared against the input, so an earlier line counts even if it is also removed.
    Lines shorter than ``min_chars`` match only exact duplicates, and lines with no words are always kept.

    Returns every row with its deduplicated ``text`` (nulls are preserved; other values may become empty), ``n_lines``
    and ``n_removed``. One edit costs about as much as a few scans of the corpus. Each additional edit multiplies
    the work by twice the line length, so larger bounds are best suited to short lines such as titles.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    keyed_docs = nest_with_key(docs)
    distinct_lines = checkpoint_stage(_first_occurrences(keyed_docs, min_chars))
    retained_keys = distinct_lines.select(*LINE_KEY)
    if max_edits:
        candidates = checkpoint_stage(
            _with_text(_find_candidates(distinct_lines, max_edits), keyed_docs)
        )
        spans = checkpoint_stage(_differing_spans(candidates, max_edits))
        retained_keys = checkpoint_stage(
            retained_keys.join(
                _find_near_duplicates(candidates, spans, max_edits),
                LINE_KEY,
                "left_anti",
            )
        )
        drop_materialized(distinct_lines, candidates, spans)
    return _rebuild_documents(keyed_docs, retained_keys)


def _split(text: Column | str) -> Column:
    return F.split(text, "\n")


def _length_buckets(line: Column) -> Column:
    """Return the rounded lengths used to split a line. Lines that differ in length by at most one share a bucket."""
    length = F.length(line).cast("long")
    return F.array_distinct(
        F.array(*(size - size % _LENGTH_BUCKET_WIDTH for size in (length, length + 1)))
    )


def _mask_block(
    line: Column, length_bucket: Column, block_idx: Column, n_blocks: Column
) -> tuple[Column, Column]:
    """Return a hash of the line with one of its ``n_blocks`` blocks masked out, and the text of that block.

    The prefix is measured from the start of the line and the suffix from the end. Two lines that are one edit apart
    therefore match, in their shared length bucket, everywhere except in the block that contains the edit.
    """
    prefix_len = F.floor(length_bucket * block_idx / n_blocks).cast("int")
    suffix_len = (
        length_bucket - F.floor(length_bucket * (block_idx + 1) / n_blocks)
    ).cast("int")
    context = F.xxhash64(
        length_bucket, block_idx, F.left(line, prefix_len), F.right(line, suffix_len)
    )
    return context, F.substr(
        line, prefix_len + 1, F.length(line) - prefix_len - suffix_len
    )


def _first_occurrences(keyed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct line's first occurrence, with hashes of its halves if it is at least ``min_chars`` long."""
    line = F.col("line")

    def hash_halves(length_bucket: Column) -> Column:
        return F.array(
            *(
                _mask_block(line, length_bucket, F.lit(half), F.lit(2))[0]
                for half in range(2)
            )
        )

    lines = keyed_docs.select(
        *KEY, F.posexplode(_split("row.text")).alias("line_no", "line")
    ).filter(line.rlike(WORD))
    hashed = lines.select(
        F.xxhash64(line).alias("high"),
        F.xxhash64(F.lit("second half of a 128-bit hash"), line).alias("low"),
        F.struct(
            *LINE_KEY,
            F.when(
                F.length(line) >= min_chars,
                F.flatten(F.transform(_length_buckets(line), hash_halves)),
            ).alias("halves"),
        ).alias("occurrence"),
    )
    return (
        hashed.groupBy("high", "low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    return join_lookup(
        df, df.groupBy(key).count().filter("count > 1").select(key), key, "left_semi"
    )


def _find_candidates(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of near-duplicate candidates. A single edit leaves one half of a line unchanged."""
    if max_edits > 1:
        return distinct_lines.filter(F.col("halves").isNotNull())
    return _filter_duplicate_keys(
        distinct_lines.select(*LINE_KEY, F.explode("halves").alias("half")), "half"
    )


def _with_text(line_keys: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    line_numbers = line_keys.groupBy(*KEY).agg(F.collect_set("line_no").alias("wanted"))
    lines = join_lookup(keyed_docs, line_numbers, KEY).select(
        *KEY, "wanted", _split("row.text").alias("lines")
    )
    selected_lines = F.transform(
        "wanted",
        lambda i: F.struct(i.alias("line_no"), F.get("lines", i).alias("line")),
    )
    return (
        lines.select(*KEY, F.inline(selected_lines))
        .dropDuplicates(LINE_KEY)
        .select(F.struct(*LINE_KEY).alias("place"), "line")
    )


def _differing_spans(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the spans where each line may differ from a near duplicate, with a hash of the rest as ``context``.

    For a single edit the spans are short blocks, which avoids quadratic cost on very long lines.
    """
    line = F.col("line")
    length_bucket = F.col("frame")
    if max_edits > 1:
        return candidates.select("place", F.lit(0).alias("context"), line.alias("span"))
    n_blocks = F.greatest(F.floor(F.pow(length_bucket, 0.4)), F.lit(1))
    bucketed = repartition_for_fan_out(candidates, "place").withColumn(
        "frame", F.explode(_length_buckets(line))
    )
    blocks = bucketed.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    context, span = _mask_block(line, length_bucket, F.col("block"), n_blocks)
    return _filter_duplicate_keys(
        blocks.select("place", context.alias("context"), span.alias("span")), "context"
    )


def _edit_variant_keys(spans: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hash key for each placement of ``max_edits`` markers, on deleted characters or between characters."""
    for _ in range(max_edits):
        edits = spans.withColumn(
            "edit", F.explode(F.sequence(F.lit(0), 2 * F.length("span")))
        )
        marked_span = F.overlay(
            "span", F.lit(_EDIT_MARKER), F.shiftright("edit", 1) + 1, F.col("edit") % 2
        )
        spans = edits.select("place", "context", marked_span.alias("span"))
    return spans.select("place", F.xxhash64("context", "span").alias("variant"))


def _find_near_duplicates(
    candidates: DataFrame, spans: DataFrame, max_edits: int
) -> DataFrame:
    """Return the keys of lines verified to be within ``max_edits`` of the earliest line for one of their variants."""
    variants = _edit_variant_keys(repartition_for_fan_out(spans, "place"), max_edits)
    groups = variants.groupBy("variant").agg(
        F.min("place").alias("earliest"), F.count("*").alias("lines")
    )
    joined = join_lookup(variants, groups.filter("lines > 1"), "variant")
    pairs = joined.filter("earliest < place").select("place", "earliest").distinct()
    text_pairs = pairs.join(candidates, "place").join(
        candidates.toDF("earliest", "earlier_line"), "earliest"
    )
    return text_pairs.filter(
        _within_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
    ).select("place.*")


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance is at most ``max_edits``.

    Spark's ``levenshtein`` is quadratic even with a threshold. Trimming matching halves first preserves the distance.
    """

    def trim_common_half(pair: Column, _: Column) -> Column:
        half_len = F.shiftright(F.least(F.length(pair[0]), F.length(pair[1])), 1)
        suffixes = F.transform(pair, lambda text: F.substr(text, half_len + 1))
        prefixes = F.transform(
            pair, lambda text: F.left(text, F.length(text) - half_len)
        )
        same_prefix, same_suffix = (
            slice_fn(pair[0], half_len) == slice_fn(pair[1], half_len)
            for slice_fn in (F.left, F.right)
        )
        return F.when(same_prefix, suffixes).when(same_suffix, prefixes).otherwise(pair)

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.length(left) / 32 + 1)))
    return F.aggregate(
        steps,
        F.array(left, right),
        trim_common_half,
        lambda pair: F.levenshtein(pair[0], pair[1], max_edits) >= 0,
    )


def _rebuild_documents(keyed_docs: DataFrame, retained_keys: DataFrame) -> DataFrame:
    line_numbers = retained_keys.groupBy(*KEY).agg(
        F.collect_list("line_no").alias("kept")
    )
    joined = join_lookup(keyed_docs, line_numbers, KEY, "left")
    # Explode a single-element array to evaluate the split once; inlined into a lambda, it would rerun for every line.
    lines = joined.select(
        "row",
        "kept",
        F.explode(F.array(_split(F.nullif("row.text", F.lit(""))))).alias("lines"),
    )
    blank_line_numbers = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(WORD), i))
    )
    with_blanks = lines.withColumn(
        "kept",
        F.sort_array(F.concat(blank_line_numbers, F.coalesce("kept", F.array()))),
    )
    text = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "kept")
    )
    return unnest_row(
        with_blanks,
        {
            "text": F.coalesce(text, "row.text"),
            "n_lines": n_lines,
            "n_removed": n_lines - n_kept,
        },
    )
