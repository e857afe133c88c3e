"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark SQL functions.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target and split into blocks with
a fixed word count. The schedule maps the van der Corput sequence through the sources' cumulative weights, so that
any contiguous range of slots approximates the target proportions. A source's n-th slot is assigned its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.draws import random_bits, assign_shard
from playlens.llm.corpus import KEY, WORD, nest_with_key, checkpoint_stage, unnest_row
from playlens.operators.relational import (
    join_lookup,
    with_row_number,
    repartition_for_fan_out,
)
from playlens.scratch import drop_materialized

# Bucket size, in cells, for the range join between points and the sources' cumulative weight intervals.
_CELLS_PER_BUCKET = 64
# Documents that need more copies than this are replicated in batches across multiple tasks.
COPIES_PER_LOT = 10_000
# Rows that match on these columns are duplicates.
_IDENTITY = [*KEY, "origin"]


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``origin`` wraps the source in a struct to provide a null-safe join key.

    ``pieces`` defines the mix: ordered by ``slot`` and ``offset``, each row selects ``length`` words from document
    ``doc_id``, skipping its first ``start`` words.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words sampled, with repeats) and source per input row."""
        sampled_words = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken")
        )
        joined = join_lookup(
            self.sizes.join(sampled_words, "row_id", "left"), self.sources, "origin"
        ).fillna(0, ["taken"])
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return one copy of each document for every time the mix samples it. Copies keep their ``doc_id``.

        The document that crosses a source's target is kept whole if at least half of it is sampled. Rows with the
        same id, text and source are counted together, and an arbitrary one represents the group.
        """
        n_copies = F.round(F.sum("length") / F.max("size")).cast("long")
        copy_counts = checkpoint_stage(
            self.pieces.groupBy(*_IDENTITY)
            .agg(n_copies.alias("copies"))
            .filter("copies > 0")
        )
        distinct_docs = (
            nest_with_key(docs)
            .withColumn("origin", _source_join_key("row.source"))
            .dropDuplicates(_IDENTITY)
        )
        needs_batching = F.col("copies") > COPIES_PER_LOT
        batches = distinct_docs.join(
            copy_counts.filter(~needs_batching), _IDENTITY
        ).select("row", "copies")
        if not copy_counts.filter(needs_batching).isEmpty():
            batch_starts = F.explode(
                F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_LOT))
            )
            repartitioned = repartition_for_fan_out(
                distinct_docs.join(
                    copy_counts.filter(needs_batching), _IDENTITY
                ).withColumn("start", batch_starts),
                *KEY,
                "start",
            )
            batches = batches.union(
                repartitioned.select(
                    "row",
                    F.least(F.col("copies") - F.col("start"), F.lit(COPIES_PER_LOT)),
                )
            )
        return unnest_row(
            batches.select("row", F.explode(F.sequence(F.lit(1), "copies")))
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    seed: int = 0,
) -> Mix:
    """Allocate ``share`` times the corpus word count across sources according to ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed by weight.
    Each source then contributes its target, rounded to a whole word. Null is treated as a regular source. Sources
    without a positive weight and documents without words contribute nothing. Duplicate rows all count,
    and are shuffled independently as if they were different documents.
    """
    word_count = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = nest_with_key(docs).select(
        *KEY,
        "row.doc_id",
        _source_join_key("row.source").alias("origin"),
        word_count.alias("size"),
    )
    with_row_ids = checkpoint_stage(
        doc_sizes.withColumn("row_id", F.monotonically_increasing_id())
    )
    n_buckets = math.isqrt(with_row_ids.count()) + 1
    # The numbering of duplicates depends on partitioning, but they are interchangeable, so the mix is deterministic.
    sizes = checkpoint_stage(
        _with_exclusive_prefix_sum(
            with_row_ids,
            F.lit(1),
            "repeat",
            _IDENTITY,
            assign_shard(n_buckets, "row_id"),
            ["row_id"],
        )
    )
    drop_materialized(with_row_ids)

    targets = _compute_source_targets(sizes, weights, share, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    block_counts = targets.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = checkpoint_stage(
        _with_exclusive_prefix_sum(
            block_counts,
            F.col("blocks"),
            "first_cell",
            [],
            assign_shard(n_buckets, "origin"),
            ["origin"],
        )
    )

    shuffle_key = random_bits("mix", seed, *KEY, "repeat")
    bucket = F.pmod(shuffle_key, n_buckets)
    shuffled = _with_exclusive_prefix_sum(
        sizes.filter("size > 0"),
        F.col("size"),
        "position",
        ["origin"],
        bucket,
        [shuffle_key, "row_id"],
    )
    pieces = _block_pieces(
        join_lookup(shuffled, sources, "origin"), max_epochs, block_words
    )
    return Mix(sizes, sources, schedule(sources).join(pieces, ["origin", "block"]))


def schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its rank among that source's slots.

    The cumulative weights are mapped to a grid with one cell per block, padded to a power of two. The van der Corput
    sequence visits every cell once, so each source gets exactly one slot per block. Slots in the padding are skipped.
    """
    n_cells = sources.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(n_cells - 1, 1).bit_length()
    bit_reversed_id = sum(
        F.shiftleft(F.getbit("id", F.lit(bit)).cast("long"), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points = sources.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("slot"), bit_reversed_id.alias("cell")
    )

    buckets_sql = f"sequence(first_cell div {_CELLS_PER_BUCKET}, (first_cell + blocks - 1) div {_CELLS_PER_BUCKET})"
    intervals = sources.filter("blocks > 0").selectExpr(
        "origin", "first_cell", "blocks", f"explode({buckets_sql}) AS cells"
    )
    candidates = points.withColumn(
        "cells", F.expr(f"cell div {_CELLS_PER_BUCKET}")
    ).join(intervals, "cells")
    slots = candidates.filter(
        "cell >= first_cell AND cell < first_cell + blocks"
    ).select("slot", "origin")
    return _with_exclusive_prefix_sum(
        slots,
        F.lit(1),
        "block",
        ["origin"],
        F.shiftright("slot", n_bits // 2),
        ["slot"],
    )


def _source_join_key(source: str) -> Column:
    return F.struct(F.col(source).alias("source"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute source sizes and targets by water-filling: raise words per unit weight until no new source is capped."""
    source_weights = weights.groupBy(_source_join_key("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    totals = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = checkpoint_stage(
        totals.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    max_words = max_epochs * F.col("source_size")
    weight = F.col("weight")

    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(max_words, words_per_weight * weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    name: str,
    group_cols: list[str],
    bucket: Column,
    order: list[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, ordered by ``bucket`` and then by ``order``.

    Uses one window within each bucket and another over the bucket totals, so no task processes an entire group.
    """

    def sum_preceding(column: Column, window: Window) -> Column:
        return (
            F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - column
        )

    bucketed = df.withColumn("bucket", bucket)
    keys = [*group_cols, "bucket"]
    totals = bucketed.groupBy(*keys).agg(F.sum(value).alias("total"))
    bucket_offsets = totals.select(
        *keys,
        sum_preceding(
            F.col("total"), Window.partitionBy(*group_cols).orderBy("bucket")
        ).alias("base"),
    )
    local_sums = bucketed.withColumn(
        name, sum_preceding(value, Window.partitionBy(*keys).orderBy(*order))
    )
    return (
        local_sums.join(bucket_offsets, keys)
        .withColumn(name, F.col(name) + F.col("base"))
        .drop("bucket", "base")
    )


def _block_pieces(
    doc_positions: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document at its source's block boundaries, for every epoch in which it starts within the quota."""
    epochs = doc_positions.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    within_quota = epochs.withColumn(
        "begin", F.expr("epoch * source_size + position")
    ).filter("begin < quota")
    spans = within_quota.withColumn("end", F.expr("least(begin + size, quota)"))
    block_ids = F.expr(
        f"sequence(begin div {block_words}, (end - 1) div {block_words})"
    )
    blocks = spans.withColumn("block", F.explode(block_ids))
    block_start = F.col("block") * block_words
    piece_start = F.greatest("begin", block_start)
    return blocks.select(
        "origin",
        "block",
        (piece_start - block_start).alias("offset"),
        "doc_id",
        "epoch",
        (piece_start - F.col("begin")).alias("start"),
        (F.least("end", block_start + block_words) - piece_start).alias("length"),
        "size",
        "row_id",
        *KEY,
    )
