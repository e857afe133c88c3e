"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed in descending order of length. Among the sequences that can fit a piece in all three dimensions, it
is assigned to the one with the smallest weighted norm of the residual capacity, or with the largest weighted dot
product of demand and remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import numbers
from playlens.functions.draws import assign_shard
from playlens.llm.corpus import num_groups, checkpoint_stage, unnest_row
from playlens.operators.relational import get_parallelism


@dataclass(frozen=True)
class BestFit:
    """Best-fit packing strategy: sequence capacity limits, per-dimension weights, and the scoring rule.

    ``max_attention`` defaults to the attention cost of a single piece of length ``max_tokens``.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if self.rule not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                "the rule is 'norm' or 'dot', and every capacity is positive"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention_limit = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention_limit])

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place the pieces in the given order and return each piece's sequence index and token offset."""
        capacity = self.capacity
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        if (demands > capacity).any():
            raise ValueError(
                f"a piece of {lengths.max()} tokens fits no sequence; cut the documents shorter"
            )
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequence_idx = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        n_sequences = 0
        for i, demand in enumerate(demands):
            candidates = np.flatnonzero(remaining[0, :n_sequences] >= demand[0])
            candidates = candidates[
                (remaining[1, candidates] >= demand[1])
                & (remaining[2, candidates] >= demand[2])
            ]
            if not len(candidates):
                best, n_sequences = n_sequences, n_sequences + 1
            elif self.rule == "norm":
                best = candidates[
                    (
                        scale
                        @ np.square(
                            remaining[:, candidates] - demand[:, None], dtype=float
                        )
                    ).argmin()
                ]
            else:
                best = candidates[
                    ((scale * demand) @ remaining[:, candidates]).argmax()
                ]
            sequence_idx[i], offsets[i] = best, self.max_tokens - remaining[0, best]
            remaining[:, best] -= demand
        return sequence_idx, offsets


def pack_pieces(
    pieces: DataFrame, strategy: BestFit = BestFit(), pool_size: int = 32_768
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces (doc_id, piece, length and any other columns).

    Pieces are randomly sharded into pools of about ``pool_size``, so each pool approximates the corpus length
    distribution regardless of skew or duplicates. Each pool is packed by one task. Ties in length are broken by
    doc_id, then piece. A null length is treated as 0. Offsets are contiguous, but sequence ids may have gaps.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    indexed_df = checkpoint_stage(
        pieces.select(
            F.struct("*").alias("row"),
            length,
            F.monotonically_increasing_id().alias("draw"),
        )
    )
    n_pools = num_groups(indexed_df.count(), pool_size)
    sharded_df = indexed_df.select(
        "row",
        "length",
        "row.doc_id",
        "row.piece",
        assign_shard(n_pools, "draw").alias("pool"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_idx, offsets = strategy.place(numbers(pool["length"]))
        sequence_ids = sequence_idx * n_pools + numbers(pool["pool"])
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        sharded_df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    # Set the partition count explicitly so AQE does not coalesce pools that are small in bytes but CPU-intensive.
    packed_df = (
        sharded_df.repartition(max(n_pools, get_parallelism(sharded_df)), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return unnest_row(
        packed_df, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for the attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id",
        ids.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )
