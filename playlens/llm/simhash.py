"""Detect near-duplicate documents with SimHash, using a similarity join on the anchor points of a covering code.

Every bit string is within the covering radius of some codeword, its *home* anchor. Replicating each fingerprint to all
codewords within that radius plus the distance threshold therefore sends it to the home anchor of every near-duplicate
(Afrati et al., 2012). For 64 bits this would require thousands of replicas. However, near-duplicates differ by at most
half the threshold in one of their halves, so each half is covered separately by the perfect Hamming code of length 31
and radius 1. A threshold of 3 bits gives a replication factor of 32 across 2 ** 27 anchors, with no false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.functions.arrays import join_indices_by_group, numbers
from playlens.llm.batches import (
    chunked_text_udf,
    concat_ranges,
    to_byte_buffer,
    rebatch_by_key,
    explode_words,
)
from playlens.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from playlens.llm.corpus import KEY, nest_with_key, checkpoint_stage, unnest_row
from playlens.operators.relational import join_lookup, repartition_for_fan_out

HASH_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 2048,
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` (its component's smallest id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Shingles are n-grams of
    ``shingle_words`` ASCII-lowercased words; a shorter text is a single shingle. A text without words has fingerprint 0
    and is matched like any other. Documents with null ids are matched too; ``component_id`` is null only if every id
    in the component is null. An anchor with more than ``tile_size`` fingerprints is split into tiles that are compared
    in parallel.
    """
    components = _assign_components(
        nest_with_key(docs), shingle_words, max_distance, tile_size
    )
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return join_lookup(components, component_ids, "root").select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 2048,
) -> DataFrame:
    """Keep the first document of each group from :func:`near_duplicate_groups`, dropping any exact copies of it."""
    keyed_df = nest_with_key(docs)
    components = _assign_components(keyed_df, shingle_words, max_distance, tile_size)
    first_keys = (
        components.groupBy("root")
        .agg(F.min(F.struct(*KEY)).alias("first"))
        .select("first.*")
    )
    return unnest_row(keyed_df.dropDuplicates(KEY).join(first_keys, KEY))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash by a strict bitwise majority vote over its shingles' XXH64, counting duplicates."""
    row_idx, words = explode_words(pc.ascii_lower(texts).cast(pa.string()))
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(words, "", " "))
    n_words = np.bincount(row_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_idx = concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
    row_idx = row_idx[first_word_idx]
    starts = offsets[first_word_idx]
    stops = offsets[first_word_idx + np.minimum(n_words, shingle_words)[row_idx]] - 1

    shingles = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(stops))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(row_idx)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(row_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges between fingerprints that give the same components as all pairs within ``max_distance``."""

    def compare_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            tile_ids, fingerprints, is_home = (
                numbers(table[name]) for name in ("tile", "fingerprint", "home")
            )
            home_fingerprints = fingerprints[is_home]
            edges = to_star_edges(fingerprints[:0], fingerprints[:0])
            for left_idx, right_idx in join_indices_by_group(
                tile_ids[is_home], tile_ids, np.arange(len(home_fingerprints))
            ):
                left = home_fingerprints[left_idx]
                right = fingerprints[right_idx]
                is_match = (left > right) & (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                edges = to_star_edges(
                    np.append(edges["node"], left[is_match]),
                    np.append(edges["root"], right[is_match]),
                )
            yield from edges.to_batches()

    tiled_df = _split_skewed_anchors(
        _replicate_to_anchors(distinct_fingerprints, max_distance), tile_size
    )
    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_fingerprints, EDGE_SCHEMA)
    )


def _assign_components(
    keyed_df: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's key, doc_id, fingerprint and ``root``, the smallest fingerprint in its connected component."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle has at least one word, and the distance is not negative"
        )
    simhash_udf = chunked_text_udf(
        lambda texts: {"fingerprint": compute_fingerprints(texts, shingle_words)},
        "fingerprint BIGINT",
    )
    hashed_df = checkpoint_stage(
        keyed_df.select(
            *KEY,
            "row.doc_id",
            simhash_udf("row.text")["fingerprint"].alias("fingerprint"),
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(
            hashed_df.select("fingerprint").distinct(), max_distance, tile_size
        )
    )
    joined_df = join_lookup(
        hashed_df, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most ``radius`` bits that map its words to codewords."""
    flip_masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            flip_masks[reduce(operator.xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flip_masks


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits."""
    masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)
        for check_bit, mask in enumerate(masks)
    )


def _replicate_to_anchors(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Replicate each fingerprint to all anchors within the covering radius + ``max_distance // 2`` of either half."""
    flip_masks = _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    flip_lookup = F.from_json(F.lit(str(flip_masks)), "ARRAY<ARRAY<BIGINT>>")
    halves = repartition_for_fan_out(
        distinct_fingerprints, "fingerprint", growth=2 * len(flip_masks[1])
    ).withColumn("half", F.explode(F.lit([0, 1])))
    words = halves.withColumn(
        "word", F.expr(f"shiftright(fingerprint, 32 * half) & {(1 << _CODE_BITS) - 1}")
    )
    replicas = words.withColumn(
        "flip", F.explode(flip_lookup[_syndrome(F.col("word"))])
    )
    anchor = F.expr("(word ^ flip) * 2 + half").alias("anchor")
    return replicas.select(
        anchor, "fingerprint", (F.bit_count("flip") <= _COVERING_RADIUS).alias("home")
    )


def _split_skewed_anchors(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Split each skewed anchor into a grid of tiles.

    Each home fingerprint is replicated across one grid row, and every fingerprint across one grid column.
    """
    anchor_counts = replicas.groupBy("anchor").agg(
        F.count_if("home").alias("residents"), F.count("*").alias("everybody")
    )
    skewed_anchors = anchor_counts.filter(F.col("everybody") > tile_size).select(
        "anchor",
        F.greatest(F.ceil(F.col("residents") / tile_size), F.lit(1)).alias("height"),
        F.ceil(F.col("everybody") / tile_size).alias("width"),
    )
    grid_row = "pmod(xxhash64(fingerprint), height)"
    grid_column = "pmod(hash(fingerprint), width)"
    row_tiles = f"transform(sequence(0, width - 1), at -> ({grid_row} * width + at AS part, true AS home))"
    column_tiles = f"transform(sequence(0, height - 1), at -> (at * width + {grid_column} AS part, false AS home))"
    tiles_sql = f"""CASE WHEN width IS NULL THEN array((0L AS part, home AS home))
                     WHEN home THEN concat({row_tiles}, {column_tiles}) ELSE {column_tiles} END"""
    tiled_df = replicas.join(
        checkpoint_stage(skewed_anchors), "anchor", "left"
    ).selectExpr("anchor", "fingerprint", f"inline({tiles_sql})")
    return tiled_df.select(
        F.expr("shiftleft(part, 32) + anchor").alias("tile"), "fingerprint", "home"
    )
