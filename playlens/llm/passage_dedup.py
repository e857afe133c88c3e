"""Deduplicate passages that also occur earlier in the corpus, using a bucketed suffix array.

A *window* is the first ``min_bytes`` of a suffix. Sorting the suffixes makes equal windows adjacent, and all but the
earliest are removed (Lee et al., 2022). Equal windows also share the same minimizer, their *anchor*, so it is used
as the bucket key:

1. Shuffle only the anchors first, a few per hundred bytes. An anchor that occurs once cannot belong to a duplicate.
2. Shuffle the text around each remaining anchor to its bucket. Consecutive suffixes with the same anchor form one
   *segment*. Segments are deduplicated within each task before the shuffle. Suffixes of a skewed anchor are bucketed
   by their whole window instead, so no bucket holds many distinct segments.
3. Sort the buckets in each task with a deep-shallow suffix sort.

Hashes are only used to partition the suffixes. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import numbers, sort_table, unnest
from playlens.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    run_start_mask,
    chunks,
    dictionary_encode,
    chunked_text_udf,
    concat_ranges,
    find_runs,
    to_byte_buffer,
    text_chunks,
)
from playlens.llm.corpus import KEY, nest_with_key, checkpoint_stage, unnest_row
from playlens.llm.minimizers import Segments, hash_words, iter_segments
from playlens.llm.suffix_sort import deep_shallow_order, suffix_words
from playlens.operators.tiles import arrow_schema
from playlens.scratch import drop_materialized

_SEGMENT_SCHEMA = "id BIGINT, tie BIGINT, start INT, windows INT"
_BUCKETED_SCHEMA = f"{_SEGMENT_SCHEMA}, lead INT, bucket BIGINT, bytes BINARY"
_RESULT_SCHEMA = "n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY"
_ROWS_AT_ONCE, _BYTES_AT_ONCE = 1 << 16, 4 << 20


def dedup_passages(
    docs: DataFrame, min_bytes: int = 100, bucket_size: int = 16_384
) -> DataFrame:
    """Remove each UTF-8 byte covered by a substring of ``min_bytes`` that also starts earlier in the corpus.

    Substrings never span documents, may overlap, and are matched against the original input. Every row is returned
    with ``n_bytes``, ``n_removed``, ``removed`` (maximal spans as ``[start, stop)`` byte offsets) and ``kept``, which is
    binary because a span may end inside a character. An anchor with more than ``bucket_size`` segments is skewed.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    keyed_docs = nest_with_key(docs)
    texts = keyed_docs.select(*KEY, F.col("row.text").alias("text"))
    candidates = checkpoint_stage(_find_candidate_segments(texts, min_bytes))
    segments = checkpoint_stage(
        _with_bytes(_flag_skewed_anchors(candidates, bucket_size), texts, min_bytes)
    )
    drop_materialized(candidates)
    duplicates = _find_duplicate_windows(
        segments.filter("bytes IS NOT NULL"), min_bytes
    )
    duplicates = duplicates.union(
        segments.filter("bytes IS NULL").select(*duplicates.columns)
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("stop")
    )
    covered = checkpoint_stage(
        duplicates.groupBy(*KEY).agg(F.collect_list(span).alias("covered"))
    )
    drop_materialized(segments)

    deduped = keyed_docs.join(covered, KEY, "left").select(
        "row",
        chunked_text_udf(_remove_spans, _RESULT_SCHEMA)("row.text", "covered").alias(
            "cut"
        ),
    )
    return unnest_row(
        deduped,
        {name: F.col("cut")[name] for name in arrow_schema(_RESULT_SCHEMA).names},
    )


def _to_record_batch(schema: pa.Schema, *columns: object) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def _coalesce_segments(parts: Iterable[Segments]) -> Iterator[Segments]:
    """Concatenate small parts into batches large enough for efficient NumPy and Arrow processing."""
    buffer, buffered_rows = [], 0
    for part in parts:
        buffer.append(part)
        buffered_rows += len(part.row)
        if buffered_rows >= _ROWS_AT_ONCE:
            yield Segments(*map(np.concatenate, zip(*buffer)))
            buffer, buffered_rows = [], 0
    if buffer:
        yield Segments(*map(np.concatenate, zip(*buffer)))


def _find_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the segments that share an anchor with another segment, without their text.

    An anchor that repeats within a batch is a known duplicate. Only its first segment in the batch is partitioned
    by anchor for matching across batches. The rest are salted, so a frequent anchor does not become a hot key.
    """
    ddl = f"{_SEGMENT_SCHEMA}, lead INT, anchor BIGINT, salt INT"
    schema = arrow_schema(ddl)

    def extract_salted_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in _coalesce_segments(
                iter_segments(*to_byte_buffer(batch["text"]), window_size)
            ):
                _, first_idx, counts = np.unique(
                    segments.anchor, return_index=True, return_counts=True
                )
                # Salt is 0 for an anchor unique in its batch, -1 for the first of several, and positive for the rest.
                salt = np.arange(1, len(segments.row) + 1)
                salt[first_idx] = np.where(counts > 1, -1, 0)
                yield _to_record_batch(
                    schema,
                    *(batch[name].take(segments.row) for name in KEY),
                    *segments[1:],
                    salt,
                )

    salted = texts.mapInArrow(extract_salted_segments, ddl)
    by_salted_anchor = Window.partitionBy(
        F.col("anchor").bitwiseXOR(F.greatest("salt", F.lit(0)))
    )
    return (
        salted.withColumn("met", F.count("*").over(by_salted_anchor))
        .filter("met > 1 OR salt != 0")
        .drop("met", "salt")
    )


def _flag_skewed_anchors(candidates: DataFrame, bucket_size: int) -> DataFrame:
    """Collect each document's segments into the ``wanted`` array, flagging those with skewed anchors as ``crowded``."""
    skewed_anchors = checkpoint_stage(
        candidates.groupBy("anchor").count().filter(F.col("count") > bucket_size)
    )
    segment = F.expr(
        "struct(start, windows, lead, anchor AS bucket, count IS NOT NULL AS crowded)"
    )
    return (
        candidates.join(skewed_anchors, "anchor", "left")
        .groupBy(*KEY)
        .agg(F.collect_set(segment).alias("wanted"))
    )


def _with_bytes(
    doc_segments: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return each segment with its ``bytes``, which is null if the same task already found an earlier copy."""
    schema = arrow_schema(_BUCKETED_SCHEMA)

    def dedup_locally(table: pa.Table, data: np.ndarray) -> Iterator[pa.Table]:
        starts, windows, is_skewed = (
            numbers(table[name]) for name in ("at", "windows", "crowded")
        )
        sizes = windows + window_size - 1
        metadata = table.select(schema.names[:-1])
        is_duplicate = _is_duplicate_segment(
            data, starts, sizes, numbers(table["bucket"])
        )
        yield metadata.filter(is_duplicate).append_column(
            "bytes", pa.nulls(is_duplicate.sum(), pa.binary())
        )

        regular_rows = np.flatnonzero(~is_duplicate & ~is_skewed)
        skewed_rows = np.flatnonzero(~is_duplicate & is_skewed)
        for rows in (
            regular_rows[chunk]
            for chunk in chunks(sizes[regular_rows], _BYTES_AT_ONCE // 8)
        ):
            content = from_byte_buffer(
                data[concat_ranges(starts[rows], sizes[rows])],
                sizes_to_offsets(sizes[rows]),
            )
            yield metadata.take(rows).append_column("bytes", content)
        for chunk in chunks(windows[skewed_rows], _ROWS_AT_ONCE):
            yield from dedup_locally(
                _explode_windows(table.take(skewed_rows[chunk]), data, window_size),
                data,
            )

    def extract_segment_bytes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in text_chunks(batch["text"], _BYTES_AT_ONCE)
        ):
            (data, offsets), (doc_idx, segments) = to_byte_buffer(docs["text"]), unnest(
                docs["wanted"]
            )
            columns = {name: docs[name].take(doc_idx) for name in KEY} | dict(
                zip(segments.type.names, segments.flatten())
            )
            table = pa.table(
                columns | {"at": offsets[doc_idx] + numbers(columns["start"])}
            )
            for part in dedup_locally(sort_table(table, *KEY, "start"), data):
                yield from part.cast(schema).to_batches()

    return (
        texts.dropDuplicates(KEY)
        .join(doc_segments, KEY)
        .mapInArrow(extract_segment_bytes, _BUCKETED_SCHEMA)
    )


def _explode_windows(table: pa.Table, data: np.ndarray, window_size: int) -> pa.Table:
    """Explode segments into one segment per window, bucketed by a hash of the whole window."""
    windows = numbers(table["windows"])
    segment_idx = np.repeat(np.arange(len(table)), windows)
    window_offset = concat_ranges(0, windows)
    position_cols = {
        name: numbers(table[name])[segment_idx] + window_offset
        for name in ("start", "at")
    }
    bucket = hash_words(suffix_words(data, position_cols["at"], window_size).T)
    constant_cols = {
        "windows": np.ones_like(segment_idx),
        "lead": np.zeros_like(segment_idx),
        "crowded": np.zeros(len(segment_idx), bool),
    }
    return pa.table(
        {name: table[name].take(segment_idx) for name in KEY}
        | position_cols
        | constant_cols
        | {"bucket": bucket}
    )


def _find_duplicate_windows(bucketed: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of windows that duplicate an earlier window in the same bucket.

    Whole segments are sorted first. If a segment equals an earlier one, all its windows are duplicates, so only the
    remaining segments' suffixes need sorting. Equal windows also have their anchor at the same offset.
    """
    schema = arrow_schema(_SEGMENT_SCHEMA)

    def find_partition_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*carryover, batch])
            doc_id, tiebreaker, start, windows, lead, bucket = map(
                numbers, table.columns[:-1]
            )
            data, offsets = to_byte_buffer(table["bytes"])
            is_dup_segment = _is_duplicate_segment(
                data, offsets[:-1], np.diff(offsets), bucket
            )
            yield _to_record_batch(
                schema,
                doc_id[is_dup_segment],
                tiebreaker[is_dup_segment],
                start[is_dup_segment],
                windows[is_dup_segment],
            )

            row = np.repeat(np.flatnonzero(~is_dup_segment), windows[~is_dup_segment])
            window_offset = concat_ranges(0, windows[~is_dup_segment])
            group_ids = (np.cumsum(run_start_mask(bucket)) * window_size + lead)[
                row
            ] - window_offset
            is_dup_window = _matches_previous_suffix(
                data,
                offsets[row] + window_offset,
                np.full(len(row), window_size),
                group_ids,
            )
            run_starts, run_lengths = find_runs(row, is_dup_window)
            run_starts, run_lengths = (
                run_starts[is_dup_window[run_starts]],
                run_lengths[is_dup_window[run_starts]],
            )
            yield _to_record_batch(
                schema,
                doc_id[row[run_starts]],
                tiebreaker[row[run_starts]],
                start[row[run_starts]] + window_offset[run_starts],
                run_lengths,
            )
            # The last bucket may continue in the next batch, which only needs its distinct segments.
            carryover = table.filter(
                ~is_dup_segment & (bucket == bucket[-1])
            ).to_batches()

    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket", *KEY, "start")
        .mapInArrow(find_partition_duplicates, _SEGMENT_SCHEMA)
    )


def _is_duplicate_segment(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, bucket: np.ndarray
) -> np.ndarray:
    """Return a mask of segments equal to an earlier one in the same bucket. Segments must be in corpus order."""
    group_ids, _ = dictionary_encode(dictionary_encode(bucket)[0] << 32 | sizes)
    return _matches_previous_suffix(data, starts, sizes, group_ids)


def _matches_previous_suffix(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of suffixes whose first ``depths`` bytes match the previous entry in their group's suffix array."""
    is_duplicate = np.zeros(len(starts), bool)
    candidates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    by_group = candidates[np.argsort(group_ids[candidates], kind="stable")]
    group_starts, group_sizes = find_runs(group_ids[by_group])
    for chunk in chunks(group_sizes, _ROWS_AT_ONCE):
        members = by_group[concat_ranges(group_starts[chunk], group_sizes[chunk])]
        words = suffix_words(data, starts[members], depths[members])
        order = deep_shallow_order(words, group_sizes[chunk])
        suffix_array = members[order]
        sorted_words = words[order]
        is_duplicate[suffix_array[1:]] = (sorted_words[1:] == sorted_words[:-1]).all(
            axis=1
        ) & ~run_start_mask(group_ids[suffix_array])[1:]
    return is_duplicate


def _remove_spans(texts: pa.Array, covered: pa.Array) -> dict[str, object]:
    """Merge each text's overlapping or adjacent ``covered`` spans and remove them from the text."""
    data, offsets = to_byte_buffer(texts)
    doc_idx, spans = unnest(covered)
    starts, stops = (
        np.sort(offsets[doc_idx] + numbers(spans.field(name)))
        for name in ("start", "stop")
    )
    is_run_start = run_start_mask(doc_idx)
    is_run_start[1:] |= starts[1:] > stops[:-1]
    doc_idx, starts, stops = (
        doc_idx[is_run_start],
        starts[is_run_start],
        stops[np.roll(is_run_start, -1)],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(offsets)
    n_removed = np.bincount(doc_idx, stops - starts, len(texts)).astype(np.int64)
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], stops - offsets[doc_idx]], ["start", "stop"]
    )
    return {
        "n_bytes": sizes,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(doc_idx, minlength=len(texts))), merged_spans
        ),
        "kept": from_byte_buffer(data[keep_mask], sizes_to_offsets(sizes - n_removed)),
    }
