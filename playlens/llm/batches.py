"""Arrow and NumPy helpers for processing texts and sorted rows in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions.arrays import ArrowColumn, combine_chunks, numbers, unnest
from playlens.operators.tiles import arrow_schema

# Target number of text bytes a task processes at once. A longer text is never split.
TEXT_CHUNK_BYTES = 1 << 20


def to_byte_buffer(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def explode_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and text of every word, in order."""
    row_indices, words = unnest(pc.ascii_split_whitespace(texts))
    non_empty = numbers(pc.binary_length(words)) > 0
    return row_indices[non_empty], words.filter(non_empty)


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return numbers(encoded.indices).astype(np.int64), encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below ``limit``."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_chunks(texts: ArrowColumn, limit: int = TEXT_CHUNK_BYTES) -> Iterator[slice]:
    return chunks(numbers(pc.binary_length(texts).fill_null(0)), limit)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. The caller must bound the rows per key."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = find_runs(numbers(batch[key]))[0][-1]
        if last_run_start:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_run_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def chunked_text_udf(
    func: Callable[..., Mapping[str, object]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one chunk of rows at a time. The text column must come first."""
    fields = list(arrow_schema(schema))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_results = [pa.array([], pa.struct(fields))]
        for chunk in text_chunks(columns[0]):
            result = func(*(column[chunk] for column in columns))
            values = [pa.array(result[field.name]).cast(field.type) for field in fields]
            chunk_results.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.concat_arrays(chunk_results)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_chunks, StructType.fromDDL(schema)).asNondeterministic()
