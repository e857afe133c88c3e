"""Arrow and NumPy helpers that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of elements a task processes at once. Kept small for CPU cache locality.
CHUNK = 1 << 18

ArrowColumn = pa.Array | pa.ChunkedArray


def combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: ArrowColumn) -> np.ndarray:
    return combine_chunks(column).to_numpy(zero_copy_only=False)


def sort_table(table: pa.Table, *keys: str) -> pa.Table:
    return table.sort_by(
        [(key, "ascending") for key in keys], null_placement="at_start"
    ).combine_chunks()


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list. Zero-copy for single-chunk columns."""
    array = (
        column.chunk(0)
        if isinstance(column, pa.ChunkedArray) and column.num_chunks == 1
        else combine_chunks(column)
    )
    return numbers(array.flatten()).reshape(len(column), -1)


def lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def unnest(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's row index and value."""
    column = combine_chunks(column)
    return (
        np.repeat(np.arange(len(column)), numbers(column.value_lengths().fill_null(0))),
        column.flatten(),
    )


def index_in(values: ArrowColumn, value_set: ArrowColumn | Sequence) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is null or not found."""
    value_set = (
        combine_chunks(value_set)
        if isinstance(value_set, ArrowColumn)
        else pa.array(value_set, values.type)
    )
    return numbers(pc.index_in(values, value_set, skip_nulls=True).fill_null(-1))


def dense(features: ArrowColumn, names: Sequence[str]) -> np.ndarray:
    """Convert sparse feature maps to a dense matrix with the columns in ``names``, ignoring other keys."""
    features = combine_chunks(features)
    offsets = numbers(features.offsets)
    entries = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(features)), np.diff(offsets))
    columns = index_in(features.keys[entries], names)
    is_known = columns >= 0
    result = np.zeros((len(features), len(names)))
    result[rows[is_known], columns[is_known]] = numbers(features.items[entries])[
        is_known
    ]
    return result


def row_chunks(n_rows: int, width: int) -> Iterator[slice]:
    """Split an ``n_rows`` by ``width`` matrix into row slices of about ``CHUNK`` elements each."""
    step = max(16, CHUNK // max(width, 1))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def join_indices(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of an inner equi-join of ``left`` and ``right``. ``right`` must be sorted."""
    starts = np.searchsorted(right, left)
    counts = np.searchsorted(right, left, side="right") - starts
    output_offsets = np.cumsum(counts) - counts
    return np.repeat(np.arange(len(left)), counts), np.repeat(
        starts - output_offsets, counts
    ) + np.arange(counts.sum())


def join_indices_by_group(
    left: np.ndarray, right: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`join_indices` results in chunks without splitting a group.

    ``group_ids`` gives the group of each left row and must be sorted.
    """
    counts = np.searchsorted(right, left, side="right") - np.searchsorted(right, left)
    chunk_ids = (np.cumsum(counts) - counts)[
        np.searchsorted(group_ids, group_ids)
    ] // CHUNK
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(left)]
    ):
        left_idx, right_idx = join_indices(left[start:stop], right)
        yield left_idx + start, right_idx


def round_half_up(values: np.ndarray, decimals: int | None = 6) -> np.ndarray:
    """Round half up to match Spark; NumPy rounds half to even."""
    if decimals is None:
        return values
    return np.trunc(values * 10.0**decimals + np.copysign(0.5, values)) / 10.0**decimals


def top_k_per_user(
    user: np.ndarray,
    appid: np.ndarray,
    score: np.ndarray,
    k: int,
    decimals: int | None = 6,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top ``k`` entries per user index, by rounded score with ties broken by appid."""
    order = np.lexsort((appid, -round_half_up(score, decimals), user))
    rank = np.arange(len(order)) - np.searchsorted(user[order], user[order]) + 1
    return order[rank <= k], rank[rank <= k]


def top_k_per_row(
    scores: np.ndarray,
    k: int,
    decimals: int | None = 6,
    lower_bound: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of each row's top ``k`` scores. Ties after rounding go to the lowest column.

    Scores of negative infinity, and scores too low to round to the row's ``lower_bound``, are excluded.
    """
    height, width = scores.shape
    if lower_bound is None:
        # The k-th largest of the column group maxima is a tight lower bound that is cheap to compute.
        group_size = max(1, width // (8 * k))
        group_maxima = (
            scores[:, : width - width % group_size]
            .reshape(height, group_size, -1)
            .max(axis=1)
        )
        lower_bound = (
            np.partition(group_maxima, -k, axis=1)[:, -k]
            if width > k
            else np.full(height, -np.inf)
        )
    tolerance = 0.0 if decimals is None else 2 * 10.0**-decimals
    is_candidate = (
        scores >= np.maximum(lower_bound - tolerance, np.finfo(float).min)[:, None]
    )

    # Prune rows with many ties to keep the final sort small.
    for row in np.flatnonzero(
        np.bincount(np.flatnonzero(is_candidate) // width) > 8 * k
    ):
        rounded = round_half_up(scores[row], decimals)
        kth_score = np.partition(rounded, -k)[-k]
        is_candidate[row] = rounded > kth_score
        is_candidate[row, np.flatnonzero(rounded == kth_score)[:k]] = True
    row, column = np.divmod(np.flatnonzero(is_candidate), width)
    top_idx, rank = top_k_per_user(row, column, scores[row, column], k, decimals)
    return row[top_idx], column[top_idx], rank
