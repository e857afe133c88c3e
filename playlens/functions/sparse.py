"""Task-local sparse matrices for feature maps with any number of distinct features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from playlens.functions.arrays import ArrowColumn, combine_chunks, numbers, index_in

# Columns populated in more than this fraction of rows use dense multiplication, which is faster at that density.
_DENSITY_THRESHOLD = 1 / 256
_UNROTATED = 64


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row. ``column`` indexes into ``names``."""

    height: int
    names: pa.Array
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, maps: ArrowColumn, names: pa.Array | None = None) -> SparseRows:
        """Build a matrix from feature maps, ignoring keys not in ``names`` (by default, all keys in sorted order)."""
        maps = combine_chunks(maps)
        offsets = numbers(maps.offsets)
        keys, values = (
            array[offsets[0] : offsets[-1]] for array in (maps.keys, maps.items)
        )
        names = keys.unique().sort() if names is None else names
        row = np.repeat(np.arange(len(maps)), np.diff(offsets))
        column = index_in(keys, names)
        return cls(len(maps), names, row, column, numbers(values)).only(column >= 0)

    def only(self, mask: np.ndarray) -> SparseRows:
        return SparseRows(
            self.height, self.names, self.row[mask], self.column[mask], self.value[mask]
        )

    def dense(self, columns: np.ndarray | None = None) -> np.ndarray:
        """Convert to a dense matrix, optionally restricted to the given ascending column indices."""
        columns = np.arange(len(self.names)) if columns is None else columns
        output_idx = np.full(len(self.names), -1)
        output_idx[columns] = np.arange(len(columns))
        selected = self.only(output_idx[self.column] >= 0)
        result = np.zeros((self.height, len(columns)))
        result[selected.row, output_idx[selected.column]] = selected.value
        return result

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.column, row_weights[self.row] * self.value, len(self.names)
        ).astype(float)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``weights`` with each row of this matrix."""
        dense_columns, dense_block, sparse_block, row_starts = self._split
        result = weights[:, dense_columns] @ dense_block.T
        if len(row_starts):
            result[:, sparse_block.row[row_starts]] += np.add.reduceat(
                weights[:, sparse_block.column] * sparse_block.value, row_starts, axis=1
            )
        return result

    def compressed(self) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return a dense projection preserving row inner products, and a function mapping its weights to feature space.

        When columns far outnumber rows, all but the largest-norm columns are rotated into at most ``height``
        dimensions. Leaving those unrotated stops rounding errors from large-scale features, such as price, from
        overwhelming binary features.
        """
        squared_norms = np.bincount(self.column, self.value**2, len(self.names))
        nonzero = np.argsort(-squared_norms, kind="stable")[
            : np.count_nonzero(squared_norms)
        ]
        unrotated = np.sort(
            nonzero
            if len(nonzero) <= self.height + _UNROTATED
            else nonzero[:_UNROTATED]
        )
        column_blocks = [
            np.sort(nonzero[i : i + self.height])
            for i in range(len(unrotated), len(nonzero), self.height)
        ]
        rotated = np.zeros((self.height, 0))
        if column_blocks:
            eigenvalues, eigenvectors = np.linalg.eigh(
                sum(block @ block.T for block in map(self.dense, column_blocks))
            )
            is_significant = eigenvalues > 1e-12 * eigenvalues[-1]
            rotated = eigenvectors[:, is_significant] * np.sqrt(
                eigenvalues[is_significant]
            )

        def to_feature_weights(projected_weights: np.ndarray) -> np.ndarray:
            weights = self.weighted_sum(
                rotated
                @ (projected_weights[len(unrotated) :] / (rotated**2).sum(axis=0))
            )
            weights[unrotated] = projected_weights[: len(unrotated)]
            return weights

        return np.hstack([self.dense(unrotated), rotated]), to_feature_weights

    @cached_property
    def _split(self) -> tuple[np.ndarray, np.ndarray, SparseRows, np.ndarray]:
        is_dense = np.bincount(self.column, minlength=len(self.names)) > max(
            _DENSITY_THRESHOLD * self.height, 8
        )
        dense_columns = np.flatnonzero(is_dense)
        sparse_block = self.only(~is_dense[self.column])
        return (
            dense_columns,
            self.dense(dense_columns),
            sparse_block,
            np.flatnonzero(np.diff(sparse_block.row, prepend=-1)),
        )


def to_map_entries(names: pa.Array, vector: np.ndarray) -> list[tuple[str, float]]:
    """Convert a vector's nonzero elements to ``(name, value)`` feature map entries."""
    nonzero = np.flatnonzero(vector)
    return list(zip(names.take(nonzero).to_pylist(), vector[nonzero].tolist()))
