"""Level-wise training of random forest regression trees from mergeable histograms.

Tree nodes use a binary heap layout: node ``i`` has children ``2i + 1`` (value at most the threshold) and
``2i + 2``. All randomness is hash-based, and labels are summed exactly in fixed-point arithmetic.
The resulting forest is therefore independent of how the rows are partitioned.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playlens.functions.arrays import join_indices, numbers, index_in
from playlens.functions.sparse import SparseRows

LABEL_UNIT = 2.0**-20
_CELLS_PER_CHUNK = 1 << 20
# CDF of Poisson(1), used to draw the number of times a row appears in a tree's bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(10)])


class Histogram(NamedTuple):
    """Row count (``size``) and label sum (``total``) of the right child for each node and candidate split.

    Node ids are global across trees. ``split`` indexes into ``features`` and ``thresholds``, which are sorted.
    Split 0 has no feature and sends every row right, so it holds the node totals. Each node randomly partitions
    the features into three subsets and uses the first subset (``third``) that contains a valid split.
    """

    features: pa.Array
    thresholds: np.ndarray
    node: np.ndarray
    split: np.ndarray
    third: np.ndarray
    size: np.ndarray
    total: np.ndarray


class Shard:
    """A partition of one forest's training rows, with the candidate splits that send each row right."""

    def __init__(self, forest: dict, rows: pa.Table):
        self.x = SparseRows.of(rows["features"])
        self.labels = np.rint(numbers(rows["label"]) / LABEL_UNIT)
        appid = numbers(rows["appid"])
        tree = np.arange(forest["trees"])[:, None]
        # Force one game from the threshold sample into each tree, so no tree is empty even for a tiny library.
        forced_appid = np.array([game["appid"] for game in forest["sample"]])[
            tree % len(forest["sample"])
        ]
        self.copies = np.maximum(
            np.searchsorted(
                _POISSON_CDF, _hash_to_uniform(forest["seed"], tree, appid)
            ),
            appid == forced_appid,
        )

        column, threshold = _candidate_splits(
            self.x.names, [dict(game["features"]) for game in forest["sample"]]
        )
        entry, split = join_indices(self.x.column, column)
        goes_right = self.x.value[entry] > threshold[split]
        self.row = np.r_[np.arange(len(rows)), self.x.row[entry[goes_right]]]
        self.split = np.r_[np.zeros(len(rows), int), split[goes_right] + 1]
        self.features = pa.concat_arrays(
            [pa.nulls(1, self.x.names.type), self.x.names.take(column)]
        )
        self.thresholds = np.r_[0.0, threshold]
        self.hashes = np.array(
            [zlib.crc32((name or "").encode()) for name in self.features.to_pylist()]
        )

    def histogram(self, forest: dict, level: int) -> Histogram:
        """Compute the split histogram for the nodes at ``level``."""
        width = 2**level
        n_splits = len(self.thresholds)
        parts = []
        positions = traverse_trees(forest, self.x, level) - (width - 1)
        sample_weights = self.copies * (positions >= 0)
        chunk_size = max(1, _CELLS_PER_CHUNK // max(len(self.row), width * n_splits))
        for start in range(0, forest["trees"], chunk_size):
            weights = sample_weights[start : start + chunk_size]
            chunk_positions = np.maximum(positions[start : start + chunk_size], 0)
            bin_idx = (
                (np.arange(len(chunk_positions))[:, None] * width + chunk_positions)
                * n_splits
            )[:, self.row] + self.split
            terms = weights, weights * self.labels
            size, total = (
                np.bincount(bin_idx.ravel(), values[:, self.row].ravel())
                for values in terms
            )
            nonempty_bins = np.flatnonzero(size)
            tree, position, split = np.unravel_index(
                nonempty_bins, (len(chunk_positions), width, n_splits)
            )
            node = (start + tree) * heap_size(forest) + width - 1 + position
            feature_subset = (
                3 * _hash_to_uniform(~forest["seed"], node, self.hashes[split])
            ).astype(int)
            parts.append(
                (node, split, feature_subset, size[nonempty_bins], total[nonempty_bins])
            )
        return Histogram(
            self.features, self.thresholds, *map(np.concatenate, zip(*parts))
        )


def heap_size(forest: dict) -> int:
    return 2 ** (forest["depth"] + 1) - 1


def grow_level(forest: dict, histogram: Histogram) -> dict:
    """Return the forest with each histogram node split to maximize variance reduction. The histogram must be sorted."""
    features, thresholds, node, split, feature_subset, size, total = histogram
    starts = np.flatnonzero(split == 0)
    group = np.cumsum(split == 0) - 1
    totals_idx = starts[group]
    left_size = size[totals_idx] - size
    left_total = total[totals_idx] - total
    right_mean = total / size
    left_mean = left_total / np.maximum(left_size, 1)
    gain = size * left_size * (right_mean - left_mean) ** 2
    gain *= (
        feature_subset
        == np.minimum.reduceat(np.where(gain > 0, feature_subset, 3), starts)[group]
    )
    max_gain_idx = np.flatnonzero(
        (gain > 0) & (gain == np.maximum.reduceat(gain, starts)[group])
    )
    best = max_gain_idx[np.unique(node[max_gain_idx], return_index=True)[1]]

    feature = np.array(forest["feature"], object)
    threshold = np.array(forest["threshold"])
    value = np.array(forest["value"])
    feature[node[best]], threshold[node[best]] = (
        numbers(features.take(split[best])),
        thresholds[split[best]],
    )
    left = node[best] + node[best] % heap_size(forest) + 1
    for nodes, means in (
        (node[starts], right_mean[starts]),
        (left, left_mean[best]),
        (left + 1, right_mean[best]),
    ):
        value[nodes] = (means * LABEL_UNIT).clip(forest["lowest"], forest["highest"])
    return forest | {"feature": feature, "threshold": threshold, "value": value}


def traverse_trees(forest: dict, x: SparseRows, max_depth: int) -> np.ndarray:
    """Return the node each row reaches in each tree, stopping at a leaf or at ``max_depth``."""
    split_features = pa.array(forest["feature"], pa.string())
    used_columns, column = np.unique(
        index_in(split_features, x.names), return_inverse=True
    )
    # Leaves and features absent from these rows map to the first column, which is all zeros.
    values = np.c_[np.zeros(x.height), x.dense(used_columns[1:])]
    is_leaf = numbers(split_features.is_null())
    threshold = np.asarray(forest["threshold"])
    roots = np.arange(forest["trees"])[:, None] * heap_size(forest)
    rows = np.arange(x.height)
    node = np.zeros((forest["trees"], x.height), int)
    for _ in range(max_depth):
        node_id = roots + node
        node = np.where(
            is_leaf[node_id],
            node,
            2 * node + 1 + (values[rows, column[node_id]] > threshold[node_id]),
        )
    return node


def predict(forest: dict, x: SparseRows) -> np.ndarray:
    """Return each row's mean prediction across all trees."""
    values = np.reshape(forest["value"], (forest["trees"], -1))
    leaf_values = np.take_along_axis(
        values, traverse_trees(forest, x, forest["depth"]), axis=1
    )
    return (sum(leaf_values) / forest["trees"]).clip(
        forest["lowest"], forest["highest"]
    )


def _candidate_splits(
    feature_names: pa.Array, sample: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each split's column and threshold: 0 to test presence, plus midpoints between nonzero sampled values."""
    columns, thresholds = [], []
    for i, name in enumerate(feature_names.to_pylist()):
        values = sorted({game.get(name, 0) for game in sample} - {0})
        cut_points = [0.0, *((low + high) / 2 for low, high in zip(values, values[1:]))]
        columns += [i] * len(cut_points)
        thresholds += cut_points
    return np.array(columns, int), np.array(thresholds)


def _hash_to_uniform(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Hash each combination of keys to a uniform value in [0, 1) using the SplitMix64 finalizer."""
    bits = np.array([seed]).astype(np.uint64)
    for key in keys:
        bits = bits + key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> 31
    return (bits >> 11) / float(1 << 53)
