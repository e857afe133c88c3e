"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over all buckets in a task.

Multikey quicksort sorts each bucket to a shallow depth. Groups still tied at that depth may share much longer
prefixes, so they are sorted with blind tries, which inspect only the branching bits. Groups too large for a trie
are partitioned further by quicksort until they are small enough.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playlens.llm.batches import concat_ranges

SHALLOW_WORDS = 2
TRIE_LIMIT = 16


def suffix_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack the first ``lengths`` bytes of each suffix into a row of 64-bit words, preserving lexicographic order."""
    width = -(-int(np.max(lengths, initial=1)) // 8) * 8
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width, dtype=np.int32) < np.reshape(lengths, (-1, 1)).astype(
        np.int32
    )
    return rows.view(">u8").astype(np.uint64)


def deep_shallow_order(words: np.ndarray, bucket_sizes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of ``words`` within consecutive buckets of the given sizes."""
    order = np.arange(len(words))
    keys = np.column_stack([words, order.astype(np.uint64)])
    deep_groups = _multikey_quicksort(
        keys, order, np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes
    )
    _blind_sort(keys, order, *deep_groups)
    return order


def _multikey_quicksort(
    keys: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition ranges of ``order`` in place and return the starts and sizes of those that still need a trie sort."""
    rng = np.random.default_rng(0)
    depths = np.zeros_like(sizes)
    deep_starts = []
    deep_sizes = []
    while True:
        is_deep = (sizes > 1) & (depths >= SHALLOW_WORDS) & (sizes <= TRIE_LIMIT)
        deep_starts.append(starts[is_deep])
        deep_sizes.append(sizes[is_deep])
        is_shallow = (sizes > 1) & ~is_deep
        starts = starts[is_shallow]
        sizes = sizes[is_shallow]
        depths = depths[is_shallow]
        if not len(starts):
            return np.concatenate(deep_starts), np.concatenate(deep_sizes)

        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[concat_ranges(starts, sizes)]
        word = keys[rows, depths[group_ids]]
        pivot = keys[order[starts + rng.integers(sizes)], depths][group_ids]
        partitions = []
        for mask, depth_increment in (
            (word < pivot, 0),
            (word == pivot, 1),
            (word > pivot, 0),
        ):
            counts = np.bincount(group_ids[mask], minlength=len(sizes))
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))


def _blind_sort(
    keys: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> None:
    """Sort ranges of ``order`` in place by building their binary blind tries in lockstep and traversing the leaves.

    Node ``i`` is the leaf for the string at position ``i``, and node ``n + i`` is the internal node created by its
    insertion. The first string in a range creates no internal node, so its slot is used as the trie's sentinel root.
    """
    n, initial_order = len(order), order.copy()
    children = np.zeros((2 * n, 2), np.intp)
    branching_bit = np.full(2 * n, 64 * keys.shape[1])
    leaf_counts = np.ones(2 * n, np.intp)
    children[n + starts, 0] = starts

    for offset in range(1, sizes.max(initial=0)):
        sentinel = n + starts[sizes > offset]
        leaf = sentinel - n + offset
        rows = initial_order[leaf]

        # Descending by branching bits alone finds a string that has the longest common prefix with the new one.
        node = children[sentinel, 0]
        while len(internal := np.flatnonzero(node >= n)):
            node[internal] = children[
                node[internal],
                _get_bit(keys, rows[internal], branching_bit[node[internal]]),
            ]
        lcp_bits = _common_prefix_bits(keys[rows], keys[initial_order[node]])

        parent = sentinel
        side = np.zeros_like(sentinel)
        node = children[sentinel, 0]
        while len(active := np.flatnonzero(branching_bit[node] < lcp_bits)):
            parent[active] = visited = node[active]
            leaf_counts[visited] += 1
            side[active] = _get_bit(keys, rows[active], branching_bit[visited])
            node[active] = children[visited, side[active]]
        branch = n + leaf
        leaf_side = _get_bit(keys, rows, lcp_bits)
        branching_bit[branch], leaf_counts[branch] = lcp_bits, leaf_counts[node] + 1
        (
            children[parent, side],
            children[branch, leaf_side],
            children[branch, 1 - leaf_side],
        ) = (branch, leaf, node)

    node, position = children[n + starts, 0], starts
    while len(node):
        is_leaf = node < n
        order[position[is_leaf]] = initial_order[node[is_leaf]]
        (left, right), position = children[node[~is_leaf]].T, position[~is_leaf]
        node = np.concatenate([left, right])
        position = np.concatenate([position, position + leaf_counts[left]])


def _get_bit(keys: np.ndarray, rows: np.ndarray, position: np.ndarray) -> np.ndarray:
    return keys[rows, position >> 6].view(np.int64) >> (63 - (position & 63)) & 1


def _common_prefix_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bits for each pair of unequal rows."""
    row_idx = np.arange(len(left))
    word_idx = (left != right).argmax(axis=1)
    diff_bits = left[row_idx, word_idx] ^ right[row_idx, word_idx]
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    return 64 * word_idx + 64 - np.bitwise_count(diff_bits)
