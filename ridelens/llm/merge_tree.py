"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a pre-token's tree stores ``rank * width + i`` for the pair starting at byte ``i``,
and each internal node stores the minimum of its children. The root therefore identifies the
leftmost pair with the lowest rank. Each merge updates three leaves, so fully merging ``n`` bytes
takes ``O(n log n)`` steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

# Leaves per tree in vectorized merging; one is reserved as a sentinel.
LOCKSTEP_WIDTH = 32
_NO_MERGE = 1 << 62
_DELETED = -1


class MergeRules:
    """BPE lookup tables: token id by byte, merge rank by id pair, and merged id by rank."""

    def __init__(
        self,
        byte_ids: list[int],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: list[int],
    ) -> None:
        self._byte_ids = byte_ids
        self._ranks = ranks
        self._merged_ids = merged_ids
        pairs = sorted(
            (left << 32 | right, rank) for (left, right), rank in ranks.items()
        )
        self._pair_keys, self._pair_ranks = np.array([*pairs, (_NO_MERGE, 0)]).T.copy()

    def merge(self, pre_token: bytes) -> list[int]:
        """Encode a single pre-token of any length as token ids."""
        ranks, size = self._ranks, len(pre_token)
        # A trailing sentinel gives the last symbol a right neighbor.
        symbols = [*map(self._byte_ids.__getitem__, pre_token), _DELETED]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        width = 1 << (size - 1).bit_length()
        tree = [_NO_MERGE] * (2 * width)

        def update_tree(position: int) -> None:
            rank = ranks.get((symbols[position], symbols[next_pos[position]]))
            min_value = _NO_MERGE if rank is None else rank * width + position
            node = width + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node = node >> 1

        for position in range(size - 1):
            update_tree(position)
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged_ids[rank], _DELETED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_tree(position)
        return [symbol for symbol in symbols if symbol != _DELETED]

    def merge_in_lockstep(
        self, pre_tokens: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized :meth:`merge` over a batch of short pre-tokens, one tree per row.

        Returns the concatenated token ids and the token count of each pre-token.
        """
        width, rows = LOCKSTEP_WIDTH, np.arange(len(pre_tokens))
        valid_mask = np.arange(width) < np.fromiter(map(len, pre_tokens), int)[:, None]
        symbols = np.full(valid_mask.shape, _DELETED)
        symbols[valid_mask] = np.take(
            self._byte_ids, np.frombuffer(b"".join(pre_tokens), np.uint8)
        )
        next_pos = np.tile(np.arange(1, width + 1, dtype=np.int8), (len(rows), 1))
        prev_pos = next_pos - 2
        merged_ids = np.array(self._merged_ids)
        tree = np.full((len(rows), 2 * width), _NO_MERGE)

        def compute_leaves(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
            keys = (
                symbols[rows, positions] << 32
                | symbols[rows, next_pos[rows, positions]]
            )
            indices = np.searchsorted(self._pair_keys, keys)
            leaf_values = self._pair_ranks[indices] * width + positions
            return np.where(self._pair_keys[indices] == keys, leaf_values, _NO_MERGE)

        def update_tree(rows: np.ndarray, positions: np.ndarray) -> None:
            nodes = width + positions
            min_values = compute_leaves(rows, positions)
            offsets = rows * 2 * width
            for _ in range(width.bit_length()):
                tree.put(offsets + nodes, min_values)
                min_values = np.minimum(min_values, tree.take(offsets + (nodes ^ 1)))
                nodes = nodes >> 1

        tree[:, width:][valid_mask] = compute_leaves(*np.nonzero(valid_mask))
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while len(rows := rows[tree[rows, 1] != _NO_MERGE]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = next_pos[rows, left]
            symbols[rows, left], symbols[rows, right] = merged_ids[rank], _DELETED
            next_pos[rows, left], prev_pos[rows, next_pos[rows, right]] = (
                next_pos[rows, right],
                left,
            )
            for positions in (right, left, prev_pos[rows, left].clip(0)):
                update_tree(rows, positions)
        return symbols[symbols != _DELETED], (symbols != _DELETED).sum(axis=1)
