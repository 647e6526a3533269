"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node stores the minimum
of its children, so the root identifies the leftmost lowest-rank pair. A merge updates three leaves and their paths to
the root, so a piece of ``n`` bytes takes ``O(n log n)`` time however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from peneira.llm.batches import lengths_to_offsets

# Pads both ends of a piece and replaces symbols consumed by a merge. Never part of a mergeable pair.
_GAP_SENTINEL = (1 << 31) - 1
_NO_PAIR = 1 << 62
# Given enough trees of equal width, they are vectorised as the rows of a matrix with about this many leaves.
_MAX_LEAVES_PER_BATCH = 1 << 17
_MIN_BATCH_SIZE = 16


class MergeTable:
    """BPE merge rules ``(left id, right id, merged id)``, where earlier rules take precedence."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(self._rank_of.keys(), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), -1], np.int64)
        self._merged = np.array([merged_id for *_, merged_id in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each piece concatenated in ``symbols``, and return the token ids and new offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        widths = np.int64(1) << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            for piece_indices in np.array_split(
                bucket,
                min(len(bucket), 1 + len(bucket) * width // _MAX_LEAVES_PER_BATCH),
            ):
                is_symbol = np.arange(width) < lengths[piece_indices, None]
                positions = (offsets[piece_indices, None] + np.arange(width))[is_symbol]
                rows = np.full((len(piece_indices), width + 1), _GAP_SENTINEL, np.int64)
                rows[:, 1:][is_symbol] = symbols[positions]
                if len(piece_indices) < _MIN_BATCH_SIZE:
                    rows = np.array([self._merge_one(row) for row in rows.tolist()])
                else:
                    self._merge_together(rows)
                symbols[positions] = rows[:, 1:][is_symbol]
        is_token = symbols != _GAP_SENTINEL
        return symbols[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        width = len(symbols) - 1
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))

        def compute_leaf(pos: int) -> int:
            rank = self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return _NO_PAIR if rank is None else rank * width + pos

        tree = [_NO_PAIR] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _GAP_SENTINEL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node // 2, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_together(self, symbols: np.ndarray) -> None:
        """Vectorised, in-place version of ``_merge_one``. Each iteration applies one merge to every unfinished row."""
        num_rows = len(symbols)
        width = symbols.shape[1] - 1
        next_pos = np.tile(np.arange(1, width + 2), (num_rows, 1))
        prev_pos = next_pos - 2

        def compute_leaves(
            left: np.ndarray, right: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            ranks = self._ranks[
                self._pairs.get_indexer((left << 32 | right).ravel())
            ].reshape(left.shape)
            return np.where(ranks < 0, _NO_PAIR, ranks * width + positions)

        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(
            symbols[:, :-1], symbols[:, 1:], np.arange(width)
        )
        level_starts = [width >> depth for depth in range(1, width.bit_length())]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )

        flat_trees = trees.ravel()
        rows = np.arange(num_rows)
        while len(rows := rows[trees[rows, 1] != _NO_PAIR]):
            ranks, left = np.divmod(trees[rows, 1], width)
            right = next_pos[rows, left]
            after_right = next_pos[rows, right]
            symbols[rows, left], symbols[rows, right] = (
                self._merged[ranks],
                _GAP_SENTINEL,
            )
            next_pos[rows, left], prev_pos[rows, after_right] = after_right, left
            tree_offsets = rows * (2 * width)
            for positions in (prev_pos[rows, left], left, right):
                nodes = width + positions
                min_values = compute_leaves(
                    symbols[rows, positions],
                    symbols[rows, next_pos[rows, positions]],
                    positions,
                )
                flat_trees[tree_offsets + nodes] = min_values
                for _ in level_starts:
                    min_values = np.minimum(
                        min_values, flat_trees[tree_offsets + (nodes ^ 1)]
                    )
                    nodes >>= 1
                    flat_trees[tree_offsets + nodes] = min_values
