"""Jaccard similarity join within one tile: index sets in a prefix tree and traverse it with batches of probes.

A set is represented by its full ``size`` and its tokens in global order; tokens unique to one set may be omitted.
Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once. A probe is pruned
from a subtree as soon as either side has too few tokens left to reach the overlap that the threshold requires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

from peneira.llm.batches import get_elements_and_offsets

# Maximum size in bytes of the bit matrix for one batch of probes.
_PROBE_BYTES = 16 << 20
# Approximate number of token comparisons per step along an edge, so probes can be pruned early on long edges.
_COMPARISONS_PER_STEP = 1 << 19


@dataclass(slots=True)
class _Node:
    """A trie node covering the sorted sets in ``[first, stop)``, which share a prefix of ``depth`` tokens.

    Sets before index ``ended`` terminate at this node. The rest are partitioned among the ``children``.
    """

    first: int
    stop: int
    depth: int = 0
    ended: int = 0
    longest: int = 0
    smallest_size: int = 0
    children: list[_Node] = field(default_factory=list)


class _ProbeBitsets:
    """Probe sets as bitsets over a tree's vocabulary. ``_bits`` has one row per 64 tokens and one column per probe."""

    def __init__(self, vocabulary: np.ndarray, sets: list[np.ndarray]) -> None:
        tokens = np.concatenate(sets)
        codes = np.minimum(vocabulary.searchsorted(tokens), len(vocabulary) - 1)
        in_vocab = vocabulary[codes] == tokens
        probe_ids = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )[in_vocab]
        codes = codes[in_vocab]
        self._bits = np.zeros((len(vocabulary) // 64 + 1, len(sets)), np.uint64)
        np.bitwise_or.at(
            self._bits.ravel(), (codes >> 6) * len(sets) + probe_ids, self._bit(codes)
        )
        self._entries = probe_ids << 32 | codes
        self.lengths = np.bincount(probe_ids, minlength=len(sets))
        self._ends = np.cumsum(self.lengths)

    @staticmethod
    def _bit(codes: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (codes & 63).astype(np.uint64)

    def overlap(self, probe_ids: np.ndarray, edge: np.ndarray) -> np.ndarray:
        rows = edge >> 6
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        masks = np.bitwise_or.reduceat(self._bit(edge), starts)
        return np.bitwise_count(
            self._bits[rows[starts, None], probe_ids] & masks[:, None]
        ).sum(axis=0, dtype=np.int64)

    def remaining(self, probe_ids: np.ndarray, code: int) -> np.ndarray:
        """Count the tokens after ``code`` in each probe."""
        return self._ends[probe_ids] - self._entries.searchsorted(
            probe_ids << 32 | code, "right"
        )


class PrefixTree:
    """A path-compressed trie of non-empty sets. ``order`` holds their input indices in leaf order."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        self._vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(codes, np.cumsum([len(token_set) for token_set in sets])[:-1])
        self.order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths, self._sizes = [paths[i] for i in self.order], sizes[self.order]
        lengths = np.array([len(path) for path in self._paths])

        self._root = _Node(0, len(paths))
        stack = [self._root]
        while stack:
            node = stack.pop()
            members = slice(node.first, node.stop)
            token_range = slice(node.depth, lengths[members].min())
            mismatches = (
                self._paths[node.first][token_range]
                != self._paths[node.stop - 1][token_range]
            )
            node.depth += (
                int(mismatches.argmax()) if mismatches.any() else len(mismatches)
            )
            node.ended = node.first + int((lengths[members] == node.depth).sum())
            node.longest, node.smallest_size = int(lengths[members].max()), int(
                self._sizes[members].min()
            )
            if node.ended < node.stop:
                next_tokens = [
                    path[node.depth] for path in self._paths[node.ended : node.stop]
                ]
                splits = [
                    node.ended,
                    *(node.ended + 1 + np.flatnonzero(np.diff(next_tokens))).tolist(),
                    node.stop,
                ]
                node.children = [
                    _Node(start, stop, node.depth) for start, stop in pairwise(splits)
                ]
                stack += node.children

    def matches(
        self,
        sets: list[np.ndarray],
        sizes: np.ndarray,
        after_leaf: np.ndarray,
        threshold_pct: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, similar probe indices). A probe only matches leaves past its ``after_leaf``."""
        batch_size = max(1, 8 * _PROBE_BYTES // (len(self._vocabulary) + 64))
        for start in range(0, len(sets), batch_size):
            batch = slice(start, start + batch_size)
            probes = _ProbeBitsets(self._vocabulary, sets[batch])
            for leaf, matched in self._walk(
                probes, sizes[batch], after_leaf[batch], threshold_pct
            ):
                yield self.order[leaf], start + matched

    def _walk(
        self,
        probes: _ProbeBitsets,
        sizes: np.ndarray,
        after_leaf: np.ndarray,
        threshold_pct: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, stored_size: int
        ) -> np.ndarray:
            return 100 * overlap >= threshold_pct * (
                sizes[active] + stored_size - overlap
            )

        stack = [
            (
                self._root,
                0,
                np.arange(len(sizes)),
                np.zeros(len(sizes), np.int64),
                probes.lengths,
            )
        ]
        while stack:
            node, depth, active, overlap, remaining = stack.pop()
            max_overlap = overlap + np.minimum(remaining, node.longest - depth)
            can_match = meets_threshold(max_overlap, active, node.smallest_size) & (
                after_leaf[active] < node.stop - 1
            )
            active, overlap, remaining = (
                active[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            if not len(active):
                continue
            if depth < node.depth:
                next_depth = min(
                    node.depth, depth + 64 + _COMPARISONS_PER_STEP // len(active)
                )
                edge = self._paths[node.first][depth:next_depth]
                overlap, remaining = overlap + probes.overlap(
                    active, edge
                ), probes.remaining(active, edge[-1])
                if next_depth < node.depth:
                    stack.append((node, next_depth, active, overlap, remaining))
                    continue
            for leaf in range(node.first, node.ended):
                matched = active[
                    meets_threshold(overlap, active, self._sizes[leaf])
                    & (after_leaf[active] < leaf)
                ]
                if len(matched):
                    yield leaf, matched
            stack += [
                (child, node.depth, active, overlap, remaining)
                for child in node.children
            ]


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    roots = parents[members]
    while not np.array_equal(ancestors := parents[roots], roots):
        roots = ancestors
    return roots


def join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Join a tile's ``probing`` rows to its ``stored`` rows on Jaccard similarity. A row may be on both sides.

    Pairs are never materialized. The result has one row per matched ``node``, with the ``root`` of its connected
    component within the tile and ``links``, the total ``weight`` of its neighbours.
    """
    tokens, offsets = get_elements_and_offsets(tile["tokens"].combine_chunks())
    nodes, sizes, weights = (
        tile[name].to_numpy() for name in ("node", "size", "weight")
    )
    is_stored = tile["stored"].to_numpy()
    is_probing = tile["probing"].to_numpy()
    stored_rows = np.flatnonzero(is_stored)
    probe_rows = np.flatnonzero(is_probing)
    parents = np.arange(len(tile))
    links = np.zeros(len(tile), np.int64)

    if len(stored_rows) and len(probe_rows):
        sets = np.split(tokens, offsets[1:-1])
        tree = PrefixTree([sets[row] for row in stored_rows], sizes[stored_rows])
        row_to_leaf = np.full(len(tile), -1)
        row_to_leaf[stored_rows[tree.order]] = np.arange(len(stored_rows))
        # When two rows are on both sides, the earlier leaf finds the pair, so the later one need not search backwards.
        after_leaf = np.minimum(
            row_to_leaf,
            row_to_leaf[is_stored & ~is_probing].min(initial=len(stored_rows)) - 1,
        )
        for set_index, matched in tree.matches(
            [sets[row] for row in probe_rows],
            sizes[probe_rows],
            after_leaf[probe_rows],
            threshold_pct,
        ):
            row, neighbours = stored_rows[set_index], probe_rows[matched]
            neighbours = neighbours[
                (row_to_leaf[neighbours] < row_to_leaf[row]) | ~is_probing[row]
            ]
            links[row] += weights[neighbours].sum()
            links[neighbours] += weights[row]
            members = np.append(neighbours, row)
            roots = _find_roots(parents, members)
            parents[roots] = parents[members] = roots.min()

    linked_rows = np.flatnonzero(links)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": nodes[_find_roots(parents, linked_rows)],
            "links": links[linked_rows],
        }
    )
