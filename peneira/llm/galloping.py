"""Vectorized galloping search (Bentley and Yao, 1976) of many short sorted lists in longer ones."""

from __future__ import annotations

import numpy as np

# Searches are vectorized across lanes of this length. Within a lane, each resumes where the previous one ended.
LANE_LENGTH = 48


def galloping_search(
    values: np.ndarray, targets: np.ndarray, start: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the lower-bound index of each target, searching from ``start``. Requires ``values[last] >= targets``.

    The step size doubles until it overshoots, then a binary search covers only that last step, so the running
    time is logarithmic in the distance moved.
    """
    low, high, step = start.copy(), start.copy(), 1
    active = np.flatnonzero(values[high] < targets)
    while len(active):
        prev_high = high[active]
        low[active] = prev_high + 1
        high[active] = next_high = np.minimum(prev_high + step, last[active])
        active = active[values[next_high] < targets[active]]
        step = 2 * step

    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_less = values[middle] < targets[active]
        low[active[is_less]], high[active[~is_less]] = (
            middle[is_less] + 1,
            middle[~is_less],
        )
        active = active[low[active] < high[active]]
    return high


def segmented_galloping_search(
    values: np.ndarray, targets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Run ``galloping_search`` for concatenated ascending lists, each in its own segment ``first`` to ``last``."""
    ranks = np.empty(len(targets), np.int64)
    for lane_offset in range(min(LANE_LENGTH, len(targets))):
        current = slice(lane_offset, None, LANE_LENGTH)
        start = first[current]
        if lane_offset:
            previous = slice(lane_offset - 1, len(targets) - 1, LANE_LENGTH)
            start = np.where(first[previous] == start, ranks[previous], start)
        ranks[current] = galloping_search(
            values, targets[current].copy(), start, last[current].copy()
        )
    return ranks
