"""Compare rows that share a key, many small groups at a time, inside an Arrow task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1][key][-1].as_py() != keys[-1]):
            ready = [*held, batch.slice(0, cut)]
            yield pa.Table.from_batches(ready)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def matching_pairs(
    keys: np.ndarray, matches: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows ``i < j`` with equal keys that ``matches(i, j)`` accepts.

    ``keys`` is sorted. One step compares every row with the row ``n`` places
    on, for all groups together, so small groups cost no Python call each.
    """
    left = np.arange(len(keys) - 1)
    distance = 1
    while len(left):
        left = left[left + distance < len(keys)]
        left = left[keys[left] == keys[left + distance]]
        if len(left):
            accepted = matches(left, left + distance)
            yield left[accepted], left[accepted] + distance
        distance += 1


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest row it reaches over the given pairs."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, left, least[right])
        np.minimum.at(least, right, least[left])
        least = least[least]
        if np.array_equal(before, least):
            return least
