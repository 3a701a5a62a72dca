"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, which bounds their memory. A longer text is a block of its own.
BLOCK_BYTES = 8 << 20


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each item of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_bound)


def batch_ranges(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive stretches into ranges that hold `limit` items at most, or else a single stretch."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield start, stop
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of bounded `text`."""
    for batch in batches:
        for start, stop in batch_ranges(
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy()), limit
        ):
            yield batch[start:stop]


def build_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of some lists of numbers, and all their values in a row."""
    return pc.list_value_length(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def concat_selected_lists(
    lists: pa.ListArray, picks: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """For each stretch of `picks`, the picked lists joined into one."""
    picked = lists.take(picks)
    return build_list_array(picked.offsets.to_numpy()[bounds], picked.values)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key in ascending order, with the ascending positions that hold it."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    for key, (start, stop) in zip(
        keys[order[bounds[:-1]]].tolist(), pairwise(bounds.tolist())
    ):
        yield key, order[start:stop]
