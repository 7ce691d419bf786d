"""Rebatch a task's Arrow record batches to a bounded size and view them as NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row item counts into each item's row index and position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets plus the end."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from concatenated values and their sizes in bytes."""
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` exceeds ``max_bytes`` by at most the last row."""
    for batch in batches:
        _, offsets = flatten_to_bytes(batch["text"])
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or combine batches so that each has about ``target_bytes`` of ``text``."""
    buffered, buffered_bytes = [], 0
    for chunk in split_batches_by_bytes(batches, target_bytes // 8 + 1):
        buffered.append(chunk)
        buffered_bytes += len(flatten_to_bytes(chunk["text"])[0])
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` without splitting a group across batches.

    Each output batch exceeds ``max_rows`` by at most its last group.
    """
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_run_starts(*(rows[name].to_numpy() for name in key))
        split_points = group_starts[find_run_starts(group_starts // max_rows)]
        for start, end in pairwise(split_points):
            yield rows.slice(start, end - start)
        remainder = rows.slice(split_points[-1])
    if remainder is not None:
        yield remainder
