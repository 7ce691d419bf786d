"""NumPy routines for substring deduplication: minimizer-based chunking and suffix arrays."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fieldhouse.llm.batches import find_run_starts, expand_counts

MAX_RUN_WINDOWS = 256

# Small enough for one slice's hashes to fit in the CPU cache.
_SLICE_WINDOWS = 15_000
_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurs`` flags anchors repeated in a run."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> AnchorRuns:
    """Group each text's sliding windows of ``window_size`` bytes into runs that share an anchor.

    A window's anchor (minimizer) is the minimum hash of its n-grams of ``ngram_size`` bytes.
    Duplicate windows therefore fall in two runs with the same anchor, or in one run whose anchor
    recurs.
    """
    slice_results = [
        _find_anchor_changes(data, slice_start, window_size, ngram_size)
        for slice_start in range(0, max(len(data) - window_size + 1, 1), _SLICE_WINDOWS)
    ]
    changes, anchors, recurrences = map(
        np.concatenate, zip(*slice_results, strict=True)
    )
    starts = np.sort(np.concatenate([changes[find_run_starts(anchors)], offsets[:-1]]))
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window_size + 1
    )
    # Periodic text keeps the same anchor throughout, so split long runs.
    run_idx, part_idx = expand_counts(
        np.maximum(ends - starts + MAX_RUN_WINDOWS - 1, 0) // MAX_RUN_WINDOWS
    )
    starts = starts[run_idx] + part_idx * MAX_RUN_WINDOWS
    text_idx = text_idx[run_idx]
    ends = np.minimum(ends[run_idx], starts + MAX_RUN_WINDOWS)
    return AnchorRuns(
        text=text_idx,
        start=starts - offsets[text_idx],
        n_windows=ends - starts,
        anchor=anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64),
        recurs=np.searchsorted(recurrences, starts, "right")
        < np.searchsorted(recurrences, ends),
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array, as indexes into ``starts``, and the LCP array: the length of each
    suffix's longest common prefix with its predecessor in sort order, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(suffix_array), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return suffix_array, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for each position, the length of its longest match starting at an earlier position.

    Among earlier positions, the nearest on either side in suffix order have the longest common
    prefix (Crochemore and Ilie, 2008). Factors shorter than ``min_length`` are reported as zero.
    """
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        suffix_array[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return _to_position_order(suffix_array, np.maximum(left_lcp, right_lcp[::-1]))


def longest_repeats(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of its longest match starting at any other position."""
    return _to_position_order(suffix_array, np.maximum(lcp, np.roll(lcp, -1)))


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller entry by vectorized pointer jumping."""
    previous = np.arange(len(suffix_array)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[suffix_array[previous[active]] > suffix_array[active]]):
        lcp[active] = np.minimum(lcp[active], lcp[previous[active]])
        previous[active] = previous[previous[active]]
        active = active[lcp[active] >= min_length]
    return np.where(lcp >= min_length, lcp, 0)


def _to_position_order(suffix_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    reordered = np.empty_like(values)
    reordered[suffix_array] = values
    return reordered


def _find_anchor_changes(
    data: np.ndarray, start: int, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return one slice's anchor change positions, new anchors, and windows ending in their anchor.

    If a window's last n-gram is its anchor but the window does not start a run, the anchor recurs.
    """

    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left * np.uint64(pow(_MULTIPLIER, step, 2**64)) + right

    chunk = data[start : start + _SLICE_WINDOWS + window_size - 1].astype(np.uint64)
    hashes = _sliding_reduce(
        (chunk + 1) * np.uint64(_MULTIPLIER), ngram_size, combine_hashes
    )
    anchors = _sliding_reduce(
        hashes,
        window_size - ngram_size + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    changes = find_run_starts(anchors)
    return (
        changes + start,
        anchors[changes],
        np.flatnonzero(hashes[window_size - ngram_size :] == anchors) + start,
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:], step)
        span = span + step
    return values
