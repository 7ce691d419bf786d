"""Vectorised scatter and gather of the segments of a flat byte buffer."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of bytes indexed at a time, which bounds memory use regardless of text length.
_WINDOW_BYTES = 1 << 18


class SegmentMoves(NamedTuple):
    """The ``sizes`` and destination offsets (``targets``) of contiguous, possibly empty segments."""

    sizes: np.ndarray
    targets: np.ndarray

    def scatter(self, source: np.ndarray, output: np.ndarray) -> None:
        for window, target_indices in self._places():
            output[target_indices] = source[window]

    def gather(self, output: np.ndarray) -> np.ndarray:
        """Invert :meth:`scatter`, reconstructing the source buffer from its output."""
        source = np.empty(self.sizes.sum(), output.dtype)
        for window, target_indices in self._places():
            source[window] = output[target_indices]
        return source

    def _places(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each source window with the destination indices of its bytes.

        The shift only changes at segment starts, so it is computed as a prefix sum of those deltas.
        """
        total_bytes = int(self.sizes.sum())
        starts = np.cumsum(self.sizes) - self.sizes
        segment_deltas = np.diff(self.targets - starts, prepend=0)
        previous_shift = 0
        for low in range(0, total_bytes, _WINDOW_BYTES):
            high = min(low + _WINDOW_BYTES, total_bytes)
            in_window = slice(*np.searchsorted(starts, [low, high]))
            byte_deltas = np.zeros(high - low, np.int64)
            np.add.at(byte_deltas, starts[in_window] - low, segment_deltas[in_window])
            shifts = previous_shift + np.cumsum(byte_deltas)
            previous_shift = shifts[-1]
            yield slice(low, high), np.arange(low, high) + shifts


def to_byte_offsets(utf8: np.ndarray, char_indices: np.ndarray) -> np.ndarray:
    """Map ascending code point indices to byte offsets. One past the last maps to the buffer end."""
    offsets = np.full(len(char_indices), len(utf8))
    chars_seen = 0
    for low in range(0, len(utf8), _WINDOW_BYTES):
        char_starts = low + np.flatnonzero(
            utf8[low : low + _WINDOW_BYTES] & 0xC0 != 0x80
        )
        in_window = slice(
            *np.searchsorted(char_indices, [chars_seen, chars_seen + len(char_starts)])
        )
        offsets[in_window] = char_starts[char_indices[in_window] - chars_seen]
        chars_seen += len(char_starts)
    return offsets
