"""Pivot-based partitioning for a similarity join on unit vectors.

A minimum cosine similarity is equivalent to a maximum Euclidean distance, the join *radius*. Each
pivot has two cells. Its *core* holds the vectors within half the radius, which all match each other
by the triangle inequality. Its *shell* holds the remaining vectors for which it is the nearest
pivot. A vector is replicated from its *home* cell to other cells that may contain a match, such
that every matching pair is compared in exactly one cell.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Safety margin for distance bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_STRIP_ROWS, _STRIP_COLUMNS = 256, 2048


def normalise_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors of equal dimension without overflow or underflow."""
    values = embeddings.combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(embeddings), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def select_pivots(candidates: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select, in order, the candidates more than twice the radius from all earlier pivots.

    As a result, a cluster of near-duplicates gets one pivot, and no matching pair spans two cores.
    """
    separated = cosine_to_euclidean(candidates @ candidates.T) > 2 * radius + _TOLERANCE
    selected = []
    for index, is_separated in enumerate(separated):
        if is_separated[selected].all():
            selected.append(index)
    return candidates[selected]


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and replication mask. Pivot p has shell 2p and core 2p + 1.

    If x and y match and their nearest pivots are p and q, the triangle inequality gives
    d(x, q) <= d(y, q) + radius <= d(y, p) + radius <= d(x, p) + 2 radius. So x must lie near the
    cell boundary. For unit vectors that boundary is a hyperplane, which gives a tighter bound.
    """
    distances = cosine_to_euclidean(vectors @ pivots.T)
    nearest = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    pivot_distances = np.maximum(cosine_to_euclidean(pivots @ pivots.T), _TOLERANCE)[
        nearest
    ]
    margin = (
        (distances - min_distance)
        / 2
        * np.maximum((distances + min_distance) / pivot_distances, 1)
    )
    # Replicate in one direction per pair of shells, so each receives from half of the others.
    pivot_offset = np.arange(len(pivots)) - nearest[:, None]
    is_target = (pivot_offset != 0) & ((pivot_offset > 0) == (pivot_offset % 2 == 1))
    to_shell = is_target & (margin <= radius + _TOLERANCE)
    to_core = distances <= 1.5 * radius + _TOLERANCE
    in_core = min_distance[:, 0] <= radius / 2 - _TOLERANCE
    replication_mask = np.stack([to_shell, to_core], axis=2).reshape(len(vectors), -1)
    return 2 * nearest + in_core, replication_mask & ~in_core[:, None]


def find_cosine_pairs(
    vectors: np.ndarray, n_home: int, include_home_pairs: bool, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs matching the first ``n_home`` vectors to later ones, in bounded tiles."""
    for row_start in range(0, n_home, _STRIP_ROWS):
        home_vectors = vectors[row_start : min(row_start + _STRIP_ROWS, n_home)]
        for column_start in range(
            row_start if include_home_pairs else n_home, len(vectors), _STRIP_COLUMNS
        ):
            is_match = (
                home_vectors @ vectors[column_start : column_start + _STRIP_COLUMNS].T
                >= min_cosine
            )
            rows, columns = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            above_diagonal = column_start + columns > row_start + rows
            if above_diagonal.any():
                yield row_start + rows[above_diagonal], column_start + columns[
                    above_diagonal
                ]
