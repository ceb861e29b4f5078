"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and a cell is a pair of codewords. Two
codebooks of a thousand entries therefore partition the space into a million cells.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from citytally.llm.arrays import flat, ranges

_KMEANS_STEPS = 10


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to `width`.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and prevents
    overflow when squaring.
    """
    offsets, values = flat(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values[
        ranges(offsets[:-1], offsets[:-1] + lengths)
    ]
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    return np.ldexp(rows, -exponents)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def cosine_similarities(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between two matrices of non-zero rows."""
    return (
        rows
        @ others.T
        / np.sqrt(np.outer((rows**2).sum(axis=1), (others**2).sum(axis=1)))
    )


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute squared distances to all codewords, omitting each point's constant norm term."""
    return (codebook**2).sum(axis=1) - points.astype(np.float32) @ (2 * codebook.T)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.permutation(len(points))[:n_clusters]].astype(np.float32)
    for _ in range(_KMEANS_STEPS):
        labels = _codeword_distances(points, codebook).argmin(axis=1)
        sums = np.zeros(codebook.shape)
        counts = np.bincount(labels, minlength=len(codebook))
        np.add.at(sums, labels, points)
        non_empty = counts > 0
        codebook[non_empty] = sums[non_empty] / counts[non_empty, None]
    return codebook


def _find_nearest_codewords(
    points: np.ndarray, codebook: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest codewords, nearest first."""
    distances = _codeword_distances(points, codebook)
    k = min(k, len(codebook))
    codes = np.argpartition(distances, k - 1, axis=1)[:, :k]
    distances = np.take_along_axis(distances, codes, axis=1)
    order = np.lexsort((codes, distances))
    return np.take_along_axis(codes, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )


class MultiIndex(NamedTuple):
    """The codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) * len(self.second)

    def nearest_cells(self, rows: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest cells to each normalized row, starting with its own cell.

        This is the multi-sequence algorithm, vectorized over `rows`. With both codebooks sorted by
        distance, each step takes the best of the nearest unvisited cells in each grid row.
        """
        first_half, second_half = np.hsplit(normalize_rows(rows), [self.first.shape[1]])
        first_codes, first_dists = _find_nearest_codewords(
            first_half, self.first, n_probes
        )
        second_codes, second_dists = _find_nearest_codewords(
            second_half, self.second, n_probes
        )
        second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        row_ids = np.arange(len(rows))
        cursors = np.zeros_like(first_codes)
        candidate_dists = first_dists + second_dists[:, :1]
        cells = np.empty((len(rows), min(n_probes, self.cell_count)), np.int32)
        for cell in cells.T:
            i = candidate_dists.argmin(axis=1)
            j = cursors[row_ids, i]
            cell[:] = (
                first_codes[row_ids, i] * len(self.second) + second_codes[row_ids, j]
            )
            cursors[row_ids, i] = j + 1
            candidate_dists[row_ids, i] = (
                first_dists[row_ids, i] + second_dists[row_ids, j + 1]
            )
        return cells


def fit_multi_index(rows: np.ndarray, codewords: int, seed: int) -> MultiIndex:
    """Fit both codebooks to a sample with k-means, each with `min(codewords, len(rows))` entries."""
    rng = np.random.default_rng(seed)
    halves = np.array_split(normalize_rows(rows), 2, axis=1)
    return MultiIndex(*(_fit_kmeans(half, codewords, rng) for half in halves))


def either_probes_other(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Check, for each pair of probe sequences, whether either contains the other's first cell."""
    return (cells == other_cells[:, :1]).any(axis=1) | (
        other_cells == cells[:, :1]
    ).any(axis=1)


def visits_for_recall(
    index: MultiIndex, rows: np.ndarray, cosine: float, recall: float, seed: int
) -> int:
    """Estimate how many cells to probe to reach the target `recall` on worst-case pairs.

    These pairs have a similarity of exactly `cosine` and are generated by rotating each row by the
    corresponding angle in a random direction.
    """
    rows = normalize_rows(rows)
    directions = np.random.default_rng(seed).standard_normal(rows.shape)
    directions = normalize_rows(
        directions - rows * (directions * rows).sum(axis=1, keepdims=True)
    )
    rotated = cosine * rows + np.sqrt(1 - cosine**2) * directions
    n_probes = 1
    while n_probes < index.cell_count:
        probe_sequences = (
            index.nearest_cells(vectors, n_probes) for vectors in (rows, rotated)
        )
        if either_probes_other(*probe_sequences).mean() >= recall:
            break
        n_probes += n_probes // 4 + 1
    return min(n_probes, index.cell_count)
