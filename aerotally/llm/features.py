"""Sparse matrices of hashed features, with the two matrix products used by linear models."""

from dataclasses import dataclass, replace

import numpy as np

from aerotally.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    find_run_offsets,
)

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS


@dataclass(frozen=True)
class Features:
    """A sparse matrix: row-major ``indices`` and ``values``, with ``sizes`` entries per row."""

    sizes: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def bag(cls, num_rows: int, keys: np.ndarray) -> "Features":
        """Build rows of square-rooted bucket frequencies from keys ``row * BUCKETS + bucket``.

        Rows have unit L2 norm, so neither long texts nor repeated words are overweighted.
        """
        keys = np.sort(keys)
        run_offsets = find_run_offsets(keys)
        unique_keys = keys[run_offsets[:-1]].astype(np.int64)
        row_offsets = np.searchsorted(unique_keys, np.arange(num_rows + 1) * BUCKETS)
        row_totals = np.repeat(np.diff(run_offsets[row_offsets]), np.diff(row_offsets))
        values = np.sqrt(np.diff(run_offsets) / row_totals, dtype=np.float32)
        return cls(np.diff(row_offsets), unique_keys & (BUCKETS - 1), values)

    @classmethod
    def dense(cls, indices: np.ndarray, values: np.ndarray | float) -> "Features":
        """Build a matrix with the same number of features in every row."""
        indices, values = np.broadcast_arrays(indices, values)
        sizes = np.full(len(indices), indices.shape[1])
        return cls(sizes, indices.ravel(), values.ravel().astype(np.float32))

    @classmethod
    def side_by_side(cls, *parts: "Features") -> "Features":
        """Concatenate each row's features across all ``parts``."""
        sizes = sum(part.sizes for part in parts)
        indices = np.empty(sizes.sum(), np.int64)
        values = np.empty(sizes.sum(), np.float32)
        write_offsets = sizes_to_offsets(sizes)[:-1]
        for part in parts:
            positions = concat_ranges(write_offsets, part.sizes)
            indices[positions], values[positions] = part.indices, part.values
            write_offsets = write_offsets + part.sizes
        return cls(sizes, indices, values)

    def squared(self) -> "Features":
        return replace(self, values=self.values**2)

    def compact(self) -> tuple[np.ndarray, "Features"]:
        """Return the unique feature indices and the rows reindexed to positions in that array."""
        unique_indices, positions = np.unique(self.indices, return_inverse=True)
        return unique_indices, replace(self, indices=positions)

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ X.T``, where ``X`` is this matrix. ``X`` must have no empty rows."""
        starts = sizes_to_offsets(self.sizes)[:-1]
        sums = [
            np.add.reduceat(vec[self.indices] * self.values, starts) for vec in weights
        ]
        return np.reshape(sums, (len(weights), len(self.sizes)))

    def feature_sums(self, factors: np.ndarray) -> np.ndarray:
        """Compute per-feature weighted totals, ``factors @ X``, where ``X`` is this matrix."""
        rows = sizes_to_row_indices(self.sizes)
        return np.array(
            [np.bincount(self.indices, vec[rows] * self.values) for vec in factors]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
