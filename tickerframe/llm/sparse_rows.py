"""Count matrices in compressed sparse row (CSR) format, with row-wise matrix multiplication (Gustavson, 1978)."""

from typing import NamedTuple

import numpy as np

from tickerframe.llm.batches import sizes_to_offsets, segment_ids


class CsrMatrix(NamedTuple):
    """A CSR matrix. Row i spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``; duplicates are summed."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return segment_ids(np.diff(self.offsets))


def build_incidence_matrix(
    offsets: np.ndarray, columns: np.ndarray, width: int
) -> CsrMatrix:
    """Build a CSR matrix with a 1 for each entry of ``columns``, split into rows by ``offsets``."""
    return CsrMatrix(offsets, columns, np.ones(len(columns), np.int64), width)


def transpose(matrix: CsrMatrix) -> CsrMatrix:
    """Return the transpose of ``matrix``."""
    return _sum_duplicates(
        matrix.columns, matrix.rows(), matrix.values, matrix.width, matrix.height
    )


def matmul(left: CsrMatrix, right: CsrMatrix) -> CsrMatrix:
    """Compute ``left @ right``, building each output row as a weighted sum of rows of ``right``.

    The cost scales with the number of nonzero products. Column indices are unique and sorted within each output row.
    """
    row_sizes = np.diff(right.offsets)[left.columns]
    left_idx = segment_ids(row_sizes)
    right_idx = (
        np.arange(len(left_idx))
        + (right.offsets[left.columns] - sizes_to_offsets(row_sizes)[:-1])[left_idx]
    )
    products = left.values[left_idx] * right.values[right_idx]
    return _sum_duplicates(
        left.rows()[left_idx],
        right.columns[right_idx],
        products,
        left.height,
        right.width,
    )


def _sum_duplicates(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int
) -> CsrMatrix:
    """Sum COO entries into a CSR matrix. Sorting replaces the dense row accumulator, so all rows are summed at once."""
    flat_idx = rows.astype(np.int64, copy=False) * width + columns
    if (flat_idx[1:] < flat_idx[:-1]).any():
        order = np.argsort(flat_idx)
        flat_idx = flat_idx[order]
        rows = rows[order]
        columns = columns[order]
        values = values[order]
    is_last = np.ones(len(flat_idx), bool)
    is_last[:-1] = flat_idx[1:] != flat_idx[:-1]
    if not is_last.all():
        last_idx = np.flatnonzero(is_last)
        rows = rows[last_idx]
        columns = columns[last_idx]
        values = np.diff(np.cumsum(values)[last_idx], prepend=0)
    return CsrMatrix(
        sizes_to_offsets(np.bincount(rows, minlength=height)), columns, values, width
    )
