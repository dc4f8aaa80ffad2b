"""Memory allocation and matrix multiplication for many small operations on tall, narrow numpy arrays.

These operations spend about as much time on memory access as on arithmetic. They are fastest when
arrays are cache-line aligned and stay in the CPU cache, and when the matrices are small enough for
BLAS to multiply without repacking the operands.
"""

import math
from itertools import pairwise

import numpy as np

_CACHE_LINE = 64

# These sizes reproduce the rounding of a plain numpy matmul with OpenBLAS on AVX-512. This matters
# because training amplifies last-bit differences into different scores.
_SMALL_MATMUL_THRESHOLD = 10**6
_SMALL_OUTPUT_THRESHOLD = 1200
_BLOCK_ROWS, _VECTOR_ROWS = 448, 16


class Workspace:
    """Arena allocator for aligned arrays. Allocations in a ``with`` block are released on exit."""

    def __init__(self, expected_bytes: int = 0):
        self._memory = _allocate_aligned(expected_bytes)
        self._used = 0
        self._marks = []

    def __enter__(self) -> "Workspace":
        self._marks.append(self._used)
        return self

    def __exit__(self, *_) -> None:
        self._used = self._marks.pop()

    def empty(self, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        offset = self._used + -self._used % _CACHE_LINE
        self._used = offset + math.prod(shape) * dtype.itemsize
        if self._used > len(self._memory):
            # Previously allocated arrays still reference the old buffer.
            self._memory = _allocate_aligned(2 * self._used)
        return np.ndarray(shape, dtype, self._memory, offset)

    def like(self, values: np.ndarray) -> np.ndarray:
        return self.empty(values.shape, values.dtype)

    def copy(self, values: np.ndarray) -> np.ndarray:
        copy = self.empty(values.shape, values.dtype)
        copy[...] = values
        return copy

    def rows(self, table: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return ``table[ids]``. Assumes all ids are in bounds."""
        return table.take(
            ids, 0, self.empty(ids.shape + table.shape[1:], table.dtype), "clip"
        )


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy for faster SIMD loads and stores."""
    return Workspace(values.nbytes).copy(values)


def sum_outer_products(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Write ``left.T @ right`` to ``out``, accumulating over row blocks for large inputs."""
    if len(left) * out.size <= _SMALL_MATMUL_THRESHOLD or len(left) <= _BLOCK_ROWS:
        left.T.dot(right, out)
        return
    first_block, *remaining_blocks = _block_slices(len(left))
    left[first_block].T.dot(right[first_block], out)
    for block in remaining_blocks:
        out += left[block].T.dot(right[block])


def matmul_transposed(
    rows: np.ndarray, matrix: np.ndarray, transposed: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute ``rows @ matrix.T``. The ``transposed`` copy is faster except for small outputs."""
    return rows.dot(transposed if out.size > _SMALL_OUTPUT_THRESHOLD else matrix.T, out)


def _block_slices(n_rows: int) -> list[slice]:
    """Split rows into full-size blocks, dividing the remainder evenly between two final blocks."""
    starts = range(0, n_rows - _BLOCK_ROWS, _BLOCK_ROWS)
    half = (n_rows - starts[-1]) // 2
    boundaries = [*starts, starts[-1] + half + -half % _VECTOR_ROWS, n_rows]
    return [slice(*bounds) for bounds in pairwise(boundaries)]


def _allocate_aligned(n_bytes: int) -> np.ndarray:
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    return buffer[-buffer.ctypes.data % _CACHE_LINE :]
