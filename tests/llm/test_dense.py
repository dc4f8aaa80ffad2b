"""Tests for workspace memory allocation and blocked matrix multiplication."""

import numpy as np
import pytest

from tillstream.llm.dense import Workspace, sum_outer_products, matmul_transposed


def test_allocated_arrays_are_aligned_and_preserved_when_workspace_grows():
    workspace = Workspace(100)
    arrays = [np.full(size, size, np.int16) for size in (3, 5, 70, 1, 900)]
    for values, copy in zip(arrays, [workspace.copy(values) for values in arrays]):
        assert copy.ctypes.data % 64 == 0 and np.array_equal(copy, values)


def test_context_manager_releases_only_arrays_allocated_in_its_scope():
    workspace, values = Workspace(1000), np.arange(10)
    retained = workspace.copy(values)
    with workspace:
        released = workspace.like(values)
    reused = workspace.like(values)
    assert np.shares_memory(reused, released) and not np.shares_memory(reused, retained)


@pytest.mark.parametrize("rows", [0, 1, 10, 11, 448, 449, 895, 896, 897, 1500])
def test_blocked_products_match_numpy_matmul(rows):
    rng = np.random.default_rng(rows)
    left, right = (
        rng.integers(-9, 9, (rows, width)).astype(float) for width in (120, 30)
    )
    outer_sum = np.full((120, 30), np.nan)
    product = np.full_like(left, np.nan)
    sum_outer_products(left, right, out=outer_sum)
    assert np.array_equal(outer_sum, left.T @ right)
    matmul_transposed(right, outer_sum, outer_sum.T.copy(), out=product)
    assert np.array_equal(product, right @ outer_sum.T)
