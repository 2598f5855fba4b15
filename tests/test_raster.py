"""Grid stencils against NumPy on small hand-made grids."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ecospark.operators import raster as ras


def reflected_smooth(line: np.ndarray, sigma: float, radius: int) -> np.ndarray:
    w = np.array([math.exp(-k * k / (2 * sigma * sigma)) for k in range(-radius, radius + 1)])
    w /= w.sum()
    padded = np.pad(line, radius, mode="symmetric")
    return np.array([np.dot(w, padded[i:i + 2 * radius + 1]) for i in range(len(line))])


def test_gaussian_pass_matches_numpy(spark):
    rng = np.random.default_rng(21)
    width, rows = 11, 3
    grid = rng.normal(100, 10, size=(rows, width))
    cells = [(1, x, y, float(grid[y, x]), width) for y in range(rows) for x in range(width)]
    cells = [c for c in cells if (c[1], c[2]) != (9, 1)]             # a missing cell
    cells = [c if (c[1], c[2]) != (0, 2) else (1, 0, 2, None, width) for c in cells]  # a NULL
    df = spark.createDataFrame(cells, "site_id long, x int, y int, v double, n int")
    got = {(r.x, r.y): r.v for r in ras.gaussian_pass(df, ["site_id"], "v", "x", "n", 1.5, 4).collect()}
    exp = reflected_smooth(grid[0], 1.5, 4)
    for x in range(width):
        assert got[(x, 0)] == pytest.approx(exp[x], rel=1e-12)
    # Targets whose taps reach the missing or the NULL cell are NULL; the others are not.
    for x in range(width):
        reaches_gap = any(min(max(x + k, -1 - (x + k)), 2 * width - 1 - (x + k)) == 9
                          for k in range(-4, 5))
        if (x, 1) in got:
            assert (got[(x, 1)] is None) == reaches_gap
    assert (9, 1) not in got
    assert all(got[(x, 2)] is None for x in range(0, 4))
    assert got[(10, 2)] == pytest.approx(reflected_smooth(grid[2], 1.5, 4)[10], rel=1e-12)
