"""Connected patches of grid cells and the jobs that rest on them."""

from __future__ import annotations

import random

from ecospark.operators.patches import connected_patches
from ecospark.plans.imagery import declining_pixels


def _patches(cells: set) -> dict:
    """First cell (y, x) of the patch of every cell, by spreading from cell to cell."""
    first = {}
    for y, x in sorted((y, x) for x, y in cells):
        todo = [(x, y)]
        while todo:
            at = todo.pop()
            if at in cells and at not in first:
                first[at] = (y, x)
                todo += [(at[0] + dx, at[1] + dy) for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1))]
    return first


def test_patches_reach_over_many_tiles(spark):
    draw = random.Random(5)
    scattered = {(x, y) for x in range(24) for y in range(24) if draw.random() < 0.6}
    snake = {(x, y) for y in range(0, 20, 2) for x in range(20)} | {(19 if y % 4 == 1 else 0, y) for y in range(1, 19, 2)}
    sites = {1: scattered, 2: snake, 3: {(0, 0), (1, 1)}}
    rows = [(site, x, y) for site, cells in sites.items() for x, y in cells]
    found = connected_patches(spark.createDataFrame([*rows, rows[0]], "site_id long, x int, y int"), tile=4).collect()
    assert len(found) == len(rows)
    for site, cells in sites.items():
        assert {(r.x, r.y): (r.first_y, r.first_x) for r in found if r.site_id == site} == _patches(cells)


def test_no_cells_give_no_patches(spark):
    assert connected_patches(spark.createDataFrame([], "site_id long, x int, y int")).count() == 0


def test_only_sure_losses_decline(spark):
    series = {0: [0.9, 0.8, 0.7], 1: [0.9, 0.2, 0.8], 2: [0.5, 0.5, 0.5], 3: [0.9, 0.1], 4: [0.1, 0.2, 0.3],
              5: [0.9, None, 0.7, 0.62]}
    rows = [(1, 2000 + i, x, 0, v) for x, values in series.items() for i, v in enumerate(values)]
    got = declining_pixels(spark.createDataFrame(rows, "site_id long, year int, x int, y int, ndvi double")).collect()
    assert {r.x for r in got} == {0, 5}
    assert abs(next(r.slope for r in got if r.x == 0) + 0.1) < 1e-9
