"""Connected patches of grid cells, however far they reach.

Cells are joined within bounded tiles first. Only pairs of patches that touch
across a tile border become edges of a graph, whose components join the pieces.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecospark.operators.components import connected_components
from ecospark.session import cut_lineage, ship_by_value

ship_by_value(sys.modules[__name__])


def _label_tile(cells: pd.DataFrame) -> pd.DataFrame:
    """Cells of one tile with the first cell (by row, then column) of their patch there."""
    places = sorted(zip(cells.y.tolist(), cells.x.tolist()))
    first: dict[tuple[int, int], tuple[int, int]] = {}
    free = set(places)
    for start in places:
        if start not in free:
            continue
        free.discard(start)
        reached = [start]
        while reached:
            y, x = reached.pop()
            first[y, x] = start
            for beside in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                if beside in free:
                    free.discard(beside)
                    reached.append(beside)
    found = [first[place] for place in zip(cells.y.tolist(), cells.x.tolist())]
    return cells[["site_id", "x", "y"]].assign(patch_y=[y for y, _ in found], patch_x=[x for _, x in found])


def connected_patches(cells: DataFrame, tile: int = 64) -> DataFrame:
    """Each distinct cell (site_id, x, y) with first_y and first_x, the topmost cell
    of its patch, leftmost on a tie. Cells that share a side belong together."""
    spots = cells.select("site_id", F.col("x").cast("int"), F.col("y").cast("int")).distinct()
    tiles = spots.groupBy("site_id", F.floor(F.col("x") / tile), F.floor(F.col("y") / tile))
    pieces = cut_lineage(tiles.applyInPandas(_label_tile, "site_id long, x int, y int, patch_y int, patch_x int"))
    pieces = pieces.select("site_id", "x", "y", F.struct("site_id", "patch_y", "patch_x").alias("node"))

    def across(x: str, y: str) -> DataFrame:
        """Pieces on both sides of the borders that cut the axis ``x``."""
        before = pieces.where(F.pmod(x, F.lit(tile)) == tile - 1).select("site_id", (F.col(x) + 1).alias(x), y, F.col("node").alias("a"))
        after = pieces.where(F.pmod(x, F.lit(tile)) == 0).select("site_id", x, y, F.col("node").alias("b"))
        return before.join(after, ["site_id", x, y]).select("a", "b")

    roots = connected_components(across("x", "y").unionByName(across("y", "x")))
    root = F.coalesce("root", "node")
    return pieces.join(roots, "node", "left").select(
        "site_id", "x", "y", root["patch_y"].alias("first_y"), root["patch_x"].alias("first_x"))
