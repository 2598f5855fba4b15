"""What polygons cover: cells of a grid, and free points without a common key.

Both rest on scan lines. Each line of an integer lattice gets its crossings with
the edges of a polygon; the lattice points between the first and the second
crossing, the third and the fourth, and so on are inside. A polygon thus costs
its edges and its lines, never a test for every cell.

For free points, the lattice points are the corners of index cells. A point lies
inside if its cell's corner does, unless an odd number of edges runs between the
two; cells that no edge enters are decided by their corner alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecospark.functions.geodesy import utm_forward, utm_inverse
from ecospark.functions.geometry import geom_edges, orientation

EDGE_ENDS = ("x1", "y1", "x2", "y2")


def _left_of(edge: dict[str, Column] | Column, px: Column, py: Column) -> Column:
    """Is a point on the left of a directed edge? A point on its line counts as
    shifted up, and by far less to the right, so every use gives the same side."""
    x1, y1, x2, y2 = (edge[c] for c in EDGE_ENDS)
    side = orientation(x1, y1, x2, y2, px, py)
    return (side > 0) | ((side == 0) & ((x2 > x1) | ((x2 == x1) & (y2 < y1))))


def lattice_spans(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Runs of lattice points inside a polygon, by the even-odd rule.

    ``edges`` holds the keys of each polygon and x1, y1, x2, y2 of its edges in
    lattice units. Returns the keys, row, and first (inside) and last (the first
    point outside again) column of each run.
    """
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    first, last = F.ceil(low), F.ceil(high) - 1
    crossed = edges.where(first <= last).withColumn("row", F.explode(F.sequence(first, last)))
    x1, y1, x2, y2 = (F.col(c) for c in EDGE_ENDS)
    guess = F.ceil(x1 + (F.col("row") - y1) * (x2 - x1) / (y2 - y1))
    upward = {c: F.when(y1 < y2, F.col(c)).otherwise(F.col(o)) for c, o in zip(EDGE_ENDS, ("x2", "y2", "x1", "y1"))}

    def is_right(column: Column) -> Column:
        return ~_left_of(upward, column, F.col("row"))

    # Division may be off by a hair; the side of the edge decides.
    column = (F.when(is_right(guess - 1), guess - 1).when(is_right(guess), guess).otherwise(guess + 1)).cast("long")
    lines = crossed.select(*keys, "row", column.alias("column")).groupBy(*keys, "row").agg(
        F.sort_array(F.collect_list("column")).alias("columns"))
    runs = F.transform(F.sequence(F.lit(0), F.size("columns") - 2, F.lit(2)), lambda i: F.struct(
        F.get("columns", i).alias("first"), F.get("columns", i + 1).alias("last")))
    return (lines.where(F.size("columns") > 1).select(*keys, "row", F.explode(runs).alias("run"))
            .select(*keys, "row", "run.first", "run.last").where("first < last"))


def short_pieces(edges: DataFrame, longest: float) -> DataFrame:
    """Edges cut into pieces of at most ``longest`` on either axis; neighbours
    keep exactly the same ends."""
    x1, y1, x2, y2 = (F.col(c) for c in EDGE_ENDS)
    n = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(x2 - x1), F.abs(y2 - y1)) / longest))
    cut = edges.withColumn("_n", n).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))

    def at(i: Column, start: Column, end: Column) -> Column:
        return F.when(i == F.col("_n"), end).otherwise(start + (end - start) * i / F.col("_n"))
    i = F.col("_i")
    return cut.withColumns({"x1": at(i - 1, x1, x2), "y1": at(i - 1, y1, y2), "x2": at(i, x1, x2), "y2": at(i, y1, y2)}
                           ).drop("_n", "_i")


def grid_windows(grids: DataFrame, margin: float = 0.1) -> DataFrame:
    """``grids`` with the box in longitude and latitude (west, south, east, north)
    that holds the whole grid and ``margin`` degrees around it."""
    rim = F.array(*(F.struct(F.lit(a).alias("across"), F.lit(d).alias("down"))
                    for a in (0.0, 0.5, 1.0) for d in (0.0, 0.5, 1.0) if (a, d) != (0.5, 0.5)))
    spots = grids.select("site_id", "utm_epsg", "grid_x0", "grid_y0", "grid_width", "grid_height", "cell_size",
                         F.explode(rim).alias("_r"))
    lon, lat = utm_inverse(F.col("grid_x0") + F.col("_r.across") * F.col("grid_width") * F.col("cell_size"),
                           F.col("grid_y0") - F.col("_r.down") * F.col("grid_height") * F.col("cell_size"), F.col("utm_epsg"))
    boxes = spots.select("site_id", lon.alias("lon"), lat.alias("lat")).groupBy("site_id").agg(
        (F.min("lon") - margin).alias("west"), (F.min("lat") - margin).alias("south"),
        (F.max("lon") + margin).alias("east"), (F.max("lat") + margin).alias("north"))
    return grids.join(boxes, "site_id")


def covered_cells(grids: DataFrame, polygons: DataFrame, poly_ids: Sequence[str], geom: str,
                  longest: float = 0.01) -> DataFrame:
    """Cells (x, y) of each site's grid whose centre lies in a polygon of the same
    ``site_id``, by the even-odd rule over all its rings.

    ``grids`` has the columns of site_grids. Edges are straight in longitude and
    latitude; cut into pieces of ``longest`` degrees, they stay within decimetres
    of that in the grid's own plane. What lies outside the grid is moved to its
    surroundings, where it can't change which side a cell is on.
    """
    site = grid_windows(grids).select("site_id", "utm_epsg", "grid_x0", "grid_y0", "cell_size", "grid_width",
                                      "grid_height", "west", "south", "east", "north")
    edges = polygons.select("site_id", *poly_ids, F.explode(geom_edges(geom)).alias("_e")).select(
        "site_id", *poly_ids, *[f"_e.{c}" for c in EDGE_ENDS])
    pieces = short_pieces(edges, longest).join(site, "site_id")

    def lattice(x: str, y: str) -> tuple[Column, Column]:
        lon = F.greatest("west", F.least("east", F.col(x)))
        lat = F.greatest("south", F.least("north", F.col(y)))
        e, n = utm_forward(lon, lat, F.col("utm_epsg"))
        return ((e - F.col("grid_x0")) / F.col("cell_size") - 0.5, (F.col("grid_y0") - n) / F.col("cell_size") - 0.5)
    (x1, y1), (x2, y2) = lattice("x1", "y1"), lattice("x2", "y2")
    placed = pieces.select("site_id", *poly_ids, x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))
    runs = lattice_spans(placed, ["site_id", *poly_ids]).join(site.select("site_id", "grid_width", "grid_height"), "site_id")
    runs = runs.where(F.col("row").between(0, F.col("grid_height") - 1)).withColumns({
        "first": F.greatest("first", F.lit(0)), "last": F.least("last", F.col("grid_width"))}).where("first < last")
    columns = F.sequence(F.col("first").cast("int"), F.col("last").cast("int") - 1)
    return runs.select("site_id", *poly_ids, F.explode(columns).alias("x"), F.col("row").cast("int").alias("y"))


def _aligned_blocks(first: Column, last: Column, levels: int) -> Column:
    """[first, last) as few blocks (level, block), each the ``block``-th run of
    2 ** level columns: two a level at most, however long the range."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        a, b = F.ceil(first / size), F.floor(last / size)
        odd_a, odd_b = F.pmod(a, F.lit(2)), F.pmod(b, F.lit(2))
        return F.array_compact(F.array(
            F.when((odd_a == 1) & (a < b), F.struct(level.alias("level"), a.alias("block"))),
            F.when((odd_b == 1) & (a + odd_a < b), F.struct(level.alias("level"), (b - 1).alias("block")))))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def _entered_cells(edges: DataFrame) -> DataFrame:
    """Each edge once for every cell (cx, cy) that it enters or touches."""
    x1, y1, x2, y2 = (F.col(c) for c in EDGE_ENDS)
    rows = edges.withColumn("cy", F.explode(F.sequence(F.floor(F.least(y1, y2)), F.floor(F.greatest(y1, y2)))))

    def x_at(line: Column) -> Column:
        """x where the edge meets a line, or its end if that comes first."""
        share = F.when(y1 == y2, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (line - y1) / (y2 - y1))))
        return x1 + share * (x2 - x1)

    a, b = x_at(F.col("cy")), F.when(y1 == y2, x2).otherwise(x_at(F.col("cy") + 1))
    hair = 1e-9  # a cell too many does no harm, a missing one would
    return rows.withColumn("cx", F.explode(F.sequence(F.floor(F.least(a, b) - hair), F.floor(F.greatest(a, b) + hair))))


def covering_polygons(points: DataFrame, polygons: DataFrame, point_ids: Sequence[str], poly_ids: Sequence[str],
                      x: str = "x", y: str = "y", geom: str = "geom", cells_per_unit: int = 64) -> DataFrame:
    """Every pair of a point and a polygon part that covers it.

    A part covers what lies in its exterior and not inside one of its holes;
    points on an edge count as covered. Returns ``point_ids`` and ``poly_ids``,
    once for each covering part. ``cells_per_unit``, a power of two so that scaling
    is exact, sets the size of the index cells; points and polygons only meet
    within a cell, so neither needs a common key. Widely covering polygons are
    joined by blocks of cells and are never copied to every cell.
    """
    part = [*poly_ids, "part"]
    ring = [*part, "ring"]
    edges = polygons.select(*poly_ids, F.explode(geom_edges(geom)).alias("_e")).select(
        *poly_ids, "_e.part", "_e.ring", *[(F.col(f"_e.{c}") * cells_per_unit).alias(c) for c in EDGE_ENDS])
    placed = points.select(*point_ids, (F.col(x) * cells_per_unit).alias("px"), (F.col(y) * cells_per_unit).alias("py"))
    placed = placed.withColumns({"cx": F.floor("px"), "cy": F.floor("py")})
    occupied = placed.select("cx", "cy").distinct()

    levels = (360 * cells_per_unit).bit_length()
    blocks = lattice_spans(edges, ring).select(
        *ring, F.col("row").alias("cy"), F.explode(_aligned_blocks(F.col("first"), F.col("last"), levels)).alias("_b")
    ).select(*ring, "cy", "_b.level", "_b.block")
    in_blocks = occupied.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).withColumn(
        "block", F.floor(F.col("cx") / F.pow(F.lit(2.0), "level")))
    corners = in_blocks.join(blocks, ["cy", "level", "block"]).select(
        "cx", "cy", *ring, F.lit(1).alias("corner"), F.lit(None).cast("struct<x1:double,y1:double,x2:double,y2:double>").alias("edge"))
    borders = _entered_cells(edges).join(occupied, ["cx", "cy"], "left_semi").select(
        "cx", "cy", *ring, F.lit(0).alias("corner"), F.struct(*EDGE_ENDS).alias("edge"))
    # One row for each cell and part: is the corner inside each ring, and which edges pass.
    cells = corners.unionByName(borders).groupBy("cx", "cy", *ring).agg(
        F.max("corner").alias("corner"), F.collect_list("edge").alias("edges")).groupBy("cx", "cy", *part).agg(
        F.collect_list(F.struct("ring", "corner", "edges")).alias("rings"))

    px, py, cx, cy = (F.col(c) for c in ("px", "py", "cx", "cy"))

    def on_edge(e: Column) -> Column:
        return ((orientation(e["x1"], e["y1"], e["x2"], e["y2"], px, py) == 0)
                & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))

    def between(e: Column) -> Column:
        """Does the edge part the corner from the point? The way goes up the side
        of the cell and then across."""
        turn = _left_of(e, cx, py)
        up = ((e["x1"] > cx) != (e["x2"] > cx)) & (_left_of(e, cx, cy) != turn)
        across = ((e["y1"] > py) != (e["y2"] > py)) & (turn != _left_of(e, px, py))
        return up != across

    def inside(r: Column) -> Column:
        return (r["corner"] + F.size(F.filter(r["edges"], between))) % 2 == 1

    covered = F.exists("rings", lambda r: F.exists(r["edges"], on_edge)) | (
        F.exists("rings", lambda r: (r["ring"] == 0) & inside(r)) & ~F.exists("rings", lambda r: (r["ring"] > 0) & inside(r)))
    return placed.join(cells, ["cx", "cy"]).where(covered).select(*point_ids, *poly_ids)
