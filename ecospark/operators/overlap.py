"""Areas of overlapping polygons, each place counted for the first that covers it.

Every polygon is crossed by its own scan lines, so small ones are measured as
closely as large ones. On each line, what the polygon covers is compared with
what earlier polygons cover there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.functions.geodesy import AUTHALIC_RADIUS, sin_authalic_latitude
from ecospark.functions.geometry import geom_bounds, geom_edges
from ecospark.operators.coverage import lattice_spans
from ecospark.session import cut_lineage

#: Index cells are 2 ** level degrees wide, from about 0.001 degrees to the whole map.
LEVELS = (-10, 9)
#: Steps along a scan line, over the width of the polygon that it measures.
STEPS = 1 << 20


def _in_cells(boxes: DataFrame) -> DataFrame:
    """``boxes`` once for every index cell (cx, cy) of their ``level`` that they meet."""
    size = F.pow(F.lit(2.0), F.col("level"))
    cells = boxes
    for cell, low, high in (("cx", "min_x", "max_x"), ("cy", "min_y", "max_y")):
        cells = cells.withColumn(cell, F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size))))
    return cells


def overlapping_boxes(boxes: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids whose boxes overlap within a group, each pair once.

    ``boxes`` has id, group and min_x, min_y, max_x, max_y. A box lies in cells of
    about its own size; smaller ones look it up there, so a box over the whole map
    is never spread over small cells."""
    widest = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    low, high = LEVELS
    own = F.when(widest > 0, F.greatest(F.lit(low), F.ceil(F.log2(widest)))).otherwise(low).cast("int")
    boxes = boxes.withColumn("own", own)
    large = _in_cells(boxes.withColumn("level", F.col("own"))).alias("p")
    small = _in_cells(boxes.withColumn("level", F.explode(F.sequence("own", F.lit(high))))).alias("q")
    size = F.pow(F.lit(2.0), F.col("p.level"))

    def meets_here(low: str, high: str, cell: str) -> Column:
        """Do the boxes overlap on an axis, and does the overlap begin in this cell?"""
        start = F.greatest(f"p.{low}", f"q.{low}")
        return (start < F.least(f"p.{high}", f"q.{high}")) & (F.floor(start / size) == F.col(f"p.{cell}"))

    same = [F.col(f"p.{c}") == F.col(f"q.{c}") for c in ("group", "level", "cx", "cy")]
    once = (F.col("p.own") > F.col("q.own")) | (F.col("p.id") < F.col("q.id"))
    return large.join(small, same).where(
        once & meets_here("min_x", "max_x", "cx") & meets_here("min_y", "max_y", "cy")).select(
        F.col("p.id").alias("a"), F.col("q.id").alias("b"))


def _stretches(runs: DataFrame, keys: list[str], **kinds: Column) -> DataFrame:
    """Each line of ``keys`` cut wherever one of its ``runs`` (first, last) begins or
    ends, with the number of runs of each kind over every stretch."""
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("change")))
    steps = runs.select(*keys, *[k.alias(n) for n, k in kinds.items()], F.inline(ends)).groupBy(*keys, "at").agg(
        *[F.sum(F.col(n) * F.col("change")).alias(n) for n in kinds])
    line = Window.partitionBy(*keys).orderBy("at")
    return steps.select(*keys, F.col("at").alias("first"), F.lead("at").over(line).alias("last"),
                        *[F.sum(n).over(line).alias(n) for n in kinds])


def first_covered_areas(polygons: DataFrame, lines: int = 256, lines_per_task: int = 250_000) -> DataFrame:
    """Per polygon its area, and the part of it that no earlier one of its group covers.

    ``polygons`` has id (unique, ordered: smaller ids are earlier), group and
    geometry in longitude and latitude. A polygon covers what lies in one of its
    parts and not in a hole of that part. Returns id, gross_km2 and new_km2, true
    areas on the ellipsoid; polygons without an area have no row. ``lines`` scan
    lines cross each polygon. A task compares about ``lines_per_task`` of them,
    so more or more crowded polygons mean more tasks, not larger ones.
    """
    # Lines far outnumber polygons, so they carry a number instead of the id.
    polygons = cut_lineage(polygons.select(F.struct("id", F.monotonically_increasing_id().alias("n")).alias("id"), "group", "geometry"))
    boxes = polygons.select("id", "group", *[v.alias(k) for k, v in geom_bounds("geometry").items()]).where(
        "min_x < max_x AND min_y < max_y")
    pairs = overlapping_boxes(boxes)
    measured = cut_lineage(pairs.select(F.greatest("a", "b")["n"].alias("target"), F.least("a", "b")["n"].alias("id")).unionByName(
        boxes.select(F.col("id.n").alias("target"), F.col("id.n").alias("id"))))
    tasks = max(int(polygons.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-measured.count() * lines // lines_per_task))
    frames = boxes.select(F.col("id.n").alias("target"), "min_x", "min_y", (F.col("max_x") - F.col("min_x")).alias("width"),
                          (F.col("max_y") - F.col("min_y")).alias("height"))

    edges = polygons.select(F.col("id.n").alias("id"), F.explode(geom_edges("geometry")).alias("e")).select(
        "id", "e.part", "e.ring", "e.x1", "e.y1", "e.x2", "e.y2")
    placed = edges.join(measured.join(frames, "target"), "id").where(
        (F.greatest("y1", "y2") >= F.col("min_y")) & (F.least("y1", "y2") <= F.col("min_y") + F.col("height")))
    across = lambda x: (F.col(x) - F.col("min_x")) / F.col("width") * STEPS
    up = lambda y: (F.col(y) - F.col("min_y")) / F.col("height") * lines - 0.5
    placed = placed.select("target", "id", "part", "ring", across("x1").alias("x1"), up("y1").alias("y1"), across("x2").alias("x2"), up("y2").alias("y2"))

    def cut(x: str, y: str) -> tuple[Column, Column]:
        """An end of the edge, moved along it to just beyond the outermost scan lines."""
        level = F.greatest(F.lit(-0.75), F.least(F.lit(lines - 0.25), F.col(y)))
        moved = F.col("x1") + (level - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1"))
        return F.when(level == F.col(y), F.col(x)).otherwise(moved), level

    (x1, y1), (x2, y2) = cut("x1", "y1"), cut("x2", "y2")
    clipped = placed.where("y1 <> y2").select("target", "id", "part", "ring", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))
    # An edge may cross every line, so edges are dealt out before their crossings are made.
    runs = lattice_spans(clipped.repartition(tasks, "target", "id"), ["target", "id", "part", "ring"]).withColumns({
        "first": F.greatest("first", F.lit(0)), "last": F.least("last", F.lit(STEPS))}).where("first < last")

    # One shuffle brings the lines together for both walks.
    hole = (F.col("ring") > 0).cast("int")
    parts = _stretches(runs.repartition(tasks, "target", "row"), ["target", "row", "id", "part"], exterior=1 - hole, holes=hole)
    other = (F.col("id") != F.col("target")).cast("int")
    covered = _stretches(parts.where("exterior > 0 AND holes = 0"), ["target", "row"], mine=1 - other, earlier=other)
    length = F.col("last") - F.col("first")
    covered = covered.where("mine > 0").groupBy("target", "row").agg(
        F.sum(length).alias("gross"), F.sum(F.when(F.col("earlier") == 0, length).otherwise(0)).alias("new"))

    south = F.col("min_y") + F.col("row") * F.col("height") / lines
    band = sin_authalic_latitude(south + F.col("height") / lines) - sin_authalic_latitude(south)
    km2 = F.radians("width") / STEPS * band * (AUTHALIC_RADIUS / 1000) ** 2
    areas = covered.join(frames, "target").groupBy("target").agg(
        F.sum(F.col("gross") * km2).alias("gross_km2"), F.sum(F.col("new") * km2).alias("new_km2"))
    return areas.join(polygons.select(F.col("id.n").alias("target"), "id.id"), "target").select("id", "gross_km2", "new_km2")
