"""Raster operators on pixel tables ``(site_id, scene_id, x, y, <bands>)``.

Time and band are keys or columns, never positions in an array. Neighbourhood
operations (gap filling, terrain derivatives, smoothing, resampling) are
stencils: each pixel is exploded to the targets it feeds and the targets are
aggregated with ``groupBy``. Missing neighbours are therefore handled exactly,
which ``lag``/``lead`` over a sorted row would not do when a pixel row is
absent, and no window ever spans a whole image.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.functions.indices import HARMONISED_BANDS, RAW_BANDS, evi, harmonised_band, ndvi
from ecospark.session import deal_over_tasks

# Scene cloud-cover limits in percent, per sensor.
DEFAULT_CLOUD_LIMITS = {"LT05": 20.0, "LE07": 20.0, "LC08": 10.0}
SCRIPT_CLOUD_LIMITS = {"LT05": 25.0, "LE07": 25.0, "LC08": 5.0}


def cloud_limit(limits: dict[str, float], sensor: str | Column = "sensor") -> Column:
    m = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    return m[F.col(sensor) if isinstance(sensor, str) else sensor]


def filter_cloudy_scenes(scenes: DataFrame, limits: dict[str, float] | float) -> DataFrame:
    """Scenes with cloud cover strictly below their sensor's limit; NULL cover is 100."""
    limit = cloud_limit(limits) if isinstance(limits, dict) else F.lit(float(limits))
    return scenes.filter(F.coalesce(F.col("cloud_cover"), F.lit(100.0)) < limit)


def mask_cloudy_pixels(pixels: DataFrame, threshold: int = 20,
                       bands: Sequence[str] = RAW_BANDS) -> DataFrame:
    """Keep bands where the cloud score is at or below the threshold, NULL otherwise."""
    clear = F.col("cloud") <= threshold
    return pixels.withColumns({b: F.when(clear, F.col(b)) for b in bands})


def harmonise(pixels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Common band names (blue, green, red, nir, swir1, swir2) for every sensor."""
    return pixels.select(*keep, *[harmonised_band(b).alias(b) for b in HARMONISED_BANDS])


def with_indices(df: DataFrame, scale: float = 1.0) -> DataFrame:
    """Add NDVI and EVI computed from the harmonised bands of each row."""
    return df.withColumns({"ndvi": ndvi("nir", "red"), "evi": evi("nir", "red", "blue", scale)})


def fill_gaps(pixels: DataFrame, bands: Sequence[str], keys: Sequence[str] = ("scene_id",),
              radius: int = 2) -> DataFrame:
    """Fill NULL band values with the mean of the non-NULL values of the same
    image and band in the (2 radius + 1)^2 square around them, in one pass.
    Non-NULL values are unchanged; a value stays NULL without valid neighbours.

    Only pixels with a gap are exploded to their neighbourhood and joined back.
    """
    has_gap = F.lit(False)
    for b in bands:
        has_gap = has_gap | F.col(b).isNull()
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                     for i in range(-radius, radius + 1) for j in range(-radius, radius + 1)])
    holes = pixels.filter(has_gap).select(*keys, "x", "y").distinct()
    probes = holes.select(*keys, F.col("x").alias("_tx"), F.col("y").alias("_ty"),
                          F.explode(offs).alias("_o")).select(
        *keys, "_tx", "_ty", (F.col("_tx") + F.col("_o.i")).alias("x"),
        (F.col("_ty") + F.col("_o.j")).alias("y"))
    means = probes.join(pixels.select(*keys, "x", "y", *bands), [*keys, "x", "y"]).groupBy(
        *keys, F.col("_tx").alias("x"), F.col("_ty").alias("y")).agg(
        *[F.avg(b).alias(f"_f_{b}") for b in bands])
    out = pixels.join(means, [*keys, "x", "y"], "left")
    return out.select(*[c for c in pixels.columns if c not in bands],
                      *[F.coalesce(F.col(b).cast("double"), F.col(f"_f_{b}")).alias(b)
                        for b in bands])


def median_composite(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                     count_name: str = "n_scenes") -> DataFrame:
    """Exact per-key median of each value (NULLs skipped) and the rows behind it."""
    return df.groupBy(*keys).agg(*[F.median(v).alias(v) for v in values],
                                 F.count(F.lit(1)).alias(count_name))


def latest_valid(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Per key and value: the value of the row with the greatest ``order`` among
    rows where that value is not NULL (a mosaic, most recent on top)."""
    rank = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(*[
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), rank)).alias(v) for v in values])


# ----------------------------------------------------------------------------
# Stencils on the terrain grid


def _neighbour_values(cells: DataFrame, keys: Sequence[str], value: str,
                      offsets: dict[str, tuple[int, int]]) -> DataFrame:
    """For each cell, the value of each named neighbour (NULL when absent):
    every cell sends its value to the cells that see it at each offset."""
    arr = F.array(*[F.struct(F.lit(name).alias("role"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                    for name, (dx, dy) in offsets.items()])
    sent = cells.select(*keys, "x", "y", value, F.explode(arr).alias("_o")).select(
        *keys, (F.col("x") - F.col("_o.dx")).alias("x"), (F.col("y") - F.col("_o.dy")).alias("y"),
        F.col("_o.role").alias("_role"), F.col(value).alias("_v"))
    centre = [name for name, off in offsets.items() if off == (0, 0)][0]
    out = sent.groupBy(*keys, "x", "y").agg(
        F.max(F.col("_role") == centre).alias("_present"),
        *[F.max(F.when(F.col("_role") == name, F.col("_v"))).alias(name) for name in offsets])
    return out.filter("_present").drop("_present")


def terrain(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Slope and aspect in degrees from central differences of the 4 neighbours
    (spacing ``cell_size``; north is y - 1). Aspect runs clockwise from north
    toward the downslope direction and is NULL on flat ground; both are NULL
    unless all four neighbours are present."""
    offsets = {"_c": (0, 0), "_e": (1, 0), "_w": (-1, 0), "_n": (0, -1), "_s": (0, 1)}
    nb = _neighbour_values(cells, ["site_id"], "elevation", offsets)
    nb = nb.join(sites.select("site_id", "cell_size"), "site_id", "left")
    size = F.col("cell_size")
    dzdx = (F.col("_e") - F.col("_w")) / (2 * size)
    dzdy = (F.col("_n") - F.col("_s")) / (2 * size)
    slope = F.degrees(F.atan(F.hypot(dzdx, dzdy)))
    raw_aspect = F.degrees(F.atan2(-dzdx, -dzdy))
    aspect = F.when(slope > 0, F.when(raw_aspect < 0, raw_aspect + 360).otherwise(raw_aspect))
    return nb.select("site_id", F.col("x").cast("int"), F.col("y").cast("int"),
                     F.col("_c").alias("elevation"), slope.alias("slope"), aspect.alias("aspect"))


def hillshade(cells: DataFrame, sites: DataFrame, azimuth: float = 225.0,
              altitude: float = 45.0) -> DataFrame:
    """Shaded relief 0-255 with unit spacing: differences are central inside the
    site grid and one-sided at its edge; NULL when a needed neighbour is NULL."""
    offsets = {"_c": (0, 0), "_e": (1, 0), "_w": (-1, 0), "_n": (0, -1), "_s": (0, 1)}
    nb = _neighbour_values(cells, ["site_id"], "elevation", offsets)
    nb = nb.join(sites.select("site_id", "grid_width", "grid_height"), "site_id", "left")
    x, y, w, h = F.col("x"), F.col("y"), F.col("grid_width"), F.col("grid_height")
    gc = (F.when(w <= 1, F.lit(0.0)).when(x == 0, F.col("_e") - F.col("_c"))
          .when(x == w - 1, F.col("_c") - F.col("_w"))
          .otherwise((F.col("_e") - F.col("_w")) / 2))
    gr = (F.when(h <= 1, F.lit(0.0)).when(y == 0, F.col("_s") - F.col("_c"))
          .when(y == h - 1, F.col("_c") - F.col("_n"))
          .otherwise((F.col("_s") - F.col("_n")) / 2))
    s = F.lit(math.pi / 2) - F.atan(F.hypot(gr, gc))
    a = F.atan2(-gr, gc)
    z = math.radians(360 - azimuth)
    hh = math.radians(altitude)
    shade = 255 * (math.sin(hh) * F.sin(s) + math.cos(hh) * F.cos(s) * F.cos(z - math.pi / 2 - a) + 1) / 2
    return nb.select("site_id", F.col("x").cast("int"), F.col("y").cast("int"), shade.alias("shade"))


def _reflect(i: Column, n: Column) -> Column:
    """Index reflected about the grid edge (edge repeated): -1 -> 0, n -> n - 1."""
    period = 2 * n
    m = F.pmod(i, period)
    return F.when(m >= n, period - 1 - m).otherwise(m)


def gaussian_pass(cells: DataFrame, keys: Sequence[str], value: str, axis: str, size_col: str,
                  sigma: float = 2.0, radius: int = 8) -> DataFrame:
    """One separable Gaussian pass along ``axis`` with reflected edges
    (-1 -> 0, n -> n - 1).

    Cells of one grid line are ordered by index and each sees the cells within
    ``radius`` index steps through a range window; every reflected tap falls
    inside that frame, so no row is copied and missing cells simply leave the
    frame. The result is NULL when any tap is NULL or missing.
    """
    weights = [math.exp(-k * k / (2 * sigma * sigma)) for k in range(-radius, radius + 1)]
    total = sum(weights)
    other = "y" if axis == "x" else "x"
    n, t = F.col(size_col), F.col(axis)
    line = Window.partitionBy(*keys, other).orderBy(t).rangeBetween(-radius, radius)
    framed = deal_over_tasks(cells, *keys, other).select(*keys, axis, other, size_col, F.collect_list(
        F.struct(t.alias("i"), F.col(value).alias("v"))).over(line).alias("_near"))
    taps = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(wt / total).alias("w"))
                     for k, wt in zip(range(-radius, radius + 1), weights)])

    def tap_value(k: Column) -> Column:
        # The frame is in index order: without gaps, the source sits at a fixed
        # offset from the frame's first cell; otherwise it is searched for.
        src = _reflect(t + k, n)
        guess = F.try_element_at("_near", src - F.col("_near")[0]["i"] + 1)
        found = F.try_element_at(F.filter("_near", lambda e: e["i"] == src), F.lit(1))
        return F.when(guess["i"] == src, guess["v"]).otherwise(found["v"])

    smoothed = F.aggregate(taps, F.lit(0.0), lambda acc, tap: acc + tap["w"] * tap_value(tap["k"]))
    return framed.select(*keys, t.cast("int").alias(axis), F.col(other).cast("int"), size_col,
                         smoothed.alias(value))


def bilinear_rescale(cells: DataFrame, sites: DataFrame, factor: float) -> DataFrame:
    """Resample each site's grid by ``factor`` with bilinear weights.

    The output grid has round(n factor) cells per axis; target centre t maps to
    source coordinate (t + 0.5) / factor - 0.5, clamped to the grid, and takes
    the weighted mean of its 4 surrounding source cells (NULL if one is NULL).
    """
    dims = sites.select("site_id", "grid_width", "grid_height").withColumns({
        "_ow": F.greatest(F.lit(1), F.round(F.col("grid_width") * factor)).cast("int"),
        "_oh": F.greatest(F.lit(1), F.round(F.col("grid_height") * factor)).cast("int")})
    tgt = dims.select("site_id", "grid_width", "grid_height", "_oh",
                      F.explode(F.sequence(F.lit(0), F.col("_ow") - 1)).alias("tx"))
    tgt = tgt.select("site_id", "grid_width", "grid_height", "tx",
                     F.explode(F.sequence(F.lit(0), F.col("_oh") - 1)).alias("ty"))

    def src(t, n):
        return F.least(F.greatest((t + 0.5) / factor - 0.5, F.lit(0.0)), n - 1.0)
    sx, sy = src(F.col("tx"), F.col("grid_width")), src(F.col("ty"), F.col("grid_height"))
    tgt = tgt.select("site_id", "tx", "ty", "grid_width", "grid_height",
                     F.floor(sx).cast("int").alias("_x0"), F.floor(sy).cast("int").alias("_y0"),
                     (sx - F.floor(sx)).alias("_fx"), (sy - F.floor(sy)).alias("_fy"))
    corners = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])
    taps = tgt.select("*", F.explode(corners).alias("_c")).select(
        "site_id", "tx", "ty",
        F.least(F.col("_x0") + F.col("_c.i"), F.col("grid_width") - 1).alias("x"),
        F.least(F.col("_y0") + F.col("_c.j"), F.col("grid_height") - 1).alias("y"),
        (F.when(F.col("_c.i") == 1, F.col("_fx")).otherwise(1 - F.col("_fx"))
         * F.when(F.col("_c.j") == 1, F.col("_fy")).otherwise(1 - F.col("_fy"))).alias("_w"))
    joined = taps.join(cells.select("site_id", "x", "y", "elevation"), ["site_id", "x", "y"], "left")
    out = joined.groupBy("site_id", "tx", "ty").agg(
        F.sum(F.col("_w") * F.col("elevation")).alias("_s"),
        F.sum(F.when(F.col("elevation").isNull() & (F.col("_w") > 0), 1).otherwise(0)).alias("_miss"))
    return out.select("site_id", F.col("tx").cast("int").alias("x"), F.col("ty").cast("int").alias("y"),
                      F.when(F.col("_miss") == 0, F.col("_s")).alias("elevation"))
