"""Protected-area jobs: release selection, attribute filters, regional
totals, geometry measures, reprojection, release-stable sampling of areas and
grid points inside them."""

from __future__ import annotations

import datetime
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType
from pyspark.sql.window import Window

from ecospark.functions.columns import seeded_uniform, utc
from ecospark.functions.geodesy import (geodesic_distance_m, meridian_degree_m,
                                        parallel_degree_m, utm_forward, web_mercator)
from ecospark.functions.geometry import (all_vertices, box_geometry, geom_area, geom_bounds, geom_centroid,
                                         geom_geo_area, part_area, project_geometry, ring_area)
from ecospark.operators import coverage, overlap, raster, spatial
from ecospark.session import cut_lineage, ship_by_value
from ecospark.sources.features import point_geometry, scan_features, write_features
from ecospark.sources.tables import Tables

# The simplification UDF runs in executor Python processes; ship it by value.
ship_by_value(sys.modules[__name__])

KM2_TO_ACRES = 247.105
# English month abbreviations of release tokens such as 'Mar2021', in calendar order.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
STRICT_CATEGORIES = ("Ia", "Ib", "II")
ATTRIBUTES = ("wdpaid", "wdpa_pid", "name", "marine", "iucn_cat", "parent_iso", "sub_loc",
              "rep_area", "status_yr", "release")


def release_date(release: str = "release") -> F.Column:
    """First day of the month of a 'MonYYYY' release token (month case-insensitive)."""
    token = F.trim(F.col(release))
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
                            for x in (F.lit(m), F.lit(i))])
    month = months[F.lower(F.substring(token, 1, 3))]
    year = F.substring(token, 4, 4).try_cast("int")
    return F.make_date(year, month, F.lit(1))


def newest_release(areas: DataFrame) -> DataFrame:
    """Rows of the newest release, with ``release_date``."""
    dated = areas.withColumn("release_date", release_date())
    newest = dated.agg(F.max("release_date").alias("release_date"))
    return dated.join(F.broadcast(newest), "release_date")


def _latest(t: Tables) -> DataFrame:
    return newest_release(t.protected_areas)


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every protected-area row of the newest 'MonYYYY' release, without geometry."""
    return _latest(Tables(spark, data_dir)).select(*ATTRIBUTES, "release_date")


def _strict(t: Tables, min_area: float = 0.0) -> DataFrame:
    return _latest(t).filter((F.col("marine") == "0") & F.col("iucn_cat").isin(*STRICT_CATEGORIES)
                             & (F.col("rep_area") >= min_area))


def filter_features(spark: SparkSession, data_dir: str, min_area: float = 0.0) -> DataFrame:
    """Terrestrial areas of category Ia, Ib or II with reported area >= min_area."""
    return _strict(Tables(spark, data_dir), min_area).select(
        "wdpaid", "wdpa_pid", "name", "iucn_cat", "parent_iso", "rep_area")


def region_of(sub_loc: str = "sub_loc") -> F.Column:
    s = F.col(sub_loc)
    return F.when(s == "US-AK", "alaska").when(s == "US-HI", "hawaii").otherwise("contiguous")


def _classified(t: Tables, country: str = "USA") -> DataFrame:
    rows = _latest(t).filter(F.col("parent_iso") == country)
    rows = rows.filter((F.col("sub_loc") != "Not Reported") & ~F.col("sub_loc").contains("US-N/A"))
    return rows.withColumn("region", region_of())


def classify_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygons of the newest release of the USA as Alaska, Hawaii or contiguous."""
    return _classified(Tables(spark, data_dir)).select("wdpa_pid", "wdpaid", "sub_loc", "region")


def _area_totals(t: Tables) -> DataFrame:
    per = _strict(t).groupBy("wdpaid").agg(F.count(F.lit(1)).alias("n_polygons"),
                                           F.sum("rep_area").alias("area_km2"))
    # The grand total is a scalar subquery: one value, no join.
    total = per.agg(F.sum("area_km2")).scalar()
    return per.select(
        "wdpaid", "n_polygons", "area_km2", (F.col("area_km2") * KM2_TO_ACRES).alias("area_acres"),
        F.when(total != 0, F.col("area_km2") / total).alias("share"))


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected area: polygons, total reported area and share of all selected area."""
    return _area_totals(Tables(spark, data_dir))


def protected_area_mapping_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               country: str = "USA") -> DataFrame:
    """Terrestrial protected areas of one country by region and in total: feature
    count, distinct areas, km2 and acres. With ``out_dir`` each region's features
    are written there as line-delimited GeoJSON, replacing the target."""
    rows = _classified(Tables(spark, data_dir), country).filter(F.col("marine") == "0")
    if out_dir:
        write_features(rows, out_dir, "geometry", ["wdpaid", "wdpa_pid", "name", "rep_area"],
                       partition_by=["region"])
    aggs = [F.count(F.lit(1)).alias("n_features"), F.count_distinct("wdpaid").alias("n_areas"),
            F.coalesce(F.sum("rep_area"), F.lit(0.0)).alias("area_km2")]
    # A global aggregate always yields one row, so the total exists even when
    # no feature qualifies (a rollup would then return nothing).
    total = rows.agg(*aggs).select(F.lit(None).cast("string").alias("region"), "*")
    out = rows.groupBy("region").agg(*aggs).unionByName(total)
    return out.select("region", "n_features", "n_areas", "area_km2",
                      (F.col("area_km2") * KM2_TO_ACRES).alias("area_acres"))


def stable_sample(t: Tables, n: int = 10, seed: int = 123) -> DataFrame:
    """Sequential Poisson sample of n areas: largest share / u, with
    u = (first 8 hex digits of md5('<seed>:<wdpaid>') + 0.5) / 2^32, so an area's
    draw is the same in every release."""
    tot = _area_totals(t)
    u = seeded_uniform(F.concat(F.lit(f"{seed}:"), F.col("wdpaid").cast("string")))
    scored = tot.select("wdpaid", "share", u.alias("u")).withColumn(
        "selector", F.col("share") / F.col("u"))
    top = scored.orderBy(F.col("selector").desc_nulls_last(), "wdpaid").limit(n)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("selector").desc_nulls_last(), "wdpaid")).cast("int"))


def stable_weighted_sample(spark: SparkSession, data_dir: str, n: int = 10,
                           seed: int = 123) -> DataFrame:
    """n areas drawn with probability growing with area, stable across releases."""
    return stable_sample(Tables(spark, data_dir), n, seed).select(
        "wdpaid", "share", "u", "selector", "rank")


def weighted_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    """Weighted draw without replacement (Efraimidis-Spirakis keys ln(u) / share)."""
    tot = _area_totals(Tables(spark, data_dir)).filter(F.col("share") > 0)
    u = seeded_uniform(F.concat(F.lit(f"{seed}:"), F.col("wdpaid").cast("string")))
    keyed = tot.select("wdpaid", "share", (F.ln(u) / F.col("share")).alias("key_value"))
    top = keyed.orderBy(F.col("key_value").desc(), "wdpaid").limit(n)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("key_value").desc(), "wdpaid")).cast("int")).select(
        "wdpaid", "share", "key_value", "rank")


def _selected(t: Tables) -> DataFrame:
    ids = stable_sample(t).select("wdpaid")
    return _latest(t).join(ids, "wdpaid", "left_semi")


def selected_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polygon, in the newest release, of the sampled areas."""
    return _selected(Tables(spark, data_dir)).select("wdpaid", "wdpa_pid", "name", "rep_area")


def compare_releases(spark: SparkSession, data_dir: str,
                     releases: Sequence[str] = ("Jan2019", "Jun2020", "Mar2021", "Nov2021")
                     ) -> DataFrame:
    """Per area and polygon, the reported area in each release side by side."""
    rows = Tables(spark, data_dir).protected_areas.withColumn("_d", release_date())
    cols = []
    for r in releases:
        target = _token_date(r)
        cols.append(F.max(F.when(F.col("_d") == F.lit(target), F.col("rep_area")))
                    .alias(f"area_{r.lower()}"))
    return rows.groupBy("wdpaid", "wdpa_pid").agg(
        *cols, F.count_distinct("_d").alias("n_releases"))


def _token_date(token: str) -> datetime.date:
    """Date of a 'MonYYYY' release token given as text."""
    month = MONTH_ABBREVIATIONS.index(token.strip()[:3].lower()) + 1
    return datetime.date(int(token.strip()[3:7]), month, 1)


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each polygon of the newest release and of its area."""
    rows = _latest(Tables(spark, data_dir))
    b = geom_bounds("geometry")
    per = rows.select("wdpa_pid", "wdpaid", *[v.alias(k) for k, v in b.items()])
    area = per.groupBy("wdpaid").agg(
        F.min("min_x").alias("area_min_x"), F.min("min_y").alias("area_min_y"),
        F.max("max_x").alias("area_max_x"), F.max("max_y").alias("area_max_y"))
    return per.join(area, "wdpaid").select(
        "wdpa_pid", "wdpaid", "min_x", "min_y", "max_x", "max_y",
        "area_min_x", "area_min_y", "area_max_x", "area_max_y")


def feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area in squared degrees and ellipsoidal area in m2, holes subtracted."""
    rows = _latest(Tables(spark, data_dir))
    return rows.select("wdpa_pid", geom_area("geometry").alias("planar_area"),
                       geom_geo_area("geometry").alias("geo_area_m2"))


def feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted planar centroid of each polygon and the layer's mean centroid."""
    rows = _latest(Tables(spark, data_dir))
    cx, cy = geom_centroid("geometry")
    per = rows.select("wdpa_pid", cx.alias("cx"), cy.alias("cy"))
    return per.select("wdpa_pid", "cx", "cy", per.agg(F.avg("cx")).scalar().alias("layer_cx"),
                      per.agg(F.avg("cy")).scalar().alias("layer_cy"))


def largest_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the part with the largest exterior-ring area, as vertex lists."""
    rows = _latest(Tables(spark, data_dir))
    parts = rows.select("wdpaid", "wdpa_pid", F.posexplode(F.col("geometry")["parts"])
                        .alias("part_index", "_part"))
    parts = parts.select("wdpaid", "wdpa_pid", F.col("part_index").cast("int"),
                         ring_area(F.col("_part")[0]).alias("ring_area"),
                         F.col("_part")[0].alias("_ring"))
    best = parts.groupBy("wdpaid").agg(F.min_by(
        F.struct("wdpa_pid", "part_index", "ring_area", "_ring"),
        F.struct(-F.col("ring_area"), F.col("wdpa_pid"), F.col("part_index"))).alias("_b"))
    return best.select("wdpaid", "_b.wdpa_pid", "_b.part_index", "_b.ring_area",
                       F.transform("_b._ring", lambda p: p["x"]).alias("xs"),
                       F.transform("_b._ring", lambda p: p["y"]).alias("ys"))


def feature_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exterior-ring x and y lists of each feature; a NULL follows each part of a
    MultiPolygon."""
    rows = _latest(Tables(spark, data_dir))
    g = F.col("geometry")
    multi = g["kind"] == "MultiPolygon"
    null = F.array(F.lit(None).cast("double"))

    def coords(axis):
        per_part = F.transform(g["parts"], lambda part: F.concat(
            F.transform(part[0], lambda p: p[axis]),
            F.when(multi, null).otherwise(F.array().cast("array<double>"))))
        return F.flatten(per_part)
    return rows.select("wdpa_pid", coords("x").alias("xs"), coords("y").alias("ys"))


def cull_small_parts(spark: SparkSession, data_dir: str, minimum_size: float = 1e-4) -> DataFrame:
    """MultiPolygon parts below the planar area limit dropped; a lone survivor
    becomes a Polygon, no survivor a NULL geometry; Polygons pass unchanged."""
    rows = _latest(Tables(spark, data_dir))
    g = F.col("geometry")
    kept = F.when(g["kind"] == "Polygon", g["parts"]).otherwise(
        F.filter(g["parts"], lambda part: part_area(part) >= minimum_size))
    out = rows.select("wdpa_pid", g["kind"].alias("_kind"), kept.alias("_parts"))
    n = F.size("_parts")
    kind = (F.when(F.col("_kind") == "Polygon", F.lit("Polygon")).when(n == 0, F.lit(None))
            .when(n == 1, F.lit("Polygon")).otherwise(F.col("_kind")))
    return out.select("wdpa_pid", kind.alias("kind"), n.cast("int").alias("n_parts"),
                      F.aggregate("_parts", F.lit(0.0), lambda acc, p: acc + part_area(p))
                      .alias("kept_area"))


def reproject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary vertex of each site in its UTM zone (metres)."""
    sites = Tables(spark, data_dir).study_sites
    v = sites.select("site_id", "utm_epsg", F.posexplode(F.col("boundary")["parts"]).alias("part", "_p"))
    v = v.select("site_id", "utm_epsg", "part", F.posexplode("_p").alias("ring", "_r"))
    v = v.select("site_id", "utm_epsg", "part", "ring", F.posexplode("_r").alias("vertex", "_v"))
    e, n = utm_forward(F.col("_v.x"), F.col("_v.y"), F.col("utm_epsg"))
    return v.select("site_id", F.col("part").cast("int"), F.col("ring").cast("int"),
                    F.col("vertex").cast("int"), F.col("_v.x").alias("lon"),
                    F.col("_v.y").alias("lat"), e.alias("easting"), n.alias("northing"))


def box_edge_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic length in metres of the four edges of each site's bounding box."""
    sites = Tables(spark, data_dir).study_sites
    b = geom_bounds("boundary")
    bx = sites.select("site_id", *[v.alias(k) for k, v in b.items()])
    d = geodesic_distance_m
    out = bx.select(
        "site_id",
        d("min_x", "min_y", "max_x", "min_y").alias("south_m"),
        d("min_x", "max_y", "max_x", "max_y").alias("north_m"),
        d("min_x", "min_y", "min_x", "max_y").alias("west_m"),
        d("max_x", "min_y", "max_x", "max_y").alias("east_m"))
    return out.withColumn("longest_m", F.greatest("south_m", "north_m", "west_m", "east_m"))


def box_buffers(spark: SparkSession, data_dir: str, r: float = 30.0) -> DataFrame:
    """A square of half-side r metres around each plot, in degrees."""
    plots = Tables(spark, data_dir).sample_plots
    dlat = F.lit(r) / meridian_degree_m("latitude")
    dlon = F.lit(r) / parallel_degree_m("latitude")
    return plots.select("plot_key", (F.col("longitude") - dlon).alias("min_lon"),
                        (F.col("latitude") - dlat).alias("min_lat"),
                        (F.col("longitude") + dlon).alias("max_lon"),
                        (F.col("latitude") + dlat).alias("max_lat"))


def download_regions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, margin: float = 1000.0,
                         cloud_limit: float = 20.0, years: tuple[int, int] = (1986, 2020)) -> DataFrame:
    """Per site: the square that covers its boundary with ``margin`` metres to spare,
    and how many clear scenes of ``years`` a download for it would fetch. With
    ``out_dir`` the squares are written there as GeoJSON."""
    t = Tables(spark, data_dir)
    box = t.study_sites.select("site_id", *[v.alias(k) for k, v in geom_bounds("boundary").items()])
    half = (F.ceil("longest_m") + margin) / 2
    square = box_edge_lengths(spark, data_dir).join(box, "site_id").select(
        "site_id", half.alias("half_side"), ((F.col("min_x") + F.col("max_x")) / 2).alias("_lon"),
        ((F.col("min_y") + F.col("max_y")) / 2).alias("_lat"))
    dlon, dlat = F.col("half_side") / parallel_degree_m("_lat"), F.col("half_side") / meridian_degree_m("_lat")
    regions = cut_lineage(square.select(
        "site_id", "half_side", (F.col("_lon") - dlon).alias("min_lon"), (F.col("_lat") - dlat).alias("min_lat"),
        (F.col("_lon") + dlon).alias("max_lon"), (F.col("_lat") + dlat).alias("max_lat"))
        .withColumn("region", box_geometry("min_lon", "min_lat", "max_lon", "max_lat")))
    if out_dir:
        write_features(regions, out_dir, "region", ["site_id", "half_side"])
    clear = raster.filter_cloudy_scenes(t.scenes, cloud_limit).where(F.year(utc("acquired_at")).between(*years))
    counts = spatial.polygons_meet(clear, regions, ["site_id"], ["scene_id"], "footprint", "region").groupBy(
        "site_id").agg(F.count(F.lit(1)).alias("n_scenes"))
    return regions.drop("region").join(counts, "site_id", "left").fillna(0, ["n_scenes"])


@pandas_udf(ArrayType(BooleanType()))
def _douglas_peucker_mask(xs: pd.Series, ys: pd.Series, tol: pd.Series) -> pd.Series:
    """Kept-vertex mask of the Douglas-Peucker simplification of each closed ring."""
    out = []
    for x, y, t in zip(xs, ys, tol):
        x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
        k = len(x)
        keep = np.zeros(k, dtype=bool)
        if k <= 4:
            out.append(np.ones(k, dtype=bool))
            continue
        keep[0] = keep[-1] = True
        far = int(np.argmax(np.hypot(x - x[0], y - y[0])))
        keep[far] = True
        stack = [(0, far), (far, k - 1)]
        while stack:
            i, j = stack.pop()
            if j <= i + 1:
                continue
            dx, dy = x[j] - x[i], y[j] - y[i]
            seg = np.hypot(dx, dy)
            px, py = x[i + 1:j] - x[i], y[i + 1:j] - y[i]
            dist = np.abs(dx * py - dy * px) / seg if seg > 0 else np.hypot(px, py)
            m = int(np.argmax(dist))
            if dist[m] > t:
                keep[i + 1 + m] = True
                stack += [(i, i + 1 + m), (i + 1 + m, j)]
        if keep.sum() < 4:
            keep[:] = True
        out.append(keep)
    return pd.Series(out)


def simplify_features(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Douglas-Peucker simplification of every ring of the newest release's
    polygons; rings stay closed with at least 4 points (a ring that would
    collapse is kept as it is). One row per polygon, part and ring."""
    rows = _latest(Tables(spark, data_dir))
    rings = rows.select("wdpaid", "wdpa_pid", F.posexplode(F.col("geometry")["parts"])
                        .alias("part", "_p"))
    rings = rings.select("wdpaid", "wdpa_pid", "part", F.posexplode("_p").alias("ring", "_r"))
    xs = F.transform("_r", lambda p: p["x"])
    ys = F.transform("_r", lambda p: p["y"])
    masked = rings.select("wdpaid", "wdpa_pid", "part", "ring", "_r",
                          _douglas_peucker_mask(xs, ys, F.lit(tolerance)).alias("_m"))
    kept = F.filter(F.arrays_zip("_r", "_m"), lambda z: z["_m"])
    return masked.select("wdpaid", "wdpa_pid", F.col("part").cast("int"), F.col("ring").cast("int"),
                         F.size("_r").alias("n_before"),
                         F.transform(kept, lambda z: z["_r"]).alias("vertices")).withColumn(
        "n_after", F.size("vertices"))


def _area_boxes(t: Tables) -> DataFrame:
    b = geom_bounds("geometry")
    per = _selected(t).select("wdpaid", *[v.alias(k) for k, v in b.items()])
    return per.groupBy("wdpaid").agg(F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
                                     F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"))


def _grid_centres(t: Tables, cell_m: float = 1000.0) -> DataFrame:
    boxes = _area_boxes(t)
    boxes = boxes.select("*",
                         geodesic_distance_m("min_x", "min_y", "max_x", "min_y").alias("_w"),
                         geodesic_distance_m("min_x", "min_y", "min_x", "max_y").alias("_h"))
    boxes = boxes.select("*", F.greatest(F.lit(1), F.ceil(F.col("_w") / cell_m)).cast("int").alias("_nx"),
                         F.greatest(F.lit(1), F.ceil(F.col("_h") / cell_m)).cast("int").alias("_ny"))
    cols = boxes.select("wdpaid", "min_x", "min_y", "max_x", "max_y", "_nx", "_ny",
                        F.explode(F.sequence(F.lit(0), F.col("_nx") - 1)).alias("i"))
    # Spread large areas over tasks before the second explode.
    cols = cols.repartition("wdpaid", "i")
    cells = cols.select("*", F.explode(F.sequence(F.lit(0), F.col("_ny") - 1)).alias("j"))
    return cells.select(
        "wdpaid", F.col("i").cast("int"), F.col("j").cast("int"),
        (F.col("min_x") + (F.col("i") + 0.5) * (F.col("max_x") - F.col("min_x")) / F.col("_nx"))
        .alias("lon"),
        (F.col("min_y") + (F.col("j") + 0.5) * (F.col("max_y") - F.col("min_y")) / F.col("_ny"))
        .alias("lat"))


def grid_centers(spark: SparkSession, data_dir: str, cell_m: float = 1000.0) -> DataFrame:
    """Centres of about 1 km cells over the box of each sampled area."""
    return _grid_centres(Tables(spark, data_dir), cell_m)


def _grid_sample(t: Tables, n: int = 100, seed: int = 123) -> DataFrame:
    centres = _grid_centres(t)
    polys = _selected(t).select("wdpaid", "wdpa_pid", "geometry")
    located = spatial.locate_points(centres, polys, ["wdpaid"], ["i", "j"], ["wdpa_pid"],
                                    "lon", "lat", "geometry")
    inside = located.filter(F.col("inside") | F.col("on_boundary")).select(
        "wdpaid", "i", "j").distinct()
    pts = centres.join(inside, ["wdpaid", "i", "j"], "left_semi")
    u = seeded_uniform(F.concat_ws(":", F.lit(str(seed)), F.col("wdpaid").cast("string"),
                                   F.col("i").cast("string"), F.col("j").cast("string")))
    w = Window.partitionBy("wdpaid").orderBy(u, "i", "j")
    ranked = pts.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= n)
    return ranked.select("wdpaid", F.col("n").cast("int"),
                         F.concat_ws("_", F.col("wdpaid").cast("string"), F.col("n").cast("string"))
                         .alias("loc_id"), "lon", "lat")


def grid_sample(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                n: int = 100) -> DataFrame:
    """Per sampled area, up to n grid centres inside its polygons, in seeded
    random order, numbered '<area>_<n>'. With ``out_dir``: one CSV per area
    (Longitude, Latitude, loc_id) and the area boxes as GeoJSON."""
    t = Tables(spark, data_dir)
    pts = _grid_sample(t, n)
    if out_dir:
        write_area_sample(t, pts, out_dir)
    return pts


def write_area_sample(t: Tables, pts: DataFrame, out_dir: str) -> None:
    (pts.select("wdpaid", F.col("lon").alias("Longitude"), F.col("lat").alias("Latitude"),
                "loc_id").repartition("wdpaid")
     .write.mode("overwrite").partitionBy("wdpaid").option("header", True)
     .csv(f"{out_dir}/points"))
    boxes = _area_boxes(t).select("wdpaid", box_geometry("min_x", "min_y", "max_x", "max_y").alias("box"))
    write_features(boxes, f"{out_dir}/boxes", "box", ["wdpaid"])


def area_sampling_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Draw areas by the release-stable weighted sample, then up to 100 grid
    points inside each, and (with ``out_dir``) write them per area."""
    return grid_sample(spark, data_dir, out_dir)


def points_in_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each plot lies inside its site's boundary, or on it."""
    t = Tables(spark, data_dir)
    plots = t.sample_plots.select("plot_key", "site_id", "longitude", "latitude")
    located = spatial.locate_points(plots, t.study_sites, ["site_id"], ["plot_key"], [],
                                    "longitude", "latitude", "boundary")
    return plots.join(located, ["site_id", "plot_key"], "left").select(
        "plot_key", "site_id", F.coalesce("inside", F.lit(False)).alias("inside"),
        F.coalesce("on_boundary", F.lit(False)).alias("on_boundary"))


def check_spacing(spark: SparkSession, data_dir: str, min_distance: float = 1000.0) -> DataFrame:
    """Distance from each plot to the nearest other plot of its site in the
    site's UTM zone, and whether it exceeds ``min_distance``."""
    t = Tables(spark, data_dir)
    plots = t.sample_plots.select("plot_key", "site_id", "longitude", "latitude").join(
        t.study_sites.select("site_id", "utm_epsg"), "site_id", "left")
    e, n = utm_forward("longitude", "latitude", F.col("utm_epsg"))
    proj = plots.select("site_id", "plot_key", e.alias("_east"), n.alias("_north"))
    near = spatial.nearest_distance(proj, ["site_id"], "plot_key", "_east", "_north",
                                    start_cell=min_distance / 8)
    return near.select("plot_key", "site_id", F.col("nearest").alias("nearest_m"),
                       (F.col("nearest").isNull() | (F.col("nearest") > min_distance)).alias("spaced"))


def _areas_near_grids(areas: DataFrame, grids: DataFrame, tile: float = 1.0) -> DataFrame:
    """Pairs (site_id, wdpa_pid) of a site grid and a polygon whose boxes meet,
    found through shared tiles of ``tile`` degrees; only ids and boxes travel."""
    def tiles(df: DataFrame, west: str, south: str, east: str, north: str) -> DataFrame:
        across = F.sequence(*[F.floor(F.col(c) / tile) for c in (west, east)])
        down = F.sequence(*[F.floor(F.col(c) / tile) for c in (south, north)])
        return df.withColumn("_tx", F.explode(across)).withColumn("_ty", F.explode(down))

    boxes = areas.select("wdpa_pid", *[v.alias(k) for k, v in geom_bounds("geometry").items()])
    windows = coverage.grid_windows(grids).select("site_id", "west", "south", "east", "north")
    pairs = tiles(boxes, "min_x", "min_y", "max_x", "max_y").join(
        tiles(windows, "west", "south", "east", "north"), ["_tx", "_ty"])
    meet = ((F.col("min_x") <= F.col("east")) & (F.col("max_x") >= F.col("west"))
            & (F.col("min_y") <= F.col("north")) & (F.col("max_y") >= F.col("south")))
    return pairs.where(meet).select("site_id", "wdpa_pid").distinct()


def rasterize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paint the id of protected areas (newest release) into the cells of each
    site grid whose centre they cover; the later feature (greater wdpaid, then
    wdpa_pid) wins. Each grid row is filled between its crossings with the edges."""
    t = Tables(spark, data_dir)
    areas = _latest(t).select("wdpaid", "wdpa_pid", "geometry")
    near = areas.join(_areas_near_grids(areas, t.site_grids), "wdpa_pid")
    hit = coverage.covered_cells(t.site_grids, near, ["wdpaid", "wdpa_pid"], "geometry")
    return hit.groupBy("site_id", "x", "y").agg(F.max(F.struct("wdpaid", "wdpa_pid")).alias("_w")).select(
        "site_id", "x", "y", "_w.wdpaid", "_w.wdpa_pid")


def plot_protection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many protected areas of the newest release cover each sample plot,
    marine ones and other sites' included, and since when.

    Polygons of one area count once; a plot on an edge is covered. With
    ``out_dir`` the plots are written there as GeoJSON points with their key as id.
    """
    t = Tables(spark, data_dir)
    plots = t.sample_plots.select("plot_key", "site_id", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    covered = coverage.covering_polygons(plots, _latest(t), ["plot_key"], ["wdpaid", "wdpa_pid", "status_yr"],
                                         "lon", "lat", "geometry")
    per_plot = covered.groupBy("plot_key").agg(F.count_distinct("wdpaid").alias("n_areas"),
                                               F.min("status_yr").alias("since_year"))
    out = plots.join(per_plot, "plot_key", "left").select(
        "plot_key", "site_id", "lon", "lat", F.coalesce("n_areas", F.lit(0)).cast("long").alias("n_areas"), "since_year")
    if out_dir:
        out = cut_lineage(out)
        write_features(out.withColumn("_point", point_geometry("lon", "lat")), out_dir, "_point",
                       ["plot_key", "site_id", "n_areas", "since_year"], feature_id="plot_key")
    return out


def protection_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year: how much land came under protection for the first time.

    gross_km2 adds up the polygons of the year; new_km2 counts overlapping ones
    once and leaves out what the country protected in earlier years; total_km2 is
    all land protected so far. Polygons of unknown year come last.
    """
    land = _latest(Tables(spark, data_dir)).where("marine = '0'").dropDuplicates(["wdpa_pid"])
    polygons = land.select(F.struct(F.coalesce("status_yr", F.lit(2**31 - 1)).alias("year"), "wdpa_pid").alias("id"),
                           F.struct("parent_iso").alias("group"), "parent_iso", "status_yr", "geometry")
    measured = polygons.drop("geometry").join(overlap.first_covered_areas(polygons), "id", "left")
    yearly = measured.groupBy("parent_iso", "status_yr").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("gross_km2", "new_km2")])
    so_far = Window.partitionBy("parent_iso").orderBy(F.col("status_yr").asc_nulls_last())
    return yearly.withColumn("total_km2", F.sum("new_km2").over(so_far))


def area_file_job(spark: SparkSession, feature_file: str, out_dir: str | None = None, country: str = "USA") -> DataFrame:
    """Terrestrial protected areas of one country from a GeoJSON feature file in
    WGS 84, in Web Mercator: attributes, size of the geometry and bounding box.
    With ``out_dir`` the features are written there as GeoJSON in EPSG:3857."""
    areas = scan_features(spark, feature_file, "wdpa_pid string, wdpaid long, name string, rep_area double, "
                                               "marine string, parent_iso string")
    kept = areas.where((F.col("marine") == "0") & (F.col("parent_iso") == country)).withColumn(
        "geometry", project_geometry("geometry", web_mercator, 3857))
    if out_dir:
        kept = cut_lineage(kept)
        write_features(kept, out_dir, "geometry", ["wdpa_pid", "wdpaid", "name", "rep_area"])
    return kept.select("wdpa_pid", "wdpaid", "name", "rep_area", F.size("geometry.parts").cast("long").alias("n_parts"),
                       F.size(all_vertices("geometry")).cast("long").alias("n_vertices"),
                       *[v.alias(k) for k, v in geom_bounds("geometry").items()])


# SQL statements (DuckDB, tables as views) stating what some of these jobs return.
# Rows of protected_areas with the first day of their release month ('MonYYYY').
DATED_RELEASES_SQL = """
SELECT *, make_date(CAST(substr(trim(release), 4, 4) AS INTEGER),
                    CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep',
                                        'oct','nov','dec'], lower(substr(trim(release), 1, 3)))
                         AS INTEGER), 1) AS release_date
FROM protected_areas
"""

LATEST_RELEASE_SQL = f"""
WITH dated AS ({DATED_RELEASES_SQL})
SELECT wdpaid, wdpa_pid, name, marine, iucn_cat, parent_iso, sub_loc, rep_area, status_yr, release,
       release_date
FROM dated WHERE release_date = (SELECT max(release_date) FROM dated)
"""

FILTER_FEATURES_SQL = f"""
SELECT wdpaid, wdpa_pid, name, iucn_cat, parent_iso, rep_area
FROM ({LATEST_RELEASE_SQL})
WHERE marine = '0' AND iucn_cat IN ('Ia', 'Ib', 'II') AND rep_area >= 0
"""

CLASSIFY_REGIONS_SQL = f"""
SELECT wdpa_pid, wdpaid, sub_loc,
       CASE WHEN sub_loc = 'US-AK' THEN 'alaska' WHEN sub_loc = 'US-HI' THEN 'hawaii'
            ELSE 'contiguous' END AS region
FROM ({LATEST_RELEASE_SQL})
WHERE parent_iso = 'USA' AND sub_loc <> 'Not Reported' AND NOT contains(sub_loc, 'US-N/A')
"""

AREA_TOTALS_SQL = f"""
WITH per AS (SELECT wdpaid, count(*) AS n_polygons, sum(rep_area) AS area_km2
             FROM ({FILTER_FEATURES_SQL}) GROUP BY wdpaid)
SELECT wdpaid, n_polygons, area_km2, area_km2 * 247.105 AS area_acres,
       CASE WHEN (SELECT sum(area_km2) FROM per) <> 0
            THEN area_km2 / (SELECT sum(area_km2) FROM per) END AS share
FROM per
"""

STABLE_WEIGHTED_SAMPLE_SQL = f"""
WITH scored AS (
  SELECT wdpaid, share,
         (CAST(('0x' || substr(md5('123:' || CAST(wdpaid AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5)
           / 4294967296.0 AS u
  FROM ({AREA_TOTALS_SQL}))
SELECT wdpaid, share, u, share / u AS selector,
       CAST(row_number() OVER (ORDER BY share / u DESC NULLS LAST, wdpaid) AS INTEGER) AS rank
FROM scored
ORDER BY selector DESC NULLS LAST, wdpaid
LIMIT 10
"""

PROTECTED_AREA_MAPPING_SQL = f"""
WITH rows AS (
  SELECT wdpaid, rep_area,
         CASE WHEN sub_loc = 'US-AK' THEN 'alaska' WHEN sub_loc = 'US-HI' THEN 'hawaii'
              ELSE 'contiguous' END AS region
  FROM ({LATEST_RELEASE_SQL})
  WHERE parent_iso = 'USA' AND marine = '0' AND sub_loc <> 'Not Reported'
    AND NOT contains(sub_loc, 'US-N/A'))
SELECT region, count(*) AS n_features, count(DISTINCT wdpaid) AS n_areas,
       coalesce(sum(rep_area), 0) AS area_km2, coalesce(sum(rep_area), 0) * 247.105 AS area_acres
FROM rows GROUP BY ROLLUP (region)
"""

COMPARE_RELEASES_SQL = """
SELECT wdpaid, wdpa_pid,
       max(CASE WHEN release = 'Jan2019' THEN rep_area END) AS area_jan2019,
       max(CASE WHEN release = 'Jun2020' THEN rep_area END) AS area_jun2020,
       max(CASE WHEN release = 'Mar2021' THEN rep_area END) AS area_mar2021,
       max(CASE WHEN release = 'Nov2021' THEN rep_area END) AS area_nov2021,
       count(DISTINCT release) AS n_releases
FROM protected_areas GROUP BY wdpaid, wdpa_pid
"""

FEATURE_BOUNDS_SQL = f"""
WITH dated AS ({DATED_RELEASES_SQL}),
latest AS (SELECT * FROM dated WHERE release_date = (SELECT max(release_date) FROM dated)),
v AS (SELECT wdpa_pid, wdpaid, flatten(flatten(geometry.parts)) AS pts FROM latest),
b AS (SELECT wdpa_pid, wdpaid, list_min(list_transform(pts, lambda p: p.x)) AS min_x,
             list_min(list_transform(pts, lambda p: p.y)) AS min_y,
             list_max(list_transform(pts, lambda p: p.x)) AS max_x,
             list_max(list_transform(pts, lambda p: p.y)) AS max_y FROM v)
SELECT wdpa_pid, wdpaid, min_x, min_y, max_x, max_y,
       min(min_x) OVER (PARTITION BY wdpaid) AS area_min_x,
       min(min_y) OVER (PARTITION BY wdpaid) AS area_min_y,
       max(max_x) OVER (PARTITION BY wdpaid) AS area_max_x,
       max(max_y) OVER (PARTITION BY wdpaid) AS area_max_y
FROM b
"""

SELECTED_POLYGONS_SQL = f"""
SELECT wdpaid, wdpa_pid, name, rep_area FROM ({LATEST_RELEASE_SQL})
WHERE wdpaid IN (SELECT wdpaid FROM ({STABLE_WEIGHTED_SAMPLE_SQL}))
"""

# WGS 84: semi-major axis 6378137 m, flattening 1/298.257223563; half-side 30 m.
BOX_BUFFERS_SQL = """
WITH k AS (SELECT 6378137.0 AS a, (1 / 298.257223563) * (2 - 1 / 298.257223563) AS e2),
p AS (SELECT plot_key, longitude, latitude,
             pi() / 180 * a * (1 - e2) / pow(1 - e2 * pow(sin(radians(latitude)), 2), 1.5) AS m_lat,
             pi() / 180 * a * cos(radians(latitude)) / sqrt(1 - e2 * pow(sin(radians(latitude)), 2))
               AS m_lon
      FROM sample_plots, k)
SELECT plot_key, longitude - 30 / m_lon AS min_lon, latitude - 30 / m_lat AS min_lat,
       longitude + 30 / m_lon AS max_lon, latitude + 30 / m_lat AS max_lat
FROM p
"""

# Seed 7; keys ln(u) / share (Efraimidis and Spirakis), the 10 largest drawn.
WEIGHTED_SAMPLE_SQL = f"""
WITH keyed AS (
  SELECT wdpaid, share,
         ln((CAST(('0x' || substr(md5('7:' || CAST(wdpaid AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5)
            / 4294967296.0) / share AS key_value
  FROM ({AREA_TOTALS_SQL}) WHERE share > 0)
SELECT wdpaid, share, key_value,
       CAST(row_number() OVER (ORDER BY key_value DESC, wdpaid) AS INTEGER) AS rank
FROM keyed ORDER BY key_value DESC, wdpaid LIMIT 10
"""

FEATURE_VERTICES_SQL = f"""
WITH dated AS ({DATED_RELEASES_SQL}),
latest AS (SELECT * FROM dated WHERE release_date = (SELECT max(release_date) FROM dated))
SELECT wdpa_pid,
       CASE WHEN geometry.kind = 'MultiPolygon'
            THEN flatten(list_transform(geometry.parts,
                                        lambda p: list_append(list_transform(p[1], lambda v: v.x), NULL)))
            ELSE flatten(list_transform(geometry.parts, lambda p: list_transform(p[1], lambda v: v.x)))
       END AS xs,
       CASE WHEN geometry.kind = 'MultiPolygon'
            THEN flatten(list_transform(geometry.parts,
                                        lambda p: list_append(list_transform(p[1], lambda v: v.y), NULL)))
            ELSE flatten(list_transform(geometry.parts, lambda p: list_transform(p[1], lambda v: v.y)))
       END AS ys
FROM latest
"""

# Planar shoelace area; area on the authalic sphere (radius 6371007.2 m) with latitudes
# mapped to authalic ones on WGS 84 (e2 = f (2 - f), f = 1/298.257223563).
FEATURE_AREAS_SQL = f"""
WITH dated AS ({DATED_RELEASES_SQL}),
latest AS (SELECT * FROM dated WHERE release_date = (SELECT max(release_date) FROM dated)),
k AS (SELECT (1 / 298.257223563) * (2 - 1 / 298.257223563) AS e2),
parts AS (SELECT wdpa_pid, unnest(geometry.parts) AS part FROM latest),
rings AS (SELECT wdpa_pid, generate_subscripts(part, 1) AS ri, unnest(part) AS r, e2, sqrt(e2) AS e
          FROM parts, k),
qv AS (SELECT *, list_transform(r, lambda v: (1 - e2) * (sin(radians(v.y)) / (1 - e2 * pow(sin(radians(v.y)), 2))
                  - 1 / (2 * e) * ln((1 - e * sin(radians(v.y))) / (1 + e * sin(radians(v.y)))))) AS qs,
              (1 - e2) * (1 / (1 - e2) - 1 / (2 * e) * ln((1 - e) / (1 + e))) AS q_pole
       FROM rings),
q AS (SELECT wdpa_pid, ri,
             abs(list_sum(list_transform(range(1, len(r)),
                 lambda j: (r[j].x - r[1].x) * (r[j + 1].y - r[1].y)
                           - (r[j + 1].x - r[1].x) * (r[j].y - r[1].y)))) / 2 AS planar,
             abs(list_sum(list_transform(range(1, len(r)),
                 lambda j: radians(r[j + 1].x - r[j].x) * (qs[j] + qs[j + 1]) / q_pole))) / 2
               * 6371007.2 * 6371007.2 AS geo
      FROM qv)
SELECT wdpa_pid, sum(CASE WHEN ri = 1 THEN planar ELSE -planar END) AS planar_area,
       sum(CASE WHEN ri = 1 THEN geo ELSE -geo END) AS geo_area_m2
FROM q GROUP BY wdpa_pid
"""

LARGEST_FEATURE_SQL = f"""
WITH dated AS ({DATED_RELEASES_SQL}),
latest AS (SELECT * FROM dated WHERE release_date = (SELECT max(release_date) FROM dated)),
parts AS (SELECT wdpaid, wdpa_pid, generate_subscripts(geometry.parts, 1) AS pi,
                 unnest(geometry.parts)[1] AS r FROM latest),
a AS (SELECT *, abs(list_sum(list_transform(range(1, len(r)),
                 lambda j: (r[j].x - r[1].x) * (r[j + 1].y - r[1].y)
                           - (r[j + 1].x - r[1].x) * (r[j].y - r[1].y)))) / 2 AS ring_area
      FROM parts),
b AS (SELECT *, row_number() OVER (PARTITION BY wdpaid ORDER BY ring_area DESC, wdpa_pid, pi) AS rn
      FROM a)
SELECT wdpaid, wdpa_pid, CAST(pi - 1 AS INTEGER) AS part_index, ring_area,
       list_transform(r, lambda v: v.x) AS xs, list_transform(r, lambda v: v.y) AS ys
FROM b WHERE rn = 1
"""
