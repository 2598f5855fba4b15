"""Point jobs: seeded numbering of plots, random and spaced points inside
site boundaries, kernel densities of plot elevation, stakeholder objective
scores and a profile of the observation tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.functions.columns import seeded_uniform
from ecospark.functions.geodesy import utm_forward, utm_inverse
from ecospark.functions.geometry import geom_area, geom_bounds, geom_edges
from ecospark.operators import coverage, spacing, spatial, stats
from ecospark.operators.ensemble import clean_gcm_rows
from ecospark.plans import common, projections, vegetation
from ecospark.session import cut_lineage
from ecospark.sources.tables import Tables


def rank_within_groups(df: DataFrame, group: list[str], order: list[str],
                       name: str = "rank") -> DataFrame:
    """0-based position of each row within its group in ``order``.

    Rows are range-partitioned and sorted on (group, order), so a group larger
    than one task is split across tasks; each task numbers its rows, and the
    offsets of earlier tasks come from a small table of per-task counts.
    """
    keyed = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    keyed = keyed.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.spark_partition_id())
    keyed = cut_lineage(keyed)
    counts = keyed.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_c"),
                                              F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    return keyed.join(offsets.select(*group, "_pid", "_off", "_first"), [*group, "_pid"]).withColumn(
        name, F.col("_off") + F.col("_mid") - F.col("_first")).drop("_mid", "_pid", "_off", "_first")


def assign_point_ids(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Number the plots of each site 0, 1, ... in a seeded random order."""
    plots = Tables(spark, data_dir).sample_plots.select("plot_key", "site_id")
    u = seeded_uniform(F.concat(F.lit(f"{seed}:"), F.col("plot_key").cast("string")))
    ranked = rank_within_groups(plots.withColumn("_u", u), ["site_id"], ["_u", "plot_key"],
                                "point_id")
    return ranked.select("plot_key", "site_id", F.col("point_id").cast("long"))


def _candidates(sites: DataFrame, round_no: int, seed: int) -> DataFrame:
    """Candidate points of round ``round_no`` per site: draws k in
    [round_no * _batch, (round_no + 1) * _batch), uniform in the boundary's box,
    from seeded hashes of (seed, site, k). Draw k is the same whatever the
    batch size, so the stream of draws of a site is fixed by the seed."""
    b = geom_bounds("boundary")
    boxed = sites.select("site_id", "boundary", "utm_epsg", "_batch",
                         *[v.alias(k) for k, v in b.items()])
    first = F.col("_batch") * round_no
    cand = boxed.select("*", F.explode(F.sequence(first, first + F.col("_batch") - 1)).alias("k"))
    key = F.concat_ws(":", F.lit(str(seed)), F.col("site_id").cast("string"), F.col("k").cast("string"))
    ux = seeded_uniform(F.concat(key, F.lit(":x")))
    uy = seeded_uniform(F.concat(key, F.lit(":y")))
    return cand.select("site_id", "k", "utm_epsg",
                       (F.col("min_x") + ux * (F.col("max_x") - F.col("min_x"))).alias("lon"),
                       (F.col("min_y") + uy * (F.col("max_y") - F.col("min_y"))).alias("lat"))


def _inside(cands: DataFrame, sites: DataFrame) -> DataFrame:
    located = spatial.locate_points(cands, sites.select("site_id", "boundary"), ["site_id"], ["k"], [],
                                    "lon", "lat", "boundary")
    return cands.join(located.filter("inside").select("site_id", "k"), ["site_id", "k"], "left_semi")


def random_points_in_sites(sites: DataFrame, n: int, seed: int = 42,
                           spare: float = 1.0) -> DataFrame:
    """The first ``n * (1 + spare)`` draws of each site (in draw order k) that
    fall inside its boundary, by rejection from its box; rows are
    (site_id, k, lon, lat, utm_epsg). Each site draws batches sized from its
    own ratio of boundary area to box area, topped up in further rounds until
    it has all. A site drops out when a whole batch misses, so boundaries without
    area have no rows and slivers may have fewer."""
    want = int(n * (1 + spare))
    b = geom_bounds("boundary")
    ratio = geom_area("boundary") / ((b["max_x"] - b["min_x"]) * (b["max_y"] - b["min_y"]))
    sized = sites.filter(ratio > 0).withColumn("_batch", (F.ceil(F.lit(want) / F.greatest(
        ratio, F.lit(0.001)) * 1.3) + 16).cast("int"))
    found = None
    todo = sized
    for round_no in count():
        got = cut_lineage(_inside(_candidates(todo, round_no, seed), todo))
        found = got if found is None else cut_lineage(found.unionByName(got))
        have = found.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
        todo = todo.join(got.select("site_id").distinct(), "site_id", "left_semi").join(
            have.filter(F.col("_n") >= want), "site_id", "left_anti")
        if todo.isEmpty():
            break
    # Keep exactly the first `want` inside draws, so the pool does not depend on batch sizes.
    w = Window.partitionBy("site_id").orderBy("k")
    return found.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= want).drop("_r")


def random_points(spark: SparkSession, data_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    """n uniformly random points inside each site boundary, by rejection from
    its box; the first n accepted draws of each site, numbered from 0."""
    sites = Tables(spark, data_dir).study_sites
    pts = random_points_in_sites(sites, n, seed, spare=0.0)
    w = Window.partitionBy("site_id").orderBy("k")
    return pts.withColumn("point_id", F.row_number().over(w) - 1).filter(
        F.col("point_id") < n).select("site_id", "point_id", "k", "lon", "lat")


def spaced_points_in_sites(sites: DataFrame, n: int = 300, min_distance: float = 1000.0,
                           seed: int = 42, pool_factor: float = 10.0) -> DataFrame:
    """Per site, n random points that are more than ``min_distance`` metres (site
    UTM) from every earlier one.

    The first ``pool_factor * n`` draws inside a site are tried in order; where they
    don't suffice, further points are drawn in the room that is left. A shortfall
    means that the site is full. A site without any point has one row without it.
    """
    pool = random_points_in_sites(sites, n, seed, spare=pool_factor - 1)
    e, nn = utm_forward("lon", "lat", F.col("utm_epsg"))
    draws = pool.select("site_id", "k", "lon", "lat", e.alias("e"), nn.alias("n"))
    pieces = coverage.short_pieces(sites.select("site_id", "utm_epsg", F.explode(geom_edges("boundary")).alias("_e")).select(
        "site_id", "utm_epsg", *[f"_e.{c}" for c in coverage.EDGE_ENDS]), 0.01)
    ends = [utm_forward(x, y, F.col("utm_epsg")) for x, y in (("x1", "y1"), ("x2", "y2"))]
    edges = pieces.select("site_id", *[v.alias(c) for c, v in zip(coverage.EDGE_ENDS, (*ends[0], *ends[1]))])
    kept = cut_lineage(spacing.spaced_points(draws, edges, n, min_distance, seed))
    counts = kept.groupBy("site_id").agg(F.count(F.lit(1)).alias("_c"))
    lon, lat = utm_inverse("e", "n", F.col("utm_epsg"))
    return (sites.select("site_id", "utm_epsg").join(counts, "site_id", "left").join(kept, "site_id", "left").select(
        "site_id", "point_id", "k", F.coalesce("lon", lon).alias("lon"), F.coalesce("lat", lat).alias("lat"),
        (F.lit(n) - F.coalesce("_c", F.lit(0))).alias("shortfall")))


def spaced_points(spark: SparkSession, data_dir: str, n: int = 300,
                  min_distance: float = 1000.0) -> DataFrame:
    """300 random points per site, each more than 1,000 m from every earlier one,
    with each site's shortfall."""
    return spaced_points_in_sites(Tables(spark, data_dir).study_sites, n, min_distance)


def point_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        n: int = 300, min_distance: float = 1000.0) -> DataFrame:
    """Spaced points per site numbered '<alias>_<n>' from 1; with ``out_dir``
    written as CSV (Longitude, Latitude, loc_id) per site."""
    t = Tables(spark, data_dir)
    pts = spaced_points_in_sites(t.study_sites, n, min_distance)
    out = pts.join(t.study_sites.select("site_id", "alias"), "site_id").select(
        "site_id", "point_id", F.concat("alias", F.lit("_"), (F.col("point_id") + 1).cast("string"))
        .alias("loc_id"), "lon", "lat", "shortfall")
    if out_dir:
        (out.where("point_id IS NOT NULL").select("site_id", F.col("lon").alias("Longitude"), F.col("lat").alias("Latitude"), "loc_id")
         .repartition("site_id").write.mode("overwrite").partitionBy("site_id")
         .option("header", True).csv(out_dir))
    return out


def kernel_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Per site, Gaussian kernel density of plot elevations (Scott's bandwidth)."""
    plots = Tables(spark, data_dir).sample_plots
    return stats.gaussian_kde(plots, ["site_id"], "elevation", points)


def objective_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each objective's vote counts per rank min-max normalised over the
    objectives, and their sum; a constant column gives NULL, never an error."""
    votes = Tables(spark, data_dir).objective_votes
    ranks = ["rank1", "rank2", "rank3"]
    # Column minima and maxima are scalar subqueries: single values, no join.
    lo = [votes.agg(F.min(r)).scalar() for r in ranks]
    hi = [votes.agg(F.max(r)).scalar() for r in ranks]
    norms = [F.try_divide((F.col(r) - lo[i]).cast("double"), (hi[i] - lo[i]).cast("double"))
             for i, r in enumerate(ranks)]
    out = votes.select("objective", *[nm.alias(f"norm{i + 1}") for i, nm in enumerate(norms)])
    return out.withColumn("score", F.col("norm1") + F.col("norm2") + F.col("norm3"))


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and site: rows, distinct locations (and models), rows per
    location and the range of the main measure."""
    t = Tables(spark, data_dir)
    plots = t.sample_plots.select(F.col("plot_key").alias("loc"), "site_id")
    veg = common.observations(t).select(F.col("loc_id").alias("loc"), F.col("ndvi").alias("value")) \
        .join(plots, "loc").withColumn("model", F.lit(None).cast("string"))
    clim = common.climate_rows(t, scaled=False).select(F.col("PlotKey").alias("loc"),
                                                        F.col("tmmx").alias("value")) \
        .join(plots, "loc").withColumn("model", F.lit(None).cast("string"))
    gcm = clean_gcm_rows(t.gcm_rows).select("site_id", F.col("location").alias("loc"), "model",
                                            F.col("tasmax").alias("value"))

    def profile(df, source, with_models):
        per_loc = df.groupBy("site_id", "loc").agg(F.count(F.lit(1)).alias("_r"))
        rows = per_loc.groupBy("site_id").agg(F.sum("_r").alias("n_rows"),
                                              F.count(F.lit(1)).alias("n_locations"),
                                              F.min("_r").alias("min_rows"), F.max("_r").alias("max_rows"))
        vals = df.groupBy("site_id").agg(
            (F.count_distinct("model") if with_models else F.lit(None).cast("long")).alias("n_models"),
            F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        return rows.join(vals, "site_id").select(
            F.lit(source).alias("source"), "site_id", "n_rows", "n_locations", "n_models",
            "min_rows", "max_rows", "min_value", "max_value")
    return profile(veg, "veg", False).unionByName(profile(clim, "climate", False)).unionByName(
        profile(gcm, "gcm", True))


# SQL statements (DuckDB, tables as views) stating what some of these jobs return.
OBJECTIVE_SCORES_SQL = """
WITH r AS (SELECT min(rank1) AS lo1, max(rank1) AS hi1, min(rank2) AS lo2, max(rank2) AS hi2,
                  min(rank3) AS lo3, max(rank3) AS hi3 FROM objective_votes),
n AS (SELECT objective,
             CASE WHEN hi1 > lo1 THEN (rank1 - lo1) / (hi1 - lo1)::DOUBLE END AS norm1,
             CASE WHEN hi2 > lo2 THEN (rank2 - lo2) / (hi2 - lo2)::DOUBLE END AS norm2,
             CASE WHEN hi3 > lo3 THEN (rank3 - lo3) / (hi3 - lo3)::DOUBLE END AS norm3
      FROM objective_votes, r)
SELECT objective, norm1, norm2, norm3, norm1 + norm2 + norm3 AS score FROM n
"""

ASSIGN_POINT_IDS_SQL = """
SELECT plot_key, site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY
         (CAST(('0x' || substr(md5('123:' || CAST(plot_key AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5)
           / 4294967296.0, plot_key) - 1 AS point_id
FROM sample_plots
"""

# 200 grid points; Scott's bandwidth h = s n^(-1/5).
KERNEL_DENSITY_SQL = """
WITH v AS (SELECT site_id, elevation AS e FROM sample_plots WHERE elevation IS NOT NULL),
st AS (SELECT site_id, count(*) AS n, stddev_samp(e) AS s, min(e) AS lo, max(e) AS hi
       FROM v GROUP BY site_id HAVING count(*) >= 2 AND stddev_samp(e) > 0),
bw AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
g AS (SELECT site_id, n, h, k, lo - 3 * h + k * ((hi - lo + 6 * h) / 199) AS grid
      FROM bw, range(200) t(k))
SELECT g.site_id, CAST(g.k AS INTEGER) AS k, g.grid,
       sum(exp(-0.5 * pow((g.grid - v.e) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (site_id)
GROUP BY g.site_id, g.k, g.grid, g.n, g.h
"""

PROFILE_OBSERVATIONS_SQL = f"""
WITH obs AS ({vegetation.CLEAN_OBSERVATIONS_SQL}),
clim AS (SELECT DISTINCT PlotKey, img_date,
                CASE WHEN CAST(tmmx AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tmmx END AS tmmx
         FROM climate_exports),
rows AS (
  SELECT 'veg' AS source, p.site_id, o.loc_id AS loc, CAST(NULL AS VARCHAR) AS model, o.ndvi AS value
  FROM obs o JOIN sample_plots p ON p.plot_key = o.loc_id
  UNION ALL
  SELECT 'climate', p.site_id, c.PlotKey, NULL, c.tmmx
  FROM clim c JOIN sample_plots p ON p.plot_key = c.PlotKey
  UNION ALL
  SELECT 'gcm', site_id, location, model, tasmax FROM ({projections.CLEAN_GCM_SQL})),
per_loc AS (SELECT source, site_id, loc, count(*) AS r FROM rows GROUP BY source, site_id, loc),
counts AS (SELECT source, site_id, sum(r) AS n_rows, count(*) AS n_locations, min(r) AS min_rows,
                  max(r) AS max_rows FROM per_loc GROUP BY source, site_id),
vals AS (SELECT source, site_id,
                CASE WHEN source = 'gcm' THEN count(DISTINCT model) END AS n_models,
                min(value) AS min_value, max(value) AS max_value FROM rows
         GROUP BY source, site_id)
SELECT source, site_id, CAST(n_rows AS BIGINT) AS n_rows, n_locations, n_models, min_rows, max_rows,
       min_value, max_value
FROM counts JOIN vals USING (source, site_id)
"""
