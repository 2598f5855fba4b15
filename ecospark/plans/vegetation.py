"""Vegetation jobs over the point exports: clean observations, regional and
monthly NDVI series, anomalies, per-plot fits and observation features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.functions.columns import days_in_year
from ecospark.operators import stats
from ecospark.operators import timeseries as ts
from ecospark.plans import common
from ecospark.sources.exports import write_observations
from ecospark.sources.tables import Tables


def normalize_veg_exports(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Raw vegetation exports -> one clean row per (loc_id, date, img_id).

    With ``out_dir`` the table is also written there, partitioned by year.
    """
    obs = common.observations(Tables(spark, data_dir))
    if out_dir:
        write_observations(obs, out_dir)
    return obs


def regional_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and date: exact median NDVI and EVI across plots, and n_plots."""
    return common.daily_site_ndvi(Tables(spark, data_dir)).select(
        "site_id", "date", "ndvi", "evi", "n_plots")


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, a regular monthly series of the daily regional medians: median,
    mean and sum (0 for an empty month), labelled by month end."""
    daily = common.daily_site_ndvi(Tables(spark, data_dir))
    return ts.resample(daily, ["site_id"], "date", {
        "median": F.median("ndvi"), "mean": F.avg("ndvi"), "sum": F.sum("ndvi"),
        "n": F.count("ndvi")}, zero_fill=["sum"]).select(
        "site_id", "period", "median", "mean", "sum",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def monthly_anomaly(t: Tables) -> DataFrame:
    monthly = common.monthly_site_ndvi(t)
    return ts.clamp_to_mean(monthly, ["site_id"], "ndvi", "mu").select(
        "site_id", "period", "ndvi", "mu", "abv", "bel")


def vegetation_anomaly_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Which months of each site were greener or browner than its long-run mean.

    Observations -> per-date median across plots -> per-month median of those
    (a median of medians) on a gap-free monthly spine -> clamps against the
    site's mean monthly NDVI. With ``out_dir`` the table is written there.
    """
    out = monthly_anomaly(Tables(spark, data_dir))
    if out_dir:
        out.write.mode("overwrite").partitionBy("site_id").parquet(out_dir)
    return out


def trim_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly NDVI without each site's first and last month and without gaps."""
    monthly = monthly_anomaly(Tables(spark, data_dir)).select("site_id", "period", "ndvi")
    return ts.trim_ends(monthly, ["site_id"], "period", "ndvi")


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year (first to last observed year), months without any
    observation carrying an NDVI value."""
    obs = common.site_observations(Tables(spark, data_dir))
    years = obs.groupBy("site_id").agg(F.min(F.year("date")).alias("_lo"),
                                       F.max(F.year("date")).alias("_hi"))
    spine = ts.year_spine(years, ["site_id"], "_lo", "_hi").select(
        "site_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    usable = obs.filter(F.col("ndvi").isNotNull()).select(
        "site_id", F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    return spine.join(usable, ["site_id", "year", "month"], "left_anti")


def decade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year, year, decade, fraction of the year and position in the decade."""
    obs = common.observations(Tables(spark, data_dir))
    doy, year = F.dayofyear("date"), F.year("date")
    frac = (doy - 1) / days_in_year(year)
    decade = (F.floor(year / 10) * 10).cast("int")
    return obs.select("loc_id", "date", "img_id", doy.alias("doy"), year.alias("year"),
                      decade.alias("decade"), frac.alias("year_fraction"),
                      (year + frac).alias("decimal_year"),
                      (year + frac - decade).alias("decade_position"))


def fit_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plot: n, mean and population deviation of its NDVI observations."""
    return stats.fit_normal(common.observations(Tables(spark, data_dir)), ["loc_id"], "ndvi")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plot: fitted normal NDVI density on 100 points of [-0.2, 0.5], unit L2 norm."""
    fits = fit_normal(spark, data_dir)
    return stats.normal_density_curves(fits, ["loc_id"], -0.2, 0.5, 100)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plot's NDVI rescaled to 0-1 by the plot's own min and max."""
    obs = common.observations(Tables(spark, data_dir))
    rng = obs.groupBy("loc_id").agg(F.min("ndvi").alias("_lo"), F.max("ndvi").alias("_hi"))
    return obs.join(rng, "loc_id").select(
        "loc_id", "date", "img_id", "ndvi",
        F.try_divide(F.col("ndvi") - F.col("_lo"), F.col("_hi") - F.col("_lo")).alias("scaled"))


def representative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, plots whose mean NDVI is within 0.01 of the 5th, 50th and 95th
    percentile of plot means (first two by loc_id), with their coordinates."""
    t = Tables(spark, data_dir)
    fits = stats.fit_normal(common.observations(t), ["loc_id"], "ndvi").filter(
        F.col("mean").isNotNull())
    plots = t.sample_plots.select(F.col("plot_key").alias("loc_id"), "site_id", "latitude",
                                  "longitude")
    per_plot = fits.join(plots, "loc_id")
    targets = per_plot.groupBy("site_id").agg(
        F.percentile("mean", [0.05, 0.5, 0.95]).alias("_p"), F.median("sd").alias("median_sd"))
    targets = targets.select("site_id", "median_sd", F.posexplode("_p").alias("_i", "target")).select(
        "site_id", "median_sd", "target",
        F.element_at(F.array(F.lit(5), F.lit(50), F.lit(95)), F.col("_i") + 1).alias("percentile"))
    near = (targets.join(per_plot, "site_id")
            .filter(F.abs(F.col("mean") - F.col("target")) <= 0.01))
    w = F.row_number().over(Window.partitionBy("site_id", "percentile").orderBy("loc_id"))
    return near.withColumn("_r", w).filter(F.col("_r") <= 2).select(
        "site_id", "percentile", "target", "loc_id", F.col("mean").alias("plot_mean"),
        "latitude", "longitude", "median_sd")


def baseline_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly NDVI of each site against the mean of all its raw observations."""
    t = Tables(spark, data_dir)
    daily = common.daily_site_ndvi(t)
    monthly = ts.resample(daily, ["site_id"], "date", {"median": F.median("ndvi")})
    yearly = monthly.groupBy("site_id", F.year("period").alias("year")).agg(
        F.median("median").alias("value"))
    base = common.site_observations(t).groupBy("site_id").agg(F.avg("ndvi").alias("baseline"))
    return ts.clamp_to_baseline(yearly, base, ["site_id"], "value", "baseline").select(
        "site_id", "year", "value", "baseline", "above", "abv", "bel")


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with plot elevation and site, and that year's land-cover classes."""
    t = Tables(spark, data_dir)
    obs = common.observations(t)
    plots = t.sample_plots.select(F.col("plot_key").alias("loc_id"), "site_id", "elevation")
    lc_cols = [f"lc_type{k}" for k in range(1, 6)]
    lc = t.land_cover.distinct().groupBy(
        F.col("location").alias("loc_id"), F.year("img_date").alias("_year")).agg(
        F.max(F.struct("img_date", *lc_cols)).alias("_lc")).select(
        "loc_id", "_year", *[F.col("_lc")[c].alias(c) for c in lc_cols])
    return (obs.join(plots, "loc_id", "left")
            .join(lc, (obs["loc_id"] == lc["loc_id"]) & (F.year(obs["date"]) == lc["_year"]), "left")
            .select(obs["loc_id"], "date", "img_id", "ndvi", "site_id", "elevation", *lc_cols))


def land_cover_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plot: years of land cover, distinct classes and most common class per
    scheme (smallest class wins a tie), with plot elevation."""
    t = Tables(spark, data_dir)
    lc = t.land_cover.distinct()
    aggs = [F.count_distinct("img_date").alias("n_years")]
    for k in range(1, 6):
        c = f"lc_type{k}"
        aggs += [F.count_distinct(c).alias(f"n_distinct_{k}"), _mode_smallest(c).alias(f"mode_{k}")]
    per_loc = lc.groupBy("location").agg(*aggs)
    plots = t.sample_plots.select(F.col("plot_key").alias("location"), "elevation")
    out = per_loc.join(plots, "location", "left")
    cols = ["location", "elevation", "n_years"]
    for k in range(1, 6):
        cols += [f"n_distinct_{k}", f"mode_{k}"]
    return out.select(*cols)


def season_timing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and decade: when the green season starts, peaks and ends, and how
    many months its start has moved since the decade before.

    The median NDVI of each calendar month, joined by straight lines, makes a
    curve that repeats every year. The season lasts while the curve is above
    halfway between its lowest and highest month.
    """
    obs = common.site_observations(Tables(spark, data_dir)).where("ndvi IS NOT NULL")
    decade = (F.floor(F.year("date") / 10) * 10).cast("int")
    monthly = obs.groupBy("site_id", decade.alias("decade"), F.month("date").alias("month")).agg(F.median("ndvi").alias("ndvi"))
    top = F.max(F.struct("ndvi", -F.col("month")))
    curves = monthly.groupBy("site_id", "decade").agg(
        F.count(F.lit(1)).alias("n_months"), (-top["col2"]).alias("peak_month"),
        ((F.min("ndvi") + F.max("ndvi")) / 2).alias("half"), F.sort_array(F.collect_list(F.struct("month", "ndvi"))).alias("months"))

    def crossing(month: F.Column, i: F.Column) -> F.Column:
        """Where the line from this month to the next known one meets half, if it does."""
        last = i == F.size("months") - 1
        after = F.get("months", F.when(last, 0).otherwise(i + 1))
        a, b, half = month["ndvi"], after["ndvi"], F.col("half")
        span = after["month"] + F.when(last, 12).otherwise(0) - month["month"]
        return F.when((a != b) & (F.least(a, b) <= half) & (half <= F.greatest(a, b)), month["month"] + (half - a) / (b - a) * span)

    year = F.lit(12.0)
    places = F.array_compact(F.transform("months", crossing))
    before = F.array_min(F.transform(places, lambda p: F.pmod(F.col("peak_month") - p, year)))
    after = F.array_min(F.transform(places, lambda p: F.pmod(p - F.col("peak_month"), year)))
    in_year = lambda p: F.when(p < 1, p + 12).when(p >= 13, p - 12).otherwise(p)
    seasons = curves.withColumns({"_before": before, "_after": after}).select(
        "site_id", "decade", "n_months", "peak_month", in_year(F.col("peak_month") - F.col("_before")).alias("season_start"),
        in_year(F.col("peak_month") + F.col("_after")).alias("season_end"), (F.col("_before") + F.col("_after")).alias("length"))
    earlier = F.lag(F.struct("decade", "season_start")).over(Window.partitionBy("site_id").orderBy("decade"))
    moved = F.pmod(F.col("season_start") - earlier["season_start"] + 6, year) - 6
    return seasons.withColumn("shift", F.when(earlier["decade"] == F.col("decade") - 10, moved))


def land_cover_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and classification scheme: how many plots moved from which class in
    their first classified year to which in their last, and their share."""
    t = Tables(spark, data_dir)
    ends = []
    for k in range(1, 6):
        known = F.when(F.col(f"lc_type{k}").isNotNull(), F.col("img_date"))
        ends += [F.min_by(f"lc_type{k}", known).alias(f"_from{k}"), F.max_by(f"lc_type{k}", known).alias(f"_to{k}")]
    plots = t.sample_plots.select(F.col("plot_key").alias("location"), "site_id")
    moves = t.land_cover.groupBy("location").agg(*ends).join(plots, "location").select("site_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("scheme"), F.col(f"_from{k}").alias("from_class"), F.col(f"_to{k}").alias("to_class"))
        for k in range(1, 6)])))
    counted = moves.where("from_class IS NOT NULL").groupBy("site_id", "scheme", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("n_plots"))
    return counted.withColumn("share", F.col("n_plots") / F.sum("n_plots").over(Window.partitionBy("site_id", "scheme")))


def _mode_smallest(c: str) -> F.Column:
    """Most frequent non-NULL value; the smallest value wins a tie."""
    return F.mode(c, deterministic=True)


# SQL statements (DuckDB, tables as views) stating what some of these jobs return.
CLEAN_OBSERVATIONS_SQL = """
SELECT _SAMPLE_KEY AS loc_id,
       CAST(make_date(CAST(trim(split_part(trim(_IMG_DATE), ',', 1)) AS INTEGER), 1, 1)
            + (CAST(trim(split_part(trim(_IMG_DATE), ',', 2)) AS INTEGER) - 1) AS DATE) AS date,
       _IMG_ID AS img_id,
       arg_max(CASE WHEN (CAST(NDVI_0_0 AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE NDVI_0_0 END,
               (CASE WHEN (CAST(NDVI_0_0 AS VARCHAR) ILIKE '%nan%') OR NDVI_0_0 IS NULL THEN 0 ELSE 1 END,
                coalesce(CASE WHEN (CAST(NDVI_0_0 AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE NDVI_0_0 END, 0),
                CASE WHEN (CAST(EVI_0_0 AS VARCHAR) ILIKE '%nan%') OR EVI_0_0 IS NULL THEN 0 ELSE 1 END,
                coalesce(CASE WHEN (CAST(EVI_0_0 AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE EVI_0_0 END, 0))) AS ndvi,
       arg_max(CASE WHEN (CAST(EVI_0_0 AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE EVI_0_0 END,
               (CASE WHEN (CAST(NDVI_0_0 AS VARCHAR) ILIKE '%nan%') OR NDVI_0_0 IS NULL THEN 0 ELSE 1 END,
                coalesce(CASE WHEN (CAST(NDVI_0_0 AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE NDVI_0_0 END, 0),
                CASE WHEN (CAST(EVI_0_0 AS VARCHAR) ILIKE '%nan%') OR EVI_0_0 IS NULL THEN 0 ELSE 1 END,
                coalesce(CASE WHEN (CAST(EVI_0_0 AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE EVI_0_0 END, 0))) AS evi
FROM veg_exports
GROUP BY ALL
"""

REGIONAL_MEDIAN_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL})
SELECT p.site_id, o.date, median(o.ndvi) AS ndvi, median(o.evi) AS evi,
       count(DISTINCT o.loc_id) AS n_plots
FROM obs o JOIN sample_plots p ON o.loc_id = p.plot_key
GROUP BY ALL
"""

VEGETATION_ANOMALY_SQL = f"""
WITH daily AS ({REGIONAL_MEDIAN_SQL}),
monthly AS (SELECT site_id, last_day(date) AS period, median(ndvi) AS ndvi FROM daily GROUP BY ALL),
bounds AS (SELECT site_id, date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi
           FROM daily GROUP BY site_id),
spine AS (SELECT site_id, last_day(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE))
                 AS period FROM bounds),
series AS (SELECT s.site_id, s.period, m.ndvi FROM spine s LEFT JOIN monthly m USING (site_id, period)),
mu AS (SELECT site_id, avg(ndvi) AS mu FROM series GROUP BY site_id)
SELECT site_id, period, ndvi, mu, greatest(ndvi, mu) AS abv, least(ndvi, mu) AS bel
FROM series JOIN mu USING (site_id)
"""

FIT_NORMAL_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL})
SELECT loc_id, count(ndvi) AS n, avg(ndvi) AS mean, stddev_pop(ndvi) AS sd FROM obs GROUP BY loc_id
"""

MISSING_MONTHS_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
site_obs AS (SELECT p.site_id, o.date, o.ndvi FROM obs o JOIN sample_plots p ON o.loc_id = p.plot_key),
years AS (SELECT site_id, unnest(range(min(year(date)), max(year(date)) + 1)) AS year
          FROM site_obs GROUP BY site_id),
spine AS (SELECT site_id, year, unnest(range(1, 13)) AS month FROM years),
usable AS (SELECT DISTINCT site_id, year(date) AS year, month(date) AS month
           FROM site_obs WHERE ndvi IS NOT NULL)
SELECT s.site_id, CAST(s.year AS INTEGER) AS year, CAST(s.month AS INTEGER) AS month
FROM spine s ANTI JOIN usable u USING (site_id, year, month)
"""

MINMAX_NORMALIZE_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
rng AS (SELECT loc_id, min(ndvi) AS lo, max(ndvi) AS hi FROM obs GROUP BY loc_id)
SELECT loc_id, date, img_id, ndvi,
       CASE WHEN hi = lo THEN NULL ELSE (ndvi - lo) / (hi - lo) END AS scaled
FROM obs JOIN rng USING (loc_id)
"""


def _land_cover_mode_sql(k: int) -> str:
    """Most frequent non-NULL class of scheme k per location, smallest on a tie."""
    return f"""mode_{k} AS (
  SELECT location, v AS mode_{k} FROM (
    SELECT location, lc_type{k} AS v,
           row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, lc_type{k}) AS r
    FROM lc WHERE lc_type{k} IS NOT NULL GROUP BY location, lc_type{k})
  WHERE r = 1)"""


LAND_COVER_SUMMARY_SQL = (
    "WITH lc AS (SELECT DISTINCT * FROM land_cover),\n"
    "base AS (SELECT location, count(DISTINCT img_date) AS n_years, "
    + ", ".join(f"count(DISTINCT lc_type{k}) AS n_distinct_{k}" for k in range(1, 6))
    + " FROM lc GROUP BY location),\n"
    + ",\n".join(_land_cover_mode_sql(k) for k in range(1, 6))
    + "\nSELECT b.location, p.elevation, b.n_years, "
    + ", ".join(f"b.n_distinct_{k}, m{k}.mode_{k}" for k in range(1, 6))
    + "\nFROM base b LEFT JOIN sample_plots p ON p.plot_key = b.location "
    + " ".join(f"LEFT JOIN mode_{k} m{k} ON m{k}.location = b.location" for k in range(1, 6))
    + "\n"
)

DECADE_FEATURES_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
f AS (SELECT loc_id, date, img_id, CAST(dayofyear(date) AS INTEGER) AS doy,
             CAST(year(date) AS INTEGER) AS year,
             CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade,
             (dayofyear(date) - 1)
               / CAST(make_date(year(date) + 1, 1, 1) - make_date(year(date), 1, 1) AS DOUBLE)
               AS year_fraction
      FROM obs)
SELECT loc_id, date, img_id, doy, year, decade, year_fraction, year + year_fraction AS decimal_year,
       year + year_fraction - decade AS decade_position
FROM f
"""

RESAMPLE_MONTHLY_SQL = f"""
WITH daily AS ({REGIONAL_MEDIAN_SQL}),
bounds AS (SELECT site_id, date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi
           FROM daily GROUP BY site_id),
spine AS (SELECT site_id, last_day(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE))
                 AS period FROM bounds),
agg AS (SELECT site_id, last_day(date) AS period, median(ndvi) AS median, avg(ndvi) AS mean,
               sum(ndvi) AS sum, count(ndvi) AS n FROM daily GROUP BY ALL)
SELECT s.site_id, s.period, a.median, a.mean, coalesce(a.sum, 0) AS sum, coalesce(a.n, 0) AS n
FROM spine s LEFT JOIN agg a USING (site_id, period)
"""

TRIM_SERIES_SQL = f"""
WITH a AS ({VEGETATION_ANOMALY_SQL}),
e AS (SELECT site_id, min(period) AS lo, max(period) AS hi FROM a GROUP BY site_id)
SELECT site_id, period, ndvi FROM a JOIN e USING (site_id)
WHERE period > lo AND period < hi AND ndvi IS NOT NULL
"""

BASELINE_DEPARTURE_SQL = f"""
WITH m AS ({RESAMPLE_MONTHLY_SQL}),
yearly AS (SELECT site_id, CAST(year(period) AS INTEGER) AS year, median(median) AS value
           FROM m GROUP BY ALL),
obs AS ({CLEAN_OBSERVATIONS_SQL}),
base AS (SELECT p.site_id, avg(o.ndvi) AS baseline
         FROM obs o JOIN sample_plots p ON o.loc_id = p.plot_key GROUP BY p.site_id)
SELECT y.site_id, y.year, y.value, b.baseline,
       CASE WHEN y.value IS NULL THEN NULL ELSE y.value >= b.baseline END AS above,
       greatest(y.value, b.baseline) AS abv, least(y.value, b.baseline) AS bel
FROM yearly y LEFT JOIN base b USING (site_id)
"""

ENRICH_OBSERVATIONS_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
lc AS (SELECT DISTINCT * FROM land_cover)
SELECT o.loc_id, o.date, o.img_id, o.ndvi, p.site_id, p.elevation, lc.lc_type1, lc.lc_type2,
       lc.lc_type3, lc.lc_type4, lc.lc_type5
FROM obs o LEFT JOIN sample_plots p ON p.plot_key = o.loc_id
LEFT JOIN lc ON lc.location = o.loc_id AND year(lc.img_date) = year(o.date)
"""

# 100 grid points on [-0.2, 0.5]; the density's constant factor cancels in the scaling.
DENSITY_CURVES_SQL = f"""
WITH f AS ({FIT_NORMAL_SQL}),
g AS (SELECT f.loc_id, t.k, -0.2 + 0.7 * t.k / 99 AS grid, f.mean, f.sd
      FROM f, range(100) t(k) WHERE f.sd IS NOT NULL AND f.sd > 0),
z AS (SELECT *, pow((grid - mean) / sd, 2) AS z2 FROM g),
p AS (SELECT *, exp(-0.5 * (z2 - min(z2) OVER (PARTITION BY loc_id))) AS pk FROM z)
SELECT loc_id, CAST(k AS INTEGER) AS k, grid, pk / sqrt(sum(pk * pk) OVER (PARTITION BY loc_id)) AS density
FROM p
"""

# Percentiles 5, 50 and 95; plots within 0.01 of each, the first two by loc_id.
REPRESENTATIVE_POINTS_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
fits AS (SELECT loc_id, avg(ndvi) AS m, stddev_pop(ndvi) AS sd FROM obs GROUP BY loc_id
         HAVING count(ndvi) > 0),
sf AS (SELECT p.site_id, f.* FROM fits f JOIN sample_plots p ON p.plot_key = f.loc_id),
pct AS (SELECT site_id, quantile_cont(m, 0.05) AS p5, quantile_cont(m, 0.5) AS p50,
               quantile_cont(m, 0.95) AS p95, median(sd) AS median_sd FROM sf GROUP BY site_id),
targets AS (SELECT site_id, 5 AS percentile, p5 AS target, median_sd FROM pct
            UNION ALL SELECT site_id, 50, p50, median_sd FROM pct
            UNION ALL SELECT site_id, 95, p95, median_sd FROM pct),
cand AS (SELECT t.site_id, t.percentile, t.target, s.loc_id, s.m AS plot_mean, t.median_sd,
                row_number() OVER (PARTITION BY t.site_id, t.percentile ORDER BY s.loc_id) AS r
         FROM targets t JOIN sf s ON s.site_id = t.site_id AND abs(s.m - t.target) <= 0.01)
SELECT c.site_id, CAST(c.percentile AS INTEGER) AS percentile, c.target, c.loc_id, c.plot_mean,
       p.latitude, p.longitude, c.median_sd
FROM cand c JOIN sample_plots p ON p.plot_key = c.loc_id
WHERE c.r <= 2
"""

LAND_COVER_CHANGE_SQL = """
WITH long AS (
  SELECT location, img_date, unnest([1, 2, 3, 4, 5]) AS scheme,
         unnest([lc_type1, lc_type2, lc_type3, lc_type4, lc_type5]) AS class FROM land_cover),
ends AS (SELECT location, scheme, arg_min(class, img_date) AS from_class, arg_max(class, img_date) AS to_class
         FROM long WHERE class IS NOT NULL GROUP BY ALL),
n AS (SELECT site_id, scheme, from_class, to_class, count(*) AS n_plots
      FROM ends JOIN sample_plots p ON p.plot_key = location GROUP BY ALL)
SELECT *, n_plots / sum(n_plots) OVER (PARTITION BY site_id, scheme) AS share FROM n
"""

SEASON_TIMING_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
m AS (SELECT p.site_id, CAST(year(o.date) // 10 * 10 AS INTEGER) AS decade, month(o.date) AS month, median(o.ndvi) AS v
      FROM obs o JOIN sample_plots p ON o.loc_id = p.plot_key WHERE o.ndvi IS NOT NULL GROUP BY ALL),
c AS (SELECT site_id, decade, count(*) AS n_months, (min(v) + max(v)) / 2 AS half, min(v) < max(v) AS varied
      FROM m GROUP BY ALL),
peaks AS (SELECT site_id, decade, month AS peak FROM m
          QUALIFY row_number() OVER (PARTITION BY site_id, decade ORDER BY v DESC, month) = 1),
twice AS (SELECT site_id, decade, month + k AS spot, v FROM m, (VALUES (-12), (0), (12), (24)) AS years (k)),
lines AS (SELECT *, lead(spot) OVER w AS spot2, lead(v) OVER w AS v2 FROM twice WINDOW w AS (PARTITION BY site_id, decade ORDER BY spot)),
places AS (SELECT l.site_id, l.decade, spot + (half - v) / (v2 - v) * (spot2 - spot) AS place
           FROM lines l JOIN c USING (site_id, decade) WHERE v <> v2 AND half BETWEEN least(v, v2) AND greatest(v, v2)),
ends AS (SELECT site_id, decade, max(place) FILTER (place < peak) AS first, min(place) FILTER (place > peak) AS last
         FROM places JOIN peaks USING (site_id, decade) GROUP BY ALL),
s AS (SELECT site_id, decade, n_months, CAST(peak AS INTEGER) AS peak_month,
             CASE WHEN first < 1 THEN first + 12 ELSE first END AS season_start,
             CASE WHEN last >= 13 THEN last - 12 ELSE last END AS season_end, last - first AS length
      FROM c JOIN peaks USING (site_id, decade) LEFT JOIN ends USING (site_id, decade)),
d AS (SELECT s.*, s.season_start - b.season_start AS moved
      FROM s LEFT JOIN s b ON b.site_id = s.site_id AND b.decade = s.decade - 10)
SELECT * EXCLUDE (moved), CASE WHEN moved < -6 THEN moved + 12 WHEN moved >= 6 THEN moved - 12 ELSE moved END AS shift
FROM d
"""
