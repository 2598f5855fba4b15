"""Observed-climate jobs: yearly and seasonal site climate, anomalies,
winter severity, per-plot resampling and climate normals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.functions.columns import (in_month_range, meteorological_season_name,
                                        meteorological_season_start, season_of_quarter)
from ecospark.operators import stats
from ecospark.operators import timeseries as ts
from ecospark.plans import common
from ecospark.plans.vegetation import VEGETATION_ANOMALY_SQL
from ecospark.sources.tables import Tables

YEARLY_VARS = ("tmmn", "tmmx", "tmean", "pr", "pdsi")


def climate_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly observed climate per site, each variable clamped against its
    long-run mean (mu, abv = greatest(value, mu), bel = least(value, mu))."""
    yearly = common.yearly_site_climate(Tables(spark, data_dir))
    long = ts.unpivot_measures(yearly, ["site_id", "year_end"], YEARLY_VARS)
    return ts.clamp_to_mean(long, ["site_id", "variable"], "value", "mu").select(
        "site_id", "year_end", "variable", "value", "mu", "abv", "bel")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of each site's yearly climate variables (population deviation);
    0 for a constant variable, NULL for a missing value."""
    yearly = common.yearly_site_climate(Tables(spark, data_dir))
    long = ts.unpivot_measures(yearly, ["site_id", "year_end"], YEARLY_VARS)
    st = long.groupBy("site_id", "variable").agg(F.avg("value").alias("_m"),
                                                 F.stddev_pop("value").alias("_s"))
    z = F.when(F.col("value").isNull(), None).when(F.col("_s") == 0, 0.0).otherwise(
        (F.col("value") - F.col("_m")) / F.col("_s"))
    return long.join(st, ["site_id", "variable"], "left").select(
        "site_id", "year_end", "variable", "value", z.alias("z"))


def _monthly_long(t: Tables) -> DataFrame:
    monthly = common.monthly_site_climate(t)
    return ts.unpivot_measures(monthly, ["site_id", "img_date"], common.CLIMATE_VARS)


def seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and meteorological season (December joins the next winter):
    median, mean, min and max of the monthly site climate."""
    long = _monthly_long(Tables(spark, data_dir))
    start = meteorological_season_start("img_date")
    return long.groupBy("site_id", start.alias("season_start"), "variable").agg(
        F.median("value").alias("median"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count("value").alias("n")).select(
        "site_id", meteorological_season_name("season_start").alias("season"), "season_start",
        "variable", "median", "mean", "min", "max", "n")


def warm_season_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: median monthly climate over March-November, and the
    mean of those yearly medians."""
    long = _monthly_long(Tables(spark, data_dir)).filter(
        F.month("img_date").between(3, 11))
    yearly = long.groupBy("site_id", F.year("img_date").alias("year"), "variable").agg(
        F.median("value").alias("warm_median"))
    means = yearly.groupBy("site_id", "variable").agg(F.avg("warm_median").alias("long_run_mean"))
    return yearly.join(means, ["site_id", "variable"]).select(
        "site_id", "year", "variable", "warm_median", "long_run_mean")


def herd_winter_job(spark: SparkSession, data_dir: str, closed: str = "right") -> DataFrame:
    """Per site and winter Y (after 1 October Y up to 30 April Y+1): median
    monthly minimum temperature beside the livestock count of year Y.

    ``closed='both'`` also counts dates on 1 October. Y runs from the first to
    the second-last year of the site's climate data.
    """
    t = Tables(spark, data_dir)
    monthly = common.monthly_site_climate(t).select("site_id", "img_date", "tmmn")
    y = F.year("img_date")
    start = F.make_date(y, F.lit(10), F.lit(1))
    after_start = (F.col("img_date") >= start) if closed == "both" else (F.col("img_date") > start)
    winter = (F.when(after_start, y)
              .when(F.col("img_date") <= F.make_date(y, F.lit(4), F.lit(30)), y - 1))
    years = monthly.groupBy("site_id").agg(F.min(y).alias("_lo"), (F.max(y) - 1).alias("_hi"))
    spine = ts.year_spine(years, ["site_id"], "_lo", "_hi", "winter_year")
    per_winter = monthly.withColumn("winter_year", winter).filter(
        F.col("winter_year").isNotNull()).groupBy("site_id", "winter_year").agg(
        F.median("tmmn").alias("winter_tmmn"), F.count("tmmn").alias("n_months"))
    herd = t.herd_counts.groupBy("site_id", F.col("year").alias("winter_year")).agg(
        F.max("livestock").alias("livestock"))
    return (spine.join(per_winter, ["site_id", "winter_year"], "left")
            .join(herd, ["site_id", "winter_year"], "left")
            .select("site_id", F.col("winter_year").cast("int"), "winter_tmmn",
                    F.coalesce("n_months", F.lit(0)).alias("n_months"), "livestock"))


def drought_impact_job(spark: SparkSession, data_dir: str, threshold: float = -2.0) -> DataFrame:
    """Per site and drought: how long and severe it was, how much greenness it
    cost, and how many months later the vegetation was back to normal.

    A drought is an unbroken run of months whose median drought index is at
    ``threshold`` or below. Greenness is compared with the site's mean of the same
    calendar month. ``recovery_months`` is known only for droughts that cost some.
    """
    t = Tables(spark, data_dir)
    index = common.monthly_site_climate(t).select("site_id", F.trunc("img_date", "month").alias("month"), F.round("pdsi", 3).alias("pdsi"))
    same_month = Window.partitionBy("site_id", F.month("period"))
    greenness = common.monthly_site_ndvi(t).select(
        "site_id", F.trunc("period", "month").alias("month"), (F.col("ndvi") - F.avg("ndvi").over(same_month)).alias("departure"))
    # One row per site and month that either series knows: a few hundred per site.
    months = index.unionByName(greenness, allowMissingColumns=True).groupBy("site_id", "month").agg(
        F.max("pdsi").alias("pdsi"), F.max("departure").alias("departure"))

    number = F.year("month") * 12 + F.month("month")
    dry = F.col("pdsi") <= threshold
    by_month = Window.partitionBy("site_id")
    later = by_month.orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    normal = F.last(F.when(F.col("departure") >= 0, number), ignorenulls=True).over(later)
    # Within a run, months and dry months so far grow alike.
    run = number - F.count(F.when(dry, 1)).over(by_month.orderBy("month"))
    droughts = months.select("site_id", "month", "pdsi", "departure", number.alias("number"), normal.alias("normal"), run.alias("run")).where(
        dry).groupBy("site_id", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("n_months"),
        F.min("pdsi").alias("min_pdsi"), F.avg("departure").alias("ndvi_departure"),
        F.max_by(F.col("normal") - F.col("number"), "month").alias("_wait"))
    return droughts.select("site_id", "first_month", "last_month", "n_months", "min_pdsi", "ndvi_departure",
                           F.when(F.col("ndvi_departure") < 0, F.col("_wait")).cast("long").alias("recovery_months"))


def winter_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: does the herd shrink after cold winters, and which winter cost most?

    A winter counts when its temperature and the livestock of its year and the
    next are known. r and slope (per degree C) relate the relative change of the
    herd to the winter's median minimum temperature.
    """
    winters = herd_winter_job(spark, data_dir).where("winter_tmmn IS NOT NULL AND livestock <> 0")
    after = Tables(spark, data_dir).herd_counts.groupBy("site_id", (F.col("year") - 1).alias("winter_year")).agg(
        F.max("livestock").alias("_next")).where("_next IS NOT NULL")
    rows = winters.join(after, ["site_id", "winter_year"]).select(
        "site_id", "winter_year", "winter_tmmn", (F.col("_next") / F.col("livestock") - 1).alias("change"))
    warm, change = F.col("winter_tmmn"), F.col("change")
    varied = F.min(warm) < F.max(warm)
    worst = F.min(F.struct(change.alias("change"), "winter_year"))
    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_winters"),
        F.when(varied & (F.min(change) < F.max(change)), stats.pearson("winter_tmmn", "change")).alias("r"),
        F.when(varied, F.try_divide(F.covar_pop(warm, change), F.var_pop(warm))).alias("slope"), worst.alias("_w")
    ).select("site_id", "n_winters", "r", "slope", F.col("_w.winter_year").alias("worst_winter"),
             F.col("_w.change").alias("worst_change"))


def resample_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plot and year over the plot's own span: mean temperatures and drought
    index, summed precipitation (0 for none) and months with any value."""
    rows = common.climate_rows(Tables(spark, data_dir))
    any_value = F.coalesce(*[F.col(v) for v in common.CLIMATE_VARS]).isNotNull()
    out = ts.resample(rows, ["PlotKey"], "img_date", {
        "tmmn": F.avg("tmmn"), "tmmx": F.avg("tmmx"), "pr": F.sum("pr"), "pdsi": F.avg("pdsi"),
        "n_months": F.count(F.when(any_value, 1))}, freq="year", zero_fill=["pr"])
    return out.select("PlotKey", F.col("period").alias("year_end"), "tmmn", "tmmx", "pr", "pdsi",
                      F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"))


def seasonal_climate_by_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plot, season (JFM, AMJ, JAS, OND and the site's growing season GS)
    and year: summed precipitation and mean temperatures and drought index."""
    t = Tables(spark, data_dir)
    rows = common.climate_rows(t)
    sites = t.study_sites.select("site_id", "season_start_month", "season_end_month")
    plots = t.sample_plots.select(F.col("plot_key").alias("PlotKey"), "site_id").join(sites, "site_id")
    m = F.month("img_date")
    gs = F.when(in_month_range(m, "season_start_month", "season_end_month"), F.lit("GS"))
    labelled = rows.join(plots, "PlotKey", "left").select(
        "PlotKey", F.year("img_date").alias("year"), *common.CLIMATE_VARS,
        F.explode(F.array_compact(F.array(season_of_quarter(m), gs))).alias("season"))
    return labelled.groupBy("PlotKey", "season", "year").agg(
        F.avg("tmmn").alias("tmmn"), F.avg("tmmx").alias("tmmx"), F.sum("pr").alias("pr"),
        F.avg("pdsi").alias("pdsi"), F.count(F.lit(1)).alias("n_months")).select(
        "PlotKey", "season", "year", "tmmn", "tmmx", "pr", "pdsi", "n_months")


def climate_normals_job(spark: SparkSession, data_dir: str, offset_years: int = 29,
                        first_target: int = 1990, last_target: int = 2022) -> DataFrame:
    """Per plot, target year Y and variable: n, mean and population deviation
    of the monthly values in [1 Jan (Y - offset_years), 1 Jan Y).

    Monthly rows are first reduced to yearly moments (n, mean, M2); each year's
    moments are then sent to the target years whose window holds it and merged
    about the joint mean, which keeps constant series at zero, so the data is copied ``offset_years`` times per year rather
    than per month.
    """
    rows = common.climate_rows(Tables(spark, data_dir))
    long = ts.unpivot_measures(rows, ["PlotKey", "img_date"], common.CLIMATE_VARS).filter(
        F.col("value").isNotNull())
    yearly = long.groupBy("PlotKey", "variable", F.year("img_date").alias("yr")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_m"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("_m2"))
    lo = F.greatest(F.col("yr") + 1, F.lit(first_target))
    hi = F.least(F.col("yr") + offset_years, F.lit(last_target))
    spread = yearly.filter(lo <= hi).select(
        "PlotKey", "variable", "_n", "_m", "_m2",
        F.explode(F.sequence(lo, hi)).alias("target_year"))
    merged = spread.groupBy("PlotKey", "target_year", "variable").agg(
        F.sum("_n").alias("n"), (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_mean"),
        F.collect_list(F.struct("_n", "_m", "_m2")).alias("_years"))
    mean = F.col("_mean")
    m2 = F.aggregate("_years", F.lit(0.0), lambda acc, y: (
        acc + y["_m2"] + y["_n"] * (y["_m"] - mean) * (y["_m"] - mean)))
    return merged.select("PlotKey", F.col("target_year").cast("int"), "variable", "n",
                         mean.alias("mean"),
                         F.sqrt(m2 / F.col("n")).alias("std_pop"))


# SQL statements (DuckDB, tables as views) stating what some of these jobs return.
SCALED_CLIMATE_SQL = """
SELECT DISTINCT PlotKey, img_date,
       CASE WHEN CAST(tmmn AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tmmn END * 0.1 AS tmmn,
       CASE WHEN CAST(tmmx AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tmmx END * 0.1 AS tmmx,
       CASE WHEN CAST(pr AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE pr END AS pr,
       CASE WHEN CAST(pdsi AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE pdsi END * 0.01 AS pdsi
FROM climate_exports
"""

CLIMATE_NORMALS_SQL = f"""
WITH c AS ({SCALED_CLIMATE_SQL}),
long AS (UNPIVOT c ON tmmn, tmmx, pr, pdsi INTO NAME variable VALUE value),
targets AS (SELECT unnest(range(1990, 2023)) AS target_year)
SELECT PlotKey, CAST(target_year AS INTEGER) AS target_year, variable, count(value) AS n,
       avg(value) AS mean, stddev_pop(value) AS std_pop
FROM long JOIN targets
  ON img_date >= make_date(CAST(target_year AS INTEGER) - 29, 1, 1)
 AND img_date < make_date(CAST(target_year AS INTEGER), 1, 1)
WHERE value IS NOT NULL
GROUP BY ALL
"""

HERD_WINTER_SQL = f"""
WITH c AS ({SCALED_CLIMATE_SQL}),
monthly AS (SELECT p.site_id, c.img_date, median(c.tmmn) AS tmmn
            FROM c JOIN sample_plots p ON p.plot_key = c.PlotKey GROUP BY ALL),
years AS (SELECT site_id, unnest(range(min(year(img_date)), max(year(img_date)))) AS winter_year
          FROM monthly GROUP BY site_id),
winters AS (SELECT y.site_id, y.winter_year, median(m.tmmn) AS winter_tmmn, count(m.tmmn) AS n_months
            FROM years y LEFT JOIN monthly m
              ON m.site_id = y.site_id
             AND m.img_date > make_date(CAST(y.winter_year AS INTEGER), 10, 1)
             AND m.img_date <= make_date(CAST(y.winter_year AS INTEGER) + 1, 4, 30)
            GROUP BY ALL),
herd AS (SELECT site_id, year, max(livestock) AS livestock FROM herd_counts GROUP BY ALL)
SELECT w.site_id, CAST(w.winter_year AS INTEGER) AS winter_year, w.winter_tmmn, w.n_months,
       h.livestock
FROM winters w LEFT JOIN herd h ON h.site_id = w.site_id AND h.year = w.winter_year
"""

MONTHLY_SITE_CLIMATE_SQL = f"""
SELECT p.site_id, c.img_date, median(c.tmmn) AS tmmn, median(c.tmmx) AS tmmx, median(c.pr) AS pr,
       median(c.pdsi) AS pdsi
FROM ({SCALED_CLIMATE_SQL}) c JOIN sample_plots p ON p.plot_key = c.PlotKey
GROUP BY ALL
"""

YEARLY_SITE_CLIMATE_SQL = f"""
WITH monthly AS ({MONTHLY_SITE_CLIMATE_SQL}),
spine AS (SELECT site_id, unnest(range(min(year(img_date)), max(year(img_date)) + 1)) AS yr
          FROM monthly GROUP BY site_id),
agg AS (SELECT site_id, year(img_date) AS yr, avg(tmmn) AS tmmn, avg(tmmx) AS tmmx, sum(pr) AS pr,
               avg(pdsi) AS pdsi FROM monthly GROUP BY ALL)
SELECT s.site_id, make_date(CAST(s.yr AS INTEGER), 12, 31) AS year_end, a.tmmn, a.tmmx,
       (a.tmmn + a.tmmx) / 2 AS tmean, coalesce(a.pr, 0) AS pr, a.pdsi
FROM spine s LEFT JOIN agg a USING (site_id, yr)
"""

# One row per site, year and variable, NULL values kept.
_YEARLY_LONG_SQL = " UNION ALL ".join(
    f"SELECT site_id, year_end, '{v}' AS variable, {v} AS value FROM y"
    for v in ("tmmn", "tmmx", "tmean", "pr", "pdsi"))

CLIMATE_ANOMALY_SQL = f"""
WITH y AS ({YEARLY_SITE_CLIMATE_SQL}),
long AS ({_YEARLY_LONG_SQL}),
m AS (SELECT *, avg(value) OVER (PARTITION BY site_id, variable) AS mu FROM long)
SELECT site_id, year_end, variable, value, mu, greatest(value, mu) AS abv, least(value, mu) AS bel
FROM m
"""

STANDARDIZE_SQL = f"""
WITH y AS ({YEARLY_SITE_CLIMATE_SQL}),
long AS ({_YEARLY_LONG_SQL}),
m AS (SELECT *, avg(value) OVER (PARTITION BY site_id, variable) AS mean,
             stddev_pop(value) OVER (PARTITION BY site_id, variable) AS sd FROM long)
SELECT site_id, year_end, variable, value,
       CASE WHEN value IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - mean) / sd END AS z
FROM m
"""

SEASONAL_STATS_SQL = f"""
WITH monthly AS ({MONTHLY_SITE_CLIMATE_SQL}),
s AS (SELECT *, CAST(date_trunc('quarter', img_date + INTERVAL 1 MONTH) - INTERVAL 1 MONTH AS DATE)
                AS season_start FROM monthly),
long AS (UNPIVOT s ON tmmn, tmmx, pr, pdsi INTO NAME variable VALUE value)
SELECT site_id,
       CASE month(season_start) WHEN 12 THEN 'DJF' WHEN 3 THEN 'MAM' WHEN 6 THEN 'JJA' ELSE 'SON' END
         AS season,
       season_start, variable, median(value) AS median, avg(value) AS mean, min(value) AS min,
       max(value) AS max, count(value) AS n
FROM long GROUP BY ALL
"""

WARM_SEASON_MEDIAN_SQL = f"""
WITH monthly AS ({MONTHLY_SITE_CLIMATE_SQL}),
long AS (UNPIVOT (SELECT * FROM monthly WHERE month(img_date) BETWEEN 3 AND 11)
         ON tmmn, tmmx, pr, pdsi INTO NAME variable VALUE value),
yearly AS (SELECT site_id, CAST(year(img_date) AS INTEGER) AS year, variable,
                  median(value) AS warm_median FROM long GROUP BY ALL)
SELECT site_id, year, variable, warm_median,
       avg(warm_median) OVER (PARTITION BY site_id, variable) AS long_run_mean
FROM yearly
"""

RESAMPLE_BY_LOCATION_SQL = f"""
WITH c AS ({SCALED_CLIMATE_SQL}),
spine AS (SELECT PlotKey, unnest(range(min(year(img_date)), max(year(img_date)) + 1)) AS yr
          FROM c GROUP BY PlotKey),
agg AS (SELECT PlotKey, year(img_date) AS yr, avg(tmmn) AS tmmn, avg(tmmx) AS tmmx, sum(pr) AS pr,
               avg(pdsi) AS pdsi,
               count(*) FILTER (WHERE tmmn IS NOT NULL OR tmmx IS NOT NULL OR pr IS NOT NULL
                                OR pdsi IS NOT NULL) AS n_months
        FROM c GROUP BY ALL)
SELECT s.PlotKey, make_date(CAST(s.yr AS INTEGER), 12, 31) AS year_end, a.tmmn, a.tmmx,
       coalesce(a.pr, 0) AS pr, a.pdsi, coalesce(a.n_months, 0) AS n_months
FROM spine s LEFT JOIN agg a USING (PlotKey, yr)
"""

SEASONAL_CLIMATE_BY_PLOT_SQL = f"""
WITH c AS ({SCALED_CLIMATE_SQL}),
r AS (SELECT c.*, month(c.img_date) AS m, CAST(year(c.img_date) AS INTEGER) AS year,
             st.season_start_month AS gs0, st.season_end_month AS gs1
      FROM c LEFT JOIN sample_plots p ON p.plot_key = c.PlotKey
      LEFT JOIN study_sites st ON st.site_id = p.site_id),
seasons AS (
  SELECT r.*, q.season
  FROM r JOIN (VALUES ('JFM', 1, 3), ('AMJ', 4, 6), ('JAS', 7, 9), ('OND', 10, 12)) q(season, lo, hi)
    ON r.m BETWEEN q.lo AND q.hi
  UNION ALL
  SELECT r.*, 'GS' AS season FROM r
  WHERE CASE WHEN gs0 <= gs1 THEN m BETWEEN gs0 AND gs1 ELSE m >= gs0 OR m <= gs1 END)
SELECT PlotKey, season, year, avg(tmmn) AS tmmn, avg(tmmx) AS tmmx, sum(pr) AS pr,
       avg(pdsi) AS pdsi, count(*) AS n_months
FROM seasons GROUP BY PlotKey, season, year
"""

WINTER_LOSS_SQL = f"""
WITH w AS ({HERD_WINTER_SQL}),
herd AS (SELECT site_id, year, max(livestock) AS livestock FROM herd_counts GROUP BY ALL),
c AS (SELECT w.site_id, w.winter_year, w.winter_tmmn AS t, n.livestock / w.livestock::DOUBLE - 1 AS change
      FROM w JOIN herd n ON n.site_id = w.site_id AND n.year = w.winter_year + 1
      WHERE w.winter_tmmn IS NOT NULL AND w.livestock <> 0 AND n.livestock IS NOT NULL)
SELECT site_id, count(*) AS n_winters,
       CASE WHEN min(t) < max(t) AND min(change) < max(change) THEN corr(change, t) END AS r,
       CASE WHEN min(t) < max(t) THEN regr_slope(change, t) END AS slope,
       arg_min(winter_year, (change, winter_year)) AS worst_winter, min(change) AS worst_change
FROM c GROUP BY site_id
"""

DROUGHT_IMPACT_SQL = f"""
WITH climate AS ({MONTHLY_SITE_CLIMATE_SQL}),
dry AS (SELECT site_id, CAST(img_date AS DATE) AS month, round(pdsi, 3) AS pdsi FROM climate WHERE round(pdsi, 3) <= -2),
runs AS (SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY site_id ORDER BY month) AS INTEGER)) AS run FROM dry),
greenness AS (SELECT site_id, CAST(date_trunc('month', period) AS DATE) AS month,
                     ndvi - avg(ndvi) OVER (PARTITION BY site_id, month(period)) AS departure
              FROM ({VEGETATION_ANOMALY_SQL})),
d AS (SELECT r.site_id, min(r.month) AS first_month, max(r.month) AS last_month, count(*) AS n_months,
             min(r.pdsi) AS min_pdsi, avg(g.departure) AS ndvi_departure
      FROM runs r LEFT JOIN greenness g USING (site_id, month) GROUP BY r.site_id, r.run)
SELECT d.*, CASE WHEN ndvi_departure < 0 THEN
         (SELECT date_diff('month', d.last_month, min(g.month)) FROM greenness g
          WHERE g.site_id = d.site_id AND g.month > d.last_month AND g.departure >= 0) END AS recovery_months
FROM d
"""
