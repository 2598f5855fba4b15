"""Climate-model projection jobs: ingest, spatial and monthly means, ensemble
alignment, seasonal statistics across models, trends, and the splice of
projections onto the observed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.operators import ensemble as ens
from ecospark.operators import stats
from ecospark.operators import timeseries as ts
from ecospark.plans import climate, common
from ecospark.session import cut_lineage
from ecospark.sources.runs import encode_name, scan_runs
from ecospark.sources.tables import Tables

SERIES = list(ens.SERIES)


def _clean(t: Tables) -> DataFrame:
    return ens.clean_gcm_rows(t.gcm_rows)


def gcm_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidate raw model rows into one clean table in degrees C and mm/day.

    With ``out_dir`` the table is written there partitioned by scenario and model.
    """
    clean = _clean(Tables(spark, data_dir)).select(
        "site_id", "scenario", "model", "location", "date", "year", "month",
        "tasmin", "tasmax", "pr")
    if out_dir:
        (clean.repartition("scenario", "model").write.mode("overwrite")
         .partitionBy("scenario", "model").parquet(out_dir))
    return clean


def gcm_spatial_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, scenario, model and date: mean of each variable over locations."""
    return ens.spatial_mean(_clean(Tables(spark, data_dir))).select(
        "site_id", "scenario", "model", "date", "tasmin", "tasmax", "pr", "n_locations")


def gcm_files_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Join the CSV files of climate-model runs in ``folder`` and report, per run and
    location, what they lack.

    Scenario and model come from the file names. n_missing counts the months
    without a row between the first and last month of the scenario, n_incomplete
    the dates on which a measure is missing. With ``out_dir`` the joined rows are
    written there by scenario, repeats included.
    """
    rows = scan_runs(spark, folder)
    if out_dir:
        # Names may hold anything, so the table's folders are named as the files are.
        (rows.withColumn("run_scenario", encode_name("scenario")).repartition("run_scenario", "model", F.year("img_date"))
         .write.mode("overwrite").partitionBy("run_scenario").parquet(out_dir))
    month = F.year("img_date") * 12 + F.month("img_date")
    broken = F.greatest(*[F.coalesce(F.isnan(v) | F.col(v).isNull(), F.lit(True)) for v in ens.GCM_VARS])
    # Repeats shrink to one row a date before anything is counted.
    dates = rows.groupBy("scenario", "model", "location", "img_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max(broken).alias("_broken"))
    runs = dates.groupBy("scenario", "model", "location").agg(
        F.sum("_n").alias("n_rows"), F.min("img_date").alias("first_date"), F.max("img_date").alias("last_date"),
        F.count_distinct(month).alias("_months"), F.count(F.when(F.col("_broken"), 1)).alias("n_incomplete"))
    whole = Window.partitionBy("scenario")
    span = F.round(F.months_between(F.trunc(F.max("last_date").over(whole), "month"),
                                    F.trunc(F.min("first_date").over(whole), "month"))) + 1
    return runs.select("scenario", "model", "location", "n_rows", "first_date", "last_date",
                       (span - F.col("_months")).cast("long").alias("n_missing"), "n_incomplete")


# Model variable: the observed variable that it stands for.
OBSERVED = {"tasmin": "tmmn", "tasmax": "tmmx", "pr": "pr"}


def _beside_observed(t: Tables) -> DataFrame:
    """Monthly model values of each site, in degrees C and mm a month, with the
    observed medians of the same month as ``observed_<variable>`` where known."""
    model = ens.spatial_mean(_clean(t)).withColumn("pr", F.col("pr") * F.dayofmonth(F.last_day("date")))
    observed = common.monthly_site_climate(t).select(
        "site_id", F.col("img_date").alias("date"), *[F.col(o).alias(f"observed_{v}") for v, o in OBSERVED.items()])
    return model.join(observed, ["site_id", "date"], "left")


def gcm_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, scenario, model and variable: mean departure of the model's months
    from observed climate, its root mean square and the correlation of the two."""
    pairs = _beside_observed(Tables(spark, data_dir)).select(*SERIES, "model", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("m"), F.col(f"observed_{v}").alias("o")) for v in OBSERVED
    ])).alias("_p")).select(*SERIES, "model", "_p.*").where("m IS NOT NULL AND o IS NOT NULL")
    gap = F.col("m") - F.col("o")
    varied = (F.min("m") < F.max("m")) & (F.min("o") < F.max("o"))
    return pairs.groupBy(*SERIES, "model", "variable").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg(gap).alias("bias"), F.sqrt(F.avg(gap * gap)).alias("rmse"),
        F.when(varied, stats.pearson("m", "o")).alias("r"))


def corrected_projection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Projections freed of each model's own bias, in degrees C and mm a month.

    For each calendar month, the months that model and observation share tell how
    far apart they are on average; temperatures are shifted and precipitation is
    scaled by that. Where they share none, the value is NULL. With ``out_dir`` the
    table is written there by scenario and model.
    """
    run = [*SERIES, "model", "month"]
    both = _beside_observed(Tables(spark, data_dir)).withColumn("month", F.month("date"))
    means = []
    for v in OBSERVED:
        shared = F.col(v).isNotNull() & F.col(f"observed_{v}").isNotNull()
        means += [F.avg(F.when(shared, F.col(v))).alias(f"_m_{v}"),
                  F.avg(F.when(shared, F.col(f"observed_{v}"))).alias(f"_o_{v}")]
    rows = both.join(both.groupBy(*run).agg(*means), run)
    shifted = [(F.col(v) - F.col(f"_m_{v}") + F.col(f"_o_{v}")).alias(v) for v in ("tasmin", "tasmax")]
    out = rows.select(*SERIES, "model", "date", *shifted,
                      F.try_divide(F.col("pr") * F.col("_o_pr"), F.col("_m_pr")).alias("pr"))
    if out_dir:
        out = cut_lineage(out)
        (out.repartition("scenario", "model", "site_id").write.mode("overwrite")
         .partitionBy("scenario", "model").parquet(out_dir))
    return out


def gcm_monthly(spark: SparkSession, data_dir: str, month_range: tuple[int, int] = (6, 8),
                year_range: tuple[int, int] = (2006, 2100)) -> DataFrame:
    """Per model, year and month within inclusive ranges: mean temperatures and
    summed precipitation, without alignment across models."""
    spatial = ens.spatial_mean(_clean(Tables(spark, data_dir)))
    lo, hi = year_range
    spatial = spatial.filter((F.col("date") >= F.make_date(F.lit(lo), F.lit(1), F.lit(1)))
                             & (F.col("date") <= F.make_date(F.lit(hi), F.lit(12), F.lit(31)))
                             & F.month("date").between(*month_range))
    return ens.monthly_by_model(spatial).select(
        "site_id", "scenario", "model", "year", "month", "tasmin", "tasmax", "pr")


def align_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months for which every model of a site and scenario has all variables."""
    monthly = ens.monthly_by_model(ens.spatial_mean(_clean(Tables(spark, data_dir))))
    return ens.aligned_months(monthly).select(
        "site_id", "scenario", F.col("year").cast("int"), F.col("month").cast("int"),
        "n_models")


def summary(t: Tables, year_from: int = 2006, year_to: int = 2100,
            months: tuple[int, int] = (1, 12)) -> DataFrame:
    monthly = ens.monthly_by_model(ens.spatial_mean(_clean(t)))
    kept = ens.aligned_months(monthly).select(*SERIES, "year", "month")
    in_range = monthly.filter(F.col("year").between(year_from, year_to)
                              & F.col("month").between(*months))
    return in_range.join(kept, [*SERIES, "year", "month"], "left_semi").select(
        "site_id", "scenario", "model", "year", "month", "tasmin", "tasmax", "pr")


def gcm_summary_job(spark: SparkSession, data_dir: str, year_from: int = 2006,
                    year_to: int = 2100) -> DataFrame:
    """Monthly climate per model, averaged over locations, keeping only months
    that every model of the site and scenario has complete."""
    return summary(Tables(spark, data_dir), year_from, year_to)


def _seasonal(t: Tables) -> DataFrame:
    return ens.seasonal(summary(t), t.study_sites)


def gcm_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, year and season: mean temperatures, summed precipitation, months."""
    return _seasonal(Tables(spark, data_dir)).select(
        "site_id", "scenario", "model", "year", "season", "tasmin", "tasmax", "pr", "n_months")


def _stats(t: Tables) -> DataFrame:
    long = ts.unpivot_measures(_seasonal(t), [*SERIES, "model", "year", "season"], ens.GCM_VARS)
    return ens.across_models(long, [*SERIES, "season", "variable", "year"])


def ensemble_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, scenario, season, variable and year: statistics across models."""
    return _stats(Tables(spark, data_dir)).select(
        "site_id", "scenario", "season", "variable", "year", "n_models", "mean", "min", "max",
        "std_samp", "p10", "p90")


def ensemble_band(spark: SparkSession, data_dir: str, cutoff: int = 2019) -> DataFrame:
    """Ensemble mean +- one sample deviation from ``cutoff`` on, with the
    all-years mean of the ensemble mean."""
    st = _stats(Tables(spark, data_dir))
    keys = [*SERIES, "season", "variable"]
    overall = st.groupBy(*keys).agg(F.avg("mean").alias("overall_mean"))
    return st.filter(F.col("year") >= cutoff).join(overall, keys).select(
        *keys, "year", "mean", (F.col("mean") + F.col("std_samp")).alias("upper"),
        (F.col("mean") - F.col("std_samp")).alias("lower"), "overall_mean")


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of the ensemble mean on year, times 100, per site, scenario, season
    and variable."""
    st = _stats(Tables(spark, data_dir))
    return ens.trend_per_century(st, [*SERIES, "season", "variable"]).select(
        "site_id", "scenario", "season", "variable", "slope_per_century", "n_years")


def gcm_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected ensemble trend per century of each site, scenario, season and
    variable: clean rows -> location means -> aligned months -> seasons ->
    ensemble mean per year -> least-squares slope."""
    t = Tables(spark, data_dir)
    long = ts.unpivot_measures(_seasonal(t), [*SERIES, "model", "year", "season"], ens.GCM_VARS)
    means = long.groupBy(*SERIES, "season", "variable", "year").agg(F.avg("value").alias("mean"))
    return ens.trend_per_century(means, [*SERIES, "season", "variable"]).select(
        "site_id", "scenario", "season", "variable", "slope_per_century", "n_years")


def _yearly_by_model(t: Tables) -> DataFrame:
    return summary(t).groupBy(*SERIES, "model", "year").agg(
        F.avg("tasmin").alias("tasmin"), F.avg("tasmax").alias("tasmax"), F.sum("pr").alias("pr"))


def ensemble_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site, scenario and year; one ``<model>_<variable>`` column per
    model and yearly variable (mean temperatures, summed precipitation)."""
    yearly = _yearly_by_model(Tables(spark, data_dir))
    wide = yearly.groupBy(*SERIES, "year").pivot("model").agg(
        *[F.first(v).alias(v) for v in ens.GCM_VARS])
    return wide.select(*[F.col(c).alias(c) for c in wide.columns])


def _splice(t: Tables, history_to: int = 2018, projection: tuple[int, int] = (2019, 2050)
            ) -> DataFrame:
    yearly_obs = common.yearly_site_climate(t).select(
        "site_id", F.year("year_end").alias("year"), "tmmx", "tmmn").filter(
        F.col("year") <= history_to)
    hist = ts.unpivot_measures(yearly_obs, ["site_id", "year"], ["tmmx", "tmmn"])
    proj_models = _yearly_by_model(t).filter(F.col("year").between(*projection)).select(
        *SERIES, F.col("model").alias("source"), "year",
        F.col("tasmax").alias("tmmx"), F.col("tasmin").alias("tmmn"))
    proj = ts.unpivot_measures(proj_models, [*SERIES, "source", "year"], ["tmmx", "tmmn"])
    ensemble = proj.groupBy(*SERIES, "year", "variable").agg(F.avg("value").alias("value")) \
        .withColumn("source", F.lit("ensemble"))
    projected = proj.unionByName(ensemble).withColumn("kind", F.lit("projected"))
    sources = projected.select(*SERIES, "source").distinct()
    observed = sources.join(hist, "site_id").withColumn("kind", F.lit("observed"))
    cols = ["site_id", "scenario", "source", "year", "variable", "kind", "value"]
    return observed.select(*cols).unionByName(projected.select(*cols))


def splice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yearly tmmx and tmmn up to 2018 followed by each model's (and the
    ensemble mean's) yearly projection for 2019-2050."""
    return _splice(Tables(spark, data_dir)).select(
        "site_id", "scenario", "source", F.col("year").cast("int"), "variable", "kind", "value")


def anchor_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The splice with each projection's first year replaced by the last observed value."""
    sp = _splice(Tables(spark, data_dir))
    keys = ["site_id", "scenario", "source", "variable"]
    observed = sp.filter(F.col("kind") == "observed").select(
        "site_id", "variable", "year", "value").distinct()
    last_obs = observed.groupBy("site_id", "variable").agg(
        F.max_by("value", "year").alias("_last"))
    first_proj = sp.filter(F.col("kind") == "projected").groupBy(*keys).agg(
        F.min("year").alias("_first"))
    out = (sp.join(first_proj, keys, "left").join(last_obs, ["site_id", "variable"], "left"))
    value = F.when((F.col("kind") == "projected") & (F.col("year") == F.col("_first")),
                   F.col("_last")).otherwise(F.col("value"))
    return out.select("site_id", "scenario", "source", F.col("year").cast("int"), "variable",
                      "kind", value.alias("value"))


# SQL statements (DuckDB, tables as views) stating what some of these jobs return.
CLEAN_GCM_SQL = """
SELECT site_id, scenario, model, location, img_date AS date,
       arg_max(CASE WHEN (CAST(tasmin AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE tasmin END - 273.15,
               (tasmax IS NOT NULL AND NOT (CAST(tasmax AS VARCHAR) ILIKE '%nan%'), coalesce(CASE WHEN (CAST(tasmax AS VARCHAR) ILIKE '%nan%') THEN NULL
                ELSE tasmax END, 0), tasmin IS NOT NULL AND NOT (CAST(tasmin AS VARCHAR) ILIKE '%nan%'),
                coalesce(CASE WHEN (CAST(tasmin AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE tasmin END, 0))) AS tasmin,
       max(CASE WHEN (CAST(tasmax AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE tasmax END) - 273.15 AS tasmax,
       arg_max(CASE WHEN (CAST(pr AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE pr END * 86400,
               (tasmax IS NOT NULL AND NOT (CAST(tasmax AS VARCHAR) ILIKE '%nan%'), coalesce(CASE WHEN (CAST(tasmax AS VARCHAR) ILIKE '%nan%') THEN NULL
                ELSE tasmax END, 0), tasmin IS NOT NULL AND NOT (CAST(tasmin AS VARCHAR) ILIKE '%nan%'),
                coalesce(CASE WHEN (CAST(tasmin AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE tasmin END, 0))) AS pr
FROM gcm_rows
GROUP BY ALL
"""

GCM_SPATIAL_MEAN_SQL = f"""
WITH clean AS ({CLEAN_GCM_SQL})
SELECT site_id, scenario, model, date, avg(tasmin) AS tasmin, avg(tasmax) AS tasmax, avg(pr) AS pr,
       count(DISTINCT location) AS n_locations
FROM clean GROUP BY ALL
"""

GCM_SUMMARY_SQL = f"""
WITH spatial AS ({GCM_SPATIAL_MEAN_SQL}),
monthly AS (
  SELECT site_id, scenario, model, year(date) AS year, month(date) AS month,
         avg(tasmin) AS tasmin, avg(tasmax) AS tasmax, coalesce(sum(pr), 0) AS pr,
         bool_or(tasmin IS NOT NULL AND tasmax IS NOT NULL AND pr IS NOT NULL) AS complete
  FROM spatial GROUP BY ALL),
models AS (SELECT site_id, scenario, count(DISTINCT model) AS n FROM monthly GROUP BY ALL),
done AS (SELECT site_id, scenario, year, month, count(DISTINCT model) AS n FROM monthly
         WHERE complete GROUP BY ALL),
kept AS (SELECT site_id, scenario, year, month FROM done JOIN models USING (site_id, scenario, n))
SELECT site_id, scenario, model, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       tasmin, tasmax, pr
FROM monthly SEMI JOIN kept USING (site_id, scenario, year, month)
WHERE year BETWEEN 2006 AND 2100
"""

GCM_MONTHLY_SQL = f"""
WITH spatial AS ({GCM_SPATIAL_MEAN_SQL})
SELECT site_id, scenario, model, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       avg(tasmin) AS tasmin, avg(tasmax) AS tasmax, coalesce(sum(pr), 0) AS pr
FROM spatial
WHERE year(date) BETWEEN 2006 AND 2100 AND month(date) BETWEEN 6 AND 8
GROUP BY ALL
"""

ALIGN_ENSEMBLE_SQL = f"""
WITH spatial AS ({GCM_SPATIAL_MEAN_SQL}),
models AS (SELECT site_id, scenario, count(DISTINCT model) AS n FROM spatial GROUP BY ALL),
complete AS (SELECT site_id, scenario, year(date) AS year, month(date) AS month,
                    count(DISTINCT model) AS n
             FROM spatial WHERE tasmin IS NOT NULL AND tasmax IS NOT NULL AND pr IS NOT NULL
             GROUP BY ALL)
SELECT site_id, scenario, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       n AS n_models
FROM complete JOIN models USING (site_id, scenario, n)
"""

GCM_SEASONAL_SQL = f"""
WITH m AS ({GCM_SUMMARY_SQL}),
seasons AS (
  SELECT m.*, q.season
  FROM m JOIN (VALUES ('JFM', 1, 3), ('AMJ', 4, 6), ('JAS', 7, 9), ('OND', 10, 12)) q(season, lo, hi)
    ON m.month BETWEEN q.lo AND q.hi
  UNION ALL
  SELECT m.*, 'GS' AS season
  FROM m JOIN study_sites st USING (site_id)
  WHERE CASE WHEN st.season_start_month <= st.season_end_month
             THEN m.month BETWEEN st.season_start_month AND st.season_end_month
             ELSE m.month >= st.season_start_month OR m.month <= st.season_end_month END)
SELECT site_id, scenario, model, year, season, avg(tasmin) AS tasmin, avg(tasmax) AS tasmax,
       sum(pr) AS pr, count(*) AS n_months
FROM seasons GROUP BY ALL
"""

ENSEMBLE_STATS_SQL = f"""
WITH s AS ({GCM_SEASONAL_SQL}),
long AS (UNPIVOT s ON tasmin, tasmax, pr INTO NAME variable VALUE value)
SELECT site_id, scenario, season, variable, year, count(value) AS n_models, avg(value) AS mean,
       min(value) AS min, max(value) AS max, stddev_samp(value) AS std_samp,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.9) AS p90
FROM long GROUP BY site_id, scenario, season, variable, year
"""

GCM_TREND_SQL = f"""
WITH s AS ({GCM_SEASONAL_SQL}),
long AS (UNPIVOT s ON tasmin, tasmax, pr INTO NAME variable VALUE value),
ens AS (SELECT site_id, scenario, season, variable, year, avg(value) AS mean FROM long GROUP BY ALL)
SELECT site_id, scenario, season, variable,
       CASE WHEN count(mean) >= 2 THEN regr_slope(mean, year) * 100 END AS slope_per_century,
       count(mean) AS n_years
FROM ens GROUP BY site_id, scenario, season, variable
"""

ENSEMBLE_BAND_SQL = f"""
WITH e AS ({ENSEMBLE_STATS_SQL}),
o AS (SELECT *, avg(mean) OVER (PARTITION BY site_id, scenario, season, variable) AS overall_mean
      FROM e)
SELECT site_id, scenario, season, variable, year, mean, mean + std_samp AS upper,
       mean - std_samp AS lower, overall_mean
FROM o WHERE year >= 2019
"""

GCM_INGEST_SQL = f"""
SELECT site_id, scenario, model, location, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, tasmin, tasmax, pr
FROM ({CLEAN_GCM_SQL})
"""

# History up to 2018, projections 2019-2050.
SPLICE_HISTORY_SQL = f"""
WITH m AS ({GCM_SUMMARY_SQL}),
per_model AS (SELECT site_id, scenario, model AS source, year, avg(tasmax) AS tmmx, avg(tasmin) AS tmmn
              FROM m WHERE year BETWEEN 2019 AND 2050 GROUP BY ALL),
ens AS (SELECT site_id, scenario, 'ensemble' AS source, year, avg(tmmx) AS tmmx, avg(tmmn) AS tmmn
        FROM per_model GROUP BY ALL),
proj AS (SELECT * FROM per_model UNION ALL SELECT * FROM ens),
sources AS (SELECT DISTINCT site_id, scenario, source FROM proj),
hist AS (SELECT site_id, CAST(year(year_end) AS INTEGER) AS year, tmmx, tmmn
         FROM ({climate.YEARLY_SITE_CLIMATE_SQL}) WHERE year(year_end) <= 2018),
obs AS (SELECT s.site_id, s.scenario, s.source, h.year, 'observed' AS kind, h.tmmx, h.tmmn
        FROM sources s JOIN hist h USING (site_id)),
rows AS (SELECT site_id, scenario, source, year, 'projected' AS kind, tmmx, tmmn FROM proj
         UNION ALL SELECT * FROM obs)
SELECT site_id, scenario, source, CAST(year AS INTEGER) AS year, 'tmmx' AS variable, kind, tmmx AS value
FROM rows
UNION ALL
SELECT site_id, scenario, source, CAST(year AS INTEGER) AS year, 'tmmn' AS variable, kind, tmmn AS value
FROM rows
"""


ANCHOR_PROJECTION_SQL = f"""
WITH s AS ({SPLICE_HISTORY_SQL}),
first_proj AS (SELECT site_id, scenario, source, variable, min(year) AS year FROM s
               WHERE kind = 'projected' GROUP BY ALL),
last_obs AS (SELECT site_id, variable, arg_max(value, year) AS value
             FROM (SELECT DISTINCT site_id, year, variable, value FROM s WHERE kind = 'observed')
             GROUP BY ALL)
SELECT s.site_id, s.scenario, s.source, s.year, s.variable, s.kind,
       CASE WHEN f.year IS NOT NULL THEN l.value ELSE s.value END AS value
FROM s LEFT JOIN first_proj f
  ON f.site_id = s.site_id AND f.scenario = s.scenario AND f.source = s.source
 AND f.variable = s.variable AND f.year = s.year AND s.kind = 'projected'
LEFT JOIN last_obs l ON l.site_id = s.site_id AND l.variable = s.variable
"""

# The ensemble-mean slope per century; the same result as the trend job.
SEASONAL_TRENDS_SQL = GCM_TREND_SQL

# Model months in degrees C and mm beside the observed medians of the site.
BESIDE_OBSERVED_SQL = f"""
SELECT m.site_id, m.scenario, m.model, m.date, m.tasmin, m.tasmax, m.pr * day(last_day(m.date)) AS pr,
       o.tmmn AS o_tasmin, o.tmmx AS o_tasmax, o.pr AS o_pr
FROM ({GCM_SPATIAL_MEAN_SQL}) m
LEFT JOIN ({climate.MONTHLY_SITE_CLIMATE_SQL}) o ON o.site_id = m.site_id AND o.img_date = m.date
"""

GCM_BIAS_SQL = f"""
WITH b AS ({BESIDE_OBSERVED_SQL}),
p AS (SELECT site_id, scenario, model, 'tasmin' AS variable, tasmin AS m, o_tasmin AS o FROM b
      UNION ALL SELECT site_id, scenario, model, 'tasmax', tasmax, o_tasmax FROM b
      UNION ALL SELECT site_id, scenario, model, 'pr', pr, o_pr FROM b)
SELECT site_id, scenario, model, variable, count(*) AS n_months, avg(m - o) AS bias,
       sqrt(avg((m - o) * (m - o))) AS rmse, CASE WHEN min(m) < max(m) AND min(o) < max(o) THEN corr(m, o) END AS r
FROM p WHERE m IS NOT NULL AND o IS NOT NULL GROUP BY ALL
"""

CORRECTED_PROJECTION_SQL = f"""
WITH b AS (SELECT *, month(date) AS month FROM ({BESIDE_OBSERVED_SQL})),
c AS (SELECT site_id, scenario, model, month,
             avg(tasmin) FILTER (o_tasmin IS NOT NULL) AS m1, avg(o_tasmin) FILTER (tasmin IS NOT NULL) AS o1,
             avg(tasmax) FILTER (o_tasmax IS NOT NULL) AS m2, avg(o_tasmax) FILTER (tasmax IS NOT NULL) AS o2,
             avg(pr) FILTER (o_pr IS NOT NULL) AS m3, avg(o_pr) FILTER (pr IS NOT NULL) AS o3
      FROM b GROUP BY ALL)
SELECT site_id, scenario, model, date, tasmin - m1 + o1 AS tasmin, tasmax - m2 + o2 AS tasmax,
       CASE WHEN m3 <> 0 THEN pr * o3 / m3 END AS pr
FROM b JOIN c USING (site_id, scenario, model, month)
"""
