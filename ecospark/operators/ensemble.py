"""Climate-model (GCM) ensemble operators.

The pipeline keeps every model, scenario and season as a grouping key, so one
plan handles all of them: clean rows -> mean over locations -> monthly values
per model -> months complete for every model -> seasonal values -> statistics
across models -> trends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecospark.functions.columns import in_month_range, nan_to_null, season_of_quarter

KELVIN = 273.15
SECONDS_PER_DAY = 86400.0
GCM_VARS = ("tasmin", "tasmax", "pr")
SERIES = ("site_id", "scenario")


def clean_gcm_rows(raw: DataFrame) -> DataFrame:
    """Degrees C and mm/day, NaN as NULL, one row per (site, scenario, model,
    location, date); among differing rows of a key the larger tasmax (NULL
    last) wins, then the larger tasmin and pr."""
    conv = raw.select(
        "site_id", "scenario", "model", "location", F.col("img_date").alias("date"),
        (nan_to_null("tasmin") - KELVIN).alias("tasmin"),
        (nan_to_null("tasmax") - KELVIN).alias("tasmax"),
        (nan_to_null("pr") * SECONDS_PER_DAY).alias("pr"))
    rank = F.struct(
        F.col("tasmax").isNotNull().alias("_a"), F.coalesce("tasmax", F.lit(0.0)).alias("_b"),
        F.col("tasmin").isNotNull().alias("_c"), F.coalesce("tasmin", F.lit(0.0)).alias("_d"),
        F.col("pr").isNotNull().alias("_e"), F.coalesce("pr", F.lit(0.0)).alias("_f"),
        "tasmin", "tasmax", "pr")
    best = conv.groupBy("site_id", "scenario", "model", "location", "date").agg(
        F.max(rank).alias("_r"))
    return best.select("site_id", "scenario", "model", "location", "date",
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       *[F.col("_r")[v].alias(v) for v in GCM_VARS])


def spatial_mean(clean: DataFrame) -> DataFrame:
    """Per site, scenario, model and date: mean of each variable over locations
    (partial aggregation before the shuffle) and the number of locations."""
    return clean.groupBy(*SERIES, "model", "date").agg(
        *[F.avg(v).alias(v) for v in GCM_VARS],
        F.count_distinct("location").alias("n_locations"))


def monthly_by_model(spatial: DataFrame) -> DataFrame:
    """Per model, year and month: mean temperatures, summed precipitation (0
    when none) and ``complete``: some row of the month has all three values."""
    full = F.col("tasmin").isNotNull() & F.col("tasmax").isNotNull() & F.col("pr").isNotNull()
    return spatial.groupBy(*SERIES, "model", F.year("date").alias("year"),
                           F.month("date").alias("month")).agg(
        F.avg("tasmin").alias("tasmin"), F.avg("tasmax").alias("tasmax"),
        F.coalesce(F.sum("pr"), F.lit(0.0)).alias("pr"),
        F.max(full).alias("complete"))


def aligned_months(monthly: DataFrame) -> DataFrame:
    """(site, scenario, year, month) where every model of the site and scenario
    (taken over all its rows) is complete, with the number of models."""
    models = monthly.groupBy(*SERIES).agg(F.count_distinct("model").alias("_models"))
    done = monthly.filter("complete").groupBy(*SERIES, "year", "month").agg(
        F.count_distinct("model").alias("n_models"))
    return done.join(models, list(SERIES)).filter(
        F.col("n_models") == F.col("_models")).drop("_models")


def seasonal(monthly: DataFrame, sites: DataFrame) -> DataFrame:
    """Per model, year and season (JFM, AMJ, JAS, OND and the site's growing
    season GS; seasons overlap): unweighted mean of monthly temperatures, sum of
    monthly precipitation and the months present."""
    gs_bounds = sites.select("site_id", "season_start_month", "season_end_month")
    gs = F.when(in_month_range("month", "season_start_month", "season_end_month"), F.lit("GS"))
    labelled = monthly.join(gs_bounds, "site_id", "left").select(
        *SERIES, "model", "year", *GCM_VARS,
        F.explode(F.array_compact(F.array(season_of_quarter("month"), gs))).alias("season"))
    return labelled.groupBy(*SERIES, "model", "year", "season").agg(
        F.avg("tasmin").alias("tasmin"), F.avg("tasmax").alias("tasmax"),
        F.sum("pr").alias("pr"), F.count(F.lit(1)).alias("n_months"))


def across_models(values: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Across models per key: n, mean, min, max, sample deviation and linearly
    interpolated 10th and 90th percentiles."""
    return values.groupBy(*keys).agg(
        F.count(value).alias("n_models"), F.avg(value).alias("mean"), F.min(value).alias("min"),
        F.max(value).alias("max"), F.stddev_samp(value).alias("std_samp"),
        F.percentile(value, [0.1, 0.9]).alias("_p")).select(
        *keys, "n_models", "mean", "min", "max", "std_samp",
        F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p90"))


def trend_per_century(series: DataFrame, keys: Sequence[str], x: str = "year",
                      y: str = "mean") -> DataFrame:
    """Least-squares slope of y on x times 100 over rows with y; NULL with fewer than 2 x."""
    rows = series.filter(F.col(y).isNotNull())
    return rows.groupBy(*keys).agg(
        (F.try_divide(F.covar_pop(F.col(x).cast("double"), y), F.var_pop(F.col(x).cast("double")))
         * 100).alias("slope_per_century"),
        F.count(F.lit(1)).alias("n_years"))
