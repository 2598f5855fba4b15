"""Intermediate tables shared by several jobs: clean observations, site
series of vegetation and climate, clean climate-model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecospark.functions.columns import nan_to_null, year_end
from ecospark.operators import timeseries as ts
from ecospark.sources.exports import normalize_exports
from ecospark.session import cut_lineage
from ecospark.sources.tables import Tables

CLIMATE_VARS = ("tmmn", "tmmx", "pr", "pdsi")
# Scale of each observed climate variable: 0.1 degC, mm, 0.01 drought-index units.
CLIMATE_SCALE = {"tmmn": 0.1, "tmmx": 0.1, "pr": 1.0, "pdsi": 0.01}


def observations(t: Tables) -> DataFrame:
    """Clean vegetation observations (loc_id, date, img_id, ndvi, evi, lon, lat)."""
    return normalize_exports(t.veg_exports)


def site_observations(t: Tables) -> DataFrame:
    """Observations of known plots, with their site."""
    plots = t.sample_plots.select(F.col("plot_key").alias("loc_id"), "site_id")
    return observations(t).join(plots, "loc_id")


def daily_site_ndvi(t: Tables) -> DataFrame:
    """Per site and date: exact median NDVI and EVI across plots."""
    # Small (sites x dates) and read twice by every resampling; materialised so
    # the exports are scanned once.
    return cut_lineage(ts.spatial_median(site_observations(t), ["site_id", "date"],
                                         ["ndvi", "evi"], "n_plots", "loc_id"))


def monthly_site_ndvi(t: Tables) -> DataFrame:
    """Per site and month end: median of the daily medians, with empty months."""
    daily = daily_site_ndvi(t)
    return ts.resample(daily, ["site_id"], "date", {"ndvi": F.median("ndvi")})


def climate_rows(t: Tables, scaled: bool = True) -> DataFrame:
    """Observed monthly climate: NaN as NULL, exact repeats once (rows equal in
    plot and month are copies), optionally scaled."""
    c = t.climate_exports.select(
        "PlotKey", "id", "img_date",
        *[nan_to_null(v).alias(v) for v in CLIMATE_VARS]).dropDuplicates(["PlotKey", "img_date"])
    if scaled:
        c = c.select("PlotKey", "id", "img_date",
                     *[(F.col(v) * CLIMATE_SCALE[v]).alias(v) for v in CLIMATE_VARS])
    return c


def monthly_site_climate(t: Tables) -> DataFrame:
    """Per site and img_date: exact median of each scaled variable across plots."""
    plots = t.sample_plots.select(F.col("plot_key").alias("PlotKey"), "site_id")
    rows = climate_rows(t).join(plots, "PlotKey")
    return cut_lineage(ts.spatial_median(rows, ["site_id", "img_date"], CLIMATE_VARS))


def yearly_site_climate(t: Tables) -> DataFrame:
    """Per site and year (31 December): mean tmmn, tmmx and pdsi of the monthly
    medians, their midpoint tmean, and the sum of pr (0 when none); every year
    between the first and last observed year appears."""
    monthly = monthly_site_climate(t)
    yearly = ts.resample(monthly, ["site_id"], "img_date", {
        "tmmn": F.avg("tmmn"), "tmmx": F.avg("tmmx"), "pr": F.sum("pr"), "pdsi": F.avg("pdsi")},
        freq="year", zero_fill=["pr"])
    return yearly.select(F.col("site_id"), F.col("period").alias("year_end"), "tmmn", "tmmx",
                         ((F.col("tmmn") + F.col("tmmx")) / 2).alias("tmean"), "pr", "pdsi")


def yearly_site_ndvi(t: Tables) -> DataFrame:
    """Per site and year: median of the site's monthly NDVI medians."""
    monthly = monthly_site_ndvi(t)
    return monthly.groupBy("site_id", F.year("period").alias("year")).agg(
        F.median("ndvi").alias("ndvi"))


def year_label(year_col: str = "year") -> F.Column:
    return year_end(F.col(year_col))
