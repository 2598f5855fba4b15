"""Imagery jobs over the scene catalogue and its pixel table: cloud filters,
band harmonisation, indices, gap filling, yearly, monthly and windowed
composites, mosaics, inventories, trends and clipping to the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecospark.functions.columns import in_month_range, utc, years_since_1970
from ecospark.functions.geodesy import utm_forward, utm_inverse
from ecospark.functions.indices import HARMONISED_BANDS, RAW_BANDS
from ecospark.operators import coverage, patches
from ecospark.operators import raster as ras
from ecospark.operators import spatial
from ecospark.operators import stats
from ecospark.operators import timeseries as ts
from ecospark.session import cut_lineage, deal_over_tasks
from ecospark.sources.exports import write_observations
from ecospark.sources.tables import Tables

INDEX_VARS = ("ndvi", "evi")
COMPOSITE_VARS = (*HARMONISED_BANDS, *INDEX_VARS)
SCENE_META = ("scene_id", "sensor", "acquired_at")


PIXEL_KEY = ("scene_id", "x", "y")


def _pixels(t: Tables) -> DataFrame:
    """Pixel rows, exact repeats once (rows equal in scene, x and y are copies,
    so the shuffle hashes only those three columns)."""
    return t.scene_pixels.dropDuplicates(list(PIXEL_KEY))


def _pixels_of(t: Tables, scenes: DataFrame) -> DataFrame:
    """Band values of the pixels of ``scenes``, exact repeats once. Only these
    scenes' pixels reach the dedupe shuffle."""
    mine = t.scene_pixels.join(scenes.select("scene_id"), "scene_id", "left_semi")
    return mine.select(*PIXEL_KEY, *RAW_BANDS).dropDuplicates(list(PIXEL_KEY))


def _acquired_in(first_year: int, last_year: int):
    return F.year(utc("acquired_at")).between(first_year, last_year)


def _with_scene(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    return pixels.join(scenes.select(*SCENE_META), "scene_id")


def filter_cloudy_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes with cloud cover strictly below the sensor limit (20, 20, 10 %)."""
    kept = ras.filter_cloudy_scenes(Tables(spark, data_dir).scenes, ras.DEFAULT_CLOUD_LIMITS)
    return kept.select("scene_id", "sensor", "site_id", "acquired_at", "cloud_cover", "processed_at")


def mask_cloudy_pixels(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Every pixel row, with its bands masked where the cloud score exceeds the threshold."""
    px = ras.mask_cloudy_pixels(_pixels(Tables(spark, data_dir)), threshold)
    return px.select("scene_id", "x", "y", "cloud", *RAW_BANDS)


def _harmonised(t: Tables) -> DataFrame:
    px = _with_scene(_pixels(t), t.scenes)
    return ras.harmonise(px, ["scene_id", "sensor", "site_id", "acquired_at", "x", "y"])


def harmonize_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels with common band names whatever the sensor's numbering."""
    return _harmonised(Tables(spark, data_dir)).select(
        "scene_id", "sensor", "x", "y", *HARMONISED_BANDS)


def spectral_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI and EVI of every harmonised pixel, bands at their stored scale."""
    return ras.with_indices(_harmonised(Tables(spark, data_dir))).select(
        "scene_id", "x", "y", "ndvi", "evi")


def _scenes_meeting_sites(scenes: DataFrame, sites: DataFrame) -> DataFrame:
    return spatial.polygons_meet(scenes, sites.select("site_id", "boundary"), ["site_id"],
                                 ["scene_id"], "footprint", "boundary")


def scenes_for_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes whose footprint meets their site's boundary (touching counts)."""
    t = Tables(spark, data_dir)
    return _scenes_meeting_sites(t.scenes, t.study_sites).select(
        "scene_id", "site_id", "sensor", "acquired_at")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pixels of each scene filled with the mean of the valid pixels of
    the 5 x 5 square around them, band by band."""
    # Gap filling uses its input three times, each with the same columns, so the
    # dedupe shuffle runs once and is reused.
    pixels = Tables(spark, data_dir).scene_pixels.select(*PIXEL_KEY, *RAW_BANDS)
    filled = ras.fill_gaps(pixels.dropDuplicates(list(PIXEL_KEY)), RAW_BANDS)
    return filled.select("scene_id", "x", "y", *RAW_BANDS)


def collection(t: Tables, limits: dict[str, float] = ras.DEFAULT_CLOUD_LIMITS,
               le07_years: tuple[int, int] | None = (2012, 2013),
               scenes: DataFrame | None = None) -> DataFrame:
    """One collection from all sensors: cloud filter, footprint meets the site,
    Landsat 7 limited to ``le07_years`` with its gaps filled, harmonised bands
    and NDVI/EVI per scene. ``scenes`` limits the catalogue beforehand, so the
    pixels of other scenes are never shuffled."""
    scenes = ras.filter_cloudy_scenes(t.scenes if scenes is None else scenes, limits)
    striped = F.col("sensor") == "LE07"
    le07 = scenes.filter(striped & _acquired_in(*le07_years)) if le07_years else scenes.filter(striped)

    def pixels(some: DataFrame, fill: bool) -> DataFrame:
        some = _scenes_meeting_sites(some, t.study_sites)
        px = _pixels_of(t, some)
        if fill:
            px = ras.fill_gaps(px, RAW_BANDS)
        return px.join(some.select(*SCENE_META, "site_id"), "scene_id").select(
            *SCENE_META, "site_id", "x", "y", *[F.col(b).cast("double").alias(b) for b in RAW_BANDS])

    px = pixels(scenes.filter(~striped), False).unionByName(pixels(le07, True))
    return ras.with_indices(ras.harmonise(px, [*SCENE_META, "site_id", "x", "y"]))


def merge_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonised, cloud-filtered, site-matched collection with indices."""
    return collection(Tables(spark, data_dir)).select(
        "scene_id", "sensor", "site_id", "acquired_at", "x", "y", *HARMONISED_BANDS, *INDEX_VARS)


def yearly_composites(t: Tables, years: tuple[int, int] = (1986, 2020)) -> DataFrame:
    """Per site, year and pixel: growing-season median of every band and index."""
    season = t.study_sites.select("site_id", "season_start_month", "season_end_month")
    in_season = t.scenes.filter(_acquired_in(*years)).join(season, "site_id").filter(
        in_month_range(F.month(utc("acquired_at")), "season_start_month", "season_end_month"))
    kept = collection(t, scenes=in_season).withColumn("year", F.year(utc("acquired_at")))
    return ras.median_composite(kept, ["site_id", "year", "x", "y"], COMPOSITE_VARS)


def yearly_composite_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Growing-season median composites per site, year and pixel; with
    ``out_dir`` they are written there partitioned by site and year."""
    comp = yearly_composites(Tables(spark, data_dir)).select(
        "site_id", "year", "x", "y", *COMPOSITE_VARS, "n_scenes")
    if out_dir:
        comp.repartition("site_id", "year").write.mode("overwrite").partitionBy(
            "site_id", "year").parquet(out_dir)
    return comp


def _spatial_means(t: Tables, variables, name: str = "variable") -> DataFrame:
    long = ts.unpivot_measures(yearly_composites(t), ["site_id", "year", "x", "y"], variables,
                               name, "value")
    return long.groupBy("site_id", "year", name).agg(
        F.avg("value").alias("mean"), F.count("value").alias("n_pixels"))


def protection_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: mean growing-season NDVI of the yearly composite inside
    the site's protected boundary, outside it, and the difference. Pixels are
    placed by site_grids and belong to the side that holds their centre."""
    t = Tables(spark, data_dir)
    comp = yearly_composites(t).select("site_id", "year", "x", "y", "ndvi")
    inside = coverage.covered_cells(t.site_grids, t.study_sites, [], "boundary").withColumn("inside", F.lit(True))
    inner = F.coalesce("inside", F.lit(False))
    out = comp.join(inside, ["site_id", "x", "y"], "left").groupBy("site_id", "year").agg(
        F.avg(F.when(inner, F.col("ndvi"))).alias("ndvi_inside"), F.avg(F.when(~inner, F.col("ndvi"))).alias("ndvi_outside"),
        F.count(F.when(inner, F.col("ndvi"))).alias("n_inside"), F.count(F.when(~inner, F.col("ndvi"))).alias("n_outside"))
    return out.select("site_id", "year", "ndvi_inside", "ndvi_outside",
                      (F.col("ndvi_inside") - F.col("ndvi_outside")).alias("difference"), "n_inside", "n_outside")


def declining_pixels(composites: DataFrame) -> DataFrame:
    """Pixels (site_id, x, y, slope) whose NDVI surely falls over the years: the
    least-squares slope plus twice its standard error is below zero.

    Takes site_id, year, x, y and ndvi. Pixels with fewer than three values, or
    equal ones, tell nothing."""
    moments = composites.where("ndvi IS NOT NULL").groupBy("site_id", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("year").alias("_vx"), F.var_pop("ndvi").alias("_vy"),
        F.covar_pop("year", "ndvi").alias("_cxy"), (F.min("ndvi") < F.max("ndvi")).alias("_varied"))
    slope = F.try_divide("_cxy", "_vx")
    # Rounding can push the residuals of a perfect line below zero.
    residual = F.greatest(F.lit(0.0), F.col("_vy") - slope * F.col("_cxy"))
    error = F.sqrt(F.try_divide(residual, F.col("_vx") * (F.col("n") - 2)))
    return moments.where((F.col("n") >= 3) & F.col("_varied") & (slope + 2 * error < 0)).select("site_id", "x", "y", slope.alias("slope"))


def decline_patches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: the connected patches of land that have been losing greenness,
    named by their topmost pixel, with their size and mean yearly loss."""
    t = Tables(spark, data_dir)
    pixels = cut_lineage(declining_pixels(yearly_composites(t)))
    found = pixels.join(patches.connected_patches(pixels), ["site_id", "x", "y"]).groupBy("site_id", "first_x", "first_y").agg(
        F.count(F.lit(1)).alias("n_pixels"), F.avg("slope").alias("mean_slope"))
    sizes = t.study_sites.groupBy("site_id").agg(F.max("cell_size").alias("cell_size"))
    return found.join(sizes, "site_id", "left").select(
        "site_id", "first_x", "first_y", "n_pixels", (F.col("n_pixels") * F.col("cell_size") ** 2 / 10_000).alias("area_ha"), "mean_slope")


def extreme_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and index: spatial mean of each yearly composite, and the years
    with the highest and lowest mean (earliest year on a tie)."""
    means = _spatial_means(Tables(spark, data_dir), INDEX_VARS, "index_name")
    valid = means.filter(F.col("mean").isNotNull())
    ext = valid.groupBy("site_id", "index_name").agg(
        F.min_by("year", F.struct(-F.col("mean"), F.col("year"))).alias("max_year"),
        F.min_by("year", F.struct(F.col("mean"), F.col("year"))).alias("min_year"))
    return means.join(ext, ["site_id", "index_name"], "left").select(
        "site_id", "index_name", "year", F.col("mean").alias("spatial_mean"), "max_year", "min_year")


def zonal_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, year and band or index: spatial mean of the yearly composite."""
    return _spatial_means(Tables(spark, data_dir), COMPOSITE_VARS).select(
        "site_id", "year", "variable", "mean", "n_pixels")


def value_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and index over all composite pixels and years: mean +- 3
    population deviations, min, max and count."""
    long = ts.unpivot_measures(yearly_composites(Tables(spark, data_dir)),
                               ["site_id", "year", "x", "y"], INDEX_VARS)
    agg = long.groupBy("site_id", "variable").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.count("value").alias("n"))
    return agg.select("site_id", "variable", "mean", "sd",
                      (F.col("mean") - 3 * F.col("sd")).alias("lower"),
                      (F.col("mean") + 3 * F.col("sd")).alias("upper"), "min", "max", "n")


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Per site, equal-width histogram of yearly composite NDVI."""
    comp = yearly_composites(Tables(spark, data_dir))
    return stats.equal_width_histogram(comp, ["site_id"], "ndvi", bins).select(
        "site_id", "bin", "lower", "upper", "count", "density")


def true_color(spark: SparkSession, data_dir: str, gamma: float = 1.0,
               divisor: float = 1800.0) -> DataFrame:
    """Display colours (red, green, blue) x gamma / divisor; a missing channel is 1."""
    comp = yearly_composites(Tables(spark, data_dir))
    k = gamma / divisor
    rgb = F.array(*[F.coalesce(F.col(c) * k, F.lit(1.0)) for c in ("red", "green", "blue")])
    return comp.select("site_id", "year", "x", "y", rgb.alias("rgb"))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, pixel and calendar month: median NDVI over all years."""
    coll = collection(Tables(spark, data_dir), ras.SCRIPT_CLOUD_LIMITS, le07_years=None)
    out = coll.groupBy("site_id", F.month(utc("acquired_at")).alias("month"), "x", "y").agg(
        F.median("ndvi").alias("ndvi"), F.count("ndvi").alias("n"))
    return out.filter(F.col("n") > 0).select("site_id", "month", "x", "y", "ndvi", "n")


def pixel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and pixel: least-squares slope and offset of NDVI against time
    in 365-day years since 1970."""
    coll = collection(Tables(spark, data_dir)).withColumn("_t", years_since_1970("acquired_at"))
    rows = coll.filter(F.col("ndvi").isNotNull())
    agg = rows.groupBy("site_id", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("_t", "ndvi").alias("_c"),
        F.var_pop("_t").alias("_v"), F.avg("_t").alias("_mt"), F.avg("ndvi").alias("_my"))
    ok = (F.col("n") >= 2) & (F.col("_v") > 0)
    slope = F.col("_c") / F.col("_v")
    return agg.select("site_id", "x", "y", F.when(ok, slope).alias("slope"),
                      F.when(ok, F.col("_my") - slope * F.col("_mt")).alias("offset"), "n")


def monthly_stack(t: Tables, cloud_limit: float = 20.0, years_back: int = 2,
                  target_year: int | None = None) -> DataFrame:
    """Monthly medians per target year; with ``target_year`` only that year's
    scenes and those of ``years_back`` years before it are read."""
    scenes = ras.filter_cloudy_scenes(t.scenes, cloud_limit)
    if target_year is not None:
        scenes = scenes.filter(_acquired_in(target_year - years_back, target_year))
    y = F.year(utc("acquired_at"))
    rows = ras.harmonise(
        _pixels_of(t, scenes).join(scenes.select(*SCENE_META, "site_id"), "scene_id"),
        ["site_id", "x", "y", F.month(utc("acquired_at")).alias("month"),
         F.explode(F.sequence(y, y + years_back)).alias("target_year")])
    if target_year is not None:
        rows = rows.filter(F.col("target_year") == target_year)
    return rows.groupBy("site_id", "target_year", "month", "x", "y").agg(
        *[F.median(b).alias(b) for b in HARMONISED_BANDS])


def monthly_stack_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cloud_limit: float = 20.0, years_back: int = 2) -> DataFrame:
    """Per site, target year, month and pixel: median of each band over that
    month pooled over the target year and ``years_back`` years before it.

    With ``out_dir`` the stack is written partitioned by site and target year,
    and the completeness flags of ``band_completeness`` beside it.
    """
    t = Tables(spark, data_dir)
    stack = monthly_stack(t, cloud_limit, years_back).select(
        "site_id", "target_year", "month", "x", "y", *HARMONISED_BANDS)
    if out_dir:
        stack.repartition("site_id", "target_year").write.mode("overwrite").partitionBy(
            "site_id", "target_year").parquet(f"{out_dir}/stack")
        completeness(t, cloud_limit, years_back).write.mode("overwrite").parquet(
            f"{out_dir}/completeness")
    return stack


def completeness(t: Tables, cloud_limit: float = 20.0, years_back: int = 2,
                 years: tuple[int, int] = (1984, 2023)) -> DataFrame:
    scenes = ras.filter_cloudy_scenes(t.scenes, cloud_limit)
    y = F.year(utc("acquired_at"))
    # Pixels shrink to one row of flags per scene, year and month before they
    # spread over target years; repeated pixels don't change a flag.
    def present(df: DataFrame, *keys, flag=lambda b: F.col(b)) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.max(flag(b)).alias(b) for b in HARMONISED_BANDS])

    px = ras.harmonise(t.scene_pixels.join(scenes.select("scene_id", "sensor"), "scene_id"), ["scene_id"])
    flags = present(px, "scene_id", flag=lambda b: F.col(b).isNotNull()).join(
        scenes.select("scene_id", "site_id", "acquired_at"), "scene_id")
    monthly = present(flags, "site_id", y.alias("year"), F.month(utc("acquired_at")).alias("month"))
    spread = monthly.withColumn("target_year", F.explode(F.sequence("year", F.col("year") + years_back)))
    per_month = present(spread, "site_id", "target_year", "month")
    layers = per_month.groupBy("site_id", "target_year").agg(F.sum(sum(
        (F.col(b).cast("int") for b in HARMONISED_BANDS), F.lit(0))).alias("n_layers"))
    contributing = scenes.select("site_id", F.explode(F.sequence(y, y + years_back))
                                 .alias("target_year")).distinct().withColumn("_has", F.lit(True))
    spine = t.scenes.select("site_id").distinct().select(
        "site_id", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("target_year"))
    expected = len(HARMONISED_BANDS) * 12
    out = (spine.join(layers, ["site_id", "target_year"], "left")
           .join(contributing, ["site_id", "target_year"], "left"))
    n = F.coalesce("n_layers", F.lit(0)).cast("long")
    return out.select("site_id", F.col("target_year").cast("int"), n.alias("n_layers"),
                      F.lit(expected).cast("long").alias("expected"),
                      (n == expected).alias("complete"),
                      F.col("_has").isNull().alias("empty"))


def band_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and target year 1984-2023: band-month layers present in the
    monthly stack, against the 72 expected, and whether any scene contributes."""
    return completeness(Tables(spark, data_dir))


def mosaic(spark: SparkSession, data_dir: str, offset_years: int = 2,
           years: tuple[int, int] = (1986, 2023)) -> DataFrame:
    """Per site, target year and pixel: the most recent unmasked value of each
    band within the target year and ``offset_years`` before it."""
    t = Tables(spark, data_dir)
    y = F.year(utc("acquired_at"))
    lo, hi = F.greatest(y, F.lit(years[0])), F.least(y + offset_years, F.lit(years[1]))
    scenes = t.scenes.filter(lo <= hi)
    px = ras.harmonise(t.scene_pixels.drop("site_id").join(scenes.select(*SCENE_META, "site_id"), "scene_id"),
                       ["site_id", "scene_id", "x", "y", "acquired_at"])
    # The latest value of each year first (repeated pixels don't change it), then of all years in reach.
    dated = [F.max(F.when(F.col(b).isNotNull(), F.struct("acquired_at", "scene_id", b))).alias(b)
             for b in HARMONISED_BANDS]
    yearly = px.groupBy("site_id", y.alias("year"), "x", "y").agg(*dated)
    lo, hi = F.greatest("year", F.lit(years[0])), F.least(F.col("year") + offset_years, F.lit(years[1]))
    out = yearly.withColumn("target_year", F.explode(F.sequence(lo, hi))).groupBy(
        "site_id", "target_year", "x", "y").agg(*[F.max(b)[b].alias(b) for b in HARMONISED_BANDS])
    return out.select("site_id", F.col("target_year").cast("int"), "x", "y", *HARMONISED_BANDS)


def fine_mosaic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, cell: float = 10.0,
                    offset_years: int = 2) -> DataFrame:
    """Each site's newest mosaic in cells of ``cell`` metres, by nearest pixel.

    The mosaic is that of the year of the site's latest scene: per band, the most
    recent unmasked value of that year and ``offset_years`` before it. Each pixel is
    spread over the cells whose centre it holds. With ``out_dir`` it is written by site.
    """
    t = Tables(spark, data_dir)
    y = F.year(utc("acquired_at"))
    newest = t.scenes.groupBy("site_id").agg(F.max(y).alias("target_year"))
    scenes = t.scenes.join(newest, "site_id").where(y >= F.col("target_year") - offset_years)
    px = ras.harmonise(t.scene_pixels.drop("site_id").join(scenes.select(*SCENE_META, "site_id", "target_year"), "scene_id"),
                       ["site_id", "target_year", "scene_id", "x", "y", "acquired_at"])
    latest = px.groupBy("site_id", "target_year", "x", "y").agg(*[
        F.max(F.when(F.col(b).isNotNull(), F.struct("acquired_at", "scene_id", b)))[b].alias(b) for b in HARMONISED_BANDS])
    sized = latest.join(t.study_sites.select("site_id", "cell_size"), "site_id")

    def source(fine: F.Column) -> F.Column:
        return F.floor((fine + 0.5) * cell / F.col("cell_size"))

    def targets(axis: str) -> F.Column:
        # A cell more on either side, so that rounding can't lose one; the rule itself decides.
        first = F.greatest(F.lit(0), F.floor(F.col(axis) * F.col("cell_size") / cell) - 1).cast("int")
        last = F.ceil((F.col(axis) + 1) * F.col("cell_size") / cell).cast("int")
        return F.filter(F.sequence(first, last), lambda fine: source(fine) == F.col(axis))
    out = sized.withColumn("fine_x", F.explode(targets("x"))).withColumn("fine_y", F.explode(targets("y"))).select(
        "site_id", "target_year", "fine_x", "fine_y", *HARMONISED_BANDS)
    if out_dir:
        out = cut_lineage(out)
        (out.repartition("site_id", F.floor(F.col("fine_y") / 1024)).write.mode("overwrite")
         .partitionBy("site_id").parquet(out_dir))
    return out


def peak_change_job(spark: SparkSession, data_dir: str, cloud_limit: float = 31.0) -> DataFrame:
    """Per site, pixel and decade: median and mean NDVI from 15 June to 15 August,
    and the change of the median since the decade before."""
    t = Tables(spark, data_dir)
    day = F.date_format(utc("acquired_at"), "MMdd")
    scenes = ras.filter_cloudy_scenes(t.scenes, cloud_limit).where(day.between("0615", "0815"))
    px = ras.with_indices(ras.harmonise(
        _pixels_of(t, scenes).join(scenes.select(*SCENE_META, "site_id"), "scene_id"),
        ["site_id", "x", "y", (F.floor(F.year(utc("acquired_at")) / 10) * 10).cast("int").alias("decade")]))
    out = px.where("ndvi IS NOT NULL").groupBy("site_id", "x", "y", "decade").agg(
        F.median("ndvi").alias("ndvi_median"), F.avg("ndvi").alias("ndvi_mean"), F.count("ndvi").alias("n_values"))
    before = Window.partitionBy("site_id", "x", "y").orderBy("decade").rangeBetween(-10, -10)
    return out.withColumn("change", F.col("ndvi_median") - F.max("ndvi_median").over(before))


def plot_observations_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          threshold: int = 20) -> DataFrame:
    """Sample every scene at every plot: the clean vegetation observations that
    ``normalize_veg_exports`` gives, taken from the pixels themselves.

    A plot has a row for each scene of its site with a pixel there; NDVI and EVI
    are NULL under clouds (score unknown or above ``threshold``). With ``out_dir``
    the table is written there by year.
    """
    t = Tables(spark, data_dir)
    e, n = utm_forward("longitude", "latitude", F.col("utm_epsg"))
    plots = t.sample_plots.join(t.site_grids, "site_id").select(
        "site_id", F.col("plot_key").alias("loc_id"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
        F.floor((e - F.col("grid_x0")) / F.col("cell_size")).alias("x"),
        F.floor((F.col("grid_y0") - n) / F.col("cell_size")).alias("y"))
    # Only pixels that hold a plot reach the dedupe shuffle.
    held = t.scene_pixels.join(plots.select("site_id", "x", "y").distinct(), ["site_id", "x", "y"], "left_semi")
    px = held.drop("site_id").dropDuplicates(list(PIXEL_KEY)).join(t.scenes.select(*SCENE_META, "site_id"), "scene_id")
    px = ras.with_indices(ras.harmonise(px, ["site_id", "x", "y", "scene_id", "acquired_at", "cloud"]))
    # Many plots share a pixel, so all that depends on the pixel is made before they meet.
    # They have a row for every scene, far more than either side, so the keys are dealt over all tasks.
    clear = F.col("cloud") <= threshold
    seen = px.select("site_id", "x", "y", F.to_date(utc("acquired_at")).alias("date"), F.col("scene_id").alias("img_id"),
                     *[F.when(clear, F.col(v)).alias(v) for v in INDEX_VARS])
    out = plots.join(deal_over_tasks(seen, "site_id", "x", "y"), ["site_id", "x", "y"]).select("loc_id", "date", "img_id", *INDEX_VARS, "lon", "lat")
    if out_dir:
        out = cut_lineage(out)
        write_observations(out, out_dir)
    return out


def window_composite(spark: SparkSession, data_dir: str, month: int = 7, day: int = 15,
                     years: tuple[int, int] = (1985, 2023), monthwindow: int = 1,
                     cloud_limit: float = 5.0, statistic: str = "min") -> DataFrame:
    """Per site, target date (``day``/``month`` of every year) and pixel: the
    minimum (or ``statistic``: "median", "mean") of each band over clear scenes
    acquired in [target - monthwindow months, target + monthwindow months)."""
    combine = {"min": F.min, "median": F.median, "mean": F.avg}[statistic]
    t = Tables(spark, data_dir)
    d = F.to_date(utc("acquired_at"))
    reach = monthwindow // 12 + 1
    near = ras.filter_cloudy_scenes(t.scenes, cloud_limit).select(
        *SCENE_META, "site_id", F.explode(F.sequence(F.year(d) - reach, F.year(d) + reach)).alias("_ty"))
    target = F.make_date(F.col("_ty"), F.lit(month), F.lit(day))
    hits = near.filter(F.col("_ty").between(*years)).withColumn("target_date", target).filter(
        (d >= F.add_months("target_date", -monthwindow)) & (d < F.add_months("target_date", monthwindow)))
    px = ras.harmonise(_pixels_of(t, hits).join(hits, "scene_id"), ["site_id", "scene_id", "target_date", "x", "y"])
    # A scene has one row for each pixel and target date, so rows count scenes.
    return px.groupBy("site_id", "target_date", "x", "y").agg(
        *[combine(b).alias(b) for b in HARMONISED_BANDS], F.count("scene_id").alias("n_scenes"))


def complete_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, year and month with scenes: whether the median NDVI image
    covers every cell of the site grid."""
    t = Tables(spark, data_dir)
    idx = ras.with_indices(_harmonised(t))
    per_cell = idx.groupBy("site_id", F.year(utc("acquired_at")).alias("year"),
                           F.month(utc("acquired_at")).alias("month"), "x", "y").agg(
        F.median("ndvi").alias("ndvi"))
    valid = per_cell.groupBy("site_id", "year", "month").agg(F.count("ndvi").alias("n_valid"))
    months = t.scenes.select("site_id", F.year(utc("acquired_at")).alias("year"),
                             F.month(utc("acquired_at")).alias("month")).distinct()
    grid = t.study_sites.select("site_id", (F.col("grid_width") * F.col("grid_height"))
                                .cast("long").alias("n_cells"))
    out = months.join(valid, ["site_id", "year", "month"], "left").join(grid, "site_id", "left")
    n = F.coalesce("n_valid", F.lit(0)).cast("long")
    return out.select("site_id", "year", "month", n.alias("n_valid"), "n_cells",
                      (n == F.col("n_cells")).alias("complete"))


def scene_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and sensor, scene counts overall (month NULL) and per month,
    first and last date and the sorted distinct dates."""
    sc = Tables(spark, data_dir).scenes.select(
        "site_id", "sensor", F.to_date(utc("acquired_at")).alias("date"))
    sc = sc.withColumn("month", F.month("date"))
    out = sc.rollup("site_id", "sensor", "month").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_scenes"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("date")).alias("dates"))
    return out.filter(F.col("_g") <= 1).select(
        "site_id", "sensor", "month", "n_scenes", "first_date", "last_date", "dates")


def _pixel_centres(cells: DataFrame, sites: DataFrame) -> DataFrame:
    s = sites.select("site_id", "utm_epsg", "grid_x0", "grid_y0", "cell_size")
    c = cells.join(s, "site_id")
    e = F.col("grid_x0") + (F.col("x") + 0.5) * F.col("cell_size")
    n = F.col("grid_y0") - (F.col("y") + 0.5) * F.col("cell_size")
    lon, lat = utm_inverse(e, n, F.col("utm_epsg"))
    return c.select("site_id", "x", "y", e.alias("easting"), n.alias("northing"),
                    lon.alias("lon"), lat.alias("lat"))


def clip_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel rows whose cell centre lies inside the site boundary."""
    t = Tables(spark, data_dir)
    px = _pixels(t).select("scene_id", "site_id", "x", "y").distinct()
    centres = _pixel_centres(px.select("site_id", "x", "y").distinct(), t.study_sites)
    located = spatial.locate_points(centres, t.study_sites, ["site_id"], ["x", "y"], [],
                                    "lon", "lat", "boundary")
    inside = located.filter(F.col("inside") | F.col("on_boundary")).select("site_id", "x", "y")
    return px.join(inside, ["site_id", "x", "y"], "left_semi").select(
        "scene_id", "site_id", "x", "y")


def extract_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised bands of every scene at each plot, from the pixel holding the plot."""
    t = Tables(spark, data_dir)
    sites = t.study_sites.select("site_id", "utm_epsg", "grid_x0", "grid_y0", "cell_size",
                                 "grid_width", "grid_height")
    plots = t.sample_plots.select("plot_key", "site_id", "longitude", "latitude").join(sites, "site_id")
    e, n = utm_forward("longitude", "latitude", F.col("utm_epsg"))
    cell = plots.select("plot_key", "site_id", "grid_width", "grid_height",
                        F.floor((e - F.col("grid_x0")) / F.col("cell_size")).cast("int").alias("x"),
                        F.floor((F.col("grid_y0") - n) / F.col("cell_size")).cast("int").alias("y"))
    cell = cell.filter((F.col("x") >= 0) & (F.col("x") < F.col("grid_width"))
                       & (F.col("y") >= 0) & (F.col("y") < F.col("grid_height")))
    hits = cell.select("plot_key", "site_id", "x", "y").join(_harmonised(t), ["site_id", "x", "y"])
    return hits.select("plot_key", "scene_id", "acquired_at", "x", "y", *HARMONISED_BANDS)


def stack_bands(spark: SparkSession, data_dir: str, variables=INDEX_VARS,
                years: tuple[int, int] = (1986, 2020)) -> DataFrame:
    """One row per site and pixel with a ``<variable>_<year>`` column per year."""
    comp = yearly_composites(Tables(spark, data_dir), years)
    yrs = list(range(years[0], years[1] + 1))
    wide = comp.groupBy("site_id", "x", "y").pivot("year", yrs).agg(
        *[F.first(v).alias(v) for v in variables])
    return wide.select("site_id", "x", "y", *[
        F.col(f"{yr}_{v}").alias(f"{v}_{yr}") for v in variables for yr in yrs])


def unstack(wide: DataFrame, ids=("site_id", "x", "y")) -> DataFrame:
    """Long rows (ids, variable, period, value) from ``<variable>_<period>``
    columns; the period is taken after the last underscore. NULL cells are dropped."""
    bands = [c for c in wide.columns if c not in ids]
    long = wide.unpivot(list(ids), bands, "band", "value").filter(F.col("value").isNotNull())
    return long.select(*ids, F.regexp_extract("band", r"^(.*)_([^_]+)$", 1).alias("variable"),
                       F.regexp_extract("band", r"^(.*)_([^_]+)$", 2).alias("period"), "value")


def unstack_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide yearly index stack turned back into long rows."""
    return unstack(stack_bands(spark, data_dir))


def trim_scene_edges(spark: SparkSession, data_dir: str, inset_m: float = 9000.0) -> DataFrame:
    """Pixels whose centre lies in the box of the scene footprint shrunk by
    ``inset_m`` metres (the footprint is convex; its edges are moved inwards in
    the site's UTM zone and the box of the resulting polygon is kept)."""
    t = Tables(spark, data_dir)
    sites = t.study_sites.select("site_id", "utm_epsg")
    sc = t.scenes.select("scene_id", "site_id", F.posexplode(
        F.col("footprint")["parts"][0][0]).alias("_i", "_v"))
    sc = sc.join(sites, "site_id")
    e, n = utm_forward(F.col("_v.x"), F.col("_v.y"), F.col("utm_epsg"))
    # Projected vertices gathered per scene (a ring has a handful of vertices);
    # the aggregation keeps the projection from being recomputed per use below.
    sc = sc.select("scene_id", "site_id", "_i", e.alias("_e"), n.alias("_n")).groupBy(
        "scene_id", "site_id").agg(F.sort_array(F.collect_list(F.struct(
            "_i", F.col("_e").alias("x"), F.col("_n").alias("y")))).alias("_r"))
    sc = sc.select("scene_id", "site_id", F.slice("_r", 1, F.size("_r") - 1).alias("_p"))
    sc = sc.withColumn("_k", F.size("_p"))
    area2 = F.aggregate(F.sequence(F.lit(0), F.col("_k") - 1), F.lit(0.0), lambda acc, i: acc + (
        F.col("_p")[i]["x"] * F.col("_p")[(i + 1) % F.col("_k")]["y"]
        - F.col("_p")[(i + 1) % F.col("_k")]["x"] * F.col("_p")[i]["y"]))
    sc = sc.withColumn("_sgn", F.signum(area2))

    def normal(i):
        a, b = F.col("_p")[i], F.col("_p")[(i + 1) % F.col("_k")]
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        ln = F.hypot(dx, dy)
        nx, ny = -dy / ln * F.col("_sgn"), dx / ln * F.col("_sgn")
        return nx, ny, nx * a["x"] + ny * a["y"] + inset_m

    def inset_vertex(i):
        n1x, n1y, c1 = normal((i + F.col("_k") - 1) % F.col("_k"))
        n2x, n2y, c2 = normal(i)
        det = n1x * n2y - n1y * n2x
        return F.struct(((c1 * n2y - c2 * n1y) / det).alias("x"), ((n1x * c2 - n2x * c1) / det).alias("y"))
    verts = F.transform(F.sequence(F.lit(0), F.col("_k") - 1), inset_vertex)

    def inside(p, i):
        nx, ny, c = normal(i)
        return nx * p["x"] + ny * p["y"] >= c - 1e-3
    # A footprint narrower than twice the inset turns inside out: nothing of it is left.
    left = F.forall(verts, lambda p: F.forall(F.sequence(F.lit(0), F.col("_k") - 1), lambda i: inside(p, i)))
    boxes = sc.filter(left).select("scene_id", "site_id", verts.alias("_v")).select(
        "scene_id", "site_id",
        F.array_min(F.transform("_v", lambda p: p["x"])).alias("_x0"),
        F.array_max(F.transform("_v", lambda p: p["x"])).alias("_x1"),
        F.array_min(F.transform("_v", lambda p: p["y"])).alias("_y0"),
        F.array_max(F.transform("_v", lambda p: p["y"])).alias("_y1"))
    px = _pixels(t).select("scene_id", "site_id", "x", "y")
    grid = t.site_grids.select("site_id", "grid_x0", "grid_y0", "cell_size")
    e = F.col("grid_x0") + (F.col("x") + 0.5) * F.col("cell_size")
    n = F.col("grid_y0") - (F.col("y") + 0.5) * F.col("cell_size")
    return (px.join(grid, "site_id").join(boxes, ["scene_id", "site_id"])
            .filter(e.between(F.col("_x0"), F.col("_x1")) & n.between(F.col("_y0"), F.col("_y1")))
            .select("scene_id", "site_id", "x", "y"))


# SQL statements (DuckDB, tables as views) stating what some of these jobs return.
FILTER_CLOUDY_SCENES_SQL = """
SELECT scene_id, sensor, site_id, acquired_at, cloud_cover, processed_at
FROM scenes
WHERE coalesce(cloud_cover, 100) < CASE sensor WHEN 'LT05' THEN 20 WHEN 'LE07' THEN 20
                                               WHEN 'LC08' THEN 10 END
"""

HARMONIZE_BANDS_SQL = """
WITH px AS (SELECT DISTINCT * FROM scene_pixels)
SELECT px.scene_id, s.sensor, px.x, px.y,
       CASE WHEN s.sensor = 'LC08' THEN b2 ELSE b1 END AS blue,
       CASE WHEN s.sensor = 'LC08' THEN b3 ELSE b2 END AS green,
       CASE WHEN s.sensor = 'LC08' THEN b4 ELSE b3 END AS red,
       CASE WHEN s.sensor = 'LC08' THEN b5 ELSE b4 END AS nir,
       CASE WHEN s.sensor = 'LC08' THEN b6 ELSE b5 END AS swir1,
       b7 AS swir2
FROM px JOIN scenes s USING (scene_id)
"""

SPECTRAL_INDICES_SQL = f"""
WITH h AS ({HARMONIZE_BANDS_SQL})
SELECT scene_id, x, y,
       CASE WHEN nir + red <> 0 THEN (nir - red) / (nir + red)::DOUBLE END AS ndvi,
       CASE WHEN nir + 6 * red - 7.5 * blue + 1 <> 0
            THEN 2.5 * (nir - red) / (nir + 6 * red - 7.5 * blue + 1) END AS evi
FROM h
"""

MASK_CLOUDY_PIXELS_SQL = """
SELECT scene_id, x, y, cloud,
       CASE WHEN cloud <= 20 THEN b1 END AS b1, CASE WHEN cloud <= 20 THEN b2 END AS b2,
       CASE WHEN cloud <= 20 THEN b3 END AS b3, CASE WHEN cloud <= 20 THEN b4 END AS b4,
       CASE WHEN cloud <= 20 THEN b5 END AS b5, CASE WHEN cloud <= 20 THEN b6 END AS b6,
       CASE WHEN cloud <= 20 THEN b7 END AS b7
FROM (SELECT DISTINCT * FROM scene_pixels)
"""

SCENE_INVENTORY_SQL = """
WITH s AS (SELECT site_id, sensor, CAST(timezone('UTC', acquired_at) AS DATE) AS d FROM scenes),
m AS (SELECT site_id, sensor, d, CAST(month(d) AS INTEGER) AS month FROM s)
SELECT site_id, sensor, month, count(*) AS n_scenes, min(d) AS first_date, max(d) AS last_date,
       list_sort(list(DISTINCT d)) AS dates
FROM m GROUP BY GROUPING SETS ((site_id, sensor, month), (site_id, sensor))
"""

COMPLETE_IMAGES_SQL = """
WITH px AS (SELECT DISTINCT * FROM scene_pixels),
h AS (SELECT px.site_id, px.x, px.y, year(timezone('UTC', s.acquired_at)) AS year,
             month(timezone('UTC', s.acquired_at)) AS month,
             CASE WHEN s.sensor = 'LC08' THEN b5 ELSE b4 END AS nir,
             CASE WHEN s.sensor = 'LC08' THEN b4 ELSE b3 END AS red
      FROM px JOIN scenes s USING (scene_id)),
cell AS (SELECT site_id, year, month, x, y,
                median(CASE WHEN nir + red <> 0 THEN (nir - red) / (nir + red)::DOUBLE END) AS ndvi
         FROM h GROUP BY ALL),
valid AS (SELECT site_id, year, month, count(ndvi) AS n_valid FROM cell GROUP BY ALL),
months AS (SELECT DISTINCT site_id, year(timezone('UTC', acquired_at)) AS year,
                  month(timezone('UTC', acquired_at)) AS month FROM scenes)
SELECT m.site_id, CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       coalesce(v.n_valid, 0) AS n_valid, CAST(st.grid_width * st.grid_height AS BIGINT) AS n_cells,
       coalesce(v.n_valid, 0) = CAST(st.grid_width * st.grid_height AS BIGINT) AS complete
FROM months m LEFT JOIN valid v USING (site_id, year, month)
LEFT JOIN study_sites st USING (site_id)
"""

PEAK_CHANGE_SQL = f"""
WITH i AS ({SPECTRAL_INDICES_SQL}),
v AS (SELECT s.site_id, i.x, i.y, CAST(year(timezone('UTC', s.acquired_at)) // 10 * 10 AS INTEGER) AS decade, i.ndvi
      FROM i JOIN scenes s USING (scene_id)
      WHERE coalesce(s.cloud_cover, 100) < 31 AND i.ndvi IS NOT NULL
        AND strftime(timezone('UTC', s.acquired_at), '%m%d') BETWEEN '0615' AND '0815'),
d AS (SELECT site_id, x, y, decade, median(ndvi) AS ndvi_median, avg(ndvi) AS ndvi_mean, count(*) AS n_values
      FROM v GROUP BY ALL)
SELECT d.*, d.ndvi_median - b.ndvi_median AS change
FROM d LEFT JOIN d b ON b.site_id = d.site_id AND b.x = d.x AND b.y = d.y AND b.decade = d.decade - 10
"""
