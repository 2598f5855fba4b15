"""Iterative jobs: Ward zones, seeded numbering and spaced points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ecospark.functions.geodesy import utm_forward
from ecospark.plans import points
from ecospark.sources.tables import SCHEMAS, Tables


def _terrain(width: int, height: int, seed: int = 14) -> dict[tuple[int, int], float]:
    rng = np.random.default_rng(seed)
    return {(x, y): float(300 * np.sin(x / 9) * np.cos(y / 7) + 3 * x + rng.normal(scale=4))
            for x in range(width) for y in range(height)}


def test_rank_within_groups_matches_pandas(spark):
    rng = np.random.default_rng(13)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 500), "u": rng.random(500), "id": np.arange(500)})
    pdf.loc[pdf.index < 300, "g"] = 0  # one hot group
    df = spark.createDataFrame(pdf)
    got = points.rank_within_groups(df, ["g"], ["u", "id"], "r").toPandas().set_index("id")["r"]
    exp = pdf.sort_values(["g", "u", "id"]).groupby("g").cumcount()
    assert (got.sort_index() == exp.sort_index()).all()


def test_spaced_points_follow_the_sequential_rule(spark, small_dir):
    sites = Tables(spark, small_dir).study_sites.filter(F.col("site_id").isin(1, 2))
    n, dmin = 40, 1000.0
    got = points.spaced_points_in_sites(sites, n, dmin, seed=5, pool_factor=10.0).toPandas()
    pool = points.random_points_in_sites(sites, n, 5, spare=9.0)
    e, nn = utm_forward("lon", "lat", F.col("utm_epsg"))
    pool = pool.select("site_id", "k", e.alias("e"), nn.alias("n")).toPandas()
    for site, g in pool.groupby("site_id"):
        kept = []
        for row in g.sort_values("k").itertuples():
            if all(np.hypot(row.e - a.e, row.n - a.n) > dmin for a in kept):
                kept.append(row)
            if len(kept) == n:
                break
        mine = got[got.site_id == site].sort_values("point_id")
        assert list(mine["k"]) == [r.k for r in kept]
        assert (mine["shortfall"] == n - len(kept)).all()


def _site(spark, *rings, site=7):
    row = {"site_id": site, "utm_epsg": 32631, "boundary": ("Polygon", 4326, [list(rings)]), "alias": "s"}
    return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS["study_sites"].names)], SCHEMAS["study_sites"])


def _square(low, high):
    return [(low, low), (high, low), (high, high), (low, high), (low, low)]


def test_a_shortfall_means_that_no_spot_is_free(spark):
    # About 11 x 11 km with a hole: far fewer than 300 points fit.
    site = _site(spark, _square(3.0, 3.1), _square(3.02, 3.05))
    got = points.spaced_points_in_sites(site, 300, 1000.0, pool_factor=1.0)
    e, n = utm_forward("lon", "lat", F.lit(32631))
    at = got.select("lon", "lat", "shortfall", e.alias("e"), n.alias("n")).toPandas()
    assert (at.shortfall == 300 - len(at)).all() and 60 < len(at) < 160
    gaps = np.hypot(at.e.values[:, None] - at.e.values, at.n.values[:, None] - at.n.values)
    assert gaps[~np.eye(len(at), dtype=bool)].min() > 1000.0
    lon, lat = (a.ravel() for a in np.meshgrid(np.linspace(3.0005, 3.0995, 100), np.linspace(3.0005, 3.0995, 100)))
    spots = spark.createDataFrame(pd.DataFrame({"lon": lon, "lat": lat})).select("lon", "lat", e.alias("e"), n.alias("n")).toPandas()
    spots = spots[~(spots.lon.between(3.019, 3.051) & spots.lat.between(3.019, 3.051))]
    nearest = np.hypot(spots.e.values[:, None] - at.e.values, spots.n.values[:, None] - at.n.values).min(1)
    assert nearest.max() <= 1000.0 + 10


def test_sites_without_area_have_a_row(spark):
    flat = [(3.0, 3.0), (3.1, 3.1), (3.0, 3.0)]
    twice = [_square(3.0, 3.1), _square(3.0, 3.1)]  # the hole takes all of it
    both = _site(spark, flat).unionByName(_site(spark, *twice, site=8))
    got = points.spaced_points_in_sites(both, 5).collect()
    assert [(r.site_id, r.point_id, r.lon, r.shortfall) for r in sorted(got)] == [(7, None, None, 5), (8, None, None, 5)]
