"""Random points that keep their distance, until a site is full.

Candidates drawn beforehand are taken in their order. If they don't suffice, more
are drawn only where a point still fits: the site is cut into squares, squares
that lie outside or within reach of a single point are dropped, the others are
tried and then cut into four. When no square is left, the site is full.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ecospark.session import deal_over_tasks, ship_by_value

ship_by_value(sys.modules[__name__])

#: Free spots narrower than this share of the distance may stay unused.
FINEST = 1 / 256


def _inside(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd test of points against edges (x1, y1, x2, y2)."""
    x1, y1, x2, y2 = edges.T
    odd = np.zeros(len(x), dtype=bool)
    for part in np.array_split(np.arange(len(x)), len(x) * len(edges) // 4_000_000 + 1):
        px, py = x[part, None], y[part, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            crossed = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
        odd[part] = crossed.sum(1) % 2 == 1
    return odd


def _near_edge(x: np.ndarray, y: np.ndarray, edges: np.ndarray, reach: float) -> np.ndarray:
    """Is any edge within ``reach`` of a point?"""
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    length2 = np.where(dx * dx + dy * dy > 0, dx * dx + dy * dy, 1.0)
    near = np.zeros(len(x), dtype=bool)
    for part in np.array_split(np.arange(len(x)), len(x) * len(edges) // 2_000_000 + 1):
        px, py = x[part, None], y[part, None]
        t = np.clip(((px - x1) * dx + (py - y1) * dy) / length2, 0, 1)
        near[part] = (np.hypot(x1 + t * dx - px, y1 + t * dy - py) <= reach).any(1)
    return near


def fill_site(points: list[tuple[float, float]], edges: np.ndarray, n: int, distance: float,
              rng: np.random.Generator) -> list[tuple[float, float]]:
    """Further points inside ``edges``, more than ``distance`` from ``points`` and each
    other, until there are ``n`` in all or no room is left."""
    taken, start = list(points), len(points)

    def free(x: np.ndarray, y: np.ndarray, reach: float) -> np.ndarray:
        ok = np.ones(len(x), dtype=bool)
        for px, py in taken:
            ok &= np.hypot(x - px, y - py) > reach
        return ok

    side = distance / 2
    low, high = edges.reshape(-1, 2).min(0), edges.reshape(-1, 2).max(0)
    x, y = (a.ravel() for a in np.meshgrid(*(np.arange(lo, hi + side, side) for lo, hi in zip(low, high))))
    while len(x) and len(taken) < n and side >= distance * FINEST:
        # A square goes if one point reaches all of it, or if it lies outside.
        half = side * np.sqrt(0.5)
        keep = free(x + side / 2, y + side / 2, distance - half)
        x, y = x[keep], y[keep]
        inner = _inside(x + side / 2, y + side / 2, edges)
        inner[~inner] = _near_edge(x[~inner] + side / 2, y[~inner] + side / 2, edges, half)
        x, y = x[inner], y[inner]
        for _ in range(4):
            px, py = x + rng.random(len(x)) * side, y + rng.random(len(y)) * side
            fits = np.flatnonzero(free(px, py, distance))
            fits = rng.permutation(fits[_inside(px[fits], py[fits], edges)])
            new = len(taken)
            for i in fits:
                if len(taken) < n and all(np.hypot(px[i] - a, py[i] - b) > distance for a, b in taken[new:]):
                    taken.append((float(px[i]), float(py[i])))
        side /= 2
        x, y = np.concatenate([x, x + side, x, x + side]), np.concatenate([y, y, y + side, y + side])
    return taken[start:]


def _choose(draws: pd.DataFrame, edges: pd.DataFrame, n: int, distance: float, seed: int) -> pd.DataFrame:
    """The spaced points of one site: draws in order of k, then what still fits."""
    kept: list[tuple] = []
    at = np.empty((n, 2))
    for k, lon, lat, e, nn in draws.sort_values("k")[["k", "lon", "lat", "e", "n"]].itertuples(index=False):
        if len(kept) == n:
            break
        if not len(kept) or (np.hypot(at[:len(kept), 0] - e, at[:len(kept), 1] - nn) > distance).all():
            at[len(kept)] = e, nn
            kept.append((k, lon, lat, e, nn))
    site = int((draws if len(draws) else edges).site_id.iloc[0])
    if len(kept) < n and len(draws):  # no draw at all: the boundary holds no area
        rng = np.random.default_rng([seed, abs(site)])
        more = fill_site([row[3:] for row in kept], edges[["x1", "y1", "x2", "y2"]].to_numpy(), n, distance, rng)
        last = int(draws.k.max()) + 1
        kept += [(last + i, None, None, *spot) for i, spot in enumerate(more)]
    out = pd.DataFrame(kept, columns=["k", "lon", "lat", "e", "n"])
    out.insert(0, "point_id", range(len(out)))
    return out.assign(site_id=site)[["site_id", "point_id", "k", "lon", "lat", "e", "n"]]


def spaced_points(draws: DataFrame, edges: DataFrame, n: int, distance: float, seed: int) -> DataFrame:
    """Up to ``n`` points for each site, each more than ``distance`` from all earlier ones.

    ``draws`` holds site_id, k (their order), lon, lat and metric e, n; ``edges``
    the site's boundary as site_id, x1, y1, x2, y2 in the same metres. Returns site_id,
    point_id from 0, k, e, n and, for points taken from ``draws``, lon and lat.
    A task holds the draws of one site at a time, which ``n`` bounds.
    """
    sites = (deal_over_tasks(df, "site_id").groupBy("site_id") for df in (draws, edges))
    return next(sites).cogroup(next(sites)).applyInPandas(
        lambda d, e: _choose(d, e, n, distance, seed),
        "site_id long, point_id int, k long, lon double, lat double, e double, n double")
