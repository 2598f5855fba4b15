"""Time-series operators: spatial medians, calendar resampling, anomalies.

Calendar periods are labelled by their last day (month end, 31 December).
Regular series are produced by joining the aggregates to a calendar spine
built per series with ``sequence``, so empty periods appear with NULL values.
Statistics over whole series are taken with ``groupBy`` and joined back, never
with an unpartitioned window, so one large series never lands in one task
unsplit (the join is skew-handled by AQE).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecospark.functions.columns import year_end


def spatial_median(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   count_col: str | None = None, count_of: str | None = None) -> DataFrame:
    """Exact median of each measure across rows per key (NULLs skipped)."""
    aggs = [F.median(m).alias(m) for m in measures]
    if count_col:
        aggs.append(F.count_distinct(count_of).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def month_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str,
                out: str = "period") -> DataFrame:
    """Every month end from ``first`` to ``last`` (dates) per key."""
    return bounds.select(*keys, F.explode(F.sequence(
        F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(*keys, F.last_day("_m").alias(out))


def year_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str,
               out: str = "year") -> DataFrame:
    """Every year from ``first`` to ``last`` (ints) per key; none if ``last`` is earlier."""
    return bounds.filter(F.col(first) <= F.col(last)).select(*keys, F.explode(F.sequence(F.col(first), F.col(last))).alias(out))


def resample(df: DataFrame, keys: Sequence[str], date_col: str, aggs: dict[str, Column],
             freq: str = "month", zero_fill: Sequence[str] = ()) -> DataFrame:
    """Regular calendar series per key, labelled by period end.

    ``aggs`` maps output names to aggregate expressions over the rows of a period.
    Every period between the key's first and last row appears; ``zero_fill``
    outputs (sums) become 0 in an empty period, the others NULL.
    """
    if freq == "month":
        label = F.last_day(date_col)
        bounds = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
        spine = month_spine(bounds, keys, "_lo", "_hi", "period")
    elif freq == "year":
        label = year_end(F.year(date_col))
        bounds = df.groupBy(*keys).agg(F.min(F.year(date_col)).alias("_lo"),
                                       F.max(F.year(date_col)).alias("_hi"))
        spine = year_spine(bounds, keys, "_lo", "_hi", "_y").select(
            *keys, year_end("_y").alias("period"))
    else:
        raise ValueError(f"unknown frequency {freq!r}")
    agg = df.groupBy(*keys, label.alias("period")).agg(*[e.alias(n) for n, e in aggs.items()])
    out = spine.join(agg, [*keys, "period"], "left")
    return out.select(*keys, "period", *[
        F.coalesce(F.col(n), F.lit(0).cast("double")).alias(n) if n in zero_fill else F.col(n)
        for n in aggs])


def clamp_to_mean(df: DataFrame, keys: Sequence[str], value: str = "value",
                  mu: str = "mu") -> DataFrame:
    """Add the series mean ``mu`` of non-NULL values and the clamps
    ``abv = greatest(value, mu)``, ``bel = least(value, mu)``; both are ``mu``
    where the value is NULL. Nothing is subtracted."""
    means = df.groupBy(*keys).agg(F.avg(value).alias(mu))
    return (df.join(means, list(keys), "left")
            .withColumn("abv", F.greatest(F.col(value), F.col(mu)))
            .withColumn("bel", F.least(F.col(value), F.col(mu))))


def clamp_to_baseline(df: DataFrame, baseline: DataFrame, keys: Sequence[str],
                      value: str = "value", base: str = "baseline") -> DataFrame:
    """Compare values with an external per-key baseline: ``above`` and the clamps."""
    out = df.join(baseline, list(keys), "left")
    return (out.withColumn("above", F.when(F.col(value).isNotNull(), F.col(value) >= F.col(base)))
            .withColumn("abv", F.greatest(F.col(value), F.col(base)))
            .withColumn("bel", F.least(F.col(value), F.col(base))))


def trim_ends(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Drop the first and last period of each series, then periods without a value."""
    ends = df.groupBy(*keys).agg(F.min(period).alias("_first"), F.max(period).alias("_last"))
    return (df.join(ends, list(keys))
            .filter((F.col(period) > F.col("_first")) & (F.col(period) < F.col("_last"))
                    & F.col(value).isNotNull())
            .drop("_first", "_last"))


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     var: str = "variable", val: str = "value") -> DataFrame:
    """Long form: one row per id and measure, NULL values kept."""
    return df.unpivot(list(ids), list(measures), var, val)
