"""Small column expressions shared by all jobs: missing values, dates, seeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN exported as a float becomes NULL, so aggregates skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def decode_ordinal_date(text: str | Column) -> Column:
    """``'year,day-of-year'`` -> date; padding and white space are ignored.

    ``'2000,60'`` is 2000-02-29 and ``'2001,60'`` is 2001-03-01.
    """
    parts = F.split(F.trim(col(text)), ",")
    year = F.trim(parts.getItem(0)).try_cast("int")
    day = F.trim(parts.getItem(1)).try_cast("int")
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1)


def utc(ts: str | Column) -> Column:
    """A timestamp whose date parts are those of UTC in any session time zone."""
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def month_end(d: str | Column) -> Column:
    return F.last_day(col(d))


def year_end(year: str | Column) -> Column:
    return F.make_date(col(year), F.lit(12), F.lit(31))


def days_in_year(year: str | Column) -> Column:
    y = col(year)
    return F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))


def seeded_uniform(text: str | Column) -> Column:
    """A reproducible draw in (0, 1) from a text key.

    The first 8 hex digits of md5(text) give h in [0, 2^32); u = (h + 0.5) / 2^32
    is never 0 or 1 and is the same in every engine that implements md5.
    """
    h = F.conv(F.substring(F.md5(col(text)), 1, 8), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(4294967296.0)


def season_of_quarter(month: str | Column) -> Column:
    """Calendar quarters named by their months: JFM, AMJ, JAS, OND."""
    m = col(month)
    return (F.when(m <= 3, "JFM").when(m <= 6, "AMJ").when(m <= 9, "JAS").otherwise("OND"))


def in_month_range(month: str | Column, start: str | Column, end: str | Column) -> Column:
    """Inclusive month range; a range with start > end wraps over the new year."""
    m, s, e = col(month), col(start), col(end)
    return F.when(s <= e, (m >= s) & (m <= e)).otherwise((m >= s) | (m <= e))


def meteorological_season_start(d: str | Column) -> Column:
    """First day of the DJF/MAM/JJA/SON season holding ``d``; December joins
    the following January and February."""
    return F.add_months(F.trunc(F.add_months(col(d), 1), "quarter"), -1)


def meteorological_season_name(season_start: str | Column) -> Column:
    m = F.month(col(season_start))
    return (F.when(m == 12, "DJF").when(m == 3, "MAM").when(m == 6, "JJA").otherwise("SON"))


def years_since_1970(ts: str | Column) -> Column:
    """Epoch milliseconds divided by a 365-day year."""
    return F.unix_millis(col(ts)).cast("double") / F.lit(31536000000.0)
