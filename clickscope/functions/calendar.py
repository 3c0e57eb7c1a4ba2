"""Calendar buckets with Sunday-start weeks.

Reports group by weeks that start on Sunday.  ``year_week`` is ``YYYYWW``
where week 1 is the week of the year's first Sunday and the days before it
belong to the previous year's last week.  Spark's ``weekofyear`` and
``date_trunc('week')`` start on Monday and would put each Sunday in the wrong
week, so the buckets are derived from ``dayofweek`` (1 = Sunday) instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: str | Column) -> Column:
    """The Sunday on or before the timestamp's date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def year_week(ts: str | Column) -> Column:
    """``YYYYWW`` of the Sunday-start week, as a bigint."""
    sunday = week_start(ts)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) + 6) / 7)).cast("bigint")


def mysql_week(ts: str | Column) -> Column:
    """Week number 0-53 within the year; days before the first Sunday are week 0."""
    d = F.to_date(_col(ts))
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def day_number(ts: str | Column) -> Column:
    """Days from 1970-01-01 to the timestamp's date."""
    return F.datediff(F.to_date(_col(ts)), F.lit("1970-01-01").cast("date")).cast("bigint")


def wall_micros(ts: str | Column) -> Column:
    """Microseconds on the wall clock since 1970-01-01 00:00, from the date and time fields.

    Differences of zone-less times then don't depend on the session's time zone.
    """
    t = _col(ts)
    seconds = day_number(t) * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def wall_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds between two zone-less times."""
    return F.call_function("div", wall_micros(end) - wall_micros(start), F.lit(1_000_000))


def year_of(ts: str | Column) -> Column:
    return F.year(_col(ts)).cast("bigint")


def month_of(ts: str | Column) -> Column:
    return F.month(_col(ts)).cast("bigint")
