"""Calendar parts of a pickup time, as the views group on them.

All parts come from the wall-clock timestamp as written (TIMESTAMP_NTZ), so no
session time zone enters. A NULL timestamp gives NULL parts, which group like
any other value. Every integer part is returned as BIGINT.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _c(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def trip_date(ts: Column | str = PICKUP) -> Column:
    """Calendar date of the timestamp."""
    return F.to_date(_c(ts))


def year(ts: Column | str = PICKUP) -> Column:
    return F.year(_c(ts)).cast("bigint")


def month(ts: Column | str = PICKUP) -> Column:
    return F.month(_c(ts)).cast("bigint")


def day(ts: Column | str = PICKUP) -> Column:
    return F.dayofmonth(_c(ts)).cast("bigint")


def hour(ts: Column | str = PICKUP) -> Column:
    return F.hour(_c(ts)).cast("bigint")


def weekday_number(ts: Column | str = PICKUP) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_c(ts)).cast("bigint")


#: Public holidays on a fixed date: (month, day).
FIXED_HOLIDAYS = [(1, 1), (6, 19), (7, 4), (11, 11), (12, 25)]
#: Public holidays on a weekday: (month, weekday number, first and last day of the month it can fall on).
WEEKDAY_HOLIDAYS = [(1, 2, 15, 21), (2, 2, 15, 21), (5, 2, 25, 31), (9, 2, 1, 7), (10, 2, 8, 14), (11, 5, 22, 28)]


def is_holiday(ts: Column | str = PICKUP) -> Column:
    """Whether the date is a public holiday in the United States."""
    fixed = [(month(ts) == m) & (day(ts) == d) for m, d in FIXED_HOLIDAYS]
    moving = [(month(ts) == m) & (weekday_number(ts) == w) & day(ts).between(a, b) for m, w, a, b in WEEKDAY_HOLIDAYS]
    return reduce(lambda x, y: x | y, fixed + moving)


def sunday_week(ts: Column | str = PICKUP) -> Column:
    """Week of year 0-53 with weeks starting on Sunday.

    Days before the year's first Sunday fall in week 0 (the ``%U`` convention),
    which differs from ISO ``weekofyear`` on most days of a year.
    """
    t = _c(ts)
    return F.floor((F.dayofyear(t) + F.lit(7) - F.dayofweek(t)) / F.lit(7)).cast("bigint")


# Meteorological seasons by month number.
SEASON_MONTHS: list[tuple[str, tuple[int, ...]]] = [
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Fall", (9, 10, 11)),
]


def season(ts: Column | str = PICKUP) -> Column:
    """Season name of the timestamp's month; NULL stays NULL."""
    m = F.month(_c(ts))
    expr = None
    for name, months in SEASON_MONTHS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def duration_minutes(start: Column | str = PICKUP, end: Column | str = DROPOFF) -> Column:
    """Whole elapsed minutes from start to end, truncated toward zero.

    Negative when end precedes start, NULL when either is NULL.
    """
    return (_c(end) - _c(start)).cast("interval minute").cast("bigint")


def duration_seconds(start: Column | str = PICKUP, end: Column | str = DROPOFF) -> Column:
    """Elapsed seconds from start to end as an exact decimal, to the microsecond."""
    d = _c(end) - _c(start)
    return (
        F.extract(F.lit("DAY"), d).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), d).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), d).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), d).cast("decimal(20,6)")
    ).cast("decimal(20,6)")


def with_calendar(df, ts: str = PICKUP, parts: tuple[str, ...] = ()):
    """Add the named calendar columns derived from ``ts``.

    Known parts: trip_date, year, month, day, hour, pickup_hour, week, weekday,
    season.
    """
    makers = {
        "trip_date": trip_date,
        "year": year,
        "month": month,
        "day": day,
        "hour": hour,
        "pickup_hour": hour,
        "week": sunday_week,
        "weekday": weekday_number,
        "season": season,
    }
    return df.select("*", *[makers[p](ts).alias(p) for p in parts])
