"""Dates on which a borough's daily demand shifted to a new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.operators.zones import Zones, with_pickup_zone

#: What another period costs, as a share of the series' own spread around its mean.
CUT_COST = 0.02


def periods(series: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """Where the periods of the cheapest division begin, the first at 0.

    A division costs the squared distances of all values from their period's mean, plus ``cut_cost`` times the same sum for the
    whole series for each cut. The cheapest division up to a day extends the cheapest one up to an earlier
    day by one period, so every day tries all earlier ones. Of equal divisions, one with fewer cuts is taken.
    """
    values = series - series.mean()
    sums, squares = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(values**2))
    price = cut_cost * squares[-1]
    best, begin = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=np.int64)
    best[0] = -price
    for end in range(1, len(best)):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        cost = best[:end] + np.maximum(spread, 0.0) + price
        begin[end] = np.argmin(cost)
        best[end] = cost[begin[end]]
    found, end = [], len(values)
    while end:
        end = int(begin[end])
        found.append(end)
    return found[::-1]


def demand_change_points(trips: DataFrame, zones: Zones, first: dt.date, last: dt.date, cut_cost: float = CUT_COST) -> DataFrame:
    """Each pickup borough's periods of level demand between two dates, with their mean trips per day.

    Dates without trips count 0, and a borough's periods cover all dates. Trips are counted per borough and date
    first, so one task handles as many rows as there are dates.
    """
    days = (last - first).days + 1
    daily = (
        with_pickup_zone(trips, zones, "pickup")
        .where(cal.trip_date().between(F.lit(first), F.lit(last)))
        .groupBy("pickup_borough", F.date_diff(cal.trip_date(), F.lit(first)).alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[rows["day"]] = rows["trips"]
        starts = periods(series, cut_cost)
        ends = [*starts[1:], days]
        return pd.DataFrame({
            "pickup_borough": rows["pickup_borough"].iat[0],
            "start_date": [first + dt.timedelta(start) for start in starts],
            "end_date": [first + dt.timedelta(end - 1) for end in ends],
            "avg_trips_per_day": [series[start:end].mean() for start, end in zip(starts, ends)],
        })

    return daily.groupBy("pickup_borough").applyInPandas(divide, "pickup_borough string, start_date date, end_date date, avg_trips_per_day double")
