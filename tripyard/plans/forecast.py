"""Next month's daily trips per pickup borough, from the trip history.

The history ends with the last month whose volume is at least half the median
monthly volume, so a handful of stray future pickups (clock errors) do not
move the horizon. Each day of the following month is forecast per borough as
the mean of the same weekday over the last ``weeks`` weeks of history (a
seasonal-naive model that keeps the weekly cycle), and the spread of those
weekdays gives a simple band. All steps are aggregates over trips followed by
joins of small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.operators.zones import Zones, with_pickup_zone

WEEKS = 8


def daily_borough_trips(trips: DataFrame, zones: Zones) -> DataFrame:
    """Trips per borough and day, saved by a checkpoint: later steps do not read the trips again."""
    return (
        with_pickup_zone(trips.where(F.col(cal.PICKUP).isNotNull()), zones, "pickup")
        .groupBy("pickup_borough", cal.trip_date().alias("trip_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
        .checkpoint()
    )


def history_end(daily: DataFrame):
    """First day after the last month with at least half the median monthly volume."""
    monthly = daily.groupBy(F.trunc("trip_date", "month").alias("m")).agg(F.sum("trips").alias("n"))
    median = monthly.agg(F.percentile_approx("n", 0.5)).first()[0]
    if median is None:
        return None
    last = monthly.where(F.col("n") >= F.lit(median) / 2).agg(F.max("m")).first()[0]
    return None if last is None else F.add_months(F.lit(last), 1)


def daily_demand_forecast(trips: DataFrame, zones: Zones, weeks: int = WEEKS) -> DataFrame:
    """Output: pickup_borough, forecast_date, weekday, forecast_trips, low_trips, high_trips, basis_days."""
    daily = daily_borough_trips(trips, zones)
    end = history_end(daily)
    spark = trips.sparkSession
    if end is None:
        return spark.createDataFrame(
            [],
            "pickup_borough string, forecast_date date, weekday bigint, forecast_trips double, "
            "low_trips double, high_trips double, basis_days bigint",
        )
    profile = _weekday_profile(daily, F.date_sub(end, weeks * 7), end)
    horizon = spark.range(1).select(
        F.explode(F.sequence(end, F.date_sub(F.add_months(end, 1), 1))).alias("forecast_date")
    )
    target = horizon.select("forecast_date", cal.weekday_number("forecast_date").alias("weekday"))
    return (
        profile.join(F.broadcast(target), "weekday")
        .select("pickup_borough", "forecast_date", "weekday", "forecast_trips", "low_trips", "high_trips", "basis_days")
        .orderBy("pickup_borough", "forecast_date")
    )


def _weekday_profile(daily: DataFrame, start, end) -> DataFrame:
    """Forecast per borough and weekday from the days in [start, end), zero-filling days without trips.

    Each weekday mean is shrunk toward the borough's overall mean by
    lambda = max(0, 1 - W / B), where B is the spread of the weekday means and
    W the sampling variance of one weekday mean. A real weekly cycle (B much
    larger than W) is kept whole; noise around a flat week is averaged away.
    Output: pickup_borough, weekday, forecast_trips, low_trips, high_trips, basis_days.
    """
    grid = (
        daily.select("pickup_borough")
        .distinct()
        .select("pickup_borough", F.explode(F.sequence(start, F.date_sub(end, 1))).alias("trip_date"))
    )
    # NULL borough names are a group like any other, so match them null-safe.
    d = daily.select(F.col("pickup_borough").alias("_b"), F.col("trip_date").alias("_d"), "trips")
    hist = grid.join(d, grid["pickup_borough"].eqNullSafe(d["_b"]) & (grid["trip_date"] == d["_d"]), "left").select(
        "pickup_borough",
        cal.weekday_number("trip_date").alias("weekday"),
        F.coalesce("trips", F.lit(0)).cast("double").alias("trips"),
    )
    per_day = hist.groupBy("pickup_borough", "weekday").agg(
        F.avg("trips").alias("wmean"),
        F.coalesce(F.var_samp("trips"), F.lit(0.0)).alias("wvar"),
        F.min("trips").alias("low_trips"),
        F.max("trips").alias("high_trips"),
        F.count(F.lit(1)).cast("bigint").alias("basis_days"),
    )
    spread = per_day.groupBy("pickup_borough").agg(
        F.avg("wmean").alias("mean"),
        F.coalesce(F.var_samp("wmean"), F.lit(0.0)).alias("between"),
        F.avg(F.col("wvar") / F.col("basis_days")).alias("within"),
    )
    s_ = spread.select(F.col("pickup_borough").alias("_sb"), "mean", "between", "within")
    joined = per_day.join(s_, per_day["pickup_borough"].eqNullSafe(s_["_sb"]), "left")
    lam = F.when(F.col("between") > 0, F.greatest(F.lit(0.0), F.lit(1.0) - F.col("within") / F.col("between"))).otherwise(
        F.lit(0.0)
    )
    return joined.select(
        "pickup_borough",
        "weekday",
        (F.col("mean") + lam * (F.col("wmean") - F.col("mean"))).alias("forecast_trips"),
        "low_trips",
        "high_trips",
        "basis_days",
    )


def forecast_backtest(trips: DataFrame, zones: Zones, weeks: int = WEEKS) -> DataFrame:
    """Held-out accuracy of the daily forecast on the last complete month of history.

    The month before the forecast horizon is held out: it is forecast from the
    ``weeks`` weeks before it, exactly as ``daily_demand_forecast`` forecasts
    the next month, and compared day by day with the actual trips. A flat
    baseline (the mean daily trips of the same weeks) is scored alongside.
    Output per pickup borough: holdout_month, days, actual_mean, mae, baseline_mae.
    """
    daily = daily_borough_trips(trips, zones)
    end = history_end(daily)
    spark = trips.sparkSession
    if end is None:
        return spark.createDataFrame(
            [], "pickup_borough string, holdout_month date, days bigint, actual_mean double, mae double, baseline_mae double"
        )
    hold_start = F.add_months(end, -1)
    profile = _weekday_profile(daily, F.date_sub(hold_start, weeks * 7), hold_start)
    # Every weekday has the same number of days in the window, so this is the daily mean.
    flat = profile.groupBy("pickup_borough").agg(F.avg("forecast_trips").alias("flat_trips"))
    days = (
        daily.select("pickup_borough")
        .distinct()
        .select("pickup_borough", F.explode(F.sequence(hold_start, F.date_sub(end, 1))).alias("trip_date"))
    )
    d = daily.select(F.col("pickup_borough").alias("_b"), F.col("trip_date").alias("_d"), "trips")
    actual = days.join(d, days["pickup_borough"].eqNullSafe(d["_b"]) & (days["trip_date"] == d["_d"]), "left").select(
        "pickup_borough", "trip_date", cal.weekday_number("trip_date").alias("weekday"),
        F.coalesce("trips", F.lit(0)).cast("double").alias("actual"),
    )
    p = profile.select(F.col("pickup_borough").alias("_pb"), F.col("weekday").alias("_wd"), "forecast_trips")
    f = flat.select(F.col("pickup_borough").alias("_fb"), "flat_trips")
    scored = actual.join(p, actual["pickup_borough"].eqNullSafe(p["_pb"]) & (actual["weekday"] == p["_wd"]), "left").join(
        f, actual["pickup_borough"].eqNullSafe(f["_fb"]), "left"
    )
    return scored.groupBy("pickup_borough").agg(
        F.min("trip_date").alias("holdout_month"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("actual").alias("actual_mean"),
        F.avg(F.abs(F.col("actual") - F.coalesce("forecast_trips", F.lit(0.0)))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.coalesce("flat_trips", F.lit(0.0)))).alias("baseline_mae"),
    )
