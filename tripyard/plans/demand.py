"""Demand views: when and where trips happen.

Each function takes clean trips (canonical columns, quality filter applied) and,
where names are needed, the zone dimension, and returns a DataFrame whose
columns are the group keys followed by the measures. All calendar parts come
from the pickup time. Aggregations are hash aggregates with a map-side partial
step, so a hot key (one pickup zone holds a large share of trips) is combined
before the shuffle; zone names come from broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.functions.labels import passenger_category
from tripyard.functions.measures import exact_mean, exact_sum, total_trips
from tripyard.operators.ordering import busiest_first, chronological
from tripyard.operators.zones import Zones, with_pickup_zone, with_route_zones

DAILY_KEYS = ("trip_date", "year", "month", "week", "weekday")


def _daily_keys():
    return [
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
        cal.sunday_week().alias("week"),
        cal.weekday_number().alias("weekday"),
    ]


def demand_over_time(trips: DataFrame) -> DataFrame:
    """Daily trip counts with calendar attributes, ordered by date."""
    return chronological(trips.groupBy(*_daily_keys()).agg(total_trips()), "trip_date")


def peak_hours_by_zone(trips: DataFrame, zones: Zones) -> DataFrame:
    """Trips per pickup hour and pickup zone, busiest first."""
    return busiest_first(
        with_pickup_zone(trips, zones)
        .groupBy(cal.hour().alias("pickup_hour"), F.col("Borough"), F.col("Zone"))
        .agg(total_trips())
    )


def popular_pickup_dropoff(trips: DataFrame, zones: Zones) -> DataFrame:
    """Daily trips per pickup and dropoff zone pair; every pair, no limit."""
    return (
        with_route_zones(trips, zones)
        .groupBy(
            *_daily_keys(),
            F.col("pickup_borough"),
            F.col("pickup_zone"),
            F.col("dropoff_borough"),
            F.col("dropoff_zone"),
        )
        .agg(total_trips())
    )


def avg_trip_distance_analysis(trips: DataFrame, zones: Zones) -> DataFrame:
    """Mean trip distance (unrounded) by day, season, pickup hour and borough pair."""
    agg = (
        with_route_zones(trips, zones)
        .groupBy(
            cal.trip_date().alias("trip_date"),
            cal.year().alias("year"),
            cal.month().alias("month"),
            cal.season().alias("season"),
            cal.hour().alias("pickup_hour"),
            F.col("pickup_borough"),
            F.col("dropoff_borough"),
        )
        .agg(exact_mean("trip_distance").alias("avg_trip_distance"))
    )
    return chronological(agg, "trip_date", "pickup_hour")


def passenger_trends_by_season(trips: DataFrame) -> DataFrame:
    """Daily trips split into single and multiple passengers, with season."""
    agg = trips.groupBy(
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
        cal.season().alias("season"),
        passenger_category().alias("passenger_category"),
    ).agg(total_trips())
    return chronological(agg, "trip_date")


def trip_volume_by_borough(trips: DataFrame, zones: Zones) -> DataFrame:
    """Daily trips between boroughs and zones; the groups of popular_pickup_dropoff."""
    return (
        with_route_zones(trips, zones)
        .groupBy(
            cal.trip_date().alias("trip_date"),
            cal.year().alias("year"),
            cal.month().alias("month"),
            F.col("pickup_borough"),
            F.col("dropoff_borough"),
            F.col("pickup_zone"),
            F.col("dropoff_zone"),
        )
        .agg(total_trips())
    )


def hourly_demand_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per weekday and hour over the whole history, with the mean per active day.

    The distinct count of active days is a two-level aggregate: trips are first
    combined per (date, weekday, hour), which is bounded by the calendar, so the
    second level never sees raw rows.
    """
    per_day = trips.groupBy(
        cal.trip_date().alias("trip_date"),
        cal.weekday_number().alias("weekday"),
        cal.hour().alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))
    out = per_day.groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("total_trips"),
        F.count("trip_date").cast("bigint").alias("active_days"),
    )
    avg = F.round(
        F.try_divide(F.col("total_trips").cast("decimal(20,0)"), F.col("active_days").cast("decimal(20,0)")), 2
    ).cast("double")
    return out.select("weekday", "hour", "total_trips", "active_days", avg.alias("avg_trips_per_day"))


def top_routes_by_month(trips: DataFrame, zones: Zones, top: int = 10) -> DataFrame:
    """The ``top`` busiest zone-to-zone routes of each pickup month, ties at the edge kept.

    route_rank is 1 plus the number of routes with more trips that month (SQL
    RANK). The window partitions aggregated route counts by month; a month holds
    at most zones^2 routes, so no window partition grows with the trip count.
    """
    counts = (
        with_route_zones(trips, zones)
        .groupBy(
            cal.year().alias("year"),
            cal.month().alias("month"),
            "pickup_borough",
            "pickup_zone",
            "dropoff_borough",
            "dropoff_zone",
        )
        .agg(total_trips())
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("total_trips"))
    return (
        counts.select("*", F.rank().over(w).cast("bigint").alias("route_rank"))
        .where(F.col("route_rank") <= top)
        .select(
            "year",
            "month",
            "pickup_borough",
            "pickup_zone",
            "dropoff_borough",
            "dropoff_zone",
            "route_rank",
            "total_trips",
        )
    )


def monthly_demand_growth(trips: DataFrame) -> DataFrame:
    """Monthly trips against the same month one year earlier.

    Trips without a pickup time are left out. The trips are read once; the year
    before is looked up in the monthly totals by a window over each calendar month.
    """
    monthly = (
        trips.where(F.col(cal.PICKUP).isNotNull())
        .groupBy(cal.year().alias("year"), cal.month().alias("month"))
        .agg(total_trips())
    )
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    compared = monthly.withColumn("prev_year_trips", F.max("total_trips").over(year_before))
    growth = F.round(
        F.try_divide(
            F.lit(100) * (F.col("total_trips") - F.col("prev_year_trips")).cast("decimal(20,0)"),
            F.col("prev_year_trips").cast("decimal(20,0)"),
        ),
        2,
    ).cast("double")
    return compared.select("year", "month", "total_trips", "prev_year_trips", growth.alias("growth_pct"))


def zone_peak_hour(trips: DataFrame, zones: Zones) -> DataFrame:
    """For each pickup zone, its busiest hour of day (earliest on ties).

    Picking the maximum of (trips, -hour) per zone avoids a window over the zone.
    """
    hourly = (
        with_pickup_zone(trips.where(F.col(cal.PICKUP).isNotNull()), zones)
        .groupBy("Borough", "Zone", cal.hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (
        hourly.groupBy("Borough", "Zone")
        .agg(F.sum("n").cast("bigint").alias("total_trips"), best.alias("best"))
        .select(
            "Borough",
            "Zone",
            "total_trips",
            (-F.col("best.neg_hour")).cast("bigint").alias("peak_hour"),
            F.col("best.n").cast("bigint").alias("peak_trips"),
        )
    )


def average_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Miles per hour by pickup hour, as total distance over total time.

    Only trips whose dropoff is later than their pickup count. Durations are
    exact to the microsecond and distances exact on their stored decimals.
    """
    moving = trips.where(F.col(cal.DROPOFF) > F.col(cal.PICKUP))
    agg = moving.groupBy(cal.hour().alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        exact_sum("trip_distance").alias("miles"),
        F.sum(cal.duration_seconds()).alias("seconds"),
    )
    mph = F.try_divide(F.col("miles") * F.lit(3600.0), F.col("seconds").cast("double"))
    return agg.select("hour", "trips", mph.alias("avg_mph"))



def holiday_demand_effect(trips: DataFrame) -> DataFrame:
    """Each public holiday's trips against ordinary days of the same month and weekday.

    usual_trips is the mean over the days with trips that are not holidays, NULL if there are
    none. Trips without a pickup time are left out.
    """
    daily = trips.where(F.col(cal.PICKUP).isNotNull()).groupBy(cal.trip_date().alias("trip_date")).agg(total_trips())
    alike = Window.partitionBy(cal.year("trip_date"), cal.month("trip_date"), cal.weekday_number("trip_date"))
    ordinary = F.when(~cal.is_holiday("trip_date"), F.col("total_trips"))
    change = F.lit(100.0) * (F.col("total_trips") - F.col("usual_trips")) / F.col("usual_trips")
    return (
        daily.withColumn("usual_trips", F.avg(ordinary).over(alike))
        .where(cal.is_holiday("trip_date"))
        .select("trip_date", "total_trips", "usual_trips", change.alias("change_pct"))
    )


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at one instant of each date, and the first such instant.

    A trip is under way from its pickup up to, not including, its dropoff. Starts and ends are
    first summed per instant. Each date then starts from the trips carried over midnight, so
    dates are counted apart from each other; only one row per date passes through a single task.
    """
    moving = trips.where(F.col(cal.DROPOFF) > F.col(cal.PICKUP))
    start = F.struct(F.col(cal.PICKUP).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col(cal.DROPOFF).alias("at"), F.lit(-1).alias("change"))
    instants = moving.select(F.inline(F.array(start, end))).groupBy("at").agg(F.sum("change").alias("change"))
    by_date = Window.orderBy("trip_date")
    daily = (
        instants.groupBy(F.to_date("at").alias("trip_date"))
        .agg(F.sum("change").alias("net"))
        .select(
            "trip_date",
            "net",
            F.sum("net").over(by_date).alias("left_over"),
            F.date_sub(F.lead("trip_date").over(by_date), 1).alias("until"),
        )
    )
    # Dates without a start or an end still hold the trips left over from the date before.
    dates = daily.select(
        F.explode(F.sequence("trip_date", F.coalesce("until", "trip_date"))).alias("at"), "trip_date", "net", "left_over"
    )
    midnights = dates.select(
        F.col("at").cast("timestamp_ntz").alias("at"),
        F.when(F.col("at") == F.col("trip_date"), F.col("left_over") - F.col("net")).otherwise(F.col("left_over")).alias("change"),
    )
    # Rows of one instant are peers in the window, so each sees the instant's full count.
    so_far = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    counted = instants.unionByName(midnights).withColumn("trip_date", F.to_date("at")).withColumn("under_way", so_far)
    best = counted.groupBy("trip_date").agg(F.min(F.struct((-F.col("under_way")).alias("fewer"), "at")).alias("best"))
    return best.where(F.col("best.fewer") < 0).select(
        "trip_date", (-F.col("best.fewer")).cast("bigint").alias("peak_trips"), F.col("best.at").alias("peak_time")
    )
