"""Operations views: airports, rate codes, durations, distributions and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.functions.labels import AIRPORTS, airport_label, rate_code_label
from tripyard.functions.measures import count_if, exact_sum, rounded_mean, total_trips, units_sum
from tripyard.operators.zones import Zones, airport_trips, with_pickup_zone, with_route_zones
from tripyard.plans.revenue import CARD_PAYMENT, _tipped, additional_charges

# Rank accuracy of the quantile sketches: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def airport_trips_analysis(trips: DataFrame, zones: Zones, airports: tuple[str, ...] = AIRPORTS) -> DataFrame:
    """Daily trips to or from each airport, with rounded mean amount paid and distance.

    A trip touching two airports counts once, under the first airport in
    ``airports`` order found at either end.
    """
    touching = airport_trips(with_route_zones(trips, zones), airports)
    return touching.groupBy(
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
        airport_label(airports=airports).alias("airport"),
    ).agg(
        total_trips(),
        rounded_mean("total_amount").alias("avg_fare"),
        rounded_mean("trip_distance").alias("avg_distance"),
    )


def rate_code_analysis(trips: DataFrame, zones: Zones) -> DataFrame:
    """Monthly use of each rate code and its rounded mean amount paid, per pickup borough.

    Groups on the code itself, so every unmapped code keeps its own 'Unknown' row.
    """
    return (
        with_pickup_zone(trips, zones, "pickup")
        .groupBy(
            cal.year().alias("year"),
            cal.month().alias("month"),
            F.col("pickup_borough"),
            F.col("RatecodeID").alias("RateCodeID"),
        )
        .agg(total_trips(), rounded_mean("total_amount").alias("avg_fare"))
        .select(
            "year",
            "month",
            "pickup_borough",
            "RateCodeID",
            rate_code_label("RateCodeID").alias("rate_code_description"),
            "total_trips",
            "avg_fare",
        )
    )


def trip_duration_analysis(trips: DataFrame) -> DataFrame:
    """Rounded mean of whole-minute durations per pickup year, month, day and hour.

    Each duration is truncated toward zero before averaging; negative durations
    count as they are.
    """
    return trips.groupBy(
        cal.year().alias("year"),
        cal.month().alias("month"),
        cal.day().alias("day"),
        cal.hour().alias("hour"),
    ).agg(
        rounded_mean(cal.duration_minutes()).alias("avg_trip_duration_min"),
        total_trips(),
    )


def trip_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration in minutes per pickup month.

    Uses Spark's mergeable quantile sketch: partial sketches are built per task
    and merged after the shuffle, so a month's trips never meet in one place.
    The rank error is at most n / ``accuracy``.
    """
    minutes = (cal.duration_seconds().cast("double") / F.lit(60.0)).alias("duration_min")
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    agg = (
        trips.select(cal.year().alias("year"), cal.month().alias("month"), minutes)
        .groupBy("year", "month")
        .agg(F.count("duration_min").cast("bigint").alias("trips"), q.alias("q"))
    )
    return agg.select(
        "year",
        "month",
        "trips",
        F.col("q")[0].alias("p50_min"),
        F.col("q")[1].alias("p90_min"),
        F.col("q")[2].alias("p99_min"),
    )


def fare_quantiles_by_borough(trips: DataFrame, zones: Zones, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the amount paid per pickup borough and year."""
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy)
    agg = (
        with_pickup_zone(trips, zones, "pickup")
        .groupBy(F.col("pickup_borough"), cal.year().alias("year"))
        .agg(total_trips(), q.alias("q"))
    )
    return agg.select(
        "pickup_borough",
        "year",
        F.col("total_trips").alias("trips"),
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def approx_distinct_routes_per_day(trips: DataFrame) -> DataFrame:
    """Distinct (PULocationID, DOLocationID) pairs served each day, NULL as a value.

    The pair domain is bounded by zones squared, so the count is computed exactly
    as a two-level aggregate: the first level combines trips per (date, pair)
    map-side, which shrinks the shuffle to at most one row per pair and day per
    task. That is as cheap as merging cardinality sketches here and is exact,
    small days included.
    """
    pairs = trips.groupBy(
        cal.trip_date().alias("trip_date"), F.col("PULocationID"), F.col("DOLocationID")
    ).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("trip_date").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_routes"),
    )


def daily_dashboard_summary(trips: DataFrame) -> DataFrame:
    """One row per day with demand, revenue, surcharge and duration measures."""
    x = additional_charges()
    return trips.groupBy(cal.trip_date().alias("trip_date")).agg(
        total_trips(),
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("fare_amount").alias("fare_revenue"),
        exact_sum("tip_amount").alias("tip_revenue"),
        units_sum(x).alias("additional_revenue"),
        rounded_mean(cal.duration_minutes()).alias("avg_trip_duration_min"),
    )


def route_daily_summary(trips: DataFrame, zones: Zones) -> DataFrame:
    """One row per day and zone pair: volume, rounded fares and distance, card tipping."""
    card = F.col("payment_type") == F.lit(CARD_PAYMENT)
    return (
        with_route_zones(trips, zones)
        .groupBy(
            cal.trip_date().alias("trip_date"),
            F.col("pickup_borough"),
            F.col("pickup_zone"),
            F.col("dropoff_borough"),
            F.col("dropoff_zone"),
        )
        .agg(
            total_trips(),
            rounded_mean("fare_amount").alias("avg_fare"),
            rounded_mean("total_amount").alias("avg_total_amount"),
            rounded_mean("trip_distance").alias("avg_distance"),
            count_if(card).alias("card_trips"),
            count_if(card & _tipped()).alias("tipped_card_trips"),
        )
    )


def enrich_trips_with_zones(trips: DataFrame, zones: Zones) -> DataFrame:
    """Clean trips with pickup and dropoff borough and zone names; unmatched IDs drop."""
    return with_route_zones(trips, zones)

