"""Revenue and pricing views: fares, tips, payment mix and surcharges.

Money is aggregated exactly on its stored decimals (see ``functions.measures``)
so totals and rounded means do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.functions.labels import payment_method
from tripyard.functions.measures import (
    count_if,
    exact_sum,
    partition_total,
    percentage,
    rounded_mean,
    rounded_mean_ratio,
    rounded_sum,
    total_trips,
    units,
    units_mean,
    units_rounded_sum,
    units_sum,
)
from tripyard.operators.quality import card_trips
from tripyard.operators.zones import Zones, with_pickup_zone, with_route_zones

CARD_PAYMENT = 1


def _tipped(col: str = "tip_amount"):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0))


def additional_charges(cols=("mta_tax", "congestion_surcharge", "airport_fee")):
    """Row-wise exact sum of the surcharges in cents; one NULL term makes it NULL."""
    total = None
    for c in cols:
        total = units(c) if total is None else total + units(c)
    return total


def total_fare_revenue_over_time(trips: DataFrame) -> DataFrame:
    """Daily total, fare, tip, toll and congestion revenue, unrounded."""
    return trips.groupBy(
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
        cal.sunday_week().alias("week"),
        cal.weekday_number().alias("weekday"),
    ).agg(
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("fare_amount").alias("fare_revenue"),
        exact_sum("tip_amount").alias("tip_revenue"),
        exact_sum("tolls_amount").alias("tolls_revenue"),
        exact_sum("congestion_surcharge").alias("congestion_revenue"),
    )


def avg_fare_analysis(trips: DataFrame, zones: Zones) -> DataFrame:
    """Rounded mean fare, amount paid and distance per day, pickup hour and borough pair."""
    return (
        with_route_zones(trips, zones)
        .groupBy(
            cal.trip_date().alias("trip_date"),
            cal.year().alias("year"),
            cal.month().alias("month"),
            cal.hour().alias("pickup_hour"),
            F.col("pickup_borough"),
            F.col("dropoff_borough"),
        )
        .agg(
            rounded_mean("fare_amount").alias("avg_fare_per_trip"),
            rounded_mean("total_amount").alias("avg_total_amount_per_trip"),
            rounded_mean("trip_distance").alias("avg_trip_distance"),
            total_trips(),
        )
    )


def payment_type_trends(trips: DataFrame) -> DataFrame:
    """Daily share of each payment type.

    Groups on the payment code and labels afterwards, so two unlabelled codes
    stay two rows with a NULL label. The daily total is a window over the
    aggregated rows (a handful per date), not over trips.
    """
    per_code = trips.groupBy(
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
        cal.sunday_week().alias("week"),
        F.col("payment_type"),
    ).agg(total_trips())
    daily = partition_total("total_trips", "trip_date").cast("bigint")
    with_total = per_code.select("*", daily.alias("daily_total_trips"))
    return with_total.select(
        "trip_date",
        "year",
        "month",
        "week",
        payment_method("payment_type").alias("payment_method"),
        "total_trips",
        "daily_total_trips",
        percentage(F.col("total_trips"), F.col("daily_total_trips")).alias("payment_percentage"),
    )


def tipping_behavior_analysis(trips: DataFrame, zones: Zones) -> DataFrame:
    """How often and how much card-paying riders tip, by day, hour and borough pair.

    Only card trips count, since cash tips are not recorded. The tip percentage
    is the mean of per-trip tip / amount paid, rounded to 4 places, times 100.
    """
    card = card_trips(trips, CARD_PAYMENT)
    agg = (
        with_route_zones(card, zones)
        .groupBy(
            cal.trip_date().alias("trip_date"),
            cal.year().alias("year"),
            cal.month().alias("month"),
            cal.hour().alias("pickup_hour"),
            F.col("pickup_borough"),
            F.col("dropoff_borough"),
        )
        .agg(
            total_trips(),
            count_if(_tipped()).alias("tipped_trips"),
            rounded_mean("tip_amount").alias("avg_tip_amount"),
            rounded_mean("total_amount").alias("avg_total_fare"),
            rounded_mean("fare_amount").alias("avg_fare"),
            rounded_mean_ratio("tip_amount", "total_amount", 4).alias("_tip_ratio"),
        )
    )
    return agg.select(
        "trip_date",
        "year",
        "month",
        "pickup_hour",
        "pickup_borough",
        "dropoff_borough",
        "total_trips",
        "tipped_trips",
        percentage(F.col("tipped_trips"), F.col("total_trips")).alias("tip_frequency_percentage"),
        "avg_tip_amount",
        "avg_total_fare",
        "avg_fare",
        (F.col("_tip_ratio") * F.lit(100)).alias("avg_tip_percentage"),
    )


def additional_charges_revenue(trips: DataFrame) -> DataFrame:
    """Daily MTA tax, congestion surcharge and airport fee revenue.

    The combined total sums the row-wise total of the three, so a trip with one
    NULL fee is left out of it and it need not equal the sum of its parts.
    """
    x = additional_charges()
    return trips.groupBy(
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
    ).agg(
        total_trips(),
        rounded_sum("mta_tax").alias("total_MTA_tax"),
        rounded_sum("congestion_surcharge").alias("total_congestion_surcharge"),
        rounded_sum("airport_fee").alias("total_airport_fees"),
        units_rounded_sum(x).alias("total_additional_revenue"),
        units_mean(x).alias("avg_additional_charge_per_trip"),
    )


def monthly_borough_kpis(trips: DataFrame, zones: Zones) -> DataFrame:
    """Monthly volume, revenue, fare, distance and card share per pickup borough."""
    return (
        with_pickup_zone(trips, zones, "pickup")
        .groupBy(cal.year().alias("year"), cal.month().alias("month"), F.col("pickup_borough"))
        .agg(
            total_trips(),
            exact_sum("total_amount").alias("total_revenue"),
            rounded_mean("fare_amount").alias("avg_fare"),
            rounded_mean("trip_distance").alias("avg_distance"),
            percentage(count_if(F.col("payment_type") == CARD_PAYMENT), F.count(F.lit(1))).alias("card_share_pct"),
        )
    )


def revenue_cube(trips: DataFrame, zones: Zones) -> DataFrame:
    """Trips and revenue by pickup borough, payment type and month, with every subtotal and the grand total.

    ``all_boroughs``, ``all_payment_types`` and ``all_months`` tell a total from a group whose value is NULL. Trips are
    aggregated once to the finest groups, and only those are repeated for the eight ways to total them.
    """
    finest = (
        with_pickup_zone(trips, zones, "pickup")
        .groupBy("pickup_borough", "payment_type", F.struct(cal.year().alias("year"), cal.month().alias("month")).alias("period"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(units("total_amount")).alias("revenue"))
    )
    return finest.cube("pickup_borough", "payment_type", "period").agg(
        *(F.grouping(column).cast("boolean").alias(name) for column, name in (("pickup_borough", "all_boroughs"), ("payment_type", "all_payment_types"), ("period", "all_months"))),
        F.sum("trips").cast("bigint").alias("total_trips"),
        units_sum(F.col("revenue")).alias("total_revenue"),
    ).select("all_boroughs", "all_payment_types", "all_months", "pickup_borough", "payment_type", "period.year", "period.month", "total_trips", "total_revenue")
