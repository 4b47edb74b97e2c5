"""Publishing the analytical views for SQL users and dashboards.

``publish`` registers each view as a temporary view under its name, backed by
the DataFrame plan (nothing is materialized), plus ``trips_clean`` and
``zones`` for ad-hoc SQL. Querying a view with ``spark.sql`` runs the same
optimized plan as calling the function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.zones import Zones
from tripyard.plans import demand, operations, revenue

# The fourteen analytical views and whether each needs the zone dimension.
VIEWS: dict[str, tuple[Callable, bool]] = {
    "demand_over_time": (demand.demand_over_time, False),
    "peak_hours_by_zone": (demand.peak_hours_by_zone, True),
    "popular_pickup_dropoff": (demand.popular_pickup_dropoff, True),
    "avg_trip_distance_analysis": (demand.avg_trip_distance_analysis, True),
    "passenger_trends_by_season": (demand.passenger_trends_by_season, False),
    "total_fare_revenue_over_time": (revenue.total_fare_revenue_over_time, False),
    "avg_fare_analysis": (revenue.avg_fare_analysis, True),
    "payment_type_trends": (revenue.payment_type_trends, False),
    "tipping_behavior_analysis": (revenue.tipping_behavior_analysis, True),
    "additional_charges_revenue": (revenue.additional_charges_revenue, False),
    "trip_volume_by_borough": (demand.trip_volume_by_borough, True),
    "airport_trips_analysis": (operations.airport_trips_analysis, True),
    "rate_code_analysis": (operations.rate_code_analysis, True),
    "trip_duration_analysis": (operations.trip_duration_analysis, False),
}


def view_frames(trips: DataFrame, zones: Zones) -> dict[str, DataFrame]:
    return {name: (fn(trips, zones) if needs_zones else fn(trips)) for name, (fn, needs_zones) in VIEWS.items()}


def publish(spark: SparkSession, trips: DataFrame, zones: Zones) -> DataFrame:
    """Create or replace the views; returns (view_name, columns) for each, in order."""
    trips.createOrReplaceTempView("trips_clean")
    zones.df.createOrReplaceTempView("zones")
    rows = []
    for name, df in view_frames(trips, zones).items():
        df.createOrReplaceTempView(name)
        rows.append((name, ", ".join(df.columns)))
    return spark.createDataFrame(rows, "view_name string, columns string")
