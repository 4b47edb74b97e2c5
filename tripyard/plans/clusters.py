"""Zone demand clusters: pickup zones grouped by the shape of their weekly demand.

Each pickup zone's profile is its share of trips in each of the 168 hours of
the week (Sunday 00:00 first). Profiles are built by one aggregation over all
clean trips and held as one array per zone; zones are then
clustered with Spark ML k-means on those shares, so zones with similar daily
and weekly rhythms (commuter, nightlife, airport) fall together regardless of
their volume.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.operators.zones import Zones, with_pickup_zone

HOURS_OF_WEEK = 168
CLUSTERS = 6


def hour_of_week():
    return ((cal.weekday_number() - 1) * 24 + cal.hour()).cast("int")


def demand_profiles(trips: DataFrame, zones: Zones) -> DataFrame:
    """One row per pickup zone: its names, trips and ``profile``, the share of each hour of the week.

    The profiles, one row per zone, are saved by a checkpoint, so the trips are read once.
    """
    counts = (
        with_pickup_zone(trips.where(F.col(cal.PICKUP).isNotNull()), zones)
        .groupBy("PULocationID", "Borough", "Zone", hour_of_week().alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most 168 entries per zone.
    by_hour = counts.groupBy("PULocationID", "Borough", "Zone").agg(
        F.sum("n").alias("trips"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("hours")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_OF_WEEK - 1)), lambda hour: F.coalesce(F.col("hours")[hour] / F.col("trips"), F.lit(0.0))
    )
    return by_hour.select("PULocationID", "Borough", "Zone", "trips", share.alias("profile")).checkpoint()


def zone_demand_clusters(trips: DataFrame, zones: Zones, k: int = CLUSTERS, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by weekly demand shape.

    Output: LocationID, Borough, Zone, trips, cluster, peak_hour_of_week (0 =
    Sunday 00:00), peak_share, cluster_zones (zones in the same cluster).
    """
    profiles = demand_profiles(trips, zones).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=max(1, min(k, profiles.count())), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak = F.array_max("profile")
    out = model.transform(profiles).select(
        F.col("PULocationID").cast("bigint").alias("LocationID"),
        "Borough",
        "Zone",
        "trips",
        F.col("cluster").cast("bigint").alias("cluster"),
        (F.array_position("profile", peak) - 1).alias("peak_hour_of_week"),
        peak.alias("peak_share"),
    )
    size = F.count(F.lit(1)).over(Window.partitionBy("cluster")).cast("bigint")
    return out.select("*", size.alias("cluster_zones"))
