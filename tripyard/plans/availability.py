"""Where taxis are short or idle: waits for the next pickup, and trips that could be shared.

Both reports first count trips by instant, so what is sorted afterwards is bounded by zones and the clock
and not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.schema import TRIP_COLUMNS

#: Two pickups at most this far apart can share a taxi.
SHARED_WITHIN_SECONDS = 300


def pickup_waits(trips: DataFrame) -> DataFrame:
    """Pickups per zone and instant with ``freed``, the latest dropoff in the zone up to then.

    Returns (LocationID, at, pickups, freed). Each pickup looks back to the last dropoff at or before it, however long ago. The
    search runs by zone and clock hour, so a busy zone is spread over its hours; each hour starts from the
    last dropoff of the hours before, taken from one row per zone and hour. All trips are dealt out once, by zone and hour.
    """
    clock_hour = ["LocationID", "date", "hour"]
    moving = trips.where(F.col(cal.DROPOFF) > F.col(cal.PICKUP))
    wanted = F.struct(F.col("PULocationID").alias("LocationID"), F.col(cal.PICKUP).alias("at"), F.lit(1).alias("pickups"), F.lit(None).cast("timestamp_ntz").alias("freed"))
    freed = F.struct(F.col("DOLocationID").alias("LocationID"), F.col(cal.DROPOFF).alias("at"), F.lit(0).alias("pickups"), F.col(cal.DROPOFF).alias("freed"))
    events = (
        moving.select(F.inline(F.array(wanted, freed)))
        .where(F.col("LocationID").isNotNull())
        .withColumns({"date": F.to_date("at"), "hour": F.hour("at")})
    )
    instants = events.repartition(*clock_hour).groupBy(*clock_hour, "at").agg(F.sum("pickups").alias("pickups"), F.max("freed").alias("freed"))
    hours = events.groupBy(*clock_hour).agg(F.max("freed").alias("freed"))
    before = Window.partitionBy("LocationID").orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*clock_hour, F.max("freed").over(before).alias("carried"))
    so_far = Window.partitionBy(*clock_hour).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        instants.withColumn("freed", F.max("freed").over(so_far))
        .where("pickups > 0")
        .join(carried, clock_hour)
        .select("LocationID", "at", "pickups", F.coalesce("freed", "carried").alias("freed"))
    )


def pickup_wait_by_zone(trips: DataFrame) -> DataFrame:
    """Per zone and month: pickups, those with a dropoff before them in the zone, and the median wait since it.

    The median is the smallest wait that at least half of the waits do not exceed, in minutes. Only trips that end after
    they start count; a dropoff at the instant of the pickup is a wait of 0.
    """
    group = ["LocationID", "year", "month"]
    waits = (
        pickup_waits(trips)
        .groupBy("LocationID", cal.year("at").alias("year"), cal.month("at").alias("month"), cal.duration_seconds("freed", "at").alias("wait"))
        .agg(F.sum("pickups").alias("pickups"))
    )
    known = F.when(F.col("wait").isNotNull(), F.col("pickups")).otherwise(0)
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy(F.col("wait").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = waits.withColumns({"known": known, "all": F.sum(known).over(whole), "up_to": F.sum(known).over(up_to)})
    return ranked.groupBy(*group).agg(
        F.sum("pickups").cast("bigint").alias("pickups"),
        F.sum("known").cast("bigint").alias("waits"),
        (F.min(F.when(2 * F.col("up_to") >= F.col("all"), F.col("wait"))).cast("double") / 60).alias("median_wait_min"),
    )


def shared_ride_potential(trips: DataFrame, within_seconds: int = SHARED_WITHIN_SECONDS) -> DataFrame:
    """Per pickup date: trips with one passenger, and the most pairs of them that could have shared a taxi.

    Two trips can share when they have the same route and date and start at most ``within_seconds`` apart; each shares with
    one other only. Trips equal in every column but their file are one trip. Along a route's day, pickups
    fall into runs without a longer gap. Neighbours within a run can pair up and trips of different runs cannot, so
    a run of n trips gives n / 2 pairs, rounded down.
    """
    # Whole rows are compared by two hashes, which skip NULLs and so also take which columns are NULL.
    nulls = [F.col(c).isNull() for c in TRIP_COLUMNS]
    row = [F.xxhash64(F.lit(seed), *TRIP_COLUMNS, *nulls).alias(f"row_{seed}") for seed in (1, 2)]
    solo = trips.where(
        (F.col("passenger_count") == 1) & F.col(cal.PICKUP).isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    )
    route = ["trip_date", "PULocationID", "DOLocationID"]
    instants = (
        solo.select("PULocationID", "DOLocationID", F.col(cal.PICKUP).alias("at"), *row)
        .distinct()
        .groupBy(F.to_date("at").alias("trip_date"), "PULocationID", "DOLocationID", "at")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    in_order = Window.partitionBy(*route).orderBy("at")
    begins = F.coalesce(cal.duration_seconds(F.lag("at").over(in_order), "at") > within_seconds, F.lit(True))
    runs = instants.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return (
        runs.groupBy(*route, "run")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("trip_date")
        .agg(F.sum("trips").cast("bigint").alias("solo_trips"), F.sum(F.expr("trips div 2")).cast("bigint").alias("shared_pairs"))
    )
