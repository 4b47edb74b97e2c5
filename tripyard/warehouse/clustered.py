"""A layout of the clean table in which reads of one day, or of one pickup zone, open few files.

The dates are cut into slices of about equal trips, and each slice by pickup zone into files. With as many
slices as files in a slice, a day and a zone are both found in about the square root of all files.
Parquet's own minimum and maximum per file then let Spark skip the others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA

TRIPS_PER_FILE = 4_000_000
#: Small tables are cut this finely too, so that a read skips most of them.
LEAST_SLICES = 8
MAX_BROADCAST_CELLS = 1_000_000


def clustered(trips: DataFrame, trips_per_file: int = TRIPS_PER_FILE) -> DataFrame:
    """``trips`` with one partition per file of the layout.

    The cuts come from the trips per date and zone, a table bounded by the calendar and the zones. The trips of one date
    and zone are spread by a hash of the row, so even they can fill several files. Trips
    without a pickup time or zone come first.
    """
    keyed = trips.withColumns({"_date": cal.trip_date(), "_zone": F.col("PULocationID")})
    cells = keyed.groupBy("_date", "_zone").agg(F.count(F.lit(1)).alias("_trips")).checkpoint()
    total, count = cells.agg(F.sum("_trips"), F.count(F.lit(1))).first()
    if not total:
        return trips
    slices = max(LEAST_SLICES, math.ceil(math.sqrt(total / trips_per_file)))
    per_file = total / slices**2

    # One row per date.
    earlier = Window.orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = cells.groupBy("_date").agg(F.sum("_trips").alias("of_date")).withColumn("before", F.coalesce(F.sum("of_date").over(earlier), F.lit(0)))
    dates = dates.select(F.col("_date").alias("date"), F.floor(F.col("before") * slices / total).cast("int").alias("slice"))
    in_slice = Window.partitionBy("slice").orderBy("_zone", "_date").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.join(dates, cells["_date"].eqNullSafe(dates["date"])).select(
        F.col("_date").alias("date"), F.col("_zone").alias("zone"), "_trips", "slice", F.coalesce(F.sum("_trips").over(in_slice), F.lit(0)).alias("before")
    )
    sizes = placed.groupBy("slice").agg(F.ceil(F.sum("_trips") / per_file).alias("files"))
    first_file = sizes.select("slice", F.coalesce(F.sum("files").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first_file"), "files")
    placed = placed.join(first_file, "slice").drop("slice", "files").checkpoint()
    files = first_file.agg(F.sum("files")).first()[0]

    side = F.broadcast(placed) if count <= MAX_BROADCAST_CELLS else placed
    within = F.pmod(F.xxhash64(*trips.columns), F.col("_trips"))
    return (
        keyed.join(side, keyed["_date"].eqNullSafe(side["date"]) & keyed["_zone"].eqNullSafe(side["zone"]))
        .withColumn("_file", (F.col("first_file") + F.floor((F.col("before") + within) / per_file)).cast("int"))
        .repartitionById(int(files), "_file")
        .select(*trips.columns)
        .sortWithinPartitions("PULocationID", cal.PICKUP)
    )


def write_clustered(clean_trips: DataFrame, path: str, trips_per_file: int = TRIPS_PER_FILE) -> DataFrame:
    """Write clean trips to a new folder in this layout; returns them read back."""
    clustered(clean_trips.select(*CANONICAL_COLUMNS), trips_per_file).write.parquet(path)
    return clean_trips.sparkSession.read.schema(CANONICAL_SCHEMA).parquet(path)


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file of a stored trip table: its trips and its ranges of pickup times and zones."""
    return stored.groupBy(stored.metadataColumn("_metadata")["file_name"].alias("file_name")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(cal.PICKUP).alias("first_pickup"),
        F.max(cal.PICKUP).alias("last_pickup"),
        F.min("PULocationID").alias("lowest_zone"),
        F.max("PULocationID").alias("highest_zone"),
    )
