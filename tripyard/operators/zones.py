"""Joins of trips to the zone dimension, in the pickup and dropoff roles.

The dimension is small and fixed (one row per taxi zone), so the joins are
broadcast hash joins: the fact table is never shuffled for them, and a zone
holding a large share of all trips causes no skew. The broadcast is only hinted
after the dimension's row count has been checked against ``max_broadcast_rows``;
a larger dimension falls back to whatever join the optimizer picks.

Joins are inner equi-joins on the location ID, so NULL or unknown IDs drop the
trip, and names are used exactly as stored, so IDs sharing names merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.labels import AIRPORTS, is_airport

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_FILE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Zones:
    """The zone dimension with a verified broadcast decision."""

    df: DataFrame
    broadcastable: bool

    def role(self, prefix: str | None) -> DataFrame:
        """The dimension projected for one join role; ``prefix`` renames the names."""
        if prefix is None:
            cols = [F.col("LocationID").alias("_zone_id"), F.col("Borough"), F.col("Zone")]
        else:
            cols = [
                F.col("LocationID").alias(f"_{prefix}_zone_id"),
                F.col("Borough").alias(f"{prefix}_borough"),
                F.col("Zone").alias(f"{prefix}_zone"),
            ]
        side = self.df.select(*cols)
        return F.broadcast(side) if self.broadcastable else side


def _input_bytes(df: DataFrame) -> int | None:
    """Total size of the files behind ``df``, from file metadata; None if it has none."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
    return total


def zone_dimension(
    zones: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_broadcast_file_bytes: int = MAX_BROADCAST_FILE_BYTES,
) -> Zones:
    """Wrap the zone table, checking its size once before any broadcast.

    A file-backed table is checked by the size of its files (metadata only, no
    job); any other DataFrame by counting at most ``max_broadcast_rows + 1`` rows.
    """
    dim = zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
    )
    size = _input_bytes(zones)
    if size is not None:
        return Zones(dim, size <= max_broadcast_file_bytes)
    rows = dim.limit(max_broadcast_rows + 1).count()
    return Zones(dim, rows <= max_broadcast_rows)


def with_pickup_zone(trips: DataFrame, zones: Zones, prefix: str | None = None) -> DataFrame:
    """Inner join on PULocationID. Adds Borough, Zone (or ``<prefix>_borough``/``_zone``)."""
    side = zones.role(prefix)
    key = "_zone_id" if prefix is None else f"_{prefix}_zone_id"
    return trips.join(side, trips["PULocationID"] == side[key], "inner").drop(key)


def with_dropoff_zone(trips: DataFrame, zones: Zones, prefix: str = "dropoff") -> DataFrame:
    side = zones.role(prefix)
    key = f"_{prefix}_zone_id"
    return trips.join(side, trips["DOLocationID"] == side[key], "inner").drop(key)


def with_route_zones(trips: DataFrame, zones: Zones) -> DataFrame:
    """Both ends joined: pickup_borough, pickup_zone, dropoff_borough, dropoff_zone."""
    return with_dropoff_zone(with_pickup_zone(trips, zones, "pickup"), zones, "dropoff")


def known_zone(location: str, zones: Zones) -> DataFrame:
    """The distinct IDs of the dimension, for semi/anti joins on ``location``."""
    side = zones.df.select(F.col("LocationID").alias(location)).distinct()
    return F.broadcast(side) if zones.broadcastable else side


def airport_trips(routed: DataFrame, airports: tuple[str, ...] | None = None) -> DataFrame:
    """Trips (already joined to both zone roles) whose pickup or dropoff zone is an airport."""
    names = AIRPORTS if airports is None else airports
    return routed.where(is_airport("pickup_zone", names) | is_airport("dropoff_zone", names))
