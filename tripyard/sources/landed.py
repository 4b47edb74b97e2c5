"""Readers for a folder of landed tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``landed_trips_v1`` / ``landed_trips_v2``: the rows of the landed monthly trip
  files, one table per file schema version, each row naming its file in
  ``source_file``;
* ``taxi_zones``: the zone dimension;
* ``landing_objects``: a listing of the landing prefix (object_path, size_bytes,
  updated_at), as an object-store inventory report provides it;
* ``load_ledger``: files already loaded into the raw trip table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.quality import quality_filter
from tripyard.operators.zones import Zones, zone_dimension
from tripyard.schema import conform

TRIP_TABLES: tuple[str, ...] = ("landed_trips_v1", "landed_trips_v2")
LANDED_SOURCE_COLUMN = "source_file"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TRIP_TABLES) -> DataFrame:
    """Every landed trip row in the canonical 20 columns, repeats kept.

    Each schema version is conformed on its own and the results are unioned by
    name; reading them as one dataset would fail on the drifting column types.
    """
    parts = [conform(table(spark, tables_dir, t), LANDED_SOURCE_COLUMN) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trip rows passing the quality filter."""
    return quality_filter(raw_trips(spark, tables_dir))


def zones(spark: SparkSession, tables_dir: str) -> Zones:
    return zone_dimension(table(spark, tables_dir, "taxi_zones"))


def zone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "taxi_zones")


def landing_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landing_objects")


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "load_ledger")
