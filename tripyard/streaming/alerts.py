"""Alerts for zones whose demand in an hour is far above usual, raised and withdrawn while trip files load.

Trips per zone and hour are kept in a store that holds each file's share, so late rows count and a replayed
micro-batch changes nothing. It is partitioned by month, which zones and hours keep small. After each micro-batch the alerts that hold are compared with those
reported so far, and only the differences are added to the log of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions import calendar as cal
from tripyard.operators.quality import quality_filter
from tripyard.schema import SOURCE_COLUMN
from tripyard.sources import filesystem as fsys
from tripyard.streaming.aggregates import start_store_refresh
from tripyard.warehouse.demand_store import FileContributionStore
from tripyard.warehouse.tables import RawTripTable

DAYS_BEFORE = 7
#: An alert needs this many deviations above the usual trips, taking trips to vary like a Poisson count.
DEVIATIONS = 3
KEYS = ["LocationID", "hour_start"]
HOURLY_SCHEMA = f"LocationID long, hour_start timestamp_ntz, {SOURCE_COLUMN} string, trips long, month date"
EVENT_SCHEMA = "LocationID long, hour_start timestamp_ntz, trips long, usual_trips double, holds boolean, number long"


def hourly_trips(raw_rows: DataFrame) -> DataFrame:
    """Clean trips per pickup zone, clock hour and source file."""
    start = cal.trip_date().cast("timestamp_ntz") + F.make_dt_interval(hours=cal.hour().cast("int"))
    known = quality_filter(raw_rows).where(F.col("PULocationID").isNotNull() & F.col(cal.PICKUP).isNotNull())
    return known.groupBy(F.col("PULocationID").alias("LocationID"), start.alias("hour_start"), SOURCE_COLUMN, F.trunc(cal.trip_date(), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def unusual_hours(hourly: DataFrame) -> DataFrame:
    """Zones and hours with far more trips than on average in the same hour of the seven dates before.

    Hours without trips count 0 in the average. Each window holds one row per date at most.
    """
    day = F.date_diff(F.to_date("hour_start"), F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("LocationID", F.hour("hour_start")).orderBy(day).rangeBetween(-DAYS_BEFORE, -1)
    usual = F.coalesce(F.sum("trips").over(before), F.lit(0)) / F.lit(float(DAYS_BEFORE))
    return (
        hourly.groupBy(*KEYS)
        .agg(F.sum("trips").cast("bigint").alias("trips"))
        .withColumn("usual_trips", usual)
        .where(F.col("trips") > F.col("usual_trips") + DEVIATIONS * F.sqrt(F.col("usual_trips") + 1))
    )


class DemandAlerts:
    """The alerts over one raw table, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = f"{root.rstrip('/')}/events"
        schema = T.StructType.fromDDL(HOURLY_SCHEMA)
        self.store = FileContributionStore(spark, f"{root.rstrip('/')}/hours", schema, "month", hourly_trips, unusual_hours)

    def events(self) -> DataFrame:
        """Every alert raised, changed or withdrawn (``holds`` is false); a later report has a higher ``number``."""
        if not fsys.exists(self.spark, self.log):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.log)

    def current(self) -> DataFrame:
        """The alerts that hold: LocationID, hour_start, trips, usual_trips."""
        latest = self.events().groupBy(*KEYS).agg(F.max_by(F.struct("trips", "usual_trips", "holds"), "number").alias("last"))
        return latest.where("last.holds").select(*KEYS, "last.trips", "last.usual_trips")

    def report(self) -> None:
        """Log how the alerts that hold differ from those reported; after a stop it logs only what is missing."""
        number = (self.events().agg(F.max("number")).first()[0] or 0) + 1
        now = self.store.view().select(*KEYS, F.struct("trips", "usual_trips").alias("now"))
        told = self.current().select(*KEYS, F.struct("trips", "usual_trips").alias("told"))
        changed = now.join(told, KEYS, "full").where(~F.col("now").eqNullSafe(F.col("told")))
        shown = F.coalesce("now", "told")
        events = changed.select(*KEYS, shown["trips"].alias("trips"), shown["usual_trips"].alias("usual_trips"), F.col("now").isNotNull().alias("holds"), F.lit(number).cast("long").alias("number"))
        events.write.mode("append").parquet(self.log)

    def start(self, raw: RawTripTable, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Follow the raw table's load ledger and report after each micro-batch."""
        return start_store_refresh(self.spark, raw.root, self.store, checkpoint, available_now, processing_time, self.report)
