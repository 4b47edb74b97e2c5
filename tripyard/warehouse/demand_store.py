"""Stored views refreshed from newly loaded, reloaded or withdrawn files only, keeping each file's contribution.

A store keeps, per partition (a pickup date, or a pickup hour), the partial
aggregates of a view's groups *per source file*. Keeping the file in the row
makes a refresh idempotent: refreshing a set of files rewrites only the
partitions those files touch or touched before, replacing any earlier contribution
of the same files, so a rerun after a stop never double counts. Late rows (pickups in an
earlier month than their file) simply touch older partitions. The view is the
sum over files, a small aggregate over the store. Every measure kept is
decomposable: trip counts and exact sums in small units.

Layout::

    <root>/<partition>=<value>/part-*.parquet   group keys, Source_data, partial measures
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions import calendar as cal
from tripyard.functions.measures import units, units_sum
from tripyard.operators.ordering import chronological
from tripyard.operators.quality import quality_filter
from tripyard.operators.zones import Zones, with_pickup_zone
from tripyard.schema import SOURCE_COLUMN
from tripyard.sources import filesystem as fsys
from tripyard.warehouse.tables import COVERED_SCHEMA

GROUP_KEYS = ["trip_date", "year", "month", "week", "weekday"]
REVENUE_MEASURES = [
    ("total_revenue", "total_amount"),
    ("fare_revenue", "fare_amount"),
    ("tip_revenue", "tip_amount"),
    ("tolls_revenue", "tolls_amount"),
    ("congestion_revenue", "congestion_surcharge"),
]


#: Folder listing the loads a store has counted, beside its partitions.
COUNTED = "_files"


class FileContributionStore:
    """Per-file partial aggregates of one view, partitioned by ``partition``.

    ``contributions`` turns raw trip rows into rows of ``schema`` (group keys,
    ``Source_data``, partial measures, the partition column last); ``finish``
    turns the stored rows into the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition: str,
        contributions: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition
        self._contributions = contributions
        self._finish = finish

    def _exists(self) -> bool:
        return fsys.any_match(self.spark, self.root, self.partition + "=*")

    def rows(self) -> DataFrame:
        """Every file's share. Rows without a file only keep a partition in place that lost all others."""
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(self.root).where(F.col(SOURCE_COLUMN).isNotNull())

    def files(self) -> DataFrame:
        """(source_file, loaded_at): the latest load of each file counted in full.

        A refresh lists its files here after all its partitions are in place, so files of a
        stopped refresh are counted again.
        """
        if not fsys.exists(self.spark, f"{self.root}/{COUNTED}"):
            return self.spark.createDataFrame([], COVERED_SCHEMA)
        counted = self.spark.read.schema(COVERED_SCHEMA).parquet(f"{self.root}/{COUNTED}")
        return counted.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))

    def view(self) -> DataFrame:
        return self._finish(self.rows())

    def refresh_from(self, raw, files: list[str] | None = None) -> int:
        """Count the raw table's files (a RawTripTable) as last loaded or withdrawn; returns the partitions rewritten.

        Only files with a ledger entry later than the one counted are read, or those of them in ``files``.
        """
        counted = self.files().withColumnRenamed("loaded_at", "counted_at")
        later = raw.latest_loads().join(counted, "source_file", "left").where("counted_at is null or counted_at < loaded_at")
        # One row per new load.
        loads = [(r.source_file, r.loaded_at) for r in later.collect() if files is None or r.source_file in files]
        if not loads:
            return 0
        names = [name for name, _ in loads]
        touched = self.refresh(raw.read(names), names)
        self.spark.createDataFrame(loads, COVERED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{COUNTED}")
        return touched

    def refresh(self, new_rows: DataFrame, files: list[str] | None = None) -> int:
        """Fold raw rows of some files into the store; returns the partitions rewritten.

        The rows replace all that the store holds of ``files`` (default: the files of the clean rows), on
        every partition. Only partitions that these files touch, or touched before, are read and rewritten.
        """
        new = self._contributions(new_rows).select(*[f.name for f in self.schema.fields]).cache()
        try:
            if files is None:
                files = [r[0] for r in new.select(SOURCE_COLUMN).distinct().collect()]
            replaced = F.col(SOURCE_COLUMN).isin(files)
            # Touched partitions are bounded by the calendar (or the clock), not by the data.
            stored = self.rows()
            held = [r[0] for r in stored.where(replaced).select(self.partition).distinct().collect()]
            values = {r[0] for r in new.select(self.partition).distinct().collect()} | set(held)
            if not values:
                return 0
            known = [v for v in values if v is not None]
            touched = F.col(self.partition).isin(known) if known else F.lit(False)
            if None in values:
                touched = touched | F.col(self.partition).isNull()
            # A partition without rows would not be overwritten.
            marks = self.spark.createDataFrame([(v,) for v in held], T.StructType([self.schema[self.partition]]))
            merged = stored.where(touched & ~replaced).unionByName(new).unionByName(marks, allowMissingColumns=True)
            # One file per partition. Tasks that each hold some rows of every partition would write a file for each of them.
            together = merged.repartition(self.spark.sparkContext.defaultParallelism, self.partition)
            # Cut the lineage to the partitions about to be overwritten.
            staged = together.checkpoint(eager=True)
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.partition)
                .parquet(self.root)
            )
            return len(values)
        finally:
            new.unpersist()


def _daily_key_columns():
    return [
        cal.trip_date().alias("trip_date"),
        cal.year().alias("year"),
        cal.month().alias("month"),
        cal.sunday_week().alias("week"),
        cal.weekday_number().alias("weekday"),
    ]


_DAILY_FIELDS = [
    T.StructField("year", T.LongType(), True),
    T.StructField("month", T.LongType(), True),
    T.StructField("week", T.LongType(), True),
    T.StructField("weekday", T.LongType(), True),
    T.StructField(SOURCE_COLUMN, T.StringType(), True),
]

STORE_SCHEMA = T.StructType(
    _DAILY_FIELDS + [T.StructField("trips", T.LongType(), True), T.StructField("trip_date", T.DateType(), True)]
)

REVENUE_SCHEMA = T.StructType(
    _DAILY_FIELDS
    + [T.StructField(f"{name}_units", T.LongType(), True) for name, _ in REVENUE_MEASURES]
    + [T.StructField("trip_date", T.DateType(), True)]
)

ZONE_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField(SOURCE_COLUMN, T.StringType(), True),
        T.StructField("trips", T.LongType(), True),
        T.StructField("pickup_hour", T.LongType(), True),
    ]
)


def contributions(raw_rows: DataFrame) -> DataFrame:
    """Clean trip counts per daily group and source file."""
    return (
        quality_filter(raw_rows)
        .groupBy(*_daily_key_columns(), F.col(SOURCE_COLUMN))
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    )


def _daily_demand(rows: DataFrame) -> DataFrame:
    daily = rows.groupBy(*GROUP_KEYS).agg(F.sum("trips").cast("bigint").alias("total_trips"))
    return chronological(daily.select(*GROUP_KEYS, "total_trips"), "trip_date")


def _revenue_contributions(raw_rows: DataFrame) -> DataFrame:
    return (
        quality_filter(raw_rows)
        .groupBy(*_daily_key_columns(), F.col(SOURCE_COLUMN))
        .agg(*[F.sum(units(col)).alias(f"{name}_units") for name, col in REVENUE_MEASURES])
    )


def _daily_revenue(rows: DataFrame) -> DataFrame:
    sums = [units_sum(F.col(f"{name}_units")).alias(name) for name, _ in REVENUE_MEASURES]
    return rows.groupBy(*GROUP_KEYS).agg(*sums)


class DemandStore(FileContributionStore):
    """Daily clean trip counts per (trip_date, year, month, week, weekday)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STORE_SCHEMA, "trip_date", contributions, _daily_demand)

    def daily_demand(self) -> DataFrame:
        """The daily demand view: one row per group, summed over files, ordered by date."""
        return self.view()


def daily_revenue_store(spark: SparkSession, root: str) -> FileContributionStore:
    """Daily total, fare, tip, toll and congestion revenue, exact."""
    return FileContributionStore(spark, root, REVENUE_SCHEMA, "trip_date", _revenue_contributions, _daily_revenue)


def zone_hour_store(spark: SparkSession, root: str, zones: Zones) -> FileContributionStore:
    """Trips per pickup hour and pickup zone names."""

    def contrib(raw_rows: DataFrame) -> DataFrame:
        return (
            with_pickup_zone(quality_filter(raw_rows), zones)
            .groupBy(cal.hour().alias("pickup_hour"), "Borough", "Zone", F.col(SOURCE_COLUMN))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
        )

    def finish(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pickup_hour", "Borough", "Zone").agg(F.sum("trips").cast("bigint").alias("total_trips"))

    return FileContributionStore(spark, root, ZONE_HOUR_SCHEMA, "pickup_hour", contrib, finish)
