"""Storage layouts of the trip tables.

Both tables are Parquet partitioned by ``Source_data``, one partition per
landed file, so the load writes each file's rows with no shuffle and a file's
rows can be replaced or pruned as a unit. They are always read with the
canonical schema, so an empty table still has its columns.

Raw table (append-only, one partition per loaded file)::

    <root>/Source_data=<file>/part-*.parquet
    <root>/_ledger/part-*.parquet          file name, loaded_at, rows (a file's latest entry counts)

A file counts as loaded only once its ledger row is committed, and the ledger
row is written after the file's partition. A run stopped in between leaves the
file pending; the next run rewrites its partition whole (dynamic partition
overwrite), so no file is ever visible twice or in part.

Clean table (snapshots, so a rebuild is all-or-nothing for readers)::

    <root>/v<sequence>-<id>/Source_data=<file>/part-*.parquet
    <root>/v<sequence>-<id>/_SUCCESS
    <root>/v<sequence>-<id>/_sources/part-*.parquet   raw files it was built from, and those withdrawn since

Readers take the newest snapshot whose ``_SUCCESS`` marker exists; Spark's
committer writes that marker only after every file of the job is in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import CANONICAL_SCHEMA, SOURCE_COLUMN
from tripyard.sources import filesystem as fsys

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)

SOURCES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType(), False)])
#: Files a snapshot covers, each with the load it was built from; NULL covers any load.
COVERED_SCHEMA = T.StructType([*SOURCES_SCHEMA.fields, T.StructField("loaded_at", T.TimestampNTZType(), True)])


#: The same for the clean tables, which hide the rows of files withdrawn since a snapshot was written.
SNAPSHOT_SOURCES = T.StructType([*COVERED_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType(), True)])


#: Files that a task writes side by side; it sorts only the rows of any further ones.
OPEN_FILES = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, partitioned writes keep one file open per partition instead of sorting a task's rows in memory."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), OPEN_FILES)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_partitions(df: DataFrame, root: str) -> None:
    """Replace exactly the ``Source_data`` partitions present in ``df``.

    Each task writes the files of the partitions it holds; no shuffle is added.
    Partitions not present in ``df`` are left untouched, so a replay of the same
    files is idempotent.
    """
    with unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_COLUMN)
            .parquet(root)
        )


def _covered(sources: DataFrame) -> DataFrame:
    loaded_at = F.col("loaded_at") if "loaded_at" in sources.columns else F.lit(None)
    withdrawn = F.col("withdrawn") if "withdrawn" in sources.columns else F.lit(False)
    return (
        sources.select(F.col("source_file").cast("string"), loaded_at.cast("timestamp_ntz").alias("loaded_at"), withdrawn.alias("withdrawn"))
        .distinct()
        .coalesce(1)
    )


def read_canonical(
    spark: SparkSession,
    location: str | None,
    files: list[str] | None = None,
    schema: T.StructType = CANONICAL_SCHEMA,
) -> DataFrame:
    """Read a partitioned trip table with its fixed schema; empty if absent.

    ``files`` restricts the read to those partitions (partition pruning, no
    data outside them is listed or read).
    """
    if location is None or not fsys.exists(spark, location) or not _has_partitions(spark, location):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", location).parquet(location)
    if files is not None:
        df = df.where(F.col(SOURCE_COLUMN).isin(files)) if files else df.limit(0)
    return df


def _has_partitions(spark: SparkSession, location: str) -> bool:
    return any(e.is_dir and e.name.startswith(SOURCE_COLUMN + "=") for e in fsys.list_dir(spark, location))


class RawTripTable:
    """The append-only raw trip table and its load ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_ledger"

    def read(self, files: list[str] | None = None) -> DataFrame:
        """Rows of loaded files, all of them or those in ``files``.

        The ledger decides: a partition that a stopped load left behind is not read, nor is
        one whose file was withdrawn.
        """
        # One name per landed file.
        loaded = [r.source_file for r in self.latest_loads().where("rows > 0").collect()]
        return self.read_written([f for f in loaded if files is None or f in set(files)])

    def read_written(self, files: list[str]) -> DataFrame:
        """Rows written for ``files``, whether or not the ledger lists them yet."""
        return read_canonical(self.spark, self.root, files)

    def ledger(self) -> DataFrame:
        if not fsys.exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def latest_loads(self) -> DataFrame:
        """The latest ledger entry of every file; 0 rows mark a file that no longer has any."""
        last = F.max_by(F.struct("loaded_at", "rows"), "loaded_at").alias("last")
        return self.ledger().groupBy("source_file").agg(last).select("source_file", "last.*")

    def loaded_names(self) -> DataFrame:
        """Distinct loaded file names, as column ``file_name``."""
        return self.ledger().select(F.col("source_file").alias("file_name")).distinct()

    def write_files(self, rows: DataFrame) -> None:
        write_partitions(rows, self.root)

    def record_loaded(self, entries: DataFrame) -> None:
        """Append ledger rows (source_file, loaded_at, rows); one small atomic file commit."""
        entries.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]).coalesce(1).write.mode(
            "append"
        ).parquet(self.ledger_path)


class SnapshotTable:
    """A partitioned trip table whose full rebuilds readers see all at once.

    ``schema`` is the table's fixed schema, ``Source_data`` included.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = CANONICAL_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[str] = []

    def _snapshots(self) -> list[str]:
        names = sorted(e.name for e in fsys.list_dir(self.spark, self.root) if e.is_dir and e.name.startswith("v"))
        return [n for n in names if fsys.exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def current(self) -> str | None:
        """Location of the newest committed snapshot, or None."""
        snaps = self._snapshots()
        return f"{self.root}/{snaps[-1]}" if snaps else None

    def read(self, files: list[str] | None = None) -> DataFrame:
        rows = read_canonical(self.spark, self.current(), files, self.schema)
        # One name per withdrawn file.
        withdrawn = [r.source_file for r in self._sources().where("withdrawn").select("source_file").distinct().collect()]
        return rows.where(~F.coalesce(F.col(SOURCE_COLUMN).isin(withdrawn), F.lit(False))) if withdrawn else rows

    def sources(self) -> DataFrame:
        """Raw files the current snapshot covers: (source_file, loaded_at)."""
        return self._sources().select(*COVERED_SCHEMA.names)

    def _sources(self) -> DataFrame:
        loc = self.current()
        if loc is None or not fsys.exists(self.spark, f"{loc}/_sources"):
            return self.spark.createDataFrame([], SNAPSHOT_SOURCES)
        return self.spark.read.schema(SNAPSHOT_SOURCES).parquet(f"{loc}/_sources")

    def replace(self, rows: DataFrame, sources: DataFrame) -> str:
        """Write ``rows`` as a new snapshot covering ``sources``; readers switch when it commits.

        The sources list is written first, inside the new snapshot folder, and
        the data job's ``_SUCCESS`` marker is what publishes the snapshot.
        """
        name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        loc = f"{self.root}/{name}"
        self._written.append(loc)
        try:
            _covered(sources).write.parquet(f"{loc}/_sources")
            with unsorted_writes(rows.sparkSession):
                rows.write.mode("append").partitionBy(SOURCE_COLUMN).parquet(loc)
        except Exception:
            # The snapshot was never published; remove the folder this call created.
            fsys.delete_tree(self.spark, loc)
            raise
        if not fsys.exists(self.spark, f"{loc}/_SUCCESS"):
            # Committers that skip the marker for an empty job: publish explicitly.
            fsys.touch(self.spark, f"{loc}/_SUCCESS")
        return loc

    def remove_superseded(self) -> list[str]:
        """Delete the snapshots this object wrote that are no longer current; returns their locations.

        Snapshots of other runs stay, as their readers are unknown here. What a stopped rebuild left
        behind goes too. The current snapshot is never touched, so a repeated call changes nothing.
        """
        current = self.current()
        removed = [loc for loc in self._written if loc != current and fsys.exists(self.spark, loc)]
        for loc in removed:
            fsys.delete_tree(self.spark, loc)
        self._written = [loc for loc in self._written if loc == current]
        return removed

    def add_files(self, rows: DataFrame, sources: DataFrame) -> None:
        """Add (or replace) whole file partitions in the current snapshot, then record them.

        Each partition is moved into place by one rename, so a file is never
        half added. A stop before the sources are recorded only causes the same
        partitions to be rewritten by the next run.
        """
        loc = self.current()
        if loc is None:
            self.replace(rows, sources)
            return
        write_partitions(rows, loc)
        self._cover(loc, sources)

    def withdraw_files(self, sources: DataFrame) -> None:
        """Hide the files' rows from readers, all at once; the next rebuild leaves them out."""
        self._cover(self.current(), sources.withColumn("withdrawn", F.lit(True)))

    def _cover(self, loc: str, sources: DataFrame) -> None:
        _covered(sources).write.mode("append").parquet(f"{loc}/_sources")

