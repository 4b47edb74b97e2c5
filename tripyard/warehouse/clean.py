"""Clean, quarantine and enriched trip tables built from raw trips.

The clean table holds the raw rows that pass the quality filter. A full
rebuild writes a new snapshot that readers switch to when it commits; the
incremental path filters only raw files the current snapshot does not cover
yet and adds their partitions, ending identical to a full rebuild. Rows
failing the filter go to a quarantine table beside it, each with the first
check it failed, so that kept plus rejected rows are exactly the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.quality import quality_filter, rejected_trips
from tripyard.operators.zones import Zones, with_route_zones
from tripyard.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA, SOURCE_COLUMN
from tripyard.warehouse.tables import COVERED_SCHEMA, RawTripTable, SnapshotTable

QUARANTINE_SCHEMA = T.StructType(
    [f for f in CANONICAL_SCHEMA.fields if f.name != SOURCE_COLUMN]
    + [T.StructField("reject_reason", T.StringType(), True), T.StructField(SOURCE_COLUMN, T.StringType(), True)]
)

ZONE_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
ENRICHED_SCHEMA = T.StructType(
    [f for f in CANONICAL_SCHEMA.fields if f.name != SOURCE_COLUMN]
    + [T.StructField(c, T.StringType(), True) for c in ZONE_COLUMNS]
    + [T.StructField(SOURCE_COLUMN, T.StringType(), True)]
)


def _sources_of(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.select(F.col(SOURCE_COLUMN).alias("source_file")).distinct()


def rebuild_clean(raw_rows: DataFrame, clean: SnapshotTable, sources: DataFrame | None = None) -> DataFrame:
    """Replace the clean table with the raw rows passing the quality filter.

    ``sources`` lists the raw files covered (default: the files present in
    ``raw_rows``). Returns the new table read back with the canonical schema.
    """
    src = sources if sources is not None else _sources_of(raw_rows)
    clean.replace(quality_filter(raw_rows).select(*CANONICAL_COLUMNS), src)
    return clean.read()


def rebuild_clean_from(raw: RawTripTable, clean: SnapshotTable) -> DataFrame:
    """Full rebuild from the raw table; the ledger names the files covered."""
    return rebuild_clean(raw.read(), clean, raw.latest_loads())


def outdated_files(raw: RawTripTable, clean: SnapshotTable) -> DataFrame:
    """(source_file, loaded_at, rows, replaced): loaded files whose latest load the clean table lacks.

    ``replaced`` tells files it holds from an earlier load from those it never held. Withdrawn files have 0 rows.
    """
    any_load = F.lit("9999-12-31").cast("timestamp_ntz")
    covered = clean.sources().groupBy("source_file").agg(F.max(F.coalesce("loaded_at", any_load)).alias("covered_at"))
    return (
        raw.latest_loads()
        .join(covered, "source_file", "left")
        .where("covered_at is null or covered_at < loaded_at")
        .select("source_file", "loaded_at", "rows", F.col("covered_at").isNotNull().alias("replaced"))
    )


def incremental_clean(raw: RawTripTable, clean: SnapshotTable) -> list[str]:
    """Bring the clean table up to date with the raw table; returns the files added or replaced.

    Only files it does not hold yet are filtered and added, each partition whole, and withdrawn ones
    hidden. Where a file it holds was loaded anew, the table is rebuilt, so readers never see a mix of
    old and new rows. A rerun with nothing new changes nothing.
    """
    # One row per new file.
    outdated = outdated_files(raw, clean).collect()
    names = sorted(r.source_file for r in outdated)
    withdrawn = [(r.source_file, r.loaded_at) for r in outdated if r.replaced and r.rows == 0]
    if any(r.replaced and r.rows > 0 for r in outdated):
        rebuild_clean_from(raw, clean)
        return names
    added = [(r.source_file, r.loaded_at) for r in outdated if not r.replaced]
    if added:
        rows = quality_filter(raw.read([name for name, _ in added])).select(*CANONICAL_COLUMNS)
        clean.add_files(rows, raw.spark.createDataFrame(added, COVERED_SCHEMA))
    if withdrawn:
        clean.withdraw_files(raw.spark.createDataFrame(withdrawn, COVERED_SCHEMA))
    return names


def write_quarantine(raw_rows: DataFrame, quarantine: SnapshotTable, sources: DataFrame | None = None) -> DataFrame:
    """Write rejected raw rows, with reject_reason, as a new quarantine snapshot."""
    src = sources if sources is not None else _sources_of(raw_rows)
    rows = rejected_trips(raw_rows).select(*[f.name for f in QUARANTINE_SCHEMA.fields])
    quarantine.replace(rows, src)
    return quarantine.read()


def write_enriched(clean_rows: DataFrame, zones: Zones, enriched: SnapshotTable) -> DataFrame:
    """Write clean trips denormalized with both ends' borough and zone names."""
    rows = with_route_zones(clean_rows, zones).select(*[f.name for f in ENRICHED_SCHEMA.fields])
    enriched.replace(rows, _sources_of(clean_rows))
    return enriched.read()
