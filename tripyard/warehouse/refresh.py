"""The warehouse layout and the refresh entry point: load, then rebuild clean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.zones import Zones
from tripyard.plans.views import publish
from tripyard.warehouse.clean import (
    ENRICHED_SCHEMA,
    QUARANTINE_SCHEMA,
    incremental_clean,
    outdated_files,
    rebuild_clean_from,
)
from tripyard.warehouse.demand_store import DemandStore
from tripyard.warehouse.ingest import load_incremental
from tripyard.warehouse.tables import RawTripTable, SnapshotTable


@dataclass(frozen=True)
class Warehouse:
    """Tables of one warehouse folder."""

    spark: SparkSession
    root: str

    @property
    def raw(self) -> RawTripTable:
        return RawTripTable(self.spark, f"{self.root}/trips_raw")

    @property
    def clean(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/trips_clean")

    @property
    def quarantine(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/trips_quarantine", QUARANTINE_SCHEMA)

    @property
    def enriched(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/trips_enriched", ENRICHED_SCHEMA)

    @property
    def daily_demand(self) -> DemandStore:
        return DemandStore(self.spark, f"{self.root}/daily_demand")


def refresh(
    spark: SparkSession, landing: str, warehouse_root: str, incremental: bool = False, zones: Zones | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load pending landed files, then bring the clean table up to date with the raw table.

    By default the clean table is rebuilt from the whole raw table as a new
    snapshot. With ``incremental`` only raw files the current snapshot does not
    cover are filtered and added, which ends in the same rows while reading
    only the new files. When the clean table already covers every loaded file,
    neither table changes. With ``zones`` the analytical views of this session are
    published again, so they show the new rows. Returns (load report, clean table).
    """
    wh = Warehouse(spark, warehouse_root.rstrip("/"))
    report = load_incremental(spark, landing, wh.raw.root)
    if incremental and wh.clean.current() is not None:
        incremental_clean(wh.raw, wh.clean)
    elif wh.clean.current() is None or not outdated_files(wh.raw, wh.clean).isEmpty():
        rebuild_clean_from(wh.raw, wh.clean)
    clean = wh.clean.read()
    if zones is not None:
        publish(spark, clean, zones)
    return report, clean
