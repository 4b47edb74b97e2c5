"""Stored copies of the fourteen analytical views, for dashboards of any later session.

Each copy is a folder of its own, and readers take the newest complete one, so they see a view's old or new rows
and never a mix::

    <root>/<view>/v<sequence>-<state>/part-*.parquet
    <root>/<view>/v<sequence>-<state>/_SUCCESS

The state names the clean table's content and the zones that the copy was made from. A refresh leaves copies of
the present state alone.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.zones import Zones
from tripyard.plans.views import view_frames
from tripyard.sources import filesystem as fsys
from tripyard.sources.listing import LANDING_PREFIX
from tripyard.warehouse.clean import outdated_files
from tripyard.warehouse.corrections import reload_changed, withdraw_redelivered
from tripyard.warehouse.ingest import list_landed, load_incremental
from tripyard.warehouse.refresh import Warehouse
from tripyard.warehouse.tables import SnapshotTable

#: Views computed side by side, so that one view's last tasks and planning leave no cores idle.
VIEWS_AT_ONCE = 4


def _state(clean: SnapshotTable, zones: Zones) -> str:
    """Changes whenever the clean table is rebuilt or extended, or a zone changes."""
    # One row per landed file.
    loads = sorted((r.source_file, str(r.loaded_at)) for r in clean.sources().collect())
    zone_sum = zones.df.agg(F.sum(F.xxhash64(*zones.df.columns).cast("decimal(20,0)"))).first()[0]
    return hashlib.sha256(repr((clean.current(), loads, zone_sum)).encode()).hexdigest()[:16]


class StoredViews:
    """The copies under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self, name: str) -> str | None:
        return SnapshotTable(self.spark, f"{self.root}/{name}").current()

    def read(self, name: str) -> DataFrame:
        """The newest complete copy of a view."""
        current = self._current(name)
        if current is None:
            raise ValueError(f"no copy of {name} is stored under {self.root}")
        return self.spark.read.parquet(current)

    def refresh(self, clean: SnapshotTable, zones: Zones) -> list[str]:
        """Store every view anew whose copy is missing or out of date; returns their names."""
        state = _state(clean, zones)
        views = view_frames(clean.read(), zones)
        outdated = [name for name in views if not (self._current(name) or "").endswith(state)]
        with ThreadPoolExecutor(max_workers=VIEWS_AT_ONCE) as pool:
            list(pool.map(lambda name: self._store(name, views[name], state), outdated))
        return outdated

    def _store(self, name: str, view: DataFrame, state: str) -> None:
        place = f"{self.root}/{name}/v{time.time_ns():020d}-{state}"
        view.write.parquet(place)
        if not fsys.exists(self.spark, f"{place}/_SUCCESS"):
            # Some committers leave the marker out.
            fsys.touch(self.spark, f"{place}/_SUCCESS")


def stored_views(warehouse: Warehouse) -> StoredViews:
    return StoredViews(warehouse.spark, f"{warehouse.root}/views")


def refresh_stored_views(warehouse: Warehouse, landing: str, zones: Zones) -> list[str]:
    """Bring a warehouse and its stored views up to date with the landing folder; returns the views stored anew.

    Pending files are loaded, changed ones loaded again, and those that repeat an earlier delivery withdrawn.
    The clean table follows once, after all of them. With nothing new no table and no copy changes.
    """
    spark, raw = warehouse.spark, warehouse.raw
    load_incremental(spark, landing, raw.root)
    reload_changed(warehouse, landing, update_clean=False)
    if not outdated_files(raw, warehouse.clean).isEmpty():
        arrivals = [(LANDING_PREFIX + f.name, f.modified) for f in list_landed(spark, landing)]
        withdraw_redelivered(warehouse, spark.createDataFrame(arrivals, "object_path string, updated_at timestamp_ntz"))
    return stored_views(warehouse).refresh(warehouse.clean, zones)
