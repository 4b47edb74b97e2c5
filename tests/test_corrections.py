"""Corrections of loaded files: changed objects, repeated deliveries, and the views after them.

The trip files are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tests.test_ingest_scenarios import folders, raw_counts, write_v1
from tripyard.plans.views import view_frames
from tripyard.sources import landed
from tripyard.streaming.aggregates import start_store_refresh
from tripyard.warehouse.corrections import reload_changed, withdraw_redelivered
from tripyard.warehouse.refresh import Warehouse, refresh
from tripyard.warehouse.stored_views import refresh_stored_views, stored_views

__all__ = ["folders"]
JANUARY, FEBRUARY, MARCH = (f"yellow_tripdata_2023-0{month}.parquet" for month in (1, 2, 3))


def keep_schema_only(path: str) -> None:
    pq.write_table(pq.read_table(path).slice(0, 0), path)


def clean_counts(warehouse: Warehouse) -> dict[str, int]:
    return {r[0]: r[1] for r in warehouse.clean.read().groupBy("Source_data").count().collect()}


def test_changed_files_are_replaced_once(spark, folders):
    landing, root = folders
    for month, name in enumerate((JANUARY, FEBRUARY, MARCH), start=1):
        write_v1(f"{landing}/{name}", 5, month)
    warehouse = Warehouse(spark, root)
    refresh(spark, landing, root)
    assert reload_changed(warehouse, landing).count() == 0

    write_v1(f"{landing}/{JANUARY}", 3, 1, seed=2)
    keep_schema_only(f"{landing}/{FEBRUARY}")
    open(f"{landing}/{MARCH}", "w").close()
    report = {r.file_name: r.status for r in reload_changed(warehouse, landing).collect()}
    assert report == {JANUARY: "loaded", FEBRUARY: "empty", MARCH: "failed"}
    assert raw_counts(spark, warehouse) == clean_counts(warehouse) == {JANUARY: 3, MARCH: 5}
    # Only the unreadable file is tried again.
    assert [r.file_name for r in reload_changed(warehouse, landing).collect()] == [MARCH]


def test_published_views_show_the_rows_of_a_refresh(spark, folders):
    landing, root = folders
    zones = landed.zones(spark, data_dir("sf0.001"))
    write_v1(f"{landing}/{JANUARY}", 5, 1)
    refresh(spark, landing, root, zones=zones)
    total = "SELECT sum(total_trips) FROM demand_over_time"
    assert spark.sql(total).first()[0] == 5
    write_v1(f"{landing}/{FEBRUARY}", 4, 2)
    refresh(spark, landing, root, zones=zones)
    assert spark.sql(total).first()[0] == 9


def test_stored_views_follow_the_landing_folder(spark, folders):
    landing, root = folders
    zones = landed.zones(spark, data_dir("sf0.001"))
    write_v1(f"{landing}/{JANUARY}", 5, 1)
    warehouse, views = Warehouse(spark, root), stored_views(Warehouse(spark, root))
    assert len(refresh_stored_views(warehouse, landing, zones)) == 14
    opened = views.read("demand_over_time")

    write_v1(f"{landing}/{JANUARY}", 3, 1, seed=1)
    for name in (FEBRUARY, MARCH):
        write_v1(f"{landing}/{name}", 4, 2)
    assert len(refresh_stored_views(warehouse, landing, zones)) == 14
    assert clean_counts(warehouse) == {JANUARY: 3, FEBRUARY: 4}
    for name, view in view_frames(warehouse.clean.read(), zones).items():
        assert_same_rows(spark_rows(views.read(name)), spark_rows(view))
    assert refresh_stored_views(warehouse, landing, zones) == []
    # Readers of the copy before keep it.
    assert opened.agg({"total_trips": "sum"}).first()[0] == 5
