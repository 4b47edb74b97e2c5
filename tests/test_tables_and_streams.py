"""Table guarantees and streaming views on small made-up trip rows.

The trips are made up for the test; some pickups fall before rows already
streamed (late rows) and one is in a later file than its month.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tripyard.operators.ordering import order_by_source
from tripyard.operators.quality import quality_filter
from tripyard.operators.zones import zone_dimension
from tripyard.plans import demand, revenue
from tripyard.schema import CANONICAL_SCHEMA
from tripyard.streaming import aggregates
from tripyard.functions.measures import exact_mean, exact_sum
from tripyard.warehouse import demand_store
from tripyard.warehouse.demand_store import DemandStore
from tripyard.warehouse.stored_views import StoredViews
from tripyard.warehouse.tables import RawTripTable, SnapshotTable


def _trips(spark, month: int, n: int, name: str, late_month: int | None = None):
    rows = []
    for i in range(n):
        m = late_month if (late_month and i % 4 == 0) else month
        t = dt.datetime(2023, m, 1 + i % 27, i % 24, 5)
        rows.append(
            (1, t, t + dt.timedelta(minutes=11), float(1 + i % 2), 1.2 + i % 5, 1.0, "N", 100 + i % 3, 200, 1 + i % 2,
             8.5, 0.5, 0.5, 1.0 * (i % 3), 0.0, 1.0, 11.5 + i % 3, 2.5, None if i % 5 == 0 else 0.0, name)
        )
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_demand_store_refresh_is_idempotent(spark, root):
    store = DemandStore(spark, os.path.join(root, "daily"))
    first = _trips(spark, 1, 40, "f1.parquet")
    second = _trips(spark, 2, 30, "f2.parquet", late_month=1)
    store.refresh(first)
    store.refresh(second)
    once = spark_rows(store.daily_demand())
    # A stopped refresh replayed: the same files again change nothing.
    store.refresh(second)
    assert_same_rows(spark_rows(store.daily_demand()), once)
    expected = spark_rows(demand.demand_over_time(first.unionByName(second)))
    assert_same_rows(once, expected)


def test_failed_rebuild_keeps_the_published_snapshot(spark, root):
    clean = SnapshotTable(spark, os.path.join(root, "clean"))
    good = _trips(spark, 3, 10, "f3.parquet")
    clean.replace(good, good.select(F.col("Source_data").alias("source_file")).distinct())
    before = clean.current()
    broken = good.withColumn("fare_amount", F.when(F.lit(True), F.raise_error(F.lit("stop"))).cast("double"))
    with pytest.raises(Exception):
        clean.replace(broken, good.select(F.col("Source_data").alias("source_file")).distinct())
    assert clean.current() == before
    assert sorted(os.listdir(os.path.join(root, "clean"))) == [os.path.basename(before)]
    assert_same_rows(spark_rows(clean.read()), spark_rows(good))


def test_ledger_fed_demand_store_counts_each_file_once(spark, root):
    raw = RawTripTable(spark, os.path.join(root, "raw"))
    store_root = os.path.join(root, "daily")
    checkpoint = os.path.join(root, "chk-store")
    parts = [_trips(spark, m, 20, f"yellow_tripdata_2023-{m:02d}.parquet", late_month=m - 1 or None) for m in (1, 2, 3)]

    def load(part):
        raw.write_files(part)
        names = part.select(F.col("Source_data").alias("source_file")).distinct()
        loaded_at = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("loaded_at")
        raw.record_loaded(names.select("source_file", loaded_at, F.lit(20).cast("bigint").alias("rows")))

    load(parts[0])
    aggregates.start_demand_store_refresh(spark, raw.root, store_root, checkpoint).awaitTermination()
    # A stopped load of the next file wrote its partition but no ledger row yet.
    raw.write_files(parts[1])
    aggregates.start_demand_store_refresh(spark, raw.root, store_root, checkpoint).awaitTermination()
    # The rerun rewrites that partition and records it; a third file follows.
    load(parts[1])
    load(parts[2])
    aggregates.start_demand_store_refresh(spark, raw.root, store_root, checkpoint).awaitTermination()
    got = spark_rows(DemandStore(spark, store_root).daily_demand())
    expected = spark_rows(demand.demand_over_time(quality_filter(raw.read())))
    assert_same_rows(got, expected)


def test_ledger_fed_revenue_and_zone_hour_stores(spark, root):
    from tripyard.operators.zones import zone_dimension
    from tripyard.warehouse.demand_store import daily_revenue_store, zone_hour_store

    raw = RawTripTable(spark, os.path.join(root, "raw"))
    # Zone names made up for the test; ID 102 shares a name with 101, 200 is unknown.
    zones = zone_dimension(
        spark.createDataFrame(
            [(100, "North", "Alpha"), (101, "North", "Beta"), (102, "North", "Beta")],
            "LocationID bigint, Borough string, Zone string",
        )
    )
    revenue_store = daily_revenue_store(spark, os.path.join(root, "revenue"))
    zone_store = zone_hour_store(spark, os.path.join(root, "zones"), zones)
    parts = [_trips(spark, m, 24, f"yellow_tripdata_2023-{m:02d}.parquet", late_month=m - 1 or None) for m in (1, 2, 3)]
    loaded_at = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("loaded_at")
    for i, part in enumerate(parts):
        raw.write_files(part)
        names = part.select(F.col("Source_data").alias("source_file")).distinct()
        raw.record_loaded(names.select("source_file", loaded_at, F.lit(24).cast("bigint").alias("rows")))
        for store, name in [(revenue_store, "rev"), (zone_store, "zh")]:
            aggregates.start_store_refresh(spark, raw.root, store, os.path.join(root, f"chk-{name}")).awaitTermination()
        if i == 1:
            # A replayed micro-batch folds the same file again.
            revenue_store.refresh(raw.read(["yellow_tripdata_2023-02.parquet"]))
    trips = quality_filter(raw.read())
    assert_same_rows(spark_rows(revenue_store.view()), spark_rows(revenue.total_fare_revenue_over_time(trips)))
    assert_same_rows(spark_rows(zone_store.view()), spark_rows(demand.peak_hours_by_zone(trips, zones)))


def test_readers_keep_the_snapshot_they_opened(spark, root):
    clean = SnapshotTable(spark, os.path.join(root, "clean-readers"))
    first = _trips(spark, 4, 6, "f4.parquet")
    second = _trips(spark, 5, 9, "f5.parquet")
    clean.replace(first, first.select(F.col("Source_data").alias("source_file")).distinct())
    opened = clean.read()
    clean.replace(second, second.select(F.col("Source_data").alias("source_file")).distinct())
    assert opened.count() == 6
    assert clean.read().count() == 9


def test_demand_store_completes_a_refresh_stopped_between_partitions(spark, root):
    raw = RawTripTable(spark, os.path.join(root, "raw"))
    rows = _trips(spark, 2, 60, "yellow_tripdata_2023-02.parquet", late_month=1)
    raw.write_files(rows)
    loaded_at = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("loaded_at")
    name = F.lit("yellow_tripdata_2023-02.parquet").alias("source_file")
    raw.record_loaded(spark.range(1).select(name, loaded_at, F.lit(60).cast("bigint").alias("rows")))
    store = DemandStore(spark, os.path.join(root, "daily"))
    # The stop: only some of the file's dates reached the store.
    every = demand_store.contributions(raw.read())
    some = every.where(F.dayofmonth("trip_date") % 2 == 0)
    assert 0 < some.count() < every.count()
    some.write.partitionBy("trip_date").parquet(store.root)
    store.refresh_from(raw)
    assert_same_rows(spark_rows(store.daily_demand()), spark_rows(demand.demand_over_time(quality_filter(raw.read()))))
    assert store.refresh_from(raw) == 0


def test_sums_and_means_count_amounts_finer_than_cents(spark):
    rows = spark.createDataFrame([(0.004,), (0.004,), (0.007,)], "x double")
    total, mean = rows.agg(exact_sum("x"), exact_mean("x")).first()
    assert total == pytest.approx(0.015) and mean == pytest.approx(0.005)


def test_only_superseded_snapshots_of_the_same_run_are_removed(spark, root):
    place = os.path.join(root, "clean-retention")
    rows = [_trips(spark, month, 5 + month, f"f{month}.parquet") for month in (1, 2, 3)]
    sources = lambda df: df.select(F.col("Source_data").alias("source_file")).distinct()
    earlier = SnapshotTable(spark, place).replace(rows[0], sources(rows[0]))
    clean = SnapshotTable(spark, place)
    superseded, current = (clean.replace(df, sources(df)) for df in rows[1:])
    assert clean.remove_superseded() == [superseded]
    assert clean.remove_superseded() == []
    assert sorted(os.listdir(place)) == sorted(os.path.basename(loc) for loc in (earlier, current))
    assert_same_rows(spark_rows(clean.read()), spark_rows(rows[2]))


@pytest.mark.parametrize("table", ["raw", "snapshot"])
def test_trip_tables_are_written_without_sorting_each_task(spark, root, monkeypatch, table):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet
    before = spark.conf.get(setting)

    def recorded(self, path, *args, **kwargs):
        seen[path] = int(spark.conf.get(setting))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    rows = spark.createDataFrame([], CANONICAL_SCHEMA).unionByName(
        spark.range(40).select(F.format_string("f%d", F.col("id") % 4).alias("Source_data")), allowMissingColumns=True
    )
    if table == "raw":
        stored = RawTripTable(spark, root)
        stored.write_files(rows)
        place, found = stored.root, stored.read_written([f"f{i}" for i in range(4)])
    else:
        stored = SnapshotTable(spark, root)
        place = stored.replace(rows, rows.select(F.col("Source_data").alias("source_file")).distinct())
        found = stored.read()
    assert seen[place] >= 4 and spark.conf.get(setting) == before
    assert {r["Source_data"]: r["count"] for r in found.groupBy("Source_data").count().collect()} == {f"f{i}": 10 for i in range(4)}


def test_stored_trips_are_ordered_by_file_without_moving_rows(spark, root, capsys):
    rows = _trips(spark, 2, 4, "b (1).parquet").unionByName(_trips(spark, 1, 3, "a.parquet")).unionByName(_trips(spark, 3, 2, None))
    clean = SnapshotTable(spark, root)
    clean.replace(rows, rows.select(F.col("Source_data").alias("source_file")).distinct())
    ordered = order_by_source(clean.read())
    assert [r["Source_data"] for r in ordered.collect()] == [None] * 2 + ["a.parquet"] * 3 + ["b (1).parquet"] * 4
    assert_same_rows(spark_rows(ordered), spark_rows(rows))
    capsys.readouterr()
    ordered.explain()
    assert "Exchange" not in capsys.readouterr().out
    empty = SnapshotTable(spark, f"{root}/none").read()
    assert order_by_source(empty).collect() == []


def test_stored_views_are_computed_side_by_side(spark, root, monkeypatch):
    rows = _trips(spark, 1, 6, "a.parquet")
    clean = SnapshotTable(spark, f"{root}/clean")
    clean.replace(rows, rows.select(F.col("Source_data").alias("source_file")).distinct())
    zones = zone_dimension(spark.createDataFrame([(100, "Queens", "Astoria", "Boro Zone")], "LocationID long, Borough string, Zone string, service_zone string"))
    pair, write = threading.Barrier(2, timeout=60), DataFrameWriter.parquet

    def together(self, path, *args, **kwargs):
        pair.wait()
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", together)
    views = StoredViews(spark, f"{root}/views")
    assert len(views.refresh(clean, zones)) == 14
    assert views.refresh(clean, zones) == []
    assert views.read("demand_over_time").count() == 6
