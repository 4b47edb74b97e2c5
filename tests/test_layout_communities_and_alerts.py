"""Dropped columns, the clustered layout, zone communities and demand alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tests.test_levels_changes_and_times import trips
from tripyard.plans.dropped_columns import dropped_trip_columns, with_dropped_values
from tripyard.schema import CANONICAL_COLUMNS
from tripyard.sources import filesystem as fsys
from tripyard.sources import landed
from tripyard.streaming.alerts import DemandAlerts
from tripyard.warehouse.clustered import file_ranges, write_clustered
from tripyard.warehouse.tables import RawTripTable


def test_dropped_columns_of_any_name_and_type_are_kept(spark, tmp_path):
    base = landed.table(spark, data_dir("odd"), "landed_trips_v2").where("source_file like '%2024-1%'")
    odd_hour = F.hour("tpep_pickup_datetime") % 2 == 1
    wider = base.withColumns({"night.fee": F.when(odd_hour, F.lit(0).cast("decimal(9,2)")), "Driver note": F.when(odd_hour, F.lit("12")), "unused": F.lit(None).cast("int")})
    plain = landed.table(spark, data_dir("odd"), "landed_trips_v1")
    stored = with_dropped_values([plain, wider], "source_file")
    stored.write.parquet(f"{tmp_path}/trips")
    stored = spark.read.parquet(f"{tmp_path}/trips")
    assert stored.columns == [*CANONICAL_COLUMNS, "dropped_values"] and stored.count() == plain.count() + base.count()

    expected = []
    for name, total in (("night.fee", 0.0), ("Driver note", None), ("cbd_congestion_fee", "sum")):
        filled = wider.where(F.col(f"`{name}`").isNotNull()).groupBy("source_file")
        value = F.sum(f"`{name}`").cast("double") if total == "sum" else F.lit(total).cast("double")
        expected += spark_rows(filled.agg(F.lit(name), F.count("*"), value))
    assert expected
    assert_same_rows(spark_rows(dropped_trip_columns(stored)), expected)
    none = with_dropped_values([plain], "source_file")
    assert dropped_trip_columns(none).count() == 0


def test_clustered_table_keeps_all_rows_and_narrow_files(spark, tmp_path):
    clean = landed.clean_trips(spark, data_dir("odd"))
    # One zone's single date holds a third of all rows, and some trips lack a zone.
    n = clean.count()
    crowd = clean.limit(1).drop("trip_distance").crossJoin(spark.range(n // 2).select((F.col("id") + 1.0).alias("trip_distance"))).select(clean.columns)
    unplaced = clean.limit(20).withColumn("PULocationID", F.lit(None).cast("long"))
    clean = clean.unionByName(crowd).unionByName(unplaced).checkpoint()
    stored = write_clustered(clean, f"{tmp_path}/trips")
    counted = lambda df: Counter(tuple("nan" if v != v else v for v in row) for row in df.select(*CANONICAL_COLUMNS).collect())
    assert stored.columns == CANONICAL_COLUMNS and counted(stored) == counted(clean)

    files, total = file_ranges(stored).collect(), clean.count()
    assert sum(f.trips for f in files) == total and max(f.trips for f in files) <= 1.2 * total / 64
    zones = [r[0] for r in clean.select("PULocationID").where("PULocationID is not null").distinct().collect()]
    opened = [sum(f.trips for f in files if f.lowest_zone is not None and f.lowest_zone <= zone <= f.highest_zone) for zone in zones]
    assert sum(opened) / len(opened) <= 0.25 * total
    dates = [r[0] for r in clean.select(F.to_date("tpep_pickup_datetime")).distinct().collect() if r[0]]
    opened = [sum(f.trips for f in files if f.first_pickup and f.first_pickup.date() <= date <= f.last_pickup.date()) for date in dates]
    assert sum(opened) / len(opened) <= 0.25 * total
    assert file_ranges(write_clustered(clean.limit(0), f"{tmp_path}/none")).count() == 0


def plain_score(edges, group):
    total = sum(edges.values())
    inside, ends = Counter(), Counter()
    for (a, b), w in edges.items():
        inside[group[a]] += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(inside[c] / total - (ends[c] / (2 * total)) ** 2 for c in ends)


def test_alerts_follow_late_files_and_are_told_once(spark, tmp_path):
    raw, alerts = RawTripTable(spark, f"{tmp_path}/raw"), DemandAlerts(spark, f"{tmp_path}/alerts")
    at = lambda day, hour=12: dt.datetime(2022, 3, 1 + day, hour, 30)
    first = [(at(8), at(8), 1, 2)] * 5 + [(at(9), at(9), 2, 2)] * 3 + [(at(8, 2), at(8, 2), 3, 1)] * 9 + [(at(8), at(8), None, 1)] * 9
    # Late trips of the days before make five trips at noon usual in zone 1, and more trips raise zone 2.
    late = [(at(day), at(day), 1, 2) for day in range(1, 8) for _ in range(3)] + [(at(9), at(9), 2, 2)] * 2

    def load(name, rows):
        raw.write_files(trips(spark, rows).withColumn("Source_data", F.lit(name)))
        raw.record_loaded(spark.createDataFrame([(name, fsys.utc_time(), len(rows))], "source_file string, loaded_at timestamp_ntz, rows long"))
        alerts.start(raw, f"{tmp_path}/checkpoint").awaitTermination()

    def expected(rows):
        counts = Counter((zone, start.replace(minute=0)) for start, _, zone, _ in rows if zone)
        usual = {(zone, hour): sum(counts[zone, hour - dt.timedelta(days)] for days in range(1, 8)) / 7 for zone, hour in list(counts)}
        return [(*key, counts[key], usual[key]) for key in usual if counts[key] > usual[key] + 3 * math.sqrt(usual[key] + 1)]

    load("a.parquet", first)
    assert_same_rows(spark_rows(alerts.current()), expected(first))
    assert {r[0] for r in expected(first)} == {1, 3}
    load("b.parquet", late)
    assert_same_rows(spark_rows(alerts.current()), expected(first + late))
    assert {r[0] for r in expected(first + late)} == {2, 3}
    told = sorted((r.number, r.LocationID, r.holds) for r in alerts.events().collect())
    assert told == [(1, 1, True), (1, 3, True), (2, 1, False), (2, 2, True)]
    # A micro-batch that is run again after a stop reports nothing twice.
    alerts.report()
    assert alerts.events().count() == len(told)
