"""Cross-view invariants, result order, and calendar functions against Python's calendar."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.functions import calendar as cal
from tripyard.operators.quality import quality_filter
from tripyard.plans import demand, operations, revenue
from tripyard.sources import landed

FOLDER = "odd"


def _total(df, col="total_trips"):
    return df.agg(F.sum(col)).first()[0]


def test_trip_counts_add_up(spark):
    tables = data_dir(FOLDER)
    trips = landed.clean_trips(spark, tables).cache()
    zones = landed.zones(spark, tables)
    n = trips.count()
    for df in [
        demand.demand_over_time(trips),
        demand.passenger_trends_by_season(trips),
        revenue.payment_type_trends(trips),
        revenue.additional_charges_revenue(trips),
        operations.trip_duration_analysis(trips),
        operations.daily_dashboard_summary(trips),
    ]:
        assert _total(df) == n
    routed = _total(demand.popular_pickup_dropoff(trips, zones))
    assert routed == _total(demand.trip_volume_by_borough(trips, zones))
    assert routed == _total(revenue.avg_fare_analysis(trips, zones))
    assert routed == _total(operations.route_daily_summary(trips, zones))
    assert _total(demand.peak_hours_by_zone(trips, zones)) == _total(operations.rate_code_analysis(trips, zones))
    assert _total(demand.peak_hours_by_zone(trips, zones)) == _total(revenue.monthly_borough_kpis(trips, zones))
    trips.unpersist()


def test_route_views_have_the_same_groups(spark):
    tables = data_dir(FOLDER)
    trips = landed.clean_trips(spark, tables)
    zones = landed.zones(spark, tables)
    keys = ["trip_date", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "total_trips"]
    a = demand.popular_pickup_dropoff(trips, zones).groupBy(*keys[:-1]).agg(F.sum("total_trips").alias("t"))
    b = demand.trip_volume_by_borough(trips, zones).groupBy(*keys[:-1]).agg(F.sum("total_trips").alias("t"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_filter_is_idempotent_and_partitioning_does_not_matter(spark):
    tables = data_dir(FOLDER)
    trips = landed.clean_trips(spark, tables)
    assert quality_filter(trips).count() == trips.count()
    zones = landed.zones(spark, tables)
    a = revenue.tipping_behavior_analysis(trips.repartition(3), zones)
    b = revenue.tipping_behavior_analysis(trips.repartition(17, "PULocationID"), zones)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_result_orders(spark):
    tables = data_dir(FOLDER)
    trips = landed.clean_trips(spark, tables)
    zones = landed.zones(spark, tables)
    dates = [r.trip_date for r in demand.demand_over_time(trips).collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    counts = [r.total_trips for r in demand.peak_hours_by_zone(trips, zones).collect()]
    assert counts == sorted(counts, reverse=True)
    rows = [(r.trip_date, r.pickup_hour) for r in demand.avg_trip_distance_analysis(trips, zones).collect()]
    assert rows == sorted(rows, key=lambda k: tuple((v is not None, v) for v in k))
    dates = [r.trip_date for r in demand.passenger_trends_by_season(trips).collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))


moments = st.datetimes(min_value=dt.datetime(1995, 1, 1), max_value=dt.datetime(2035, 12, 31))


@settings(max_examples=1, deadline=None)
@given(st.lists(moments, min_size=200, max_size=200))
def test_calendar_parts_match_python(spark, values):
    pairs = [(v, v + dt.timedelta(seconds=(i * 7919) % 20000 - 10000)) for i, v in enumerate(values)]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    out = df.select(
        "a",
        "b",
        cal.sunday_week("a").alias("week"),
        cal.weekday_number("a").alias("weekday"),
        cal.season("a").alias("season"),
        cal.duration_minutes("a", "b").alias("minutes"),
    ).collect()
    seasons = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring"}
    for r in out:
        assert r.week == int(r.a.strftime("%U"))
        assert r.weekday == r.a.isoweekday() % 7 + 1
        assert r.season == seasons.get(r.a.month, "Summer" if r.a.month in (6, 7, 8) else "Fall")
        secs = (r.b - r.a).total_seconds()
        assert r.minutes == int(secs / 60)
