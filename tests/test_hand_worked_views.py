"""The views on five hand-made trips whose results were worked out by hand.

The trips and zones are made up for the test. They cover a year end (week 53
then week 0), a negative duration, an airport-to-airport trip, an unknown
dropoff zone, a NULL fee, two unknown-rate codes and an unlabelled payment
code, plus copies of the first trip that the quality filter must reject.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tripyard.operators.quality import quality_filter
from tripyard.operators.zones import zone_dimension
from tripyard.plans import demand, operations, revenue
from tripyard.schema import CANONICAL_SCHEMA

ZONES = [
    (1, "EWR", "Newark Airport"),
    (2, "Queens", "JFK Airport"),
    (3, "Queens", "LaGuardia Airport"),
    (4, "Manhattan", "Midtown"),
    (5, "Manhattan", "Midtown"),
]


def _trip(pickup, secs, passengers, distance, rate, pu, do, payment, fare, tip, tolls, mta, cong, airport, total):
    start = dt.datetime.fromisoformat(pickup)
    return (
        2, start, start + dt.timedelta(seconds=secs), passengers, distance, rate, "N", pu, do, payment,
        fare, 0.0, mta, tip, tolls, 1.0, total, cong, airport, "yellow_tripdata_2023-12.parquet",
    )


BASE = [
    _trip("2023-12-31 23:59:50", 20, 1.0, 1.0, 1.0, 4, 5, 1, 15.0, 2.0, 0.0, 0.5, 2.5, 0.0, 20.0),
    _trip("2023-12-31 23:10:00", 119, 2.0, 2.0, 1.0, 5, 4, 1, 7.0, 0.0, 0.0, 0.5, 2.5, None, 10.0),
    _trip("2023-12-31 23:20:00", 1800, 1.0, 10.0, 2.0, 3, 2, 2, 42.25, 0.0, 6.0, 0.5, 0.0, 1.25, 50.0),
    _trip("2024-01-01 00:05:00", -90, 1.0, 15.0, 99.0, 4, 1, 0, 77.0, 0.0, 0.0, 0.5, 2.5, 0.0, 80.0),
    _trip("2024-01-07 08:00:00", 600, 3.0, 3.0, None, 4, 999, 5, 11.5, 0.0, 0.0, 0.5, None, None, 12.0),
]


def _rejects():
    first = list(BASE[0])
    out = []
    for col, value in [(3, 0.0), (3, None), (3, math.nan), (4, 0.0), (4, None), (9, 6), (9, None),
                       (16, 0.0), (16, -5.0), (16, None)]:
        row = list(first)
        row[col] = value
        out.append(tuple(row))
    return out


@pytest.fixture(scope="module")
def trips(spark):
    df = spark.createDataFrame(BASE + _rejects(), CANONICAL_SCHEMA)
    return quality_filter(df).cache()


@pytest.fixture(scope="module")
def zones(spark):
    return zone_dimension(spark.createDataFrame(ZONES, "LocationID bigint, Borough string, Zone string"))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_filter_keeps_exactly_the_five(trips):
    assert trips.count() == 5


def test_demand_over_time(trips):
    got = rows(demand.demand_over_time(trips), "trip_date", "week", "weekday", "total_trips")
    assert got == sorted(
        [(dt.date(2023, 12, 31), 53, 1, 3), (dt.date(2024, 1, 1), 0, 2, 1), (dt.date(2024, 1, 7), 1, 1, 1)], key=str
    )


def test_peak_hours_by_zone(trips, zones):
    got = rows(demand.peak_hours_by_zone(trips, zones), "pickup_hour", "Zone", "total_trips")
    assert got == sorted([(23, "Midtown", 2), (23, "LaGuardia Airport", 1), (0, "Midtown", 1), (8, "Midtown", 1)], key=str)


def test_routes_drop_unknown_dropoff(trips, zones):
    got = rows(demand.trip_volume_by_borough(trips, zones), "pickup_zone", "dropoff_zone", "total_trips")
    assert got == sorted(
        [("Midtown", "Midtown", 2), ("LaGuardia Airport", "JFK Airport", 1), ("Midtown", "Newark Airport", 1)], key=str
    )
    assert demand.popular_pickup_dropoff(trips, zones).groupBy().sum("total_trips").first()[0] == 4


def test_avg_trip_distance(trips, zones):
    got = rows(demand.avg_trip_distance_analysis(trips, zones), "pickup_borough", "dropoff_borough", "avg_trip_distance", "season")
    assert got == sorted(
        [("Manhattan", "Manhattan", 1.5, "Winter"), ("Queens", "Queens", 10.0, "Winter"), ("Manhattan", "EWR", 15.0, "Winter")],
        key=str,
    )


def test_passenger_trends(trips):
    got = rows(demand.passenger_trends_by_season(trips), "trip_date", "passenger_category", "total_trips")
    assert got == sorted(
        [
            (dt.date(2023, 12, 31), "Single Passenger", 2),
            (dt.date(2023, 12, 31), "Multiple Passengers", 1),
            (dt.date(2024, 1, 1), "Single Passenger", 1),
            (dt.date(2024, 1, 7), "Multiple Passengers", 1),
        ],
        key=str,
    )


def test_revenue_over_time(trips):
    got = rows(
        revenue.total_fare_revenue_over_time(trips),
        "trip_date", "total_revenue", "fare_revenue", "tip_revenue", "tolls_revenue", "congestion_revenue",
    )
    assert got == sorted(
        [
            (dt.date(2023, 12, 31), 80.0, 64.25, 2.0, 6.0, 5.0),
            (dt.date(2024, 1, 1), 80.0, 77.0, 0.0, 0.0, 2.5),
            (dt.date(2024, 1, 7), 12.0, 11.5, 0.0, 0.0, None),
        ],
        key=str,
    )


def test_avg_fare(trips, zones):
    got = rows(revenue.avg_fare_analysis(trips, zones), "avg_fare_per_trip", "avg_total_amount_per_trip", "avg_trip_distance", "total_trips")
    assert got == sorted([(11.0, 15.0, 1.5, 2), (42.25, 50.0, 10.0, 1), (77.0, 80.0, 15.0, 1)], key=str)


def test_payment_type_trends_keeps_unlabelled_code(trips):
    got = rows(revenue.payment_type_trends(trips), "trip_date", "payment_method", "payment_percentage")
    assert got == sorted(
        [
            (dt.date(2023, 12, 31), "Credit Card", 66.67),
            (dt.date(2023, 12, 31), "Cash", 33.33),
            (dt.date(2024, 1, 1), None, 100.0),
            (dt.date(2024, 1, 7), "Unknown", 100.0),
        ],
        key=str,
    )


def test_tipping_behavior(trips, zones):
    out = revenue.tipping_behavior_analysis(trips, zones).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_trips, r.tipped_trips, r.tip_frequency_percentage) == (2, 1, 50.0)
    assert (r.avg_tip_amount, r.avg_total_fare, r.avg_fare) == (1.0, 15.0, 11.0)
    assert r.avg_tip_percentage == pytest.approx(5.0)


def test_additional_charges(trips):
    got = rows(
        revenue.additional_charges_revenue(trips),
        "trip_date", "total_trips", "total_MTA_tax", "total_congestion_surcharge", "total_airport_fees",
        "total_additional_revenue", "avg_additional_charge_per_trip",
    )
    assert got == sorted(
        [
            (dt.date(2023, 12, 31), 3, 1.5, 5.0, 1.25, 4.75, 2.38),
            (dt.date(2024, 1, 1), 1, 0.5, 2.5, 0.0, 3.0, 3.0),
            (dt.date(2024, 1, 7), 1, 0.5, None, None, None, None),
        ],
        key=str,
    )


def test_airport_trips_first_match(trips, zones):
    got = rows(operations.airport_trips_analysis(trips, zones), "airport", "total_trips", "avg_fare", "avg_distance")
    assert got == sorted([("JFK Airport", 1, 50.0, 10.0), ("Newark Airport", 1, 80.0, 15.0)], key=str)


def test_rate_codes(trips, zones):
    got = rows(operations.rate_code_analysis(trips, zones), "RateCodeID", "rate_code_description", "total_trips", "avg_fare")
    assert got == sorted(
        [(1.0, "Standard rate", 2, 15.0), (2.0, "JFK", 1, 50.0), (99.0, "Unknown", 1, 80.0), (None, "Unknown", 1, 12.0)],
        key=str,
    )


def test_duration_truncates_then_averages(trips):
    got = rows(operations.trip_duration_analysis(trips), "hour", "avg_trip_duration_min", "total_trips")
    assert got == sorted([(23, 10.33, 3), (0, -1.0, 1), (8, 10.0, 1)], key=str)


def test_counts_sum_to_clean_rows(trips, zones):
    for df in [
        demand.demand_over_time(trips),
        demand.passenger_trends_by_season(trips),
        revenue.payment_type_trends(trips),
        revenue.additional_charges_revenue(trips),
        operations.trip_duration_analysis(trips),
    ]:
        assert df.groupBy().sum("total_trips").first()[0] == 5


def test_results_do_not_depend_on_partitioning(trips, zones):
    a = rows(revenue.avg_fare_analysis(trips, zones), "avg_fare_per_trip", "total_trips")
    b = rows(revenue.avg_fare_analysis(trips.repartition(7), zones), "avg_fare_per_trip", "total_trips")
    assert a == b
    assert quality_filter(trips).count() == trips.count()
