"""Each view and report equals its DuckDB statement, on regular and on odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck, spark_rows
from tripyard import jobs
from tripyard.plans import reference_sql as ref

CASES = {
    "demand_over_time": ref.DEMAND_OVER_TIME,
    "peak_hours_by_zone": ref.PEAK_HOURS_BY_ZONE,
    "popular_pickup_dropoff": ref.POPULAR_PICKUP_DROPOFF,
    "avg_trip_distance_analysis": ref.AVG_TRIP_DISTANCE_ANALYSIS,
    "passenger_trends_by_season": ref.PASSENGER_TRENDS_BY_SEASON,
    "trip_volume_by_borough": ref.TRIP_VOLUME_BY_BOROUGH,
    "trip_duration_analysis": ref.TRIP_DURATION_ANALYSIS,
    "hourly_demand_by_weekday": ref.HOURLY_DEMAND_BY_WEEKDAY,
    "top_routes_by_month": ref.TOP_ROUTES_BY_MONTH,
    "holiday_demand_effect": ref.HOLIDAY_DEMAND_EFFECT,
    "peak_trips_under_way": ref.PEAK_TRIPS_UNDER_WAY,
    "monthly_demand_growth": ref.MONTHLY_DEMAND_GROWTH,
    "total_fare_revenue_over_time": ref.TOTAL_FARE_REVENUE_OVER_TIME,
    "avg_fare_analysis": ref.AVG_FARE_ANALYSIS,
    "payment_type_trends": ref.PAYMENT_TYPE_TRENDS,
    "tipping_behavior_analysis": ref.TIPPING_BEHAVIOR_ANALYSIS,
    "additional_charges_revenue": ref.ADDITIONAL_CHARGES_REVENUE,
    "airport_trips_analysis": ref.AIRPORT_TRIPS_ANALYSIS,
    "rate_code_analysis": ref.RATE_CODE_ANALYSIS,
    "monthly_borough_kpis": ref.MONTHLY_BOROUGH_KPIS,
    "zone_peak_hour": ref.ZONE_PEAK_HOUR,
    "average_speed_by_hour": ref.AVERAGE_SPEED_BY_HOUR,
    "daily_dashboard_summary": ref.DAILY_DASHBOARD_SUMMARY,
    "route_daily_summary": ref.ROUTE_DAILY_SUMMARY,
    "approx_distinct_routes_per_day": ref.APPROX_DISTINCT_ROUTES_PER_DAY,
    "conform_landing_trips": ref.RAW_TRIPS,
    "rebuild_clean_trips": ref.CLEAN_TRIPS,
    "enrich_trips_with_zones": ref.ENRICH_TRIPS_WITH_ZONES,
    "clean_reconciliation": ref.CLEAN_RECONCILIATION,
    "quarantine_rejected_trips": ref.QUARANTINE_REJECTED_TRIPS,
    "source_file_quality_report": ref.SOURCE_FILE_QUALITY_REPORT,
    "duplicate_trip_rows": ref.DUPLICATE_TRIP_ROWS,
    "redelivered_files": ref.REDELIVERED_FILES,
    "late_trip_rows": ref.LATE_TRIP_ROWS,
    "unmatched_zone_trips": ref.UNMATCHED_ZONE_TRIPS,
    "zone_dimension_audit": ref.ZONE_DIMENSION_AUDIT,
    "fare_component_mismatch": ref.FARE_COMPONENT_MISMATCH,
    "pickup_wait_by_zone": ref.PICKUP_WAIT_BY_ZONE,
    "shared_ride_potential": ref.SHARED_RIDE_POTENTIAL,
    "revenue_cube": ref.REVENUE_CUBE,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    expected = duck(tables).execute(CASES[name]).fetchall()
    actual = spark_rows(df)
    assert_same_rows(actual, [tuple(r) for r in expected])
