"""Named jobs over a folder of landed tables, one callable per job.

Each job takes ``(spark, tables_dir)``: it reads the landed trip tables, the
zone dimension and the landing listing from ``tables_dir`` (see
``sources.landed``), derives clean trips with Spark and returns the job's
result as a DataFrame. Jobs that write tables (load, rebuild, quarantine,
enrichment, stores, streams) write beneath the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import audits, availability, clusters, communities, demand, dropped_columns, forecast, graph, levels, models, operations, revenue, route_sets, views
from tripyard.operators.ordering import order_by_source
from tripyard.schema import CANONICAL_COLUMNS
from tripyard.sources import filesystem as fsys
from tripyard.sources import landed, listing
from tripyard.warehouse.clean import ZONE_COLUMNS, rebuild_clean, write_enriched, write_quarantine
from tripyard.warehouse.clustered import file_ranges, write_clustered
from tripyard.warehouse.refresh import Warehouse


#: The dates that the landed monthly files cover.
FIRST_DATE, LAST_DATE = dt.date(2021, 1, 1), dt.date(2024, 11, 30)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.clean_trips(spark, tables_dir)


# Demand views.


def demand_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per pickup date, with year, month, Sunday-based week and weekday."""
    return demand.demand_over_time(_clean(spark, tables_dir))


def peak_hours_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per pickup hour and pickup zone, busiest first."""
    return demand.peak_hours_by_zone(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def popular_pickup_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clean trips per named pickup and dropoff zone pair."""
    return demand.popular_pickup_dropoff(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def avg_trip_distance_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean distance per day, season, pickup hour and borough pair."""
    return demand.avg_trip_distance_analysis(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def passenger_trends_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips with one passenger against several, with season."""
    return demand.passenger_trends_by_season(_clean(spark, tables_dir))


def trip_volume_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips per borough and zone pair."""
    return demand.trip_volume_by_borough(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def hourly_demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per weekday and hour over all history, and the mean per active day."""
    return demand.hourly_demand_by_weekday(_clean(spark, tables_dir))


def top_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's ten busiest zone-to-zone routes, ties at the edge kept."""
    return demand.top_routes_by_month(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def holiday_demand_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each public holiday's trips against ordinary days of its month and weekday."""
    return demand.holiday_demand_effect(_clean(spark, tables_dir))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at one instant of each date."""
    return demand.peak_trips_under_way(_clean(spark, tables_dir))


def monthly_demand_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips against the same month a year earlier."""
    return demand.monthly_demand_growth(_clean(spark, tables_dir))


def zone_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup zone's busiest hour of day."""
    return demand.zone_peak_hour(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def average_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles per hour by pickup hour, as total distance over total time."""
    return demand.average_speed_by_hour(_clean(spark, tables_dir))


# Revenue views.


def total_fare_revenue_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exact sums of amount paid, fare, tips, tolls and congestion charge."""
    return revenue.total_fare_revenue_over_time(_clean(spark, tables_dir))


def avg_fare_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean fare, amount paid and distance per day, hour and borough pair."""
    return revenue.avg_fare_analysis(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def payment_type_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each payment code, labelled after grouping."""
    return revenue.payment_type_trends(_clean(spark, tables_dir))


def tipping_behavior_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip frequency and size among card trips per day, hour and borough pair."""
    return revenue.tipping_behavior_analysis(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def additional_charges_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily MTA tax, congestion and airport fee revenue and their combined mean."""
    return revenue.additional_charges_revenue(_clean(spark, tables_dir))


def monthly_borough_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, revenue, fare, distance and card share per pickup borough."""
    return revenue.monthly_borough_kpis(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


# Operations views.


def airport_trips_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips touching each airport, with mean amount paid and distance."""
    return operations.airport_trips_analysis(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def rate_code_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and mean amount paid per rate code and pickup borough."""
    return operations.rate_code_analysis(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def trip_duration_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean whole-minute duration per pickup year, month, day and hour."""
    return operations.trip_duration_analysis(_clean(spark, tables_dir))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile duration per pickup month."""
    return operations.trip_duration_quantiles(_clean(spark, tables_dir))


def fare_quantiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the amount paid per pickup borough and year."""
    return operations.fare_quantiles_by_borough(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def approx_distinct_routes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup-dropoff ID pairs served each day."""
    return operations.approx_distinct_routes_per_day(_clean(spark, tables_dir))


def daily_dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day: trips, revenue, surcharges and mean duration."""
    return operations.daily_dashboard_summary(_clean(spark, tables_dir))


def route_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day and zone pair: volume, fares, distance, card tipping."""
    return operations.route_daily_summary(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


# Audits.


def conform_landing_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed trip row in the canonical 20 columns."""
    return landed.raw_trips(spark, tables_dir)


def clean_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: raw rows, rows kept and rows rejected by the quality filter."""
    return audits.clean_reconciliation(landed.raw_trips(spark, tables_dir))


def source_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: NULL passengers, negative durations, late rows, unknown zones, repeats."""
    return audits.source_file_quality_report(landed.raw_trips(spark, tables_dir), landed.zones(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return audits.duplicate_trip_rows(landed.raw_trips(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of source files with identical contents under different names."""
    return audits.redelivered_files(landed.raw_trips(spark, tables_dir))


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and month."""
    return audits.late_trip_rows(landed.raw_trips(spark, tables_dir))


def unmatched_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month, clean trips the zone joins would drop."""
    return audits.unmatched_zone_trips(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def zone_dimension_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows whose names would merge, vanish or split groups."""
    return audits.zone_dimension_audit(landed.zone_table(spark, tables_dir))


def fare_component_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, rows whose amount paid differs from the sum of charges."""
    return audits.fare_component_mismatch(landed.raw_trips(spark, tables_dir))


# Landing listing reports.


def landing_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank base names under the landing prefix."""
    return listing.landing_file_names(landed.landing_listing(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed monthly file names not in the load ledger."""
    return listing.pending_files(landed.landing_listing(spark, tables_dir), landed.load_ledger(spark, tables_dir))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monthly file names for 2021-2024 with no landed object."""
    return listing.missing_months(spark, landed.landing_listing(spark, tables_dir))


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the end of each monthly file's month and its arrival."""
    return listing.file_arrival_lag(landed.landing_listing(spark, tables_dir))


def files_changed_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded files whose landed object changed after loading."""
    return listing.files_changed_after_load(
        landed.landing_listing(spark, tables_dir), landed.load_ledger(spark, tables_dir)
    )


# Availability, demand levels, routes and travel times.


def pickup_wait_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median wait in each zone from the last dropoff to the next pickup, per month."""
    return availability.pickup_wait_by_zone(_clean(spark, tables_dir))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with one passenger per date, and how many pairs of them could have shared a taxi."""
    return availability.shared_ride_potential(_clean(spark, tables_dir))


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of level daily demand per pickup borough."""
    return levels.demand_change_points(_clean(spark, tables_dir), landed.zones(spark, tables_dir), FIRST_DATE, LAST_DATE)


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest travel time between any two zones that trips connect."""
    return graph.zone_travel_times(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by pickup borough, payment type and month, with all subtotals."""
    return revenue.revenue_cube(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


# Jobs that write tables beneath the shared work folder.


def _job_root(spark: SparkSession, name: str) -> str:
    return f"{fsys.work_root(spark)}/{name}-{uuid.uuid4().hex[:10]}"


def rebuild_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the clean table with the landed rows passing the quality filter."""
    wh = Warehouse(spark, _job_root(spark, "rebuild-clean"))
    return order_by_source(rebuild_clean(landed.raw_trips(spark, tables_dir), wh.clean))


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected rows, each with its first failed check, beside the clean table."""
    wh = Warehouse(spark, _job_root(spark, "quarantine"))
    raw = landed.raw_trips(spark, tables_dir)
    rebuild_clean(raw, wh.clean)
    return write_quarantine(raw, wh.quarantine).select(*CANONICAL_COLUMNS, "reject_reason")


def enrich_trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean trips with both ends' borough and zone names."""
    wh = Warehouse(spark, _job_root(spark, "enrich"))
    out = write_enriched(_clean(spark, tables_dir), landed.zones(spark, tables_dir), wh.enriched)
    return out.select(*CANONICAL_COLUMNS, *ZONE_COLUMNS)


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each month's routes as a sketch; about how many are new or gone against every earlier month."""
    stored = f"{_job_root(spark, 'monthly-routes')}/months"
    route_sets.monthly_routes(_clean(spark, tables_dir)).write.parquet(stored)
    return route_sets.route_changes(spark.read.parquet(stored))


def dropped_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all landed trips with the columns that the canonical schema drops; report those columns per file."""
    stored = f"{_job_root(spark, 'dropped-columns')}/trips"
    versions = [landed.table(spark, tables_dir, name) for name in landed.TRIP_TABLES]
    dropped_columns.with_dropped_values(versions, landed.LANDED_SOURCE_COLUMN).write.parquet(stored)
    return dropped_columns.dropped_trip_columns(spark.read.parquet(stored))


def clustered_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table clustered by pickup date and zone; the ranges of each of its files."""
    return file_ranges(write_clustered(_clean(spark, tables_dir), f"{_job_root(spark, 'clustered-clean')}/trips"))


def publish_analytics_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the fourteen views over clean trips and zones; list them with their columns."""
    return views.publish(spark, _clean(spark, tables_dir), landed.zones(spark, tables_dir))


# Models, graph, clusters and forecast.


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare model for standard-rate trips; error per scored month."""
    return models.fare_estimate_model(_clean(spark, tables_dir))


def tip_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip model for card trips; calibration and log loss per scored month."""
    return models.tip_likelihood_model(_clean(spark, tables_dir))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary random-walk rank of zones over the trip flow graph."""
    return graph.zone_flow_rank(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def zone_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones grouped so that most trips stay within a group."""
    return communities.zone_communities(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones clustered by weekly demand shape."""
    return clusters.zone_demand_clusters(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's daily trips per pickup borough."""
    return forecast.daily_demand_forecast(_clean(spark, tables_dir), landed.zones(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast's error on the last complete month, against a flat mean."""
    return forecast.forecast_backtest(_clean(spark, tables_dir), landed.zones(spark, tables_dir))
