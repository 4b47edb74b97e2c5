"""The published SQL views return what the DataFrame functions return."""

from __future__ import annotations

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tripyard import jobs
from tripyard.plans.views import VIEWS
from tripyard.sources import landed


def test_every_view_is_queryable_with_sql(spark):
    tables = data_dir("sf0.001")
    listed = jobs.publish_analytics_views(spark, tables).collect()
    assert [r.view_name for r in listed] == list(VIEWS)
    trips = landed.clean_trips(spark, tables)
    zones = landed.zones(spark, tables)
    for name, (fn, needs_zones) in VIEWS.items():
        direct = fn(trips, zones) if needs_zones else fn(trips)
        via_sql = spark.sql(f"SELECT * FROM {name}")
        assert via_sql.columns == direct.columns
        assert_same_rows(spark_rows(via_sql), spark_rows(direct))
    assert spark.sql("SELECT count(*) FROM trips_clean").first()[0] == trips.count()
