"""How the stores of daily views lay out their files. The trips are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from tripyard.schema import CANONICAL_SCHEMA
from tripyard.warehouse.demand_store import DemandStore

DAYS, FILES = 6, 5


def trips(spark, files):
    rows = []
    for name in files:
        for day in range(DAYS):
            values = dict.fromkeys(CANONICAL_SCHEMA.names)
            start = dt.datetime(2023, 1, 1 + day, 8)
            values.update(tpep_pickup_datetime=start, passenger_count=1.0, trip_distance=2.0, total_amount=9.0, payment_type=1, Source_data=name)
            rows.append(tuple(values.values()))
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def test_a_refresh_writes_one_file_per_date(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path / "store"))
    names = [f"file-{i}.parquet" for i in range(FILES)]
    for loaded in (names[:3], names[3:], names[:1]):
        assert store.refresh(trips(spark, loaded)) == DAYS
        for day in range(DAYS):
            parts = os.listdir(f"{store.root}/trip_date=2023-01-0{day + 1}")
            assert len([p for p in parts if p.endswith(".parquet")]) == 1
    assert [r.total_trips for r in store.daily_demand().collect()] == [FILES] * DAYS
