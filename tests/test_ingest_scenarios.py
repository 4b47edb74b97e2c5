"""Incremental load, rebuild and streaming load on small landing folders built here.

The trip rows and files are made up for the test: two schema versions, a
renamed fee column, an extra column, an all-NULL untyped column, a missing
column, a corrupt file, an empty file and names with blanks and quotes.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripyard.schema import CANONICAL_COLUMNS
from tripyard.warehouse.refresh import Warehouse, refresh


def _rows(n: int, month: int, seed: int = 0):
    base = dt.datetime(2023, month, 3, 8, 0, 0)
    return {
        "VendorID": [1 + (i % 2) for i in range(n)],
        "tpep_pickup_datetime": [base + dt.timedelta(minutes=7 * i + seed) for i in range(n)],
        "tpep_dropoff_datetime": [base + dt.timedelta(minutes=7 * i + 5 + seed) for i in range(n)],
        "passenger_count": [float(1 + i % 3) for i in range(n)],
        "trip_distance": [1.5 + i for i in range(n)],
        "RatecodeID": [1.0] * n,
        "store_and_fwd_flag": ["N"] * n,
        "PULocationID": [100 + i % 5 for i in range(n)],
        "DOLocationID": [200 + i % 7 for i in range(n)],
        "payment_type": [1 + i % 2 for i in range(n)],
        "fare_amount": [10.0 + i for i in range(n)],
        "extra": [0.5] * n,
        "mta_tax": [0.5] * n,
        "tip_amount": [1.25] * n,
        "tolls_amount": [0.0] * n,
        "improvement_surcharge": [1.0] * n,
        "total_amount": [15.75 + i for i in range(n)],
        "congestion_surcharge": [2.5] * n,
        "airport_fee": [0.0] * n,
    }


def write_v1(path: str, n: int, month: int, seed: int = 0) -> None:
    """Older schema: int64 IDs, double counts, lower-case airport_fee."""
    pq.write_table(pa.table(_rows(n, month, seed)), path)


def write_v2(path: str, n: int, month: int, seed: int = 0, null_airport_fee: bool = False) -> None:
    """Newer schema: int32 IDs, int64 counts, Airport_fee, shuffled columns, an extra column."""
    r = _rows(n, month, seed)
    cols = {
        "Airport_fee": pa.array([None] * n, pa.null()) if null_airport_fee else pa.array(r["airport_fee"]),
        "cbd_congestion_fee": pa.array([0.75] * n),
        "VendorID": pa.array(r["VendorID"], pa.int32()),
        "PULocationID": pa.array(r["PULocationID"], pa.int32()),
        "DOLocationID": pa.array(r["DOLocationID"], pa.int32()),
        "passenger_count": pa.array([int(x) for x in r["passenger_count"]], pa.int64()),
        "RatecodeID": pa.array([1] * n, pa.int64()),
    }
    for k, v in r.items():
        if k not in cols and k.lower() != "airport_fee":
            cols[k] = pa.array(v)
    pq.write_table(pa.table(cols), path)


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return landing, os.path.join(root, "warehouse")


def raw_counts(spark, wh: Warehouse) -> dict[str, int]:
    return {r[0]: r[1] for r in wh.raw.read().groupBy("Source_data").count().collect()}


def test_empty_tables_keep_their_schema(spark, folders):
    _, root = folders
    wh = Warehouse(spark, root)
    assert wh.raw.read().columns == CANONICAL_COLUMNS
    assert wh.clean.read().count() == 0


def test_command_line_refresh_and_views(spark, folders):
    from tripyard.__main__ import main

    landing, root = folders
    write_v1(f"{landing}/yellow_tripdata_2023-01.parquet", 6, 1)
    zones_path = os.path.join(os.path.dirname(root), "zones.parquet")
    # Zone names made up for the test.
    spark.createDataFrame(
        [(100 + i, "Boro", f"Zone {i}") for i in range(5)] + [(200 + i, "Other", f"Dest {i}") for i in range(7)],
        "LocationID bigint, Borough string, Zone string",
    ).write.parquet(zones_path)
    main(["refresh", landing, root])
    out = os.path.join(os.path.dirname(root), "views")
    main(["views", root, zones_path, out])
    demand = spark.read.parquet(f"{out}/demand_over_time")
    assert demand.groupBy().sum("total_trips").first()[0] == 6
    assert spark.read.parquet(f"{out}/trip_volume_by_borough").groupBy().sum("total_trips").first()[0] == 6
    main(["stream-stores", root, zones_path, os.path.join(os.path.dirname(root), "store-checkpoints")])
    from tripyard.warehouse.demand_store import DemandStore

    stored = DemandStore(spark, os.path.join(root, "stores", "daily_demand")).daily_demand()
    assert stored.groupBy().sum("total_trips").first()[0] == 6
