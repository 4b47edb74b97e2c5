"""Re-delivered files on hand-made rows: three identical copies, a near copy, NULL and NaN values."""

from __future__ import annotations

import datetime as dt
import math

from tripyard.plans.audits import duplicate_trip_rows, redelivered_files
from tripyard.schema import CANONICAL_SCHEMA


def _row(i, name, passengers=1.0):
    t = dt.datetime(2022, 3, 1, 8, 0) + dt.timedelta(minutes=i)
    return (1, t, t + dt.timedelta(minutes=9), passengers, 1.0 + i, None, "N", 100 + i, 200, 1,
            9.0, 0.0, 0.5, 1.0, 0.0, 0.3, 12.3, 2.5, None, name)


def test_copies_pair_up_and_near_copies_do_not(spark):
    base = [_row(i, "x") for i in range(4)] + [_row(1, "x")]  # one row repeated inside the file
    rows = []
    for name in ["a.parquet", "b.parquet", "c (1).parquet"]:
        rows += [r[:-1] + (name,) for r in base]
    near = [r[:-1] + ("d.parquet",) for r in base[:-1]] + [_row(9, "d.parquet")]
    nan_rows = [_row(0, "e.parquet", math.nan), _row(1, "e.parquet", None)]
    nan_copy = [_row(1, "f.parquet", None), _row(0, "f.parquet", math.nan)]
    df = spark.createDataFrame(rows + near + nan_rows + nan_copy, CANONICAL_SCHEMA)
    got = sorted(tuple(r) for r in redelivered_files(df).collect())
    assert got == [
        ("a.parquet", "b.parquet", 5),
        ("a.parquet", "c (1).parquet", 5),
        ("b.parquet", "c (1).parquet", 5),
        ("e.parquet", "f.parquet", 2),
    ]
    dups = {r.Source_data: r.copies for r in duplicate_trip_rows(df).collect()}
    assert dups == {"a.parquet": 2, "b.parquet": 2, "c (1).parquet": 2}


def test_shared_fingerprint_without_equal_rows_is_not_a_pair(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tripyard.plans import audits

    rows = [_row(0, "p.parquet"), _row(1, "q.parquet"), _row(0, "r.parquet"), _row(1, "s.parquet")]
    df = spark.createDataFrame(rows, CANONICAL_SCHEMA)

    def colliding(raw):
        # Every file gets the same fingerprint, as a hash collision would give.
        return (
            raw.groupBy("Source_data")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("Source_data", "rows", *[F.lit(7).cast("bigint").alias(f"h{k}") for k in range(4)])
        )

    monkeypatch.setattr(audits, "file_fingerprints", colliding)
    got = sorted(tuple(r) for r in audits.redelivered_files(df).collect())
    assert got == [("p.parquet", "r.parquet", 1), ("q.parquet", "s.parquet", 1)]
