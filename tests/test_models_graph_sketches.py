"""Jobs without an exact SQL statement, checked against brute force or their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import data_dir, duck
from tripyard import jobs
from tripyard.plans.reference_sql import TRIPS

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def con():
    return duck(data_dir(FOLDER))


def test_fare_model_beats_training_median(spark, con):
    out = jobs.fare_estimate_model(spark, data_dir(FOLDER)).collect()
    assert [(r.year, r.month) for r in sorted(out)] == [(2024, m) for m in range(7, 12)]
    scored = sum(r.scored_trips for r in out)
    mae = sum(r.mean_abs_error * r.scored_trips for r in out) / scored
    median, base_mae, n = con.execute(
        TRIPS
        + """
        , s AS (SELECT * FROM t WHERE RatecodeID = 1)
        , m AS (SELECT quantile_disc(fare_amount, 0.5) AS med FROM s WHERE tpep_pickup_datetime < TIMESTAMP '2024-07-01')
        SELECT any_value(med), avg(abs(fare_amount - med)), count(*) FROM s, m
        WHERE tpep_pickup_datetime >= TIMESTAMP '2024-07-01' AND tpep_pickup_datetime < TIMESTAMP '2024-12-01'
        """
    ).fetchone()
    assert scored == n
    assert mae < base_mae


def test_tip_model_beats_training_rate(spark, con):
    out = jobs.tip_likelihood_model(spark, data_dir(FOLDER)).collect()
    scored = sum(r.scored_trips for r in out)
    loss = sum(r.log_loss * r.scored_trips for r in out) / scored
    rate, n, tipped = con.execute(
        TRIPS
        + """
        , c AS (SELECT *, CAST(tip_amount > 0 AS INT) AS y FROM t WHERE payment_type = 1)
        , r AS (SELECT avg(y) AS p FROM c WHERE tpep_pickup_datetime < TIMESTAMP '2024-07-01')
        SELECT any_value(p), count(*), sum(y) FROM c, r
        WHERE tpep_pickup_datetime >= TIMESTAMP '2024-07-01' AND tpep_pickup_datetime < TIMESTAMP '2024-12-01'
        """
    ).fetchone()
    assert scored == n and sum(r.tipped_trips for r in out) == tipped
    base = -(tipped * math.log(rate) + (n - tipped) * math.log(1 - rate)) / n
    assert loss < base
    for r in out:
        assert 0.0 < r.mean_predicted < 1.0


def test_zone_flow_rank_matches_power_iteration(spark, con):
    edges = con.execute(
        TRIPS
        + """
        SELECT PULocationID, DOLocationID, count(*) FROM t
        WHERE PULocationID IN (SELECT LocationID FROM taxi_zones) AND DOLocationID IN (SELECT LocationID FROM taxi_zones)
        GROUP BY ALL
        """
    ).fetchall()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out_w = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out_w == 0].sum()
        flow = np.zeros(n)
        nz = out_w > 0
        flow += (r[nz] / out_w[nz]) @ w[nz]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.LocationID: row.flow_rank for row in jobs.zone_flow_rank(spark, data_dir(FOLDER)).collect()}
    assert sorted(got) == nodes
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-8, abs_tol=1e-12)


def _rank_ok(values: list[float], q: float, v: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    at_most = sum(1 for x in values if x <= v)
    less = sum(1 for x in values if x < v)
    # v is acceptable if some rank it occupies is within 0.01 n of the target.
    return less + 1 - 0.01 * n <= target <= at_most + 0.01 * n


def test_duration_quantiles_rank_error(spark, con):
    rows = con.execute(
        TRIPS
        + """
        SELECT yr, mo, list((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0)
        FROM t WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
        """
    ).fetchall()
    truth = {(y, m): vals for y, m, vals in rows}
    out = jobs.trip_duration_quantiles(spark, data_dir(FOLDER)).collect()
    for r in out:
        vals = truth.get((r.year, r.month), [])
        assert r.trips == len(vals)
        if not vals:
            continue
        for q, v in [(0.5, r.p50_min), (0.9, r.p90_min), (0.99, r.p99_min)]:
            assert _rank_ok(vals, q, v), (r.year, r.month, q, v)


def test_fare_quantiles_rank_error(spark, con):
    rows = con.execute(
        TRIPS
        + """
        SELECT pz.pickup_borough, yr, list(total_amount) FROM t JOIN pz ON t.PULocationID = pz.pid GROUP BY ALL
        """
    ).fetchall()
    truth = {(b, y): vals for b, y, vals in rows}
    out = jobs.fare_quantiles_by_borough(spark, data_dir(FOLDER)).collect()
    assert len(out) == len(truth)
    for r in out:
        vals = truth[(r.pickup_borough, r.year)]
        assert r.trips == len(vals)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert _rank_ok(vals, q, v)


def test_zone_clusters_cover_every_pickup_zone(spark, con):
    out = jobs.zone_demand_clusters(spark, data_dir(FOLDER)).collect()
    zones = con.execute(
        TRIPS + " SELECT count(DISTINCT PULocationID) FROM t JOIN pz ON t.PULocationID = pz.pid WHERE tpep_pickup_datetime IS NOT NULL"
    ).fetchone()[0]
    assert len(out) == zones and len({r.LocationID for r in out}) == zones
    assert all(0 <= r.peak_hour_of_week < 168 and 0 <= r.cluster < 6 for r in out)
    sizes = {}
    for r in out:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(sizes[r.cluster] == r.cluster_zones for r in out)


def test_forecast_covers_next_month(spark):
    out = jobs.daily_demand_forecast(spark, data_dir(FOLDER)).collect()
    dates = sorted({r.forecast_date for r in out})
    assert dates[0].day == 1 and len(dates) in (28, 29, 30, 31)
    assert all(r.forecast_trips >= 0 and r.low_trips <= r.high_trips and r.basis_days == 8 for r in out)
    boroughs = {r.pickup_borough for r in out}
    assert len(out) == len(boroughs) * len(dates)


def test_forecast_holds_up_on_the_held_out_month(spark):
    out = jobs.forecast_backtest(spark, data_dir("sf0.1")).collect()
    assert out and all(r.days >= 28 for r in out)
    mae = sum(r.mae * r.days for r in out)
    baseline = sum(r.baseline_mae * r.days for r in out)
    actual = sum(r.actual_mean * r.days for r in out)
    # Within 2% of the flat mean of the same weeks (the data has no weekly cycle, so
    # shrinkage should keep the forecast at that mean), and well under the daily volume.
    assert mae <= baseline * 1.02
    assert mae < 0.25 * actual
