"""Demand levels, table changes, travel times, route sets and waits against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.operators.zones import zone_dimension
from tripyard.plans import availability, graph, levels, route_sets
from tripyard.plans.changes import clean_table_changes
from tripyard.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from tripyard.sources import landed

NOON = dt.datetime(2022, 3, 1, 12)


def trips(spark, rows):
    """Canonical trips of (pickup, dropoff, PULocationID, DOLocationID); other columns are alike."""
    values = {"passenger_count": 1.0, "trip_distance": 1.0, "total_amount": 5.0, "payment_type": 1, "Source_data": "a.parquet"}
    names = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
    full = [values | dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in CANONICAL_COLUMNS) for row in full], CANONICAL_SCHEMA)


def zones_of(spark, *boroughs):
    return zone_dimension(spark.createDataFrame([(i + 1, b, f"zone {i + 1}") for i, b in enumerate(boroughs)], "LocationID long, Borough string, Zone string"))


def division_cost(series, starts, cut_cost):
    spread = lambda part: ((part - part.mean()) ** 2).sum()
    parts = [series[i:j] for i, j in zip(starts, [*starts[1:], len(series)])]
    return sum(map(spread, parts)) + cut_cost * spread(series) * (len(starts) - 1)


def test_periods_match_an_exhaustive_search():
    draw = random.Random(4)
    for trial in range(40):
        level = 0
        series = np.array([(level := level if draw.random() < 0.7 else draw.randint(0, 90)) + draw.randint(0, 9) for _ in range(draw.randint(1, 10))], dtype=float)
        divisions = [[0, *cuts] for n in range(len(series)) for cuts in combinations(range(1, len(series)), n)]
        least = min(division_cost(series, starts, 0.02) for starts in divisions)
        assert math.isclose(division_cost(series, levels.periods(series), 0.02), least, abs_tol=1e-6)
    assert levels.periods(np.full(20, 7.0)) == [0]


def test_change_points_cover_every_date_of_each_borough(spark):
    day = lambda i, zone: (NOON + dt.timedelta(days=i), NOON + dt.timedelta(days=i, minutes=9), zone, 1)
    rows = [day(i, 1) for i in range(20) for _ in range(3 if i < 12 else 30)] + [day(5, 2), day(40, 1), day(3, 99)]
    result = levels.demand_change_points(trips(spark, rows), zones_of(spark, "East", None), NOON.date(), NOON.date() + dt.timedelta(19)).collect()
    east = sorted((r.start_date, r.end_date, r.avg_trips_per_day) for r in result if r.pickup_borough == "East")
    assert east == [(dt.date(2022, 3, 1), dt.date(2022, 3, 12), 3.0), (dt.date(2022, 3, 13), dt.date(2022, 3, 20), 30.0)]
    unnamed = sorted((r.start_date, r.end_date) for r in result if r.pickup_borough is None)
    assert unnamed[0][0] == dt.date(2022, 3, 1) and unnamed[-1][1] == dt.date(2022, 3, 20)
    assert all(b[0] - a[1] == dt.timedelta(1) for a, b in zip(unnamed, unnamed[1:]))


def test_table_changes_lead_from_one_version_to_the_other(spark):
    before = landed.clean_trips(spark, data_dir("odd"))
    amended = F.when(F.col("store_and_fwd_flag") == "Y", F.lit(float("nan"))).otherwise(F.col("tip_amount"))
    one_file = before.select("Source_data").orderBy("Source_data").first()[0]
    after = before.where(F.col("Source_data") != one_file).withColumn("tip_amount", amended)
    after = after.unionByName(after.where("PULocationID = 142"))

    def counted(df):
        return Counter(tuple("nan" if v != v else v for v in row) for row in df.select(*CANONICAL_COLUMNS).collect())

    changes = clean_table_changes(before, after).collect()
    signed = {"added": Counter(), "removed": Counter()}
    for row in changes:
        assert row.copies > 0
        signed[row.change][tuple("nan" if v != v else v for v in row[:20])] += row.copies
    old, new = counted(before), counted(after)
    assert signed["added"] == new - old and signed["removed"] == old - new and signed["added"] and signed["removed"]
    assert clean_table_changes(after, after).isEmpty()


def test_travel_times_match_floyd_warshall(spark):
    draw, size = random.Random(8), 12
    rows = []
    for _ in range(40):
        a, b, minutes = draw.randint(1, size), draw.randint(1, size + 1), draw.randint(-3, 60)
        rows.append((NOON, NOON + dt.timedelta(minutes=minutes, microseconds=draw.randint(0, 999)), a, b))
    direct: dict[tuple[int, int], list[float]] = {}
    for start, end, a, b in rows:
        if end > start and a != b and b <= size:
            direct.setdefault((a, b), []).append((end - start).total_seconds() / 60)
    best = {pair: sum(times) / len(times) for pair, times in direct.items()}
    for k in range(1, size + 1):
        for i in range(1, size + 1):
            for j in range(1, size + 1):
                if i != j and (i, k) in best and (k, j) in best:
                    best[i, j] = min(best.get((i, j), math.inf), best[i, k] + best[k, j])
    got = {(r.PULocationID, r.DOLocationID): r for r in graph.zone_travel_times(trips(spark, rows), zones_of(spark, *"abcdefghijkl")).collect()}
    assert got.keys() == best.keys()
    assert all(math.isclose(got[pair].travel_min, best[pair], rel_tol=1e-12) and got[pair].direct_trips == len(direct.get(pair, ())) for pair in best)
    assert graph.zone_travel_times(trips(spark, []), zones_of(spark, "a")).count() == 0


def test_route_changes_are_close_to_exact_counts(spark):
    clean = landed.clean_trips(spark, data_dir("sf0.1"))
    months = route_sets.monthly_routes(clean)
    routes = clean.where("PULocationID is not null and DOLocationID is not null and tpep_pickup_datetime is not null").select(
        F.year("tpep_pickup_datetime"), F.month("tpep_pickup_datetime"), "PULocationID", "DOLocationID"
    )
    exact: dict[tuple[int, int], set] = {}
    for year, month, a, b in routes.distinct().collect():
        exact.setdefault((year, month), set()).add((a, b))
    rows = route_sets.route_changes(months).collect()
    assert len(rows) == len(exact) * (len(exact) - 1) // 2
    for r in rows:
        later, earlier = exact[r.year, r.month], exact[r.earlier_year, r.earlier_month]
        allowed = 0.05 * len(later | earlier)
        assert abs(r.new_routes - len(later - earlier)) <= allowed and abs(r.gone_routes - len(earlier - later)) <= allowed


def test_waits_match_a_plain_loop(spark):
    draw = random.Random(6)
    moment = lambda: NOON + dt.timedelta(minutes=draw.randint(0, 3000))
    rows = [(moment(), moment(), draw.choice([1, 2, None]), draw.choice([1, 2, None])) for _ in range(300)]
    moving = [r for r in rows if r[1] > r[0]]
    expected = Counter()
    for start, _, zone, _ in moving:
        if zone is not None:
            expected[zone, start, max((end for _, end, _, to in moving if to == zone and end <= start), default=None)] += 1
    got = {(r.LocationID, r["at"], r.freed): r.pickups for r in availability.pickup_waits(trips(spark, rows)).collect()}
    assert got == expected


@pytest.mark.parametrize("gaps, pairs", [([], 0), ([5], 1), ([6], 0), ([5, 5], 1), ([5, 6, 0], 2), ([0, 0, 0, 6, 5], 3)])
def test_shared_rides_pair_neighbours(spark, gaps, pairs):
    starts = [NOON]
    for gap in gaps:
        starts.append(starts[-1] + dt.timedelta(minutes=gap))
    # Different dropoffs keep trips that start together apart; a repeated row is the same trip.
    rows = [(start, start + dt.timedelta(minutes=20 + i), 1, 2) for i, start in enumerate(starts)]
    row = availability.shared_ride_potential(trips(spark, [*rows, rows[0]])).first()
    assert (row.solo_trips, row.shared_pairs) == (len(starts), pairs)


def test_waits_deal_out_all_trips_once(spark):
    rows = [(NOON, NOON + dt.timedelta(minutes=i), 1, 2) for i in range(1, 9)]
    plan = availability.pickup_waits(trips(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(LocationID#\d+L?, at#", plan)


def test_shared_rides_compare_whole_rows_by_narrow_keys(spark):
    same = trips(spark, [(NOON, NOON + dt.timedelta(minutes=20), 1, 2)])
    null, five = F.lit(None).cast("double"), F.lit(5.0)
    kinds = [(null, five), (five, null), (F.lit(0.0), five), (F.lit(-0.0), five), (F.lit(float("nan")), five), (F.lit(float("nan")), five)]
    rows = reduce(lambda a, b: a.unionByName(b), [same.withColumns({"extra": a, "mta_tax": b}) for a, b in kinds])
    shared = availability.shared_ride_potential(rows)
    assert "fare_amount" not in "".join(re.findall(r"HashAggregate\(keys=\[[^\]]*", shared._jdf.queryExecution().executedPlan().toString()))
    row = shared.first()
    # 0 and -0 are one value, and so is NaN; NULL in another column makes another trip.
    assert (row.solo_trips, row.shared_pairs) == (4, 2)
