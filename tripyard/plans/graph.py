"""Graphs of zones: flow rank and shortest travel times.

Zone flow rank is the stationary distribution of a damped random walk over trip flows.

Its nodes are the zone IDs of the dimension that occur in clean trips whose both
ends are known zones; an edge u -> v is weighted by the number of such trips
(self-loops included). The rank solves

    r(v) = (1 - d) / N + d * (sum_u r(u) w(u,v) / W(u) + sum_{u dangling} r(u) / N)

with r summing to 1. Because r sums to 1, the teleport and dangling terms together
are whatever part of 1 the edges do not carry, shared evenly by all nodes.

The trips are read once, into the edge table. The ranks are then iterated as joins of
the edges with the ranks, saved by a checkpoint in each iteration, so no task or group
holds the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.operators.zones import Zones, known_zone

DAMPING = 0.85
TOLERANCE = 1e-13
MAX_ITERATIONS = 500


def flow_edges(trips: DataFrame, zones: Zones) -> DataFrame:
    """(src, dst, w): trip counts between known zones, self-loops included."""
    pu = known_zone("PULocationID", zones)
    do = known_zone("DOLocationID", zones)
    known = trips.join(pu, "PULocationID", "left_semi").join(do, "DOLocationID", "left_semi")
    return known.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def zone_flow_rank(trips: DataFrame, zones: Zones, damping: float = DAMPING) -> DataFrame:
    """One row per node: LocationID, flow_rank. Raises an error if the ranks do not settle."""
    edges = flow_edges(trips, zones).checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().checkpoint()
    n = nodes.count()
    leaving = edges.groupBy("src").agg(F.sum("w").alias("leaving"))
    shares = edges.join(leaving, "src").select(
        F.col("src").alias("id"), "dst", (F.lit(damping) * F.col("w") / F.col("leaving")).alias("share")
    )
    shares = shares.checkpoint()
    ranks = nodes.select("id", F.lit(1.0 / max(n, 1)).alias("rank"), F.lit(0.0).alias("flow"))
    for _ in range(MAX_ITERATIONS if n else 0):
        arriving = ranks.join(shares, "id").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("arriving"))
        moved = ranks.join(arriving, "id", "left").select("id", "flow", F.coalesce("arriving", F.lit(0.0)).alias("arriving")).checkpoint()
        carried, change = moved.agg(F.sum("arriving"), F.sum(F.abs(F.col("arriving") - F.col("flow")))).first()
        ranks = moved.select("id", (F.col("arriving") + F.lit((1.0 - carried) / n)).alias("rank"), F.col("arriving").alias("flow"))
        if change < TOLERANCE:
            break
    else:
        if n:
            raise RuntimeError(f"zone flow ranks did not settle within {MAX_ITERATIONS} iterations")
    return ranks.select(F.col("id").cast("bigint").alias("LocationID"), F.col("rank").alias("flow_rank"))


def direct_times(trips: DataFrame, zones: Zones) -> DataFrame:
    """(src, dst, minutes, trips): mean time between each ordered pair of different known zones with trips."""
    moving = trips.where((F.col(cal.DROPOFF) > F.col(cal.PICKUP)) & (F.col("PULocationID") != F.col("DOLocationID")))
    known = moving.join(known_zone("PULocationID", zones), "PULocationID", "left_semi").join(known_zone("DOLocationID", zones), "DOLocationID", "left_semi")
    seconds = F.sum(cal.duration_seconds().cast("decimal(26,6)")).cast("double")
    return known.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        (seconds / 60 / F.count(F.lit(1))).alias("minutes"), F.count(F.lit(1)).alias("trips")
    )


def zone_travel_times(trips: DataFrame, zones: Zones) -> DataFrame:
    """The shortest travel time between all zones that some chain of direct trips connects.

    Returns PULocationID, DOLocationID, travel_min and direct_trips, the trips between the two themselves. The trips are read once, into one row
    per pair of zones. Then the best times grow by one leg at a time: pairs that just got faster are
    joined with the direct times from where they end, until nothing gets faster.
    """
    direct = direct_times(trips, zones).checkpoint()
    legs = direct.select(F.col("src").alias("via"), F.col("dst").alias("to"), F.col("minutes").alias("more"))
    best = direct.select("src", "dst", "minutes")
    faster = best
    while not faster.isEmpty():
        longer = (
            faster.join(legs, faster["dst"] == legs["via"])
            .where("src <> to")
            .groupBy("src", F.col("to").alias("dst"))
            .agg(F.min(F.col("minutes") + F.col("more")).alias("tried"))
        )
        merged = best.join(longer, ["src", "dst"], "full").select(
            "src", "dst", F.least("minutes", "tried").alias("minutes"), (F.col("minutes").isNull() | (F.col("tried") < F.col("minutes"))).alias("faster")
        ).checkpoint()
        best, faster = merged.select("src", "dst", "minutes"), merged.where("faster").select("src", "dst", "minutes")
    return best.join(direct.select("src", "dst", "trips"), ["src", "dst"], "left").select(
        F.col("src").alias("PULocationID"), F.col("dst").alias("DOLocationID"), F.col("minutes").alias("travel_min"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("direct_trips")
    )
