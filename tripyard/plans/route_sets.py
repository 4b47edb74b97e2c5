"""Routes new or gone between months, from one small stored sketch per month.

A theta sketch keeps a bounded sample of the distinct routes of a month, from which differences of any two
months can be estimated without reading a trip again. Below ``2 ** LOG_ENTRIES`` routes it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal

#: 8,192 entries of 8 bytes: a standard error near 1 % of the routes of two months together.
LOG_ENTRIES = 13


def monthly_routes(trips: DataFrame) -> DataFrame:
    """(year, month, routes): a sketch of each month's distinct pickup-dropoff pairs."""
    route = F.concat_ws("-", "PULocationID", "DOLocationID")
    known = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & F.col(cal.PICKUP).isNotNull())
    return known.groupBy(cal.year().alias("year"), cal.month().alias("month")).agg(F.theta_sketch_agg(route, LOG_ENTRIES).alias("routes"))


def route_changes(months: DataFrame) -> DataFrame:
    """About how many routes each month gained and lost against every earlier month, from ``monthly_routes``."""
    earlier = months.select(F.col("year").alias("earlier_year"), F.col("month").alias("earlier_month"), F.col("routes").alias("earlier"))
    pairs = months.join(F.broadcast(earlier), F.struct("earlier_year", "earlier_month") < F.struct("year", "month"))
    lacking = lambda a, b: F.theta_sketch_estimate(F.theta_difference(a, b)).cast("double")
    return pairs.select(
        "year", "month", "earlier_year", "earlier_month", lacking("routes", "earlier").alias("new_routes"), lacking("earlier", "routes").alias("gone_routes")
    )
