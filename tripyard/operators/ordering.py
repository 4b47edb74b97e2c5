"""Result orderings that stay balanced on skewed keys.

Trip tables are partitioned by source file, so ``order_by_source`` reads one
file's partition after the other and moves no trip row.
The other orderings apply to aggregated rows (one per date, hour or group),
whose count is bounded by the calendar and the zones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.schema import SOURCE_COLUMN


def chronological(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending by the given calendar keys, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def busiest_first(df: DataFrame, measure: str = "total_trips") -> DataFrame:
    """Descending by a count; ties in no particular order."""
    return df.orderBy(F.col(measure).desc())


def order_by_source(trips: DataFrame) -> DataFrame:
    """Rows of a stored trip table ordered by source file, NULL first; rows of one file in no particular order."""
    # One name per landed file, taken from the table's partitions.
    names = [r[0] for r in trips.select(SOURCE_COLUMN).distinct().collect()]
    names.sort(key=lambda name: (name is not None, name))
    files = [trips.where(F.col(SOURCE_COLUMN).eqNullSafe(F.lit(name))) for name in names]
    return reduce(DataFrame.union, files) if files else trips
