"""Landed columns that the canonical trip schema has no place for, kept beside their trips and reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.schema import SOURCE_COLUMN, canonical_trip, dropped_values

#: Types of values that add up, as ``schema_of_variant`` names them.
NUMERIC = "^(BIGINT|FLOAT|DOUBLE|DECIMAL)"


def with_dropped_values(landed: list[DataFrame], source: str) -> DataFrame:
    """The canonical trips of several file versions, with ``dropped_values`` holding all their other columns.

    ``source`` names the column with the file of each row.
    """
    parts = [df.select(*canonical_trip(df), F.col(source).alias(SOURCE_COLUMN), dropped_values(df, source).alias("dropped_values")) for df in landed]
    return reduce(DataFrame.unionByName, parts)


def dropped_trip_columns(trips: DataFrame) -> DataFrame:
    """Per source file and dropped column with a value there: the rows with a value and their sum.

    The columns follow from the stored values, so a new one needs no change here. ``value_sum`` is NULL for
    columns that hold no numbers.
    """
    kept = trips.where(F.col("dropped_values").isNotNull()).select(SOURCE_COLUMN, "dropped_values")
    each = kept.lateralJoin(trips.sparkSession.tvf.variant_explode(F.col("dropped_values").outer())).where(~F.is_variant_null("value"))
    number = F.when(F.schema_of_variant("value").rlike(NUMERIC), F.try_variant_get("value", "$", "double"))
    return each.groupBy(SOURCE_COLUMN, F.col("key").alias("column_name")).agg(
        F.count(F.lit(1)).alias("filled_rows"), F.sum(number).alias("value_sum")
    )
