"""Canonical trip schema and the projection that conforms any landed file to it.

Landed monthly files drift over time: integer columns change width, two counts
arrive as integers or doubles, the airport fee changes letter case and newer
files carry columns the canonical schema has no place for. Every trip row that
enters the raw table is conformed to the same 20 columns, in the same order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_COLUMN = "Source_data"

# The 19 trip columns of a landed file and their canonical types, in table order.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
CANONICAL_COLUMNS: list[str] = TRIP_COLUMNS + [SOURCE_COLUMN]

CANONICAL_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in TRIP_FIELDS]
    + [T.StructField(SOURCE_COLUMN, T.StringType(), True)]
)

# Charge columns that add up to the amount paid.
CHARGE_COLUMNS: list[str] = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


class SchemaMismatch(ValueError):
    """A landed file lacks a required trip column or holds one of an unusable type."""


def _resolve(df: DataFrame, name: str) -> str:
    """The file's own spelling of a canonical column; names match regardless of case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise SchemaMismatch(f"missing required column {name!r}")
    if len(matches) > 1:
        raise SchemaMismatch(f"column {name!r} appears more than once: {matches}")
    return matches[0]


def check_conformable(schema: T.StructType) -> None:
    """Raise SchemaMismatch unless every trip column exists with a castable type."""
    by_lower = {}
    for field in schema.fields:
        by_lower.setdefault(field.name.lower(), []).append(field)
    for name, dtype in TRIP_FIELDS:
        fields = by_lower.get(name.lower(), [])
        if not fields:
            raise SchemaMismatch(f"missing required column {name!r}")
        if len(fields) > 1:
            raise SchemaMismatch(f"column {name!r} appears more than once")
        src = fields[0].dataType
        if isinstance(dtype, T.TimestampNTZType):
            ok = isinstance(src, (T.TimestampNTZType, T.TimestampType, T.NullType))
        elif isinstance(dtype, T.StringType):
            ok = isinstance(src, (T.StringType, T.NullType))
        else:
            ok = isinstance(src, (T.NumericType, T.NullType))
        if not ok:
            raise SchemaMismatch(f"column {name!r} has unusable type {src.simpleString()}")


def _canonical_column(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    src = _resolve(df, name)
    # An instant-typed timestamp becomes the session time zone's wall clock.
    return F.col(f"`{src}`").cast(dtype).alias(name)


def canonical_trip(df: DataFrame) -> list[Column]:
    """The 19 trip columns of a landed DataFrame under their canonical names and types."""
    return [_canonical_column(df, name, dtype) for name, dtype in TRIP_FIELDS]


def dropped_values(df: DataFrame, source: str) -> Column:
    """The values of all columns without a place in the canonical schema, by name; NULL where none has a value.

    As a VARIANT it holds columns of any name and type, so one table keeps what any file version adds.
    """
    placed = {name.lower() for name in [*CANONICAL_COLUMNS, source]}
    extra = [F.col(f"`{name}`").alias(name) for name in df.columns if name.lower() not in placed]
    if not extra:
        return F.lit(None).cast(T.VariantType())
    filled = reduce(lambda a, b: a | b, [value.isNotNull() for value in extra])
    return F.when(filled, F.to_variant_object(F.struct(*extra)))


def conform(df: DataFrame, source: Column | str | None = None) -> DataFrame:
    """Project a landed DataFrame onto the canonical 20 columns.

    Columns are found regardless of letter case, cast exactly to their canonical
    types, and extra columns are dropped. ``source`` gives ``Source_data``: a
    column (or column name) of ``df``; when omitted ``df`` must carry
    ``Source_data`` already. NULL and NaN pass through unchanged.
    """
    cols = canonical_trip(df)
    if source is None:
        src = F.col(_resolve(df, SOURCE_COLUMN))
    elif isinstance(source, str):
        src = F.col(_resolve(df, source))
    else:
        src = source
    return df.select(*cols, src.cast(T.StringType()).alias(SOURCE_COLUMN))
