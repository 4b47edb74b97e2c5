"""Aggregate measures that are exact on the stored decimal values.

Trip money and distances are stored as doubles that carry a few decimals. Summing
doubles makes the last digits depend on summation order, which differs with
partitioning. These measures take each value to whole millionths (a 64-bit
integer), sum the integers exactly with plain long arithmetic inside the
generated code, and only divide and round the per-group totals, as decimals,
half away from zero. A result therefore never changes with the number of
partitions or executors, and no per-row decimal arithmetic is needed.

``MONEY_SCALE`` is the number of decimals kept; a value with more decimals is
taken to the nearest unit of that scale.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Decimals that sums keep. Amounts hold two as a rule; finer ones still count in full.
MONEY_SCALE = 6
RATIO_SCALE = 12


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def units(x: Column | str, scale: int = MONEY_SCALE) -> Column:
    """The stored value in whole units of 10^-scale as BIGINT; NaN and infinities give NULL."""
    return F.rint(_c(x).cast("double") * F.lit(float(10**scale))).try_cast("bigint")


def _sum_units(u: Column) -> Column:
    return F.sum(u).cast(T.DecimalType(20, 0))


def units_sum(u: Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of a units column as double; NULL when every value is NULL."""
    return F.sum(u).cast("double") / F.lit(float(10**scale))


def units_mean(u: Column, digits: int = 2, scale: int = MONEY_SCALE) -> Column:
    """Mean of a units column rounded half away from zero; NULL if there is no value."""
    n = F.count(u).cast(T.DecimalType(20, 0)) * F.lit(10**scale).cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(_sum_units(u), n), digits).cast("double")


def units_rounded_sum(u: Column, digits: int = 2, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of a units column rounded half away from zero; NULL when all are NULL."""
    return F.round(_sum_units(u) / F.lit(10**scale).cast(T.DecimalType(20, 0)), digits).cast("double")


def exact_sum(x: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum skipping NULLs, NULL when every value is NULL, returned as double."""
    return units_sum(units(x, scale), scale)


def exact_mean(x: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Unrounded mean of the non-NULL values, from an exact sum."""
    u = units(x, scale)
    return F.try_divide(units_sum(u, scale), F.count(u).cast("double"))


def rounded_mean(x: Column | str, digits: int = 2, scale: int = MONEY_SCALE) -> Column:
    """Mean of the non-NULL values rounded half away from zero; NULL if none."""
    return units_mean(units(x, scale), digits, scale)


def rounded_sum(x: Column | str, digits: int = 2, scale: int = MONEY_SCALE) -> Column:
    """Exact sum rounded half away from zero; NULL when every value is NULL."""
    return units_rounded_sum(units(x, scale), digits, scale)


def percentage(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole for counts, rounded half away from zero; NULL for 0 whole."""
    return F.round(
        F.try_divide(F.lit(100) * part.cast(T.DecimalType(20, 0)), whole.cast(T.DecimalType(20, 0))),
        digits,
    ).cast("double")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL test counts as no match."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def exact_ratio(num: Column | str, den: Column | str, scale: int = MONEY_SCALE) -> Column:
    """num / den on the stored decimals, to RATIO_SCALE places; NULL when den is 0 or NULL."""
    n = units(num, scale).cast(T.DecimalType(20, 0))
    d = units(den, scale).cast(T.DecimalType(20, 0))
    return F.try_divide(n, d).cast(T.DecimalType(38, RATIO_SCALE))


def rounded_mean_ratio(num: Column | str, den: Column | str, digits: int = 4) -> Column:
    """Mean of per-row ratios (not a ratio of sums), rounded half away from zero."""
    r = exact_ratio(num, den)
    return F.round(F.try_divide(F.sum(r), F.count(r)), digits).cast("double")


def total_trips() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("total_trips")


def partition_total(c: Column | str, *keys: str) -> Column:
    """Sum of ``c`` over all rows sharing ``keys``; for use on already aggregated rows."""
    return F.sum(_c(c)).over(Window.partitionBy(*keys))


def percent_of_partition(c: Column | str, *keys: str, digits: int = 2) -> Column:
    """100 * c / its partition total, rounded half away from zero."""
    return percentage(_c(c), partition_total(c, *keys), digits)
