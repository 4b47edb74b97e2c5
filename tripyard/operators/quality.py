"""The trip quality filter and its complement.

A trip is kept when passenger_count, trip_distance and total_amount are each
above 0 and payment_type is present and not 6 (voided). NULL fails every check
and so does NaN: ``NaN > 0`` is true under Spark's ordering, so each double
check carries an explicit NaN guard. Negative durations, negative fares and
out-of-range dates are deliberately not checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOIDED_PAYMENT = 6

# The checks in the order they are applied; the name is the column checked.
CHECK_ORDER: tuple[str, ...] = ("passenger_count", "trip_distance", "total_amount", "payment_type")


def positive(col: str) -> Column:
    """True when the double is above 0; NULL and NaN give false."""
    c = F.col(col)
    # Never NULL: the IS NOT NULL conjunct decides NULL inputs. Plain conjuncts
    # let the optimizer push the comparisons into the Parquet scan.
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0))


def payment_ok(col: str = "payment_type", voided: int = VOIDED_PAYMENT) -> Column:
    c = F.col(col)
    return c.isNotNull() & (c != F.lit(voided))


def check(name: str) -> Column:
    return payment_ok(name) if name == "payment_type" else positive(name)


def passes_quality() -> Column:
    """The whole filter as one predicate; never NULL."""
    cond = None
    for name in CHECK_ORDER:
        cond = check(name) if cond is None else cond & check(name)
    return cond


def quality_filter(trips: DataFrame) -> DataFrame:
    """Keep trips passing every check. Idempotent; the comparisons reach the scan."""
    return trips.where(passes_quality())


def reject_reason() -> Column:
    """Name of the first failing check's column; NULL for a row that passes."""
    expr = None
    for name in CHECK_ORDER:
        failed = ~check(name)
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Rows failing any check, with ``reject_reason``."""
    return trips.where(~passes_quality()).select("*", reject_reason().alias("reject_reason"))


CARD_PAYMENT = 1


def card_trips(trips: DataFrame, card: int = CARD_PAYMENT) -> DataFrame:
    """Card-paid trips only: cash tips are not recorded, so tip measures use these."""
    return trips.where(F.col("payment_type") == F.lit(card))
