"""Code-to-label mappings used by the views.

The label tables are parameters with the documented defaults, so a deployment
with other codes can pass its own mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their labels; any other code has no label (NULL).
PAYMENT_METHODS: dict[int, str] = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}

# Rate codes and their labels; any other code, NULL included, is 'Unknown'.
RATE_CODES: dict[int, str] = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
RATE_CODE_OTHER = "Unknown"

# Airport zone names, in the order a trip touching two airports is attributed.
AIRPORTS: tuple[str, ...] = ("JFK Airport", "LaGuardia Airport", "Newark Airport")
AIRPORT_OTHER = "Other"

SINGLE_PASSENGER = "Single Passenger"
MULTIPLE_PASSENGERS = "Multiple Passengers"


def _mapped(code: Column, mapping: dict[int, str]) -> Column:
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def payment_method(code: Column | str = "payment_type", mapping: dict[int, str] = PAYMENT_METHODS) -> Column:
    """Label of a payment code; unmapped codes give NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return _mapped(c, mapping)


def rate_code_label(
    code: Column | str = "RatecodeID",
    mapping: dict[int, str] = RATE_CODES,
    other: str = RATE_CODE_OTHER,
) -> Column:
    """Label of a rate code; anything unmapped, NULL included, is ``other``."""
    c = F.col(code) if isinstance(code, str) else code
    return _mapped(c, mapping).otherwise(F.lit(other))


def passenger_category(n: Column | str = "passenger_count") -> Column:
    """'Single Passenger' for exactly one passenger, otherwise 'Multiple Passengers'."""
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c == F.lit(1), F.lit(SINGLE_PASSENGER)).otherwise(F.lit(MULTIPLE_PASSENGERS))


def is_airport(zone: Column | str, airports: tuple[str, ...] = AIRPORTS) -> Column:
    c = F.col(zone) if isinstance(zone, str) else zone
    return c.isin(*airports)


def airport_label(
    pickup_zone: Column | str = "pickup_zone",
    dropoff_zone: Column | str = "dropoff_zone",
    airports: tuple[str, ...] = AIRPORTS,
    other: str = AIRPORT_OTHER,
) -> Column:
    """The first airport, in ``airports`` order, found at either end of the trip."""
    pu = F.col(pickup_zone) if isinstance(pickup_zone, str) else pickup_zone
    do = F.col(dropoff_zone) if isinstance(dropoff_zone, str) else dropoff_zone
    expr = None
    for name in airports:
        cond = (pu == F.lit(name)) | (do == F.lit(name))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))
