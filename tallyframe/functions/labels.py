"""Code-to-label tables and banding, as literal-map expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names for month numbers 1 to 12.
MONTH_NAMES = {
    1: "January", 2: "February", 3: "March", 4: "April", 5: "May", 6: "June",
    7: "July", 8: "August", 9: "September", 10: "October", 11: "November",
    12: "December",
}
INVALID_MONTH = "Invalid month"

# Taxi payment type codes and the payment method each names.
PAYMENT_METHODS = {
    1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown",
    6: "Voided Trip",
}

# Traffic level of a departure count: 1-4 low, 5-9 medium, 10 and more high.
TRAFFIC_LEVELS = [(1, "Faible"), (5, "Moyen"), (10, "Fort")]


def with_labels(c: Column, mapping: dict, default=None) -> Column:
    """Look a code up in a literal map; ``default`` when absent."""
    lit_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    looked = F.try_element_at(lit_map, c)
    return looked if default is None else F.coalesce(looked, F.lit(default))


def month_name(c: Column) -> Column:
    return with_labels(c, MONTH_NAMES, INVALID_MONTH)


def payment_method(c: Column) -> Column:
    return with_labels(c, PAYMENT_METHODS)


def band(c: Column, edges=TRAFFIC_LEVELS) -> Column:
    """Name of the highest band whose lower edge the value reaches; null
    below the first edge."""
    out = F.lit(None).cast("string")
    for lower, label in edges:
        out = F.when(c >= lower, F.lit(label)).otherwise(out)
    return out
