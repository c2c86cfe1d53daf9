"""Column expressions for monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)`` if both are non-null, otherwise the amount if it is positive.

    A product that overflows a 32-bit integer becomes null instead of wrapping or failing the job.
    """
    computed_amount = quantity.cast("long") * F.abs(price.cast("long"))
    return coalesce(computed_amount, when(amount > 0, amount)).try_cast("int")


def repair_price(repaired_amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if it is positive, otherwise the repaired amount divided by the quantity."""
    return when(price > 0, price.cast("double")).otherwise(
        try_divide(repaired_amount, quantity)
    )


def is_inconsistent(
    amount: Column, quantity: Column, price: Column, tolerance: float = 0.0
) -> Column:
    """Return true unless all three are positive and the amount equals ``quantity * price`` within ``tolerance``."""
    within_tolerance = F.abs(amount - quantity * price.cast("double")) <= tolerance
    return ~coalesce(
        (amount > 0) & (quantity > 0) & (price > 0) & within_tolerance, lit(False)
    )


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return numerator / when(denominator > 0, denominator)
