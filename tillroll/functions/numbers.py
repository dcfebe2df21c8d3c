"""Price and amount expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(column: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & ~F.isnan(c)


def line_amount(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times price for lines with a real price, else NULL.

    NULL keeps such lines out of sums; wrap the sum in ``coalesce(.., 0)`` to
    report 0 for groups with no priced line.
    """
    return F.when(is_number(price), F.col(quantity) * F.col(price))


def amount_sum(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Sum of quantity times price over priced lines; 0 when there is none."""
    return F.coalesce(F.sum(line_amount(quantity, price)), F.lit(0.0))


def price_cents(price: str = "UnitPrice") -> Column:
    """Price in whole cents, rounded half away from zero; NULL for NULL or NaN."""
    return F.when(is_number(price), F.round(F.col(price) * F.lit(100), 0).cast("long"))
