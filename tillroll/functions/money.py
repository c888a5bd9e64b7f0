"""Exact money arithmetic.

Prices are stored as DOUBLE rounded to four places.  Sums of doubles depend on the order in
which rows are added, which differs between runs and partitionings, so every money total goes
through a decimal and is converted to DOUBLE only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for a barcode in the price column, with room to add up.
MONEY = "decimal(28,4)"


def money(c: Column) -> Column:
    """A price or amount as an exact four-place decimal; NULL from 10^24 on."""
    return c.try_cast(MONEY)


def times_price(quantity: Column, price: Column) -> Column:
    """quantity × price, exact."""
    return F.try_multiply(quantity.cast("decimal(20,0)"), money(price))


def money_to_double(c: Column) -> Column:
    return c.cast("double")
