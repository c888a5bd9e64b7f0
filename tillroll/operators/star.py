"""The star join: silver facts with their current product, store and customer.

A sale is *matched* when its product, customer and store all exist in silver.  Customers
contribute no attribute, so they enter as a left semi join, which never multiplies fact rows.
No join carries a broadcast hint: with adaptive execution on, Spark broadcasts a dimension
only after measuring its shuffle output below the broadcast threshold and otherwise keeps a
sort-merge join, whose skewed partitions (a web shop or a guest account can hold a large
share of all sales) are split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import times_price

STAR_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "transaction_date",
    "batch_id",
    "product_name",
    "category",
    "price",
    "store_name",
    "location",
    "amount",
]


def known_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer exists in silver."""
    return facts.join(customers.select("customer_id"), "customer_id", "left_semi")


def matched_sales(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    exact_amount: bool = False,
) -> DataFrame:
    """One wide row per fully matched fact row; repeated fact rows stay repeated.

    ``amount`` is quantity × price computed exactly; with ``exact_amount`` it stays a decimal
    so that callers can sum it without rounding, otherwise it is returned as DOUBLE.
    """
    p = products.select("product_id", "product_name", "category", "price")
    s = stores.select("store_id", "store_name", "location")
    joined = known_customers(facts, customers).join(p, "product_id").join(s, "store_id")
    amount = times_price(F.col("quantity"), F.col("price"))
    if not exact_amount:
        amount = amount.cast("double")
    return joined.withColumn("amount", amount).select(*STAR_COLUMNS)
