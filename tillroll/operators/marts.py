"""The five reporting marts, as functions of silver DataFrames.

``sales_summary`` aggregates before it joins: facts are reduced to one row per sale date,
product and store (with the customer check applied first), and only those groups are joined
to the product and store dimensions.  Because price, name and category are functions of the
product id, the per-group measures follow exactly: revenue = price × rows and sales amount =
price × units.  At scale this joins one row per group instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money, money_to_double
from tillroll.operators.star import known_customers
from tillroll.operators.versions import differs

SALES_SUMMARY_COLUMNS = [
    "transaction_date",
    "product_id",
    "product_name",
    "category",
    "store_id",
    "store_name",
    "location",
    "total_quantity_sold",
    "total_revenue",
    "transactions",
    "avg_price_per_product",
    "sales_amount",
]

GROUP = ["transaction_date", "product_id", "store_id"]

#: What the summary needs to know of a sale that waits for its product, customer or store.
WAITING = [*GROUP, "customer_id", "quantity"]


def fact_groups(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and row count per sale date, product and store over facts with a known customer."""
    return (
        known_customers(facts, customers)
        .groupBy("transaction_date", "product_id", "store_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def price_groups(groups: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach current product and store attributes to fact groups and price them exactly."""
    p = products.select("product_id", "product_name", "category", "price")
    s = stores.select("store_id", "store_name", "location")
    joined = groups.join(p, "product_id").join(s, "store_id")
    revenue = money(F.col("price")) * F.col("transactions").cast("decimal(20,0)")
    amount = money(F.col("price")) * F.col("total_quantity_sold").cast("decimal(20,0)")
    return joined.select(
        "transaction_date",
        "product_id",
        "product_name",
        "category",
        "store_id",
        "store_name",
        "location",
        "total_quantity_sold",
        money_to_double(revenue).alias("total_revenue"),
        "transactions",
        (money_to_double(revenue) / F.col("transactions")).alias("avg_price_per_product"),
        money_to_double(amount).alias("sales_amount"),
    )


def sales_summary(
    facts: DataFrame, products: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Daily sales per product and store over fully matched facts."""
    return price_groups(fact_groups(facts, customers), products, stores)


def category_summary(products: DataFrame) -> DataFrame:
    """Per category: products with a name, and the exact total of their list prices."""
    named = F.col("product_name").isNotNull()
    return products.groupBy("category").agg(
        F.count("product_name").alias("product_count"),
        money_to_double(F.sum(F.when(named, money(F.col("price"))))).alias("total_revenue"),
    )


def product_listing(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "price", "last_modified_on")


def store_listing(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "location", "last_modified_on")


def citywise_customers(customers: DataFrame) -> DataFrame:
    return customers.groupBy("city").agg(F.count("email").alias("customers"))


def changed_keys(before: DataFrame, after: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Keys of ``before`` whose compared columns differ, null-safely, in ``after``."""
    was = before.select(key, *[F.col(c).alias(f"_was_{c}") for c in compare])
    changed = differs([F.col(f"_was_{c}") for c in compare], [F.col(c) for c in compare])
    return after.select(key, *compare).join(was, key).filter(changed).select(key)


def match_sales(facts: DataFrame, products: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """The columns of ``WAITING`` and ``matched``: whether a sale's product, customer and store are all known.

    Only sales with a known product and store are dealt out to look for their customer.
    """
    marked = facts.select(*WAITING)
    for table, key in ((stores, "store_id"), (products, "product_id")):
        marked = marked.join(table.select(key, F.lit(True).alias(f"_{key}")), key, "left")
    listed = F.col("_store_id").isNotNull() & F.col("_product_id").isNotNull()
    buyers = customers.select("customer_id", F.lit(True).alias("_customer_id"))
    bought = marked.filter(listed).join(buyers, "customer_id", "left").select(*WAITING, F.col("_customer_id").isNotNull().alias("matched"))
    return bought.unionByName(marked.filter(~listed).select(*WAITING, F.lit(False).alias("matched")))


def add_to_summary(summary: DataFrame | None, sales: DataFrame, products: DataFrame, stores: DataFrame, tasks: int) -> DataFrame:
    """``summary`` with more matched sales and with current names and prices; without a summary, of ``sales`` alone.

    A group's measures follow from its stored units and number of sales, so earlier sales are not
    read again.  Rows are dealt to ``tasks`` by sale date, as they are stored.
    """
    counts = sales.select(*GROUP, F.col("quantity").alias("total_quantity_sold"), F.lit(1).cast("bigint").alias("transactions"))
    if summary is not None:
        counts = counts.unionByName(summary.select(*counts.columns))
    groups = counts.repartition(tasks, "transaction_date").groupBy(*GROUP).agg(
        F.sum("total_quantity_sold").alias("total_quantity_sold"), F.sum("transactions").alias("transactions"))
    return price_groups(groups, products, stores)
