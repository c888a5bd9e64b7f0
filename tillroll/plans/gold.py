"""Gold marts and the star join, rebuilt from the delivered extracts.

Each mart replaces its table whole and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import marts
from tillroll.plans.layers import layers_for, stored
from tillroll.session import new_run_folder


def gold_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales summary per product and store from silver facts and current dimensions."""
    L = layers_for(spark, source_dir)
    return stored(spark, source_dir, marts.sales_summary(L.silver_transactions, L.silver_products, L.silver_customers, L.silver_stores), "gold_sales_summary")


def gold_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: product count and total of current list prices."""
    return stored(spark, source_dir, marts.category_summary(layers_for(spark, source_dir).silver_products), "gold_category_summary")


def gold_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product listing mart: current name, category, price and last change time."""
    return stored(spark, source_dir, marts.product_listing(layers_for(spark, source_dir).silver_products), "gold_product_sales")


def gold_store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store listing mart: current name, location and last change time."""
    return stored(spark, source_dir, marts.store_listing(layers_for(spark, source_dir).silver_stores), "gold_store_performance")


def gold_citywise_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of current customers per city."""
    return stored(spark, source_dir, marts.citywise_customers(layers_for(spark, source_dir).silver_customers), "gold_citywise_customers")


def star_join_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fully matched silver sale as one wide row with its amount."""
    return layers_for(spark, source_dir).matched_sales()


def gold_sales_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored summary as of the delivery before the last, refreshed with the last delivery.

    Equal to a full rebuild after the last delivery, while recomputing only the groups that the
    delivery touched and rewriting only their sale dates.
    """
    from tillroll.plans.loader import BatchLoader

    loader = BatchLoader(spark, source_dir, new_run_folder(spark, "sales_summary"))
    *earlier, last = loader.load_history()
    for batch_id in [*earlier[-1:], last]:
        loader.write_sales_summary(batch_id)
        loader.store.commit(batch_id)
    return loader.sales_summary()
