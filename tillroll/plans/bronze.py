"""Bronze and silver tables of every entity, rebuilt from the delivered extracts.

Bronze jobs append one partition for each delivery and keep rejected rows beside it.  Jobs of silver
dimensions write a snapshot for each delivery, in order.  All return what they read back from the
table they wrote; given stored layers, they read those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.entities import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, Entity
from tillroll.operators.cleanse import RULE, rejected_rows
from tillroll.operators.versions import latest_per_key
from tillroll.plans.layers import Layers, layers_for, stored


def _append_bronze(spark: SparkSession, source: str | Layers, entity: Entity) -> DataFrame:
    """Append each delivery to the bronze table and keep its rejected rows with the rule they broke."""
    layers = layers_for(spark, source)
    if not isinstance(source, Layers):
        rejected = rejected_rows(layers.raw(entity), entity, layers.cutoff)
        stored(spark, source, rejected, f"rejected_{entity.name}s", ("batch_id", RULE))
    return stored(spark, source, layers.bronze(entity), f"bronze_{entity.name}s", ("batch_id",))


def _upserted(spark: SparkSession, source: str | Layers, name: str) -> DataFrame:
    """Apply each delivery in order, with a new snapshot of the dimension for each."""
    if isinstance(source, Layers):
        return getattr(source, name)
    from tillroll.plans.loader import load_dimension

    return load_dimension(spark, source, name)


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product history: typed ids and prices, normalised text, bad prices rejected."""
    return _append_bronze(spark, source_dir, PRODUCTS)


def bronze_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised store history with missing names and locations filled."""
    return _append_bronze(spark, source_dir, STORES)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, normalised and within-batch deduplicated customer history."""
    return _append_bronze(spark, source_dir, CUSTOMERS)


def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, validated and within-batch deduplicated transaction history."""
    return _append_bronze(spark, source_dir, TRANSACTIONS)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product per id; last_modified_on is the load time of its last change."""
    return _upserted(spark, source_dir, "silver_products")


def silver_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current store per id; last_modified_on is the load time of its last change."""
    return _upserted(spark, source_dir, "silver_stores")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customer per id; the load time is compared too, so it means last seen."""
    return _upserted(spark, source_dir, "silver_customers")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales promoted once: rows of the first batch that delivered their id."""
    return stored(spark, source_dir, layers_for(spark, source_dir).silver_transactions, "silver_transactions", ("batch_id",))


def silver_transactions_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current version per sale id: later deliveries correct earlier ones."""
    bronze = layers_for(spark, source_dir).bronze(TRANSACTIONS)
    order = [F.col("batch_id").desc()] + [
        F.col(c).desc_nulls_last() for c in TRANSACTIONS.attributes
    ]
    return stored(spark, source_dir, latest_per_key(bronze, ["transaction_id"], order), "silver_transactions_latest")


def latest_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's most recently delivered version from the whole bronze history."""
    bronze = layers_for(spark, source_dir).bronze(PRODUCTS)
    order = [F.col("batch_id").desc()] + [F.col(c).desc_nulls_last() for c in PRODUCTS.attributes]
    latest = latest_per_key(bronze, ["product_id"], order)
    return latest.select("product_id", "product_name", "category", "price", "batch_id")


def preview_latest_products(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products with the smallest ids, in their latest delivered version.

    A top-k by id: Spark keeps ``n`` rows per partition and merges them, so nothing close to the
    whole table reaches one task.
    """
    return latest_product_versions(spark, source_dir).orderBy("product_id").limit(n)
