"""Approximate reports with bounded error and small memory, plus a stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.layers import layers_for
from tillroll.session import checkpointed


def approx_distinct_customers_per_store(
    spark: SparkSession, source_dir: str, relative_sd: float = 0.01
) -> DataFrame:
    """Distinct buyers per store from HyperLogLog++ sketches (a few KB per store).

    The sketches are merged map-side, so a store with a huge share of sales costs no more
    than any other.  A relative standard deviation of 1% keeps the error far inside 5%.
    """
    sales = layers_for(spark, source_dir).matched_sales()
    return sales.groupBy("store_id").agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("double").alias("approx_customers")
    )


def approx_quantity_quantiles_by_category(
    spark: SparkSession, source_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of units per sale per category (rank error ≤ 1/accuracy)."""
    sales = layers_for(spark, source_dir).matched_sales()
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("category").agg(q.alias("_q")).select(
        "category",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units, found in one aggregation pass.

    Units are combined per product map-side in one pass over the sales; the per-product
    totals are checkpointed, so the grand total (one number) is read from them, not from a
    second pass over the sales.
    """
    sales = layers_for(spark, source_dir).matched_sales()
    per_product = checkpointed(sales.groupBy("product_id").agg(F.sum("quantity").alias("units")))
    total = per_product.agg(F.sum("units")).first()[0] or 0
    return per_product.filter(F.col("units") >= F.lit(share * total)).select(
        "product_id", F.col("units").cast("double").alias("approx_units")
    )


def stratified_sample_transactions(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Keep each matched sale independently with probability ``fraction``.

    Every row is an independent Bernoulli trial, so each store is sampled at the same rate
    without listing the stores or shuffling any row.
    """
    sales = layers_for(spark, source_dir).matched_sales()
    kept = sales.filter(F.rand(seed) < F.lit(fraction))
    return kept.select("transaction_id", "store_id", "product_id", "customer_id", "transaction_date", "quantity", "amount")
