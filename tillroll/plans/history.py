"""Dimension history (type 2), change reports and prices valid at the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.entities import CUSTOMERS, DEFAULT_CUTOFF, DIMENSIONS, PRODUCTS, STORES, TRANSACTIONS, Entity
from tillroll.functions.money import times_price
from tillroll.functions.parse import utc_date
from tillroll.operators.ranking import median_by_group
from tillroll.operators.versions import CHANGED, compared_columns, history_from_changes, mark_changes
from tillroll.plans.layers import Layers, layers_for


def dimension_history(L: Layers, entity: Entity) -> DataFrame:
    """Every version of every key; only attribute changes (never the load time) start one."""
    return history_from_changes(L.picks(entity), entity, list(entity.attributes))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of products with validity intervals."""
    return dimension_history(layers_for(spark, source_dir), PRODUCTS)


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of stores with validity intervals."""
    return dimension_history(layers_for(spark, source_dir), STORES)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of customers' attributes with validity intervals."""
    return dimension_history(layers_for(spark, source_dir), CUSTOMERS)


def price_change_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how far each product's list price moved across its versions."""
    from pyspark.sql import Window

    h = product_price_history(spark, source_dir)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    moved = ~F.col("price").eqNullSafe(F.lag("price").over(w)) & F.lag("valid_from").over(w).isNotNull()
    marked = h.withColumn("_moved", moved)
    return marked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("_moved"), 1)).alias("price_changes"),
        F.min_by("price", "valid_from").alias("first_price"),
        F.max_by("price", "valid_from").alias("current_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def sales_at_time_of_sale_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price each matched sale at the product version valid at the end of its sale date.

    An as-of join expressed as an equi-join on the product plus a date range: each version
    covers the sale dates from the UTC date of its start up to the day before the next
    version starts, and the earliest version also covers every earlier date.  A product has
    at most one version per delivery, so the range check scans a handful of rows per sale.
    """
    from pyspark.sql import Window

    L = layers_for(spark, source_dir)
    sales = L.matched_sales().select("transaction_id", "batch_id", "product_id", "transaction_date", "quantity")
    versions = dimension_history(L, PRODUCTS)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    spans = versions.select(
        "product_id",
        F.col("price").alias("price_at_sale"),
        F.when(F.lag("valid_from").over(w).isNull(), F.lit(None).cast("date"))
        .otherwise(utc_date(F.col("valid_from"))).alias("_from_day"),
        utc_date(F.col("valid_to")).alias("_to_day"),
    )
    day = F.col("transaction_date")
    cond = (
        (sales["product_id"] == spans["product_id"])
        & (spans["_from_day"].isNull() | (spans["_from_day"] <= day))
        & (spans["_to_day"].isNull() | (day < spans["_to_day"]))
    )
    j = sales.join(spans, cond).drop(spans["product_id"])
    return j.select(
        "transaction_id", "batch_id", "product_id", "transaction_date", "quantity", "price_at_sale",
        times_price(F.col("quantity"), F.col("price_at_sale")).cast("double").alias("amount_at_sale"),
    )


def delivered_batches(L: Layers, entity: Entity) -> list[int]:
    """The delivery numbers present in an entity's extract (one small list of integers)."""
    rows = L.raw(entity).select("batch_id").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def change_report(L: Layers, entity: Entity) -> DataFrame:
    """Per key and applied batch: insert, update, unchanged or retained."""
    batches = delivered_batches(L, entity)
    marked = mark_changes(L.picks(entity), entity, compared_columns(entity)).select(
        entity.key, "batch_id", CHANGED
    )
    firsts = marked.groupBy(entity.key).agg(F.min("batch_id").alias("_first"))
    all_batches = F.array(*[F.lit(b) for b in batches]) if batches else F.array().cast("array<int>")
    grid = firsts.select(
        entity.key, "_first", F.explode(F.filter(all_batches, lambda b: b >= F.col("_first"))).alias("batch_id")
    )
    j = grid.join(marked, [entity.key, "batch_id"], "left")
    action = (
        F.when(F.col("batch_id") == F.col("_first"), F.lit("insert"))
        .when(F.col(CHANGED).isNull(), F.lit("retained"))
        .when(F.col(CHANGED), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        F.lit(entity.name).alias("entity"), F.col(entity.key).cast("bigint").alias("key"),
        F.col("batch_id").cast("int").alias("batch_id"), action.alias("action"),
    )


def dimension_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each upsert did to each dimension key in each batch."""
    L = layers_for(spark, source_dir)
    out = None
    for e in DIMENSIONS:
        r = change_report(L, e)
        out = r if out is None else out.unionByName(r)
    return out


def missing_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver keys that the latest delivery of their dimension no longer contains."""
    L = layers_for(spark, source_dir)
    out = None
    for e in DIMENSIONS:
        batches = delivered_batches(L, e)
        bronze = L.bronze(e)
        last_seen = bronze.groupBy(e.key).agg(F.max("batch_id").alias("last_batch_id"))
        silver = L.silver(e).select(e.key, "last_modified_on")
        missing = silver.join(last_seen, e.key)
        if batches:
            missing = missing.filter(F.col("last_batch_id") < F.lit(batches[-1]))
        r = missing.select(
            F.lit(e.name).alias("entity"), F.col(e.key).cast("bigint").alias("key"),
            F.col("last_batch_id").cast("int").alias("last_batch_id"), "last_modified_on",
        )
        out = r if out is None else out.unionByName(r)
    return out


def store_data_freshness(spark: SparkSession, source_dir: str, reference_date: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per current store, its latest sale date and delivery, to spot stalled feeds."""
    L = layers_for(spark, source_dir)
    facts = L.silver_transactions.groupBy("store_id").agg(
        F.max("transaction_date").alias("last_sale_date"), F.max("batch_id").alias("last_batch_id")
    )
    j = L.silver_stores.select("store_id").join(facts, "store_id", "left")
    return j.select(
        "store_id", "last_sale_date", F.col("last_batch_id").cast("int").alias("last_batch_id"),
        F.datediff(F.to_date(F.lit(reference_date)), F.col("last_sale_date")).cast("int").alias("days_since_last_sale"),
    )


def category_price_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of current list prices per category, with an exact median."""
    products = layers_for(spark, source_dir).silver_products.select("product_id", "category", "price")
    stats = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("price").cast("decimal(18,4)")).cast("double") / F.count(F.lit(1))).alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )
    med = median_by_group(products, "category", "price", "product_id").withColumnRenamed("median", "median_price")
    return stats.join(med, "category", "left")


def transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids delivered more than once with different values.

    Only ids of several rows can have several versions, so only their rows are compared.
    """
    bronze = layers_for(spark, source_dir).bronze(TRANSACTIONS)
    repeated = bronze.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("transaction_id")
    version = F.struct(*[F.col(c) for c in TRANSACTIONS.attributes])
    per_id = bronze.join(repeated, "transaction_id").groupBy("transaction_id").agg(
        F.count_distinct(version).alias("versions"),
        F.min("batch_id").cast("int").alias("first_batch_id"),
        F.max("batch_id").cast("int").alias("last_batch_id"),
        F.count_distinct("batch_id").alias("batches"),
    )
    return per_id.filter(F.col("versions") >= 2)
