"""Single steps of the layer jobs, each applied on its own to whole extracts.

Every bronze, silver and gold job is a chain of small steps: read, project, stamp, fill,
require, filter, deduplicate, rank, join, merge, write.  These functions expose each step
over the complete extracts so that a data team can inspect what one rule does to a delivery
history (how many rows a filter keeps, which keys an upsert updates) without running the
whole chain.  They reuse exactly the operators the layer jobs use.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.entities import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, Entity
from tillroll.functions.money import money
from tillroll.functions.parse import parse_date, parse_decimal, parse_whole
from tillroll.functions.text import title_case as title_case_expr
from tillroll.functions.text import trim_spaces as trim_expr
from tillroll.operators.upsert import ACTION, upsert
from tillroll.operators.versions import compared_columns, mark_changes
from tillroll.plans.layers import Layers, layers_for
from tillroll.session import new_run_folder
from tillroll.sources.extracts import read_extract
from tillroll.sources.tables import LayerStore


# -- reading and writing -----------------------------------------------------------------
def scan_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction extract read with its declared schema, every delivery and column."""
    return read_extract(spark, source_dir, TRANSACTIONS)


def _written_bronze(
    spark: SparkSession, source_dir: str, entity: Entity, one_batch_at_a_time: bool = False
) -> tuple[LayerStore, str]:
    """Write every delivery's bronze rows of ``entity`` to a fresh layer table.

    Either as one partitioned write, or appended delivery by delivery as a loader does.
    """
    store = LayerStore(spark, new_run_folder(spark, "steps"))
    name = f"bronze_{entity.name}s"
    L = layers_for(spark, source_dir)
    bronze = L.bronze(entity)
    if not one_batch_at_a_time:
        bronze.write.mode("overwrite").partitionBy("batch_id").parquet(store.table_path(name))
        return store, name
    batches = sorted(r[0] for r in L.raw(entity).select("batch_id").distinct().collect() if r[0] is not None)
    for b in batches:
        store.write_partition(bronze.filter(F.col("batch_id") == b), name, b)
        store.commit(b)
    return store, name


def append_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze products appended one delivery at a time, then read back whole."""
    store, name = _written_bronze(spark, source_dir, PRODUCTS, one_batch_at_a_time=True)
    schema = layers_for(spark, source_dir).bronze(PRODUCTS).schema
    return store.read_partitions(name, schema)


def scan_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored bronze table read by path with partition discovery over all its batches."""
    store, name = _written_bronze(spark, source_dir, STORES)
    schema = layers_for(spark, source_dir).bronze(STORES).schema
    return spark.read.schema(schema).parquet(store.table_path(name)).select(*schema.fieldNames())


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored bronze table registered in the catalog and read by its name."""
    store, name = _written_bronze(spark, source_dir, STORES)
    qualified = f"tillroll_steps_{os.path.basename(store.root).replace('-', '_')}"
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{store.table_path(name)}'")
    spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return spark.table(qualified).select(*layers_for(spark, source_dir).bronze(STORES).columns)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category summary written twice to a named table; the second write replaces the first."""
    from tillroll.operators.marts import category_summary

    folder = new_run_folder(spark, "replace")
    name = f"tillroll_replace_{os.path.basename(folder).replace('-', '_')}"
    summary = category_summary(layers_for(spark, source_dir).silver_products)
    for _ in range(2):
        summary.write.mode("overwrite").option("path", folder).saveAsTable(name)
    return spark.table(name)


def temp_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products handed to SQL through a temporary view."""
    view = f"products_current_{abs(hash(source_dir)) % 10**8}"
    layers_for(spark, source_dir).silver_products.createOrReplaceTempView(view)
    return spark.sql(f"SELECT product_id, product_name, category, price, last_modified_on FROM {view}")


# -- projections and filters on one extract ---------------------------------------------
def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the listed columns under their new names, discarding the rest."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def select_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extract reduced to the customer columns, delivery metadata dropped."""
    raw = read_extract(spark, source_dir, CUSTOMERS)
    return project(raw, {c: c for c in [CUSTOMERS.key, *CUSTOMERS.attributes]})


def stamp(df: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Add ``last_modified_on``: one load time for the whole write (the delivery's by default)."""
    return df.withColumn("last_modified_on", (F.col("extracted_at") if loaded_at is None else loaded_at).cast("timestamp"))


def audit_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store extract stamped with each delivery's load time."""
    raw = read_extract(spark, source_dir, STORES)
    return stamp(raw).select("store_id", "store_name", "location", "last_modified_on", "batch_id")


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store names and locations title-cased and trimmed, then missing ones set to UNKNOWN."""
    raw = read_extract(spark, source_dir, STORES)
    filled = {
        c: F.coalesce(trim_expr(title_case_expr(F.col(c))), F.lit(STORES.defaults[c]))
        for c in ("store_name", "location")
    }
    return raw.select("store_id", filled["store_name"].alias("store_name"), filled["location"].alias("location"), "batch_id")


def require(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def require_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with an id and all six required attributes present."""
    return require(read_extract(spark, source_dir, CUSTOMERS), [CUSTOMERS.key, *CUSTOMERS.attributes])


def filter_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows whose price reads as a number of at least zero."""
    raw = read_extract(spark, source_dir, PRODUCTS)
    price = parse_decimal(F.col("price"))
    return raw.filter(price >= F.lit(0)).withColumn("price", price.cast("double"))


def filter_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction rows whose quantity reads as a whole number above zero."""
    raw = read_extract(spark, source_dir, TRANSACTIONS)
    qty = parse_whole(F.col("quantity"))
    return raw.filter(qty > F.lit(0)).withColumn("quantity", qty)


def filter_before_cutoff(spark: SparkSession, source_dir: str, cutoff: str = "2026-06-18") -> DataFrame:
    """Transaction rows whose sale date reads as a date strictly before the cutoff."""
    raw = read_extract(spark, source_dir, TRANSACTIONS)
    day = parse_date(F.col("transaction_date"))
    return raw.filter(day < F.to_date(F.lit(cutoff))).withColumn("transaction_date", day)


# -- scalar rules ------------------------------------------------------------------------
def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names and categories as delivered and title-cased."""
    raw = read_extract(spark, source_dir, PRODUCTS)
    return raw.select(
        "product_name", title_case_expr(F.col("product_name")).alias("product_name_title"),
        "category", title_case_expr(F.col("category")).alias("category_title"),
    )


def trim_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer cities and names with outer spaces removed (tabs and inner spaces kept)."""
    raw = read_extract(spark, source_dir, CUSTOMERS)
    return raw.select(
        "city", trim_expr(F.col("city")).alias("city_trimmed"),
        "last_name", trim_expr(F.col("last_name")).alias("last_name_trimmed"),
    )


def cast_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product prices read from text: four places, NULL when unreadable."""
    raw = read_extract(spark, source_dir, PRODUCTS)
    return raw.select("product_id", "price", parse_decimal(F.col("price")).cast("double").alias("price_value"))


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids, quantities and dates read from text; NULL where unreadable."""
    raw = read_extract(spark, source_dir, TRANSACTIONS)
    return raw.select(
        "transaction_id",
        "product_id", parse_whole(F.col("product_id")).alias("product_id_value"),
        "quantity", parse_whole(F.col("quantity")).alias("quantity_value"),
        "transaction_date", parse_date(F.col("transaction_date")).alias("transaction_date_value"),
    )


# -- versions, merges and joins ----------------------------------------------------------
def detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and delivery: whether name, category or price differ from the last delivery."""
    L = layers_for(spark, source_dir)
    marked = mark_changes(L.picks(PRODUCTS), PRODUCTS, compared_columns(PRODUCTS))
    return marked.select("product_id", "batch_id", "product_name", "category", "price", "changed")


def rank_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze product row numbered within its id, newest delivery first."""
    bronze = layers_for(spark, source_dir).bronze(PRODUCTS)
    order = [F.col("batch_id").desc()] + [F.col(c).desc_nulls_last() for c in PRODUCTS.attributes]
    w = Window.partitionBy("product_id").orderBy(*order)
    return bronze.withColumn("version_rank", F.row_number().over(w))


def _last_upsert(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """The upsert of the last delivery into silver as of the delivery before, with actions."""
    from tillroll.plans.loader import delivered_batches

    last = delivered_batches(spark, source_dir)[-1]
    before = Layers(spark, source_dir, through_batch=last - 1).silver(entity)
    source = layers_for(spark, source_dir).picks(entity).filter(F.col("batch_id") == last).drop("batch_id")
    return upsert(before, source, entity.key, [*entity.attributes, "last_modified_on"], compared_columns(entity), True)


def merge_update_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose last delivery changed name, category or price, as written by the upsert."""
    return _last_upsert(spark, source_dir, PRODUCTS).filter(F.col(ACTION) == "update").drop(ACTION)


def merge_insert_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products first delivered in the last delivery, as inserted by the upsert."""
    return _last_upsert(spark, source_dir, PRODUCTS).filter(F.col(ACTION) == "insert").drop(ACTION)


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales with their product's current name, category and price (unmatched dropped)."""
    L = layers_for(spark, source_dir)
    p = L.silver_products.select("product_id", "product_name", "category", "price")
    return L.silver_transactions.join(p, "product_id")


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales whose customer is known (a semi join: no customer column is added)."""
    L = layers_for(spark, source_dir)
    facts = L.silver_transactions
    return facts.join(L.silver_customers.select("customer_id"), "customer_id", "left_semi").select(*facts.columns)


def join_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales with their store's current name and location (unmatched dropped)."""
    L = layers_for(spark, source_dir)
    s = L.silver_stores.select("store_id", "store_name", "location")
    return L.silver_transactions.join(s, "store_id")


def sales_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum, count and mean measures of the sales summary per product over all days and stores."""
    sales_rows = layers_for(spark, source_dir).matched_sales(exact_amount=True)
    return sales_rows.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum(money(F.col("price"))).cast("double").alias("total_revenue"),
        F.count("transaction_id").alias("transactions"),
        (F.sum(money(F.col("price"))).cast("double") / F.count(F.lit(1))).alias("avg_price_per_product"),
    )
