"""What each product of a catalogue sold, from tables loaded for the purpose.

The catalogue's own description says how product ids read, so codes such as SKU-17 take the same
way through bronze, silver and gold as numbers do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.entities import ALL_ENTITIES, Entity
from tillroll.functions.money import times_price
from tillroll.plans.loader import BatchLoader
from tillroll.session import new_run_folder


def product_catalogue_sales(spark: SparkSession, source_dir: str, entities: tuple[Entity, ...] = ALL_ENTITIES) -> DataFrame:
    """Load all deliveries into all layers and return every product with its sales, zeros included."""
    loader = BatchLoader(spark, source_dir, new_run_folder(spark, "catalogue"), entities=entities)
    last = loader.load_history()[-1]
    loader.build_gold(last)
    loader.store.commit(last)
    sold = loader.sales_summary().groupBy("product_id").agg(
        F.sum("total_quantity_sold").alias("units"), F.sum("transactions").alias("transactions"))
    units, transactions = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units", "transactions"))
    return loader.silver("product", last + 1).join(sold, "product_id", "left").select(
        "product_id", "product_name", "category", "price", "last_modified_on", units, transactions,
        times_price(F.coalesce("units", F.lit(0)), F.col("price")).cast("double").alias("sales_amount"))
