"""Streaming jobs over extracts that hold all deliveries so far.

Each delivery is copied to a landing folder, as many files as Spark writes, and the stream runs
after each arrival; each run is a restart from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.entities import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, Entity
from tillroll.plans.loader import delivered_batches
from tillroll.session import new_run_folder
from tillroll.sources.extracts import read_extract
from tillroll.streaming.ingest import DimensionStream, TransactionStream


def land_delivery(spark: SparkSession, source_dir: str, entity: Entity, landing: str, batch_id: int) -> None:
    raw = read_extract(spark, source_dir, entity).filter(F.col("batch_id") == batch_id)
    raw.write.mode("overwrite").parquet(os.path.join(landing, f"delivery={batch_id:06d}"))


def run_transaction_stream(spark: SparkSession, source_dir: str) -> TransactionStream:
    root = new_run_folder(spark, "stream-transactions")
    landing = os.path.join(root, "landing")
    job = TransactionStream(spark, landing, os.path.join(root, "job"))
    for b in delivered_batches(spark, source_dir):
        land_delivery(spark, source_dir, TRANSACTIONS, landing, b)
        job.run()
    return job


def stream_bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales emitted by the stream, each id once."""
    return run_transaction_stream(spark, source_dir).emitted()


def stream_daily_sales_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and transactions per store and day, late rows aside."""
    return run_transaction_stream(spark, source_dir).windows()


def stream_dimension_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and change times of the dimensions that the streams keep."""
    root = new_run_folder(spark, "stream-dimensions")
    out = None
    for name, entity in (("silver_products", PRODUCTS), ("silver_stores", STORES), ("silver_customers", CUSTOMERS)):
        landing = os.path.join(root, "landing", entity.name)
        job = DimensionStream(spark, landing, os.path.join(root, "job"), entity, name)
        for b in delivered_batches(spark, source_dir):
            land_delivery(spark, source_dir, entity, landing, b)
            job.run()
        rows = job.current().select(
            F.lit(entity.name).alias("entity"), F.col(entity.key).cast("bigint").alias("key"), "last_modified_on"
        )
        out = rows if out is None else out.unionByName(rows)
    return out
