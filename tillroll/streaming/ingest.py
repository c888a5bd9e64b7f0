"""Streaming ingest of deliveries with exactly-once table writes.

A delivery lands as any number of files, and a file stream tells which deliveries have new ones.
The ``foreachBatch`` sink then reads each of these deliveries in full, so a delivery whose files
arrive over several triggers ends up the same as one file.  Everything is written keyed by the
delivery's ``batch_id`` with overwrite, so a trigger replayed after a crash rewrites the same
partitions instead of appending twice.  Each delivery reads only state committed by earlier ones; if
an earlier delivery gets another file, those after it are applied again, in order.  A small log
under the job's folder marks a delivery complete after all its writes.

Jobs:

* ``TransactionStream`` cleanses each transaction delivery exactly as the bronze job does,
  drops sale ids emitted by an earlier delivery (the emitted table itself is the set of seen
  ids), and maintains daily units and transaction counts per store.  A delivery's watermark
  is the latest sale date emitted by earlier deliveries minus the allowed lateness; rows
  dated before it are dropped and counted.
* ``DimensionStream`` cleanses each product, store or customer delivery and upserts it into
  a new silver snapshot.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.entities import DEFAULT_CUTOFF, TRANSACTIONS, Entity
from tillroll.operators.cleanse import cleanse
from tillroll.operators.upsert import upsert
from tillroll.operators.versions import compared_columns, pick_per_batch
from tillroll.sources.tables import LayerStore, OutOfOrderBatch, read_if_written

WINDOW_SCHEMA = "transaction_date date, store_id bigint, units bigint, transactions bigint"
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("max_date", T.DateType()),
        T.StructField("watermark", T.DateType()),
        T.StructField("emitted_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


def delivery_stream(spark: SparkSession, landing_dir: str, entity: Entity) -> DataFrame:
    """A stream of the delivery numbers of newly landed rows."""
    return spark.readStream.schema(entity.raw_schema).parquet(landing_dir).select("batch_id")


def landed_delivery(spark: SparkSession, landing_dir: str, entity: Entity, batch_id: int) -> DataFrame:
    """All rows of a delivery that have landed so far, in whatever files."""
    rows = spark.read.schema(entity.raw_schema).parquet(landing_dir).select(*entity.raw_schema.fieldNames())
    return rows.filter(F.col("batch_id") == batch_id)


def _to_apply(arrived: DataFrame, done: list[int]) -> list[int]:
    """Deliveries with new files and the applied ones after them, in order."""
    new = {r[0] for r in arrived.select("batch_id").distinct().collect() if r[0] is not None}
    missed = [b for b in new if done and b < max(done) and b not in done]
    if missed:
        raise OutOfOrderBatch(f"deliveries {sorted(missed)} arrived after delivery {max(done)}")
    return sorted(new | {b for b in done if new and b > min(new)})


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class TransactionStream:
    """Transaction deliveries → emitted silver facts and daily per-store windows."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        root: str,
        cutoff: str = DEFAULT_CUTOFF,
        lateness_days: int = 14,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.root = root
        self.cutoff = cutoff
        self.lateness_days = lateness_days
        self.emitted_schema = cleanse(spark.createDataFrame([], TRANSACTIONS.raw_schema), TRANSACTIONS).schema

    # -- folders -------------------------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def progress(self) -> DataFrame:
        """One row per completed delivery: latest sale date, watermark, emitted and late rows."""
        return read_if_written(self.spark, PROGRESS_SCHEMA, self._path("progress"))

    def completed(self) -> list[int]:
        return sorted(r[0] for r in self.progress().select("batch_id").collect())

    def emitted(self, below: int | None = None) -> DataFrame:
        """Fact rows emitted by completed deliveries (optionally only those before ``below``)."""
        done = [b for b in self.completed() if below is None or b < below]
        if not done:
            return self.spark.createDataFrame([], self.emitted_schema)
        paths = [self._path("emitted", f"batch_id={b}") for b in done]
        df = self.spark.read.schema(self.emitted_schema).option("basePath", self._path("emitted")).parquet(*paths)
        return df.select(*self.emitted_schema.fieldNames())

    def windows(self, below: int | None = None) -> DataFrame:
        """Daily units and transactions per store after the latest completed delivery."""
        done = [b for b in self.completed() if below is None or b < below]
        if not done:
            return self.spark.createDataFrame([], WINDOW_SCHEMA)
        return self.spark.read.schema(WINDOW_SCHEMA).parquet(self._path("windows", f"v={max(done):06d}"))

    # -- one delivery --------------------------------------------------------------------
    def apply_delivery(self, raw: DataFrame, batch_id: int) -> None:
        """Cleanse one delivery, emit its new sales and fold them into the daily windows."""
        bronze = cleanse(raw, TRANSACTIONS, self.cutoff)
        # Joined once, so that the delivery is neither cleansed nor dealt out a second time for its ids.
        earlier = self.emitted(below=batch_id).select("transaction_id")
        fresh = bronze.join(earlier, "transaction_id", "left_anti").select(*self.emitted_schema.fieldNames())
        part = self._path("emitted", f"batch_id={batch_id}")
        fresh.drop("batch_id").write.mode("overwrite").parquet(part)
        stored = T.StructType([f for f in self.emitted_schema.fields if f.name != "batch_id"])
        rows = self.spark.read.schema(stored).parquet(part)

        earlier = self.progress().filter(F.col("batch_id") < batch_id).agg(F.max("max_date")).first()[0]
        watermark = None if earlier is None else F.date_sub(F.lit(earlier), self.lateness_days)
        late = F.lit(False) if watermark is None else F.col("transaction_date") < watermark
        marked = rows.withColumn("_late", late)
        counts = marked.agg(
            F.max("transaction_date").alias("max_date"),
            F.count(F.lit(1)).alias("emitted_rows"),
            F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        ).first()

        day = marked.filter(~F.col("_late")).groupBy("transaction_date", "store_id").agg(
            F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("transactions")
        )
        prev = self.windows(below=batch_id)
        merged = prev.join(
            day.select("transaction_date", "store_id", F.col("units").alias("_u"), F.col("transactions").alias("_t")),
            ["transaction_date", "store_id"],
            "full_outer",
        ).select(
            "transaction_date",
            "store_id",
            (F.coalesce(F.col("units"), F.lit(0)) + F.coalesce(F.col("_u"), F.lit(0))).cast("bigint").alias("units"),
            (F.coalesce(F.col("transactions"), F.lit(0)) + F.coalesce(F.col("_t"), F.lit(0))).cast("bigint").alias("transactions"),
        )
        merged.write.mode("overwrite").parquet(self._path("windows", f"v={batch_id:06d}"))

        latest = [d for d in (counts["max_date"], earlier) if d is not None]
        max_date = max(latest) if latest else None
        wm = None if earlier is None else earlier - dt.timedelta(days=self.lateness_days)
        record = self.spark.createDataFrame(
            [(max_date, wm, int(counts["emitted_rows"]), int(counts["late_rows"]))],
            "max_date date, watermark date, emitted_rows bigint, late_rows bigint",
        )
        record.coalesce(1).write.mode("overwrite").parquet(self._path("progress", f"batch_id={batch_id}"))

    def process(self, arrived: DataFrame, epoch_id: int) -> None:
        for b in _to_apply(arrived, self.completed()):
            self.apply_delivery(landed_delivery(self.spark, self.landing_dir, TRANSACTIONS, b), b)

    def run(self) -> None:
        """Process every landed delivery not yet processed, then stop."""
        stream = delivery_stream(self.spark, self.landing_dir, TRANSACTIONS)
        _run(stream.writeStream.foreachBatch(self.process), self._path("_checkpoint"))

    def late_rows(self) -> int:
        """Rows dropped so far because they arrived behind the watermark."""
        return int(self.progress().agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0])


class DimensionStream:
    """Dimension deliveries → a new silver snapshot per delivery."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str, entity: Entity, name: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.entity = entity
        self.name = name
        self.root = root
        self.store = LayerStore(spark, root)
        bronze = cleanse(spark.createDataFrame([], entity.raw_schema), entity)
        self.schema = T.StructType([f for f in bronze.schema.fields if f.name != "batch_id"])

    def process(self, arrived: DataFrame, epoch_id: int) -> None:
        e = self.entity
        for b in _to_apply(arrived, self.store.committed(self.name)):
            raw = landed_delivery(self.spark, self.landing_dir, e, b)
            source = pick_per_batch(cleanse(raw, e), e).drop("batch_id")
            target = self.store.read_snapshot(self.name, self.schema, below=b)
            merged = upsert(target, source, e.key, [*e.attributes, "last_modified_on"], compared_columns(e))
            self.store.write_snapshot(merged, self.name, b)
            self.store.commit(b)

    def run(self) -> None:
        stream = delivery_stream(self.spark, self.landing_dir, self.entity)
        _run(stream.writeStream.foreachBatch(self.process), os.path.join(self.root, "_checkpoint", self.name))

    def current(self) -> DataFrame:
        return self.store.read_snapshot(self.name, self.schema)
