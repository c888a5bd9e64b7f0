"""Data-quality reports: rejects, duplicates, orphans, late rows, profiles and schema checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.entities import ALL_ENTITIES, TRANSACTIONS, Entity
from tillroll.functions.parse import utc_date
from tillroll.operators.cleanse import RULE, label_rows, rejected_rows
from tillroll.plans.layers import Layers, layers_for
from tillroll.session import new_run_folder
from tillroll.sources.extracts import extract_path


def batch_counts(L: Layers, entity: Entity) -> DataFrame:
    """raw = rejected + duplicate + bronze rows, per batch of one entity."""
    labelled = label_rows(L.raw(entity), entity, L.cutoff)
    per_batch = labelled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.col(RULE)).alias("rejected_rows"),
    )
    kept = L.bronze(entity).groupBy("batch_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    j = per_batch.join(kept, "batch_id", "left").fillna(0, ["bronze_rows"])
    return j.select(
        F.lit(entity.name).alias("entity"),
        F.col("batch_id").cast("int").alias("batch_id"),
        "raw_rows",
        "rejected_rows",
        (F.col("raw_rows") - F.col("rejected_rows") - F.col("bronze_rows")).alias("duplicate_rows"),
        F.col("bronze_rows").cast("bigint").alias("bronze_rows"),
    )


def batch_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, rejected, duplicate and kept rows per entity and batch."""
    L = layers_for(spark, source_dir)
    out = None
    for e in ALL_ENTITIES:
        r = batch_counts(L, e)
        out = r if out is None else out.unionByName(r)
    return out.select("entity", "batch_id", "raw_rows", "rejected_rows", "duplicate_rows", "bronze_rows")


def write_quarantine(spark: SparkSession, source_dir: str, folder: str) -> dict[str, str]:
    """Write every rejected raw row, unchanged, with entity, batch and rule.

    One table per entity (the raw schemas differ), partitioned by batch and rule so that a
    rerun of one delivery replaces only that delivery's partitions.
    """
    L = layers_for(spark, source_dir)
    paths = {}
    for e in ALL_ENTITIES:
        path = os.path.join(folder, e.name)
        rejected_rows(L.raw(e), e, L.cutoff).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id", RULE).parquet(path)
        paths[e.name] = path
    return paths


def reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every rejected raw row and count them per entity, batch and rule."""
    folder = new_run_folder(spark, "quarantine")
    paths = write_quarantine(spark, source_dir, folder)
    out = None
    for e in ALL_ENTITIES:
        schema = T.StructType(
            [f for f in e.raw_schema.fields] + [T.StructField(RULE, T.StringType()), T.StructField("entity", T.StringType())]
        )
        counts = spark.read.schema(schema).parquet(paths[e.name]).groupBy("entity", "batch_id", RULE).agg(
            F.count(F.lit(1)).alias("rejected_rows")
        )
        out = counts if out is None else out.unionByName(counts)
    return out.select(
        "entity", F.col("batch_id").cast("int").alias("batch_id"), F.col(RULE).alias("rule"), "rejected_rows"
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and longest text of every column of ``df``.

    Columns are unpivoted to (column, value) pairs and counted per distinct pair with map-side
    combining, so a low-cardinality column never piles its rows onto one task.  A table without
    rows gives a row of zeros for each column.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in df.columns
            ])
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    columns = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("n"),
    )
    pairs = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).unionByName(columns)
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    per_col = pairs.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(is_text, F.char_length("value"))).cast("int").alias("max_length"),
    )
    return per_col.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        "distinct_values", "max_length",
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of every raw extract."""
    out = None
    for e in ALL_ENTITIES:
        raw = spark.read.parquet(extract_path(source_dir, e))
        r = profile_columns(raw, e.raw_table)
        out = r if out is None else out.unionByName(r)
    return out


def schema_report(actual: T.StructType, declared: T.StructType, table_name: str) -> list[tuple]:
    """Rows of (table, column, expected type, actual type, status); names compare case-blind."""
    exp = {f.name.lower(): f.dataType.simpleString() for f in declared.fields}
    act = {f.name.lower(): f.dataType.simpleString() for f in actual.fields}
    rows = []
    for name in list(exp) + [n for n in act if n not in exp]:
        e, a = exp.get(name), act.get(name)
        status = "missing" if a is None else "unexpected" if e is None else "ok" if a == e else "type_mismatch"
        rows.append((table_name, name, e, a, status))
    return rows


class SchemaMismatch(ValueError):
    """Raised when an extract does not have its declared columns and types."""


def require_declared_schema(df: DataFrame, entity: Entity) -> None:
    """Refuse a batch whose columns or types differ from the entity's declared schema."""
    bad = [r for r in schema_report(df.schema, entity.raw_schema, entity.raw_table) if r[4] != "ok"]
    if bad:
        raise SchemaMismatch(f"{entity.raw_table}: {bad}")


SCHEMA_REPORT = "table_name string, column_name string, expected_type string, actual_type string, status string"


def schema_conformance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against actual columns and types of every extract (read from file footers)."""
    rows = []
    for e in ALL_ENTITIES:
        actual = spark.read.parquet(extract_path(source_dir, e)).schema
        rows.extend(schema_report(actual, e.raw_schema, e.raw_table))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales dropped by the marts because a customer, product or store is unknown."""
    L = layers_for(spark, source_dir)
    facts = L.silver_transactions
    for name, dim, key in (
        ("customer", L.silver_customers, "customer_id"),
        ("product", L.silver_products, "product_id"),
        ("store", L.silver_stores, "store_id"),
    ):
        facts = facts.join(dim.select(key, F.lit(True).alias(f"_has_{name}")), key, "left")
    missing = F.concat_ws(
        ",",
        *[F.when(F.col(f"_has_{n}").isNull(), F.lit(n)) for n in ("customer", "product", "store")],
    )
    return facts.withColumn("missing", missing).filter(F.col("missing") != "").select(
        "transaction_id", "batch_id", "customer_id", "product_id", "store_id", "missing"
    )


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and store, kept sales dated before the previous extract's UTC date."""
    L = layers_for(spark, source_dir)
    extract_days = L.raw(TRANSACTIONS).groupBy("batch_id").agg(
        utc_date(F.min("extracted_at")).alias("_prev_day")
    ).select((F.col("batch_id") + 1).alias("batch_id"), "_prev_day")
    bronze = L.bronze(TRANSACTIONS)
    j = bronze.join(F.broadcast(extract_days), "batch_id")
    late = j.filter(F.col("transaction_date") < F.col("_prev_day"))
    return late.groupBy("batch_id", "store_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff("_prev_day", "transaction_date")).cast("int").alias("max_days_late"),
    )


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each batch's transaction rows flow from raw to bronze, silver and the sales marts."""
    L = layers_for(spark, source_dir)
    counts = batch_counts(L, TRANSACTIONS).select("batch_id", "raw_rows", "bronze_rows")
    silver = L.silver_transactions.groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    matched = L.matched_sales().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.sum("quantity").cast("bigint").alias("matched_units")
    )
    j = counts.join(silver, "batch_id", "left").join(matched, "batch_id", "left").fillna(
        0, ["silver_rows", "matched_rows", "matched_units"]
    )
    return j.select(
        F.col("batch_id").cast("int").alias("batch_id"),
        "raw_rows",
        "bronze_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("redelivered_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        F.col("matched_rows").cast("bigint").alias("matched_rows"),
        F.col("matched_units").cast("bigint").alias("matched_units"),
    )
