"""Raw extract readers.

Extracts are Parquet.  They are always read with the entity's declared schema, so a column
whose type drifted is caught by the schema check instead of silently changing the plan, and
Parquet footers are not inferred on every run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.entities import Entity


def read_source(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet extract, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def extract_path(source_dir: str, entity: Entity) -> str:
    """Location of an entity's extract inside a source folder (``<dir>/<raw_table>.parquet``)."""
    return os.path.join(source_dir, f"{entity.raw_table}.parquet")


def read_extract(
    spark: SparkSession, source_dir: str, entity: Entity, batch_id: int | None = None
) -> DataFrame:
    """The raw rows of one entity, optionally restricted to one delivery batch.

    The batch filter is a plain comparison on a typed column, so it reaches the Parquet scan
    and skips row groups of other deliveries.
    """
    df = read_source(spark, extract_path(source_dir, entity), entity.raw_schema)
    if batch_id is not None:
        df = df.filter(F.col("batch_id") == F.lit(int(batch_id)))
    return df
