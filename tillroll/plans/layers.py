"""All layers of the medallion model derived from the delivered extracts.

``Layers`` builds lazy DataFrame plans, not data: bronze is the cleansing of every delivery,
silver the closed form of applying the deliveries in order, and ``matched_sales`` the star
join that the sales marts read.  Nothing is materialised until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.entities import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    Entity,
)
from tillroll.operators.cleanse import cleanse, valid_rows
from tillroll.operators.star import matched_sales
from tillroll.operators.versions import current_from_history, first_delivery_only, pick_per_batch
from tillroll.session import new_run_folder
from tillroll.sources.extracts import read_extract


class Layers:
    """Bronze, silver and star-join plans for the extracts in ``source_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        cutoff: str = DEFAULT_CUTOFF,
        through_batch: int | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.cutoff = cutoff
        self.through_batch = through_batch

    def raw(self, entity: Entity) -> DataFrame:
        """Raw rows of every delivery (up to ``through_batch`` when set)."""
        df = read_extract(self.spark, self.source_dir, entity)
        if self.through_batch is not None:
            df = df.filter(F.col("batch_id") <= F.lit(int(self.through_batch)))
        return df

    def valid(self, entity: Entity) -> DataFrame:
        return valid_rows(self.raw(entity), entity, self.cutoff)

    def bronze(self, entity: Entity) -> DataFrame:
        return cleanse(self.raw(entity), entity, self.cutoff)

    def picks(self, entity: Entity) -> DataFrame:
        """One bronze row per key and batch, as each upsert would take it."""
        return pick_per_batch(self.bronze(entity), entity)

    def silver(self, entity: Entity) -> DataFrame:
        if entity is TRANSACTIONS:
            return self.silver_transactions
        return current_from_history(self.picks(entity), entity)

    @cached_property
    def silver_products(self) -> DataFrame:
        return self.silver(PRODUCTS)

    @cached_property
    def silver_stores(self) -> DataFrame:
        return self.silver(STORES)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self.silver(CUSTOMERS)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return first_delivery_only(self.bronze(TRANSACTIONS))

    def matched_sales(self, exact_amount: bool = False) -> DataFrame:
        return matched_sales(
            self.silver_transactions,
            self.silver_products,
            self.silver_customers,
            self.silver_stores,
            exact_amount=exact_amount,
        )


def layers_for(spark: SparkSession, source) -> Layers:
    """``source`` as layers: a ``Layers`` object as given, or a folder of raw extracts.

    Every job accepts either, so the same report can run over freshly delivered extracts or
    over tables a loader maintains (see ``tillroll.plans.loader.StoredLayers``).
    """
    return source if isinstance(source, Layers) else Layers(spark, source)


def stored(spark: SparkSession, source: str | Layers, rows: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write a layer table, with one partition for each value of ``by``, and read it back.

    Over layers that are stored already, the rows are returned as they are.
    """
    if isinstance(source, Layers):
        return rows
    folder = new_run_folder(spark, name)
    rows.write.partitionBy(*by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
