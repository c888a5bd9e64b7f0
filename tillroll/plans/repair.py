"""What the repair of an inflated fact table took away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.loader import BatchLoader


def repair_report(loader: BatchLoader, name: str = "silver_transactions") -> DataFrame:
    """Repair a table of appended facts; rows and units of each delivery before and after."""
    sums = lambda rows, label: rows.groupBy("batch_id").agg(F.count("*").alias(f"{label}_rows"), F.sum("quantity").alias(f"{label}_units"))
    before, after = loader.repair_facts(name)
    return sums(before, "stored").join(sums(after, "repaired"), "batch_id", "left").fillna(0, ["repaired_rows", "repaired_units"])
