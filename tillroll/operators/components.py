"""Connected components of linked entities.

Links are rewritten until each entity points at the smallest one it can reach.  A round has two
steps.  First every entity hands its larger neighbours over to its smallest one, then it hands over
the smaller ones.  Paths shrink with each round, so long chains need few rounds.  Each
round is a pair of aggregations and joins over the links, written to the shared checkpoint folder:
lineage stays short and a lost executor never replays earlier rounds.

Entities sharing an identifier (an e-mail address, a phone number) are linked to the smallest
entity that has it, never to each other, so a popular identifier costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each entity to the smallest one."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(back) if larger else links.filter("a > b").unionByName(back.filter("a > b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """``(entity, component)`` for every entity of ``links``, whose two columns hold linked ones.

    The component is the smallest entity reachable.
    """
    a, b = links.columns
    now = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna())
    entities = now.select(F.col("a").alias("entity")).union(now.select("b")).distinct()
    now, before = now.filter("a <> b"), None
    while True:
        now = checkpointed(_hand_over(_hand_over(now, larger=True), larger=False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return entities.join(now, entities["entity"] == now["a"], "left").select(
        "entity", F.coalesce("b", "entity").alias("component"))


def connected_components(links: DataFrame, entity: str, ident: str) -> DataFrame:
    """``(entity, component)`` where component is the smallest entity id reachable.

    ``links`` holds one row per (entity, identifier) pair; entities with no identifier are not
    in the output.
    """
    pairs = checkpointed(links.select(entity, ident).dropna().distinct())
    least = pairs.groupBy(ident).agg(F.min(entity).alias("_least"))
    return linked_components(pairs.join(least, ident).select(entity, "_least")).withColumnRenamed("entity", entity)
