"""Versioning of dimension rows across deliveries.

A dimension is delivered as a full snapshot in every batch.  Applying the batches one after
another with change-aware upserts (see ``operators.upsert``) has a closed form over the bronze
history, which these operators compute with a single shuffle on the key:

* ``pick_per_batch`` chooses one row per key and batch (ties broken on the attributes, in
  schema order, greatest first, NULLs last);
* ``mark_changes`` flags the deliveries whose compared columns differ, null-safely, from the
  key's previous delivery; the first delivery of a key always counts as a change;
* ``current_from_history`` keeps the latest delivery's attributes and, as
  ``last_modified_on``, the load time of the last change;
* ``history_from_changes`` turns the changes into type 2 versions with validity intervals.

Keys absent from a batch are untouched, so they keep their last delivered version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.entities import Entity

CHANGED = "changed"


def differs(old: list[Column], new: list[Column]) -> Column:
    """True when any pair differs; two NULLs are equal, NULL against a value differs."""
    out = None
    for a, b in zip(old, new, strict=True):
        term = ~a.eqNullSafe(b)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def compared_columns(entity: Entity) -> list[str]:
    """Columns an upsert of this entity compares."""
    cols = list(entity.attributes)
    if entity.compare_load_time:
        cols.append("last_modified_on")
    return cols


def pick_per_batch(bronze: DataFrame, entity: Entity) -> DataFrame:
    """One row per key and batch: the greatest attributes in schema order, NULLs last.

    ``max`` over a struct compares field by field with NULL lowest, which is exactly that
    order, and is combined map-side before the shuffle.
    """
    attrs = [*entity.attributes, "last_modified_on"]
    best = F.max(F.struct(*[F.col(a) for a in attrs])).alias("_best")
    picked = bronze.groupBy(entity.key, "batch_id").agg(best)
    return picked.select(entity.key, *[F.col(f"_best.{a}").alias(a) for a in attrs], "batch_id")


def mark_changes(picks: DataFrame, entity: Entity, compare: list[str] | None = None) -> DataFrame:
    """Add ``changed``: the delivery starts a new version of its key."""
    compare = compared_columns(entity) if compare is None else compare
    w = Window.partitionBy(entity.key).orderBy("batch_id")
    first = F.lag(F.lit(1)).over(w).isNull()
    diff = differs([F.lag(F.col(c)).over(w) for c in compare], [F.col(c) for c in compare])
    return picks.withColumn(CHANGED, first | diff)


def current_from_history(picks: DataFrame, entity: Entity, compare: list[str] | None = None) -> DataFrame:
    """The silver dimension after every batch in ``picks`` was upserted in order."""
    w = Window.partitionBy(entity.key).orderBy("batch_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = mark_changes(picks, entity, compare)
    last_change = F.max(F.when(F.col(CHANGED), F.col("last_modified_on"))).over(running)
    latest = F.lead(F.lit(1)).over(w).isNull()
    out = marked.select(
        entity.key,
        *entity.attributes,
        last_change.alias("last_modified_on"),
        latest.alias("_latest"),
    )
    return out.filter("_latest").select(*entity.silver_columns)


def part_of(key: Column, parts: int) -> Column:
    """The part, from 0, in which a table stores a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def parts_by_delivery(picks: DataFrame, entity: Entity, parts: int) -> DataFrame:
    """The silver dimension after each delivery in ``picks``, in one pass: silver columns, ``part, batch_id``.

    A delivery gets only the parts in which it changes a key, whole: each version of a key goes to
    the deliveries from its own to the one before the next, as far as they changed its part.
    """
    w = Window.partitionBy(entity.key).orderBy("batch_id")
    marked = mark_changes(picks, entity).withColumn("part", part_of(F.col(entity.key), parts))
    last_change = F.last(F.when(F.col(CHANGED), F.col("last_modified_on")), ignorenulls=True).over(w)
    versions = marked.select(
        entity.key, *entity.attributes, last_change.alias("last_modified_on"), "part", F.col("batch_id").alias("_from"), F.lead("batch_id").over(w).alias("_next"))
    # As many rows as there are parts.
    changes = F.broadcast(marked.filter(CHANGED).groupBy("part").agg(F.collect_set("batch_id").alias("_changes")))
    held = F.filter("_changes", lambda b: (b >= F.col("_from")) & (F.col("_next").isNull() | (b < F.col("_next"))))
    return versions.join(changes, "part").select(*entity.silver_columns, "part", F.explode(held).alias("batch_id"))


def history_from_changes(picks: DataFrame, entity: Entity, compare: list[str]) -> DataFrame:
    """Type 2 history: one row per version with ``valid_from``, ``valid_to`` and ``is_current``."""
    marked = mark_changes(picks, entity, compare).filter(F.col(CHANGED))
    w = Window.partitionBy(entity.key).orderBy("batch_id")
    valid_to = F.lead("last_modified_on").over(w)
    return marked.select(
        entity.key,
        *entity.attributes,
        F.col("last_modified_on").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (row_number = 1).

    The ``rank == 1`` filter lets Spark insert a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_delivery_only(bronze_facts: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Fact rows from the first batch that delivered their key; all rows of that batch stay.

    The first batch per key is an aggregate (combined map-side), joined back on (key, batch),
    so a key repeated across a large share of the rows never lands whole in one task: the
    skewed side of the join can be split by adaptive execution.
    """
    # Said here, as the join below needs it: both sides then read the same rows, which are computed once.
    facts = bronze_facts.filter(F.col("batch_id").isNotNull())
    first = facts.groupBy(key).agg(F.min("batch_id").alias("_first"))
    # No batch is before the first one.  Unlike "equal", this leaves the key as the only column to
    # join on, so the aggregate's partitioning serves the join: one shuffle of the facts.
    joined = facts.join(first, key).filter(F.col("batch_id") <= F.col("_first"))
    return joined.select(*bronze_facts.columns)
