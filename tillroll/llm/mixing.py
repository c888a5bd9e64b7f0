"""Mixing sources to target weights by weighted fair queueing.

Each source gets a target, its share of all words by weight, but never more than a few passes over
its own words; what a small source cannot take goes to the others by weight.  Its documents are
shuffled by a hash and queue up, pass after pass.  A document's virtual finish time is the words
its source has sent by its end, divided by the source's target, so that at any time all sources
have sent the same part of their targets.  The mix is the queue in order of finish time, cut off
where it reaches the total budget.

Running totals are taken in two steps, sums of many small buckets first and then the rows within
each, so no source and no time slice has to fit one task.  Only DataFrame functions are used.

A missing source is a source of its own, the last in order.  Null and empty texts have no words;
they belong to the mix with nothing taken.  Repeated rows and ids are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.joins import free_name, sent_if_small
from tillroll.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_PASSES = 3


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source of ``sizes`` (source, size): ``source, source_size, target``.

    Weights go to the sources in code point order and repeat.  Each target is the smaller of the
    source's limit and its weight times one level; the level is the highest of those that follow
    from filling up the first k sources, in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everywhere = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cycle = F.array(*map(F.lit, map(float, weights)))
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0.0))
    level = (total("source_size", everywhere) - total("limit", before)) / (total("weight", everywhere) - total("weight", before))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everywhere) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _running(rows: DataFrame, part: list[str], bucket: str, order: list, size: str, to: str) -> DataFrame:
    """``rows`` with the total of ``size`` up to each row, by ``part``, in order of bucket and order."""
    sums = rows.groupBy(*part, bucket).agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*part, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*part, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(to, F.sum(size).over(within)).join(offsets, [*part, bucket]).withColumn(
        to, F.col(to) + F.col("_before")
    ).drop("_before")


def queue(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 0,
) -> DataFrame:
    """Every pass of every document that could be in the mix, marked if it is.

    Columns: ``row`` (one number per row of ``docs``), ``id``, ``source``, ``size``,
    ``source_size``, ``target``, ``pass``, ``finish``, ``ends_at`` (words of the mix up to and
    with this document; sorting by it gives the mix) and ``taken``.  A document has one row at least.
    """
    sized = checkpointed(docs.select(
        docs[id_col].cast("long").alias("id"), docs[source_col].cast("string").alias("source"),
        word_count(docs[text_col]).alias("size"),
    ).withColumn("row", F.monotonically_increasing_id()))
    # Null-safe key; buckets and slices grow as the root of the rows, and so do their contents.
    key, cells = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), int(sized.count() ** 0.5) + 1
    targets = source_targets(sized, weights, max_passes).withColumn("key", key).drop("source")
    shuffled = sized.withColumn("key", key).withColumn("order", F.xxhash64(F.lit(seed), "id", "size"))
    queued = _running(
        shuffled.withColumn("bucket", F.pmod("order", F.lit(cells))), ["key"], "bucket", ["order", "id", "row"], "size", "sent"
    ).join(targets, "key")
    passes = F.greatest(F.lit(1), F.least(F.lit(max_passes), F.floor(F.try_divide("target", "source_size")) + 1)).cast("int")
    copies = queued.withColumn("pass", F.explode(F.sequence(F.lit(1), F.coalesce(passes, F.lit(1))))).withColumn(
        "finish", F.coalesce(F.try_divide((F.col("pass") - 1) * F.col("source_size") + F.col("sent"), F.col("target")), F.lit(0.0))
    ).withColumn("slice", F.floor(F.col("finish") * cells))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    return _running(copies, [], "slice", ["finish", "key", "pass", "order", "row"], "size", "ends_at").select(
        "row", "id", "source", "size", "source_size", "target", "pass", "finish", "ends_at",
        (F.col("ends_at") <= F.lit(budget)).alias("taken"),
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per row of ``docs``: id, ``size, source_size, target, taken``, the words the mix takes of it."""
    return queue(docs, id_col, **options).groupBy("row", "id", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    ).drop("row").withColumnRenamed("id", id_col)


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them.

    Rows that share an id, or have none, come as often as the one taken most.
    """
    taken = queue(docs, id_col, **options).filter(F.col("taken") & (F.col("size") > 0)).groupBy("row", "id").count()
    own, times = free_name(docs, "taken_id"), free_name(docs, "taken_times")
    most = sent_if_small(taken.groupBy(F.col("id").alias(own)).agg(F.max("count").cast("int").alias(times)))
    repeated = F.explode(F.sequence(F.lit(1), F.col(times)))
    return docs.join(most, docs[id_col].eqNullSafe(F.col(own))).withColumn(times, repeated).drop(own, times)
