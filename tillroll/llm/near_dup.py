"""Near duplicates by bottom-k sketches of word shingles, inverted lists and exact Jaccard.

A document's set holds its distinct runs of five words, lower-cased in A-Z, each under one 64-bit
hash.  Its sketch is the k smallest hashes.  Inverted lists are kept of three retained values that
follow each other, which two similar documents share many times and a common passage rarely gives.
Differing members can part the common ones of two short sets, so documents with up to ``SHORT``
shingles are also listed under single values: the smallest ones, as many as it takes for two similar
sets to have one in common.

* In a list of up to ``PAIRED`` documents each is a candidate with each.
* In a longer list all are candidates with its two most typical documents: the one whose runs are
  the most common on average, and the shortest of those with the least of their own.  Copies that were changed independently, or texts around one passage, are
  nearer to them than to each other; copies that share a change meet in shorter lists.
* Members of a longer list that are in different groups after that can still be similar, as where
  many letters follow one template.  They are compared if they share one of their rarest shingles:
  two similar sets, each sorted from its rarest member on, have a common one near the start.

The sketch of the union estimates the similarity of each candidate pair; pairs well below the
threshold go.  The others are compared on their full sets, and what passes is linked.  Documents
with equal sets count as one until the end, so large groups of copies never form pairs.

With fewer than five words the whole sequence is the only member of the set.  Documents without
words, and null texts, have an empty set and are linked with nothing.  Rows with a null id are
returned as their own component; repeated ids are one document, if their texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import slices_by_bytes
from tillroll.llm.joins import sent_if_small, without_ids
from tillroll.operators.components import linked_components
from tillroll.session import checkpointed

SHINGLE_WORDS, PER_CENT = 5, 75
SKETCH, RUN, PAIRED = 64, 3, 48
#: Estimated shares that are this far below the threshold, over five standard errors, rule a pair out.
MARGIN = 0.28
#: With more members in their union, two sets that share 75 % always have ``RUN`` common ones in a row.
SHORT = 8
#: One in ``SAMPLED`` documents shows which shingles are common; so many of them are put in order.
SAMPLED, ORDERED = 8, 200_000
SLICE_BYTES = 2 << 20

_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_STEP = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted hashes of each text's shingles."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    if not len(data):
        return [np.empty(0, np.uint64) for _ in texts]
    word = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash comes from running sums in which each byte weighs a power of an odd number;
    # multiplying by the inverse power takes the word's place in the text out again.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_STEP, len(data)))])
    words = _mixed((total[ends] - total[starts]) * _powers(pow(_STEP, -1, 2**64), len(data))[starts])
    limits = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i, place in enumerate(_PLACES):
        runs += words[i : i + len(runs)] * place
    runs, sets = _mixed(runs), []
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(_mixed((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
    return sets


def _per_text(docs: DataFrame, columns: str, make) -> DataFrame:
    """``id`` and what ``make`` gives for the sets of a slice, for rows of (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                made = make(shingle_sets([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), **made})

    return docs.mapInArrow(run, f"id long, {columns}")


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))


def sketches(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, same, sketch``; ``same`` is equal for equal sets."""
    # Flipping the top bit keeps the order of unsigned hashes in Spark's signed numbers.
    top = np.uint64(1 << 63)
    return _per_text(docs, "n_shingles long, same binary, sketch array<long>", lambda sets: {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "same": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
        "sketch": _lists([s[:SKETCH] ^ top for s in sets]),
    })


def shared_lists(sketched: DataFrame) -> DataFrame:
    """``key, id, n_shingles, length`` of all lists with several documents."""
    run = lambda i: F.xxhash64(F.slice("sketch", i, RUN))
    keys = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("sketch") - RUN + 1)), run)
    smallest = F.slice("sketch", 1, F.floor(F.size("sketch") * (100 - PER_CENT) / 100).cast("int") + 1)
    alone = F.transform(smallest, lambda value: F.xxhash64(F.array(value)))
    keys = F.when(F.size("sketch") <= SHORT, F.array_union(keys, alone)).otherwise(keys)
    postings = sketched.select("id", "n_shingles", F.explode(keys).alias("key")).repartition("key")
    shared = postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    return checkpointed(postings.join(shared, "key"))


def candidate_pairs(lists: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of documents that share a short list, or a long one with a typical document."""
    # Sets of which one has less than three quarters of the other's members can't be similar.
    alike = lambda m, n: 100 * F.least(m, n) >= PER_CENT * F.greatest(m, n)
    short = lists.filter(F.col("length") <= PAIRED)
    x, y = (short.select("key", F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}")) for side in "ab")
    pairs = x.join(y, "key").filter((F.col("a") < F.col("b")) & alike("n_a", "n_b")).select("a", "b")
    is_long, own = F.col("length") > PAIRED, Window.partitionBy("id")
    runs = F.greatest(F.lit(1), F.least("n_shingles", F.lit(SKETCH)) - RUN + 1)
    long = lists.withColumns({"common": F.avg("length").over(own), "n_long": F.count_if(is_long).over(own)}).filter(is_long)
    document = F.struct("id", "n_shingles")
    typical = long.groupBy("key").agg(F.array_distinct(F.array(
        F.max_by(document, F.struct("common", -F.col("id"))),
        F.max_by(document, F.struct(F.col("n_long") / runs, -F.col("n_shingles"), -F.col("id"))),
    )).alias("typical"))
    stars = long.select("key", "id", "n_shingles").join(typical, "key").select("id", "n_shingles", "typical").distinct().select(
        "id", "n_shingles", F.explode("typical").alias("typical")).filter(alike("n_shingles", "typical.n_shingles")).select(
        F.least("id", "typical.id").alias("a"), F.greatest("id", "typical.id").alias("b"))
    return pairs.unionByName(stars.filter("a < b")).distinct()


def members_apart(lists: DataFrame, components: DataFrame) -> DataFrame:
    """``id, component`` of the documents in long lists that hold several components."""
    own = F.coalesce("component", "id").alias("component")
    by_id = lists.filter(F.col("length") > PAIRED).groupBy("id").agg(F.collect_list("key").alias("keys"))
    long = by_id.join(components.withColumnRenamed("entity", "id"), "id", "left").select(F.explode("keys").alias("key"), "id", own)
    mixed = long.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    return checkpointed(long.join(mixed, "key", "left_semi").select("id", "component").distinct())


def common_values(sets: DataFrame) -> np.ndarray:
    """Shingles of several components in many documents, from the rarest to the most common.

    They are counted in some of the documents only, as they merely set an order.
    """
    some = sets.filter(F.xxhash64("id") % SAMPLED == 0).select("component", F.explode("shingles").alias("value"))
    counts = some.groupBy("value").agg(F.count("*").alias("places"), F.min("component").alias("least"), F.max("component").alias("most"))
    common = counts.filter((F.col("places") > PAIRED // SAMPLED) & (F.col("least") < F.col("most")))
    rows = common.orderBy(F.desc("places"), "value").limit(ORDERED).select("value").collect()
    return np.array([r["value"] for r in reversed(rows)], np.int64).view(np.uint64)


def pairs_by_rare_members(docs: DataFrame, apart: DataFrame, per_cent: int = PER_CENT) -> DataFrame:
    """Distinct pairs (a, b) from different components that can share ``per_cent`` of their union.

    ``apart`` has the ``id`` and ``component`` of the documents to compare.  Of two similar sets in
    one order, the first common member has at least as many members from there on, in both, as they
    must have in common.  This holds for any order; with common shingles last, few sets meet.
    """
    apart = sent_if_small(apart)
    texts = docs.join(apart.select("id"), "id", "left_semi")
    common = common_values(_per_text(texts, "shingles array<long>", lambda sets: {"shingles": _lists(sets)}).join(apart, "id"))
    by_value = np.argsort(common)
    ordered = np.append(common[by_value], np.uint64(0))

    def rarest(values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(ordered[:-1], values)
        rank = np.where((ordered[at] == values) & (at < len(by_value)), np.append(by_value, 0)[at], -1)
        return values[np.argsort(rank, kind="stable")[: len(values) * (100 - per_cent) // 100 + 1]]

    starts = _per_text(texts, "n long, rarest array<long>", lambda sets: {
        "n": pa.array(map(len, sets), pa.int64()), "rarest": _lists([rarest(s) for s in sets])})
    placed = checkpointed(starts.join(apart, "id").select("id", "component", "n", F.posexplode("rarest").alias("at", "value")).select(
        "id", "component", "n", (F.col("n") - F.col("at")).alias("rest"), "value"))
    shared = placed.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.mode("component").alias("main")).filter(
        "least < most").select("value", "main")
    placed = checkpointed(placed.join(shared, "value").withColumn("minor", F.col("component") != F.col("main")).drop("main"))
    # Documents of a value's largest component meet those of the others only, never each other.
    smaller = placed.filter(F.col("rest") * (100 + per_cent) >= F.col("n") * 2 * per_cent).withColumn("meets_minor", ~F.col("minor"))
    larger = placed.withColumn("meets_minor", F.explode(F.when(F.col("minor"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    x, y = smaller.alias("x"), larger.alias("y")
    return x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.meets_minor") == F.col("y.meets_minor"))
        & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id")) & (F.col("x.component") != F.col("y.component"))
        & (F.least("x.rest", "y.rest") * (100 + per_cent) >= (F.col("x.n") + F.col("y.n")) * per_cent)
    ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def estimated_share(a: Column, b: Column) -> Column:
    """The share of common members among the smallest of the union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both as ``of_a`` and ``of_b``."""
    for side in "ab":
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs


def similar_pairs(docs: DataFrame, sketched: DataFrame, pairs: DataFrame, per_cent: int = PER_CENT) -> DataFrame:
    """Those of ``pairs`` whose full sets share ``per_cent`` of their union."""
    likely = checkpointed(_beside(pairs, sketched, "sketch").filter(
        estimated_share(F.col("of_a"), F.col("of_b")) >= per_cent / 100 - MARGIN).select("a", "b"))
    ids = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    texts = docs.join(sent_if_small(ids), "id", "left_semi")
    sets = _per_text(texts, "shingles array<long>", lambda found: {"shingles": _lists(found)})
    common = F.size(F.array_intersect("of_a", "of_b"))
    return _beside(likely, checkpointed(sets.dropDuplicates(["id"])), "shingles").filter(
        100 * common >= per_cent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def similar_groups(docs: DataFrame, sketched: DataFrame) -> DataFrame:
    """``entity, component`` of the documents that are linked with others."""
    lists = shared_lists(sketched)
    components = checkpointed(linked_components(similar_pairs(docs, sketched, candidate_pairs(lists))))
    apart = members_apart(lists, components)
    if apart.isEmpty():
        return components
    more = checkpointed(similar_pairs(docs, sketched, pairs_by_rare_members(docs, apart)))
    return components if more.isEmpty() else linked_components(components.toDF("a", "b").unionByName(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_shingles``, ``component_id`` (its smallest id) and ``kept``."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    found = checkpointed(sketches(rows))
    linkable = found.filter("id is not null and n_shingles > 0")
    firsts = linkable.groupBy("same").agg(F.min("id").alias("first"))
    single = linkable.join(firsts.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi").dropDuplicates(["id"])
    components = similar_groups(rows, single)
    grouped = firsts.join(components, F.col("first") == F.col("entity"), "left").select(
        "same", F.coalesce("component", "first").alias("component"))
    return found.drop("sketch").join(grouped, "same", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group."""
    return without_ids(docs, near_duplicates(docs, id_col, text_col).filter("not kept").select(id_col), id_col)
