"""The batch pipeline: one delivery through bronze, silver and gold against stored tables.

``BatchLoader.run_batch`` performs, for one delivery, the thirteen table writes of the medallion
model: four bronze partitions (plus a quarantine of rejected rows), the changed parts of three
silver dimensions, one silver fact partition holding only sale ids never promoted before, the
changed dates of the sales summary and four small gold snapshots.  All writes follow
``sources.tables``: a retried batch replaces only what it wrote itself, the previous version stays
readable until the new one is committed, and a batch older than the last applied one is refused.

``BatchLoader.load_history`` brings empty tables to the same state by one pass over all deliveries
for each table.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.entities import ALL_ENTITIES, CUSTOMERS, DEFAULT_CUTOFF, DIMENSIONS, PRODUCTS, STORES, TRANSACTIONS, Entity
from tillroll.operators import marts
from tillroll.operators.cleanse import deduplicate, rejected_rows, valid_rows
from tillroll.operators.upsert import ACTION, upsert
from tillroll.operators.versions import compared_columns, first_delivery_only, part_of, parts_by_delivery, pick_per_batch
from tillroll.plans.layers import Layers
from tillroll.plans.quality import require_declared_schema
from tillroll.session import checkpointed, new_run_folder
from tillroll.sources.extracts import extract_path, read_extract
from tillroll.sources.tables import LayerStore, OutOfOrderBatch, Write

BRONZE = {"bronze_products": PRODUCTS, "bronze_stores": STORES, "bronze_customers": CUSTOMERS,
          "bronze_transactions": TRANSACTIONS}
SILVER_DIMENSIONS = {"silver_products": PRODUCTS, "silver_stores": STORES, "silver_customers": CUSTOMERS}
GOLD = ("gold_sales_summary", "gold_category_summary", "gold_product_sales", "gold_store_performance",
        "gold_citywise_customers")
LAYER_TABLES = (*BRONZE, *SILVER_DIMENSIONS, "silver_transactions", *GOLD)

#: Parts of each dimension, by key, and buckets of the table of sale ids.  A table keeps the number it
#: began with; with some 100 MB in each, a delivery rewrites little besides what it changes.
PARTS, BUCKETS = 8, 16

#: Products or stores up to this number are sent to all tasks, some 100 MB, instead of dealing out sales by them.
SENT_ROWS = 1_000_000

SIZES_SCHEMA = "table_name string, row_count bigint"


class RunInterrupted(RuntimeError):
    """Raised by a recovery drill that stops a run after a given number of writes."""


_BRONZE_SCHEMAS: dict[str, T.StructType] = {}


def bronze_schema(spark: SparkSession, entity: Entity) -> T.StructType:
    """The schema of an entity's bronze rows, derived from the cleansing plan itself."""
    described = repr(entity)
    if described not in _BRONZE_SCHEMAS:
        empty = spark.createDataFrame([], entity.raw_schema)
        _BRONZE_SCHEMAS[described] = deduplicate(valid_rows(empty, entity), entity).schema
    return _BRONZE_SCHEMAS[described]


def silver_schema(spark: SparkSession, entity: Entity) -> T.StructType:
    return T.StructType([f for f in bronze_schema(spark, entity).fields if f.name != "batch_id"])


def summary_schema(spark: SparkSession, entities: tuple[Entity, ...] = ALL_ENTITIES) -> T.StructType:
    by_name = {e.name: e for e in entities}
    empty = [spark.createDataFrame([], silver_schema(spark, by_name[n])) for n in ("product", "customer", "store")]
    return marts.sales_summary(spark.createDataFrame([], bronze_schema(spark, by_name["transaction"])), *empty).schema


class BatchLoader:
    """Loads deliveries from ``source_dir`` into the layer tables under ``root``.

    ``entities`` describe the four extracts; a catalogue with text codes, for one, needs another
    description of products and sales, and no other code.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, root: str, cutoff: str = DEFAULT_CUTOFF, parts: int = PARTS, buckets: int = BUCKETS,
        entities: tuple[Entity, ...] = ALL_ENTITIES,
    ):
        self.entities = {e.name: e for e in entities}
        self.facts = self.entities["transaction"]
        self.bronze_tables = {f"bronze_{e.name}s": e for e in entities}
        self.dimensions = {f"silver_{e.name}s": e for e in entities if e is not self.facts}
        self.parts, self._buckets = parts, buckets
        self.spark = spark
        self.source_dir = source_dir
        self.store = LayerStore(spark, root)
        self.cutoff = cutoff
        self._writes = 0
        self._stop_after = None
        self._lock = threading.Lock()

    def _wrote(self) -> None:
        with self._lock:
            self._writes += 1
            stop = self._stop_after is not None and self._writes >= self._stop_after
        if stop:
            raise RunInterrupted(f"stopped after {self._writes} writes")

    @staticmethod
    def _together(tasks) -> None:
        """Run independent table writes as concurrent Spark jobs; re-raise the first failure."""
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            futures = [pool.submit(t) for t in tasks]
        for f in futures:
            f.result()

    def last_complete_batch(self) -> int | None:
        return self.store.last_complete_batch(list(LAYER_TABLES))

    # -- bronze ------------------------------------------------------------------------
    def load_bronze(self, entity: Entity, name: str, batch_id: int) -> None:
        """Check the extract's schema, quarantine its rejects and append its bronze partition."""
        actual = self.spark.read.parquet(extract_path(self.source_dir, entity))
        require_declared_schema(actual, entity)
        raw = read_extract(self.spark, self.source_dir, entity, batch_id)
        self.store.write_partition(rejected_rows(raw, entity, self.cutoff), f"quarantine_{entity.name}", batch_id)
        bronze = deduplicate(valid_rows(raw, entity, self.cutoff), entity)
        self.store.write_partition(bronze, name, batch_id)
        self._wrote()

    def bronze_batch(self, name: str, entity: Entity, batch_id: int) -> DataFrame:
        """The stored bronze rows of one delivery."""
        schema = silver_schema(self.spark, entity)
        path = self.store.written_path(name, batch_id)
        return self.spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(batch_id))

    # -- silver ------------------------------------------------------------------------
    def upsert_dimension(self, name: str, entity: Entity, bronze_name: str, batch_id: int) -> None:
        """Upsert the delivery, reading and rewriting only the parts in which it changes a key."""
        schema, part = silver_schema(self.spark, entity), part_of(F.col(entity.key), self.parts)
        bronze = self.bronze_batch(bronze_name, entity, batch_id)
        source = pick_per_batch(bronze, entity).drop("batch_id")
        columns, compare = [*entity.attributes, "last_modified_on"], compared_columns(entity)
        if entity.compare_load_time:
            changed = bronze  # each delivered key has a new load time
        else:
            compared = upsert(self.store.read_snapshot(name, schema, below=batch_id), source, entity.key, columns, compare, with_action=True)
            changed = compared.filter(F.col(ACTION).isin("insert", "update"))
        # As many numbers as there are parts.
        touched = [r["part"] for r in changed.select(part.alias("part")).distinct().collect()]
        target = self.store.read_snapshot(name, schema, below=batch_id, parts=[str(p) for p in touched])
        merged = upsert(target, source.filter(part.isin(touched)), entity.key, columns, compare)
        self.store.write_parts(merged.withColumns({"part": part, "batch_id": F.lit(batch_id)}), name, "part", [batch_id])
        self._wrote()

    def sale_ids(self) -> str:
        """The name of the table of promoted sale ids, stored in buckets by id.

        A delivery's ids are dealt into the same buckets and meet the earlier ones where those
        are stored.  Each row names the write that it belongs to, so that only those of committed
        batches count.
        """
        name = f"sale_ids_{hashlib.md5(self.store.root.encode()).hexdigest()[:12]}"
        for write in self.store.writes("sale_ids").values():
            self._buckets = write.parts["buckets"]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (transaction_id BIGINT, write STRING) USING parquet "
            f"CLUSTERED BY (transaction_id) INTO {self._buckets} BUCKETS LOCATION '{self.store.table_path('sale_ids')}'")
        return name

    def new_sales(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose sale id no earlier delivery promoted; earlier ids are not shuffled."""
        earlier = {w.path for w in self.store.writes("sale_ids", below=batch_id).values()}
        ids = self.spark.table(self.sale_ids()).filter(F.col("write").isin(*earlier)).select("transaction_id")
        return batch.join(ids, "transaction_id", "left_anti").select(*batch.columns)

    def keep_sale_ids(self, *batch_ids: int) -> None:
        """Add the sale ids of stored fact partitions to the table of ids."""
        name, writes = self.sale_ids(), self.store.writes("silver_transactions")
        label = self.store.attempt_path("sale_ids").rpartition("=")[2]
        paths = [writes[b].path for b in batch_ids if writes[b].rows]
        if paths:
            ids = self.spark.read.schema("transaction_id long").parquet(*paths).select("transaction_id", F.lit(label).alias("write"))
            ids.repartition(self._buckets, "transaction_id").write.insertInto(name)
        for b in batch_ids:
            self.store.stage("sale_ids", b, Write("buckets", writes[b].rows, label, "transaction_id", {"buckets": self._buckets}))

    def promote_facts(self, batch_id: int) -> None:
        """Append the delivery's sales whose id no earlier delivery promoted."""
        batch = self.bronze_batch("bronze_transactions", self.facts, batch_id)
        self.store.write_partition(self.new_sales(batch, batch_id), "silver_transactions", batch_id)
        self.keep_sale_ids(batch_id)
        self._wrote()

    def append_facts(self, batch_id: int, name: str = "silver_transactions") -> None:
        """Append all bronze sales so far as they are, known sale ids included.

        For tables that are to hold every load in full; ``promote_facts`` keeps each sale once, and
        ``repair_facts`` makes that of a table filled this way.
        """
        bronze = self.store.read_partitions("bronze_transactions", bronze_schema(self.spark, self.facts), below=batch_id + 1)
        self.store.write_appended(bronze, name, batch_id)
        self._wrote()

    def without_copies(self, name: str) -> DataFrame:
        """The rows of an appended table, with those of a delivery taken from one load of all that hold the same.

        Loads that hold the same rows agree in number and in the sums of two 64-bit hashes of each row,
        so copies are told without dealing them out.  Loads that differ are all returned.
        """
        rows = self.store.read_appended(name, bronze_schema(self.spark, self.facts))
        stored = rows.withColumn("_file", F.col("_metadata.file_path"))
        hashes = [F.xxhash64(*rows.columns), F.xxhash64(F.lit(name), *rows.columns)]
        # Summed in halves, which stay within a long.
        halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        sums = [f"_sum{i}" for i in range(len(halves))]
        # As many rows as files times deliveries.
        files = stored.groupBy("_file", "batch_id").agg(F.count("*").alias("_rows"), *[F.sum(h).alias(s) for s, h in zip(sums, halves, strict=True)])
        loads = files.groupBy(F.regexp_extract("_file", "^(.*)/", 1).alias("_load"), "batch_id").agg(
            F.collect_list("_file").alias("_files"), *[F.sum(c).alias(c) for c in ("_rows", *sums)])
        once = loads.groupBy("batch_id", "_rows", *sums).agg(F.min_by("_files", "_load").alias("_files"))
        taken = once.select("batch_id", F.explode("_files").alias("_file"))
        return stored.join(F.broadcast(taken), ["_file", "batch_id"], "left_semi").select(*rows.columns)

    def repair_facts(self, name: str = "silver_transactions") -> tuple[DataFrame, DataFrame]:
        """Keep each sale of an appended table once, from the first delivery with its id; return the table before and after.

        The old table stays readable until the new one is written; a second repair changes nothing.
        """
        schema = bronze_schema(self.spark, self.facts)
        before, last = self.store.read_appended(name, schema), max(self.store.committed(name))
        # Rows of one delivery differ from each other, so equal ones come from repeated appends.
        self.store.write_snapshot(first_delivery_only(self.without_copies(name).distinct()), name, last)
        self.store.commit(last)
        return before, self.store.read_appended(name, schema)

    # -- all deliveries at once ----------------------------------------------------------
    def load_bronze_history(self, entity: Entity) -> list[int]:
        """Cleanse all deliveries of one extract that are not in bronze yet, in one pass; return their numbers."""
        name = f"bronze_{entity.name}s"
        require_declared_schema(self.spark.read.parquet(extract_path(self.source_dir, entity)), entity)
        raw, done = read_extract(self.spark, self.source_dir, entity), self.store.committed(name)
        new = sorted(b for b in raw.agg(F.collect_set("batch_id")).first()[0] if b not in done)
        for b in new:
            self.store.check_order(name, b)
        raw = raw.filter(F.col("batch_id").isin(new))
        self._together([
            lambda: self.store.write_partitions(rejected_rows(raw, entity, self.cutoff), f"quarantine_{entity.name}", new),
            lambda: self.store.write_partitions(deduplicate(valid_rows(raw, entity, self.cutoff), entity), name, new),
        ])
        return new

    def load_dimension_history(self, name: str) -> list[int]:
        """Apply all new deliveries of a dimension in order, in one pass, with the version after each of them."""
        entity = self.dimensions[name]
        schema = silver_schema(self.spark, entity)
        new, before = self.load_bronze_history(entity), max(self.store.committed(name), default=None)
        bronze = self.store.read_partitions(f"bronze_{entity.name}s", bronze_schema(self.spark, entity)).filter(F.col("batch_id").isin(new))
        picks = pick_per_batch(bronze, entity)
        if before is not None:
            picks = picks.unionByName(self.store.read_snapshot(name, schema).withColumn("batch_id", F.lit(before)))
        self.store.write_parts(parts_by_delivery(picks, entity, self.parts).filter(F.col("batch_id").isin(new)), name, "part", new)
        return new

    def load_history(self) -> list[int]:
        """Fill empty bronze and silver tables from all deliveries, with one pass over each extract."""
        found = {b for name in self.dimensions for b in self.load_dimension_history(name)} | set(self.load_bronze_history(self.facts))
        batches = sorted(found)
        facts = first_delivery_only(self.store.read_partitions("bronze_transactions", bronze_schema(self.spark, self.facts)))
        self.store.write_partitions(facts, "silver_transactions", batches)
        self.keep_sale_ids(*batches)
        self.store.commit(*batches)
        return batches

    # -- gold --------------------------------------------------------------------------
    def silver(self, entity: str, below: int) -> DataFrame:
        """The silver table of an entity, given by name, as it was before the batch ``below``."""
        described = self.entities[entity]
        if described is self.facts and any(w.kind != "partitioned" for w in self.store.writes("silver_transactions").values()):
            return self.store.read_appended("silver_transactions", bronze_schema(self.spark, described))
        if described is self.facts:
            return self.store.read_partitions("silver_transactions", bronze_schema(self.spark, described), below)
        return self.store.read_snapshot(f"silver_{entity}s", silver_schema(self.spark, described), below)

    def sales_summary(self, below: int | None = None, dates: list[str] | None = None) -> DataFrame:
        """The stored sales summary, of all or some sale dates."""
        return self.store.read_snapshot("gold_sales_summary", summary_schema(self.spark, tuple(self.entities.values())), below, dates)

    def changed_dates(self, before: int, batch_id: int) -> set[str]:
        """Dates of the summary before ``batch_id`` with sales of a product or store that changed since ``before``."""
        sold, changed = self.sales_summary(batch_id).select("transaction_date", "product_id", "store_id"), F.lit(False)
        for name, compare in (("product", ["product_name", "category", "price"]), ("store", ["store_name", "location"])):
            key = self.entities[name].key
            keys = marts.changed_keys(self.silver(name, before + 1), self.silver(name, batch_id + 1), key, compare)
            keys = self.if_small(checkpointed(keys), f"silver_{name}s", batch_id).withColumn(f"_{name}", F.lit(True))
            sold, changed = sold.join(keys, key, "left"), changed | F.col(f"_{name}").isNotNull()
        return self._dates(sold.filter(changed))

    @staticmethod
    def _dates(rows: DataFrame) -> set[str]:
        # One value for each day of sales at most.
        return {str(r[0]) for r in rows.select("transaction_date").distinct().collect()}

    def if_small(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``rows``, taken from the table ``name``, marked to be sent to all tasks if that table is small enough."""
        return F.broadcast(rows) if (self.store.size(name, batch_id) or 0) <= SENT_ROWS else rows

    def write_sales_summary(self, batch_id: int) -> None:
        """Write the sale dates of the summary that the batch changes; without an earlier summary, all.

        Sales that lack their product, customer or store are kept aside.  A later batch reads these
        and its own sales, and takes all others from the summary.  Sales are matched once and stored,
        as the dates to write have to be known before the summary is put together.
        """
        facts, products, customers, stores = (self.silver(e, batch_id + 1) for e in ("transaction", "product", "customer", "store"))
        products, stores = self.if_small(products, "silver_products", batch_id), self.if_small(stores, "silver_stores", batch_id)
        # Tables to which whole histories were appended hold earlier sales again, so nothing can be added up.
        once = all(w.kind == "partitioned" for w in self.store.writes("silver_transactions").values())
        before = max((b for b in self.store.committed("gold_sales_summary") if b < batch_id), default=None)
        adds = once and before in self.store.committed("waiting_sales")
        schema = T.StructType([bronze_schema(self.spark, self.facts)[c] for c in marts.WAITING])
        if adds:
            waiting = self.store.read_snapshot("waiting_sales", schema, below=before + 1)
            facts = facts.filter(F.col("batch_id") > before).select(*marts.WAITING).unionByName(waiting)
        marked, summary = marts.match_sales(facts, products, customers, stores), None
        if once:
            self.store.write_divided(marked, "matched", {True: "matched_sales", False: "waiting_sales"}, batch_id)
            sales = self.store.read_snapshot("matched_sales", schema, below=batch_id + 1)
        else:
            sales = marked.filter("matched")
        if adds:
            dates = self._dates(sales) | self.changed_dates(before, batch_id)
            summary = self.sales_summary(batch_id, sorted(dates))
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = marts.add_to_summary(summary, sales, products, stores, tasks).withColumn("batch_id", F.lit(batch_id))
        # Joins with tables sent to all tasks leave the sales of a date together.
        dealt = all((self.store.size(n, batch_id) or 0) <= SENT_ROWS for n in ("silver_products", "silver_stores"))
        self.store.write_parts(rows, "gold_sales_summary", "transaction_date", [batch_id], order=("product_id", "store_id"), dealt=dealt)

    def build_gold(self, batch_id: int) -> None:
        """Write the five gold tables of ``batch_id`` from the silver tables as of that batch."""
        products, stores, customers = (self.silver(e, batch_id + 1) for e in ("product", "store", "customer"))
        jobs = {
            "gold_category_summary": marts.category_summary(products),
            "gold_product_sales": marts.product_listing(products),
            "gold_store_performance": marts.store_listing(stores),
            "gold_citywise_customers": marts.citywise_customers(customers),
        }

        def task(write):
            def run():
                write()
                self._wrote()

            return run

        self._together([
            task(lambda: self.write_sales_summary(batch_id)),
            *[task(lambda n=n, df=df: self.store.write_snapshot(df, n, batch_id)) for n, df in jobs.items()],
        ])

    # -- one delivery ------------------------------------------------------------------
    def run_batch(self, batch_id: int, stop_after: int | None = None) -> dict[str, int | None]:
        """Load one delivery through all layers; return each layer table's row count after it."""
        self.store.forget_unfinished()
        for name in LAYER_TABLES:
            self.store.check_order(name, batch_id)
        done = self.last_complete_batch() or 0
        left = [b for b in delivered_batches(self.spark, self.source_dir) if done < b < batch_id]
        if left:
            raise OutOfOrderBatch(f"batch {batch_id} has to wait for delivered batches {left}")
        self._writes, self._stop_after = 0, stop_after
        self._together([lambda n=n, e=e: self.load_bronze(e, n, batch_id) for n, e in self.bronze_tables.items()])
        silver = [
            lambda n=n, e=e: self.upsert_dimension(n, e, f"bronze_{e.name}s", batch_id)
            for n, e in self.dimensions.items()
        ]
        self._together([*silver, lambda: self.promote_facts(batch_id)])
        self.build_gold(batch_id)
        self.store.commit(batch_id)
        return self.sizes(batch_id)

    def sizes(self, batch_id: int) -> dict[str, int | None]:
        return {name: self.store.size(name, batch_id) for name in LAYER_TABLES}


def delivered_batches(spark: SparkSession, source_dir: str) -> list[int]:
    """Delivery numbers present in any extract (a handful of integers)."""
    ids = None
    for e in (PRODUCTS, STORES, CUSTOMERS, TRANSACTIONS):
        b = read_extract(spark, source_dir, e).select("batch_id")
        ids = b if ids is None else ids.unionByName(b)
    return sorted(r[0] for r in ids.distinct().collect() if r[0] is not None)


def _sizes_frame(spark: SparkSession, sizes: dict[str, int | None]) -> DataFrame:
    return spark.createDataFrame([(k, v) for k, v in sizes.items()], SIZES_SCHEMA)


def replay(spark: SparkSession, source_dir: str, root: str) -> list[tuple[int, str, int | None]]:
    """Apply every delivered batch in order to empty tables under ``root``."""
    p = BatchLoader(spark, source_dir, root)
    out = []
    for b in delivered_batches(spark, source_dir):
        out.extend((b, name, n) for name, n in p.run_batch(b).items())
    return out


def load_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Take all deliveries of one dimension through bronze and silver and read back the last version."""
    loader = BatchLoader(spark, source_dir, new_run_folder(spark, name))
    loader.store.commit(*loader.load_dimension_history(name))
    return loader.store.read_snapshot(name, silver_schema(spark, SILVER_DIMENSIONS[name]))


def load_batch_all_layers(spark: SparkSession, source_dir: str, batch_id: int | None = None) -> DataFrame:
    """Run one delivery (by default the last) through all layers after the earlier ones."""
    batches = delivered_batches(spark, source_dir)
    target = batches[-1] if batch_id is None else batch_id
    p = BatchLoader(spark, source_dir, new_run_folder(spark, "layers"))
    sizes = {}
    for b in [x for x in batches if x <= target]:
        sizes = p.run_batch(b)
    return _sizes_frame(spark, sizes)


def replay_all_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer from empty, batch by batch, with table sizes after each batch."""
    rows = replay(spark, source_dir, new_run_folder(spark, "replay"))
    return spark.createDataFrame(rows, "batch_id int, table_name string, row_count bigint")


def resume_after_failure(spark: SparkSession, source_dir: str, stop_after: int = 6) -> DataFrame:
    """Stop the last batch after ``stop_after`` writes, rerun it, and report the table sizes."""
    batches = delivered_batches(spark, source_dir)
    root = new_run_folder(spark, "resume")
    first_run = BatchLoader(spark, source_dir, root)
    for b in batches[:-1]:
        first_run.run_batch(b)
    try:
        first_run.run_batch(batches[-1], stop_after=stop_after)
    except RunInterrupted:
        pass
    return _sizes_frame(spark, resume(spark, source_dir, root))


def resume(spark: SparkSession, source_dir: str, root: str) -> dict[str, int | None]:
    """Restart from the commit log: rerun every delivery after the last complete batch."""
    restarted = BatchLoader(spark, source_dir, root)
    resume_from = (restarted.last_complete_batch() or 0) + 1
    sizes = restarted.sizes(resume_from - 1)
    for b in [x for x in delivered_batches(spark, source_dir) if x >= resume_from]:
        sizes = restarted.run_batch(b)
    return sizes


def read_layer_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current contents of one layer table under ``root``."""
    store = LayerStore(spark, root)
    entity = {**BRONZE, **SILVER_DIMENSIONS, "silver_transactions": TRANSACTIONS}.get(name)
    if name in BRONZE or name == "silver_transactions":
        return store.read_partitions(name, bronze_schema(spark, entity))
    if name in SILVER_DIMENSIONS:
        return store.read_snapshot(name, silver_schema(spark, entity))
    if name == "gold_sales_summary":
        return store.read_snapshot(name, summary_schema(spark))
    return spark.read.parquet(store.location(name))


def seed_silver_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the three silver dimensions once from the first delivery; refuse to overwrite."""
    batches = delivered_batches(spark, source_dir)
    first = batches[0]
    root = root or new_run_folder(spark, "seed")
    store = LayerStore(spark, root)
    taken = [name for name in SILVER_DIMENSIONS if store.committed(name)]
    if taken:
        raise FileExistsError(f"already seeded or loaded: {', '.join(taken)}")
    out = None
    for name, entity in SILVER_DIMENSIONS.items():
        raw = read_extract(spark, source_dir, entity, first)
        bronze = deduplicate(valid_rows(raw, entity), entity)
        seeded = pick_per_batch(bronze, entity).drop("batch_id")
        part = part_of(F.col(entity.key), PARTS)
        store.write_parts(seeded.withColumns({"part": part, "batch_id": F.lit(first)}), name, "part", [first])
        rows = store.read_snapshot(name, silver_schema(spark, entity)).select(
            F.lit(entity.name).alias("entity"), F.col(entity.key).cast("bigint").alias("key"), "last_modified_on"
        )
        out = rows if out is None else out.unionByName(rows)
    store.commit(first)
    return out


def register_tables(spark: SparkSession, store: LayerStore, database: str) -> dict[str, str]:
    """Name every layer table in the session catalog, pointing at its current files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/_catalog'")
    names = {}
    for name in LAYER_TABLES:
        qualified = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        column, folders = store.partitions(name)
        if folders:
            kinds = {f.name: f.dataType.simpleString() for f in read_layer_table(spark, store.root, name).schema} | ({"part": "int"} if column == "part" else {})
            columns = ", ".join(f"`{c}` {kind}" for c, kind in kinds.items())
            spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet PARTITIONED BY ({column}) LOCATION '{store.table_path(name)}'")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{store.location(name)}'")
        names[name] = qualified
    refresh_tables(spark, store, names)
    return names


def refresh_tables(spark: SparkSession, store: LayerStore, names: dict[str, str]) -> None:
    """Bring registered names up to date after later batches.

    Snapshot tables are repointed to their newest committed snapshot; other tables get the
    committed folder of each batch or part and no other.  Cached file listings are refreshed
    either way.
    """
    for name, qualified in names.items():
        column, folders = store.partitions(name)
        if not folders:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{store.location(name)}'")
            continue
        known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
        added = " ".join(f"PARTITION ({column}='{value}') LOCATION '{folder}'" for value, folder in folders.items() if f"{column}={value}" not in known)
        if added:
            spark.sql(f"ALTER TABLE {qualified} ADD {added}")
        for value, folder in folders.items():
            if f"{column}={value}" in known:
                spark.sql(f"ALTER TABLE {qualified} PARTITION ({column}='{value}') SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {qualified}")


def register_layer_tables(spark: SparkSession, source_dir: str, database: str = "retail_layers") -> DataFrame:
    """Register the thirteen layer tables by name, keep them current, and count them by name.

    All deliveries but the last are loaded and registered; the last delivery is then loaded
    and the names refreshed, so the counts read through the catalog include every batch.
    """
    root = new_run_folder(spark, "catalog")
    batches = delivered_batches(spark, source_dir)
    run = BatchLoader(spark, source_dir, root)
    for b in batches[:-1]:
        run.run_batch(b)
    names = register_tables(spark, run.store, database)
    run.run_batch(batches[-1])
    refresh_tables(spark, run.store, names)
    rows = [(name, spark.table(q).count()) for name, q in names.items()]
    return spark.createDataFrame(rows, SIZES_SCHEMA)


class StoredLayers(Layers):
    """Layers read from the tables a ``BatchLoader`` maintains under ``root``.

    Reports given a ``StoredLayers`` read the committed bronze partitions, silver snapshots
    and silver fact partitions instead of recomputing them from every delivered extract, so a
    daily report scans the maintained tables only.  ``source_dir`` is needed only by reports
    that look at raw rows (rejects, profiles).
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None, cutoff: str = DEFAULT_CUTOFF):
        super().__init__(spark, source_dir, cutoff)
        self.store = LayerStore(spark, root)

    def raw(self, entity: Entity) -> DataFrame:
        if self.source_dir is None:
            raise ValueError("this report reads raw extracts; pass source_dir")
        return super().raw(entity)

    def bronze(self, entity: Entity) -> DataFrame:
        name = {e.name: n for n, e in BRONZE.items()}[entity.name]
        return self.store.read_partitions(name, bronze_schema(self.spark, entity))

    def silver(self, entity: Entity) -> DataFrame:
        if entity is TRANSACTIONS:
            return self.silver_transactions
        name = {e.name: n for n, e in SILVER_DIMENSIONS.items()}[entity.name]
        return self.store.read_snapshot(name, silver_schema(self.spark, entity))

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return self.store.read_partitions("silver_transactions", bronze_schema(self.spark, TRANSACTIONS))
