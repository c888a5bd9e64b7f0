"""Layer tables on plain Parquet: batch partitions, snapshots, tables in parts and a commit log.

Parquet has no transaction log, so four conventions make the pipeline safe to rerun:

* **Batch partitions** (bronze tables, silver facts, quarantine) hold one batch each, and
  **snapshots** (small gold marts) a complete new copy of the table.
* **Tables in parts** (silver dimensions by key, the sales summary by date) are rewritten only where
  a batch changes them: each part is read from the latest batch that wrote it.
* **Every attempt gets a folder of its own.**  What an earlier attempt or batch wrote is never
  touched, so it stays readable while a batch runs again, and if that fails.
* **Commit log.**  When a batch's writes have succeeded, one row per (table, batch) is written to
  the log, with the folder that holds it.  Readers see only folders that the log names, and the
  highest logged batch tells a restart where to resume.  Of several commits of a batch the latest
  counts.

A table is never overwritten by a plan that reads it: snapshots go to a new folder.
"""

from __future__ import annotations

import os
import threading
import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("part_column", T.StringType()),
        T.StructField("parts", T.MapType(T.StringType(), T.LongType())),
    ]
)


class Write(NamedTuple):
    """One finished write of a table for a batch; ``parts`` has the rows of each part written."""

    kind: str
    rows: int
    path: str
    part_column: str | None = None
    parts: dict[str, int] | None = None

    def folders(self) -> dict[str, tuple[int, str]]:
        """Part → (rows, folder)."""
        return {value: (n, f"{self.path}/{self.part_column}={value}") for value, n in (self.parts or {}).items()}


def read_if_written(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The table at ``path``, empty if nothing was ever written there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class OutOfOrderBatch(ValueError):
    """Raised when a batch older than the last applied one is offered."""


class LayerStore:
    """Folder layout and commit log of one pipeline under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._entries: dict[tuple[str, int], Write] | None = None
        self._pending: dict[tuple[str, int], Write] = {}
        self._lock = threading.Lock()

    # -- paths -------------------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def attempt_path(self, name: str) -> str:
        """A new folder for one write, which holds a folder for each batch."""
        return os.path.join(self.table_path(name), f"attempt=a{uuid.uuid4().hex[:12]}")

    def written_path(self, name: str, batch_id: int) -> str:
        """Where the latest finished write of a batch is."""
        return self._known()[(name, int(batch_id))].path

    @property
    def log_path(self) -> str:
        return os.path.join(self.root, "_log")

    # -- commit log --------------------------------------------------------------------
    def log(self) -> DataFrame:
        return read_if_written(self.spark, LOG_SCHEMA, self.log_path)

    def entries(self) -> dict[tuple[str, int], Write]:
        """(table, batch) → its write, read from the log once and kept current by commits."""
        if self._entries is None:
            self._entries = {
                (r["table_name"], r["batch_id"]): Write(r["kind"], r["rows"], r["path"], r["part_column"], r["parts"])
                for r in sorted(self.log().collect(), key=lambda r: r["committed_at"])
            }
        return self._entries

    def forget_unfinished(self) -> None:
        """Drop what an interrupted run wrote but never committed."""
        self._pending = {}

    def stage(self, name: str, batch_id: int, write: Write) -> None:
        """Remember a finished table write until the batch is committed."""
        with self._lock:
            self._pending[(name, int(batch_id))] = write

    def commit(self, *batch_ids: int) -> None:
        """Log every staged write of ``batch_ids`` in one small write."""
        staged = {k: w for k, w in self._pending.items() if k[1] in batch_ids}
        if not staged:
            return
        self.entries()
        now = time.time_ns()
        rows = [(name, w.kind, b, w.rows, w.path, now, w.part_column, w.parts) for (name, b), w in staged.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self.entries().update(staged)
        self._pending = {k: w for k, w in self._pending.items() if k not in staged}

    def _known(self) -> dict[tuple[str, int], Write]:
        """Logged writes plus the finished, not yet logged writes of the running batch."""
        return {**self.entries(), **self._pending}

    def writes(self, name: str, below: int | None = None) -> dict[int, Write]:
        """Batch → finished write of ``name``, oldest batch first."""
        return {b: w for (t, b), w in sorted(self._known().items(), key=lambda x: x[0]) if t == name and (below is None or b < below)}

    def committed(self, name: str) -> list[int]:
        """Batches whose write of ``name`` finished (logged, or done by this run)."""
        return sorted(b for (t, b) in self._known() if t == name)

    def last_complete_batch(self, tables: list[str]) -> int | None:
        """The highest batch for which every listed table is logged."""
        done = None
        for t in tables:
            s = {b for (n, b) in self.entries() if n == t}
            done = s if done is None else done & s
        return max(done) if done else None

    def check_order(self, name: str, batch_id: int) -> None:
        """Refuse ``batch_id`` if ``name`` already holds a later batch."""
        done = self.committed(name)
        if done and batch_id < max(done):
            raise OutOfOrderBatch(f"{name}: batch {batch_id} is older than applied batch {max(done)}")

    # -- batch partitions ----------------------------------------------------------------
    def write_partition(self, df: DataFrame, name: str, batch_id: int) -> int:
        """Write ``df`` (its batch_id column dropped) as the batch's part of ``name``, from its commit on."""
        path = f"{self.attempt_path(name)}/batch_id={int(batch_id)}"
        df.drop("batch_id").write.option("compression", "zstd").parquet(path)
        rows = self.spark.read.parquet(path).count()
        self.stage(name, batch_id, Write("partitioned", rows, path))
        return rows

    def write_partitions(self, df: DataFrame, name: str, batch_ids: list[int]) -> None:
        """Write the partitions of several batches in one job; batches without rows count as written too."""
        folder = self.attempt_path(name)
        df.write.partitionBy("batch_id").option("compression", "zstd").parquet(folder)
        rows = {r["batch_id"]: r["count"] for r in self.spark.read.schema(df.schema).parquet(folder).groupBy("batch_id").count().collect()}
        for b in batch_ids:
            self.stage(name, b, Write("partitioned", rows.get(b, 0), f"{folder}/batch_id={b}"))

    def read_partitions(self, name: str, schema: T.StructType, below: int | None = None) -> DataFrame:
        """Committed partitions of ``name`` (optionally only batches below ``below``)."""
        return self._read(name, schema, [w.path for w in self.writes(name, below).values() if w.rows])

    def write_appended(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Append ``df``, with rows of any batch, as what the load of ``batch_id`` added."""
        path = f"{self.attempt_path(name)}/load={int(batch_id)}"
        df.write.option("compression", "zstd").parquet(path)
        self.stage(name, batch_id, Write("appended", self.spark.read.parquet(path).count(), path))

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All that was appended to ``name`` since its last snapshot, which counts as well."""
        paths: list[str] = []
        for write in self.writes(name).values():
            paths = [*([] if write.kind == "snapshot" else paths), write.path]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _read(self, name: str, schema: T.StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.table_path(name)).parquet(*paths)
        return df.select(*schema.fieldNames())

    # -- snapshots and tables in parts -----------------------------------------------------
    def write_snapshot(self, df: DataFrame, name: str, batch_id: int) -> int:
        """Write a complete new copy of ``name`` for ``batch_id``; earlier copies stay as they are."""
        path = f"{self.attempt_path(name)}/batch_id={int(batch_id)}"
        df.write.parquet(path)
        rows = self.spark.read.parquet(path).count()
        self.stage(name, batch_id, Write("snapshot", rows, path))
        return rows

    def write_divided(self, df: DataFrame, column: str, names: dict[bool, str], batch_id: int) -> None:
        """Write snapshots of two tables in one job; ``names`` has the table for either value of ``column``."""
        folder = self.attempt_path("-".join(names.values()))
        df.write.partitionBy(column).option("compression", "zstd").parquet(folder)
        rows = {r[column]: r["count"] for r in self.spark.read.schema(df.schema).parquet(folder).groupBy(column).count().collect()}
        for value, name in names.items():
            self.stage(name, batch_id, Write("snapshot", rows.get(value, 0), f"{folder}/{column}={str(value).lower()}"))

    def write_parts(
        self, df: DataFrame, name: str, part_column: str, batch_ids: list[int], order: tuple[str, ...] = (), dealt: bool = False
    ) -> None:
        """Write the parts of ``name`` that each of ``batch_ids`` changes, whole, in one job.

        ``df`` has the columns ``batch_id`` and ``part_column``, neither with nulls.  All other parts
        stay as earlier batches wrote them.  Rows sorted by ``order`` take less space if that brings equal
        values together.  With ``dealt``, each part's rows are in one task already.
        """
        folder = self.attempt_path(name)
        # One file for each part.  A stated number of tasks keeps small parts from being written one after another.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = df if dealt else df.repartition(tasks, "batch_id", part_column)
        rows = rows.sortWithinPartitions("batch_id", part_column, *order) if order else rows
        rows.write.partitionBy("batch_id", part_column).option("compression", "zstd").parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder).groupBy("batch_id", part_column).count().collect()
        for b in batch_ids:
            parts = {str(r[part_column]): r["count"] for r in written if r["batch_id"] == b}
            self.stage(name, b, Write("parts", sum(parts.values()), f"{folder}/batch_id={b}", part_column, parts))

    def parts(self, name: str, below: int | None = None) -> dict[str, tuple[int, str]]:
        """Part → (rows, folder) of its latest version."""
        newest: dict[str, tuple[int, str]] = {}
        for write in self.writes(name, below).values():
            newest |= write.folders()
        return newest

    def read_snapshot(self, name: str, schema: T.StructType, below: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """The table as the newest committed batch left it (optionally one before ``below``); empty if none.

        Of a table in parts, only those in ``parts`` if given.
        """
        writes = list(self.writes(name, below).values())
        if writes and writes[-1].kind == "snapshot":
            # A table without rows may have no folder.
            return self.spark.read.schema(schema).parquet(writes[-1].path) if writes[-1].rows else self.spark.createDataFrame([], schema)
        return self._read(name, schema, [path for part, (_, path) in self.parts(name, below).items() if parts is None or part in parts])

    def size(self, name: str, batch_id: int) -> int | None:
        """Rows of ``name`` as of ``batch_id``."""
        writes = list(self.writes(name, batch_id + 1).values())
        if not writes:
            return None
        if writes[-1].kind == "snapshot":
            return writes[-1].rows
        if writes[-1].kind == "parts":
            return sum(n for n, _ in self.parts(name, batch_id + 1).values())
        return sum(w.rows for w in writes)

    def location(self, name: str) -> str:
        """Where a catalog name should point: the table folder or its newest snapshot."""
        writes = list(self.writes(name).values())
        return writes[-1].path if writes and writes[-1].kind == "snapshot" else self.table_path(name)

    def partitions(self, name: str) -> tuple[str, dict[str, str]]:
        """Column and committed folder of each partition or part; no folders for a table of snapshots."""
        writes = {b: w for (t, b), w in sorted(self.entries().items(), key=lambda x: x[0]) if t == name}
        if writes and next(reversed(writes.values())).kind == "parts":
            return next(reversed(writes.values())).part_column, {part: path for w in writes.values() for part, (_, path) in w.folders().items()}
        return "batch_id", {str(b): w.path for b, w in writes.items() if w.kind == "partitioned" and w.rows}
