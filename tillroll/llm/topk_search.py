"""Exact top-k search by inner product over an impact-ordered index.

Vectors are turned into whole numbers and packed into blocks.  In each block the components are
dealt to levels by the size of their impact, the largest first, and scores build up a level at a
time for a whole block of queries.  After each level the norms of what is left bound every score
from above and below; a vector stays a possible member only while its upper bound reaches the k-th
best lower bound.  The levels stop once few members remain possible, which the bounds prove, and
those are scored again exactly.  The best of all blocks are merged at the end.

Vectors that are null or hold null or non-finite components, and rows without an id, take no part.
Vectors are compared with those of the same length.  Rows with the query's own id are not its
candidates; equal scores go to the smaller id.  Scores have to fit a 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
#: Shares of a block's components, by falling impact, at which levels end.
LEVEL_ENDS = (0.3, 0.55, 0.8)
SCALE = 256.0
BLOCK_SCHEMA = "dim int, ids binary, data binary"


def packed(vectors: DataFrame, id_col: str, vector_col: str, rows: int, scale: float = SCALE) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one length, as whole numbers floor(scale * x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column("vector"), batch.column("id").to_numpy(zero_copy_only=False)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.values.to_numpy(zero_copy_only=False).astype(np.float64)
            starts = lists.offsets.to_numpy()[:-1]
            for dim in np.unique(sizes[sizes > 0]).tolist():
                own = np.flatnonzero(sizes == dim)
                data = values[starts[own][:, None] + np.arange(dim)]
                fine = np.isfinite(data).all(axis=1)
                data, names = np.floor(data[fine] * scale).astype(np.int64), ids[own[fine]].astype(np.int64)
                cuts = range(0, len(data), rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array([dim] * len(cuts), pa.int32()), pa.array([names[a : a + rows].tobytes() for a in cuts], pa.binary()),
                    pa.array([data[a : a + rows].tobytes() for a in cuts], pa.binary()),
                ], ["dim", "ids", "data"])

    given = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    return given.filter("id is not null and vector is not null and not exists(vector, x -> x is null)").mapInArrow(run, BLOCK_SCHEMA)


class ImpactIndex:
    """One block's vectors with their components ordered by impact."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.data = ids[order], data[order]
        impact = np.abs(self.data)
        flat = np.sort(impact, axis=None)[::-1]
        ends = [flat[min(len(flat) - 1, int(len(flat) * share))] for share in LEVEL_ENDS]
        level = sum((impact <= end).astype(np.int8) for end in ends)
        self.levels = [np.where(level == i, self.data, 0).astype(np.float64) for i in range(len(ends) + 1)]
        energy = [np.square(x).sum(axis=1) for x in self.levels]
        self.left = [np.sqrt(np.sum(energy[i + 1 :], axis=0)) if i < len(ends) else np.zeros(len(ids)) for i in range(len(ends) + 1)]

    def best(self, names: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, vector ids and scores of the k best for each query."""
        wanted, norms = queries.astype(np.float64), np.sqrt(np.square(queries.astype(np.float64)).sum(axis=1))[:, None]
        own = np.zeros((len(queries), len(self.ids)), bool)
        for row, (a, b) in enumerate(zip(np.searchsorted(self.ids, names), np.searchsorted(self.ids, names, "right"))):
            own[row, a:b] = True
        scores, possible = np.zeros(own.shape), ~own
        for level, left in zip(self.levels, self.left):
            scores += wanted @ level.T
            slack = norms * left * (1 + 1e-9) + 1e-9 * np.abs(scores) + 1e-6
            if len(self.ids) > k:
                low = np.where(own, -np.inf, scores - slack)
                possible = ~own & (scores + slack >= np.partition(low, -k, axis=1)[:, [-k]])
            if possible.sum() <= 8 * k * len(queries):
                break
        q, v = np.nonzero(possible)
        exact = np.concatenate([np.empty(0, np.int64), *(
            np.einsum("ij,ij->i", queries[q[a : a + 65536]], self.data[v[a : a + 65536]]) for a in range(0, len(q), 65536))])
        order = np.lexsort((self.ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        return names[q[first]], self.ids[v[first]], exact[first]


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the highest scores for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda ids, data: (np.frombuffer(row[ids], np.int64), np.frombuffer(row[data], np.int64).reshape(-1, row["dim"]))
                if row["ids"] != held or index.data.shape[1] != row["dim"]:
                    held, index = row["ids"], ImpactIndex(*read("ids", "data"))
                q, v, s = index.best(*read("query_ids", "query_data"), k)
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(v), pa.array(s)], ["query_id", "vec_id", "score"])

    # Every block of queries goes to every part of the blocks of vectors, once.
    parts = max(1, vectors.count() // BLOCK_VECTORS)
    blocks = packed(vectors, id_col, vector_col, BLOCK_VECTORS).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = packed(queries, id_col, vector_col, BLOCK_QUERIES).select(
        "dim", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
        F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    found = blocks.join(asked, ["dim", "part"]).drop("part").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
