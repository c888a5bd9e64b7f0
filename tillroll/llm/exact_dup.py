"""Exact duplicates by recipes of content-defined chunks.

Each text, normalised, is cut where a rolling value of its last bytes hits a pattern, so equal
passages give equal chunks wherever they stand.  A document's recipe is the ordered list of its
chunks' identifiers; documents with equal recipes are copies.

An identifier is a short hash and has to be verified before it decides anything: every distinct
pair of identifier and SHA-256 hash is gathered, and if one identifier stands for two contents, the
SHA-256 hashes take the place of identifiers in all recipes.  Texts never leave the task that reads
them; what travels is a few bytes for each chunk.

Texts are equal when they are identical after lower-casing A-Z.  Null counts as empty, and empty
texts are copies of each other.  Of a group the row with the largest id stays; a null id stays only
where no other is there.  Rows repeated with their id are all marked as kept, being the same
document.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import slices_by_bytes
from tillroll.llm.joins import free_name, sent_if_small, without_ids
from tillroll.session import checkpointed

SLICE_BYTES = 8 << 20
#: A cut follows about every so many bytes, a power of two, but none comes before the least length.
CHUNK_BYTES, LEAST_CHUNK = 4096, 512
ROLLING_BYTES = 32
ID_BYTES = 8
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MIXED = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


def normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(_LOWER)


def chunk_ends(data: bytes, chunk_bytes: int = CHUNK_BYTES, least: int = LEAST_CHUNK) -> list[int]:
    """Ends of the chunks of ``data``; each cut depends on the bytes just before it."""
    if len(data) <= least:
        return [len(data)]
    total = np.cumsum(_MIXED[np.frombuffer(data, np.uint8)])
    rolled = total[ROLLING_BYTES:] - total[:-ROLLING_BYTES]
    # Products carry the sum's low bits up, where all of them take part.
    hits = np.flatnonzero((rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40) & np.uint64(chunk_bytes - 1) == 0)
    ends, last = [], 0
    for end in (hits + ROLLING_BYTES + 1).tolist():
        if end - last >= least and end < len(data):
            ends.append(end)
            last = end
    return [*ends, len(data)]


def recipe_of(data: bytes, id_bytes: int = ID_BYTES) -> tuple[list[bytes], list[bytes]]:
    """Identifiers and SHA-256 hashes of the chunks, in order."""
    ends = chunk_ends(data)
    chunks = [data[a:b] for a, b in zip([0, *ends], ends)]
    return [hashlib.blake2b(c, digest_size=id_bytes).digest() for c in chunks], [hashlib.sha256(c).digest() for c in chunks]


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """``id, chunk_ids, chunk_hashes, text_sha256`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                texts = [normalised(t) for t in part.column("text").to_pylist()]
                ids, hashes = zip(*[recipe_of(t, id_bytes) for t in texts])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(ids, pa.list_(pa.binary())), pa.array(hashes, pa.list_(pa.binary())),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                ], ["id", "chunk_ids", "chunk_hashes", "text_sha256"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id long, chunk_ids array<binary>, chunk_hashes array<binary>, text_sha256 string")


def ambiguous_ids(found: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one content."""
    pairs = found.select(F.explode(F.arrays_zip("chunk_ids", "chunk_hashes")).alias("chunk")).select("chunk.*").distinct()
    return pairs.groupBy("chunk_ids").count().filter("count > 1")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = ID_BYTES
) -> DataFrame:
    """Per row of ``docs``: id, ``keep_id, group_size, kept, text_sha256``."""
    found = checkpointed(recipes(docs, id_col, text_col, id_bytes))
    recipe = "chunk_ids" if ambiguous_ids(found).isEmpty() else "chunk_hashes"
    listed = found.select("id", "text_sha256", F.array_join(F.transform(recipe, F.hex), "").alias("recipe"))
    groups = listed.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of copies.

    Rows without an id are copies of each other only.
    """
    found = checkpointed(exact_duplicates(docs, id_col, text_col))
    left = without_ids(docs, found.filter("not kept").select(id_col), id_col)
    # An id that stays more than once belongs to repeated rows, of which one is enough.
    name = free_name(docs, "again")
    again = sent_if_small(found.filter("kept").groupBy(F.col(id_col).alias(name)).count().filter("count > 1").select(name))
    same = left[id_col].eqNullSafe(F.col(name))
    return left.join(again, same, "left_anti").unionByName(left.join(again, same, "left_semi").dropDuplicates([id_col, text_col]))
