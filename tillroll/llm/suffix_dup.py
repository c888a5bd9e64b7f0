"""Removal of passages that repeat anywhere, by suffix arrays over the places that can repeat.

A byte goes if some string of ``SPAN`` bytes over it also starts elsewhere, in the same text or
another.  Sorting the suffixes of a whole corpus would move each text many times over, so anchors
first narrow down what has to be sorted:

1. Of all short strings inside a ``SPAN``, the one with the least hash is its anchor.  Equal spans
   have equal anchors, and neighbouring spans mostly share theirs.  Each task turns its texts
   into stretches of spans with one anchor, and only hashes leave it.
2. An anchor that occurs once rules its stretch out.  Stretches that are equal as a whole repeat as
   a whole.  What is left are anchors with differing surroundings, as at the ends of a passage.
3. The bytes of those stretches are gathered by anchor into shards.  Each shard sorts its suffixes
   by doubling: all by eight bytes first, then only groups not yet told apart, by the rank of what
   follows, up to the length of a span.  Neighbours that agree over a whole span repeat.
4. An anchor with more than ``CROWDED`` different stretches would outgrow a shard.  Its stretches go
   to several, and the shards' spans are merged by their hashes.

Null and empty texts have nothing to remove.  Repeated rows are texts like any others, so their
bytes go from all of them.  Spans never cross texts.  Very long texts are searched in windows.  Every
row gives one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import slices_by_bytes
from tillroll.session import checkpointed, new_run_folder

SPAN, ANCHOR = 200, 50
SLICE_BYTES, SHARD_BYTES = 1 << 20, 2 << 20
CROWDED = 20_000
#: Bits of a hash that give way to its place while the least is sought.
PLACE_BITS = 24
#: Stretches or runs, of some 20 bytes, that may go to every executor; with more, texts are
#: shuffled to them.
BROADCAST_ITEMS = 2_500_000

_STEP = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(9).integers(0, 2**64, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray):
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_STEP, len(data)))])
        self.back = _powers(pow(_STEP, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.total[ends] - self.total[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(ahead[:n], np.minimum.accumulate(blocks, axis=1).reshape(-1)[width - 1 : width - 1 + n])


def anchor_places(anchors: np.ndarray) -> np.ndarray:
    """Where the least hash of each span stands, the first of equal ones."""
    width, mask = SPAN - ANCHOR + 1, np.uint64((1 << PLACE_BITS) - 1)
    # Places count from the start of a window, so that they fit their bits in texts of any length.
    step, found = (1 << PLACE_BITS) - width + 1, []
    for start in range(0, len(anchors) - width + 1, step):
        part = anchors[start : start + step + width - 1]
        least = sliding_least(part & ~mask | np.arange(len(part)).astype(np.uint64), width)
        found.append((least & mask).astype(np.int64) + start)
    return np.concatenate(found)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first and last span start, anchor and hash of the bytes of each stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    limits = np.cumsum([0, *map(len, texts)])
    none = np.empty(0, np.int64)
    if len(data) < SPAN:
        return none, none, none, none, none
    hashes, at = Hashes(data), np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    place = anchor_places(anchors)
    text = np.repeat(np.arange(len(texts)), np.diff(limits))[: len(place)]
    inside = np.arange(len(place)) + SPAN <= limits[text + 1]
    first = inside & np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
    starts = np.flatnonzero(first)
    if not len(starts):
        return none, none, none, none, none
    ends = np.add.reduceat(inside.astype(np.int64), starts) + starts - 1
    whole = hashes.of(starts, ends + SPAN) + _mixed((place[starts] - starts).astype(np.uint64))
    own = text[starts]
    return own, starts - limits[own], ends - limits[own], anchors[place[starts]].view(np.int64), whole.view(np.int64)


def stretches_in_windows(texts: list[bytes], window: int = SLICE_BYTES) -> tuple[np.ndarray, ...]:
    """``stretches`` of about ``window`` bytes at a time, with longer texts cut where needed.

    Windows of a text overlap by less than a span, so each span starts in one of them.
    """
    found, held, size = [], [], 0

    def search() -> None:
        own, first, last, anchor, whole = stretches([piece for _, _, piece in held])
        number, offset = (np.array([h[i] for h in held], np.int64)[own] for i in (0, 1))
        found.append((number, first + offset, last + offset, anchor, whole))

    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - SPAN + 1), window):
            held.append((i, start, text[start : start + window + SPAN - 1]))
            size += len(held[-1][2])
            if size >= window:
                search()
                held, size = [], 0
    search()
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin a span that also begins at another of them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + len(data)]
    order = np.argsort(words)
    rank = np.empty(len(data), np.int64)

    def renumber(places: np.ndarray, slots: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Give each group of equal suffixes its first slot as rank; return what is not told apart."""
        head = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
        rank[places] = slots[head]
        alone = new & np.append(new[1:], True)
        return places[~alone], slots[~alone]

    sorted_words = words[order]
    places, slots = renumber(order, np.arange(len(data)), np.concatenate([[True], sorted_words[1:] != sorted_words[:-1]]))
    depth = 8
    while depth < SPAN and len(places):
        after = places + depth
        follows = np.where(after < len(data), rank[np.minimum(after, len(data) - 1)] + 1, 0)
        key = rank[places] << 32 | follows
        by = np.argsort(key)
        places, key = places[by], key[by]
        order[slots] = places
        places, slots = renumber(places, slots, np.concatenate([[True], key[1:] != key[:-1]]))
        depth *= 2
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    line = order[wanted[order]]
    same = np.arange(len(line) - 1)
    for i in range(0, SPAN, 8):  # word by word, with the pairs that still agree
        same = same[words[line[same] + i] == words[line[same + 1] + i]]
    found = np.zeros(len(data), bool)
    found[line[same]] = found[line[same + 1]] = True
    return found[starts]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key, id, text``; only rows equal in both share a key, and they share their result."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return rows.withColumn("key", F.xxhash64("id", "text"))


def _map(rows: DataFrame, column: str, make, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, column, SLICE_BYTES):
                yield pa.RecordBatch.from_pydict(make(part))

    return rows.mapInArrow(run, schema)


def find_stretches(texts: DataFrame) -> DataFrame:
    def make(part: pa.RecordBatch) -> dict:
        own, first, last, anchor, whole = stretches_in_windows([t.encode() for t in part.column("text").to_pylist()])
        return {"key": part.column("key").take(pa.array(own)), "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32()), "anchor": anchor, "whole": whole}

    return _map(texts.select("key", "text"), "text", make, "key long, first int, last int, anchor long, whole long")


def _beside(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with ``lists`` (key, first and other arrays), which are sent if they are small."""
    items = lists.agg(F.sum(F.size("first"))).first()[0] or 0
    return texts.join(F.broadcast(lists) if items <= BROADCAST_ITEMS else lists, "key", how)


def stretch_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (key, first, last, anchor, single, crowded) with the bytes of each stretch."""
    names = ["first", "last", "anchor", "single", "crowded"]
    lists = checkpointed(wanted.groupBy("key").agg(F.collect_list(F.struct(*names)).alias("all")).select(
        "key", *[F.col(f"all.{n}").alias(n) for n in names]))

    def make(part: pa.RecordBatch) -> dict:
        lists = {n: part.column(n) for n in names}
        own = pa.array(np.repeat(np.arange(len(part)), np.diff(lists["first"].offsets.to_numpy())))
        flat = {n: x.flatten() for n, x in lists.items()}
        texts = [t.encode() for t in part.column("text").to_pylist()]
        data = [texts[i][a : b + SPAN] for i, a, b in zip(own.to_pylist(), flat["first"].to_pylist(), flat["last"].to_pylist())]
        return {"key": part.column("key").take(own), **flat, "data": pa.array(data, pa.binary())}

    found = _beside(texts, lists, "inner").select("key", "text", *names)
    return _map(found, "text", make, "key long, first int, last int, anchor long, single boolean, crowded boolean, data binary")


def merged(pieces: DataFrame) -> DataFrame:
    """``key, first, end``: the maximal runs of each text's pieces (key, start, end)."""
    def make(part: pa.RecordBatch) -> dict:
        lists = part.column("all")
        own = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
        start, end = (lists.flatten().field(i).to_numpy().astype(np.int64) + (own << 32) for i in range(2))
        order = np.argsort(start)
        start, end, own = start[order], np.maximum.accumulate(end[order]), own[order]
        new = np.concatenate([[True], start[1:] > end[:-1]])
        last = np.concatenate([new[1:], [True]])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(own[new], minlength=len(part)))]).astype(np.int32)
        as_lists = lambda x: pa.ListArray.from_arrays(pa.array(offsets), pa.array((x & 0xFFFFFFFF).astype(np.int32)))
        return {"key": part.column("key"), "first": as_lists(start[new]), "end": as_lists(end[last])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict(make(batch))

    lists = pieces.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("all"))
    return lists.mapInArrow(run, "key long, first array<int>, end array<int>")


def _spans(keys: list, firsts: list, sizes: np.ndarray, found: np.ndarray) -> dict:
    """Runs of found starts, over all starts of stretches of the given sizes, as removed bytes."""
    own = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    new = found & ~(np.concatenate([[False], found[:-1]]) & (at > 0))
    end = found & ~(np.concatenate([found[1:], [False]]) & np.concatenate([at[1:] > 0, [False]]))
    a, b = np.flatnonzero(new), np.flatnonzero(end)
    base = np.array(firsts, np.int64)[own[a]]
    return {"key": np.array(keys, np.int64)[own[a]], "start": (base + at[a]).astype(np.int32), "end": (base + at[b] + SPAN).astype(np.int32)}


def repeats_in_shards(cut: DataFrame) -> DataFrame:
    """``key, start, end`` of repeated bytes in single stretches, which are gathered by anchor."""

    def shard(rows: list[dict]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r["data"] for r in rows), np.uint8)
        sizes = np.array([len(r["data"]) - SPAN + 1 for r in rows])
        begins = np.cumsum([0, *(len(r["data"]) for r in rows)])[:-1]
        starts = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        found = repeated_starts(data, starts) & np.repeat([r["single"] for r in rows], sizes)
        return pa.RecordBatch.from_pydict(_spans([r["key"] for r in rows], [r["first"] for r in rows], sizes, found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held >= SHARD_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield shard(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row["data"])
        if rows:
            yield shard(rows)

    return cut.drop("crowded", "last").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "key long, start int, end int")


def repeats_across_shards(cut: DataFrame) -> DataFrame:
    """The same for crowded anchors: one row for each span, counted by hash."""

    def make(part: pa.RecordBatch) -> dict:
        stretch = part.column("data").to_pylist()
        sizes = np.array([len(d) - SPAN + 1 for d in stretch])
        begins = np.cumsum([0, *map(len, stretch)])[:-1]
        starts = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        own = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return {"key": part.column("key").take(pa.array(own)), "single": part.column("single").take(pa.array(own)), "anchor": part.column("anchor").take(pa.array(own)),
                "start": (part.column("first").to_numpy()[own] + at).astype(np.int32),
                "span": Hashes(np.frombuffer(b"".join(stretch), np.uint8)).of(starts, starts + SPAN).view(np.int64)}

    spans = _map(cut, "data", make, "key long, single boolean, anchor long, start int, span long")
    several = spans.groupBy("anchor", "span").agg(F.count("*").alias("n")).filter("n > 1")
    return spans.filter("single").join(several, ["anchor", "span"]).select("key", "start", (F.col("start") + SPAN).alias("end"))


def repeated_pieces(texts: DataFrame) -> DataFrame:
    """``key, start, end`` of all repeated bytes, in pieces that may overlap."""
    by_anchor, by_whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    # One shuffle serves all of these: sorted by anchor and hash, equal stretches stand together.
    found = find_stretches(texts).repartition("anchor").select(
        "key", "first", "last", "anchor",
        F.count("*").over(by_whole).alias("copies"), F.row_number().over(by_whole.orderBy("key", "first")).alias("nth"),
        (F.min("whole").over(by_anchor) != F.max("whole").over(by_anchor)).alias("differ"), F.count("*").over(by_anchor).alias("places"),
    ).filter("places > 1")
    folder = new_run_folder(texts.sparkSession, "repeats")
    found.write.parquet(folder)
    found = texts.sparkSession.read.parquet(folder)
    equal = found.filter("copies > 1").select("key", F.col("first").alias("start"), (F.col("last") + SPAN).alias("end"))
    wanted = found.filter("differ and nth = 1").select(
        "key", "first", "last", "anchor", (F.col("copies") == 1).alias("single"), (F.col("places") > CROWDED).alias("crowded"))
    cut = stretch_bytes(texts, wanted)
    none_crowded = found.filter(F.col("places") > CROWDED).isEmpty()
    pieces = equal.unionByName(repeats_in_shards(cut.filter("not crowded")))
    return pieces if none_crowded else pieces.unionByName(repeats_across_shards(cut.filter("crowded")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes, runs`` (removed, as start and end) and ``kept`` bytes."""
    texts = _keyed(docs, id_col, text_col)

    def make(part: pa.RecordBatch) -> dict:
        texts, firsts, ends = [t.encode() for t in part.column("text").to_pylist()], *(part.column(c).to_pylist() for c in ("first", "end"))
        kept = [b"".join(t[a:b] for a, b in zip([0, *(e or [])], [*(f or []), len(t)])) for t, f, e in zip(texts, firsts, ends)]
        runs = [[{"start": a, "end": b} for a, b in zip(f or [], e or [])] for f, e in zip(firsts, ends)]
        return {"id": part.column("id"), "n_bytes": pa.array(map(len, texts), pa.int64()),
                "runs": pa.array(runs, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))), "kept": pa.array(kept, pa.binary())}

    found = _beside(texts, checkpointed(merged(repeated_pieces(texts))), "left").select("id", "text", "first", "end")
    return _map(found, "text", make, "id long, n_bytes long, runs array<struct<start: int, end: int>>, kept binary").withColumnRenamed("id", id_col)
