"""Conversations that begin alike, as a trie of their turns.

A turn's id is a hash of 16 bytes, read as a big-endian number, so that a conversation is a string
of bytes and its first d turns are the first 16 d bytes.  Sorted strings are dealt out in ranges.
Each batch of them goes into an adaptive radix tree: paths without a fork are one tree node, and a
node's children stand in a layout that fits their number.  Forks fall anywhere between two bytes,
but only depths at the end of a turn are nodes of the result.

A batch knows all members of its nodes, except for the prefixes of its first and last string, which
other batches may share.  Those *open* nodes, two paths for each batch, are merged afterwards; no
group of conversations meets in one task, however many begin with the same turn or are equal.

Null roles and texts are the same as empty ones.  Each row is one conversation: repeated rows count
again.  A null id counts as a member, but is named only where no other is there, and never among the
ids that end at a node.  Conversations without turns are members of the root.  Without any row there
is no node.  A conversation has to fit one row; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import slices_by_bytes
from tillroll.llm.joins import sent_if_small
from tillroll.session import checkpointed

TURN_BYTES = 16
#: Bytes of turn ids in one tree; an id of a turn has 16.
TREE_BYTES = 4 << 20

_MEASURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Open nodes have an ``id``, and so do parents that are open.
_NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("id", pa.binary()), ("parent", pa.binary()),
    ("tree", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_()), ("chars", pa.int64()), ("ends", pa.string()),
])
_NODE_COLUMNS = (
    f"conv_id long, depth long, parent_conv_id long, {_MEASURES}, ends_sha256 string, id binary, parent binary, "
    "tree long, first boolean, last boolean, chars long, ends string")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


class Children:
    """Tree nodes by the first byte of their path, in a layout that grows with their number."""

    __slots__ = ("labels", "nodes")

    def __init__(self):
        self.labels, self.nodes = bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child stands; -1 if there is none."""
        if len(self.nodes) == 256:  # full table: the byte is the place
            return byte if self.nodes[byte] else -1
        if len(self.labels) == 256:  # index: the byte leads to the place
            return self.labels[byte] - 1
        return self.labels.find(byte)  # few: labels are searched

    def add(self, byte: int, node: Node) -> None:
        if len(self.nodes) == 256:
            self.nodes[byte] = node
            return
        if len(self.labels) == 256 and len(self.nodes) == 48:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.labels]
            self.nodes[byte] = node
            return
        if len(self.labels) == 16:
            index = bytearray(256)
            for at, label in enumerate(self.labels, 1):
                index[label] = at
            self.labels = index
        self.nodes.append(node)
        if len(self.labels) == 256:
            self.labels[byte] = len(self.nodes)
        else:
            self.labels.append(byte)

    def __iter__(self) -> Iterator[Node]:
        return filter(None, self.nodes)


class Node:
    """A stretch of bytes without a fork; ``key`` is the number of the string that ends with it."""

    __slots__ = ("path", "children", "key", "found")

    def __init__(self, path: bytes, key: int | None = None):
        self.path, self.key, self.children, self.found = path, key, Children(), None

    def insert(self, string: bytes, key: int) -> None:
        node, at = self, 0
        while at < len(string):
            place = node.children.place(string[at])
            if place < 0:
                node.children.add(string[at], Node(string[at:], key))
                return
            child = node.children.nodes[place]
            if not string.startswith(child.path, at):
                same = shared_bytes(child.path, string[at : at + len(child.path)])
                fork = Node(child.path[:same])
                child.path = child.path[same:]
                fork.children.add(child.path[0], child)
                node.children.nodes[place] = child = fork
            node, at = child, at + len(child.path)
        node.key = key


def shared_bytes(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def least(ids: list[int | None]) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def tree_nodes(strings: list[bytes], members: list[list[int | None]], chars: list[list[int]], tree: int) -> list[dict]:
    """Rows of ``_NODES`` for sorted, different strings; ``chars`` has the code points of each turn."""
    root, last = Node(b""), len(strings) - 1
    for key, string in enumerate(strings):
        root.insert(string, key)
    order, ahead, rows = [], [(root, -1, 0)], []
    while ahead:
        node, start, end = ahead.pop()
        order.append((node, start, end))
        ahead += [(child, end, end + len(child.path)) for child in node.children]
    for node, start, end in reversed(order):
        # What the children have found: first and last string, members, smallest id, topmost rows, leaves, saved.
        below, ids = [child.found for child in node.children], [] if node.key is None else members[node.key]
        own = [] if node.key is None else [node.key]
        low, high = min([*own, *(x[0] for x in below)]), max([*own, *(x[1] for x in below)])
        n, conv = len(ids) + sum(x[2] for x in below), least([*ids, *(x[3] for x in below)])
        tops, leaves, saved = [row for x in below for row in x[4]], sum(x[5] for x in below), sum(x[6] for x in below)
        for depth in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            ended = [str(i) for i in ids if i is not None] if depth * TURN_BYTES == end else []
            row = {"conv_id": conv, "depth": depth, "n_convs": n, "chars": chars[low][depth - 1] if depth else 0}
            if low == 0 or high == last:
                row |= {"id": node_id(strings[low], depth), "parent": node_id(strings[low], depth - 1) if depth else None, "tree": tree,
                        "first": low == 0, "last": high == last, "n_children": sum("id" not in t for t in tops), "n_leaves": leaves,
                        "saved_tokens": saved, "ends": ",".join(ended) or None}
                for top in tops:
                    top["parent"] = row["id"]
            else:
                leaves, saved = leaves or 1, saved + (n - 1) * row["chars"]
                row |= {"n_children": len(tops), "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": hashlib.sha256(",".join(ended).encode()).hexdigest()}
                for top in tops:
                    top["parent_conv_id"] = conv
            rows.append(row)
            tops = [row]
        node.found = low, high, n, conv, tops, leaves, saved
    return rows


def node_id(string: bytes, depth: int) -> bytes:
    return hashlib.sha256(string[: depth * TURN_BYTES]).digest()[:TURN_BYTES]


def nodes_of_batches(batches: Iterator[pa.RecordBatch], tree_bytes: int) -> Iterator[pa.RecordBatch]:
    """One tree for each slice of sorted rows of ``key, conv_id, chars``."""
    tree = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices_by_bytes(batch, "key", tree_bytes):
            strings, members, chars = [], [], []
            for string, conv_id, sizes in zip(*(part.column(c).to_pylist() for c in ("key", "conv_id", "chars"))):
                if not strings or strings[-1] != string:
                    strings.append(string)
                    members.append([])
                    chars.append(sizes)
                members[-1].append(conv_id)
            yield pa.RecordBatch.from_pylist(tree_nodes(strings, members, chars, tree), _NODES)
            tree += 1


def turn_key(turns: Column) -> Column:
    """The ids of all turns, an array of (role, text), as one binary string."""
    empty = lambda c: F.coalesce(c, F.lit(""))
    line = lambda t: F.concat(F.length(empty(t["role"])).cast("string"), F.lit(":"), empty(t["role"]), empty(t["text"]))
    return F.unhex(F.array_join(F.transform(turns, lambda t: F.substring(F.sha2(line(t), 256), 1, 2 * TURN_BYTES)), ""))


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, which come in order and in pieces; one piece is held at a time."""
    node, running = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("id").to_pylist(), batch.column("ends").to_pylist()):
            if own == node:
                running.update(b",")
            else:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = own, hashlib.sha256()
            running.update(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, running.hexdigest())])


def _digest_rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["id", "ends_sha256"])


def merged(parts: DataFrame) -> DataFrame:
    """Open nodes with what all trees know about them: ``id, parent`` and all of ``RESULT`` but the parent's id."""
    nodes = checkpointed(parts.groupBy("id").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars"),
        F.min("tree").alias("tree"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_open"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_open", F.lit(0)))
    # A node's own share counts for all that lie above it: it is summed up along one path of one tree.
    share = nodes.select(
        "id", "tree", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    paths = parts.select("id", "tree", "depth", "first", F.explode(F.array_compact(F.array(F.when(F.col("first"), 1), F.when(F.col("last"), 2)))).alias("path"))
    counted = F.col("path") == F.when(F.col("first"), 1).otherwise(2)
    upwards = Window.partitionBy("tree", "path").orderBy(F.desc("depth"))
    sums = paths.join(share, ["id", "tree"], "left").select("id", *[
        F.sum(F.when(counted, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaf", "saved")]).groupBy("id").agg(
        F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    ends = parts.filter("ends is not null").select("id", "tree", "ends").repartition("id").sortWithinPartitions("id", "tree")
    ends = ends.select("id", "ends").mapInArrow(digests, "id binary, ends_sha256 string")
    return nodes.join(sums, "id").join(ends, "id", "left").select(
        "id", "parent", "conv_id", "depth", "n_convs", "n_children", (F.col("n_leaves") + F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_nodes(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row of ``RESULT`` for each different beginning of ``conversations``.

    A node stands for the conversations that begin with the same ``depth`` turns; the root has none.
    ``conv_id`` is the smallest of its ``n_convs`` members.  ``saved_tokens`` is the text, in code
    points, that need not be read again if each node of its subtree is read once.
    """
    turns = F.coalesce(conversations[turns_col], F.array())
    keys = checkpointed(conversations.select(
        turn_key(turns).alias("key"), conversations[id_col].cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("long")).alias("chars")))
    dealt = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = checkpointed(dealt.mapInArrow(partial(nodes_of_batches, tree_bytes=tree_bytes), _NODE_COLUMNS))
    opened = checkpointed(merged(nodes.filter("id is not null")))
    parents = sent_if_small(opened.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    inner = nodes.filter("id is null")
    hung = inner.filter("parent is not null").drop("parent_conv_id").unionByName(opened, allowMissingColumns=True)
    return inner.filter("parent is null").select(*RESULT).unionByName(hung.join(parents, "parent", "left").select(*RESULT))
