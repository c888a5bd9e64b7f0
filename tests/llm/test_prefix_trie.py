"""The trie of conversations against one built turn by turn, on conversations made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def brute_force(conversations):
    """The result for lists of (id, turns)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    rows, inside = [], lambda node: [m for m in members if m[: len(node)] == node]
    parents = {m[:-1] for m in members if m}
    smallest = {node: min((i for i in ids if i is not None), default=None) for node, ids in members.items()}
    for node, ids in members.items():
        subtree = inside(node)
        rows.append((
            smallest[node], len(node), smallest[node[:-1]] if node else None, len(ids), sum(len(m) == len(node) + 1 for m in subtree),
            sum(m not in parents for m in subtree), sum((len(members[m]) - 1) * len(m[-1][1]) for m in subtree if m),
            hashlib.sha256(",".join(str(i) for i in sorted(i for i in ends[node] if i is not None)).encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "assistant", None]), pick.choice(["a", "é🙂", "long text", "", None]))
    made = [(i, [turn() for _ in range(pick.randint(0, 6))]) for i in range(300)]
    made += [(1000 + i, [("user", "hello")] * 3) for i in range(200)]  # one conversation again and again
    made += [(2000 + i, [("user", "hello"), ("assistant", str(i))]) for i in range(300)]  # many replies to one turn
    made += [(3000, None), (3001, []), (None, [("user", "hello")] * 3), (None, [("user", "alone")]), made[0], (3002, [("user", "x")] * 400)]
    pick.shuffle(made)
    return made


@pytest.mark.parametrize("tree_bytes", [prefix_trie.TREE_BYTES, 500])
def test_prefix_nodes(spark, conversations, tree_bytes):
    """Small trees leave many nodes to merge."""
    table = spark.createDataFrame([(*c, 1) for c in conversations], SCHEMA).repartition(5)
    found = [tuple(r) for r in prefix_trie.prefix_nodes(table, tree_bytes=tree_bytes).collect()]
    assert Counter(found) == Counter(brute_force(conversations))


def test_without_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie.prefix_nodes(spark.createDataFrame([(7, None, 1)], SCHEMA)).collect()] == [(7, 0, None, 1, 0, 1, 0)]


def test_layouts_of_children():
    """Every number of children, each label found and no other."""
    order = random.Random(1).sample(range(256), 256)
    children = prefix_trie.Children()
    for n, byte in enumerate(order, 1):
        children.add(byte, prefix_trie.Node(bytes([byte])))
        assert sorted(node.path[0] for node in children) == sorted(order[:n])
        for label in range(256):
            place = children.place(label)
            assert (place >= 0) == (label in order[:n]) and (place < 0 or children.nodes[place].path[0] == label)
