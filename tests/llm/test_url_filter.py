"""Verdicts on web addresses, all made up here, against rules and models stated in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import url_filter

RULES = {"bad/": "block", "good.bad/en/": "allow", "fine/": "allow"}
SCHEMA = "page_id long, url string, host int, key string"


def test_rules(spark):
    expected = {
        "https://a.bad/x?y#z": ("a.bad", "/x", "bad/"), "http://BAD/": ("bad", "/", "bad/"), "http://bad": ("bad", "", None), "http://notbad/": ("notbad", "/", None),
        "http://www.good.bad/en/1": ("www.good.bad", "/en/1", "good.bad/en/"), "http://good.bad/EN/1": ("good.bad", "/EN/1", "bad/"),
        "http://a.fine?q=/": ("a.fine", "", None), "x://a.fine/b://c.bad/": ("a.fine", "/b://c.bad/", "fine/"), "a.bad/": ("", "", None), "": ("", "", None), None: ("", "", None),
        "http://a.bad\n/x": ("a.bad\n", "/x", None), "http:///p": ("", "/p", None),
    }
    table = spark.createDataFrame([(i, url, 1, "k") for i, url in enumerate(expected)], SCHEMA)
    found = {r["page_id"]: r for r in url_filter.judge_urls(table, RULES).collect()}
    for i, row in enumerate(expected.values()):
        assert tuple(found[i])[1:4] == row
        assert row[2] is None or found[i]["verdict"] == RULES[row[2]]


def gain(stretch, examples, half):
    """Log-likelihood of the last character among allowed less that among blocked examples."""
    def likely(texts, context, char):
        shorter = likely(texts, context[1:], char) if context else 1 / len(url_filter.ALPHABET)
        after = Counter(p[i] for p in texts for i in range(3, len(p)) if p[i - len(context) : i] == context)
        return (after[char] + len(after) * shorter) / (after.total() + len(after)) if after else shorter

    logs = [math.log(likely([f"^^^{t}$" for t, h, *kinds in examples if h != half and kinds[k]], stretch[:3], stretch[3])) for k in (0, 1)]
    return logs[0] - logs[1]


def test_models_equal_plain_counts(spark):
    pick = random.Random(2)
    examples = [("".join(pick.choices("ab./", k=pick.randint(0, 9))), i % 2, i % 3 == 0, i % 3 == 1) for i in range(40)]
    texts = spark.createDataFrame([(t, h, int(a), int(b)) for t, h, a, b in examples], "text string, half int, allow long, block long")
    for row in url_filter.gains(texts).sample(0.2, 1).collect():
        for half in url_filter.HALVES:
            assert row[f"gain_{half}"] == pytest.approx(gain(row["stretch"], examples, half))


def test_addresses_without_a_rule(spark):
    """Two made-up ways to spell hosts; rules decide half of the addresses."""
    pick, rows = random.Random(3), []
    for i in range(2000):
        bad, ruled = i % 2, i % 4 < 2
        word = lambda: "".join(pick.choice(["xx", "zy", "qu", "9"] if bad else ["la", "mo", "ri", "te"]) for _ in range(4))
        rows.append((i, f"http://{word()}.{('bad' if bad else 'fine') if ruled else 'else'}/{word()}/{i}", 1, "k"))
    hot = [(10_000 + i, rows[2][1], 1, "k") for i in range(1000)]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows + hot, SCHEMA), RULES).collect()}
    assert len(found) == 3000 and {found[r[0]] for r in hot} == {found[2]}
    assert sum(found[i] == ("block" if i % 2 else "allow") for i in range(2000)) >= 1980


def test_odd_tables(spark):
    rows = [(1, "http://a/" + "long" * 50_000, 1, "k"), (1, None, 1, "k"), (None, "http://b/", 1, "k")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [r["verdict"] for r in url_filter.judge_urls(table, RULES).collect()] == ["allow"] * 3
    assert url_filter.judge_urls(table.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(table, {}).filter(F.col("rule").isNull()).count() == 3
