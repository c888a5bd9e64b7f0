"""Infilling: the stated layout, and an exact way back, on texts made up here."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import infilling

TEXTS = ["The cat sat on the mat.", "é🙂" * 50, "", None, "a", "holds <P> itself", "<<P", "P>", "x\x00\n" * 9, "ab " * 100_000, "<S"]


@given(st.text(alphabet="<>PSMaé🙂", max_size=12), st.lists(st.integers(0, 2**32 - 1), min_size=4, max_size=4))
def test_way_back(text, numbers):
    output, form, prefix, middle = infilling.rearrange(text, numbers)
    assert infilling.restore(output, form) == text.encode()
    if form != "plain":
        p, m, s = text[:prefix], text[prefix : prefix + middle], text[prefix + middle :]
        assert output.decode() == (f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}")


def test_table(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 30)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", "x")], "doc_id long, text string, id string").repartition(3)
    found = infilling.for_infilling(docs, restored=True).collect()
    assert len(found) == len(rows) + 2
    forms = set()
    for r in found:
        text = "no id" if r["doc_id"] is None else rows[r["doc_id"]][1] or ""
        assert r["restored"] == text and r["n"] == len(text)
        cuts = [int(hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[i : i + 8], 16) % (len(text) + 1) for i in (0, 8)]
        assert (r["form"] == "plain" and r["output"] == text and r["prefix_chars"] is None) or r["prefix_chars"] == min(cuts)
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}
    assert infilling.for_infilling(docs.limit(0)).count() == 0
