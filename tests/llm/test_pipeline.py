"""The corpus pipeline as a whole, on documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline

#: Names that a stage might want for itself.
EXTRA = ("_id", "_times", "_time", "_dropped", "_again", "lang-id", "dropped", "again", "taken_id", "taken_times", "id", "row", "score", "found")


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


def test_all_stages(spark, tmp_path):
    texts = [prose(60, i) for i in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(1000 + i, texts[i].upper()) for i in range(20)]  # exact copies
    rows += [(2000 + i, texts[30 + i] + " more") for i in range(20)]  # near copies
    rows += [(3000 + i, prose(60, 500 + i) + " you zzgrumbel zzgrumbel") for i in range(150)]  # made-up insults
    rows += [(4000, None), (4001, "")]
    docs = spark.createDataFrame(
        [(i, t, "en", "ab"[i % 2], len(t or ""), *[i] * len(EXTRA)) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` long" for c in EXTRA))
    labels = docs.filter("doc_id < 4000").selectExpr("doc_id", "1 as quality", "int(doc_id >= 3000) as toxic")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).collect(), docs.schema)
        assert kept.columns == docs.columns, name
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in result}
    assert ids == {r["doc_id"] for r in kept.collect()} and all(r["decodes"] for r in result)
    assert not [i for i in ids if i >= 3000] and len(ids & set(range(20))) + len(ids & set(range(1000, 1020))) <= 20
    # The mix leaves out a third of the source that weighs less.
    assert not [i for i in range(20) if {30 + i, 2000 + i} <= ids] and 240 <= len(ids) < 300
