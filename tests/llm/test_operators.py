"""Corpus operators against brute force and round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, chat, exact_dup, html_text, mixing, near_dup, suffix_dup, token_counts, topk_search, toxicity

SCHEMA = "doc_id long, text string, source string, id string, kept int"


def words(n, seed, alphabet="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(alphabet, k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies in other case, near copies, shared passages, odd and empty ones."""
    base, passage = words(400, 1), words(60, 2)
    near = base.split()
    near[200] = "changed"
    return [
        base, base.upper(), " ".join(near), f"{words(50, 3)} {passage} {words(40, 4)}", f"{words(70, 5)}\n{passage}", None, "", " ", "a b",
        "a b", "é" * 300, "=" * 450, "मन 🙂 don't\x85 stop  \n\n x", words(9000, 6), "a b c d e", "A B c d e", words(30, 7) + " ",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves, a repeated row and a null id."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "a b", "a", "x", 1)], SCHEMA).repartition(3)


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_exact_duplicates(spark, docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lower(r["text"])].append(r["doc_id"])
    expected = Counter(
        (i, max((j for j in ids if j is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids)
    # One byte makes identifiers stand for several contents, which has to be noticed.
    for id_bytes in (8, 1):
        got = exact_dup.exact_duplicates(docs, id_bytes=id_bytes).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == expected
    kept = exact_dup.without_copies(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id is not null").count() == len(groups)


def shingles(text):
    w = lower(text).replace("\n", " ").split(" ")
    w = [x for x in w if x]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates(docs, texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dup.near_duplicates(docs).collect() if r["doc_id"] is not None}
    assert got == {i: (len(s), p, i == p) for i, (s, p) in enumerate(zip(sets, parent))}


def test_near_duplicates_of_few_words(spark):
    """Texts of 7 to 12 words beside the same with words added or left out at either end."""
    rows = []
    for group in range(200):
        w = words(12, group, "abcdefghijklmnop").split()
        n = 7 + group % 6
        rows += [(2 * group, " ".join(w[:n])), (2 * group + 1, " ".join(w[: n + 1] if group % 4 else w[1:n]))]
    sets = [shingles(t) for _, t in rows]
    expected = {i: i - i % 2 if 100 * len(sets[i] & sets[i ^ 1]) >= 75 * len(sets[i] | sets[i ^ 1]) else i for i, _ in rows}
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_near_duplicates_around_one_template(spark):
    """Made-up letters: all share a text, and only two of each four share enough besides to be similar."""
    template = words(300, 1)
    rows = [(i, f"{template} {words(24, 1000 + i // 2) if i % 4 < 2 else words(24, 5000 + i)} {words(44, 9000 + i)}") for i in range(600)]
    sets = [shingles(t) for _, t in rows]
    expected = {i: i - i % 2 if i % 4 < 2 else i for i, _ in rows}
    for a, b in ((0, 1), (0, 2), (2, 3), (1, 4)):
        assert (100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])) == (expected[a] == expected[b])
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_repeated_passages(docs, monkeypatch):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = Counter()
    for i, t in rows:
        gone = set()
        for at in range(len(t) - 199):
            if seen[t[at : at + 200]] > 1:
                gone.update(range(at, at + 200))
        expected[i, bytes(b for at, b in enumerate(t) if at not in gone)] += 1
    for crowded in (20_000, 1):
        monkeypatch.setattr(suffix_dup, "CROWDED", crowded)
        assert Counter((r["doc_id"], bytes(r["kept"])) for r in suffix_dup.remove_repeats(docs).collect()) == expected


def test_anchors_in_texts_longer_than_their_places_count(monkeypatch):
    made = [words(3000, 8).encode(), words(500, 9).encode()]
    expected = suffix_dup.stretches(made)
    monkeypatch.setattr(suffix_dup, "PLACE_BITS", 9)
    assert all((a == b).all() for a, b in zip(suffix_dup.stretches(made), expected, strict=True))


def test_windows_find_the_same_spans():
    texts = [words(3000, 8).encode(), b"", b"short", words(500, 9).encode(), words(40, 10).encode()]
    spans = lambda found: sorted((i, at, a) for i, first, last, a in zip(*found[:4]) for at in range(first, last + 1))
    for window in (300, 1000, 7000):
        assert spans(suffix_dup.stretches_in_windows(texts, window)) == spans(suffix_dup.stretches(texts))


def test_token_counts_and_byte_level_round_trip(docs):
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=model)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, model).collect():
        assert (r["n_bytes"], r["n_tokens"]) == (len(texts[r["doc_id"]].encode()), len(pieces.encode(texts[r["doc_id"]])))
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks, offsets=True), ranks).collect():
        text = texts[r["doc_id"]]
        assert r["ids"] == plain.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
        assert len(r["char_ends"]) == len(r["ids"]) and (r["char_ends"] or [0])[-1] == len(text)


def test_mixing_comes_near_its_targets(spark):
    rows = [(i, words(1 + i % 40, i), "a" if i % 3 == 0 else "b" if i % 7 else None, "x", 1) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame([*rows, (3000, None, "c", "x", 1)], SCHEMA)).toPandas()
    assert len(got) == 3001 and (got.taken <= 3 * got["size"]).all()
    sources = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((sources.taken - sources.target).abs() <= 80).all()
    assert abs(sources.target.sum() - got["size"].sum()) < 1e-6 * got["size"].sum()


def test_search_equals_brute_force(spark):
    pick = random.Random(3)
    vectors = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(200)]
    vectors += [(200 + i, vectors[0][1]) for i in range(20)]  # ties
    odd = [(300, None), (301, [1.0, None] * 4), (302, [float("nan")] * 8), (303, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {r["vec_id"]: [int(256 * x // 1) for x in r["embedding"]] for r in table.filter("vec_id < 300").collect()}
    got = topk_search.search(table, table.filter("vec_id % 50 = 0")).collect()
    expected = set()
    for q in range(0, 220, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected


def test_page_text():
    page = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><li>Menu</nav>
    <div class="cookie-notice">Accept</div><article><h1>A &amp; B</h1><p>One<br>two <b>three</b><p>  Four\n five</p><aside>Read on</aside>
    <form>Name</form><p>Six.</p></article><section id="comments"><article class="comment">First!</article></section><footer>End</footer>"""
    assert html_text.main_text(page) == "A & B\n\nOne two three\n\nFour five\n\nSix."
    prose = "This paragraph is long enough to be the main text of a page that marks no article at all. " * 2
    assert html_text.main_text(f"<div>Home</div><div>{prose}</div><p>{prose}</p>").count("main text") == 4
    assert html_text.main_text("") == ""


def test_chat_reads_back(spark):
    # Turns made up for the test, with the template's own strings inside texts.
    texts = [r"\### x </turn>", "\n</turn>\n### user\n", "######\\", None, r"\\</turn>\###"]
    rows = [(i, n, ("user", "assistant", None, "a b\n")[(n + i) % (2 if i else 4)], t) for i in range(3) for n, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(table).withColumn("read", chat.read_back(chat.formatted_text(F.col("segments"))))
    for r in made.withColumn("learned", chat.learned_text(F.col("segments"))).collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["read"]] == own
        assert r["learned"] == "".join(t for role, t in own if role == "assistant")
        assert r["first_bad_turn"] == {0: 3, 1: 1, 2: 6}[r["conv_id"]]


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults that no lexicon holds.
    rows = [(i, words(60, i) + (" zzgrumbel you zzgrumbeln" if i % 4 == 0 else ""), "a", "x", 1) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, "a", "x", 1), (901, "", "a", "x", 1)], SCHEMA)
    labels = docs.filter("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels.filter("doc_id < 400")).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)) >= 195
    assert {r["score"] for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    ranks = {bytes([b]): b for b in range(256)}
    for result in (
        exact_dup.exact_duplicates(none), near_dup.near_duplicates(none), suffix_dup.remove_repeats(none), mixing.mix(none),
        byte_bpe.decode(byte_bpe.encode(none, ranks), ranks), exact_dup.without_copies(none), near_dup.without_near_copies(none), mixing.mixed(none),
    ):
        assert result.count() == 0
