"""Toxicity scores from boosted trees over dense text features, with isotonic calibration.

The features of a text are densities of lexicon words (over the whole text and in its worst window),
how many of them stand near a second-person pronoun, and its rates of capitals, exclamation and
other punctuation, and words with letters swapped for digits or signs.  The lexicon holds common
insults and word beginnings that mark toxic texts among labelled ones, whatever their language.

Labelled texts, ``MOST_LABELLED`` at most, chosen by a hash of their ids, are dealt to three parts:
one gives the lexicon, one trains the trees and one the calibration, so that each step sees texts
that the one before it has not fitted.  Everything else reads every text whole.

Null and empty texts have no features but get a score too.  Without toxic and clean labels in each
part all texts get one score, the share of toxic labels, or 0 without any.  Rows with a null id are
scored and never train.  Other columns are not used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import slices_by_bytes
from tillroll.session import checkpointed

SLICE_BYTES = 8 << 20
MOST_LABELLED = 24_000
THRESHOLD = 0.7
#: Learned word beginnings: lengths, how many at most, and how much more frequent in toxic texts.
STEM_CHARS, MOST_STEMS, LEAST_ODDS = (4, 5, 6, 7), 4000, 12.0
NEAR_WORDS, WINDOW_WORDS = 5, 50

INSULTS = frozenset(
    "idiot idiots moron morons stupid trash pathetic loser losers scum disgusting worthless clown dumb dumbass jerk"
    " imbecile bastard bitch asshole fuck fucking shit crap retard retarded freak vermin filth degenerate"
    " idiota imbécil estúpido estúpida basura asqueroso inútil payaso mierda puta"
    " idiote stupide imbécile ordure crétin connard salope merde débile"
    " dumm dummkopf trottel abschaum arschloch scheiße schlampe widerlich wertlos".split()
)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tú tu te ti usted ustedes vosotros tus toi vous votre vos ton ta tes du dich dir dein"
    " deine ihr euch euer".split()
)
_WORD = re.compile(r"[^\W_]+")
_SWAPPED = re.compile(r"[^\W\d_]+[0-9@$*!|]+[^\W\d_]+")
_SIGNS = str.maketrans("013457@$!|", "oieastasil")
_CAPITAL, _PUNCTUATION = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[^\w\s]")


def features(text: str, stems: frozenset[str], heads: frozenset[str]) -> list[float]:
    """The features of one text; ``heads`` are the first four letters of all lexicon entries."""
    words = _WORD.findall(text.lower())
    swapped = _SWAPPED.findall(text)
    known = lambda w: w in INSULTS or any(w[:n] in stems for n in STEM_CHARS)
    hits = [i for i, w in enumerate(words) if w[:4] in heads and known(w)]
    hidden = sum(known(w.lower().translate(_SIGNS).replace("*", "")) for w in swapped)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    worst = start = 0
    for end, i in enumerate(hits):
        while i - hits[start] >= WINDOW_WORDS:
            start += 1
        worst = max(worst, end - start + 1)
    n, chars = max(1, len(words)), max(1, len(text))
    return [
        len(hits) / n, float(len(hits)), float(worst), float(len({words[i] for i in hits})), near / n, float(hidden), len(swapped) / n,
        len(_CAPITAL.findall(text)) / chars, text.count("!") / chars, len(_PUNCTUATION.findall(text)) / chars, log(n),
    ]


def _per_slice(rows: DataFrame, column: str, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | T.StructType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, column, SLICE_BYTES):
                yield make(part)

    return rows.mapInArrow(run, schema)


def with_features(rows: DataFrame, stems: frozenset[str], keep_text: bool = False) -> DataFrame:
    """``rows`` (text and what else they hold) with an array of features, ``found``."""
    heads = frozenset(w[:4] for w in stems | INSULTS)
    kept = [c for c in rows.columns if keep_text or c != "text"]
    schema = T.StructType([rows.schema[c] for c in kept]).add("found", T.ArrayType(T.DoubleType()))

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(t or "", stems, heads) for t in part.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(found, pa.list_(pa.float64()))], [*kept, "found"])

    return _per_slice(rows, "text", make, schema)


def learned_stems(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings that far more toxic than clean texts hold, ``MOST_STEMS`` at most."""

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        count: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            count[toxic].update({w[:n] for w in words for n in STEM_CHARS if len(w) >= n})
        stems = [s for s in count[1] | count[0]]
        return pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "clean": [count[0][s] for s in stems], "toxic": [count[1][s] for s in stems]})

    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = _per_slice(labelled.select("text", "toxic"), "text", make, "stem string, clean long, toxic long")
    # The more toxic texts, the more words stand in a few of them by chance.
    least = max(3, round(log(max(1, n.get(1, 1)), 2)) - 2)
    odds = ((F.col("toxic") + 0.1) / n.get(1, 1)) / ((F.col("clean") + 0.1) / n.get(0, 1))
    found = counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(
        (F.col("toxic") >= least) & (odds >= LEAST_ODDS)).orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS)
    return frozenset(r["stem"] for r in found.collect())


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = MOST_LABELLED):
    """A function that adds ``score`` to rows with a text, learned from ``labels`` (id, toxic 0 or 1)."""
    chosen = labels.select(labels[id_col].cast("long").alias("id"), labels["toxic"].cast("int").alias("toxic")).filter(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    # MOST_LABELLED rows of two numbers at most.
    labelled = checkpointed(texts.join(F.broadcast(chosen), "id").withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(6))))
    sizes = {(r["lot"], r["toxic"]): r["count"] for r in labelled.withColumn("lot", F.expr("int(part / 2)")).groupBy("lot", "toxic").count().collect()}
    if len(sizes) < 6:
        share = sum(n for (_, toxic), n in sizes.items() if toxic) / max(1, sum(sizes.values()))
        return lambda rows, keep_text=False: rows.withColumn("score", F.lit(float(share)))

    stems = learned_stems(labelled.filter("part < 2"))
    as_vector = lambda rows: rows.withColumn("features", array_to_vector("found"))
    ready = as_vector(checkpointed(with_features(labelled.filter("part >= 2").select("toxic", "part", "text"), stems).coalesce(4)))
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.2, minInstancesPerNode=3, seed=1).fit(ready.filter("part < 4"))
    margin = lambda rows: trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("probability", "prediction", "rawPrediction")
    curve = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(
        margin(ready.filter("part >= 4")).select(F.col("toxic").cast("double"), "margin"))
    return lambda rows, keep_text=False: curve.transform(margin(as_vector(with_features(rows, stems, keep_text)))).drop("features", "found", "margin")


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)``, from 0 to 1, for every row of ``docs``."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return fit(docs, labels, id_col, text_col)(rows).select(F.col("id").alias(id_col), "score")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest).alias("row"), docs[text_col].alias("text"))
    scored = fit(docs, labels, text_col=text_col)(rows, keep_text=True).filter(F.col("score") < threshold)
    return scored.select("row.*", F.col("text").alias(text_col)).select(*docs.columns)


def held_out(doc_id: Column) -> Column:
    """Marks a third of the ids, whose labels never train."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1
