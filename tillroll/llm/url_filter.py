"""Web addresses allowed or blocked: by rules where one fits, else by how their spelling compares.

A rule is a host and the beginning of a path; it fits that host and all its subdomains, and the
longest rule that fits decides.  The addresses that rules decide are examples for all others: two
Markov models of characters, one of allowed and one of blocked addresses, say how likely each
character is after the up to three before it.  Longer contexts count as far as they have been seen
(Witten-Bell smoothing).  The mean difference of both logarithms is an address's score.

For calibration, each example is scored by models that have not seen its half of the examples; the
threshold is where the shares of allowed and blocked examples on the wrong side are smallest together.
Without examples of both kinds, no address is blocked but by a rule.

Models read host and path, in lower case, with 0 for any digit and ~ for any character outside a
short alphabet.  So at most 34**4 stretches of four characters exist, whatever the number of
addresses, and their scores can go to every executor.  Each different spelling counts once.

Null addresses and those without ``://`` have an empty host and path; they are judged like others.
Repeated rows get equal verdicts, very long addresses count in full, and other columns are ignored.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.joins import sent_if_small
from tillroll.session import checkpointed

#: Characters of a stretch: one and its context.
STRETCH = 4
START, END, OTHER = "^", "$", "~"
ALPHABET = ascii_lowercase + "0./_-" + OTHER + START + END
#: Width of a step in which thresholds are tried.
STEP = 0.01
#: Examples of each half, and all of them.
HALVES = (0, 1, 2)
KINDS = ("allow", "block")


def lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own, slash, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def spelling(host: Column, path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(lower(F.concat(host, path)), "[0-9]", "0"), "[^a-z0./_-]", OTHER)


def stretches(text: Column) -> Column:
    """Each character, and the end, with the three characters before it."""
    # Matches of nothing that look ahead find overlapping stretches in one pass.
    return F.regexp_extract_all(F.concat(F.lit(START * (STRETCH - 1)), text, F.lit(END)), F.lit(f"(?=(.{{{STRETCH}}}))"), 1)


def gains(texts: DataFrame) -> DataFrame:
    """``stretch, gain_0, gain_1, gain_2``: log-likelihoods of the last character, allowed minus blocked.

    ``texts`` has ``text, half, allow, block``; a gain leaves out the examples of the half it is named
    for, and ``gain_2`` none.
    """
    models = [(kind, half) for kind in KINDS for half in HALVES]
    name = lambda what, model: f"{what}_{model[0]}_{model[1]}"
    seen = texts.select("half", *KINDS, F.explode(stretches(F.col("text"))).alias("stretch")).groupBy("stretch").agg(
        *[F.sum(F.when(F.col("half") != m[1], F.col(m[0])).otherwise(0)).alias(name("n", m)) for m in models])
    seen, likely = checkpointed(seen), None
    for size in range(1, STRETCH + 1):
        counts = seen.groupBy(F.right("stretch", F.lit(size)).alias("stretch")).agg(*[F.sum(name("n", m)).alias(name("n", m)) for m in models])
        counts = counts.withColumns({"context": F.left("stretch", F.lit(size - 1)), "shorter": F.right("stretch", F.lit(size - 1))})
        contexts = counts.groupBy("context").agg(
            *[F.sum(name("n", m)).alias(name("all", m)) for m in models], *[F.count_if(F.col(name("n", m)) > 0).alias(name("kinds", m)) for m in models])
        counts = counts.join(contexts, "context")
        if likely is None:
            counts = counts.withColumns({name("p", m): F.lit(1 / len(ALPHABET)) for m in models})
        else:
            counts = counts.join(likely.withColumnRenamed("stretch", "shorter"), "shorter")
        n, total, kinds, p = ([F.col(name(what, m)) for m in models] for what in ("n", "all", "kinds", "p"))
        likely = counts.select("stretch", *[
            F.when(total[i] == 0, p[i]).otherwise((n[i] + kinds[i] * p[i]) / (total[i] + kinds[i])).alias(name("p", m)) for i, m in enumerate(models)])
    return checkpointed(likely.select("stretch", *[
        (F.ln(name("p", ("allow", h))) - F.ln(name("p", ("block", h)))).alias(f"gain_{h}") for h in HALVES]))


def threshold(scored: DataFrame) -> float | None:
    """The best threshold for rows of ``score, allow, block``; null without examples of both kinds.

    It lies half-way between the scores on both its sides.
    """
    steps = scored.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(*[F.sum(k).alias(k) for k in KINDS])
    below, whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda kind: F.coalesce(F.sum(kind).over(below), F.lit(0)) / F.nullif(F.sum(kind).over(whole), F.lit(0))
    tried = steps.select(
        ((F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step"))) * STEP / 2).alias("limit"),
        (share("allow") + 1 - share("block")).alias("wrong"))
    return tried.dropna().agg(F.min_by("limit", F.struct("wrong", F.abs("limit"), "limit"))).first()[0]


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: id, ``host, path, rule, verdict``; ``rules`` lead to ``allow`` or ``block``."""
    host, path = host_and_path(pages[url_col])
    read = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    read = read.withColumns({"ruled": ruled, "text": spelling(F.col("host"), F.col("path"))}).withColumn("key", F.sha2("text", 256))
    texts = checkpointed(read.groupBy("key", "text").agg(
        *[F.max(F.coalesce(F.col("ruled") == k, F.lit(False)).cast("long")).alias(k) for k in KINDS]).withColumn("half", F.crc32("key") % 2))
    known = F.greatest(*KINDS) == 1
    gain = F.when(~known, F.col("gain_2")).when(F.col("half") == 0, F.col("gain_0")).otherwise(F.col("gain_1"))
    scored = checkpointed(texts.select("key", "half", *KINDS, F.explode(stretches(F.col("text"))).alias("stretch")).join(
        F.broadcast(gains(texts)), "stretch").groupBy("key", *KINDS).agg(F.avg(gain).alias("score")))
    limit = threshold(scored.filter(known))
    judged = F.lit("allow") if limit is None else F.when(F.col("score") >= limit, "allow").otherwise("block")
    return read.join(sent_if_small(scored.select("key", "score")), "key", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"))
