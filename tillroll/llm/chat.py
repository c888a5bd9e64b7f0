"""Chat formatting: turns of a conversation become one training text with a loss mask.

A ``ChatTemplate`` declares the roles, which role may follow which, the strings around a turn and
the roles that a model is to learn from.  A finite-state machine whose state is the last role
checks the order of turns; conversations that break it are formatted too and marked, so that a
caller decides about them.  Each turn gives three segments, header, text and end, each with its
own loss flag; only texts of learned roles carry it.

A backslash goes before each control string inside a text and comes off again when it is read
back; roles are written as in a web address, so they keep to their line.  Real control strings follow the start of the text or a line break, never a backslash.

Turns are ordered by number, then role and text, nulls first.  A null text or role is empty;
repeated turns stay; turns without a conversation id form one conversation.  A conversation is one
training text and has to fit one row.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which may follow which; the state before the first is ``start``."""

    start: str = "start"
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)
    header: str = "### "
    end: str = "</turn>"

    @property
    def controls(self) -> str:
        """Pattern of the strings that texts may hold only behind a backslash."""
        return rf"\Q{self.header.strip()}\E|\Q{self.end}\E"


TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    return F.regexp_replace(text, f"({template.controls})", r"\\$1")


def unescape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    return F.regexp_replace(text, rf"\\({template.controls})", "$1")


def segments_of(turn: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Header, text and end of a turn, each with its loss flag."""
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(
        part(F.concat(F.lit(template.header), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
        part(escape(turn["text"], template), turn["role"].isin(*template.learned)),
        part(F.lit(f"\n{template.end}\n"), F.lit(False)),
    )


def first_bad_turn(turns: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Position, from 1, of the first turn that may not follow the one before it; else null.

    One past the last turn stands for a conversation that ends too early.
    """
    allowed = F.array(*[F.array(F.lit(a), F.lit(b)) for a, after in template.follows.items() for b in after])
    step = lambda state, turn: F.when(state["bad"].isNotNull(), state).otherwise(F.struct(
        turn["role"].alias("role"), (state["at"] + 1).alias("at"),
        F.when(~F.array_contains(allowed, F.array(state["role"], turn["role"])), state["at"] + 1).alias("bad"),
    ))
    begin = F.struct(F.lit(template.start).alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(turns, begin, step, lambda s: F.coalesce(
        s["bad"], F.when(~s["role"].isin(*template.final), s["at"] + 1)))


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """``conv_id, segments, first_bad_turn`` from rows of ``conv_id, turn, role, text``.

    ``segments`` is an array of (text, loss); their texts in order are the formatted conversation.
    """
    empty = lambda c: F.coalesce(turns[c].cast("string"), F.lit("")).alias(c)
    ordered = turns.select("conv_id", F.struct(turns["turn"], empty("role"), empty("text")).alias("turn")).groupBy(
        "conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: segments_of(t, template))).alias("segments"),
        first_bad_turn(F.col("turns"), template).alias("first_bad_turn"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns, as an array of (role, text), of a formatted conversation."""
    cut = F.split(formatted, rf"\n\Q{template.end}\E\n")
    whole = F.slice(cut, 1, F.size(cut) - 1)
    line = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(whole, lambda t: F.struct(
        F.url_decode(F.substr(line(t), F.lit(len(template.header) + 1))).alias("role"),
        unescape(F.substr(t, F.length(line(t)) + 2), template).alias("text"),
    ))


def learned_text(segments: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Sizes and hashes of all turns and of the learned text, read back from the formatted text."""
    formatted = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = formatted.withColumn("turns", read_back(F.col("formatted"), template)).withColumn(
        "learned", learned_text(F.col("segments"), template))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), F.col("first_bad_turn").isNull().alias("in_order"),
    )
