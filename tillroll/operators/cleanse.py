"""Bronze cleansing: type, normalise, fill, validate and deduplicate one or more deliveries.

Work happens in the order project → normalise text → cast → fill defaults → validate →
deduplicate → stamp.  Filling after casing keeps the ``UNKNOWN`` marker upper case, and
deduplicating after normalising catches rows that differ only in case or outer spaces.

Every raw row either fails exactly one rule (the first in the entity's rule order) or is
valid, and every valid row either survives deduplication or is a duplicate, so
``raw = rejected + duplicates + kept`` holds per batch.  All batches in the input are
processed at once: the duplicate identity includes ``batch_id``, so the result equals
loading every delivery separately while scanning the extract only once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.entities import (
    CODE,
    DATE,
    DEFAULT_CUTOFF,
    FROM_CUTOFF,
    MISSING,
    NEGATIVE,
    NOT_POSITIVE,
    PRICE,
    UNREADABLE,
    WHOLE,
    Entity,
    Rule,
)
from tillroll.functions.parse import parse_date, parse_decimal, parse_whole
from tillroll.functions.text import normalise_text

RULE = "rule"

READERS = {
    WHOLE: parse_whole,
    PRICE: lambda c: parse_decimal(c, 4),
    DATE: parse_date,
    CODE: lambda c: F.nullif(F.trim(c), F.lit("")),
}


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else NULL."""
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def _typed(entity: Entity, name: str) -> Column:
    """A column as the entity's description reads, normalises and fills it."""
    c = F.col(name)
    if name in entity.kinds:
        c = READERS[entity.kinds[name]](c)
    if name in entity.text_rules:
        c = normalise_text(c, entity.text_rules[name])
    return F.coalesce(c, F.lit(entity.defaults[name])) if name in entity.defaults else c


def _once(columns: list[Column]) -> Column:
    """``columns`` as the fields of a generated row.

    Rules mention a column several times.  Spark works out a plain projected column again for each
    mention, but never a generated one, so every text is read once.
    """
    return F.inline(F.array(F.struct(*columns)))


def _fails(entity: Entity, rule: Rule, cutoff: str) -> Column:
    """True for rows that break ``rule``; columns that are not just looked for are read as ``_read_<name>``."""
    read = lambda c: F.col(f"_read_{c}")
    check = {
        UNREADABLE: lambda c: read(c).isNull(),
        MISSING: lambda c: F.col(c).isNull(),
        NEGATIVE: lambda c: read(c) < F.lit(0),
        NOT_POSITIVE: lambda c: read(c).isNull() | (read(c) <= F.lit(0)),
        FROM_CUTOFF: lambda c: read(c) >= F.to_date(F.lit(cutoff)),
    }[rule.fails]
    return reduce(or_, [check(c) for c in rule.columns])


def label_rows(raw: DataFrame, entity: Entity, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Raw rows, unchanged, plus ``rule``: the first validation rule the row fails, or NULL."""
    read = dict.fromkeys(c for r in entity.rules if r.fails != MISSING for c in r.columns)
    rows = raw.select("*", _once([_typed(entity, c).alias(f"_read_{c}") for c in read])) if read else raw
    return rows.select(*raw.columns, _first_failure([(r.name, _fails(entity, r, cutoff)) for r in entity.rules]).alias(RULE))


def rejected_rows(raw: DataFrame, entity: Entity, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every raw row that fails validation, unchanged, with the entity and the rule it broke."""
    labelled = label_rows(raw, entity, cutoff)
    return labelled.filter(F.col(RULE).isNotNull()).withColumn("entity", F.lit(entity.name))


def valid_rows(
    raw: DataFrame,
    entity: Entity,
    cutoff: str = DEFAULT_CUTOFF,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Typed, normalised rows that pass validation, before deduplication.

    ``last_modified_on`` is the load time: ``loaded_at`` when given, else the delivery's
    ``extracted_at``.
    """
    stamp = F.col("extracted_at") if loaded_at is None else loaded_at
    typed = lambda c: _typed(entity, c).cast("double") if entity.kinds.get(c) == PRICE else _typed(entity, c)
    cols = [typed(c).alias(c) for c in [entity.key, *entity.attributes]]
    stamps = [stamp.cast("timestamp").alias("last_modified_on"), F.col("batch_id").cast("int").alias("batch_id")]
    return raw.select(_once([*cols, *stamps])).filter(_valid(entity, cutoff))


def _valid(entity: Entity, cutoff: str) -> Column:
    """A row passes every rule exactly when this holds on its typed columns.

    Every reader returns NULL for unreadable text and text rules keep NULL as NULL, so
    "present and readable" is "typed value not NULL".
    """
    bound = {
        NEGATIVE: lambda c: c >= F.lit(0),
        NOT_POSITIVE: lambda c: c > F.lit(0),
        FROM_CUTOFF: lambda c: c < F.to_date(F.lit(cutoff)),
    }
    return reduce(and_, [
        F.col(c).isNotNull() & (bound[r.fails](F.col(c)) if r.fails in bound else F.lit(True)) for r in entity.rules for c in r.columns])


def deduplicate(valid: DataFrame, entity: Entity) -> DataFrame:
    """Collapse rows of one batch that agree on the entity's duplicate identity.

    The survivor keeps the lowest key.  Because the surviving row is fully described by the
    grouping columns plus ``min(key)``, this is a plain hash aggregate with map-side partial
    aggregation: no sort, and a hot identity is combined before it is shuffled.
    """
    if not entity.dedup_on:
        return valid
    group = ["batch_id", "last_modified_on", *entity.dedup_on]
    out = valid.groupBy(*group).agg(F.min(entity.key).alias(entity.key))
    return out.select(*entity.bronze_columns)


def cleanse(
    raw: DataFrame,
    entity: Entity,
    cutoff: str = DEFAULT_CUTOFF,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Bronze rows of every delivery in ``raw``: validated, typed, normalised, deduplicated."""
    return deduplicate(valid_rows(raw, entity, cutoff, loaded_at), entity)

