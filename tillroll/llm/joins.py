"""Joins that leave long texts where they are as long as the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

#: Rows of a few numbers that may go to every executor.
BROADCAST_ROWS = 1_000_000


def sent_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, computed once, and marked for broadcast if there are at most ``most``."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` but for the ids in the single column of ``dropped``; rows without an id stay."""
    name = free_name(docs, "dropped")
    return docs.join(sent_if_small(dropped.dropna().distinct().toDF(name)), docs[id_col] == F.col(name), "left_anti")
