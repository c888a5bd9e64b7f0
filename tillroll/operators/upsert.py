"""Change-aware upsert (type 1 slowly changing dimension) without MERGE.

Parquet has no MERGE, so the upsert is a full outer join on the key that chooses, per key,
the source row (insert, or update when a compared column differs null-safely) or the target
row (unchanged, or retained when the source lacks the key).  The source must hold one row per
key, which ``versions.pick_per_batch`` guarantees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.versions import differs

ACTION = "action"


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: list[str],
    compare: list[str],
    with_action: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    ``columns`` are the non-key columns written (attributes and ``last_modified_on``);
    ``compare`` the ones whose difference triggers an update.  With ``with_action`` the result
    carries ``action``: insert, update, unchanged or retained.
    """
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_in_t"))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_in_s"))
    j = t.join(s, key, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = differs([F.col(f"_t_{c}") for c in compare], [F.col(f"_s_{c}") for c in compare])
    take_source = in_s & (~in_t | changed)
    out = [F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in columns]
    if with_action:
        action = (
            F.when(~in_t, F.lit("insert"))
            .when(~in_s, F.lit("retained"))
            .when(changed, F.lit("update"))
            .otherwise(F.lit("unchanged"))
        )
        out.append(action.alias(ACTION))
    return j.select(key, *out)
