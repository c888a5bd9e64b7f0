"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillroll.plans.registry import JOBS

WRITERS = {
    "load_batch_all_layers", "replay_all_batches", "resume_after_failure", "seed_silver_tables",
    "register_layer_tables", "seed_table", "register_external", "scan_layer", "scan_table",
    "append_batch", "replace_table", "reject_quarantine",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", sorted(set(JOBS) - WRITERS))
def test_plan_has_no_quadratic_or_python_operator(spark, small_dir, job):
    plan = _plan(JOBS[job](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{job} plans {op}"


def test_batch_read_prunes_columns_and_pushes_filters(spark, small_dir):
    from pyspark.sql import functions as F

    from tillroll.entities import TRANSACTIONS
    from tillroll.sources.extracts import read_extract

    df = read_extract(spark, small_dir, TRANSACTIONS, batch_id=3).select("store_id", F.col("batch_id"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,3)]" in plan
    assert "ReadSchema: struct<store_id:bigint,batch_id:int>" in plan


def test_latest_version_uses_group_limit(spark, small_dir):
    plan = _plan(JOBS["latest_product_versions"](spark, small_dir))
    assert "WindowGroupLimit" in plan
