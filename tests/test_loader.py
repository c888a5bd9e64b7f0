"""The stored batch pipeline reaches the same tables as the closed-form rebuild."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import rows_equal
from tillroll.plans import loader
from tillroll.plans.registry import JOBS
from tillroll.sources.tables import OutOfOrderBatch


def _same(df_a, df_b):
    cols = df_b.columns
    ok, msg = rows_equal([tuple(r) for r in df_a.select(*cols).collect()], [tuple(r) for r in df_b.collect()])
    assert ok, msg


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    root = tempfile.mkdtemp(prefix="replay-")
    rows = loader.replay(spark, small_dir, root)
    return root, rows


def test_replay_tables_equal_closed_form(spark, small_dir, replayed):
    root, _ = replayed
    for name in loader.LAYER_TABLES:
        _same(loader.read_layer_table(spark, root, name), JOBS[name](spark, small_dir))


def test_replay_reports_sizes_after_every_batch(spark, small_dir, replayed):
    _, rows = replayed
    batches = loader.delivered_batches(spark, small_dir)
    assert {b for b, _, _ in rows} == set(batches)
    last = {name: n for b, name, n in rows if b == batches[-1]}
    for name in loader.LAYER_TABLES:
        assert last[name] == JOBS[name](spark, small_dir).count()


def test_older_batch_is_refused(spark, small_dir, replayed):
    root, _ = replayed
    with pytest.raises(OutOfOrderBatch):
        loader.BatchLoader(spark, small_dir, root).run_batch(3)


@pytest.mark.parametrize("stop_after", [1, 5, 9])
def test_resume_after_interrupted_batch(spark, small_dir, replayed, stop_after):
    root, _ = replayed
    batches = loader.delivered_batches(spark, small_dir)
    fresh = tempfile.mkdtemp(prefix="resume-")
    p = loader.BatchLoader(spark, small_dir, fresh)
    for b in batches[:-2]:
        p.run_batch(b)
    with pytest.raises(loader.RunInterrupted):
        p.run_batch(batches[-2], stop_after=stop_after)
    loader.resume(spark, small_dir, fresh)
    for name in loader.LAYER_TABLES:
        _same(loader.read_layer_table(spark, fresh, name), loader.read_layer_table(spark, root, name))


def test_rerunning_the_last_batch_changes_nothing(spark, small_dir, replayed):
    root, _ = replayed
    batches = loader.delivered_batches(spark, small_dir)
    before = {n: loader.read_layer_table(spark, root, n).collect() for n in ("silver_products", "silver_transactions")}
    loader.BatchLoader(spark, small_dir, root).run_batch(batches[-1])
    for n, rows in before.items():
        ok, msg = rows_equal([tuple(r) for r in loader.read_layer_table(spark, root, n).collect()], [tuple(r) for r in rows])
        assert ok, msg


def test_seed_refuses_existing_tables(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="seed-"), "layers")
    seeded = loader.seed_silver_tables(spark, small_dir, root)
    assert seeded.count() > 0
    with pytest.raises(Exception):
        loader.seed_silver_tables(spark, small_dir, root)


@pytest.mark.parametrize(
    "job", ["sales_by_store", "customer_rfm", "store_history", "orphan_transactions", "gold_citywise_customers"]
)
def test_reports_over_stored_tables_equal_reports_over_extracts(spark, small_dir, replayed, job):
    root, _ = replayed
    stored = loader.StoredLayers(spark, root, small_dir)
    _same(JOBS[job](spark, stored), JOBS[job](spark, small_dir))


def test_registered_names_count_every_batch(spark, small_dir):
    got = {r["table_name"]: r["row_count"] for r in loader.register_layer_tables(spark, small_dir, "layers_test").collect()}
    for name in loader.LAYER_TABLES:
        assert got[name] == JOBS[name](spark, small_dir).count(), name
