"""Stored tables lose nothing when a write, a batch or the log fails."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import money, times_price
from tillroll.functions.parse import parse_date, parse_decimal, parse_whole
from tillroll.plans.loader import BatchLoader, RunInterrupted, seed_silver_tables
from tillroll.sources.tables import LOG_SCHEMA, LayerStore, OutOfOrderBatch, read_if_written


@pytest.fixture
def store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_a_failed_rewrite_leaves_the_committed_rows(spark, store):
    rows = spark.range(30)
    store.write_snapshot(rows, "t", 1)
    store.commit(1)
    with pytest.raises(Exception):
        store.write_snapshot(rows.select(F.raise_error(F.lit("made up for the test")).alias("id")), "t", 1)
    assert LayerStore(spark, store.root).read_snapshot("t", rows.schema).count() == 30


def test_an_unreadable_log_is_not_an_empty_one(spark, store):
    assert store.entries() == {}
    with pytest.raises(Exception):
        read_if_written(spark, LOG_SCHEMA, "nosuchscheme://host/log")


def test_a_batch_waits_for_an_interrupted_one(spark, small_dir):
    loader = BatchLoader(spark, small_dir, tempfile.mkdtemp(prefix="layers-"))
    with pytest.raises(RunInterrupted):
        loader.run_batch(1, stop_after=6)
    with pytest.raises(OutOfOrderBatch):
        loader.run_batch(2)
    assert loader.run_batch(1)["silver_products"] > 0
    with pytest.raises(FileExistsError):
        seed_silver_tables(spark, small_dir, loader.store.root)


def test_values_at_the_edge(spark):
    row = spark.createDataFrame([("12\n", "2026-01-02\n", 4006381333931.0 * 100)], "n string, d string, price double").select(
        parse_whole(F.col("n")), parse_decimal(F.col("n")), parse_date(F.col("d")),
        money(F.col("price")).cast("double"), times_price(F.lit(3), F.col("price")).cast("double")).first()
    assert tuple(row) == (None, None, None, 400638133393100.0, 1201914400179300.0)
