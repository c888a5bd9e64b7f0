"""Streaming ingest over deliveries built here, landed one file at a time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tillroll.entities import PRODUCTS, TRANSACTIONS
from tillroll.sources.tables import OutOfOrderBatch
from tillroll.streaming.ingest import DimensionStream, TransactionStream

LOAD = {1: dt.datetime(2026, 5, 1, 3), 2: dt.datetime(2026, 5, 15, 3), 3: dt.datetime(2026, 5, 29, 3)}

# Deliveries of (transaction_id, customer_id, product_id, store_id, quantity, transaction_date).
DELIVERIES = {
    1: [(1, 10, "5", 7, "2", "2026-04-30"), (2, 11, "05", 7, "1", "2026-04-20"), (3, 10, "6", 8, "abc", "2026-04-21")],
    2: [(1, 10, "5", 7, "3", "2026-04-30"), (4, 12, "5", 8, "1", "2026-05-14"), (5, 12, "6", 8, "1", "2026-04-29")],
    3: [(6, 13, "6", 7, "4", "2026-05-28"), (7, 13, "6", 7, "1", "2026-05-01"), (7, 13, "6", 7, "1", "2026-05-01")],
}


def _land(spark, folder, entity, batch, rows):
    df = spark.createDataFrame([(*r, batch, LOAD[batch]) for r in rows], entity.raw_schema)
    df.coalesce(1).write.parquet(os.path.join(folder, f"delivery={batch:06d}"))


@pytest.fixture(scope="module")
def transaction_job(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    job = TransactionStream(spark, landing, os.path.join(root, "job"), lateness_days=14)
    for b, rows in DELIVERIES.items():
        _land(spark, landing, TRANSACTIONS, b, rows)
        job.run()
    return job


def test_redelivered_ids_are_dropped(spark, transaction_job):
    got = sorted((r["batch_id"], r["transaction_id"], r["quantity"]) for r in transaction_job.emitted().collect())
    # Sale 1 came again in delivery 2 with another quantity; only its first delivery counts.
    # Sale 3 has an unreadable quantity. Sale 7 arrived twice in one delivery and is deduplicated.
    assert got == [(1, 1, 2), (1, 2, 1), (2, 4, 1), (2, 5, 1), (3, 6, 4), (3, 7, 1)]


def test_late_rows_are_dropped_and_counted(spark, transaction_job):
    windows = {(r["transaction_date"].isoformat(), r["store_id"]): (r["units"], r["transactions"])
               for r in transaction_job.windows().collect()}
    # Delivery 3's watermark is 2026-05-14 - 14 days = 2026-04-30, so nothing there is late;
    # delivery 2's watermark is 2026-04-30 - 14 days = 2026-04-16, so sale 5 (04-29) is kept.
    assert windows == {
        ("2026-04-30", 7): (2, 1), ("2026-04-20", 7): (1, 1), ("2026-05-14", 8): (1, 1),
        ("2026-04-29", 8): (1, 1), ("2026-05-28", 7): (4, 1), ("2026-05-01", 7): (1, 1),
    }
    assert transaction_job.late_rows() == 0


def test_late_row_behind_watermark(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(root, "landing")
    job = TransactionStream(spark, landing, os.path.join(root, "job"), lateness_days=14)
    _land(spark, landing, TRANSACTIONS, 1, [(1, 10, "5", 7, "2", "2026-04-30")])
    job.run()
    _land(spark, landing, TRANSACTIONS, 2, [(2, 10, "5", 7, "2", "2026-04-15"), (3, 10, "5", 7, "1", "2026-04-16")])
    job.run()
    assert job.late_rows() == 1
    assert {r["transaction_date"].isoformat() for r in job.windows().collect()} == {"2026-04-30", "2026-04-16"}
    assert job.emitted().count() == 3


def test_restart_without_new_deliveries_changes_nothing(spark, transaction_job):
    before = sorted(map(tuple, transaction_job.windows().collect()))
    transaction_job.run()
    assert sorted(map(tuple, transaction_job.windows().collect())) == before


def test_dimension_stream_upserts_skips_replays_and_refuses_stale_deliveries(spark):
    root = tempfile.mkdtemp(prefix="stream-dim-")
    landing = os.path.join(root, "landing")
    job = DimensionStream(spark, landing, os.path.join(root, "job"), PRODUCTS, "silver_products")
    _land(spark, landing, PRODUCTS, 1, [("1", "mug", "kitchen", "3"), ("2", "pan", "kitchen", "9")])
    job.run()
    _land(spark, landing, PRODUCTS, 3, [("1", "mug", "kitchen", "4"), ("2", " PAN", "kitchen", "9")])
    job.run()
    job.run()
    expected = {1: (4.0, LOAD[3]), 2: (9.0, LOAD[1])}
    got = {r["product_id"]: (r["price"], r["last_modified_on"]) for r in job.current().collect()}
    assert got == expected

    def offer(batch):
        rows = [("1", "mug", "kitchen", "7", batch, LOAD[batch])]
        job.process(spark.createDataFrame(rows, PRODUCTS.raw_schema), 99)

    offer(1)  # a replayed delivery is skipped
    assert {r["product_id"]: (r["price"], r["last_modified_on"]) for r in job.current().collect()} == expected
    with pytest.raises(OutOfOrderBatch):
        offer(2)  # older than the last applied delivery and never applied


def test_a_delivery_in_several_files_equals_one_file(spark):
    results = []
    for files in (1, 3):
        root = tempfile.mkdtemp(prefix="stream-")
        job = TransactionStream(spark, os.path.join(root, "landing"), os.path.join(root, "job"))
        rows = [(i, 10, "5", 7, "1", "2026-04-30") for i in range(9)]
        rows = [(*r[:1], i, *r[2:]) for i, r in enumerate(rows)]
        for part in range(files):
            df = spark.createDataFrame([(*r, 1, LOAD[1]) for r in rows[part::files]], TRANSACTIONS.raw_schema)
            df.coalesce(1).write.mode("append").parquet(os.path.join(root, "landing", "delivery=000001"))
            if part != 1:  # the first file comes alone, the others together
                job.run()
        results.append((sorted(r["transaction_id"] for r in job.emitted().collect()), [tuple(r) for r in job.windows().collect()]))
    assert results[0] == results[1] and len(results[0][0]) == 9
