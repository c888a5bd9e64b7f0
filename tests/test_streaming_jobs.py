"""The streaming jobs reach the batch results when deliveries land one at a time."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tillroll.streaming import jobs as landing
from tillroll.plans import bronze


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_emits_silver_facts_and_windows(spark, small_dir):
    job = landing.run_transaction_stream(spark, small_dir)
    silver = bronze.silver_transactions(spark, small_dir)
    assert _rows(job.emitted()) == _rows(silver.select(*job.emitted().columns))

    # Brute force: replay the watermark rule delivery by delivery in pandas.
    facts = silver.select("batch_id", "transaction_date", "store_id", "quantity").toPandas()
    kept, max_seen = [], None
    for b in sorted(facts.batch_id.unique()):
        rows = facts[facts.batch_id == b]
        if max_seen is not None:
            rows = rows[rows.transaction_date >= max_seen - pd.Timedelta(days=14)]
        kept.append(rows)
        day_max = facts[facts.batch_id == b].transaction_date.max()
        max_seen = day_max if max_seen is None else max(max_seen, day_max)
    expected = pd.concat(kept).groupby(["transaction_date", "store_id"]).agg(
        units=("quantity", "sum"), transactions=("quantity", "size")
    ).reset_index()
    got = job.windows().toPandas()
    merged = expected.merge(got, on=["transaction_date", "store_id"], how="outer", suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.units_e == merged.units_g).all()
    assert (merged.transactions_e == merged.transactions_g).all()
    assert job.late_rows() == len(facts) - sum(len(k) for k in kept)

    # A restart with nothing new changes nothing.
    before = _rows(job.windows())
    job.run()
    assert _rows(job.windows()) == before


def test_dimension_stream_matches_silver(spark, small_dir):
    got = landing.stream_dimension_upserts(spark, small_dir)
    for entity, job in (("product", bronze.silver_products), ("store", bronze.silver_stores), ("customer", bronze.silver_customers)):
        silver = job(spark, small_dir)
        key = silver.columns[0]
        expected = silver.select(F.col(key).alias("key"), "last_modified_on")
        assert _rows(got.filter(F.col("entity") == entity).select("key", "last_modified_on")) == _rows(expected)
