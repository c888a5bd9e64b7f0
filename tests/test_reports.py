"""Laws and error bounds of reports that have no exact reference statement."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.entities import ALL_ENTITIES, PRODUCTS
from tillroll.plans import approx, customers, gold, quality, sales
from tillroll.plans.layers import Layers
from tillroll.sources.extracts import extract_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_approx_distinct_within_five_percent(spark, source):
    exact = {r["store_id"]: r["customers"] for r in sales.sales_by_store(spark, source).collect()}
    got = {r["store_id"]: r["approx_customers"] for r in approx.approx_distinct_customers_per_store(spark, source).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_hit_their_ranks(spark, source):
    pdf = gold.star_join_transactions(spark, source).select("category", "quantity").toPandas()
    got = approx.approx_quantity_quantiles_by_category(spark, source).toPandas().set_index("category")
    for cat, grp in pdf.groupby("category"):
        values = sorted(grp.quantity)
        n = len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got.loc[cat, col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p / n - q) <= 0.01 + 1 / n for p in positions), (cat, col, v)


def test_approx_top_products_bounds(spark, source):
    exact = {r["product_id"]: r["units"] for r in sales.sales_by_product(spark, source).collect()}
    total = sum(exact.values())
    got = {r["product_id"]: r["approx_units"] for r in approx.approx_top_products(spark, source).collect()}
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got
        if units < 0.005 * total:
            assert pid not in got
    for pid, v in got.items():
        assert abs(v - exact[pid]) <= 0.005 * total


def test_stratified_sample_rates(spark, source):
    star = gold.star_join_transactions(spark, source)
    n = {r["store_id"]: r["count"] for r in star.groupBy("store_id").count().collect()}
    sample = approx.stratified_sample_transactions(spark, source)
    kept = {r["store_id"]: r["count"] for r in sample.groupBy("store_id").count().collect()}
    for store, size in n.items():
        k = kept.get(store, 0)
        assert abs(k - 0.01 * size) <= 4 * math.sqrt(0.01 * 0.99 * size) + 1
    cols = sample.columns
    assert sample.exceptAll(star.select(*cols)).count() == 0


def test_batch_counts_add_up(spark, source):
    for r in quality.batch_quality_counts(spark, source).collect():
        assert r["raw_rows"] == r["rejected_rows"] + r["duplicate_rows"] + r["bronze_rows"]
        if r["entity"] in ("product", "store"):
            assert r["duplicate_rows"] == 0


def test_pivot_rows_add_up_to_category_sales(spark, source):
    by_cat = {r["category"]: r["sales_amount"] for r in sales.sales_by_category(spark, source).collect()}
    for r in sales.monthly_category_sales_pivot(spark, source).collect():
        total = sum(v for k, v in r.asDict().items() if k != "category")
        assert math.isclose(total, by_cat[r["category"]], rel_tol=1e-9)


def test_reconciliation_laws(spark, source):
    rows = quality.layer_reconciliation(spark, source).collect()
    for r in rows:
        assert r["bronze_rows"] == r["redelivered_rows"] + r["silver_rows"]
    summary = gold.gold_sales_summary(spark, source).agg(F.sum("total_quantity_sold")).first()[0]
    assert sum(r["matched_units"] for r in rows) == summary


def test_store_shares_add_to_one(spark, source):
    shares = [r["share"] for r in sales.store_sales_share(spark, source).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)


def test_column_profile_matches_pandas(spark, source):
    got = {(r["table_name"], r["column_name"]): r for r in quality.column_profile(spark, source).collect()}
    for e in ALL_ENTITIES:
        pdf = spark.read.parquet(extract_path(source, e)).toPandas()
        for c in pdf.columns:
            r = got[(e.raw_table, c)]
            assert r["rows"] == len(pdf)
            assert r["nulls"] == int(pdf[c].isna().sum())
            assert r["distinct_values"] == pdf[c].dropna().nunique()
            if pdf[c].dtype == object:
                lengths = pdf[c].dropna().map(len)
                assert r["max_length"] == (int(lengths.max()) if len(lengths) else None)


def test_schema_check_flags_drift(spark, source):
    assert {r["status"] for r in quality.schema_conformance_check(spark, source).collect()} == {"ok"}
    drifted = T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("BATCH_ID", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
    ])
    report = {r[1]: r[4] for r in quality.schema_report(drifted, PRODUCTS.raw_schema, "raw_products")}
    assert report == {
        "product_id": "type_mismatch", "product_name": "ok", "category": "missing", "price": "ok",
        "batch_id": "ok", "extracted_at": "ok", "colour": "unexpected",
    }
    with pytest.raises(quality.SchemaMismatch):
        quality.require_declared_schema(spark.createDataFrame([], drifted), PRODUCTS)


def test_profile_of_an_empty_extract(spark):
    got = quality.profile_columns(spark.createDataFrame([], "id long, name string"), "t").collect()
    assert sorted(map(tuple, got)) == [("t", "id", 0, 0, 0, None), ("t", "name", 0, 0, 0, None)]


def test_new_and_returning_customers_read_sales_once(spark, small_dir):
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Relation [transaction_id")
    sales = Layers(spark, small_dir).matched_sales(exact_amount=True)
    assert scans(customers.new_vs_returning_customers(spark, small_dir)) == scans(sales) > 0
