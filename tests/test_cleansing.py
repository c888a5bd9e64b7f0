"""Cleansing, versioning and upsert rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.entities import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tillroll.operators.cleanse import cleanse, label_rows, valid_rows
from tillroll.operators.upsert import upsert
from tillroll.operators.versions import current_from_history, pick_per_batch
from tillroll.sources.extracts import read_extract

T1 = dt.datetime(2026, 6, 18)
T2 = dt.datetime(2026, 6, 19)


def _products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS.raw_schema)


def test_product_text_and_price_rules(spark):
    rows = [
        (" 7 ", "  usb CABLE ", "electronics", "10", 1, T1),
        ("007", "USB 4K tv", None, "1.23456", 1, T1),
        ("8", None, "   ", "0", 1, T1),
        ("9", "\tlamp  shade", "home", "abc", 1, T1),
        ("10", "x", "y", "NaN", 1, T1),
        ("11", "x", "y", "Infinity", 1, T1),
        ("12", "x", "y", "1,299.00", 1, T1),
        ("13", "x", "y", "-5", 1, T1),
        (None, "x", "y", "5", 1, T1),
        ("1e3", "x", "y", "5", 1, T1),
        ("14.5", "x", "y", "5", 1, T1),
        ("15", "x", "y", None, 1, T1),
    ]
    raw = _products(spark, rows)
    got = {r["product_id"]: r for r in cleanse(raw, PRODUCTS).collect()}
    assert set(got) == {7, 8}
    assert got[8]["product_name"] == "UNKNOWN" and got[8]["category"] == "" and got[8]["price"] == 0.0
    rules = {r["product_id"]: r["rule"] for r in label_rows(raw, PRODUCTS).collect()}
    assert rules["9"] == rules["10"] == rules["11"] == rules["12"] == rules["15"] == "bad_price"
    assert rules["13"] == "negative_price"
    assert rules[None] == rules["1e3"] == rules["14.5"] == "null_key"
    both = [r for r in cleanse(raw, PRODUCTS).collect() if r["product_id"] == 7]
    assert sorted(r["product_name"] for r in both) == ["Usb 4k Tv", "Usb Cable"]
    assert sorted(r["price"] for r in both) == [1.2346, 10.0]


def test_tabs_and_inner_spaces_survive(spark):
    raw = _products(spark, [("1", "\tlamp  SHADE ", "home", "1", 1, T1)])
    assert cleanse(raw, PRODUCTS).first()["product_name"] == "\tlamp  Shade"


def test_transaction_quantity_and_date_rules(spark):
    rows = [
        (1, 5, "007", 3, "23.0", "2026-06-01", 1, T1),
        (2, 5, "7", 3, "2.5", "2026-06-01", 1, T1),
        (3, 5, "7", 3, "1e3", "2026-06-01", 1, T1),
        (4, 5, "7", 3, "", "2026-06-01", 1, T1),
        (5, 5, "7", 3, "0", "2026-06-01", 1, T1),
        (6, 5, "7", 3, "2", "12/31/2030", 1, T1),
        (7, 5, "7", 3, "2", "2026-06-18", 1, T1),
        (8, 5, "7", 3, " 2", "2026-06-17 13:45:00", 1, T1),
        (9, None, "7", 3, "2", "2026-06-01", 1, T1),
        (None, 5, "7", 3, "2", "2026-06-01", 1, T1),
        (10, 5, "7", 3, "2", "2026-02-30", 1, T1),
    ]
    raw = spark.createDataFrame(rows, TRANSACTIONS.raw_schema)
    rules = {r["transaction_id"]: r["rule"] for r in label_rows(raw, TRANSACTIONS).collect()}
    assert rules[1] is None and rules[8] is None
    assert rules[2] == rules[3] == rules[4] == rules[5] == "bad_quantity"
    assert rules[6] == rules[10] == "bad_date"
    assert rules[7] == "after_cutoff"
    assert rules[9] == "missing_reference" and rules[None] == "null_key"
    kept = {r["transaction_id"]: r for r in cleanse(raw, TRANSACTIONS).collect()}
    assert kept[1]["quantity"] == 23 and kept[1]["product_id"] == 7
    assert kept[8]["transaction_date"] == dt.date(2026, 6, 17)


def test_transaction_duplicates_keep_lowest_id(spark):
    rows = [
        (101, 1, "1", 1, "2", "2026-06-01", 1, T1),
        (100, 1, "01", 1, "2.0", "2026-06-01 00:00:00", 1, T1),
        (100, 1, "1", 1, "2", "2026-06-01", 2, T2),
    ]
    raw = spark.createDataFrame(rows, TRANSACTIONS.raw_schema)
    got = sorted((r["batch_id"], r["transaction_id"]) for r in cleanse(raw, TRANSACTIONS).collect())
    assert got == [(1, 100), (2, 100)]


def test_customer_dedup_and_email_spaces(spark):
    # Made-up customers for the test.
    rows = [
        (1, "ann", "o'neil", "ANN@EXAMPLE.COM", "555-0101", "new york", "2024-01-05", 1, T1),
        (2, "ANN", "O'NEIL", "ann@example.com", "555-0101", " New York", "2024-01-05", 1, T1),
        (3, "ann", "o'neil", "ann@example.com ", "555-0101", "new york", "2024-01-05", 1, T1),
        (4, "bo", "li", None, "555-0103", "boston", "2024-02-01", 1, T1),
        (5, "cy", "ray", "cy@example.com", "555-0104", "boston", "01/03/2024", 1, T1),
    ]
    raw = spark.createDataFrame(rows, CUSTOMERS.raw_schema)
    got = {r["customer_id"]: r for r in cleanse(raw, CUSTOMERS).collect()}
    assert set(got) == {1, 3}
    assert got[1]["last_name"] == "O'neil" and got[1]["email"] == "Ann@example.com"
    rules = {r["customer_id"]: r["rule"] for r in label_rows(raw, CUSTOMERS).collect()}
    assert rules[4] == "missing_attribute" and rules[5] == "bad_date"


def test_silver_keeps_last_change_time_and_breaks_ties(spark):
    rows = [
        ("1", "usb cable", "electronics", "10", 1, T1),
        ("1", "USB CABLE", "electronics", "10", 2, T2),
        ("5", "mug", "kitchen", "3", 1, T1),
        ("5", "mug", "kitchen", "4", 1, T1),
        ("5", "mug", "kitchen", "-1", 2, T2),
        ("6", "pan", "kitchen", "20", 2, T2),
    ]
    raw = _products(spark, rows)
    silver = {r["product_id"]: r for r in current_from_history(pick_per_batch(cleanse(raw, PRODUCTS), PRODUCTS), PRODUCTS).collect()}
    assert silver[1]["last_modified_on"] == T1
    assert silver[5]["price"] == 4.0 and silver[5]["last_modified_on"] == T1
    assert silver[6]["last_modified_on"] == T2


def test_store_defaults_stay_upper_case(spark):
    raw = spark.createDataFrame([(1, None, " springfield", 1, T1)], STORES.raw_schema)
    r = cleanse(raw, STORES).first()
    assert r["store_name"] == "UNKNOWN" and r["location"] == "Springfield"


def test_upsert_null_handling_and_actions(spark):
    schema = "k bigint, a string, ts timestamp"
    target = spark.createDataFrame([(1, None, T1), (2, None, T1), (3, "x", T1), (4, "y", T1)], schema)
    source = spark.createDataFrame([(1, None, T2), (2, "z", T2), (3, "x", T2), (5, "n", T2)], schema)
    out = {r["k"]: r for r in upsert(target, source, "k", ["a", "ts"], ["a"], with_action=True).collect()}
    assert out[1]["action"] == "unchanged" and out[1]["ts"] == T1
    assert out[2]["action"] == "update" and out[2]["a"] == "z"
    assert out[3]["action"] == "unchanged"
    assert out[4]["action"] == "retained"
    assert out[5]["action"] == "insert"
    empty = spark.createDataFrame([], schema)
    assert {r["k"] for r in upsert(empty, source, "k", ["a", "ts"], ["a"]).collect()} == {1, 2, 3, 5}
    assert sorted(tuple(r) for r in upsert(target, empty, "k", ["a", "ts"], ["a"]).collect()) == sorted(
        tuple(r) for r in target.collect()
    )


def test_empty_extract_gives_empty_layers(spark):
    raw = spark.createDataFrame([], PRODUCTS.raw_schema)
    assert cleanse(raw, PRODUCTS).count() == 0
    assert current_from_history(pick_per_batch(cleanse(raw, PRODUCTS), PRODUCTS), PRODUCTS).count() == 0
    assert label_rows(raw, PRODUCTS).filter(F.col("rule").isNotNull()).count() == 0


@pytest.mark.parametrize("operator", [label_rows, valid_rows])
def test_each_text_is_read_once(spark, small_dir, operator):
    rows = operator(read_extract(spark, small_dir, TRANSACTIONS), TRANSACTIONS)
    # One pattern for each of product id, quantity and date.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == 3
