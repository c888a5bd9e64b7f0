"""A two-delivery scenario with known results at every layer.

All rows are made up for the test.  Delivery 1 is loaded at T1 and delivery 2 at T2.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.entities import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tillroll.operators import marts
from tillroll.operators.cleanse import cleanse
from tillroll.operators.versions import current_from_history, first_delivery_only, pick_per_batch

T1 = dt.datetime(2026, 6, 18)
T2 = dt.datetime(2026, 6, 19)
AT = {1: T1, 2: T2}

PRODUCT_ROWS = [
    (1, "1", "  usb CABLE ", "electronics", "10"),
    (1, "2", None, None, "0"),
    (1, "3", "desk", "furniture", "-5"),
    (1, "4", "lamp", "furniture", None),
    (1, "5", "mug", "kitchen", "4.5"),
    (2, "1", "usb cable", "electronics", "12"),
    (2, "2", None, None, "0"),
    (2, "5", "mug", "kitchen", "-1"),
    (2, "6", "pan", "KITCHEN", "20"),
]
STORE_ROWS = [(1, 1, " main street", "springfield"), (1, 2, None, None), (2, 1, "MAIN STREET", "springfield"), (2, 2, "airport", None)]
CUSTOMER_ROWS = [
    (1, 1, "ann", "o'neil", "ANN@EXAMPLE.COM", "555-0101", "new york", "2024-01-05"),
    (1, 2, "ANN", "O'NEIL", "ann@example.com", "555-0101", " New York", "2024-01-05"),
    (1, 3, "bo", "li", None, "555-0103", "boston", "2024-02-01"),
    (1, 4, "cy", "ray", "cy@example.com", "555-0104", "boston", "2024-03-01"),
    (2, 1, "ann", "o'neil", "ann@example.com", "555-0101", "new york", "2024-01-05"),
    (2, 4, "cy", "ray", "cy@example.com", "555-0104", "new york", "2024-03-01"),
]
TRANSACTION_ROWS = [
    (1, 100, 1, "1", 1, "2", "2026-06-01"),
    (1, 101, 1, "1", 1, "2", "2026-06-01"),
    (1, 102, 4, "1", 1, "3", "2026-06-01"),
    (1, 103, 2, "5", 1, "1", "2026-06-02"),
    (1, 104, 1, "3", 1, "1", "2026-06-02"),
    (1, 105, None, "1", 1, "1", "2026-06-03"),
    (1, 106, 1, "1", 1, "0", "2026-06-03"),
    (1, 107, 1, "1", 1, "1", "2026-06-18"),
    (2, 100, 1, "1", 1, "2", "2026-06-01"),
    (2, 108, 4, "5", 2, "4", "2026-06-17"),
]


def _raw(spark, entity, rows):
    return spark.createDataFrame([(*r[1:], r[0], AT[r[0]]) for r in rows], entity.raw_schema)


@pytest.fixture(scope="module")
def layers(spark):
    bronze = {
        e.name: cleanse(_raw(spark, e, rows), e)
        for e, rows in ((PRODUCTS, PRODUCT_ROWS), (STORES, STORE_ROWS), (CUSTOMERS, CUSTOMER_ROWS), (TRANSACTIONS, TRANSACTION_ROWS))
    }
    silver = {e.name: current_from_history(pick_per_batch(bronze[e.name], e), e) for e in (PRODUCTS, STORES, CUSTOMERS)}
    silver["transaction"] = first_delivery_only(bronze["transaction"])
    return bronze, silver


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_silver_dimensions(layers):
    _, silver = layers
    assert _rows(silver["product"], "product_id", "product_name", "category", "price", "last_modified_on") == [
        (1, "Usb Cable", "Electronics", 12.0, T2),
        (2, "UNKNOWN", "UNKNOWN", 0.0, T1),
        (5, "Mug", "Kitchen", 4.5, T1),
        (6, "Pan", "Kitchen", 20.0, T2),
    ]
    assert _rows(silver["store"], "store_id", "store_name", "location", "last_modified_on") == [
        (1, "Main Street", "Springfield", T1),
        (2, "Airport", "UNKNOWN", T2),
    ]
    assert _rows(silver["customer"], "customer_id", "last_name", "email", "city", "last_modified_on") == [
        (1, "O'neil", "Ann@example.com", "New York", T2),
        (4, "Ray", "Cy@example.com", "New York", T2),
    ]


def test_silver_facts_count_a_redelivered_sale_once(layers):
    bronze, silver = layers
    assert _rows(bronze["transaction"], "batch_id", "transaction_id") == [(1, 100), (1, 102), (1, 103), (1, 104), (2, 100), (2, 108)]
    assert _rows(silver["transaction"], "transaction_id") == [(100,), (102,), (103,), (104,), (108,)]


def test_gold_marts(layers):
    _, silver = layers
    summary = marts.sales_summary(silver["transaction"], silver["product"], silver["customer"], silver["store"])
    assert _rows(
        summary, "transaction_date", "product_id", "store_id", "total_quantity_sold", "total_revenue",
        "transactions", "avg_price_per_product", "sales_amount",
    ) == [
        (dt.date(2026, 6, 1), 1, 1, 5, 24.0, 2, 12.0, 60.0),
        (dt.date(2026, 6, 17), 5, 2, 4, 4.5, 1, 4.5, 18.0),
    ]
    assert _rows(marts.category_summary(silver["product"]), "category", "product_count", "total_revenue") == [
        ("Electronics", 1, 12.0), ("Kitchen", 2, 24.5), ("UNKNOWN", 1, 0.0),
    ]
    assert _rows(marts.citywise_customers(silver["customer"]), "city", "customers") == [("New York", 2)]
