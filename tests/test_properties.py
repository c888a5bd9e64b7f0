"""Properties over generated deliveries: row accounting, order independence, replay safety."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.entities import PRODUCTS, TRANSACTIONS
from tillroll.operators.cleanse import RULE, cleanse, label_rows, valid_rows
from tillroll.operators.versions import current_from_history, pick_per_batch

LOADS = {1: dt.datetime(2026, 3, 13, 3), 2: dt.datetime(2026, 3, 27, 3), 3: dt.datetime(2026, 4, 10, 3)}

# Text as extracts deliver it: padded, zero-filled, fractional, signed, junk or missing.
number_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "abc", "1e3", "NaN", "Infinity", "1,299.00", "12,5", "-0", "+4", " 3 ", "007", "2.50"]),
    st.integers(-3, 40).map(str),
    st.decimals(-5, 500, places=3, allow_nan=False, allow_infinity=False).map(str),
)
date_text = st.one_of(
    st.none(),
    st.sampled_from(["", "02/24/2026", "2026-02-30", "19-06-2026", "2026-06-18", "2026-06-19 10:00:00"]),
    st.dates(dt.date(2025, 10, 1), dt.date(2026, 6, 19)).map(lambda d: d.isoformat()),
    st.dates(dt.date(2025, 10, 1), dt.date(2026, 6, 19)).map(lambda d: d.isoformat() + " 13:45:00"),
)
name_text = st.one_of(st.none(), st.sampled_from(["", "  ", "usb CABLE", " Usb cable ", "\tmug", "MUG", "mug  shade"]))
batch = st.sampled_from(sorted(LOADS))

transaction_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 30)), st.one_of(st.none(), st.integers(1, 4)), number_text,
        st.one_of(st.none(), st.integers(1, 3)), number_text, date_text, batch,
    ),
    max_size=60,
)
product_rows = st.lists(st.tuples(number_text, name_text, name_text, number_text, batch), max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _transactions(spark, rows):
    return spark.createDataFrame([(*r, LOADS[r[-1]]) for r in rows], TRANSACTIONS.raw_schema)


def _products(spark, rows):
    return spark.createDataFrame([(*r, LOADS[r[-1]]) for r in rows], PRODUCTS.raw_schema)


def _counts(df, col="batch_id"):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


@SETTINGS
@given(rows=transaction_rows)
def test_every_transaction_row_is_rejected_dropped_or_kept(spark, rows):
    raw = _transactions(spark, rows)
    raw_n = _counts(raw)
    rejected = _counts(label_rows(raw, TRANSACTIONS).filter(F.col(RULE).isNotNull()))
    valid = _counts(valid_rows(raw, TRANSACTIONS))
    kept = cleanse(raw, TRANSACTIONS)
    for b, n in raw_n.items():
        assert n == rejected.get(b, 0) + valid.get(b, 0)
    assert kept.count() <= sum(valid.values())
    key = ["batch_id", *TRANSACTIONS.dedup_on]
    assert kept.groupBy(*key).count().filter("count > 1").count() == 0


@SETTINGS
@given(rows=product_rows)
def test_silver_does_not_depend_on_row_order_or_partitioning(spark, rows):
    raw = _products(spark, rows)
    shuffled = _products(spark, list(reversed(rows))).repartition(3)
    a = current_from_history(pick_per_batch(cleanse(raw, PRODUCTS), PRODUCTS), PRODUCTS)
    b = current_from_history(pick_per_batch(cleanse(shuffled, PRODUCTS), PRODUCTS), PRODUCTS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == a.select("product_id").distinct().count()


@SETTINGS
@given(rows=product_rows)
def test_redelivering_the_last_batch_changes_nothing(spark, rows):
    raw = _products(spark, rows)
    last = max(LOADS)
    again = [r for r in rows if r[-1] == last]
    # The same delivery arriving twice under the same batch number adds only repeated rows.
    twice = raw.unionByName(_products(spark, again))
    a = current_from_history(pick_per_batch(cleanse(raw, PRODUCTS), PRODUCTS), PRODUCTS)
    b = current_from_history(pick_per_batch(cleanse(twice, PRODUCTS), PRODUCTS), PRODUCTS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
