"""A delivery rewrites only what it changes, and loading all deliveries at once gives the same tables.

All extracts are made up here: three small deliveries.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import rows_equal
from tillroll.entities import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tillroll.operators import marts
from tillroll.plans.history import transaction_corrections
from tillroll.plans.layers import Layers
from tillroll.plans.loader import SILVER_DIMENSIONS, BatchLoader, bronze_schema, silver_schema


def delivered(batch, rows):
    return [(*r, batch, dt.datetime(2026, 1, batch, tzinfo=dt.timezone.utc)) for r in rows]


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """The second delivery changes one price and sells on one new day; the third only brings a sale again."""
    folder = str(tmp_path_factory.mktemp("extracts"))
    products = lambda price: [(str(i), f"item {i}", "toys", price if i == 7 else "1.5") for i in range(40)]
    people = [(i, f"a{i}", "b", f"{i}@x.example", f"{i}", "town", "2025-01-01") for i in range(5)]
    sales = lambda days: [(100 * d + i, i % 5, str(i), 1, "2", f"2026-01-{d:02d}") for d in days for i in range(10)]
    tables = [
        (PRODUCTS, [products("1"), products("2"), products("2")]),
        (STORES, [[(1, "main", "town"), (2, None, "town")], [(1, "main", "town")], []]),
        (CUSTOMERS, [people, people[:2], []]),
        (TRANSACTIONS, [sales([1, 2, 3]), sales([4]), sales([4])[:1]]),
    ]
    for entity, deliveries in tables:
        rows = [r for b, found in enumerate(deliveries, 1) for r in delivered(b, found)]
        spark.createDataFrame(rows, entity.raw_schema).write.parquet(f"{folder}/{entity.raw_table}.parquet")
    return folder


@pytest.fixture(scope="module")
def loaded(spark, extracts, tmp_path_factory):
    loader = BatchLoader(spark, extracts, str(tmp_path_factory.mktemp("layers")))
    for batch in (1, 2, 3):
        loader.run_batch(batch)
    return loader


def same(a, b):
    ok, why = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])
    assert ok, why


def test_only_changed_parts_are_written(loaded):
    products = loaded.store.writes("silver_products")
    assert len(products[1].parts) == loaded.parts and len(products[2].parts) == 1 and products[3].parts == {}
    assert loaded.store.size("silver_products", 3) == 40
    dates = {b: set(w.parts) for b, w in loaded.store.writes("gold_sales_summary").items()}
    # The product with the new price was sold every day, the repeated sale changes nothing.
    assert dates == {1: {"2026-01-01", "2026-01-02", "2026-01-03"}, 2: {"2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"}, 3: set()}


def test_history_at_once_equals_one_delivery_after_another(spark, extracts, loaded, tmp_path):
    at_once = BatchLoader(spark, extracts, str(tmp_path))
    assert at_once.load_history() == [1, 2, 3]
    for batch in (1, 2, 3):
        for name, entity in SILVER_DIMENSIONS.items():
            schema = silver_schema(spark, entity)
            same(loaded.store.read_snapshot(name, schema, below=batch + 1), at_once.store.read_snapshot(name, schema, below=batch + 1))
        same(loaded.silver("transaction", batch + 1), at_once.silver("transaction", batch + 1))
    at_once.write_sales_summary(3)
    same(loaded.sales_summary(), at_once.sales_summary())


def test_later_deliveries_of_a_dimension_continue_its_history(spark, extracts, loaded, tmp_path):
    loader = BatchLoader(spark, extracts, str(tmp_path))
    loader.load_bronze(PRODUCTS, "bronze_products", 1)
    loader.upsert_dimension("silver_products", PRODUCTS, "bronze_products", 1)
    loader.store.commit(1)
    assert loader.load_dimension_history("silver_products") == [2, 3]
    same(loaded.silver("product", 4), loader.silver("product", 4))


def test_earlier_sale_ids_are_not_shuffled(spark, loaded):
    batch = loaded.bronze_batch("bronze_transactions", TRANSACTIONS, 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        new = loaded.new_sales(batch, 3)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert new.count() == 0 and plan.count("Exchange") == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ids_of_unfinished_batches_do_not_count(spark, extracts, tmp_path):
    loader = BatchLoader(spark, extracts, str(tmp_path))
    loader.load_bronze(TRANSACTIONS, "bronze_transactions", 1)
    loader.promote_facts(1)
    again = BatchLoader(spark, extracts, str(tmp_path))  # the first run never committed
    again.load_bronze(TRANSACTIONS, "bronze_transactions", 1)
    again.promote_facts(1)
    assert again.store.size("silver_transactions", 1) == 30
    assert again.store.read_partitions("silver_transactions", bronze_schema(spark, TRANSACTIONS)).count() == 30


def test_repair_of_appended_facts(spark, extracts, loaded, tmp_path):
    loader = BatchLoader(spark, extracts, str(tmp_path))
    for batch in loader.load_bronze_history(TRANSACTIONS):
        loader.append_facts(batch)
    before, after = loader.repair_facts()
    assert (before.count(), after.count()) == (30 * 3 + 10 * 2 + 1, 40)
    same(loaded.silver("transaction", 4), after)
    again = loader.repair_facts()
    same(again[0], again[1])


def test_copies_of_appended_facts_are_not_shuffled(spark, extracts, tmp_path):
    loader = BatchLoader(spark, extracts, str(tmp_path))
    for batch in loader.load_bronze_history(TRANSACTIONS):
        loader.append_facts(batch)
    assert loader.without_copies("silver_transactions").count() == 41
    # Made up for the test: the same load again but for one sale, so that its rows have to be looked at.
    bronze = loader.store.read_partitions("bronze_transactions", bronze_schema(spark, TRANSACTIONS))
    loader.store.write_appended(bronze.filter("batch_id > 1 OR transaction_id > 100"), "silver_transactions", 4)
    assert loader.without_copies("silver_transactions").count() == 41 + 29
    assert loader.repair_facts()[1].count() == 40


def test_summary_reads_only_new_and_waiting_sales(spark, extracts, tmp_path, monkeypatch):
    loader = BatchLoader(spark, extracts, str(tmp_path))
    loader.load_history()
    read = []
    match = marts.match_sales
    monkeypatch.setattr(marts, "match_sales", lambda facts, *known: read.append(facts.count()) or match(facts, *known))
    for batch in (1, 2):
        loader.write_sales_summary(batch)
        loader.store.commit(batch)
    assert read == [30, 10]


def test_sales_are_matched_once(spark, extracts, tmp_path, monkeypatch):
    """The summary takes matched sales as stored, instead of joining them with customers again."""
    loader = BatchLoader(spark, extracts, str(tmp_path))
    loader.load_history()
    plans, add = [], marts.add_to_summary
    monkeypatch.setattr(
        marts, "add_to_summary", lambda old, sales, *known: plans.append(sales._jdf.queryExecution().optimizedPlan().toString()) or add(old, sales, *known))
    for batch in (1, 2):
        loader.write_sales_summary(batch)
        loader.store.commit(batch)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_sales_wait_for_their_customer(spark, tmp_path):
    """The sales of the first delivery name a customer, a product and a store that come with the second."""
    folder = str(tmp_path / "extracts")
    tables = [
        (PRODUCTS, [[("1", "item", "toys", "1.5")], [("2", "item", "toys", "2")]]),
        (STORES, [[(1, "main", "town")], [(2, "side", "town")]]),
        (CUSTOMERS, [[(1, "a", "b", "a@x.example", "1", "town", "2025-01-01")], [(2, "c", "d", "c@x.example", "2", "town", "2025-01-01")]]),
        (TRANSACTIONS, [[(10 * c + 100 * p + s, c, str(p), s, "3", "2026-01-01") for c in (1, 2) for p in (1, 2) for s in (1, 2)], []]),
    ]
    for entity, deliveries in tables:
        rows = [r for b, found in enumerate(deliveries, 1) for r in delivered(b, found)]
        spark.createDataFrame(rows, entity.raw_schema).write.parquet(f"{folder}/{entity.raw_table}.parquet")
    loader = BatchLoader(spark, folder, str(tmp_path / "layers"))
    sold = []
    for batch in (1, 2):
        loader.run_batch(batch)
        sold.append({(r["product_id"], r["store_id"]): r["transactions"] for r in loader.sales_summary().collect()})
    assert sold == [{(1, 1): 1}, {(1, 1): 2, (1, 2): 2, (2, 1): 2, (2, 2): 2}]
    assert [loader.store.size("waiting_sales", b) for b in (1, 2)] == [7, 0]


def test_deduplicated_sales_are_computed_once(spark, extracts):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = Layers(spark, extracts).matched_sales()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("raw_transactions") == 1 and "ReusedExchange" in plan
        plan = transaction_corrections(spark, extracts)._jdf.queryExecution().executedPlan().toString()
        # Versions are told apart above the join that leaves only repeated ids.
        assert plan.count("raw_transactions") == 1 and 0 < plan.index("Expand") < plan.index("Join")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
