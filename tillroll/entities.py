"""Declarative description of the four retail entities.

Each entity is described once: the schema its raw extract is declared with, its key, how each
text column is normalised, which NULLs are filled, which attributes are required, which columns
identify a within-batch duplicate and which columns an upsert compares.  The cleansing and
versioning operators are generic and read everything they need from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# The text rules a column can follow after it is read.
TITLE_TRIM = "title_trim"  # title case, then outer spaces removed
TITLE_ONLY = "title_only"  # title case, spaces kept
TRIM_ONLY = "trim_only"

# How a column that arrives as text is read; what can't be read becomes NULL.
WHOLE = "whole"  # a whole number
PRICE = "price"  # a number, rounded to four places
DATE = "date"
CODE = "code"  # text without outer spaces; empty text is unreadable

# What makes a row fail a rule.
UNREADABLE = "unreadable"  # missing, or not of its column's kind
MISSING = "missing"  # not delivered
NEGATIVE = "negative"
NOT_POSITIVE = "not positive"  # nor readable
FROM_CUTOFF = "from cutoff"  # a date on or after the loader's cutoff

# Fill value for missing descriptive text; filled after casing, so it stays upper case.
UNKNOWN = "UNKNOWN"

# Sales dated on or after this day are rejected by the transaction loader.
DEFAULT_CUTOFF = "2026-06-18"


@dataclass(frozen=True)
class Rule:
    """A check that rejects rows: ``fails`` holds for any of ``columns``."""

    name: str
    fails: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Entity:
    """Everything the generic operators need to know about one entity."""

    name: str  # singular label used in reports, e.g. "product"
    raw_table: str  # extract name, e.g. "raw_products"
    raw_schema: T.StructType  # the declared schema of the extract
    key: str  # primary key column
    attributes: tuple[str, ...]  # descriptive columns kept in silver, in schema order
    kinds: dict = field(default_factory=dict)  # column -> how its text is read
    rules: tuple[Rule, ...] = ()  # in the order they are checked; a row takes the first it fails
    text_rules: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)  # column -> value used for NULL
    dedup_on: tuple[str, ...] = ()  # within-batch duplicate identity (empty: no dedup)
    compare_load_time: bool = False  # upsert also compares last_modified_on

    @property
    def silver_columns(self) -> list[str]:
        return [self.key, *self.attributes, "last_modified_on"]

    @property
    def bronze_columns(self) -> list[str]:
        return [*self.silver_columns, "batch_id"]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_DELIVERY = (("batch_id", T.IntegerType()), ("extracted_at", T.TimestampType()))

PRODUCTS = Entity(
    name="product",
    raw_table="raw_products",
    raw_schema=_schema(
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("price", T.StringType()),
        *_DELIVERY,
    ),
    key="product_id",
    attributes=("product_name", "category", "price"),
    kinds={"product_id": WHOLE, "price": PRICE},
    rules=(Rule("null_key", UNREADABLE, ("product_id",)), Rule("bad_price", UNREADABLE, ("price",)), Rule("negative_price", NEGATIVE, ("price",))),
    text_rules={"product_name": TITLE_TRIM, "category": TITLE_TRIM},
    defaults={"product_name": UNKNOWN, "category": UNKNOWN},
)

STORES = Entity(
    name="store",
    raw_table="raw_stores",
    raw_schema=_schema(
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("location", T.StringType()),
        *_DELIVERY,
    ),
    key="store_id",
    attributes=("store_name", "location"),
    rules=(Rule("null_key", MISSING, ("store_id",)),),
    text_rules={"store_name": TITLE_TRIM, "location": TITLE_TRIM},
    defaults={"store_name": UNKNOWN, "location": UNKNOWN},
)

CUSTOMERS = Entity(
    name="customer",
    raw_table="raw_customers",
    raw_schema=_schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("city", T.StringType()),
        ("registration_date", T.StringType()),
        *_DELIVERY,
    ),
    key="customer_id",
    attributes=("first_name", "last_name", "email", "phone", "city", "registration_date"),
    kinds={"registration_date": DATE},
    rules=(
        Rule("null_key", MISSING, ("customer_id",)),
        Rule("missing_attribute", MISSING, ("first_name", "last_name", "email", "phone", "city", "registration_date")),
        Rule("bad_date", UNREADABLE, ("registration_date",)),
    ),
    text_rules={
        "first_name": TITLE_TRIM,
        "last_name": TITLE_TRIM,
        "email": TITLE_ONLY,
        "phone": TITLE_ONLY,
        "city": TITLE_TRIM,
    },
    dedup_on=("first_name", "last_name", "email", "phone", "city", "registration_date"),
    compare_load_time=True,
)

TRANSACTIONS = Entity(
    name="transaction",
    raw_table="raw_transactions",
    raw_schema=_schema(
        ("transaction_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("product_id", T.StringType()),
        ("store_id", T.LongType()),
        ("quantity", T.StringType()),
        ("transaction_date", T.StringType()),
        *_DELIVERY,
    ),
    key="transaction_id",
    attributes=("customer_id", "product_id", "store_id", "quantity", "transaction_date"),
    kinds={"product_id": WHOLE, "quantity": WHOLE, "transaction_date": DATE},
    rules=(
        Rule("null_key", MISSING, ("transaction_id",)),
        Rule("missing_reference", UNREADABLE, ("customer_id", "store_id", "product_id")),
        Rule("bad_date", UNREADABLE, ("transaction_date",)),
        Rule("bad_quantity", NOT_POSITIVE, ("quantity",)),
        Rule("after_cutoff", FROM_CUTOFF, ("transaction_date",)),
    ),
    dedup_on=("customer_id", "product_id", "store_id", "quantity", "transaction_date"),
)

DIMENSIONS = (PRODUCTS, STORES, CUSTOMERS)
ALL_ENTITIES = (PRODUCTS, STORES, CUSTOMERS, TRANSACTIONS)

#: The same extracts for a catalogue whose products have codes such as SKU-17 instead of numbers.
CODED_PRODUCTS = replace(PRODUCTS, kinds=PRODUCTS.kinds | {"product_id": CODE})
CODED_TRANSACTIONS = replace(TRANSACTIONS, kinds=TRANSACTIONS.kinds | {"product_id": CODE})
CODED_ENTITIES = (CODED_PRODUCTS, STORES, CUSTOMERS, CODED_TRANSACTIONS)

BY_NAME = {e.name: e for e in ALL_ENTITIES}
