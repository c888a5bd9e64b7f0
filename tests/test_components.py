"""Identity clusters equal a brute-force union-find over the same links."""

from __future__ import annotations

from tillroll.plans.customers import customer_identity_clusters, normalised_email, normalised_phone
from tillroll.plans.layers import Layers

from tillroll.operators.components import connected_components


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, keys in rows:
        parent.setdefault(cid, cid)
        for k in keys:
            if k is None:
                continue
            if k in owner:
                a, b = find(cid), find(owner[k])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_clusters_match_union_find(spark, odd_dir):
    from pyspark.sql import functions as F

    customers = Layers(spark, odd_dir).silver_customers
    keys = customers.select(
        "customer_id",
        F.concat(F.lit("e:"), normalised_email(F.col("email"))).alias("e"),
        F.concat(F.lit("p:"), normalised_phone(F.col("phone"))).alias("p"),
    ).collect()
    expected = _union_find([(r[0], (r[1], r[2])) for r in keys])
    got = {r[0]: (r[1], r[2]) for r in customer_identity_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_chain_links_transitively(spark):
    # Made-up customers: 1-2 share an e-mail, 2-3 share a phone, 4 stands alone.
    from tillroll.plans.customers import identity_clusters

    rows = [
        (1, "A@x.org ", "555-000-1111"),
        (2, "a@x.org", "+1 (555) 222-3333"),
        (3, "c@x.org", "5552223333"),
        (4, "d@x.org", ""),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone string")
    got = {r[0]: (r[1], r[2]) for r in identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_fuzzy_groups_match_union_find(spark, odd_dir):
    from tillroll.plans.customers import fuzzy_customer_matching, similar_customers

    customers = Layers(spark, odd_dir).silver_customers
    keyed = {r[0]: [r[0]] for r in customers.select("customer_id").collect()}
    for customer, likely in similar_customers(customers).collect():
        keyed[customer].append(likely)
    expected = {c: v for c, v in _union_find(list(keyed.items())).items() if v[1] >= 2}
    got = {r["customer_id"]: (r["match_group"], r["group_size"]) for r in fuzzy_customer_matching(spark, odd_dir).collect()}
    assert got == expected


def test_fuzzy_matching_tolerates_spelling(spark):
    # Made-up customers: 1 and 2 differ in e-mail punctuation and phone format only.
    from tillroll.plans.customers import likely_duplicates

    rows = [
        (1, "Ann", "O'neil", "ann.oneil@x.org", "555-222-3333"),
        (2, "Ann", "Oneil", "annoneil@x.org", "(555) 222 3334"),
        (3, "Bo", "Li", "bo@x.org", "555-999-0000"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, email string, phone string")
    got = {r["customer_id"]: (r["match_group"], r["group_size"]) for r in likely_duplicates(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2)}


def test_fuzzy_links_do_not_depend_on_other_customers(spark):
    # Made-up customers: 2 and 3 are one person, and 1, unlike either, shares their phone.
    from tillroll.plans.customers import likely_duplicates

    rows = [
        (1, "Zoe", "Quist", "zq@x.org", "5552223333"),
        (2, "Martin", "Keller", "mkeller@x.org", "5552223333"),
        (3, "Martim", "Keller", "keller.m@y.org", "5552223333"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, email string, phone string")
    for customers in (df, df.filter("customer_id > 1")):
        assert {r["customer_id"]: r["match_group"] for r in likely_duplicates(customers).collect()} == {2: 2, 3: 2}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 301).selectExpr("id as entity", "explode(array(id, id + 1)) as ident")
    got = connected_components(links, "entity", "ident").collect()
    assert {r["component"] for r in got} == {1} and len(got) == 300
