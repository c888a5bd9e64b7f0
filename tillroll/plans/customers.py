"""Customer marts: value, recency, retention, concentration and duplicate identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.entities import CUSTOMERS, DEFAULT_CUTOFF
from tillroll.operators.cleanse import valid_rows
from tillroll.operators.ranking import POSITION, global_positions, strictly_worse_counts
from tillroll.plans.layers import Layers, layers_for
from tillroll.session import checkpointed


def _dbl(c: Column) -> Column:
    return c.cast("double")


def _sales(L: Layers) -> DataFrame:
    return L.matched_sales(exact_amount=True)


def city_sales_vs_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per home city: current customers, how many bought, and what they spent."""
    L = layers_for(spark, source_dir)
    per_customer = _sales(L).groupBy("customer_id").agg(F.sum("amount").alias("spent"))
    joined = L.silver_customers.select("customer_id", "city").join(per_customer, "customer_id", "left")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("spent").alias("buyers"),
        _dbl(F.coalesce(F.sum("spent"), F.lit(0))).alias("sales_amount"),
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime purchase totals and first and last purchase dates per current customer."""
    L = layers_for(spark, source_dir)
    per_customer = _sales(L).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").alias("spent"),
    )
    j = L.silver_customers.select("customer_id").join(per_customer, "customer_id", "left")
    spent = _dbl(F.coalesce(F.col("spent"), F.lit(0)))
    return j.select(
        "customer_id", "first_purchase", "last_purchase",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        spent.alias("sales_amount"),
        (F.col("spent").cast("double") / F.col("purchases")).alias("avg_amount"),
    )


def customer_values(L: Layers, reference_date: str = DEFAULT_CUTOFF) -> DataFrame:
    """Recency (days before the reference date), frequency and exact spend per buyer."""
    return _sales(L).groupBy("customer_id").agg(
        F.datediff(F.to_date(F.lit(reference_date)), F.max("transaction_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary_exact"),
    )


def _score(worse: Column, n: int) -> Column:
    return F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * worse / F.lit(n))).cast("int")


def customer_rfm(spark: SparkSession, source_dir: str, reference_date: str = DEFAULT_CUTOFF) -> DataFrame:
    """Recency, frequency and monetary value per buyer with quintile scores 1..5.

    A score counts the buyers strictly worse on that measure; equal values score equally.
    The counts come from a global sort, never from a single-task window.
    """
    L = layers_for(spark, source_dir)
    values = checkpointed(customer_values(L, reference_date))
    n = values.count()
    if n == 0:
        empty = values.select(
            "customer_id", "recency_days", "frequency", _dbl(F.col("monetary_exact")).alias("monetary"),
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        )
        return empty
    r = strictly_worse_counts(values, "recency_days", F.col("recency_days").desc(), "customer_id")
    r = r.select("customer_id", _score(F.col("worse"), n).alias("r_score"))
    f = strictly_worse_counts(values, "frequency", F.col("frequency").asc(), "customer_id")
    f = f.select("customer_id", _score(F.col("worse"), n).alias("f_score"))
    m = strictly_worse_counts(values, "monetary_exact", F.col("monetary_exact").asc(), "customer_id")
    m = m.select("customer_id", _score(F.col("worse"), n).alias("m_score"))
    out = values.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
    return out.select(
        "customer_id", "recency_days", "frequency", _dbl(F.col("monetary_exact")).alias("monetary"),
        "r_score", "f_score", "m_score",
    )


def revenue_pareto_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount and cumulative share by decile of buyers ranked by spend."""
    L = layers_for(spark, source_dir)
    values = customer_values(L).select("customer_id", "monetary_exact")
    ranked = global_positions(values, [F.col("monetary_exact").desc(), F.col("customer_id").asc()])
    n = ranked.count()
    if n == 0:
        return ranked.select(
            F.lit(None).cast("int").alias("decile"), F.lit(None).cast("bigint").alias("customers"),
            F.lit(None).cast("double").alias("sales_amount"), F.lit(None).cast("double").alias("cumulative_share"),
        ).filter(F.lit(False))
    decile = F.ceil(F.lit(10) * F.col(POSITION) / F.lit(n)).cast("int")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary_exact").alias("amount_exact")
    )
    # At most ten rows remain, so the running share is a window over a tiny frame.
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("amount_exact").over(Window.partitionBy())
    return deciles.select(
        "decile", "customers", _dbl(F.col("amount_exact")).alias("sales_amount"),
        (F.sum("amount_exact").over(w).cast("double") / total.cast("double")).alias("cumulative_share"),
    )


def _first_months(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(F.trunc(F.min("transaction_date"), "month").alias("first_month"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase cohort buying again k months later."""
    sales = _sales(layers_for(spark, source_dir)).select("customer_id", "transaction_date")
    active_months = sales.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    cohorts = _first_months(sales)
    sizes = cohorts.groupBy("first_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between(F.col("month"), F.col("first_month")).cast("int")
    active = (
        active_months.join(cohorts, "customer_id")
        .groupBy(F.col("first_month"), offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = active.join(sizes, "first_month")
    return out.select(
        F.col("first_month").alias("cohort_month"), "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, first-time and returning buyers and what each group spent."""
    sales = _sales(layers_for(spark, source_dir))
    monthly = sales.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum("amount").alias("spent")
    )
    # One row a month for each customer, so even the guest account's window stays small; a join would read all sales twice.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    is_new = F.col("month") == F.col("first_month")
    return monthly.withColumn("first_month", first).groupBy("month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        _dbl(F.coalesce(F.sum(F.when(is_new, F.col("spent"))), F.lit(0))).alias("new_amount"),
        _dbl(F.coalesce(F.sum(F.when(~is_new, F.col("spent"))), F.lit(0))).alias("returning_amount"),
    )


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive purchase days per customer with at least two such days.

    Sales are first reduced to distinct (customer, day) pairs, so even the guest account's
    window holds one row per calendar day, not one per sale.
    """
    days = _sales(layers_for(spark, source_dir)).select("customer_id", "transaction_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = days.withColumn("gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return out.filter(F.col("purchase_days") >= 2)


def duplicate_remap(valid_customers: DataFrame) -> DataFrame:
    """Customer ids whose rows in a batch were all dropped as duplicates, with their survivor."""
    identity = ["batch_id", *CUSTOMERS.dedup_on]
    survivors = valid_customers.groupBy(*identity).agg(F.min("customer_id").alias("survivor_id"))
    rows = valid_customers.select(*identity, "customer_id").join(survivors, identity)
    per_id = rows.groupBy("batch_id", "customer_id").agg(
        F.max(F.col("customer_id") == F.col("survivor_id")).alias("survives"),
        F.min("survivor_id").alias("survivor_id"),
    )
    return per_id.filter(~F.col("survives")).select(
        "batch_id", F.col("customer_id").alias("duplicate_id"), "survivor_id"
    )


def customer_duplicate_remap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each customer id dropped as a within-batch duplicate to the surviving id."""
    L = layers_for(spark, source_dir)
    return duplicate_remap(valid_rows(L.raw(CUSTOMERS), CUSTOMERS, L.cutoff))


def sales_with_remapped_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales recorded under a dropped duplicate customer id, with the survivor."""
    L = layers_for(spark, source_dir)
    remap = duplicate_remap(valid_rows(L.raw(CUSTOMERS), CUSTOMERS, L.cutoff))
    survivor = remap.groupBy(F.col("duplicate_id").alias("customer_id")).agg(F.min("survivor_id").alias("survivor_id"))
    known = L.silver_customers.select("customer_id")
    facts = L.silver_transactions.join(known, "customer_id", "left_anti").join(survivor, "customer_id")
    flagged = facts.join(
        known.select(F.col("customer_id").alias("survivor_id"), F.lit(True).alias("survivor_known")),
        "survivor_id",
        "left",
    )
    return flagged.select(
        "transaction_id", "batch_id", F.col("customer_id").alias("original_customer_id"), "survivor_id",
        F.coalesce(F.col("survivor_known"), F.lit(False)).alias("survivor_known"),
    )


def normalised_email(c: Column) -> Column:
    """Lower case with outer white space removed; empty text counts as missing."""
    e = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(e != "", e)


def normalised_phone(c: Column) -> Column:
    """The digits only, keeping the last ten; no digits counts as missing."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(digits != "", F.substring(digits, -10, 10))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster id (smallest member id) and size for every customer."""
    from tillroll.operators.components import connected_components

    links = customers.select(
        "customer_id",
        F.explode(F.array(
            F.concat(F.lit("e:"), normalised_email(F.col("email"))),
            F.concat(F.lit("p:"), normalised_phone(F.col("phone"))),
        )).alias("identifier"),
    )
    comps = connected_components(links, "customer_id", "identifier")
    everyone = customers.select("customer_id").join(comps, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("component"), F.col("customer_id")).alias("cluster_id")
    )
    sizes = everyone.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return everyone.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group current customers into people linked by a shared e-mail or phone, transitively."""
    return identity_clusters(layers_for(spark, source_dir).silver_customers)


def one_left_out(c: Column) -> Column:
    """A text, and what remains when any one character is left out; no text gives an empty list.

    Two texts share one of these if a character is wrong, missing, added or moved.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.left(c, i - 1), F.substr(c, i + 1)))
    return F.when(c != "", F.array_distinct(F.concat(F.array(c), shorter))).otherwise(F.array().cast("array<string>"))


def similar_customers(customers: DataFrame) -> DataFrame:
    """Links (customer_id, likely) between customers with similar names and contact details.

    Customers are similar if their names sound alike and their e-mails or phones match but for one
    typo, or if they share an e-mail or phone and their names match but for one typo.  Each way to
    match is a key, and all customers with the same key are similar to each other, so linking each
    to the lowest id loses no one and a common key costs no more than its rows.
    """
    mail = F.regexp_replace(F.lower("email"), r"[^\p{L}\p{N}]", "")
    details = customers.select(
        "customer_id",
        F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name"),
        F.concat_ws("|", F.soundex("first_name"), F.soundex("last_name")).alias("sound"),
        F.when(mail != "", mail).alias("mail"),
        normalised_phone(F.col("phone")).alias("phone"),
    )
    same_but_for_one = lambda same, typed: F.transform(
        one_left_out(F.col(typed)), lambda text: F.concat(F.lit(f"{same}|{typed}|"), same, F.lit("|"), text))
    keys = [same_but_for_one(*pair) for pair in (("sound", "mail"), ("sound", "phone"), ("mail", "name"), ("phone", "name"))]
    keyed = details.select("customer_id", F.explode(F.concat(*keys)).alias("key")).filter("key is not null")
    shared = keyed.groupBy("key").agg(F.min("customer_id").alias("likely"), F.max("customer_id").alias("last"))
    return keyed.join(shared.filter("likely < last"), "key").select("customer_id", "likely").distinct()


def likely_duplicates(customers: DataFrame) -> DataFrame:
    """Groups of two or more customers linked, transitively, by similar names and contact details."""
    from tillroll.operators.components import linked_components

    comps = linked_components(similar_customers(customers)).withColumnRenamed("entity", "customer_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = comps.join(sizes.filter(F.col("group_size") >= 2), "component")
    details = customers.select("customer_id", "first_name", "last_name", "email", "phone")
    return grouped.join(details, "customer_id").select(
        "customer_id", F.col("component").alias("match_group"), "group_size",
        "first_name", "last_name", "email", "phone",
    )


def fuzzy_customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers that probably are the same person under different ids or spellings."""
    return likely_duplicates(layers_for(spark, source_dir).silver_customers)
