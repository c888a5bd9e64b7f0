"""Sales marts over the matched sales (facts with a known product, customer and store).

Money is carried as an exact decimal ``amount`` and converted to DOUBLE only in the output.
Every mart aggregates with partial (map-side) aggregation before its shuffle, so a store or
product that holds a large share of all sales is combined locally first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.layers import layers_for
from tillroll.session import checkpointed

FIRST_MONTH = "2025-10-01"
LAST_MONTH = "2026-06-01"


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers_for(spark, source_dir).matched_sales(exact_amount=True)


def _dbl(c: Column) -> Column:
    return c.cast("double")


def product_totals(sales: DataFrame) -> DataFrame:
    """Units, exact amount and row count per product."""
    return sales.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").alias("amount_exact"),
        F.count(F.lit(1)).alias("transactions"),
    )


def store_totals(sales: DataFrame) -> DataFrame:
    """Units, exact amount, row count and distinct buyers per store."""
    return sales.groupBy("store_id", "store_name", "location").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").alias("amount_exact"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, sales amount and transactions per product over all matched sales."""
    t = product_totals(_sales(spark, source_dir))
    return t.select(
        "product_id", "product_name", "category", "units",
        _dbl(F.col("amount_exact")).alias("sales_amount"), "transactions",
    )


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, sales amount, transactions and distinct buyers per store."""
    t = store_totals(_sales(spark, source_dir))
    return t.select(
        "store_id", "store_name", "location", "units",
        _dbl(F.col("amount_exact")).alias("sales_amount"), "transactions", "customers",
    )


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, sales amount, transactions and distinct products sold per category."""
    return _sales(spark, source_dir).groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        _dbl(F.sum("amount")).alias("sales_amount"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("product_id").alias("products_sold"),
    )


def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units, sales amount, transactions and distinct buyers over all stores."""
    return _sales(spark, source_dir).groupBy("transaction_date").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        _dbl(F.sum("amount")).alias("sales_amount"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def _month_columns() -> list[tuple[str, str]]:
    """(column name, first day) for every month of the sales period."""
    out = []
    year, month = (int(x) for x in FIRST_MONTH.split("-")[:2])
    last = tuple(int(x) for x in LAST_MONTH.split("-")[:2])
    while (year, month) <= last:
        out.append((f"m{year}_{month:02d}", f"{year}-{month:02d}-01"))
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out


def monthly_category_sales_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount per category with one column per month and one for other dates.

    The month list is fixed, so the pivot is a single aggregation with one conditional sum
    per column; Spark needs no extra job to discover pivot values.
    """
    sales = _sales(spark, source_dir).withColumn("_month", F.trunc("transaction_date", "month"))
    months = _month_columns()
    in_period = F.col("_month").isin(*[F.to_date(F.lit(d)) for _, d in months])
    aggs = [
        _dbl(F.coalesce(F.sum(F.when(F.col("_month") == F.to_date(F.lit(d)), F.col("amount"))), F.lit(0))).alias(name)
        for name, d in months
    ]
    other = F.coalesce(F.sum(F.when(~in_period, F.col("amount"))), F.lit(0))
    return sales.groupBy("category").agg(*aggs, _dbl(other).alias("other_months"))


def sales_rollup_location_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by location and category with location subtotals and a grand total."""
    rolled = _sales(spark, source_dir).rollup("location", "category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        _dbl(F.sum("amount")).alias("sales_amount"),
        (F.grouping("location") + F.grouping("category")).cast("int").alias("level"),
    )
    return rolled.select("location", "category", "level", "units", "sales_amount")


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each category by sales amount (ties: lower id first)."""
    t = product_totals(_sales(spark, source_dir))
    w = Window.partitionBy("category").orderBy(F.col("amount_exact").desc(), F.col("product_id").asc())
    ranked = t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
        _dbl(F.col("amount_exact")).alias("sales_amount"),
    )


def store_sales_rank_in_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each store among the stores of its location by sales amount (ties share)."""
    t = store_totals(_sales(spark, source_dir))
    w = Window.partitionBy("location").orderBy(F.col("amount_exact").desc())
    return t.select(
        "store_id", "location", _dbl(F.col("amount_exact")).alias("sales_amount"),
        F.rank().over(w).cast("int").alias("rank_in_location"),
        F.count(F.lit(1)).over(Window.partitionBy("location")).alias("stores_in_location"),
    )


def store_day_amounts(sales: DataFrame) -> DataFrame:
    """Exact sales amount per store and day."""
    return sales.groupBy("store_id", "transaction_date").agg(F.sum("amount").alias("day_exact"))


def running_sales_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per store with the running total since the store's first sale."""
    days = store_day_amounts(_sales(spark, source_dir))
    w = Window.partitionBy("store_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select(
        "store_id", "transaction_date", _dbl(F.col("day_exact")).alias("day_amount"),
        _dbl(F.sum("day_exact").over(w)).alias("running_amount"),
    )


def product_moving_average_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily units per product (missing days count 0)."""
    daily = _sales(spark, source_dir).groupBy("product_id", "transaction_date").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    day_number = F.unix_date("transaction_date")
    w = Window.partitionBy("product_id").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "product_id", "transaction_date", "units",
        (F.sum("units").over(w) / F.lit(7.0)).alias("avg_units_7d"),
    )


def store_week_over_week_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly (Monday-based) sales per store and growth over the previous calendar week."""
    weeks = (
        _sales(spark, source_dir)
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("transaction_date"))))
        .groupBy("store_id", "week_start")
        .agg(F.sum("amount").alias("week_exact"))
    )
    w = Window.partitionBy("store_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub(F.col("week_start"), 7), F.lag("week_exact").over(w))
    out = weeks.select("store_id", "week_start", _dbl(F.col("week_exact")).alias("sales_amount"), _dbl(prev).alias("prev_amount"))
    growth = F.when(
        F.col("prev_amount").isNotNull() & (F.col("prev_amount") != 0),
        (F.col("sales_amount") - F.col("prev_amount")) / F.col("prev_amount"),
    )
    return out.withColumn("growth", growth)


def store_daily_anomalies(spark: SparkSession, source_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Store-days whose sales exceed the store's daily mean by more than ``sigmas`` deviations."""
    days = store_day_amounts(_sales(spark, source_dir)).withColumn("day_amount", _dbl(F.col("day_exact")))
    w = Window.partitionBy("store_id")
    stats = days.select(
        "store_id", "transaction_date", "day_amount",
        (_dbl(F.sum("day_exact").over(w)) / F.count("*").over(w)).alias("store_mean"),
        F.coalesce(F.stddev_pop("day_amount").over(w), F.lit(0.0)).alias("store_stddev"),
        # Exact, so that rounding never lifts a store's usual amount above its mean.
        (F.col("day_exact") * F.count("*").over(w) > F.sum("day_exact").over(w)).alias("_above"),
    )
    return stats.filter(
        F.col("_above") & (F.col("day_amount") > F.col("store_mean") + F.lit(sigmas) * F.col("store_stddev"))
    ).drop("_above")


def store_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's share of the total sales amount."""
    t = checkpointed(store_totals(_sales(spark, source_dir)).select("store_id", "amount_exact"))
    total = t.agg(F.sum("amount_exact")).first()[0]
    share = F.col("amount_exact").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return t.select("store_id", _dbl(F.col("amount_exact")).alias("sales_amount"), share.alias("share"))
