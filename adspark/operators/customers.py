"""Customer-level reports over CRM order rows.

A single customer (the guest-checkout account) can hold a large share of all
orders, so nothing here windows over a customer's rows.  Per-customer facts
are aggregates Spark combines map-side (least date, first source through
``min_by``, least and greatest order id), and they are joined back to
per-day rows that were made distinct first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.functions import month_start
from adspark.specs import WIDE_RUB


def _identified(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _first_row_order():
    """A customer's first row: least order date, then least order id, null ids
    last; rows tied on both are ordered by their source, so the choice is the
    same on every run."""
    return F.struct(F.col("order_date"), F.col("order_id").isNull(), F.col("order_id"), F.col("utm_source"))


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, first and last order dates and the
    source of the first order."""
    return (
        _identified(orders)
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("order_amount_rub").cast(WIDE_RUB).alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.min_by("utm_source", _first_row_order()).alias("first_source"),
        )
    )


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Each identified customer's least order date."""
    return _identified(orders).groupBy("customer_id").agg(F.min("order_date").alias("first_date"))


def new_vs_returning_customers(orders: DataFrame) -> DataFrame:
    """Per day and source as stored: distinct customers ordering for the first
    time that day, and distinct customers who had ordered on an earlier day."""
    visits = _identified(orders).select(F.col("order_date").alias("date"), "utm_source", "customer_id").distinct()
    tagged = visits.join(first_order_dates(orders), "customer_id")
    return tagged.groupBy("date", "utm_source").agg(
        F.sum((F.col("first_date") == F.col("date")).cast("long")).alias("new_customers"),
        F.sum((F.col("first_date") < F.col("date")).cast("long")).alias("returning_customers"),
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month: how many of its customers ordered in each month
    since (month 0 included), next to the cohort's size."""
    cohorts = first_order_dates(orders).select("customer_id", month_start("first_date").alias("cohort_month"))
    active = _identified(orders).select("customer_id", month_start("order_date").alias("month")).distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    retained = (
        active.join(cohorts, "customer_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("customers"))
    )
    return retained.join(sizes, "cohort_month").select("cohort_month", "months_since", "customers", "cohort_size")


def customer_repeat_rate_by_source(orders: DataFrame) -> DataFrame:
    """Share of customers with two or more distinct order ids, by the source of
    their first order."""
    per_customer = _identified(orders).groupBy("customer_id").agg(
        F.min_by("utm_source", _first_row_order()).alias("first_source"),
        (F.min("order_id") < F.max("order_id")).alias("repeat"),
    )
    return per_customer.groupBy("first_source").agg(
        F.count("*").alias("customers"),
        F.sum(F.coalesce(F.col("repeat"), F.lit(False)).cast("long")).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Spark takes each partition's best ``k`` before merging, so only ``k`` rows
    per partition ever move.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_customers_by_revenue(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total order revenue."""
    totals = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_amount_rub").cast(WIDE_RUB).alias("revenue"), F.count("order_id").alias("orders"))
        .filter(F.col("revenue").isNotNull())
    )
    ranked = top_k(totals, [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id", "revenue", "orders")
