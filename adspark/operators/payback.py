"""How ad spend is earned back by the customers it won.

Guest orders and orders without a customer id may be a large share of all rows.
Each is a customer of its own with a single order, so they are summed per month
straight away and never grouped by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.functions import month_start
from adspark.operators.orders import current_orders
from adspark.specs import FEEDS, WIDE_RUB

# The account that all guest checkouts share.
GUEST_CUSTOMER = "C-000000000"


def customer_months(orders: DataFrame) -> DataFrame:
    """``first_source``, ``cohort_month``, ``month``, ``customers`` and ``revenue``:
    what the customers won in a month through a source brought in each month.

    A customer's first order has the least date, then order id, then source, nulls
    last.
    """
    current = current_orders(orders).select(
        "customer_id",
        month_start("order_date").alias("month"),
        F.coalesce("order_amount_rub", F.lit(0)).cast(WIDE_RUB).alias("amount"),
        F.struct("order_date", F.col("order_id").isNull(), "order_id", F.col("source").isNull(), "source").alias("place"),
    )
    named = F.coalesce(F.col("customer_id") != GUEST_CUSTOMER, F.lit(False))
    single = current.filter(~named).select(
        F.col("place.source").alias("first_source"), F.col("month").alias("cohort_month"), "month", "amount"
    )
    # A customer has at most one row per calendar month by the time it is windowed.
    monthly = current.filter(named).groupBy("customer_id", "month").agg(F.sum("amount").alias("amount"), F.min("place").alias("place"))
    first = F.min("place").over(Window.partitionBy("customer_id"))
    repeat = monthly.withColumn("first", first).select(
        F.col("first.source").alias("first_source"), month_start("first.order_date").alias("cohort_month"), "month", "amount"
    )
    return (
        single.unionByName(repeat)
        .groupBy("first_source", "cohort_month", "month")
        .agg(F.count("*").alias("customers"), F.sum("amount").alias("revenue"))
    )


def acquisition_payback(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Per platform, month and months since: the month's ad spend, the customers won
    in it, and their revenue of that later month and until then.

    ``ads`` are normalized ad rows.  A month with spend that won nobody has one row
    of zeros; a month without spend has a null ``ad_spend`` and ``payback``.
    """
    platform = F.create_map(*(F.lit(x) for f in FEEDS for x in (f.utm_source, f.source)))
    months_since = F.months_between("month", "cohort_month").cast("int")
    won = customer_months(orders).select(
        platform[F.col("first_source")].alias("source"), "cohort_month", months_since.alias("months_since"), "customers", "revenue"
    ).filter(F.col("source").isNotNull())
    spend = (
        ads.filter(F.col("date").isNotNull())
        .groupBy("source", month_start("date").alias("cohort_month"))
        .agg(F.sum("cost_rub").cast(WIDE_RUB).alias("ad_spend"))
        .filter(F.col("ad_spend").isNotNull())
    )
    # Everyone orders in the month they are won, so month 0 counts the whole cohort.
    cohort = Window.partitionBy("source", "cohort_month").orderBy("months_since")
    zero = F.lit(0)
    return won.join(spend, ["source", "cohort_month"], "full").select(
        "source",
        "cohort_month",
        F.coalesce("months_since", zero).alias("months_since"),
        "ad_spend",
        F.coalesce(F.first("customers").over(cohort), zero).cast("long").alias("customers"),
        F.coalesce("revenue", zero).cast(WIDE_RUB).alias("revenue"),
        F.coalesce(F.sum("revenue").over(cohort), zero).cast(WIDE_RUB).alias("cumulative_revenue"),
    ).withColumn("payback", F.try_divide(F.col("cumulative_revenue").cast("double"), F.col("ad_spend").cast("double")))
