"""Spend next to sales by day, source and campaign tag, with all their totals."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions import attributed_campaign
from adspark.specs import WIDE_RUB

LEVELS = {"date": "all_dates", "utm_source": "all_sources", "utm_campaign": "all_campaigns"}


def _cube(rows: DataFrame, *measures) -> DataFrame:
    """Measures at the eight levels; a flag tells a total from a null in the data."""
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in LEVELS.items()]
    return rows.cube(*LEVELS).agg(*flags, *measures)


def _customers(orders: DataFrame) -> DataFrame:
    """Different customers of every group at the eight levels.  A customer's days and
    tags come together once; only counts leave the tasks then, not the customers
    of every level, and no more than one customer's groups are held at a time."""
    held = orders.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set(F.struct(*LEVELS)).alias("_groups"))
    levels = []
    for totalled in product((False, True), repeat=len(LEVELS)):
        flags = [F.lit(total).alias(flag) for total, flag in zip(totalled, LEVELS.values())]
        kept = [F.when(F.lit(not total), F.col("_group")[c]).alias(c) for total, c in zip(totalled, LEVELS)]
        levels.append(F.collect_set(F.struct(*flags, *kept)))
    spread = held.select("customer_id", F.explode("_groups").alias("_group")).groupBy("customer_id").agg(F.concat(*levels).alias("_groups"))
    return spread.select(F.inline("_groups")).groupBy(*LEVELS.values(), *LEVELS).agg(F.count("*").alias("customers"))


def spend_sales_cube(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per group with ads or sales at each of eight levels: date, source tag
    and campaign tag are each either kept or totalled.

    Customers are counted exactly at every level, so their totals are not sums of
    parts.  Both sides are summed to days and tags before they are spread over the
    levels.
    """
    key = [*LEVELS.values(), *LEVELS]
    sums = {"impressions": "bigint", "clicks": "bigint", "cost_rub": WIDE_RUB, "conversions": "decimal(28,6)"}
    dated = ads.filter("date IS NOT NULL").groupBy(*LEVELS).agg(*[F.sum(c).alias(c) for c in sums])
    spend = _cube(dated, *[F.sum(c).cast(t).alias(c) for c, t in sums.items()])

    sold = orders.filter("order_date IS NOT NULL").select(
        F.col("order_date").alias("date"), "utm_source", attributed_campaign().alias("utm_campaign"), "customer_id", "order_id", "order_amount_rub"
    )
    sums_sold = sold.groupBy(*LEVELS).agg(F.count("order_id").alias("orders"), F.sum("order_amount_rub").alias("revenue"))
    sales = _cube(sums_sold, F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    sales = sales.unionByName(_customers(sold), allowMissingColumns=True).groupBy(*key).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(WIDE_RUB).alias("revenue"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customers")
    )
    sales = sales.select(*[F.col(c).alias(f"_{c}") for c in key], "orders", "revenue", "customers")
    joined = spend.join(sales, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "full_outer")
    # A row has one side's flags at least, and with them that side's values.
    ours = F.col("all_dates").isNotNull()
    return joined.select(
        *[F.when(ours, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in key], *sums, "orders", "revenue", "customers"
    )
