"""Customers of any period: estimates from stored sketches against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from adspark import functions as fn
from adspark.operators.sketches import customers_per_period
from adspark.plans.crm_reports import add_customer_sketches
from adspark.plans.refresh import crm_orders
from adspark.plans.store import Warehouse
from adspark.specs import CUSTOMER_SKETCHES


def exact(orders):
    rows = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").withColumn("source", fn.clean_source("utm_source"))
    out = {}
    for period, start in (("week", fn.week_start("order_date")), ("month", fn.month_start("order_date"))):
        dated = rows.withColumn("start", start)
        for r in dated.groupBy("start", "source").agg(F.count_distinct("customer_id").alias("n")).collect():
            out[period, r.start, False, r.source] = r.n
        for r in dated.groupBy("start").agg(F.count_distinct("customer_id").alias("n")).collect():
            out[period, r.start, True, None] = r.n
    return out


def test_estimates_stay_close_however_orders_arrive(spark, sf001):
    orders = crm_orders(spark, sf001)
    late = F.datediff("exported_at", "order_date") > 3
    wh = Warehouse.fresh(spark, "test_sketches")
    for part in (orders.filter(~late), orders.filter(late), orders.filter(late)):
        add_customer_sketches(wh, part.filter("order_date < '2024-09-01'"))
    stored = wh.read(CUSTOMER_SKETCHES)
    assert stored.count() == stored.select("date", "source").distinct().count()
    got = {(r.period, r.period_start, r.all_sources, r.source): r.customers_estimate for r in customers_per_period(stored).collect()}
    want = exact(orders.filter("order_date < '2024-09-01'").filter(late.isNotNull()))
    assert got.keys() == want.keys()
    assert max(abs(got[k] - n) / n for k, n in want.items()) < 0.05
