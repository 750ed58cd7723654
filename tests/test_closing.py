"""Closing months over a kept warehouse, and revenue expected from late exports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from adspark.operators.closing import expected_final_revenue
from adspark.operators.orders import net_revenue_daily
from adspark.plans import crm_reports, job_sql
from adspark.plans.refresh import crm_orders
from adspark.plans.store import Warehouse
from adspark.specs import CRM_ORDERS_DATA, MONTHLY_BOOKINGS
from tests.oracle import assert_same, sql_rows

D = dt.date


def order(order_id, day, amount, exported, source="google", customer="C-1"):
    exported = dt.datetime(*exported, tzinfo=dt.timezone.utc)
    return (order_id, customer, day, None if amount is None else Decimal(amount), None, source, None, None, exported)


def rows(spark, *orders):
    return spark.createDataFrame(orders, CRM_ORDERS_DATA.schema)


def booked(wh):
    return {(r.booked_month.month, r.order_month.month, r.source): (r.orders_booked, int(r.revenue_booked)) for r in wh.read(MONTHLY_BOOKINGS).collect()}


def files(wh):
    return {os.path.join(d, f) for d, _, names in os.walk(wh.path(MONTHLY_BOOKINGS.name).removeprefix("file:")) for f in names if f.startswith("part-")}


def test_corrections_are_booked_when_they_become_known(spark):
    first = order("a", D(2025, 1, 5), 100, (2025, 1, 31, 23, 59))
    late = order(None, D(2025, 1, 9), 40, (2025, 2, 1))
    corrected = order("a", D(2025, 1, 5), 70, (2025, 2, 3))
    returned = order("b", D(2025, 2, 5), -30, (2025, 2, 6))
    moved = order("a", D(2025, 2, 1), 70, (2025, 3, 3), source=" Yandex")
    undated = order("c", None, 5, (2025, 3, 3))
    january = {(1, 1, "google"): (1, 100)}
    february = january | {(2, 1, "google"): (1, 10), (2, 2, "google"): (0, -30)}

    wh = Warehouse.fresh(spark, "test_closing")
    everything = rows(spark, first, first, late, late, corrected, returned, moved, undated)
    crm_reports.close_months(wh, everything, D(2025, 2, 27))
    assert booked(wh) == january
    written = files(wh)
    crm_reports.close_months(wh, everything, D(2025, 2, 28))
    assert booked(wh) == february
    assert written < files(wh)
    written = files(wh)
    crm_reports.close_months(wh, everything)
    assert booked(wh) == february | {(3, 1, "google"): (-1, -70), (3, 2, "yandex"): (1, 70)}
    assert written < files(wh)
    written = files(wh)
    crm_reports.close_months(wh, everything)
    assert written == files(wh)


def test_bookings_add_up_to_the_net_revenue(spark, odd):
    closed = crm_reports.monthly_revenue_close(spark, odd)
    assert_same(closed.collect(), sql_rows(odd, job_sql("monthly_revenue_close")))
    added = closed.groupBy("order_month", "source").agg(F.sum("orders_booked").alias("orders"), F.sum("revenue_booked").alias("revenue"))
    final = net_revenue_daily(crm_orders(spark, odd)).groupBy(F.trunc("date", "month"), "source").agg(F.sum("orders").alias("orders"), F.sum("net_revenue").alias("revenue"))
    some = "orders <> 0 OR revenue <> 0"
    assert_same(added.filter(some).collect(), final.filter(some).collect())


def test_recent_revenue_is_scaled_by_what_older_orders_still_lacked(spark):
    as_of = D(2025, 12, 31)
    old = [order("a", D(2025, 6, 1), 60, (2025, 6, 1)), order("b", D(2025, 6, 1), 20, (2025, 6, 3)), order("c", D(2025, 6, 1), 20, (2025, 9, 1))]
    new = [order("d", as_of, 30, (2025, 12, 31, 23)), order("e", D(2025, 12, 29), 40, (2025, 12, 30)), order("f", as_of, 99, (2026, 1, 1))]
    got = {r.date.day: (r.seen_revenue, r.completeness, r.expected_revenue) for r in expected_final_revenue(rows(spark, *old, *new), as_of).collect()}
    assert got == {31: (30, 0.6, 50.0), 29: (40, 0.8, 50.0)}
    unknown = expected_final_revenue(rows(spark, *new), as_of).collect()
    assert {(r.completeness, r.expected_revenue) for r in unknown} == {(None, None)}
