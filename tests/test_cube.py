"""Spend next to sales with all totals: customers are counted once at every level."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from adspark.operators.cube import spend_sales_cube
from adspark.specs import CRM_ORDERS_DATA, MARKETING_ADS_NORMALIZED

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


@pytest.fixture(scope="module")
def cube(spark):
    ads = spark.createDataFrame([(D1, "a", "g", "google_ads", 10, 1, D("5.00"), D("1"), "google", "cpc", "x")], MARKETING_ADS_NORMALIZED.schema)
    bought = [(D1, "1", "C-1"), (D2, "2", "C-1"), (D2, "3", "C-2"), (D2, "4", None), (D2, None, "C-2")]
    rows = [{"order_date": day, "order_id": order, "customer_id": customer, "order_amount_rub": D("10.00"), "utm_source": "email"} for day, order, customer in bought]
    return spend_sales_cube(ads, spark.createDataFrame(rows, CRM_ORDERS_DATA.schema))


def test_customers_of_several_days_count_once_in_totals(cube):
    got = {(r.all_dates, r.date): (r.orders, r.revenue, r.customers) for r in cube.filter("all_sources AND all_campaigns AND orders IS NOT NULL").collect()}
    assert got == {(True, None): (4, D("50.00"), 2), (False, D1): (1, D("10.00"), 1), (False, D2): (3, D("40.00"), 2)}


def test_customers_are_shuffled_once_and_not_for_every_level(cube):
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(" in line and "customer_id#" in line for line in plan.splitlines()) == 1
