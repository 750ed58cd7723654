"""The payback report on orders and ad rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adspark.operators.payback import acquisition_payback
from adspark.specs import MARKETING_ADS_NORMALIZED

ORDERS = "order_id string, customer_id string, order_date date, order_amount_rub decimal(14,2), utm_source string, exported_at timestamp"


def _order(order_id, customer, date, amount, source, exported=dt.datetime(2025, 9, 1)):
    return order_id, customer, dt.date.fromisoformat(date), None if amount is None else Decimal(amount), source, exported


def _ad(date, source, cost):
    return dt.date.fromisoformat(date), "c", "g", source, 1, 1, cost and Decimal(cost), None, "s", "cpc", None


def test_payback_of_cohorts(spark):
    orders = [
        _order("1", "anna", "2025-01-05", 100, " Google"),
        _order("2", "anna", "2025-03-05", 50, "direct"),  # through any source, a month left out
        _order("2", "anna", "2025-03-05", 70, "direct", dt.datetime(2025, 9, 2)),  # a later version
        _order("3", "boris", "2025-01-31", None, "google"),
        _order("4", "boris", "2025-02-01", -30, "google"),  # a return
        _order("5", "C-000000000", "2025-01-07", 10, "google"),  # guests are won one by one
        _order("6", "C-000000000", "2025-02-07", 20, "google"),
        _order(None, None, "2025-02-08", 5, "google"),
        _order(None, None, "2025-02-08", 5, "google"),  # a repeated row is one order
        _order("7", "carla", "2025-01-02", 999, None),  # won through no platform
        _order("8", "carla", "2025-01-02", 999, "google"),
        _order("9", "dina", "2025-04-02", 40, "facebook"),
    ]
    ads = [
        _ad("2025-01-01", "google_ads", "200"),
        _ad("2025-02-01", "google_ads", "0"),
        _ad("2025-05-01", "yandex_direct", "60"),
        _ad("2025-06-01", "yandex_direct", None),
    ]
    got = acquisition_payback(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(ads, MARKETING_ADS_NORMALIZED.schema))
    assert sorted((r[0], str(r[1]), *r[2:]) for r in got.collect()) == [
        ("facebook_ads", "2025-04-01", 0, None, 1, 40, 40, None),
        ("google_ads", "2025-01-01", 0, 200, 3, 110, 110, 0.55),
        ("google_ads", "2025-01-01", 1, 200, 3, -30, 80, 0.4),
        ("google_ads", "2025-01-01", 2, 200, 3, 70, 150, 0.75),
        ("google_ads", "2025-02-01", 0, 0, 2, 25, 25, None),
        ("yandex_direct", "2025-05-01", 0, 60, 0, 0, 0, 0.0),
    ]
