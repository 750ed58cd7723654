"""Successive runs over a kept warehouse; reports and orders are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adspark.plans import job_sql, loads, schedule
from adspark.plans.store import Warehouse
from adspark.specs import CRM_ORDERS_DATA, FEEDS, MARKETING_ADS_CRM_DAILY, YANDEX
from tests.oracle import assert_same, duck

NIGHTS = [dt.date(2026, 1, day) for day in (4, 5, 6)]


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("nights"))
    ad = {"campaign_title": "Roofs", "banner_group": "g", "shows": 100, "spend_rub": Decimal(10), "leads": Decimal(0)}
    ad |= {"utm_source": "yandex", "utm_medium": "cpc", "utm_campaign": "brightnest_solar"}
    loaded = [ad | {"date": dt.date(2025, 12, 28), "clicks_count": 1}, ad | {"date": dt.date(2026, 1, 2), "clicks_count": 2}]
    landed = [
        ad | {"date": "2026-01-03", "clicks_count": 3, "landed_at": dt.datetime(2026, 1, 4, 5)},
        ad | {"date": "2026-01-03", "clicks_count": 33, "landed_at": dt.datetime(2026, 1, 5, 5)},  # loaded by then
        ad | {"date": "2026-01-04", "clicks_count": 4, "landed_at": dt.datetime(2026, 1, 5, 5)},
        ad | {"date": "2026-01-06", "clicks_count": 6, "landed_at": dt.datetime(2026, 1, 7, 0)},  # after the last night
    ]
    order = {"product_category": "Solar Panel Kits", "utm_source": "yandex", "utm_medium": "cpc", "order_amount_rub": Decimal(50)}
    orders = [
        order | {"order_id": "1", "customer_id": "a", "order_date": dt.date(2025, 12, 28), "exported_at": dt.datetime(2026, 1, 3)},
        order | {"order_id": "2", "customer_id": "b", "order_date": dt.date(2025, 12, 28), "exported_at": dt.datetime(2026, 1, 5)},  # too late
        order | {"order_id": "3", "customer_id": "c", "order_date": dt.date(2026, 1, 2), "exported_at": dt.datetime(2026, 1, 6, 23, 59)},
    ]
    rows = {YANDEX.table.name: loaded, YANDEX.landed.name: landed, CRM_ORDERS_DATA.name: orders}
    for spec in (*(t for f in FEEDS for t in (f.table, f.landed)), CRM_ORDERS_DATA):
        _frame(spark, spec.schema, rows.get(spec.name, [])).write.parquet(f"{root}/{spec.name}.parquet")
    return root


def _mart(wh):
    return sorted((str(r.date), r.clicks, r.orders, r.revenue) for r in wh.read(MARKETING_ADS_CRM_DAILY).collect())


EXPECTED = [("2025-12-28", 1, 1, 50), ("2026-01-02", 2, 1, 50), ("2026-01-03", 3, None, None), ("2026-01-04", 4, None, None)]


def _kept(spark, folder):
    wh = Warehouse.fresh(spark, "test_schedule")
    for feed in FEEDS:
        loads.import_feed(wh, spark, folder, feed)
    return wh


def test_each_night_adds_what_is_new(spark, folder):
    wh = _kept(spark, folder)
    assert all(schedule.run_night(wh, spark, folder, night) for night in NIGHTS)
    got = [(d, clicks, orders or None, revenue or None) for d, clicks, orders, revenue in _mart(wh)]
    assert got == EXPECTED
    before = _mart(wh)
    assert schedule.run_night(wh, spark, folder, NIGHTS[-1]) and _mart(wh) == before


def test_a_night_makes_up_for_a_failed_one(spark, folder, monkeypatch):
    wh = _kept(spark, folder)
    assert schedule.run_night(wh, spark, folder, NIGHTS[0])
    with monkeypatch.context() as broken:
        broken.setattr(loads, "load_feed", lambda *args: 1 / 0)
        before = _mart(wh)
        assert not schedule.run_night(wh, spark, folder, NIGHTS[1])
        assert _mart(wh) == before
    log = wh.read_side(schedule.RUN_LOG, schedule.RUN_LOG_SCHEMA).filter("status != 'ok'").collect()
    assert {(r.night, r.step, r.reason) for r in log} == {
        *((NIGHTS[1], f.feed, "division by zero") for f in FEEDS),
        (NIGHTS[1], "refresh", "a load failed"),
    }
    assert schedule.first_missed_night(wh) == NIGHTS[1]
    assert schedule.run_night(wh, spark, folder, NIGHTS[2]) and schedule.first_missed_night(wh) is None
    assert [(d, clicks) for d, clicks, _, _ in _mart(wh)] == [row[:2] for row in EXPECTED]


def test_first_load_builds_the_mart_of_what_it_loaded(spark, sf0001):
    wh = Warehouse.fresh(spark, "test_first_load")
    schedule.first_load_into(wh, spark, sf0001, loads.LOAD_AS_OF)
    con = duck(sf0001)
    for feed in FEEDS:
        dates = [r[0] for r in wh.read(feed.table).select("date").distinct().collect()]
        assert dt.date(2025, 12, 11) <= min(dates) and max(dates) <= loads.LOAD_AS_OF
        con.execute(f"CREATE OR REPLACE VIEW {feed.table.name} AS FROM read_parquet('{wh.path(feed.table.name)}/*/*.parquet', hive_partitioning = true)")
    mart = wh.read(MARKETING_ADS_CRM_DAILY).collect()
    assert_same(mart, con.execute(job_sql("backfill_daily_mart")).fetchall())
    schedule.first_load_into(wh, spark, sf0001, loads.LOAD_AS_OF)
    assert_same(wh.read(MARKETING_ADS_CRM_DAILY).collect(), [tuple(r) for r in mart])
