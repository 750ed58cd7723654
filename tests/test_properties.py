"""Invariants of the refresh and load jobs: a repeated refresh changes
nothing, dates before the window stay untouched, stored keys stay unique,
mart spend equals normalized spend, and loading day by day ends where one
load ends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adspark.operators import campaigns as K
from adspark.operators.mart import daily_mart
from adspark.operators.merge import duplicate_keys
from adspark.plans import loads as L
from adspark.plans import refresh as R
from adspark.plans.refresh import window_normalized, window_sales
from adspark.plans.store import Warehouse, write_keyed
from adspark.sources import read_raw
from adspark.specs import CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY, MARKETING_ADS_NORMALIZED, YANDEX

AS_OF = dt.date(2025, 12, 24)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _refresh(wh: Warehouse, spark, data_dir: str) -> None:
    start = AS_OF - dt.timedelta(days=7)
    R.refresh_normalized_into(wh, R.feed_tables(spark, data_dir), since=start)
    R.refresh_crm_sales_into(wh, R.crm_orders(spark, data_dir), AS_OF, 7)
    R.refresh_daily_mart_into(wh, AS_OF, 7)


def test_refresh_is_idempotent_and_keeps_older_dates(spark, sf0001):
    wh = Warehouse.fresh(spark, "test_refresh_props")
    # A made-up mart row well before the window, which a refresh must keep.
    old = spark.createDataFrame(
        [(dt.date(2024, 5, 1), "google_ads", "kept", 1, 1, Decimal("1.00"), Decimal("1"), None, None, None)],
        MARKETING_ADS_CRM_DAILY.schema,
    )
    write_keyed(wh, old, MARKETING_ADS_CRM_DAILY)
    _refresh(wh, spark, sf0001)
    first = {spec.name: _rows(wh.read(spec)) for spec in (MARKETING_ADS_NORMALIZED, CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY)}
    _refresh(wh, spark, sf0001)
    for spec in (MARKETING_ADS_NORMALIZED, CRM_SALES_AGGREGATED, MARKETING_ADS_CRM_DAILY):
        assert _rows(wh.read(spec)) == first[spec.name]
        assert duplicate_keys(wh.read(spec), spec.key).isEmpty()
    mart = wh.read(MARKETING_ADS_CRM_DAILY)
    assert mart.filter(F.col("campaign") == "kept").count() == 1
    assert mart.filter(F.col("date") < F.lit(AS_OF - dt.timedelta(days=7))).count() == 1


def test_mart_spend_equals_normalized_spend(spark, sf001):
    ads = window_normalized(spark, sf001, AS_OF, 7)
    mart = daily_mart(ads, window_sales(spark, sf001, AS_OF, 7))
    diffs = K.spend_reconciliation(ads, mart).filter(F.col("mart_cost").isNull() | (F.col("difference") != 0))
    assert diffs.isEmpty()


def test_loading_day_by_day_equals_one_load(spark, sf0001):
    landed = read_raw(spark, sf0001, YANDEX.landed.name)
    once = Warehouse.fresh(spark, "test_load_once")
    L.import_feed(once, spark, sf0001, YANDEX)
    L.load_feed(once, YANDEX, landed, L.LOAD_AS_OF)

    daily = Warehouse.fresh(spark, "test_load_daily")
    L.import_feed(daily, spark, sf0001, YANDEX)
    day = daily.latest_date(YANDEX.table) + dt.timedelta(days=1)
    while day <= L.LOAD_AS_OF:
        L.load_feed(daily, YANDEX, landed, day)
        day += dt.timedelta(days=1)
    assert _rows(daily.read(YANDEX.table)) == _rows(once.read(YANDEX.table))
