"""Keyed tables keep their rows: without commit markers, on a first load, when a
batch repeats a key, and when publishing stops midway."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adspark.functions import utc_day
from adspark.operators.merge import DuplicateKeyError
from adspark.operators.normalize import normalized_ads
from adspark.operators.orders import net_revenue_daily
from adspark.plans.loads import load_feed
from adspark.plans.store import Warehouse, counted_keys
from adspark.sources import read_raw
from adspark.specs import CRM_ORDERS_DATA, CRM_SALES_AGGREGATED, FEEDS, MARKETING_ADS_NORMALIZED, YANDEX

SPEC = CRM_SALES_AGGREGATED
D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def sales(spark, *rows):
    return spark.createDataFrame([(d, "google", "cpc", tag, n, Decimal("5.00"), 1) for d, tag, n in rows], SPEC.schema)


def stored(wh):
    return sorted((r.date, r.utm_campaign, r.orders) for r in wh.read(SPEC).collect())


def test_tables_survive_without_commit_markers(spark):
    conf = spark._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        wh = Warehouse.fresh(spark, "test_markers")
        for day in (D1, D2):
            wh.upsert(SPEC, sales(spark, (day, "a", 1)), SPEC.key)
        wh.create_tables(SPEC)
        assert stored(wh) == [(D1, "a", 1), (D2, "a", 1)]
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


@pytest.mark.parametrize("mode", ["replace", "update"])
def test_a_batch_with_a_repeated_key_is_refused(spark, mode):
    wh = Warehouse.fresh(spark, "test_repeated")
    with pytest.raises(DuplicateKeyError):
        wh.upsert(SPEC, sales(spark, (D1, "a", 1), (D1, "a", 2)), SPEC.key, mode=mode)
    assert stored(wh) == []


def test_an_interrupted_publish_is_finished_by_the_next_merge(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "test_interrupted")
    wh.upsert(SPEC, sales(spark, (D1, "a", 1)), SPEC.key)
    write = wh._write

    def stop(rows, spec, path, mode, dynamic=False):
        if dynamic:
            raise OSError("lost the connection")
        write(rows, spec, path, mode, dynamic)

    monkeypatch.setattr(wh, "_write", stop)
    with pytest.raises(OSError):
        wh.upsert(SPEC, sales(spark, (D1, "a", 7), (D2, "b", 2)), SPEC.key)
    after = Warehouse(spark, wh.root)
    assert stored(after) == [(D1, "a", 1)]  # a read finishes nothing
    after.upsert(SPEC, sales(spark, (D1, "c", 9)), SPEC.key)
    assert stored(after) == [(D1, "a", 7), (D1, "c", 9), (D2, "b", 2)]
    after.recover(SPEC)
    assert stored(after) == [(D1, "a", 7), (D1, "c", 9), (D2, "b", 2)]


def test_a_read_during_a_publish_changes_nothing(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "test_reader")
    wh.upsert(SPEC, sales(spark, (D1, "a", 1)), SPEC.key)
    reader, seen = Warehouse(spark, wh.root), []
    write = wh._write

    def read_first(rows, spec, path, mode, dynamic=False):
        seen.append((stored(reader), reader.latest_date(SPEC)))
        write(rows, spec, path, mode, dynamic)

    monkeypatch.setattr(wh, "_write", read_first)
    for n in (2, 3):
        wh.upsert(SPEC, sales(spark, (D1, "a", n)), SPEC.key)
    assert seen == [([(D1, "a", 1)], D1), ([(D1, "a", 2)], D1)]
    assert stored(reader) == [(D1, "a", 3)]


def test_a_batch_is_computed_once(spark):
    wh = Warehouse.fresh(spark, "test_once")
    wh.upsert(SPEC, sales(spark, (D1, "a", 1), (D1, "b", 1)), SPEC.key)
    ran = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            ran.add(batch.num_rows)
            yield batch

    batch = sales(spark, (D1, "a", 5), (D2, "c", 6)).mapInArrow(count, SPEC.schema)
    merged = wh.upsert(SPEC, batch, SPEC.key, mode="update")
    assert (ran.value, merged.rows, merged.inserted) == (2, 2, 1)
    assert stored(wh) == [(D1, "a", 5), (D1, "b", 1), (D2, "c", 6)]


def test_a_new_table_is_written_once(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "test_new")
    again = []
    monkeypatch.setattr(wh, "_write", lambda *args, **options: again.append(args))
    batch = sales(spark, (D2, "b", 2), (D1, None, 1), (None, "c", 3)).repartition("date")
    made = wh.upsert(SPEC, batch, SPEC.key, dealt=True)
    assert (made.dates, made.rows, made.inserted, again) == ([D1, D2, None], 3, 3, [])
    assert {(r.date, r.utm_campaign, r.orders) for r in wh.read(SPEC).collect()} == {(D1, None, 1), (D2, "b", 2), (None, "c", 3)}


def test_a_new_table_refuses_repeated_keys_and_empty_batches(spark):
    wh = Warehouse.fresh(spark, "test_new_refused")
    with pytest.raises(DuplicateKeyError):
        wh.upsert(SPEC, sales(spark, (D1, None, 1), (D1, None, 1)).repartition("date"), SPEC.key, dealt=True)
    assert wh.upsert(SPEC, sales(spark, (D1, "a", 1)).limit(0).repartition("date"), SPEC.key, dealt=True).rows == 0
    assert not wh.exists(SPEC.name)


def test_ads_are_shuffled_once_to_store_them(spark):
    ads = normalized_ads({f.feed: spark.createDataFrame([(None,) * len(f.table.columns)], f.table.schema) for f in FEEDS}, deal_by=["date"])
    counted, _ = counted_keys(ads, MARKETING_ADS_NORMALIZED.key)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1


def test_first_load_into_an_empty_warehouse(spark, sf0001):
    wh = Warehouse.fresh(spark, "test_first")
    report = load_feed(wh, YANDEX, read_raw(spark, sf0001, YANDEX.landed.name), dt.date(2026, 1, 10))
    assert report.status == "ok" and report.inserted == report.candidates == wh.read(YANDEX.table).count() > 0


def test_landing_day_is_utc_in_any_session(spark):
    row = spark.sql("SELECT TIMESTAMP'2026-01-10 02:00:00Z' AS t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert row.select(utc_day("t")).first()[0] == dt.date(2026, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_net_revenue_counts_latest_versions_and_deducts_returns(spark):
    early, late = dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)

    def order(order_id, amount, source, exported, date=D1, customer="C-1"):
        return (order_id, customer, date, None if amount is None else Decimal(amount), None, source, None, None, exported)

    rows = [
        order("A", "100.00", "google", early), order("A", "80.00", " Google ", late), order("A", "80.00", " Google ", late),
        order("B", "-30.00", "google", early), order("C", None, "google", early), order("D", "5.00", None, early),
        order(None, "7.00", None, early), order(None, "7.00", None, early), order("E", "9.00", "google", early, date=None),
    ]
    names = ["order_id", "customer_id", "order_date", "order_amount_rub", "product_category", "utm_source", "utm_medium", "utm_campaign", "exported_at"]
    schema = ", ".join(f"{n} {CRM_ORDERS_DATA.schema[n].dataType.simpleString()}" for n in names)
    got = {r.source: (r.orders, r.sales, r.returns, r.net_revenue) for r in net_revenue_daily(spark.createDataFrame(rows, schema)).collect()}
    money = lambda *values: tuple(Decimal(v) for v in values)
    assert got == {"google": (2, *money("80.00", "30.00", "50.00")), None: (2, *money("12.00", "0.00", "12.00"))}
